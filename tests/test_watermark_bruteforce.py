"""The bucketed watermark replay against a plain running maximum over the arrival order.

Records are made up by the generator; arrival times cluster so that many share a millisecond,
a second or an hour boundary.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars.operators.watermark import arrival_watermarks

BASE = dt.datetime(2024, 1, 1, 0, 59, 59, 998000)
arrivals = st.sampled_from([0, 1, 500, 1000, 1001, 2000, 2500, 3_600_000, 3_600_001, 7_200_000])  # microseconds after BASE
recs = st.lists(
    st.tuples(arrivals, st.integers(0, 2), st.one_of(st.none(), st.integers(0, 10**6))), min_size=1, max_size=30
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs)
def test_watermarks_match_running_maximum(spark, generated):
    rows = [
        (BASE + dt.timedelta(microseconds=a), p, i, e) for i, (a, p, e) in enumerate(generated)
    ]
    df = spark.createDataFrame(rows, "msg_ts timestamp, partition_id int, msg_offset bigint, event_ms bigint")
    got = {r["msg_offset"]: r["watermark_ms"] for r in arrival_watermarks(df, delay_ms=5).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    best = None
    want = {}
    for msg_ts, partition, offset, event in ordered:
        want[offset] = None if best is None else best - 5
        if event is not None:
            best = event if best is None else max(best, event)
    assert got == want
