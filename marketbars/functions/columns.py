"""Column expressions for JSON scalars and UTC time, all built from Spark's own functions.

JSON fields are read as text (see ``schemas``): Spark hands a JSON number token over as its
digits and a JSON string as its content, so one rule covers numbers quoted or not.

Times are epoch milliseconds in the feeds and naive UTC timestamps (``timestamp_ntz``) in the
result tables. The conversions here do arithmetic from the epoch and never consult the session
time zone, so results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as JSON or a numeric string writes it: optional sign, digits with an optional
# fraction, optional exponent. No spaces, no thousands separators, no NaN or Infinity.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number without fraction or exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# The epoch milliseconds that a timestamp can hold: the years 1 to 9999.
TIMESTAMP_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
# Names of the fields that frame a JSON text while it is read; no feed uses them.
_VALUES, _END = "_framed_values", "_framed_end"


def _epoch_utc() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_number(text: Column | str) -> Column:
    """Double from the text of a JSON number or numeric string; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def finite_number(text: Column | str) -> Column:
    """As ``json_number``, and also null when the value overflows to infinity."""
    v = json_number(text)
    return F.when(F.abs(v) < F.lit(_INFINITY), v)


def json_integer(text: Column | str) -> Column:
    """Long from the text of a JSON integer; null for fractions, exponents, overflow or other text."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_instant(ms: Column | str) -> Column:
    """Whether a timestamp can hold these epoch milliseconds."""
    return _col(ms).between(*TIMESTAMP_MILLIS)


def event_instant(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant; null for those that no timestamp can hold."""
    return F.when(is_instant(ms), F.timestamp_millis(_col(ms)))


def floor_millis(ms: Column | str, width_ms: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``width_ms`` (UTC-aligned windows)."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(width_ms))


def millis_to_utc(ms: Column | str) -> Column:
    """Epoch milliseconds to a naive UTC timestamp."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch_utc())


def instant_to_utc(ts: Column | str) -> Column:
    """An instant (``timestamp``) to the naive UTC timestamp of the same moment."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_utc())


def utc_to_millis(ts: Column | str) -> Column:
    """A naive UTC timestamp to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch_utc(), _col(ts))


def json_value(text: Column | str, kind: T.DataType) -> Column:
    """The value of a text that is exactly one JSON value of this type; null for anything else.

    Spark's reader stops after the first value. So the text is read as the only element of an array, and
    that array as one field of an object: the field behind it is only found if the text ended there.
    """
    framed = F.concat(F.lit(f'{{"{_VALUES}":['), _col(text), F.lit(f'],"{_END}":1}}'))
    fields = T.StructType([T.StructField(_VALUES, T.ArrayType(kind)), T.StructField(_END, T.IntegerType())])
    found = F.from_json(framed, fields, {"allowSingleQuotes": "false"})
    # The lambda gives the parsed object a name, so it is parsed once for both uses.
    return F.transform(F.array(found), lambda w: F.when((w[_END] == 1) & (F.size(w[_VALUES]) == 1), w[_VALUES][0]))[0]


def json_object(text: Column | str, schema: T.StructType) -> Column:
    """As ``json_value``, for one JSON object."""
    return json_value(text, schema)


def with_parsed(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` (an expensive parse such as ``from_json``) as column ``name``, evaluated once.

    The column is produced by a one-element ``inline``. Catalyst does not push filters below a
    generator, so later predicates on the parsed fields read the column instead of inlining, and
    re-running, the parse once per use.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
