"""Filtering URLs: explicit rules first, boosted trees on lexical features for the rest.

A rule is a host and the start of a path, such as ``example.org/es/``; it holds for the host and
all its subdomains, and the longest rule that fits wins. Other URLs are judged by gradient-boosted
trees that only see how a URL is written: lengths, depth, digits, entropy, parameters, and how
often labelled URLs with the same host suffix were blocked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAINING_ROWS = 20_000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEXICAL = ("url_length", "host_length", "labels", "hyphens", "depth", "parameters", "digit_ratio", "entropy")
SUFFIXES = ("suffix_2", "suffix_3")


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` with host and path; both are empty for a null url or one without ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.substring("url", start + 3, F.length("url"))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), LETTERS, LETTERS.lower())
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits a row's host and path, or null."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        found.insert(0, F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


@F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in LEXICAL]))
def _lexical(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.DataFrame:
    def entropy(text: str) -> float:
        return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())

    url = url.fillna("")
    length = url.str.len()
    values = (
        length,
        host.str.len(),
        host.str.count(r"\.") + 1,
        host.str.count("-"),
        path.str.count("/"),
        url.str.count(r"[?&][^=&#]+="),
        url.str.count("[0-9]") / length.clip(lower=1),
        host.map(entropy),
    )
    return pd.DataFrame({name: v.astype("float64") for name, v in zip(LEXICAL, values)})


def _with_suffixes(urls: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    suffixes = {f"suffix_{n}": F.array_join(F.slice(F.concat(F.array_repeat(F.lit(""), n), labels), -n, n), ".") for n in (2, 3)}
    return split_url(urls).withColumns(suffixes)


def _features(urls: DataFrame) -> DataFrame:
    return _with_suffixes(urls).withColumn("lexical", _lexical("url", "host", "path")).select("*", "lexical.*").drop("lexical")


def _suffix_counts(labelled: DataFrame) -> dict[str, DataFrame]:
    """For each kind of host suffix, how many labelled URLs have it and how many of them are blocked."""
    rows = _with_suffixes(labelled)
    return {name: rows.groupBy(name).agg(F.sum("blocked").alias("_blocked"), F.count("*").alias("_all")) for name in SUFFIXES}


def _suffix_rates(rows: DataFrame, counts: dict[str, DataFrame], own_blocked: Column | int = 0, own_all: Column | int = 0) -> DataFrame:
    """Blocked share of the labelled URLs with the same host suffix, drawn towards one half.

    ``own_blocked`` and ``own_all`` count the row's own labels where it has some; they are left out.
    """
    for name, known in counts.items():
        blocked, every = F.coalesce("_blocked", F.lit(0)) - own_blocked, F.coalesce("_all", F.lit(0)) - own_all
        rows = rows.join(known, name, "left").withColumn(f"{name}_rate", (blocked + 0.5) / (every + 1)).drop("_blocked", "_all")
    return rows


def judge_urls(pages: DataFrame, rules: Mapping[str, str], labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """A verdict for every page: the rule's where one fits, else the model's.

    ``rules`` maps rules to ``allow`` or ``block``. ``labelled`` has url and blocked (0 or 1). All of
    its rows count for the host suffixes; at most ``training_rows`` different URLs, picked by a hash,
    train the trees, each with the label that most of its rows have.

    Returns page_id, host, path, rule, verdict and blocked_probability. Null urls have an empty
    host and are judged like others; rows without a label are not used; page ids may be null or
    repeated. Without URLs of both kinds to train on there is no model and what no rule blocks
    is allowed. Other columns are ignored.
    """
    labelled = labelled.select("url", F.col("blocked").cast("int").alias("blocked")).dropna()
    distinct = labelled.groupBy("url").agg(F.sum("blocked").alias("own_blocked"), F.count("*").alias("own_all"))
    sample = distinct.orderBy(F.xxhash64("url"), "url").limit(training_rows)
    known = _features(sample.withColumn("blocked", (2 * F.col("own_blocked") > F.col("own_all")).cast("int"))).cache()
    rows = _features(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    verdict = F.element_at(F.create_map(*[F.lit(x) for item in rules.items() for x in item]), F.col("rule")) if rules else F.lit(None)
    if known.select("blocked").distinct().count() < 2:
        scored = rows.withColumn("blocked_probability", F.lit(0.0))
    else:
        assembler = VectorAssembler(inputCols=[*LEXICAL, *(f"{s}_rate" for s in SUFFIXES)], outputCol="features")
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7)
        counts = _suffix_counts(labelled)
        model = trees.fit(assembler.transform(_suffix_rates(known, counts, F.col("own_blocked"), F.col("own_all"))))
        scored = model.transform(assembler.transform(_suffix_rates(rows, counts)))
        scored = scored.withColumn("blocked_probability", vector_to_array("probability")[1])
    guess = F.when(F.col("blocked_probability") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(verdict, guess).alias("verdict"), "blocked_probability")
