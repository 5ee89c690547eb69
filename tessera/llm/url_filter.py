"""Allow or block URLs: listed rules first, then a trained model.

Rules name a host and the start of a path.  URLs that no rule covers are
judged by gradient-boosted trees on how the URL is written: its length and
depth, its share of digits, the entropy of its characters, its parameters, and
how often hosts with the same ending were unwanted among labelled URLs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str, str]  # host, start of the path, verdict
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENDINGS = (1, 2, 3)
MOST_RULES = 100_000


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty
    without a scheme."""
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    return (urls.withColumn("host", F.coalesce(F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER), F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))))


def _endings(host: str, counts: Iterable[int] = ENDINGS) -> list[str]:
    labels = host.split(".")
    return [".".join(labels[-n:]) for n in counts]


def with_rule(urls: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, else
    nulls.  A rule holds for its host and all hosts below it, and for paths
    that begin with its own.  At most :data:`MOST_RULES` rules."""
    by_host: dict[str, list[tuple[str, str]]] = {}
    rules = list(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    for host, path, verdict in rules:
        by_host.setdefault(host, []).append((path, verdict))

    @F.pandas_udf("rule string, rule_verdict string")
    def matched(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        out = []
        for host, path in zip(hosts, paths):
            fits = [(h + p, v) for h in _endings(host, range(1, host.count(".") + 2))
                    for p, v in by_host.get(h, ()) if path.startswith(p)]
            out.append(max(fits, key=lambda f: len(f[0]), default=(None, None)))
        return pd.DataFrame(out, columns=["rule", "rule_verdict"], dtype=object)

    return urls.withColumn("_rule", matched("host", "path")).select("*", "_rule.*").drop("_rule")


def features(url: str | None, host: str, rates: Mapping[str, tuple[float, float]]) -> list[float]:
    """Numbers that describe how a URL is written.  ``rates`` has the unwanted
    and all labelled URLs by host ending."""
    url = url or ""
    rest = url.partition("://")[2]
    query = rest.partition("#")[0].partition("?")[2]
    n = len(url) or 1
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(url).values())
    known = []
    for ending in _endings(host):
        bad, seen = rates.get(ending, (0.0, 0.0))
        known += [(bad + 0.5) / (seen + 1.0)]
    return [float(len(url)), float(len(host)), float(rest.partition("?")[0].count("/")), float(host.count(".")),
            sum(map(str.isdigit, url)) / n, entropy, float(len([p for p in query.split("&") if p])), *known]


class UrlModel:
    """Gradient-boosted trees with the statistics of host endings."""

    def __init__(self, trees: GBTClassificationModel | None, rates: Mapping[str, tuple[float, float]]):
        self.trees, self.rates = trees, rates

    def with_unwanted(self, urls: DataFrame) -> DataFrame:
        """Add the BOOLEAN column ``unwanted`` to rows with ``url, host``."""
        if self.trees is None:
            return urls.withColumn("unwanted", F.lit(False))
        scored = self.trees.transform(urls.withColumn("features", _feature_column(self.rates)))
        return scored.withColumn("unwanted", F.col("prediction") == 1.0).drop(
            "features", "rawPrediction", "probability", "prediction")


def _feature_column(rates: Mapping[str, tuple[float, float]]):
    rates = dict(rates)

    @F.pandas_udf("array<double>")
    def described(urls: pd.Series, hosts: pd.Series) -> pd.Series:
        return pd.Series([features(u, h, rates) for u, h in zip(urls, hosts)])
    return array_to_vector(described("url", "host"))


def train(labelled: DataFrame, sample: int = 20_000, trees: int = 10, depth: int = 3) -> UrlModel:
    """Fit the model on ``url, unwanted`` (BOOLEAN).

    Uses the ``sample`` distinct labelled URLs that come first in hash order,
    which also bounds the table of host endings.  Host endings are counted on
    one half and the trees are fitted on the other, so that the trees learn
    how far to trust the counts.  If the sample does not hold both kinds, the
    model calls nothing unwanted.
    """
    rows = (with_parts(labelled.where("url is not null and unwanted is not null").select("url", "unwanted"))
            .groupBy("url", "host").agg(F.max("unwanted").alias("unwanted"))
            .orderBy(F.xxhash64("url"), "url").limit(sample).toPandas())
    if rows["unwanted"].nunique() < 2:
        return UrlModel(None, {})
    counts: dict[str, tuple[float, float]] = {}
    for host, bad in zip(rows["host"][::2], rows["unwanted"][::2]):
        for ending in set(_endings(host)):
            b, n = counts.get(ending, (0.0, 0.0))
            counts[ending] = (b + bad, n + 1.0)
    rows["label"] = rows["unwanted"].astype(float)
    fit = rows.iloc[1::2] if rows["unwanted"].iloc[1::2].nunique() == 2 else rows
    frame = labelled.sparkSession.createDataFrame(fit[["url", "host", "label"]]).repartition(2)
    frame = frame.withColumn("features", _feature_column(counts)).select("features", "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=0, maxBins=32).fit(frame)
    return UrlModel(model, counts)


def judge_urls(urls: DataFrame, rules: Iterable[Rule], model: UrlModel) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``urls``.

    ``verdict`` is ``allow`` or ``block``: the rule's if one fits, else the
    model's.  Null and malformed URLs have an empty host and path, which no
    rule fits and nothing speaks against.  Columns of those names are
    replaced; rows are never dropped.
    """
    urls = urls.drop("host", "path", "rule", "verdict")
    judged = model.with_unwanted(with_rule(with_parts(urls), rules))
    own = F.when(F.col("unwanted") & (F.col("host") != ""), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("rule_verdict", own)).drop("rule_verdict", "unwanted")
