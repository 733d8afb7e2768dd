"""URL filter: allow and block rules on host and path, and boosted trees for the URLs no rule decides.

The trees see lexical features only (lengths, path depth, digit ratio, character
entropy, parameter count) and how often URLs with the same host suffix were
blocked among labelled URLs. Suffix statistics come from one half of the
training sample and the trees are fitted on the other, so a label never helps to
predict itself.

Null URLs and URLs without ``://`` have an empty host and path; no rule fits
them and the trees judge them by their features like any other. Repeated rows
are judged alike. With labelled URLs of fewer than two classes there is nothing
to learn, and undecided URLs get the only class seen, or are allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxwatch.llm.words import count_of, let

ALLOW, BLOCK = "allow", "block"
FEATURES = ("url_length", "host_length", "path_length", "path_depth", "host_labels", "digit_ratio", "hyphens",
            "entropy", "parameters", "top_blocked", "top_seen", "site_blocked", "site_seen")
#: At most about this many labelled URLs, chosen by hash, train the model.
SAMPLE_ROWS = 20_000
PRIOR_ROWS = 20.0
MAX_SUFFIXES = 2 * SAMPLE_ROWS


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for null and for URLs without ``://``."""
    full = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.contains(full, F.lit("://")), F.regexp_extract(full, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumns({"host": F.translate(host, upper, lower), "path": path})


def longest_rule(rules: list[Rule]) -> Column:
    """The text and verdict of the longest rule that fits ``host`` and ``path``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith(
            "path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of a non-null text's characters, in bits."""
    def bits(t: Column) -> Column:
        share = lambda c: (F.length(t) - F.length(F.replace(t, c, F.lit("")))) / F.length(t)
        return F.aggregate(F.array_distinct(F.split(t, "")), F.lit(0.0),
                           lambda acc, c: acc - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))

    return F.when(text == "", 0.0).otherwise(let(text, bits))


def with_lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features and the host's suffixes of one (``top``) and two (``site``) labels."""
    full = F.coalesce(F.col(url), F.lit(""))
    query = F.regexp_extract(full, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(full).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "path_depth": count_of(F.col("path"), "/").cast("double"),
        "host_labels": (count_of(F.col("host"), ".") + 1).cast("double"),
        "digit_ratio": count_of(full, "0123456789") / F.greatest(F.length(full), F.lit(1)),
        "hyphens": count_of(F.col("host"), "-").cast("double"),
        "entropy": entropy(full),
        "parameters": F.when(query == "", 0.0).otherwise((count_of(query, "&") + 1).cast("double")),
        "top": F.substring_index("host", ".", -1),
        "site": F.substring_index("host", ".", -2)})


class UrlClassifier:
    """Boosted trees and suffix statistics fitted on labelled URLs."""

    def __init__(self, model, suffixes: DataFrame, share: float):
        self.model, self.suffixes, self.share = model, suffixes, share

    @classmethod
    def fit(cls, labelled: DataFrame, url: str = "url", sample_rows: int = SAMPLE_ROWS,
            trees: int = 12, depth: int = 4, seed: int = 7) -> UrlClassifier:
        """Learn from rows with ``host``, ``path`` and ``blocked`` (boolean); at most about ``sample_rows`` of them."""
        total = labelled.count()
        slot = F.pmod(F.xxhash64(F.col(url), F.lit(seed)), F.lit(1_000_000))
        chosen = labelled.filter(slot < int(1_000_000 * min(1.0, sample_rows / max(total, 1))))
        rows = (with_lexical_features(chosen, url).withColumn("label", F.col("blocked").cast("double"))
                .withColumn("half", F.pmod(F.xxhash64("host", F.col(url), F.lit(seed + 1)), F.lit(2))).cache())
        classes, share = rows.agg(F.count_distinct("label"), F.avg("label")).first()
        share = share or 0.0
        seen = (rows.filter("half = 0").select("label", F.explode(F.array("top", "site")).alias("suffix"))
                .groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).cast("double").alias("seen")))
        # One row per suffix of a bounded sample: two suffixes for each of its URLs at most.
        suffixes = rows.sparkSession.createDataFrame(seen.limit(MAX_SUFFIXES).collect(), seen.schema)
        fitted = cls(None, suffixes, share)
        if classes == 2:
            train = fitted._vectors(rows.filter("half = 1")).select("features", "label").cache()
            if train.select("label").distinct().count() == 2:
                fitted.model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, maxBins=32).fit(train)
            train.unpersist()
        rows.unpersist()
        return fitted

    def _vectors(self, featured: DataFrame) -> DataFrame:
        for name in ("top", "site"):
            stats = self.suffixes.select(
                F.col("suffix").alias(name), F.log1p("seen").alias(f"{name}_seen"),
                ((F.col("blocked") + PRIOR_ROWS * self.share) / (F.col("seen") + PRIOR_ROWS)).alias(f"{name}_blocked"))
            featured = featured.join(F.broadcast(stats), name, "left")
        featured = featured.fillna({"top_blocked": self.share, "site_blocked": self.share, "top_seen": 0.0,
                                    "site_seen": 0.0})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)

    def judge(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """``urls`` (with ``host`` and ``path``) plus ``block_score``, the probability of being blocked."""
        if self.model is None:
            return urls.withColumn("block_score", F.lit(self.share))
        from pyspark.ml.functions import vector_to_array

        scored = self.model.transform(self._vectors(with_lexical_features(urls, url)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_score"))


def url_verdicts(urls: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    The URLs that a rule decides are the labelled ones; the trees learn from
    them and decide the rest. ``rules`` is a hand-kept list, evaluated as one
    expression.
    """
    found = (with_host_and_path(urls, url).withColumn("_found", longest_rule(rules))
             .withColumns({"rule": F.col("_found.rule"), "_ruled": F.col("_found.verdict")}).drop("_found"))
    labelled = found.filter("_ruled IS NOT NULL").select(url, "host", "path", (F.col("_ruled") == BLOCK).alias("blocked"))
    judged = UrlClassifier.fit(labelled, url).judge(found, url)
    learned = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("_ruled", learned)).drop("_ruled")
