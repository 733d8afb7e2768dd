"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a junk level: the strictest rung of ``RUNGS`` that any of
its ratios (symbols, repeated lines, repeated phrases, shouting) exceeds. A
stratum (by default a language) may reject from any level that is safe: the
levels are tested from the loosest to the strictest, each with an exact
binomial test of "more than ``max_false_rejection`` of good documents would be
rejected", and testing stops at the first level that cannot be certified. That
order needs no correction between levels; the error probability is divided by
the number of strata (Bonferroni), so with probability ``1 - error`` no stratum
rejects more than ``max_false_rejection`` of its good documents by these rules.

Of the safe levels, the cutoff is the highest that still rejects all labelled
junk that any of them rejects, so no good document goes without a gain. The
tests read good documents only and this choice junk only, so it rests on labels
of its own and all good ones serve the tests.

Null and empty texts have no words and fail the base rule. A stratum without
enough labelled good documents certifies nothing, and only the base rule holds
there; a null stratum is a stratum of its own. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxwatch.functions.stats import regularized_beta
from rxwatch.llm.words import GAP_CHARS, count_of, let, words_of
from rxwatch.session import work_path

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Ratios above which a document reaches level 1, 2, ... of that rule.
RUNGS = {
    "symbols_per_word": (0.1, 0.2, 0.3, 0.5, 0.8, 1.2),
    "dup_line_share": (0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
    "repeat_word_share": (0.2, 0.25, 0.3, 0.35, 0.4, 0.45),
    "upper_share": (0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
}
LEVELS = 6
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05
MAX_STRATA = 10_000


def repeated_words(words: Column) -> Column:
    """Words covered by a three-word window that occurs twice or more in the text."""

    def covered(starts: Column) -> Column:
        step = lambda acc, i: F.struct((i + 3).alias("end"),
                                       (acc["n"] + i + 3 - F.greatest(i, acc["end"])).alias("n"))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, start, step, lambda acc: acc["n"])

    def repeats(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        twice = let(ranked, lambda s: F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)))
        return covered(F.array_sort(F.transform(twice, lambda x: x["i"])))

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                              lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeats(h)))
        return F.when(F.size(w) < 4, 0).otherwise(found)

    return let(words, count)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts the rules use: words, word characters, symbols, repeated lines and phrases.

    A repeated line has a word and equals an earlier line of the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(GAP_CHARS)) != "")
    found = let(words_of(F.col(text)), lambda w: F.struct(F.size(w).alias("words"), repeated_words(w).alias("repeat")))
    line = let(lines, lambda a: F.struct(F.size(a).alias("all"), F.size(F.array_distinct(a)).alias("distinct")))
    return (docs.withColumns({"_words": found, "_lines": line})
            .withColumns({
                "n_words": F.col("_words.words").cast("long"),
                "word_chars": F.length(F.translate(body, GAP_CHARS, "")).cast("long"),
                "n_symbols": count_of(body, SYMBOLS).cast("long"),
                "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("long"),
                "n_repeat_words": F.col("_words.repeat").cast("long"),
                "n_lines": F.col("_lines.all").cast("long"),
                "n_upper": count_of(body, UPPER).cast("long")})
            .drop("_words", "_lines"))


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def junk_level() -> Column:
    """The highest rung that any ratio of a measured document exceeds; 0 if none."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    ratios = {"symbols_per_word": per("n_symbols", "n_words"), "dup_line_share": per("n_dup_lines", "n_lines"),
              "repeat_word_share": per("n_repeat_words", "n_words"), "upper_share": per("n_upper", "word_chars")}
    return F.greatest(*(sum((ratios[rule] > c).cast("int") for c in cuts) for rule, cuts in RUNGS.items()))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k < n, by the regularised incomplete beta function."""
    return regularized_beta(F.lit(1 - p), n - k, k + 1)


def certified_levels(holdout: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                     error: float = ERROR) -> DataFrame:
    """Per stratum, the lowest junk level from which rejection is certified.

    ``holdout`` has the columns ``stratum``, ``level`` and ``good`` (boolean)
    of labelled documents that pass the base rule. Strata for which not even
    the loosest level can be certified are absent.
    """
    good = holdout.filter("good")
    above = [F.sum((F.col("level") >= lv).cast("long")).alias(f"k{lv}") for lv in range(1, LEVELS + 1)]
    counts = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *above)
    strata = max(counts.count(), 1)
    tail = lambda lv: F.when(F.col(f"k{lv}") < F.col("n"),
                             binomial_tail(F.col(f"k{lv}"), F.col("n"), max_false_rejection)).otherwise(1.0)
    safe, lowest = F.lit(True), F.lit(None).cast("int")
    for lv in range(LEVELS, 0, -1):
        safe = safe & (tail(lv) <= error / strata)
        lowest = F.when(safe, F.lit(lv)).otherwise(lowest)
    return counts.select("stratum", lowest.alias("cutoff"), "n").filter(F.col("cutoff").isNotNull())


def chosen_cutoffs(holdout: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error: float = ERROR) -> DataFrame:
    """Per certified stratum, the highest level that rejects the same junk of ``holdout`` as the lowest certified one."""
    junk = holdout.filter("NOT good").groupBy("stratum").agg(F.collect_set("level").alias("junk"))
    rejected = F.filter("junk", lambda level: level >= F.col("cutoff"))
    return (certified_levels(holdout, max_false_rejection, error).join(junk, "stratum", "left")
            .select("stratum", F.coalesce(F.array_min(rejected), F.lit(LEVELS)).alias("cutoff"), "n"))


def with_verdicts(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measured documents with ``junk_level``, ``base_failed`` and ``kept``.

    The cutoffs are fitted parameters, one small row per certified stratum;
    they are sent to all executors only after their number has been checked.
    """
    rows = cutoffs.select("stratum", "cutoff").limit(MAX_STRATA + 1).collect()
    if len(rows) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} certified strata; choose a coarser stratum than {stratum!r}")
    fitted = measures.sparkSession.createDataFrame(rows, "_stratum string, _cutoff int")
    key = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    return (measures.withColumns({"junk_level": junk_level(), "base_failed": base_failed()})
            .join(F.broadcast(fitted), key == F.col("_stratum"), "left")
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(F.col("junk_level") < F.col("_cutoff"), F.lit(True)))
            .drop("_stratum", "_cutoff"))


def fit_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """Chosen cutoffs from measured documents and ``labels`` (doc_id, quality; 1 is good, null is no label)."""
    judged = (measures.filter(~base_failed())
              .select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                      junk_level().alias("level")))
    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return chosen_cutoffs(judged.join(known, "doc_id"), **limits)


def good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    Rows are written with their counts once, as both the cutoffs and the verdicts need these.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "measured-documents")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "doc_id", stratum, "text")
    measured(keyed).drop("text").write.parquet(path)
    measures = spark.read.parquet(path)
    cutoffs = fit_cutoffs(measures.drop("_row"), labels, stratum)
    return with_verdicts(measures, cutoffs, stratum).filter("kept").select("_row.*")
