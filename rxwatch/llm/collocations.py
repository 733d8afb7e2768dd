"""Phrases whose words keep company, from suffix subtrees built apart for groups of prefixes.

The counts of all phrases up to four words are the node totals of the corpus's
suffix tree cut at that depth. The tree never exists as a whole:

1. Pairs of neighbouring words are counted by hash. Only a suffix that starts with a
   pair found often enough can hold a frequent phrase; a filter of fixed size keeps
   these pairs. Hashes that meet by chance let a suffix through, never hold one back.
2. Two-word prefixes are dealt to groups of at most ``budget`` suffixes on average. A
   prefix that would fill a good part of a group by itself is spread over all groups.
3. Each group builds the subtrees of its prefixes from its suffixes, which stop where
   the next pair is rare, and reads a phrase's count off the leaves below it.

A phrase never crosses punctuation or a line break. Null texts count as empty, a
null language as ``und``. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxwatch.session import work_path

DEPTH = 4
#: Suffixes in a group of prefixes.
BUDGET = 1 << 19
#: Different strings, or hashes, that a task gathers before it passes them on.
GATHERED = 1 << 19
GATHERED_PAIRS = 1 << 22
#: Bits of the filters of frequent and of heavy pairs, whatever the corpus.
FILTER_BITS, HEAVY_BITS = 1 << 27, 1 << 22
#: Hashes of pairs that one task counts together.
SLICE_PAIRS = 1 << 20
BREAK = b"\n"
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case, separators as line breaks, tabs as spaces.
NORMAL = bytes.maketrans(bytes(range(65, 91)) + SEPARATORS + b"\t", bytes(range(97, 123)) + BREAK * len(SEPARATORS) + b" ")
MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    """Words in order, with ``BREAK`` where a piece ends."""
    data = text.encode("utf-8", "surrogatepass").translate(NORMAL) if text else b""
    return [t for t in data.replace(BREAK, b" \n ").split(b" ") if t]


def pair_hashes(words: list[bytes], lang: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each two neighbouring tokens, and whether both are words."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    word = np.fromiter(map(BREAK.__ne__, words), bool, len(words))
    pairs = (hashes[:-1] ^ np.uint64(xxh64_intdigest(lang))) * MIX
    pairs = ((pairs ^ (pairs >> np.uint64(32))) + hashes[1:]) * MIX
    return pairs ^ (pairs >> np.uint64(29)), word[:-1] & word[1:]


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, f) of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                counts.pop(BREAK, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                     pa.array(counts.values(), pa.int64())], names=["lang", "phrase", "f"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                found[lang].update(tokens(text.as_py()))
            if sum(map(len, found.values())) > GATHERED:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def pair_filters(docs: DataFrame, n_words: int, least: int, heavy: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bits of pairs found ``least`` and ``heavy`` times or more, and how many pairs of words the first kind covers."""
    slices = 1 << max(6, (n_words // SLICE_PAIRS).bit_length())
    shift = np.uint64(64 - slices.bit_length() + 1)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0

        def rows() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            cut = np.searchsorted(pairs >> shift, np.arange(slices + 1, dtype=np.uint64))
            low = pairs.astype(np.uint32)
            full = np.flatnonzero(np.diff(cut))
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), *(pa.array([x[cut[k] : cut[k + 1]].tobytes() for k in full], pa.binary())
                                               for x in (low, counts.astype(np.uint32)))], names=["slice", "pairs", "counts"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                words = tokens(text.as_py())
                if len(words) > 1:
                    pairs, whole = pair_hashes(words, lang)
                    found.append(pairs[whole])
                    n += len(found[-1])
                if n > GATHERED_PAIRS:
                    yield rows()
                    found, n = [], 0
        yield rows()

    def count(rows: pa.Table) -> pa.Table:
        pairs, counts = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint32) for c in ("pairs", "counts"))
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        pairs, counts = pairs[starts], np.add.reduceat(counts, starts)
        bits = []
        for size, threshold in ((FILTER_BITS // slices, least), (HEAVY_BITS // slices, heavy)):
            section = np.zeros(max(8, size), np.uint8)
            section[pairs[counts >= threshold] % np.uint32(len(section))] = 1
            bits.append(np.packbits(section).tobytes())
        return pa.table({"slice": rows.column("slice")[:1], "often": pa.array([bits[0]], pa.binary()), "heavy": pa.array([bits[1]], pa.binary()),
                         "n": pa.array([int(counts[counts >= least].sum())], pa.int64())})

    gathered = docs.mapInArrow(gather, "slice int, pairs binary, counts binary")
    sections = gathered.groupBy("slice").applyInArrow(count, "slice int, often binary, heavy binary, n long").collect()
    out = [np.zeros((slices, max(1, size // slices // 8)), np.uint8) for size in (FILTER_BITS, HEAVY_BITS)]
    for row in sections:
        for bits, name in zip(out, ("often", "heavy"), strict=True):
            bits[row["slice"]] = np.frombuffer(row[name], np.uint8)
    return *out, sum(row["n"] for row in sections)


def marked(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether each pair's bit is set."""
    slices, width = bits.shape
    at = pairs.astype(np.uint32) % np.uint32(8 * width)
    row = (pairs >> np.uint64(64 - slices.bit_length() + 1)).astype(np.int64)
    return (bits[row, at >> np.uint32(3)] >> (np.uint8(7) - (at & np.uint32(7)).astype(np.uint8))) & 1 == 1


def suffixes(docs: DataFrame, often: np.ndarray, heavy: np.ndarray, groups: int) -> DataFrame:
    """(part, lang, suffix, n, shared): counted suffixes of two to ``DEPTH`` words, dealt to groups by their first two.

    ``shared`` marks suffixes of a heavy prefix, which are dealt by all their words.
    """
    filters = docs.sparkSession.sparkContext.broadcast((often, heavy))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, heavy = filters.value
        found: dict[tuple[str, bool], Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, shared), counts in found.items():
                keys = counts if shared else (b" ".join(s.split(b" ", 2)[:2]) for s in counts)
                part = np.fromiter(map(partial(xxh64_intdigest, seed=len(lang)), keys), np.uint64, len(counts)) % np.uint64(groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                     pa.array(counts.values(), pa.int64()), pa.array([shared] * len(counts))], names=["part", "lang", "suffix", "n", "shared"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                words = tokens(text.as_py())
                if len(words) < 2:
                    continue
                pairs, whole = pair_hashes(words, lang)
                go = np.concatenate([whole & marked(often, pairs), np.zeros(DEPTH, bool)])
                length = np.ones(len(pairs), np.int64)
                on = np.ones(len(pairs), bool)
                for k in range(DEPTH - 1):
                    on &= go[k : k + len(pairs)]
                    length += on
                spread = marked(heavy, pairs)
                for shared in (False, True):
                    at = np.flatnonzero((length > 1) & (spread == shared))
                    if len(at):
                        found[lang, shared].update([b" ".join(words[i:j]) for i, j in zip(at.tolist(), (at + length[at]).tolist(), strict=True)])
            if sum(map(len, found.values())) > GATHERED:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(read, "part int, lang string, suffix string, n long, shared boolean")


def subtree_totals(rows: pa.Table, least: int) -> pa.Table:
    """Node totals of the subtrees of one group, each the sum of the leaves below it; rare ones only where other groups add to them."""
    leaves: dict[tuple[str, bool], Counter] = defaultdict(Counter)
    for lang, suffix, n, shared in zip(*(rows.column(c).to_pylist() for c in ("lang", "suffix", "n", "shared")), strict=True):
        leaves[lang, shared][suffix] += n
    out = []
    for (lang, shared), totals in leaves.items():
        levels = [Counter() for _ in range(DEPTH + 1)]
        for suffix, n in totals.items():
            levels[suffix.count(" ") + 1][suffix] = n
        for depth in range(DEPTH, 1, -1):
            if depth > 2:
                for node, n in levels[depth].items():
                    levels[depth - 1][node[: node.rfind(" ")]] += n
            out += [(lang, node, n) for node, n in levels[depth].items() if shared or n >= least]
    langs, nodes, counts = zip(*out, strict=True) if out else ([], [], [])
    return pa.table({"lang": pa.array(langs, pa.string()), "phrase": pa.array(nodes, pa.string()), "f": pa.array(counts, pa.int64())})


def phrase_counts(docs: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """(lang, phrase, f) of all phrases of one to ``DEPTH`` words found ``least`` times or more; ``words`` has the word counts."""
    n_words = words.agg(F.sum("f")).first()[0] or 0
    often, heavy, n_suffixes = pair_filters(docs, n_words, least, max(least, budget // 8))
    groups = 1 + 2 * n_suffixes // budget
    totals = suffixes(docs, often, heavy, groups).groupBy("part").applyInArrow(
        lambda rows: subtree_totals(rows, least), "lang string, phrase string, f long")
    return totals.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).unionByName(words).filter(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how much their parts keep to each other.

    A phrase's score is 2,000,000 a / (l + r) for its weakest cut into parts found l and r times.
    Phrases that mostly occur inside one longer phrase are left out.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = written(word_counts(texts), "word-counts")
    counts = written(phrase_counts(texts, words, least, budget), "phrase-counts")
    size = F.size(F.split("phrase", " "))
    phrases = counts.filter(size > 1).select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    joined: Callable = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    n = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", F.inline(F.transform(
        F.sequence(F.lit(1), n - 1), lambda k: F.struct(k.alias("k"), joined(F.lit(1), k).alias("head"), joined(k + 1, n - k).alias("tail")))))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).withColumn(
        "score", F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.filter(n > 2).select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), n - 1), lambda k: F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: joined(i, k))))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(around, ["lang", "phrase"], "left").filter("longer IS NULL OR 100 * longer < 80 * a")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    rows = kept.select("lang", "phrase", "a", "cut.*").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("place") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
