"""Benchmark decontamination by pigeonhole edit matching.

Texts are compared as runs of letters and digits in lower case, one space
between them. A test item may appear with up to ``BUDGET`` edits per character;
cut into one piece more than the edits allowed, at least one piece must then
appear unchanged. All pieces are searched at once in every whole document, and
around each piece found Myers' bit-parallel algorithm computes the edit distance
of the item to the best-fitting passage.

Items are matched in blocks of ``BLOCK_ITEMS``: the benchmark is the query set
and every document is read against each block, so neither side has a size limit.
An item with fewer than ``LEAST_CHARS`` comparable characters counts only where it
stands unchanged as whole words: edits would make it match by chance. Null and empty
documents match nothing, and items without letters or digits are in no document.
Equal items are each reported, repeated documents too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxwatch.llm.row_keys import keyed_rows

BUDGET = 0.05
LEAST_CHARS = 40
BLOCK_ITEMS = 20_000
WORDS = re.compile(r"[^\W_]+")
LEAKS = "doc_id long, item_id long, distance int, passage_end long"


def comparable(text: str) -> str:
    return " ".join(WORDS.findall(text.lower()))


def pieces_of(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of near equal length with their starts."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class Pattern:
    """An item prepared for Myers' algorithm; Python's integers are the bit vectors."""

    def __init__(self, item: str):
        self.size = len(item)
        self.last = 1 << (self.size - 1)
        self.full = (1 << self.size) - 1
        self.at: dict[str, int] = {}
        for i, c in enumerate(item):
            self.at[c] = self.at.get(c, 0) | 1 << i

    def best_in(self, text: str) -> tuple[int, int]:
        """Least edit distance of the item to any substring of ``text``, and where the first such one ends."""
        plus, minus, distance, best = self.full, 0, self.size, (self.size, 0)
        for end, c in enumerate(text, 1):
            equal = self.at.get(c, 0)
            vertical = equal | minus
            equal |= (((equal & plus) + plus) ^ plus)
            up = minus | ~(equal | plus) & self.full
            down = plus & equal
            if up & self.last:
                distance += 1
            elif down & self.last:
                distance -= 1
            up, down = up << 1 & self.full, down << 1 & self.full
            plus, minus = down | ~(vertical | up) & self.full, up & vertical
            if distance < best[0]:
                best = distance, end
        return best


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], budget: float):
        self.items, self.patterns = [], {}
        where: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = comparable(text)
            if not item:
                continue
            # Texts are searched with a space at both ends, so a short item's own spaces are word borders.
            item, errors = (item, int(budget * len(item))) if len(item) >= LEAST_CHARS else (f" {item} ", 0)
            for start, piece in pieces_of(item, errors):
                where.setdefault(piece, []).append((len(self.items), start))
            self.items.append((item_id, item, errors))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in where.items():
            self.pieces.add_word(piece, (len(piece), uses))
        if where:
            self.pieces.make_automaton()

    def leaks(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, distance, end in the comparable text) of every item found, at its best passage."""
        if not self.items or not text:
            return []
        body = f" {comparable(text)} "
        spans: dict[int, list[list[int]]] = {}
        for end, (size, uses) in self.pieces.iter(body):
            for k, start in uses:
                errors = self.items[k][2]
                low = end + 1 - size - start - errors
                high = low + len(self.items[k][1]) + 2 * errors
                own = spans.setdefault(k, [])
                if own and low <= own[-1][1] and low >= own[-1][0]:
                    own[-1][1] = max(own[-1][1], high)
                else:
                    own.append([low, high])
        found = []
        for k, own in spans.items():
            item_id, item, errors = self.items[k]
            if (at := body.find(item)) >= 0:
                found.append((item_id, 0, at + len(item.rstrip()) - 1))
                continue
            pattern = self.patterns.setdefault(k, None) or Pattern(item)
            self.patterns[k] = pattern
            best = min((d, max(0, low) + end) for low, high in own
                       for d, end in (pattern.best_in(body[max(0, low):max(0, high)]),))
            if best[0] <= errors:
                found.append((item_id, best[0], min(best[1] - 1, len(body) - 2)))
        return found


def leaked_passages(docs: DataFrame, benchmark: DataFrame, budget: float = BUDGET,
                    block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row per document and test item it contains: distance in edits and where the passage ends."""
    items = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    blocks = max(1, -(-items.count() // block_items))
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    found = []
    for block in range(blocks):
        # A block is a bounded set of queries; it travels to the tasks with the function.
        own = [(r["item_id"], r["text"]) for r in items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toLocalIterator()]

        def search(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            index = ItemSearch(own, budget)
            for batch in batches:
                rows = [(doc.as_py(), *leak) for doc, text in zip(*batch.columns, strict=True)
                        for leak in index.leaks(text.as_py())]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)],
                    names=["doc_id", "item_id", "distance", "passage_end"])

        found.append(texts.mapInArrow(search, LEAKS))
    return reduce(DataFrame.unionByName, found)


def clean_documents(docs: DataFrame, benchmark: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The rows of ``docs`` that contain no test item, with their columns unchanged; each row is judged by its own text."""
    rows = keyed_rows(docs)
    leaks = leaked_passages(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark, budget)
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")
