"""Phrases, fingerprints and the filter audit against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from rxwatch.llm import collocations, filter_audit, fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, f string, content int"


def made_rows():
    r = random.Random(3)
    stock = ["new york city hall", "de facto", "the", "of the", "a", "b c", "New\tYork", "x y z, x y", "é ü", "\x01odd \x01odd"]
    texts = ["".join(r.choice(stock) + r.choice([" ", "  ", ". ", "\n", ", "]) for _ in range(r.randint(1, 220))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[7], None, None, "", " \t ", "ONE TWO THREE", "price #1 " * 60, texts[8] + " end of it all",
              " ".join(f"w{k}" for k in range(5000))]
    return [(k, t, (None, "", "en", "fr", "en")[k % 5], "x", k) for k, t in enumerate(texts)]


ROWS = made_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def phrases_by_hand(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k : k + len(p)] == p for k in range(len(q)))
                         for q, b in candidates.items())
            if not inside:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget", [1 << 19, 64])
def test_phrases_equal_brute_force_whether_prefixes_are_split_or_not(docs, budget):
    assert sorted(map(tuple, collocations.collocations(docs, least=5, top=40, budget=budget).collect())) == phrases_by_hand(ROWS, 5, 40)


def test_phrase_scores_stay_exact_beyond_64_bits(spark):
    big = 1 << 50
    a, left, right = spark.sql(f"SELECT {big} a, {big + 3} l, {big + 7} r").first()
    score = spark.sql(f"SELECT (cast({a}L AS decimal(20, 0)) * 2000000) div (cast({left}L AS decimal(20, 0)) + {right}L)").first()[0]
    assert score == 2_000_000 * a // (left + right)


def test_a_phrase_table_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(none).count() == 0
    assert fingerprints.edit_report(none).count() == 0
    assert fingerprints.near_duplicates(none).count() == 0


def shingles(text):
    words = WORD.findall(lowered(text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a and b else float(a == b)


@pytest.mark.parametrize("parts", ["3", "40"])
def test_edited_texts_and_likeness(spark, docs, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = {r["doc_id"]: r for r in fingerprints.edit_report(docs.repartition(4)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(ROWS)
    texts = [r[1] or "" for r in ROWS]
    prints = defaultdict(set)
    for k, text in enumerate(texts):
        after = texts[(k + 1) % len(texts)]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        row = got[k]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row["near_edited"] - alike(text, edited)) < 0.2
        assert abs(row["near_next"] - alike(text, after)) < 0.2
        prints[text].add(row["fingerprint"])
        prints[edited].add(row["edited_fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


def test_a_single_document_is_followed_by_itself(spark):
    row = fingerprints.edit_report(spark.createDataFrame([(None, "abcdefgh")], "doc_id long, text string")).first()
    assert row["edited_sha256"] == hashlib.sha256(b"abcdefab").hexdigest() and row["near_next"] == 1.0


def test_banded_groups_equal_all_pairs(spark):
    r = random.Random(5)
    base = [[f"w{r.randint(0, 4000)}" for _ in range(120)] for _ in range(12)]
    texts = [" ".join(b) for b in base] + [" ".join([*b[:-k], *["new"] * k]) for b in base[:5] for k in (1, 3, 6)]
    texts += [texts[0], texts[0], texts[1].upper(), None, "", "two words", "two words"]
    rows = list(enumerate(texts))
    group = {k: k for k, _ in rows}
    for a, x in rows:
        for b, y in rows[:a]:
            if (x or "") == (y or "") or alike(x, y) >= 0.75 and shingles(x):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = fingerprints.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, got.collect())) == group


LABELS = [(k, int(k % 3 == 0), int(k % 4 == 0)) for k in range(0, 60, 2)] + [(0, 0, 0), (500, 1, 1)]


def audit_by_hand(rows, labels):
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id}
        parts[lang or ""].append((doc_id, {k for k, failed in fails.items() if failed}))
    out, shares = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                earlier = set(order[: step - 1])
                gone = [d for d, f in docs if name in f and not f & earlier]
                shares[part, name] += len(gone)
                out[part, order, step] = (sum(not f & (earlier | {name}) for _, f in docs), len(gone), sum(name in f and bool(f & earlier) for _, f in docs),
                                          sum(f == {name} for _, f in docs), sum(d in good for d in gone), sum(d in toxic for d in gone))
    return {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_filter_audit_equals_brute_force(spark, docs):
    rows = filter_audit.audit(docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:10] for r in rows} == audit_by_hand(ROWS, LABELS)
    assert len(rows) == 600 * len({r[2] or "" for r in ROWS})


def test_filter_audit_of_repeated_and_missing_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (1, "a", "x"), (1, "a", "x"), (2, "a", "x")], "doc_id long, text string, lang string")
    first = {r["part"]: r["removed"] for r in filter_audit.audit(docs, labels).filter("filter_order = 'EABCD' AND step = 1").collect()}
    assert first == {"": 0, "x": 1}
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
