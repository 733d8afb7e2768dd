"""Corpus operators against brute force and exact round trips, on small rows made up for the tests.

``ROWS`` has nulls, empty and blank texts, a long text, exact and near copies and
a column whose name clashes with what operators add.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxwatch.llm import (decontamination, main_text, ngram_join, packing, quality_rules, repeated_spans, resharding,
                         token_files, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_text(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(n))


def made_rows():
    base = [made_text(k, 80) for k in range(12)]
    near = [" ".join([*b.split()[:-2], "other", "end"]) for b in base[:4]]
    passage = made_text(99, 60)
    texts = [*base, *near, base[0], base[0], None, "", " \n\t ", "one two", "one two", base[5] + "\n" + passage,
             base[6].upper() + "\n" + passage, made_text(50, 6000), "na " * 300]
    return [(k, t, None if k % 7 == 0 else "en", "hot" if k % 3 else None, None if t is None else len(t)) for k, t in enumerate(texts)]


ROWS = made_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {r[0]: shingle_set(r[1]) for r in ROWS}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert ngram_join.near_duplicates(none).count() == 0
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_filters_judge_rows_without_an_id_or_with_a_repeated_one(spark):
    a, b, c, d = (made_text(k, 80) for k in range(200, 204))
    rows = [(None, a), (None, a), (None, b), (9, b), (7, b), (5, c), (5, c), (5, d), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert found(ngram_join.one_of_each(docs)) == sorted([(None, a), (7, b), (5, c), (5, d), (None, None), (None, "")], key=str)
    benchmark = spark.createDataFrame([(1, a), (2, c)], "item_id long, text string")
    assert found(decontamination.clean_documents(docs, benchmark)) == sorted((r for r in rows if r[1] not in (a, c)), key=str)


@pytest.mark.parametrize("stretches", [2048, 1])
def test_repeated_strings_match_a_plain_scan(docs, none, stretches, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD_STRETCHES", stretches)
    seen, want = set(), {}
    for doc_id, text, *_ in ROWS:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
        want[doc_id] = len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_spans.removal_report(docs).collect()}
    assert found == want
    assert repeated_spans.removal_report(none).count() == 0


def test_wide_anchors_divide_the_stretches_of_a_common_one():
    texts = [made_text(k, 30) + " the same forty letters in all of them " + made_text(k + 500, 30) for k in range(60)]
    found = [(k, int(s), int(r), int(a)) for k, text in enumerate(texts)
             for a, _, s, r in zip(*repeated_spans.stretches(repeated_spans.as_bytes(text)), strict=True)]
    common = max({a for *_, a in found}, key=[a for *_, a in found].count)
    own = {k: [{"start": s, "run": r, "anchor": 0, "common": True}] for k, s, r, a in found if a == common}
    assert len(own) > 5
    batch = pa.RecordBatch.from_pydict({"doc_id": list(own), "text": [texts[k] for k in own], "own": list(own.values())})
    parts = pa.Table.from_batches(repeated_spans.cut(iter([batch])))
    assert sum(parts["run"].to_pylist()) == sum(o["run"] for [o] in own.values())
    assert len(set(parts["anchor"].to_pylist())) == parts.num_rows


def test_each_repeat_between_shards_is_found_once(spark):
    text = made_text(7, 60).encode()[:repeated_spans.LENGTH]
    dealt = spark.createDataFrame([(5, k, 5, k, 0, 1, text) for k in range(5)],
                                  "bucket long, piece long, anchor long, doc_id long, start long, run int, bytes binary")
    assert sorted(map(tuple, repeated_spans.across_shards(dealt).collect())) == [(k, 0, repeated_spans.LENGTH) for k in range(1, 5)]


def test_copies_within_a_batch_spare_the_first_and_repeated_rows():
    ids, start = np.array([1, 1, 1, 2, 3]), np.array([0, 0, 50, 0, 0])
    content = np.array([7, 7, 7, 7, 8], np.uint64)
    assert repeated_spans.copies_within(ids, content, content, start).tolist() == [False, False, True, True, False]


def test_quality_counts_and_verdicts(docs, none, spark):
    for r in quality_rules.measured(docs).collect():
        words = WORD.findall(r["text"] or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set()
        covered = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert len(words) >= 1000 or r["n_repeat_words"] == len(covered)
    holdout = spark.createDataFrame([("a", 1 if k < 5 else 0, True) for k in range(2000)]
                                    + [("b", k % 2 * 6, True) for k in range(2000)], "stratum string, level int, good boolean")
    assert [tuple(r)[:2] for r in quality_rules.certified_levels(holdout).collect()] == [("a", 1)]
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert quality_rules.good_documents(docs, labels).columns == docs.columns
    assert quality_rules.good_documents(none, labels).count() == 0


def test_cutoffs_spare_good_documents_where_no_junk_is_gained(spark):
    levels = {"a": [3, 6], "b": [1, 4], "c": [], "few": [2]}
    rows = [(s, k % 7 if k < 14 else 0, True) for s in "abc" for k in range(2000)] + [("few", 0, True)]
    holdout = spark.createDataFrame(rows + [(s, lv, False) for s, own in levels.items() for lv in own],
                                    "stratum string, level int, good boolean")
    assert {r["stratum"]: r["cutoff"] for r in quality_rules.chosen_cutoffs(holdout).collect()} == {"a": 3, "b": 1, "c": 6}


def test_packing_places_every_piece_once(docs, none):
    rows = packing.pack(docs, packing.byte_length(F.col("text")), (64, 512, 4096)).collect()
    held, bins = {}, {}
    for r in rows:
        held[r["doc_id"]] = held.get(r["doc_id"], 0) + r["piece_length"]
        bins.setdefault((r["bucket"], r["bin"], r["capacity"]), []).append((r["bin_start"], r["piece_length"]))
    assert held == {d: len((t or "").encode()) + 1 for d, t, *_ in ROWS}
    for (*_, capacity), pieces in bins.items():
        ends = 0
        for start, length in sorted(pieces):
            assert start == ends
            ends += length
        assert ends <= capacity and capacity == min(c for c in (64, 512, 4096) if c >= ends)
    assert packing.pack(none, packing.byte_length(F.col("text"))).count() == 0


def test_cheapest_flow_moves_only_the_surplus():
    flow = resharding.cheapest_flow([70, 20, 0], [30, 30, 30])
    assert sum(n for (i, j), n in flow.items() if i != j) == 40
    assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(3)] == [70, 20, 0]


def test_resharding_keeps_every_document(docs, spark, tmp_path):
    sized = docs.withColumns({"size": packing.byte_length(F.col("text")), "shard": F.lit(0), "text_crc32": F.crc32(F.coalesce("text", F.lit("")))})
    resharding.write_shards(sized, str(tmp_path / "old"))
    placed = resharding.with_slots(resharding.reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), 3)).collect()
    assert sorted(r["doc_id"] for r in placed) == [r[0] for r in ROWS]
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_token_files_round_trip(docs, spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [(100, "a  b \n c\t d\n \n e   f <|endoftext|> g", None, None, 0), (101, "x\u00a0 y \u2003z", None, None, 0)]
    token_files.write_token_files(docs.unionByName(spark.createDataFrame(odd, SCHEMA)), str(tmp_path / "tokens"), file)
    tokenizer, at = Tokenizer.from_file(file), 0
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect())
    for row, (doc_id, text, *_) in zip(found, [*ROWS, *odd], strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, at, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(ids.tobytes())
        at += len(ids)


def test_blocks_hold_outliers_as_exceptions():
    ids = np.concatenate([np.arange(300), [50_000, 2**31, 7]]).astype("<u4")
    assert (token_files.unpack_blocks(*token_files.pack_blocks(ids), len(ids)) == ids).all()


def test_leaks_are_found_with_edits_and_clean_documents_stay(docs, none, spark):
    item = " ".join(ROWS[3][1].split()[10:50])
    edited = item[:30] + "x" + item[31:90] + item[91:]
    benchmark = spark.createDataFrame([(1, edited), (2, made_text(777, 40)), (3, None), (4, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert found == {(3, 1), (15, 1)}
    assert decontamination.clean_documents(docs, benchmark).count() == len(ROWS) - 2
    assert decontamination.leaked_passages(none, benchmark).count() == 0


def test_severity_is_learned_and_ordered(spark):
    rows = [(k, made_text(k, 30) + (" awful" if k % 4 else "") + (" vile" if k % 4 > 1 else ""), min(k % 4, 2)) for k in range(400)]
    graded = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.SeverityModel.fit(graded)
    assert list(model.thresholds) == sorted(model.thresholds)
    assert model.severity("so awful and vile") > model.severity("so awful") > model.severity("so") == model.severity(None)
    scored = toxicity.with_severity(graded.drop("grade"), model).collect()
    assert sum(r["grade"] == g for r, (_, _, g) in zip(sorted(scored), rows, strict=True)) > 390


def test_urls_follow_the_longest_rule(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("a.com", "/en/", "block")]
    urls = ["http://A.com/en/1?x", "https://b.a.com/de/1", "http://ba.com/en/", "http://a.com", "no url", None, "x://c.org/en/#f"]
    found = url_filter.url_verdicts(spark.createDataFrame([(u,) for u in urls * 20], "url string"), rules).distinct().collect()
    by = {r["url"]: (r["host"], r["path"], r["rule"]) for r in found}
    assert by["http://A.com/en/1?x"] == ("a.com", "/en/1", "a.com/en/")
    assert by["https://b.a.com/de/1"][2] == by["http://ba.com/en/"][2] == "com/"
    assert by["http://a.com"] == ("a.com", "", None) and by[None] == by["no url"] == ("", "", None)
    assert all(r["verdict"] in ("allow", "block") for r in found)


def test_page_text_is_the_article(spark):
    page = ('<html><head><title>T</title></head><body><nav><a>Menu</a></nav><article><h1>Head</h1><p>One <b>t</b>wo &amp; three, four.'
            '<p>Five\n six.</p><div class="comments"><p>Me too.</p></div></article><footer>&copy; us</footer>')
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", page)], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.with_main_text(rows).collect()}
    text = "Head One two & three, four. Five six."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: (text, len(text))}


def test_page_text_keeps_short_and_nested_blocks_of_long_articles():
    """A page made up for the test."""
    paragraphs = "".join(f"<p>{made_text(k, 60)}, and so on.</p>" for k in range(40))
    page = (f"<body><nav>Menu</nav><article>{paragraphs}<ul><li>Item<ul><li>Inner item</ul></ul>"
            "<table><tbody><tr><td>Cell</td></tr></tbody></table><blockquote><p>Quoted</p></blockquote>"
            "<section><div><p>Short section</p></div></section></article><footer>Us</footer>")
    for html in (page, page.replace("article>", "div>")):
        text = main_text.main_text(html)
        assert text.startswith(made_text(0, 60)) and text.endswith("so on. Item Inner item Cell Quoted Short section")


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "no-sidebar", "has-sidebar", "site sidebar", "widget"])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_wrappers_named_after_noise_keep_their_article(name, tag):
    """Pages made up for the test."""
    page = (f'<div class="{name}"><{tag}><p>The text of the page, one. Two.</p><div class="comment-list">Me too.</div></{tag}>'
            '<div id="sidebar-1">Links</div></div><div class="ad">Buy</div>')
    assert main_text.main_text(page) == "The text of the page, one. Two."


def test_words_encoded_once_give_the_tokens_of_whole_texts():
    """Texts of random white space, letters and marks, made up for the test."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    r = random.Random(7)
    texts = ["", " ", "x\0y z", "a <|endoftext|> b", "don't  stop ' s"]
    texts += ["".join(r.choice(" \n\t ab1.'  \x85é😀s") for _ in range(r.randint(1, 30))) for _ in range(5000)]
    assert encoder.encode(pa.array(texts)) == encoder.encode_each(texts)
