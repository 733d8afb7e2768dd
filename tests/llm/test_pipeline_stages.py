"""Filtering stages on rows with repeated and missing ids and clashing columns, made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from rxwatch.llm import decontamination, repeated_spans
from rxwatch.session import delete_work_paths, noted_work_paths, work_path


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def test_rows_with_one_id_keep_their_own_texts(spark):
    shared = words(1, 40)
    rows = [(5, words(2, 100), 1, "a"), (5, "short", 2, "b"), (None, shared, 3, "c"), (None, words(3, 20) + shared, 4, "d"),
            (7, shared + words(4, 20), 5, "e"), (8, None, 6, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, low string")
    left = {r["_id"]: r for r in repeated_spans.without_repeats(docs).collect()}
    assert [left[k]["text"] for k in (1, 2)] == [rows[0][1], "short"]
    assert {left[k]["low"] for k in left} <= set("abcde") and 6 not in left
    texts = "".join(left[k]["text"] for k in left)
    assert texts.count(shared) == 1 and left[5]["text"].endswith(words(4, 20))
    report = repeated_spans.removal_report(docs).collect()
    assert len(report) == len(rows) and sum(r["n_removed"] for r in report) == 2 * len(shared)


def edits_to_best_passage(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_equal_brute_force_for_short_and_long_items(spark):
    r = random.Random(9)
    items = [(1, "Seven small ships!"), (2, "ships"), (3, words(20, 12)), (4, words(21, 30)), (5, "!?"), (6, None)]
    texts = ["the seven  small SHIPS sailed", "seven small shipsters", "starships", "ships", "", None, words(30, 50)]
    for _, item in items[2:4]:
        for edits in (0, 2, 4, 7, 12):
            changed = list(item)
            for at in r.sample(range(len(item)), edits):
                changed[at] = r.choice(["", "x", changed[at] + "y"])
            texts.append(words(edits, 5) + " " + "".join(changed) + " " + words(edits + 50, 5))
    want = set()
    for k, text in enumerate(texts):
        body = decontamination.comparable(text or "")
        for item_id, item in items:
            item = decontamination.comparable(item or "")
            if len(item) >= decontamination.LEAST_CHARS:
                edits = edits_to_best_passage(item, body)
                if edits <= int(decontamination.BUDGET * len(item)):
                    want.add((k, item_id, edits))
            elif item and f" {item} " in f" {body} ":
                want.add((k, item_id, 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.leaked_passages(docs, benchmark).collect()
    assert {tuple(r)[:3] for r in got} == want
    short = next(r for r in got if (r["doc_id"], r["item_id"]) == (0, 1))
    assert decontamination.comparable(texts[0])[: short["passage_end"]].endswith("seven small ships")


def test_noted_folders_can_be_deleted(spark):
    kept = work_path(spark, "kept")
    spark.range(3).write.parquet(kept)
    with noted_work_paths() as paths:
        gone = work_path(spark, "gone")
        spark.range(3).write.parquet(gone)
    assert paths == [gone]
    delete_work_paths(spark, paths)
    exists = lambda p: spark._jvm.org.apache.hadoop.fs.Path(p).getFileSystem(spark._jsc.hadoopConfiguration()).exists(spark._jvm.org.apache.hadoop.fs.Path(p))
    assert exists(kept) and not exists(gone) and not paths


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    good = [words(k, 120) for k in range(100, 112)]
    item = words(500, 20)
    texts = [*good, good[0], good[1] + " more", item + " " + words(600, 120), "too short", None]
    ids = [*range(10), None, None, 5, 13, 14, 15, 16]
    docs = spark.createDataFrame([(i, t, "en", "web", 0 if t is None else len(t), k) for k, (i, t) in enumerate(zip(ids, texts, strict=True))],
                                 "doc_id long, text string, lang string, source string, n_chars long, _id int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
    assert sorted(r["_id"] for r in kept.collect()) == list(range(12))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 11
