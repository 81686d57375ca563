"""The stages from raw documents to training sequences, one by one and together.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(f"question{i}" for i in range(40))


def _prose(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 0 to 199, others from 1000 on, and rows without an id that are told apart by their source."""
    r = random.Random(11)
    clean = [_prose(r, r.randint(80, 300)) for _ in range(200)]
    leak = lambda: f"{_prose(r, 60)} {ITEM} {_prose(r, 60)}"
    rows = [(i, t, "xx", "s") for i, t in enumerate(clean)]
    rows += [(1000, "too short", "xx", "s"), (1001, None, None, None), (1002, _prose(r, 100).replace(" ", "### "), "xx", "s"),
             (1003, clean[3].upper(), "xx", "s"), (1004, f"{_prose(r, 90)} {clean[4][:200]} {_prose(r, 90)}", "xx", "s"), (1005, leak(), "xx", "s")]
    rows += [(None, "too short", "xx", "short"), (None, clean[5], "xx", "copy"), (None, leak(), "xx", "leak"), (None, _prose(r, 150), "xx", "clean")]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_what_it_is_for_and_nothing_else(spark, folder):
    name = lambda row: row.source if row.doc_id is None else row.doc_id
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {name(row): row for row in docs.collect()}
    gone = {}
    for stage, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after = {name(row): row for row in docs.collect()}
        gone[stage], changed = before.keys() - after.keys(), {k for k in after if after[k] != before[k]}
        assert changed == ({1004} if stage == "repeated passages" else set())
        before = after
    assert gone == {"quality rules": {1000, 1001, 1002, "short"}, "near duplicates": {1003, "copy"}, "repeated passages": set(),
                    "benchmark decontamination": {1005, "leak"}}
    assert before[1004].n_chars == len(before[1004].text) < 2 * 90 * 10
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed} == {None if isinstance(k, str) else k for k in before}


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs, folder).count() == 0
