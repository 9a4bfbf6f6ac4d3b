"""The stages from documents to token ids, where rows have no id or share one. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars int"


@pytest.fixture
def folder(spark, scratch):
    """Clean texts and junk (every fifth); a tenth of the rows has no id, another tenth shares one."""
    pick = random.Random(11)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        text = " ".join(w + ("" if i % 5 else " !!!") for w in pick.choices(words, k=pick.randint(40, 200)))
        rows.append((None if i >= 1350 else 7000 if i >= 1200 else i, text, f"s{i % 3}", len(text)))
    path = os.path.join(scratch, "corpus")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1200)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def clean_texts(docs):
    return {r.text for r in docs.collect() if "!!!" not in r.text and (r.doc_id is None or r.doc_id == 7000)}


def test_junk_takes_no_other_row_along(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.good_text(spark, docs, folder)
    assert len(clean_texts(docs)) == 240 and len(clean_texts(kept)) >= 237
    assert kept.where("text LIKE '%!!!%' AND doc_id IS NULL").count() <= 3


def test_every_row_has_its_own_place_in_the_mix(spark):
    """A text without words is read never, the others at least once, and none more than twice."""
    rows = [(None, f"text number {i} " * (1 + i % 4), "a", 1) for i in range(40)] + [(None, " ", "a", 1), (3, "x y", "a", 1), (3, "z", "a", 1)]
    mixed = [r.text for r in corpus_pipeline.in_training_order(spark, spark.createDataFrame(rows, COLUMNS), "").collect()]
    assert set(mixed) == {r[1] for r in rows} - {" "}
    assert max(map(mixed.count, mixed)) <= 2


def test_one_row_of_each_group_stays(spark):
    """Copies without an id, a row that was loaded twice, and different texts under one id."""
    pick = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{pick.randrange(500)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, a), (None, a + " end"), (1, b), (1, b), (2, c), (None, c), (None, d), (2, e), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == ["doc_id", "text", "source", "n_chars"]
    assert sorted(str(r.text) for r in kept.collect()) == sorted(map(str, (a, b, c, d, e, None, None)))


def test_stages_hand_on_all_clean_rows(spark, folder):
    """The mix reads two of the three sources whole."""
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "source", "token_ids"]
    assert found.where("doc_id IS NULL AND source != 's1'").select("token_ids").distinct().count() >= 78


def test_columns_with_clashing_names_come_through(spark, folder):
    """Every stage but the last returns the columns of the documents, whatever they are called."""
    mine = {"row": "r", "row_number": 5, "secret_spans": "mine", "clean": 1.5, "id": "x", "kept": False, "digest": "d"}
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 400").withColumns({k: F.lit(v) for k, v in mine.items()})
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert [c for c in docs.columns if c != "row_"] == columns
        assert docs.select(*mine).distinct().collect() == [tuple(mine.values())]


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
