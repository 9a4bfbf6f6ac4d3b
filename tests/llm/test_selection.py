"""Near duplicates, resampling and mixing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plancast.llm import mixing, quality
from plancast.llm.blocks import with_found
from plancast.llm.near_duplicates import Similarity, near_duplicates


def shingle_sets(rows, width):
    out = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        out[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return out


def test_groups_equal_brute_force(spark):
    """A family around one text, chains of edits and unrelated texts."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = pick.choices(words, k=80)
    rows = [(1000, " ".join(base))]
    for i in range(150):
        text = list(base) if i < 100 else rows[-1][1].split() if i % 5 else pick.choices(words, k=60)
        for _ in range(pick.randint(0, 4)):
            text[pick.randrange(len(text))] = pick.choice(words)
        rows.append((i, " ".join(text)))
    sets, group = shingle_sets(rows, 3), {doc: doc for doc, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(3, 85)).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_odd_documents(documents, no_documents):
    found = near_duplicates(documents).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 11
    assert [by_id[i].component_id for i in (1, 2, 3, 4, 5, 7)] == [1, 1, 1, 4, 5, 7]
    assert by_id[None].component_id is None and by_id[None].kept
    assert near_duplicates(no_documents).count() == 0


def test_resampling_drops_junk_and_keeps_clean_text(spark):
    pick = random.Random(11)
    words = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(w + ("" if i % 5 else " !!!") for w in pick.choices(words, k=pick.randint(3, 200)))) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 1500, 2)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    unseen = [r for r in quality.resample(docs, labels).collect() if r.doc_id % 2]
    assert sum(r.kept for r in unseen if r.doc_id % 5) >= 0.99 * sum(r.doc_id % 5 > 0 for r in unseen)
    assert sum(r.kept for r in unseen if r.doc_id % 5 == 0) <= 0.1 * sum(r.doc_id % 5 == 0 for r in unseen)


def test_resampling_odd_documents(spark, documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    assert quality.resample(documents, labels).count() == 11
    assert quality.resample(documents, labels.limit(0)).where("kept").count() == 11
    assert quality.resample(no_documents, labels).count() == 0


def test_kth_largest_equals_sorting(spark):
    values = [float(random.Random(i).gauss(0, 1) ** 5) for i in range(3000)] + [2.0] * 50
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 1500, 3050):
        assert quality.kth_largest(rows, "v", k, few=20, parts=8) == sorted(values, reverse=True)[k - 1]


def test_targets_and_positions(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 4 else None) for i in range(4000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    total = plan.agg(F.sum("size")).first()[0]
    for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                        F.first("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 10 and r.target <= 2 * r.size
    assert abs(plan.groupBy("source").agg(F.first("target").alias("t")).agg(F.sum("t")).first()[0] - 1.5 * total) < 1e-6 * total
    assert plan.where("taken > 2 * size OR exists(positions, p -> p < 0 OR p > 1)").count() == 0
    early = plan.where("source = 's1'").select(F.explode("positions").alias("p")).agg(F.avg("p")).first()[0]
    late = plan.where("source = 's2'").select(F.explode("positions").alias("p")).agg(F.avg("p")).first()[0]
    assert early < late


def test_mix_of_odd_documents(documents, no_documents):
    plan = mixing.plan_mix(documents).collect()
    assert len(plan) == 11 and sum(r.size for r in plan if r.doc_id in (4, 5, 7)) == 0
    assert mixing.mix(documents).columns == documents.columns
    assert mixing.mix(no_documents).count() == 0


def test_large_groups_of_copies_are_dealt_out(spark):
    """Half of all texts are equal and a tenth has no words: no task gets many more rows than others."""
    rows = [(i, "one text that many documents repeat" if i % 2 else "" if i % 5 == 0 else " ".join(f"w{i * k}" for k in range(9)))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, Similarity(3, 85))
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert {groups[i] for i in range(1, 4000, 2)} == {groups[1]} and all(groups[i] == i for i in range(0, 4000, 10))
    keys = docs.select("doc_id", F.col("text").alias("key"))
    copies = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    joined = with_found(keys.withColumn("key", F.when(F.col("key") != "", F.col("key"))), copies, "key", parts=8)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert joined.where("first IS NOT NULL").count() == 2000 and max(sizes) <= 2 * sorted(sizes)[len(sizes) // 2]
