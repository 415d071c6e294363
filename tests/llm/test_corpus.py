"""Quality, mixing, sharding and the stages of the corpus pipeline."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.boosting import fit_forest
from tillroll.operators.components import components
from tillroll.llm.mixing import fill_targets, mix, source_mix
from tillroll.llm.quality import drop_low_quality, quality_scores
from tillroll.llm.sharding import document_shards, shard_documents


def test_forest_learns_an_interaction():
    rows = np.random.default_rng(1).random((3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = fit_forest(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    assert fit_forest(rows[:0], labels[:0]).score(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_of_held_out_documents(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        labels = spark.read.parquet(f"{folder}/labels.parquet").dropna().dropDuplicates(["doc_id"])
        scored = quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
        assert scored.filter("predicted = quality").count() >= 0.97 * scored.count()


def test_quality_without_labels_keeps_everything(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("documents", "labels"))
    for known in (labels.limit(0), labels.withColumn("quality", F.lit(0))):
        assert drop_low_quality(docs, known).count() == docs.count()


def test_targets_are_filled_by_weight_up_to_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 90, 1.0), ("d", 0, 9.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in fill_targets(sources, 3).collect()}
    # a stops at 30; b and c share the other 170 by 2 to 1.
    assert targets == pytest.approx({"a": 30, "b": 170 * 2 / 3, "c": 170 / 3, "d": 0})


def test_mix_meets_targets_and_agrees_with_itself(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        rows = source_mix(spark, folder).collect()
        taken, target = defaultdict(int), {}
        for r in rows:
            assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
            taken[r.source_size, r.target] += r.taken
        assert sum(target for _, target in taken) == pytest.approx(sum(r.size for r in rows))
        assert all(abs(words - target) <= 0.05 * target for (_, target), words in taken.items())
        again = source_mix(spark, folder).repartition(3).collect()
        assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


def test_shards_are_equal_and_have_one_mixture(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    rows = document_shards(spark, sf_mid).join(docs.select("doc_id", "source"), "doc_id").collect()
    slots, sources = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sources[r.shard, r.source] += 1
    assert sorted(slots) == list(range(40)) and {len(s) for s in slots.values()} == {len(rows) // 40}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    whole = Counter(r.source for r in rows)
    assert all(abs(sources[shard, source] - whole[source] / 40) <= 2 for shard in range(40) for source in whole)


def test_sharding_keeps_repeated_rows(spark):
    rows = [(1, "same", None)] * 30 + [(None, None, "s")] * 5 + [(i, "", "s") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("shard", F.lit("mine"))
    dealt = shard_documents(docs, 4).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in dealt) == Counter(rows)
    assert sorted(Counter(r.shard for r in dealt).values()) == [11, 11, 11, 12] and len({(r.shard, r.slot) for r in dealt}) == 45


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("kind", ["odd", "empty", "clashing"])
def test_every_stage_takes_odd_tables(spark, odd_dir, scratch, kind):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150)
    if kind == "empty":
        docs = docs.limit(0)
    if kind == "clashing":
        for name in ("row", "order", "copies", "shard", "key", "node", "of"):
            docs = docs.withColumn(name, F.lit(name))
    columns, count = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(f"{scratch}/stages-{kind}/{number}")
        docs = spark.read.parquet(f"{scratch}/stages-{kind}/{number}")
        if name != "shards":
            assert docs.columns == columns
        assert docs.count() > 0 or not count


def test_mix_repeats_whole_rows(spark):
    rows = [(i, "w " * 10, "small") for i in range(3)] + [(i, "w " * 10, None) for i in range(10, 40)] + [(99, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("small", 1.0), (None, 1.0)], "source string, weight double")
    copies = Counter(r.doc_id for r in mix(docs, weights).collect())
    assert [copies[i] for i in range(3)] == [3, 3, 3] and sum(copies.values()) == 33 and copies[99] == 0
