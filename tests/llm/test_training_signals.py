"""Hard negatives, conversation repair and toxicity, against plain Python on small rows."""

from __future__ import annotations

from functools import lru_cache
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as negatives
from tillroll.llm.label_model import correlated_groups, fit_label_model
from tillroll.llm.repair import lightest_repair, number_turns, plan_repairs, repaired_turns
from tillroll.llm.toxicity import fit_toxicity, toxicity_score, toxicity_scores

VECTORS = "vec_id bigint, embedding array<float>, label int, block string"


def mined(rows: list[tuple], every: int) -> list[tuple]:
    """Hard negatives by scoring everything with everything."""
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    out = []
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ other), i, its) for i, other, its in rows if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, -s) for s, i, its in scored if its != label and -50 * score <= -100 * s <= -95 * score]
            out += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [True, False])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(negatives, "PARTS", 3)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 8)) * 3
    near = centres[random.integers(0, 12, 900)] + random.normal(size=(900, 8)) * 0.3 if clustered else random.normal(size=(900, 8))
    # Coarse values make equal scores; a third of all rows has one label.
    rows = [(i, np.round(v, 1).tolist(), max(0, i % 9 - 3)) for i, v in enumerate(near)]
    rows += [(900 + i, rows[0][1], i % 2) for i in range(50)] + [(960, [0.0] * 8, 1)]
    nan, none = float("nan"), None
    odd = [(1001, none, 1), (1002, [1.0] * 8, none), (1003, [nan] * 8, 1), (1004, [none] * 8, 1), (1005, [float("inf")] * 8, 1), (none, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*row, "mine") for row in rows + odd + rows[:5]], VECTORS)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == mined(rows, 10)


def test_hard_negatives_of_no_and_of_very_long_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(empty, F.lit(True)).count() == 0
    rows = [(i, [3e4 + i, -2e4, 1.0 * i], i % 2) for i in range(40)]
    table = spark.createDataFrame([(*row, "mine") for row in rows], VECTORS)
    found = negatives.hard_negatives(table, F.lit(True), least=50, most=95).collect()
    assert sorted(map(tuple, found)) == mined(rows, 1)


def test_distant_rows_are_not_scored():
    random = np.random.default_rng(2)
    references = random.normal(size=(6, 16))
    anchors, rows = random.normal(size=(50, 16)), random.normal(size=(40, 16)) * 0.1 + references[0]
    of_anchors, of_rows = negatives.angles_to(anchors, references), negatives.angles_to(rows, references)
    norms, lengths = np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1)
    lower, upper = negatives.score_bounds(of_anchors, norms, of_rows.min(axis=0), of_rows.max(axis=0), lengths.min(), lengths.max())
    scores = anchors @ rows.T
    assert (lower <= scores.min(axis=1)).all() and (scores.max(axis=1) <= upper).all()
    # The bounds are worth something: most are well within the largest possible score.
    assert np.median(upper - lower) < (norms * lengths.max()).mean()


def cheapest(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best repair, by trying every edit at every place."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(read: int, last: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if read == len(initials) and last in ("", "a") else []
        steps = [(2, "I", 0, follows[last][-1])] if inserts else []
        if read < len(initials):
            cut = faults[read] == "t"
            steps.append((3, "D", 1, last))
            if faults[read] != "x":
                steps.append((2 + cut, "R", 1, follows[last][-1]))
                steps += [(cut, "K", 1, initials[read])] * (initials[read] in follows[last])
        for cost, letter, taken, role in steps:
            more, letters = rest(read + taken, role, inserts - 1 if letter == "I" else 3)
            found.append((cost + more, letter + letters))
        return min(found, default=(10**9, "~"))

    return rest(0, "", 3)


def test_repairs_are_the_cheapest_and_first_by_letters():
    random = Random(3)
    for _ in range(3000):
        size = random.randrange(9)
        initials, faults = ("".join(random.choices(letters, k=size)) for letters in ("suax", "   tx"))
        cost, edits = lightest_repair(initials, faults)
        assert (cost, "".join(edit[0] for edit in edits)) == cheapest(initials, faults)


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
    (2, 0, "user", "One."), (2, 2, "user", "Two."), (2, 3, "assistant", "It breaks off"), (2, 3, "assistant", "It breaks off"),
    (3, None, None, None), (3, 5, "user", " \t\x0b"),
    (4, 0, "assistant", "Alone!"),
    (None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody."),
]


def test_repaired_conversations(spark):
    turns = spark.createDataFrame([(*row, "mine") for row in TURNS], "conv_id long, turn long, role string, text string, place string")
    numbered = number_turns(turns).cache()
    plans = plan_repairs(numbered).cache()
    rows = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # One user turn gets an answer; the repeated turn goes, the truncated one costs its extra.
        2: (1, 0, 1, 1, 2, 6, "KIKKD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    found = sorted(map(tuple, repaired_turns(numbered, plans).collect()), key=lambda r: (r[0] is None, r))
    assert found == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
        (2, 0, "user", "One."), (2, 1, "assistant", ""), (2, 2, "user", "Two."), (2, 3, "assistant", "It breaks off"),
        (4, 0, "user", ""), (4, 1, "assistant", "Alone!"),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody."),
    ]
    assert plan_repairs(number_turns(turns.limit(0))).count() == 0


def test_a_very_long_conversation_is_repaired(spark):
    turns = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    plan = plan_repairs(number_turns(turns)).first()
    # Of three turns, the last one needs a user before it, or another role and an answer.
    assert plan.cost == 20_000 and len(plan.turns) % 2 == 0


def test_label_model_finds_accuracies_and_echoes():
    random = np.random.default_rng(4)
    label = random.random(40_000) < 0.2
    fires = np.array([[0.02, 0.7], [0.1, 0.6], [0.05, 0.5], [0.3, 0.3], [0.01, 0.4]])
    votes = random.random((len(label), 5)) < fires[:, label.astype(int)].T
    # The last voter mostly repeats the one that knows nothing.
    echo = np.where(random.random(len(label)) < 0.95, votes[:, 3], random.random(len(label)) < 0.3)
    votes = np.column_stack([votes, echo]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), -1))
    assert [3, 5] in model.groups
    best = np.log(np.where(votes[:, :5], fires[:, 1] / fires[:, 0], (1 - fires[:, 1]) / (1 - fires[:, 0]))).sum(axis=1) + np.log(0.25)
    found = model.posterior(votes)
    assert np.abs(found - 1 / (1 + np.exp(-best))).mean() < 0.03
    assert correlated_groups(votes[:, :5], np.ones(len(votes))) == [[i] for i in range(5)]


def test_toxicity_of_held_out_documents(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        labels = spark.read.parquet(f"{folder}/labels.parquet").dropna().dropDuplicates(["doc_id"])
        scored = toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
        assert scored.filter("predicted = toxic").count() >= 0.93 * scored.count()
        assert scored.filter("predicted = 1 AND toxic = 0").count() <= 0.01 * scored.count()


def test_toxicity_without_texts_or_labels(spark):
    # Abuse made up for the test.
    texts = [(i, f"you stupid idiot number{i}" if i % 4 == 0 else f"a quiet day number{i}") for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None), (901, ""), (901, "")], "doc_id long, text string").withColumn("votes", F.lit(1))
    labels = docs.select("doc_id", F.when(F.col("text").contains("idiot"), 1).otherwise(0).alias("toxic"))
    model = fit_toxicity(docs, labels.union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int")))
    score = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(model)("text").alias("score")).collect()}
    assert all((score[i] >= 0.3) == (i % 4 == 0) for i, _ in texts) and score[900] < 0.3 and score[901] < 0.3
    for some, known in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        model = fit_toxicity(some, known)
        assert docs.select(F.max(toxicity_score(model)("text"))).first()[0] < 0.01
