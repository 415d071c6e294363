"""Offers for every product, and bundles of products that rules tie together."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tillroll.operators import companions as ops
from tillroll.operators.companions import BASKET_WEIGHT, bundles, companions


def sold_frame(spark, baskets):
    rows = [(f"b{at}" if items else None, item) for at, items in enumerate(baskets) for item in items]
    return spark.createDataFrame(rows, "invoice string, item string")


def expected_offers(baskets, k, doubt):
    """The same estimate, pair by pair."""
    sets = [set(basket) for basket in baskets]
    items = sorted(set().union(*sets))
    weight = {id(s): BASKET_WEIGHT // len(s) for s in sets}
    total = sum(weight[id(s)] * len(s) for s in sets)
    share = {i: sum(weight[id(s)] * (len(s) - 1) for s in sets if i in s) / total for i in items}
    offers = {}
    for item in items:
        own = sum(weight[id(s)] for s in sets if item in s)
        scores = []
        for other in items:
            if other != item:
                both = sum(weight[id(s)] for s in sets if item in s and other in s)
                score = (both + doubt * BASKET_WEIGHT * share[other]) / (own + doubt * BASKET_WEIGHT)
                scores.append((-score, -share[other], other))
        offers[item] = [(other, -score) for score, _, other in sorted(scores)[:k]]
    return offers


@pytest.mark.parametrize("k, doubt", [(3, 0.5), (10, 50.0)])
def test_offers_equal_brute_force(spark, k, doubt):
    rng = random.Random(4)
    names = [f"item {n}" for n in range(15)] + ["É", "Z "]
    baskets = [rng.sample(names[:12], rng.randint(1, 6)) for _ in range(80)] + [["É"], ["Z ", "item 13", "item 14", "item 12"]]
    got = {}
    for row in companions(sold_frame(spark, baskets), k, doubt).orderBy("item", "rank").collect():
        got.setdefault(row.item, []).append((row.product, row.score))
        assert row["rank"] == len(got[row.item])
    want = expected_offers(baskets, k, doubt)
    assert got.keys() == want.keys()
    for item, offers in want.items():
        assert [name for name, _ in got[item]] == [name for name, _ in offers]
        assert [score for _, score in got[item]] == pytest.approx([score for _, score in offers])


def test_pairs_are_summed_before_they_are_moved(spark, monkeypatch):
    # 600 baskets of 15 pairs each, but only 36 different pairs, a product with itself included.
    rng = random.Random(9)
    baskets = [rng.sample(range(1, 9), 6) for _ in range(600)]
    lines = [(f"b{at}", item) for at, basket in enumerate(baskets) for item in [*basket, basket[0]]]
    rng.shuffle(lines)
    batches = pa.table({"invoice": [line[0] for line in lines], "number": [line[1] for line in lines]}).to_batches(1000)
    monkeypatch.setattr(ops, "SUMMED_PAIRS", 20)
    found = [tuple(row.values()) for batch in ops._pair_weights(iter(batches), 9) for row in batch.to_pylist()]
    want = {(a, b): BASKET_WEIGHT // 6 * sum({a, b} <= set(basket) for basket in baskets) for a in range(1, 9) for b in range(a, 9)}
    assert len(found) == 36 and {(a, b): together for a, b, together in found} == want
    # Baskets dealt to many parts give the same offers.
    monkeypatch.setattr(ops, "PART_LINES", 30)
    baskets = [[f"item {n}" for n in basket] for basket in baskets[:40]]
    got = [(row.item, row.product) for row in companions(sold_frame(spark, baskets), 3).orderBy("item", "rank").collect()]
    assert got == [(item, name) for item, offers in expected_offers(baskets, 3, 50.0).items() for name, _ in offers]


def test_offers_of_few_products(spark):
    # A product without an invoice is offered and gets offers too.
    rows = [("1", "a"), ("1", "a"), ("1", "b"), (None, "c")]
    got = companions(spark.createDataFrame(rows, "invoice string, item string")).collect()
    assert {(row.item, row.product) for row in got} == {(a, b) for a in "abc" for b in "abc" if a != b}
    assert len(got) == 6 and all(row.score is not None for row in got)
    assert companions(spark.createDataFrame([("1", "a")], "invoice string, item string")).count() == 0
    assert companions(spark.createDataFrame([], "invoice string, item string")).count() == 0


def test_bundles_join_products_through_others(spark):
    rules = [(["a"], ["b"]), (["c"], ["b"]), (["x"], ["y"]), (["y"], ["x"]), (["a", "b"], ["x"]), (["p"], ["q"])]
    baskets = [["a", "b", "c", "x"], ["a", "c"], ["a"], ["x", "y"], ["x"], ["y", "z"], ["z"], ["p"], []]
    rules = spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>")
    baskets = spark.createDataFrame([(str(at), items) for at, items in enumerate(baskets)], "invoice string, items array<string>")
    got = {tuple(row["items"]): (row.complete, row.one_missing) for row in bundles(rules, baskets).collect()}
    assert got == {("a", "b", "c"): (1, 1), ("x", "y"): (1, 3), ("p", "q"): (0, 1)}
    assert bundles(rules.limit(0), baskets).count() == 0
