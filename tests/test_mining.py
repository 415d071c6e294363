"""Frequent itemsets and rules: edge cases, brute force and published values."""

from __future__ import annotations

import itertools
import random

import pytest

from tillroll.operators import mining


def basket_frame(spark, baskets):
    rows = [(f"b{i}", sorted(set(items))) for i, items in enumerate(baskets)]
    return spark.createDataFrame(rows, "invoice string, items array<string>")


def rules_of(spark, baskets, support, confidence=0.5, lift=1.0):
    df = basket_frame(spark, baskets)
    return mining.filter_rules(
        mining.association_rules(mining.frequent_itemsets(df, support)), lift, confidence
    ).collect()


def test_multi_item_consequents(spark):
    baskets = [["a", "b", "c"]] * 3 + [["a"]] + [["d"]] * 2
    itemsets = mining.frequent_itemsets(basket_frame(spark, baskets), 0.5)
    assert itemsets.count() == 7
    rules = rules_of(spark, baskets, 0.5)
    assert len(rules) == 12
    assert any(len(r["consequents"]) == 2 for r in rules)


def test_threshold_edges(spark):
    rules = rules_of(spark, [["a", "b"], ["a"]], 0.5)
    assert [(r["antecedents"], r["consequents"]) for r in rules] == [(["b"], ["a"])]
    assert rules[0]["lift"] == 1.0


def test_support_compares_the_exact_ratio(spark):
    baskets = [["a"]] * 7 + [["z"]] * 93
    got = {tuple(r["items"]) for r in mining.frequent_itemsets(basket_frame(spark, baskets), 0.07).collect()}
    assert got == {("a",), ("z",)}


def test_min_count():
    assert mining.min_count(0.07, 100) == 7
    assert mining.min_count(0.02, 36969) == 740
    assert mining.min_count(0.5, 2) == 1


def brute_force(baskets, support):
    n = len(baskets)
    sets = [frozenset(b) for b in baskets]
    items = sorted(set().union(*sets))
    frequent = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            freq = sum(1 for s in sets if s.issuperset(combo))
            if freq / n >= support:
                frequent[combo] = freq
                found = True
        if not found:
            break
    rules = {}
    for z, fz in frequent.items():
        if len(z) < 2:
            continue
        for k in range(1, len(z)):
            for a in itertools.combinations(z, k):
                c = tuple(x for x in z if x not in a)
                sz, sa, sc = fz / n, frequent[a] / n, frequent[c] / n
                conf = sz / sa
                rules[(a, c)] = (sz, conf, conf / sc)
    return frequent, rules


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_brute_force(spark, seed):
    rng = random.Random(seed)
    catalogue = ["p" + str(i) for i in range(9)]
    baskets = [rng.sample(catalogue, rng.randint(1, 6)) for _ in range(60)]
    frequent, rules = brute_force(baskets, 0.15)
    df = basket_frame(spark, baskets)
    itemsets = mining.frequent_itemsets(df, 0.15)
    got = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    assert got == frequent
    got_rules = {
        (tuple(r["antecedents"]), tuple(r["consequents"])): (r["support"], r["confidence"], r["lift"])
        for r in mining.association_rules(itemsets).collect()
    }
    assert got_rules.keys() == rules.keys()
    for key, values in rules.items():
        assert got_rules[key] == pytest.approx(values, rel=1e-12)


def test_result_independent_of_partitions(spark):
    rng = random.Random(5)
    catalogue = ["q" + str(i) for i in range(12)]
    baskets = [rng.sample(catalogue, rng.randint(1, 7)) for _ in range(200)]
    df = basket_frame(spark, baskets)
    one = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df.coalesce(1), 0.1).collect()}
    many = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df.repartition(9), 0.1).collect()}
    assert one == many


# Basket counts behind seven published rules (36,969 baskets): for each pair,
# baskets holding the first item, the second, and both.
PUBLISHED_PAIRS = [
    ("ROSES REGENCY TEACUP AND SAUCER ", "GREEN REGENCY TEACUP AND SAUCER", 1056, 933, 743),
    ("LOVE BUILDING BLOCK WORD", "HOME BUILDING BLOCK WORD", 1485, 1831, 786),
    ("RED HANGING HEART T-LIGHT HOLDER", "WHITE HANGING HEART T-LIGHT HOLDER", 1631, 4888, 1153),
    ("SWEETHEART CERAMIC TRINKET BOX", "STRAWBERRY CERAMIC TRINKET BOX", 1171, 1818, 817),
    ("WOODEN FRAME ANTIQUE WHITE ", "WOODEN PICTURE FRAME WHITE FINISH", 1773, 1658, 993),
]

# The seven published rules: antecedent, consequent, support, confidence, lift.
PUBLISHED_RULES = [
    ("ROSES REGENCY TEACUP AND SAUCER ", "GREEN REGENCY TEACUP AND SAUCER", 0.02009791987881739, 0.703598484848485, 27.87924157166521),
    ("GREEN REGENCY TEACUP AND SAUCER", "ROSES REGENCY TEACUP AND SAUCER ", 0.02009791987881739, 0.7963558413719186, 27.879241571665208),
    ("LOVE BUILDING BLOCK WORD", "HOME BUILDING BLOCK WORD", 0.021261056560902377, 0.5292929292929293, 10.686745113615675),
    ("RED HANGING HEART T-LIGHT HOLDER", "WHITE HANGING HEART T-LIGHT HOLDER", 0.031188292894046364, 0.7069282648681791, 5.346651191471299),
    ("SWEETHEART CERAMIC TRINKET BOX", "STRAWBERRY CERAMIC TRINKET BOX", 0.022099596959614814, 0.6976942783945347, 14.187601638045958),
    ("WOODEN FRAME ANTIQUE WHITE ", "WOODEN PICTURE FRAME WHITE FINISH", 0.026860342449078957, 0.560067681895093, 12.48802299878148),
    ("WOODEN PICTURE FRAME WHITE FINISH", "WOODEN FRAME ANTIQUE WHITE ", 0.026860342449078957, 0.5989143546441495, 12.48802299878148),
]


def test_published_rules_reproduced(spark):
    baskets = []
    for x, y, nx, ny, nxy in PUBLISHED_PAIRS:
        baskets += [[x, y]] * nxy + [[x]] * (nx - nxy) + [[y]] * (ny - nxy)
    baskets += [[f"filler {i}"] for i in range(36969 - len(baskets))]
    assert len(baskets) == 36969
    got = {
        (r["antecedents"][0], r["consequents"][0]): (r["support"], r["confidence"], r["lift"])
        for r in rules_of(spark, baskets, 0.02)
    }
    want = {(a, c): (s, conf, lift) for a, c, s, conf, lift in PUBLISHED_RULES}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-15, abs=0)


@pytest.mark.parametrize("groups", [1, 3, 20])
def test_itemsets_do_not_depend_on_the_number_of_groups(spark, groups):
    rng = random.Random(5)
    df = basket_frame(spark, [sorted({rng.choice("abcdefgh") for _ in range(4)}) for _ in range(300)])
    want = {(tuple(r["items"]), r["freq"]) for r in mining.frequent_itemsets(df, 0.02).collect()}
    got = {(tuple(r["items"]), r["freq"]) for r in mining.frequent_itemsets(df, 0.02, num_partitions=groups).collect()}
    assert got == want


def test_itemsets_of_many_small_blocks(spark, monkeypatch):
    # An itemset that most blocks find too rare still counts in all of them.
    rng = random.Random(6)
    baskets = [sorted({rng.choice("abcdefghij") for _ in range(5)}) for _ in range(400)] + [["k", "l"]] * 41
    frequent, _ = brute_force(baskets, 0.05)
    monkeypatch.setattr(mining, "BLOCK_BASKETS", 50)
    monkeypatch.setattr(mining, "BLOCK_COUNT", 2)
    monkeypatch.setattr(mining, "COUNTED_SETS", 7)
    found = mining.frequent_itemsets(basket_frame(spark, baskets), 0.05).collect()
    assert {tuple(r["items"]): r["freq"] for r in found} == frequent and len(found) == len(frequent)


def test_sets_are_counted_in_blocks(spark, monkeypatch):
    rng = random.Random(7)
    baskets = [sorted({rng.choice("abcdefghij") for _ in range(5)}) for _ in range(300)]
    sets = [["a"], ["a", "b"], ["b", "c", "d"], ["x"], ["a", "x"], list("abcdefghij")]
    monkeypatch.setattr(mining, "BLOCK_BASKETS", 70)
    monkeypatch.setattr(mining, "BLOCK_ITEMS", 5)
    found, n = mining.set_counts(basket_frame(spark, baskets), spark.createDataFrame([(s,) for s in sets], "items array<string>"))
    assert n == 300
    got = [(tuple(r["items"]), r["freq"]) for r in found.collect()]
    assert sorted(got) == sorted((tuple(s), sum(set(s) <= set(b) for b in baskets)) for s in sets)


def test_rules_keep_item_text(spark):
    baskets = [["MUG ", "BOWL, BLUE"]] * 3 + [["MUG"]]
    rules = rules_of(spark, baskets, 0.5)
    items = {x for r in rules for x in r["antecedents"] + r["consequents"]}
    assert items == {"MUG ", "BOWL, BLUE"}


def test_rules_within_groups_equal_brute_force(spark):
    rng = random.Random(8)
    groups = {"UK": 700, "France: north": 14, "Spain": 11, "Malta": 9, "É": 40}
    rows, want = [], set()
    for name, count in groups.items():
        baskets = [sorted({f"{'a:b'[: 1 + rng.randint(0, 2)]}{rng.randint(0, 2)}" for _ in range(5)}) for _ in range(count)]
        rows += [(name, items) for items in baskets]
        if count < 10:
            continue
        _, rules = brute_force(baskets, max(0.02, 10 / count))
        want |= {(name, *sides, round(s, 9)) for sides, (s, confidence, lift) in rules.items() if confidence > 0.5 and lift >= 1}
    found = mining.mine_rules_within(spark.createDataFrame(rows, "country string, items array<string>"), "country")
    got = [(r.country, tuple(r.antecedents), tuple(r.consequents), round(r.support, 9)) for r in found.collect()]
    assert len(got) == len(set(got)) and len({name for name, *_ in got}) > 1
    assert set(got) == want
    assert mining.mine_rules_within(found.sparkSession.createDataFrame([], "country string, items array<string>"), "country").count() == 0
