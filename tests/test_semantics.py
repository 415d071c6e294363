"""Hand-sized inputs that pin down the cleaning, RFM and report semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import baskets as basket_ops
from tillroll.operators import cleaning, recommend, reports, rfm
from tillroll.sources import sheets

RAW_SCHEMA = (
    "invoice string, stockcode string, description string, quantity bigint, "
    "invoicedate string, price double, customer_id double, country string"
)

# Ten raw lines made up for the test, one per rule of the cleaning step,
# with deliberately damaged cells.
DIRTY_LINES = [
    ("1001", "A1", "MUG ", 2, "2011-12-01 10:00:00", 2.5, 10.0, "UK"),
    ("1001", "A1", "MUG ", 2, "2011-12-01 10:00:00", 2.5, 10.0, "UK"),
    ("C1002", "A1", "MUG", 2, "2011-12-01 11:00:00", 2.5, 10.0, "UK"),
    ("c1003", "B2", "BOWL, BLUE", 1, "2011-12-02 09:00:00", 4.0, 9.0, "France"),
    ("1004", "A1", "MUG", 1, "2011-12-09 09:00:00", 2.5, None, "UK"),
    ("1005", "A1", "MUG", 0, "2011-12-02 09:00:00", 2.5, 9.0, "France"),
    ("1006", "A1", "MUG", 1, "2011-12-02 09:00:00", -1.0, 9.0, "France"),
    ("1007", "A1", "MUG", 1, "2011-12-02 09:00:00", float("nan"), 9.0, "France"),
    (None, "A1", "MUG", 1, "2011-12-03 09:00:00", 2.5, 9.0, "France"),
    ("1008", "C3", None, 3, "junk", 1.0, 10.0, "France"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(DIRTY_LINES, RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(dirty):
    return cleaning.clean_transactions(dirty).cache()


def test_cleaning_keeps_five_lines_and_two_baskets(clean):
    assert clean.count() == 5
    assert basket_ops.baskets(clean).count() == 2
    junk = clean.filter(F.col("stockcode") == "C3").first()
    assert junk["invoice_date"] is None


def test_rejects_and_clean_add_up(dirty, clean):
    rejects = cleaning.cleaning_rejects(dirty)
    assert rejects.count() + clean.count() == dirty.count()
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons == ["cancelled", "no_customer", "non_positive", "non_positive", "non_positive"]


def test_kpis(clean):
    assert tuple(reports.kpis(clean).first()) == (19.5, 2, 6.5)
    assert tuple(reports.kpis(clean, "France").first()) == (9.5, 2, 4.75)
    assert tuple(reports.kpis(clean, "Nowhere").first()) == (0.0, 0, 0.0)


def test_top_products(clean):
    got = [tuple(r) for r in reports.top_products(clean).collect()]
    assert got == [("A1", "MUG ", 12.5), ("B2", "BOWL, BLUE", 4.0), ("C3", None, 3.0)]


def test_segments(clean):
    got = sorted(tuple(r) for r in rfm.rfm_segments(clean).collect())
    assert got == [
        ("10", 1, 1, 10.0, 1, 1, 5, "Hibernating"),
        ("9", 0, 1, 6.5, 5, 5, 1, "Champions"),
    ]


def test_segments_in_country(clean):
    segments = rfm.rfm_segments(clean)
    france = {r["customer_id"] for r in reports.segments_in_country(segments, clean, "France").collect()}
    uk = {r["customer_id"] for r in reports.segments_in_country(segments, clean, "UK").collect()}
    assert france == {"9", "10"} and uk == {"10"}


@pytest.mark.parametrize(
    "n, buckets",
    [
        (2, [1, 5]),
        (3, [1, 3, 5]),
        (4, [1, 2, 4, 5]),
        (5, [1, 2, 3, 4, 5]),
        (6, [1, 1, 2, 3, 4, 5]),
        (7, [1, 1, 2, 3, 4, 5, 5]),
        (8, [1, 1, 2, 3, 3, 4, 5, 5]),
        (12, [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5]),
    ],
)
def test_quintile_buckets(spark, n, buckets):
    df = spark.range(1, n + 1).select(C.quintile(F.col("id"), F.lit(n)).alias("b"))
    assert [r["b"] for r in df.orderBy(F.monotonically_increasing_id()).collect()] == buckets


def test_quintile_matches_interpolated_cut():
    # Cutting ranks 1..n at the interpolated quantiles 0.2, 0.4, 0.6, 0.8
    # into right-closed bins.
    def cut(r, n):
        edges = [1 + q * (n - 1) for q in (0.2, 0.4, 0.6, 0.8)]
        return 1 + sum(r > e + 1e-12 for e in edges)

    for n in range(2, 400):
        for r in range(1, n + 1):
            bucket = next((b for b in range(1, 5) if r <= rfm.last_rank(b, n)), 5)
            assert bucket == cut(r, n), (r, n)


def test_recency_counts_whole_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 12, 1, 18, 0), dt.datetime(2011, 12, 2, 12, 50))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(C.whole_days("a", "b")).first()[0] == 0


def test_date_parsing(spark):
    texts = ["2011-02-03 10:00:00", "2011-02-30 10:00:00", "#VALUE!", "", " 2011-02-03 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_local_time("t")).collect()]
    assert got == [dt.datetime(2011, 2, 3, 10, 0), None, None, None, None, None]


def test_canonical_id(spark):
    df = spark.createDataFrame([(13085.0,), (13085.7,), (-4.0,), (None,), (float("nan"),)], "c double")
    assert [r[0] for r in df.select(C.canonical_id("c")).collect()] == ["13085", "13085", "-4", None, None]


def test_pounds_text(spark):
    df = spark.createDataFrame([(1234.5,), (2.675,), (-12.0,), (1234567.891,)], "x double")
    got = [r[0] for r in df.select(C.pounds_text("x")).collect()]
    assert got == ["£1,234.50", "£2.67", "£-12.00", "£1,234,567.89"]
    assert spark.range(1).select(C.count_text(F.lit(1234))).first()[0] == "1,234"


def test_parse_itemset(spark):
    # Item lists made up for the test, with stray tabs and spaces as a rule
    # sheet may hold them.
    texts = [None, "", "  ", "A, B ,\tC", "BOWL, BLUE", "MUG ", "A,,B", " X "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_itemset("t")).collect()]
    assert got == [[], [], [], ["A", "B", "C"], ["BOWL", "BLUE"], ["MUG"], ["A", "B"], ["X"]]


def test_normalize_name():
    assert C.normalize_name(" Customer  ID ") == "customer_id"
    assert C.normalize_name("\tINVOICEDATE") == "invoicedate"
    for name in ("invoice", "stockcode", "customer_id"):
        assert C.normalize_name(C.normalize_name(name)) == name


def test_normalize_name_column_agrees(spark):
    names = [" Customer  ID ", "\tInvoice\tDate ", "Price", "Stock-Code"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(C.normalize_name_col("n")).collect()]
    assert got == [C.normalize_name(n) for n in names]


def test_exact_money_sum(spark):
    rows = [(0.1,)] * 3
    assert sum(r[0] for r in rows) != 0.3
    df = spark.createDataFrame(rows, "x double").repartition(3)
    assert df.select(C.exact_sum("x")).first()[0] == 0.3


def test_cleaning_fails_on_missing_column(dirty):
    with pytest.raises(KeyError, match="price"):
        cleaning.clean_transactions(dirty.drop("price"))


def test_rfm_fails_on_missing_column(clean):
    with pytest.raises(KeyError, match="total_revenue"):
        rfm.rfm_segments(clean.drop("total_revenue"))


def test_headers_that_normalise_alike_fail(spark):
    from tillroll.sources.sheets import normalize_headers

    df = spark.createDataFrame([(1, 2)], "`Customer ID` int, `customer  id` int")
    with pytest.raises(ValueError, match="customer_id"):
        normalize_headers(df)


def test_sheet_without_a_column_gives_nulls(spark):
    from tillroll.sources.sheets import union_sheets

    first = spark.createDataFrame([("1", "UK")], "Invoice string, Country string")
    second = spark.createDataFrame([("UK ", "2", 3)], "COUNTRY string, invoice string, Quantity bigint")
    rows = union_sheets({"a": first, "b": second}, tag="source_sheet").collect()
    assert [(r["invoice"], r["country"], r["quantity"], r["source_sheet"]) for r in rows] == [
        ("1", "UK", None, "a"),
        ("2", "UK ", 3, "b"),
    ]


def test_mining_fails_on_empty_input(spark):
    from tillroll.plans.mining import mined_rules

    empty = cleaning.clean_transactions(spark.createDataFrame([], RAW_SCHEMA))
    with pytest.raises(ValueError, match="nothing to mine"):
        mined_rules(empty)


def test_missing_rule_file_reads_empty(spark, scratch):
    from tillroll.sources.rules import load_rules_csv, read_rule_sheet

    assert read_rule_sheet(spark, f"{scratch}/no-such-rules.parquet").count() == 0
    assert load_rules_csv(spark, f"{scratch}/no-such-rules-csv").count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_results_do_not_depend_on_partitioning(spark, sf_small, parts):
    from tillroll.plans.common import clean_lines

    lines = clean_lines(spark, sf_small)
    shuffled = lines.repartition(parts)
    for job in (reports.kpis_by_country, reports.invoice_totals, rfm.rfm_segments):
        want = sorted(map(tuple, job(lines).collect()))
        assert sorted(map(tuple, job(shuffled).collect())) == want


def test_merged_sheets_hold_shared_lines_once(spark, monkeypatch):
    monkeypatch.setattr(sheets, "LINE_COPIES", 2)
    line = ("1", "s", "MUG", 1, None, float("nan"), None, "X")
    other = ("2", *line[1:])
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in sheets.LINE_COLUMNS)
    first = spark.createDataFrame([line] * 5 + [other], schema)
    second = spark.createDataFrame([line] * 3 + [other] * 2, schema)
    for pair in ((first, second), (second, first)):
        assert sorted(r.invoice for r in sheets.merge_sheets(*pair).collect()) == ["1"] * 5 + ["2"] * 2
    assert sheets.merge_sheets(first, first.limit(0)).count() == 6


def test_offers_and_rule_check_by_hand(spark):
    baskets = spark.createDataFrame([(["A", " B"],), (["A", "B, C"],), (["A"],), (["D"],)], "items array<string>")
    schema = "antecedent_items array<string>, consequent_items array<string>, support double, confidence double, lift double"
    rules = spark.createDataFrame([(["A", "A"], ["B"], 0.1, 0.9, 3.0), (["X"], ["A"], 0.1, 0.8, 2.0), ([], ["A"], 0.1, 0.7, 1.0)], schema)
    checked = {r.confidence: tuple(r)[5:] for r in recommend.check_rules(rules, baskets).collect()}
    assert checked == {0.9: (0.5, pytest.approx(2 / 3), pytest.approx(4 / 3)), 0.8: (0.0, None, None), 0.7: (None, None, None)}

    purchases = spark.createDataFrame([("1", ["A", "C"]), ("2", ["A", "B"]), ("3", ["B"])], "customer_id string, items array<string>")
    assert [tuple(r) for r in recommend.customer_offers(purchases, rules.limit(2)).collect()] == [("1", 1, "B", 0.9, 3.0)]
