"""Jobs over large tables move and sort as few lines as they can."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.activity import next_purchases
from tillroll.operators.baskets import numbered_baskets
from tillroll.operators.cleaning import stage_filter_counts, with_invoice_date
from tillroll.operators.companions import bundles
from tillroll.operators.mining import frequent_itemsets
from tillroll.operators.reports import country_rollup
from tillroll.operators.returns import net_of_returns
from tillroll.sources.sheets import LINE_COLUMNS, merge_sheets

LINES = ", ".join(f"{name} {kind.simpleString()}" for name, kind in LINE_COLUMNS)


def sale(invoice, code="A", date="2010-01-01 10:00:00", customer=7.0):
    return (str(invoice), code, "MUG", 1, date, 2.0, customer, "UK")


def test_merging_leaves_lines_of_unshared_days_in_place(spark):
    first = [sale(n, date=f"2010-01-{n % 20 + 1:02} 10:00:00") for n in range(60)]
    second = [sale(n, date=f"2010-02-{n % 20 + 1:02} 10:00:00") for n in range(60)]
    shared = sale("x", date="2010-01-31 10:00:00")
    sheets = [spark.createDataFrame([*rows, shared], LINES).coalesce(1) for rows in (first, second)]
    assert [tuple(row) for row in merge_sheets(*sheets).collect()] == [*first, *second, shared]


def test_country_rollup_does_not_multiply_lines(spark, capsys):
    lines = spark.createDataFrame([sale(1), sale(1), sale(2, "B")], LINES).withColumn("total_revenue", F.lit(2.0))
    rollup = country_rollup(lines)
    rows = [(row.kind, row.stockcode, row.customer_id, row.invoice, row.description) for row in rollup.collect()]
    keys = [("customer", None, 7.0, None, None), ("invoice", None, None, "1", None), ("invoice", None, None, "2", None)]
    assert sorted(rows, key=repr) == [*keys, ("product", "A", None, None, "MUG"), ("product", "B", None, None, "MUG")]
    rollup.explain()
    assert "Expand" not in capsys.readouterr().out


def test_next_purchases_are_paired_without_looking_up_customers(spark, capsys):
    lines = spark.createDataFrame([sale(n, date=f"2010-01-{n + 1:02} 10:00:00") for n in range(3)], LINES)
    found = next_purchases(with_invoice_date(lines).withColumn("total_revenue", F.lit(2.0)))
    assert [tuple(row) for row in found.collect()] == [("MUG", "MUG", 1.0, 1.0, 1.0)]
    found.explain()
    assert "customer_id" not in capsys.readouterr().out


def test_lines_of_products_never_returned_stay_in_place(spark):
    kept = [sale(n, f"code {n * 7 % 40}", customer=float(n % 3)) for n in range(40)]
    lines = with_invoice_date(spark.createDataFrame([*kept, sale("x")], LINES).coalesce(1))
    matches = spark.createDataFrame([(7.0, "A", 1)], "customer_id double, stockcode string, matched bigint")
    net = [(row.invoice, row.returned_quantity, row.net_revenue) for row in net_of_returns(lines, matches).collect()]
    assert net == [*[(str(n), 0, 2.0) for n in range(40)], ("x", 1, 0.0)]


def test_baskets_for_mining_leave_lines_in_place_and_rare_items_out(spark):
    rows = [("1", "B"), ("1", "A"), ("2", "A"), ("1", "B"), ("2", "B"), ("2", "rare"), ("3", "once"), (None, "A"), ("4", None), ("5", "A")]
    lines = spark.createDataFrame(rows, "invoice string, description string").coalesce(1)
    found = numbered_baskets(lines, 0.5)
    assert (found.names.to_pylist(), found.total) == (["A", "B"], 4)
    assert [tuple(row) for row in found.rows.collect()] == [("1", [1, 0]), ("2", [0]), ("1", [1]), ("2", [1]), ("5", [0])]
    itemsets = frequent_itemsets(found.rows, 0.5, found.total, names=found.names)
    assert {(*row["items"], row["freq"], row["support"]) for row in itemsets.collect()} == {("A", 3, 0.75), ("B", 2, 0.5), ("A", "B", 2, 0.5)}
    rules = spark.createDataFrame([(["A"], ["B"])], "antecedents array<string>, consequents array<string>")
    assert [tuple(row) for row in bundles(rules, found.rows, found.names).collect()] == [(["A", "B"], 2, 1)]

    none = numbered_baskets(lines.limit(0), 0.5)
    assert (none.total, none.rows.count()) == (0, 0)


def test_clean_lines_are_counted_with_the_rejected_ones(spark):
    lines = spark.createDataFrame([sale(1), sale("C2"), sale(3, customer=None), sale(None)], LINES)
    assert stage_filter_counts(lines).first().asDict() == {"raw_lines": 4, "clean_lines": 2, "no_customer": 1, "cancelled": 1, "non_positive": 0}
