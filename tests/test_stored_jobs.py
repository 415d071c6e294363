"""Jobs as a user calls them: stored outputs, missing columns and awkward text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import churn
from tillroll.operators.cleaning import with_revenue
from tillroll.plans import cleaning, customers, incremental, ingest, mining, reports, segments
from tillroll.plans.common import store_root
from tillroll.sources.rules import load_rules_csv, rules_csv_frame
from tillroll.sources.tables import read_table, write_csv
from tillroll.streaming import jobs as streams

LINE = "invoice string, stockcode string, description string, quantity bigint, invoicedate string, price double, customer_id double, country string"


def folder_of(spark, path, first, second, drop=((), ())):
    for name, rows, missing in zip(("sheet_2009_2010", "sheet_2010_2011"), (first, second), drop):
        spark.createDataFrame(rows, LINE).drop(*missing).write.parquet(f"{path}/{name}.parquet")
    return path


def line(invoice, customer, date, price=1.0, country="UK"):
    return (invoice, "A", "MUG", 1, f"{date} 10:00:00", price, float(customer), country)


def test_a_column_in_neither_sheet_fails_the_jobs(spark, scratch):
    rows = [line("1", 7, "2010-01-01")]
    both = folder_of(spark, f"{scratch}/no-price", rows, rows, (["price"], ["price"]))
    for job in (cleaning.clean_transactions, ingest.full_refresh):
        with pytest.raises(KeyError, match="price"):
            job(spark, both)
    one = folder_of(spark, f"{scratch}/one-price", rows, rows, (["price"], []))
    assert cleaning.clean_transactions(spark, one).count() == 1


def test_a_second_run_replaces_the_stored_table(spark, scratch):
    rows = [line("1", 7, "2010-01-01")]
    folder = folder_of(spark, f"{scratch}/twice", rows, rows)
    for _ in range(2):
        assert ingest.ingest_sheets(spark, folder).count() == 2
    assert store_root(spark, folder) == store_root(spark, folder + "/") != store_root(spark, f"{scratch}/other")


def test_segment_transitions_by_hand(spark, scratch):
    # Customer 1 is the most recent buyer of the first sheet and the oldest of both.
    first = [line(f"a{i}", i, f"2010-01-{20 - i:02}") for i in range(1, 7)]
    second = [line(f"b{i}{k}", i, f"2011-01-{i:02}") for i in range(2, 7) for k in range(i)]
    folder = folder_of(spark, f"{scratch}/moves", first, second + [line("c", 99, "2011-02-01")])
    before = {r.customer_id: r.segment for r in segments.segments_for(cleaning.clean_lines(spark, folder).filter("invoice LIKE 'a%'")).collect()}
    after = {r.customer_id: r.segment for r in segments.segments_for(cleaning.clean_lines(spark, folder)).collect()}
    found = {r.customer_id: (r.earlier_segment, r.later_segment) for r in segments.segment_transitions(spark, folder).collect()}
    assert found == {i: (before[i], after[i]) for i in before if before[i] != after[i]}
    assert found["1"] == ("Loyal", "Hibernating") and "99" not in found
    still = folder_of(spark, f"{scratch}/still", first, [])
    assert segments.segment_transitions(spark, still).count() == 0


def test_report_header_text(spark, scratch):
    folder = folder_of(spark, f"{scratch}/header", [line("1", 7, "2010-01-01", 1234.5, "All")], [line("2", 8, "2010-01-01", 0.5, None)])
    assert [tuple(r) for r in reports.kpis_formatted_all(spark, folder).collect()] == [("All", "£1,235.00", "2", "£617.50")]


def test_country_reports_by_hand(spark, scratch):
    # One country bears the name of the overall row, and one line has none.
    first = [
        ("1", "A", "MUG", 2, "2010-01-01 10:00:00", 3.0, 7.0, "All"),
        ("1", "B", "BOWL", 1, "2010-01-01 10:00:00", 5.0, 7.0, "All"),
        ("2", "B", "BOWL", 2, "2010-01-02 10:00:00", 5.0, 8.0, "UK"),
        ("3", "C", "POT", 1, "2010-01-03 10:00:00", 1.0, 7.0, "UK"),
    ]
    second = [("4", "C", "POT", 1, "2010-01-04 10:00:00", 40.0, 9.0, None)]
    folder = folder_of(spark, f"{scratch}/countries", first, second)

    def rows(job):
        return sorted(map(tuple, job(spark, folder).collect()), key=repr)

    # Recency scores 7: 3, 8: 1, 9: 5; frequency 7: 5, 8: 1, 9: 3.
    assert rows(reports.country_overview) == [
        ("All", 11.0, 1, 11.0, 0, 0, 1, 0, "A"),
        ("All", 62.0, 3, 15.5, 0, 1, 1, 1, "C"),
        ("UK", 11.0, 2, 5.5, 0, 0, 1, 1, "B"),
    ]
    assert rows(reports.segment_mix_by_country) == [("All", "At Risk", 1, 1.0), ("UK", "At Risk", 1, 0.5), ("UK", "Hibernating", 1, 0.5)]
    assert rows(reports.top_products_by_country) == [
        ("All", 1, "A", "MUG", 6.0), ("All", 2, "B", "BOWL", 5.0), ("UK", 1, "B", "BOWL", 10.0), ("UK", 2, "C", "POT", 1.0)
    ]
    assert rows(reports.customers_multi_country) == [("7", ["All", "UK"], 3)]
    totals = [(r.invoice, r.lines, r.revenue, r.customer_id, r.countries) for r in reports.invoice_totals(spark, folder).collect()]
    assert sorted(totals) == [("1", 2, 11.0, "7", 1), ("2", 1, 10.0, "8", 1), ("3", 1, 1.0, "7", 1), ("4", 1, 40.0, "9", 0)]


def test_refresh_and_rules_by_hand(spark, scratch):
    # Tea and pot are always bought together; one line is a cancellation and one has no customer.
    bought = [("1", "TEA"), ("1", "POT"), ("2", "TEA"), ("2", "POT"), ("3", "MUG"), ("C4", "MUG")]
    first = [(invoice, item, item, 1, "2010-01-01 10:00:00", 1.0, 7.0, "UK") for invoice, item in bought]
    folder = folder_of(spark, f"{scratch}/refresh", first, [("5", "MUG", "MUG", 1, "2010-01-01 10:00:00", 1.0, None, "UK")])
    stored = {r.output: r.rows for r in ingest.full_refresh(spark, folder).collect()}
    assert stored == {"raw_data": 7, "clean_data": 5, "customer_segments": 1, "market_basket_rules": 2}
    assert {r.stage: r.row_count for r in ingest.stage_counts(spark, folder).collect()} == {
        "raw_lines": 7, "clean_lines": 5, "customers": 1, "baskets": 3, "frequent_itemsets": 4, "rules": 2,
        "no_customer": 1, "cancelled": 1, "non_positive": 0,
    }
    together = [tuple(r) for r in mining.bought_together(spark, folder).collect()]
    assert sorted(together) == [("POT", 1, "TEA", 2 / 3, 1.0, 1.5), ("TEA", 1, "POT", 2 / 3, 1.0, 1.5)]
    assert mining.basket_rules_by_country_min_count(spark, folder).count() == 0
    assert mining.basket_rules_by_country_min_count(spark, folder, min_count=2).count() == 2


def test_very_large_prices_have_revenue(spark):
    lines = spark.createDataFrame([(2, 1e15), (3, 0.1), (1, float("nan")), (None, 1.0)], "quantity bigint, price double")
    assert [r.total_revenue for r in with_revenue(lines).collect()] == [2e15, 0.3, None, None]


def test_awkward_text(spark):
    # Deliberately damaged cells.
    numbers = {"2.0f": None, "3d": None, "inf": None, "NaN": None, " 1.5 ": 1.5, "-2e3": -2000.0, ".5": 0.5, "1\n2": None, None: None}
    frame = spark.createDataFrame([(n,) for n in numbers], "n string")
    assert [r.v for r in frame.select(C.to_number("n").alias("v")).collect()] == list(numbers.values())
    dates = spark.createDataFrame([("2010-01-01 10:00:00\n",), ("2010-01-01 10:00:00",)], "d string")
    assert [r.v is None for r in dates.select(C.parse_local_time("d").alias("v")).collect()] == [True, False]
    assert spark.range(1).select(C.canonical_id(F.lit(1e19)).alias("v")).first().v == "10000000000000000000"


def test_rule_files_keep_line_breaks(spark, scratch):
    rules = spark.createDataFrame([(["TEA\nPOT"], ["MUG "], 0.5, 0.5, 1.0)], "antecedents array<string>, consequents array<string>, support double, confidence double, lift double")
    write_csv(rules_csv_frame(rules), f"{scratch}/rules-with-breaks")
    assert [r.antecedents for r in load_rules_csv(spark, f"{scratch}/rules-with-breaks").collect()] == ["TEA\nPOT"]


@pytest.mark.parametrize("job", [incremental.rfm_metrics_upsert, streams.rfm_metrics_stream])
def test_stored_metrics_follow_added_and_replaced_files(spark, scratch, job):
    folder = folder_of(spark, f"{scratch}/follow-{job.__name__}", [line("1", 7, "2010-01-01")], [line("2", 7, "2010-01-02", 2.0)])

    def metrics():
        return {r.customer_id: (r.frequency, r.monetary) for r in job(spark, folder).collect()}

    sheet = f"{folder}/sheet_2010_2011.parquet"
    assert metrics() == metrics() == {"7": (2, 3.0)}
    spark.createDataFrame([line("3", 7, "2010-01-03", 4.0), line("4", 8, "2010-01-03")], LINE).write.mode("append").parquet(sheet)
    assert metrics() == {"7": (3, 7.0), "8": (1, 1.0)}
    spark.createDataFrame([line("2", 7, "2010-01-02", 2.0), line("5", 9, "2010-01-04")], LINE).write.mode("overwrite").parquet(sheet)
    assert metrics() == metrics() == {"7": (2, 3.0), "9": (1, 1.0)}


def test_returns_take_the_oldest_units_bought_before(spark, scratch):
    def sale(invoice, code, units, day, price=2.0, customer=7.0):
        return (invoice, code, "MUG", units, f"2010-01-{day:02} 10:00:00", price, customer, "UK")

    first = [
        sale("C1", "A", -5, 1), sale("1", "A", 3, 2), sale("2", "A", 4, 3, 3.0), sale("C2", "A", -4, 4), sale("3", "A", 9, 5),
        sale("C3", "A", -4, 6), sale("4", "B", 2, 1), sale("C4", "B", -1, 1), sale("5", "C", 2, 1), sale("6", "A", 5, 1, 2.0, 8.0),
        ("7", "A", "MUG", 5, "#VALUE!", 2.0, 7.0, "UK"), ("8", None, "MUG", 5, "2010-01-01 10:00:00", 2.0, 7.0, "UK"),
    ]
    folder = folder_of(spark, f"{scratch}/returns", first, [sale("C5", "A", -1, 6, 2.0, 9.0)])
    net = {r.invoice: (r.returned_quantity, r.net_revenue) for r in customers.net_transactions(spark, folder).collect()}
    # The return of day 1 came before any purchase.
    assert net == {
        "1": (3, 0.0), "2": (4, 0.0), "3": (1, 16.0), "4": (1, 2.0), "5": (0, 4.0), "6": (0, 10.0), "7": (0, 10.0), "8": (0, 10.0)
    }
    left = read_table(spark, f"{store_root(spark, folder)}/unmatched_returns").collect()
    assert sorted((r.customer_id, r.stockcode, r.units) for r in left) == [(7.0, "A", 5), (9.0, "A", 1)]


def test_churn_is_learned_from_earlier_lines_only(spark, sf_small, scratch):
    rows = {(r.as_of, r.customer_id): r for r in customers.churn_scores(spark, sf_small).collect()}
    assert len({as_of for as_of, _ in rows}) == 2 and all(0 <= r.churn_probability <= 1 for r in rows.values())
    earlier = min(as_of for as_of, _ in rows)
    assert all((r.churned is None) == (as_of != earlier) for (as_of, _), r in rows.items())
    known = [r for (as_of, _), r in rows.items() if as_of == earlier]
    share = sum(r.churned for r in known) / len(known)
    assert sum((r.churn_probability - r.churned) ** 2 for r in known) < len(known) * share * (1 - share)
    one = folder_of(spark, f"{scratch}/churn", [line("1", 7, "2010-01-01")], [])
    assert [(r.customer_id, r.churned, r.churn_probability) for r in customers.churn_scores(spark, one).collect()] == [("7", None, 0.5)]
    assert customers.churn_scores(spark, folder_of(spark, f"{scratch}/no-churn", [], [])).count() == 0


def test_active_customers_of_overlapping_spans(spark, scratch):
    rows = [line(f"{c}-{day}", c, f"2010-01-{day:02}") for c in range(40) for day in range(1, 29) if day % (c + 1) == 0]
    folder = folder_of(spark, f"{scratch}/active", rows, [])
    bought = {(c, day) for c in range(40) for day in range(1, 29) if day % (c + 1) == 0}
    found = customers.active_customers(spark, folder).collect()
    assert len(found) == 28 * 3
    for r in found:
        assert r.customers == len({c for c, day in bought if r.day.day - r.days < day <= r.day.day})


def test_expected_revenue_beats_the_own_average(spark, sf_mid, scratch):
    purchases, _, earlier = customers._purchases(spark, sf_mid, 90)
    pace = {r.customer_id: r.pace for r in churn.with_pace(churn.history(purchases, earlier), 90).collect()}
    rows = [r for r in customers.customer_value(spark, sf_mid).collect() if r.later_revenue is not None]
    assert {r.customer_id for r in rows} == set(pace) and all(r.expected_revenue >= 0 for r in rows)
    assert sum(abs(r.expected_revenue - r.later_revenue) for r in rows) <= sum(abs(pace[r.customer_id] - r.later_revenue) for r in rows)
    assert 1 / 3 <= sum(r.expected_revenue for r in rows) / sum(r.later_revenue for r in rows) <= 3
    one = folder_of(spark, f"{scratch}/value", [line("1", 7, "2010-01-01", 2.0)], [])
    assert [tuple(r)[1:] for r in customers.customer_value(spark, one).collect()] == [("7", None, 180.0)]
