"""Each job against the DuckDB statement of the same result, on the small
data folder and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from conftest import duck

from tillroll.plans import cleaning, customers, incremental, ingest, mining, reports, rules, segments
from tillroll.streaming import jobs as streams

CASES = [
    (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    (cleaning.drop_anonymous, cleaning.DROP_ANONYMOUS_SQL),
    (cleaning.drop_cancellations, cleaning.DROP_CANCELLATIONS_SQL),
    (cleaning.keep_positive, cleaning.KEEP_POSITIVE_SQL),
    (cleaning.with_revenue, cleaning.WITH_REVENUE_SQL),
    (cleaning.parse_timestamps, cleaning.PARSE_TIMESTAMPS_SQL),
    (cleaning.canonical_ids, cleaning.CANONICAL_IDS_SQL),
    (cleaning.cleaning_rejects, cleaning.CLEANING_REJECTS_SQL),
    (cleaning.preview_clean, cleaning.PREVIEW_CLEAN_SQL),
    (reports.countries, reports.COUNTRIES_SQL),
    (reports.kpis_all, reports.KPIS_ALL_SQL),
    (reports.kpis_country, reports.KPIS_COUNTRY_SQL),
    (reports.kpis_by_country, reports.KPIS_BY_COUNTRY_SQL),
    (reports.kpis_formatted, reports.KPIS_FORMATTED_SQL),
    (reports.product_revenue, reports.PRODUCT_REVENUE_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.top_products_country, reports.TOP_PRODUCTS_COUNTRY_SQL),
    (reports.top_products_by_country, reports.TOP_PRODUCTS_BY_COUNTRY_SQL),
    (reports.country_customers, reports.COUNTRY_CUSTOMERS_SQL),
    (reports.invoice_totals, reports.INVOICE_TOTALS_SQL),
    (reports.customers_multi_country, reports.CUSTOMERS_MULTI_COUNTRY_SQL),
    (reports.segments_in_country, segments.SEGMENTS_IN_COUNTRY_SQL),
    (reports.segment_mix, segments.SEGMENT_MIX_SQL),
    (reports.segment_mix_country, segments.SEGMENT_MIX_COUNTRY_SQL),
    (reports.segment_mix_by_country, segments.SEGMENT_MIX_BY_COUNTRY_SQL),
    (segments.rfm_anchor, segments.RFM_ANCHOR_SQL),
    (segments.rfm_metrics, segments.RFM_METRICS_SQL),
    (segments.rfm_ranks, segments.RFM_RANKS_SQL),
    (segments.rfm_scores, segments.RFM_SCORES_SQL),
    (segments.rfm_segments, segments.RFM_SEGMENTS_SQL),
    (segments.segments_csv_roundtrip, segments.RFM_SEGMENTS_SQL),
    (segments.rfm_scores_approx, segments.RFM_SCORES_SQL),
    (segments.cohort_retention, segments.COHORT_RETENTION_SQL),
    (incremental.rfm_metrics_upsert, segments.CUSTOMER_ACTIVITY_SQL),
    (customers.unusual_sales_days, customers.UNUSUAL_SALES_DAYS_SQL),
    (customers.next_purchases, customers.NEXT_PURCHASES_SQL),
    (mining.baskets, mining.BASKETS_SQL),
    (mining.basket_items, mining.BASKET_ITEMS_SQL),
    (mining.frequent_itemsets, mining.FREQUENT_ITEMSETS_SQL),
    (mining.association_rules, mining.ASSOCIATION_RULES_SQL),
    (mining.basket_rules, mining.BASKET_RULES_SQL),
    (mining.basket_rules_by_country_min_count, mining.COUNTRY_RULES_SQL),
    (mining.rules_csv_roundtrip, mining.RULES_CSV_ROUNDTRIP_SQL),
    (mining.bought_together, mining.BOUGHT_TOGETHER_SQL),
    (mining.product_bundles, mining.PRODUCT_BUNDLES_SQL),
    (mining.campaign_offers, mining.CAMPAIGN_OFFERS_SQL),
    (rules.load_rules, rules.LOAD_RULES_SQL),
    (rules.parse_itemsets, rules.PARSE_ITEMSETS_SQL),
    (rules.rule_products, rules.RULE_PRODUCTS_SQL),
    (rules.rules_for_product, rules.RULES_FOR_PRODUCT_SQL),
    (rules.recommend, rules.RECOMMEND_SQL),
    (rules.recommend_all, rules.RECOMMEND_ALL_SQL),
    (rules.rule_strength, rules.RULE_STRENGTH_SQL),
    (rules.published_rules_check, rules.PUBLISHED_RULES_CHECK_SQL),
    (ingest.merge_overlapping_sheets, ingest.MERGED_SHEETS_SQL),
    (ingest.ingest_sheets, ingest.INGEST_SHEETS_SQL),
    (ingest.union_sheets, ingest.UNION_SHEETS_SQL),
    (ingest.reconcile_load, ingest.RECONCILE_LOAD_SQL),
    (ingest.stage_counts, ingest.STAGE_COUNTS_SQL),
    (ingest.full_refresh, ingest.FULL_REFRESH_SQL),
    (streams.clean_lines_stream, cleaning.CLEAN_TRANSACTIONS_SQL),
    (streams.kpis_by_country_stream, reports.KPIS_BY_COUNTRY_SQL),
    (streams.product_revenue_stream, reports.PRODUCT_REVENUE_SQL),
    (streams.rfm_metrics_stream, segments.CUSTOMER_ACTIVITY_SQL),
    (streams.baskets_stream, mining.BASKETS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_low_support_rules_match_sql(spark, sf_mid):
    # On the smallest folder this threshold yields millions of rules, more
    # than the SQL statement can enumerate; the mid-size folder has 91k.
    assert_same_rows(mining.basket_rules_low_support(spark, sf_mid), duck(sf_mid, mining.BASKET_RULES_LOW_SUPPORT_SQL))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approximate_country_figures_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r[0]: r for r in duck(data_dir, reports.KPIS_BY_COUNTRY_SQL)}
    got = reports.kpis_by_country_approx(spark, data_dir).collect()
    assert {r["country"] for r in got} == set(exact)
    for row in got:
        _, revenue, customers, aov = exact[row["country"]]
        assert row["total_revenue"] == pytest.approx(revenue, rel=1e-9)
        assert abs(row["total_customers"] - customers) <= 0.05 * customers
        assert aov / 1.05 <= row["avg_order_value"] * (1 + 1e-12) and row["avg_order_value"] <= aov / 0.95 * (1 + 1e-12)
