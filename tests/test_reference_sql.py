"""Each job against its DuckDB reference SQL, on whole tables, with declared output types."""

from __future__ import annotations

import pytest

from buyerlens.plans import (
    audits, churn, cohort_reports, customers, drivers, ingest, ltv, products, published, returning, returns, rfm,
    rfm_history, sales_mix, trends,
)
from reference_rows import assert_same_rows, data_dir

# name: (job, reference SQL, output schema, double columns)
CASES = {
    "sales_ingest": (
        ingest.sales_ingest, ingest.SALES_INGEST_SQL,
        "orderkey bigint, linenumber int, orderdate date, deliverydate date, customerkey bigint, "
        "storekey bigint, productkey bigint, quantity int, unitprice decimal(14,6), netprice decimal(14,6), "
        "unitcost decimal(14,6), currencycode string, exchangerate decimal(12,6), loaded_at timestamp, "
        "order_note string, usd_amount decimal(38,6), usd_cost decimal(38,6)", ()),
    "ingest_rejects": (
        ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL,
        "orderkey bigint, linenumber int, orderdate date, customerkey bigint, storekey bigint, "
        "productkey bigint, quantity int, netprice decimal(14,6), exchangerate decimal(12,6), "
        "loaded_at timestamp, reason string", ()),
    "cohort_view_build": (
        ingest.cohort_view_build, ingest.COHORT_VIEW_BUILD_SQL,
        "customerkey bigint, orderdate date, total_net_revenue decimal(38,6), num_orders bigint, "
        "countryfull string, age int, givenname string, surname string, first_purchase_date date, "
        "cohort_year int", ()),
    "customer_daily_revenue": (
        ingest.customer_daily_revenue_report, ingest.CUSTOMER_DAILY_REVENUE_SQL,
        "customerkey bigint, orderdate date, total_net_revenue decimal(38,6), num_orders bigint, "
        "countryfull string, age int, givenname string, surname string", ()),
    "monthly_revenue_trends": (
        trends.monthly_revenue_trends, trends.MONTHLY_REVENUE_TRENDS_SQL,
        "month_of_year date, total_revenue decimal(38,6), total_number_of_customers bigint, "
        "avg_revenue_per_customer double", ()),
    "rolling_monthly_averages": (
        trends.rolling_monthly_averages, trends.ROLLING_MONTHLY_AVERAGES_SQL,
        "month_of_year date, total_revenue decimal(38,6), rolling_avg_revenue double, "
        "rolling_avg_customers double, rolling_avg_customer_revenue double", ()),
    "yoy_monthly_growth": (
        trends.yoy_monthly_growth, trends.YOY_MONTHLY_GROWTH_SQL,
        "month_of_year date, total_revenue decimal(38,6), prev_revenue decimal(38,6), "
        "revenue_growth double, total_number_of_customers bigint, prev_customers bigint, "
        "customer_growth double", ()),
    "customer_ltv": (ltv.customer_ltv, ltv.CUSTOMER_LTV_SQL, "customerkey bigint, total_ltv decimal(38,6)", ()),
    "ltv_quartiles": (ltv.ltv_quartiles, ltv.LTV_QUARTILES_SQL, "q1 decimal(38,8), q3 decimal(38,8)", ()),
    "ltv_tiers": (ltv.ltv_tiers, ltv.LTV_TIERS_SQL,
                  "customerkey bigint, total_ltv decimal(38,6), customer_segment string", ()),
    "ltv_tier_summary": (
        ltv.ltv_tier_summary, ltv.LTV_TIER_SUMMARY_SQL,
        "customer_segment string, total_ltv decimal(38,6), ltv_percentage double, customer_count bigint, "
        "avg_ltv double", ()),
    "ltv_tier_by_cohort": (
        ltv.ltv_tier_by_cohort, ltv.LTV_TIER_BY_COHORT_SQL,
        "cohort_year int, customer_segment string, customers bigint, total_ltv decimal(38,6), "
        "share_of_cohort double", ()),
    "ltv_deciles": (
        ltv.ltv_deciles, ltv.LTV_DECILES_SQL,
        "decile int, customers bigint, min_ltv decimal(38,6), max_ltv decimal(38,6), total_ltv decimal(38,6)", ()),
    "top_customers_by_ltv": (
        ltv.top_customers_by_ltv, ltv.TOP_CUSTOMERS_BY_LTV_SQL,
        "rank int, customerkey bigint, total_ltv decimal(38,6), countryfull string", ()),
    "revenue_concentration": (
        ltv.revenue_concentration, ltv.REVENUE_CONCENTRATION_SQL,
        "top_pct int, customers bigint, top_revenue decimal(38,6), revenue_share double", ()),
    "age_band_revenue": (
        ltv.age_band_revenue, ltv.AGE_BAND_REVENUE_SQL,
        "age_band string, customers bigint, revenue decimal(38,6), avg_ltv double", ()),
    "last_purchase": (
        churn.last_purchase, churn.LAST_PURCHASE_SQL,
        "customerkey bigint, last_purchase_date date, first_purchase_date date, cohort_year int", ()),
    "churn_status": (
        churn.churn_status, churn.CHURN_STATUS_SQL,
        "customerkey bigint, last_purchase_date date, cohort_year int, customer_status string", ()),
    "churn_by_cohort": (
        churn.churn_by_cohort, churn.CHURN_BY_COHORT_SQL,
        "cohort_year int, customer_status string, num_customers bigint, total_customers bigint, "
        "cohort_percentage decimal(5,2)", ()),
    "churn_by_country": (
        churn.churn_by_country, churn.CHURN_BY_COUNTRY_SQL,
        "country string, customer_status string, customers bigint, total bigint, share double", ()),
    "churn_rate_monthly_series": (
        churn.churn_rate_monthly_series, churn.CHURN_RATE_MONTHLY_SERIES_SQL,
        "as_of date, eligible bigint, churned bigint, churn_rate double", ()),
    "rfm_metrics": (
        rfm.rfm_metrics, rfm.RFM_METRICS_SQL,
        "customerkey bigint, last_purchase_date date, days_since_last_purchase int, frequency bigint, "
        "monetary decimal(38,6)", ()),
    "rfm_scores": (
        rfm.rfm_scores, rfm.RFM_SCORES_SQL,
        "customerkey bigint, last_purchase_date date, days_since_last_purchase int, frequency bigint, "
        "monetary decimal(38,2), r_score int, f_score int, m_score int", ()),
    "rfm_segments": (
        rfm.rfm_segments, rfm.RFM_SEGMENTS_SQL,
        "customerkey bigint, last_purchase_date date, days_since_last_purchase int, frequency bigint, "
        "monetary decimal(38,2), r_score int, f_score int, m_score int, rfm_avg decimal(4,2), segment string", ()),
    "rfm_segment_summary": (
        rfm.rfm_segment_summary, rfm.RFM_SEGMENT_SUMMARY_SQL,
        "segment string, customer_count bigint, pct_of_customers decimal(4,1), total_revenue decimal(38,0), "
        "avg_ltv decimal(38,0), avg_days_since_purchase decimal(10,0), avg_purchase_frequency decimal(10,1)", ()),
    "rfm_score_grid": (
        rfm.rfm_score_grid, rfm.RFM_SCORE_GRID_SQL,
        "r_score int, f_score int, m_score int, customers bigint, revenue decimal(38,2), segment string", ()),
    "rfm_segment_by_country": (
        rfm.rfm_segment_by_country, rfm.RFM_SEGMENT_BY_COUNTRY_SQL,
        "country string, segment string, customers bigint, revenue decimal(38,2)", ()),
    "line_economics": (
        products.line_economics, products.LINE_ECONOMICS_SQL,
        "orderkey bigint, linenumber int, categoryname string, customerkey bigint, line_revenue decimal(38,6), "
        "line_cost decimal(38,6), line_margin double", ()),
    "category_profitability": (
        products.category_profitability, products.CATEGORY_PROFITABILITY_SQL,
        "categoryname string, unique_customers bigint, total_revenue decimal(38,0), pct_of_revenue decimal(4,1), "
        "gross_profit decimal(38,0), avg_margin_pct decimal(10,1), revenue_per_customer decimal(38,0)", ()),
    "subcategory_profitability": (
        products.subcategory_profitability, products.SUBCATEGORY_PROFITABILITY_SQL,
        "categoryname string, subcategoryname string, unique_customers bigint, total_revenue decimal(38,0), "
        "pct_of_revenue decimal(4,1), gross_profit decimal(38,0), avg_margin_pct decimal(10,1), "
        "revenue_per_customer decimal(38,0)", ()),
    "category_monthly_profit": (
        products.category_monthly_profit, products.CATEGORY_MONTHLY_PROFIT_SQL,
        "month date, categoryname string, revenue decimal(38,6), gross_profit decimal(38,6), margin_pct double", ()),
    "top_products_per_category": (
        products.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL,
        "categoryname string, rank int, productkey bigint, revenue decimal(38,6), units bigint", ()),
    "category_cross_purchase": (
        products.category_cross_purchase, products.CATEGORY_CROSS_PURCHASE_SQL,
        "category_a string, category_b string, both_customers bigint, customers_a bigint, customers_b bigint, "
        "lift double", ()),
    "customer_primary_category": (
        products.customer_primary_category, products.CUSTOMER_PRIMARY_CATEGORY_SQL,
        "customerkey bigint, primary_category string, category_revenue decimal(38,6), share double, "
        "categories bigint", ()),
    "purchase_types": (
        returning.purchase_types, returning.PURCHASE_TYPES_SQL,
        "customerkey bigint, orderdate date, order_month date, total_net_revenue decimal(38,6), "
        "customer_type string", ()),
    "cohort_retention_matrix": (
        cohort_reports.cohort_retention_matrix, cohort_reports.COHORT_RETENTION_MATRIX_SQL,
        "cohort_month date, month_offset int, active_customers bigint, cohort_size bigint, retention double", ()),
    "cohort_revenue_by_order_year": (
        cohort_reports.cohort_revenue_by_order_year, cohort_reports.COHORT_REVENUE_BY_ORDER_YEAR_SQL,
        "cohort_year int, order_year int, customers bigint, revenue decimal(38,6)", ()),
    "cohort_cumulative_ltv": (
        cohort_reports.cohort_cumulative_ltv, cohort_reports.COHORT_CUMULATIVE_LTV_SQL,
        "cohort_month date, month_offset int, cohort_size bigint, cumulative_revenue decimal(38,6), "
        "revenue_per_customer double", ()),
    "repeat_purchase_rate_by_cohort": (
        cohort_reports.repeat_purchase_rate_by_cohort, cohort_reports.REPEAT_PURCHASE_RATE_BY_COHORT_SQL,
        "cohort_year int, customers bigint, repeat_customers bigint, repeat_rate double", ()),
    "second_purchase_gap": (
        cohort_reports.second_purchase_gap, cohort_reports.SECOND_PURCHASE_GAP_SQL,
        "customerkey bigint, cohort_year int, first_purchase_date date, second_purchase_date date, gap_days int", ()),
    "interpurchase_gap_stats": (
        cohort_reports.interpurchase_gap_stats, cohort_reports.INTERPURCHASE_GAP_STATS_SQL,
        "customerkey bigint, purchase_days bigint, mean_gap_days double, max_gap_days int", ()),
    "reactivations_monthly": (
        cohort_reports.reactivations_monthly, cohort_reports.REACTIVATIONS_MONTHLY_SQL,
        "month date, reactivated_customers bigint, reactivation_days bigint, reactivation_revenue decimal(38,6)", ()),
    "revenue_by_country_month": (
        cohort_reports.revenue_by_country_month, cohort_reports.REVENUE_BY_COUNTRY_MONTH_SQL,
        "month date, country string, customers bigint, revenue decimal(38,6)", ()),
    "new_customers_by_country_month": (
        cohort_reports.new_customers_by_country_month, cohort_reports.NEW_CUSTOMERS_BY_COUNTRY_MONTH_SQL,
        "first_month date, country string, new_customers bigint, first_month_revenue decimal(38,6)", ()),
    "revenue_by_currency_month": (
        sales_mix.revenue_by_currency_month, sales_mix.REVENUE_BY_CURRENCY_MONTH_SQL,
        "order_month date, currencycode string, lines bigint, local_revenue decimal(38,6), "
        "usd_revenue decimal(38,6)", ()),
    "monthly_orders_aov": (
        sales_mix.monthly_orders_aov, sales_mix.MONTHLY_ORDERS_AOV_SQL,
        "order_month date, orders bigint, lines bigint, revenue decimal(38,6), avg_order_value double", ()),
    "basket_size_distribution": (
        sales_mix.basket_size_distribution, sales_mix.BASKET_SIZE_DISTRIBUTION_SQL,
        "lines_in_order bigint, orders bigint, revenue decimal(38,6), units bigint", ()),
    "store_channel_revenue": (
        sales_mix.store_channel_revenue, sales_mix.STORE_CHANNEL_REVENUE_SQL,
        "order_month date, channel string, customers bigint, orders bigint, revenue decimal(38,6)", ()),
    "store_revenue_ranking": (
        sales_mix.store_revenue_ranking, sales_mix.STORE_REVENUE_RANKING_SQL,
        "storekey bigint, countryname string, revenue decimal(38,6), customers bigint, country_rank int", ()),
    "category_repeat_rate": (
        products.category_repeat_rate, products.CATEGORY_REPEAT_RATE_SQL,
        "cohort_year int, categoryname string, buyers bigint, repeat_buyers bigint, repeat_rate double", ()),
    "ltv_by_first_category": (
        ltv.ltv_by_first_category, ltv.LTV_BY_FIRST_CATEGORY_SQL,
        "first_category string, customer_segment string, customers bigint, total_ltv decimal(38,6), "
        "share_of_category double", ()),
    "rfm_segment_monthly_revenue": (
        rfm.rfm_segment_monthly_revenue, rfm.RFM_SEGMENT_MONTHLY_REVENUE_SQL,
        "month_of_year date, segment string, customers bigint, total_revenue decimal(38,6)", ()),
    "repeat_purchase_survival": (
        cohort_reports.repeat_purchase_survival, cohort_reports.REPEAT_PURCHASE_SURVIVAL_SQL,
        "cohort_year int, days int, at_risk bigint, returned bigint, not_returned_share double", ()),
    "store_revenue_per_open_month": (
        sales_mix.store_revenue_per_open_month, sales_mix.STORE_REVENUE_PER_OPEN_MONTH_SQL,
        "storekey bigint, countryname string, revenue decimal(38,6), open_months int, "
        "revenue_per_open_month decimal(38,6), country_rank int", ()),
    "late_arrival_profile": (
        sales_mix.late_arrival_profile, sales_mix.LATE_ARRIVAL_PROFILE_SQL,
        "order_month date, lines bigint, late_lines bigint, late_share double, max_delay_days int", ()),
    "orphan_key_audit": (
        audits.orphan_key_audit, audits.ORPHAN_KEY_AUDIT_SQL,
        "dimension string, orphan_lines bigint, missing_keys bigint, orphan_revenue decimal(38,6)", ()),
    "duplicate_line_audit": (
        audits.duplicate_line_audit, audits.DUPLICATE_LINE_AUDIT_SQL,
        "orderkey bigint, linenumber int, copies bigint, versions bigint, changed boolean", ()),
    "fx_rate_fill": (
        audits.fx_rate_fill, audits.FX_RATE_FILL_SQL,
        "orderkey bigint, linenumber int, orderdate date, currencycode string, exchangerate decimal(12,6), "
        "rate_source string, usd_amount decimal(38,6)", ()),
    "fx_rate_mismatch_audit": (
        audits.fx_rate_mismatch_audit, audits.FX_RATE_MISMATCH_AUDIT_SQL,
        "orderkey bigint, linenumber int, orderdate date, currencycode string, exchangerate decimal(12,6), "
        "table_rate decimal(12,6), rel_diff double", ()),
    "revenue_restatement_history": (
        audits.revenue_restatement_history, audits.REVENUE_RESTATEMENT_HISTORY_SQL,
        "order_month date, known_month date, lines bigint, revenue decimal(38,6), lines_change bigint, "
        "revenue_change decimal(38,6)", ()),
    "frequently_bought_together": (
        products.frequently_bought_together, products.FREQUENTLY_BOUGHT_TOGETHER_SQL,
        "productkey bigint, position int, other_productkey bigint, shared_orders bigint, confidence double, "
        "lift double", ()),
    "net_sales_after_returns": (
        returns.net_sales_after_returns, returns.NET_SALES_AFTER_RETURNS_SQL,
        "orderkey bigint, linenumber int, orderdate date, customerkey bigint, productkey bigint, "
        "usd_amount decimal(38,6), returned_quantity bigint, refund_usd decimal(38,6), net_usd_amount decimal(38,6)", ()),
    "rejected_returns": (
        returns.rejected_returns, returns.REJECTED_RETURNS_SQL,
        "returnkey bigint, orderkey bigint, linenumber int, returndate date, quantity int, "
        "refundamount decimal(14,6), loaded_at timestamp, quarantine_reason string", ()),
    "net_revenue_by_category_month": (
        returns.net_revenue_by_category_month, returns.NET_REVENUE_BY_CATEGORY_MONTH_SQL,
        "order_month date, categoryname string, gross_revenue decimal(38,6), refunds decimal(38,6), "
        "net_revenue decimal(38,6), refunded_share double", ()),
    "refund_reserve": (
        returns.refund_reserve, returns.REFUND_RESERVE_SQL,
        "order_month date, gross_revenue decimal(38,6), refunds_so_far decimal(38,6), expected_refunds double, "
        "reserve double", ()),
    "cohort_by_customer": (
        published.cohort_by_customer, ingest.COHORT_VIEW_BUILD_SQL,
        "customerkey bigint, orderdate date, total_net_revenue decimal(38,6), num_orders bigint, "
        "countryfull string, age int, givenname string, surname string, first_purchase_date date, "
        "cohort_year int", ()),
    "customer_feature_snapshots": (
        customers.customer_feature_snapshots, customers.CUSTOMER_FEATURE_SNAPSHOTS_SQL,
        "customerkey bigint, snapshot date, days_since_last_purchase int, purchase_days bigint, "
        "revenue decimal(38,6), revenue_last_year decimal(38,6), bought_next_6_months boolean", ()),
    "currency_effect_on_revenue": (
        drivers.currency_effect_on_revenue, drivers.CURRENCY_EFFECT_ON_REVENUE_SQL,
        "order_month date, currencycode string, usd_revenue decimal(38,6), base_rate decimal(12,6), "
        "constant_revenue decimal(38,6), currency_effect decimal(38,6)", ()),
    "spend_per_customer_drivers": (
        drivers.spend_per_customer_drivers, drivers.SPEND_PER_CUSTOMER_DRIVERS_SQL,
        "year_end date, customers bigint, revenue_per_customer double, orders_per_customer double, "
        "units_per_order double, revenue_per_unit double, change double, orders_effect double, "
        "units_effect double, price_effect double",
        ("revenue_per_customer", "orders_per_customer", "units_per_order", "revenue_per_unit", "change",
         "orders_effect", "units_effect", "price_effect")),
    "shopper_dimension_clean": (
        audits.shopper_dimension_clean, audits.SHOPPER_DIMENSION_CLEAN_SQL,
        "customerkey bigint, givenname string, surname string, age int, countryfull string, country string, "
        "email string", ()),
    "rfm_segment_migration": (
        rfm_history.rfm_segment_migration, rfm_history.RFM_SEGMENT_MIGRATION_SQL,
        "segment_a string, segment_b string, customers bigint", ()),
    "rfm_quarterly_history": (
        rfm_history.rfm_quarterly_history, rfm_history.RFM_QUARTERLY_HISTORY_SQL,
        "quarter_end date, segment string, customers bigint, avg_monetary double", ()),
    "customer_profile": (
        rfm_history.customer_profile, rfm_history.CUSTOMER_PROFILE_SQL,
        "customerkey bigint, countryfull string, age int, cohort_year int, first_purchase_date date, "
        "last_purchase_date date, frequency bigint, monetary decimal(38,6), customer_segment string, "
        "customer_status string, segment string", ()),
}


def _schema_text(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql, schema, float_cols = CASES[name]
    df = job(spark, data_dir(folder))
    assert _schema_text(df) == schema
    assert_same_rows(df, sql, data_dir(folder), float_cols)
