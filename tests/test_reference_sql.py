"""Each analysis against DuckDB SQL that states what it returns, at sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from fieldsales.operators import assignments as A
from fieldsales.operators import benchmarks as B
from fieldsales.operators import cleaning as C
from fieldsales.operators import cross_sell as X
from fieldsales.operators import decline as D
from fieldsales.operators import findings as FD
from fieldsales.operators import harmonise as H
from fieldsales.operators import kpis as K
from fieldsales.operators import periods as PR
from fieldsales.operators import recommend as RD
from fieldsales.operators import reconcile as RC
from fieldsales.operators import scoping as SC
from fieldsales.plans import jobs
from tests.compare import assert_same, duck

CASES = {
    "clean_invoice_lines": (jobs.sales, C.CLEAN_INVOICE_LINES_SQL),
    "parse_sale_dates": (jobs.parse_sale_dates, C.PARSE_SALE_DATES_SQL),
    "coerce_measures": (jobs.coerce_measures, C.COERCE_MEASURES_SQL),
    "parse_visit_frequency": (jobs.parse_visit_frequency, C.PARSE_VISIT_FREQUENCY_SQL),
    "parse_call_duration": (jobs.parse_call_duration, C.PARSE_CALL_DURATION_SQL),
    "cleaning_rejects": (jobs.cleaning_rejects, C.CLEANING_REJECTS_SQL),
    "cleaning_audit": (jobs.cleaning_audit, C.CLEANING_AUDIT_SQL),
    "invoice_reconciliation": (jobs.invoice_reconciliation, RC.INVOICE_RECONCILIATION_SQL),
    "duplicate_lines": (jobs.duplicate_lines, C.DUPLICATE_LINES_SQL),
    "yearly_decline": (jobs.yearly_decline, D.YEARLY_DECLINE_SQL),
    "period_decline": (jobs.period_decline, D.PERIOD_DECLINE_SQL),
    "decline_findings": (jobs.decline_findings, D.DECLINE_FINDINGS_SQL),
    "period_summary": (jobs.period_summary, D.PERIOD_SUMMARY_SQL),
    "decline_history": (jobs.decline_history, D.DECLINE_HISTORY_SQL),
    "decline_history_by_store_product": (jobs.decline_history_by_store_product, D.DECLINE_HISTORY_BY_STORE_PRODUCT_SQL),
    "manager_kpis_by_month": (jobs.manager_kpis_by_month, K.MANAGER_KPIS_BY_MONTH_SQL),
    "harmonised_sales": (jobs.harmonised_sales, H.HARMONISED_SALES_SQL),
    "latest_periods": (jobs.latest_periods, D.LATEST_PERIODS_SQL),
    "decline_by_store_product": (jobs.decline_by_store_product, D.DECLINE_BY_STORE_PRODUCT_SQL),
    "manager_decline_findings": (jobs.manager_decline_findings, D.MANAGER_DECLINE_FINDINGS_SQL),
    "scoped_sales": (jobs.scoped_sales, SC.SCOPED_SALES_SQL),
    "filter_values": (jobs.filter_values, SC.FILTER_VALUES_SQL),
    "sales_kpis": (jobs.sales_kpis, K.SALES_KPIS_SQL),
    "scope_kpis": (jobs.scope_kpis, K.SCOPE_KPIS_SQL),
    "store_product_period_revenue": (jobs.store_product_period_revenue, PR.STORE_PRODUCT_PERIOD_REVENUE_SQL),
    "store_profiles": (jobs.store_profiles, X.STORE_PROFILES_SQL),
    "product_stats": (jobs.product_stats, X.PRODUCT_STATS_SQL),
    "basket_pair_counts": (jobs.basket_pair_counts, X.BASKET_PAIR_COUNTS_SQL),
    "missing_products": (jobs.missing_products, X.MISSING_PRODUCTS_SQL),
    "bundle_opportunities": (jobs.bundle_opportunities, X.BUNDLE_OPPORTUNITIES_SQL),
    "cross_sell_findings": (jobs.cross_sell_findings, X.CROSS_SELL_FINDINGS_SQL),
    "revenue_growth": (jobs.revenue_growth, B.REVENUE_GROWTH_SQL),
    "under_serviced": (jobs.under_serviced, B.UNDER_SERVICED_SQL),
    "high_potential_regions": (jobs.high_potential_regions, B.HIGH_POTENTIAL_REGIONS_SQL),
    "top_regions": (jobs.top_regions, B.TOP_REGIONS_SQL),
    "visit_optimisation": (jobs.visit_optimisation, B.VISIT_OPTIMISATION_SQL),
    "salesperson_productivity": (jobs.salesperson_productivity, B.SALESPERSON_PRODUCTIVITY_SQL),
    "peer_benchmarks": (jobs.peer_benchmarks, B.PEER_BENCHMARKS_SQL),
    "scope_summary": (jobs.scope_summary, B.SCOPE_SUMMARY_SQL),
    "top_revenue_gaps": (jobs.top_revenue_gaps, B.TOP_REVENUE_GAPS_SQL),
    "top_under_serviced": (jobs.top_under_serviced, B.TOP_UNDER_SERVICED_SQL),
    "top_visit_gaps": (jobs.top_visit_gaps, B.TOP_VISIT_GAPS_SQL),
    "top_productivity_gaps": (jobs.top_productivity_gaps, B.TOP_PRODUCTIVITY_GAPS_SQL),
    "combined_findings": (jobs.combined_findings, FD.COMBINED_FINDINGS_SQL),
    "findings_csv_roundtrip": (jobs.findings_csv_roundtrip, FD.COMBINED_FINDINGS_SQL),
    "sales_report": (jobs.sales_report, FD.COMBINED_FINDINGS_SQL),
    "filtered_findings": (jobs.filtered_findings, FD.FILTERED_FINDINGS_SQL),
    "findings_summary": (jobs.findings_summary, FD.FINDINGS_SUMMARY_SQL),
    "product_impact": (jobs.product_impact, FD.PRODUCT_IMPACT_SQL),
    "top_impact_products": (jobs.top_impact_products, FD.TOP_IMPACT_PRODUCTS_SQL),
    "findings_page": (jobs.findings_page, FD.FINDINGS_PAGE_SQL),
    "store_findings_rollup": (jobs.store_findings_rollup, FD.STORE_FINDINGS_ROLLUP_SQL),
    "recommended_products": (jobs.recommended_products, RD.RECOMMENDED_PRODUCTS_SQL),
    "store_assignments": (jobs.store_assignments, A.STORE_ASSIGNMENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
