"""Quality rules, routing and metrics against DuckDB statements."""

import pytest
from hypothesis import strategies as st
from quayside.plans import quality_reports as qr
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("func,sql", [
    (qr.dq_row_outcomes_report, qr.ORDER_ROW_OUTCOMES_SQL),
    (qr.dq_rule_outcomes_report, qr.RULE_OUTCOMES_SQL),
    (qr.dq_route_orders_report, qr.ROUTE_ORDERS_SQL),
    (qr.dq_route_items_report, qr.ROUTE_ITEMS_SQL),
    (qr.quarantined_items_report, qr.QUARANTINED_ITEMS_SQL),
    (qr.dq_metrics_report, qr.QUALITY_METRICS_SQL),
    (qr.repeated_customer_ids_report, qr.REPEATED_CUSTOMER_IDS_SQL),
    (qr.quarantine_reasons_by_day_report, qr.QUARANTINE_REASONS_SQL),
])
def test_matches_duckdb(spark, mid_dir, func, sql):
    assert_same_rows(func(spark, mid_dir), duck_rows(mid_dir, sql))


def test_odd_rows(spark, odd_dir):
    for func, sql in [(qr.dq_row_outcomes_report, qr.ORDER_ROW_OUTCOMES_SQL),
                      (qr.dq_rule_outcomes_report, qr.RULE_OUTCOMES_SQL),
                      (qr.repeated_customer_ids_report, qr.REPEATED_CUSTOMER_IDS_SQL)]:
        assert_same_rows(func(spark, odd_dir), duck_rows(odd_dir, sql))


_ids = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "a", "A ", ""]))
