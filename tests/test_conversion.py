import pytest

from shoplens.plans import conversion
from shoplens.plans.sql import reference_sql
from tests.oracle import assert_same, duck

ORACLE_QUERIES = [
    "conversion_report", "conversion_report_all_clients", "exposed_visitors", "daily_visitors",
    "daily_orders", "exposed_order_lines", "daily_revenue", "conversion_metric_extracts",
    "conversion_by_product_feature", "order_currency_mix", "late_page_views", "order_id_conflicts",
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_client_conversion_summary(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = conversion.client_conversion_summary(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql("client_conversion_summary"))
