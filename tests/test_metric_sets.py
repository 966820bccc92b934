import pytest
from pyspark.sql import functions as F

from shoplens.plans import conversion
from shoplens.plans.metric_sets import DEFAULT_METRICS, run_metric_set
from tests.oracle import rows_of_spark


def test_default_set_matches_the_report_pieces(spark, sf001):
    merged = conversion.named_metric_set(spark, sf001)
    report = conversion.conversion_report(spark, sf001)
    visitors = merged.select("client", "date", "total_visitors").distinct()
    assert rows_of_spark(visitors) == rows_of_spark(report.select("client", "date", "total_visitors").distinct())
    # The report turns a NULL revenue sum into 0; the merged metrics keep what the metric returned.
    got = merged.where("total_currency IS NOT NULL").select(
        "client", "date", F.coalesce("total_revenue", F.lit(0).cast("decimal(28,2)")).alias("total_revenue"),
        "total_currency")
    want = report.where("total_currency IS NOT NULL").select("client", "date", "total_revenue", "total_currency")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_function_metrics_and_bound_parameters(spark, sf001):
    def views(page_views, order_events, params):
        scoped = page_views.where((F.lower("client") == params["client"]) & (F.lower("product") == params["product"]))
        return scoped.groupBy(F.lower("client").alias("client"), F.to_date("ts").alias("date")).agg(
            F.count("*").alias("views"))

    # The client is given in another case; parameters are lower-cased and bound, never pasted.
    merged = run_metric_set(spark, sf001, {"visitors": DEFAULT_METRICS["total_visitors"], "views": views},
                            client="KestrelHome", product="Curations", start="2024-01-01", end="2024-01-31")
    rows = merged.collect()
    assert rows and all(r.client == "kestrelhome" and r.views >= r.total_visitors for r in rows)
    assert max(r.date for r in rows).isoformat() <= "2024-01-31"


def test_metric_without_keys_is_refused(spark, sf001):
    with pytest.raises(ValueError, match="lacks columns"):
        run_metric_set(spark, sf001, {"bad": "SELECT 1 AS x"}, client="a", product="b",
                       start="2024-01-01", end="2024-01-02")
