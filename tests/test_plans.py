"""Physical-plan checks: the shapes that would not survive a large cluster."""

import contextlib
import io

import pytest

from shoplens.plans import conversion, journeys, product_profile


def explained(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan_of(df) -> str:
    return explained(df, "simple")


def test_time_range_reaches_the_scan(spark, sf0001):
    plan = explained(conversion.conversion_report(spark, sf0001))
    assert "GreaterThanOrEqual(ts,2024-01-01T00:00)" in plan and "LessThan(ts,2024-04-01T00:00)" in plan
    assert "page_url" not in plan


def test_last_touches_read_the_views_once(spark, sf0001):
    assert explained(journeys.last_touch_revenue(spark, sf0001)).count("page_views.parquet]") == 1


def test_top_values_are_limited_before_the_shuffle(spark, sf0001):
    plan = explained(product_profile.product_category_summary(spark, sf0001), "simple")
    assert plan.count("WindowGroupLimit") >= 2


def test_stored_client_key_reaches_the_scan(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from shoplens.operators.filters import event_scope
    from shoplens.sources.tables import read_table

    views = read_table(spark, sf0001, "page_views")
    views.withColumn("client_key", F.lower("client")).write.parquet(f"{scratch}/pv")
    stored = spark.read.parquet(f"{scratch}/pv")
    scoped = event_scope(stored, "2024-01-01", "2024-03-31", client="KestrelHome", product="curations")
    assert "EqualTo(client_key,kestrelhome)" in explained(scoped)
    plain = event_scope(views, "2024-01-01", "2024-03-31", client="KestrelHome", product="curations")
    assert scoped.count() == plain.count()
