"""The day-partitioned event tables: against reference SQL, and loaded again with late events."""

import datetime as dt

import pytest

from shoplens.plans import conversion, traffic_store
from shoplens.plans.sql import reference_sql
from shoplens.sources.tables import read_table, schema_of
from tests.oracle import assert_same, duck, rows_of_spark
from tests.test_plans import explained


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_load_twice_and_report_from_the_store(spark, request, scratch, which):
    data_dir, store = request.getfixturevalue(which), f"{scratch}/store"
    for _ in range(2):
        assert_same(traffic_store.traffic_store_load(spark, data_dir, store), duck(data_dir), reference_sql("traffic_store_load"))
    views, orders = (spark.read.parquet(f"{store}/{name}") for name in traffic_store.EVENT_IDS)
    assert views.count() == read_table(spark, data_dir, "page_views").select("view_id").distinct().count()
    report = conversion.Attribution.from_events(views, orders).report()
    assert rows_of_spark(report) == rows_of_spark(conversion.conversion_report_all_clients(spark, data_dir))
    one_day = conversion.Attribution.from_events(views, orders, start="2024-02-01", end="2024-02-01", client="kestrelhome").report()
    plan = explained(one_day)
    assert "PartitionFilters: [isnotnull(date" in plan and "EqualTo(client_key,kestrelhome)" in plan


def test_late_events_join_their_day(spark, scratch):
    """Made-up views: the second load brings one late event and one copy."""
    def load(*rows):
        views = spark.createDataFrame([(i, "A", ts, "v", "qa", "/", None) for i, ts in rows], schema_of("page_views"))
        traffic_store.store_events(views, f"{scratch}/views", "view_id")

    first, second = dt.datetime(2024, 2, 1, 12), dt.datetime(2024, 2, 2, 12)
    load((1, first), (2, second), (2, second))
    load((1, first), (3, first))
    found = sorted((row.view_id, row.date.day, row.client, row.client_key) for row in spark.read.parquet(f"{scratch}/views").collect())
    assert found == [(1, 1, "A", "a"), (2, 2, "A", "a"), (3, 1, "A", "a")]
