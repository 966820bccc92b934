import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shoplens.plans import conversion
from shoplens.plans.sql import reference_sql
from shoplens.streaming import conversion_streams, post_streams, sinks
from tests.oracle import assert_same, duck, rows_of_spark

STREAM_QUERIES = [
    (conversion_streams, "page_view_stream_daily_visitors"), (conversion_streams, "order_stream_daily_revenue"),
    (conversion_streams, "conversion_stream_report"), (post_streams, "post_stream_export"),
    (post_streams, "post_stream_capture"), (post_streams, "post_stream_hourly_counts"),
]


def split_table(src_dir, name, parts):
    """Copy a table into a fresh folder as ``parts`` files, in stored (arrival) order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="shoplens-src-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i}.parquet")
        files.append((path, table.slice(i * step, step)))
    return folder, files


def test_conversion_stream_survives_restart_and_late_rows(spark, sf0001):
    folder, v_files = split_table(sf0001, "page_views", 2)
    o_folder, o_files = split_table(sf0001, "order_events", 2)
    run = tempfile.mkdtemp(prefix="shoplens-run-")
    out, ckpt, landing = f"{run}/out", f"{run}/ckpt", f"{run}/landing"
    # First half of both tables, then stop.
    pq.write_table(v_files[0][1], v_files[0][0])
    pq.write_table(o_files[0][1], os.path.join(folder, os.path.basename(o_files[0][0])))
    q = conversion_streams.start_conversion_report(spark, folder, out, ckpt, landing)
    q.awaitTermination()
    # The rest arrives (later days and late rows for earlier days); restart on the same checkpoint.
    pq.write_table(v_files[1][1], v_files[1][0])
    pq.write_table(o_files[1][1], os.path.join(folder, os.path.basename(o_files[1][0])))
    q = conversion_streams.start_conversion_report(spark, folder, out, ckpt, landing)
    q.awaitTermination()
    got = spark.read.parquet(out).select(*conversion.REPORT_COLUMNS)
    want = conversion.conversion_report_all_clients(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_visitor_stream_restart_counts_once(spark, sf0001):
    folder, files = split_table(sf0001, "page_views", 3)
    run = tempfile.mkdtemp(prefix="shoplens-run-")
    for path, part in files:
        pq.write_table(part, path)
        q = conversion_streams.start_daily_visitors(spark, folder, f"{run}/out", f"{run}/ckpt", f"{run}/land")
        q.awaitTermination()
    # Replaying the last file's rows changes nothing: redelivered events add nothing.
    pq.write_table(files[-1][1], os.path.join(folder, "page_views-replay.parquet"))
    conversion_streams.start_daily_visitors(spark, folder, f"{run}/out", f"{run}/ckpt",
                                           f"{run}/land").awaitTermination()
    got = spark.read.parquet(f"{run}/out").select("client", "date", "total_visitors")
    assert_same(got, duck(sf0001), reference_sql("page_view_stream_daily_visitors"))


def test_upsert_replaces_only_changed_keys(spark):
    path = tempfile.mkdtemp(prefix="shoplens-upsert-") + "/t"
    first = spark.createDataFrame([("a", "2024-01-01", 1), ("b", "2024-01-01", 2), ("a", "2024-01-02", 3)],
                                  "k string, d string, v int").selectExpr("k", "cast(d as date) as date", "v")
    sinks.upsert(spark, first, path, ["k", "date"])
    second = spark.createDataFrame([("a", "2024-01-01", 10)], "k string, d string, v int").selectExpr(
        "k", "cast(d as date) as date", "v")
    sinks.upsert(spark, second, path, ["k", "date"])
    sinks.upsert(spark, second, path, ["k", "date"])
    rows = sorted((r.k, str(r.date), r.v) for r in spark.read.parquet(path).collect())
    assert rows == [("a", "2024-01-01", 10), ("a", "2024-01-02", 3), ("b", "2024-01-01", 2)]


def test_one_file_per_batch_revises_days_like_the_batch_job(spark, sf0001):
    folder, v_files = split_table(sf0001, "page_views", 3)
    _, o_files = split_table(sf0001, "order_events", 3)
    for path, part in v_files:
        pq.write_table(part, path)
    for path, part in o_files:
        pq.write_table(part, os.path.join(folder, os.path.basename(path)))
    run = tempfile.mkdtemp(prefix="shoplens-run-")
    q = conversion_streams.start_conversion_report(spark, folder, f"{run}/out", f"{run}/ckpt", f"{run}/landing",
                                                   files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    got = spark.read.parquet(f"{run}/out").select(*conversion.REPORT_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(conversion.conversion_report_all_clients(spark, sf0001))
