import datetime as dt
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens.plans import dimension
from shoplens.sources.records import check_record_counts, flatten_records, nested_records_scan
from shoplens.sources.tables import read_table
from tests.oracle import rows_of_spark

REPORT_SCHEMA = ("client string, date date, total_visitors bigint, total_orders bigint, "
                 "total_revenue decimal(28,2), total_currency string")


def copy_with(src, replacements):
    """A fresh data folder: links to the source tables, with some tables replaced."""
    folder = tempfile.mkdtemp(prefix="shoplens-data-")
    for name in os.listdir(src):
        if name.replace(".parquet", "") not in replacements:
            os.symlink(os.path.join(src, name), os.path.join(folder, name))
    for table, arrow in replacements.items():
        pq.write_table(arrow, os.path.join(folder, f"{table}.parquet"))
    return folder


def test_empty_blocklist_fails_before_writing(spark, sf0001, scratch):
    empty = pa.table({"name": pa.array([], pa.string())})
    data = copy_with(sf0001, {"blocklist": empty})
    with pytest.raises(ValueError, match="blocklist is empty"):
        dimension.run_client_dimension(spark, data, "client_dim_empty", f"{scratch}/m")
    assert not spark.catalog.tableExists("client_dim_empty")
    assert not os.path.exists(f"{scratch}/m")
    with pytest.raises(ValueError):
        dimension.blocklist_removed_rows(spark, data).count()


def test_upper_case_blocklist_entry_removes_nothing(spark):
    # Made-up clients and blocklist entries for the test.
    clients = spark.createDataFrame([(1, 1, "acme", "s1"), (1, 2, None, None), (2, 3, "beta", None)],
                                    "cluster int, id bigint, name string, site_id string")
    block = spark.createDataFrame([("ACME",), ("beta",), ("beta",)], "name string")
    from shoplens.operators.joins import blocklist_anti_join

    kept = sorted(r.id for r in blocklist_anti_join(clients, block, "name").collect())
    assert kept == [1, 2]


def test_nested_json_flattens_like_the_table(spark, sf0001, scratch):
    pages = read_table(spark, sf0001, "crm_site_pages")
    pages.write.json(f"{scratch}/crm")
    again = nested_records_scan(spark, f"{scratch}/crm", pages.schema)
    assert rows_of_spark(dimension.site_records(again)) == rows_of_spark(dimension.site_records(pages))
    assert check_record_counts(pages) == []


def test_flatten_keeps_repeated_leaf_names_apart(spark):
    # Made-up record: a NULL director must not erase the owner's name.
    df = spark.createDataFrame(
        [({"name": "acct", "owner": {"name": "o1"}, "director": None, "attributes": {"type": "A"}},)],
        "account struct<attributes: struct<type: string>, name: string, owner: struct<name: string>, "
        "director: struct<name: string>>")
    row = flatten_records(df).first().asDict()
    assert row == {"account_name": "acct", "account_owner_name": "o1", "account_director_name": None}


def test_missing_shard_fails_the_load(spark, sf0001, scratch):
    shards = pq.read_table(os.path.join(sf0001, "shard_clients.parquet"))
    mask = [c != 7 for c in shards.column("cluster").to_pylist()]
    data = copy_with(sf0001, {"shard_clients": shards.filter(pa.array(mask))})
    with pytest.raises(RuntimeError, match=r"shards without rows: \[7\]"):
        dimension.run_client_dimension(spark, data, "client_dim_noshard", f"{scratch}/m")


def test_incomplete_crm_paging_is_refused(spark, sf001):
    pages = pq.read_table(os.path.join(sf001, "crm_site_pages.parquet"))
    assert pages.num_rows > 1
    # Drop the last page, as if the query had been cut off.
    data = copy_with(sf001, {"crm_site_pages": pages.slice(0, pages.num_rows - 1)})
    with pytest.raises(ValueError, match="do not add up"):
        dimension.crm_site_records(spark, data)
    audit = dimension.crm_page_audit(spark, data).collect()
    assert not any(r.complete for r in audit)


def test_client_matched_only_to_an_empty_site_is_reported_not_loaded(spark, sf0001):
    from pyspark.sql import functions as F

    pages = read_table(spark, sf0001, "crm_site_pages")
    clients = dimension.active_shard_clients(spark, sf0001).where("name IS NOT NULL")
    sites = dimension.site_records(pages)
    target = (clients.join(sites, clients["name"] == sites["name_key"]).select("site_id", "name")
              .orderBy("site_id").first())
    # Made-up damage for the test: every field of that one site record except its name becomes NULL.
    record_type = pages.schema["records"].dataType.elementType

    def emptied(r):
        out = r
        for field in record_type.fields:
            if field.name != "name":
                out = out.withField(field.name, F.lit(None).cast(field.dataType))
        return F.when(r["site_id"] == F.lit(target.site_id), out).otherwise(r)

    damaged = pages.withColumn("records", F.transform("records", emptied))
    folder = tempfile.mkdtemp(prefix="shoplens-data-")
    damaged.write.parquet(os.path.join(folder, "crm_site_pages.parquet"))
    for name in os.listdir(sf0001):
        if name != "crm_site_pages.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    report = {r.name for r in dimension.missing_site_report(spark, folder).collect()}
    loaded = {r.name for r in dimension.client_dimension_load(spark, folder).collect()}
    assert target.name in report
    if sites.where(F.col("name_key") == target.name).count() == 1:
        assert target.name not in loaded
