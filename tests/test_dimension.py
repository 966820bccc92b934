import pytest

from shoplens.plans import dimension
from shoplens.plans.sql import reference_sql
from tests.oracle import assert_same, duck

ORACLE_QUERIES = [
    "active_shard_clients", "crm_site_records", "client_site_matches", "blocklist_removed_rows",
    "booked_amount_in_base", "duplicate_client_names", "crm_sites_without_client", "missing_site_report",
    "client_dimension_load", "client_load_stage_counts", "client_root_parent", "clients_without_traffic",
    "traffic_without_client",
]


def test_stage_counts_add_up(spark, sf001):
    counts = {r.stage: r.rows for r in dimension.client_load_stage_counts(spark, sf001).collect()}
    assert counts["retrieved"] == sum(counts[s] for s in ("blocklisted", "excluded", "skipped", "inserted"))
    assert counts["inserted"] == dimension.client_dimension_load(spark, sf001).count()


def test_missing_sites_are_never_loaded(spark, sf001):
    missing = dimension.missing_site_report(spark, sf001)
    loaded = dimension.client_dimension_load(spark, sf001).select("cluster", "id", "name")
    assert missing.join(loaded, ["cluster", "id"], "left_semi").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_crm_page_audit(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = dimension.crm_page_audit(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql("crm_page_audit"))
    assert all(r.complete for r in df.collect())
