"""The client dimension: shard clients enriched with CRM site records.

Pipeline: active clients from every shard -> left join to flattened CRM
sites on the lower-cased name -> blocklist -> missing-site report -> account
rules -> the 38-column target, converted to the reporting currency -> full
replace of the target table, only after the new rows validate.

The joined frame feeds both the missing-site report and the account rules;
the load writes it once, so that neither re-reads and re-joins the inputs.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.aggregates import stage_counts
from shoplens.operators.filters import (conditional_override, conform_schema, eligible_accounts, exclude_value,
                                       missing_match_report)
from shoplens.operators.hierarchy import root_parents
from shoplens.operators.joins import blocklist_anti_join, blocklist_entries, blocklist_semi_join, currency_convert
from shoplens.session import run_folder
from shoplens.sources.files import csv_sink, table_reload
from shoplens.sources.records import check_record_counts, explode_records, flatten_records, page_audit
from shoplens.sources.tables import SITE_FLAGS, read_table

log = logging.getLogger(__name__)

# Account rules of the load: one account's rows are never loaded, a partner
# account is always loaded with its vertical overridden, and otherwise only
# these account types are loaded.
EXCLUDED_ACCOUNT = "0017Q00001XJunkAAB"
PARTNER_ACCOUNT = "0017Q00001PtnrAAC"
PARTNER_VERTICAL = "partner"
ELIGIBLE_TYPES = ("Customer", "Network Customer", "Cross-Sell", "Prospect")
SHARDS = tuple(range(1, 8))

# Target table columns, in order, with the flat source column each comes from.
TARGET_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("id", "id", "bigint"),
    ("name", "name", "string"),
    ("cluster", "cluster", "int"),
    ("billing_id", "account_billing_id", "string"),
    ("account_name", "account_name", "string"),
    ("parent_account", "account_parent_name", "string"),
    ("account_type", "account_type", "string"),
    ("vertical", "account_vertical", "string"),
    ("industry", "account_industry", "string"),
    ("sub_vertical", "account_sub_vertical", "string"),
    ("success_director", "account_director_name", "string"),
    ("account_owner", "account_owner_name", "string"),
    ("booked_amount", "booked_amount_base", "decimal(18,2)"),
    ("billing_account_name", "account_billing_account_name", "string"),
    ("site_id", "site_id", "string"),
    ("billing_country", "account_billing_country", "string"),
    ("shipping_country", "account_shipping_country", "string"),
    ("account_score", "account_account_score", "string"),
    ("client_partner", "account_partner_name", "string"),
    ("opt_in", None, "int"),
    ("segment", "account_segment", "string"),
    ("region", "account_region", "string"),
    ("sub_region", "account_sub_region", "string"),
    ("country_code", "account_country_code", "string"),
    ("company_size", "account_company_size", "string"),
    ("classification", "account_classification", "string"),
    ("website", "account_website", "string"),
    ("engagement_tier", "account_engagement_tier", "string"),
    ("account_tier", "account_account_tier", "string"),
    ("platform", "platform", "string"),
) + tuple((f, f, "boolean") for f in SITE_FLAGS)


# --------------------------------------------------------------------------- sources

def active_clients(shards: DataFrame) -> DataFrame:
    """Enabled top-level clients: ``enabled = 1`` and no parent; name lower-cased, NULL kept."""
    return (shards.where((F.col("enabled") == 1) & F.col("parent_client_id").isNull())
            .select("cluster", F.col("client_id").alias("id"), F.lower("name").alias("name")))


def check_shards(shards: DataFrame, expected: Sequence[int] = SHARDS, tag: str = "cluster") -> None:
    """Fail unless every expected shard contributed rows (one tiny aggregate)."""
    seen = {r[0] for r in shards.select(tag).distinct().collect()}
    missing = sorted(set(expected) - seen)
    if missing:
        raise RuntimeError(f"shards without rows: {missing}")


def site_records(pages: DataFrame) -> DataFrame:
    """One flat row per CRM site record, with ``site_name`` as stored and its lower-cased ``name_key``."""
    sites = explode_records(pages).select("response_id", "record.*")
    flat = flatten_records(sites, keep=["response_id"], rename={"name": "site_name"})
    return flat.withColumn("name_key", F.lower("site_name"))


def site_columns(sites: DataFrame) -> list[str]:
    """Columns that come from a site and its account (not the page or the name)."""
    return [c for c in sites.columns if c not in ("response_id", "site_name", "name_key")]


def client_site_join(clients: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join of clients to sites on equal lower-cased names; NULL names match nothing."""
    return clients.join(sites, clients["name"] == sites["name_key"], "left")


# --------------------------------------------------------------------------- rules

def _is_partner() -> Column:
    return F.col("account_id") == F.lit(PARTNER_ACCOUNT)


def apply_account_rules(joined: DataFrame) -> DataFrame:
    """Drop the excluded account, keep eligible types or the partner, override the partner's vertical."""
    kept = exclude_value(joined, "account_id", EXCLUDED_ACCOUNT)
    kept = eligible_accounts(kept, "account_type", ELIGIBLE_TYPES, "account_id", always_keep=[PARTNER_ACCOUNT])
    return conditional_override(kept, F.coalesce(_is_partner(), F.lit(False)), "account_vertical", PARTNER_VERTICAL)


def conform_target(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert the booked amount and project to the 38 target columns, by name and type."""
    converted = currency_convert(df, "account_booked_amount", "account_currency", rates, "booked_amount_base")
    return conform_schema(converted, TARGET_COLUMNS)


def load_rules(blocked: Column) -> list[tuple[str, Column]]:
    """The load's rules in order, each as (stage name, "the row fails this rule")."""
    eligible = F.coalesce(F.col("account_type").isin(list(ELIGIBLE_TYPES)) | _is_partner(), F.lit(False))
    return [("blocklisted", blocked),
            ("excluded", F.col("account_id").eqNullSafe(F.lit(EXCLUDED_ACCOUNT))),
            ("skipped", ~eligible)]


# --------------------------------------------------------------------------- inputs

class ClientInputs:
    """The raw tables of the client load and the frames every client query starts from.

    Reading is lazy: only the columns a query later selects are scanned.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.shards = read_table(spark, data_dir, "shard_clients")
        self.pages = read_table(spark, data_dir, "crm_site_pages")
        self.blocklist = read_table(spark, data_dir, "blocklist")
        self.rates = read_table(spark, data_dir, "fx_rates")
        self.clients = active_clients(self.shards)
        self.sites = site_records(self.pages)

    def joined(self) -> DataFrame:
        return client_site_join(self.clients, self.sites)

    def flagged(self) -> DataFrame:
        """The joined rows with ``__entry``, the blocklist entry that equals the client's name, if any."""
        joined, entries = self.joined(), blocklist_entries(self.blocklist).distinct()
        return joined.join(entries, joined["name"] == entries["__entry"], "left")

    def counts(self, flagged: DataFrame) -> DataFrame:
        """Rows per load stage, each of the ``flagged`` rows counted against the first rule it fails."""
        per_stage = stage_counts(flagged, load_rules(F.col("__entry").isNotNull()), passed="inserted", total="retrieved")
        records = self.sites.agg(F.count("*").alias("rows")).select(F.lit("crm_records").alias("stage"), "rows")
        clients = self.clients.agg(F.count("*").alias("rows")).select(F.lit("clients").alias("stage"), "rows")
        return records.unionByName(clients).unionByName(per_stage)

    def after_blocklist(self) -> DataFrame:
        return blocklist_anti_join(self.joined(), self.blocklist, "name")


# --------------------------------------------------------------------------- queries

def active_shard_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled top-level clients of every shard, with the lower-cased name."""
    return active_clients(read_table(spark, data_dir, "shard_clients"))


def crm_site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat CRM site rows: the site's own fields, then the account's, prefixed ``account_``.

    Fails when a query's pages do not add up to its ``total_size`` (a lost
    or truncated page), before any row is returned.
    """
    pages = read_table(spark, data_dir, "crm_site_pages")
    mismatches = check_record_counts(pages)
    if mismatches:
        raise ValueError(f"CRM pages do not add up to total_size: {mismatches}")
    sites = site_records(pages)
    return sites.select(
        "response_id", "site_id", "site_name", "name_key", "account_id", "platform", "receive_curations",
        "account_name", "account_type", "account_vertical", "account_booked_amount", "account_currency",
        "account_parent_name", "account_owner_name", "account_director_name", "account_partner_name")


def crm_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CRM query: pages, records read, declared total and whether the paging is complete."""
    return page_audit(read_table(spark, data_dir, "crm_site_pages"))


def client_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active clients left-joined to CRM sites on the lower-cased name, before any rule."""
    inputs = ClientInputs(spark, data_dir)
    return inputs.joined().select("cluster", "id", "name", "site_id", "account_id", "account_type")


def blocklist_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined client rows whose name is on the blocklist exactly (entries are not lower-cased)."""
    inputs = ClientInputs(spark, data_dir)
    return blocklist_semi_join(inputs.joined(), inputs.blocklist, "name").select("cluster", "id", "name", "site_id")


def booked_amount_in_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's account booked amount, converted to the reporting currency."""
    sites = site_records(read_table(spark, data_dir, "crm_site_pages"))
    converted = currency_convert(sites, "account_booked_amount", "account_currency",
                                 read_table(spark, data_dir, "fx_rates"), "amount_base")
    return converted.select("site_id", "account_id", F.col("account_booked_amount").alias("amount"),
                            F.col("account_currency").alias("currency"), "amount_base")


def duplicate_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by more than one active client row or site record, and how many rows the join makes."""
    inputs = ClientInputs(spark, data_dir)
    clients = (inputs.clients.where(F.col("name").isNotNull())
               .groupBy("name").agg(F.count("*").alias("client_rows")))
    sites = (inputs.sites.where(F.col("name_key").isNotNull())
             .groupBy(F.col("name_key").alias("name")).agg(F.count("*").alias("site_rows")))
    both = clients.join(sites, "name", "full")
    c = F.coalesce("client_rows", F.lit(0)).cast("bigint")
    s = F.coalesce("site_rows", F.lit(0)).cast("bigint")
    return (both.select("name", c.alias("client_rows"), s.alias("site_rows"),
                        F.when(s > 0, c * s).otherwise(c).alias("joined_rows"))
            .where((F.col("client_rows") > 1) | (F.col("site_rows") > 1)))


def crm_sites_without_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM sites whose lower-cased name matches no active client (NULL names included)."""
    inputs = ClientInputs(spark, data_dir)
    names = inputs.clients.select(F.col("name").alias("__client_name")).where(F.col("__client_name").isNotNull())
    return (inputs.sites.join(names, inputs.sites["name_key"] == names["__client_name"], "left_anti")
            .select("site_id", "site_name", "account_id"))


def missing_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, non-blocklisted clients whose joined site and account columns are all NULL."""
    inputs = ClientInputs(spark, data_dir)
    return missing_match_report(inputs.after_blocklist(), site_columns(inputs.sites), ["cluster", "id", "name"])


def client_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the load writes to the 38-column client table."""
    inputs = ClientInputs(spark, data_dir)
    return conform_target(apply_account_rules(inputs.after_blocklist()), inputs.rates)


def client_load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load stage, each joined row counted against the first rule it fails."""
    inputs = ClientInputs(spark, data_dir)
    return inputs.counts(inputs.flagged())


def client_root_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard client's top-level parent on its shard, with the chain length."""
    return root_parents(read_table(spark, data_dir, "shard_clients"))


def clients_without_traffic(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Active clients whose lower-cased name matches no page view's client in the range."""
    from shoplens.functions.dates import in_whole_days

    clients = active_clients(read_table(spark, data_dir, "shard_clients"))
    seen = (read_table(spark, data_dir, "page_views").where(in_whole_days(F.col("ts"), start, end))
            .select(F.lower("client").alias("__seen")).distinct())
    return clients.join(seen, clients["name"] == seen["__seen"], "left_anti")


def traffic_without_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased client names of page views that match no active client, with their distinct views and visitors."""
    clients = active_clients(read_table(spark, data_dir, "shard_clients")).select(
        F.col("name").alias("__client")).where(F.col("__client").isNotNull())
    views = read_table(spark, data_dir, "page_views").select("view_id", "visitor_id", F.lower("client").alias("client"))
    unknown = views.join(clients, views["client"] == clients["__client"], "left_anti")
    return unknown.groupBy("client").agg(F.count_distinct("view_id").alias("views"),
                                         F.count_distinct("visitor_id").alias("visitors"))


# --------------------------------------------------------------------------- the load job

def validate_target(expected_rows: int):
    """A check of the staged client table: 38 columns, keys present and unique, and the expected row count."""
    def check(staged: DataFrame) -> None:
        if [c for c, _, _ in TARGET_COLUMNS] != staged.columns:
            raise ValueError("staged client table does not have the target columns")
        stats = staged.agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("id").isNull() | F.col("cluster").isNull()).alias("null_keys"),
            F.count_distinct(F.struct("cluster", "id", "site_id")).alias("keys")).first()
        if stats["rows"] != expected_rows:
            raise ValueError(f"staged {stats['rows']} rows, the rules kept {expected_rows}")
        if stats["null_keys"]:
            raise ValueError(f"{stats['null_keys']} staged rows lack cluster or id")
        if stats["keys"] != stats["rows"]:
            raise ValueError("staged rows repeat a (cluster, id, site_id) key")
    return check


def run_client_dimension(spark: SparkSession, data_dir: str, target_table: str, report_root: str,
                         run_date: dt.date | None = None, expected_shards: Sequence[int] = SHARDS) -> dict[str, int]:
    """The full client load: checks, stage counts, validated full replace, missing-site report.

    Fails before writing anything if a shard is missing, if a CRM query's
    pages do not add up to its total size, or if the blocklist is empty; a
    load that fails later leaves the old table and writes no report. The
    joined rows are written once to the session's shared folder, and counts,
    table and report all start from there. The report of a day is replaced in
    full, also by an empty one. Returns the stage counts, which are also logged.
    """
    inputs = ClientInputs(spark, data_dir)
    check_shards(inputs.shards, expected_shards)
    mismatches = check_record_counts(inputs.pages)
    if mismatches:
        raise ValueError(f"CRM pages do not add up to total_size: {mismatches}")
    staged = run_folder(spark, "client-load")
    inputs.flagged().write.parquet(staged)
    flagged = spark.read.parquet(staged)
    counts = {r["stage"]: int(r["rows"]) for r in inputs.counts(flagged).collect()}
    log.info("client load stage counts: %s", counts)
    after = flagged.where(F.col("__entry").isNull()).drop("__entry")
    table_reload(conform_target(apply_account_rules(after), inputs.rates), target_table, validate_target(counts["inserted"]))
    report = missing_match_report(after, site_columns(inputs.sites), ["cluster", "id", "name"])
    csv_sink(report, f"{report_root}/run_date={(run_date or dt.date.today()).isoformat()}")
    return counts
