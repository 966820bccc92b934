"""Declared schemas of the raw input tables and a reader for them.

Every table is read with its schema declared, never inferred, so that a
changed or corrupt file fails loudly instead of silently changing types.
Event times are zone-less (``timestamp_ntz``); capture and fetch times are
UTC instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_REF = "struct<attributes: struct<type: string, url: string>, name: string>"

ACCOUNT_FIELDS = (
    "name", "type", "industry", "billing_id", "vertical", "sub_vertical", "billing_account_name",
    "billing_country", "shipping_country", "account_score", "segment", "region", "sub_region",
    "country_code", "company_size", "website", "engagement_tier", "classification", "account_tier",
)
SITE_FLAGS = (
    "receive_brand_answers", "receive_brand_responses", "receive_curations", "receive_qa",
    "receive_reviews", "send_curations", "send_qa", "send_reviews",
)
RELATIONS = ("parent", "owner", "director", "partner")

_ACCOUNT = (
    "struct<attributes: struct<type: string, url: string>, "
    + ", ".join(f"`{f}`: string" for f in ACCOUNT_FIELDS)
    + ", booked_amount: decimal(18,2), currency: string, "
    + ", ".join(f"`{r}`: {_REF}" for r in RELATIONS)
    + ">"
)
SITE_RECORD = (
    "struct<attributes: struct<type: string, url: string>, account_id: string, name: string, site_id: string, "
    + ", ".join(f"{f}: boolean" for f in SITE_FLAGS)
    + f", platform: string, account: {_ACCOUNT}>"
)

SCHEMAS: dict[str, str] = {
    "page_views": "view_id bigint, client string, ts timestamp_ntz, visitor_id string, product string, "
                  "page_url string, received_at timestamp_ntz",
    "order_events": "txn_id bigint, client string, ts timestamp_ntz, visitor_id string, order_id string, "
                    "order_total decimal(18,2), currency string",
    "shard_clients": "cluster int, client_id bigint, name string, enabled int, parent_client_id bigint",
    "crm_site_pages": f"response_id bigint, fetched_at timestamp, total_size bigint, done boolean, "
                      f"records array<{SITE_RECORD}>",
    "blocklist": "name string",
    "fx_rates": "currency string, to_base decimal(12,6)",
    "product_stats": "product_id bigint, retailer string, month date, category string, orders bigint, "
                     "avg_rating double, review_count bigint, avg_price double, revenue double, "
                     "sessions bigint, product_views bigint",
    "score_requests": "request_id bigint, retailer string, category string, scenario string, "
                      "product_views bigint, review_count bigint, avg_rating double, avg_price double",
    "post_captures": "seq bigint, captured_at timestamp, payload string",
    "follow_pages": "page_id bigint, owner_id bigint, captured_at timestamp, html string",
    "keep_list": "owner_id bigint, user_name string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of one input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    Only the columns a query later selects are read, and range filters on
    them reach the Parquet scan as pushed filters.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream: the folder is watched for new files ``{name}*.parquet``.

    The file source tracks which files it has consumed in the query's
    checkpoint, so a restarted query resumes where it stopped.
    """
    reader = spark.readStream.schema(schema_of(name)).option("pathGlobFilter", f"{name}*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(data_dir)
