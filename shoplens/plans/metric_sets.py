"""User-supplied named metrics, evaluated for one client and date range and merged on (client, date).

A metric set replaces a file of hand-edited SQL run once per day: every
metric runs once over the whole range as a grouped query, with its
parameters bound rather than pasted into the text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import as_date
from shoplens.operators.joins import merge_metrics
from shoplens.sources.tables import read_table

_SCOPED_VIEWS = """
    SELECT DISTINCT lower(client) AS client_key, to_date(ts) AS date, visitor_id
    FROM {page_views}
    WHERE lower(client) = :client AND lower(product) = :product
      AND ts >= CAST(:start AS TIMESTAMP_NTZ) AND ts < CAST(:end_excl AS TIMESTAMP_NTZ)
"""

# The standard metric set: exposed visitors, their distinct orders, and revenue per currency.
DEFAULT_METRICS: dict[str, str] = {
    "total_visitors": """
        SELECT client_key AS client, date, count(visitor_id) AS total_visitors
        FROM (""" + _SCOPED_VIEWS + """) GROUP BY client_key, date
    """,
    "total_orders": """
        SELECT lower(o.client) AS client, to_date(o.ts) AS date, count(DISTINCT o.order_id) AS total_orders
        FROM {order_events} o
        LEFT SEMI JOIN (""" + _SCOPED_VIEWS + """) e
          ON lower(o.client) = e.client_key AND to_date(o.ts) = e.date AND o.visitor_id = e.visitor_id
        WHERE lower(o.client) = :client
          AND o.ts >= CAST(:start AS TIMESTAMP_NTZ) AND o.ts < CAST(:end_excl AS TIMESTAMP_NTZ)
        GROUP BY lower(o.client), to_date(o.ts)
    """,
    "total_revenue": """
        SELECT lower(client) AS client, date, currency AS total_currency, sum(order_total) AS total_revenue
        FROM (
            SELECT DISTINCT o.client, to_date(o.ts) AS date, o.order_id, o.order_total, o.currency
            FROM {order_events} o
            LEFT SEMI JOIN (""" + _SCOPED_VIEWS + """) e
              ON lower(o.client) = e.client_key AND to_date(o.ts) = e.date AND o.visitor_id = e.visitor_id
            WHERE lower(o.client) = :client
              AND o.ts >= CAST(:start AS TIMESTAMP_NTZ) AND o.ts < CAST(:end_excl AS TIMESTAMP_NTZ)
        )
        GROUP BY lower(client), date, currency
    """,
}

Metric = str | Callable[[DataFrame, DataFrame, dict], DataFrame]


def run_metric_set(spark: SparkSession, data_dir: str, metrics: Mapping[str, Metric], client: str,
                   product: str, start, end) -> DataFrame:
    """Evaluate each named metric and left-join them onto the first one on (client, date)."""
    if not metrics:
        raise ValueError("the metric set is empty")
    first, last = as_date(start), as_date(end)
    params = {"client": client.lower(), "product": product.lower(),
              "start": first.isoformat(), "end_excl": (last + dt.timedelta(days=1)).isoformat()}
    page_views = read_table(spark, data_dir, "page_views")
    order_events = read_table(spark, data_dir, "order_events")
    frames = []
    for name, metric in metrics.items():
        if isinstance(metric, str):
            frame = spark.sql(metric, args=params, page_views=page_views, order_events=order_events)
        else:
            frame = metric(page_views, order_events, params)
        missing = {"client", "date"} - set(frame.columns)
        if missing:
            raise ValueError(f"metric {name!r} lacks columns {sorted(missing)}")
        frames.append(frame)
    return merge_metrics(frames[0], frames[1:])
