"""Every query of the library by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (client_reports, conversion, dimension, feature_reach, follows, journeys, orders_backtest, orders_model,
                            post_archive, posts, product_profile, traffic_store, vertical_revenue)
from shoplens.streaming import conversion_streams, post_streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (conversion, journeys, feature_reach, traffic_store, dimension, client_reports, vertical_revenue, follows, orders_model,
            orders_backtest, product_profile, posts, post_archive, conversion_streams, post_streams)

# Query functions per module, in the order a reader meets them.
JOB_NAMES = {
    conversion: ("conversion_report", "conversion_report_all_clients", "conversion_metric_extracts",
                 "exposed_visitors", "daily_visitors", "daily_orders", "exposed_order_lines", "daily_revenue",
                 "named_metric_set", "conversion_by_product_feature", "order_currency_mix",
                 "approx_daily_visitors", "approx_client_reach", "late_page_views", "order_id_conflicts",
                 "client_conversion_summary"),
    journeys: ("last_touch_revenue", "client_session_report"),
    feature_reach: ("feature_exposure_lift", "unseen_syndication"),
    traffic_store: ("traffic_store_load",),
    dimension: ("client_dimension_load", "missing_site_report", "client_load_stage_counts", "crm_site_records",
                "crm_page_audit",
                "active_shard_clients", "client_site_matches", "blocklist_removed_rows", "booked_amount_in_base",
                "duplicate_client_names", "crm_sites_without_client", "client_root_parent",
                "traffic_without_client", "clients_without_traffic"),
    client_reports: ("client_report_run",),
    vertical_revenue: ("conversion_by_vertical",),
    follows: ("follow_list_entries", "unfollow_candidates", "follow_list_summary", "keep_list_misses"),
    orders_model: ("orders_model_fit", "orders_model_fit_stats", "orders_model_diagnostics", "orders_model_qq",
                   "orders_simple_regressions", "orders_model_comparison", "orders_forecast",
                   "orders_scenario_scoring", "orders_model_by_group", "orders_forecast_by_group",
                   "views_orders_correlation"),
    orders_backtest: ("orders_model_backtest",),
    product_profile: ("product_numeric_summary", "product_category_summary", "product_histograms",
                      "orders_scatter_grid", "product_pair_matrix", "approx_product_quartiles",
                      "product_month_coverage"),
    posts: ("post_records", "post_search", "post_term_matches", "posts_since", "posts_in_language", "posts_in_box",
            "posts_near_point", "hashtag_daily_counts", "top_hashtags", "top_posting_users",
            "campaign_reach_report"),
    post_archive: ("post_archive_load",),
    post_streams: ("post_stream_export", "post_stream_capture", "post_stream_hourly_counts"),
    conversion_streams: ("page_view_stream_daily_visitors", "order_stream_daily_revenue",
                         "conversion_stream_report"),
}


def jobs() -> dict[str, Job]:
    """Name -> function ``(spark, data_dir) -> DataFrame``."""
    return {name: getattr(module, name) for module in _MODULES for name in JOB_NAMES[module]}


def describe(name: str) -> str:
    """First line of a job's docstring (or its module's), for listings."""
    fn = jobs()[name]
    doc = (fn.__doc__ or "").strip() or (fn.__module__ or "")
    return doc.splitlines()[0] if doc else ""
