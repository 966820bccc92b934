"""Hand-built edge cases of the conversion metrics; every event in this file is made up for the tests."""

import datetime as dt
import decimal

from shoplens.operators.aggregates import approx_distinct
from shoplens.plans.conversion import Attribution, conversion_by_product_feature
from tests.test_plans import explained

D = decimal.Decimal
VIEWS = "view_id bigint, client string, ts timestamp_ntz, visitor_id string, product string, page_url string, received_at timestamp_ntz"
ORDERS = "txn_id bigint, client string, ts timestamp_ntz, visitor_id string, order_id string, order_total decimal(18,2), currency string"


def t(s):
    return dt.datetime.fromisoformat(s)


def report(spark, views, orders, **scope):
    pv = spark.createDataFrame(views, VIEWS)
    oe = spark.createDataFrame(orders, ORDERS)
    scope = {"product": "curations", "start": "2024-01-01", "end": "2024-01-02", **scope}
    return sorted(tuple(r) for r in Attribution.from_events(pv, oe, **scope).report().collect())


def v(i, client, ts, visitor, product="curations"):
    return (i, client, t(ts), visitor, product, "/p", t(ts))


def o(i, client, ts, visitor, order, total, cur="USD"):
    return (i, client, t(ts), visitor, order, None if total is None else D(total), cur)


def test_last_fraction_of_a_second_belongs_to_its_day(spark):
    # Made-up events: a view at 23:59:59.5 on the last day, and one just after the range.
    rows = report(spark, [v(1, "acme", "2024-01-02 23:59:59.500000", "a"), v(2, "acme", "2024-01-03 00:00:00", "b")], [])
    assert rows == [("acme", dt.date(2024, 1, 2), 1, 0, D("0.00"), None)]


def test_attribution_needs_same_client_and_day_but_not_order(spark):
    views = [v(1, "acme", "2024-01-01 12:00:00", "a"), v(2, "Acme", "2024-01-02 12:00:00", "b")]
    orders = [o(1, "acme", "2024-01-01 08:00:00", "a", "o1", "10.00"),   # before the view, same day: counts
              o(2, "acme", "2024-01-02 08:00:00", "a", "o2", "20.00"),   # next day, no view that day: no
              o(3, "other", "2024-01-01 13:00:00", "a", "o3", "30.00"),  # other client: no
              o(4, "ACME", "2024-01-02 13:00:00", "b", "o4", "40.00")]   # case variant of the client: counts
    rows = report(spark, views, orders)
    assert rows == [("acme", dt.date(2024, 1, 1), 1, 1, D("10.00"), "USD"),
                    ("acme", dt.date(2024, 1, 2), 1, 1, D("40.00"), "USD")]


def test_revenue_dedups_on_raw_client_and_total(spark):
    views = [v(1, "acme", "2024-01-01 10:00:00", "a")]
    orders = [o(1, "acme", "2024-01-01 11:00:00", "a", "o1", "10.00"),
              o(2, "acme", "2024-01-01 11:00:00", "a", "o1", "10.00"),    # redelivered copy: once
              o(3, "ACME", "2024-01-01 11:00:00", "a", "o1", "10.00"),    # case variant: added again
              o(4, "acme", "2024-01-01 11:00:00", "a", "o1", "12.00"),    # changed total: added again
              o(5, "acme", "2024-01-01 11:00:00", "a", None, "5.00"),     # no order id: revenue, no order
              o(6, "acme", "2024-01-01 11:00:00", "a", "o9", None, "EUR")]  # NULL total: its currency sums to 0
    rows = report(spark, views, orders)
    assert rows == [("acme", dt.date(2024, 1, 1), 1, 2, D("0.00"), "EUR"),
                    ("acme", dt.date(2024, 1, 1), 1, 2, D("37.00"), "USD")]


def test_day_with_orders_but_no_view_has_no_row_and_null_visitors_count_zero(spark):
    views = [v(1, "acme", "2024-01-01 10:00:00", None), v(2, "acme ", "2024-01-01 10:00:00", "z")]
    orders = [o(1, "acme", "2024-01-02 11:00:00", "a", "o1", "10.00")]
    rows = report(spark, views, orders)
    assert rows == [("acme", dt.date(2024, 1, 1), 0, 0, D("0.00"), None),
                    ("acme ", dt.date(2024, 1, 1), 1, 0, D("0.00"), None)]


def test_features_count_a_visitor_with_several_orders_once(spark, scratch):
    noon = "2024-01-01 12:00:00"
    views = [v(1, "acme", noon, "a"), v(2, "Acme", noon, "a", "Curations"), v(3, "acme", noon, "a", "qa"), v(4, "acme", noon, "b", "qa"),
             v(5, "acme", noon, None, "qa"), v(6, "acme", noon, None, "ratings"), v(7, None, noon, "a", "qa"), v(8, "acme", noon, "c", None)]
    orders = [o(1, "acme", noon, "a", "o1", "1.00"), o(1, "acme", noon, "a", "o1", "1.00"), o(2, "ACME", noon, "a", "o2", None),
              o(3, "acme", noon, "a", None, "1.00"), o(4, "acme", noon, "b", "o2", "1.00"), o(5, None, noon, "a", "o3", "1.00")]
    spark.createDataFrame(views, VIEWS).write.parquet(f"{scratch}/page_views.parquet")
    spark.createDataFrame(orders, ORDERS).write.parquet(f"{scratch}/order_events.parquet")
    found = conversion_by_product_feature(spark, scratch)
    day = dt.date(2024, 1, 1)
    assert {tuple(row) for row in found.collect()} == {("acme", day, "curations", 1, 1, 2), ("acme", day, "qa", 2, 2, 2),
                                                       ("acme", day, "ratings", 0, 0, 0), (None, day, "qa", 1, 0, 0)}
    # Several distinct counts at once would copy every joined row for each of them.
    assert "Expand" not in explained(found)


def test_approx_distinct_is_exact_for_small_groups_and_close_for_big(spark):
    big = [("big", f"v{i % 5000}") for i in range(20000)]
    small = [("small", f"v{i % 37}") for i in range(500)] + [("small", None)]
    df = spark.createDataFrame(big + small, "k string, v string")
    got = {r.k: r.n for r in approx_distinct(df, ["k"], "v", "n", rsd=0.02).collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 5000) <= 500
