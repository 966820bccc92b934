"""Last touches and visits: against reference SQL, and on small rows made up here for ties and exact limits."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from shoplens.plans import journeys
from shoplens.plans.sql import reference_sql
from shoplens.sources.tables import schema_of
from tests.oracle import assert_same, duck

NOON = dt.datetime(2024, 2, 1, 12)


@pytest.mark.parametrize("name", ["last_touch_revenue", "client_session_report"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(journeys, name)(spark, data_dir), duck(data_dir), reference_sql(name))


def views(spark, rows):
    """Made-up views: id, client, time, visitor, product."""
    return spark.createDataFrame([(*row, "/", None) for row in rows], schema_of("page_views"))


def orders(spark, rows):
    """Made-up orders: id, client, time, visitor, order id, total."""
    return spark.createDataFrame([(*row[:5], row[5] and Decimal(row[5]), "USD") for row in rows], schema_of("order_events"))


def test_touch_limits_and_ties(spark):
    week = dt.timedelta(days=7)
    seen = views(spark, [(1, "A", NOON, "v", "QA"), (2, "a", NOON, "v", "Reviews"), (3, "a", NOON + dt.timedelta(seconds=1), "v", None),
                         (4, "a ", NOON, "v", "ratings"), (5, "a", NOON, None, "ratings"), (5, "a", NOON, None, "ratings")])
    bought = orders(spark, [(1, "a", NOON, "v", "same time", 1), (2, "a", NOON + week, "v", "just in time", 2),
                            (3, "a", NOON + week + dt.timedelta(microseconds=1), "v", "too late", 4), (4, "a", NOON - dt.timedelta(seconds=1), "v", "before", 8),
                            (5, "a", NOON, None, None, None), (1, "a", NOON, "v", "same time", 1)])
    found = {(row.client, row.feature): (row.orders, row.revenue) for row in journeys.revenue_by_last_touch(seen, bought).collect()}
    assert found == {("a", "reviews"): (2, 3), ("a", None): (2, 12)}


def test_equal_orders_are_credited_each(spark):
    """Made-up orders that differ in nothing but their event id, two days after the view, over more than a week of days."""
    for day in range(8):
        seen_at = NOON + dt.timedelta(days=day)
        bought = orders(spark, [(i, "a", seen_at + dt.timedelta(days=2), visitor, None, 5) for i, visitor in enumerate(["v", "v", "w", None, None])])
        found = journeys.revenue_by_last_touch(views(spark, [(1, "a", seen_at, "v", "QA")]), bought).collect()
        assert {tuple(row) for row in found} == {("a", "qa", "USD", 0, 10), ("a", None, "USD", 0, 15)}


def test_visits_end_after_more_than_the_gap(spark):
    gap, second = dt.timedelta(minutes=30), dt.timedelta(seconds=1)
    late = dt.datetime(2024, 2, 1, 23, 50)
    seen = views(spark, [(1, "A", late, "v", "qa"), (2, "a", late + gap, "v", "Curations"), (3, "a", late + 2 * gap + second, "v", None),
                         (3, "a", late + 2 * gap + second, "v", None), (4, "a", late, None, "curations")])
    bought = orders(spark, [(1, "a", late + 3 * gap + second, "v", None, None), (2, "a", late - second, "v", "x", 1)])
    found = sorted(map(tuple, journeys.visits_by_day(seen, bought).collect()))
    assert found == [("a", dt.date(2024, 2, 1), 1, 2, 0, 1, 0), ("a", dt.date(2024, 2, 2), 1, 1, 1, 0, 1)]


def test_random_journeys_equal_plain_ones(spark):
    """Every order against every view, and visits built view by view."""
    draw = random.Random(3)
    seen = [(i, draw.choice("aAb"), NOON + dt.timedelta(minutes=10 * draw.randrange(2000)), draw.choice("xyz"), draw.choice(["qa", "Curations", None])) for i in range(300)]
    bought = [(i, draw.choice("aAb"), NOON + dt.timedelta(minutes=10 * draw.randrange(2000)), draw.choice("xyz"), str(i), 1) for i in range(100)]
    touched = {}
    for _, client, ts, visitor, _, _ in bought:
        near = [(v[2], v[0], v[4].lower()) for v in seen if v[4] and v[1].lower() == client.lower() and v[3] == visitor and ts - dt.timedelta(days=7) <= v[2] <= ts]
        key = client.lower(), max(near)[2] if near else None
        touched[key] = touched.get(key, 0) + 1
    assert {(row.client, row.feature): row.orders for row in journeys.revenue_by_last_touch(views(spark, seen), orders(spark, bought)).collect()} == touched

    days = {}
    for client in "ab":
        for visitor in "xyz":
            runs = []
            for view in sorted((v for v in seen if v[1].lower() == client and v[3] == visitor), key=lambda v: v[2]):
                if not runs or view[2] - runs[-1][-1][2] > dt.timedelta(minutes=30):
                    runs.append([])
                runs[-1].append(view)
            for run in runs:
                ordered = any(o[1].lower() == client and o[3] == visitor and run[0][2] <= o[2] <= run[-1][2] + dt.timedelta(minutes=30) for o in bought)
                own = 1, len(run), len(run) == 1, any(v[4] == "Curations" for v in run), ordered
                key = client, run[0][2].date()
                days[key] = tuple(a + b for a, b in zip(days.get(key, (0,) * 5), own))
    assert {(row[0], row[1]): tuple(row[2:]) for row in journeys.visits_by_day(views(spark, seen), orders(spark, bought)).collect()} == days
