"""Lift of a feature and unseen syndication: against reference SQL, and on small rows made up here."""

import datetime as dt

import pytest

from shoplens.plans import feature_reach
from shoplens.plans.sql import reference_sql
from tests.oracle import assert_same, duck
from tests.test_journeys import NOON, orders, views


@pytest.mark.parametrize("name", ["feature_exposure_lift", "unseen_syndication"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(feature_reach, name)(spark, data_dir), duck(data_dir), reference_sql(name))


def test_lift_counts_visitor_days(spark):
    day = dt.timedelta(days=1)
    seen = views(spark, [(1, "A", NOON, "v", "QA"), (2, "a", NOON, "v", "Curations"), (3, "a", NOON, "w", "curations"), (4, "a", NOON + day, "v", None),
                         (5, "a", NOON, None, "curations"), (6, "a ", NOON, "v", "curations"), (7, "a", NOON, "x", "curations ")])
    bought = orders(spark, [(1, "a", NOON - dt.timedelta(hours=2), "v", None, None), (2, "a", NOON, "stranger", "o", 1), (3, "b", NOON, "v", "o", 1)])
    found = {row.client: tuple(row)[1:] for row in feature_reach.lift_by_client(seen, bought).collect()}
    assert set(found) == {"a", "a "}
    assert found["a"][:7] == (2, 1, 2, 0, 0.5, 0.0, 0.5)
    assert found["a"][7:] == pytest.approx((0.5 - 1.959964 * 0.125 ** 0.5, 0.5 + 1.959964 * 0.125 ** 0.5))
    assert found["a "] == (1, 0, 0, 0, 0.0, None, None, None, None)


def test_kinds_without_views_keep_clients_without_traffic(spark):
    received = spark.createDataFrame([("a", "qa"), ("a", "reviews"), ("b", "qa")], "client string, kind string")
    seen = views(spark, [(1, "A", NOON, None, "QA"), (1, "A", NOON, None, "QA"), (2, "a", NOON, "v", None), (3, "a", NOON, "v", "reviews "), (4, "b ", NOON, "v", "qa")])
    found = sorted(map(tuple, feature_reach.kinds_without_views(received, seen).collect()))
    assert found == [("a", "reviews", 3, NOON.date()), ("b", "qa", 0, None)]
