import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from shoplens.functions.stats import f_upper_p, t_quantile, t_two_sided_p
from shoplens.operators import filters, profiling
from shoplens.operators.aggregates import stage_counts
from shoplens.operators.joins import relationship_lookup
from shoplens.streaming.post_streams import stream_track


def test_frame_nan_to_null_and_fill_zero(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, 1.5, 3)], "id int, x double, n bigint")
    rows = filters.fill_zero(filters.nan_to_null(df), ["n"]).orderBy("id").collect()
    assert rows[0].x is None and rows[0].n == 0 and rows[1].x == 1.5


def test_conform_schema_binds_by_name_and_casts(spark):
    df = spark.createDataFrame([("7", "a")], "raw_id string, label string")
    out = filters.conform_schema(df, [("label", "label", "string"), ("id", "raw_id", "bigint"), ("opt_in", None, "int")])
    assert out.columns == ["label", "id", "opt_in"] and tuple(out.first()) == ("a", 7, 0)
    bad = spark.createDataFrame([("x",)], "raw_id string")
    with pytest.raises(PySparkException):
        filters.conform_schema(bad, [("id", "raw_id", "bigint")]).collect()


def test_stage_counts_first_failed_rule(spark):
    df = spark.createDataFrame([(1, True, None), (2, False, "junk"), (3, True, "junk"), (4, False, "ok")],
                               "id int, blocked boolean, acct string")
    rules = [("blocked", F.col("blocked")), ("excluded", F.col("acct") == "junk")]
    got = {r.stage: r.rows for r in stage_counts(df, rules, passed="kept").collect()}
    assert got == {"total": 4, "blocked": 2, "excluded": 1, "kept": 1}


def test_relationship_lookup_follows_chained_keys(spark):
    # Made-up CRM rows: sites point at accounts, accounts at parent accounts (a self join).
    sites = spark.createDataFrame([("s1", "a1"), ("s2", "a2"), ("s3", None)], "site_id string, account_id string")
    accounts = spark.createDataFrame([("a1", "Acme", "a0"), ("a2", "Beta", None), ("a0", "Holding", None)],
                                     "id string, name string, parent_id string")
    out = relationship_lookup(sites, [
        ("account_id", accounts, "id", ["name", "parent_id"], "account_"),
        ("account_parent_id", accounts, "id", ["name"], "parent_"),
    ])
    rows = sorted(tuple(r) for r in out.select("site_id", "account_name", "parent_name").collect())
    assert rows == [("s1", "Acme", "Holding"), ("s2", "Beta", None), ("s3", None, None)]


def test_histogram_edges_close_on_the_right(spark):
    # Five values give k = 4 bins; the raw width 9/4 rounds up to 5 and lo is 0, so 5 itself sits in bin 1.
    long = spark.createDataFrame([("v", 1.0), ("v", 2.0), ("v", 4.0), ("v", 10.0), ("v", 5.0)], "variable string, value double")
    rows = [tuple(r) for r in profiling.histogram(long).orderBy("bin").collect()]
    assert rows == [("v", 1, 0.0, 5.0, 4), ("v", 2, 5.0, 10.0, 1)]
    same = spark.createDataFrame([("c", 3.0), ("c", 3.0)], "variable string, value double")
    assert [tuple(r) for r in profiling.histogram(same).collect()] == [("c", 1, 3.0, 4.0, 2)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert profiling.correlation_test(df, F.col("x"), F.col("y"))["r"] is None
    line = spark.createDataFrame([(float(i), 2.0 * i + (i % 3)) for i in range(50)], "x double, y double")
    res = profiling.correlation_test(line, F.col("x"), F.col("y"))
    assert 0.99 < res["r"] < 1 and res["conf_low"] < res["r"] < res["conf_high"] and res["p_value"] < 1e-10


def test_distribution_functions():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert t_quantile(0.975, 30) == pytest.approx(2.0422724563, rel=1e-8)
    # The F upper tail for (1, d) equals the two-sided t tail of sqrt(F).
    assert f_upper_p(4.0, 1, 12) == pytest.approx(t_two_sided_p(2.0, 12), rel=1e-10)
    assert math.isclose(f_upper_p(0.0, 3, 9), 1.0)


def test_stream_track_term_or_box(spark):
    # Made-up post lines: one with the term, one in the box only, one with neither.
    lines = [
        (1, '{"id": 1, "created_at": "Thu Feb 01 10:00:00 +0000 2024", "text": "#Deal today"}'),
        (2, '{"id": 2, "created_at": "Thu Feb 01 10:00:00 +0000 2024", "text": "hi", '
            '"coordinates": {"lon": -97.75, "lat": 30.27}}'),
        (3, '{"id": 3, "created_at": "Thu Feb 01 10:00:00 +0000 2024", "text": "nothing"}'),
    ]
    df = spark.createDataFrame(lines, "seq bigint, payload string").selectExpr(
        "seq", "cast(null as timestamp) as captured_at", "payload")
    box = (-97.825270, 30.234782, -97.673521, 30.324765)
    assert sorted(r.post_id for r in stream_track(df, ["#deal"], box).collect()) == [1, 2]
    assert sorted(r.post_id for r in stream_track(df, ["#deal"]).collect()) == [1]


def test_exact_quantiles_hold_a_repeated_value_once(spark, monkeypatch):
    import numpy as np

    from shoplens.operators import quantiles

    largest = []
    counted = quantiles.counted_values

    def watched(*args):
        found = counted(*args)
        largest.append(found.agg(F.max(F.size("__vals"))).first()[0])
        return found

    monkeypatch.setattr(quantiles, "counted_values", watched)
    values = [5.0] * 4000 + [float(i) for i in range(10, 4010)] + [-1.5] * 3
    rows = spark.createDataFrame([(value,) for value in values], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.5001, 0.9, 1.0]
    row = quantiles.exact_quantiles(rows, "v", probs).first()
    assert row.present == len(values) and np.allclose(row.quantiles, np.quantile(values, probs))
    assert max(largest) < 100


def test_exact_quantiles_match_numpy_with_small_brackets(spark):
    import numpy as np

    from shoplens.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(2, 1, 30_000), 2)
    groups = rng.integers(0, 2, values.size)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], accuracy=500, max_bracket=200).collect()}
    for g in (0, 1):
        x = values[groups == g]
        assert got[g].present == x.size
        assert got[g].quantiles == pytest.approx(list(np.quantile(x, probs)), abs=1e-12)


def test_enrich_left_join_null_keys(spark):
    from shoplens.operators.joins import enrich_left_join

    left = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    right = spark.createDataFrame([("a", "s1"), ("a", "s2"), (None, "s3")], "key string, site string")
    plain = sorted((r.id, r.site or "") for r in enrich_left_join(left, right, "name", "key").collect())
    assert plain == [(1, "s1"), (1, "s2"), (2, "")]
    safe = sorted((r.id, r.site) for r in enrich_left_join(left, right, "name", "key", null_safe=True).collect())
    assert safe == [(1, "s1"), (1, "s2"), (2, "s3")]
