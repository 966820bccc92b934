"""Small made-up inputs on which rounding, white space, empty lists and failed swaps once changed results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators.html_lists import html_list_extract
from shoplens.operators.joins import currency_convert
from shoplens.operators.regression import CollinearError, ols_fit
from shoplens.plans import follows
from shoplens.plans.dimension import validate_target


def test_constant_predictor_is_refused(spark):
    rows = spark.range(400).select(F.rand(1).alias("y"), F.rand(2).alias("x"), F.lit(4.3).alias("rating"))
    with pytest.raises(CollinearError):
        ols_fit(rows, "y", ["x", "rating"])


def test_converted_amount_is_rounded_once(spark):
    rates = spark.createDataFrame([("XAF", Decimal("0.000001"))], "currency string, to_base decimal(12,6)")
    for kind in ("decimal(18,2)", "decimal(28,2)"):
        amounts = spark.createDataFrame([(Decimal("4999.95"), "XAF")], f"amount {kind}, currency string")
        assert currency_convert(amounts, "amount", "currency", rates, "out").first().out == Decimal("0.00")


def test_button_text_loses_all_outer_white_space(spark):
    html = '<li><a class="acct-link" title="ann">ann</a><button class="fb">\n\tFollowing\n</button></li>'
    pages = spark.createDataFrame([(1, html)], "owner_id bigint, html string")
    assert html_list_extract(pages).first().status == "Following"


def test_owner_of_an_empty_list_has_zeros(spark, tmp_path):
    pages = [(1, 7, dt.datetime(2024, 1, 1), "<ul></ul>")]
    spark.createDataFrame(pages, "page_id bigint, owner_id bigint, captured_at timestamp, html string").write.parquet(
        str(tmp_path / "follow_pages.parquet"))
    spark.createDataFrame([(7, "ann")], "owner_id bigint, user_name string").write.parquet(str(tmp_path / "keep_list.parquet"))
    assert [tuple(row) for row in follows.follow_list_summary(spark, str(tmp_path)).collect()] == [(7, 0, 0, 0, 0, 0)]


def test_load_accepts_a_site_without_id(spark):
    from shoplens.plans.dimension import TARGET_COLUMNS

    row = spark.range(1).select(*[F.lit(1 if name in ("id", "cluster") else None).cast("int").alias(name) for name, *_ in TARGET_COLUMNS])
    validate_target(1)(row)
    with pytest.raises(ValueError):
        validate_target(2)(row.union(row))
