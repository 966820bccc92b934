import datetime as dt
from functools import reduce

import pytest

from shoplens.plans import conversion
from shoplens.streaming import post_streams
from tests.oracle import rows_of_spark


def test_range_report_is_the_union_of_day_reports(spark, sf001):
    days = [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(4)]
    whole = conversion.conversion_report_all_clients(spark, sf001, start=days[0], end=days[-1])
    singles = [conversion.conversion_report_all_clients(spark, sf001, start=d, end=d) for d in days]
    assert rows_of_spark(whole) == rows_of_spark(reduce(lambda a, b: a.unionByName(b), singles))


def test_streamed_hours_do_not_depend_on_the_session_time_zone(spark, sf0001):
    utc = rows_of_spark(post_streams.post_stream_hourly_counts(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows_of_spark(post_streams.post_stream_hourly_counts(spark, sf0001))
        report = rows_of_spark(conversion.late_page_views(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
    assert report == rows_of_spark(conversion.late_page_views(spark, sf0001))
