"""Streams of captured posts: export, raw capture and hourly counts.

Parsing and filtering are stateless, so export and capture use Spark's file
sink, whose commit log gives exactly-once output across restarts. Lines that
do not parse go to their own quarantine query from the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import utc_date, utc_hour_start
from shoplens.functions.text import has_term
from shoplens.operators.posts import in_box
from shoplens.plans.posts import BOX, TRACKED_TERM
from shoplens.session import run_folder
from shoplens.sources import posts as src
from shoplens.sources.files import CSV_OPTIONS, CSV_READ_OPTIONS
from shoplens.sources.tables import stream_table
from shoplens.streaming import sinks
from shoplens.streaming.conversion_streams import _finish, _trigger

EXPORT_COLUMNS = ("seq", "post_id", "created_at", "text", "lang", "user_id", "screen_name", "lon", "lat", "hashtags")
EXPORT_SCHEMA = ("seq bigint, post_id bigint, created_at timestamp, text string, lang string, user_id bigint, "
                 "screen_name string, lon double, lat double, hashtags string")


def _lines(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return src.parse_lines(stream_table(spark, data_dir, "post_captures", files_per_trigger))


def start_post_export(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str, checkpoint: str,
                      term: str = TRACKED_TERM, once: bool = True,
                      files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Append matching posts, flattened, to CSV part files; lines that do not parse go to quarantine.

    Every line stands alone: a post captured twice is exported twice, each
    with its own ``seq``.
    """
    lines = _lines(spark, data_dir, files_per_trigger)
    flat = lines.where(F.col("__ok")).select(*src.flat_post_columns(hashtags_as_text=True), "seq")
    matched = flat.where(has_term(F.col("text"), term)).select(*EXPORT_COLUMNS)
    bad = lines.where(~F.col("__ok")).select("seq", "captured_at", "payload")
    out = _trigger(matched.writeStream.format("csv").options(**CSV_OPTIONS).option("path", out_path)
                   .option("checkpointLocation", f"{checkpoint}/export"), once).start()
    quarantined = _trigger(bad.writeStream.format("json").option("path", quarantine_path)
                           .option("checkpointLocation", f"{checkpoint}/quarantine"), once).start()
    return out, quarantined


def read_export(spark: SparkSession, path: str) -> DataFrame:
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], EXPORT_SCHEMA)
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def post_stream_export(spark: SparkSession, data_dir: str, timeout_seconds: float | None = None) -> DataFrame:
    """Run the export over everything available and return the exported rows."""
    run = run_folder(spark, "post_stream_export")
    out, quarantined = start_post_export(spark, data_dir, f"{run}/out", f"{run}/quarantine", f"{run}/checkpoint")
    _finish(out, timeout_seconds)
    _finish(quarantined, timeout_seconds)
    return read_export(spark, f"{run}/out")


CAPTURE_SCHEMA = "seq bigint, captured_at timestamp, payload string"


def start_post_capture(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                       term: str = TRACKED_TERM, box=BOX, once: bool = True,
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Append raw lines that parse and carry the term, or whose coordinates lie in the box, as JSON lines."""
    lines = _lines(spark, data_dir, files_per_trigger)
    parsed = lines.where(F.col("__ok")).select(
        "seq", "captured_at", "payload", F.col("__post.text").alias("text"),
        F.col("__post.coordinates.lon").alias("lon"), F.col("__post.coordinates.lat").alias("lat"))
    kept = parsed.where(has_term(F.col("text"), term) | in_box(*box)).select("seq", "captured_at", "payload")
    writer = (kept.writeStream.format("json").option("path", out_path)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def post_stream_capture(spark: SparkSession, data_dir: str, timeout_seconds: float | None = None) -> DataFrame:
    """Capture matching raw lines until the input is drained, or ``timeout_seconds`` pass if given."""
    run = run_folder(spark, "post_stream_capture")
    _finish(start_post_capture(spark, data_dir, f"{run}/out", f"{run}/checkpoint"), timeout_seconds)
    if not sinks.path_exists(spark, f"{run}/out"):
        return spark.createDataFrame([], CAPTURE_SCHEMA)
    return spark.read.schema(CAPTURE_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(
        f"{run}/out")


HOURLY_SCHEMA = "window_start timestamp, posts bigint, lines bigint, date date"


def start_hourly_counts(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str, landing: str,
                        term: str = TRACKED_TERM, once: bool = True,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct matching posts and matching lines per UTC hour of creation, revised as lines arrive.

    Matching lines are landed by day; each micro-batch recounts the days it
    touched (distinct post ids and distinct line numbers, so a replayed batch
    cannot double-count) and replaces those days in the output.
    """
    lines = _lines(spark, data_dir, files_per_trigger).where(F.col("__ok"))
    matched = lines.where(has_term(F.col("__post.text"), term)).select(
        "seq", F.col("__post.id").alias("post_id"), utc_hour_start(F.col("__created")).alias("window_start"))
    matched = matched.withColumn("date", utc_date(F.col("window_start")))

    def write(batch: DataFrame, batch_id: int) -> None:
        with sinks.held(batch) as rows_in:
            session = rows_in.sparkSession
            days = sinks.land(rows_in, batch_id, landing)
            if days:
                counts = sinks.landed(session, landing, days).groupBy("window_start", "date").agg(
                    F.count_distinct("post_id").alias("posts"), F.count_distinct("seq").alias("lines"))
                sinks.replace_days(counts, out_path)

    writer = matched.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def post_stream_hourly_counts(spark: SparkSession, data_dir: str, timeout_seconds: float | None = None) -> DataFrame:
    """Run the hourly-counts stream over everything available and return the maintained counts."""
    run = run_folder(spark, "post_stream_hourly_counts")
    _finish(start_hourly_counts(spark, data_dir, f"{run}/out", f"{run}/checkpoint", f"{run}/landing"),
            timeout_seconds)
    return sinks.read_result(spark, f"{run}/out", HOURLY_SCHEMA).select("window_start", "posts", "lines")


def stream_track(lines: DataFrame, terms, box=None) -> DataFrame:
    """Track a stream of raw post lines: keep parsed posts with any term, or inside ``box`` when given.

    On a live stream a term and a place are alternatives: a post qualifies by
    either. Works on batch frames too, which is how the stream is tested.
    """
    from shoplens.functions.text import has_any_term

    parsed = src.parse_lines(lines).where(F.col("__ok"))
    flat = parsed.select(*src.flat_post_columns(), "seq", "captured_at")
    keep = has_any_term(F.col("text"), list(terms))
    if box is not None:
        keep = keep | in_box(*box)
    return flat.where(keep)
