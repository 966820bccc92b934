"""Nested CRM records: paged responses to flat rows.

A CRM query answers in pages of up to a few hundred records, each page
``{total_size, done, records: [...]}``. Records nest related objects (a
site's account, the account's parent, owner, ...) and every object carries
an ``attributes`` metadata struct. Flattening walks the schema once and emits
a single ``select`` of aliased paths, so it stays inside whole-stage codegen
and never touches rows in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaf_paths(schema: StructType, drop: frozenset[str], prefix: tuple[str, ...] = ()):
    for field in schema.fields:
        if field.name in drop:
            continue
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, drop, path)
        else:
            yield path


def flatten_records(df: DataFrame, drop: Iterable[str] = ("attributes",), sep: str = "_",
                    keep: Iterable[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Flatten every struct column of ``df`` to leaf columns named by their full path.

    Struct fields named in ``drop`` are removed at any depth. Naming by full
    path keeps repeated leaf names (``account.name`` and ``account.owner.name``)
    apart, and a NULL struct gives NULL leaves without touching any other
    column; the order of fields in the input does not matter. Columns in
    ``keep`` pass through unchanged; ``rename`` maps generated names to final ones.
    """
    drop = frozenset(drop)
    rename = dict(rename or {})
    keep = list(keep)
    cols: list[Column] = [F.col(k) for k in keep]
    for field in df.schema.fields:
        if field.name in keep or field.name in drop:
            continue
        if isinstance(field.dataType, StructType):
            paths = _leaf_paths(field.dataType, drop, (field.name,))
        else:
            paths = [(field.name,)]
        for path in paths:
            name = sep.join(path)
            cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(rename.get(name, name)))
    return df.select(*cols)


def explode_records(pages: DataFrame, keep: Iterable[str] = ("response_id",)) -> DataFrame:
    """One row per element of each page's ``records`` array, with page columns in ``keep``.

    The record struct lands in a column named ``record``.
    """
    return pages.select(*keep, F.explode("records").alias("record"))


def nested_records_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read exported CRM responses (JSON documents ``{totalSize, done, records}``) with a declared schema.

    Each file may hold one pretty-printed document, so the reader uses
    ``multiLine``; a document that does not match the schema fails the read.
    """
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path))


def page_audit(pages: DataFrame) -> DataFrame:
    """Per CRM query: its first response id, pages, records read, declared total and whether they agree.

    A query's pages run in ``response_id`` order up to and including the page
    marked ``done``. Only page metadata is examined (one small row per page of
    records), ordered by one window over those metadata rows.
    """
    from pyspark.sql import Window

    meta = pages.select("response_id", "done", "total_size", F.size("records").alias("n"))
    ordered = Window.orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    meta = meta.withColumn("query_no", F.coalesce(F.sum(F.col("done").cast("int")).over(ordered), F.lit(0)))
    per_query = meta.groupBy("query_no").agg(
        F.min("response_id").alias("first_response_id"), F.count("*").alias("pages"),
        F.sum("n").cast("bigint").alias("records_read"), F.max("total_size").alias("total_size"),
        F.min("total_size").alias("__min_total"), F.max(F.col("done").cast("int")).alias("__done"))
    complete = ((F.col("records_read") == F.col("total_size")) & (F.col("__min_total") == F.col("total_size"))
                & (F.col("__done") == 1))
    return per_query.select("first_response_id", "pages", "records_read", "total_size", complete.alias("complete"))


def check_record_counts(pages: DataFrame) -> list[tuple]:
    """Check that every query's pages add up to its ``total_size`` and end with a ``done`` page.

    A query's pages run in ``response_id`` order up to and including the page
    marked ``done``. Only page metadata is examined (one small row per page of
    records), and only mismatching queries are brought back.
    Returns the mismatches as ``(first_response_id, total_size, records_read)``.
    """
    audit = page_audit(pages)
    bad = audit.where(~F.col("complete"))
    return [tuple(r) for r in bad.select("first_response_id", "total_size", "records_read").collect()]
