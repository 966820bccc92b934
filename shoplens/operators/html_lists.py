"""Entries of saved list pages (HTML) as rows.

A page is split once, with a zero-width regex, at the start of every entry
anchor; each piece then runs from one entry anchor to the next (or to the
page end), so the entry's fields and the first button after it are found
with plain anchored regex extractions. Everything runs as JVM string
functions inside one projection and one ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _anchor_with_class(token: str) -> str:
    # An <a ...> start tag whose class attribute holds ``token`` as a whole class name.
    return rf"<a\s(?:[^>]*?\s)?class\s*=\s*\"(?:[^\"]*\s)?{token}(?:\s[^\"]*)?\""


def html_list_extract(pages: DataFrame, anchor_class: str = "acct-link", html: str = "html",
                      keep: tuple[str, ...] = ("owner_id",)) -> DataFrame:
    """One row per entry anchor: ``position`` (1-based, document order), ``user_name`` and ``status``.

    ``user_name`` is the anchor's ``title`` attribute exactly as written
    (NULL when absent); ``status`` is the trimmed text of the first
    ``<button>`` after the anchor and before the next entry anchor, NULL when
    there is none. Anchors of other classes are ignored.
    """
    anchor = _anchor_with_class(anchor_class)
    pieces = F.filter(F.split(F.col(html), f"(?={anchor})"), lambda p: p.rlike(f"^{anchor}"))
    exploded = pages.select(*keep, F.posexplode(pieces).alias("__pos", "__piece"))
    title = r"^<a\s(?:[^>]*?\s)?title\s*=\s*\"([^\"]*)\""
    button = r"(?s)<button\b[^>]*>(.*?)</button>"
    return exploded.select(
        *keep,
        (F.col("__pos") + 1).cast("bigint").alias("position"),
        F.when(F.col("__piece").rlike(title), F.regexp_extract("__piece", title, 1)).alias("user_name"),
        F.when(F.col("__piece").rlike(button), F.regexp_replace(F.regexp_extract("__piece", button, 1), r"^\s+|\s+$", "")).alias("status"))
