"""Removal of lines that a site repeats over its pages.

A line is boilerplate when the share of its host's pages that contain it
exceeds a ratio. Menus, notices and footers go; a sentence that is common on
the web but rare on this site stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.staging import staged
from shoptide.llm.tables import read_table

MAX_RATIO = 0.3
MIN_PAGES = 3

HIDDEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
BLOCK_TAG = r"(?i)</?(?:p|div|li|ul|ol|br|hr|h[1-6]|tr|td|th|table|section|article|header|footer|nav|aside|main|title|body|head|pre|blockquote|form)\b[^>]*>"
TAG = r"</?[A-Za-z!][^>]*>"


def html_lines(html: Column) -> Column:
    """Visible lines of a page: scripts, styles, comments and tags go, block tags end a line.

    Runs of white space become one space; empty lines are left out; null gives no lines.
    """
    text = F.regexp_replace(html, HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAG, "\n"), TAG, "")
    lines = F.split(F.regexp_replace(text, r"[^\S\n]+", " "), r" ?\n[ \n]*")
    return F.coalesce(F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != ""), F.array().cast("array<string>"))


def host_of(url: Column) -> Column:
    """Lower-case host name; null when the address is null or malformed."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def boilerplate_lines(lines: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, hashes of the lines found on more than ``max_ratio`` of its pages: ``site, repeated``.

    ``lines`` has ``host`` and ``lines``, one row per page. A page counts once
    per line, and lines on fewer than ``min_pages`` pages are never
    boilerplate, so small sites keep their text. Counts combine before the
    shuffle, so a hot host or line costs a row per task. The array per host is
    bounded: at most the mean number of lines per page divided by the ratio.
    """
    known = lines.where("host is not null")
    pages = known.groupBy("host").agg(F.count("*").alias("pages"))
    found = (
        known.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= min_pages)
    )
    return (
        found.join(pages, "host")
        .where(F.col("found") > F.col("pages") * F.lit(max_ratio))
        .groupBy(F.col("host").alias("site"))
        .agg(F.collect_set("line").alias("repeated"))
    )


def drop_boilerplate(lines: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The input with ``kept``, its lines that are not boilerplate of its host. Pages without a host keep all lines."""
    repeated = staged(boilerplate_lines(lines, max_ratio, min_pages), "site-lines")
    joined = lines.join(repeated, lines["host"] == repeated["site"], "left")
    fresh = F.filter("lines", lambda x: ~F.array_contains(F.col("repeated"), F.xxhash64(x)))
    return joined.select(*[lines[c] for c in lines.columns], F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(fresh).alias("kept"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every page without its site's boilerplate lines.

    Returns ``page_id, host, text, n_lines, n_dropped``. Null or empty HTML
    gives an empty text; repeated rows stay repeated.
    """
    pages = read_table(spark, base_dir, "pages")
    lines = staged(pages.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines")), "page-lines")
    return drop_boilerplate(lines).select(
        "page_id",
        "host",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
