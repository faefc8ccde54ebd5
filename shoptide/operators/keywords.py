"""Keyword extraction and keyword statistics.

Search phrases and product names are split into keywords as table jobs: one
row per token occurrence.  Chinese runs can be cut further by forward longest
match against a dictionary table, done with a join on candidate substrings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.config import DEFAULT_CLOCK, KEYWORD_WEIGHTS, STATS_WINDOW_MS, Clock
from shoptide.functions import json as J
from shoptide.functions.text import HAN_RUN_PATTERN, nfkc_lower, tokens
from shoptide.functions.time import window_start
from shoptide.operators.traffic import with_window_labels


def search_phrases(pages: DataFrame) -> DataFrame:
    """Non-null items of good_list pages, exactly as typed (item type not checked)."""
    v = F.col("v")
    return (
        pages.filter(F.col("kind") == "page")
        .select("msg_id", "mid", J.text(v, "$.page.page_id").alias("_pid"), J.text(v, "$.page.item").alias("fullword"), "ts")
        .filter((F.col("_pid") == "good_list") & F.col("fullword").isNotNull())
        .drop("_pid")
    )


def extract_keywords(df: DataFrame, text_col: str, keep: tuple = ("msg_id",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 1-based ``pos`` and ``keyword``."""
    return df.select(*keep, F.posexplode(tokens(F.col(text_col))).alias("_p", "keyword")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"), "keyword"
    )


def segment_with_dictionary(toks: DataFrame, words: DataFrame, max_word_len: int) -> DataFrame:
    """Cut Han tokens by forward longest match against ``words``; renumber positions.

    ``toks``: ``msg_id, pos, keyword``.  ``words``: one normalised ``word`` per
    row.  Candidate substrings of each Han run (up to ``max_word_len`` long)
    are joined to the dictionary; the longest match per start position is
    then walked left to right with ``aggregate``.  Work per token is bounded
    by its length times ``max_word_len``.
    """
    is_han = F.col("keyword").rlike(HAN_RUN_PATTERN)
    han = toks.filter(is_han)
    other = toks.filter(~is_han).select("msg_id", "pos", F.lit(1).alias("j"), "keyword")
    max_len = max(int(max_word_len), 1)

    starts = han.select("msg_id", "pos", "keyword", F.explode(F.sequence(F.lit(1), F.length("keyword"))).alias("i"))
    cands = starts.select(
        "msg_id", "pos", "i",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(max_len), F.length("keyword") - F.col("i") + 1))).alias("l"),
        "keyword",
    ).withColumn("word", F.expr("substring(keyword, i, l)"))
    hits = cands.join(words.select("word").distinct(), on="word", how="inner")
    best = hits.groupBy("msg_id", "pos", "i").agg(F.max("l").alias("l"))
    best_map = best.groupBy("msg_id", "pos").agg(F.map_from_entries(F.collect_list(F.struct("i", "l"))).alias("m"))
    walked = han.join(best_map, on=["msg_id", "pos"], how="left")
    init = F.struct(F.lit(1).alias("nxt"), F.array().cast("array<struct<i:int,l:int>>").alias("cuts"))

    def step(acc, x):
        ln = F.coalesce(F.try_element_at(F.col("m"), x), F.lit(1))
        take = x == acc["nxt"]
        return F.when(
            take,
            F.struct((x + ln).alias("nxt"), F.array_append(acc["cuts"], F.struct(x.alias("i"), ln.alias("l"))).alias("cuts")),
        ).otherwise(acc)

    cuts = F.aggregate(F.sequence(F.lit(1), F.length("keyword")), init, step)["cuts"]
    pieces = walked.select("msg_id", "pos", "keyword", F.posexplode(cuts).alias("j", "c")).select(
        "msg_id", "pos", (F.col("j") + 1).alias("j"), F.expr("substring(keyword, c.i, c.l)").alias("keyword")
    )
    allp = pieces.unionByName(other)
    w = Window.partitionBy("msg_id").orderBy("pos", "j")
    return allp.select("msg_id", F.row_number().over(w).cast("int").alias("pos"), "keyword")


def normalised_words(word_dict: DataFrame) -> DataFrame:
    return word_dict.select(nfkc_lower(F.col("word")).alias("word")).filter(F.col("word") != "")


def keyword_search_stats(
    phrases: DataFrame, window_ms: int = STATS_WINDOW_MS, clock: Clock = DEFAULT_CLOCK, emitted_at: F.Column | None = None
) -> DataFrame:
    """Per window and keyword: token occurrences in search phrases, source SEARCH."""
    toks = extract_keywords(phrases, "fullword", keep=("msg_id", "ts"))
    grouped = toks.groupBy(window_start(F.col("ts"), window_ms).alias("_stt"), "keyword").agg(
        F.count(F.lit(1)).cast("bigint").alias("ct")
    )
    labelled = with_window_labels(grouped.withColumn("_edt", F.col("_stt") + F.lit(window_ms)), clock, emitted_at)
    return labelled.select("keyword", "ct", F.lit("SEARCH").alias("source"), "stt", "edt", "ts")


def name_keywords(products: DataFrame) -> DataFrame:
    """The keywords of every product name: one row per distinct ``spu_name`` with its ``keywords``."""
    names = products.select("spu_name").filter(F.col("spu_name").isNotNull()).distinct()
    return names.select("spu_name", tokens(F.col("spu_name")).alias("keywords"))


def keyword_product_stats(product_stats: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Tokens of each statistics row's SPU name crossed with its positive CLICK, CART, ORDER counts.

    ``names`` is the ``name_keywords`` table of the products that the
    statistics name; with it each name is split once, not once per row.
    """
    acts = F.filter(
        F.array(
            F.struct(F.lit("CLICK").alias("source"), F.col("click_ct").alias("ct")),
            F.struct(F.lit("CART").alias("source"), F.col("cart_ct").alias("ct")),
            F.struct(F.lit("ORDER").alias("source"), F.col("order_ct").alias("ct")),
        ),
        lambda a: a["ct"] > 0,
    )
    rows = product_stats.filter(F.col("spu_name").isNotNull()).select("stt", "edt", "ts", "spu_name", acts.alias("_acts"))
    rows = rows.withColumn("keywords", tokens(F.col("spu_name"))) if names is None else rows.join(names, "spu_name")
    with_words = rows.select("stt", "edt", "ts", "_acts", F.explode("keywords").alias("keyword"))
    return with_words.select("keyword", F.inline("_acts"), "stt", "edt", "ts").select(
        "keyword", F.col("ct").cast("bigint").alias("ct"), "source", "stt", "edt", "ts"
    )


def top_keywords(keyword_stats: DataFrame, limit: int = 20) -> DataFrame:
    """Daily top keywords ranked by raw count (ties by keyword), with the weighted score."""
    weight = F.lit(0)
    for source, w in KEYWORD_WEIGHTS.items():
        weight = F.when(F.col("source") == source, F.lit(w)).otherwise(weight)
    daily = keyword_stats.groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day"), "keyword").agg(
        F.sum("ct").cast("bigint").alias("ct"), F.sum(F.col("ct") * weight).cast("bigint").alias("score")
    )
    w = Window.partitionBy("day").orderBy(F.col("ct").desc(), F.col("keyword").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
        .select("day", "rank", "keyword", "ct", "score")
    )
