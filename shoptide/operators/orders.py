"""Order joins: header to lines, enrichment to wide lines, payments to wide lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.config import BUSINESS_ZONE, DEFAULT_CLOCK, PAYMENT_WINDOW_S, Clock
from shoptide.functions.time import text_day, text_to_ms

LINE_COLUMNS = (
    "sku_id", "sku_name", "order_price", "sku_num",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
)
ORDER_COLUMNS = (
    "province_id", "user_id", "order_status", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "expire_time", "create_time", "operate_time",
)
ORDER_LINE_COLUMNS = ("detail_id", "order_id", *LINE_COLUMNS, *ORDER_COLUMNS)

WIDE_COLUMNS = (
    *ORDER_LINE_COLUMNS, "split_feight_fee", "create_date", "create_hour",
    "province_name", "province_area_code", "province_iso_code", "province_3166_2_code",
    "user_age", "user_gender", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
)


def _lines(details: DataFrame) -> DataFrame:
    return details.select(
        F.col("id").alias("detail_id"),
        "order_id",
        *LINE_COLUMNS,
        F.col("create_time").alias("_line_time"),
    )


def _orders(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), *ORDER_COLUMNS)


def order_lines(
    orders: DataFrame, details: DataFrame, tolerance_s: int | None = None, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Inner join of lines to their order header.

    By default a line joins when its create_time falls on the same calendar
    day as the header's (an order placed just before midnight loses lines
    stamped after it).  With ``tolerance_s`` the two times must instead lie
    within that many seconds of each other, ends included.  Equi-join on
    order id (plus the day), so the plan is one shuffle-hash/sort-merge join.
    """
    lines = _lines(details)
    heads = _orders(orders)
    if tolerance_s is None:
        lines = lines.withColumn("_day", text_day(F.col("_line_time")))
        heads = heads.withColumn("_day", text_day(F.col("create_time")))
        joined = lines.join(heads, on=["order_id", "_day"], how="inner")
    else:
        lines = lines.withColumn("_lms", text_to_ms(F.col("_line_time"), clock))
        heads = heads.withColumn("_oms", text_to_ms(F.col("create_time"), clock))
        joined = lines.join(heads, on="order_id", how="inner").filter(
            F.abs(F.col("_lms") - F.col("_oms")) <= F.lit(tolerance_s * 1000)
        )
    return joined.select(*ORDER_LINE_COLUMNS)


def unjoined_order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Lines the same-day join drops, with the first reason that applies."""
    lines = _lines(details)
    heads = orders.select(F.col("id").alias("order_id"), F.col("create_time").alias("order_time"), F.lit(True).alias("_hit"))
    joined = lines.join(heads, on="order_id", how="left")
    reason = (
        F.when(F.col("_hit").isNull(), F.lit("no_order"))
        .when(F.col("_line_time").isNull() | F.col("order_time").isNull(), F.lit("null_time"))
        .when(text_day(F.col("_line_time")) != text_day(F.col("order_time")), F.lit("other_day"))
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "detail_id", "order_id", F.col("_line_time").alias("line_time"), "order_time", "reason"
    )


def with_province(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Lines with their province's name and codes (null on a miss)."""
    attributes = provinces.select(
        F.col("id").alias("province_id"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"),
        F.lit(True).alias("_prov_hit"),
    )
    return lines.join(attributes, on="province_id", how="left")


def enrich_lines(
    lines: DataFrame,
    provinces: DataFrame,
    users: DataFrame,
    products: DataFrame,
    as_of: F.Column | None = None,
) -> DataFrame:
    """Wide order lines: left lookups of province, user and product attributes.

    A miss leaves the attributes null.  ``products`` is
    ``dims.product_dimension``; on a SKU hit its name replaces the line's.
    ``user_age`` is whole days from birthday to ``as_of`` (today in business
    time by default) divided by 365, truncated (not calendar age).  Hit flags ``_*_hit`` are kept for audits.
    """
    as_of = as_of if as_of is not None else F.to_date(F.from_utc_timestamp(F.current_timestamp(), BUSINESS_ZONE))
    usr = users.select(
        F.col("id").alias("user_id"),
        F.col("gender").alias("user_gender"),
        F.floor(F.datediff(as_of, F.col("birthday")) / F.lit(365)).cast("int").alias("user_age"),
        F.lit(True).alias("_user_hit"),
    )
    wide = (
        with_province(lines, provinces)
        .join(usr, on="user_id", how="left")
        .join(products, on="sku_id", how="left")
        .withColumn("sku_name", F.when(F.col("_sku_hit"), F.col("dim_sku_name")).otherwise(F.col("sku_name")))
        .withColumn("split_feight_fee", F.lit(None).cast("decimal(16,2)"))
        .withColumn("create_date", F.substring("create_time", 1, 10))
        .withColumn("create_hour", F.substring("create_time", 12, 2))
    )
    return wide


def order_wide(enriched: DataFrame) -> DataFrame:
    return enriched.select(*WIDE_COLUMNS)


def dim_lookup_misses(enriched: DataFrame) -> DataFrame:
    """Per dimension: rows with a null key, rows looked up, and lookups that missed."""
    checks = (
        ("province", "province_id", "_prov_hit"),
        ("user", "user_id", "_user_hit"),
        ("sku", "sku_id", "_sku_hit"),
        ("spu", "spu_id", "_spu_hit"),
        ("category3", "category3_id", "_c3_hit"),
        ("trademark", "tm_id", "_tm_hit"),
    )
    aggs = []
    for name, key, hit in checks:
        aggs += [
            F.sum(F.when(F.col(key).isNull(), 1).otherwise(0)).alias(f"{name}_null"),
            F.sum(F.when(F.col(key).isNotNull(), 1).otherwise(0)).alias(f"{name}_look"),
            F.sum(F.when(F.col(key).isNotNull() & F.col(hit).isNull(), 1).otherwise(0)).alias(f"{name}_miss"),
        ]
    totals = enriched.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("dimension"),
                F.coalesce(F.col(f"{name}_null"), F.lit(0)).cast("bigint").alias("null_keys"),
                F.coalesce(F.col(f"{name}_look"), F.lit(0)).cast("bigint").alias("lookups"),
                F.coalesce(F.col(f"{name}_miss"), F.lit(0)).cast("bigint").alias("misses"),
            )
            for name, _k, _h in checks
        ]
    )
    return totals.select(F.inline(rows))


PAYMENT_WIDE_COLUMNS = (
    "payment_id", "subject", "payment_type", "payment_create_time", "callback_time",
    "detail_id", "order_id", *LINE_COLUMNS,
    "province_id", "user_id", "order_status", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "order_create_time", "split_feight_fee",
    "province_name", "province_area_code", "province_iso_code", "province_3166_2_code",
    "user_age", "user_gender", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
)


def _payments(payments: DataFrame, clock: Clock) -> DataFrame:
    return payments.select(
        "msg_id",
        F.col("id").alias("payment_id"),
        "order_id",
        F.col("user_id").alias("_pay_user_id"),
        F.col("total_amount").alias("_pay_total_amount"),
        "subject",
        "payment_type",
        F.col("create_time").alias("payment_create_time"),
        "callback_time",
        text_to_ms(F.col("callback_time"), clock).alias("_cb_ms"),
    )


def _wide_for_payments(wide: DataFrame, clock: Clock) -> DataFrame:
    return wide.withColumnRenamed("create_time", "order_create_time").withColumn(
        "_order_ms", text_to_ms(F.col("order_create_time"), clock)
    )


def _in_payment_range(within_s: int) -> F.Column:
    return (F.col("_order_ms") >= F.col("_cb_ms") - F.lit(within_s * 1000)) & (F.col("_order_ms") <= F.col("_cb_ms"))


def paid_lines(
    payments: DataFrame, lines: DataFrame, within_s: int = PAYMENT_WINDOW_S, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Each callback joined to its order's lines placed in [callback - within_s, callback].

    ``lines`` are order lines, wide or not.  The payment's user and amount
    replace the order's.
    """
    p = _payments(payments, clock).filter(F.col("_cb_ms").isNotNull())
    w = _wide_for_payments(lines, clock).drop("user_id", "total_amount")
    joined = p.join(w, on="order_id", how="inner").filter(_in_payment_range(within_s))
    return joined.withColumnsRenamed({"_pay_user_id": "user_id", "_pay_total_amount": "total_amount"})


def payment_wide(
    payments: DataFrame, wide: DataFrame, within_s: int = PAYMENT_WINDOW_S, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Paid wide lines: ``paid_lines`` of wide order lines."""
    return paid_lines(payments, wide, within_s, clock).select(*PAYMENT_WIDE_COLUMNS)


def unmatched_payments(
    payments: DataFrame, wide: DataFrame, within_s: int = PAYMENT_WINDOW_S, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Callbacks that join no wide line, with the first reason that applies."""
    p = _payments(payments, clock)
    lines = _wide_for_payments(wide, clock).select("order_id", "_order_ms", F.lit(1).alias("_line"))
    joined = p.join(lines, on="order_id", how="left")
    per_payment = joined.groupBy("msg_id", "payment_id", "order_id", "callback_time", "_cb_ms").agg(
        F.sum(F.coalesce(F.col("_line"), F.lit(0))).alias("_lines"),
        F.sum(F.when(F.col("_cb_ms").isNotNull() & _in_payment_range(within_s), 1).otherwise(0)).alias("_in"),
    )
    reason = (
        F.when(F.col("callback_time").isNull(), F.lit("no_callback"))
        .when(F.col("_lines") == 0, F.lit("no_order_lines"))
        .when(F.col("_in") == 0, F.lit("out_of_range"))
    )
    return per_payment.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "msg_id", "payment_id", "order_id", "callback_time", "reason"
    )


# Fields of a wide order line that a second copy may fill when they are null;
# the three split amounts are deliberately left as they are.
FILLABLE_WIDE_FIELDS = (
    "order_status", "create_time", "create_date", "coupon_reduce_amount", "activity_reduce_amount",
    "original_total_amount", "feight_fee", "total_amount", "user_id", "sku_id", "sku_name",
    "order_price", "sku_num",
)


def fill_order_wide(left: DataFrame, right: DataFrame) -> DataFrame:
    """Fill null header and line fields of wide order lines from another copy of the same lines.

    ``right`` may hold several copies of a line; they are first reduced to one
    row per ``detail_id`` (smallest non-null value per field, a map-side
    combinable aggregate), then joined on ``detail_id``.
    """
    present = [c for c in FILLABLE_WIDE_FIELDS if c in left.columns and c in right.columns]
    other = right.groupBy("detail_id").agg(*[F.min(c).alias(f"_o_{c}") for c in present])
    joined = left.join(other, on="detail_id", how="left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_o_{c}")).alias(c) if c in present else F.col(c) for c in left.columns]
    )


PAID_STATUS = "1602"


def order_settlement(current: DataFrame, details: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """What each order was worth, what was paid and refunded, and whether that fits.

    Every source becomes rows with its own amount, and one aggregate per order
    adds them up, so lines, payments and refunds never multiply each other.  Of
    several callbacks of one payment the last one counts.
    """
    last = payments.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("order_id", "total_amount", "payment_status"), "msg_id").alias("p")
    )
    paid = last.select("p.*").filter(F.col("payment_status") == PAID_STATUS)
    sources = (
        current.select(F.col("id").alias("order_id"), F.col("total_amount").alias("order"), F.lit(True).alias("known")),
        details.select("order_id", F.col("split_total_amount").alias("line")),
        paid.select("order_id", F.col("total_amount").alias("paid"), F.lit(True).alias("has_paid")),
        refunds.select("order_id", F.col("refund_amount").alias("refund")),
    )
    rows = sources[0]
    for source in sources[1:]:
        rows = rows.unionByName(source, allowMissingColumns=True)

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)").alias(f"{name}_amount")

    sums = rows.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("order").alias("order_amount"), total("line"), total("paid"), total("refund"),
        F.max("known").alias("known"), F.max("has_paid").alias("has_paid"),
    )
    due = F.coalesce("order_amount", F.lit(0))
    state = (
        F.when(F.col("known").isNull(), "no_order")
        .when(F.col("has_paid").isNull(), "unpaid")
        .when(F.col("paid_amount") < due, "underpaid")
        .when(F.col("paid_amount") > due, "overpaid")
        .otherwise("settled")
    )
    net = (F.col("paid_amount") - F.col("refund_amount")).cast("decimal(20,2)")
    return sums.select(
        "order_id", "order_amount", "line_amount", "paid_amount", "refund_amount", net.alias("net_amount"), state.alias("state")
    )


def bought_together(details: DataFrame, limit: int = 10) -> DataFrame:
    """For each SKU the ``limit`` other SKUs found in most of its orders, ties by SKU id.

    An order's SKUs are made distinct first, so the join of an order with itself
    is bounded by the square of its different SKUs.
    """
    lines = details.select("order_id", "sku_id").dropna().distinct()
    others = lines.withColumnRenamed("sku_id", "other_sku_id")
    pairs = lines.join(others, on="order_id").filter(F.col("sku_id") != F.col("other_sku_id"))
    counts = pairs.groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders"))
    rank = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("orders"), "other_sku_id"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= limit).select("sku_id", "rank", "other_sku_id", "orders")
