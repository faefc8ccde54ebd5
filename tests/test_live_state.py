"""How much state running queries keep, and that it still drops copies (all rows are made up for the tests)."""

from builders import BASE_MS, change, page, rules, topic

from shoptide.streaming import live

PLACED = "2021-06-01 08:00:0{}"


def order_changes():
    order = change("order_info", "insert", {"id": 1, "province_id": 3, "create_time": PLACED.format(0)})
    line = change("order_detail", "insert", {"id": 5, "order_id": 1, "sku_id": 7, "sku_num": 2, "split_total_amount": "9.50", "create_time": PLACED.format(1)})
    return [(1, order), (2, line), (3, line), (4, order), (5, line | {"ts": 1_622_505_601})]


def test_routing_runs_no_batch_without_new_changes(spark, tmp_path):
    topic(spark, order_changes()).coalesce(1).write.parquet(f"{tmp_path}/topic/b1")
    rules(spark, [("order_info", "insert", "kafka", "orders", "", "", "")]).write.parquet(f"{tmp_path}/rules")
    query = live._finish(live.route_query(spark, f"{tmp_path}/topic/*", f"{tmp_path}/rules", f"{tmp_path}/facts", f"{tmp_path}/dims", f"{tmp_path}/ck"))
    assert spark.read.parquet(f"{tmp_path}/facts").count() == 1
    assert len(query.recentProgress) == 1


def test_product_statistics_read_the_facts_of_all_tables_in_one_pass(spark, tmp_path):
    seen = {"item_type": "sku_id", "item": "7"}
    pages = [page("a", BASE_MS + 1, "good_detail", item="7", displays=[seen, seen, seen | {"item_type": "activity_id"}]), page("a", BASE_MS + 3 * 3_600_000)]
    facts = [
        change(table, "insert", {"id": 5, "order_id": 1, "sku_id": 7, "appraise": "1201", "refund_amount": "1.25", "create_time": PLACED.format(2)})
        for table in ("favor_info", "cart_info", "comment_info", "order_refund_info")
    ]
    facts += [change("favor_info", "insert", {"id": 9, "create_time": "2021-06-01 11:00:00"})]
    topic(spark, enumerate(pages)).coalesce(1).write.parquet(f"{tmp_path}/log/b1")
    topic(spark, order_changes() + list(enumerate(facts, 6))).coalesce(1).write.parquet(f"{tmp_path}/changes/b1")
    products = spark.createDataFrame([], "sku_id long, dim_sku_name string, sku_price decimal(16,2), spu_id long, spu_name string, tm_id long, tm_name string, category3_id long, category3_name string")
    query = live._finish(live.product_stats_query(spark, f"{tmp_path}/log/*", f"{tmp_path}/changes/*", products, f"{tmp_path}/out", f"{tmp_path}/ck"))
    row = spark.read.parquet(f"{tmp_path}/out").collect()
    counts = ("click_ct", "display_ct", "favor_ct", "cart_ct", "comment_ct", "good_comment_ct", "order_ct", "order_sku_num", "refund_order_ct")
    assert [[r[c] for c in counts] for r in row] == [[1, 2, 1, 1, 1, 1, 1, 2, 1]]
    assert (str(row[0]["order_amount"]), str(row[0]["refund_amount"])) == ("9.50", "1.25")
    assert len(query.recentProgress[0]["stateOperators"]) == 7
