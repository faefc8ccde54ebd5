from shoptide.streaming import topics


def test_large_chunks_land_as_several_files_and_arrive_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "MESSAGES_PER_FILE", 10)
    rows = spark.range(120).selectExpr("id AS msg_id", "timestamp_seconds(id) AS msg_time", "concat('p', id) AS payload")
    folder = topics.land_topic(rows, f"{tmp_path}/topic", files=3)
    assert len(spark.read.parquet(f"{tmp_path}/topic/chunk_00001").inputFiles()) == 4

    batches = []
    stream = topics.read_topic(spark, folder).writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
    query = topics.start_query(spark, stream.foreachBatch(lambda df, _: batches.append({r[0] for r in df.select("msg_id").collect()})), True)
    query.awaitTermination()
    assert len(batches) == 3 and set().union(*batches) == set(range(120))
    assert all(max(a) < min(b) for a, b in zip(batches, batches[1:]))
