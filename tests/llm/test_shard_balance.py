from pyspark.sql import functions as F

from churnlens.llm.sharding import assign_shards, fill_shards


def test_texts_of_one_size_fill_all_shards_evenly(spark):
    documents = spark.range(60000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 84, "x").alias("text"))
    rows = assign_shards(documents, 40).groupBy("shard").agg(F.sum("size"), F.count("*"), F.countDistinct("slot"), F.max("slot")).collect()
    sizes = [r[1] for r in rows]
    assert len(rows) == 40 and max(sizes) <= 1.03 * sum(sizes) / 40 and min(sizes) >= 0.97 * sum(sizes) / 40
    assert all(n == distinct == last + 1 for _, _, n, distinct, last in rows)


def test_large_items_come_first_and_the_rest_evens_out():
    sizes = [5, 5, 4, 3, 3, 1, 9]
    loads = [0] * 3
    for size, shard in zip(sizes, fill_shards(sizes, 3)):
        loads[shard] += size
    assert sorted(loads) == [10, 10, 10]
    assert fill_shards([], 4) == []
