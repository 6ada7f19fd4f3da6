import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_name(spark, odd, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "brown fox jumps over the lazy dog near the old river")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, odd, str(tmp_path))
        assert kept.columns == odd.columns
        left[name] = sorted(r.doc_id or 0 for r in kept.collect())
    assert left["exact duplicates"] == [0, 1, 2, 5, 6, 8, 9, 10, 12]
    assert len(left["near duplicates"]) == 8 and len(left["benchmark passages"]) == 11
