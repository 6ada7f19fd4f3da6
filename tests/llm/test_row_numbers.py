import corpus_pipeline
from churnlens.llm import contamination
from churnlens.llm.repeated_lines import drop_repeated_lines

PASSAGE = "seven brown foxes jump over nine lazy dogs near the old river bank"
SPLIT = "spark.sql.files.maxPartitionBytes"


def changing(spark, monkeypatch, module, name):
    """Let the files of a table be split otherwise once the operator has run."""
    run = getattr(module, name)

    def then_change(*args, **options):
        found = run(*args, **options)
        spark.conf.set(SPLIT, "300b")
        return found
    monkeypatch.setattr(module, name, then_change)


def test_the_right_documents_go_when_files_are_split_otherwise(spark, tmp_path, monkeypatch):
    # Texts made up of unlike words, but for documents 3 and 9.
    texts = [" ".join(f"w{k * 31 + i}" for i in range(40)) for k in range(30)]
    texts[3] = texts[9] = PASSAGE
    for part in range(3):
        rows = [(k, t) for k, t in enumerate(texts) if k % 3 == part]
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / "documents"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    before = spark.conf.get(SPLIT)
    try:
        for name, stage, dropped in (("near_duplicate_groups", corpus_pipeline.drop_near_copies, ({3}, {9})),
                                     ("find_contamination", corpus_pipeline.drop_contaminated, ({3, 9},))):
            changing(spark, monkeypatch, corpus_pipeline, name)
            left = {r.doc_id for r in stage(spark, documents, str(tmp_path)).collect()}
            assert set(range(30)) - left in dropped
            spark.conf.set(SPLIT, before)
        changing(spark, monkeypatch, __import__("churnlens.llm.repeated_lines", fromlist=["x"]), "find_repeated_lines")
        texts = [r.text for r in drop_repeated_lines(documents).collect()]
        assert sorted(texts).count("") == 1 and texts.count(PASSAGE) == 1
    finally:
        spark.conf.set(SPLIT, before)


def test_results_of_several_benchmark_blocks_meet_by_row(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 10)
    documents = spark.createDataFrame([(1, PASSAGE), (1, "nothing of the kind"), (2, PASSAGE + " and " + PASSAGE[::-1])], "doc_id long, text string")
    items = spark.createDataFrame([("a", PASSAGE), ("b", PASSAGE[::-1]), ("c", "none of these words")], "item_id string, text string")
    found = contamination.find_contamination(documents.repartition(3), items)
    assert sorted((r.id, r.items) for r in found.collect()) == [(1, []), (1, ["a"]), (2, ["a", "b"])]
