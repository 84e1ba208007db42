import corpus_pipeline
from cardlens.llm import decontamination
from cardlens.sources.tables import table_path


def test_stages_keep_clean_documents_and_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "ids", "n_tokens"]


def test_odd_tables(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 500


def test_repeated_ids_with_different_texts_are_kept(spark):
    # Made-up documents: an id with two texts and an exact copy, and a copy under a larger id.
    one, two = "the quick brown fox went over the lazy dog again", "payments are listed by city and by month in this table"
    docs = spark.createDataFrame([(5, one), (5, two), (5, two), (9, one), (None, one)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(5, one), (5, two), (None, one)} and kept.count() == 3


def test_a_benchmark_in_slices_drops_the_same_rows(spark):
    """Also where ids repeat or are missing: only rows that hold a passage go."""
    items = [(k, " ".join(f"item{k}word{n}" for n in range(12))) for k in range(6)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(1, items[0][1]), (1, "clean with the same id"), (None, "see " + items[5][1]), (None, "clean without an id"), (2, None), (3, "clean")]
    frame = spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, found string")
    for chars in (10_000, 150):
        left = decontamination.without_passages(frame, benchmark, slice_chars=chars)
        assert sorted(r["text"] or "" for r in left.collect()) == ["", "clean", "clean with the same id", "clean without an id"], chars
        assert left.columns == frame.columns


def test_empty_tables_and_clashing_names(spark, scratch):
    odd = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, clean string"
    spark.createDataFrame([], odd).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    # A made-up key, in a table whose columns bear the names that the stages use.
    docs = spark.createDataFrame([(1, "password=ghp_a8Kd02jfLq93mZxP7wRt5VbN1cYe6UhG4sTo end", "en", "s", 9, "k", "r", "c")], odd)
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.mask_secrets):
        (row,) = stage(spark, docs, scratch).collect()
        assert tuple(row)[5:] == ("k", "r", "c")
