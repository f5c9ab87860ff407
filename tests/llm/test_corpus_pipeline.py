import corpus_pipeline
from tests.conftest import data_dir


def test_each_stage_keeps_the_columns_and_acts_on_what_is_left(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    shards = corpus_pipeline.run(spark, root)
    assert shards.columns == [*columns, "slot", "shard"]
    assert shards.join(docs, "doc_id", "left_anti").count() == 0


def test_repeated_and_nameless_rows_leave_one_document(spark):
    text = "some words that are the same in every row of this small table"
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "y"), (2, "other words", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text or "" for r in kept) == ["", "other words", text]


def test_empty_documents_make_empty_shards(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0
