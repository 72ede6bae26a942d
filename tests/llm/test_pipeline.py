import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > counts[0] / 2
    assert docs.filter("text rlike 'AKIA[A-Z0-9]{14,}'").isEmpty()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_pipeline_accepts_an_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
