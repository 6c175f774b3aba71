import corpus_pipeline


def test_stages_on_a_small_corpus(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0 and 0 < kept.count() < docs.count() + 1
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.count() > 0


def test_stages_take_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0
