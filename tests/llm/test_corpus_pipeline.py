"""The pipeline's stages over a small folder of tables."""

import corpus_pipeline


def test_every_stage_keeps_the_columns(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert 0 < out.count() <= docs.count()


def test_no_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/odd").count() == 0
