"""All stages over the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.dtypes == docs.dtypes
        docs = spark.createDataFrame(left.collect(), docs.schema)
        assert 0 < docs.count() <= 200
    packed = corpus_pipeline.run(spark, sf001)
    assert {row.doc_id for row in packed.select("doc_id").collect()} == {row.doc_id for row in docs.collect()}
