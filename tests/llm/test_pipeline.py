"""The whole pipeline over the small tables."""

import os

from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns_and_most_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = docs
    for _, stage in STAGES[:-1]:
        result = stage(spark, kept, small_dir)
        assert result.columns == docs.columns
        rows = result.collect()
        assert 0.5 * docs.count() < len(rows) <= kept.count()
        kept = spark.createDataFrame(rows, docs.schema)
    mixed = run(spark, small_dir)
    assert mixed.columns == [*docs.columns, "shard"] and mixed.count() > 0
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in kept.collect()}
