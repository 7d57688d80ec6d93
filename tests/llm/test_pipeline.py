"""The corpus pipeline, stage by stage."""

import os

import corpus_pipeline


def test_stages(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, out = docs, f"{scratch}/{i}"
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.count() > 0
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == first.dtypes
        if name == "line dedup":
            assert docs.count() == before.count()
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
