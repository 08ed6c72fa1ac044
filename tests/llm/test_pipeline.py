"""The corpus pipeline, stage by stage, on odd rows, empty tables and extra columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, make_docs, odd_docs, invented, tmp_path_factory):
    """Made-up documents with copies, benchmark text and made-up insults, and the tables that stages read."""
    path = tmp_path_factory.mktemp("pipeline")
    clean = [(i, invented(60, i)) for i in range(100, 400)]
    toxic = [(i, invented(40, i) + " you florbish grumpf" * 3) for i in range(400, 500)]
    copies = [(i, invented(60, 100)) for i in (600, 601)]
    leaked = [(700, invented(30, 700) + " " + invented(20, 1))]
    make_docs(clean + toxic + copies + leaked).union(odd_docs).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i >= 400)) for i in range(100, 500) if i % 2]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, invented(20, 1)), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_decisions_of_all_stages_take_effect(spark, folder):
    kept = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in kept.select("doc_id").distinct().collect()}
    assert not ids & set(range(400, 500)), "toxic documents stay"
    assert len(ids & {100, 600, 601}) <= 1 and 700 not in ids
    assert {r.shard for r in kept.select("shard").distinct().collect()} <= set(range(8))


def test_filters_keep_clean_documents_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = docs.where("doc_id >= 100 and doc_id < 400").withColumns({"score": F.lit("mine"), "row": F.lit(1), "shard": F.lit("s")})
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, clean, folder)
        assert left.columns == clean.columns, name
        assert left.count() >= 0.98 * clean.count(), name


def test_every_stage_takes_an_empty_table(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0, name
