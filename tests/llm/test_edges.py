"""Few candidates, earlier archives in the folder, missing labels, and stages of the corpus pipeline. All rows are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import neighbours, toxicity, warc


def test_few_candidates_are_all_found(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(6)] + [(100 + i, rng.normal(size=3).tolist()) for i in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.lit(True)).groupBy("query_id").agg(F.collect_set("vec_id").alias("x")).collect()
    ids = {r[0]: set(r[1]) for r in found}
    assert ids == {i: set(range(6)) - {i} for i in range(6)} | {i: {100, 101, 102} - {i} for i in (100, 101, 102)}


def test_only_archives_of_the_last_run_are_read(spark, scratch):
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 300).alias("html"))
    warc.write_archives(pages, scratch, shard_bytes=20_000)
    assert warc.read_archives(spark, scratch).count() == 200
    warc.write_archives(pages.limit(20), scratch, shard_bytes=20_000)
    assert warc.read_archives(spark, scratch).count() == 20
    warc.write_archives(pages.limit(0), scratch)
    assert warc.read_archives(spark, scratch).count() == 0


def test_nothing_is_toxic_without_labels(spark, scratch):
    assert toxicity.fit([], np.zeros(0)).probabilities(["any text", ""]).max() < 0.01
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.reject_toxic(spark, docs, scratch).count() == 3


def test_pipeline_stages_take_nulls_and_empty_tables(spark, scratch):
    words = [f"word{i}" for i in range(300)]
    passage = " ".join(random.Random(1).choices(words, k=30))
    docs = spark.createDataFrame([(1, f"Before {passage} after", "en", "x"), (2, None, None, None), (None, "", "en", "y"), (3, "clean text", "en", "x")],
                                 "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, None, 3}
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), scratch).count() == 0
    encoded = corpus_pipeline.encode(spark, docs, scratch)
    assert {r["doc_id"] for r in encoded.select("doc_id").collect()} >= {1, 3}
    assert corpus_pipeline.encode(spark, docs.limit(0), scratch).count() == 0
