"""Stages of the corpus pipeline on small changes of the landed documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_texts_in_an_unlearned_language_go_and_clean_ones_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and n_chars >= 200")
    # Spanish texts are there, but nothing says that they are Spanish
    unlabelled = docs.withColumn("was", F.col("lang")).withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    kept = {r.was: r["count"] for r in corpus_pipeline.known_language(spark, unlabelled, sf001).groupBy("was").count().collect()}
    for r in docs.groupBy("lang").count().collect():
        share = kept.get(r.lang, 0) / r["count"]
        assert share < 0.2 if r.lang == "es" else share > 0.9, (r.lang, share)


def test_stages_that_learned_nothing_keep_their_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(200).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, sf001).count() == 200
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for name, some in (("none", labels.limit(0)), ("junk", labels.where("quality = 0"))):
        some.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.good_quality(spark, docs, f"{tmp_path}/{name}").count() == 200


def test_a_near_duplicate_does_not_take_another_text_of_its_id_along(spark):
    words = " ".join(f"word{i}" for i in range(100))
    rows = [(1, words), (2, words + " more"), (2, "a text that no other document comes near"), (3, None), (3, None), (None, words), (4, "short")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6]], key=str)
