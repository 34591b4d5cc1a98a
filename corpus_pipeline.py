"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps;
the last one returns the packed pieces.  What a stage returns is written to the shared
folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.common import stored
from streamtables.llm.jaccard import similar_groups
from streamtables.llm.language import UNKNOWN, identify_language, language_model, least_scores
from streamtables.llm.packing import packed_documents
from streamtables.llm.quality import quality_model, score_quality
from streamtables.llm.substrings import remove_repeated

LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for junk; without labels of both kinds to learn from, keep all."""
    scored = score_quality(docs, quality_model(spark, docs, sf_dir), score="_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).drop("_score")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language; if none was learned, keep all."""
    model = language_model(docs.where("text != ''"))
    if not model.languages:
        return docs
    found = identify_language(docs, model, language="_lang", score="_score")
    least = F.lit(0.0)
    for language, score in least_scores(docs, model).items():
        least = F.when(F.col("_lang") == language, score).otherwise(least)
    return found.where((F.col("_lang") != UNKNOWN) & (F.col("_score") >= least)).drop("_lang", "_score")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, once; rows without an id stay.

    A row is known by its id and the hash of its text, so different texts under one id are judged apart.
    """
    rows = docs.withColumn("_print", F.xxhash64("text"))
    rows = rows.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_print")))
    groups = similar_groups(rows, key="_row", words=5, percent=80)
    others = groups.where("_row != component").select("_row").distinct()
    return rows.join(others, "_row", "left_anti").dropDuplicates(["doc_id", "_print"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur more than once out of the texts; other texts stay as they are."""
    left = remove_repeated(docs)
    # a cut may fall inside a character, whose remaining bytes go too
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    left = left.withColumn("text", F.when(F.size("removed") > 0, text).otherwise(F.col("text")))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
