"""The scores from which a text counts as one of the languages."""

import numpy as np
from pyspark.sql import functions as F

from streamtables.llm import language


def test_limits_come_from_every_held_out_document(spark, monkeypatch):
    # the texts are their own made-up scores, a rising share of them close to 1
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), (0.8 + F.col("id") / 100_000).cast("string").alias("text"),
                                      F.when(F.col("id") % 2 == 0, "en").otherwise("de").alias("lang"))
    monkeypatch.setattr(language, "identify_language", lambda rows, model: rows.withColumns({"lang_pred": F.col("lang"), "score": F.col("text").cast("double")}))
    got = language.least_scores(docs, language.GruModel(["de", "en"], []), share=0.1)
    held_out = docs.where(F.crc32(F.col("doc_id").cast("string")) % 4 == 2).toPandas()
    for name, rows in held_out.groupby("lang"):
        assert abs(got[name] - np.quantile(rows.text.astype(float), 0.1)) < 2e-4
