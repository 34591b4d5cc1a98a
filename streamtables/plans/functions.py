"""Jobs that apply user-supplied Python functions to records.

They show the user-function surface on real topics: a one-to-one map and a
predicate, a one-to-many function, an ordered mergeable fold per key and a
mergeable window aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import text as T
from streamtables.operators import udfs as U
from streamtables.operators import windows as W
from streamtables.plans.messages import event_time
from streamtables.plans.messages import _messages as decoded_messages
from streamtables.plans.sales import _sales as decoded_sales
from streamtables.session import prepare
from streamtables.sources import topics as S

TEXT_TABLE = "text_log"


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    df = S.load(spark, tables_dir, TEXT_TABLE)
    return S.once(df.select("partition", "offset", T.utf8(F.col("key")).alias("key"),
                            T.utf8(F.col("value")).alias("value")))


def capitalize_words(value: str) -> str:
    """The user's one-to-one function: capitalise the first letter of every word."""
    return " ".join(w[:1].upper() + w[1:] for w in value.split(" "))


def long_line(value: str) -> bool:
    """The user's predicate: lines longer than five characters."""
    return len(value) > 5


def user_map_function_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a user's map and predicate to every text value."""
    df = _text(spark, tables_dir)
    mapped = U.map_with(capitalize_words, "string")(F.col("value"))
    kept = U.predicate_with(long_line)(F.col("value"))
    return df.select("partition", "offset", mapped.alias("value"), kept.alias("kept"))


def word_and_length(value: str) -> list[dict]:
    """The user's one-to-many function: (token, length) per whitespace token."""
    return [{"word": w, "length": len(w)} for w in value.split()]


def user_flat_map_function_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a user's one-to-many function to every text value."""
    df = _text(spark, tables_dir).where(F.col("value").isNotNull())
    out = U.flat_map_with(df, "value", word_and_length, "struct<word: string, length: int>")
    return out.select("partition", "offset", F.col("position").cast("int"), "key",
                      F.col("item.word").alias("word"), F.col("item.length").alias("length"))


def _sale_state_init() -> dict:
    return {"count": 0, "total": 0.0, "last": None}


def _sale_state_add(acc: dict, sale: dict) -> dict:
    return {"count": acc["count"] + 1, "total": acc["total"] + float(sale["saleAmount"]),
            "last": sale["userName"]}


def _sale_state_merge(earlier: dict, later: dict) -> dict:
    return {"count": earlier["count"] + later["count"], "total": earlier["total"] + later["total"],
            "last": later["last"] if later["count"] else earlier["last"]}


def _sale_state_finish(acc: dict) -> dict:
    return {"count": int(acc["count"]), "totalAmount": float(acc["total"]),
            "averageAmount": float(acc["total"]) / acc["count"], "lastSeller": acc["last"]}


def ordered_fold_per_key_job(spark: SparkSession, tables_dir: str, bucket_seconds: int = 86400) -> DataFrame:
    """Fold each department's sales in arrival order with a user's initializer and adder.

    The fold keeps the sale count, the running total and the last seller.
    """
    sales = decoded_sales(spark, tables_dir).where(F.col("department").isNotNull()).select(
        "department", "userName", "saleAmount", "timestamp", "partition", "offset")
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    return U.fold_per_key(sales, ["department"], ["timestamp", "partition", "offset"], bucket,
                          _sale_state_init, _sale_state_add, _sale_state_merge, _sale_state_finish,
                          "count bigint, total double, last string",
                          "count int, totalAmount double, averageAmount double, lastSeller string")


def _msg_create() -> dict:
    return {"messages": 0, "chars": 0, "first": None, "last": None}


def _msg_add(acc: dict, rec: dict) -> dict:
    t = rec["eventTime"]
    return {"messages": acc["messages"] + 1,
            "chars": acc["chars"] + (len(rec["message"]) if rec["message"] is not None else 0),
            "first": t if acc["first"] is None or t < acc["first"] else acc["first"],
            "last": t if acc["last"] is None or t > acc["last"] else acc["last"]}


def _msg_merge(a: dict, b: dict) -> dict:
    return {"messages": a["messages"] + b["messages"], "chars": a["chars"] + b["chars"],
            "first": min(a["first"], b["first"]), "last": max(a["last"], b["last"])}


def _msg_result(acc: dict) -> dict:
    return {"messages": int(acc["messages"]), "characters": int(acc["chars"]),
            "firstEvent": acc["first"], "lastEvent": acc["last"]}


def mergeable_window_aggregate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 24-hour window: messages, characters and first and last event times,
    computed by a user aggregate with create, add, merge and result steps."""
    msgs = decoded_messages(spark, tables_dir).withColumn("eventTime", event_time(F.col("sentAt")))
    msgs = msgs.where(F.col("eventTime").isNotNull()).select(
        W.window_start(W.window_index(F.col("eventTime"), W.DAY_SECONDS), W.DAY_SECONDS).alias("windowStart"),
        "eventTime", "message")
    return U.window_aggregate(msgs, "windowStart", _msg_create, _msg_add, _msg_merge, _msg_result,
                              "messages bigint, chars bigint, first timestamp, last timestamp",
                              "messages bigint, characters bigint, firstEvent timestamp, lastEvent timestamp")
