"""Reports for analysts: retention, items bought together, demand, conversations and revenue shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.plans.messages import MESSAGE_TABLE, decode_messages
from streamtables.plans.retail import PURCHASE_TABLE, dedupe_redelivered, masked_transactions, retail_daily_report
from streamtables.plans.sales import MONEY
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S

SILENCE = "24 HOURS"
FORECAST_DAYS = 7
#: A weekday's own mean counts as much as the mean of all days once this many of its days are on record.
WEEKDAY_TRUST = 4


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transactions; records that were sent again count once."""
    prepare(spark)
    return masked_transactions(dedupe_redelivered(S.load(spark, tables_dir, PURCHASE_TABLE)))


def purchases(transactions: DataFrame) -> DataFrame:
    """Accepted transactions that are no refunds and tell who bought when: customerId, day, itemPurchased."""
    known = transactions.select("reason", "price", "customerId", F.to_date("purchaseDate").alias("day"), "itemPurchased")
    return known.where("reason IS NULL AND price >= 0 AND customerId IS NOT NULL AND day IS NOT NULL").drop("reason", "price")


def customer_retention(bought: DataFrame) -> DataFrame:
    """Per cohort, the customers whose first purchase fell into one week, how many bought again in each week.

    Weeks are named by their Monday.  Purchases shrink to one row per customer and week before anything is sorted.
    """
    weeks = bought.select("customerId", F.date_trunc("week", "day").cast("date").alias("week")).distinct()
    cohorts = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("customerId")))
    counts = cohorts.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("customers"))
    own = F.max(F.when(F.col("week") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohortSize", own).withColumn("retention", F.col("customers") / F.col("cohortSize"))


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(purchases(_transactions(spark, tables_dir)))


def items_bought_together(bought: DataFrame) -> DataFrame:
    """Pairs of items that share a basket, all that a customer bought in one day, and their lift.

    A lift above 1 tells that the pair is in one basket more often than if customers chose each item by chance.
    """
    baskets = bought.where("itemPurchased IS NOT NULL").select("customerId", "day", F.col("itemPurchased").alias("item")).distinct()
    number = baskets.select("customerId", "day").distinct().agg(F.count(F.lit(1)).alias("n")).first().n
    other = baskets.withColumnRenamed("item", "itemB")
    pairs = (baskets.withColumnRenamed("item", "itemA").join(other, ["customerId", "day"]).where("itemA < itemB")
                    .groupBy("itemA", "itemB").agg(F.count(F.lit(1)).alias("baskets")))
    each = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    for side in ("A", "B"):
        pairs = pairs.join(each.select(F.col("item").alias(f"item{side}"), F.col("n").alias(f"n{side}")), f"item{side}")
    lift = F.col("baskets") * F.lit(float(number)) / (F.col("nA").cast("double") * F.col("nB"))
    return pairs.select("itemA", "itemB", "baskets", lift.alias("lift"))


def items_bought_together_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of items bought together; the purchases are decoded and written once, as several steps read them."""
    out = out_dir or new_output_dir(spark, "purchases")
    purchases(_transactions(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return items_bought_together(spark.read.parquet(out))


def forecast_week(daily: DataFrame, first: dt.date, start: dt.date) -> DataFrame:
    """Expected units of each department on the seven days from ``start``, from the days before it.

    The mean of all days moves toward the mean of the same weekday the more of these are on record.
    Days without a row count as 0 units.
    """
    past = [(first + dt.timedelta(days=i)).weekday() for i in range((start - first).days)]
    before = F.when(F.col("day") < F.lit(start), F.col("units")).otherwise(0)
    sums = [F.sum(F.when(F.weekday("day") == w, before).otherwise(0)).alias(f"w{w}") for w in range(7)]
    totals = daily.groupBy("department").agg(F.sum(before).alias("total"), *sums)
    mean = F.col("total") / max(1, len(past))
    shifts = []
    for w in range(7):
        n = past.count(w)
        shifts.append((F.col(f"w{w}") / max(1, n) - mean) * (n / (n + WEEKDAY_TRUST)))
    day = F.explode(F.array(*[F.lit(start + dt.timedelta(days=i)) for i in range(FORECAST_DAYS)]))
    expected = totals.select("department", mean.alias("mean"), F.array(*shifts).alias("shifts"), day.alias("day"))
    return expected.select("day", "department", (F.col("mean") + F.get("shifts", F.weekday("day"))).cast("double").alias("forecast"))


def demand_forecast(daily: DataFrame) -> DataFrame:
    """The last week on record, forecast from the days before it, and the week to come.

    ``daily`` has one row per day and department with its ``units``.
    """
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if ends.last is None:
        return daily.select("day", "department", F.col("units").cast("long").alias("units"), F.lit(0.0).alias("forecast"))
    after = ends.last + dt.timedelta(days=1)
    weeks = forecast_week(daily, ends.first, max(ends.first, after - dt.timedelta(days=FORECAST_DAYS))).where(F.col("day") < F.lit(after))
    both = weeks.union(forecast_week(daily, ends.first, after)).alias("f")
    actual = daily.alias("a")
    same = (F.col("f.day") == F.col("a.day")) & F.col("f.department").eqNullSafe(F.col("a.department"))
    units = F.when(F.col("f.day") < F.lit(after), F.coalesce("a.units", F.lit(0)))
    return both.join(actual, same, "left").select("f.day", "f.department", units.cast("long").alias("units"), "f.forecast")


def department_demand_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast each department's units; the daily units are written once and read for both weeks."""
    report = retail_daily_report(_transactions(spark, tables_dir)).where("day IS NOT NULL").select("day", "department", "units")
    out = out_dir or new_output_dir(spark, "daily-units")
    report.write.mode("overwrite").parquet(out)
    return demand_forecast(spark.read.parquet(out))


def message_conversations(messages: DataFrame) -> DataFrame:
    """Messages between two people, cut where more than 24 hours pass without one."""
    known = messages.where("reason IS NULL AND sender IS NOT NULL AND recipient IS NOT NULL AND sentAt IS NOT NULL")
    people = known.select(F.least("sender", "recipient").alias("personA"), F.greatest("sender", "recipient").alias("personB"),
                          "sender", "sentAt", "partition", "offset")
    order = Window.partitionBy("personA", "personB").orderBy("sentAt", "partition", "offset")
    begins = F.coalesce(F.col("sentAt") > F.lag("sentAt").over(order) + F.expr(f"INTERVAL {SILENCE}"), F.lit(True))
    numbered = people.withColumn("begins", begins.cast("int")).withColumn("conversation", F.sum("begins").over(order))
    by = lambda person: F.min(F.when(F.col("sender") == F.col(person), F.col("sentAt")))
    found = numbered.groupBy("personA", "personB", "conversation").agg(
        F.min("sentAt").alias("startedAt"), F.max("sentAt").alias("endedAt"), F.count(F.lit(1)).alias("messages"),
        F.min_by("sender", F.struct("sentAt", "partition", "offset")).alias("startedBy"), by("personA").alias("_a"), by("personB").alias("_b"))
    reply = F.when(F.col("personA") != F.col("personB"), F.when(F.col("startedBy") == F.col("personA"), F.col("_b")).otherwise(F.col("_a")))
    return found.withColumn("firstReplyAt", reply).drop("conversation", "_a", "_b")


def message_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations of the message topic; messages that were sent again count once."""
    prepare(spark)
    return message_conversations(decode_messages(dedupe_redelivered(S.load(spark, tables_dir, MESSAGE_TABLE))))


def revenue_share(orders: DataFrame, parts: int = 100) -> DataFrame:
    """Rank products by revenue, with the share of all revenue that they and those before them bring in.

    Approximate percentiles cut the products into parts of falling revenue.  Each part is ranked by
    itself, after the counts and sums of the parts before it, so no task sorts all products.
    """
    once = orders.dropDuplicates(["orderId"])
    products = once.groupBy("productId").agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(F.col("orderAmount").cast(MONEY)), F.lit(0)).alias("revenue"))
    cuts = products.agg(F.percentile_approx("revenue", [i / parts for i in range(1, parts)], 10 * parts).alias("cuts")).first().cuts or []
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("revenue"))) if cuts else F.lit(0)
    products = products.withColumn("part", above)
    sums = products.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # at most one row for each part
    ahead = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n"), F.coalesce(F.sum("r").over(before), F.lit(0)).alias("_r"),
                        F.sum("r").over(Window.partitionBy()).alias("_all"))
    within = Window.partitionBy("part").orderBy(F.desc("revenue"), F.asc_nulls_last("productId"))
    running = F.sum("revenue").over(within.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_r")
    share = F.when(F.col("_all") != 0, running.cast("double") / F.col("_all").cast("double"))
    return products.join(ahead, "part").select("productId", "orders", F.col("revenue").cast("double").alias("revenue"),
                                               (F.row_number().over(within) + F.col("_n")).alias("rank"), share.alias("cumulativeShare"))


def product_revenue_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return revenue_share(spark.read.parquet(S.table_path(tables_dir, "shop_orders")))


# Reference SQL (DuckDB): products by revenue, ranked in one sort.
PRODUCT_REVENUE_SHARE_SQL = """
WITH p AS (
  SELECT productId, count(*) AS orders, coalesce(sum(CAST(orderAmount AS DECIMAL(28,10))), 0) AS revenue
  FROM (SELECT DISTINCT orderId, productId, orderAmount FROM shop_orders) o GROUP BY productId),
r AS (SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS upTo, sum(revenue) OVER () AS total
      FROM p WINDOW w AS (ORDER BY revenue DESC, productId ASC NULLS LAST))
SELECT productId, orders, CAST(revenue AS DOUBLE) AS revenue, rank,
       CASE WHEN total <> 0 THEN CAST(upTo AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulativeShare
FROM r
"""
