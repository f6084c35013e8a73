"""Roadside assistance metrics: call volume, response time against the target, and customer rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.times import truncate_to_date
from fleetspark.operators.keyed import union_by_name

TARGET_MINUTES = 30


def daily_totals(calls: DataFrame, target_minutes: int = TARGET_MINUTES) -> DataFrame:
    """Deduplicate calls by ``call_id`` and aggregate them per ``call_day``. Supports batch and streaming input."""
    valid_response = F.when(F.col("response_minutes") >= 0, F.col("response_minutes"))
    valid_rating = F.when(
        F.col("customer_rating").between(1, 5), F.col("customer_rating")
    )
    return (
        calls.filter(F.isnotnull("called_at"))
        .dropDuplicates(["call_id"])
        .groupBy(truncate_to_date("called_at").alias("call_day"))
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(valid_response > target_minutes).alias("late"),
            F.count(valid_response).alias("responses"),
            F.sum(valid_response).alias("minutes"),
            F.avg(valid_rating).alias("mean_rating"),
        )
    )


def daily_report(calls: DataFrame, target_minutes: int = TARGET_MINUTES) -> DataFrame:
    """Return one row per day, plus a summary row with a null ``call_day`` whose averages weight all days equally."""
    daily = daily_totals(calls, target_minutes).select(
        "call_day",
        "incidents",
        F.try_divide("minutes", "responses").alias("mean_response"),
        "mean_rating",
    )
    overall = daily.agg(
        F.zeroifnull(F.sum("incidents")).alias("incidents"),
        F.avg("mean_response").alias("mean_response"),
        F.avg("mean_rating").alias("mean_rating"),
    )
    return union_by_name([daily, overall]).withColumn(
        "over_target", (F.col("mean_response") > target_minutes).eqNullSafe(True)
    )


def rolling_report(totals: DataFrame, window_days: int = 30) -> DataFrame:
    """Aggregate the output of ``daily_totals`` over every rolling window of ``window_days`` that contains a call."""
    window_ends = F.sequence("call_day", F.date_add("call_day", window_days - 1))
    return (
        totals.withColumn("window_end", F.explode(window_ends))
        .groupBy("window_end")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("late").alias("over_target"),
            F.try_divide(F.sum("minutes"), F.sum("responses")).alias("mean_response"),
        )
    )
