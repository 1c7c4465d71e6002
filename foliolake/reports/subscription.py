"""Backlog report for the span subscription."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.spans import Subscription
from foliolake.functions.times import DAY, MINUTE, period_number, period_start
from foliolake.operators.messages import route_messages
from foliolake.operators.ordered import sum_before, with_running_aggregates


def backlog(
    deliveries: DataFrame, subscription: Subscription = Subscription()
) -> DataFrame:
    """Count published and finished messages per minute, along with the backlog at the end of each minute."""

    def build_event(timestamp: Column, is_start: bool) -> Column:
        return F.struct(
            period_start(timestamp, MINUTE).alias("minute_start"),
            F.lit(is_start).alias("is_start"),
        )

    start = F.col("publish_time")
    finish = F.col("finished_at")
    events = F.array(
        build_event(start, True),
        build_event(F.when(finish < start, start).otherwise(finish), False),
    )
    minute_counts = (
        route_messages(deliveries, subscription)
        .select(F.inline(events))
        .filter(F.col("minute_start").isNotNull())
        .groupBy("minute_start")
        .agg(
            F.count_if("is_start").alias("published"),
            F.count_if(~F.col("is_start")).alias("finished"),
        )
    )
    net_change = F.col("published") - F.col("finished")
    day = period_number(F.col("minute_start"), DAY)
    running_totals = with_running_aggregates(
        minute_counts, [], ["minute_start"], day, backlog=sum_before(net_change)
    )
    return running_totals.withColumn("backlog", F.col("backlog") + net_change)
