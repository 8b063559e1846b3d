"""Response times over the dashboards' time ranges, from one small summary per day.

A day's response times are kept as a KLL sketch. Sketches merge, so any range of days is answered from its summaries,
whatever the number of triggers behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.times import TRAILING_DAYS

ZONE = "America/New_York"
# With this size, ranks are off by less than half a percent of the values.
SKETCH_SIZE = 800


def local_day(ts: Column | str, zone: str = ZONE) -> Column:
    return F.to_date(F.from_utc_timestamp(ts, zone))


def daily_responses(speed: DataFrame, as_of: Column) -> DataFrame:
    """``day, trigger_type, triggers, touched, within_sla, minutes`` of all triggers up to ``as_of``; days are local."""
    minutes = F.kll_sketch_agg_double(F.col("seconds_to_touch") / 60.0, F.lit(SKETCH_SIZE))
    return speed.where(F.col("trigger_at") <= as_of).groupBy(local_day("trigger_at").alias("day"), "trigger_type").agg(
        F.count("*").alias("triggers"), F.count("touch_id").alias("touched"), F.count_if("within_sla").alias("within_sla"), minutes.alias("minutes"))


def response_time_ranges(days: DataFrame, as_of: Column) -> DataFrame:
    """Counts, median and 90th percentile of response minutes for each range ending on ``as_of``'s day and trigger type.

    ``days`` are summaries of ``daily_responses``. Every range has a row for either type, also without triggers.
    """
    age = F.date_diff(local_day(as_of), F.col("day"))
    ranges = F.array_compact(F.array(F.lit("all"), *(F.when(age < n, name) for name, n in TRAILING_DAYS.items())))
    found = days.select("*", F.explode(ranges).alias("time_range")).groupBy("time_range", "trigger_type").agg(
        *(F.sum(c).alias(c) for c in ("triggers", "touched", "within_sla")), F.kll_merge_agg_double("minutes").alias("minutes"))
    rows = [(name, kind) for name in (*TRAILING_DAYS, "all") for kind in ("booking", "form_fill")]
    every = days.sparkSession.createDataFrame(rows, "time_range string, trigger_type string")
    at = lambda share: F.when(F.col("touched") > 0, F.kll_sketch_get_quantile_double("minutes", F.lit(share)))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return every.join(found, ["time_range", "trigger_type"], "left").select(
        "time_range", "trigger_type", number("triggers"), number("touched"), number("within_sla"), at(0.5).alias("median_minutes"), at(0.9).alias("p90_minutes"))
