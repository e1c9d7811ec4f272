"""Hourly metrics of decoded shop events. The aggregations support both streaming and batch DataFrames."""

import json
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    format_string,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    substring_index,
    unix_seconds,
    when,
)

from marketmill import schemas
from marketmill.errors import InvalidRequestError
from marketmill.functions import measures as m
from marketmill.functions.clock import make_utc_timestamp, add_duration, utc_hour_start
from marketmill.operators.frames import get_distinct_dates, filter_by_dates
from marketmill.sources.scratch import checkpointed

# Counter TTL, measured from its last update.
COUNTER_LIFETIME = timedelta(hours=48)

# Sort key of each hourly counter, by report column. ACTIVE_USERS counts events of any type, not distinct users.
COUNTERS = {"gmv": "GMV", "order_count": "ORDER_COUNT", "active_users": "ACTIVE_USERS"}

# Lower bound of each lateness band, in hours since the end of the event's hourly window.
LATENESS_BANDS = {
    "under_1h": 0,
    "1h_to_6h": 1,
    "6h_to_24h": 6,
    "24h_to_48h": 24,
    "48h_or_more": 48,
}

# The largest UTC offset of any time zone.
_MAX_UTC_OFFSET = timedelta(hours=14)


def is_purchase() -> Column:
    """Return whether an event is a purchase."""
    return col("event_type") == "PURCHASE"


def hour_keys() -> list[Column]:
    """Return the hourly grouping keys: the event's date and hour in the shopper's local time."""
    return [
        col("event_date").alias("metric_date"),
        col("event_hour").alias("metric_hour"),
    ]


def event_totals() -> list[Column]:
    """Return the aggregates ``gmv`` and ``order_count`` over purchases, and ``event_count`` over all events."""
    return [
        m.money_sum(when(is_purchase(), col("amount"))).alias("gmv"),
        count_if(is_purchase()).alias("order_count"),
        count("*").alias("event_count"),
    ]


def counter_updates(events: DataFrame) -> DataFrame:
    """Explode each event into one row per counter it increments, with the hour, ``sk`` and ``increment``."""
    one = lit(1).cast(schemas.MONEY)
    increments = (when(is_purchase(), col("amount")), when(is_purchase(), one), one)
    updates = (
        struct(lit(sk).alias("sk"), delta.alias("increment"))
        for sk, delta in zip(COUNTERS.values(), increments)
    )
    return events.select(*hour_keys(), "arrived_at", inline(array(*updates))).filter(
        isnotnull("increment")
    )


def with_counter_keys(totals: DataFrame) -> DataFrame:
    """Add the partition key ``pk`` and the expiry time to counter totals per hour and ``sk``."""
    padded_hour = format_string("%02d", "metric_hour")
    return totals.withColumns(
        {
            "pk": concat_ws(
                "#", lit("METRIC"), col("metric_date").cast("string"), padded_hour
            ),
            "expires_at": add_duration(col("last_updated"), COUNTER_LIFETIME),
        }
    )


def hourly_counters(events: DataFrame) -> DataFrame:
    """Aggregate all events, including late ones, into counters. An hour without purchases has only ACTIVE_USERS."""
    totals = (
        counter_updates(events)
        .groupBy("metric_date", "metric_hour", "sk")
        .agg(
            m.money_sum("increment").alias("metric_value"),
            F.max("arrived_at").alias("last_updated"),
        )
    )
    return with_counter_keys(totals).select(schemas.LIVE_COUNTERS.names)


def utc_hourly_metrics(events: DataFrame) -> DataFrame:
    """Compute totals and the exact distinct user count per UTC hour for a batch of events."""
    hour_start = utc_hour_start(col("event_time")).alias("hour_start")
    return events.groupBy(hour_start).agg(
        *event_totals(), count_distinct("user_id").alias("distinct_users")
    )


def watermark_event_time() -> Column:
    """Return the event time for watermarking: the local hour start, capped at arrival time plus the max UTC offset."""
    local_hour_start = make_utc_timestamp(col("event_date"), col("event_hour"))
    return least(local_hour_start, add_duration(col("arrived_at"), _MAX_UTC_OFFSET))


def lateness_profile(events: DataFrame) -> DataFrame:
    """Aggregate events and revenue by shard and lateness band.

    Lateness is how far the stream's max event time was past the end of an event's hour when the event arrived.
    A job with a given watermark delay drops at most the bands from that delay upwards, and never an ``on_time`` event.
    The max event time is the running maximum of ``watermark_event_time`` up to the minute of arrival. It is computed
    over per-minute totals partitioned by day, and each day is seeded with the maximum of all earlier days.
    """
    event_seconds = unix_seconds(watermark_event_time())
    arrival_minute = floor(unix_seconds("arrived_at") / 60)
    keys = {
        "day": floor(arrival_minute / 1440),
        "minute": arrival_minute,
        "hour_end": (floor(event_seconds / 3600) + 1) * 3600,
    }
    totals = (
        events.withColumns(keys)
        .groupBy("shard", *keys)
        .agg(F.max(event_seconds).alias("clock"), *event_totals())
    )
    totals = checkpointed(totals)
    max_by_day = dict(sorted(totals.groupBy("day").max("clock").collect()))
    prior_max_json = json.dumps(
        dict(zip(list(max_by_day)[1:], accumulate(max_by_day.values(), max)))
    )
    prior_max = from_json(lit(prior_max_json), "map<string, bigint>")[
        col("day").cast("string")
    ]
    running_max = greatest(
        prior_max, F.max("clock").over(Window.partitionBy("day").orderBy("minute"))
    )
    share = m.percent(
        col("event_count"), F.sum("event_count").over(Window.partitionBy("shard"))
    )
    return (
        totals.withColumn("hours_late", (running_max - col("hour_end")) / 3600)
        .groupBy(
            "shard",
            m.threshold_label(col("hours_late"), LATENESS_BANDS, "on_time").alias(
                "lateness"
            ),
        )
        .agg(
            m.money_sum("gmv").alias("gmv"),
            *(F.sum(name).alias(name) for name in ("order_count", "event_count")),
        )
        .withColumn("share_pct", share)
    )


def _counter_sum(column: str) -> Column:
    return m.money_sum(when(col("sk") == COUNTERS[column], col("metric_value")))


def pivot_counters_by_hour(counters: DataFrame) -> DataFrame:
    """Pivot ``COUNTERS`` into columns, with one row per hour that has counters. Missing counters default to 0."""
    hour = substring_index("pk", "#", -1).cast("int").alias("metric_hour")
    return counters.groupBy("metric_date", hour).agg(
        _counter_sum("gmv").alias("gmv"),
        _counter_sum("order_count").cast("bigint").alias("order_count"),
        _counter_sum("active_users").cast("bigint").alias("active_users"),
    )


def look_up(
    counters: DataFrame, metric_date: date, hour: int | None = None
) -> DataFrame:
    """Return a date's counters as integers, for every hour or only ``hour``. Missing counters default to 0."""
    if hour is not None and hour not in range(24):
        raise InvalidRequestError(f"the hour must be from 0 to 23, not {hour}")
    first_hour, last_hour = (0, 23) if hour is None else (hour, hour)
    hours = counters.sparkSession.range(
        first_hour, last_hour + 1, numPartitions=1
    ).toDF("metric_hour")
    pivoted_counters = pivot_counters_by_hour(
        counters.filter(col("metric_date") == metric_date)
    )
    return (
        hours.join(pivoted_counters, "metric_hour", "left")
        .orderBy("metric_hour")
        .select(
            lit(metric_date).alias("metric_date"),
            format_string("%02d", "metric_hour").alias("metric_hour"),
            *(
                m.null_to_zero(column).cast("bigint").alias(column)
                for column in COUNTERS
            ),
        )
    )


def reconcile_counters_with_orders(
    counters: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare live revenue and order counts with completed transactions, for each date that has counters."""
    live_totals = counters.groupBy("metric_date").agg(
        _counter_sum("gmv").alias("live_gmv"),
        _counter_sum("order_count").cast("bigint").alias("live_orders"),
    )
    live_totals = checkpointed(live_totals)
    booked_totals = (
        filter_by_dates(
            transactions, "order_date", get_distinct_dates(live_totals, "metric_date")
        )
        .filter(m.is_completed())
        .groupBy(col("order_date").alias("metric_date"))
        .agg(
            m.gmv().alias("booked_gmv"),
            m.count_distinct_orders().alias("booked_orders"),
        )
    )
    gmv_gap = (col("live_gmv") - col("booked_gmv")).cast(schemas.MONEY_TOTAL)
    return (
        live_totals.join(booked_totals, "metric_date", "left")
        .withColumns(
            {name: m.null_to_zero(name) for name in ("booked_gmv", "booked_orders")}
        )
        .withColumns(
            {"gmv_gap": gmv_gap, "gap_pct": m.percent(gmv_gap, col("booked_gmv"))}
        )
    )
