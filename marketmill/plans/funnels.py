"""Conversion funnels over clickstream events.

Using a distinct count for each of the four stages would expand every event into five rows. Instead, one
aggregation builds a stage bitmask per session or user, and a second counts the set bits for each stage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    when,
)

from marketmill.functions import measures as m
from marketmill.functions.clock import seconds_between, utc_date
from marketmill.functions.parsing import parse_iso_time, written_date
from marketmill.operators.frames import union_all
from marketmill.operators.skew import find_hot_keys, salted_join
from marketmill.schemas import ALL, FUNNEL_STAGES, PLATFORMS

# Maps each funnel stage to its count column in the reports.
STAGE_COLUMNS = dict(
    zip(FUNNEL_STAGES, ("page_views", "add_to_cart", "checkouts", "purchases"))
)

# Maps each conversion rate to its (from, to) stage count columns.
CONVERSION_RATES = {
    "view_to_cart_pct": ("page_views", "add_to_cart"),
    "cart_to_checkout_pct": ("add_to_cart", "checkouts"),
    "checkout_to_purchase_pct": ("checkouts", "purchases"),
    "overall_conversion_pct": ("page_views", "purchases"),
}


def stage_order() -> Column:
    """Return an event's 1-based funnel position. Non-funnel event types share the position after the last stage."""
    positions = (
        when(col("event_type") == stage, position)
        for position, stage in enumerate(FUNNEL_STAGES, 1)
    )
    return coalesce(*positions, lit(len(FUNNEL_STAGES) + 1))


def conversion_rate(name: str) -> Column:
    """Compute the named rate in ``CONVERSION_RATES``, or null if the earlier stage's count is zero."""
    from_col, to_col = CONVERSION_RATES[name]
    return m.rounded_percent(col(to_col), col(from_col))


def _aggregate_stage_bitmask(events: DataFrame, *keys: Column | str) -> DataFrame:
    stage_bit = call_function("shiftleft", lit(1), stage_order())
    return events.groupBy(*keys).agg(bit_or(stage_bit).alias("stages"))


def _has_reached_stage(stage: str, id_col: str) -> Column:
    return isnotnull(id_col) & (
        col("stages").bitwiseAND(2 << FUNNEL_STAGES.index(stage)) > 0
    )


def _stage_counts(id_col: str) -> list[Column]:
    return [
        count_if(_has_reached_stage(stage, id_col)).alias(column)
        for stage, column in STAGE_COLUMNS.items()
    ]


def _filter_by_day(events: DataFrame, day: date) -> DataFrame:
    return events.filter(col("event_timestamp").startswith(day.isoformat()))


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each stage by platform and the user's local date, newest date first.

    Stages are counted independently and regardless of event order, so a rate can exceed 100%.
    """
    event_date = written_date(col("event_timestamp")).alias("event_date")
    return (
        _aggregate_stage_bitmask(events, event_date, "platform", "session_id")
        .groupBy("event_date", "platform")
        .agg(*_stage_counts("session_id"))
        .withColumns({name: conversion_rate(name) for name in CONVERSION_RATES})
        .orderBy(desc_nulls_last("event_date"), asc_nulls_last("platform"))
    )


def event_counts(events: DataFrame, day: date, platform: str = ALL) -> DataFrame:
    """Count distinct users and events by event type for one day, in funnel order."""
    filtered_events = _filter_by_day(events, day)
    if platform != ALL:
        filtered_events = filtered_events.filter(col("platform") == platform)
    return (
        filtered_events.groupBy("event_type")
        .agg(count_distinct("user_id").alias("users"), count("*").alias("events"))
        .withColumn("stage_order", stage_order())
        .orderBy("stage_order", asc_nulls_last("event_type"))
    )


def user_funnel(
    events: DataFrame, day: date, platforms: Sequence[str] = (ALL, *PLATFORMS)
) -> DataFrame:
    """Compute one day's distinct-user funnel, with one row per platform. Missing metrics default to zero."""
    day_events = (
        _filter_by_day(events, day)
        .select(
            explode(array(lit(ALL), "platform")).alias("platform"),
            "user_id",
            "event_type",
        )
        .filter(col("platform").isin(*platforms))
    )
    platform_spine = events.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(platforms))).alias("platform")
    )
    return (
        _aggregate_stage_bitmask(
            day_events.unionByName(platform_spine, allowMissingColumns=True),
            "platform",
            "user_id",
        )
        .groupBy("platform")
        .agg(*_stage_counts("user_id"))
        .withColumns(
            {name: m.null_to_zero(conversion_rate(name)) for name in CONVERSION_RATES}
        )
    )


def funnel_by_segment(events: DataFrame, user_segments: DataFrame) -> DataFrame:
    """Compute the session funnel for each buyer segment, grouping unsegmented users under ``NONE``."""
    sessions = _aggregate_stage_bitmask(events, "user_id", "session_id")
    labels = user_segments.select("user_id", "segment_label")
    labelled_sessions = salted_join(
        sessions, labels, "user_id", "left", find_hot_keys(events, "user_id")
    )
    per_user_or_session = (
        labelled_sessions.fillna({"segment_label": "NONE"})
        .groupingSets(
            [("segment_label", "user_id"), ("segment_label", "session_id")],
            "segment_label",
            "user_id",
            "session_id",
        )
        .agg(bit_or("stages").alias("stages"))
    )
    return (
        per_user_or_session.groupBy("segment_label")
        .agg(count("user_id").alias("users"), *_stage_counts("session_id"))
        .withColumn("overall_conversion_pct", conversion_rate("overall_conversion_pct"))
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that reach the stages in order and average their time to purchase, by UTC date of first view.

    A stage is reached at its earliest event at or after the previous stage. Each step joins that stage's
    events to one row per session and takes the minimum time, which avoids collecting or sorting session events.
    """
    parsed_events = events.filter(isnotnull("session_id")).select(
        "session_id",
        "event_type",
        parse_iso_time(col("event_timestamp")).alias("event_time"),
    )
    first_stage, *later_stages = (
        parsed_events.filter(col("event_type") == stage) for stage in FUNNEL_STAGES
    )
    session_starts = (
        first_stage.groupBy("session_id")
        .agg(F.min("event_time").alias("started_at"))
        .dropna()
    )
    stage_dfs = [session_starts.withColumn("reached_at", col("started_at"))]
    hot_keys = find_hot_keys(events, "session_id")
    for stage_events in later_stages:
        stage_dfs.append(
            salted_join(stage_events, stage_dfs[-1], "session_id", "inner", hot_keys)
            .filter(col("event_time") >= col("reached_at"))
            .groupBy("session_id", "started_at")
            .agg(F.min("event_time").alias("reached_at"))
        )

    stage_names = ("viewed", "carted", "checked_out", "purchased")
    session_stages = union_all(
        df.withColumn("stage", lit(name)) for name, df in zip(stage_names, stage_dfs)
    )
    seconds_to_purchase = when(
        col("stage") == stage_names[-1],
        seconds_between(col("started_at"), col("reached_at")),
    )
    return session_stages.groupBy(utc_date(col("started_at")).alias("start_date")).agg(
        *(count_if(col("stage") == name).alias(name) for name in stage_names),
        avg(seconds_to_purchase).alias("avg_seconds_to_purchase"),
    )


def product_conversion(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each product's view, cart, purchase and abandoned-cart session counts and its completed GMV."""
    viewed, carted, purchased = (
        _has_reached_stage(stage, "session_id")
        for stage in ("PAGE_VIEW", "ADD_TO_CART", "PURCHASE")
    )
    session_counts = (
        _aggregate_stage_bitmask(
            events.filter(isnotnull("product_id")), "product_id", "session_id"
        )
        .groupBy("product_id")
        .agg(
            count_if(viewed).alias("view_sessions"),
            count_if(carted).alias("cart_sessions"),
            count_if(purchased).alias("purchase_sessions"),
            count_if(carted & ~purchased).alias("abandoned_sessions"),
        )
        .withColumn(
            "conversion_pct", m.percent(col("purchase_sessions"), col("view_sessions"))
        )
    )
    revenue = (
        transactions.filter(m.is_completed())
        .groupBy("product_id")
        .agg(m.gmv().alias("completed_gmv"))
    )
    return session_counts.join(revenue, "product_id", "left").withColumn(
        "completed_gmv", m.null_to_zero("completed_gmv")
    )
