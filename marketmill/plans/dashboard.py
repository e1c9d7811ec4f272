"""Combine the individual reports into a single long-format table of dashboard widget metrics."""

from dataclasses import dataclass
from datetime import date
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketmill import schemas
from marketmill.operators.frames import union_all
from marketmill.plans import funnels, live, segments
from marketmill.plans.summary import sales_report

SCHEMA = schemas.schema_of(
    widget=schemas.TEXT, label=schemas.TEXT, figure=schemas.MONEY_TOTAL
)


@dataclass(frozen=True)
class DashboardSources:
    """Source tables for the dashboard widgets."""

    counters: DataFrame
    daily_summary: DataFrame
    user_events: DataFrame
    seller_scores: DataFrame
    user_segments: DataFrame


def _build_widget_reports(
    sources: DashboardSources,
    day: date,
    hour: int,
    start_date: date | None,
    end_date: date | None,
) -> dict[str, DataFrame]:
    """Build the report for each widget. The first column of each is the label and the rest are measures."""
    return {
        "realtime": live.look_up(sources.counters, day, hour).drop("metric_date"),
        "sales": sales_report(sources.daily_summary, "category", start_date, end_date),
        "funnel": funnels.user_funnel(sources.user_events, day, [schemas.ALL]),
        "seller_segments": segments.seller_segment_summary(sources.seller_scores),
        "user_segments": segments.user_segment_summary(sources.user_segments),
    }


def widget_figures(
    sources: DashboardSources,
    day: date,
    hour: int,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return one ``figure`` per widget and label.

    The realtime and funnel widgets cover ``day``; the sales widget covers ``start_date`` to ``end_date``.
    """
    reports = _build_widget_reports(sources, day, hour, start_date, end_date)
    figures_by_widget = {
        "realtime": reports["realtime"].unpivot(
            [], list(live.COUNTERS), "label", "figure"
        ),
        "sales": reports["sales"].select("dimension", "gmv"),
        "funnel": reports["funnel"].unpivot(
            [], list(funnels.STAGE_COLUMNS.values()), "label", "figure"
        ),
        "seller_segments": reports["seller_segments"].drop("avg_score"),
        "user_segments": reports["user_segments"].drop("avg_monetary"),
    }
    return union_all(
        figures.toDF("label", "figure").withColumn("widget", lit(widget)).to(SCHEMA)
        for widget, figures in figures_by_widget.items()
    )


def widget_measures(
    sources: DashboardSources, day: date, hour: int, start_date: date, end_date: date
) -> DataFrame:
    """Unpivot all widget reports into one ``figure`` per ``widget``, ``label`` and ``measure``."""

    def unpivot_report(widget: str, report: DataFrame) -> DataFrame:
        label_col, *measure_cols = report.columns
        id_cols = [
            lit(day).alias("dashboard_date"),
            lit(widget).alias("widget"),
            col(label_col).alias("label"),
        ]
        return report.unpivot(
            id_cols,
            [col(c).cast("double").alias(c) for c in measure_cols],
            "measure",
            "figure",
        )

    return union_all(
        starmap(
            unpivot_report,
            _build_widget_reports(sources, day, hour, start_date, end_date).items(),
        )
    )
