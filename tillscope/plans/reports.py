"""Publish and summarize the experiment, funnel and channel reports."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, max_by, min_by, struct

from tillscope.channels import acquisition
from tillscope.domain import ADD, PURCHASE
from tillscope.experiments import conversion
from tillscope.experiments.outcomes import ARMS
from tillscope.functions.display import format_dollars, format_fixed, percent
from tillscope.functions.numbers import as_double, zero_if_null, safe_divide
from tillscope.funnels.reports import funnel_report
from tillscope.operators.joins import union_all
from tillscope.plans.load import read_loaded_tables
from tillscope.sources import schemas
from tillscope.sources.warehouse import Warehouse

# Maps each gated funnel stage to the stage used as the denominator of its conversion rate.
_PREVIOUS_STAGE = {
    "adds": "views",
    "firearm_adds": "views",
    "ffl": "firearm_adds",
    "firearm_purchases": "ffl",
    "purchases": "adds",
}


def publish_reports(
    warehouse: Warehouse, budget: DataFrame, experiment: str | None = None
) -> dict[str, DataFrame]:
    """Write the three analyses under `reports/` and return the stored reports by name.

    Raises `LoadError` before writing anything if the tables are not from the same completed load.
    """
    tables = read_loaded_tables(warehouse)
    users = tables[schemas.USERS]
    orders = tables[schemas.ORDERS]
    sessions = tables[schemas.SESSIONS]
    assignments = tables[schemas.ASSIGNMENTS]
    load_id = warehouse.table(schemas.USERS).progress["load_id"]
    published = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        published[name] = warehouse.store(f"reports/{name}", df, load_id=load_id)
        return published[name]

    counts = conversion.count_by_variant(sessions, assignments, orders, experiment)
    variants = publish("variants", conversion.with_conversion_rate(counts))
    publish("experiment", conversion.compare_variants(variants))
    publish(
        "funnel", funnel_report(tables[schemas.EVENTS], users, tables[schemas.PRODUCTS])
    )
    channels = publish(
        "channels", acquisition.build_channel_report(users, orders, budget)
    )
    publish("channel_highlights", acquisition.build_channel_highlights(channels))
    return published


def build_headline_ratios(
    reports: Mapping[str, DataFrame], budget: DataFrame
) -> DataFrame:
    """Return the main ratios of the published reports with their numerators and denominators."""

    def ratio_columns(
        report: str, item: Column, numerator: str, denominator: str
    ) -> list[Column]:
        return [
            lit(report).alias("report"),
            item.alias("item"),
            col(numerator).alias("numerator"),
            zero_if_null(denominator).alias("denominator"),
            safe_divide(numerator, denominator).alias("value"),
        ]

    arm_ratios = [
        ratio_columns("experiment", lit(arm), f"{arm}_orders", f"{arm}_sessions")
        for arm in ARMS
    ]
    channels = _join_budget_channels(reports["channels"], budget)
    return union_all(
        [
            *map(reports["experiment"].select, arm_ratios),
            reports["funnel"].select(
                ratio_columns("funnel", lit(ADD), "adds", "views")
            ),
            reports["funnel"].select(
                ratio_columns("funnel", lit(PURCHASE), "purchases", "adds")
            ),
            channels.select(ratio_columns("channel", col("channel"), "cost", "users")),
        ]
    )


def build_key_metrics(reports: Mapping[str, DataFrame], budget: DataFrame) -> DataFrame:
    """Return the published rates, funnel counts and channel metrics as (`metric`, `value`) rows."""

    def unpivot_metrics(
        df: DataFrame, metrics: dict[str, Column | str], *id_columns: str
    ) -> DataFrame:
        metric_columns = [
            as_double(value).alias(name) for name, value in metrics.items()
        ]
        return df.select(*id_columns, *metric_columns).unpivot(
            list(id_columns), None, "metric", "value"
        )

    channel_metrics = dict(
        users=zero_if_null("users"), cac="cac", revenue="total_revenue", profit="profit"
    )
    channels = unpivot_metrics(
        _join_budget_channels(reports["channels"], budget), channel_metrics, "channel"
    )
    return union_all(
        [
            unpivot_metrics(
                reports["experiment"], {f"{arm}_rate": f"{arm}_rate" for arm in ARMS}
            ),
            unpivot_metrics(
                reports["funnel"],
                {name: name for name in ("views", "adds", "purchases")},
            ),
            channels.select(
                concat_ws("_", "metric", "channel").alias("metric"), "value"
            ),
        ]
    )


def format_summary_lines(funnel: DataFrame, channels: DataFrame) -> DataFrame:
    """Format the gated funnel and the lowest and highest CAC channels as (`item`, `display`) rows."""

    def format_stage(stage: str, previous_stage: str) -> Column:
        rate_text = concat(lit("("), percent(stage, previous_stage), lit(")"))
        return concat_ws(" ", col(stage).cast("string"), rate_text).alias(stage)

    stages = funnel.select(
        col("views").cast("string"), *starmap(format_stage, _PREVIOUS_STAGE.items())
    )
    channel_text = concat(
        acquisition.CHANNEL_COLUMN, lit(" ("), format_dollars("cac"), lit(")")
    )
    sort_key = struct("cac", acquisition.CHANNEL_COLUMN)
    best_and_worst = channels.agg(
        min_by(channel_text, sort_key).alias("best_channel"),
        max_by(channel_text, sort_key).alias("worst_channel"),
    )
    return union_all(
        df.unpivot([], None, "item", "display") for df in (stages, best_and_worst)
    )


def format_display_metrics(
    experiment: DataFrame, funnel: DataFrame, channels: DataFrame, budget: DataFrame
) -> DataFrame:
    """Format the reports' headline metrics as human-readable (`metric`, `display`) rows."""
    # Compute lift as a single ratio of counts so that exact rounding ties are detected.
    scaled_treatment = as_double("treatment_orders") * col("control_sessions")
    scaled_control = as_double("control_orders") * col("treatment_sessions")
    experiment_metrics = experiment.select(
        percent(scaled_treatment - scaled_control, scaled_control).alias("lift"),
        format_fixed("p_value", 4).alias("p_value"),
    )
    funnel_rates = funnel.select(
        percent("adds", "views").alias("add_rate"),
        percent("purchases", "adds").alias("purchase_rate"),
    )
    channel_cac = _join_budget_channels(channels, budget).select(
        concat(lit("cac_"), "channel").alias("metric"),
        format_dollars("cac").alias("display"),
    )
    metrics = [
        df.unpivot([], None, "metric", "display")
        for df in (funnel_rates, experiment_metrics)
    ]
    return union_all([channel_cac, *metrics])


def _join_budget_channels(channels: DataFrame, budget: DataFrame) -> DataFrame:
    """Left join the budget to the channel metrics, which are null for channels with no users."""
    channel_metrics = channels.drop("cost").withColumnRenamed(
        acquisition.CHANNEL_COLUMN, "channel"
    )
    return budget.join(channel_metrics, "channel", "left")
