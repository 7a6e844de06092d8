"""Order wait times at the dealer step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    min_by,
    struct,
    when,
)

from tillscope.domain import AT_DEALER, PENDING_FFL, FINAL_STATUSES
from tillscope.functions.clock import timestamp_literal, seconds_between
from tillscope.functions.labels import all_not_null, is_one_of
from tillscope.functions.numbers import safe_divide, weighted_mean
from tillscope.operators.joins import lookup_join, union_all
from tillscope.operators.ordered import with_window_measures, group_total, sum_before
from tillscope.sources.folders import materialize

# Maps each waiting status to the statuses that end the wait.
_EXIT_STATUSES = {PENDING_FFL: (AT_DEALER, *FINAL_STATUSES), AT_DEALER: FINAL_STATUSES}

_GROUP_KEYS = ["state", "order_status"]
_FLOAT_TOLERANCE = 1e-9


def dealer_wait_times(
    orders: DataFrame, order_feed: DataFrame, users: DataFrame, cutoff: str
) -> DataFrame:
    """Compute order counts, `still_open` counts and wait hours per state and waiting status.

    Open waits contribute their duration as of `cutoff` to the mean. The median and 90th percentile
    come from the Kaplan-Meier curve, which treats open waits as right-censored. They are null when
    too many waits are censored to estimate them.
    """
    duration_counts = materialize(
        lookup_join(
            _build_wait_intervals(orders, order_feed, timestamp_literal(cutoff)),
            users,
            ["user_id"],
        )
        .groupBy(*_GROUP_KEYS, "seconds")
        .agg(count("*").alias("waits"), count_if("ended").alias("ended"))
    )
    measures = {"shorter": sum_before("waits"), "total": group_total("waits")}
    step_survival = 1 - safe_divide("ended", col("total") - col("shorter"))
    steps = with_window_measures(
        duration_counts, _GROUP_KEYS, ["seconds"], measures
    ).withColumn("log_step", log(step_survival))
    curve = with_window_measures(
        materialize(steps),
        _GROUP_KEYS,
        ["seconds"],
        {"log_before": sum_before("log_step")},
    )
    survival = exp("log_before") * step_survival

    def hours_at_survival(threshold: float) -> Column:
        return safe_divide(
            F.min(when(survival <= threshold + _FLOAT_TOLERANCE, col("seconds"))),
            lit(3600),
        )

    return curve.groupBy(*_GROUP_KEYS).agg(
        F.sum("waits").alias("orders"),
        F.sum(col("waits") - col("ended")).alias("still_open"),
        (weighted_mean("seconds", "waits") / 3600).alias("mean_hours"),
        hours_at_survival(0.5).alias("median_hours"),
        hours_at_survival(0.1).alias("p90_hours"),
    )


def _build_wait_intervals(
    orders: DataFrame, order_feed: DataFrame, cutoff: Column
) -> DataFrame:
    """Return one row per order and waiting status, with the user from the order's earliest row."""
    history = union_all(
        [
            orders.withColumn("time", col("order_timestamp")),
            order_feed.withColumn("time", col("changed_at")),
        ]
    ).filter(all_not_null("order_id") & (col("time") <= cutoff))

    def first_status_time(*statuses: str) -> Column:
        return F.min(when(is_one_of("order_status", statuses), col("time")))

    intervals = [
        struct(
            lit(status).alias("order_status"),
            first_status_time(status).alias("start"),
            first_status_time(*exit_statuses).alias("end"),
        )
        for status, exit_statuses in _EXIT_STATUSES.items()
    ]
    first_user_id = min_by("user_id", struct("time", "feed_id")).alias("user_id")
    wait_seconds = seconds_between("start", greatest("start", coalesce("end", cutoff)))
    return (
        history.groupBy("order_id")
        .agg(first_user_id, array(*intervals).alias("periods"))
        .select("user_id", inline("periods"))
        .filter(all_not_null("start"))
        .withColumns({"seconds": wait_seconds, "ended": all_not_null("end")})
    )
