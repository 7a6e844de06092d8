"""Marketing mix model: estimate how spend drives signups and revenue, and reallocate the budget.

For each channel and outcome, the model is

    outcome = base + trend * day + ceiling * pressure / (pressure + half_point)

where `pressure` is the adstock: spend to date, decayed by `carry_over` per day and normalised by
the channel's average (after Jin et al., 2017). The model is linear for a fixed carry-over and
half-saturation point, so a grid search fits every pair at once from covariances and keeps the best.

A curve is significant only if, trained on two weeks in three, it also explains the holdout week.
Budget is reallocated only where the lower bound of the gain exceeds the upper bound of the loss.
The model measures association, not causation, so the proposal also stays near the observed spend.

If the inputs have a `market_id`, curves are fitted and total spend is preserved per market.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    covar_pop,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from tillscope.channels.acquisition import CHANNEL_COLUMN
from tillscope.channels.sales import aggregate_daily_revenue
from tillscope.channels.spend import deduplicate_spend
from tillscope.functions.labels import all_not_null, is_true
from tillscope.functions.numbers import as_double, clamp, zero_if_null, safe_divide
from tillscope.operators.joins import union_all
from tillscope.operators.sizing import task_count
from tillscope.sources.folders import materialize

OUTCOMES = ("signups", "revenue")

_ADSTOCK_RATES = [0.0, 0.2, 0.4, 0.6, 0.8]
_HALF_SATURATION_POINTS = [0.5, 1.0, 2.0, 4.0]
_HOLDOUT_WEEKS = 3

# Number of standard errors used for the significance test and the confidence bounds.
_STD_ERROR_MARGIN = 2.5

_CURVE_COLUMNS = (
    "carry_over",
    "half_point",
    "ceiling",
    "ceiling_error",
    "fit",
    "responds",
)


def budget_plan(ad_spend: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each channel's current and proposed daily spend, expected impact and both curves."""
    outcomes = materialize(daily_outcomes(users, orders))
    spend = materialize(daily_spend(deduplicate_spend(ad_spend), outcomes))
    return propose_budget(
        spend, fit_response_curves(spend, _fill_missing_outcomes(outcomes, spend))
    )


def market_budget_plan(market_spend: DataFrame, market_results: DataFrame) -> DataFrame:
    """Build a `budget_plan` per regional market. Unreported days are excluded, not zero-filled."""
    results = market_results.distinct().withColumnRenamed("result_date", "day")
    outcomes = materialize(
        results.withColumns({name: as_double(name) for name in OUTCOMES})
        .unpivot(["market_id", "channel", "day"], list(OUTCOMES), "outcome", "value")
        .filter(all_not_null("market_id", "day", "value"))
    )
    spend = materialize(daily_spend(market_spend.distinct(), outcomes))
    return propose_budget(spend, fit_response_curves(spend, outcomes))


def daily_spend(spend_records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each paid channel's `spend` per observed `day`, and its average as `usual_spend`.

    A day is observed if it is within the spend date range and has a spend record or outcome, so an
    outlier date adds one day instead of a potentially huge range.
    """
    market_keys = _market_keys(spend_records)
    spend_records = spend_records.withColumnRenamed("spend_date", "day")
    spend_records = spend_records.filter(
        all_not_null(*market_keys, "channel", "day", "cost")
    )
    spend_day = when(all_not_null("cost"), col("day"))
    observed_days = (
        union_all([spend_records, outcomes])
        .groupBy(*market_keys)
        .agg(
            collect_set(when(all_not_null("cost"), col("channel"))).alias("channels"),
            collect_set("day").alias("days"),
            F.min(spend_day).alias("first"),
            F.max(spend_day).alias("last"),
        )
        .withColumn("day", explode("days"))
        .filter(col("day").between(col("first"), col("last")))
        .select(*market_keys, "day", explode("channels").alias("channel"))
    )
    return (
        union_all([spend_records, observed_days])
        .groupBy(*market_keys, "channel", "day")
        .agg(greatest(as_double(F.sum("cost")), lit(0.0)).alias("spend"))
        .withColumn(
            "usual_spend",
            avg("spend").over(Window.partitionBy(*market_keys, "channel")),
        )
        .filter(col("usual_spend") > 0)
    )


def daily_outcomes(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the `value` of each `outcome` per `channel` and `day`, omitting days without data."""
    signups = (
        users.filter(all_not_null("signup_date"))
        .groupBy(CHANNEL_COLUMN, col("signup_date").alias("day"))
        .agg(as_double(count("*")).alias("value"), lit("signups").alias("outcome"))
    )
    revenue = aggregate_daily_revenue(orders, users).select(
        CHANNEL_COLUMN,
        col("order_date").alias("day"),
        as_double("revenue").alias("value"),
        lit("revenue").alias("outcome"),
    )
    return union_all([signups, revenue]).withColumnRenamed(CHANNEL_COLUMN, "channel")


def fit_response_curves(spend: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit the best response curve per channel and outcome on all days, with holdout metrics.

    `fit` is the share of detrended variance that spend explains on holdout days (R-squared), which
    can be negative. `responds` is true if the holdout effect is statistically significant.
    """

    def slope(moments: Column) -> Column:
        return safe_divide(greatest(moments.xy, lit(0.0)), moments.xx)

    def residual_variance(moments: Column) -> Column:
        return F.abs(moments.yy - zero_if_null(slope(moments)) * moments.xy)

    def std_error(moments: Column) -> Column:
        return sqrt(
            safe_divide(
                residual_variance(moments),
                moments.xx * greatest(moments.days - 3, lit(0)),
            )
        )

    def select_best_fit(split: str) -> Column:
        grid_point = struct("carry_over", "half_point", "every", "training", "held_out")
        sort_key = struct(residual_variance(col(split)), "carry_over", "half_point")
        return min_by(grid_point, sort_key)

    best, trial = col("best"), col("trial")
    train_slope = slope(trial.training)
    holdout = trial.held_out
    holdout_r2 = safe_divide(
        train_slope * (2 * holdout.xy - train_slope * holdout.xx), holdout.yy
    )
    group_keys = [*_market_keys(spend), "channel", "outcome"]
    return (
        _detrended_moments(spend, outcomes)
        .groupBy(*group_keys)
        .agg(
            select_best_fit("every").alias("best"),
            select_best_fit("training").alias("trial"),
        )
        .select(
            *group_keys,
            "best.carry_over",
            "best.half_point",
            slope(best.every).alias("ceiling"),
            std_error(best.every).alias("ceiling_error"),
            holdout_r2.alias("fit"),
            is_true(
                (holdout_r2 > 0)
                & (slope(holdout) > _STD_ERROR_MARGIN * std_error(holdout))
            ).alias("responds"),
        )
    )


def propose_budget(
    spend: DataFrame, curves: DataFrame, max_shift_percent: int = 30
) -> DataFrame:
    """Reallocate daily spend to channels with significantly higher returns, preserving the total.

    Each channel's adjustable spend is split into 1% steps, which are funded in order of marginal
    revenue per dollar. This greedy allocation is optimal because returns diminish.
    """
    market_keys = _market_keys(spend)
    series_keys = [*market_keys, "channel"]
    by_outcome = curves.groupBy(*series_keys).pivot("outcome", list(OUTCOMES))
    channels = (
        spend.groupBy(*series_keys)
        .agg(
            count_if(col("spend") > 0).alias("spend_days"),
            F.max("usual_spend").alias("daily_spend"),
        )
        .join(
            by_outcome.agg(*[F.max(name).alias(name) for name in _CURVE_COLUMNS]),
            series_keys,
            "left",
        )
    )
    min_percent = 100 - max_shift_percent
    percents = sequence(lit(min_percent), lit(100 + max_shift_percent - 1))
    level = col("level")
    changes = {
        f"daily_{name}_change": zero_if_null(
            col(f"{name}_ceiling") * _saturation_change(name, lit(1.0), level)
        )
        for name in OUTCOMES
    }
    return (
        channels.withColumn("percent", explode(percents))
        .withColumn("funded", _funded_share(market_keys))
        .groupBy(*channels.columns)
        .agg(F.round((min_percent + F.sum("funded")) / 100, 9).alias("level"))
        .select(
            *series_keys,
            "spend_days",
            "daily_spend",
            (col("daily_spend") * level).alias("proposed_daily_spend"),
            *[change.alias(name) for name, change in changes.items()],
            *[f"{outcome}_{name}" for outcome in OUTCOMES for name in _CURVE_COLUMNS],
        )
    )


def _market_keys(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "market_id"]


def _fill_missing_outcomes(outcomes: DataFrame, spend: DataFrame) -> DataFrame:
    """Return each outcome on the days in `spend` when any channel recorded it, zero-filling gaps."""
    outcome_days = outcomes.select("outcome", "day").distinct()
    spine = spend.select("channel", "day").join(outcome_days, "day")
    return spine.join(outcomes, spine.columns, "left").withColumn(
        "value", zero_if_null("value")
    )


def _detrended_moments(spend: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute detrended covariances of saturation (x) and outcome (y) per grid point and split."""
    series_keys = [*_market_keys(spend), "channel"]
    variables = {
        "x": _saturation(col("pressure"), col("half_point")),
        "y": col("value"),
        "t": unix_date("day"),
    }

    def aggregate_moments(in_split: Column) -> Column:
        def covariance(a: str, b: str) -> Column:
            return covar_pop(when(in_split, variables[a]), variables[b])

        def detrended_covariance(a: str, b: str) -> Column:
            trend = safe_divide(
                covariance(a, "t") * covariance(b, "t"), covariance("t", "t")
            )
            # Round so that floating-point error is not mistaken for variance.
            return F.round(covariance(a, b) - zero_if_null(trend), 12).alias(a + b)

        pairs = combinations_with_replacement("xy", 2)
        return struct(
            count_if(in_split).alias("days"),
            *[detrended_covariance(a, b) for a, b in pairs],
        )

    is_holdout = floor(variables["t"] / 7) % _HOLDOUT_WEEKS == 0
    splits = {"every": lit(True), "training": ~is_holdout, "held_out": is_holdout}
    # Force a sort-merge join: both sides compress so well that Spark would broadcast millions of rows.
    observations = (
        _with_adstock(spend, series_keys)
        .hint("merge")
        .join(outcomes, [*series_keys, "day"])
    )
    # Repartition by series before exploding the grid, so the exploded rows are never shuffled.
    return (
        observations.repartition(task_count(observations), *series_keys)
        .select("*", posexplode("pressures").alias("fading", "pressure"))
        .withColumn("carry_over", lit(_ADSTOCK_RATES)[col("fading")])
        .withColumn("half_point", explode(lit(_HALF_SATURATION_POINTS)))
        .groupBy(*series_keys, "outcome", "carry_over", "half_point")
        .agg(
            *[
                aggregate_moments(in_split).alias(name)
                for name, in_split in splits.items()
            ]
        )
    )


def _funded_share(market_keys: list[str]) -> Column:
    """Return the funded fraction of each step, given that current spend covers half of all steps.

    Currently funded steps are ranked by their upper confidence bound and new steps by their lower
    bound. Window size is bounded by a fixed number of steps per channel. Tied steps share the
    remaining budget.
    """
    percent = col("percent")
    cost = col("daily_spend") / 100
    ceiling = col("revenue_ceiling")
    margin = _STD_ERROR_MARGIN * col("revenue_ceiling_error")
    marginal_saturation = (
        _saturation_change("revenue", percent / 100, (percent + 1) / 100) / cost
    )
    gain_per_dollar = (
        when(
            percent < 100,
            coalesce((ceiling + margin) * marginal_saturation, lit(float("inf"))),
        )
        .when(
            col("revenue_responds"),
            greatest((ceiling - margin) * marginal_saturation, lit(0.0)),
        )
        .otherwise(0.0)
    )
    market_window = Window.partitionBy(*market_keys)
    budget = F.sum(cost).over(market_window) / 2
    cumulative_cost = F.sum(cost).over(
        market_window.orderBy(gain_per_dollar.desc(), percent)
    )
    tied_cost = F.sum(cost).over(
        Window.partitionBy(*market_keys, gain_per_dollar, percent)
    )
    return clamp(1 - (cumulative_cost - budget) / tied_cost, 0.0, 1.0)


def _with_adstock(spend: DataFrame, series_keys: list[str]) -> DataFrame:
    """Compute daily `pressures`: exponentially weighted mean spend / `usual_spend`, per carry-over."""

    def decayed_totals(carry_over: float) -> Column:
        def append_total(acc: Column, amount: Column) -> Column:
            return concat(acc, array(element_at(acc, -1) * carry_over + amount))

        totals = aggregate("days.spend", array(lit(0.0)), append_total)
        return F.slice(totals, 2, size("days"))

    def normalize_adstock(adstock_col: str, carry_over: float) -> Column:
        weight_sum = (1 - F.pow(lit(carry_over), col("earlier") + 1)) / (1 - carry_over)
        return col("today")[adstock_col] / weight_sum / col("today.days.usual_spend")

    rates_by_column = {
        f"faded_{n}": carry_over for n, carry_over in enumerate(_ADSTOCK_RATES)
    }
    adstocks = array(*[normalize_adstock(*item) for item in rates_by_column.items()])
    return (
        spend.repartition(task_count(spend), *series_keys)
        .groupBy(*series_keys)
        .agg(
            sort_array(collect_list(struct("day", "spend", "usual_spend"))).alias(
                "days"
            )
        )
        .withColumns(
            {
                name: decayed_totals(carry_over)
                for name, carry_over in rates_by_column.items()
            }
        )
        .select(
            *series_keys,
            posexplode(arrays_zip("days", *rates_by_column)).alias("earlier", "today"),
        )
        .select(
            *series_keys,
            col("today.days.day").alias("day"),
            adstocks.alias("pressures"),
        )
    )


def _saturation(adstock: Column, half_point: Column) -> Column:
    return adstock / (adstock + half_point)


def _saturation_change(outcome: str, level: Column, new_level: Column) -> Column:
    """Return the change in steady-state saturation between two multiples of average spend."""
    half_point = col(f"{outcome}_half_point")
    return _saturation(new_level, half_point) - _saturation(level, half_point)
