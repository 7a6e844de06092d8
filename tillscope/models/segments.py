"""Behavioural user segmentation using k-means on activity and spending.

Most users share a few feature vectors, such as "one session, no order", so weighted clustering of
the distinct points is much cheaper than clustering users. Unlike MLlib's k-means, this also
guarantees that no segment is empty and that the result is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    max_by,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillscope.functions.labels import typed_literal
from tillscope.functions.numbers import (
    as_double,
    zero_if_null,
    sum_where,
    weighted_mean,
)
from tillscope.sources.extracts import create_literal_table
from tillscope.sources.folders import materialize
from tillscope.sources.stored import StoredTable

MEASURES = ("sessions", "orders", "revenue")

# Stop when another iteration would reassign at most this fraction of users.
_CONVERGENCE_TOLERANCE = 0.002

# Round results so they do not depend on the order of floating-point summation across tasks.
_DECIMALS = 10

Point = list[float]


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the log-transformed measures, and cluster centres in scaled space."""

    means: Point
    deviations: Point
    centres: list[Point]

    @classmethod
    def fit(cls, users: DataFrame, k: int = 5) -> Segmentation:
        """Fit `k` segments on `MEASURES`, or one per distinct point if there are fewer than `k`."""
        clipped = [greatest(name, lit(0)).alias(name) for name in MEASURES]
        profiles = materialize(users.groupBy(*clipped).agg(count("*").alias("users")))
        means, stddevs = _fit_scaler(profiles)
        points = profiles.withColumn("point", _standardize(means, stddevs))
        return cls(means, stddevs, _fit_kmeans(points, k))

    def segment(self) -> Column:
        """Return the nearest centre's 1-based index, which increases with activity and spending."""
        return _nearest_centre(_standardize(self.means, self.deviations), self.centres)

    def save(self, table: StoredTable) -> None:
        """Save the segmentation as a single-row table."""
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        table.replace(create_literal_table(table.spark, [asdict(self)], schema))

    @classmethod
    def load(cls, table: StoredTable) -> Segmentation:
        """Load a segmentation written by `save`."""
        return cls(**table.read().first().asDict())


def _log_measures() -> list[Column]:
    return [log1p(greatest(as_double(name), lit(0.0))) for name in MEASURES]


def _user_weighted_mean(value: Column) -> Column:
    return F.round(zero_if_null(weighted_mean(value, "users")), _DECIMALS)


def _fit_scaler(profiles: DataFrame) -> tuple[Point, Point]:
    means = list(profiles.agg(*map(_user_weighted_mean, _log_measures())).first())
    stddevs = [
        when(
            F.min(x) < F.max(x), sqrt(weighted_mean((x - mean) ** 2, "users"))
        ).otherwise(0.0)
        for x, mean in zip(_log_measures(), means)
    ]
    return means, [
        float(f"{value:.{_DECIMALS}g}") for value in profiles.agg(*stddevs).first()
    ]


def _standardize(means: Point, stddevs: Point) -> Column:
    dimensions = zip(_log_measures(), means, stddevs)
    return array(
        *[(x - mean) / stddev if stddev else lit(0.0) for x, mean, stddev in dimensions]
    )


def _squared_distances(point: Column, centres: Sequence[Point]) -> Column:
    """Return the squared Euclidean distance from `point` to each centre."""
    return transform(
        typed_literal(centres, "array<array<double>>"),
        lambda centre: sum(
            (point[axis] - centre[axis]) ** 2 for axis in range(len(MEASURES))
        ),
    )


def _nearest_centre(point: Column, centres: Sequence[Point]) -> Column:
    distances = _squared_distances(point, centres)
    return array_position(distances, array_min(distances)).cast("int")


def _add_kmeans_pp_centres(
    points: DataFrame, centres: list[Point], k: int
) -> list[Point]:
    """Add centres using k-means++, with a deterministic hash of each point as the random draw."""
    while len(centres) < k:
        distance = (
            array_min(_squared_distances(col("point"), centres))
            if centres
            else lit(1.0)
        )
        point_hash = xxhash64(*MEASURES, lit(len(centres)))
        uniform = (shiftrightunsigned(point_hash, 12) + 0.5) / 2**52
        sampling_key = when(distance > 0, col("users") * distance / -log(uniform))
        new_centre = points.agg(max_by("point", sampling_key)).first()[0]
        if new_centre is None:
            break
        centres = [*centres, new_centre]
    return centres


def _fit_kmeans(points: DataFrame, k: int) -> list[Point]:
    """Run Lloyd's algorithm. Each iteration also counts the users reassigned by the previous one."""
    point = col("point")
    coordinates = [point[axis] for axis in range(len(MEASURES))]
    # Clamp so rounding cannot shift a singleton cluster's centre and lose its point to a neighbour.
    centre = array(
        *[
            greatest(F.min(x), least(F.max(x), _user_weighted_mean(x)))
            for x in coordinates
        ]
    )
    prev_centres = []
    centres = _add_kmeans_pp_centres(points, [], k)
    while centres:
        is_reassigned = _nearest_centre(point, prev_centres) != col("segment")
        segments = (
            points.withColumn("segment", _nearest_centre(point, centres))
            .groupBy("segment")
            .agg(
                centre.alias("centre"),
                F.sum("users").alias("users"),
                sum_where(is_reassigned, "users").alias("moved"),
            )
            .collect()
        )
        if prev_centres and sum(
            s.moved for s in segments
        ) <= _CONVERGENCE_TOLERANCE * sum(s.users for s in segments):
            break
        prev_centres = centres if len(segments) == len(centres) else []
        centres = _add_kmeans_pp_centres(
            points, [s.centre for s in sorted(segments)], len(centres)
        )
    return sorted(prev_centres, key=sum)
