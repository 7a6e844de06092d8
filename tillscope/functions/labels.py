"""Predicates and labels for classifying rows. String matching is case- and whitespace-sensitive."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    md5,
    substring,
    try_element_at,
    when,
)


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_one_of(column: str, labels: Iterable[str]) -> Column:
    """Check whether the column value is in `labels`, returning false for null."""
    return is_true(col(column).isin(*labels))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, [col(name).isNotNull() for name in columns])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR, returning false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first matching rule, or null if none matches."""
    return coalesce(*[when(condition, label) for label, condition in rules.items()])


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given DDL type."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def map_lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up `key` in a small, static mapping, returning null if it is missing."""
    return try_element_at(
        typed_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def assign_arm_by_hash(
    experiment: Column, unit_id: Column, arms: Sequence[str]
) -> Column:
    """Assign units uniformly to `arms` using a deterministic hash of the experiment and unit ID.

    The first 32 bits of the MD5 digest of "<experiment>:<id>" are bucketed into equal ranges, so
    other systems can reproduce the assignment.
    """
    digest = md5(concat(experiment.cast("string"), lit(":"), unit_id.cast("string")))
    hash_prefix = substring(digest, 1, 8)
    upper_bounds = {
        arm: f"{(2**32 * n - 1) // len(arms):08x}" for n, arm in enumerate(arms[:-1], 1)
    }
    arm_cases = [
        when(hash_prefix <= upper_bound, arm)
        for arm, upper_bound in upper_bounds.items()
    ]
    return when(unit_id.isNotNull(), coalesce(*arm_cases, lit(arms[-1])))
