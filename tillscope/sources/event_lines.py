"""Parse and validate the mobile app's tab-separated event files against the events schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    nullif,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, LongType, TimestampNTZType

from tillscope.functions.labels import any_of, first_matching_label
from tillscope.sources import schemas
from tillscope.sources.folders import materialize

LOADED = "loaded"
NULL_MARKER = r"\N"

# The exact format a field must match before it is cast. Spark's casts alone would also accept
# whitespace, plus signs and partial dates.
_TYPE_PATTERNS = {
    LongType(): r"\A-?[0-9]+\z",
    TimestampNTZType(): r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}\z",
}


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add an `outcome` and the six typed event columns to rows of `line_id` and `raw_line`.

    The outcome is `loaded` or the first validation error: `bad_shape`, `bad_value`, `null_key`,
    `too_long`, or `duplicate_key` if an earlier line loaded the same event ID. The event columns
    are null unless the line is loaded. Malformed lines never raise an exception.
    """
    parsed = materialize(_parse_and_validate_fields(lines))
    # Use line_id as the join key so that heavily duplicated event IDs cannot skew the join.
    first_lines = (
        parsed.filter(col("outcome").isNull())
        .groupBy("event_id")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", lit(LOADED).alias("_if_first"))
    )
    outcome = coalesce("outcome", "_if_first", lit("duplicate_key"))
    classified = parsed.join(first_lines, "line_id", "left").withColumn(
        "outcome", outcome
    )
    event_columns = [
        when(col("outcome") == LOADED, col(name)).alias(name)
        for name in schemas.column_names(schemas.EVENTS)
    ]
    return materialize(classified.select(*lines.columns, "outcome", *event_columns))


def _parse_and_validate_fields(lines: DataFrame) -> DataFrame:
    """Cast each line's fields and set `outcome` to its first row-level validation error, if any."""
    schema = schemas.SHOP_TABLES[schemas.EVENTS]
    fields = col("_fields")
    raw = {
        f.name: nullif(get(fields, i), lit(NULL_MARKER)) for i, f in enumerate(schema)
    }
    max_lengths = schemas.get_max_text_lengths(schemas.EVENTS)
    validation_error = first_matching_label(
        {
            "bad_shape": fields.isNull() | (size(fields) != len(schema)),
            "bad_value": any_of(
                raw[name].isNotNull() & col(name).isNull() for name in raw
            ),
            "null_key": col("event_id").isNull(),
            "too_long": any_of(
                length(name) > limit for name, limit in max_lengths.items()
            ),
        }
    )
    return (
        lines.withColumn("_fields", split("raw_line", "\t"))
        .withColumns({f.name: _cast_if_valid(raw[f.name], f.dataType) for f in schema})
        .withColumn("outcome", validation_error)
        .drop("_fields")
    )


def _cast_if_valid(raw_value: Column, data_type: DataType) -> Column:
    if data_type not in _TYPE_PATTERNS:
        return raw_value
    return when(
        raw_value.rlike(_TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )
