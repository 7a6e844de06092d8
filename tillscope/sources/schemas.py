"""Schemas for the six shop tables, including their constraints, and for the input feeds.

Parquet does not enforce keys or length limits, so constraints are declared as field metadata. They
are stored with the table and enforced by the load job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_FLAG_TYPE = BooleanType()
_DATE_TYPE = DateType()
_TIMESTAMP_TYPE = TimestampNTZType()
_MONEY_TYPE = DecimalType(10, 2)

PREFIX = "shop_"
USERS = "shop_users"
PRODUCTS = "shop_products"
ASSIGNMENTS = "experiment_assignments"
SESSIONS = "shop_sessions"
EVENTS = "shop_events"
ORDERS = "shop_orders"


def _field(name: str, data_type: DataType, **constraints: object) -> StructField:
    return StructField(name, data_type, metadata=constraints)


def _unconstrained_schema(**columns: DataType) -> StructType:
    return StructType([_field(name, data_type) for name, data_type in columns.items()])


def _table_schema(*fields: StructField) -> StructType:
    return StructType(list(fields))


# Parent tables come before the tables that reference them.
SHOP_TABLES = {
    USERS: _table_schema(
        _field("user_id", _ID_TYPE, primary_key=True),
        _field("signup_date", _DATE_TYPE),
        _field("state", _TEXT_TYPE, max_length=10),
        _field("device_type", _TEXT_TYPE, max_length=20),
        _field("acquisition_channel", _TEXT_TYPE, max_length=50),
    ),
    PRODUCTS: _table_schema(
        _field("product_id", _ID_TYPE, primary_key=True),
        _field("product_type", _TEXT_TYPE, max_length=50),
        _field("caliber", _TEXT_TYPE, max_length=20),
        _field("manufacturer", _TEXT_TYPE, max_length=50),
        _field("requires_ffl", _FLAG_TYPE),
        _field("price", _MONEY_TYPE),
        _field("cost", _MONEY_TYPE),
    ),
    ASSIGNMENTS: _table_schema(
        _field("user_id", _ID_TYPE, primary_key=True, parent=USERS),
        _field("experiment_name", _TEXT_TYPE, primary_key=True, max_length=100),
        _field("variant", _TEXT_TYPE, max_length=20),
        _field("assignment_date", _DATE_TYPE),
    ),
    SESSIONS: _table_schema(
        _field("session_id", _ID_TYPE, primary_key=True),
        _field("user_id", _ID_TYPE, parent=USERS),
        _field("session_start", _TIMESTAMP_TYPE),
        _field("session_end", _TIMESTAMP_TYPE),
        _field("traffic_source", _TEXT_TYPE, max_length=50),
        _field("device_type", _TEXT_TYPE, max_length=20),
    ),
    EVENTS: _table_schema(
        _field("event_id", _ID_TYPE, primary_key=True),
        _field("session_id", _ID_TYPE, parent=SESSIONS),
        _field("user_id", _ID_TYPE, parent=USERS),
        _field("event_type", _TEXT_TYPE, max_length=50),
        _field("product_id", _ID_TYPE, parent=PRODUCTS),
        _field("event_timestamp", _TIMESTAMP_TYPE),
    ),
    ORDERS: _table_schema(
        _field("order_id", _ID_TYPE, primary_key=True),
        _field("user_id", _ID_TYPE, parent=USERS),
        _field("session_id", _ID_TYPE, parent=SESSIONS),
        _field("order_timestamp", _TIMESTAMP_TYPE),
        _field("order_status", _TEXT_TYPE, max_length=50),
        _field("shipped_to_ffl", _FLAG_TYPE),
        _field("revenue", _MONEY_TYPE),
    ),
}

FEEDS = {
    "ad_spend": _unconstrained_schema(
        campaign_id=_ID_TYPE,
        spend_date=_DATE_TYPE,
        channel=_TEXT_TYPE,
        cost=_MONEY_TYPE,
        export_name=_TEXT_TYPE,
    ),
    "user_feed": _unconstrained_schema(
        feed_id=_ID_TYPE,
        user_id=_ID_TYPE,
        change_type=_TEXT_TYPE,
        changed_at=_TIMESTAMP_TYPE,
        signup_at=_TIMESTAMP_TYPE,
        state=_TEXT_TYPE,
        device_type=_TEXT_TYPE,
        acquisition_channel=_TEXT_TYPE,
    ),
    "catalog_feed": _unconstrained_schema(
        feed_id=_ID_TYPE,
        product_id=_ID_TYPE,
        changed_at=_TIMESTAMP_TYPE,
        product_type=_TEXT_TYPE,
        caliber=_TEXT_TYPE,
        manufacturer=_TEXT_TYPE,
        price=DoubleType(),
        cost=DoubleType(),
    ),
    "order_feed": _unconstrained_schema(
        feed_id=_ID_TYPE,
        order_id=_ID_TYPE,
        changed_at=_TIMESTAMP_TYPE,
        order_status=_TEXT_TYPE,
        revenue=_MONEY_TYPE,
        shipped_to_ffl=_FLAG_TYPE,
        session_id=_ID_TYPE,
        user_id=_ID_TYPE,
        order_timestamp=_TIMESTAMP_TYPE,
    ),
    "kiosk_visits": _unconstrained_schema(
        session_id=_ID_TYPE,
        user_id=_ID_TYPE,
        product_id=_ID_TYPE,
        session_start=_TIMESTAMP_TYPE,
        duration_minutes=IntegerType(),
        hold_days=IntegerType(),
        viewed=_FLAG_TYPE,
        added=_FLAG_TYPE,
        ffl_submitted=_FLAG_TYPE,
        purchased=_FLAG_TYPE,
    ),
    "event_export": _unconstrained_schema(
        line_id=_ID_TYPE, file_name=_TEXT_TYPE, raw_line=_TEXT_TYPE
    ),
    "market_spend": _unconstrained_schema(
        line_id=_ID_TYPE,
        market_id=_ID_TYPE,
        channel=_TEXT_TYPE,
        spend_date=_DATE_TYPE,
        cost=_MONEY_TYPE,
    ),
    "market_results": _unconstrained_schema(
        result_id=_ID_TYPE,
        market_id=_ID_TYPE,
        channel=_TEXT_TYPE,
        result_date=_DATE_TYPE,
        signups=_ID_TYPE,
        revenue=_MONEY_TYPE,
    ),
}


def get_extract_schema(table: str) -> StructType:
    """Return the schema of a raw extract or feed. Raw events also include `received_at`."""
    if table in FEEDS:
        return FEEDS[table]
    columns = {field.name: field.dataType for field in SHOP_TABLES[table]}
    if table == EVENTS:
        columns["received_at"] = _TIMESTAMP_TYPE
    return _unconstrained_schema(**columns)


def replace_table_prefix(table: str, prefix: str) -> str:
    """Replace `shop_` in a table name with `prefix`, which may be empty."""
    return table.replace(PREFIX, prefix)


def _get_column_constraints(table: str, constraint: str) -> dict:
    return {
        f.name: f.metadata[constraint]
        for f in SHOP_TABLES[table]
        if constraint in f.metadata
    }


def column_names(table: str) -> list[str]:
    """Return a shop table's column names in schema order."""
    return SHOP_TABLES[table].fieldNames()


def primary_key(table: str) -> list[str]:
    """Return a shop table's primary key columns."""
    return list(_get_column_constraints(table, "primary_key"))


def get_max_text_lengths(table: str) -> dict[str, int]:
    """Return the maximum length of each text column, in Unicode code points."""
    return _get_column_constraints(table, "max_length")


def get_foreign_keys(table: str) -> dict[str, str]:
    """Map each foreign key column to its parent table, whose key has the same column name."""
    return _get_column_constraints(table, "parent")
