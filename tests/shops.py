"""Builders for small shop test datasets. All data is synthetic, and much of it targets edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillscope.sources import schemas

Rows = Iterable[Mapping[str, object]]

# 02:00 on this date falls in the DST gap, so it does not exist in the tests' session time zone.
T0 = datetime(2026, 3, 8, 2, 0)

_SCHEMAS_BY_ALIAS = {
    "users": schemas.USERS,
    "products": schemas.PRODUCTS,
    "assignments": schemas.ASSIGNMENTS,
    "sessions": schemas.SESSIONS,
    "events": schemas.EVENTS,
    "orders": schemas.ORDERS,
}


def at(**offset: float) -> datetime:
    """Return the naive timestamp at the given offset from `T0`."""
    return T0 + timedelta(**offset)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build records from space-separated column names and row tuples. Omitted columns will be null."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_events(columns: str, *rows: tuple) -> list[dict]:
    """Build event records, defaulting to sequential IDs and no ingestion delay."""
    return [
        {"event_id": n, "received_at": event.get("event_timestamp") or T0, **event}
        for n, event in enumerate(make_records(columns, *rows), start=1)
    ]


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with the named table's declared schema."""
    schema = schemas.get_extract_schema(_SCHEMAS_BY_ALIAS.get(name, name))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_shop_tables(output_dir: Path, **tables: Rows) -> str:
    """Write all shop and feed tables to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    rows_by_table = {
        _SCHEMAS_BY_ALIAS.get(name, name): rows for name, rows in tables.items()
    }
    for name in (*schemas.SHOP_TABLES, *schemas.FEEDS):
        pq.write_table(
            arrow_table(name, rows_by_table.pop(name, [])),
            output_dir / f"{name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(output_dir)


_EDGE_CASE_STRINGS = [
    "",
    " ",
    "Control",
    "email ",
    'a,"b"\r\nc',
    "\\N",
    "é" * 10,
    "😀" * 20,
    "x" * 51,
]
_EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
_CHANNELS = ["paid_search", "organic", "email", "social", "referral"]
_EVENT_TYPES = ["view_product", "add_to_cart", "purchase"] * 3
_EVENT_TYPES += ["ffl_submitted", "remove_from_cart"]
_STATUSES = [
    "pending_ffl",
    "pending_ffl",
    "completed",
    "cancelled",
    "refunded",
    "at_dealer",
]
_AMOUNTS = ["0.00", "0.10", "0.30", "19.99", "19.99", "500.00", "-25.50", "99999999.99"]
_RAW_AMOUNTS = [
    1.005,
    -1.005,
    2.675,
    0.004,
    -0.0,
    99999999.994,
    99999999.995,
    1e300,
    19.99,
    25.0,
]

# Offsets at, just before and just after the time thresholds used by the jobs.
_DAYS = [0, 0, 0, 0, 0, 0, 1, 7, 27, 28, 30, 57, 84, 85, 90]
_MINUTES = [0, 0, 5, 10, 20, 30, 60]
_MICROSECONDS = [0, 0, 0, 1, -1]


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def label(self, typical_values):
        return self.maybe(
            _EDGE_CASE_STRINGS if self.random() < 0.08 else typical_values
        )

    def pointer(self, ids):
        """Return a foreign key that is skewed towards one hot key and is sometimes null or orphaned."""
        return self.maybe([ids[0]] * (len(ids) // 2) + ids + [777_777])

    def time(self):
        offset = {"days": _DAYS, "minutes": _MINUTES, "microseconds": _MICROSECONDS}
        return self.maybe(
            [at(**{unit: self.choice(values) for unit, values in offset.items()})]
        )

    def day(self):
        return self.maybe([date(2026, 2, 27), *(at(days=n).date() for n in _DAYS)])

    def amount(self):
        return self.maybe([Decimal(text) for text in _AMOUNTS])

    def flag(self):
        return self.maybe([True, False])

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int, size: int = 40) -> dict[str, list[dict]]:
    """Generate random tables with nulls, ties, duplicates, hot keys, extreme IDs and boundary timestamps."""
    rng = _RandomDataGenerator(seed)
    user_ids, product_ids, session_ids, order_ids, event_ids = (
        [*range(1, count + 1), *_EXTREME_IDS]
        for count in (size, 1 + size // 10, 3 * size, 2 * size, 40 * size)
    )

    def make_user_fields():
        return {
            "state": rng.label(["CA", "TX", "NY", "FL"]),
            "device_type": rng.label(["mobile", "desktop"]),
            "acquisition_channel": rng.label(_CHANNELS),
        }

    def make_product_fields():
        return {
            "product_type": rng.label(["handgun", "rifle", "ammo", "optic"]),
            "caliber": rng.label(["9mm"]),
            "manufacturer": rng.label(["Acme"]),
        }

    def make_order_fields():
        return {
            "user_id": rng.pointer(user_ids),
            "session_id": rng.pointer(session_ids),
            "order_timestamp": rng.time(),
            "order_status": rng.label(_STATUSES),
            "shipped_to_ffl": rng.flag(),
            "revenue": rng.amount(),
        }

    def make_event(event_id):
        event_time = rng.time()
        delay = timedelta(
            hours=rng.choice([0, 0, 0, 1, 1, 24, 2000]),
            microseconds=rng.choice(_MICROSECONDS),
        )
        return {
            "event_id": event_id,
            "session_id": rng.pointer(session_ids),
            "user_id": rng.pointer(user_ids),
            "event_type": rng.label(_EVENT_TYPES),
            "product_id": rng.pointer(product_ids),
            "event_timestamp": event_time,
            "received_at": (event_time or T0) + delay,
        }

    def make_tsv_line():
        edge_case_ids = [
            "",
            "+1",
            " 1",
            "1.0",
            "١",
            "1\n",
            "-0",
            "007",
            "\\N",
            str(2**63),
            str(-(2**63)),
        ]
        timestamps = ["2026-03-08 02:30:00"] * 8 + [
            "\\N",
            "2026-02-30 00:00:00",
            "0999-12-31 00:00:00",
        ]
        timestamps += [
            "1000-01-01 00:00:00",
            "2026-03-08 24:00:00",
            "2026-03-08 23:59:60",
            "2026-03-08",
        ]
        ids = [
            rng.choice(edge_case_ids if rng.random() < 0.1 else "123456789")
            for _ in range(4)
        ]
        fields = [
            *ids[:3],
            rng.choice(_EVENT_TYPES + _EDGE_CASE_STRINGS),
            ids[3],
            rng.choice(timestamps),
            "",
        ]
        return rng.maybe(["\t".join(fields[: rng.choice([6] * 10 + [0, 5, 7])])])

    def make_raw_amount():
        return rng.maybe([*_RAW_AMOUNTS, float("nan"), float("-inf")])

    def make_cdc_record(feed_id, key_column, ids):
        return {
            "feed_id": feed_id,
            key_column: rng.pointer(ids),
            "changed_at": rng.time(),
        }

    new_ids = list(range(900, 900 + size // 4))
    variants_by_experiment = {
        "dealer_picker": ["control", "treatment"],
        "Three arms": ["control", "treatment", "treatment_b"],
        "ｚ no control": ["treatment"],
        "😀 no arms": ["holdout"],
    }
    return {
        "users": [
            {"user_id": n, "signup_date": rng.day(), **make_user_fields()}
            for n in user_ids
        ],
        "products": [
            {"product_id": n, "requires_ffl": rng.flag(), **make_product_fields()}
            | {"price": rng.amount(), "cost": rng.amount()}
            for n in product_ids
        ],
        "assignments": [
            {"user_id": n, "experiment_name": name, "variant": rng.label(variants)}
            | {"assignment_date": rng.day()}
            for n in [*user_ids, 777_777]
            for name, variants in variants_by_experiment.items()
            if rng.random() < 0.7
        ],
        "sessions": [
            {"session_id": n, "user_id": rng.pointer(user_ids)}
            | {"session_start": rng.time(), "session_end": rng.time()}
            | {
                "traffic_source": rng.label(_CHANNELS),
                "device_type": rng.label(["mobile"]),
            }
            for n in session_ids
        ],
        "events": rng.with_copies([make_event(n) for n in event_ids]),
        "orders": [{"order_id": n, **make_order_fields()} for n in order_ids],
        "ad_spend": rng.with_copies(
            [
                {
                    "campaign_id": rng.maybe([1, 2]),
                    "spend_date": rng.day(),
                    "cost": rng.amount(),
                }
                | {
                    "channel": rng.label(_CHANNELS),
                    "export_name": rng.maybe(["a", "b"]),
                }
                for _ in range(3 * size)
            ]
        ),
        "user_feed": [
            make_cdc_record(n, "user_id", user_ids + new_ids)
            | {
                "change_type": rng.label(["upsert", "upsert", "delete"]),
                "signup_at": rng.time(),
            }
            | make_user_fields()
            for n in order_ids
        ],
        "catalog_feed": [
            make_cdc_record(n, "product_id", product_ids + new_ids)
            | {
                "price": make_raw_amount(),
                "cost": make_raw_amount(),
                **make_product_fields(),
            }
            for n in order_ids
        ],
        "order_feed": rng.with_copies(
            [
                make_cdc_record(n, "order_id", order_ids + 3 * new_ids)
                | make_order_fields()
                for n in session_ids
            ]
        ),
        "kiosk_visits": [
            {"session_id": n, "user_id": rng.pointer(user_ids)}
            | {"product_id": rng.pointer(product_ids)}
            | {
                "session_start": rng.choice(
                    [rng.time(), rng.time(), datetime.min, datetime.max]
                )
            }
            | {
                name: rng.maybe([0, 1, -1, 45, 2**31 - 1, -(2**31)])
                for name in ("duration_minutes", "hold_days")
            }
            | {
                name: rng.flag()
                for name in ("viewed", "added", "ffl_submitted", "purchased")
            }
            for n in user_ids
        ],
        "event_export": [
            {"line_id": n, "file_name": "a.tsv", "raw_line": make_tsv_line()}
            for n in session_ids
        ],
    }
