"""Builders for small test inputs. All data is synthetic, including the malformed messages."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill import schema
from waybill.functions.stages import STAGES

START = datetime(2024, 1, 1, 9)

TABLE_SCHEMAS = {
    "shipment_log": schema.LOG_SCHEMA,
    "shipment_messages": schema.MESSAGE_SCHEMA,
    "shipment_bookings": schema.BOOKING_SCHEMA,
    "vehicles": schema.VEHICLE_SCHEMA,
    "cities": schema.CITY_SCHEMA,
    "rate_cards": schema.RATE_CARD_SCHEMA,
    "delivery_promises": schema.PROMISE_SCHEMA,
}

# Synthetic malformed message payloads.
NON_JSON_PAYLOAD = b"link down"
MALFORMED_PAYLOADS = (
    None,
    b"",
    b"   ",
    NON_JSON_PAYLOAD,
    b"null",
    b"42",
    b'"text"',
    b"\x8f\xc0\xd6",
    b'[{"shipment_id": "SH-1"}]',
    b'{"shipment_id": "SH-1", "orig',
    b'{"shipment_id": "SH-1", "weight": 12',
    b'{"shipment_id": "SH-1", "origin": {"name":',
)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_event(
    shipment_id: str | None = "SH-1", stage: int = 0, second: float = 0, **overrides
) -> dict:
    """Build a valid event, then apply any field overrides."""
    defaults = {
        "shipment_id": shipment_id,
        "origin": "Alder",
        "destination": "Birch",
        "vehicle_id": "V-1",
        "weight": 100.0,
        "priority": "Low",
        "revenue": 1000.0,
        "status": STAGES[stage],
        "timestamp": str(at(second)),
    }
    return {**defaults, **overrides}


def make_log_rows(events: Iterable[Mapping]) -> list[dict]:
    """Build log rows by assigning increasing log IDs to the events."""
    return [
        {"log_id": 10 * index, **event} for index, event in enumerate(events, start=1)
    ]


def make_message_rows(
    payloads: Iterable[Mapping | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build messages at consecutive offsets. Mappings are JSON-encoded; other payloads pass through."""
    return [
        {
            "msg_offset": offset,
            "arrived_at": at(offset),
            "value": (
                json.dumps(payload).encode()
                if isinstance(payload, Mapping)
                else payload
            ),
        }
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


def make_df(
    spark: SparkSession, rows: Sequence, df_schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dicts or tuples, treating naive timestamps as UTC."""
    if isinstance(df_schema, str):
        df_schema = StructType.fromDDL(df_schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(df_schema.names, row))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(df_schema))
    return spark.createDataFrame(table, df_schema)


def make_log_df(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Build a shipment log DataFrame from the events."""
    return make_df(spark, make_log_rows(events), schema.LOG_SCHEMA)


def make_cities_df(
    spark: SparkSession, names: Iterable[str] = ("Alder", "Birch")
) -> DataFrame:
    """Build a city lookup table with null zones and coordinates."""
    return make_df(spark, [{"city": name} for name in names], schema.CITY_SCHEMA)


def write_table_file(data_dir: str | Path, name: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to an input table's directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[name], timestamp_utc=False)
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_data_folder(
    data_dir: Path, files: int = 1, **tables: Sequence[Mapping]
) -> str:
    """Write each input table round-robin across `files` files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        for file_index in range(files):
            write_table_file(data_dir, name, tables.get(name, ())[file_index::files])
    return str(data_dir)


def run_with_restarts(
    spark: SparkSession, query: Callable, base_dir: Path
) -> tuple[pa.Table, str]:
    """Run a streaming query after each third of the edge-case messages, then again with no new data.

    Returns the final result and the data directory.
    """
    tables = make_edge_case_tables(seed=2)
    messages = sorted(
        tables.pop("shipment_messages"), key=lambda row: row["msg_offset"]
    )
    data_dir = write_data_folder(base_dir / "data", **tables)
    target = str(base_dir / "target")
    batch_size = len(messages) // 3 + 1
    for start in range(0, len(messages), batch_size):
        write_table_file(
            data_dir, "shipment_messages", messages[start : start + batch_size]
        )
        query(spark, data_dir, target)
    return query(spark, data_dir, target).toArrow(), data_dir


def make_edge_case_tables(
    seed: int, finite_only: bool = False
) -> dict[str, list[dict]]:
    """Generate tables with frequent ties, boundary values, nulls, duplicates and skewed keys.

    Timestamps fall on a half-hour grid spanning the start of daylight saving time, so identical
    timestamps, gaps of exactly 30 minutes and events at exactly 09:00 are common. Unless
    `finite_only` is set, a few logged weights are NaN or infinite.
    """
    rng = random.Random(seed)
    first_day = datetime(2025, 3, 1)
    events = [
        event
        for index in range(260)
        for event in _generate_shipment_events(rng, index, first_day)
    ]
    events += [dict.fromkeys(schema.EVENT_FIELDS)] * 3
    events += [make_event("SH-copied", 2, timestamp="2025-03-11 02:30:00")] * 120
    events += [
        make_event("SH-slow", s, timestamp=f"2025-03-0{d} 09:00:00")
        for s, d in ((0, 1), (4, 8))
    ]
    rng.shuffle(events)

    log_events = [event for event in events if rng.random() < 0.85]
    for weight in () if finite_only else (math.nan, math.inf):
        overrides = {
            "destination": "Cedar",
            "vehicle_id": f"V-{weight}",
            "weight": weight,
        }
        log_events += [
            make_event(
                f"SH-{weight}",
                stage,
                **overrides,
                timestamp=f"2025-03-0{stage + 1} 10:00:00",
            )
            for stage in (0, 2, 4)
        ]
    payloads = [
        _randomize_payload(rng, event) for event in events if rng.random() < 0.85
    ]
    messages = make_message_rows([*payloads, *MALFORMED_PAYLOADS, b"{}"])
    for message in messages:
        message["msg_offset"] = message["msg_offset"] * 1_000_003 - 5_000_000
        message["arrived_at"] = first_day + timedelta(
            days=6, seconds=rng.randrange(20_000) / 2
        )
    rng.shuffle(messages)

    bookings = [
        {
            **event,
            "booked_at": rng.choice([None, datetime(2025, 3, 9, 2, 30, 59, 999_999)]),
        }
        for event in events[:60]
        if event["shipment_id"] is not None
    ]
    rate_cards = [
        {
            "rate_id": rate_id,
            "destination": rng.choice([*_CITIES[:3], None]),
            "priority": rng.choice(["High", "Low", None]),
            "valid_from": rng.choice(
                [None, *(first_day + timedelta(days=d) for d in (1, 4, 8))]
            ),
            "rate_per_kg": rng.choice([None, 8.5, 12.25, 20.0]),
        }
        for rate_id in range(80)
    ]
    return {
        "shipment_log": rng.sample(make_log_rows(log_events), len(log_events)),
        "shipment_messages": messages,
        "shipment_bookings": bookings,
        "vehicles": [
            {
                "vehicle_id": f"V-{index}",
                "capacity_kg": rng.choice([None, 260.5, 1500.0]),
            }
            for index in range(0, 140, 2)
        ],
        "cities": [
            {
                "city": name,
                "zone_name": rng.choice(["North", "South", None]),
                "east_km": rng.choice([None, math.nan, 0.0, 250.0, 900.0]),
                "north_km": 100.0 * index,
            }
            for index, name in enumerate([*_CITIES, "Unvisited"])
        ],
        "rate_cards": rate_cards,
        "delivery_promises": [
            {
                "promise_id": promise_id,
                "origin": rng.choice([None, *_CITIES[:2]]),
                "destination": rng.choice([None, "Birch"]),
                "priority": rng.choice(["High", "Low", "low", None]),
                "promised_hours": rng.choice([None, -1, 0, 6, 24, 48]),
            }
            for promise_id in range(90)
        ],
    }


# The last two differ only in Unicode normalization; the two before them sort differently in UTF-16.
_CITIES = (
    "Alder",
    "Birch",
    "Cedar",
    "D'Elm",
    "\U0001f69a",
    "\uff21sh",
    "Caf\xe9",
    "Cafe\u0301",
)

# Synthetic malformed and edge-case values for each field.
_EDGE_CASE_VALUES = {
    "shipment_id": [None, ""],
    "origin": [None, "", "alder", 'Quote " and \\ and \n', "Far " * 10_000],
    "destination": [None, "", "Birch ", "Alder"],
    "vehicle_id": [None, "", "V-0", "V-77", "V-78"],
    "weight": [None, 0.0, -5.0, 9.99, 1500.01],
    "priority": [None, "", "high", "High "],
    "revenue": [None, 0.0, 999.99, 1000.004],
    "status": [None, "", "On Hold", "delivered"],
    "timestamp": [
        None,
        "",
        "--",
        "2025",
        "10:00:00",
        "2025-02-30 10:00:00",
        "03/04/2025 10:00",
    ],
}


def _generate_shipment_events(
    rng: random.Random, index: int, first_day: datetime
) -> Iterable[dict]:
    weight = rng.choice([10.0, 100.0, 250.5, 1500.0])
    priority = rng.choice(["High", "Medium", "Low"])
    attributes = {
        "origin": rng.choice(_CITIES),
        "destination": rng.choice(["Birch"] * 4 + list(_CITIES)),
        "vehicle_id": rng.choice(
            ["V-0", f"V-{rng.randrange(8)}", f"V-{rng.randrange(120)}"]
        ),
        "weight": weight,
        "priority": priority,
        "revenue": weight * (15 if priority == "High" else 10),
    }
    shipment_id = "SH-reused" if rng.random() < 1 / 3 else f"SH-{index}"
    event_time = first_day + timedelta(hours=3 * rng.randrange(90))
    for stage in range(rng.choice([1, 3, 5, 5, 5, 5])):
        row = make_event(
            shipment_id,
            stage,
            **attributes,
            timestamp=_randomize_time_format(rng, event_time),
        )
        for name, values in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.04:
                row[name] = rng.choice(values)
        yield from [row] * rng.choice([1, 1, 1, 1, 2])
        event_time += timedelta(minutes=rng.choice([-30, 0, 0, 30, 30, 360, 720, 1440]))


def _randomize_time_format(rng: random.Random, event_time: datetime) -> str:
    variants = [
        event_time.isoformat(),
        f"  {event_time} ",
        f"{event_time.isoformat()}.000001Z",
        f"{(event_time + timedelta(hours=5.5)).isoformat()}+05:30",
        event_time.replace(tzinfo=UTC).isoformat(),
        str(event_time + timedelta(seconds=rng.choice([9.5, 10, 20]))),
    ]
    return rng.choice(variants) if rng.random() < 0.25 else str(event_time)


def _randomize_payload(rng: random.Random, row: dict) -> dict:
    variants = [
        {**row, "weight": rng.choice(["12.5", "NaN", "", True, [1], {"kg": 1}, 97])},
        {**row, "shipment_id": rng.choice([2002, True, {"a": [1, 2]}])},
        {**row, "scanner": {"status": "ok"}, "": None, "Status": "Delivered"},
        {name: value for name, value in reversed(row.items()) if name != "vehicle_id"},
    ]
    return rng.choice(variants) if rng.random() < 0.1 else row
