"""Helpers for building small test tables, rows and message payloads."""

import json
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swelter.schemas import (
    FACTS_SCHEMA,
    LEGACY_LONGITUDE_COLUMN,
    TABLE_SCHEMAS,
    parse_column_types,
)

DAY = date(2025, 10, 19)
NOON = datetime(2025, 10, 19, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    rows, types = list(rows), parse_column_types(schema)
    columns = [
        pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, dtype in enumerate(types.values())
    ]
    return pa.table(columns, names=list(types))


def make_dataframe(spark: SparkSession, rows, schema: str = FACTS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_rows(warehouse_dir: Path, table_name: str, rows) -> str:
    """Append rows to a warehouse table as a new Parquet file and return the warehouse path."""
    stored_schema = TABLE_SCHEMAS[table_name].replace(
        "longitude", LEGACY_LONGITUDE_COLUMN
    )
    table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, stored_schema)
    )
    (warehouse_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, warehouse_dir / f"{table_name}.parquet" / f"{uuid4().hex}.parquet"
    )
    return str(warehouse_dir)


def copy_tables(warehouse: str, target_dir: Path, but: tuple[str, ...]) -> str:
    """Copy all warehouse tables except those named in ``but`` and return the target path."""
    for table_name in TABLE_SCHEMAS.keys() - set(but):
        append_rows(
            target_dir, table_name, pq.read_table(f"{warehouse}/{table_name}.parquet")
        )
    return str(target_dir)


def fact(
    id,
    location="A",
    temperature=20.0,
    humidity=50.0,
    feels_like=20.0,
    day=DAY,
    time="12:00:00",
    level=0,
):
    return id, location, temperature, humidity, feels_like, day, time, level


def time_id(minute_of_day: int) -> str:
    return f"{minute_of_day // 60:02}:{minute_of_day % 60:02}:00"


def make_raw_payload(**overrides) -> bytes:
    return json.dumps(
        {"location": "A", "temperature": 30.0, "humidity": 70} | overrides
    ).encode()


def make_enriched_payload(**overrides) -> bytes:
    defaults = {
        "feels_like_temperature": 35.0,
        "warning_level": 2,
        "time_id": "12:00:00",
        "date_id": "2025-10-19",
    }
    return make_raw_payload(**defaults | overrides)


def messages(payloads, first_offset: int = 0) -> list[tuple]:
    return [
        (0, offset, NOON, payload)
        for offset, payload in enumerate(payloads, start=first_offset)
    ]
