"""Helpers for building small synthetic test datasets."""

from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custometry.sources.schemas import TABLES, to_ddl

day = date.fromisoformat
at = datetime.fromisoformat

SINGLE_TERRITORY_CODEBOOK = [
    {"code": "M1", "book": "municipality", "code_value": "D1"},
    {"code": "D1", "book": "district", "code_value": "B1"},
]


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table])))


def _coerce_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type != "string":
        return day(value) if data_type == "date" else at(value)
    return value


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema.

    Dates and amounts may be strings. If the first column is a bigint ID, it defaults to the 1-based row number.
    """
    column_types = TABLES[table]
    first_col = next(iter(column_types))
    rows_with_ids = (
        {first_col: i, **row} if column_types[first_col] == "bigint" else row
        for i, row in enumerate(rows, 1)
    )
    records = [
        {name: _coerce_value(value, column_types[name]) for name, value in row.items()}
        for row in rows_with_ids
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, _arrow_schema(table)), path)


def read_all_files(directory) -> dict[Path, bytes]:
    """Recursively read every file in a directory and return the contents keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def entity(entity_id: int, **other) -> dict:
    defaults = {
        "status_code": "active",
        "registered_on": "2000-01-01",
        "municipality_id": "M1",
    }
    return {
        "entity_id": entity_id,
        "registration_no": str(entity_id),
        **defaults,
        **other,
    }


def order(
    entity_id: int | None, order_date, product_family: str | None = "flagship", **other
) -> dict:
    base_fields = {
        "entity_id": entity_id,
        "order_date": order_date,
        "product_family": product_family,
    }
    return {**base_fields, "order_status": "confirmed", **other}


def activity(account_id: int | None, activity_ts, **other) -> dict:
    return {"account_id": account_id, "activity_ts": activity_ts, **other}


def contract(
    customer_id: int | None, valid_from="2020-01-01", valid_to=None, **other
) -> dict:
    base_fields = {
        "customer_id": customer_id,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }
    return {
        **base_fields,
        "contract_status": "active",
        "product_family": "flagship",
        "product_key": "P",
        **other,
    }


def score(
    entity_id: int,
    value: float | None,
    product_family: str = "flagship",
    freeze_date="2024-01-01",
) -> dict:
    base_fields = {
        "entity_id": entity_id,
        "product_family": product_family,
        "freeze_date": freeze_date,
    }
    return {**base_fields, "propensity_score": value}


def charges(
    hour: int, price: str, units: int, count: int = 5, first_minute: int = 0
) -> list[dict]:
    """Build usage events for one service at one-minute intervals in the given hour of 2026-01-05."""
    base_fields = {
        "service_key": "s",
        "metered_units": units,
        "charged_amount": Decimal(price) * units,
    }
    return [
        {"event_ts": datetime(2026, 1, 5, hour, first_minute + i), **base_fields}
        for i in range(count)
    ]
