"""Builders for test rows and DataFrames. Omitted fields default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinemart.schemas import (
    PLACE_DIM,
    TABLE_SCHEMAS,
    USER_DIM,
    VISIT_FACT,
    VISIT_LIST_FIELD,
)

STORED_AT = datetime(2020, 5, 18, 2)
NOON = "2020-05-10 12:00:00"


def place(placeid: str, *cuisines: str | None, **more) -> dict:
    return {
        "placeid": placeid,
        "servedcuisines": list(cuisines),
        "dw_created_ts": STORED_AT,
        **more,
    }


def user(userid: str, *cuisines: str | None, **more) -> dict:
    return {
        "userid": userid,
        "favcuisine": list(cuisines),
        "dw_created_ts": STORED_AT,
        **more,
    }


def visit(
    userid: str | None,
    placeid: str | None,
    visited_at: str | None = NOON,
    amount: float | None = None,
    rating: str | None = None,
    **more,
) -> dict:
    fields = {
        "visitdate": visited_at,
        "visitdt": visited_at[:10] if visited_at else None,
        "salesamount": amount,
        "restrating": rating,
    }
    return {
        "userid": userid,
        "placeid": placeid,
        "dw_created_ts": STORED_AT,
        **fields,
        **more,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(rows: Iterable[dict | tuple], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples using the active SparkSession."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return SparkSession.active().createDataFrame(
        make_arrow_table(records, schema), schema
    )


def places(*rows: dict) -> DataFrame:
    return make_df(rows, TABLE_SCHEMAS[PLACE_DIM])


def users(*rows: dict) -> DataFrame:
    return make_df(rows, TABLE_SCHEMAS[USER_DIM])


def visits(*rows: dict) -> DataFrame:
    return make_df(rows, TABLE_SCHEMAS[VISIT_FACT])


def make_user_document(userid: str, *user_visits: tuple[str, str], **fields) -> dict:
    """Build a raw user document with one visit per (place ID, timestamp) pair."""
    return {
        "userID": userid,
        VISIT_LIST_FIELD: [
            {"placeID": placeid, "visitDate": visited_at}
            for placeid, visited_at in user_visits
        ],
        **fields,
    }


def write_delivery(
    base_dir: Path, day: int, *lines: dict | str, name: str = "part.json"
) -> Path:
    """Write lines to a file in the delivery directory for the given day of May 2020 and return that directory."""
    delivery_dir = base_dir / f"delivery=202005{day:02d}T000000000000"
    delivery_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    (delivery_dir / name).write_text(text, encoding="utf-8")
    return delivery_dir


def make_delivery_timestamp(day: int) -> datetime:
    """Return the delivery timestamp that `write_delivery` uses for the given day."""
    return datetime(2020, 5, day)
