"""Load user files with schema evolution, adding columns for fields the tables do not have yet."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from dinemart.functions.columns import with_optimizer_barrier
from dinemart.functions.documents import parse_json_strict
from dinemart.functions.money import finite_or_null
from dinemart.loads.batch import write_user_documents
from dinemart.quality.feeds import extract_fields
from dinemart.schemas import (
    TABLE_SCHEMAS,
    USER_DIM,
    USER_DOCUMENT_SCHEMA,
    USER_FEED,
    VISIT_DOCUMENT_SCHEMA,
    VISIT_FACT,
    VISIT_LIST_FIELD,
)
from dinemart.sources.deliveries import LINE_ORDER, read_lines
from dinemart.sources.feeds import LineCounts, ingest_lines
from dinemart.sources.warehouse import Warehouse

# Column types from narrowest to widest, mapped to the JSON types they accept. StringType accepts any type.
_COMPATIBLE_JSON_TYPES = {
    BooleanType(): {"BOOLEAN"},
    LongType(): {"BIGINT"},
    DoubleType(): {"BIGINT", "DECIMAL", "DOUBLE"},
}
_STRING_MAP_TYPE = MapType(StringType(), StringType())
_VISITS_FIELD = VISIT_LIST_FIELD.lower()
_RESERVED_COLUMN_NAMES = {
    *TABLE_SCHEMAS[USER_DIM].names,
    *TABLE_SCHEMAS[VISIT_FACT].names,
    *LINE_ORDER,
    _VISITS_FIELD,
    "position",
}


@dataclass
class InferredColumn:
    """The undeclared source fields that map to one column name, and their observed JSON types."""

    spellings: list[str] = field(default_factory=list)
    kinds: set[str] = field(default_factory=set)

    def fits(self, data_type: DataType) -> bool:
        return self.kinds <= _COMPATIBLE_JSON_TYPES.get(data_type, self.kinds)

    def narrowest_type(self) -> DataType:
        return next(
            (
                data_type
                for data_type in _COMPATIBLE_JSON_TYPES
                if self.kinds and self.fits(data_type)
            ),
            StringType(),
        )

    def value(self, field_map: Column, data_type: DataType) -> Column:
        cast_value = F.coalesce(*(field_map[name] for name in self.spellings)).try_cast(
            data_type
        )
        return finite_or_null(cast_value) if data_type == DoubleType() else cast_value


def load_user_files_evolving(warehouse: Warehouse, input_path: str) -> LineCounts:
    """Add a column for each undeclared field, then load the files as `load_user_files` does.

    Profile fields are added to the user dimension and visit fields to the fact table. Types are inferred
    from the accepted lines; arrays and objects are stored as JSON strings. New columns are null for
    existing rows and for numbers that overflow a double. If a value is incompatible with the type
    inferred by an earlier load, nothing is written.
    """
    documents, counts = ingest_lines(
        read_lines(warehouse.spark, input_path), USER_FEED, keep_text=True
    )
    if not counts.accepted:
        return counts
    new_columns = infer_new_columns(documents)
    fields_by_table = {
        table: _resolve_field_types(columns, warehouse.table(table).schema)
        for table, columns in new_columns.items()
    }
    for table, fields in fields_by_table.items():
        warehouse.add_columns(table, fields)

    def extract_new_columns(table: str, field_map: Column) -> list[Column]:
        return [
            new_columns[table][f.name].value(field_map, f.dataType).alias(f.name)
            for f in fields_by_table[table]
        ]

    def extend_visit_struct(visit: Column, field_map: Column) -> Column:
        return F.struct(
            *(visit[name].alias(name) for name in VISIT_DOCUMENT_SCHEMA.names),
            *extract_new_columns(VISIT_FACT, field_map),
        )

    all_fields = F.col("_fields")
    visit_fields = parse_json_strict(
        all_fields[VISIT_LIST_FIELD], ArrayType(_STRING_MAP_TYPE)
    )
    evolved_documents = documents.withColumn(
        "_fields",
        with_optimizer_barrier(parse_json_strict("json_line", _STRING_MAP_TYPE)),
    ).select(
        *documents.drop(_VISITS_FIELD, "json_line").columns,
        *extract_new_columns(USER_DIM, all_fields),
        F.zip_with(_VISITS_FIELD, visit_fields, extend_visit_struct).alias(
            _VISITS_FIELD
        ),
    )
    write_user_documents(warehouse, evolved_documents)
    return counts


def infer_new_columns(lines: DataFrame) -> dict[str, dict[str, InferredColumn]]:
    """Return the undeclared fields in user lines, keyed by table and column name."""
    parent, name = F.col("parent"), F.col("name")
    is_new_profile_field = parent.isNull() & ~name.isin(USER_DOCUMENT_SCHEMA.names)
    is_new_visit_field = (parent == VISIT_LIST_FIELD) & ~name.isin(
        VISIT_DOCUMENT_SCHEMA.names
    )
    fields = (
        extract_fields(lines)
        .filter(is_new_profile_field | is_new_visit_field)
        .groupBy("parent", "name")
        .agg(F.collect_set("kind"))
    )

    new_columns = {
        USER_DIM: defaultdict(InferredColumn),
        VISIT_FACT: defaultdict(InferredColumn),
    }
    for parent_field, field_name, json_types in sorted(
        fields.collect(), key=lambda row: row["name"]
    ):
        column = new_columns[VISIT_FACT if parent_field else USER_DIM][
            _sanitize_column_name(field_name)
        ]
        column.spellings.append(field_name)
        column.kinds |= set(json_types) - {"VOID"}
    return new_columns


def _sanitize_column_name(field_name: str) -> str:
    """Return a lowercase, catalog-safe column name that does not collide with a reserved name."""
    name = re.sub(r"\W", "_", field_name.lower())
    return (
        name
        if name[:1].isalpha() and name not in _RESERVED_COLUMN_NAMES
        else f"extra_{name}"
    )


def _resolve_field_types(
    columns: dict[str, InferredColumn], existing_schema: StructType
) -> list[StructField]:
    fields = []
    for name, column in columns.items():
        data_type = (
            existing_schema[name].dataType
            if name in existing_schema.names
            else column.narrowest_type()
        )
        if not column.fits(data_type):
            raise ValueError(
                f"{name} is stored as {data_type.simpleString()} but arrives as {sorted(column.kinds)}"
            )
        fields.append(StructField(name, data_type))
    return fields
