"""Feed quality checks: quarantine rejected lines and detect schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dinemart.functions.columns import with_optimizer_barrier
from dinemart.functions.documents import is_object
from dinemart.schemas import Feed
from dinemart.sources.feeds import get_rejected_lines
from dinemart.sources.versioned import VersionedTable

_FIELD_MAP_TYPE = "map<string,variant>"


def quarantine(lines_by_feed: Mapping[Feed, DataFrame], table: VersionedTable) -> None:
    """Write all rejected lines and their rejection reasons as a new version of `table`."""
    table.write(
        reduce(
            DataFrame.union,
            (get_rejected_lines(lines, feed) for feed, lines in lines_by_feed.items()),
        )
    )


def extract_fields(lines: DataFrame) -> DataFrame:
    """Explode each line that is a JSON object into one row per field.

    Each row has `delivered_at`, the field's `name` and its `kind`, a Spark type name such as
    `STRING`, `BIGINT` or `VOID`. For fields of objects nested in a top-level array, `parent` is
    the name of that array.
    """
    top_level_fields = lines.filter(is_object("json_line")).select(
        "delivered_at",
        F.explode(
            F.try_variant_get(F.try_parse_json("json_line"), "$", _FIELD_MAP_TYPE)
        ).alias("top", "value"),
    )
    # Wrap each top-level field in a single-entry map at index 0, followed by any objects in its array.
    elements = F.coalesce(
        F.try_variant_get("value", "$", f"array<{_FIELD_MAP_TYPE}>"), F.array()
    )
    objects = F.posexplode(
        F.concat(F.array(F.create_map("top", "value")), elements)
    ).alias("index", "fields")
    parent = F.when(F.col("index") > 0, F.col("top")).alias("parent")
    type_name = F.substring_index(
        F.substring_index(F.schema_of_variant("value"), "<", 1), "(", 1
    )
    return (
        top_level_fields.select("delivered_at", "top", objects)
        .select("delivered_at", parent, F.explode("fields").alias("name", "value"))
        .withColumn("kind", with_optimizer_barrier(type_name))
        .drop("value")
    )


def detect_schema_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report, per field and JSON type, the count, first and last seen times, and whether the schema declares it."""
    spark_type = F.col("kind")
    json_type = (
        F.when(spark_type == "VOID", "null")
        .when(
            spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(spark_type)
        )
        .otherwise("number")
    )
    return (
        extract_fields(lines)
        .groupBy(
            F.concat_ws(".", "parent", "name").alias("field"),
            json_type.alias("json_type"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "*",
            F.col("field").isin(_get_declared_fields(feed)).alias("declared"),
        )
    )


def _get_declared_fields(feed: Feed) -> list[str]:
    names = list(feed.document.names)
    for field in feed.document:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            names += [
                f"{field.name}.{name}" for name in field.dataType.elementType.names
            ]
    return names
