"""Schemas for the two JSON feeds and the three warehouse tables they populate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLACE_DIM = "place_dim"
USER_DIM = "user_dim"
VISIT_FACT = "visit_fact"

# Partition column of the fact table.
PARTITION_COLUMN = "visitdt"

# Archive of raw user feed lines that are already loaded into the fact table.
USER_ARCHIVE = "user_archive"

# The field of a user document that holds the user's visits.
VISIT_LIST_FIELD = "placeInteractionDetails"

# Deduplication key: fact rows that match on these columns represent the same visit.
VISIT_KEY_COLUMNS = ("userid", "placeid", "visitdate", "visitdt")

# String fields of a user profile, as named in the feed.
PROFILE_FIELDS = (
    "latitude",
    "longitude",
    "smoker",
    "drink_level",
    "dress_preference",
    "ambience",
    "transport",
    "marital_status",
    "hijos",
    "birth_year",
    "interest",
    "personality",
    "religion",
    "activity",
    "weight",
    "budget",
    "height",
)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _string_array_fields(*names: str) -> list[StructField]:
    return [StructField(name, ArrayType(StringType())) for name in names]


def _table_fields(document_schema: StructType) -> list[StructField]:
    """Return a document's table columns: its lowercased fields except the visit list, then the load timestamp."""
    fields = [
        StructField(f.name.lower(), f.dataType)
        for f in document_schema
        if f.name != VISIT_LIST_FIELD
    ]
    return [*fields, StructField("dw_created_ts", TimestampNTZType())]


PLACE_DOCUMENT_SCHEMA = StructType(
    [
        *_string_fields("placeId"),
        *_string_array_fields("servedCuisines", "acceptedPayments"),
        StructField(
            "openHours", ArrayType(StructType(_string_fields("hours", "days")))
        ),
        *_string_array_fields("parkingType"),
    ]
)

VISIT_DOCUMENT_SCHEMA = StructType(
    [
        *_string_fields("placeID", "restRating", "foodRating", "serviceRating"),
        StructField("salesAmount", FloatType()),
        *_string_fields("visitDate"),
    ]
)

USER_DOCUMENT_SCHEMA = StructType(
    [
        *_string_fields("userID", *PROFILE_FIELDS),
        *_string_array_fields("userPaymentMethods", "favCuisine"),
        StructField(VISIT_LIST_FIELD, ArrayType(VISIT_DOCUMENT_SCHEMA)),
    ]
)

TABLE_SCHEMAS = {
    PLACE_DIM: StructType(_table_fields(PLACE_DOCUMENT_SCHEMA)),
    USER_DIM: StructType(_table_fields(USER_DOCUMENT_SCHEMA)),
    VISIT_FACT: StructType(
        [
            *_string_fields("userid"),
            *_table_fields(VISIT_DOCUMENT_SCHEMA),
            *_string_fields("visitdt"),
        ]
    ),
}

# A feed archive stores one row per raw input line.
ARCHIVE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("delivered_at", TimestampNTZType()),
        StructField("json_line", StringType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """A source feed definition: its document schema, key field and target dimension table."""

    name: str
    document: StructType
    key_field: str
    dimension: str

    @property
    def key(self) -> str:
        """The key column of the dimension."""
        return self.key_field.lower()


PLACE_FEED = Feed("place_feed", PLACE_DOCUMENT_SCHEMA, "placeId", PLACE_DIM)
USER_FEED = Feed("user_feed", USER_DOCUMENT_SCHEMA, "userID", USER_DIM)
