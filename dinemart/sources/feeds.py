"""Parse and validate raw feed lines, and transform them into dimension and fact rows."""

from __future__ import annotations

import logging
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.columns import with_optimizer_barrier, is_null_or_empty
from dinemart.functions.documents import is_blank, is_object, parse_json_strict
from dinemart.operators.ranking import first_per_group
from dinemart.schemas import USER_FEED, VISIT_LIST_FIELD, Feed
from dinemart.session import materialize
from dinemart.sources.deliveries import LINE_ORDER, stream_lines

_log = logging.getLogger(__name__)


class LineCounts(NamedTuple):
    """Counts of accepted and rejected input lines for a load."""

    accepted: int
    rejected: int


def parse_valid_documents(
    lines: DataFrame, feed: Feed, keep_text: bool = False
) -> DataFrame:
    """Return one row per line that is a JSON object, matches the feed's schema and has a key.

    Each row has the `LINE_ORDER` columns and the document's raw field values under lowercased names.
    """
    return _drop_missing_keys(_fields(lines, feed, keep_text), feed)


def ingest_lines(
    lines: DataFrame, feed: Feed, keep_text: bool = False
) -> tuple[DataFrame, LineCounts]:
    """Like `parse_valid_documents`, but materialize once for all target tables, and log and return the line counts."""
    parsed = materialize(_fields(lines, feed, keep_text))
    is_missing_key = is_null_or_empty(feed.key)
    counts = LineCounts(
        *parsed.agg(F.count_if(~is_missing_key), F.count_if(is_missing_key)).first()
    )
    _log.info("%s: %d lines accepted, %d rejected", feed.name, *counts)
    return _drop_missing_keys(parsed, feed), counts


def get_rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines that `parse_valid_documents` rejects, each with the first reason that applies."""
    reason = (
        F.when(F.col("document").isNotNull(), "missing_key")
        .when(is_blank("json_line"), "blank")
        .when(is_object("json_line"), "wrong_type")
        .otherwise("not_object")
    )
    return (
        _parse_lines(lines, feed)
        .filter(is_null_or_empty(F.col("document")[feed.key_field]))
        .select(
            F.lit(feed.name).alias("feed"),
            "line_id",
            "delivered_at",
            reason.alias("reason"),
            "json_line",
        )
    )


def get_latest_profiles(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest document for each key as a dimension row, with its delivery time as `dw_created_ts`."""
    newest_first = [F.desc(name) for name in LINE_ORDER]
    latest = first_per_group(
        documents.drop(VISIT_LIST_FIELD.lower()), [feed.key], newest_first
    )
    return latest.withColumnRenamed("delivered_at", "dw_created_ts")


def flatten_visits(documents: DataFrame) -> DataFrame:
    """Explode each user's visit list into fact rows, keeping the source `line_id` and `position`.

    A null element produces a row with null visit fields. `visitdt` is the first 10 characters of
    `visitdate`, whether or not they form a valid date.
    """
    visits = documents.select(
        *LINE_ORDER,
        "userid",
        F.posexplode(VISIT_LIST_FIELD.lower()).alias("index", "visit"),
    )
    fields = [
        F.col("visit")[name].alias(name.lower())
        for name in visits.schema["visit"].dataType.names
    ]
    return visits.select(
        "line_id",
        (F.col("index") + 1).alias("position"),
        "userid",
        *fields,
        F.col("delivered_at").alias("dw_created_ts"),
    ).withColumn("visitdt", F.nullif(F.substring("visitdate", 1, 10), F.lit("")))


def stream_visits(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream visit fact rows from user feed files arriving under `path`."""
    lines = stream_lines(spark, path, max_files_per_batch).withColumn(
        "line_id", F.lit(None)
    )
    return flatten_visits(parse_valid_documents(lines, USER_FEED)).drop(
        "line_id", "position"
    )


def _parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.withColumn("document", _build_document_column(feed))


@cache
def _build_document_column(feed: Feed) -> Column:
    """Build the JSON parsing expression. It is large, so it is cached to avoid rebuilding it per micro-batch."""
    return with_optimizer_barrier(parse_json_strict("json_line", feed.document))


def _fields(lines: DataFrame, feed: Feed, keep_text: bool) -> DataFrame:
    fields = (
        F.col("document")[name].alias(name.lower()) for name in feed.document.names
    )
    return _parse_lines(lines, feed).select(
        *LINE_ORDER, *fields, *(["json_line"] if keep_text else [])
    )


def _drop_missing_keys(documents: DataFrame, feed: Feed) -> DataFrame:
    return documents.filter(~is_null_or_empty(feed.key))
