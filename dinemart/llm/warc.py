"""Read and write WARC archives, and normalise whole-file gzip archives into a splittable layout.

A WARC file compressed as a single gzip stream must be read sequentially by one task. `normalise`
decompresses it once, rewrites each record as a separate gzip member and stores the member offsets in a
sidecar index. This allows random access to records and parallel reads of a single archive.

Tasks stream these files through Arrow, so the directories must be on a file system that Arrow supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinemart.llm.warc_records import (
    RECORD_END,
    decode_record,
    encode_record,
    new_file,
    open_file,
    read_block,
    read_header,
)
from dinemart.llm.words import CHUNK_BYTES, rechunk_batches
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.session import materialize_as_table
from dinemart.sources.files import HadoopPath

# A sidecar index is named after its archive plus this suffix, and contains one JSON line per record.
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
RECORD_SCHEMA = "path string, offset long, fields map<string,string>, payload binary"

# Size of the input splits used to distribute a normalised archive across tasks.
SPLIT_BYTES = 8 << 20

_COMPRESSION_LEVEL = 3
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `pages` to the empty `output_dir`, as one gzip stream per task.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the largest `page_id` is written as a response, and smaller ids as revisit records with no
    payload. All other rows are written as responses, including duplicate rows and rows with a null id.
    """
    target = _create_empty_folder(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in rechunk_batches(batches, "payload")
            for row in chunk.to_pylist()
        )
        if first_row := next(rows, None):
            path = f"{target}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            with (
                new_file(path) as file,
                gzip.GzipFile("", "wb", _COMPRESSION_LEVEL, file, mtime=0) as stream,
            ):
                stream.writelines(
                    _encode_page_record(date, **row) for row in chain([first_row], rows)
                )
            yield pa.record_batch({"path": [path]})

    _force_evaluation(
        _with_original_page_id(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string"
        )
    )


def normalise(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Rewrite all `.warc.gz` and `.warc` files under `input_path` to the empty `output_dir` and return the index.

    Record bytes and order are preserved regardless of the input's gzip member boundaries. Memory usage is independent
    of file and record size. A corrupt file fails the job with an error naming it, and produces no output archive.
    """
    target = _create_empty_folder(spark, output_dir)

    def normalise_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                try:
                    _normalise_file(path, target)
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error
            yield batch

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    _force_evaluation(
        reader.load(input_path)
        .select("path")
        .mapInArrow(normalise_files, "path string")
    )
    return read_index(spark, target)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return `path`, `offset`, `length`, `record_type`, `record_id` and `url` per record in a normalised directory."""
    sidecars = spark.read.schema(INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path = F.concat(F.lit(f"{HadoopPath.at(spark, archive_dir)}/"), "file").alias(
        "path"
    )
    return sidecars.select(path, *sidecars.columns[1:])


def read_records(index: DataFrame) -> DataFrame:
    """Read the header `fields` (with lowercase keys) and `payload` of each record in `index`, which may be filtered."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path, entries in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            with open_file(path) as archive:
                for entry in entries:
                    record = zlib.decompress(
                        archive.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                    fields, payload = decode_record(record)
                    buffer.append({**entry, "fields": fields, "payload": payload})
                    buffered_bytes += len(record)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # Set the partition count explicitly. Otherwise AQE would coalesce partitions because the index is so small.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_id = F.floor(F.col("offset") / SPLIT_BYTES)
    repartitioned = index.select("path", "offset", "length").repartition(
        num_partitions, "path", split_id
    )
    return repartitioned.sortWithinPartitions("path", "offset").mapInArrow(
        fetch_records, RECORD_SCHEMA
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per `write_pages` record.

    The size and SHA-1 are computed from the payload as read. Revisit records use the response they refer to.
    """
    fields = F.col("fields")
    metadata = records.select(
        fields["warc-page-id"].cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
    )
    metadata = materialize_as_table(metadata)
    responses, revisits = (
        metadata.where(F.col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = skew_join(
        revisits.drop("payload_bytes", "payload_digest"),
        originals,
        ["response_id"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _with_original_page_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and `original`, the id of the page a revisit refers to (otherwise null)."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    payloads = pages.select(F.col("page_id").cast("long"), "url", payload)
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = hashed.where(F.octet_length("payload") >= min_revisit_bytes)
    duplicates = (
        eligible.groupBy("content")
        .agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    duplicates = broadcast_if_small(
        materialize_as_table(duplicates.drop("n")), 16 << 20
    )
    original = F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("original")
    return skew_join(hashed, duplicates, ["content"], "left").select(
        *payloads.columns, original
    )


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"

    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {digest}').urn}>"

    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]"),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return encode_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
    }
    return encode_record(fields | revisit_fields, http_header)


def _normalise_file(input_path: str, output_dir: str) -> None:
    # Append a hash of the path so that files with the same name in different directories do not collide.
    stem = input_path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{hashlib.sha1(input_path.encode()).hexdigest()[:16]}.warc.gz"
    with (
        io.BufferedReader(open_file(input_path), CHUNK_BYTES) as input_file,
        new_file(f"{output_dir}/{name}{INDEX_SUFFIX}") as sidecar,
        new_file(f"{output_dir}/{name}") as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=input_file)
            if input_file.peek().startswith(_GZIP_MAGIC)
            else input_file
        )
        offset = 0
        while parsed_header := read_header(stream):
            header, fields = parsed_header
            length = _write_gzip_member(
                archive, chain([header], read_block(stream, fields), [RECORD_END])
            )
            entry = {
                "file": name,
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            sidecar.write(f"{json.dumps(entry)}\n".encode())
            offset += length


def _write_gzip_member(archive: BinaryIO, chunks: Iterator[bytes]) -> int:
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return sum(
        archive.write(compressor.compress(chunk)) for chunk in chunks
    ) + archive.write(compressor.flush())


def _create_empty_folder(spark: SparkSession, location: str) -> str:
    folder = HadoopPath.at(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    return str(folder.make())


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
