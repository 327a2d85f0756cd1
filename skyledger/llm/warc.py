"""Read and write indexed web archives (WARC).

The index is a table of each record's file, offset, length, URL and digest. Readers query it like
any other table before opening the archives. The selected records are sorted by position, and nearby
records are fetched together in one byte-range read.

Executors open the archives through ``pyarrow.fs``, so they must be on a filesystem it supports.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructField, StructType

from skyledger.llm.batches import batched_by_size, iter_utf8_values
from skyledger.llm.frames import join_aggregate_skew_safe, unique_column_name
from skyledger.llm.warc_format import (
    RECORD_STRUCT,
    RESPONSE,
    REVISIT,
    decode_record,
    build_record_fields,
    encode_record,
    iter_gzip_members,
)
from skyledger.runtime import broadcast_if_small, materialize_to_parquet
from skyledger.sources.files import qualify_path
from skyledger.sources.footers import get_arrow_fs_and_path

INDEX_SCHEMA = pa.schema(
    [
        *(field for field in RECORD_STRUCT if field.name != "payload"),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)

# Reading through a gap of this size is cheaper than another request to an object store.
MAX_GAP_BYTES = 256 << 10
MAX_RANGE_BYTES = 8 << 20
# File offsets are bucketed by this size so that nearby records go to the same task.
_TASK_SPAN_BYTES = 32 << 20
_LOCATION_COLUMNS = ("file", "offset", "length")


def write_archive(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to ``folder/records``; return the index saved to ``folder/index``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest integer
    id is a response and the others are revisits of it. Text is stored as UTF-8, and a null payload
    is stored as empty. A row without an id is always a response, and duplicate rows are all written.
    The index preserves the URL as given, including nulls. Other columns are ignored, and empty
    input produces an empty index.

    Each task attempt writes uniquely named files, and Spark commits the index rows of exactly one
    attempt. Orphaned files from a lost executor are therefore not indexed, and its in-progress
    file keeps the ``.open`` suffix.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    revisits = broadcast_if_small(
        _find_revisits(pages, min_revisit_bytes), limit=250_000
    )
    write_partition = partial(
        _write_files,
        folder=qualify_path(spark, f"{folder}/records"),
        max_file_bytes=max_file_bytes,
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        compression_level=compression_level,
    )
    annotated_pages = pages.join(revisits, ["page_id", "digest"], "left")
    schema = from_arrow_schema(INDEX_SCHEMA)
    index = annotated_pages.mapInArrow(
        lambda batches: _index_batches(write_partition(batches)), schema
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(schema).parquet(f"{folder}/index")


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Build an index for existing ``.warc.gz`` files by streaming through each one."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files.select("path").mapInArrow(
        lambda batches: _index_batches(_scan_files(batches)),
        from_arrow_schema(INDEX_SCHEMA),
    )


def read_pages(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Read one page for each response or revisit in the selected index rows.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. A revisit
    resolves to the page id and payload of its response, or to nulls if that is missing from
    ``index``. The task that needs a payload reads it from the archive, so none is ever shuffled.
    """

    def read_by_type(record_type: str) -> DataFrame:
        entries = selection.where(F.col("record_type") == record_type)
        return read_records(entries.select("url", *_LOCATION_COLUMNS))

    page_columns = ["record.page_id", "url", "record.record_type"]
    null_refers_to = F.lit(None).cast("long").alias("refers_to")
    response_locations = (
        index.where(F.col("record_type") == RESPONSE)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("location"))
    )
    revisits = read_by_type(REVISIT).select(
        F.struct(*page_columns).alias("revisit"), "record.refers_to_record"
    )
    joined = join_aggregate_skew_safe(
        revisits, response_locations, "refers_to_record", "left"
    )
    resolved = read_records(joined.select("revisit", "location.*"))
    responses = read_by_type(RESPONSE).select(
        *page_columns, null_refers_to, "record.payload"
    )
    return responses.union(
        resolved.select("revisit.*", "record.page_id", "record.payload")
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Add the ``record`` at each row's file, offset and length, or null if the file is null."""
    bucket_column = unique_column_name(locations, "span")
    sorted_locations = (
        locations.withColumn(bucket_column, F.floor(F.col("offset") / _TASK_SPAN_BYTES))
        .hint("rebalance", "file", bucket_column)
        .drop(bucket_column, "record")
        .sortWithinPartitions("file", "offset")
    )
    schema = StructType(
        [
            *sorted_locations.schema,
            StructField("record", from_arrow_type(RECORD_STRUCT)),
        ]
    )
    return sorted_locations.mapInArrow(_attach_records, schema)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that nearby ones are fetched in one read."""
    group, end = [], 0
    for offset, length in ranges:
        if group and (
            offset - end > MAX_GAP_BYTES or offset - group[0][0] >= MAX_RANGE_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
        end = offset + length
    if group:
        yield group


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the page id, digest and ``original`` page id of each duplicate payload."""
    eligible_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize_to_parquet(
        eligible_pages.select("page_id", "digest").distinct()
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
    )
    return join_aggregate_skew_safe(digests, duplicates.drop("last"), "digest").where(
        "original < page_id"
    )


def _index_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(rows), INDEX_SCHEMA)
        for rows in batched(entries, 4096)
    )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    max_file_bytes: int,
    date: str,
    compression_level: int,
) -> Iterator[dict]:
    fs, path = get_arrow_fs_and_path(folder)
    pages = (
        page
        for batch in batches
        for page in zip(
            batch.drop_columns("payload").to_pylist(),
            iter_utf8_values(batch["payload"]),
        )
    )
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        temp_path = f"{path}/{filename}.open"
        fs.create_dir(path)
        with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as archive:
            for page, payload in chain([first_page], pages):
                fields = build_record_fields(**page)
                length = archive.write(
                    encode_record(fields, payload, date, compression_level)
                )
                yield fields | {
                    "file": f"{folder}/{filename}",
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= max_file_bytes:
                    break
        fs.move(temp_path, f"{path}/{filename}")


def _scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for file in (file for batch in batches for file in batch["path"].to_pylist()):
        fs, path = get_arrow_fs_and_path(file)
        with fs.open_input_stream(path, None, buffer_size=MAX_RANGE_BYTES) as archive:
            for offset, length, content in iter_gzip_members(archive):
                fields = decode_record(content)
                del fields["payload"]
                yield fields | {"file": file, "offset": offset, "length": length}


def _attach_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = _fetch_records(
            zip(*(batch[name].to_pylist() for name in _LOCATION_COLUMNS))
        )
        for chunk in batched_by_size(
            records, lambda record: len(record["payload"]) if record else 0
        ):
            yield batch[: len(chunk)].append_column(
                "record", pa.array(chunk, RECORD_STRUCT)
            )
            batch = batch[len(chunk) :]


def _fetch_records(
    locations: Iterable[tuple[str | None, int, int]],
) -> Iterator[dict | None]:
    for file, file_locations in groupby(locations, lambda location: location[0]):
        if file is None:
            yield from (None for _ in file_locations)
            continue
        fs, path = get_arrow_fs_and_path(file)
        with fs.open_input_file(path) as archive:
            for ranges in coalesce_ranges(location[1:] for location in file_locations):
                start = ranges[0][0]
                data = archive.read_at(sum(ranges[-1]) - start, start)
                for (offset, length), occurrences in groupby(ranges):
                    member = data[offset - start : offset - start + length]
                    record = decode_record(gzip.decompress(member))
                    yield from (record for _ in occurrences)
