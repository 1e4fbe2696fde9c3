"""Convert legacy ARC crawls to WARC files with deduplicated payloads, and read WARC files.

Archives are rows of ``path`` and ``content``, as returned by ``load_archives``, so any file system
that Spark supports works and each task holds one file at a time. The first pass indexes the
captures to find duplicate payloads across the whole crawl. The second pass writes the records.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelfit.functions.sql import aliased_columns
from funnelfit.llm.archive_records import (
    Record,
    read_arc_records,
    sha1_label,
    read_warc_records,
)
from funnelfit.llm.frames import stage_for_join
from funnelfit.plans.skew import skew_join
from funnelfit.plans.staging import materialize

FILE_MEGABYTES = 64
GZIP_LEVEL = 3

_BATCH_BYTES = 2**20
_RECORD_OVERHEAD = 512
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
# Output columns that map directly to WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = (
    f"path string, offset bigint, {', '.join(f'{name} string' for name in _FIELD_COLUMNS)}, "
    "http_head string, payload_bytes bigint"
)

SizedRows = Iterator[tuple[int, tuple]]


def load_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Load the files under a directory as ``path`` and ``content``. Spark limits each to 2 GB."""
    return spark.read.load(directory, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )


def convert_arc_to_warc(
    archives: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    precedence: str = "date",
    file_megabytes: int = FILE_MEGABYTES,
) -> DataFrame:
    """Convert plain or gzipped ARC archives to WARC 1.1 in a new directory and load the result.

    Version blocks become ``warcinfo`` records, HTTP captures ``response`` and other captures
    ``resource``. Record IDs are deterministic, derived from the path, position and content.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first
    is kept and the rest become ``revisit`` records that refer to it. They are ordered by
    ``precedence``, a SQL expression over the ``read_warc`` columns, with nulls last and ties broken
    by lowest path and offset. Each record is written as a separate gzip member.

    Null or empty content yields no records, a null path is treated as empty, and large records are
    written in full. A record cut off by the end of the file is marked as truncated and excluded
    from deduplication. Unparseable bytes are preserved as ``metadata``, invalid dates default to
    1970, and a corrupt gzip stream raises an error. Duplicate rows are each converted identically,
    extra columns are ignored, and empty input yields no records.
    """

    def convert_archive(archive: dict, stream: BinaryIO) -> SizedRows:
        originals = {
            revisit.pop("offset"): revisit for revisit in archive["revisits"] or ()
        }
        for record in read_arc_records(stream, archive["path"]):
            if record.offset in originals:
                record = record.as_revisit(**originals[record.offset])
            member = compress_record(record.to_warc())
            yield len(member), (member,)

    keyed_df = _select_path_and_content(archives).selectExpr(
        "*", "xxhash64(path, content) AS archive"
    )
    revisits = _find_revisits(keyed_df, min_revisit_bytes, precedence)
    members = _flat_map_archives(
        keyed_df.join(revisits, "archive", "left"), convert_archive, "member binary"
    )
    write_gzip_members(members, output_dir, file_megabytes)
    return load_archives(archives.sparkSession, output_dir)


def read_warc(archives: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped WARC archives into one row per record, failing on malformed input.

    The columns are ``path``, the uncompressed ``offset``, ``record_id``, ``record_type``, ``url``,
    ``date``, ``content_type``, ``payload_digest``, ``refers_to``, ``truncated``, ``http_head``,
    ``payload_bytes`` (as stored), ``intact`` (whether the SHA-1 digests match) and optionally
    ``payload``. Null or empty content yields no records, and input rows are not deduplicated.
    """

    def parse_archive(archive: dict, stream: BinaryIO) -> SizedRows:
        for record in read_warc_records(stream):
            row = (*_record_to_row(archive["path"], record), _has_valid_digests(record))
            yield _size(record), (*row, record.payload) if include_payloads else row

    schema = f"{_RECORD_SCHEMA}, intact boolean{', payload binary' if include_payloads else ''}"
    return _flat_map_archives(_select_path_and_content(archives), parse_archive, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` of the record a revisit refers to, or null.

    ``records`` is scanned several times, so materialize it first. The join handles skew from
    frequently revisited records.
    """
    is_revisit = "record_type <=> 'revisit'"
    revisits = records.where(is_revisit)
    non_revisits = records.where(f"NOT {is_revisit}")
    originals = (
        non_revisits.selectExpr(
            "record_id AS refers_to", f"struct({', '.join(columns)}) AS original"
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = skew_join(revisits, originals, "refers_to", "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def compress_record(record: bytes, level: int = GZIP_LEVEL) -> bytes:
    """Compress a record as a standalone gzip member so that readers can seek to it."""
    return zlib.compress(record, level, _GZIP_FORMAT)


def write_gzip_members(
    members: DataFrame, output_dir: str, file_megabytes: int = FILE_MEGABYTES
) -> None:
    """Concatenate a column of gzip members into ``.txt`` files in a new directory.

    Spark's text writer passes bytes through unchanged and commits only completed tasks, but it
    appends a line separator to each row. To keep the gzip stream valid, each row's trailing zero
    byte is stripped and the separator is set to a zero byte.
    """

    def concat_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (member for batch in batches for member in batch.column(0).to_pylist())
        for chunk in _batch_by_size((len(member), member) for member in values):
            data = b"".join(
                chunk if chunk[-1].endswith(b"\0") else [*chunk, compress_record(b"")]
            )
            yield pa.record_batch([pa.array([data[:-1]], pa.binary())], ["data"])

    text_df = members.mapInArrow(concat_members, "data binary").selectExpr(
        "string(data)"
    )
    writer = text_df.write.option("maxRecordsPerFile", file_megabytes)
    writer.text(output_dir, compression="none", lineSep="\0")


def _select_path_and_content(archives: DataFrame) -> DataFrame:
    path_expr = "coalesce(make_valid_utf8(path), '') AS path"
    return archives.selectExpr(path_expr, "binary(content) AS content")


def _find_revisits(keyed_df: DataFrame, min_bytes: int, precedence: str) -> DataFrame:
    """Return each archive's revisit offsets and the original captures they refer to."""

    def index_captures(archive: dict, stream: BinaryIO) -> SizedRows:
        for record in read_arc_records(stream, archive["path"]):
            yield _size(record), (
                *_record_to_row(archive["path"], record),
                archive["archive"],
            )

    sort_keys = (
        f"({precedence}) IS NULL AS unranked, {precedence} AS rank, path, offset"
    )
    responses = (
        _flat_map_archives(
            keyed_df, index_captures, f"{_RECORD_SCHEMA}, archive bigint"
        )
        .where(
            f"record_type = 'response' AND truncated IS NULL AND payload_bytes >= {min_bytes}"
        )
        .selectExpr(
            "concat(payload_digest, ':', payload_bytes) AS payload",
            "archive",
            f"struct({sort_keys}, record_id, url, date) AS capture",
        )
    )
    responses = materialize(responses, "captures")
    duplicates = (
        responses.groupBy("payload").count().where("count > 1").select("payload")
    )
    duplicates = skew_join(responses, duplicates, "payload", "semi")
    duplicates = materialize(duplicates, "repeated-captures")
    originals = duplicates.groupBy("payload").agg(
        *aliased_columns(earliest="min(capture)")
    )
    revisit_expr = (
        "struct(capture.offset, earliest.record_id, earliest.url, earliest.date)"
    )
    revisits = (
        skew_join(duplicates, originals, "payload", "inner")
        .where("capture.record_id != earliest.record_id")
        .groupBy("archive")
        .agg(*aliased_columns(revisits=f"collect_set({revisit_expr})"))
    )
    # The join's size check assumes about 32 bytes per entry, but URLs can be arbitrarily long.
    entry_count_expr = (
        "sum(aggregate(revisits, 0L, (n, r) -> n + 3 + length(r.url) DIV 32))"
    )
    return stage_for_join(revisits, "revisits", entry_count_expr)


def _flat_map_archives(
    archives: DataFrame, map_fn: Callable[[dict, BinaryIO], SizedRows], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each decompressed archive and emit its rows in size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> SizedRows:
        for archive in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            try:
                yield from map_fn(
                    archive, _open_decompressed(archive["content"] or b"")
                )
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
                raise ValueError(
                    f"the archive {archive['path']} is broken: {exc}"
                ) from exc

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_size(iter_rows(batches)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch)], schema=arrow_schema
            )

    return archives.mapInArrow(map_partition, schema)


class _ChunkedReader(io.BytesIO):
    """Limit the read size, because the gzip reader copies its unused input after every member."""

    def read(self, size: int = -1) -> bytes:
        return super().read(min(size, 2**13))


def _open_decompressed(content: bytes) -> BinaryIO:
    if not content.startswith(_GZIP_MAGIC):
        return io.BytesIO(content)
    return io.BufferedReader(
        gzip.GzipFile(fileobj=_ChunkedReader(content)), _BATCH_BYTES
    )


def _batch_by_size[T](sized_items: Iterable[tuple[int, T]]) -> Iterator[list[T]]:
    batch, total = [], 0
    for size, value in sized_items:
        batch.append(value)
        if (total := total + size) >= _BATCH_BYTES:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _size(record: Record) -> int:
    return _RECORD_OVERHEAD + len(record.http_head) + len(record.payload)


def _record_to_row(path: str, record: Record) -> tuple:
    fields = {name.lower(): value for name, value in record.fields.items()}
    values = map(fields.get, _FIELD_COLUMNS.values())
    return (
        path,
        record.offset,
        *values,
        record.http_head.decode("latin-1"),
        len(record.payload),
    )


def _has_valid_digests(record: Record) -> bool:
    digest_inputs = {"warc-block-digest": record.http_head + record.payload}
    if record.fields.get("warc-type") != "revisit":
        digest_inputs["warc-payload-digest"] = record.payload
    expected = (
        (record.fields.get(field, ""), data) for field, data in digest_inputs.items()
    )
    return all(
        digest == sha1_label(data)
        for digest, data in expected
        if digest.startswith("sha1:")
    )
