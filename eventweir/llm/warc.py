"""Write pages to WARC archives, make the archives seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable: one task must read it sequentially.
Normalising recompresses each record as its own gzip member and indexes its offset, so any task can
read any record. Tasks write the archives, and Spark commits the table that lists them.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.llm.arrays import SLICE_SIZE, iter_rows
from eventweir.llm.frames import (
    column,
    freeing_shuffles,
    estimate_num_partitions,
    text_of,
)
from eventweir.llm.task_files import AtomicFile, open_file
from eventweir.llm.warc_records import (
    RECORD_END,
    parse_record,
    build_page_record,
    split_records,
)
from eventweir.operators.relational import summarize
from eventweir.operators.skew import attach
from eventweir.sources.files import Folder
from eventweir.sources.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_ROW_OVERHEAD = 512
_COMMON_FIELDS = dict.fromkeys(("record_id", "record_type", "url"), pa.string())
_INDEX_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64(), **_COMMON_FIELDS}
)
_RECORD_SCHEMA = pa.schema(
    {
        **_COMMON_FIELDS,
        "date": pa.string(),
        **dict.fromkeys(("page_id", "refers_to", "payload_bytes"), pa.int64()),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page and one gzip stream per partition. Returns the `path` of each archive.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest integer
    id becomes a response record and the rest become revisit records. Rows tied on that id are all responses,
    and a null id is never the lowest. Null HTML becomes an empty payload, a null URL becomes `about:blank`,
    and other columns are ignored. Empty input produces no archives. Fails if the output already exists.
    """
    spark = pages.sparkSession
    location = Folder(spark, folder).path
    metadata_cols = column(id_col).cast("bigint").alias("page_id"), text_of(
        url_col
    ).alias("url")
    input_df = pages.select(
        *metadata_cols, text_of(html_col).cast("binary").alias("payload")
    )
    hashed_pages = input_df.selectExpr(
        "*", "unhex(sha1(payload)) AS sha1", "octet_length(payload) AS n_bytes"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        count = 0
        with AtomicFile(location) as file:
            compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
            for count, page in enumerate(iter_rows(batches), 1):
                file.write(
                    compressor.compress(
                        build_page_record(page, date, f"{partition_id}.{count}")
                    )
                )
            if count:
                file.write(compressor.flush())
                filename = file.publish(
                    f"pages-{partition_id:06d}-{file.checksum}.warc.gz"
                )
                yield pa.record_batch({"path": [f"{location}/{filename}"]})

    with freeing_shuffles(spark):
        digests = materialize(
            hashed_pages.where(col("n_bytes") >= min_revisit_bytes).select(
                "page_id", "sha1"
            )
        )
        originals = summarize(
            digests, ["sha1"], "min(page_id) AS refers_to", "count(*) AS copies"
        ).where("copies > 1")
        revisits = attach(digests, originals, ["sha1"], "inner").where(
            "NOT page_id <=> refers_to"
        )
        # Materialize the revisits so Spark knows their size and, if it can broadcast them, avoids shuffling payloads.
        revisit_lookup = materialize(
            revisits.selectExpr("struct(page_id, sha1) AS key", "refers_to").distinct()
        )
        pages_with_refs = (
            hashed_pages.selectExpr("*", "struct(page_id, sha1) AS key")
            .join(revisit_lookup, "key", "left")
            .drop("key")
        )
        pages_with_refs.mapInArrow(write_partition, "path STRING").write.parquet(
            f"{location}/archives"
        )
    return spark.read.schema("path STRING").parquet(f"{location}/archives")


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Recursively list the `path` of each archive under a folder."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = 3, path_col: str = "path"
) -> DataFrame:
    """Rewrite archives into `folder` with one gzip member per record, and return the index of all records.

    Each archive is decompressed in one streaming pass, so neither archives nor records need to fit in memory.
    Input may be single-member gzip, multi-member gzip or uncompressed; headers and content blocks are preserved
    byte for byte. Each new archive gets an `.idx` sidecar with one JSON line per record: `offset`, `length`,
    `record_id`, `record_type` and `url`. The `folder/index` table has the same fields plus `path`.

    Null paths are skipped and duplicate paths are read once. A corrupt archive fails the job with an error
    naming it, rather than silently dropping records. Fails if the output already exists.
    """
    location = Folder(archives.sparkSession, folder).path
    paths = archives.select(column(path_col).alias("path")).dropna().distinct()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in iter_rows(batches):
            try:
                path = _normalise(archive["path"], location, level)
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{archive['path']} is damaged: {error}") from error
            with open_file(f"{path}.idx") as sidecar:
                entries = (
                    {"path": path, **json.loads(line)}
                    for line in io.BufferedReader(sidecar, SLICE_SIZE)
                )
                yield from _to_record_batches(entries, _INDEX_SCHEMA)

    partitioned_paths = paths.repartition(max(paths.count(), 1))
    partitioned_paths.mapInArrow(
        normalise_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{location}/index")
    return read_index(archives.sparkSession, location)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `normalise_archives` wrote to a folder."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index: DataFrame, split_bytes: int = 16 * 1024**2) -> DataFrame:
    """Read the record referenced by each index row. Filter the index first to read a subset.

    Returns `record_id`, `record_type`, `url`, `date`, `page_id`, `refers_to`, `payload_bytes`,
    `payload_digest` (base32 SHA-1) and `payload`. A revisit record has no payload, but reports the
    size and digest of the original. Missing fields are null.
    """
    byte_ranges = index.select("path", "offset", "length")

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, entries in groupby(iter_rows(batches, 1024), itemgetter("path")):
            with open_file(path) as file:
                reader = io.BufferedReader(file, SLICE_SIZE)
                for entry in entries:
                    reader.seek(entry["offset"])
                    record_bytes = zlib.decompress(
                        reader.read(entry["length"]), _GZIP_FRAMING
                    )
                    _, fields, chunks = next(split_records(io.BytesIO(record_bytes)))
                    yield parse_record(fields, io.BytesIO(b"".join(chunks)))

    num_partitions = estimate_num_partitions(byte_ranges, col("length"), split_bytes)
    sorted_ranges = byte_ranges.repartitionByRange(
        num_partitions, "path", "offset"
    ).sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(
        lambda batches: _to_record_batches(fetch_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _normalise(source: str, folder: str, level: int) -> str:
    """Rewrite one archive and return its new location. The sidecar index is published before the archive."""
    with open_file(source) as file, AtomicFile(folder) as archive, AtomicFile(
        folder
    ) as sidecar:
        decompressed = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            else file
        )
        file.seek(0)
        for header, fields, chunks in split_records(
            io.BufferedReader(decompressed, SLICE_SIZE)
        ):
            offset, compressor = archive.size, zlib.compressobj(
                level, wbits=_GZIP_FRAMING
            )
            for chunk in chain([header], chunks):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.compress(RECORD_END) + compressor.flush())
            metadata = dict(
                zip(
                    _COMMON_FIELDS,
                    map(fields.get, ("warc-record-id", "warc-type", "warc-target-uri")),
                )
            )
            sidecar.write(
                json.dumps(
                    {"offset": offset, "length": archive.size - offset, **metadata}
                ).encode()
                + b"\n"
            )
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        filename = f"{stem}-{archive.checksum}.warc.gz"
        sidecar.publish(f"{filename}.idx")
        return f"{folder}/{archive.publish(filename)}"


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch_rows, batch_bytes = [], 0
    for row in rows:
        batch_rows.append(row)
        batch_bytes += len(row.get("payload") or b"") + _ROW_OVERHEAD
        if batch_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(batch_rows, schema)
            batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
