"""Split WARC files (ISO 28500) into records, tolerating corrupt data.

A record starts at a plain or gzip-compressed ``WARC/1.x`` header and ends at the next one. Unlike
following ``Content-Length``, this does not depend on earlier bytes. A file can therefore be scanned in
parallel byte ranges, corruption stays local, and every byte belongs to exactly one record.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import batched, chain, pairwise, takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.llm.binary_files import open_input, qualify_path
from ticklane.llm.frames import with_struct_fields
from ticklane.settings import shuffle_partitions
from ticklane.sources.files import escape_glob

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_PEEK_BYTES = 2_048
_MAX_HEADER_BYTES = 65_536
_RECORD_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
    }
)


def scan_records(
    spark: SparkSession, directory: str, range_bytes: int = 128 << 20
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under a directory.

    Each row has the file's ``location``, its relative path ``file``, and the ``offset``, ``length``
    and SHA-256 ``digest`` of the record as stored. An empty file has no records, and any bytes before
    a file's first header count as one record. Records are read in chunks, so they can be any length.
    """
    root = qualify_path(spark, directory)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = reader.load(escape_glob(root)).filter(F.col("length") > 0)
    range_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ).alias("start")

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location, start in zip(
                batch["path"].to_pylist(), batch["start"].to_pylist()
            ):
                for records in batched(
                    _hash_records(location, start, start + range_bytes), 10_000
                ):
                    path_columns = [
                        [path] * len(records)
                        for path in (location, location[len(root) + 1 :])
                    ]
                    yield pa.record_batch(
                        [*path_columns, *zip(*records)], _RECORD_SCHEMA
                    )

    ranges_df = files_df.select("path", range_starts).repartition(
        shuffle_partitions(spark), "path", "start"
    )
    return ranges_df.mapInArrow(
        scan_ranges,
        "location string, file string, offset long, length long, digest string",
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Re-read scanned records and add ``record_id``, ``target_uri`` and ``is_intact``.

    A record is intact if it decompresses, has its declared length, and matches its block digest, if
    present. Unreadable headers are null, and all three columns are null if ``location`` is missing.
    """

    def inspect_batch(
        locations: pa.Array, offsets: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        spans = zip(locations.to_pylist(), offsets.to_pylist(), lengths.to_pylist())
        result_type = pa.struct(
            {
                "record_id": pa.string(),
                "target_uri": pa.string(),
                "is_intact": pa.bool_(),
            }
        )
        return pa.array(
            [
                _inspect_record(*span) if span[0] else (None, None, None)
                for span in spans
            ],
            result_type,
        )

    inspect_udf = F.arrow_udf(
        inspect_batch,
        "struct<record_id: string, target_uri: string, is_intact: boolean>",
    )
    return with_struct_fields(records, inspect_udf("location", "offset", "length"))


def _hash_records(
    location: str, start: int, end: int
) -> Iterator[tuple[int, int, str]]:
    """Yield (offset, length, digest) for each record starting in a byte range. The last may extend past ``end``."""
    with open_input(location) as file:
        header_offsets = _find_header_offsets(
            file, max(start, 1), location.endswith(".gz")
        )
        boundaries = chain([0] if start == 0 else [], header_offsets, [file.size()])
        for offset, next_offset in takewhile(
            lambda span: span[0] < end, pairwise(boundaries)
        ):
            digest = hashlib.sha256()
            for chunk_offset in range(offset, next_offset, _READ_BYTES):
                digest.update(
                    file.read_at(
                        min(_READ_BYTES, next_offset - chunk_offset), chunk_offset
                    )
                )
            yield offset, next_offset - offset, digest.hexdigest()


def _find_header_offsets(
    file: pa.NativeFile, start: int, is_gzipped: bool
) -> Iterator[int]:
    prefix, marker = (b"", _GZIP_MAGIC) if is_gzipped else (b"\n", _VERSION)
    pattern = re.compile(re.escape(prefix + marker))
    for chunk_offset in range(start - len(prefix), file.size(), _READ_BYTES):
        chunk = file.read_at(_READ_BYTES + _PEEK_BYTES, chunk_offset)
        for match_offset in (
            match.start()
            for match in pattern.finditer(chunk)
            if match.start() < _READ_BYTES
        ):
            if not is_gzipped or _is_gzipped_warc_header(
                chunk[match_offset : match_offset + _PEEK_BYTES]
            ):
                yield chunk_offset + match_offset + len(prefix)


def _is_gzipped_warc_header(data: bytes) -> bool:
    try:
        return zlib.decompressobj(wbits=31).decompress(data, len(_VERSION)) == _VERSION
    except zlib.error:
        return False


def _inspect_record(
    location: str, offset: int, length: int
) -> tuple[str | None, str | None, bool]:
    headers: dict[str, str] = {}
    with open_input(location) as file:
        stream = file.get_stream(offset, length)
        stream = (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if location.endswith(".gz")
            else stream
        )
        try:
            header_bytes, _, block_prefix = stream.read(_MAX_HEADER_BYTES).partition(
                _BLANK_LINE
            )
            lines = (
                line.partition(":")
                for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
            )
            headers = {name.lower(): value.strip() for name, _, value in lines}
            is_intact = header_bytes.startswith(_VERSION) and _is_valid_block(
                headers, block_prefix, stream
            )
        except (gzip.BadGzipFile, EOFError, zlib.error):
            is_intact = False
    return headers.get("warc-record-id"), headers.get("warc-target-uri"), is_intact


def _is_valid_block(
    headers: dict[str, str], block_prefix: bytes, stream: BinaryIO
) -> bool:
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return False
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if can_verify else "sha1")
    remaining = int(headers["content-length"])
    trailer = b""
    for chunk in chain([block_prefix], iter(lambda: stream.read(_READ_BYTES), b"")):
        digest.update(chunk[:remaining])
        trailer = (trailer + chunk[remaining:])[: len(_BLANK_LINE) + 1]
        remaining = max(remaining - len(chunk), 0)
    encoded_digests = (
        digest.hexdigest(),
        base64.b32encode(digest.digest()).decode().lower().rstrip("="),
    )
    return trailer == _BLANK_LINE and (
        not can_verify or expected_digest.rstrip("=") in encoded_digests
    )
