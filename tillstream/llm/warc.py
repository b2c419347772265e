"""Read and write WARC files (ISO 28500), with each record compressed as a separate gzip member.

Tasks stream each file one record at a time, so files can be any size. Files are opened through
Arrow's file systems, so folders must be on shared POSIX storage, HDFS or an object store.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.corpus import limit_arrow_batch_size
from tillstream.session import materialize
from tillstream.sources import folders

SUFFIX = ".warc.gz"
_GZIP, _GZIP_MAGIC = 31, b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8192
_PRINTABLE = "".join(map(chr, range(33, 127)))
_LOCATION_FIELDS = [
    ("archive", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), *_LOCATION_FIELDS]
)
_EXTENT_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("sha256", pa.binary()),
        ("sound", pa.bool_()),
        ("url", pa.string()),
        ("block", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame, folder: str, date: str, compression: int = 1
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new folder, one WARC file per partition.

    Returns each page's ``archive``, ``offset`` and ``length``. ``date`` is the capture timestamp, such
    as ``2024-06-19T00:00:00Z``. Every row is written, including duplicates, with nulls as empty
    values. Empty input writes no files. Each file is written to a temporary path and renamed once
    complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if folders.find(spark, folder, f"*{SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    folders.create(spark, folder)
    df = limit_arrow_batch_size(pages).select(
        col("page_id").cast("long"), "url", col("html").cast("binary")
    )
    write_partition = partial(
        _write, folders.qualify_path(spark, folder), date, compression
    )
    return materialize(df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every archive in a folder, partitioned by file size."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    ).select("path")


def read_extents(spark: SparkSession, folder: str, blocks: bool = False) -> DataFrame:
    """Read a folder's archives as extents (``archive``, ``offset``, ``length``, ``sha256``) covering every byte.

    An extent is either a valid record (``sound``), with its ``url`` and optionally its content ``block``,
    or a corrupt byte range ending at the next readable record. Empty files produce no rows.
    """
    root = unquote(urlsplit(folders.qualify_path(spark, folder)).path)
    return list_archives(spark, folder).mapInArrow(
        partial(_read, root, blocks), from_arrow_schema(_EXTENT_SCHEMA)
    )


def _write(
    folder: str, date: str, compression: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = (batch for batch in batches if len(batch))
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(folder)
    archive = f"part-{TaskContext.get().partitionId():05d}{SUFFIX}"
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in chain([first_batch], batches):
            locations = []
            for url, html in zip(batch["url"].to_pylist(), batch["html"]):
                offset = stream.tell()
                record = _record(
                    f"{archive}#{offset}", url or "", html.as_py() or b"", date
                )
                locations.append(
                    (
                        archive,
                        offset,
                        stream.write(zlib.compress(record, compression, _GZIP)),
                    )
                )
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *map(list, zip(*locations))],
                schema=_INDEX_SCHEMA,
            )
    fs.move(temp_path, f"{root}/{archive}")


def _record(place: str, url: str, block: bytes, date: str) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest} {place}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, _PRINTABLE)}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


@dataclass(frozen=True)
class _Extent:
    offset: int
    length: int
    sha256: bytes
    sound: bool = False
    url: str | None = None
    block: bytes | None = None


def _read(
    root: str, blocks: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = FileSystem.from_uri(quote(uri, ":/@"))
        constant_fields = {"archive": uri.partition(f"{root}/")[2]} | (
            {} if blocks else {"block": None}
        )
        with fs.open_input_file(path) as stream:
            rows = (vars(extent) | constant_fields for extent in _iter_extents(stream))
            yield from (
                pa.RecordBatch.from_pylist(list(row_batch), _EXTENT_SCHEMA)
                for row_batch in batched(rows, 256)
            )


def _iter_extents(stream: pa.NativeFile) -> Iterator[_Extent]:
    offset, size = 0, stream.size()
    while offset < size:
        extent = _read_record(stream, offset) or _read_corrupt_extent(stream, offset)
        yield extent
        offset += extent.length


def _read_record(stream: pa.NativeFile, offset: int) -> _Extent | None:
    """Read the record at ``offset``, or return None if its gzip checksum, header or content length is invalid."""
    decompressor = zlib.decompressobj(_GZIP)
    digest = hashlib.sha256()
    parts = []
    length = 0
    while not decompressor.eof and (
        raw := stream.read_at(_READ_BYTES, offset + length)
    ):
        try:
            parts.append(decompressor.decompress(raw))
        except zlib.error:
            return None
        consumed = raw[: len(raw) - len(decompressor.unused_data)]
        digest.update(consumed)
        length += len(consumed)

    header, _, body = b"".join(parts).partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(_BLANK_LINE)
    if (
        decompressor.eof
        and version.startswith("WARC/")
        and fields.get("content-length") == str(len(block))
    ):
        return _Extent(
            offset, length, digest.digest(), True, fields.get("warc-target-uri"), block
        )
    return None


def _read_corrupt_extent(stream: pa.NativeFile, offset: int) -> _Extent:
    """Return the corrupt extent from ``offset`` to the next valid record or the end of the file."""
    digest, end = hashlib.sha256(), offset
    while raw := stream.read_at(_READ_BYTES + len(_GZIP_MAGIC) - 1, end):
        magic_offset = raw.find(_GZIP_MAGIC)
        while magic_offset >= 0 and not _read_record(stream, end + magic_offset):
            magic_offset = raw.find(_GZIP_MAGIC, magic_offset + 1)
        corrupt_bytes = raw[: magic_offset if magic_offset >= 0 else _READ_BYTES]
        digest.update(corrupt_bytes)
        end += len(corrupt_bytes)
        if magic_offset >= 0:
            break
    return _Extent(offset, end - offset, digest.digest())
