"""Read and write web captures as WARC 1.1 archives.

Output is deterministic. The same records and settings give byte-identical files on any cluster:

* Records are range-partitioned into shards and sorted by key. Shard boundaries are derived from
  key hashes and record sizes rather than Spark's random sampling.
* Each record is a separate gzip member, and a shard rolls over to a new file when the compressed
  size would exceed the limit. Ids, lengths and digests are derived from the content.
* A task writes each file under a temporary name and renames it on completion. A retried task
  produces the same files, so retries are idempotent.
* The manifest is committed last, by rename. Until then the archive is not visible to readers.

Tasks access the folder through PyArrow, which supports local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from castmart.llm.batches import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    to_record_batch,
    slice_batches,
)
from castmart.llm.constants import nested_literal
from castmart.operators.skew import LookupTable
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import pin, scratch_scope

MANIFEST_SCHEMA = "file_name string, n_records long, n_bytes long, sha256 string, first_key long, last_key long"
RECORD_SCHEMA = (
    "key long, record_id string, record_type string, target_uri string, date string, "
    "refers_to_id string, payload binary, file_name string"
)

_MANIFEST = "manifest"
_KEY_HEADER = "WARC-Source-Key"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for an archive.

    Shards target ``shard_bytes`` of payload, with at least ``min_shards`` if there are enough
    records. A file holds at most ``file_bytes`` after compression, unless one record is larger.
    Payloads of at least ``revisit_bytes`` are deduplicated.
    """

    shard_bytes: int = 2**29
    min_shards: int = 24
    file_bytes: int = 10**8
    revisit_bytes: int = 100
    content_type: str = "text/html; charset=utf-8"


def write_archive(
    captures: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per row and return the manifest, which has one row per file.

    ``captures`` has an integer ``key``, a ``target_uri``, a string or binary ``payload`` and an
    optional ``captured_at`` timestamp. Other columns are ignored. Among duplicate payloads, the one
    with the smallest key becomes a response record, and those with other keys become revisits of it.

    A null payload defaults to empty, a null URI to ``about:blank`` and a null timestamp to the Unix
    epoch. Null keys sort first, and duplicate rows are preserved. Empty input gives an archive with
    no files. A committed archive is never overwritten, but an incomplete write can be retried.
    """
    folder = Folder(captures.sparkSession, path)
    if (folder / _MANIFEST).exists():
        raise FileExistsError(f"{path} already holds an archive")

    with scratch_scope():
        records = _normalise_captures(captures)
        index = pin(records.withColumn("size", length("payload")).drop("payload"))
        # Find revisits on the narrow index and match them in the sort, so payloads shuffle once.
        revisits = _find_revisits(index, layout.revisit_bytes)
        boundaries = _compute_shard_boundaries(index, layout)
        record_window = Window.partitionBy("shard", "key", "digest")
        sorted_records = (
            records.unionByName(revisits, allowMissingColumns=True)
            .withColumn("shard", _shard_id(col("key"), boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .withColumn("original", F.max("original").over(record_window))
            .filter("payload IS NOT NULL")
            .sortWithinPartitions("shard", "key", "digest", "target_uri", "date")
        )
        write_partition = partial(
            _write_shards, folder.uri(), layout, ddl_to_arrow_schema(MANIFEST_SCHEMA)
        )
        temp_manifest = folder / f"{_MANIFEST}.{uuid.uuid4().hex}.open"
        sorted_records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
            temp_manifest.path
        )
    temp_manifest.rename_to(folder / _MANIFEST)
    return read_manifest(captures.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the files of a committed archive, with their sizes, digests and key ranges."""
    manifest = Folder(spark, path) / _MANIFEST
    if not manifest.exists():
        raise FileNotFoundError(f"{path} holds no finished archive")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest.path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the files in the manifest. Revisit records have a null ``payload``.

    Files are streamed. A digest mismatch or a missing record fails the job.
    """
    manifest = read_manifest(spark, path)
    read_partition = partial(
        _read_files, Folder(spark, path).uri(), ddl_to_arrow_schema(RECORD_SCHEMA)
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Replace the payload of each archive record with its size and SHA-256 digest.

    A revisit takes both from the response it references, plus that response's key as ``refers_to``.
    """
    payload_metadata = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    index = pin(records.withColumn("payload", payload_metadata))
    is_revisit = col("record_type") == "revisit"
    revisits = index.filter(is_revisit)
    responses = index.filter(~is_revisit)
    originals = (
        responses.selectExpr("record_id AS refers_to_id", "key AS refers_to", "payload")
        .join(revisits.select("refers_to_id").distinct(), "refers_to_id", "left_semi")
        .distinct()
    )
    resolved_revisits = LookupTable(originals, ["refers_to_id"]).attach(
        revisits.drop("payload")
    )
    all_records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_records.select("*", "payload.*").drop("payload")


def _normalise_captures(captures: DataFrame) -> DataFrame:
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    captured_at = col("captured_at") if "captured_at" in captures.columns else lit(None)
    return captures.select(
        col("key").cast("long"),
        coalesce(make_valid_utf8("target_uri"), lit("about:blank")).alias("target_uri"),
        coalesce(unix_seconds(captured_at.cast("timestamp")), lit(0)).alias("date"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the key and digest of each revisit, with the ``original`` record it references."""
    first_record = F.min(struct("key", "target_uri", "date")).alias("original")
    by_digest = index.filter(col("size") >= min_bytes).groupBy("digest")
    originals = by_digest.agg(first_record, count("*").alias("n")).filter("n > 1")
    duplicates = LookupTable(originals, ["digest"]).attach(
        index.select("key", "digest"), "inner"
    )
    return duplicates.filter("NOT key <=> original.key").drop("n")


def _compute_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> list[int]:
    """Return the start key of every shard except the first.

    Keys are sampled deterministically by hash, with probability proportional to record size.
    Only the sample is collected to the driver, a roughly constant number of keys per shard.
    """
    record_bytes = col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    n_shards = max(layout.min_shards, -(-total_bytes // layout.shard_bytes))
    stride = max(1, total_bytes // (n_shards * _SAMPLES_PER_SHARD))
    sample = index.filter(pmod(xxhash64("key"), lit(stride)) < record_bytes).select(
        "key"
    )
    keys = sample.dropna().distinct().toArrow()["key"].sort().to_numpy()
    return [int(chunk[0]) for chunk in np.array_split(keys, n_shards)[1:] if len(chunk)]


def _shard_id(key: Column, boundaries: list[int]) -> Column:
    """Return the shard id: the number of sorted ``boundaries`` <= ``key``, by binary search."""
    boundary_array = nested_literal(boundaries, "array<long>")
    strides = lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(boundary_array, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc),
    )


def _write_shards(
    uri: str, layout: ArchiveLayout, schema: pa.Schema, batches: Iterable
) -> Iterator:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    for name, members in groupby(
        _assign_records_to_files(rows, layout), key=itemgetter(0)
    ):
        yield to_record_batch(
            [[value] for value in _write_file(uri, name, members)], schema
        )


def _assign_records_to_files(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str, int | None, bytes]]:
    """Yield the file name, key and compressed bytes of each record."""
    for shard, shard_rows in groupby(rows, key=itemgetter("shard")):
        file_index = file_size = 0
        for row in shard_rows:
            member = gzip.compress(_serialise(row, layout.content_type), 6, mtime=0)
            if file_size and file_size + len(member) > layout.file_bytes:
                file_index, file_size = file_index + 1, 0
            file_size += len(member)
            yield f"shard-{shard:06}-{file_index:05}.warc.gz", row["key"], member


def _write_file(uri: str, name: str, members: Iterable[tuple]) -> tuple:
    """Write and commit one file, and return its manifest row."""
    fs, folder = _resolve_file_system(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/{name}.{uuid.uuid4().hex}.open"
    digest, keys = hashlib.sha256(), []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for _, key, member in members:
            stream.write(member)
            digest.update(member)
            keys.append(key)
        size = stream.tell()
    fs.move(temp_path, f"{folder}/{name}")
    return name, len(keys), size, digest.hexdigest(), keys[0], keys[-1]


def _serialise(row: dict, content_type: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    http_headers = {"Content-Type": content_type, "Content-Length": len(payload)}
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record_id, target_uri, date = _identity_headers(row, row["digest"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        _KEY_HEADER: row["key"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers |= zip(header_names, _identity_headers(original, row["digest"]))
    return _encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _identity_headers(record: dict, digest: str) -> tuple[str, str, str]:
    """Return a record's id, URI and date header values. Percent-encoding escapes line breaks."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{record['key']}/{digest}")
    date = pa.scalar(record["date"], pa.timestamp("s")).as_py().isoformat()
    return (
        f"<{record_id.urn}>",
        quote(record["target_uri"], _URI_SAFE_CHARS),
        f"{date}Z",
    )


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        name = entry["file_name"]
        n_remaining = entry["n_records"]
        with fs.open_input_stream(f"{folder}/{name}", None) as raw, gzip.open(
            raw
        ) as stream:
            for _, records in groupby(
                _parse_records(stream, name), lambda _: stream.tell() // SLICE_BYTES
            ):
                batch = to_record_batch(list(zip(*records)), schema)
                n_remaining -= len(batch)
                yield batch
        if n_remaining:
            raise ValueError(
                f"{name} does not hold the {entry['n_records']} records it should"
            )


def _parse_records(stream: BinaryIO, file_name: str) -> Iterator[tuple]:
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = (
            version.startswith(b"WARC/") and stream.read(4) == b"\r\n\r\n"
        )
        if not has_valid_framing or _digest(block) != headers.get("WARC-Block-Digest"):
            raise ValueError(f"{file_name} holds a damaged record")
        yield (
            int(headers[_KEY_HEADER]) if _KEY_HEADER in headers else None,
            headers["WARC-Record-ID"],
            headers["WARC-Type"],
            headers["WARC-Target-URI"],
            headers["WARC-Date"],
            headers.get("WARC-Refers-To"),
            (
                block.partition(b"\r\n\r\n")[2]
                if headers["WARC-Type"] == "response"
                else None
            ),
            file_name,
        )


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI.

    Hadoop URIs are unescaped and use ``s3a://`` where PyArrow expects ``s3://``.
    """
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), "/:@"))
