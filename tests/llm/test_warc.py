"""Tests for WARC I/O. URLs and pages are synthetic; some archives are intentionally corrupted."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from castmart.llm import warc
from tests.llm.corpus import TextGenerator
from tests.support import assert_same_rows

CAPTURE_SCHEMA = "key long, target_uri string, payload string"
SMALL_LAYOUT = warc.ArchiveLayout(shard_bytes=50_000, min_shards=1, file_bytes=8_000)


@pytest.fixture(scope="module")
def captures():
    """Generate captures, a third of which share the same payload."""
    generator = TextGenerator()
    duplicate_page = generator.text(100)
    pages = [
        duplicate_page if key % 3 == 1 else generator.text(30, 200)
        for key in range(300)
    ]
    return [(key, f"http://site.test/{key}", page) for key, page in enumerate(pages)]


def read_archive_files(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_files_are_sorted_rolled_over_and_listed_in_manifest(
    spark, frame, captures, tmp_path
):
    archive_dir = tmp_path / "an archive%20"
    manifest = sorted(
        warc.write_archive(
            frame(CAPTURE_SCHEMA, captures), str(archive_dir), SMALL_LAYOUT
        ).collect()
    )
    files = read_archive_files(archive_dir)
    expected_entries = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert [
        (row.file_name, row.n_bytes, row.sha256) for row in manifest
    ] == expected_entries
    assert 1 < len({name[:12] for name in files}) < len(files)
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert [
        key for row in manifest for key in range(row.first_key, row.last_key + 1)
    ] == [key for key, _, _ in captures]

    result = warc.read_archive(spark, str(archive_dir)).selectExpr(
        "key", "target_uri", "string(payload)"
    )
    is_stored = [key % 3 != 1 or key == 1 for key, _, _ in captures]
    assert_same_rows(
        result, [(k, uri, page if is_stored[k] else None) for k, uri, page in captures]
    )


def test_output_is_byte_identical_after_repartition_and_task_retries(
    frame, captures, tmp_path, monkeypatch
):
    def fail_first_attempt(row, content_type, serialise=warc._serialise):
        if row["key"] % 40 == 39 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return serialise(row, content_type)

    warc.write_archive(
        frame(CAPTURE_SCHEMA, captures), str(tmp_path / "calm"), SMALL_LAYOUT
    )
    monkeypatch.setattr(warc, "_serialise", fail_first_attempt)
    shuffled_df = frame(CAPTURE_SCHEMA, captures[::-1]).repartition(5)
    warc.write_archive(shuffled_df, str(tmp_path / "rough"), SMALL_LAYOUT)
    assert list((tmp_path / "rough").glob("*.open"))
    assert read_archive_files(tmp_path / "rough") == read_archive_files(
        tmp_path / "calm"
    )


def test_record_conforms_to_warc_spec(frame, tmp_path):
    row = (
        5,
        "http://site.test/a b\r\nX: é",
        b"\xff\0",
        datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
    )
    schema = "key int, target_uri string, payload binary, captured_at timestamp"
    warc.write_archive(frame(schema, [row]), str(tmp_path))
    (content,) = read_archive_files(tmp_path).values()
    header_bytes, _, body = gzip.decompress(content).partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ") for line in lines)
    block = body.removesuffix(b"\r\n\r\n")
    assert version == "WARC/1.1" and block.endswith(b"Content-Length: 2\r\n\r\n\xff\0")
    assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert headers["WARC-Target-URI"] == "http://site.test/a%20b%0D%0AX:%20%C3%A9"
    assert headers["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
    assert int(headers["Content-Length"]) == len(block) == len(body) - 4


def test_handles_nulls_duplicates_large_payloads_and_column_collisions(
    spark, frame, tmp_path, as_if_large
):
    large_page = "é" * 3_000_000
    sha256_hex = lambda text: hashlib.sha256(text.encode()).hexdigest()
    pages = [
        (None, None),
        (1, large_page),
        (1, large_page),
        (2, large_page),
        (2, large_page),
        (3, ""),
    ]
    df = frame(
        f"{CAPTURE_SCHEMA}, digest int", [(key, None, page, 0) for key, page in pages]
    )
    warc.write_archive(df, str(tmp_path), SMALL_LAYOUT)
    index = warc.build_payload_index(warc.read_archive(spark, str(tmp_path)))
    expected = [(key, 0, sha256_hex(""), None) for key in (None, 3)]
    expected += [
        (1, 6_000_000, sha256_hex(large_page), None),
        (2, 6_000_000, sha256_hex(large_page), 1),
    ] * 2
    assert_same_rows(
        index.select("key", "payload_bytes", "payload_digest", "refers_to"), expected
    )


def test_read_rejects_incomplete_or_corrupt_archives(spark, frame, tmp_path):
    df = frame(CAPTURE_SCHEMA, [(1, "http://site.test/", "hello")])
    with pytest.raises(FileNotFoundError, match="no finished archive"):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(df, str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_archive(df, str(tmp_path))

    (file,) = tmp_path.glob("*.warc.gz")
    corrupted = gzip.compress(
        gzip.decompress(file.read_bytes()).replace(b"hello", b"hullo")
    )
    for content, expected_error in (
        (corrupted, "damaged record"),
        (b"", "does not hold the 1 records"),
    ):
        file.write_bytes(content)
        with pytest.raises(Exception, match=expected_error):
            warc.read_archive(spark, str(tmp_path)).collect()
