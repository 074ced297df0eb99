"""Tests for the fixity audit, using synthetic, deliberately corrupted WARC archives."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from longshore.llm.fixity import (
    MerkleTrees,
    audit_replica,
    build_trees,
    list_warc_files,
)
from longshore.llm.warc import read_records
from tests.comparison import collect_sorted_rows


def record(number, block=None):
    block = (
        random.Random(number).randbytes(300).hex().encode() if block is None else block
    )
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{number:03d}>\r\n"
        f"WARC-Target-URI: https://example.org/{number:03d}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def zipped(data):
    return gzip.compress(data, mtime=0)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def build_test_trees(spark, archive_dir, files):
    archive_dir.mkdir()
    for name, records in files.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return build_trees(
        list_warc_files(spark, str(archive_dir)),
        f"{archive_dir}-trees",
        range_bits=(14, 11),
    )


@pytest.mark.parametrize("pack", [bytes, zipped])
def test_readable_and_corrupt_records_cover_every_byte(pack):
    large_block = random.Random(0).randbytes(9_000_000)
    chunks = [
        (pack(record(1, b"")), True),
        (pack(record(2, record(9))), True),
        (flip_bit(pack(record(3)), 1), False),
        (pack(record(4, large_block)), True),
        (b"debris WARC/1.1\r\n\r\n", False),
        (pack(record(5)), True),
        (pack(record(6))[:-5], False),
    ]
    entries = read_records(pa.BufferReader(b"".join(data for data, _ in chunks)))
    assert [
        (entry["length"], entry["digest"], entry["readable"]) for entry in entries
    ] == [
        (len(data), hashlib.sha256(data).digest(), readable)
        for data, readable in chunks
    ]


@pytest.mark.parametrize("split_bytes", [1000, 4099])
def test_split_reads_match_whole_file_read(spark, tmp_path, split_bytes):
    nested_record = record(50, b"".join(record(number) for number in range(51, 54)))
    chunks = [
        b"debris",
        *map(record, range(4)),
        nested_record,
        b"x" * 2500,
        *map(record, range(4, 20)),
    ]
    files = {
        "plain.warc": b"".join(chunks)[:-9],
        "packed.warc.gz": flip_bit(b"".join(map(zipped, chunks[1:])), 4100),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    files_df = list_warc_files(spark, str(tmp_path))
    trees = build_trees(files_df, str(tmp_path / "trees"), split_bytes=split_bytes)
    assert sorted(map(tuple, trees.records.collect())) == sorted(
        (name, *entry.values())
        for name, data in files.items()
        for entry in read_records(pa.BufferReader(data))
    )


def test_audit_locates_every_corruption_type(spark, tmp_path):
    records = [record(number) for number in range(100)]
    compressed = [zipped(data) for data in records]
    record_size = len(records[0])
    original_files = {
        "in a folder/same.warc.gz": compressed,
        "payload.warc": records,
        "member.warc.gz": compressed,
        "gap.warc": records,
        "cut.warc": records,
        "twice.warc": [records[0], records[0]],
        "lost.warc": records[:1],
        "empty.warc": [],
    }
    replica_files = original_files | {
        "payload.warc": [*records[:70], flip_bit(records[70], 400), *records[71:]],
        "member.warc.gz": [
            compressed[0],
            flip_bit(compressed[1], 200),
            *compressed[2:],
        ],
        "gap.warc": records[:97] + records[98:],
        "cut.warc": [*records[:98], records[98][:50]],
        "twice.warc": records[:1],
        "lost.warc": [],
        "new.warc": records[5:6],
    }
    original_trees = build_test_trees(spark, tmp_path / "a", original_files)
    replica_trees = build_test_trees(spark, tmp_path / "b", replica_files)
    report_df = audit_replica(original_trees, replica_trees)
    assert collect_sorted_rows(
        report_df.select("file", "offset", "status", "record_id")
    ) == [
        ("cut.warc", 98 * record_size, "unreadable", "<urn:test:098>"),
        ("cut.warc", 99 * record_size, "missing", "<urn:test:099>"),
        ("gap.warc", 97 * record_size, "missing", "<urn:test:097>"),
        ("gap.warc", 98 * record_size, "moved", "<urn:test:098>"),
        ("gap.warc", 99 * record_size, "moved", "<urn:test:099>"),
        ("in a folder/same.warc.gz", 0, "intact", None),
        ("lost.warc", 0, "missing", "<urn:test:000>"),
        ("member.warc.gz", len(compressed[0]), "unreadable", "<urn:test:001>"),
        ("new.warc", 0, "unexpected", "<urn:test:005>"),
        ("payload.warc", 70 * record_size, "altered", "<urn:test:070>"),
        ("twice.warc", record_size, "missing", "<urn:test:000>"),
    ]
    altered_row = report_df.filter("status = 'altered'").first()
    assert (
        altered_row.expected
        == hashlib.sha256(records[70]).hexdigest()
        != altered_row.found
    )

    # Records in subtrees with matching hashes are never compared, so filtering them out has no effect.
    pruned_df = replica_trees.records.filter(
        f"file != 'payload.warc' OR offset >> 11 = {70 * record_size >> 11}"
    )
    assert collect_sorted_rows(
        audit_replica(original_trees, MerkleTrees(pruned_df, replica_trees.levels))
    ) == collect_sorted_rows(report_df)


def test_handles_edge_case_and_empty_file_listings(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(record(1))
    uri = (tmp_path / "one.warc").as_uri()
    rows = [
        ("one", uri, "own"),
        ("one", uri, "own"),
        (None, uri, None),
        ("two", None, None),
    ]
    files_df = spark.createDataFrame(rows, "file string, uri string, digest string")
    trees = build_trees(files_df, str(tmp_path / "some"))
    empty_trees = build_trees(files_df.limit(0), str(tmp_path / "none"))
    assert collect_sorted_rows(
        audit_replica(trees, empty_trees).select("file", "status")
    ) == [("one", "missing")]
    assert audit_replica(empty_trees, empty_trees).count() == 0
    with pytest.raises(ValueError, match="different offset ranges"):
        audit_replica(trees, MerkleTrees(trees.records, {}))
