"""Exact round-trip tests for Simple-8b encoding, the cached tokenizer and token files."""

import functools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from longshore.llm import simple8b, token_files, tokenizing
from longshore.llm.jobs import TOKENIZER_FILE, token_file_export
from longshore.llm.token_files import read_token_files, write_token_files
from longshore.llm.token_shard import ShardReader
from longshore.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def encoders(name=TOKENIZER_FILE):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    return tokenizing.TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=TOKENIZER_FILE):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_encodes(encoder, texts, name=TOKENIZER_FILE):
    ids, end_offsets = encoder.encode([text.encode() for text in texts])
    actual = [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])]
    assert actual == [reference_token_ids(text, name) for text in texts]


VARIABLE_WIDTH_INTEGERS = st.integers(0, 64).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


@given(st.lists(st.tuples(VARIABLE_WIDTH_INTEGERS, st.integers(1, 300)), max_size=12))
@settings(deadline=None)
def test_simple8b_round_trips_full_array_and_each_block(runs):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint64
    )
    words, block_word_counts = simple8b.encode(values)
    assert simple8b.decode(words).tolist() == values.tolist()
    for block_index, block_words in enumerate(
        np.split(words, np.cumsum(block_word_counts)[:-1])
    ):
        expected = values[block_index * simple8b.BLOCK_SIZE :][: simple8b.BLOCK_SIZE]
        assert simple8b.decode(block_words).tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("values", "words"),
    [
        ([0] * 240, [0]),
        ([1] * 60, [0x2FFF_FFFF_FFFF_FFFF]),
        ([1, 2, 3, 4, 0xFFF], [0xBFFF_0040_0300_2001]),
        ([1, 2, 50256, 7], [0xD0C4_5000_0020_0001, 0xF000_0000_0000_0007]),
        ([2**64 - 2], [0xF, 0xFFFF_FFFF_FFFF_FFFE]),
    ],
)
def test_simple8b_uses_densest_selector_and_escapes_wide_values(values, words):
    assert simple8b.encode(np.array(values, np.uint64))[0].tolist() == words


WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0 　"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"abZ9.,'\x00éß×я中😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TRICKY_TEXT = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "long" * 9])).map("".join)


@given(st.lists(TRICKY_TEXT | st.text(), min_size=1))
@settings(deadline=None, max_examples=300)
def test_cached_encoder_matches_reference_tokenizer(texts):
    assert_encodes(encoders()[0], texts)


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 2000)
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 4)
    encoder = tokenizing.TextEncoder(Path(tokenizer_path()).read_text("utf-8"))
    for seed in range(20):
        assert_encodes(encoder, [prose(seed % 7), "", prose(0, 10 + seed % 2 * 400)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    assert_encodes(encoders(name)[0], ["It's  a Test.", "", "élan\nvital"], name)


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    write_token_files(
        make_edge_case_documents(spark), str(tmp_path), tokenizer_path(), end_id=50256
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, -7, 1, 1, 2, 3, 4, 5, 6, 6]
    assert sorted(row.ids for row in rows) == sorted(
        [*reference_token_ids(r[1]), 50256] for r in EDGE_CASE_ROWS
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_shards_from_multiple_tasks_form_contiguous_stream(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    texts = [prose(seed, 30 + seed) for seed in range(120)]
    docs = (
        make_numbered_documents(spark, texts)
        .selectExpr("*", "-doc_id AS rank")
        .repartition(3)
    )
    write_token_files(
        docs, str(tmp_path), tokenizer_path(), order_by=["rank"], shard_tokens=1000
    )
    files = sorted(tmp_path.glob("*.s8b"))
    assert len(files) > 8
    # An orphan file from a failed task attempt is not in the manifest and must be ignored.
    (tmp_path / "tokens-000000-0000-lost.s8b").write_bytes(files[0].read_bytes())
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in rows] == [
        [*reference_token_ids(text), 0] for text in reversed(texts)
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    stream = [token_id for row in rows for token_id in row.ids]
    assert (
        ShardReader(pa.memory_map(str(files[0]))).ids(500, 530).tolist()
        == stream[500:530]
    )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(files[0].read_bytes()[:-8]))
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_path())


def test_preserves_input_order_regardless_of_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.openCostInBytes", "1")
    setting("spark.sql.files.minPartitionNum", "1")
    doc_ids = [i * 37 % 200 for i in range(200)]
    (tmp_path / "docs").mkdir()
    for part, (start, end) in enumerate([(0, 3), (3, 150), (150, 151), (151, 200)]):
        data = {
            "doc_id": doc_ids[start:end],
            "text": list(map(prose, doc_ids[start:end])),
        }
        pq.write_table(
            pa.table(data), tmp_path / "docs" / f"part-{part}.parquet", row_group_size=9
        )
    for split_bytes in ("8k", "1m"):
        setting("spark.sql.files.maxPartitionBytes", split_bytes)
        docs = spark.read.parquet(str(tmp_path / "docs"))
        output_dir = str(tmp_path / split_bytes)
        write_token_files(docs, output_dir, tokenizer_path(), order_by=())
        rows = (
            read_token_files(spark, output_dir)
            .orderBy("start")
            .select("doc_id", "ids")
            .collect()
        )
        assert rows == [
            (doc_id, [*reference_token_ids(prose(doc_id)), 0]) for doc_id in doc_ids
        ]


def test_preserves_partition_order_of_joined_rows(spark, data_dir, tmp_path):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    joined_df = docs.join(labels, "doc_id").orderBy(docs["doc_id"].desc())
    write_token_files(joined_df, str(tmp_path), tokenizer_path(), order_by=())
    tokens_df = read_token_files(spark, str(tmp_path)).orderBy("start")
    assert tokens_df.select("doc_id").collect() == joined_df.select("doc_id").collect()


def test_task_retries_do_not_lose_or_duplicate_rows(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    original_write_shards = token_files._write_shards

    def fail_first_attempt(*args, **kwargs):
        for shard in original_write_shards(*args, **kwargs):
            yield shard
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

    monkeypatch.setattr(token_files, "_write_shards", fail_first_attempt)
    texts = [prose(seed) for seed in range(40)]
    write_token_files(
        make_numbered_documents(spark, texts),
        str(tmp_path),
        tokenizer_path(),
        shard_tokens=500,
    )
    n_manifest_entries = spark.read.parquet(
        str(tmp_path / token_files.MANIFEST)
    ).count()
    assert len(list(tmp_path.glob("*.s8b"))) > n_manifest_entries
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in rows] == [
        [*reference_token_ids(text), 0] for text in texts
    ]


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_token_files(
        make_numbered_documents(spark, []), str(tmp_path), tokenizer_path()
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("*.s8b"))


def test_token_file_export_matches_reference_tokenizer(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_sorted_rows(token_file_export(spark, data_dir)) == expected
