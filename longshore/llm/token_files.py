"""Store a corpus as one ordered stream of token ids, in binary shards written in parallel."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshore.files import SharedPath, work_folder
from longshore.frames import materialize
from longshore.llm.batches import limit_arrow_batch_size, iter_text_chunks
from longshore.llm.documents import text_or_empty
from longshore.llm.token_shard import ShardReader, ShardWriter
from longshore.llm.tokenizing import TextEncoder
from longshore.operators.skew import sum_of, with_preceding_aggregates
from longshore.task_io import Storage

MANIFEST = "manifest"

_SHARDS = "run string, number long, file string, n_documents long, n_tokens long"
_MOST_SHARD_DOCUMENTS = 1 << 20
_IDS_PER_READ = 1 << 19

# A batch of documents, their concatenated token ids, and each document's end offset.
_EncodedChunk = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    order_by: Sequence[str] = ("doc_id",),
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids in the given order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file; no special tokens are added. Texts are
    shuffled once, to range-partition them by ``order_by``. An empty ``order_by`` skips the shuffle
    and preserves input order: by file name where available, otherwise by partition.

    Each task streams its rows into shards of up to about ``shard_tokens`` ids (see
    ``token_shard``), with file names unique to the task attempt. The Parquet table ``manifest`` is
    written last and lists each file with its ``start`` offset in the stream. Files from failed
    attempts are never listed. Raises ``FileExistsError`` if the folder already has a manifest.

    Null or empty text produces only ``end_id``. Null document ids are retained and sort first.
    Rows are not deduplicated, and sort ties are broken by a hash of the text. Empty input produces
    an empty manifest. Other input columns are ignored.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} holds token files already")
    target.make_folder()
    limit_arrow_batch_size(spark)
    rows = (
        _build_sorted_runs(docs, order_by) if order_by else _build_file_order_runs(docs)
    )
    tokenizer = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_file).read_text("utf-8")}
    )
    encode = partial(_encode_batches, tokenizer=tokenizer, end_id=end_id)
    write = partial(
        _write_shards, storage=Storage.of(spark), uri=target.uri, most=shard_tokens
    )
    shards = rows.mapInArrow(lambda batches: write(encode(batches)), _SHARDS)
    with work_folder(spark, "token-shards") as temp_dir:
        shards = shards.withColumns(
            {"stream": F.lit(0), "place": F.struct("run", "number")}
        )
        shards, token_sum = materialize(shards, temp_dir / "shards"), sum_of(
            F.col("n_tokens")
        )
        shard_offsets = with_preceding_aggregates(
            shards, ["stream"], "place", F.col("run"), start=token_sum
        )
        manifest = shard_offsets.select("file", "start", "n_tokens", "n_documents")
        manifest.write.parquet(str(target / MANIFEST))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    source = SharedPath(spark, folder)
    manifest = spark.read.parquet(str(source / MANIFEST))
    ids_type = "binary" if as_bytes else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(
            _read_shards, storage=Storage.of(spark), uri=source.uri, as_bytes=as_bytes
        ),
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def _build_sorted_runs(docs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sort_keys = {f"order_{i}": F.col(name) for i, name in enumerate(order_by)}
    sort_keys["tie_break"] = F.xxhash64(text_or_empty())
    rows = docs.select(
        "doc_id",
        "text",
        *(value.alias(name) for name, value in sort_keys.items()),
        # Spread duplicate rows across partitions to avoid skew; their relative order is irrelevant.
        F.spark_partition_id().alias("origin"),
    )
    return _assign_run_ids(
        rows.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(*sort_keys),
        F.lit(""),
    )


def _build_file_order_runs(docs: DataFrame) -> DataFrame:
    """Create one run per file split, since Spark assigns splits to tasks by size."""
    split = F.concat_ws(" ", F.input_file_name(), _zero_pad(F.input_file_block_start()))
    try:
        return _assign_run_ids(docs, split)
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return _assign_run_ids(docs, F.lit(""))


def _assign_run_ids(docs: DataFrame, split: Column) -> DataFrame:
    """Give each ordered sequence of rows in a task a ``run`` id that sorts in stream order."""
    run_id = F.concat(split, _zero_pad(F.spark_partition_id())).alias("run")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text"), run_id)


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 19, "0")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[_EncodedChunk]:
    """Tokenize batches into chunks that never cross a run boundary."""
    for batch in batches:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        if "encoder" not in tokenizer.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer.value["encoder"] = TextEncoder(tokenizer.value["json"])
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
        ):
            run = batch[start:end]
            for rows, texts in iter_text_chunks(run["text"]):
                ids, ends = tokenizer.value["encoder"].encode(texts)
                yield run[rows], np.insert(ids, ends, end_id), ends + np.arange(
                    1, len(ends) + 1
                )


def _write_shards(
    chunks: Iterator[_EncodedChunk], storage: Storage, uri: str, most: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = storage.open(uri)
    partition_id = TaskContext.get().partitionId()
    for run_id, run_chunks in groupby(chunks, lambda chunk: chunk[0]["run"][0].as_py()):
        for shard_index, first_chunk in enumerate(run_chunks):
            file_name = f"tokens-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.s8b"
            with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
                shard = ShardWriter(stream)
                for rows, ids, ends in chain([first_chunk], run_chunks):
                    shard.append(rows["doc_id"], ids, ends)
                    if (
                        shard.n_tokens >= most
                        or shard.n_documents >= _MOST_SHARD_DOCUMENTS
                    ):
                        break
                shard.finish()
            counts = {"n_documents": [shard.n_documents], "n_tokens": [shard.n_tokens]}
            yield pa.record_batch(
                {
                    "run": [run_id],
                    "number": [shard_index],
                    "file": [file_name],
                    **counts,
                }
            )


def _read_shards(
    batches: Iterator[pa.RecordBatch], storage: Storage, uri: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    file_system, folder = storage.open(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            shard = ShardReader(file)
            _, batch_starts = np.unique(
                shard.bounds[:-1] // _IDS_PER_READ, return_index=True
            )
            for start, end in pairwise([*batch_starts, len(shard.doc_ids)]):
                bounds = shard.bounds[start : end + 1]
                ids = shard.ids(bounds[0], bounds[-1])
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:end],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": _split_ids(
                            ids, (bounds - bounds[0]).astype(np.int32), as_bytes
                        ),
                    }
                )


def _split_ids(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
