"""Audit replicas of a WARC collection using Merkle trees.

Each file has its own tree, with one leaf per record. A lowest-level node hashes the records that
start within one offset range, and each higher node hashes the child nodes of a wider range.
Replicas are hashed independently where they are stored; comparing them requires only their trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from longshore.files import SharedPath, work_folder
from longshore.frames import observe_row_count, materialize
from longshore.llm import warc
from longshore.task_io import Storage

# Offset range widths for the levels below the root, as powers of two: 16 MiB and 128 KiB.
RANGE_BITS = (24, 17)
SPLIT_BYTES = 128 << 20

_ROOT_BITS = 63
_SPLIT_KEYS = ["file", "split"]
_SPLIT_FIELDS = [("file", pa.string()), ("split", pa.int64()), ("uri", pa.string())]
_SPLIT_PLAN_SCHEMA = pa.schema([*_SPLIT_FIELDS, ("begin", pa.int64())])
_HASHED_RECORD_SCHEMA = pa.schema([*_SPLIT_FIELDS, *warc.RECORD_SCHEMA])
_LEAVES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MerkleTrees:
    """A replica's ``records`` and its ``(file, node, digest)`` nodes, by range width in bits."""

    records: DataFrame
    levels: dict[int, DataFrame]

    @property
    def roots(self) -> DataFrame:
        """The root node of each file, including the file's ``length`` in bytes."""
        return self.levels[_ROOT_BITS]


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's WARC files, with their relative path (``file``) and ``uri``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    listing = spark.read.format("binaryFile").options(**options).load(folder)
    relative_path = F.substr("path", F.lit(len(SharedPath(spark, folder).uri) + 2))
    return listing.select(relative_path.alias("file"), F.col("path").alias("uri"))


def build_trees(
    files: DataFrame,
    folder: str,
    range_bits: Sequence[int] = RANGE_BITS,
    split_bytes: int = SPLIT_BYTES,
) -> MerkleTrees:
    """Read a replica in splits of ``split_bytes`` and write its Merkle trees to a new folder.

    Large files are read in parallel, and the split size does not affect the trees. ``files`` has
    the schema returned by ``list_warc_files``. Rows with a null in either column are dropped, file
    names are deduplicated, and extra columns are ignored. An empty file has no tree, the same as a
    missing file. A node's fan-out is bounded by the width of its range.
    """
    spark = files.sparkSession
    trees_dir = SharedPath(spark, folder)
    files = (
        files.select("file", "uri")
        .dropna()
        .groupBy("file")
        .agg(F.min("uri").alias("uri"))
    )
    with work_folder(spark, "warc-splits") as temp_dir:
        records = materialize(
            _read_all_records(files, split_bytes, temp_dir), trees_dir / "records"
        )
    nodes = records.withColumnRenamed("offset", "node")
    for child_bits, bits in pairwise([0, *sorted(range_bits), _ROOT_BITS]):
        child = F.concat_ws(":", "node", F.hex("digest"))
        children = F.sort_array(F.collect_list(F.struct("node", child.alias("text"))))[
            "text"
        ]
        parents = nodes.groupBy(
            "file", F.shiftright("node", bits - child_bits).alias("parent")
        ).agg(
            F.unhex(F.sha2(F.concat_ws(",", F.lit(bits), children), 256)).alias(
                "digest"
            ),
            F.sum("length").alias("length"),
        )
        nodes = materialize(
            parents.withColumnRenamed("parent", "node"), trees_dir / f"level-{bits}"
        )
    return load_trees(spark, folder)


def load_trees(spark: SparkSession, folder: str) -> MerkleTrees:
    """Load trees written by ``build_trees``, e.g. when the collection was first archived."""
    trees_dir = SharedPath(spark, folder)
    levels = {
        int(name.removeprefix("level-")): spark.read.parquet(str(trees_dir / name))
        for name in trees_dir.names()
        if name.startswith("level-")
    }
    return MerkleTrees(spark.read.parquet(str(trees_dir / "records")), levels)


def audit_replica(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Compare root digests, then traverse only the mismatched branches down to their records.

    Returns ``file``, ``offset``, ``length``, ``status``, ``record_id``, ``target_uri`` and the hex
    digests ``expected`` and ``found``. A file with matching roots gets a single ``intact`` row.
    Every other file gets one row per offset at which the two sides differ:

    - ``altered``: the replica has a different record at that offset;
    - ``unreadable``: the replica's bytes cannot be parsed as a record;
    - ``missing``: the record exists only in the original;
    - ``unexpected``: the record exists only in the replica;
    - ``moved``: the replica has an identical record at a different offset.

    If a file exists on only one side, all its records are missing or unexpected. A row describes
    the original's record if there is one at that offset. Two empty collections produce no rows.
    """
    if original.levels.keys() != replica.levels.keys():
        raise ValueError("the trees were built with different offset ranges")
    mismatched = _find_mismatched_nodes(original.roots, replica.roots)
    level_bits = sorted(original.levels, reverse=True)
    for parent_bits, bits in pairwise(level_bits):
        parent = F.shiftright("node", parent_bits - bits)
        child_dfs = (
            _filter_children(mismatched, trees.levels[bits], parent)
            for trees in (original, replica)
        )
        mismatched = _find_mismatched_nodes(*child_dfs)
    parent = F.shiftright("offset", level_bits[-1])
    corrupted = _build_corruption_report(
        *(
            _filter_children(mismatched, trees.records, parent)
            for trees in (original, replica)
        )
    )
    intact = original.roots.join(replica.roots, ["file", "digest"], "left_semi").select(
        "file",
        F.lit(0).alias("offset"),
        "length",
        F.lit("intact").alias("status"),
        *(_to_hex("digest").alias(name) for name in ("expected", "found")),
    )
    return corrupted.unionByName(intact, allowMissingColumns=True)


def _read_all_records(
    files: DataFrame, split_bytes: int, temp_dir: SharedPath
) -> DataFrame:
    """Read splits in parallel, returning the same records as a sequential scan of each file.

    Each task guesses the first record boundary in its split. The guess is valid if the previous
    split ended at that offset. Otherwise (e.g. after corrupt bytes or inside a nested archive), the
    split is re-read from where the previous one ended. Each pass resolves at least the first
    misaligned split of every file. The result is backed by files in ``temp_dir``.
    """
    spark = files.sparkSession
    # The file list is small but expensive to process, so Spark must not partition it by byte size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def repartition_and_map(
        df: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        map_func = partial(func, storage=Storage.of(spark), split_bytes=split_bytes)
        return df.repartition(num_partitions).mapInArrow(
            map_func, from_arrow_schema(schema)
        )

    splits = repartition_and_map(files, _plan_splits, _SPLIT_PLAN_SCHEMA)
    is_extent = F.col("digest").isNull()
    split_window = Window.partitionBy("file").orderBy("split")
    prev_end = F.lag(F.col("offset") + F.col("length")).over(split_window)
    records = None
    for iteration in count():
        hashed = materialize(
            repartition_and_map(splits, _hash_splits, _HASHED_RECORD_SCHEMA),
            temp_dir / f"hashed-{iteration}",
        )
        records = (
            records.join(splits, _SPLIT_KEYS, "left_anti").unionByName(hashed)
            if iteration
            else hashed
        )
        extents = records.where(is_extent).select(
            *_SPLIT_KEYS, "uri", prev_end.alias("begin"), "offset"
        )
        splits, observation = observe_row_count(
            extents.where(F.col("begin") != F.col("offset")).drop("offset")
        )
        splits = materialize(splits, temp_dir / f"doubtful-{iteration}")
        if not observation.get["rows"]:
            return records.where(~is_extent).drop("split", "uri")


def _plan_splits(
    batches: Iterator[pa.RecordBatch], storage: Storage, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each file's splits, keyed by start offset. Only the first has a known ``begin``."""
    for row in _iter_rows(batches):
        with _open_file(row, storage) as file:
            starts = range(0, file.size(), split_bytes)
        splits = [
            row | {"split": start, "begin": None if start else 0} for start in starts
        ]
        yield pa.RecordBatch.from_pylist(splits, _SPLIT_PLAN_SCHEMA)


def _hash_splits(
    batches: Iterator[pa.RecordBatch], storage: Storage, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's hashed records, then an extent row (null digest) with their byte range."""

    def read_split(row: dict) -> Iterator[dict]:
        split_key = {name: row[name] for name in _SPLIT_KEYS}
        with _open_file(row, storage) as file:
            known_begin = row["begin"]
            begin, length = (
                warc.find_first_record(file, row["split"])
                if known_begin is None
                else known_begin
            ), 0
            for record in warc.read_records(file, begin, row["split"] + split_bytes):
                length += record["length"]
                yield split_key | record
        yield split_key | {"uri": row["uri"], "offset": begin, "length": length}

    hashed = chain.from_iterable(map(read_split, _iter_rows(batches)))
    while batch_rows := list(islice(hashed, _LEAVES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _HASHED_RECORD_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _open_file(row: dict, storage: Storage) -> pa.NativeFile:
    file_system, path = storage.open(row["uri"])
    return file_system.open_input_file(path)


def _find_mismatched_nodes(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the nodes that exist on only one side or whose digests differ."""
    digest_counts = (
        original.unionByName(replica).groupBy("file", "node", "digest").count()
    )
    return materialize(digest_counts.where(F.col("count") == 1).select("file", "node"))


def _filter_children(
    mismatched: DataFrame, children: DataFrame, parent: Column
) -> DataFrame:
    parent_keys = mismatched.toDF("file", "parent")
    return children.withColumn("parent", parent).join(
        parent_keys, ["file", "parent"], "left_semi"
    )


def _build_corruption_report(original: DataFrame, replica: DataFrame) -> DataFrame:
    record = F.struct("length", "digest", "readable", "record_id", "target_uri")
    original = original.select("file", "offset", "digest", record.alias("ours"))
    replica = replica.select("file", "offset", "digest", record.alias("theirs"))
    combined = original.unionByName(replica, allowMissingColumns=True).repartition(
        "file", "digest"
    )
    unmatched = combined.withColumn(
        "sides", F.count("*").over(Window.partitionBy("file", "digest", "offset"))
    ).where(F.col("sides") == 1)
    # Pair identical records at different offsets in order, as moves. Unpaired ones are corruption.
    digest_window = Window.partitionBy("file", "digest")
    side_window = Window.partitionBy("file", "digest", F.col("ours").isNull()).orderBy(
        "offset"
    )
    num_pairs = F.least(
        F.count("ours").over(digest_window), F.count("theirs").over(digest_window)
    )
    diffs = (
        unmatched.withColumn("moved", F.row_number().over(side_window) <= num_pairs)
        .where(F.col("ours").isNotNull() | ~F.col("moved"))
        .groupBy("file", "offset", "moved")
        .agg(
            *(
                F.first(side, ignorenulls=True).alias(side)
                for side in ("ours", "theirs")
            )
        )
    )
    status = (
        F.when(F.col("moved"), "moved")
        .when(F.col("theirs").isNull(), "missing")
        .when(~F.col("theirs.readable"), "unreadable")
        .when(F.col("ours").isNull(), "unexpected")
        .otherwise("altered")
    )
    reported_record = F.coalesce("ours", "theirs")
    return diffs.select(
        "file",
        "offset",
        reported_record["length"].alias("length"),
        status.alias("status"),
        *(reported_record[name].alias(name) for name in ("record_id", "target_uri")),
        _to_hex("ours.digest").alias("expected"),
        _to_hex("theirs.digest").alias("found"),
    )


def _to_hex(digest_col: str) -> Column:
    return F.lower(F.hex(digest_col))
