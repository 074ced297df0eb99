"""Grid-based range join that finds all 64-bit fingerprints within a small Hamming distance.

Each fingerprint maps to a grid point: the vector of its segments' popcounts. Flipping a bit moves
the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Points within distance ``d`` are both within ``ceil(d / 2)``
steps of some grid cell. Each fingerprint is therefore replicated to all cells within that radius
and compared exactly with the other fingerprints in each cell.

A point shared by more than ``skew_threshold`` fingerprints is a hot key that would skew its cells.
It emits only a marker row. Its fingerprints, plus any that share a cell with the marker, are joined
again on a finer grid with half the segment width. With one-bit segments every point is unique, so
no edge is lost and no cell holds more than ``skew_threshold`` fingerprints per neighbouring point.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.files import SharedPath
from longshore.frames import observe_row_count, materialize
from longshore.llm.batches import coalesce_batches
from longshore.llm.components import EDGE_SCHEMA, build_star_edges
from longshore.operators.skew import lookup_join

SEGMENT_BITS = (16, 8, 4, 2, 1)
_BUFFER_ROWS = 1 << 18


def grid_point(fingerprint: str, segment_bits: int) -> Column:
    """Return the popcount of each fingerprint segment, packed at that segment's bit offset."""
    mask = (1 << segment_bits) - 1
    popcounts = (
        f"shiftleft(bigint(bit_count(shiftrightunsigned({fingerprint}, {shift}) & {mask})), {shift})"
        for shift in range(0, 64, segment_bits)
    )
    return F.expr(" | ".join(popcounts))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int,
    skew_threshold: int,
    scratch_dir: SharedPath,
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all near-duplicate pairs.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. The individual
    pairs never leave a task. The result is backed by files in ``scratch_dir``.
    """
    if segment_bits not in SEGMENT_BITS or skew_threshold < 1 or max_distance < 0:
        raise ValueError(
            f"need segments of {SEGMENT_BITS} bits, crowd >= 1 and max_distance >= 0"
        )
    edge_dfs = []
    for bits in SEGMENT_BITS[SEGMENT_BITS.index(segment_bits) :]:
        points = fingerprints.select(
            "fingerprint", grid_point("fingerprint", bits).alias("point")
        )
        hot_points, observation = observe_row_count(
            points.groupBy("point").count().filter(F.col("count") > skew_threshold)
        )
        hot_points = materialize(hot_points, scratch_dir / f"crowded-{bits}")
        points = lookup_join(points, hot_points, ["point"])
        is_hot = F.col("count").isNotNull()
        join_input = points.filter(~is_hot).unionByName(
            hot_points, allowMissingColumns=True
        )
        expand_cells = partial(
            _expand_to_neighbour_cells, segment_bits=bits, reach=(max_distance + 1) // 2
        )
        matches = (
            join_input.select("point", "fingerprint")
            .mapInArrow(expand_cells, "cell long, fingerprint long")
            .repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(partial(_verify_cells, max_distance=max_distance), EDGE_SCHEMA)
        )
        matches = materialize(matches, scratch_dir / f"met-{bits}")
        edge_dfs.append(matches.filter(F.col("root").isNotNull()))
        if not observation.get["rows"]:
            break
        neighbours = matches.filter(F.col("root").isNull()).select("node")
        deferred = (
            points.filter(is_hot).select("fingerprint").union(neighbours).distinct()
        )
        fingerprints = materialize(deferred, scratch_dir / f"again-{bits}")
    return reduce(DataFrame.union, edge_dfs)


def _neighbour_offsets(num_segments: int, reach: int) -> np.ndarray:
    """Return all integer offset vectors with a Manhattan norm of at most ``reach``."""
    unit_vectors = np.eye(num_segments, dtype=np.int64)
    steps = np.concatenate(
        [unit_vectors, -unit_vectors, np.zeros((1, num_segments), np.int64)]
    )
    offsets = steps[-1:]
    for _ in range(reach):
        offsets = np.unique(
            (offsets[:, None] + steps).reshape(-1, num_segments), axis=0
        )
    return offsets


def _expand_to_neighbour_cells(
    batches: Iterator[pa.RecordBatch], segment_bits: int, reach: int
) -> Iterator[pa.RecordBatch]:
    shifts = np.arange(0, 64, segment_bits)
    offsets = _neighbour_offsets(len(shifts), reach)
    for batch in batches:
        points = batch["point"].to_numpy()
        popcounts = (points >> shifts[:, None]) & ((1 << segment_bits) - 1)
        for offset in offsets:
            coords = popcounts[offset != 0] + offset[offset != 0, None]
            in_bounds = ((coords >= 0) & (coords <= segment_bits)).all(axis=0)
            cells = points[in_bounds] + (offset << shifts).sum()
            fingerprints = batch["fingerprint"].filter(in_bounds)
            yield pa.record_batch([cells, fingerprints], ["cell", "fingerprint"])


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    remainder = None
    for table in coalesce_batches(batches, _BUFFER_ROWS):
        table = table if remainder is None else pa.concat_tables([remainder, table])
        last_cell_start = pc.index(table["cell"], table["cell"][-1]).as_py()
        if last_cell_start:
            yield table[:last_cell_start]
        remainder = table[last_cell_start:]
    if remainder is not None:
        yield remainder


def _verify_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's edges, or its fingerprints with a null root if it has a hot-key marker."""
    for table in _rebatch_by_cell(batches):
        hot_cells = table["cell"].filter(table["fingerprint"].is_null()).to_numpy()
        cells, fingerprints = (
            column.to_numpy() for column in table.drop_null().columns
        )
        is_hot = np.isin(cells, hot_cells)
        deferred = np.unique(fingerprints[is_hot])
        yield pa.record_batch(
            [deferred, pa.nulls(len(deferred), pa.int64())], ["node", "root"]
        )
        yield build_star_edges(
            *_find_near_pairs(cells[~is_hot], fingerprints[~is_hot], max_distance)
        )


def _find_near_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    left, right = [], []
    rows = np.arange(len(cells))
    for offset in itertools.count(1):
        rows = rows[rows + offset < len(cells)]
        rows = rows[cells[rows] == cells[rows + offset]]
        distance = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matched_rows = rows[distance <= max_distance]
        left.append(fingerprints[matched_rows])
        right.append(fingerprints[matched_rows + offset])
        if not len(rows):
            return np.concatenate(left), np.concatenate(right)
