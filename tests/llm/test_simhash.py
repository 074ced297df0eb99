"""Test SimHash, the grid join and connected components against an all-pairs reference."""

import itertools
import random
import re

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.llm.components import find_connected_components
from longshore.llm.jobs import near_duplicate_report
from longshore.llm.popcount_grid import grid_point, find_near_duplicate_edges
from longshore.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from longshore.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)

MASK = 2**64 - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
        for shingle in shingles
        if shingle
    ]
    bits = ("01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes))
    return int("".join(bits) or "0", 2)


def reference_components(fingerprints, max_distance):
    """Map each key in ``fingerprints`` to the smallest key in its connected component."""
    roots = {key: key for key in fingerprints}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & MASK).bit_count() <= max_distance
    ]
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def clustered_fingerprints():
    """Build near-duplicate chains from random and boundary values, plus one dense grid cell."""
    rng, fingerprints = random.Random(1), set()
    for value in [0, MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(20))]:
        for _ in range(15):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    for nibbles in itertools.product([1, 2, 4], repeat=4):
        cell_value = (
            sum(nibble << 4 * i for i, nibble in enumerate(nibbles)) | 0xF0F0 << 32
        )
        fingerprints |= {
            cell_value,
            cell_value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64),
        }
    return [value - (value >> 63 << 64) for value in fingerprints]


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "crowd"),
    [(2, 4, 32), (2, 4, 1), (3, 8, 100), (1, 1, 1)],
)
def test_grid_join_components_match_all_pairs_reference(
    spark, max_distance, segment_bits, crowd
):
    fingerprints = clustered_fingerprints()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    with work_folder(spark, "test") as scratch_dir:
        edges = find_near_duplicate_edges(
            df, max_distance, segment_bits, crowd, scratch_dir
        )
        roots = collect_sorted_rows(find_connected_components(edges, scratch_dir))
    expected = reference_components(
        {value: value for value in fingerprints}, max_distance
    )
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_grid_point_encodes_segment_popcounts(spark):
    df = spark.range(1).select(
        F.lit(0xF731_0000_0000_00FF - 2**64).alias("fingerprint")
    )
    points = df.select(*(F.hex(grid_point("fingerprint", bits)) for bits in (4, 8)))
    assert tuple(points.first()) == ("4321000000000044", "703000000000008")


def test_long_chain_across_partitions_forms_one_component(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(2).sample(range(300), 300)
    pairs = [sorted(pair) for pair in itertools.pairwise(nodes)]
    edges = pa.table({"node": [b for _, b in pairs], "root": [a for a, _ in pairs]})
    with work_folder(spark, "test") as scratch_dir:
        roots = find_connected_components(
            materialize(spark.createDataFrame(edges)), scratch_dir
        )
        assert collect_sorted_rows(roots) == [(node, 0) for node in range(1, 300)]


def test_fingerprints_match_reference(spark):
    texts = [
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "É é x\x1cy z",
        prose(1),
        "a b " * 40_000,
    ]
    rows = (
        make_numbered_documents(spark, texts)
        .select("text", simhash(F.col("text")))
        .collect()
    )
    assert [value & MASK for _, value in rows] == [
        reference_fingerprint(text) for text, _ in rows
    ]


def test_near_duplicate_report_matches_all_pairs_reference(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    roots = reference_components(fingerprints, 2)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_rows(near_duplicate_report(spark, data_dir)) == expected


def test_removes_exact_and_near_duplicates(spark):
    text = prose(1, 5000)
    rows = [(doc_id, text) for doc_id in range(10, 60)] + [
        (7, text + " more"),
        (8, prose(2)),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id")
    ) == [(7,), (8,)]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs).select("doc_id", "component_id")
    ) == [
        *[(None, None), (None, 2), (-7, -7), (1, 1), (1, 1)],
        *[(2, 2), (3, 2), (4, 2), (5, 5), (6, 6), (6, 6)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert deduped_df.count() == len(EDGE_CASE_ROWS) - 4
    assert drop_near_duplicates(make_numbered_documents(spark, [])).count() == 0
