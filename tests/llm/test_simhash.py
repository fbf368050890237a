import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from loanshelf.llm import jobs, simhash
from loanshelf.llm.bit_slices import find_close_pairs
from loanshelf.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_spanning_edges,
)
from loanshelf.operators.graphs import connected_components
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    table,
)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters and chains of fingerprints, with many pairs just inside or outside the Hamming radius."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 63])
def test_find_close_pairs_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(300)
    starts, stops = np.random.default_rng(radius).integers(0, 301, (2, 300))
    actual = [
        pair
        for batch in find_close_pairs(
            np.array(fingerprints, np.uint64), starts, stops, radius
        )
        for pair in zip(*batch)
    ]
    candidates = [
        (left, right)
        for left in range(300)
        for right in range(starts[left], stops[left])
    ]
    assert sorted(actual) == [
        pair
        for pair in candidates
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
def test_close_fingerprints_always_share_a_bucket(count):
    bit_flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(40, 64), 4)],
        np.uint64,
    )
    masks = build_bucket_masks(count, 4)
    assert ((bit_flips[:, None] & masks) == 0).any(axis=1).all()
    assert count / 2 ** int(np.bitwise_count(masks).min()) <= 512


@pytest.mark.parametrize("slice_size", [7, 2048])
def test_splitting_oversized_buckets_preserves_connected_components(spark, slice_size):
    fingerprints = set(generate_clustered_fingerprints(700))
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    components = {}
    for node, component_id in collect_sorted_rows(
        connected_components(build_spanning_edges(fingerprints_df, 4, slice_size))
    ):
        components.setdefault(component_id, set()).add(node % 2**64)
    expected = {
        component
        for component in brute_force.find_connected_components(fingerprints, 4)
        if len(component) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_skewed_bucket_is_split_to_avoid_all_pairs_comparison(spark):
    shared_mask = int(build_bucket_masks(0, 4).view(np.int64)[0])
    fingerprints_df = spark.range(6_000).select(
        xxhash64("id").bitwiseOR(shared_mask).alias("fingerprint")
    )
    entries_df, tile_rows = simhash._build_bucket_entries(
        fingerprints_df, 4, slice_size=16
    )
    assert entries_df.agg(F.max("count")).first()[0] < 100 and tile_rows < 10 * 6_000


def test_edge_cases_match_brute_force(spark, capsys):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(5, 30_000).upper() + " more"),
        (9, generate_text(5, 29_990)),
        (10, "ONE"),
        (11, "a b c"),
    ]
    docs_df = table(spark, rows, clashing=True)
    expected = brute_force.cluster_near_duplicates(rows)
    actual = collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out.split("Window")[0]
        and deduplicated_df.dtypes == docs_df.dtypes
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [1, None, None, 4, 5, 5, -6, 2**62, 7, 8, 11]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.cluster_near_duplicates(
            read_sample_rows(data_dir)
        )
    ]
    assert collect_sorted_rows(jobs.near_copies(spark, data_dir)) == sort_rows(expected)
