from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from loanshelf.llm.fingerprints import (
    DIGEST_BYTES,
    MAX_DISTANCE,
    fingerprint_distance,
    compute_digest,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
    read_sample_rows,
    table,
)

MULTIPLIERS = [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51]


def compute_reference_digest(text: str | None) -> str:
    data = bytes(4) + (text or "").encode()
    counts = [0] * 512
    for index in range(4, len(data)):
        for (near_offset, far_offset), multiplier in zip(
            combinations(range(1, 5), 2), MULTIPLIERS
        ):
            triplet = int.from_bytes(
                [data[index], data[index - near_offset], data[index - far_offset]],
                "little",
            )
            counts[triplet * multiplier % 2**32 >> 23] += 1
    quartiles = [sorted(counts)[index] for index in (127, 255, 383)]
    bucket_codes = sum(
        sum(count > quartile for quartile in quartiles) << 2 * index
        for index, count in enumerate(counts)
    )
    length_code = max(
        exponent for exponent in range(256) if 2**exponent <= (len(data) - 3) ** 4
    )
    ratios = [15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    return (bytes([length_code, *ratios]) + bucket_codes.to_bytes(128, "little")).hex()


def test_edge_cases_match_brute_force(spark):
    result_df = fingerprint_documents(
        table(spark, make_edge_case_rows(), clashing=True)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, compute_reference_digest(text))
        for doc_id, text in make_edge_case_rows()
    )
    assert compute_reference_digest(None) == "00" * DIGEST_BYTES
    assert fingerprint_documents(table(spark, [])).isEmpty()


def test_distance_is_symmetric_bounded_and_null_for_invalid_digests(spark):
    zero_digest = "00" * DIGEST_BYTES
    expected_distances = {
        zero_digest: 0,
        zero_digest[:-2] + "39": 1 + 2 + 6,
        "02" + zero_digest[2:]: 16,
        "ff" + zero_digest[2:]: 128,
        "ff" * DIGEST_BYTES: MAX_DISTANCE,
        "abc": None,
        None: None,
    }
    digests_df = spark.createDataFrame(
        [(digest,) for digest in expected_distances], "other string"
    )
    result_df = digests_df.select(
        "other",
        fingerprint_distance("other", lit(zero_digest)),
        fingerprint_distance(lit(zero_digest), "other"),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (digest, distance, distance) for digest, distance in expected_distances.items()
    )


@pytest.mark.parametrize(
    "kept", [slice(None, None), slice(100, None)], ids=["appended", "shifted"]
)
def test_edited_copy_is_more_similar_than_unrelated_text_of_similar_length(
    spark, sample, kept
):
    texts = sorted(
        sorted(
            {text.encode() for _, text in read_sample_rows(sample) if len(text) > 600}
        ),
        key=len,
    )
    triples = [
        (text, text[kept] + unrelated[:100], unrelated)
        for text, unrelated in zip(texts, texts[7:])
    ]
    digests_df = spark.createDataFrame(
        [[compute_digest(text).hex() for text in triple] for triple in triples],
        ["a", "b", "c"],
    )
    assert digests_df.filter(
        fingerprint_similarity("a", "b") > fingerprint_similarity("a", "c")
    ).count() >= 0.98 * len(triples)
