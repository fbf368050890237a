import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit, when

from loanshelf.llm import jobs
from loanshelf.llm.packing import assemble_sequences, split_into_pieces, pack
from loanshelf.llm.packing_plan import build_linear_groups, plan_packing
from loanshelf.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    pack_token_ids,
    collect_sorted_rows,
    read_sample_rows,
    table,
)

TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = encode_text(TOKENIZER, text, 0)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, pack_token_ids(
                ids[start:end]
            )


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequence IDs and offsets are contiguous and no sequence exceeds capacity, then return the count."""
    placements = sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    sequences = [
        list(group) for _, group in groupby(placements, lambda placement: placement[0])
    ]
    for expected_id, sequence in enumerate(sequences):
        sequence_ids, offsets, lengths = zip(*sequence)
        assert sequence_ids[0] == expected_id and offsets == tuple(
            accumulate(lengths[:-1], initial=0)
        )
        assert sum(lengths) <= capacity
    return len(sequences)


def test_linear_groups_have_equal_cardinality_and_round_sizes_up():
    groups = build_linear_groups({9: 1, 8: 3, 6: 1, 5: 3}, groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (6, 1), (5, 1)],
        5: [(5, 2)],
    }


def test_configurations_find_the_optimum_that_best_fit_alone_misses():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert (
        sum(
            pattern.count
            for pattern in plan_packing(histogram, 1000, groups=5, small_share=0.2)
        )
        == 900
    )
    assert (
        sum(
            pattern.count
            for pattern in plan_packing(histogram, 1000, groups=5, small_share=1)
        )
        == 1100
    )


@pytest.mark.parametrize("seed", range(30))
def test_plan_assigns_every_piece_exactly_once_at_any_scale(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 200)
    max_count = rng.choice([1, 5, 10**3, 10**11])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, max_count)
        for _ in range(rng.randint(0, 80))
    }
    assigned_counts = Counter()
    for pattern in plan_packing(
        histogram, capacity, rng.randint(1, 40), rng.choice([0, 0.1, 0.3])
    ):
        assert (
            pattern.count > 0
            and 0 < sum(length * copies for length, copies in pattern.runs) <= capacity
        )
        for length, copies in pattern.runs:
            assigned_counts[length] += copies * pattern.count
    assert assigned_counts == histogram


def test_packing_preserves_tokens_of_edge_case_rows(spark):
    pieces_df = split_into_pieces(
        table(spark, make_edge_case_rows(), clashing=True),
        TextEncoder(resolve_tokenizer_path(TOKENIZER), 0),
        64,
    )
    packed_df = pack(
        pieces_df.withColumns(
            dict.fromkeys(["offset", "rank", "id", "row"], lit("extra"))
        ),
        64,
    )
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == sort_rows(
        expected_pieces(make_edge_case_rows(), 64)
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_skewed_length_distribution(spark):
    pieces_df = spark.range(9_000).select(
        when(col("id") % 3 == 0, 4).otherwise(3).alias("length")
    )
    assert (
        validate_and_count_sequences(pack(pieces_df, 10, small_share=0.1), 10) <= 3_010
    )


def test_empty_input_and_invalid_lengths(spark):
    assert pack(jobs.build_training_pieces(table(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.sql("SELECT explode(array(0, 5, 11, NULL)) AS length"), 10)


def test_job_padding_overhead_is_within_one_percent(spark, sample):
    packed_df = jobs.packed_pieces(spark, sample)
    expected = list(expected_pieces(read_sample_rows(sample), 2048))
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * sum(row[3] for row in expected) / 2048
    )
