import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, transform

from loanshelf.llm import jobs
from loanshelf.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from loanshelf.llm.token_files import read_token_files, write_token_files
from loanshelf.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.brute_force import nulls_last, encode_text
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    pack_token_ids,
    collect_sorted_rows,
    read_sample_rows,
    table,
)

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(TOKENIZER), 2)


def bits_per_id(ids):
    return (
        8
        * len(encode_blocks([np.resize(ids, BLOCK_IDS).astype(np.uint32)])[0])
        / BLOCK_IDS
    )


def test_blocks_round_trip_regardless_of_batching():
    rng = np.random.default_rng(1)
    blocks = [
        [0],
        [2**32 - 1] * 3,
        np.zeros(BLOCK_IDS),
        np.arange(BLOCK_IDS),
        rng.integers(0, 2**32, BLOCK_IDS),
    ]
    blocks += [
        rng.zipf(1.1 + rng.random(), rng.integers(1, BLOCK_IDS)) % 70_000
        for _ in range(200)
    ]
    blocks = [np.array(block, np.uint32) for block in blocks]
    encoded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(encoded[::-1]), blocks[::-1]))
    for index in (0, 2, 9):
        assert encode_blocks([blocks[index]]) == [encoded[index]]
        assert np.array_equal(decode_blocks([encoded[index]])[0], blocks[index])


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    assert bits_per_id(rng.integers(0, 16, BLOCK_IDS)) < 4.7
    assert bits_per_id(np.arange(32)) < 1
    # Needs an order-2 context: each id has many possible successors, but each pair of ids has only one.
    assert (
        bits_per_id(
            [
                value
                for low in range(8)
                for high in range(8, 16)
                for value in (low, high)
            ]
        )
        < 1.5
    )


def test_corruption_is_detected_at_every_byte():
    [block] = encode_blocks([np.arange(40, dtype=np.uint32) % 7])
    for offset in range(len(block)):
        # Deliberately corrupt the block in two ways: a single bit flip and a truncation.
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupted])


def test_edge_case_rows_round_trip_in_order(spark, encoder, root):
    write_token_files(table(spark, make_edge_case_rows(), clashing=True), encoder, root)
    actual = collect_sorted_rows(
        read_token_files(spark, root), "start", "n_tokens", "doc_id", "ids"
    )
    starts, sizes, doc_ids, ids = zip(*sorted(actual))
    assert starts == tuple(accumulate(sizes[:-1], initial=0))
    assert list(doc_ids) == sorted(doc_ids, key=nulls_last)
    expected = [
        (doc_id, pack_token_ids(encode_text(TOKENIZER, text, 2)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(expected)


def test_corrupt_file_fails_the_job(spark, encoder, tmp_path):
    write_token_files(
        table(spark, [(1, "some words")]), encoder, str(tmp_path / "good")
    )
    # Deliberately corrupt each block by appending bytes.
    corrupted_blocks = transform("blocks", lambda block: concat(block, lit(b"1234")))
    spark.read.parquet(str(tmp_path / "good")).withColumn(
        "blocks", corrupted_blocks
    ).write.parquet(str(tmp_path / "bad"))
    with pytest.raises(Exception, match="doesn't match its checksum"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


def test_empty_input(spark, encoder, root):
    write_token_files(table(spark, []), encoder, root)
    assert read_token_files(spark, root).isEmpty()


def test_job_matches_reference_tokenizer_and_compresses(spark, sample, root):
    documents = [
        (doc_id, encode_text(TOKENIZER, text, 2))
        for doc_id, text in sorted(read_sample_rows(sample))
    ]
    *starts, total_tokens = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(documents, starts)
    ]
    assert collect_sorted_rows(jobs.token_file_index(spark, sample, root)) == sort_rows(
        expected
    )
    files_df = spark.read.parquet(root)
    assert len(files_df.inputFiles()) > 1
    assert (
        8
        * sum(
            len(block)
            for (blocks,) in collect_sorted_rows(files_df, "blocks")
            for block in blocks
        )
        / total_tokens
        < 10
    )
