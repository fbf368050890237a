import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from loanshelf.llm import jobs
from loanshelf.llm.ragged import sizes_to_offsets
from loanshelf.llm.sentencepiece_bpe import decode, encode, load_model
from loanshelf.llm.sentencepiece_files import read_pieces
from loanshelf.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    pack_token_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    table,
)

TEXT_FRAGMENTS = [
    *"    aaaneeinngtth..--==01\n\t▁é字𝔸📗\x00́�",
    "<s>",
    "<0x41>",
    "<unk>",
    "ing",
    "ana",
    " " * 13,
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path), add_bos=True, add_eos=True)


def test_encode_matches_sentencepiece_for_random_texts_and_long_words(path, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(20_000)
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 3))) * rng.randint(2, 40)
        for _ in range(3_000)
    ]
    texts += [
        prefix + " " * count + suffix
        for count in range(120)
        for prefix in ("", "a")
        for suffix in ("", "the", "\n")
    ]
    texts += [" " * 200_000, "a" * 200_000, generate_text(1, 4_000).replace(" ", "")]
    ids, offsets = load_model(path.read_bytes()).encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == library.encode(texts)


def test_decode_matches_sentencepiece_for_random_ids(path, library):
    rng = random.Random(2)
    common_ids = [
        0,
        1,
        2,
        35,
        198,
        172,
        243,
        162,
        150,
        154,
        259,
        *map(library.piece_to_id, ["▁", "▁the", "ing"]),
    ]
    sequences = [
        [
            rng.choice([*common_ids, rng.randrange(32_000)])
            for _ in range(rng.randint(0, 7))
        ]
        for _ in range(20_000)
    ]
    ids = np.array([token_id for sequence in sequences for token_id in sequence])
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    assert load_model(path.read_bytes()).decode(ids, offsets).to_pylist() == [
        library.decode(sequence) for sequence in sequences
    ]


def test_rejects_model_with_unsupported_settings():
    with pytest.raises(ValueError, match="BPE"):
        read_pieces(b"")


def test_edge_cases_and_empty_input(spark, path, library):
    expected = [
        (doc_id, library.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    result_df = decode(
        encode(table(spark, make_edge_case_rows(), clashing=True), path), path
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, pack_token_ids(ids), library.decode(ids)) for doc_id, ids in expected
    )
    assert decode(encode(table(spark, []), path), path).isEmpty()
    assert collect_sorted_rows(
        decode(spark.sql("SELECT 1 AS doc_id, CAST(NULL AS BINARY) AS ids"), path)
    ) == [(1, b"", "")]


def test_job_matches_sentencepiece(spark, sample, library):
    encoded = [
        (doc_id, library.encode(text)) for doc_id, text in read_sample_rows(sample)
    ]
    assert collect_sorted_rows(
        jobs.sentencepiece_round_trip(spark, sample)
    ) == sort_rows(
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in encoded
    )
