import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from loanshelf.llm.ragged import flatten_bytes
from loanshelf.llm.tokenizing import TextEncoder, WordCache
from tests.llm.brute_force import library_tokenizer, encode_text
from tests.llm.corpus import make_edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    *"  \n\n\t\r..,,'sstaeAÉßĳΣς字📗12!<|>_×÷=\u0338\x00\x1c\x7f\x85\xa0́ ᠎   　",
    "<|endoftext|>",
]


def split_token_ids(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer_on_full_texts(name, tmp_path):
    rng = random.Random(1)
    texts = [text or "" for _, text in make_edge_case_rows()]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    library_tokenizer(name).save(str(tmp_path / name))
    assert split_token_ids(*TextEncoder(tmp_path / name, 7)(pa.array(texts))) == [
        encode_text(name, text, 7) for text in texts
    ]


def test_falls_back_to_full_texts_when_tokenizer_crosses_word_boundaries(tmp_path):
    tokenizer = Tokenizer.from_str(library_tokenizer("byte_bpe_50k.json").to_str())
    tokenizer.normalizer = normalizers.Replace(" ", "")
    tokenizer.save(str(tmp_path / "joined.json"))
    text = "to get her in side"
    assert split_token_ids(
        *TextEncoder(tmp_path / "joined.json", 0)(pa.array([text]))
    ) == [[*tokenizer.encode(text).ids, 0]]


@pytest.mark.parametrize(("slot_bits", "times"), [(18, 1), (3, 10)])
def test_word_cache_encodes_each_word_once_and_stays_correct_after_eviction(
    slot_bits, times
):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return flatten_bytes(words)

    cache = WordCache(encode_words, slot_bits)
    similar_words = " ".join(
        "a" * length + suffix for length in range(30) for suffix in ("", "\x00", "b")
    )
    for seed in range(10):
        texts = [generate_text(seed, 50), "", " often" * 20, similar_words]
        data, offsets = flatten_bytes(pa.array(texts))
        assert split_token_ids(*cache.encode(data, offsets, data == ord(" "))) == [
            list(text.encode()) for text in texts
        ]
    assert cache_misses.count(" often") == times
