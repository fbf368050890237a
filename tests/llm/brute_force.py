"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from loanshelf.llm.tokenizing import resolve_tokenizer_path


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def encode_text(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def group_exact_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by text, ignoring ASCII whitespace. The first row of each group is the one to keep."""
    groups: dict[str, list[tuple]] = {}
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), nulls_last(row[0]))):
        groups.setdefault("".join(split_words(row[1])), []).append(row)
    return list(groups.values())


def remove_duplicate_spans(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    words_per_doc = [split_words(text) for text in texts]
    ngrams_per_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_per_doc, ngrams_per_doc):
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: set[int], radius: int
) -> set[frozenset[int]]:
    components: list[frozenset[int]] = []
    for fingerprint in fingerprints:
        adjacent = [
            component
            for component in components
            if any((fingerprint ^ other).bit_count() <= radius for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset([fingerprint]).union(*adjacent)]
    return set(components)


def cluster_near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, fingerprint, component_id) per row, where component_id is the smallest doc_id in its cluster."""
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    component_ids = {}
    for component in find_connected_components(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    ):
        component_ids |= dict.fromkeys(
            component,
            min(
                (
                    doc_id
                    for doc_id, fingerprint in doc_fingerprints
                    if fingerprint in component
                ),
                key=nulls_last,
            ),
        )
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]
