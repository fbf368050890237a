"""Detect licence notices and SPDX identifier tags in a single pass over each text, without a shuffle.

Each text is tokenised into words (runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased), so
``CC-BY`` and ``cc\\nby`` are equivalent. A single Aho-Corasick automaton then matches all phrases and tags, including
overlapping ones. The rest of a tag's line is parsed as a licence expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanshelf.llm import license_expressions as expressions
from loanshelf.llm.documents import select_id_and_text
from loanshelf.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from loanshelf.llm.workers import map_text_batches

# Maps each normalised notice phrase to its licence label.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "affero general public license": "agpl",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
SPDX_TAG = "spdx license identifier"
UNREADABLE_TAG = "unreadable-tag"

_AFTER_TAG = re.compile(rb"[ \t]*:?([^\r\n]*)")
_NOTICE_TYPE = pa.struct(
    [("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]
)
_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "labels array<string>, binding array<string>, score double"
)


def scan_licenses(
    docs_df: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan documents for licences and return one row per document, with ``doc_id``, ``n_words`` and:

    - ``notices``: every phrase match, as the 0-based index of its first ``word``, the ``phrase`` and its ``label``;
    - ``labels``: those labels and all SPDX tag identifiers, sorted; an unparseable tag yields ``unreadable-tag``;
    - ``binding``: the labels that a reuser must comply with, after choosing the least restrictive option in each tag
      and excluding matches contained in a longer match;
    - ``score``: the highest restriction score among the binding labels, from 0 to 1.

    A text with no notices, including a null or empty text, gets empty lists and a score of 0.
    """
    notices = dict(notices)
    return map_text_batches(
        select_id_and_text(docs_df), lambda batch: _scan(batch, notices), _SCHEMA
    )


def _scan(batch: pa.RecordBatch, notices: dict[str, str]) -> pa.RecordBatch:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]), NOT_ALPHANUMERIC)
    matches_by_text: list[list[tuple[int, str]]] = [[] for _ in range(len(batch))]
    for text_idx, word_idx, phrase in _find_phrases(words, [*notices, SPDX_TAG]):
        matches_by_text[text_idx].append((word_idx, phrase))

    found_notices = []
    labels = []
    binding = []
    scores = []
    for text_idx, matches in enumerate(matches_by_text):
        matches.sort(key=lambda match: (match[0], -len(match[1])))
        found_notices.append(
            [
                (word_idx, phrase, notices[phrase])
                for word_idx, phrase in matches
                if phrase != SPDX_TAG
            ]
        )
        tags = [_parse_tag(line) for line in _iter_tag_lines(words, text_idx, matches)]
        all_terms = [
            *_iter_notice_terms(found_notices[-1]),
            *(tag_terms for tag_terms, _ in tags),
        ]
        labels.append(
            sorted(
                {label for *_, label in found_notices[-1]}.union(
                    *(tag_ids for _, tag_ids in tags)
                )
            )
        )
        binding.append(sorted(set().union(*(terms.licenses for terms in all_terms))))
        scores.append(max((terms.restriction for terms in all_terms), default=0.0))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "notices": pa.array(found_notices, pa.list_(_NOTICE_TYPE)),
            "labels": pa.array(labels, pa.list_(pa.string())),
            "binding": pa.array(binding, pa.list_(pa.string())),
            "score": pa.array(scores, pa.float64()),
        }
    )


def _find_phrases(
    words: TokenizedTexts, phrases: list[str]
) -> Iterator[tuple[int, int, str]]:
    """Yield the text index, the starting word index within that text, and the phrase for every match."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        # Latin-1 maps each byte to one character, and the surrounding spaces restrict matches to whole words.
        pattern = f" {phrase} ".encode().decode("latin-1")
        automaton.add_word(pattern, (phrase, len(pattern)))
    automaton.make_automaton()

    joined_words, word_offsets = words.spaced()
    for last_byte, (phrase, length) in automaton.iter(
        " " + joined_words.decode("latin-1")
    ):
        word_idx = int(np.searchsorted(word_offsets, last_byte - length + 1))
        text_idx = int(np.searchsorted(words.bounds, word_idx, "right")) - 1
        if word_idx + phrase.count(" ") < words.bounds[text_idx + 1]:
            yield text_idx, word_idx - int(words.bounds[text_idx]), phrase


def _iter_notice_terms(
    notices: list[tuple[int, str, str]],
) -> Iterator[expressions.LicenseTerms]:
    """Yield the licence terms of each notice that isn't contained in a longer one.

    ``notices`` must be sorted by position, then by descending length.
    """
    max_end_idx = -1
    for word_idx, phrase, label in notices:
        if (end_idx := word_idx + phrase.count(" ")) > max_end_idx:
            max_end_idx = end_idx
            yield expressions.LicenseTerms(
                expressions.get_restriction_score(label), frozenset([label])
            )


def _iter_tag_lines(
    words: TokenizedTexts, text_idx: int, matches: list[tuple[int, str]]
) -> Iterator[str]:
    """Yield the text after each SPDX tag, up to the end of the line or the next tag."""
    tag_indices = [
        words.bounds[text_idx] + word_idx
        for word_idx, phrase in matches
        if phrase == SPDX_TAG
    ]
    end_offsets = [
        *(words.starts[tag_idx] for tag_idx in tag_indices[1:]),
        words.text_starts[text_idx + 1] - 1,
    ]
    for tag_idx, end_offset in zip(tag_indices, end_offsets):
        yield _AFTER_TAG.match(
            words.data, words.ends[tag_idx + SPDX_TAG.count(" ")], end_offset
        )[1].decode()


def _parse_tag(line: str) -> tuple[expressions.LicenseTerms, set[str]]:
    try:
        postfix = expressions.to_postfix(line)
        return expressions.evaluate(postfix), expressions.extract_identifiers(postfix)
    except ValueError:
        return expressions.LicenseTerms(
            expressions.UNKNOWN_RESTRICTION_SCORE, frozenset([UNREADABLE_TAG])
        ), {UNREADABLE_TAG}
