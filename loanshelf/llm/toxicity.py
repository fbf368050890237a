"""Toxicity classifier trained with positive-unlabelled (PU) learning on confirmed toxic documents and unlabelled text.

No document is treated as a known negative. Features are words and word prefixes, so the model generalises to other
forms of a word. Spark samples the training examples and selects the features that are significantly more frequent in
toxic documents; ``positive_unlabelled`` fits their weights. A text's score is the maximum over its passages, so a long
text neither dilutes an insult nor accumulates incidental matches. Scoring is a single pass without a shuffle.

Training texts are deduplicated. Otherwise the neutral words of a heavily duplicated toxic text would be learned as
toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    log,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from loanshelf.llm.documents import doc_id, document_key, select_id_and_text
from loanshelf.llm.positive_unlabelled import Examples, fit, sigmoid
from loanshelf.llm.ragged import sizes_to_offsets, parent_indices, flag_run_starts
from loanshelf.llm.words import (
    GOLDEN_GAMMA,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    hash_ngrams,
    mix64,
)
from loanshelf.llm.workers import apply_text_udf, map_text_batches
from loanshelf.operators.joins import skew_safe_join
from loanshelf.sources.scratch import materialize, scratch_scope

_PASSAGE_WORDS = 128
_STEM_BYTES = (4, 5, 6, 7)
# Feature selection thresholds: the minimum estimated precision (toxic share of the documents with the feature), and
# the minimum log-likelihood ratio against chance occurrence.
_LEAST_PRECISION, _LEAST_EVIDENCE = 0.5, 3.0
_PENALTY = 0.002
# An underestimated prior rewards false negatives, while the non-negative risk tolerates a slight overestimate.
_PRIOR_MARGIN = 1.15
_EXTREME_PRIOR = 1e-4
# MinHash LSH over word n-grams: near-duplicates match in at least one band.
_GRAM_WORDS, _BANDS, _BAND_HASHES = 3, 6, 6
# Minimum row count and share of all rows for a band hash to mark a near-duplicate cluster. The share bounds the number
# of such hashes at _BANDS / _CROWD_SHARE.
_CROWD_ROWS, _CROWD_SHARE = 20, 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with one weight per hashed feature in ``features``, plus a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, higher if more likely toxic. Null or empty text gets the model's minimum score."""
        return apply_text_udf(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        margins, _ = _featurize_passages(texts, self.features).margins(self.weights)
        return pa.array(sigmoid(margins + self.bias))


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, and a ``digest`` that ignores case and ASCII whitespace and punctuation.

    A large near-duplicate cluster would bias the fit just as exact duplicates do, so its members also collapse to a
    few digests. This call eagerly scans the texts once.
    """
    lsh_keys = apply_text_udf("text", _compute_lsh_keys, "array<long>").alias("marks")
    hashed_df = materialize(
        select_id_and_text(docs).select("doc_id", document_key().alias("key"), lsh_keys)
    )
    *bands, exact_hash = (col("marks")[index] for index in range(_BANDS + 1))
    band_counts = (
        hashed_df.select(explode(array(*bands)).alias("band")).groupBy("band").count()
    )
    hot_bands = (
        band_counts.where(
            col("count") >= max(_CROWD_ROWS, _CROWD_SHARE * hashed_df.count())
        )
        .toArrow()["band"]
        .to_pylist()
    )
    digest = coalesce(
        get(F.filter(array(*bands), lambda band: band.isin(hot_bands)), 0), exact_hash
    )
    return hashed_df.select("doc_id", "key", digest.alias("digest"))


def estimate_toxic_share(
    digests: DataFrame, labels: DataFrame, is_toxic: Column
) -> float:
    """Return the share of distinct labelled texts with any copy matching ``is_toxic``, or zero if none is labelled."""
    doc_labels = (
        labels.groupBy(doc_id())
        .agg(F.max(is_toxic.cast("int")).alias("toxic"))
        .dropna()
    )
    text_labels = (
        skew_safe_join(digests, doc_labels, "doc_id", how="inner")
        .groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
    )
    return text_labels.agg(avg("toxic")).first()[0] or 0.0


def train(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 25_000,
    digests: DataFrame | None = None,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` is in ``confirmed`` as positives, and all ``docs`` as unlabelled text.

    ``prior`` is the estimated share of distinct texts that are toxic. The fit uses a deterministic random sample of at
    most ``max_confirmed`` and ``max_unlabelled`` distinct, untruncated texts. This bounds the data collected to the
    driver while still fitting every informative feature. With no confirmed documents or no informative features, every
    text scores the prior. Pass the result of ``compute_text_digests(docs)`` as ``digests``, if available, to save a scan.
    """
    prior = float(np.clip(prior, _EXTREME_PRIOR, 1 - _EXTREME_PRIOR))
    with scratch_scope(docs.sparkSession):
        if digests is None:
            digests = compute_text_digests(docs)
        positives = _sample_distinct_texts(
            digests.join(confirmed.select(doc_id()), "doc_id", "left_semi"),
            max_confirmed,
            True,
        )
        sample = materialize(
            _join_texts(
                docs,
                positives.union(_sample_distinct_texts(digests, max_unlabelled, False)),
            )
        )
        label_table = (
            sample.select("example", "is_positive").toArrow().sort_by("example")
        )
        example_ids, is_positive = (column.to_numpy() for column in label_table.columns)
        features = _select_features(sample, is_positive, prior)
        if not len(features):
            return ToxicityModel(
                features, np.zeros(0), float(np.log(prior / (1 - prior)))
            )
        examples = _collect_examples(sample, example_ids, features)
    weights, bias = fit(
        examples, is_positive, min(_PRIOR_MARGIN * prior, 1 - _EXTREME_PRIOR), _PENALTY
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _collect_examples(
    sample: DataFrame, example_ids: np.ndarray, features: np.ndarray
) -> Examples:
    """Collect the sample's per-passage feature values, sorted so that the fit doesn't depend on partitioning."""

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        passage_idx, feature, value, text_idx, _ = _featurize_passages(
            batch["text"], features
        )
        passage = passage_idx - np.searchsorted(text_idx, text_idx[passage_idx])
        return pa.record_batch(
            [batch["example"].take(text_idx[passage_idx]), passage, feature, value],
            [*sort_cols, "value"],
        )

    sort_cols = ["example", "passage", "feature"]
    entries = map_text_batches(
        sample,
        featurize_batch,
        "example long, passage long, feature long, value double",
    ).toArrow()
    entries = entries.sort_by([(name, "ascending") for name in sort_cols])
    example, passage, feature, value = (column.to_numpy() for column in entries.columns)
    is_passage_start = flag_run_starts(example, passage)
    example_idx = np.searchsorted(example_ids, example[is_passage_start])
    return Examples(
        np.cumsum(is_passage_start) - 1,
        feature,
        value,
        example_idx,
        (len(example_ids), len(features)),
    )


def _compute_lsh_keys(texts: pa.Array) -> pa.Array:
    """Return each text's LSH band hashes, followed by an exact hash of its letters and digits.

    A text too short to contain an n-gram uses the exact hash for every band.
    """
    normalized = (
        text.casefold().encode().translate(None, NOT_ALPHANUMERIC)
        for text in texts.to_pylist()
    )
    lsh_keys = np.repeat(
        np.fromiter(map(xxh3_64_intdigest, normalized), np.uint64)[:, None],
        _BANDS + 1,
        axis=1,
    )
    words = TokenizedTexts(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    ngram_hashes = hash_ngrams(words.hashes(), _GRAM_WORDS)[
        words.gram_starts(_GRAM_WORDS)
    ]
    has_ngrams = words.counts >= _GRAM_WORDS
    starts = sizes_to_offsets(words.counts[has_ngrams] - _GRAM_WORDS + 1)[:-1]
    for band_idx in range(_BANDS):
        band = np.zeros(len(starts), np.uint64)
        for _ in range(_BAND_HASHES):
            ngram_hashes *= GOLDEN_GAMMA
            band = mix64(band + np.minimum.reduceat(ngram_hashes, starts))
        lsh_keys[has_ngrams, band_idx] = band
    return pa.FixedSizeListArray.from_arrays(
        lsh_keys.ravel().view(np.int64), _BANDS + 1
    ).cast(pa.list_(pa.int64()))


def _sample_distinct_texts(
    digests: DataFrame, sample_size: int, is_positive: bool
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts, one ``key`` each. Duplicates don't raise a text's sampling odds."""
    sampled = (
        digests.groupBy("digest")
        .agg(F.min("key").alias("key"))
        .orderBy("digest")
        .limit(sample_size)
    )
    label = lit(is_positive).alias("is_positive")
    return sampled.select(xxhash64(label, "digest").alias("example"), label, "key")


def _join_texts(docs: DataFrame, sampled_keys: DataFrame) -> DataFrame:
    """Attach one ``text`` to each sampled example. Only the sampled keys are broadcast, and only their texts shuffled."""
    texts = (
        select_id_and_text(docs)
        .select(document_key().alias("key"), "text")
        .join(broadcast(sampled_keys), "key")
    )
    return texts.groupBy("example", "is_positive").agg(F.max("text").alias("text"))


def _select_features(
    sample: DataFrame, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    num_positives = int(is_positive.sum())
    num_unlabelled = int((~is_positive).sum())
    if not num_positives or not num_unlabelled:
        return np.zeros(0, np.int64)
    counts = map_text_batches(
        sample,
        _count_document_frequencies,
        "feature long, in_positives long, in_all long",
    )
    totals = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    in_positives = col("in_positives")
    positive_rate = in_positives / num_positives
    unlabelled_rate = (col("in_all") - in_positives) / num_unlabelled
    lift = positive_rate / greatest(unlabelled_rate, prior * positive_rate)
    log_likelihood_ratio = in_positives * (log(lift) - 1 + try_divide(lit(1), lift))
    candidates = totals.where(
        (lift > max(1, _LEAST_PRECISION / prior))
        & (log_likelihood_ratio >= _LEAST_EVIDENCE)
    )
    return np.sort(candidates.select("feature").toArrow()["feature"].to_numpy())


def _extract_feature_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and hash of every feature occurrence, and the offsets that group the words by text."""
    words = TokenizedTexts(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    word_indices = [np.arange(len(words))]
    hashes = [words.hashes()]
    for prefix_len in _STEM_BYTES:
        word_indices.append(np.flatnonzero(words.ends - words.starts >= prefix_len))
        hashes.append(mix64(words.stems(prefix_len)[word_indices[-1]]))
    return (
        np.concatenate(word_indices),
        np.concatenate(hashes).view(np.int64),
        words.bounds,
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    word_idx, hashes, offsets = _extract_feature_occurrences(batch["text"])
    feature_codes, features = pd.factorize(hashes)
    pairs = np.sort(feature_codes * len(batch) + parent_indices(offsets)[word_idx])
    feature_idx, text_idx = np.divmod(pairs[flag_run_starts(pairs)], len(batch))
    is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)[text_idx]
    occurrences = {"in_positives": feature_idx[is_positive], "in_all": feature_idx}
    counts = {
        name: np.bincount(values, minlength=len(features))
        for name, values in occurrences.items()
    }
    return pa.record_batch({"feature": features, **counts})


def _featurize_passages(texts: pa.Array, features: np.ndarray) -> Examples:
    """Return log-scaled feature counts for each passage that contains a feature. Passages overlap by half."""
    word_idx, hashes, offsets = _extract_feature_occurrences(texts)
    feature_idx = pd.Index(features).get_indexer(hashes)
    word_idx = word_idx[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]
    text_idx = np.searchsorted(offsets, word_idx, "right") - 1
    half_passage_key = text_idx << 32 | (word_idx - offsets[text_idx]) // (
        _PASSAGE_WORDS // 2
    )
    passage_keys, passage_idx = np.unique(
        np.concatenate([half_passage_key, half_passage_key + 1]), return_inverse=True
    )
    entries, counts = np.unique(
        passage_idx << 32 | np.tile(feature_idx, 2), return_counts=True
    )
    shape = len(texts), len(features)
    return Examples(
        entries >> 32,
        entries & 0xFFFFFFFF,
        np.log2(1 + counts),
        passage_keys >> 32,
        shape,
    )
