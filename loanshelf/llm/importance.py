"""Document selection by importance resampling.

Following Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling" (2023), target
and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its likelihood ratio
under the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, shiftrightunsigned, xxhash64

from loanshelf.llm.documents import clean_text, document_key
from loanshelf.llm.ragged import to_binary_array, flatten_bytes, parent_indices
from loanshelf.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    TokenizedTexts,
    flag_bytes,
    hash_ngrams,
)
from loanshelf.llm.workers import apply_text_udf, ship_package, split_text_batches
from loanshelf.operators.numbering import with_row_number
from loanshelf.sources.scratch import materialize

_PUNCTUATION = set(NOT_ALPHANUMERIC) - set(WHITE_SPACE)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column | str = "text") -> Column:
        """Return the log weight: positive if the text is likelier under the target model, 0 if it is null or blank."""
        return apply_text_udf(text, self._log_weights, "double")

    def _log_weights(self, texts: pa.Array) -> pa.Array:
        text_indices, bucket_ids = _hash_ngrams(texts, len(self.log_ratios))
        return pa.array(
            np.bincount(text_indices, self.log_ratios[bucket_ids], len(texts)),
            pa.float64(),
        )


def fit(
    raw: DataFrame, target: DataFrame, num_buckets: int = 10_000
) -> ImportanceModel:
    """Fit the model on the n-gram counts of all rows of both tables. Only bucket totals are collected to the driver.

    The target distribution is smoothed towards the raw one, so all log weights are 0 if there is no target text.
    """
    raw_counts = _count_buckets(raw, num_buckets)
    target_counts = _count_buckets(target, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return ImportanceModel(np.log(target_probs / raw_probs))


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``log_weight``, the noisy ``priority``, ``rank`` and ``kept``.

    Exactly ``round(share * rows)`` rows are kept. The noise is a hash of the seed, id and text, so the sample is
    deterministic across reruns and retries. Ties are broken by the smaller id, and duplicate rows get consecutive
    ranks. Range partitions are ranked in parallel.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2.0**52
    weighted = docs.select(
        document_key().alias("key"), model.log_weight().alias("log_weight")
    )
    perturbed = materialize(
        weighted.withColumn("priority", col("log_weight") - log(-log(uniform)))
    )
    is_kept = col("rank") <= round(share * perturbed.count())
    ranked = with_row_number(perturbed, "rank", [desc("priority"), "key"])
    return ranked.select(
        "key.doc_id", "log_weight", "priority", "rank", is_kept.alias("kept")
    )


def _count_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                _hash_ngrams(batch["text"], num_buckets)[1], minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    ship_package(docs.sparkSession)
    partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), num_buckets)


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's text index and bucket. Tokens are lower-cased words and punctuation runs."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    splits = np.flatnonzero(np.diff(flag_bytes(data.tobytes(), _PUNCTUATION))) + 1
    tokens = TokenizedTexts(
        to_binary_array(
            np.insert(data, splits, ord(" ")),
            offsets + np.searchsorted(splits, offsets),
        )
    )
    text_indices = parent_indices(tokens.bounds)
    unigrams = tokens.hashes()
    bigram_starts = tokens.gram_starts(2)
    hashes = np.concatenate([unigrams, hash_ngrams(unigrams, 2)[bigram_starts]])
    return np.concatenate([text_indices, text_indices[bigram_starts]]), (
        hashes % np.uint64(num_buckets)
    ).astype(np.intp)
