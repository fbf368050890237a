"""Corpus jobs. Each applies one operator, with production settings, to the ``documents`` table in a data directory.

The jobs output digests instead of token ids and texts, for audits and comparisons. Use the operators directly to get
the content itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from loanshelf.llm import (
    exact_dedup,
    importance,
    licenses,
    packing,
    sentencepiece_bpe,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from loanshelf.llm.documents import (
    doc_id,
    filter_by_doc_ids,
    read_documents,
    read_labels,
)
from loanshelf.llm.tokenizing import ID_TYPE, TextEncoder, resolve_tokenizer_path
from loanshelf.sources.scratch import scratch_scope, temporary_folder

SEQUENCE_TOKENS = 2048
REPEAT_WINDOW_WORDS = 35
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOXICITY_THRESHOLD = 0.7


def is_held_out() -> Column:
    """Return true for the third of ids whose toxicity labels are held out for evaluation, and false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a classifier on ``docs``. Labels that aren't held out provide the positive examples and the class prior."""
    train_labels = labels.select("doc_id", "toxic").filter(
        ~is_held_out() & col("doc_id").isNotNull()
    )
    is_toxic = col("toxic").cast("int") == 1
    with scratch_scope(docs.sparkSession):
        digests = toxicity.compute_text_digests(docs)
        prior = toxicity.estimate_toxic_share(digests, train_labels, is_toxic)
        return toxicity.train(
            docs, train_labels.filter(is_toxic), prior, digests=digests
        )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces to pack, with their token ids and a checksum. Each document ends with token id 0."""
    encoder = TextEncoder(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    return packing.split_into_pieces(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of 2,048 tokens and return the placement of each piece."""
    return packing.pack(
        build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    token_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back their index. ``token_dir`` defaults to a temporary directory."""
    token_dir = token_dir or f"{temporary_folder(spark)}/tokens"
    encoder = TextEncoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        memo_bits=21,
    )
    token_files.write_token_files(read_documents(spark, data_dir), encoder, token_dir)
    return (
        token_files.read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate 35-word passages, and hash the remaining text."""
    deduplicated = substring_dedup.find_repeated_passages(
        read_documents(spark, data_dir).select(doc_id(), "text"), REPEAT_WINDOW_WORDS
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_labels(spark, data_dir))
    scored = docs.select(
        doc_id(), is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir)
    ).withColumnRenamed("digest", "text_sha256")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, restriction score and positions of the three most common notices."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licenses.BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("labels").alias("labels"),
        "score",
        format_labels("binding").alias("binding"),
    )


def quality_sample(
    spark: SparkSession, data_dir: str, share: float | None = None
) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and flag a sample drawn by that weight.

    ``share`` is the fraction to keep. It defaults to the high-quality fraction of the labelled documents, or to 1 if
    there are no labels.
    """
    docs = read_documents(spark, data_dir).select(doc_id(), "text")
    labels = read_labels(spark, data_dir)
    is_high_quality = col("quality").cast("int") == 1
    if share is None:
        share = labels.agg(
            coalesce(avg(is_high_quality.cast("int")), lit(1.0))
        ).first()[0]
    target_docs = filter_by_doc_ids(docs, labels.filter(is_high_quality))
    return importance.resample(docs, importance.fit(docs, target_docs), share)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its connected component at Hamming distance <= 4."""
    clusters = simhash.find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and of the decoded text."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    decoded = sentencepiece_bpe.decode(
        sentencepiece_bpe.encode(read_documents(spark, data_dir), model_path),
        model_path,
    )
    return decoded.select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
