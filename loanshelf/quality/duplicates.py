"""Detect duplicate catalog items and near-duplicate item requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    when,
    xxhash64,
)

from loanshelf.functions.text import work_key
from loanshelf.operators.joins import (
    salted_join,
    skew_safe_semi_join,
    skew_safe_anti_join,
    lookup_by_keys,
)
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize

_WORK_KEY_COLUMNS = ("author_key", "title_key")
_WHOLE, _SHORTENED = 0, -1


def duplicate_catalog_items(db: Database) -> DataFrame:
    """Return items that duplicate the title and author of an item with a lower id."""
    items = db.catalog_items.withColumns(work_key())
    groups = items.groupBy(*_WORK_KEY_COLUMNS).agg(
        F.min("item_id").alias("first_item_id"), count("*").alias("group_size")
    )
    return (
        salted_join(
            items,
            groups.filter(col("group_size") > 1),
            *_WORK_KEY_COLUMNS,
            row_id="item_id",
        )
        .filter(col("item_id") > col("first_item_id"))
        .select("item_id", "first_item_id", "group_size", "item_title", "author")
    )


def near_duplicate_item_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Return requests for new works whose title is at edit distance 1 from a catalog title by the same author.

    Avoids a pairwise comparison of each author's titles. Two semi-joins, on title length and on prefix or suffix, prune
    titles that cannot match. The remaining candidates are joined on *signatures* that are equal only for titles one
    edit apart, so the join produces only near matches, no matter how many titles an author has.
    """
    length = F.length("title_key")
    requests = requests.dropna(subset=["item_title", "author"]).withColumns(work_key())
    items = db.catalog_items.withColumns(work_key()).withColumn("length", length)
    candidate_lengths = requests.select(
        "author_key", explode(sequence(length - 1, length + 1)).alias("length")
    )
    requested_works = requests.select(*_WORK_KEY_COLUMNS).distinct()

    catalog_works = skew_safe_semi_join(
        items, candidate_lengths, "author_key", "length"
    ).groupBy(*_WORK_KEY_COLUMNS)
    catalog_works = catalog_works.agg(
        count("*").alias("items"), F.min("item_id").alias("item_id")
    )
    catalog_works = materialize(
        _filter_by_prefix_or_suffix(catalog_works, requested_works)
    )
    new_works = materialize(
        _filter_by_prefix_or_suffix(
            skew_safe_anti_join(requested_works, catalog_works, *_WORK_KEY_COLUMNS),
            catalog_works,
        )
    )

    # Force a sort-merge join: the planner underestimates the exploded row count and would broadcast the signatures.
    catalog_signatures = _explode_title_signatures(
        catalog_works, whole=_SHORTENED, shortened=_WHOLE
    ).hint("merge")
    near_matches = (
        _explode_title_signatures(new_works, whole=_WHOLE, shortened=_SHORTENED)
        .join(
            catalog_signatures.withColumnRenamed("title_key", "held_title"),
            ["author_key", "signature"],
        )
        .drop("signature")
        .distinct()
        .filter(levenshtein("title_key", "held_title", threshold=1) == 1)
        .groupBy(*_WORK_KEY_COLUMNS)
        .agg(F.min("item_id").alias("item_id"), F.sum("items").alias("near_matches"))
    )
    titles = lookup_by_keys(db.catalog_items, catalog_works, "item_id").select(
        "item_id", col("item_title").alias("catalog_title")
    )
    return salted_join(
        requests, near_matches.join(titles, "item_id"), *_WORK_KEY_COLUMNS, row_id="seq"
    ).select(
        "seq",
        col("item_title").alias("requested_title"),
        "item_id",
        "catalog_title",
        "near_matches",
    )


def _filter_by_prefix_or_suffix(works: DataFrame, other_works: DataFrame) -> DataFrame:
    """Keep works whose title shares a prefix or suffix with a title by the same author in ``other_works``.

    A single edit always leaves the first or last half of the shorter title unchanged, so no match is lost.
    """
    title = col("title_key")
    length = F.length("title_key")
    blocking_keys = [
        xxhash64(
            "author_key",
            shorter_length,
            lit(side),
            substring_fn(title, floor(shorter_length / 2).cast("int")),
        )
        for shorter_length in (length, length - 1)
        for side, substring_fn in enumerate((left, right))
    ]
    blocking_key = explode(array(blocking_keys)).alias("half")
    return (
        skew_safe_semi_join(
            works.select("*", blocking_key), other_works.select(blocking_key), "half"
        )
        .drop("half")
        .distinct()
    )


def _explode_title_signatures(
    works: DataFrame, whole: int, shortened: int
) -> DataFrame:
    """Explode ``works`` into one row per hashed title ``signature``, based on single-character deletions.

    Titles differ by a substitution if they are equal after deleting the same position, so each deletion variant is
    tagged with its position. They differ by an insertion if a deletion variant of one equals the other's full title, so
    the full title is also emitted with the tag ``whole`` and its deletion variants with the tag ``shortened``. The two
    sides of the join swap these tags.
    """
    title = col("title_key")
    position = col("position")
    deletion_hash = xxhash64(overlay(title, lit(""), position, lit(1)))
    full_signatures = array(xxhash64(xxhash64(title), lit(whole)))
    deletion_signatures = array(
        xxhash64(deletion_hash, position), xxhash64(deletion_hash, lit(shortened))
    )
    return (
        works.withColumn("position", explode(sequence(lit(0), F.length(title))))
        .withColumn(
            "signature",
            explode(
                when(position == 0, full_signatures).otherwise(deletion_signatures)
            ),
        )
        .drop("position")
    )
