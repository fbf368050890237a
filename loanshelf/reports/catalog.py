"""Catalogue search and item availability counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_instr,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loanshelf.functions.wildcards import (
    is_plain,
    extract_literal_parts,
    term_regex_sql,
    title_contains,
)
from loanshelf.operators.frames import top_n_per_group
from loanshelf.schema import AVAILABLE
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize

PAGE_SIZE = 20

# A term's join key is a 4-gram if it has four consecutive literal characters, else a 1-gram, else the empty string.
_WIDE, _NARROW = 4, 1
_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_SEARCH = 64


def order_by_newest(items: DataFrame) -> DataFrame:
    return items.orderBy(desc("year_of_publication"), "item_id")


def filter_items_by_title(db: Database, term: str | None) -> DataFrame:
    """Return items of any status whose title contains ``term``. See ``functions.wildcards`` for the term syntax."""
    return (
        db.catalog_items.withColumn("term", lit(term).cast("string"))
        .filter(title_contains("term"))
        .drop("term")
    )


def search_catalog(db: Database, term: str | None) -> DataFrame:
    """Return the results of ``filter_items_by_title``, sorted by publication year descending."""
    return order_by_newest(filter_items_by_title(db, term))


def search_catalog_batch(
    db: Database, terms: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of results and the total match count for each saved search in ``terms``.

    To avoid a cross join, each term is joined to titles on an *anchor*, an n-gram of its literal text that any match
    must contain. Only those candidates are checked against the full term. Terms that differ only in case or in leading
    or trailing ``%`` are deduplicated, so all match-all terms share one count and one page.
    Matches are counted and limited to a page within the scan, so the full match set is never written or shuffled.
    """
    terms = terms.withColumn("term", btrim(lower("term"), lit("%")))
    distinct_terms = terms.groupBy("term").agg(F.min("term_id").alias("search_id"))
    searches = materialize(_prepare_search_terms(distinct_terms))
    size = (
        searches.agg(
            F.sum(octet_length("regex") + octet_length("needle") + _BYTES_PER_SEARCH)
        ).first()[0]
        or 0
    )
    matches = _find_search_matches(
        db, broadcast(searches) if size <= _MAX_BROADCAST_BYTES else searches
    )

    pages = top_n_per_group(
        matches, ["search_id"], [desc("year_of_publication"), "item_id"], page_size
    )
    match_counts = matches.groupBy("search_id").agg(count("*").alias("total_matches"))
    results = terms.join(distinct_terms, "term").join(
        pages.join(match_counts, "search_id"), "search_id"
    )
    return (
        materialize(results.drop("term").withColumnRenamed("place", "match_no"))
        .join(db.catalog_items.select("item_id", "item_title"), "item_id")
        .select(
            "term_id",
            "match_no",
            "item_id",
            "item_title",
            "year_of_publication",
            "total_matches",
        )
    )


def _find_search_matches(db: Database, searches: DataFrame) -> DataFrame:
    title = col("title")
    position = col("position")
    titles = db.catalog_items.select(
        "item_id", "year_of_publication", lower("item_title").alias("title")
    )
    anchors = array(
        [_anchor_hash(title, position, width) for width in (_WIDE, _NARROW)]
    )
    ngrams = titles.withColumn("position", explode(sequence(lit(1), length(title) + 1)))
    ngrams = ngrams.withColumn("anchor", explode(anchors))

    # Match only the first occurrence of ``needle`` to avoid duplicates. An empty one matches just past the title's end.
    first_position = when(col("needle") == "", position).otherwise(
        F.position("needle", title)
    )
    is_match = (position == first_position) & (
        col("is_plain") | (regexp_instr(title, "regex") > 0)
    )
    return (
        ngrams.join(searches, "anchor")
        .filter(is_match)
        .select("search_id", "item_id", "year_of_publication")
    )


def _anchor_hash(text: Column, position: Column, width: int) -> Column:
    """Hash a substring for use as a join key, because joining on an integer is several times faster than on a string."""
    return xxhash64(lit(width), substring(text, position, width))


def _prepare_search_terms(terms: DataFrame) -> DataFrame:
    """Drop unmatchable terms and add each term's longest literal (``needle``) and its prefix hash (``anchor``)."""
    literals = transform(
        extract_literal_parts("term"),
        lambda part: struct(length(part), part.alias("text")),
    )
    needle, start = col("needle"), lit(1)
    anchor = when(
        length(needle) >= _WIDE, _anchor_hash(needle, start, _WIDE)
    ).otherwise(_anchor_hash(needle, start, _NARROW))
    return (
        terms.withColumn("regex", expr(term_regex_sql("term")))
        .dropna()
        .withColumn("needle", coalesce(array_max(literals)["text"], lit("")))
        .withColumns({"anchor": anchor, "is_plain": is_plain(col("term"))})
    )


def available_item_counts(db: Database) -> DataFrame:
    """Count available items per item type, including types with none."""
    counts = (
        db.catalog_items.filter(col("item_status_id") == AVAILABLE)
        .groupBy("item_type_id")
        .count()
    )
    type_counts = db["item_types"].join(counts, "item_type_id", "left")
    return type_counts.select(
        "item_type_id", zeroifnull("count").alias("available_items")
    )
