"""Reports on author popularity and author-to-author transitions. Names are compared and returned in lower case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from loanshelf.functions.text import normalize_text
from loanshelf.operators.frames import top_n_per_group
from loanshelf.operators.graphs import page_rank
from loanshelf.operators.joins import lookup_by_keys
from loanshelf.operators.numbering import with_row_number
from loanshelf.operators.ordered import OrderedGroups
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize


class AuthorIndex:
    """Surrogate keys for the catalogue's authors, assigned in name order, so shuffles carry integers and not names."""

    def __init__(self, db: Database):
        items = _item_authors(db)
        self.names = with_row_number(
            items.select("author").distinct(), "author_no", order=["author"]
        )
        self.of_items = materialize(items.join(self.names, "author").drop("author"))

    def named(
        self, df: DataFrame, key_col: str = "author_no", name_col: str = "author"
    ) -> DataFrame:
        """Look up the author key in ``key_col`` and add the author's name to ``df`` as ``name_col``."""
        return df.join(self.names.toDF(name_col, key_col), key_col)

    def moves(self, loans: DataFrame) -> DataFrame:
        """Count direct transitions (``moves``) and distinct ``borrowers`` from ``author_no`` to ``next_no``."""
        by_member = OrderedGroups(
            loans, keys=["member_id"], order=["date_taken_out", "loan_id"]
        )
        loans_with_author = by_member.rows.join(self.of_items, "item_id")
        return (
            by_member.before(loans_with_author, previous=by_member.latest("author_no"))
            .select(
                "member_id", "previous.author_no", col("author_no").alias("next_no")
            )
            .filter(col("author_no") != col("next_no"))
            .groupBy("author_no", "next_no")
            .agg(
                count_distinct("member_id").alias("borrowers"),
                count("*").alias("moves"),
            )
        )


def _item_authors(db: Database) -> DataFrame:
    return db.catalog_items.select("item_id", normalize_text("author").alias("author"))


def authors_borrowed_next(db: Database, top_n: int = 5) -> DataFrame:
    """For each author, return the ``top_n`` authors borrowed next, ranked by distinct borrowers."""
    author_index = AuthorIndex(db)
    order = [desc("borrowers"), desc("moves"), "next_no"]
    ranked = top_n_per_group(author_index.moves(db.loans), ["author_no"], order, top_n)
    ranked_with_names = author_index.named(
        author_index.named(ranked), "next_no", "next_author"
    )
    return ranked_with_names.select(
        "author", "place", "next_author", "borrowers", "moves"
    )


def author_rank(db: Database, iterations: int = 15) -> DataFrame:
    """Compute the PageRank of every borrowed author, weighting each transition edge by its distinct borrowers."""
    authors = AuthorIndex(db)
    nodes = (
        lookup_by_keys(authors.of_items, db.loans, "item_id")
        .select(col("author_no").alias("node"))
        .distinct()
    )
    edges = authors.moves(db.loans).drop("moves").toDF("source", "target", "weight")
    return authors.named(page_rank(nodes, edges, iterations), "node").select(
        "author", "score"
    )


def frequent_authors(db: Database, support_denominator: int = 1_000) -> DataFrame:
    """Return authors who account for at least ``1 / support_denominator`` of all loans.

    Pre-aggregating by item makes the shuffle so small that a sketch would save nothing, so the estimates are exact.
    """
    item_counts = db.loans.groupBy("item_id").count().join(_item_authors(db), "item_id")
    author_counts = materialize(
        item_counts.groupBy("author").agg(F.sum("count").alias("estimated_loans"))
    )
    total = lit(author_counts.agg(F.sum("estimated_loans")).first()[0]).cast("bigint")
    return author_counts.filter(
        col("estimated_loans") * support_denominator >= total
    ).withColumn("all_loans", total)
