"""Author recommendations using cluster-based collaborative filtering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from loanshelf.operators.frames import spread, top_n_per_group
from loanshelf.operators.joins import skew_safe_join
from loanshelf.operators.numbering import with_row_number
from loanshelf.reports.authors import AuthorIndex
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize

# Smoothing pseudo-counts: readers per author, allocated by cluster size, and interactions per cluster, allocated by
# global author popularity.
_PRIOR_READERS, _PRIOR_READINGS = 8, 200
_RANKS_PER_ROW = 1_024


def recommend_authors(
    db: Database,
    cutoff: date,
    top_n: int = 10,
    num_clusters: int = 32,
    num_iterations: int = 2,
) -> DataFrame:
    """Recommend the ``top_n`` authors not yet borrowed, best first, to each member with a loan before ``cutoff``.

    Members are assigned to ``num_clusters`` clusters, initially by their most borrowed author and then iteratively to
    the cluster whose readers best match their authors. Each cluster ranks all authors, and a member gets the top-ranked
    ones they haven't read. Loans are not sampled, and the cost scales with loans rather than members times authors.
    """
    authors = AuthorIndex(db)
    loans = db.loans.filter(col("date_taken_out") < cutoff).join(
        db.members, "member_id", "left_semi"
    )
    interactions = materialize(
        loans.join(authors.of_items, "item_id")
        .groupBy("member_id", "author_no")
        .count()
    )

    top_author = max_by("author_no", struct("count", xxhash64("author_no")))
    assignments = interactions.groupBy("member_id").agg(
        (top_author % num_clusters).cast("int").alias("taste")
    )
    for _ in range(num_iterations):
        assignments = _reassign_clusters(
            interactions.join(materialize(assignments), "member_id"), num_clusters
        )
    assignments = materialize(assignments)

    rankings = _rank_authors_by_cluster(
        _count_readers_by_cluster(
            interactions.join(assignments, "member_id"), num_clusters
        ),
        interactions.count(),
    )
    return authors.named(
        _top_unread_authors(assignments, rankings, interactions, top_n)
    ).select("member_id", "place", "author")


def _count_readers_by_cluster(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Return a ``readers`` array for each author, holding the reader count per cluster."""
    count_exprs = ", ".join(
        f"count_if(taste = {cluster})" for cluster in range(num_clusters)
    )
    return materialize(
        interactions.groupBy("author_no").agg(
            expr(f"array({count_exprs})").alias("readers")
        )
    )


def _reassign_clusters(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each member to their most likely cluster (``taste``), based on all other members' interactions.

    Log-likelihoods are summed as integer millionths, so the total doesn't depend on summation order.
    """
    cluster_sizes = dict(interactions.groupBy("taste").count().collect()) or {0: 1}

    def build_score_sql(cluster: int) -> str:
        other_readers = f"readers[{cluster}] - int(taste = {cluster})"
        pseudo_count = (
            _PRIOR_READERS * cluster_sizes[cluster] / sum(cluster_sizes.values())
        )
        return f"struct(sum(bigint(1e6 * log1p(({other_readers}) / {pseudo_count:e}))) AS score, {cluster} AS taste)"

    best_cluster = expr(
        f"array_max(array({', '.join(map(build_score_sql, sorted(cluster_sizes)))})).taste"
    ).alias("taste")
    return (
        skew_safe_join(
            interactions,
            _count_readers_by_cluster(interactions, num_clusters),
            "author_no",
        )
        .groupBy("member_id")
        .agg(best_cluster)
    )


def _rank_authors_by_cluster(
    reader_counts: DataFrame, num_interactions: int
) -> DataFrame:
    """Return the ``rank`` of every author within each cluster."""
    global_share = aggregate(
        "readers", lit(0).cast("long"), lambda acc, x: acc + x
    ) / max(num_interactions, 1)
    scored = reader_counts.select(
        "author_no",
        global_share.alias("share"),
        posexplode("readers").alias("taste", "own"),
    )
    score = col("own") + _PRIOR_READINGS * col("share")
    numbered = with_row_number(
        scored, "position", order=["taste", score.desc(), "author_no"]
    )
    return numbered.select(
        "taste",
        ((col("position") - 1) % max(reader_counts.count(), 1) + 1).alias("rank"),
        "author_no",
    )


def _top_unread_authors(
    assignments: DataFrame, rankings: DataFrame, interactions: DataFrame, top_n: int
) -> DataFrame:
    """Return each member's ``top_n`` highest-ranked unread authors.

    Checking ranks up to ``top_n`` plus the number of authors the member has read always yields enough candidates. For
    heavy readers, that range is split across several tasks to avoid skew.
    """
    first_rank = col("first_rank")
    last_rank = col("count") + top_n
    unread = (
        assignments.join(interactions.groupBy("member_id").count(), "member_id")
        .withColumn(
            "first_rank", explode(sequence(lit(1), last_rank, lit(_RANKS_PER_ROW)))
        )
        .transform(spread, "member_id", "first_rank")
        .withColumn(
            "rank",
            explode(
                sequence(first_rank, least(first_rank + _RANKS_PER_ROW - 1, last_rank))
            ),
        )
        .join(rankings.hint("shuffle_hash"), ["taste", "rank"])
        .join(interactions, ["member_id", "author_no"], "left_anti")
    )
    return top_n_per_group(unread, ["member_id"], ["rank"], top_n).select(
        "member_id", "place", "author_no"
    )
