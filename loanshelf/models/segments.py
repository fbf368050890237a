"""Borrower segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from loanshelf.functions.dates import is_late
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize


def build_borrower_features(db: Database) -> DataFrame:
    """Return each borrower's loan count, late-return count, and days from their last checkout to the latest overall."""
    latest_loan_date = db.loans.agg(F.max("date_taken_out")).scalar()
    member_stats = db.loans.groupBy("member_id").agg(
        count("*").alias("total_loans"),
        count_if(is_late()).alias("late_returns"),
        F.max("date_taken_out").alias("last_loan"),
    )
    borrowers = member_stats.join(db.members.select("member_id"), "member_id")
    return borrowers.withColumn(
        "days_idle", datediff(latest_loan_date, "last_loan")
    ).drop("last_loan")


def member_segments(db: Database, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster borrowers with k-means on loan count, late-return rate and recency.

    The three features are standardised so that they carry equal weight. Segments are numbered in ascending order of
    borrowing volume.
    """
    borrowers = materialize(build_borrower_features(db))
    features = [
        log("total_loans"),
        col("late_returns") / col("total_loans"),
        log1p("days_idle"),
    ]
    stats = borrowers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if stats[0][0] is None:
        return borrowers.withColumn("segment", lit(1))

    z_scores = [
        (feature - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    train_df = borrowers.select(array_to_vector(array(z_scores)).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        train_df
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = array(
        [
            sum((z - coord) ** 2 for z, coord in zip(z_scores, centroid))
            for centroid in centroids
        ]
    )
    return borrowers.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int")
    )
