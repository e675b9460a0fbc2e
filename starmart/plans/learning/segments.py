"""Investor segmentation: k-means on each investor's allocation of commitments across asset classes."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sums import sums_by_category
from starmart.operators.joins import lookup
from starmart.plans.intermediate import join_fund_attributes
from starmart.plans.learning.records import warn_unless_converged
from starmart.plans.raw import ASSET_CLASSES, RawTables
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

# Maps each share column, such as share_short_term_notes, to its asset class.
SHARE_COLUMNS = {
    "share_" + name.lower().replace(" ", "_").replace("-", "_"): name
    for name in ASSET_CLASSES
}
# One run of k-means can end in a poor local optimum, so the best of several is kept.
SEEDS = (1, 2, 3)


def build_allocation_profiles(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each investor's `committed` total in the accepted asset classes, and each class's share of it."""
    subscriptions = transactions.where(
        "txn_type = 'subscription' AND amount > 0 AND investor_id IS NOT NULL"
    )
    valid_funds = funds.where(F.col("asset_class").isin(*ASSET_CLASSES))
    return (
        join_fund_attributes(subscriptions, valid_funds, "asset_class", known_only=True)
        .groupBy("investor_id")
        .agg(
            F.sum("amount").alias("committed"),
            *sums_by_category("asset_class", "amount", SHARE_COLUMNS)
        )
        .withColumns({name: F.col(name) / F.col("committed") for name in SHARE_COLUMNS})
    )


def assign_segments(
    profiles: DataFrame, segments: int, max_iterations: int
) -> DataFrame:
    """Cluster the profiles and add a `segment` label. With too few distinct profiles, some labels are unused."""
    shares = F.array(*SHARE_COLUMNS)
    # Spark's k-means needs at least two distinct points.
    if not profiles.agg(F.min(shares) != F.max(shares)).first()[0]:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(shares))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, maxIter=max_iterations, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, {str(seed): partial(fit, seed) for seed in SEEDS}
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    warn_unless_converged(
        "investor_segments", best_model.summary.numIter, max_iterations
    )
    return best_model.transform(features_df).drop("features")


def investor_segments(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    segments: int = 5,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each investor to a segment and compute their distance from its centroid.

    The centroids are stored in `investor_segment_profiles`.
    """
    raw = RawTables(spark, source_dir)
    profiles = materialize(
        build_allocation_profiles(raw["fund_transactions"], raw["funds"])
    )
    labelled = assign_segments(profiles, segments, max_iterations)
    means = labelled.groupBy("segment").agg(
        F.count("*").alias("investor_count"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS)
    )
    stored_means = Warehouse(spark, target_dir)["investor_segment_profiles"].replace(
        means
    )
    centroids = stored_means.select("segment", F.struct(*SHARE_COLUMNS).alias("centre"))
    distance = F.sqrt(
        sum((F.col(name) - F.col("centre")[name]) ** 2 for name in SHARE_COLUMNS)
    )
    return lookup(labelled, centroids, ["segment"]).select(
        "investor_id", "committed", "segment", distance.alias("distance")
    )
