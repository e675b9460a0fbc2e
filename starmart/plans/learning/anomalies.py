"""Anomaly detection for transactions that pass the assertions but look wrong, such as an amount entered in cents.

Log amounts are modelled as a baseline for the transaction type and fund, plus an effect for the size
of the investor's position. Sparse groups are shrunk towards their parent group: a fund towards the
type baseline, and a position towards the investor's other positions. All effects are estimated with
aggregates that support map-side combining. The score is the absolute residual divided by its spread.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sums import clip
from starmart.operators.joins import lookup, union_all
from starmart.operators.timeline import Timeline
from starmart.plans.intermediate import (
    has_unknown_type,
    deduplicate_transactions,
    join_fund_attributes,
)
from starmart.plans.raw import RawTables
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

# Cap on a single row's contribution to its fund effect, on the log scale.
MAX_DEVIATION = 3.0
# Weight of the investor-level prior in a position effect, as an equivalent number of rows.
INVESTOR_WEIGHT = 0.5
# Lower bound on the spread, so that low-variance types such as fees do not flag trivial deviations.
MIN_SPREAD = 0.5
# Scale factor from median absolute deviation to standard deviation, for a normal distribution.
MAD_TO_STDDEV = 1.4826

_FUND_TYPE_KEY = ["fund_id", "txn_type"]
_POSITION_KEY = ["investor_id", "fund_id"]


def get_valid_transactions(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the latest record per transaction, excluding null amounts, unknown types and unknown funds."""
    joined = join_fund_attributes(
        deduplicate_transactions(transactions),
        funds.withColumn("known", F.lit(True)),
        "known",
    )
    is_valid = ~has_unknown_type().eqNullSafe(True) & (
        F.col("fund_id").isNull() | F.col("known")
    )
    return joined.where(is_valid & F.col("amount").isNotNull()).drop(
        "known", "loaded_at"
    )


def _median(log_value: Column) -> Column:
    """Compute the median of values floored to two decimals.

    Spark keeps a count per distinct value, and flooring the logarithms leaves only a few thousand.
    """
    return F.median(F.floor(log_value * 100)) / 100


def estimate_fund_effects(training_df: DataFrame) -> DataFrame:
    """Estimate the `fund_effect` per fund and type, shrunk towards 0 by one pseudo-observation."""
    effect = F.sum(clip(F.col("residual"), MAX_DEVIATION)) / (F.count("*") + 1)
    return training_df.groupBy(*_FUND_TYPE_KEY).agg(effect.alias("fund_effect"))


def estimate_position_effects(training_df: DataFrame) -> DataFrame:
    """Estimate each `position_effect`, with the number of rows it is based on as `evidence`.

    Each position's largest and smallest residuals are trimmed, so that an outlier cannot mask itself.
    """
    trimmed_count = F.greatest(F.count("*") - 2, F.lit(0))
    trimmed_sum = F.when(
        trimmed_count > 0, F.sum("residual") - F.max("residual") - F.min("residual")
    ).otherwise(0)
    positions = materialize(
        training_df.groupBy(*_POSITION_KEY).agg(
            trimmed_sum.alias("sum"), trimmed_count.alias("evidence")
        )
    )
    investors = positions.groupBy("investor_id").agg(
        (F.sum("sum") / (F.sum("evidence") + 1)).alias("usual")
    )
    effect = (F.col("sum") + INVESTOR_WEIGHT * F.col("usual")) / (
        F.col("evidence") + INVESTOR_WEIGHT
    )
    return lookup(positions, investors, ["investor_id"]).select(
        *_POSITION_KEY, effect.alias("position_effect"), "evidence"
    )


def fit_and_add_residuals(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Fit the model, store it as four tables and add each row's `residual` and expected `spread`."""
    is_training = F.col("amount") > 0
    residual = F.col("residual")
    df = transactions.withColumn(
        "residual", F.log(F.greatest(F.abs("amount"), F.lit(1)))
    )

    def store_and_subtract_effect(
        df: DataFrame, effect_col: str, effects: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        joined = lookup(
            df,
            warehouse[f"amount_{effect_col}s"].replace(effects),
            join_keys,
            match_nulls=True,
        )
        return joined.withColumn(
            "residual", residual - F.coalesce(effect_col, F.lit(0))
        ).drop(effect_col)

    median = _median(residual).alias("type_effect")
    df = store_and_subtract_effect(
        df,
        "type_effect",
        df.where(is_training).groupBy("txn_type").agg(median),
        ["txn_type"],
    )
    df = store_and_subtract_effect(
        df, "fund_effect", estimate_fund_effects(df.where(is_training)), _FUND_TYPE_KEY
    )
    df = materialize(
        store_and_subtract_effect(
            df,
            "position_effect",
            estimate_position_effects(df.where(is_training)),
            _POSITION_KEY,
        )
    )

    robust_stddev = _median(F.abs(residual)) * MAD_TO_STDDEV
    spreads = (
        df.where(is_training).groupBy("txn_type").agg(robust_stddev.alias("spread"))
    )
    df = lookup(
        df, warehouse["amount_spreads"].replace(spreads), ["txn_type"], match_nulls=True
    )
    # Widen the spread for positions with few observations.
    uncertainty_factor = F.sqrt(
        1 + INVESTOR_WEIGHT / (F.coalesce("evidence", F.lit(0)) + INVESTOR_WEIGHT)
    )
    return df.withColumn(
        "spread", F.greatest("spread", F.lit(MIN_SPREAD)) * uncertainty_factor
    ).drop("evidence")


def unusual_transactions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    min_score: float = 4.5,
) -> DataFrame:
    """Rank the transactions whose amount is an outlier for their investor, fund and type.

    The `score` is the absolute standardized residual, and all rows scoring at least `min_score` are
    returned. Amounts should be positive, so zero and negative ones are always flagged. They are sorted
    after the ranked rows, with a null rank and score.
    """
    raw = RawTables(spark, source_dir)
    candidates = materialize(
        get_valid_transactions(raw["fund_transactions"], raw["funds"])
    )
    amount = F.col("amount")
    residual = F.col("residual")
    score = F.when(amount > 0, F.abs(residual) / F.col("spread"))
    reason = (
        F.when(amount < 0, "negative")
        .when(amount == 0, "zero")
        .when(residual > 0, "too_large")
        .otherwise("too_small")
    )
    scored = fit_and_add_residuals(Warehouse(spark, target_dir), candidates).select(
        *candidates.columns,
        F.round(F.greatest(F.abs(amount), F.lit(1)) / F.exp(residual)).alias(
            "expected_amount"
        ),
        reason.alias("reason"),
        score.alias("score"),
    )
    flagged = materialize(scored.where((F.col("score") >= min_score) | (amount <= 0)))
    outliers = flagged.where(amount > 0).withColumn("_descending", -F.col("score"))
    ranked = (
        Timeline.of(outliers, [], ["_descending", "transaction_id"])
        .with_running_totals({"rank": F.lit(1)})
        .frame()
    )
    anomalies = union_all(
        [ranked.select("rank", *scored.columns), flagged.where(amount <= 0)]
    )
    return anomalies.sort(F.asc_nulls_last("rank"), "transaction_id")
