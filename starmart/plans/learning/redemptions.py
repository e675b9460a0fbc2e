"""Predict each investor's probability of redeeming within a year.

The model is trained on a snapshot of positions one year before the cut-off, with labels from the year
in between. To avoid leakage, features and training data exclude anything dated on or after the cut-off.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.returns import DAYS_PER_YEAR
from starmart.operators.joins import lookup
from starmart.plans.intermediate import join_fund_attributes
from starmart.plans.learning.records import (
    register_model,
    save_model,
    warn_unless_converged,
)
from starmart.plans.raw import RawTables
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

MODEL_NAME = "redemption_propensity"

# `due` is the expected number of redemptions per year across an investor's open positions, based on the
# redemption rate of funds with the same structure. `due_so_far` is the expected number over their history.
FEATURES = (
    "log(due + 0.02)",
    "1 - exp(-due)",
    "log((redeemed_positions + 0.5) / (due_so_far + 0.5))",
    "log1p(open_positions)",
    "log1p(idle_years)",
)


def build_investor_features(
    transactions: DataFrame, funds: DataFrame, cut_off: date
) -> DataFrame:
    """Build each investor's `features` at two snapshot dates, and whether they `redeemed` in the following year.

    One snapshot is at the cut-off. The other, flagged `is_training`, is a year earlier. Both are
    computed in a single pass over the transactions.
    """
    as_of_date = F.col("day")
    txn_date = F.col("txn_date")
    is_redemption = F.col("txn_type") == "redemption"
    is_historical = txn_date < as_of_date
    as_of_dates = F.array(F.add_months(F.lit(cut_off), -12), F.lit(cut_off))
    positions = (
        transactions.where(F.col("investor_id").isNotNull())
        .withColumn("day", F.explode(as_of_dates))
        .where(
            is_historical | (is_redemption & (txn_date < F.add_months(as_of_date, 12)))
        )
        .groupBy("day", "investor_id", "fund_id")
        .agg(
            F.min(F.when(is_historical, txn_date)).alias("opened"),
            F.max(F.when(is_historical, txn_date)).alias("last_active"),
            F.count_if(is_historical & (F.col("txn_type") == "subscription")).alias(
                "subscriptions"
            ),
            F.count_if(is_historical & is_redemption).alias("redemptions"),
            F.bool_or(~is_historical).alias("redeemed"),
        )
    )
    is_open = F.col("opened").isNotNull() & (
        F.greatest("subscriptions", F.lit(1)) > F.col("redemptions")
    )
    held_until = F.when(is_open, as_of_date).otherwise(F.col("last_active"))
    holdings = materialize(
        join_fund_attributes(positions, funds, "structure").withColumns(
            {
                "is_open": is_open,
                "years_held": _years_between(F.col("opened"), held_until),
            }
        )
    )
    was_redeemed = F.col("redemptions") > 0
    redemption_rates = holdings.groupBy("day", "structure").agg(
        (F.count_if(was_redeemed) / (F.sum("years_held") + 1)).alias("rate")
    )
    per_investor = (
        lookup(holdings, redemption_rates, ["day", "structure"], match_nulls=True)
        .groupBy("day", "investor_id")
        .agg(
            F.sum(F.col("rate") * F.col("is_open").cast("int")).alias("due"),
            F.sum(F.col("rate") * F.col("years_held")).alias("due_so_far"),
            F.count_if(was_redeemed).alias("redeemed_positions"),
            F.count_if("is_open").alias("open_positions"),
            _years_between(F.max("last_active"), as_of_date).alias("idle_years"),
            F.bool_or("redeemed").alias("redeemed"),
        )
    )
    return per_investor.where(F.col("idle_years").isNotNull()).select(
        "investor_id",
        (as_of_date < F.lit(cut_off)).alias("is_training"),
        F.array(*map(F.expr, FEATURES)).alias("features"),
        "redeemed",
    )


def _years_between(start: Column, end: Column) -> Column:
    return F.datediff(end, start) / DAYS_PER_YEAR


def _to_labelled_vectors(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("redeemed").cast("double"),
        }
    )


def fit(training_df: DataFrame, max_iterations: int) -> LogisticRegressionModel:
    """Fit the model, adding one row of zero features per class so that it is defined even with no history."""
    zero_rows = training_df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(FEATURES)).alias("features"),
        (F.col("id") == 1).alias("redeemed"),
    )
    examples = _to_labelled_vectors(
        training_df.select("features", "redeemed").unionByName(zero_rows)
    )
    model = LogisticRegression(regParam=0.02, maxIter=max_iterations).fit(examples)
    warn_unless_converged(MODEL_NAME, model.summary.totalIterations, max_iterations)
    return model


def redemption_propensity(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cut_off: date = date(2024, 7, 1),
    max_iterations: int = 100,
) -> DataFrame:
    """Return each investor's probability of redeeming in the year from the cut-off, and the actual outcome.

    The saved model and its area under the ROC curve are recorded in `redemption_propensity_model`.
    """
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    investors = materialize(
        build_investor_features(raw["fund_transactions"], raw["funds"], cut_off)
    )
    path = save_model(
        warehouse, MODEL_NAME, fit(investors.where("is_training"), max_iterations)
    )
    scored = LogisticRegressionModel.load(path).transform(
        _to_labelled_vectors(investors.where("NOT is_training"))
    )
    auc = (
        None
        if scored.isEmpty()
        else BinaryClassificationEvaluator(numBins=0).evaluate(scored)
    )
    register_model(warehouse, MODEL_NAME, path, {"area_under_roc": auc})
    # Round off floating-point noise caused by the nondeterministic summation order across tasks.
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select("investor_id", probability.alias("probability"), "redeemed")
