"""Forecast a fund's next NAV per unit, as an estimate for a valuation that has not arrived.

Appraised values move smoothly: returns show short-term momentum and revert to the fund's long-run
mean. A linear regression combines both, with a separate drift term for each asset class.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.sums import clip
from starmart.plans.intermediate import get_monthly_unit_prices, join_fund_attributes
from starmart.plans.learning.records import register_model, save_model
from starmart.plans.raw import ASSET_CLASSES, RawTables
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

MODEL_NAME = "nav_forecast"
RETURN_LAGS = 2
FEATURE_COUNT = RETURN_LAGS + 1 + len(ASSET_CLASSES)
# Monthly log returns are clipped to this magnitude, so that one bad valuation cannot distort the fit.
RETURN_LIMIT = 0.08
# A base NAV further than this from the median of the last three, on the log scale, is replaced by that median.
SPIKE_THRESHOLD = 0.3


def build_return_features(nav: DataFrame, funds: DataFrame) -> DataFrame:
    """Build one feature row per pair of consecutive NAVs of a known fund.

    Each period starts from `base_nav` and spans `months`. The `label` is its monthly log return, and
    its `features` use only earlier data, to avoid leakage. A fund has at most one price per date,
    which bounds the size of the window partition.
    """
    fund_window = Window.partitionBy("fund_id").orderBy("as_of_month")
    previous, *older = (
        F.lag("price", offset).over(fund_window) for offset in (1, 2, 3)
    )
    median = F.when(older[-1].isNotNull(), F.sort_array(F.array(previous, *older))[1])
    returns = (
        join_fund_attributes(
            get_monthly_unit_prices(nav), funds, "asset_class", known_only=True
        )
        .withColumns(
            {
                "previous_nav": previous,
                "base_nav": F.when(
                    F.abs(F.log(previous / median)) > SPIKE_THRESHOLD, median
                ).otherwise(previous),
                "months": F.greatest(
                    F.months_between(
                        "as_of_month", F.lag("as_of_month").over(fund_window)
                    ),
                    F.lit(1),
                ),
            }
        )
        .where(F.col("previous_nav").isNotNull())
        .withColumn(
            "label",
            clip(
                F.log(F.col("price") / F.col("base_nav")) / F.col("months"),
                RETURN_LIMIT,
            ),
        )
    )
    history_window = fund_window.rowsBetween(Window.unboundedPreceding, -1)
    mean_return = F.coalesce(F.avg("label").over(history_window), F.lit(0.0))
    lagged_returns = [
        F.coalesce(F.lag("label", i + 1).over(fund_window), mean_return)
        for i in range(RETURN_LAGS)
    ]
    one_hot_classes = [
        F.col("asset_class").eqNullSafe(name).cast("double") for name in ASSET_CLASSES
    ]
    features = F.array(*lagged_returns, mean_return, *one_hot_classes)
    return (
        returns.withColumn("features", features)
        .withColumnRenamed("price", "actual_nav")
        .drop("asset_class")
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def fit(training_df: DataFrame) -> LinearRegressionModel:
    """Fit the model, adding an all-zero row so that it carries the last NAV forward if there is no history."""
    zero_row = training_df.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * FEATURE_COUNT).alias("features"), F.lit(0.0).alias("label")
    )
    examples = _vectorize_features(
        training_df.select("features", "label").unionByName(zero_row)
    )
    return LinearRegression(solver="normal", regParam=1e-4).fit(examples)


def nav_forecast(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cut_off: date = date(2024, 7, 1),
) -> DataFrame:
    """Forecast each NAV from the cut-off onwards one step ahead, using a model fitted on earlier months.

    The saved model is registered in `nav_forecast_model`, with its mean relative error and that
    of a carry-forward baseline.
    """
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    features_df = materialize(build_return_features(raw["nav_monthly"], raw["funds"]))
    is_training = F.col("as_of_month") < F.lit(cut_off)
    model = fit(features_df.where(is_training))
    forecast = F.col("base_nav") * F.exp(
        clip(F.col("prediction"), RETURN_LIMIT) * F.col("months")
    )
    forecasts = model.transform(
        _vectorize_features(features_df.where(~is_training))
    ).select(
        "fund_id",
        "as_of_month",
        "previous_nav",
        "actual_nav",
        forecast.alias("forecast_nav"),
    )
    errors = forecasts.selectExpr(
        "avg(abs(forecast_nav / actual_nav - 1)) AS forecast_error",
        "avg(abs(previous_nav / actual_nav - 1)) AS carry_forward_error",
    )
    register_model(
        warehouse,
        MODEL_NAME,
        save_model(warehouse, MODEL_NAME, model),
        errors.first().asDict(),
    )
    return forecasts
