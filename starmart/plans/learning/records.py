"""Persist fitted models and their evaluation metrics in the warehouse."""

import logging
import warnings
from collections.abc import Mapping
from uuid import uuid4

from pyspark.ml.util import MLWritable
from pyspark.sql import functions as F

from starmart.sources.tables import Warehouse

log = logging.getLogger(__name__)


def save_model(warehouse: Warehouse, name: str, model: MLWritable) -> str:
    """Save the model to a new directory, keeping earlier versions, and return its path."""
    path = f"{warehouse.root}/models/{name}/{uuid4().hex}"
    model.save(path)
    return path


def register_model(
    warehouse: Warehouse, name: str, path: str, metrics: Mapping[str, float | None]
) -> None:
    """Overwrite the `<name>_model` table with a saved model's path and metrics, and log the metrics."""
    metric_columns = [
        F.lit(value).cast("double").alias(metric) for metric, value in metrics.items()
    ]
    record = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(path).alias("path"), *metric_columns
    )
    warehouse[f"{name}_model"].replace(record)
    log.info("%s: %s", name, dict(metrics))


def warn_unless_converged(name: str, iterations: int, max_iterations: int) -> None:
    """Warn if training reached the iteration limit, since Spark returns the model whether or not it converged."""
    if iterations >= max_iterations:
        warnings.warn(
            f"{name} did not converge in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
