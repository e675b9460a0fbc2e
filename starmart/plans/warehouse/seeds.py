"""Load CSV datasets that have no declared schema into typed `seed_<dataset>` tables."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sums import total
from starmart.operators.joins import union_all
from starmart.plans.raw import RawTables
from starmart.plans.warehouse.load import InvalidDeliveryError, CsvDelivery
from starmart.session import run_concurrently
from starmart.sources.csv_inference import (
    TYPES,
    InferredColumn,
    infer_columns,
    parse_records,
    get_valid_headers,
)
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

# Types enforced regardless of a delivery's data quality, keyed by dataset and column.
TYPE_OVERRIDES = {
    ("transactions", "txn_date"): "date",
    ("nav_monthly", "as_of_month"): "date",
    ("investor_status_updates", "updated_at"): "timestamp",
}
MIN_MATCH_RATIO = 0.95

_COLUMN_KEY = ["dataset", "column_name"]


def load_seeds(
    warehouse: Warehouse,
    delivery: CsvDelivery,
    overrides: Mapping[tuple[str, str], str] = TYPE_OVERRIDES,
    min_share: float = MIN_MATCH_RATIO,
    strict: bool = False,
) -> DataFrame:
    """Create or replace a table for each dataset, and return the type and profile of every stored column.

    A dataset's files may reorder or omit columns. Unparseable lines are quarantined in
    `seeds_set_aside`. A field that does not match its column's type is stored as null and recorded in
    `seeds_misfits`. With `strict`, either error fails the load before any dataset's table is replaced;
    empty lines do not.
    """
    spark = warehouse.spark
    lines = delivery.read_once(lambda all_lines: all_lines)
    headers = materialize(get_valid_headers(lines))
    parsed = materialize(parse_records(lines, headers))
    columns = infer_columns(parsed, headers, overrides, min_share)
    types = spark.createDataFrame(
        columns,
        "dataset string, column_name string, data_type string, misfit_count long",
    )
    types = warehouse["seeds_columns"].replace(types.coalesce(1))

    fields = parsed.select(
        "dataset", "file_name", F.explode("fields").alias("column_name", "value")
    )
    is_valid = F.coalesce(
        *[
            F.when(F.col("data_type") == name, field_type.fits(F.col("value")))
            for name, field_type in TYPES.items()
        ]
    )
    error_tables = {
        "seeds_set_aside": parsed.where("reason IS NOT NULL").drop("fields"),
        "seeds_misfits": fields.join(types, _COLUMN_KEY)
        .where(F.isnotnull("value") & ~is_valid)
        .drop("misfit_count"),
    }
    rejected_lines, type_mismatches = warehouse.replace_all(error_tables).values()
    if strict and (
        example := rejected_lines.where("reason != 'empty'").first()
        or type_mismatches.first()
    ):
        raise InvalidDeliveryError(
            f"{example.file_name} has a fault; seeds_set_aside and seeds_misfits list them all"
        )

    records = parsed.where("reason IS NULL")
    by_dataset = groupby(columns, key=lambda column: column.dataset)
    cells = run_concurrently(
        spark,
        {
            name: partial(_store_seed, warehouse, records, list(group))
            for name, group in by_dataset
        },
    )
    return _profile_columns(types, list(cells.values()))


def table_name(dataset: str) -> str:
    """Return `seed_<dataset>`, escaping characters that are ambiguous in directory or view names as `-<hex code>-`."""
    return "seed_" + re.sub("[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", dataset)


def _store_seed(
    warehouse: Warehouse, loaded: DataFrame, columns: Sequence[InferredColumn]
) -> DataFrame:
    """Write one dataset, and return the stored table unpivoted into column names and string values."""
    dataset = columns[0].dataset
    typed_columns = []
    used_names = set()
    for column in columns:
        text = F.try_element_at("fields", F.lit(column.name))
        field_type = TYPES[column.data_type]
        name = column.name
        # Spark cannot store two columns whose names differ only in case.
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        typed_columns.append(
            field_type.convert(F.when(field_type.fits(text), text)).alias(name)
        )
    stored = warehouse[table_name(dataset)].replace(
        loaded.where(F.col("dataset") == dataset).select(*typed_columns)
    )

    stack_args = []
    for position, column in enumerate(columns):
        # Adding zero normalizes -0.0 to 0.0, so that they count as one value.
        value = (
            F.col(f"c{position}") + 0.0
            if column.data_type == "double"
            else F.col(f"c{position}")
        )
        stack_args += [F.lit(column.name), value.cast("string")]
    by_position = stored.toDF(*[f"c{position}" for position in range(len(columns))])
    stacked = F.stack(F.lit(len(columns)), *stack_args).alias("column_name", "value")
    return by_position.select(F.lit(dataset).alias("dataset"), stacked)


def _profile_columns(types: DataFrame, cells: Sequence[DataFrame]) -> DataFrame:
    placeholders = types.selectExpr(*_COLUMN_KEY, "string(NULL) AS value", "0 AS n")
    by_value = union_all(
        [placeholders, *(df.withColumn("n", F.lit(1)) for df in cells)]
    ).groupBy(*_COLUMN_KEY, "value")
    counts = (
        by_value.agg(F.sum("n").alias("n"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("n").alias("row_count"),
            total(F.when(F.isnull("value"), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    profile = types.join(counts, _COLUMN_KEY)
    return profile.select(
        *_COLUMN_KEY,
        "data_type",
        "row_count",
        "null_count",
        "misfit_count",
        "distinct_count",
    )


def seed_inferred_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    min_share: float = MIN_MATCH_RATIO,
    strict: bool = False,
) -> DataFrame:
    """Load every archived CSV dataset using its headers and inferred types, and report the resulting schema."""
    delivery = CsvDelivery.from_archive(RawTables(spark, source_dir))
    return load_seeds(
        Warehouse(spark, target_dir), delivery, min_share=min_share, strict=strict
    )
