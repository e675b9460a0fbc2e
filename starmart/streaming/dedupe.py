"""Streaming deduplication with bounded state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import as_instant
from starmart.operators.joins import union_all


def deduplicate_stream(
    stream: DataFrame,
    key: Sequence[str],
    event_time: str,
    arrival_time: str,
    max_delay: timedelta,
) -> DataFrame:
    """Deduplicate on `key` and `event_time`, assuming the stream is ordered by `arrival_time`.

    Rows with a null timestamp or a delay over `max_delay` are not deduplicated and keep all columns,
    with `set_aside` true. On-time rows keep only the key and event time. Write the result in update mode.

    State is retained only while a duplicate could still arrive on time. Spark uses the minimum of
    the two watermarks, so a future-dated event cannot cause premature state eviction.
    """
    timestamped = stream.withColumns(
        {
            "_event": as_instant(F.col(event_time)),
            "_arrival": as_instant(F.col(arrival_time)),
        }
    )
    delay_micros = F.unix_micros("_arrival") - F.unix_micros("_event")
    is_late = delay_micros.isNull() | (
        delay_micros > max_delay // timedelta(microseconds=1)
    )
    # Spark drops a row that lies exactly on the watermark, hence the extra second.
    watermark_delay = f"{int(max_delay.total_seconds()) + 1} seconds"
    late_rows = (
        timestamped.withWatermark("_arrival", watermark_delay)
        .where(is_late)
        .select(*stream.columns)
    )

    # `dropDuplicates` would shuffle all duplicates of an event to one task, whereas an aggregation combines
    # them map-side. An event is new if it has appeared in only one micro-batch, identified by its timestamp.
    new_rows = (
        timestamped.where(~is_late)
        .withColumn("_batch_time", F.current_timestamp())
        .withWatermark("_event", watermark_delay)
        .groupBy(*key, event_time, "_event")
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .select(*key, event_time)
    )
    return union_all(
        [
            late_rows.withColumn("set_aside", F.lit(True)),
            new_rows.withColumn("set_aside", F.lit(False)),
        ]
    )
