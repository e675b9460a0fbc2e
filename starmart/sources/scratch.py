"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.session import is_local
from starmart.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to the system temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/starmart-{uuid4().hex}"
    cleanup = Folder(spark, path).create_temporary()
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[Callable[[], None]]:
    """Yield a cleanup function for the scratch folders this thread creates in the block, excluding nested scopes.

    Call it once the block's DataFrames are no longer needed, so that a long-running session does
    not accumulate intermediate results.
    """
    stack = ExitStack()
    token = _cleanup_stack.set(stack)
    try:
        yield stack.close
    finally:
        _cleanup_stack.reset(token)


@contextmanager
def transient_scratch() -> Iterator[None]:
    """Open a `scratch_scope` that cleans up on exit, for work whose results are persisted elsewhere."""
    with scratch_scope() as cleanup:
        try:
            yield
        finally:
            cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to scratch storage and reading them back.

    This truncates the lineage like a checkpoint, and also lets downstream steps prune columns and
    choose join strategies based on the actual data size.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
