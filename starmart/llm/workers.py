"""Utilities for operators that run Python on the executors."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import starmart
from starmart.sources.folders import Folder
from starmart.sources.scratch import create_scratch_folder, scratch_scope

# Approximate bytes of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, so it need not be installed there, and limit the Arrow batch size.

    A batch size already set on the session is preserved. If the package was imported from an archive,
    it is assumed to have been distributed when the job was submitted.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))
    package_dir = Path(starmart.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    # Executors that start later also fetch the archive, so it must outlive the caller's scratch scope.
    with scratch_scope():
        folder = Folder(spark, create_scratch_folder(spark))
        archive_name = f"starmart-{uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
    _prepared_contexts.add(spark.sparkContext)


def slice_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about `size` bytes of text. The text columns must be non-null."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in text_columns
        )
        slice_ids = (np.cumsum(lengths) - lengths) // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
