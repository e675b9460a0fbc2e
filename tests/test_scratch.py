"""Scratch space can be freed before the application ends."""

from pathlib import Path
from urllib.parse import urlparse

from starmart.sources.scratch import materialize, scratch_scope


def test_scope_cleanup_deletes_only_its_own_directories(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(materialize(spark.range(1, numPartitions=1)).inputFiles()[0]).path
        )

    file_before = write_scratch_file()
    with scratch_scope() as cleanup:
        with scratch_scope():
            inner_file = write_scratch_file()
        outer_file = write_scratch_file()
    file_after = write_scratch_file()
    assert outer_file.exists()
    cleanup()
    assert [
        file.exists() for file in (file_before, inner_file, outer_file, file_after)
    ] == [True, True, False, True]
