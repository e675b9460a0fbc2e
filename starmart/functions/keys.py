"""Hashed surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field delimiter and null placeholder used in the hash input.
KEY_SEPARATOR = "-"
NULL_MARKER = "_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings. The key is never null and is stable across builds.

    Fields are not escaped, so ("a-b", "c") and ("a", "b-c") collide. Avoid floating-point columns,
    because their string representation differs between engines.
    """
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER)) for name in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *fields))
