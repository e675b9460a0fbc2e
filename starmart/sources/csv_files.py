"""Strict parsing of CSV files with a declared schema, where every line is accounted for.

Spark's CSV reader accepts stray quotes, padded numbers and partial dates. Here a line loads only
if it matches its layout exactly; otherwise the whole line is rejected. Fields are comma-delimited
and may be enclosed in double quotes, inside which a comma is literal and `""` is an escaped quote.
An empty field is null, nothing is trimmed, and a record never spans lines.

In this module, `lines` is a DataFrame with `file_name` and `line_text` columns.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.operators.joins import lookup

# Days valid in every year (1-28 of any month, 29-30 of all but February, the seven 31sts), and leap years.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_VALID_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMBER = r"-?\d{1,15}(?:\.\d+)?"
# Possessive quantifiers avoid backtracking and stack overflow on very long fields.
_ANY_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
# The scale left at Spark's maximum decimal precision after 15 integer digits.
_MONEY_SCALE = 23
_MAX_BROADCAST_FILES = 100_000


@dataclass(frozen=True)
class FieldType:
    """The regex that a non-empty field must match (None for any text), and its conversion to a typed value.

    If the target type cannot represent every matching field, `excess` extracts the truncated part.
    """

    pattern: str | None
    convert: Callable[[Column], Column]
    excess: Callable[[Column], Column] | None = None

    def fits(self, text: Column) -> Column:
        return (
            text.rlike(rf"\A(?:{self.pattern})\z") if self.pattern else text.isNotNull()
        )


def _cast_to(data_type: str) -> Callable[[Column], Column]:
    return lambda text: text.cast(data_type)


def _to_money(text: Column) -> Column:
    """Cast to decimal, truncating to avoid double rounding. Digits beyond the scale are stored separately."""
    return F.substring(text, 1, F.instr(text, ".") + _MONEY_SCALE).cast(
        f"decimal(38, {_MONEY_SCALE})"
    )


def _excess_digits(text: Column) -> Column:
    return F.nullif(F.substr(text, F.instr(text, ".") + _MONEY_SCALE + 1), F.lit(""))


TEXT = FieldType(None, _cast_to("string"))
ID = FieldType(r"\d{1,18}", _cast_to("bigint"))
INTEGER = FieldType(r"-?\d{1,18}", _cast_to("bigint"))
YEAR = FieldType(r"\d{4}", _cast_to("int"))
NUMBER = FieldType(_NUMBER, _cast_to("double"))
MONEY = FieldType(_NUMBER, _to_money, _excess_digits)
DATE = FieldType(_VALID_DATE, _cast_to("date"))
TIME = FieldType(f"{_VALID_DATE} {_TIME_OF_DAY}", _cast_to("timestamp_ntz"))


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV file: field names and types, in order."""

    fields: Mapping[str, FieldType]

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    def is_own_header(self) -> Column:
        """Check that `line_text` lists this layout's field names in order, quoted or unquoted."""
        patterns = [f'(?:{name}|"{name}")' for name in map(re.escape, self.fields)]
        return F.col("line_text").rlike(rf"\A{','.join(patterns)}\z")

    def is_well_formed(self) -> Column:
        """Check that `line_text` has valid quoting, the expected field count and fields that match their types."""
        patterns = [
            (
                f'(?:{field_type.pattern}|"(?:{field_type.pattern})?")?'
                if field_type.pattern
                else f"(?:{_ANY_FIELD})"
            )
            for field_type in self.fields.values()
        ]
        return F.col("line_text").rlike(rf"\A{','.join(patterns)}\z")

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the lines that `parse` rejects."""
        return lines.where(~self.is_well_formed())

    def parse(self, lines: DataFrame) -> DataFrame:
        """Filter to well-formed lines and convert them to typed rows."""
        return self.typed(lines.where(self.is_well_formed()))

    def typed(self, lines: DataFrame) -> DataFrame:
        """Convert already validated lines to typed fields, plus `<field>_excess` where applicable and `file_name`."""
        tokenized = lines.select(
            _split_line(F.col("line_text")).alias("pieces"), "file_name"
        )
        unquoted = [
            _unquote(F.col("pieces")[position]).alias(name)
            for position, name in enumerate(self.fields)
        ]
        values = [
            field_type.convert(F.col(name)).alias(name)
            for name, field_type in self.fields.items()
        ]
        excess = [
            field_type.excess(F.col(name)).alias(f"{name}_excess")
            for name, field_type in self.fields.items()
            if field_type.excess
        ]
        return tokenized.select(*unquoted, "file_name").select(
            *values, *excess, "file_name"
        )


def has_valid_quoting(line: Column) -> Column:
    return F.concat(line, F.lit(",")).rlike(rf"\A(?:(?:{_ANY_FIELD}),)++\z")


def parse_fields(line: Column) -> Column:
    """Split a line with valid quoting into an array of unquoted fields."""
    return F.transform(_split_line(line), _unquote)


def _split_line(line: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD}),")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote(piece: Column) -> Column:
    unescaped = F.replace(
        F.substring(piece, 2, F.length(piece) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(piece.isin("", '""'), None)
        .when(piece.startswith('"'), unescaped)
        .otherwise(piece)
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines of the files under `path`, flagging those in a file's first block with `in_first_block`.

    Pass `spark.read` for existing files, or `spark.readStream` to watch for new ones.
    Large files are split across tasks. To find the headers, call `add_line_numbers`, store or
    cache the result so that the numbers are stable, and then call `mark_headers`.
    """
    return (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .selectExpr(
            "_metadata.file_path AS file_name",
            "value AS line_text",
            "_metadata.file_block_start = 0 AS in_first_block",
        )
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add an increasing `arrival` id to the lines in each file's first block.

    Spark does not expose line numbers, but a task reads the lines of each block in order.
    """
    return lines.withColumn(
        "arrival", F.when(F.col("in_first_block"), F.monotonically_increasing_id())
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Flag the first line of each file's first block with `is_header`. Expects the output of `add_line_numbers`."""
    header_ids = lines.groupBy("file_name").agg(F.min("arrival").alias("first_arrival"))
    if header_ids.count() <= _MAX_BROADCAST_FILES:
        header_ids = F.broadcast(header_ids)
    is_header = F.coalesce(F.col("arrival") == F.col("first_arrival"), F.lit(False))
    marked = lookup(lines, header_ids, ["file_name"]).withColumn("is_header", is_header)
    return marked.drop("in_first_block", "arrival", "first_arrival")


def is_data_line() -> Column:
    return ~F.col("is_header") & (F.col("line_text") != "")


def list_files(reader: DataFrameReader, path: str) -> DataFrame:
    """Return the `file_name` of each non-empty file under `path` without reading its content."""
    files = reader.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(F.col("_metadata.file_path").alias("file_name"))
