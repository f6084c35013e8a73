"""Spreadsheet-compatible CSV I/O: read directories of exports and write snapshots."""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fleetspark.functions.times import parse_date, parse_time, format_sheet_timestamp
from fleetspark.operators.keyed import union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import KeyedOrder, row_number
from fleetspark.sources.tables import Table

log = logging.getLogger(__name__)

# Escape quotes by doubling, allow multiline fields and preserve surrounding whitespace. Multiline CSV
# is not splittable (one task reads each file), so the size of output files is capped.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}

# Limit on the number of lines a header may span when column names contain line breaks.
_MAX_HEADER_LINES = 1000


@dataclass(frozen=True)
class CsvReadResult:
    """Rows from a directory's readable files, and the reason each remaining file was skipped."""

    rows: DataFrame
    skipped: dict[str, str]


def read_exports(
    spark: SparkSession, folder: str, row_id: str | None = None
) -> CsvReadResult:
    """Union the ``*.csv`` files in ``folder`` by column name, reading values as strings and empty ones as null.

    Spark binds CSV columns by position, so files are grouped by header and each group is read in one
    scan. If ``row_id`` is set, a column of that name numbers the rows by file name and position in the file.
    """
    files_by_header, skipped = _group_files_by_header(spark, folder)
    for file, reason in skipped.items():
        log.warning("skipped %s: %s", file, reason)
    if not files_by_header:
        raise FileNotFoundError(f"no readable CSV file in {folder}")
    scans = [
        spark.read.options(**CSV_OPTIONS)
        .schema(_build_string_schema(header))
        .csv([_to_glob_escaped_path(file) for file in files])
        for header, files in files_by_header.items()
    ]
    if row_id is None:
        return CsvReadResult(union_by_name(scans), skipped)

    position_columns = {
        "_file": F.input_file_name(),
        "_place": F.monotonically_increasing_id(),
    }
    combined = materialize(
        union_by_name(scan.withColumns(position_columns) for scan in scans)
    )
    numbered = KeyedOrder(combined, [], [], list(position_columns)).scan(
        combined, **{row_id: row_number()}
    )
    return CsvReadResult(numbered.drop(*position_columns), skipped)


class CsvSnapshot:
    """A table published as CSV for spreadsheet users. Each write is a full overwrite."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(
            spark,
            folder,
            file_format="csv",
            options=CSV_OPTIONS | {"lineSep": "\n", "quoteAll": "true"},
        )

    def write(self, df: DataFrame) -> str:
        """Overwrite the snapshot and return the directory that contains its files."""
        self._table.replace(to_sheet_cells(df))
        return self._table.folders_in_use()[0]

    def read(self, schema: StructType, keep_text: Sequence[str] = ()) -> DataFrame:
        """Read the snapshot cast to ``schema``, keeping raw values of ``keep_text`` columns as ``<name>_text``."""
        return cast_to_schema(self._table.read(), schema, keep_text)


def to_sheet_cells(df: DataFrame) -> DataFrame:
    """Format all columns as strings. Blank strings, NaN and infinity become null; nested values become JSON."""

    def format_cell(value: Column, data_type: DataType) -> Column:
        match data_type:
            case StringType():
                return F.when(value.rlike(r"(?U)\S"), value)
            case TimestampNTZType() | TimestampType():
                return format_sheet_timestamp(value)
            case FloatType() | DoubleType():
                return F.when(F.abs(value) < float("inf"), value.cast("string"))
            case ArrayType() | MapType() | StructType():
                return F.to_json(value)
        return value.cast("string")

    return df.select(
        [
            format_cell(_quoted_column(field.name), field.dataType).alias(field.name)
            for field in df.schema
        ]
    )


def select_by_headers(
    df: DataFrame, columns: Sequence[str], header_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select ``columns`` from a sheet, matching each by its ``header_aliases`` or its own name.

    Matching ignores case, whitespace and punctuation. If several headers match a column, each row
    takes the first non-null value. Columns with no matching header are omitted.
    """

    def normalize_header(header: str) -> str:
        return re.sub(r"[\W_]", "", header.lower())

    selected_columns = []
    for column in columns:
        candidates = map(normalize_header, [*header_aliases.get(column, ()), column])
        if matches := [
            _quoted_column(name)
            for header in candidates
            for name in df.columns
            if normalize_header(name) == header
        ]:
            selected_columns.append(F.coalesce(*matches).alias(column))
    return df.select(selected_columns)


def cast_to_schema(
    df: DataFrame, schema: StructType, keep_text: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to the schema's types. Unparseable or missing values become null; no rows are dropped."""

    def cast_field(field: StructField) -> Column:
        raw_value = (
            _quoted_column(field.name)
            if field.name in df.columns
            else F.lit(None).cast("string")
        )
        match field.dataType:
            case TimestampNTZType():
                return parse_time(raw_value)
            case DateType():
                return parse_date(raw_value)
        return raw_value.try_cast(field.dataType)

    raw_columns = [_quoted_column(name).alias(f"{name}_text") for name in keep_text]
    return df.select(
        *(cast_field(field).alias(field.name) for field in schema), *raw_columns
    )


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def _group_files_by_header(
    spark: SparkSession, folder: str
) -> tuple[dict[tuple, list[str]], dict[str, str]]:
    """Group valid files by header. Validation runs in one parallel scan that collects one row per file."""
    lines = spark.read.options(
        pathGlobFilter="*.[cC][sS][vV]", ignoreCorruptFiles="true"
    ).text(folder)
    is_non_blank = F.col("value").rlike(r"\S")
    checks = (
        lines.select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
        )
        .groupBy("file")
        .agg(
            F.min_by("value", F.when(is_non_blank, F.col("place"))).alias("header"),
            # Collecting the booleans into a set lets Spark use hash aggregation instead of sorting the lines.
            F.array_min(F.collect_set(F.is_valid_utf8("value"))).alias("is_text"),
        )
    )
    checks_by_path = {_uri_to_path(row.file): row for row in checks.collect()}
    files_by_header, skipped = defaultdict(list), {}
    for file in sorted(lines.inputFiles()):
        check = checks_by_path.get(_uri_to_path(file))
        if check is None or check.header is None:
            skipped[file] = "empty or unreadable"
        elif not check.is_text:
            skipped[file] = "not UTF-8 text"
        else:
            files_by_header[_parse_column_names(spark, file, check.header)].append(file)
    return files_by_header, skipped


def _parse_column_names(
    spark: SparkSession, file: str, first_line: str
) -> tuple[str, ...]:
    lines = [first_line]
    if first_line.count('"') % 2:
        # An unbalanced quote means a column name continues on the next line.
        lines = [
            f"{row.value}\n"
            for row in spark.read.text(_to_glob_escaped_path(file)).head(
                _MAX_HEADER_LINES
            )
        ]
    reader = csv.reader(lines)
    names = next(filter(None, reader))
    if reader.line_num == _MAX_HEADER_LINES:
        raise ValueError(
            f"the header of {file} does not end within {_MAX_HEADER_LINES} lines"
        )
    return tuple(name.strip() for name in names)


def _build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema. Empty names and duplicates after the first occurrence become ``_c<index>``."""
    lowercase_names = [name.lower() for name in header]
    names = [
        name if name and lowercase_names.index(name.lower()) == index else f"_c{index}"
        for index, name in enumerate(header)
    ]
    return StructType([StructField(name, StringType()) for name in names])


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _to_glob_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that Spark reads it as a literal path."""
    return "".join(f"\\{char}" if char in "\\[]{}*?" else char for char in unquote(uri))
