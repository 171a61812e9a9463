"""CSV I/O, using either an explicit schema or the column names in each file's header.

Parsing rules are the same regardless of file size. LF and CRLF both terminate a record, a lone CR
is data, and whitespace-only lines are skipped. Empty fields are null. All other values are
preserved, including whitespace, quotes and backslashes. Types are never inferred. A record with
invalid quoting or the wrong field count either fails the job or is returned as malformed; it is
never padded, truncated or merged.

Directories are read recursively, skipping names that start with a dot or an underscore, which
mark temporary and metadata files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stowline.functions.cells import sql_name, to_sql_literal
from stowline.schemas.spec import match_key
from stowline.sources.headers import read_first_lines
from stowline.sources.storage import escape_glob
from stowline.sources.tables import create_empty_df

# Name of the column that holds the raw text of records that could not be parsed.
MALFORMED = "malformed_record"

_EXTRA_COLUMNS = 12


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect settings. Quotes inside a quoted field are doubled, as in RFC 4180.

    If quoted fields may contain newlines (``multi_line``), each file must be read by a single task.
    Otherwise, large files are split across tasks.
    """

    delimiter: str = ","
    quote: str = '"'
    header: bool = True
    multi_line: bool = True

    def __post_init__(self) -> None:
        if self.delimiter.isspace() and not self.multi_line:
            raise ValueError(
                "split files would lose the records that hold only such delimiters"
            )

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV reader and writer options that preserve values unchanged."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "header": self.header,
            "multiLine": self.multi_line,
            "lineSep": "\n",
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


DEFAULT_CSV_FORMAT = CsvFormat()


@dataclass(frozen=True)
class CsvFileGroup:
    """A group of CSV files with the same header."""

    header: tuple[str, ...]
    files: tuple[str, ...]

    @property
    def is_usable(self) -> bool:
        """Whether all column names are non-empty and unique after normalization."""
        normalized_names = {match_key(name) for name in self.header}
        return "" not in normalized_names and len(normalized_names) == len(self.header)

    def surplus(self, columns: Sequence[str]) -> list[str]:
        """Return the header names that match none of ``columns``."""
        return _find_unmatched_columns(self.header, columns)

    def missing(self, columns: Sequence[str]) -> list[str]:
        """Return the ``columns`` that are missing from the header."""
        return _find_unmatched_columns(columns, self.header)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> None:
    """Write a directory of CSV files that round-trip through :func:`read_csv`."""
    df.write.mode(mode).options(**csv_format.options).csv(path)


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Read back output just written by :func:`write_csv`, skipping record validation."""
    return (
        spark.read.schema(schema).options(**csv_format.options).csv(escape_glob(path))
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | StructType,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    source_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on malformed records or mismatched headers.

    ``source_file`` names an extra column for each row's source file URI. Values that cannot be cast
    to the column type become null, or fail the job if ``strict`` is set.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_df = _read_records(spark, paths, csv_format, len(fields))
    for group in (
        _group_files_by_header(records_df, csv_format) if csv_format.header else []
    ):
        if list(map(match_key, group.header)) != list(map(match_key, fields.names)):
            raise ValueError(
                f"{group.files[0]}: the header does not conform to {fields.names}"
            )
    cast_fn = "cast" if strict else "try_cast"
    cast_exprs = [
        f"{cast_fn}({_cell_value_sql(index)} AS {field.dataType.simpleString()}) AS {sql_name(field.name)}"
        for index, field in enumerate(fields)
    ]
    file_exprs = [f"file AS {sql_name(source_file)}"] if source_file else []
    return records_df.where(_assert_well_formed_sql(len(fields))).selectExpr(
        *cast_exprs, *file_exprs
    )


def read_csv_by_header(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] | None = None,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    keep_malformed: bool = False,
) -> tuple[DataFrame, list[CsvFileGroup]]:
    """Read CSV files with differing headers as string columns and union them by name.

    Name matching ignores case and underscores. Missing columns are filled with null, and columns
    that were not requested are dropped. If ``columns`` is omitted, all columns of all files are
    read. Returns the DataFrame and the files grouped by header.

    A malformed record or an invalid header fails the job. With ``keep_malformed``, each affected
    record becomes a row of nulls instead, with its raw text in the extra ``MALFORMED`` column.
    """
    groups = find_layouts(spark, paths, csv_format)
    for group in groups:
        if not group.is_usable and not keep_malformed:
            raise ValueError(
                f"the header of {group.files[0]} has an empty or repeated column name"
            )
    columns = _all_columns(groups) if columns is None else list(columns)
    if not columns and not keep_malformed:
        raise ValueError(f"no CSV file with a header under {paths}")
    if not groups:
        return (
            create_empty_df(spark, text_schema(columns + [MALFORMED] * keep_malformed)),
            groups,
        )

    def read_file_group(group: CsvFileGroup) -> DataFrame:
        files = (
            paths if len(groups) == 1 else [escape_glob(file) for file in group.files]
        )
        num_columns = len(group.header)
        records_df = _read_records(spark, files, csv_format, num_columns)
        if keep_malformed:
            is_valid = f"array_size(cells) = {num_columns} AND {group.is_usable}"
            records_df = records_df.selectExpr(
                f"if({is_valid}, cells, NULL) AS cells",
                f"if({is_valid}, NULL, record) AS {MALFORMED}",
            )
        else:
            records_df = records_df.where(_assert_well_formed_sql(num_columns))
        positions = {match_key(name): index for index, name in enumerate(group.header)}
        column_exprs = (
            f"{_cell_value_sql(positions.get(match_key(name), num_columns))} AS {sql_name(name)}"
            for name in columns
        )
        return records_df.selectExpr(*column_exprs, *[MALFORMED] * keep_malformed)

    return reduce(DataFrame.union, map(read_file_group, groups)), groups


def find_layouts(
    spark: SparkSession,
    paths: str | list[str],
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> list[CsvFileGroup]:
    """Group files by header, ordered by descending column count. Empty files are skipped."""
    return _group_files_by_header(
        spark.read.text(paths, recursiveFileLookup=True), csv_format
    )


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def _all_columns(groups: Sequence[CsvFileGroup]) -> list[str]:
    columns = []
    for group in groups:
        columns += group.surplus(columns) if group.is_usable else []
    return columns


def _group_files_by_header(df: DataFrame, csv_format: CsvFormat) -> list[CsvFileGroup]:
    files_by_header = defaultdict(list)
    for file, line in sorted(read_first_lines(df).items()):
        # A line containing a CR is not a valid header: it may be a whole file with CR line endings.
        header_lines = [] if "\r" in line else [line]
        reader = csv.reader(
            header_lines, delimiter=csv_format.delimiter, quotechar=csv_format.quote
        )
        files_by_header[tuple(next(reader, None) or [""])].append(file)
    groups = (
        CsvFileGroup(header, tuple(files)) for header, files in files_by_header.items()
    )
    return sorted(groups, key=lambda group: (-len(group.header), group.files))


def _read_records(
    spark: SparkSession, paths: str | list[str], csv_format: CsvFormat, num_columns: int
) -> DataFrame:
    """Read each raw ``record`` with its ``file`` and parsed ``cells`` (null if quoting is invalid).

    Spark's reader is only used to find record boundaries. Its field parsing is unsuitable because
    it supports one line ending style per file and silently repairs invalid quoting. It exposes the
    raw text of corrupt records, so it is deliberately given a schema that no record matches.
    """
    options = csv_format.options | {"recursiveFileLookup": True, "columnPruning": False}
    if csv_format.multi_line:
        names = [f"_{index}" for index in range(num_columns + _EXTRA_COLUMNS)]
    else:
        names = ["_0"]
        options = options | {"sep": "\x1f", "quote": ""}
    reader = spark.read.schema(text_schema([*names, "unfit"])).options(**options)
    text_expr = f"coalesce(unfit, concat_ws({to_sql_literal(csv_format.delimiter)}, {', '.join(names)}))"
    record_expr = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    # The explode() generator keeps downstream filters from re-evaluating the parse expression.
    records_df = (
        reader.csv(paths, columnNameOfCorruptRecord="unfit")
        .selectExpr("_metadata.file_path AS file", f"{text_expr} AS text")
        .selectExpr("file", f"{record_expr} AS record")
        .selectExpr(
            "*", f"explode(array({_split_record_sql('record', csv_format)})) AS cells"
        )
        .where(f"array_size(cells) > 1 OR {_has_text_sql('record', csv_format)}")
    )
    if not csv_format.multi_line:
        return records_df
    # An unclosed quote merges the following lines into one record, so reparse each line separately.
    lines_expr = (
        rf"filter(split(record, '\r?\n'), line -> {_has_text_sql('line', csv_format)})"
    )
    line_record_expr = (
        f"struct(line AS record, {_split_record_sql('line', csv_format)} AS cells)"
    )
    reparsed_expr = f"transform({lines_expr}, line -> {line_record_expr})"
    recovered_expr = f"if(cells IS NULL, {reparsed_expr}, array(struct(record, cells)))"
    return records_df.selectExpr("file", f"inline({recovered_expr})")


def _split_record_sql(record: str, csv_format: CsvFormat) -> str:
    """Build SQL that splits a record into fields, or yields null if its quoting is invalid."""
    quote = to_sql_literal(csv_format.quote)
    delimiter = to_sql_literal(csv_format.delimiter)
    q, d = (
        rf"\x{{{ord(char):x}}}" for char in (csv_format.quote, csv_format.delimiter)
    )
    field_pattern = f"{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}|(?!{q})[^{d}\\n]*+"
    record_regex = to_sql_literal(rf"\A(?:(?:{field_pattern}){d})*+\z")
    extract_regex = to_sql_literal(f"({field_pattern}){d}")
    unquoted_expr = (
        f"replace(substr(cell, 2, length(cell) - 2), {quote} || {quote}, {quote})"
    )
    return f"""CASE
        WHEN NOT contains({record}, {quote})
        THEN split({record}, {to_sql_literal(_escape_delimiter(csv_format.delimiter))})
        WHEN {record} || {delimiter} RLIKE {record_regex}
        THEN transform(regexp_extract_all({record} || {delimiter}, {extract_regex}),
                       cell -> if(startswith(cell, {quote}), {unquoted_expr}, cell))
    END"""


def _escape_delimiter(delimiter: str) -> str:
    """Escape the delimiter so that Java's ``String.split`` uses its non-regex fast path."""
    return delimiter if delimiter.isalnum() else f"\\{delimiter}"


def _has_text_sql(line: str, csv_format: CsvFormat) -> str:
    return rf"contains({line}, {to_sql_literal(csv_format.delimiter)}) OR {line} RLIKE r'[^\x00- ]'"


def _cell_value_sql(index: int) -> str:
    return f"if(get(cells, {index}) = '', NULL, get(cells, {index}))"


def _assert_well_formed_sql(num_columns: int) -> str:
    """Build a SQL predicate that raises an error on malformed records.

    The message names the file but omits the record, which may contain PII.
    """
    message_expr = (
        f"file || ' has a malformed record: broken quotes, or not {num_columns} cells'"
    )
    return f"if(array_size(cells) = {num_columns}, true, raise_error({message_expr}))"


def _find_unmatched_columns(
    names: Sequence[str], reference_names: Sequence[str]
) -> list[str]:
    reference_keys = {match_key(name) for name in reference_names}
    return [name for name in names if match_key(name) not in reference_keys]
