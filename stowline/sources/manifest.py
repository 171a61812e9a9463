"""Ingest files described by a JSON manifest of file locations and format settings."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from stowline.sources import storage
from stowline.sources.delimited import (
    CsvFormat,
    read_csv,
    read_csv_by_header,
    text_schema,
)
from stowline.sources.tables import create_empty_df

_DEFAULT_DELIMITERS = {"CSV": ",", "TSV": "\t"}

# Metadata and temporary files that Spark, Hadoop and file browsers create alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(?:started|committed)_.*|\..*\.crc|\.DS_Store"
    r"|\.(?:spark|hive)-staging.*|.*\._COPYING_"
)


@dataclass(frozen=True)
class Manifest:
    """The URI prefixes and CSV format of the files to ingest."""

    prefixes: tuple[str, ...]
    format: CsvFormat


def load_manifest(
    spark: SparkSession, path: str, data_root: str | None = None
) -> Manifest:
    """Load a JSON manifest.

    Relative prefixes resolve against ``data_root``, which defaults to the manifest's directory.
    """
    document = json.loads(storage.read_text(spark, path))
    root = data_root or storage.qualify_path(spark, path).rpartition("/")[0]
    prefixes = {
        prefix if _is_absolute(prefix) else storage.join_path(root, prefix)
        for location in document.get("fileLocations", [])
        for prefix in location.get("URIPrefixes", [])
    }
    if not prefixes:
        raise ValueError(f"the manifest {path} has no fileLocations.URIPrefixes")
    disjoint_prefixes: list[str] = []
    for prefix in sorted(prefixes):
        if not disjoint_prefixes or not prefix.startswith(disjoint_prefixes[-1]):
            disjoint_prefixes.append(prefix)
    return Manifest(
        tuple(disjoint_prefixes),
        _parse_csv_format(document.get("globalUploadSettings", {})),
    )


def read_manifest_files(
    spark: SparkSession, manifest: Manifest, columns: Sequence[str]
) -> DataFrame:
    """Read all files matching the manifest's URI prefixes into a DataFrame of string columns.

    Columns are matched by name if the files have headers, otherwise by position. Only known
    metadata and temporary files are skipped. Spark cannot read files whose names start with a dot
    or an underscore, so any other such file raises an error to prevent silent data loss.
    """
    paths = [
        path
        for prefix in manifest.prefixes
        for path in _list_paths_with_prefix(spark, prefix)
    ]
    if not paths:
        return create_empty_df(spark, text_schema(columns))
    if not manifest.format.header:
        return read_csv(spark, paths, text_schema(columns), manifest.format)
    df, _ = read_csv_by_header(spark, paths, columns, manifest.format)
    return df


def _list_paths_with_prefix(spark: SparkSession, prefix: str) -> Iterator[str]:
    directory, _, name_prefix = prefix.rpartition("/")
    for name in storage.list_names(spark, f"{directory}/"):
        if name.startswith(name_prefix):
            yield from _expand_hidden_folders(spark, storage.join_path(directory, name))


def _expand_hidden_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path and its hidden subdirectories, which Spark skips unless listed explicitly."""
    name = path.rpartition("/")[2]
    if _METADATA_FILE_PATTERN.fullmatch(name):
        return
    is_file = storage.is_file(spark, path)
    if is_file and _is_hidden(name):
        raise ValueError(
            f"{path} cannot be read under a name that starts with {name[0]!r}"
        )
    yield storage.escape_glob(path)
    if is_file:
        return
    text_df = spark.read.text(storage.escape_glob(path), recursiveFileLookup=True)
    visible_files = {unquote(urlsplit(file).path) for file in text_df.inputFiles()}
    pending_dirs = [storage.qualify_path(spark, path)]
    while pending_dirs:
        directory = pending_dirs.pop()
        for name in storage.list_names(spark, directory):
            entry = storage.join_path(directory, name)
            if _is_hidden(name):
                yield from _expand_hidden_folders(spark, entry)
            elif re.sub("^[^/]*(//[^/]*)?", "", entry) not in visible_files:
                pending_dirs += [] if storage.is_file(spark, entry) else [entry]


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _is_absolute(prefix: str) -> bool:
    return prefix.startswith("/") or bool(urlsplit(prefix).scheme)


def _parse_csv_format(settings: dict) -> CsvFormat:
    file_format = settings.get("format", "CSV").upper()
    if file_format not in _DEFAULT_DELIMITERS:
        raise ValueError(f"unsupported manifest format {file_format!r}")
    contains_header = str(settings.get("containsHeader", "true")).lower()
    if contains_header not in ("true", "false"):
        raise ValueError(
            f"containsHeader must be true or false, not {contains_header!r}"
        )
    return CsvFormat(
        delimiter=settings.get("delimiter", _DEFAULT_DELIMITERS[file_format]),
        quote=settings.get("textqualifier", '"'),
        header=contains_header == "true",
    )
