"""Read the first line of each of a DataFrame's input files without a full scan."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stowline.sources.storage import escape_glob, first_line

# As with Spark's file listing, up to this many files are read on the driver to avoid job overhead.
FEW_FILES = 32

_UNSPLIT_PARTITION_BYTES = 1 << 42


def read_first_lines(df: DataFrame) -> dict[str, str]:
    """Map each input file to its first non-empty line, with the BOM and line ending stripped."""
    spark = df.sparkSession
    files = list(map(unquote, df.inputFiles()))
    if len(files) > FEW_FILES:
        first_lines = _read_first_lines_on_executors(spark, files)
    else:
        with ThreadPoolExecutor(FEW_FILES or 1) as pool:
            first_lines = zip(files, list(pool.map(partial(first_line, spark), files)))
    return {
        file: line.removeprefix("\ufeff").removesuffix("\r")
        for file, line in first_lines
        if line
    }


def _read_first_lines_on_executors(
    spark: SparkSession, files: list[str]
) -> list[tuple[str, str]]:
    """Read first lines with one task per file. The RDD API is needed to stop each task early."""
    session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", _UNSPLIT_PARTITION_BYTES)
    text_df = session.read.text([escape_glob(file) for file in files], lineSep="\n")
    lines_df = text_df.where("value != ''").select("_metadata.file_path", "value")
    first_lines = lines_df.rdd.mapPartitions(lambda rows: islice(rows, 1)).collect()
    return [(unquote(file), line) for file, line in first_lines]
