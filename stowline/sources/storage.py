"""Hadoop FileSystem and path utilities, and shared scratch storage."""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob characters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def generate_unique_name(prefix: str) -> str:
    """Generate a unique directory, database or table name that sorts by creation time."""
    return f"{prefix}_{time.strftime('%Y%m%d%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch the listing as one "{path,path}" string to avoid several Py4J calls per path.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = join_path(paths[0].getParent().toString(), "")
    return sorted(listing[1:-1].removeprefix(parent).split(f",{parent}"))


def find_matching_paths(
    spark: SparkSession, folder: str, name_pattern: str
) -> list[str]:
    """Return glob-escaped paths of the directory entries whose names fully match the regex."""
    names = (
        name for name in list_names(spark, folder) if re.fullmatch(name_pattern, name)
    )
    return [escape_glob(join_path(folder, name)) for name in names]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file, such as a config file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def first_line(spark: SparkSession, file: str) -> str:
    """Return the first non-empty, LF-delimited line without reading the whole file."""
    codec_factory = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        spark._jsc.hadoopConfiguration()
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, file)
    stream = fs.open(hadoop_path)
    codec = codec_factory.getCodec(hadoop_path)
    line = _get_hadoop_class(spark, "io.Text")()
    decompressed_stream = codec.createInputStream(stream) if codec else stream
    with closing(
        _get_hadoop_class(spark, "util.LineReader")(decompressed_stream, b"\n")
    ) as reader:
        while reader.readLine(line) and not line.getLength():
            continue
    return line.toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, such as a config file."""
    write_bytes(spark, path, text.encode())


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file if it does not exist, and return whether it was written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    return True


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def require_source_outside_output(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise if the input is inside the output directory, where an overwrite would delete it."""
    if _is_within(spark, source, output):
        raise ValueError(f"the output {output} must not hold the input {source}")


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if either path contains the other. Output under the input would be re-ingested."""
    require_source_outside_output(spark, source, output)
    if _is_within(spark, output, source):
        raise ValueError(f"the output {output} must not lie inside the input {source}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path shared by all executors and deleted on application exit."""
    folder = join_path(_get_shared_folder(spark), generate_unique_name("stowline"))
    make_folder(spark, folder)
    _remove_at_exit(spark, folder)
    return join_path(folder, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so that it survives executor loss."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_within(spark: SparkSession, path: str, folder: str) -> bool:
    return join_path(qualify_path(spark, path), "").startswith(
        join_path(qualify_path(spark, folder), "")
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = f"file:{tempfile.mkdtemp(prefix='stowline-')}"
    _remove_at_exit(spark, folder)
    sc.setCheckpointDir(folder)
    return folder


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return JavaClass(f"org.apache.hadoop.{name}", spark._jvm._gateway_client)
