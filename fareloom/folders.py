"""Helpers for marker files, listings and scratch directories on any Hadoop-compatible file system."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fareloom.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, address: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(address)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, address: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, address)
    return file_system.exists(path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of each path that matches a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or []]


def glob_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern, keyed by path."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in file_system.globStatus(path) or []
    }


def move(spark: SparkSession, address: str, new_address: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (file_system, path), (_, new_path) = _resolve_hadoop_path(
        spark, address
    ), _resolve_hadoop_path(spark, new_address)
    file_system.mkdirs(new_path.getParent())
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise FileExistsError(new_address)


def write_note(spark: SparkSession, address: str, text: str = "") -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{address}.{uuid4().hex}.draft"
    file_system, path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, address)


def read_text_file(spark: SparkSession, address: str) -> str:
    """Return the contents of a text file written by `write_note`."""
    file_system, path = _resolve_hadoop_path(spark, address)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, used for data that must survive executor loss."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fareloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{label}_{uuid4().hex[:16]}"
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, so downstream steps avoid recomputing them."""
    path = f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
