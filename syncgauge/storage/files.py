"""Helpers for small marker files on any Hadoop-compatible storage (local, HDFS, object store)."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or [] if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_folder(spark: SparkSession, source: str, destination: str) -> None:
    """Move a folder unless the destination already exists, e.g. after a concurrent move."""
    fs, src_path = _resolve_hadoop_path(spark, source)
    _, dst_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(dst_path.getParent())
    if not (
        fs.exists(dst_path) or fs.rename(src_path, dst_path) or fs.exists(dst_path)
    ):
        raise OSError(f"could not move {source} to {destination}")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically; raise FileExistsError if it already exists.

    The text is written to a hidden temporary file, which Spark's readers skip, and then renamed.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, tmp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(tmp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(tmp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another writer")
