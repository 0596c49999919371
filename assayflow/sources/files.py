"""Small-file helpers over the Hadoop file system API (local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create one small text file; fails if the file exists."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move(spark: SparkSession, source: str, path: str) -> None:
    """Give a finished folder the name ``path``, which must be free."""
    fs, target = _fs_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_fs_path(spark, source)[1], target):
        raise FileExistsError(f"{path} already exists")


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a fresh folder beside ``path``, then give it that name.

    So ``path`` exists only once it is complete; what an interrupted attempt
    leaves has a name of its own and does not block the next one.
    """
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    attempt = f"{path}.attempt-{uuid.uuid4().hex[:12]}"
    write(attempt)
    move(spark, attempt, path)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def stamp(spark: SparkSession, path: str) -> str:
    """Size and time of the last change of a stored table; changes when its files do."""
    fs, hpath = _fs_path(spark, path)
    changed = max([fs.getFileStatus(hpath).getModificationTime(), *(f.getModificationTime() for f in fs.listStatus(hpath))])
    return f"{fs.getContentSummary(hpath).getLength()}:{changed}"


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of one small text file."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
