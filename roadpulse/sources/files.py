"""Small file-system questions answered through Hadoop's FileSystem API, so they
work for any URI scheme the cluster supports."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes in bytes of the data files directly under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [status.getLen() for status in found if not status.getPath().getName().startswith(("_", "."))]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def move_files(spark: SparkSession, source: str, target: str, folders: list[str]) -> None:
    """Move the files in some ``folders`` of ``source`` into those of the same names in ``target``, in that order.

    Both are on one file system.  Each file appears whole, dated as of now, and
    beside the files already there.
    """
    fs, _ = _fs_and_path(spark, source)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in folders:
        folder = path(f"{target}/{name}")
        fs.mkdirs(folder)
        for status in fs.listStatus(path(f"{source}/{name}")):
            file = status.getPath()
            fs.setTimes(file, int(time.time() * 1000), -1)
            if not fs.rename(file, folder):
                raise OSError(f"could not move {file} to {folder}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder at once; callers pass only folders that they wrote themselves.

    It first gets a name that readers skip, so no reader sees half of it.
    """
    fs, hpath = _fs_and_path(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_removed-{hpath.getName()}")
    if fs.rename(hpath, hidden):
        fs.delete(hidden, True)
