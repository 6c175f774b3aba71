"""Small file-system helpers over the cluster's Hadoop file system.

They work on any path the session can read (local, HDFS, object stores), and
only touch metadata: listing folders, testing for a path, moving and removing files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (names starting with _ or . are skipped)."""
    fs, p = _fs_and_path(spark, path)
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they are missing."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with its files. Only for folders that the running job made itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def move_files(spark: SparkSession, source: str, target: str) -> int:
    """Move the visible files of a folder into another one of the same store; return how many."""
    fs, p = _fs_and_path(spark, source)
    _, into = _fs_and_path(spark, target)
    moved = 0
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            if not fs.rename(status.getPath(), into):
                raise OSError(f"could not move {status.getPath()} to {target}")
            moved += 1
    return moved


def join(base: str, *parts: str) -> str:
    """Join path parts with exactly one slash, whether or not ``base`` ends in one."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
