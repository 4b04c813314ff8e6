"""Replacing a table by writing a new snapshot next to the previous ones.

A table root holds one folder per version, ``version=<millis>-<id>``. A job
that replaces the table writes a new version; readers take the latest
version whose write committed (it holds ``_SUCCESS``). Nothing is deleted, so
a failed job leaves the current version in place and earlier versions stay
readable until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def write_snapshot(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; return its path."""
    path = f"{table_root.rstrip('/')}/version={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def folders(spark: SparkSession, root: str) -> list[str]:
    """Sorted names of the folders right under ``root``."""
    fs, path, _ = _fs(spark, root)
    return sorted(status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()) if fs.exists(path) else []


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Those of them whose write committed."""
    return [name for name in folders(spark, root) if path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS")]


def latest_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed version, or None when there is none."""
    versions = [name for name in committed_folders(spark, table_root) if name.startswith("version=")]
    return f"{table_root.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    path = latest_snapshot(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, table_root: str) -> DataFrame:
    """Replace the table at ``table_root`` with the rows of ``df``; return the stored rows."""
    return df.sparkSession.read.parquet(write_snapshot(df, table_root))


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as the folder ``path`` unless that exists; return whether it was written.

    The rows go to a hidden folder beside it first, which gets its name when it is complete.
    A failed try is therefore never seen, and a repeated one changes nothing.
    """
    if path_exists(df.sparkSession, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    draft = f"{parent}/_{name}-{uuid.uuid4().hex}"
    df.write.parquet(draft)
    fs, source, jvm = _fs(df.sparkSession, draft)
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(path)):
        raise OSError(f"could not publish {path}")
    return True
