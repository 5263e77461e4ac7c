"""Cutting lineage through files in the shared checkpoint folder.

Iterative jobs write each intermediate table as Parquet and continue from the files, so
the plan stays flat and a lost executor only recomputes the current step.  A folder is
marked finished by a ``COMMITTED`` file written after everything in it; the file may
carry a short note (such as the figures of the finished step).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back from the files."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True once :func:`mark_committed` has run for ``folder``."""
    return exists(spark, f"{folder}/COMMITTED")


def mark_committed(spark: SparkSession, folder: str, note: str = "") -> None:
    """Write ``folder/COMMITTED`` holding ``note``; call it after everything else."""
    write_note(spark, f"{folder}/COMMITTED", note)


def read_marker(spark: SparkSession, folder: str) -> str:
    """The note stored in ``folder/COMMITTED``."""
    return read_note(spark, f"{folder}/COMMITTED")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def write_note(spark: SparkSession, path: str, note: str) -> None:
    """Write a small text file at ``path`` (replacing one left by an unfinished attempt)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(note.encode("utf-8")))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str:
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0]["value"] if rows else ""
