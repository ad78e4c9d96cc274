"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakelake.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: set[str] = set()


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps reuse
    its rows instead of computing them again, also after an executor is lost.

    The shuffle files behind it are removed as soon as it is written."""
    path, before = run_dir(spark, name), spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    _written.add(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this process and that nothing will read again."""
    for table in tables:
        path = table.stored_at
        if path in _written:
            _written.remove(path)
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def small(df: DataFrame, rows: int) -> bool:
    """Whether ``df`` has at most ``rows`` rows, so that it may be sent to every executor."""
    return df.limit(rows + 1).count() <= rows
