"""Readers and writers for every tier.

Bronze lands raw feature JSON partitioned by window date and replaces only
the dates it writes (dynamic partition overwrite); silver and gold are
append-only logs; the scored table is replaced as a whole; the serving table
is reached over JDBC. Every reader declares its schema, so nothing is
inferred and types cannot drift between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pyspark.sql import functions as F

from quakelake.schemas import FEATURE, GOLD, LANDING, SILVER

# CSV options shared by the gold writer and reader, so values survive a round
# trip: no trimming, RFC 4180 quote doubling, timestamps with microseconds and
# their UTC offset, and a mark that no text holds for NULL, so that empty text stays text.
GOLD_CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\x01NULL\x01",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "mode": "FAILFAST",
}

JDBC_BATCH_SIZE = 10_000


def write_bronze(features: DataFrame, root: str, fmt: str = "json", text_col: str = "feature") -> None:
    """Land features under ``root/ingest_date=YYYY-MM-DD``.

    ``fmt="json"`` writes each feature's raw JSON text as one line (JSON
    Lines, so later reads split files across tasks); ``fmt="parquet"`` keeps
    every column, the raw text included, as a replayable archive. A rerun
    replaces only the dates present in ``features``; other dates are kept, and
    an empty input writes nothing."""
    if fmt == "json":
        features = features.select("ingest_date", text_col)
    elif fmt != "parquet":
        raise ValueError(f"unknown bronze format {fmt!r}")
    writer = (
        features.hint("rebalance", "ingest_date")
        .write.partitionBy("ingest_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    if fmt == "json":
        writer.text(root)
    else:
        writer.parquet(root)


def landing_record(feature: str = "feature") -> F.Column:
    """One JSON object per landed element: ``feed``, ``request_id`` and ``id``
    beside the element itself, spliced in as it arrived (every field kept,
    nothing re-encoded). NULL fields are written as explicit nulls."""
    head = F.to_json(F.struct("feed", "request_id", "id"), {"ignoreNullFields": "false"})
    element = F.coalesce(F.col(feature), F.lit("null"))
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"feature":'), element, F.lit("}"))


def write_landing(landed: DataFrame, root: str) -> None:
    """Land feed elements as JSON Lines under ``root/ingest_date=YYYY-MM-DD``,
    one landing record per line (see ``landing_record``). A rerun replaces
    only the dates present in ``landed``; a date with nothing to land is not
    touched, and an empty input writes nothing.

    There is no shuffle before the write: a window's elements come from one
    response body, exploded in one task, so each date gets one file per
    window it holds and the landed features never cross the network."""
    records = landed.select("ingest_date", landing_record().alias("value"))
    (
        records.write.partitionBy("ingest_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .text(root)
    )


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read landing records with their declared schema; ``feature`` comes back
    as the element's JSON text and ``ingest_date`` from the partition path."""
    return spark.read.schema(LANDING).option("mode", "PERMISSIVE").json(root)


def read_bronze(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    schema: T.StructType | None = FEATURE,
) -> DataFrame:
    """Read landed JSON features with a declared schema (one object per line,
    or with ``multiline`` one JSON array per file). Fields outside the schema
    are ignored; the ``ingest_date`` partition column is added from the path."""
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    if schema is not None:
        schema = T.StructType(list(schema.fields) + [T.StructField("ingest_date", T.DateType())])
        reader = reader.schema(schema)
    return reader.json(path)


def write_silver(df: DataFrame, path: str) -> None:
    """Append cleaned rows to the cleaned Parquet log. Each append adds new
    files and never rewrites old ones; appending a batch twice doubles it."""
    df.select(*SILVER.fieldNames()).write.mode("append").parquet(path)


def write_silver_batch(df: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Append one batch of a stream to the cleaned log, in a folder of its own
    that a replay of the batch replaces."""
    df.select(*SILVER.fieldNames()).write.mode("overwrite").parquet(f"{path}/{stream}/{batch_id:012d}")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The whole cleaned log: plain appends and the batches of every stream."""
    return spark.read.schema(SILVER).option("recursiveFileLookup", "true").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str = "event_date") -> None:
    """Replace a derived table completely, partitioned by ``by`` so date filters prune files.

    The rebalance hint lets adaptive execution shuffle rows by ``by`` into
    evenly sized tasks: a date's rows mostly land in one task (few files per
    date), and a date holding a large share of the rows is split across
    several tasks instead of one."""
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)


def write_gold(df: DataFrame, path: str) -> None:
    """Append gold rows as headerless CSV in column order."""
    df.select(*GOLD.fieldNames()).write.mode("append").options(**GOLD_CSV_OPTIONS).csv(path)


def read_gold(spark: SparkSession, path: str, schema: T.StructType = GOLD) -> DataFrame:
    return spark.read.schema(schema).options(**GOLD_CSV_OPTIONS).csv(path)


def write_predictions(df: DataFrame, path: str) -> None:
    """Replace the scored table as a whole; vector columns are kept."""
    df.write.mode("overwrite").parquet(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batchsize: int = JDBC_BATCH_SIZE,
    num_partitions: int | None = None,
) -> None:
    """Append rows to an existing SQL table in batches of ``batchsize``
    inserts. ``num_partitions`` bounds the concurrent connections. Errors
    raise; nothing is swallowed."""
    writer = df.write.mode("append").option("batchsize", str(batchsize))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, mode="append", properties=properties)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a SQL table, split into ``num_partitions`` range queries on a
    numeric ``column`` when given (the bounds only set the stride; rows
    outside them are still read)."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )
