"""Reading corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Setting that bounds how many rows reach Python at once.
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows of whole texts that reach Python at once.
TEXT_ROWS = 1_000


def stored(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh table in the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a re-read and never a recomputation of what came before.
    While it is written, at most ``batch_rows`` rows reach Python at once;
    without a number the session's own setting holds.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    before = spark.conf.get(BATCH)
    try:
        if batch_rows:
            spark.conf.set(BATCH, str(min(batch_rows, int(before)) if int(before) > 0 else batch_rows))
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH, before)
    return spark.read.schema(df.schema).parquet(path)


#: Texts that a task turns into Python objects at once.
TEXTS = 256


def parts(batch: pa.RecordBatch | pa.Array, rows: int = TEXTS) -> Iterator[pa.RecordBatch | pa.Array]:
    """A batch or column in pieces, so that only few of its texts are copied at a time."""
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))


def utf8(column: str):
    """A text column as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def hashed_remainder(column: str, divisor: int):
    """The CRC-32 of a key written as text, modulo ``divisor``: a stable fold number."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def finite(vector: str):
    """True for arrays that hold neither nulls nor NaN nor infinite components; never null."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
