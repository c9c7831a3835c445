"""Reading and writing event tables.

Tables are Parquet directories replaced whole on each write, or per partition
where a job appends a load to a table that holds earlier ones. Raw exports
arrive as headed CSV or as Parquet with text columns; both read as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.schemas import RAW_COLUMNS
from cartflow.session import run_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<name>.parquet`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed CSV with every column read as text; an empty field is null."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_inferred_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed CSV at a caller-given path, with column types inferred."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep, escape='"')


def as_text(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Project ``columns`` as strings, whatever type the source gave them."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def row_key(path: str) -> Column:
    """Stable identity of a row in a scan of the Parquet table at ``path``: its file and position.

    The file is named from the table's own name on, so files of the same name
    in different folders differ, and moving the table changes nothing. The key
    does not change with read parallelism, split size or partitioning, so draws
    keyed on it reproduce exactly. It needs no shuffle: the scan supplies it.
    Use only directly on a file scan.
    """
    table = quote(path.rstrip("/").rsplit("/", 1)[-1])
    below = F.substring_index("_metadata.file_path", "/" + table, -1)
    return F.struct(F.concat(F.lit(table), below).alias("file"), F.col("_metadata.row_index").alias("row"))


def read_raw_export(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    with_key: bool = False,
) -> DataFrame:
    """The raw monthly export, every column as text, in header order.

    ``fmt`` is 'parquet' for a landed copy or 'csv' for the headed CSV itself.
    With ``with_key`` a ``row_key`` struct column is added (Parquet only).
    """
    if fmt == "csv":
        df = read_raw_csv(spark, path)
        return as_text(df)
    df = spark.read.parquet(path)
    cols = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS]
    if with_key:
        cols.append(row_key(path).alias("row_key"))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet table, recovering partition columns from directory names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: str = "table",
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``replace='table'`` replaces the whole table. ``replace='partitions'``
    replaces only the partitions present in ``df`` and keeps the others,
    so a load can be redone without touching earlier loads.
    """
    writer = df.write.mode("overwrite")
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    elif replace != "table":
        raise ValueError(f"replace must be 'table' or 'partitions', not {replace!r}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh table in the cluster's shared folder and read back.

    For results that are read several times: they are computed once, and a
    lost executor costs a re-read only.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
