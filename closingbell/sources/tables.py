"""Reading the stored tables and writing new table versions.

Tables are Parquet. A table path may be a single file or a folder of part files
(for example one written partitioned by the writers below); both read the same
way because the schema is always given.

Loads from read-only inputs never overwrite the version they read: each write
goes to a fresh folder under the session's table root, and the caller reads
the result back from there, which also cuts the lineage of a long load. A
partitioned bars table can instead be updated in place, one whole partition
at a time (``overwrite_partitions``).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closingbell import schemas

# Setting that names the shared folder where new table versions are written.
TABLE_ROOT_CONF = "spark.closingbell.tableRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# How each table is laid out when written: bars are partitioned so that a load
# rewrites only the (exchange, frequency, year) slices it touches and readers
# prune on exchange and frequency; ``year`` is derived from the trade date.
PARTITIONING = {
    "bars": ["exchange", "freq", "year"],
    "splits": [],
    "exchanges": [],
    "tickers": [],
}
DERIVED = {"year": lambda: F.year("tradedate")}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return read_path(spark, table_path(tables_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_partitions(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The partitioned table at ``path`` with its partition columns, on which filters skip whole folders."""
    schema = StructType([*schemas.TABLES[name].fields])
    for col in PARTITIONING[name]:
        if col in DERIVED:
            schema = schema.add(col, "integer")
    return spark.read.schema(schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files, in whatever file system it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def table_root(spark: SparkSession) -> str:
    """Shared folder for new table versions and streaming progress.

    Uses ``spark.closingbell.tableRoot`` when set, else a folder inside the
    cluster's ``spark.checkpoint.dir``, else the session's warehouse folder.
    """
    conf = spark.conf
    root = conf.get(TABLE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/closingbell-tables"
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/closingbell-tables"


def new_version_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for the next version of table ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_root(spark)}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"


def _laid_out(df: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """``df`` with its partition columns, dealt out by them and sorted for writing.

    Rows of one partition meet in few tasks, so few files are written, each sorted by key. Adaptive
    execution splits a partition that holds a large share of the rows over many tasks and joins small
    ones, by the sizes it finds in the shuffle. Ranges would need a second run of the whole plan of
    ``df``, to sample their bounds.
    """
    parts = PARTITIONING.get(name, [])
    out = df.select(*schemas.TABLES[name].fieldNames())
    for col in parts:
        if col in DERIVED:
            out = out.withColumn(col, DERIVED[col]())
    if parts:
        key = [c for c in schemas.BAR_KEY if c not in parts] if name == "bars" else []
        out = out.hint("rebalance", *(F.col(c) for c in parts)).sortWithinPartitions(*parts, *key)
    return out, parts


def write_version(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` at a new ``path`` and return the written table."""
    out, parts = _laid_out(df, name)
    writer = out.write.mode("errorifexists")
    (writer.partitionBy(*parts) if parts else writer).parquet(path)
    return read_path(df.sparkSession, path, name)


def overwrite_partitions(df: DataFrame, path: str, name: str) -> DataFrame:
    """Replace, in the partitioned table at ``path``, exactly the partitions ``df`` has rows for.

    Uses Spark's dynamic partition overwrite: partitions without rows in ``df``
    are left as they are, so ``df`` must hold every touched partition whole.
    """
    out, parts = _laid_out(df, name)
    if not parts:
        raise ValueError(f"table {name} is not partitioned")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    return read_path(df.sparkSession, path, name)


def save_new_version(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and read it back."""
    return write_version(df, new_version_path(df.sparkSession, name), name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once and read it back.

    Used for parsed feed records that a load reads several times: the bodies
    are decoded once, later steps read plain columns, and a lost executor
    recomputes from the staged files rather than from the raw responses.
    """
    spark = df.sparkSession
    path = f"{table_root(spark)}/_staging/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
