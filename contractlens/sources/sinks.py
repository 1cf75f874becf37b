"""Writing reports and snapshot tables.

Stored tables are Parquet folders of one of three kinds:

* *Versioned tables* hold a whole result. Each write adds a version folder, and
  readers take the newest one whose job has finished. Finishing is one step, so
  readers see the old table or the new one, and a stop loses nothing.
* *Batch logs* hold what a stream brought, each micro-batch as a versioned table of
  its own. Readers take every batch's newest finished version, so a replayed batch
  counts once.
* *Partitioned tables* hold rows that can be derived again from their source.
  Refreshes replace whole partitions with Spark's dynamic partition overwrite. A
  stop in the middle can leave a partition out until the refresh is run again. A
  partition that must end up empty is overwritten with an empty frame through
  Spark.

No file is ever removed by hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contractlens.session import shared_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def store_root(spark: SparkSession, location: str, kind: str) -> str:
    """A folder for the stored tables built from one source location."""
    tag = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/contractlens-store/{kind}-{tag}"


def _versions(spark: SparkSession, path: str, file: str = "") -> list[int]:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/version=*{file}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(str(f.getPath()).rpartition("version=")[2].split("/")[0]) for f in found)


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Writes a whole result as the newest version of the table at `path`."""
    number = max(_versions(df.sparkSession, path), default=0) + 1
    df.write.partitionBy(*partition_by).parquet(f"{path}/version={number:08d}")


def bucketed_table(df: DataFrame, path: str, buckets: int, *keys: str) -> DataFrame:
    """Writes a whole result as the newest version of the table at `path`, in buckets of
    `keys`, and returns it as stored. Spark knows buckets only of tables in its catalog,
    so the version is entered there, under a name made from its path."""
    version = f"{path}/version={max(_versions(df.sparkSession, path), default=0) + 1:08d}"
    name = f"bucketed_{hashlib.sha1(version.encode()).hexdigest()[:16]}"
    # Dealt out as the buckets are, each is written by one task as one file.
    dealt = df.repartition(buckets, *keys)
    dealt.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", version).saveAsTable(name)
    return df.sparkSession.table(name)


def has_table(spark: SparkSession, path: str) -> bool:
    return bool(_versions(spark, path, "/_SUCCESS"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the table at `path`."""
    return spark.read.parquet(f"{path}/version={_versions(spark, path, '/_SUCCESS')[-1]:08d}")


def stored_table(df: DataFrame, path: str) -> DataFrame:
    """Writes a result and returns it as stored."""
    write_table(df, path)
    return read_table(df.sparkSession, path)


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Stores a micro-batch in the log at `path`, in place of an earlier attempt."""
    write_table(df, f"{path}/batch={batch_id}", *partition_by)


def read_batches(spark: SparkSession, path: str, schema: StructType, first: int = 0, last: int | None = None) -> DataFrame:
    """The rows of the micro-batches from `first` to `last`, no rows if none is stored."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    newest: dict[int, str] = {}
    for folder in sorted(str(f.getPath().getParent()) for f in found):
        newest[int(folder.rpartition("batch=")[2].split("/")[0])] = folder
    folders = [folder for n, folder in newest.items() if n >= first and (last is None or n <= last)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def overwrite_days(df: DataFrame, path: str) -> None:
    """Replaces the days of `snapshot_date` that `df` holds; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def partition_value(value) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    values: Iterable,
) -> None:
    """Replaces the partitions `values` of `column` in the table at `path`
    with the rows of `df` (which must hold only those partitions). Other
    partitions are left untouched; a listed partition with no new rows ends
    up empty."""
    values = list(values)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    present = {r[0] for r in df.select(column).distinct().collect()}
    empty = df.drop(column).limit(0)
    for v in values:
        if v not in present:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={partition_value(v)}")


def read_partitions(spark: SparkSession, path: str, column: str, values: Iterable) -> DataFrame:
    """The stored rows of the listed partitions (pruned at the scan)."""
    values = list(values)
    return spark.read.parquet(path).where(F.col(column).isin(values))


def publish_view(df: DataFrame, name: str) -> None:
    """Exposes a DataFrame under a replaceable temporary view name."""
    df.createOrReplaceTempView(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """A view on its input tables as they are now. Spark remembers which files a view
    reads, so they are listed anew first."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
