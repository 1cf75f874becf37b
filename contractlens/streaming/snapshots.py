"""History tables as streams of snapshot files, and the rows that have arrived.

The tables are read as one stream, so a single query with a single checkpoint tracks
every source. Each row says which table it is from and holds that table's columns in
a struct of the table's name.

`Arrivals` keeps what arrived: a folder per micro-batch, written as it comes, without a
shuffle or sort. A stored file holds rows of one table, and Parquet's statistics let a
read skip the files of other tables and days. A batch never rewrites what earlier ones stored, repeated rows stay
repeated, and a batch replayed after a stop takes the place of its first attempt. So
every row is stored exactly once for each time it arrived, and results built from the
stored days can be built again. Nothing is dropped for lateness, and there is no
state store that grows with the keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from contractlens.operators.sizing import parts_for
from contractlens.sources import schemas
from contractlens.sources.sinks import read_batches, write_batch
from contractlens.sources.tables import Tables, table_path, with_snapshot_days


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One history table as a stream of new files, in arrival order. A table
    stored as a folder streams the files inside it; a table stored as one
    file streams that file from its parent folder."""
    reader = spark.readStream.schema(schemas.HISTORY_TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(location, name)
    if is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location.rstrip("/"))


def arrival_stream(
    spark: SparkSession, location: str, names: Iterable[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The history tables `names` as one stream: `table_name`, `snapshot_date` and a
    struct for each table, of which the row's own is filled."""
    names = list(names)

    def rows(name: str) -> DataFrame:
        own = F.struct(*schemas.HISTORY_TABLES[name].fieldNames())
        structs = [(own if n == name else F.lit(None).cast(schemas.HISTORY_TABLES[n])).alias(n) for n in names]
        table = read_table_stream(spark, location, name, max_files_per_trigger)
        return table.select(F.lit(name).alias("table_name"), F.to_date("snapshot_ts").alias("snapshot_date"), *structs)

    return reduce(DataFrame.unionByName, map(rows, names))


def days_of(df: DataFrame) -> list[dt.date]:
    """The distinct snapshot days of a micro-batch (a short list: batches span days)."""
    return sorted(r[0] for r in df.select("snapshot_date").distinct().collect() if r[0] is not None)


class Arrivals:
    """The stored rows of an `arrival_stream` over the tables `names`."""

    def __init__(self, spark: SparkSession, path: str, names: Iterable[str]):
        self.spark = spark
        self.path = path
        self.names = list(names)
        self.schema = StructType()
        for name in self.names:
            self.schema.add(name, schemas.HISTORY_TABLES[name])
        self.schema.add("table_name", StringType()).add("snapshot_date", DateType())

    def add(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Stores a micro-batch and returns the snapshot days it touches."""
        write_batch(batch, self.path, batch_id)
        return days_of(read_batches(self.spark, self.path, self.schema, first=batch_id, last=batch_id))

    def add_new(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Like `add`, but stores each distinct row once, and only if no earlier batch
        brought it. All copies of a row, stored ones included, meet in one shuffle by day
        and record."""
        columns = self.schema.fieldNames()
        earlier = read_batches(self.spark, self.path, self.schema, last=batch_id - 1)
        earlier = earlier.where(F.col("snapshot_date").isin(days_of(batch)) | F.col("snapshot_date").isNull())
        rows = batch.select(*columns, F.lit(1).alias("_new")).union(earlier.select(*columns, F.lit(0)))
        rows = rows.withColumn("_id", F.coalesce(*[F.col(f"{name}.id") for name in self.names]))
        dealt = rows.repartitionByRange(parts_for(rows), "snapshot_date", "_id")
        distinct = dealt.groupBy(*columns, "_id").agg(F.min("_new").alias("_new"))
        return self.add(distinct.where("_new = 1").select(*columns), batch_id)

    def rows(self, name: str) -> DataFrame:
        """A history table as far as it has arrived, with both clock days."""
        stored = read_batches(self.spark, self.path, self.schema)
        return with_snapshot_days(stored.where(F.col("table_name") == name).select(f"{name}.*", "snapshot_date"))

    def tables(self, location: str) -> Tables:
        """The current tables of `location` with the histories as far as they arrived."""
        tables = Tables(self.spark, location)
        tables.__dict__.update({name.removeprefix("crm_"): self.rows(name) for name in self.names})
        return tables


def run_to_end(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Runs the stream over every file available now, then stops. A rerun
    resumes from the checkpoint and handles only files not yet handled."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
