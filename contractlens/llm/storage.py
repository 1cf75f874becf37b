"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from contractlens.session import shared_dir


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Writes `df` to a fresh table in the shared folder and returns it as read
    from there. A lost executor then costs a re-read, not a re-run, and every
    reader sees the same rows. `options` are the Parquet writer's."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-tables/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Lets Spark hand this package to the executors' Python, where it may not be
    installed. Done once an application."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        root = Path(__file__).resolve().parents[2]
        package = shutil.make_archive(f"{tempfile.mkdtemp(prefix='contractlens-')}/contractlens", "zip", root, "contractlens")
        context.addPyFile(package)
        _SHIPPED.add(context.applicationId)
