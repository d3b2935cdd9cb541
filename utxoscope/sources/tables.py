"""Loading the input tables of a folder (one Parquet file or directory per
table, named ``<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).block_docs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


def stream_path(folder: str, name: str) -> str:
    """A path for ``readStream`` that names exactly one table. A glob, so
    that it also works when the table is a single file rather than a folder
    of files arriving over time."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"
