"""Parquet tables of a data folder, read with their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon import schemas
from ledger_recon.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast it to the declared schema.

    The cast is a projection over the scan, so column pruning and filter
    pushdown still reach the Parquet reader.
    """
    use_utc(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).gateway_logs``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
