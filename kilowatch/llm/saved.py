"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kilowatch.session import run_folder


def saved(table: DataFrame, name: str, narrow: bool = False) -> DataFrame:
    """Write a table to a new folder under ``spark.checkpoint.dir`` and read it
    back: it is computed once, and a lost executor costs none of it.

    A ``narrow`` table (ids, hashes and counts from a shuffle) is a small part
    of the texts it comes from and is written in an eighth as many files as
    there are shuffle partitions.
    """
    spark = table.sparkSession
    folder = run_folder(spark, name)
    if narrow:
        table = table.coalesce(max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 8, 1))
    table.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
