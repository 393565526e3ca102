"""Reading the corpus tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nextbuy.session import run_folder


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's shared folder and read it back.

    Later stages then start from stored files, whatever executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
