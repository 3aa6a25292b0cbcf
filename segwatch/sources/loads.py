"""Tables that grow by loads: each load is one partition, and a repeated load replaces itself.

Spark overwrites only the partitions it writes.  A job that runs again after a
failure, or a file that is delivered twice, therefore changes nothing, and what
earlier loads stored is neither read nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD = "load"


def add_load(rows: DataFrame, path: str, load: str) -> None:
    """Store ``rows`` as the load named ``load`` of the table at ``path``."""
    named = rows.withColumn(LOAD, F.lit(load))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).parquet(path)


def read_loads(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all loads, with the name of their ``load``; ``schema`` lists the other columns."""
    return spark.read.schema(f"{schema}, {LOAD} string").parquet(path)
