"""Where jobs keep checkpoints, state and intermediate tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder, so that any
executor (or a restarted driver) can read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/salestream/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new table under the shared root, and read back from there."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, through the Hadoop file system API; a store that cannot answer raises."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    return [x.getPath().getName() for x in found if x.isDirectory()]


def date_files(spark: SparkSession, path: str, column: str) -> None:
    """Give the files in each folder ``<column>=<n>`` a time of their own, later for greater numbers.

    A file stream reads files in the order of their times. Some object stores keep their own times; there this raises.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = sorted(int(name.split("=")[1]) for name in folders(spark, path) if name.startswith(f"{column}="))
    for order, number in enumerate(numbers):
        time = (1_000_000_000 + order) * 1000
        found = system.listFiles(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}={number}"), True)
        while found.hasNext():
            file = found.next().getPath()
            system.setTimes(file, time, -1)
            if system.getFileStatus(file).getModificationTime() != time:
                raise RuntimeError(f"files under {path} cannot be given a time")
