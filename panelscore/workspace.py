"""Where jobs read their inputs and write their tables.

Inputs are Parquet tables under a folder given by the caller. Outputs go under
an output root read from the session: ``spark.panelscore.outputDir`` when set,
else a ``panelscore`` folder in the session's warehouse directory, which on a
cluster is shared storage. The checkpoint folder is ``spark.checkpoint.dir``
when the cluster names one; only when it is unset is a folder under the output
root registered instead.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.panelscore.outputDir"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one input table, ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/panelscore"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for one input folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def input_stamp(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a table in the folder is replaced; results derived from the inputs are kept under it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:12]


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output location of table ``name`` derived from the inputs in ``data_dir``."""
    return f"{output_root(spark)}/{dataset_tag(data_dir)}/{name}"


def new_run(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for one run's output of table ``name``; no other run writes to it."""
    return table_path(spark, data_dir, f"{name}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}")


def publish(df: DataFrame, data_dir: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a table to a folder of its own and read it back.

    Runs at the same time do not disturb each other, and a result stays readable when the job runs again.
    Folders of earlier runs are kept; :func:`latest_run` finds the newest complete one.
    """
    folder = new_run(df.sparkSession, data_dir, name)
    df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def publish_parts(parts: Mapping[str, DataFrame], data_dir: str, name: str, column: str) -> DataFrame:
    """As :func:`publish`, partitioned by ``column``, which has one known value (the key) in each of ``parts``.

    Each part is written to its own folder, so no task sorts its rows by partition and holds them for it.
    """
    first = next(iter(parts.values()))
    spark = first.sparkSession
    folder = new_run(spark, data_dir, name)
    for value, df in parts.items():
        df.drop(column).write.parquet(f"{folder}/{column}={value}")
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()
    return spark.read.schema(first.schema).parquet(folder).select(first.columns)


def latest_run(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The newest folder of table ``name`` whose write was completed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(spark, data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [run.getPath() for run in fs.listStatus(path)] if fs.exists(path) else []
    return max((run.toString() for run in runs if fs.exists(run.suffix("/_SUCCESS"))), default=None)
