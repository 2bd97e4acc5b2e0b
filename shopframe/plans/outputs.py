"""Writing job outputs so that reruns neither duplicate nor redo finished work.

Every output goes to its own folder under the job's run folder in the
shared work area.  A folder with a ``_SUCCESS`` marker is complete: a rerun
of the same run id reads it instead of writing again, so a job stopped
half-way resumes at the first unfinished step.  Snapshots are written as new
versions, never in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.session import job_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def run_folder(spark: SparkSession, job: str, run_id: str | None) -> str:
    return job_dir(spark, job, run_id)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Write ``df`` to ``path`` unless already complete; return the written table."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        w = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            w = w.option("header", header)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", header).schema(df.schema)
    return reader.load(path)
