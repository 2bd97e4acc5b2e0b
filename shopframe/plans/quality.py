"""Entry points for conformed ingest and the data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import quality as Q
from shopframe.plans.outputs import materialize, run_folder
from shopframe.sources import conform
from shopframe.sources.tables import Tables


def ingest_shop_tables(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Conformed and quarantine tables in a run folder; per-table counts.

    A rerun loads the source anew and replaces the tables and their counts.
    """
    out = run_folder(spark, "ingest_shop_tables", run_id)
    counts = conform.ingest_shop_tables(spark, base, out)
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def data_quality_report(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Violation counts per table, check and column; violating rows are written for inspection."""
    t = Tables(spark, base)
    out = run_folder(spark, "data_quality_report", run_id)
    tables = {name: getattr(t, name) for name in Q.KEYED_TABLES}
    found = materialize(Q.violations(tables), f"{out}/violations",
                        partition_by=["table_name", "check"])
    return Q.quality_report(found)
