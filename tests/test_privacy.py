"""Erased rows lose personal data only, and other rows stay as they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopframe.operators.privacy import PERSONAL
from shopframe.plans.outputs import run_folder
from shopframe.plans.privacy import erase_customers
from shopframe.sources.tables import read_table


def test_tables_are_written_without_personal_data(spark, sf001):
    listed = erase_customers(spark, sf001, run_id="erased")
    for name, personal in PERSONAL.items():
        before = read_table(spark, sf001, name)
        after = spark.read.parquet(f"{run_folder(spark, 'erase_customers', 'erased')}/{name}")
        ids = listed.filter(F.col("table_name") == name).select(F.col("row_id").alias("id"))
        assert after.columns == before.columns and not ids.isEmpty()
        gone = after.join(ids, "id", "left_semi")
        assert gone.count() == ids.count()
        assert gone.filter(" OR ".join(f"{c} IS NOT NULL" for c in personal)).isEmpty()
        kept = before.join(ids, "id", "left_anti")
        assert after.join(ids, "id", "left_anti").exceptAll(kept).isEmpty() and after.count() == before.count()
        assert before.drop(*personal).exceptAll(after.drop(*personal)).isEmpty()
