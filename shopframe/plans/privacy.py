"""Entry point for removing personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import privacy as P
from shopframe.plans.outputs import materialize, run_folder
from shopframe.sources.tables import read_table


def erase_customers(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """List the rows of deleted accounts, and write each table anew without the personal data in them."""
    out = run_folder(spark, "erase_customers", run_id)
    tables = {name: read_table(spark, base, name) for name in P.PERSONAL}
    listed = materialize(P.rows_of_deleted_accounts(tables), f"{out}/listed")
    for name, table in tables.items():
        materialize(P.without_personal_data(table, name, listed), f"{out}/{name}")
    return listed
