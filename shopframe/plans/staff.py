"""Entry points for settings, access rights and password resets, from the staff tables and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.text import norm
from shopframe.operators import admin as AD
from shopframe.sources.tables import Tables


def _requests(t: Tables, kind: str) -> DataFrame:
    return t.shop_requests.filter(norm("kind") == kind)


def settings_map(spark: SparkSession, base: str) -> DataFrame:
    """The shop's settings as one map; of a key saved more than once the last value stands."""
    saved = _requests(Tables(spark, base), "setting").filter(F.col("setting_key").isNotNull())
    return AD.settings_map(saved.select("setting_key", F.col("content").alias("setting_value"),
                                        F.struct("requested_at", "id").alias("updated_at")))


def effective_permissions(spark: SparkSession, base: str, required: str = "view_orders",
                          maintenance: bool = True) -> DataFrame:
    """What each active employee may do, and whether maintenance mode locks them out."""
    t = Tables(spark, base)
    rights = t.role_permissions
    roles = rights.groupBy(F.col("role_id").alias("id")).agg(F.max("role_name").alias("name"))
    permissions = rights.groupBy(F.col("permission_id").alias("id")).agg(F.max("permission_name").alias("name"))
    return AD.effective_permissions(t.employees, roles, permissions, rights.select("role_id", "permission_id"),
                                    required, maintenance)


def replace_role_permissions(spark: SparkSession, base: str) -> DataFrame:
    """Access rights after the logged edits; the last edit of a role replaces its whole permission set.

    Edits of unknown roles and unknown permissions in an edit are left out.
    """
    t = Tables(spark, base)
    rights = t.role_permissions.select("role_id", "permission_id")
    edits = _requests(t, "role").join(rights.select("role_id").distinct(), "role_id", "left_semi")
    order = F.struct("requested_at", "edit_id")
    last = edits.groupBy("role_id").agg(F.max(order).alias("_last"))
    asked = edits.join(last, "role_id").filter(order == F.col("_last")).select("role_id", "permission_id")
    known = rights.select("permission_id").distinct()
    # A role whose edit asks for nothing stays in the list with no permission, as it then has none.
    asked = asked.select("role_id").distinct().join(asked.join(known, "permission_id", "left_semi"), "role_id", "left")
    return AD.replace_role_permissions(rights.distinct(), asked)


def validate_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Whether each attempt to reset a password had a valid code."""
    t = Tables(spark, base)
    at = F.col("requested_at").alias("at")
    return AD.validate_tokens(
        _requests(t, "reset_code").select("email", "code", at),
        _requests(t, "reset_attempt").select(F.col("id").alias("attempt_id"), "email", "code", at))
