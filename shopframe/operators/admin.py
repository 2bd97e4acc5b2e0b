"""Back-office views: settings, access, role permissions, blog posts, reset codes.

Each operator takes its rows as arguments; ``shopframe.plans.staff`` derives
them from the staff tables and the request log.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.functions.text import contains_literal, fold, norm
from shopframe.operators.changes import replace_children
from shopframe.operators.common import paginate

ADMIN_ROLE = "admin"
RESET_CODE_MINUTES = 10


def settings_map(settings: DataFrame) -> DataFrame:
    """Fold ``setting_key, setting_value`` rows into one map.

    A key saved twice keeps the value with the latest ``updated_at`` when the
    table has one, else the greatest value.  The settings table is a handful
    of shop-wide keys, so the single output row is bounded by their number.
    """
    order = F.col("updated_at") if "updated_at" in settings.columns else F.col("setting_value")
    per_key = settings.groupBy("setting_key").agg(F.max_by("setting_value", order).alias("setting_value"))
    return per_key.agg(F.map_from_entries(F.collect_list(F.struct("setting_key", "setting_value")))
                       .alias("settings"))


def effective_permissions(employees: DataFrame, roles: DataFrame, permissions: DataFrame,
                          role_permissions: DataFrame, required: str | None = None,
                          maintenance: bool = False) -> DataFrame:
    """Per active employee: permission names through the role, whether ``required`` is held,
    and whether maintenance mode locks them out (every role but admin)."""
    granted = (role_permissions.join(permissions.select(F.col("id").alias("permission_id"),
                                                        F.col("name").alias("permission")), "permission_id")
               .groupBy("role_id").agg(F.array_sort(F.collect_set("permission")).alias("permissions")))
    r = roles.select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    active = employees.filter(norm("status") == "active").select(
        F.col("id").alias("employee_id"), "full_name", "role_id")
    out = active.join(r, "role_id", "left").join(granted, "role_id", "left")
    perms = F.coalesce("permissions", F.array().cast("array<string>"))
    return out.select(
        "employee_id", "full_name", "role", perms.alias("permissions"),
        (F.array_contains(perms, required) if required else F.lit(None).cast("boolean"))
        .alias("has_required"),
        (F.lit(maintenance) & (F.coalesce(norm("role"), F.lit("")) != ADMIN_ROLE)).alias("locked_out"))


def replace_role_permissions(role_permissions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each role in ``assignments`` gets exactly its assigned permission set."""
    return replace_children(role_permissions, assignments.select("role_id", "permission_id"), "role_id")


def posts_with_images(posts: DataFrame, post_images: DataFrame, keyword: str | None = None,
                      page: int = 1, size: int = 6) -> DataFrame:
    """Posts whose title or category contains the keyword, newest first, with image arrays.

    ``total_posts`` counts distinct matching posts.
    """
    p = posts
    if keyword:
        needle = fold(F.lit(keyword))
        p = p.filter(F.coalesce(contains_literal(fold("title"), needle), F.lit(False))
                     | F.coalesce(contains_literal(fold("category"), needle), F.lit(False)))
    p = p.dropDuplicates(["id"])
    paged = paginate(p, [F.col("created_at").desc(), F.col("id").desc()], page, size,
                     total_col="total_posts")
    images = (post_images.join(paged.select(F.col("id").alias("post_id")), "post_id", "left_semi")
              .groupBy("post_id").agg(F.array_sort(F.collect_list("image_url")).alias("images")))
    return (paged.join(images, paged["id"] == images["post_id"], "left")
            .select("rank", "id", "title", "slug", "category", "created_at",
                    F.coalesce("images", F.array().cast("array<string>")).alias("images"), "total_posts"))


_AUDIT = T.StructType([T.StructField("attempt_id", T.LongType()), T.StructField("email", T.StringType()),
                       T.StructField("valid", T.BooleanType())])


def _audit_email(pdf: pd.DataFrame) -> pd.DataFrame:
    """One email's issues and attempts in time order; a success voids the codes so far."""
    pdf = pdf.sort_values(["at", "kind_order", "seq"])
    live: dict[str, pd.Timestamp] = {}
    out = []
    for r in pdf.itertuples(index=False):
        if r.kind == "issue":
            live[r.code] = r.at
            continue
        issued = live.get(r.code)
        ok = issued is not None and (r.at - issued) <= pd.Timedelta(minutes=RESET_CODE_MINUTES)
        if ok:
            live.clear()
        out.append((int(r.seq), r.email, bool(ok)))
    return pd.DataFrame(out, columns=["attempt_id", "email", "valid"])


def validate_tokens(issued: DataFrame, attempts: DataFrame) -> DataFrame:
    """Audit reset attempts (``attempt_id, email, code, at``) against issued codes (``email, code, at``).

    Valid when the latest earlier code with the same email and value is at
    most 10 minutes old and has not been voided by an earlier success of the
    same email.  Work is grouped per email (a few rows each) and replayed in
    time order; an issue and an attempt at the same instant count the issue first.
    """
    events = (issued.select(norm("email").alias("email"), "code", "at", F.lit("issue").alias("kind"),
                            F.lit(0).alias("kind_order"), F.lit(None).cast("long").alias("seq"))
              .unionByName(attempts.select(norm("email").alias("email"), "code", "at",
                                           F.lit("attempt").alias("kind"), F.lit(1).alias("kind_order"),
                                           F.col("attempt_id").alias("seq"))))
    return events.groupBy("email").applyInPandas(_audit_email, _AUDIT)

