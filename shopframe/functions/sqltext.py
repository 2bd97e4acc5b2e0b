"""SQL text fragments mirroring the Column expressions, for reference queries.

The reference queries beside each job are written for DuckDB and state what
the job returns in plain SQL; these helpers keep the folding and parsing
rules spelled the same way in all of them.
"""

from shopframe.functions.text import STATUS_LABELS


def fold_sql(x: str) -> str:
    return f"strip_accents(lower({x}))"


def fold_trim_sql(x: str) -> str:
    return f"trim(strip_accents(lower({x})))"


def norm_sql(x: str) -> str:
    return f"lower(trim({x}))"


def status_code_sql(x: str) -> str:
    f = fold_trim_sql(x)
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATUS_LABELS.items())
    return f"(CASE {f} {whens} ELSE {f} END)"


def leading_int_sql(x: str) -> str:
    return (f"coalesce(try_cast(nullif(regexp_extract(trim({x}), '^[0-9]+', 0), '') "
            f"AS BIGINT), 0)")


def variant_list_sql(x: str) -> str:
    parsed = (f"(CASE WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' "
              f"THEN from_json({x}, '[\"VARCHAR\"]') ELSE string_split({x}, ',') END)")
    return (f"coalesce(list_filter(list_transform({parsed}, lambda v: trim(v)), "
            f"lambda v: v IS NOT NULL AND v <> ''), [])")
