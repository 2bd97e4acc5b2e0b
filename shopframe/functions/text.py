"""Text expressions: accent folding, status codes, numbers typed as text.

Shop text is Vietnamese with mixed case, stray spaces, accent-less spellings
and both precomposed and decomposed Unicode.  Comparisons therefore go
through ``fold``: lower-case, drop combining marks (decomposed input) and map
precomposed accented Latin letters to their base letter.  ``đ`` is a letter
of its own, not an accented ``d``, and is kept.

Everything here is a native ``Column`` expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and their unaccented base letter.

    Built from the Unicode decomposition of the Latin-1, Latin Extended-A/B
    and Latin Extended Additional blocks (the latter holds the Vietnamese
    letters with two marks, such as ``ệ``).  Letters without a decomposition
    (``đ``, ``ø``) are left alone.
    """
    src, dst = [], []
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for cp in block:
            ch = chr(cp)
            base = "".join(
                c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c)
            )
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Order status labels written by the shop screens, after folding, and the
# English codes used throughout the library.
STATUS_LABELS = {
    "đa giao": "delivered",
    "đa huy": "cancelled",
    "cho xu ly": "processing",
    "đang giao": "shipping",
    "đang cho thanh toan": "awaiting_payment",
}


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower-case, accent-free form of ``c``; ``đ`` is kept."""
    lowered = F.lower(col_(c))
    no_marks = F.regexp_replace(lowered, r"\p{M}+", "")
    return F.translate(no_marks, ACCENTED, UNACCENTED)


def fold_trim(c: Column | str) -> Column:
    """``fold`` with surrounding spaces removed, for equality tests."""
    return F.trim(fold(c))


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text (emails, parties, enum values)."""
    return F.lower(F.trim(col_(c)))


def status_code(c: Column | str) -> Column:
    """Status label to code; unknown labels pass through folded."""
    folded = fold_trim(c)
    expr = None
    for label, code in STATUS_LABELS.items():
        expr = (F.when(folded == label, F.lit(code)) if expr is None
                else expr.when(folded == label, F.lit(code)))
    return expr.otherwise(folded)


def is_cancelled(c: Column | str) -> Column:
    return status_code(c) == F.lit("cancelled")


def is_delivered(c: Column | str) -> Column:
    return status_code(c) == F.lit("delivered")


def leading_int(c: Column | str) -> Column:
    """Integer part of the leading number of trimmed text, 0 when none.

    ``'150.0'`` gives 150, ``'1.200'`` gives 1 ('.' is the decimal point),
    ``''`` and ``'hết hàng'`` give 0.
    """
    digits = F.regexp_extract(F.trim(col_(c)), r"^[0-9]+", 0)
    return F.coalesce(F.when(digits != "", digits.try_cast("long")), F.lit(0).cast("long"))


def leading_int_or_null(c: Column | str) -> Column:
    """Leading integer of trimmed text, NULL when the text has none."""
    digits = F.regexp_extract(F.trim(col_(c)), r"^[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("long"))


def variant_list(c: Column | str) -> Column:
    """Sizes or colours: a JSON array, else a comma list; items trimmed, blanks dropped."""
    c = col_(c)
    parsed = F.coalesce(F.from_json(c, "array<string>"), F.split(c, ","))
    cleaned = F.filter(F.transform(parsed, lambda x: F.trim(x)),
                       lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def json_list(c: Column | str) -> Column:
    """JSON array text to an array; NULL, '', 'null' and malformed text give []."""
    return F.coalesce(F.from_json(col_(c), "array<string>"), F.array().cast("array<string>"))


def contains_literal(haystack: Column, needle: Column | str) -> Column:
    """Literal substring test ('%' and '_' are ordinary characters)."""
    needle = F.lit(needle) if isinstance(needle, str) else needle
    return F.instr(haystack, needle) > 0


def contains_folded(c: Column | str, keyword: str) -> Column:
    """Case- and accent-insensitive literal containment of ``keyword``."""
    return contains_literal(fold(c), fold(F.lit(keyword)))


def slugify(c: Column | str) -> Column:
    """Lower-case with whitespace runs turned into '-'; accents stay."""
    return F.regexp_replace(F.lower(F.trim(col_(c))), r"\s+", "-")


def format_vnd(c: Column | str) -> Column:
    """Money as Vietnamese text: '.' groups thousands, ',' marks decimals."""
    return F.regexp_replace(F.translate(F.format_number(col_(c), 2), ",.", ".,"), ",00$", "")


def clean_text(c: Column | str) -> Column:
    """'undefined' and '' become NULL."""
    c = col_(c)
    return F.when(F.trim(c).isin("", "undefined"), F.lit(None).cast("string")).otherwise(c)


def enum_or_default(c: Column | str, allowed: list[str], default: str) -> Column:
    c = col_(c)
    return F.when(norm(c).isin(*allowed), norm(c)).otherwise(F.lit(default))


def party_id(c: Column | str) -> Column:
    """A chat party as a customer id, NULL for 'admin', 'bot' and other text."""
    return F.trim(col_(c)).try_cast("long")
