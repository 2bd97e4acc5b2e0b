"""Column expressions shared by every job."""

from shopframe.functions.text import (
    contains_folded, contains_literal, fold, fold_trim, is_cancelled, is_delivered,
    json_list, leading_int, leading_int_or_null, norm, party_id, status_code, variant_list,
)
from shopframe.functions.time import in_range, midnight, ntz, period_key, shop_clock
