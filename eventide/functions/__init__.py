"""Column expressions shared by the operators."""

from eventide.functions.scalar import (
    argmax_index, calendar_parts, cast_values, clip_probability, conditional, fill_missing,
    hash_unit, ratio_round, recode, round_half_down, session_key, sigmoid,
)
