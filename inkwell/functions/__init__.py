"""Column expressions shared by every operator."""

from inkwell.functions.text import (
    TOKEN_PATTERN,
    is_blank,
    outlet_from_file,
    token_count,
    tokenize,
)
from inkwell.functions.split import split_bucket, split_side
from inkwell.functions.timeparts import epoch_ms_in_range, epoch_ms_to_timestamp

__all__ = [
    "TOKEN_PATTERN",
    "is_blank",
    "outlet_from_file",
    "token_count",
    "tokenize",
    "split_bucket",
    "split_side",
    "epoch_ms_in_range",
    "epoch_ms_to_timestamp",
]
