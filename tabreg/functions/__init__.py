"""Column expressions shared by the operators: key hashing, UTC calendar
fields and text folding."""

from tabreg.functions.keys import key_hash, split_side, fold_of
from tabreg.functions.time import utc_date, utc_month, seconds_between

__all__ = ["key_hash", "split_side", "fold_of", "utc_date", "utc_month", "seconds_between"]
