"""Column expressions and small value types shared by the operators."""

from cartsignal.functions.columns import (
    ACTIONS,
    AGE_BANDS,
    DAYPARTS,
    ORDER,
    age_code,
    daypart,
    parse_iso_date,
    ratio,
    weekday,
)
from cartsignal.functions.frame import Frame, window_label

__all__ = [
    "ACTIONS",
    "AGE_BANDS",
    "DAYPARTS",
    "ORDER",
    "Frame",
    "age_code",
    "daypart",
    "parse_iso_date",
    "ratio",
    "weekday",
    "window_label",
]
