"""Column expressions: typed parsing of feed text and predicates on plays.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from playlytics.functions.parsing import (
    blank_to_null,
    flag_or_zero,
    to_int,
    to_long,
    web_time_to_epoch,
)
from playlytics.functions.plays import (
    duration,
    earns_royalty,
    epoch_day_number,
    follows,
    has_date,
    is_liked,
    is_unsubscribed,
    type_of_user,
    type_of_user_no_expiry,
    utc_date,
    utc_hour,
    utc_week_number,
    week_start,
)

__all__ = [
    "blank_to_null",
    "flag_or_zero",
    "to_int",
    "to_long",
    "web_time_to_epoch",
    "duration",
    "earns_royalty",
    "epoch_day_number",
    "follows",
    "has_date",
    "is_liked",
    "is_unsubscribed",
    "type_of_user",
    "type_of_user_no_expiry",
    "utc_date",
    "utc_hour",
    "utc_week_number",
    "week_start",
]
