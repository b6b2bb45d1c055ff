"""Typing feed text.

Feeds deliver every field as text. These expressions turn it into typed
values without ever failing the job: text that does not state a value gives
null. Spark's ``try_cast`` from string to an integral type already ignores
surrounding white space and rejects decimals and exponents, which is the rule
the feeds need.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of web-feed times; they are always UTC.
WEB_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters that make text blank: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def blank_to_null(c) -> Column:
    """Null for null, empty or white-space-only text; other text unchanged."""
    c = _col(c)
    return F.when(F.btrim(c, F.lit(WHITE_SPACE)) == "", F.lit(None).cast("string")).otherwise(c)


def to_long(c) -> Column:
    """The integer the text states, surrounding spaces ignored, else null."""
    return _col(c).try_cast("bigint")


def to_int(c) -> Column:
    """Like :func:`to_long`, as a 32-bit int."""
    return _col(c).try_cast("int")


def flag_or_zero(c) -> Column:
    """A like/dislike flag: the integer the text states, else 0."""
    return F.coalesce(to_int(c), F.lit(0))


def web_time_to_epoch(c) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` text read as UTC, else null.

    The UTC offset is appended and parsed with the text, so the result does
    not depend on the session time zone. Impossible dates, other layouts, years
    of more than four digits and junk give null.
    """
    stamped = F.when(F.length(_col(c)) == len("yyyy-MM-dd HH:mm:ss"), F.concat(_col(c), F.lit(" +0000")))
    return F.unix_seconds(F.try_to_timestamp(stamped, F.lit(WEB_TIME_PATTERN + " Z")))
