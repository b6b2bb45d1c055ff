"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import math
from collections import Counter

TABLES = ["mobile_plays", "web_plays", "song_artist", "station_geo", "user_follows", "subscriptions",
          "rated_mobile_plays", "rated_web_plays"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, ordered=False):
    if ordered:
        assert got == want, f"first difference: {next(((g, w) for g, w in zip(got, want) if g != w), None)}"
        return
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(
            f"rows differ: got {len(got)} want {len(want)}; unexpected {extra}; missing {missing}"
        )
