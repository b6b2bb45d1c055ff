"""Jobs over the lookup tables: resolved lookups, profiles and their anomalies.

A lookup is a history of stored values; resolving it keeps, per key, the
value with the latest ``loaded_at`` (ties to the greatest value, nulls
lowest).
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas
from playlytics.operators import lookups
from playlytics.plans import base
from playlytics.session import work_dir
from playlytics.sources.tables import read_lookup


def load_song_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song catalog with one artist per song, stored as a table keyed by song."""
    root = work_dir(spark, "song_artist")
    return store_lookup(spark, read_lookup(spark, tables_dir, "song_artist"), "song_artist", root, 1)


def load_station_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station regions with one region per station, stored as a table keyed by station."""
    root = work_dir(spark, "station_geo")
    return store_lookup(spark, read_lookup(spark, tables_dir, "station_geo"), "station_geo", root, 1)


def load_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user: follow list and typed subscription bounds, stored keyed by user."""
    return store_profiles(
        spark,
        read_lookup(spark, tables_dir, "user_follows"),
        read_lookup(spark, tables_dir, "subscriptions"),
        work_dir(spark, "profiles"),
        1,
    )


# Per stored lookup: its key and value columns.
LOOKUP_COLUMNS = {
    "song_artist": ("song_id", ["artist_id"]),
    "station_geo": ("station_id", ["geo_cd"]),
    "user_follows": ("user_id", ["artists"]),
    "subscriptions": ("user_id", ["sub_start", "sub_end"]),
}


def _replace(rows: DataFrame, path: str, key: str) -> None:
    rows.repartition(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def store_load(load: DataFrame, name: str, root: str, number: int) -> None:
    """Store one load of a lookup as a part of its own, replacing that load's earlier rows and no others.

    Loads may come in any order and again. A part has one row for each key: the
    latest value that the load brought, and in how many ``rows``.
    """
    key, values = LOOKUP_COLUMNS[name]
    latest = F.max(F.struct("loaded_at", *values)).alias("latest")
    part = load.groupBy(key).agg(latest, F.count(F.lit(1)).alias("rows"))
    _replace(part.select(key, *(f"latest.{v}" for v in values), "latest.loaded_at", "rows"), f"{root}/loads/load={number}", key)


def read_loads(spark: SparkSession, name: str, root: str) -> DataFrame:
    """All stored parts of a lookup, with the number of their ``load``."""
    added = [T.StructField("rows", T.LongType()), T.StructField("load", T.LongType())]
    return spark.read.schema(T.StructType([*schemas.LOOKUP_SCHEMAS[name].fields, *added])).parquet(f"{root}/loads")


def store_current(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Resolve the stored loads of a lookup to a table with one row for each key, and return it as stored."""
    key, values = LOOKUP_COLUMNS[name]
    _replace(lookups.latest_per_key(read_loads(spark, name, root), key, values), f"{root}/current", key)
    return read_current(spark, name, root)


def read_current(spark: SparkSession, name: str, root: str) -> DataFrame:
    """The current value of each key, as last stored."""
    return spark.read.schema(schemas.LOOKUP_SCHEMAS[name]).parquet(f"{root}/current")


def store_lookup(spark: SparkSession, load: DataFrame, name: str, root: str, number: int) -> DataFrame:
    """Store a load of a lookup and bring its table of current values up to date, which is returned."""
    store_load(load, name, root, number)
    return store_current(spark, name, root)


def load_changes(spark: SparkSession, name: str, root: str) -> DataFrame:
    """What each stored load changed, taking loads by their numbers: ``load, rows, new_keys, changed_keys, current_keys``.

    ``changed_keys`` had another value by the loads before, ``current_keys`` have
    their latest row in this load.
    """
    key, values = LOOKUP_COLUMNS[name]
    by_load = Window.partitionBy(key).orderBy("load")
    row = F.struct("loaded_at", *values)
    steps = read_loads(spark, name, root).select(
        "load",
        "rows",
        F.max(row).over(by_load.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max(row).over(by_load.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        (F.col("loaded_at") == F.max("loaded_at").over(Window.partitionBy(key))).alias("current"),
    )
    same = reduce(lambda a, b: a & b, [F.col(f"before.{v}").eqNullSafe(F.col(f"after.{v}")) for v in values])
    return steps.groupBy("load").agg(
        F.sum("rows").alias("rows"),
        F.count_if(F.isnull("before")).alias("new_keys"),
        F.count_if(F.isnotnull("before") & ~same).alias("changed_keys"),
        F.count_if("current").alias("current_keys"),
    )


def store_profiles(spark: SparkSession, follows_load: DataFrame, subs_load: DataFrame, root: str, number: int) -> DataFrame:
    """Store one load of each user table and rebuild the stored profile table, keyed by user, from their current values."""
    store_lookup(spark, follows_load, "user_follows", f"{root}/user_follows", number)
    store_lookup(spark, subs_load, "subscriptions", f"{root}/subscriptions", number)
    return store_current_profiles(spark, root)


def store_current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Join the current follow lists and subscriptions stored under ``root`` to one profile for each user."""
    follows, subs = (read_current(spark, name, f"{root}/{name}") for name in ("user_follows", "subscriptions"))
    _replace(lookups.profiles_from_latest(follows, subs), f"{root}/profiles", "user_id")
    return spark.read.schema(schemas.USER_PROFILES).parquet(f"{root}/profiles")


def user_follow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listener and distinct followed artist, with its first position."""
    return lookups.follow_pairs(base.profiles(spark, tables_dir))


def subscription_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose current subscription has a missing start or end, or ends before it starts."""
    subs = base.subscriptions(spark, tables_dir)
    flagged = subs.select(
        "user_id",
        F.col("sub_start").isNull().alias("start_missing"),
        F.col("sub_end").isNull().alias("end_missing"),
        F.coalesce(F.col("sub_end") < F.col("sub_start"), F.lit(False)).alias("end_before_start"),
    )
    return flagged.filter(F.col("start_missing") | F.col("end_missing") | F.col("end_before_start"))


def _conflicts(table: DataFrame, name: str) -> DataFrame:
    key, values = LOOKUP_COLUMNS[name]
    value = F.struct(*[F.col(v) for v in values])
    latest = F.max(F.struct(F.col("loaded_at"), *[F.col(v) for v in values]))
    per_key = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(value).alias("values"),
        latest.alias("_latest"),
    )
    winner = F.concat_ws(",", *[F.coalesce(F.col(f"_latest.{v}"), F.lit("")) for v in values])
    return per_key.filter(F.col("values") >= 2).select(
        F.lit(name).alias("lookup"), F.col(key).alias("lookup_key"), "rows", "values", winner.alias("winner")
    )


def lookup_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys stored with more than one distinct value, and the value that wins."""
    parts = [_conflicts(read_lookup(spark, tables_dir, name), name) for name in LOOKUP_COLUMNS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def values_loaded(table: DataFrame, name: str) -> DataFrame:
    """``lookup, lookup_key, value, loaded_at``: the value each load time brought for each key.

    Of several values with the same load time the greatest counts. A
    subscription's value is its start and end joined by a comma.
    """
    key, values = LOOKUP_COLUMNS[name]
    per_load = table.groupBy(F.col(key).alias("lookup_key"), "loaded_at").agg(F.max(F.struct(*values)).alias("best"))
    parts = [F.col(f"best.{value}") for value in values]
    value = parts[0] if len(parts) == 1 else F.concat_ws(",", *(F.coalesce(part, F.lit("")) for part in parts))
    return per_load.select(F.lit(name).alias("lookup"), "lookup_key", value.alias("value"), "loaded_at")


def value_history(loaded: DataFrame) -> DataFrame:
    """``lookup, lookup_key, value, valid_from, valid_to``: one row for each change of a key's value.

    A load that repeats the value then held changes nothing; the value now held
    has no ``valid_to``. A key's window holds one row for each load time.
    """
    in_time = Window.partitionBy("lookup", "lookup_key").orderBy("loaded_at")
    same = (F.row_number().over(in_time) > 1) & F.col("value").eqNullSafe(F.lag("value").over(in_time))
    changes = loaded.withColumn("same", same).filter("not same")
    until = F.lead("loaded_at").over(in_time)
    return changes.select("lookup", "lookup_key", "value", F.col("loaded_at").alias("valid_from"), until.alias("valid_to"))


def extend_history(history: DataFrame, load: DataFrame, name: str) -> DataFrame:
    """A stored history with a load of lookup ``name`` added that is later than all it holds."""
    known = history.select("lookup", "lookup_key", "value", F.col("valid_from").alias("loaded_at"))
    return value_history(known.union(values_loaded(load, name)))


def lookup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that every lookup key ever held and when, stored by lookup and read back."""
    loaded = [values_loaded(read_lookup(spark, tables_dir, name), name) for name in LOOKUP_COLUMNS]
    history, path = value_history(reduce(DataFrame.union, loaded)), work_dir(spark, "lookup-history")
    history.write.partitionBy("lookup").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


# --- DuckDB statements -----------------------------------------------------

_W = f"WITH {base.LOOKUP_CTES}"

# Load times as UTC wall-clock timestamps, as Spark returns them.
LOAD_SONG_ARTIST_SQL = f"{_W} SELECT song_id, artist_id, loaded_at AT TIME ZONE 'UTC' AS loaded_at FROM songs"
LOAD_STATION_GEO_SQL = f"{_W} SELECT station_id, geo_cd, loaded_at AT TIME ZONE 'UTC' AS loaded_at FROM stations"
LOAD_USER_PROFILES_SQL = f"{_W} SELECT user_id, artists, sub_start, sub_end FROM profiles"

USER_FOLLOW_PAIRS_SQL = f"""{_W}
SELECT DISTINCT user_id, artist_id, CAST(list_position(artists, artist_id) AS INTEGER) AS position
FROM (SELECT user_id, artists, unnest(artists) AS artist_id FROM profiles)"""

SUBSCRIPTION_ANOMALIES_SQL = f"""{_W}
SELECT user_id, sub_start IS NULL AS start_missing, sub_end IS NULL AS end_missing,
  coalesce(sub_end < sub_start, false) AS end_before_start
FROM subs WHERE sub_start IS NULL OR sub_end IS NULL OR sub_end < sub_start"""


def _sql_conflicts(name: str) -> str:
    key, values = LOOKUP_COLUMNS[name]
    vals = ", ".join(values)
    order = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    winner = " || ',' || ".join(f"coalesce(CAST({v} AS VARCHAR), '')" for v in values)
    return f"""
SELECT '{name}' AS lookup, k.{key} AS lookup_key, k.rows, k."values", w.winner FROM
  (SELECT {key}, count(*) AS rows, count(DISTINCT ({vals},)) AS "values" FROM {name} GROUP BY {key}) k
  JOIN (SELECT {key}, {winner} AS winner FROM (SELECT *, row_number() OVER
    (PARTITION BY {key} ORDER BY loaded_at DESC, {order}) AS rn FROM {name}) WHERE rn = 1) w
  ON k.{key} = w.{key}
WHERE k."values" >= 2"""


LOOKUP_VERSION_CONFLICTS_SQL = "\nUNION ALL\n".join(_sql_conflicts(n) for n in LOOKUP_COLUMNS)


def _sql_loaded(name: str) -> str:
    key, values = LOOKUP_COLUMNS[name]
    order = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    value = values[0] if len(values) == 1 else " || ',' || ".join(f"coalesce({v}, '')" for v in values)
    return (
        f"SELECT '{name}' AS lookup, {key} AS lookup_key, {value} AS value, loaded_at FROM {name} "
        f"QUALIFY row_number() OVER (PARTITION BY {key}, loaded_at ORDER BY {order}) = 1"
    )


LOOKUP_HISTORY_SQL = f"""WITH loaded AS ({" UNION ALL ".join(_sql_loaded(n) for n in LOOKUP_COLUMNS)}),
changes AS (
  SELECT * FROM loaded
  WINDOW w AS (PARTITION BY lookup, lookup_key ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w)
SELECT lookup, lookup_key, value, loaded_at AT TIME ZONE 'UTC' AS valid_from,
  lead(loaded_at) OVER (PARTITION BY lookup, lookup_key ORDER BY loaded_at) AT TIME ZONE 'UTC' AS valid_to
FROM changes"""
