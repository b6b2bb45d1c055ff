"""Jobs for those who program, sell and pay for music: charts, ratings, appeal, follows and royalties.

Each job has a form that takes plays (``*_from``), to run it on a stored fact
table, and one that takes the folder of the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.functions import earns_royalty, epoch_day_number, has_date, is_liked, utc_date, utc_week_number, week_start
from playlytics.functions.plays import LAST_SECOND, SECONDS_PER_DAY
from playlytics.operators import aggregates as agg
from playlytics.operators import conform, enrich
from playlytics.operators.lookups import split_artist_list
from playlytics.plans import base
from playlytics.session import work_dir
from playlytics.sources.tables import read_lookup, read_table

CHART_SIZE = 10
QUARTER_HOUR = 900
HOUR = 3600
#: Midnight (UTC) of the day of delivery 1; each later delivery is one day on.
FIRST_DELIVERY = 1_704_067_200


def weekly_chart_from(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Each week's most played songs, with how they did on earlier charts.

    Weeks run Monday to Sunday UTC; ties go to the smaller song id. The history
    of a song is read off the charts alone, a few rows for each week.
    """
    dated = plays.filter(has_date()).select("song_id", utc_week_number().alias("week"))
    chart = agg.top_k_per_group(agg.count_by(dated, ["week", "song_id"], "plays"), "week", "plays", "song_id", size, "position")
    by_week = Window.partitionBy("song_id").orderBy("week")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, 0)
    week_before = F.lag("week").over(by_week) == F.col("week") - 1
    return chart.select(
        week_start("week").alias("week_start"),
        F.col("position").cast("int"),
        "song_id",
        "plays",
        F.when(week_before, F.lag("position").over(by_week)).cast("int").alias("last_position"),
        F.min("position").over(so_far).cast("int").alias("peak_position"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


def weekly_song_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly top ten songs with last week's position, best position and weeks on the chart."""
    return weekly_chart_from(base.enriched_plays(spark, tables_dir))


def _listened(plays: DataFrame) -> DataFrame:
    """Plays on a known station that lasted from a second to a day."""
    seconds = F.try_subtract(F.col("end_ts"), F.col("start_ts"))
    return plays.filter(F.col("station_id").isNotNull() & seconds.between(1, SECONDS_PER_DAY))


def audience_ratings_from(plays: DataFrame) -> DataFrame:
    """Per station and UTC date: average and peak audience of its quarter-hours, and share of all listening.

    A quarter-hour's audience is the listeners with a play running in it. Plays
    from the year 9999 on are left out, as they may end after the last date.
    """
    timed = _listened(plays).filter(has_date("start_ts") & (F.col("start_ts") < LAST_SECOND - 365 * SECONDS_PER_DAY))
    first, last = F.floor(F.col("start_ts") / QUARTER_HOUR), F.floor((F.col("end_ts") - 1) / QUARTER_HOUR)
    running = timed.select("station_id", "user_id", F.explode(F.sequence(first, last)).alias("quarter"))
    audiences = agg.count_distinct_by(running, ["station_id", "quarter"], "user_id", "audience")
    quarters = SECONDS_PER_DAY // QUARTER_HOUR
    play_date = F.date_from_unix_date(F.floor(F.col("quarter") / quarters).cast("int"))
    daily = audiences.groupBy("station_id", play_date.alias("play_date")).agg(
        F.sum("audience").alias("listening"), F.max("audience").alias("peak_audience")
    )
    return agg.share_of_total(daily, "play_date", "listening", "share").select(
        "station_id", "play_date", (F.col("listening") / quarters).alias("avg_audience"), "peak_audience", "share"
    )


def station_audience_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily audience ratings per station, as stations are compared and sold."""
    return audience_ratings_from(base.enriched_plays(spark, tables_dir))


def simultaneous_from(plays: DataFrame) -> DataFrame:
    """Listeners who play on several stations in the same second, for how long, and on how many at most.

    Plays are cut at full hours and summed up as starts and ends per second. So
    an hour of one listener and station is at most 3,601 rows, however many
    plays it has, and a listener with a third of all plays is spread over hours.
    """
    start, end = F.col("start_ts"), F.col("end_ts")
    first = F.try_subtract(start, F.pmod(start, F.lit(HOUR)))
    last = F.try_subtract(end - 1, F.pmod(end - 1, F.lit(HOUR)))
    cut = _listened(plays).withColumn("hour", F.explode(F.sequence(first, last, F.lit(HOUR).cast("bigint"))))
    bounds = F.array(
        F.struct(F.greatest(start, "hour").alias("at"), F.lit(1).alias("step")),
        F.struct(F.least(end, F.try_add(F.col("hour"), F.lit(HOUR))).alias("at"), F.lit(-1).alias("step")),
    )
    steps = cut.select("user_id", "station_id", "hour", F.inline(bounds))
    steps = steps.groupBy("user_id", "hour", "station_id", "at").agg(F.sum("step").alias("step"))
    running = F.sum("step").over(Window.partitionBy("user_id", "hour", "station_id").orderBy("at"))
    switched = steps.withColumn("running", running).withColumn(
        "switch", (F.col("running") > 0).cast("int") - (F.col("running") - F.col("step") > 0).cast("int")
    )
    changes = switched.groupBy("user_id", "hour", "at").agg(F.sum("switch").alias("switch"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    spans = changes.select(
        "user_id",
        F.sum("switch").over(in_hour).alias("stations"),
        (F.lead("at").over(in_hour) - F.col("at")).alias("seconds"),
    )
    return spans.filter("stations > 1").groupBy("user_id").agg(
        F.sum("seconds").cast("bigint").alias("overlap_seconds"), F.max("stations").cast("bigint").alias("max_stations")
    )


def simultaneous_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who play on several stations at once, a sign of shared accounts or faked plays."""
    return simultaneous_from(base.enriched_plays(spark, tables_dir))


def song_appeal_from(plays: DataFrame) -> DataFrame:
    """Per song, its likes against what its listeners' habits with all other songs would give.

    Listeners who played no other song say nothing about their habits and are left out.
    """
    per_song = plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"), agg.count_if(is_liked()).alias("likes"))
    per_user = per_song.groupBy("user_id").agg(F.sum("plays").alias("all_plays"), F.sum("likes").alias("all_likes"))
    habit = (F.col("all_likes") - F.col("likes")) / (F.col("all_plays") - F.col("plays"))
    judged = per_song.join(per_user, "user_id").filter("all_plays > plays")
    songs = judged.groupBy("song_id").agg(
        F.sum("plays").alias("plays"), F.sum("likes").alias("likes"), F.sum(F.col("plays") * habit).alias("expected_likes")
    )
    return songs.withColumn("appeal", agg.safe_ratio(F.col("likes"), F.col("expected_likes")))


def song_appeal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs liked more, or less, than their listeners' own habits explain, from the rated feeds."""
    web = conform.conform_web_plays(read_table(spark, tables_dir, "rated_web_plays", schemas.RAW_FEED))
    mobile = conform.conform_mobile_plays(read_table(spark, tables_dir, "rated_mobile_plays", schemas.RAW_FEED))
    sizes = base.lookup_sizes(spark, tables_dir, with_subscriptions=False)
    songs, stations = base.songs(spark, tables_dir), base.stations(spark, tables_dir)
    return song_appeal_from(enrich.enrich(conform.union_feeds(web, mobile), songs, stations, sizes=sizes))


def follow_after_play_from(plays: DataFrame, user_follows: DataFrame) -> DataFrame:
    """Per artist, listeners who played it before following it, and how many of them followed it later.

    ``user_follows`` is the whole history of follow lists. A listener follows an
    artist from the first list that names it, also if a later one doesn't.
    """
    timed = plays.filter(F.col("timestamp").isNotNull() & (F.col("artist_id") != enrich.UNRESOLVED))
    first_plays = timed.groupBy("user_id", "artist_id").agg(F.min("timestamp").alias("played"))
    named = user_follows.select("user_id", "loaded_at", F.explode(split_artist_list("artists")).alias("artist_id"))
    # Rounded up, a load time is after a play's whole second exactly if it was so before.
    loaded = F.ceil(F.unix_micros("loaded_at") / 1_000_000)
    gains = named.groupBy("user_id", "artist_id").agg(F.min(loaded).alias("gained"))
    later = F.col("gained") > F.col("played")
    counted = first_plays.join(gains, ["user_id", "artist_id"], "left").groupBy("artist_id").agg(
        agg.count_if(F.isnull("gained") | later).alias("listeners"), agg.count_if(later).alias("followed_later")
    )
    return counted.withColumn("follow_share", agg.safe_ratio(F.col("followed_later"), F.col("listeners")))


def follow_after_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist, how listening turns into following."""
    return follow_after_play_from(base.enriched_plays(spark, tables_dir), read_lookup(spark, tables_dir, "user_follows"))


def royalty_statements_from(plays: DataFrame) -> DataFrame:
    """Royalty-earning plays per artist, month of the statement and month of the play.

    A play delivered again is paid once, with its first delivery. Plays of an
    earlier month than the statement's are adjustments.
    """
    once = plays.filter(earns_royalty()).groupBy(*schemas.PLAY_FIELDS).agg(F.min("batch_id").alias("batch_id"))
    delivered = F.try_add(F.try_multiply(F.col("batch_id") - 1, F.lit(SECONDS_PER_DAY)), F.lit(FIRST_DELIVERY))
    months = once.select(
        "artist_id",
        F.trunc(F.date_from_unix_date(epoch_day_number(delivered)), "month").alias("statement_month"),
        F.trunc(utc_date(), "month").alias("event_month"),
    )
    counted = agg.count_by(months, ["artist_id", "statement_month", "event_month"], "royalty_plays")
    late = F.coalesce(F.col("event_month") < F.col("statement_month"), F.lit(False))
    return agg.share_of_total(counted, "statement_month", "royalty_plays", "share").withColumn("adjustment", late)


def royalty_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly royalty statements per artist, each month stored in its own partition and read back."""
    statements = royalty_statements_from(base.enriched_plays(spark, tables_dir))
    path = work_dir(spark, "royalty-statements")
    statements.write.partitionBy("statement_month").parquet(path)
    return spark.read.schema(statements.schema).parquet(path).select(*statements.columns)


# --- DuckDB statements -----------------------------------------------------

_W = f"WITH {base.ENRICHED_CTES}"
_RATED = _W.replace("FROM web_plays", "FROM rated_web_plays").replace("FROM mobile_plays", "FROM rated_mobile_plays")
_DATED = f'"timestamp" >= -62135596800 AND "timestamp" < {LAST_SECOND}'
_DATE = f"(CASE WHEN {_DATED} THEN DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400) AS INTEGER) END)"

WEEKLY_SONG_CHART_SQL = f"""{_W},
weekly AS (
  SELECT CAST(date_trunc('week', {_DATE}) AS DATE) AS week_start, song_id, count(*) AS plays
  FROM enriched WHERE {_DATED} GROUP BY ALL),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS INTEGER) AS position
  FROM weekly QUALIFY position <= 10)
SELECT c.week_start, c.position, c.song_id, c.plays,
  (SELECT position FROM chart p WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS last_position,
  (SELECT min(position) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS peak_position,
  (SELECT count(*) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c"""

STATION_AUDIENCE_RATINGS_SQL = f"""{_W},
quarters AS (
  SELECT DISTINCT station_id, user_id,
    unnest(range(CAST(floor(start_ts / 900) AS BIGINT), CAST(floor((end_ts - 1) / 900) AS BIGINT) + 1)) AS quarter
  FROM enriched WHERE station_id IS NOT NULL AND start_ts >= -62135596800 AND start_ts < 253370764800
    AND end_ts - start_ts BETWEEN 1 AND 86400),
audiences AS (SELECT station_id, quarter, count(*) AS audience FROM quarters GROUP BY ALL),
daily AS (
  SELECT station_id, DATE '1970-01-01' + CAST(floor(quarter / 96) AS INTEGER) AS play_date,
    sum(audience) AS listening, max(audience) AS peak_audience
  FROM audiences GROUP BY ALL)
SELECT station_id, play_date, listening / 96 AS avg_audience, peak_audience,
  listening / sum(listening) OVER (PARTITION BY play_date) AS share
FROM daily"""

SONG_APPEAL_SQL = f"""{_RATED},
per_song AS (
  SELECT user_id, song_id, count(*) AS plays, count(*) FILTER ("like" = 1) AS likes FROM enriched GROUP BY ALL),
habits AS (
  SELECT *, sum(plays) OVER (PARTITION BY user_id) - plays AS other_plays,
    sum(likes) OVER (PARTITION BY user_id) - likes AS other_likes
  FROM per_song)
SELECT song_id, CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(likes) AS BIGINT) AS likes,
  sum(plays * other_likes / other_plays) AS expected_likes,
  sum(likes) / nullif(sum(plays * other_likes / other_plays), 0) AS appeal
FROM habits WHERE other_plays > 0 GROUP BY song_id"""

FOLLOW_AFTER_PLAY_SQL = f"""{_W},
first_plays AS (
  SELECT user_id, artist_id, min("timestamp") AS played FROM enriched
  WHERE "timestamp" IS NOT NULL AND artist_id <> 'invalid' GROUP BY ALL),
named AS (SELECT user_id, loaded_at, unnest(string_split(artists, '&')) AS artist_id FROM user_follows),
gains AS (SELECT user_id, artist_id, min(epoch_us(loaded_at)) AS gained FROM named WHERE artist_id <> '' GROUP BY ALL),
marked AS (
  SELECT p.artist_id, g.gained IS NULL AS never, coalesce(g.gained > p.played::HUGEINT * 1000000, false) AS later
  FROM first_plays p LEFT JOIN gains g ON p.user_id = g.user_id AND p.artist_id = g.artist_id)
SELECT artist_id, count(*) FILTER (never OR later) AS listeners, count(*) FILTER (later) AS followed_later,
  count(*) FILTER (later) / nullif(count(*) FILTER (never OR later), 0) AS follow_share
FROM marked GROUP BY artist_id"""

ROYALTY_STATEMENTS_SQL = f"""{_W},
once AS (
  SELECT {", ".join(f'"{c}"' for c in schemas.PLAY_FIELDS)}, min(batch_id) AS batch_id
  FROM enriched WHERE "like" = 1 OR song_end_type = 1 GROUP BY ALL),
months AS (
  SELECT artist_id, CAST(date_trunc('month', DATE '2023-12-31' + CAST(batch_id AS INTEGER)) AS DATE) AS statement_month,
    CAST(date_trunc('month', {_DATE}) AS DATE) AS event_month
  FROM once),
counted AS (SELECT artist_id, statement_month, event_month, count(*) AS royalty_plays FROM months GROUP BY ALL)
SELECT *, royalty_plays / sum(royalty_plays) OVER (PARTITION BY statement_month) AS share,
  coalesce(event_month < statement_month, false) AS adjustment
FROM counted"""
