"""Dashboard metrics: filters per saved selection, deduplication, KPIs and charts.

Saved filter selections are applied to all plays at once: the selections
are exploded into (tier, device[, genre]) match rows and equi-joined to the
plays, so every metric is one grouped aggregation keyed by selection_id
instead of one job per selection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats import schemas
from playstats.functions import asc_last, flag_mean, month_start, ntz_literal
from playstats.operators import selection_metrics as metrics
from playstats.operators.ordering import global_positions

# Up to this many exploded selection rows are broadcast to every task; past
# it the match rows are spread over salted partitions instead.
MAX_BROADCAST_SELECTION_ROWS = 1_000_000


def valid_timestamps(plays: DataFrame) -> DataFrame:
    """Plays whose play time is usable: missing or unreadable times are dropped."""
    ts_type = plays.schema["stream_timestamp"].dataType
    if isinstance(ts_type, T.StringType):
        parsed = F.try_to_timestamp(F.col("stream_timestamp")).cast(T.TimestampNTZType())
        return (plays.withColumn("stream_timestamp", parsed)
                .where(F.col("stream_timestamp").isNotNull()))
    return plays.where(F.col("stream_timestamp").isNotNull())


ALL_GENRES = "all"


def _genre_key(genre: Column) -> Column:
    """Join key of a genre; ``all`` (which no prefixed genre can equal) means any genre."""
    return F.concat(F.lit("g:"), genre)


def _selection_matches(selections: DataFrame) -> DataFrame:
    """Match rows of the selections: (tier, device, genre key, selection, dates).

    Lists are exploded and de-duplicated, so a value repeated in a list never
    repeats a play. A selection without genres gets the ``all`` genre key.
    Empty tier or device lists produce no rows and therefore select nothing.
    """
    genre_keys = F.when(F.size("genres") == 0, F.array(F.lit(ALL_GENRES))).otherwise(
        F.transform("genres", _genre_key))
    return (selections
            .select("selection_id", F.explode("tiers").alias("_tier"), "devices", "genres",
                    "start_date", "end_date")
            .select("selection_id", "_tier", F.explode("devices").alias("_device"), "genres",
                    "start_date", "end_date")
            .select("selection_id", "_tier", "_device", F.explode(genre_keys).alias("_gk"),
                    "start_date", "end_date")
            .where(F.col("_tier").isNotNull() & F.col("_device").isNotNull() & F.col("_gk").isNotNull())
            .distinct())


def _in_range(day: Column) -> Column:
    bounded = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return ~bounded | day.between(F.col("start_date"), F.col("end_date"))


def _distribute(matches: DataFrame, keys: list[str], salts: int,
                max_broadcast_rows: int) -> tuple[DataFrame, list[str]]:
    count = matches.count()
    if count <= max_broadcast_rows:
        return F.broadcast(matches), keys
    salted = matches.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted, keys + ["_salt"]


def match_selections(rows: DataFrame, selections: DataFrame, day: Column, salts: int = 64,
                     max_broadcast_rows: int = MAX_BROADCAST_SELECTION_ROWS) -> DataFrame:
    """One row per (selection, row) whose tier, device, genre and ``day`` the selection's filters admit.

    One equi-join on (tier, device, genre key) does it, the rows being
    scanned once. The match rows are small and size-checked: they are broadcast
    (no shuffle of the rows at all, which matters because tier and device
    have a handful of values each and would make a skewed shuffle key); past
    the bound, rows get a hash salt and the match rows are replicated per
    salt.
    """
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")
    # Each row probes twice: with its own genre and with the any-genre key.
    keyed = rows.select(
        "*", F.col("subscription_type").alias("_tier"), F.col("device_type").alias("_device"),
        F.explode(F.array(_genre_key(F.col("track_genre")), F.lit(ALL_GENRES))).alias("_gk"),
        salt.alias("_salt"), day.alias("_day"))
    side, join_keys = _distribute(_selection_matches(selections), ["_tier", "_device", "_gk"], salts, max_broadcast_rows)
    joined = keyed.join(side, on=join_keys, how="inner").where(_in_range(F.col("_day")))
    return joined.select("selection_id", *rows.columns)


def filter_plays(plays: DataFrame, selections: DataFrame, salts: int = 64,
                 max_broadcast_rows: int = MAX_BROADCAST_SELECTION_ROWS) -> DataFrame:
    """One row per (selection, play) the selection's filters admit.

    Tier and device must be elements of the selection's lists (exact, so
    null never matches); a non-empty genre list must contain the play's
    genre; when both dates are set the play's date must lie between them,
    inclusive.
    """
    return match_selections(plays.select(*schemas.ENRICHED_COLUMNS), selections, F.to_date("stream_timestamp"),
                            salts, max_broadcast_rows)


def plays_matching(plays: DataFrame, tiers: list[str] | None = None, devices: list[str] | None = None, genres: list[str] | None = None,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The plays that one choice of filters admits, by the rules of ``filter_plays``.

    Values and dates are plain conditions, which the Parquet scan can use to
    skip data. Tiers or devices that are left out admit every value but null,
    an empty list admits nothing. Without genres any genre fits; dates count
    only if both are set, the end date included.
    """
    chosen = plays
    for column, values in (("subscription_type", tiers), ("device_type", devices)):
        chosen = chosen.where(F.col(column).isNotNull() if values is None else F.col(column).isin(values))
    if genres:
        chosen = chosen.where(F.col("track_genre").isin(genres))
    if start and end:
        after = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=1)
        chosen = chosen.where((F.col("stream_timestamp") >= ntz_literal(dt.datetime.combine(start, dt.time())))
                              & (F.col("stream_timestamp") < ntz_literal(after)))
    return chosen


def _remaining_order(plays: DataFrame, exclude: list[str]) -> list[Column]:
    return asc_last([c for c in schemas.ENRICHED_COLUMNS if c in plays.columns and c not in exclude])


def _event_order(plays: DataFrame) -> list[Column]:
    return [F.col("stream_timestamp").asc_nulls_last()] + _remaining_order(plays, ["event_id", "stream_timestamp"])


def _event_genre_order(plays: DataFrame) -> list[Column]:
    return [F.col("stream_timestamp").desc_nulls_last()] + _remaining_order(
        plays, ["event_id", "track_genre", "stream_timestamp"])


def distinct_versions(plays: DataFrame) -> DataFrame:
    """Exact copies collapsed to one row.

    ``distinct`` is an aggregation over every column that combines
    map-side, so even a row resent millions of times reaches the shuffle as
    one row per task; every "first row per key" rule below treats exact
    copies as the same row, so collapsing them first changes no result.
    Plays compress so well that one piece of a file can hold millions of them.
    They are dealt out evenly first, since each task keeps all of its rows in memory.
    """
    return plays.hint("rebalance").distinct()


def dedupe_events(plays: DataFrame, within: list[str] | None = None) -> DataFrame:
    """One row per event id (per ``within`` group): the earliest row.

    Ties on time go to the row first by the remaining columns ascending,
    nulls last. Exact copies are collapsed first, so each window partition
    holds one row per distinct version of an event. The track's attributes may
    be left out and looked up afterwards, since they follow from the track.
    """
    keys = (within or []) + ["event_id"]
    w = Window.partitionBy(*keys).orderBy(*_event_order(plays))
    return (distinct_versions(plays).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def dedupe_event_genres(plays: DataFrame, within: list[str] | None = None) -> DataFrame:
    """One row per (event id, genre): the latest row, ties by the remaining columns ascending."""
    keys = (within or []) + ["event_id", "track_genre"]
    w = Window.partitionBy(*keys).orderBy(*_event_genre_order(plays))
    return (distinct_versions(plays).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


# The columns of a play that the metrics need or that tell its versions apart. Track names follow from the track.
VERSION_COLUMNS = ["event_id", "user_id", "track_id", "track_genre", "stream_timestamp", "device_type",
                   "subscription_type", "stream_duration_seconds", "skip_flag", "completed_flag"]
_CELL = ["subscription_type", "device_type", "track_genre", "_period"]
# Most dates at which selections start or end for which plays are summed over periods instead of days.
MAX_PERIOD_STARTS = 100


@dataclass
class SelectionSums:
    """What the selections admit, added up: see ``selection_metrics`` for the columns."""
    sums: DataFrame
    genre_sums: DataFrame
    user_sets: DataFrame


def _period(selections: DataFrame) -> Column:
    """The first day of the period that a play lies in; every selection admits all days of a period or none.

    Periods begin with each month and wherever a selection's dates start or end.
    """
    day = F.to_date("stream_timestamp")
    dates = (selections.where("start_date is not null and end_date is not null")
             .select(F.explode(F.array("start_date", F.date_add("end_date", 1))).alias("day")).distinct())
    starts = [row["day"] for row in dates.limit(MAX_PERIOD_STARTS + 1).collect()]
    if len(starts) > MAX_PERIOD_STARTS:
        return day
    return F.greatest(month_start("stream_timestamp"), F.lit(None).cast("date"),
                      *[F.when(day >= F.lit(start), F.lit(start)) for start in starts])


def selection_sums(plays: DataFrame, selections: DataFrame) -> SelectionSums:
    """Add the plays up before the selections are joined, so that no selection is paired with plays.

    Nearly every event has one version, which a selection admits or not:
    these are summed by tier, device, genre and period, and the selections
    are joined to the sums. Of an event with several versions, each selection
    counts the first that it admits, so those few rows are joined one by one.
    """
    # Stored once, in these few columns, since the three steps below each need them.
    versions = (distinct_versions(plays.select(*VERSION_COLUMNS))
                .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("event_id"))).checkpoint())
    single = versions.where("_versions = 1").withColumn("_period", _period(selections))
    cells = (match_selections(metrics.play_sums(single, _CELL), selections, F.col("_period"))
             .withColumn("month", F.trunc("_period", "month")).checkpoint())

    first = Window.partitionBy("selection_id", "event_id").orderBy(*_version_order(F.asc_nulls_last("stream_timestamp")))
    latest = Window.partitionBy("selection_id", "event_id", "track_genre").orderBy(
        *_version_order(F.desc_nulls_last("stream_timestamp")))
    several = match_selections(versions.where("_versions > 1"), selections, F.to_date("stream_timestamp"))
    several = (several.withColumn("_first", F.row_number().over(first)).withColumn("_latest", F.row_number().over(latest))
               .where("_first = 1 or _latest = 1").checkpoint())
    events = several.where("_first = 1")

    # A cell's selections, looked up for each user's cells. A null genre needs a key of its own.
    genre = F.coalesce(_genre_key(F.col("track_genre")), F.lit(ALL_GENRES)).alias("_gk")
    keys = ["subscription_type", "device_type", "_gk", "_period"]
    admitting = cells.select("selection_id", *_CELL, genre).groupBy(*keys).agg(F.collect_list("selection_id").alias("selections"))
    users = single.select("user_id", *_CELL, genre, F.pmod(F.xxhash64("event_id"), F.lit(64)).cast("int").alias("_salt"))
    side, join_keys = _distribute(admitting, keys, 64, MAX_BROADCAST_SELECTION_ROWS)
    sets = users.join(side, join_keys).select("user_id", F.trunc("_period", "month").alias("month"), "selections")
    return SelectionSums(_sums_of(cells, metrics.SUM_KEYS).unionByName(metrics.event_sums(events)),
                         _sums_of(cells, metrics.GENRE_KEYS).unionByName(
                             metrics.play_sums(several.where("_latest = 1"), metrics.GENRE_KEYS)),
                         sets.unionByName(metrics.event_users(events)))


def _sums_of(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.select(*keys, *metrics.MEASURES)


def first_versions(plays: DataFrame) -> DataFrame:
    """The rows of ``dedupe_events``, in the columns that tell versions apart.

    Leaving out the track's names and genre halves what is shuffled, and they follow from the track.
    """
    order = Window.partitionBy("event_id").orderBy(*_version_order(F.asc_nulls_last("stream_timestamp")))
    columns = [c for c in VERSION_COLUMNS if c != "track_genre"]
    return (distinct_versions(plays.select(*columns)).withColumn("_rn", F.row_number().over(order))
            .where("_rn = 1").drop("_rn"))


def _version_order(time: Column) -> list[Column]:
    return [time, *asc_last([c for c in VERSION_COLUMNS if c not in ("event_id", "stream_timestamp", "track_genre")])]


FILTER_COLUMNS = ["subscription_type", "device_type", "track_genre"]


def filter_options(plays: DataFrame) -> DataFrame:
    """Sorted distinct non-null values of the tier, device and genre filters."""
    values = (plays.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("filter"), F.col(c).alias("value")) for c in FILTER_COLUMNS]))
        .alias("o")).select("o.*")
        .where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("filter").orderBy(F.col("value").asc())
    return values.withColumn("position", F.row_number().over(w))


def date_bounds(plays: DataFrame) -> DataFrame:
    """Dates of the earliest and latest play."""
    return plays.agg(F.to_date(F.min("stream_timestamp")).alias("min_date"),
                     F.to_date(F.max("stream_timestamp")).alias("max_date"))


def engagement_overview(user_mart: DataFrame) -> DataFrame:
    """Unweighted means over user-and-tier rows of the engagement mart."""
    return user_mart.agg(
        F.avg("total_streams").alias("avg_streams_per_user"),
        (F.avg("completion_rate") * 100).alias("avg_completion_pct"),
        (F.avg("skip_rate") * 100).alias("avg_skip_pct"),
        F.avg("active_days").alias("avg_active_days"))


def _newest_first() -> list[Column]:
    return ([F.col("stream_timestamp").desc_nulls_last(), F.col("event_id").desc_nulls_last()]
            + _remaining_order(["stream_timestamp", "event_id"]))


def _first_needed(counts: DataFrame, slot: str, n: int):
    """Of few rows (``slot``, ``n``), the latest slot with at least ``n`` plays in it and after it, and the plays after it.

    None if all slots together hold fewer.
    """
    after = 0
    for row in counts.orderBy(F.col(slot).desc()).collect():
        if after + row["n"] >= n:
            return row[slot], after
        after += row["n"]
    return None


def recent_plays(plays: DataFrame, n: int = 100_000) -> DataFrame:
    """The n most recent plays with their 1-based place.

    Plays are counted per date, and those of the earliest date needed per
    minute, to find the minute that the newest n plays reach back to. Only
    plays from then on are sorted (the time bound is pushed into the scan),
    in ranges, so that no task receives all of them.
    """
    timed = plays.where(F.col("stream_timestamp").isNotNull())
    time = F.col("stream_timestamp")
    days = timed.groupBy(F.to_date(time).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    found = _first_needed(days, "day", n)
    if found:
        day, after = found
        midnight = dt.datetime.combine(day, dt.time())
        minutes = (timed.where((time >= ntz_literal(midnight)) & (time < ntz_literal(midnight + dt.timedelta(days=1))))
                   .groupBy((F.hour(time) * 60 + F.minute(time)).alias("minute")).agg(F.count(F.lit(1)).alias("n")))
        minute, _ = _first_needed(minutes, "minute", n - after)
        timed = timed.where(time >= ntz_literal(midnight + dt.timedelta(minutes=minute)))
    numbered = global_positions(timed, _newest_first())
    return (numbered.where(F.col("position") <= n)
            .select(F.col("position").cast("int").alias("position"), *schemas.ENRICHED_COLUMNS))


def _newest_days(plays: DataFrame, selections: DataFrame, n: int) -> DataFrame:
    """The selections, with dates narrowed to the days that their newest n plays can lie on.

    Plays are counted by tier, device, genre and day, and the selections are
    joined to the counts. A selection that admits fewer than n plays keeps its dates.
    """
    counts = (plays.groupBy("subscription_type", "device_type", "track_genre", F.to_date("stream_timestamp").alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = match_selections(counts, selections, F.col("day")).groupBy("selection_id", "day").agg(F.sum("n").alias("n"))
    newest = Window.partitionBy("selection_id").orderBy(F.col("day").desc_nulls_last())
    since = (days.withColumn("plays", F.sum("n").over(newest)).where(F.col("plays") >= n)
             .groupBy("selection_id").agg(F.max("day").alias("_since")))
    bounded = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    narrowed = F.col("_since").isNotNull()
    return selections.join(since, "selection_id", "left").withColumns({
        "start_date": F.when(narrowed, F.col("_since")).otherwise(F.col("start_date")),
        "end_date": F.when(narrowed & ~bounded, F.lit(dt.date.max)).otherwise(F.col("end_date"))}).drop("_since")


def preview_plays(plays: DataFrame, selections: DataFrame, n: int = 100) -> DataFrame:
    """The n newest plays that each selection admits, without the explicit column.

    Only plays of the days that can hold them are paired with a selection.
    The rank filter is planned as a group limit that keeps at most n rows per
    selection in every task before the shuffle.
    """
    filtered = filter_plays(plays, _newest_days(plays, selections, n).checkpoint())
    w = Window.partitionBy("selection_id").orderBy(*_newest_first())
    cols = [c for c in schemas.ENRICHED_COLUMNS if c != "explicit"]
    return (filtered.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("selection_id", "position", *cols))


def user_behavior(events: DataFrame) -> DataFrame:
    """Per-user plays, mean duration, skip and completion rates and distinct tracks."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_streams"),
        F.avg("stream_duration_seconds").alias("avg_duration"),
        flag_mean("skip_flag").alias("skip_rate"),
        flag_mean("completed_flag").alias("completion_rate"),
        F.count_distinct("track_id").alias("unique_tracks"))


BEHAVIOR_FEATURES = ["total_streams", "avg_duration", "skip_rate", "completion_rate", "unique_tracks"]


def behavior_correlations(users: DataFrame, features: list[str] = BEHAVIOR_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered feature pair, rounded half-to-even to 2 places.

    Each pair uses the users where both values are present; the result is
    null with fewer than two such users or a constant feature among them.
    All pairs come from one aggregation pass over the users.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{j}"
            aggs += [F.count(x).alias(f"n_{tag}"), F.covar_samp(x, y).alias(f"c_{tag}"),
                     F.stddev_samp(x).alias(f"sx_{tag}"), F.stddev_samp(y).alias(f"sy_{tag}")]
            pairs.append((a, b, tag))
    stats = users.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        denom = F.col(f"sx_{tag}") * F.col(f"sy_{tag}")
        r = F.when((F.col(f"n_{tag}") >= 2) & (denom > 0),
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"c_{tag}") / denom)))
        r = F.bround(r, 2)
        rows.append(F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"), r.alias("correlation")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("feature_x"), F.lit(a).alias("feature_y"),
                                 r.alias("correlation")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
