"""Daily deliveries: incremental fact maintenance, current marts, tier history and the daily refresh job.

Deliveries are merged into a ``FactStore`` in batch order. Its change feed
keeps the partial sums of the marts current, so no mart is rebuilt from the
whole fact. Every step records what it finished, so a stopped run resumes at
the first unfinished delivery and a rerun of a finished one changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions import epoch_micros_to_timestamp
from playstats.operators import incremental as inc
from playstats.operators import delivery_audit as audit
from playstats.operators import play_sums, quality, star
from playstats.plans.common import published
from playstats.plans.context import PlayData
from playstats.plans.fact_store import FACT_SCHEMA, MOST_KEYS, FactStore, append_record, read_records
from playstats.session import checkpoint_dir, fresh_dir

log = logging.getLogger(__name__)

FULL_BUILD_RUN = dt.datetime(2026, 1, 1, 0, 0, 0)


def staged_deliveries(data: PlayData) -> list[tuple[int, dt.datetime, DataFrame]]:
    """(batch_id, loaded_at, staged rows) of every delivery, in batch order."""
    incs = data.increments_raw
    batches = (incs.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
               .orderBy("batch_id").collect())
    return [(r["batch_id"], r["loaded_at"], inc.stage_batch(incs.where(F.col("batch_id") == r["batch_id"])))
            for r in batches]


def run_incremental_load(data: PlayData, root: str) -> FactStore:
    """Full build, then every delivery in batch order (resuming where a stopped run left off)."""
    store = FactStore(data.spark, root)
    store.initialize(data.fact, FULL_BUILD_RUN)
    for batch_id, loaded_at, rows in staged_deliveries(data):
        store.apply(batch_id, rows, run_at=loaded_at)
    return store


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair job: the fact rebuilt from everything delivered, with the late plays and corrections that merges skip."""
    data = PlayData(spark, data_dir)
    deliveries = data.fact.withColumn("batch_id", F.lit(0)).unionByName(inc.staged_increments(data.increments_raw))
    return published(spark, inc.latest_versions(deliveries), "fct_streams", partition_by=["stream_date"], spread_by="event_id")


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plays of every delivery are new, corrected, re-sent, late or incomplete; the first load is delivery 0."""
    data = PlayData(spark, data_dir)
    increments = data.increments_raw
    later = increments.select("batch_id", *[
        epoch_micros_to_timestamp(c).alias(c) if c == "stream_timestamp" else F.col(c) for c in schemas.EVENT_COLUMNS])
    return audit.audit_deliveries(data.events_staged.withColumn("batch_id", F.lit(0).cast("bigint")).unionByName(later))


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after merging every delivery."""
    store = run_incremental_load(PlayData(spark, data_dir), fresh_dir(spark, "incremental_fact_load"))
    return store.read_fact()


def _full_fact_high_water(data: PlayData):
    return data.events_staged.agg(F.max("stream_timestamp")).first()[0]


def new_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of delivery 1 strictly later than the full fact's latest play."""
    data = PlayData(spark, data_dir)
    incs = data.increments_raw
    batch = inc.stage_batch(incs.where(F.col("batch_id") == 1))
    return inc.new_events(batch, _full_fact_high_water(data))


def merge_events_batch(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The full fact with delivery 1's new rows upserted, written to ``target`` (a fresh folder by default).

    Only a finished write can be read, since its files appear when the job commits.
    """
    data = PlayData(spark, data_dir)
    selected = new_events_batch(spark, data_dir)
    merged = inc.merge_events(data.fact, inc.reduce_batch(selected))
    target = target or fresh_dir(spark, "merged_fact")
    merged.repartitionByRange("stream_date", "event_id").write.mode("overwrite").partitionBy("stream_date").parquet(target)
    return spark.read.schema(FACT_SCHEMA).parquet(target).select(*schemas.FACT_COLUMNS)


RUNS_SCHEMA = "run integer, run_at timestamp_ntz, path string"


class HistoryStore:
    """The type-2 tier history, one stored version per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._runs: list | None = None

    def _runs_path(self) -> str:
        return f"{self.root}/_runs"

    def runs(self) -> list:
        """Finished runs (run, run_at, path), read once per store object."""
        if self._runs is None:
            rows = read_records(self.spark, self._runs_path(), RUNS_SCHEMA)
            if not rows:
                return []
            self._runs = sorted((tuple(r[c] for c in ("run", "run_at", "path")) for r in rows), key=lambda r: r[0])
        return [dict(zip(["run", "run_at", "path"], r)) for r in self._runs]

    def current(self) -> DataFrame | None:
        runs = self.runs()
        if not runs:
            return None
        return self.spark.read.schema(inc.HISTORY_SCHEMA).parquet(runs[-1]["path"])

    def snapshot(self, run: int, run_at: dt.datetime, dim_users: DataFrame) -> DataFrame:
        """Apply one run; a finished run is skipped and an earlier run time is rejected."""
        runs = self.runs()
        if any(r["run"] == run for r in runs):
            return self.current()
        if runs and run_at < runs[-1]["run_at"]:
            raise ValueError(f"run time {run_at} is earlier than the stored history ({runs[-1]['run_at']})")
        history = inc.snapshot_users(self.current(), dim_users, run_at)
        path = f"{self.root}/v{run:05d}"
        history.write.mode("overwrite").parquet(path)
        append_record(self.spark, self._runs_path(), run, [(run, run_at, path)], RUNS_SCHEMA)
        self._runs = [(r["run"], r["run_at"], r["path"]) for r in runs] + [(run, run_at, path)]
        return self.current()


MARTS = ["artist_performance", "genre_performance", "subscription_performance", "track_popularity", "user_engagement"]
LATEST_SCHEMA = "batch_id bigint, path string"


class LatestPlays:
    """Each user's latest play in the fact, kept current by its changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def users(self, store: FactStore) -> DataFrame:
        """The user dimension of the fact, after applying what the store has merged since the last call."""
        entries = read_records(self.spark, f"{self.root}/_applied", LATEST_SCHEMA)
        batch_id, path = max(((r["batch_id"], r["path"]) for r in entries), default=(None, None))
        if path is None:
            path = self._store(store.ledger()[-1]["batch_id"], star.latest_plays(store.read_fact()))
            return star.users_of_latest(self.spark.read.parquet(path))
        for row in store.ledger():
            if row["batch_id"] > batch_id and row["merged_events"]:
                latest = inc.update_latest(self.spark.read.parquet(path), *store.changes(row["fact_version"]),
                                           store.read_fact(), MOST_KEYS)
                path = self._store(row["batch_id"], latest)
        return star.users_of_latest(self.spark.read.parquet(path))

    def _store(self, batch_id: int, latest: DataFrame) -> str:
        path = f"{self.root}/batch={batch_id:06d}"
        latest.write.mode("overwrite").parquet(path)
        append_record(self.spark, f"{self.root}/_applied", batch_id, [(batch_id, path)], LATEST_SCHEMA)
        return path


def run_history(data: PlayData, root: str) -> HistoryStore:
    """Run 0 on the full fact, then one run per merged delivery at its load time."""
    store = FactStore(data.spark, f"{root}/fact")
    store.initialize(data.fact, FULL_BUILD_RUN)
    history, latest = HistoryStore(data.spark, f"{root}/history"), LatestPlays(data.spark, f"{root}/latest")
    history.snapshot(0, FULL_BUILD_RUN, latest.users(store))
    for batch_id, loaded_at, rows in staged_deliveries(data):
        store.apply(batch_id, rows, run_at=loaded_at)
        history.snapshot(batch_id, loaded_at, latest.users(store))
    return history


def user_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 tier history after the full build and every delivery."""
    return run_history(PlayData(spark, data_dir), fresh_dir(spark, "user_history")).current()


SUMS_SCHEMA = "batch_id bigint, folders array<string>"


class PlaySums:
    """Partial sums of the fact that the marts are made of, kept current by its changes.

    Each delivery adds one folder of signed sums: what it brought minus what
    it replaced. After ``MERGE_AFTER`` folders the next delivery writes the totals instead.
    """

    MERGE_AFTER = 16

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state(self) -> dict | None:
        entries = read_records(self.spark, f"{self.root}/_applied", SUMS_SCHEMA)
        return max(entries, key=lambda r: r["batch_id"]).asDict() if entries else None

    def update(self, store: FactStore) -> None:
        """Apply the deliveries that the store has merged since the last update; at first, sum up the whole fact."""
        state = self._state()
        if state is None:
            fact = store.read_fact()
            self._append(store.ledger()[-1]["batch_id"], [], {kind: play_sums.sums(fact, kind) for kind in play_sums.KEYS})
            return
        for row in store.ledger():
            if row["batch_id"] <= state["batch_id"] or not row["merged_events"]:
                continue
            added, removed = store.changes(row["fact_version"])
            changes = {kind: play_sums.sums(added, kind).unionByName(play_sums.negated(play_sums.sums(removed, kind)))
                       for kind in play_sums.KEYS}
            if len(state["folders"]) >= self.MERGE_AFTER:
                changes = {kind: play_sums.total(self._read(state["folders"], kind).unionByName(df), kind)
                           for kind, df in changes.items()}
                state["folders"] = []
            state = self._append(row["batch_id"], state["folders"], changes)

    def _append(self, batch_id: int, folders: list[str], sums: dict[str, DataFrame]) -> dict:
        folder = f"{self.root}/batch={batch_id:06d}"
        for kind, df in sums.items():
            df.write.mode("overwrite").parquet(f"{folder}/{kind}")
        folders = [*folders, folder]
        append_record(self.spark, f"{self.root}/_applied", batch_id, [(batch_id, folders)], SUMS_SCHEMA)
        return {"batch_id": batch_id, "folders": folders}

    def _read(self, folders: list[str], kind: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{folder}/{kind}" for folder in folders])

    def current(self, kind: str) -> DataFrame:
        """The sums over all plays now in the fact."""
        return play_sums.total(self._read(self._state()["folders"], kind), kind)

    def changes_since(self, batch_id: int) -> dict[str, tuple[DataFrame, DataFrame]] | None:
        """For each kind the sums as of delivery ``batch_id`` and their change since then.

        Empty if nothing has changed; None if it is more than one stored change.
        """
        state = self._state()
        folders = state["folders"]
        if state["batch_id"] <= batch_id:
            return {}
        if len(folders) < 2 or int(folders[-2].rpartition("=")[2]) > batch_id:
            return None
        return {kind: (self._read(folders[:-1], kind), self._read(folders[-1:], kind)) for kind in play_sums.KEYS}


PUBLISHED_SCHEMA = "batch_id bigint, name string, path string"


def _store_marts(sums: PlaySums, tracks: DataFrame, root: str, earlier: tuple[int, dict[str, DataFrame]] | None = None) -> dict[str, str]:
    """Write the five marts below ``root`` from the partial sums; returns the path of each.

    With ``earlier`` marts and the delivery they were built after, only what
    the next delivery's users changed is worked out, if nothing else came between.
    """
    changes = sums.changes_since(earlier[0]) if earlier else None
    if changes is None:
        plays = sums.current("plays").persist()
        built = play_sums.marts(plays, sums.current("days"), sums.current("devices"), tracks)
    elif not changes:
        built = earlier[1]
    else:
        checkpoint_dir(sums.spark)
        users = changes["plays"][1].select("user_id").distinct().checkpoint()
        few = F.broadcast(users) if users.count() <= MOST_KEYS else users
        of_users = {kind: play_sums.of_users(*changes[kind], few, kind) for kind in ("plays", "days", "devices")}
        of_users["plays"] = of_users["plays"].checkpoint()
        track_sums = play_sums.total(changes["tracks"][0].unionByName(changes["tracks"][1]), "tracks").checkpoint()
        listeners = play_sums.listener_changes(of_users["plays"], tracks).checkpoint()
        built = play_sums.marts_after(earlier[1], few, *of_users.values(), track_sums, listeners, tracks)
    paths = {name: f"{root}/{name}" for name in MARTS}
    for name, path in paths.items():
        built[name].write.mode("overwrite").parquet(path)
    if changes is None:
        plays.unpersist()
    return paths


def publish_together(spark: SparkSession, root: str, batch_id: int, paths: dict[str, str]) -> None:
    """Make these the current tables, all at once: readers follow the latest whole entry."""
    append_record(spark, f"{root}/_published", batch_id, [(batch_id, *item) for item in paths.items()], PUBLISHED_SCHEMA)


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that a refresh below ``root`` published last (none before the first)."""
    entries = read_records(spark, f"{root}/_published", PUBLISHED_SCHEMA)
    last = max((r["batch_id"] for r in entries), default=None)
    return {r["name"]: spark.read.parquet(r["path"]) for r in entries if r["batch_id"] == last}


def run_incremental_marts(data: PlayData, root: str) -> dict[str, DataFrame]:
    """Merge every delivery and bring the five marts up to date after each; returns the marts now published.

    The marts of a delivery are written to a folder of their own and published
    together. A delivery that changes nothing leaves the published ones.
    """
    spark = data.spark
    store, sums = FactStore(spark, f"{root}/fact"), PlaySums(spark, f"{root}/sums")
    store.initialize(data.fact, FULL_BUILD_RUN)
    done = {r["batch_id"] for r in read_records(spark, f"{root}/_published", PUBLISHED_SCHEMA)}
    tracks = data.tracks.checkpoint()

    def bring_up_to_date(batch_id: int) -> None:
        sums.update(store)
        if batch_id not in done:
            earlier = (max(done), published_tables(spark, root)) if done else None
            publish_together(spark, root, batch_id, _store_marts(sums, tracks, f"{root}/marts/batch={batch_id:06d}", earlier))
            done.add(batch_id)

    if len(store.ledger()) == 1:
        bring_up_to_date(0)
    for batch_id, loaded_at, rows in staged_deliveries(data):
        if store.apply(batch_id, rows, run_at=loaded_at)["merged_events"] and batch_id > max(done, default=0):
            bring_up_to_date(batch_id)
    return published_tables(spark, root)


def incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user engagement mart, kept current over all deliveries with the four other marts."""
    return run_incremental_marts(PlayData(spark, data_dir), fresh_dir(spark, "incremental_marts"))["user_engagement"]


def run_daily_refresh(data: PlayData, root: str, strict_gate: bool = False) -> DataFrame:
    """Per delivery: merge, update dimensions and marts, snapshot tiers, test, gate.

    Dimensions and marts are written to a folder of the delivery and published
    together, only when the catalog checks and the model tests pass; with
    ``strict_gate`` a failed gate stops the run after its tests were
    evaluated. A delivery whose whole step finished is skipped when the job is
    run again, so a stopped run resumes at the first unfinished delivery.
    Returns the bookkeeping, one row per delivery.
    """
    spark = data.spark
    store, sums = FactStore(spark, f"{root}/fact"), PlaySums(spark, f"{root}/sums")
    store.initialize(data.fact, FULL_BUILD_RUN)
    sums.update(store)
    history, latest = HistoryStore(spark, f"{root}/history"), LatestPlays(spark, f"{root}/latest")
    history.snapshot(0, FULL_BUILD_RUN, latest.users(store))
    catalog_failures = quality.failed_checks({"catalog": quality.validate_clean_catalog(data.catalog_clean)})
    done = {r["batch_id"] for r in read_records(spark, f"{root}/_days", "batch_id bigint")}
    catalog_tracks = data.tracks.checkpoint()

    def folder_of(batch_id: int) -> str:
        return f"{root}/warehouse/batch={batch_id:06d}"

    for batch_id, loaded_at, rows in staged_deliveries(data):
        if batch_id in done:
            continue
        store.apply(batch_id, rows, run_at=loaded_at)
        sums.update(store)
        fact, folder = store.read_fact(), folder_of(batch_id)
        played = sums.current("tracks").select("track_id").distinct()
        dates = spark.createDataFrame([(date,) for date in store.current_dates()], "stream_date date")
        dimensions = {"dim_users": latest.users(store), "dim_dates": star.dim_dates(dates),
                      "dim_tracks": played.join(catalog_tracks, "track_id", "left").select("track_id", *schemas.TRACK_ATTRIBUTES)}
        built = {name: f"{folder}/{name}" for name in dimensions}
        for name, df in dimensions.items():
            df.write.mode("overwrite").parquet(built[name])
        users, tracks = (spark.read.parquet(built[name]) for name in ("dim_users", "dim_tracks"))
        history.snapshot(batch_id, loaded_at, users)
        earlier = (max(done), {name: spark.read.parquet(f"{folder_of(max(done))}/{name}") for name in MARTS}) if done else None
        built |= _store_marts(sums, catalog_tracks, folder, earlier)
        failed = catalog_failures + quality.failed_checks({"models": quality.star_schema_tests(users, tracks, fact)})
        if failed:
            log.warning("delivery %s: checks failed, nothing published: %s", batch_id, ", ".join(failed))
            if strict_gate:
                raise quality.QualityGateError(f"delivery {batch_id}: " + ", ".join(failed))
        else:
            publish_together(spark, root, batch_id, built)
        append_record(spark, f"{root}/_days", batch_id, [(batch_id,)], "batch_id bigint")
        done.add(batch_id)
    rows = [(r["batch_id"], r["delivered_rows"], r["selected_rows"], r["merged_events"],
             r["replaced_rows"], r["fact_rows"]) for r in store.ledger() if r["batch_id"] > 0]
    return spark.createDataFrame(rows, "batch_id bigint, delivered_rows bigint, selected_rows bigint, "
                                       "merged_events bigint, replaced_rows bigint, fact_rows bigint")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookkeeping of the daily refresh, one row per delivery."""
    return run_daily_refresh(PlayData(spark, data_dir), fresh_dir(spark, "daily_refresh"))
