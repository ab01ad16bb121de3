"""Dashboard queries over a data folder, evaluated for every saved filter selection at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playstats import schemas
from playstats.operators import dashboard as dash
from playstats.operators import exploration, listeners, marts, staging
from playstats.operators import selection_metrics as metrics
from playstats.plans.context import PlayData


class SelectionData:
    """Valid plays, the plays each selection admits, and their deduplicated forms."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = PlayData(spark, data_dir)

    @cached_property
    def valid(self) -> DataFrame:
        return dash.valid_timestamps(self.data.plays)

    @cached_property
    def filtered(self) -> DataFrame:
        return dash.filter_plays(self.valid, self.data.selections)

    @cached_property
    def totals(self) -> dash.SelectionSums:
        """The admitted plays, added up per selection."""
        return dash.selection_sums(self.valid, self.data.selections)


def valid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched plays with a usable play time."""
    return SelectionData(spark, data_dir).valid


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays admitted by each saved selection."""
    return SelectionData(spark, data_dir).filtered


def adhoc_plays(spark: SparkSession, data_dir: str, tiers: Sequence[str] | None = ("Premium",),
                devices: Sequence[str] | None = ("Mobile", "Tablet"), genres: Sequence[str] | None = ("jazz", "pop"),
                start: dt.date | None = dt.date(2025, 3, 1), end: dt.date | None = dt.date(2025, 8, 31)) -> DataFrame:
    """The plays that filter values picked on the spot admit, without saving them as a selection."""
    chosen = [None if values is None else list(values) for values in (tiers, devices, genres)]
    return dash.plays_matching(SelectionData(spark, data_dir).valid, *chosen, start, end)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions of every user, with their length and skips."""
    return listeners.listening_sessions(dash.first_versions(SelectionData(spark, data_dir).valid))


def _timed_events(data: PlayData) -> DataFrame:
    """Plays with a usable time, without their track's attributes: tasks that compare versions need less memory."""
    events = dash.valid_timestamps(data.events_staged)
    return events.select(*[c for c in schemas.ENRICHED_COLUMNS if c in events.columns])


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play event: the earliest row of each event id."""
    data = PlayData(spark, data_dir)
    return staging.enrich_plays(dash.dedupe_events(_timed_events(data)), data.tracks)


def dedupe_event_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play event and genre."""
    data = PlayData(spark, data_dir)
    events = _timed_events(data).join(data.tracks.select("track_id", "track_genre"), "track_id", "left")
    return staging.enrich_plays(dash.dedupe_event_genres(events).drop("track_genre"), data.tracks)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct tiers, devices and genres offered by the filters."""
    return dash.filter_options(SelectionData(spark, data_dir).valid)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last play date."""
    return dash.date_bounds(SelectionData(spark, data_dir).valid)


def engagement_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted averages over the user-engagement mart."""
    return dash.engagement_overview(marts.user_engagement(PlayData(spark, data_dir).fact))


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers per saved selection."""
    s = SelectionData(spark, data_dir).totals
    return metrics.filtered_kpis(s.sums, s.user_sets)


def top_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used device per selection and its share of distinct plays."""
    return metrics.top_device_share(SelectionData(spark, data_dir).totals.sums)


def premium_vs_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative duration gap between Premium and Free plays per selection."""
    return metrics.premium_vs_free(SelectionData(spark, data_dir).totals.sums)


def genre_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate and distinct plays per selection and genre."""
    return metrics.genre_completion(SelectionData(spark, data_dir).totals.genre_sums)


def top_qualified_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-completing genre with enough plays, per selection."""
    s = SelectionData(spark, data_dir).totals
    return metrics.top_qualified_genre(metrics.genre_completion(s.genre_sums), metrics.rates(s.sums))


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All headline figures per selection in one row."""
    s = SelectionData(spark, data_dir).totals
    return metrics.dashboard_headlines(s.sums, s.genre_sums, s.user_sets)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays and listeners per selection and month."""
    s = SelectionData(spark, data_dir).totals
    return metrics.monthly_trend(s.sums, s.user_sets)


def subscription_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and share per tier, per selection."""
    return metrics.mix(SelectionData(spark, data_dir).totals.sums, "subscription_type")


def device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and share per device, per selection."""
    return metrics.mix(SelectionData(spark, data_dir).totals.sums, "device_type")


def duration_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and distinct plays per selection and device."""
    return metrics.duration_by_device(SelectionData(spark, data_dir).totals.sums)


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion and skip rate per selection as two rows."""
    return metrics.rate_comparison(SelectionData(spark, data_dir).totals.sums)


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behaviour features over all deduplicated valid plays."""
    return dash.user_behavior(dash.first_versions(SelectionData(spark, data_dir).valid))


def behavior_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the user behaviour features, long form."""
    return dash.behavior_correlations(user_behavior(spark, data_dir))


def recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100,000 most recent plays."""
    return dash.recent_plays(PlayData(spark, data_dir).plays, 100_000)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most played genres per selection."""
    return metrics.top_genres(SelectionData(spark, data_dir).totals.genre_sums, 15)


def high_volume_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rates of the 15 most played genres per selection."""
    return metrics.high_volume_genres(SelectionData(spark, data_dir).totals.genre_sums, 15)


def preview_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest filtered rows per selection."""
    selected = SelectionData(spark, data_dir)
    return dash.preview_plays(selected.valid, selected.data.selections, 100)


def monthly_listeners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners and plays per month over all valid plays."""
    return exploration.approx_monthly_listeners(SelectionData(spark, data_dir).valid)
