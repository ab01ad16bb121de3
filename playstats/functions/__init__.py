"""Column expressions used across the jobs."""

from playstats.functions.expressions import (
    asc_last,
    col_of,
    date_key,
    date_of,
    day_gap,
    desc_first,
    epoch_micros_to_timestamp,
    flag_mean,
    indicator,
    is_weekend,
    month_start,
    ntz_literal,
    play_metrics,
    round_half_even,
    round_half_up,
    safe_ratio,
    timestamp_to_epoch_micros,
    timestamp_to_epoch_seconds,
    true_share,
)

__all__ = [
    "asc_last", "col_of", "date_key", "date_of", "day_gap", "desc_first",
    "epoch_micros_to_timestamp", "flag_mean", "indicator", "is_weekend", "month_start",
    "ntz_literal", "play_metrics", "round_half_even", "round_half_up", "safe_ratio",
    "timestamp_to_epoch_micros", "timestamp_to_epoch_seconds", "true_share",
]
