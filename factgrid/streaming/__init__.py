"""Structured Streaming versions of the incremental jobs."""

from factgrid.streaming.jobs import (
    read_quarantine,
    stream_apply_changes,
    stream_daily_units,
    stream_landing_quarantine,
    stream_late_arrival_counts,
    stream_restate_days,
    stream_watermarked_units,
)

__all__ = [
    "read_quarantine",
    "stream_apply_changes",
    "stream_daily_units",
    "stream_landing_quarantine",
    "stream_late_arrival_counts",
    "stream_restate_days",
    "stream_watermarked_units",
]
