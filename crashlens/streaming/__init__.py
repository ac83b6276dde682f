"""Structured Streaming jobs: continuous report ingest and running trend tables."""

from crashlens.streaming.jobs import (
    ingest_reports,
    running_road_severity,
    running_yearly_trend,
    stream_table,
)

__all__ = ["ingest_reports", "running_road_severity", "running_yearly_trend", "stream_table"]
