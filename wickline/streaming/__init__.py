"""Structured Streaming runners: pump alerts on arriving files, continuous ingest."""

from .alerts import (
    AlertLayout,
    PumpAlertBatches,
    feed_stream,
    read_alert_delays,
    read_alert_files,
    read_alerts,
    read_summary,
    seed_context,
    start_pump_alerts,
    stop_after_batches,
    store_baseline_thresholds,
)
from .ingest import IngestBatches, responses_stream, start_ingest_stream
from .silence import arriving_files, read_silences, silence_log, start_silence_watch, wait_until_read

__all__ = [
    "AlertLayout",
    "IngestBatches",
    "PumpAlertBatches",
    "arriving_files",
    "feed_stream",
    "read_alert_delays",
    "read_alert_files",
    "read_alerts",
    "read_silences",
    "read_summary",
    "responses_stream",
    "seed_context",
    "silence_log",
    "start_ingest_stream",
    "start_pump_alerts",
    "start_silence_watch",
    "stop_after_batches",
    "store_baseline_thresholds",
    "wait_until_read",
]
