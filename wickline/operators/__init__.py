"""DataFrame-to-DataFrame operators: candles, metrics, thresholds, detection, ingest."""

from .detection import (
    attach_thresholds,
    broadcast_if_bounded,
    detect_dumps,
    filter_pumps,
    flag_candles,
    monthly_backtest,
    pump_counts_daily,
    top_pumps,
    with_severity,
)
from .feed import late_feed_files, latest_feed_candles, repeated_feed_candles, unknown_feed_symbols
from .history import (
    candle_gaps,
    epoch_unit_audit,
    flag_conflicts,
    history_candles,
    symbol_coverage,
    validate_history_rows,
)
from .merge import merge_candles
from .metrics import core_metrics, enrich, lag_metrics, rolling_metrics, window_metrics
from .quality import reject_reason_counts, response_status_counts
from .thresholds import fit_thresholds, volume_threshold_exact

__all__ = [
    "broadcast_if_bounded",
    "candle_gaps",
    "core_metrics",
    "detect_dumps",
    "enrich",
    "epoch_unit_audit",
    "filter_pumps",
    "fit_thresholds",
    "flag_candles",
    "flag_conflicts",
    "history_candles",
    "lag_metrics",
    "latest_feed_candles",
    "merge_candles",
    "monthly_backtest",
    "pump_counts_daily",
    "reject_reason_counts",
    "response_status_counts",
    "rolling_metrics",
    "symbol_coverage",
    "top_pumps",
    "validate_history_rows",
    "volume_threshold_exact",
    "window_metrics",
    "with_severity",
]
