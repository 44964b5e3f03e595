"""SQL statements of what the jobs return, run by the tests against DuckDB.

Each statement runs over the landed tables registered as views under their
names and returns the job's columns.  A job without an entry here has no
result that SQL states (models, sampling) and is tested by its properties.
"""

from candlewick.operators import bars, events, indicators, signals, trades
from candlewick.plans import datasets, decisions, ledger, positions, series
from candlewick.sources import candles, exchange
from candlewick.streaming import bars as streaming_bars
from candlewick.streaming import stateful

ORACLES: dict[str, str] = {
    "normalize_candles": candles.NORMALIZE_CANDLES_SQL,
    "compact_candle_archives": candles.COMPACT_CANDLES_SQL,
    "parse_quotes": exchange.PARSE_QUOTES_SQL,
    "parse_lot_rules": exchange.PARSE_LOT_RULES_SQL,
    "parse_account_balances": exchange.PARSE_ACCOUNT_BALANCES_SQL,
    "typed_config": exchange.TYPED_CONFIG_SQL,
    "quarantine_report": exchange.QUARANTINE_REPORT_SQL,
    "parse_kline_payloads": exchange.PARSE_KLINE_PAYLOADS_SQL,
    "hourly_bars": bars.HOURLY_BARS_SQL,
    "resample_ohlcv": bars.RESAMPLE_OHLCV_SQL,
    "quote_bars": bars.QUOTE_BARS_SQL,
    "latest_bars": bars.LATEST_BARS_SQL,
    "daily_mean_close": bars.DAILY_MEAN_CLOSE_SQL,
    "price_range": bars.PRICE_RANGE_SQL,
    "bollinger": indicators.BOLLINGER_SQL,
    "rolling_mean_std": indicators.ROLLING_MEAN_STD_SQL,
    "vwma": indicators.VWMA_SQL,
    "ewm_adjusted": indicators.EWM_ADJUSTED_SQL,
    "ewm_recursive": indicators.EWM_RECURSIVE_SQL,
    "macd": indicators.MACD_SQL,
    "macd_recursive": indicators.MACD_RECURSIVE_SQL,
    "rsi": indicators.RSI_SQL,
    "feature_table": indicators.FEATURE_TABLE_SQL,
    "build_feature_tables": indicators.FEATURE_TABLE_SQL,
    "signal_macd": signals.SIGNAL_MACD_SQL,
    "signal_rsi": signals.SIGNAL_RSI_SQL,
    "signal_bollinger": signals.SIGNAL_BOLLINGER_SQL,
    "signal_vwma": signals.SIGNAL_VWMA_SQL,
    "signal_rolling": signals.SIGNAL_ROLLING_SQL,
    "signal_table": signals.SIGNAL_TABLE_SQL,
    "build_signal_tables": signals.SIGNAL_TABLE_SQL,
    "pct_change_24h": events.PCT_CHANGE_24H_SQL,
    "surge_events": events.SURGE_EVENTS_SQL,
    "first_surge_per_day": events.FIRST_SURGE_PER_DAY_SQL,
    "surge_event_windows": events.SURGE_EVENT_WINDOWS_SQL,
    "round_trips": trades.ROUND_TRIPS_SQL,
    "compounded_returns": trades.COMPOUNDED_RETURNS_SQL,
    "positions_with_coin": positions.POSITIONS_WITH_COIN_SQL,
    "asof_price": positions.ASOF_PRICE_SQL,
    "realized_pnl": positions.REALIZED_PNL_SQL,
    "unrealized_pnl": positions.UNREALIZED_PNL_SQL,
    "position_report": positions.POSITION_REPORT_SQL,
    "history_summary": positions.HISTORY_SUMMARY_SQL,
    "live_summary": positions.LIVE_SUMMARY_SQL,
    "recent_exit_digest": positions.RECENT_EXIT_DIGEST_SQL,
    "ranked_positions": positions.RANKED_POSITIONS_SQL,
    "position_detail": positions.POSITION_DETAIL_SQL,
    "filter_positions": positions.FILTER_POSITIONS_SQL,
    "filter_coins": positions.FILTER_COINS_SQL,
    "filter_report": positions.FILTER_REPORT_SQL,
    "size_exits": decisions.SIZE_EXITS_SQL,
    "size_entries": decisions.SIZE_ENTRIES_SQL,
    "order_lookups": decisions.ORDER_LOOKUPS_SQL,
    "stop_loss_exits": decisions.STOP_LOSS_EXITS_SQL,
    "expiry_exits": decisions.EXPIRY_EXITS_SQL,
    "risk_exit_cycle": decisions.RISK_EXIT_CYCLE_SQL,
    "latest_decision": decisions.LATEST_DECISION_SQL,
    "signal_exits": decisions.SIGNAL_EXITS_SQL,
    "entry_selection": decisions.ENTRY_SELECTION_SQL,
    "decision_batch": decisions.DECISION_BATCH_SQL,
    "open_positions": ledger.OPEN_POSITIONS_SQL,
    "close_positions": ledger.CLOSE_POSITIONS_SQL,
    "apply_ledger_writes": ledger.APPLY_LEDGER_WRITES_SQL,
    "upsert_dimensions": ledger.UPSERT_DIMENSIONS_SQL,
    "trim_warmup": series.TRIM_WARMUP_SQL,
    "daily_with_trailing_mean": series.DAILY_WITH_TRAILING_MEAN_SQL,
    "smoothed_alerts": series.SMOOTHED_ALERTS_SQL,
    "smoothed_resample": series.SMOOTHED_RESAMPLE_SQL,
    "recent_typed_events": series.RECENT_TYPED_EVENTS_SQL,
    "forward_labels": datasets.FORWARD_LABELS_SQL,
    "complete_feature_rows": datasets.COMPLETE_FEATURE_ROWS_SQL,
    "class_distribution": datasets.CLASS_DISTRIBUTION_SQL,
    "sliding_windows": datasets.SLIDING_WINDOWS_SQL,
    "flatten_windows": datasets.FLATTEN_WINDOWS_SQL,
    "chronological_split": datasets.CHRONOLOGICAL_SPLIT_SQL,
    "training_samples": datasets.TRAINING_SAMPLES_SQL,
    "apply_fixed_scale": datasets.APPLY_FIXED_SCALE_SQL,
    "standard_scale": datasets.STANDARD_SCALE_SQL,
    "stream_closed_bars": streaming_bars.STREAM_CLOSED_BARS_SQL,
    "stream_quote_bars": streaming_bars.STREAM_QUOTE_BARS_SQL,
    "stream_features": stateful.STREAM_FEATURES_SQL,
    "stream_ledger_upserts": ledger.APPLY_LEDGER_WRITES_SQL,
    "stream_exit_digest": stateful.STREAM_EXIT_DIGEST_SQL,
    "stream_sensor_alerts": series.SMOOTHED_ALERTS_SQL,
}
