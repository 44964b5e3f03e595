"""Runnable jobs: each reads the landed tables of one folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the defaults
a trading desk would use.  Parameters that name an instant (``as_of``) default
to a time derived from the data itself: the latest clean quote for valuations
and decisions, the latest sell for the exit digest.  Jobs whose purpose is to
write a table write it below the session's shared folder
(``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import parse_decimal, seconds_to_ts
from candlewick.operators import bars as bar_ops
from candlewick.operators import events as event_ops
from candlewick.operators import indicators as ind
from candlewick.operators import signals as sig
from candlewick.operators import trades as trade_ops
from candlewick.operators.asof import asof_join
from candlewick.plans import builds, datasets, decisions, ledger, live, models, positions, series
from candlewick.session import fingerprint, job_dir, read_written, shared_dir
from candlewick.sources import archives
from candlewick.sources import candles as candle_src
from candlewick.sources import exchange
from candlewick.sources.tables import Tables
from candlewick.streaming import bars as streaming_bars
from candlewick.streaming import stateful
from candlewick.streaming import risk as streaming_risk
from candlewick.streaming.decisions import stream_decisions as stream_decisions_run

DEFAULT_ACCOUNT = 1


# ---------------------------------------------------------------- shared inputs


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def latest_quote_time(spark: SparkSession, data_dir: str):
    """Time of the latest clean quote: the default ``as_of`` of valuations and decisions."""
    clean = parse_decimal("price").isNotNull()
    return _t(spark, data_dir).quotes.agg(F.max(F.when(clean, F.col("ts")))).first()[0]


def _as_of(spark, data_dir, as_of):
    return as_of if as_of is not None else latest_quote_time(spark, data_dir)


def _hourly(spark, data_dir, interval="5m", symbols=None):
    candles = _t(spark, data_dir).candles
    return bar_ops.hourly_bars(candles if symbols is None else candles.where(F.col("symbol").isin(symbols)), interval)


def _features(spark, data_dir, interval="5m", symbols=None):
    return ind.feature_table(_hourly(spark, data_dir, interval, symbols))


def _spread(bars):
    """Bars with their symbols dealt over all cores, for training and scoring windows.

    Windows are many times as large as the bars they are made of.  Spark would choose the
    number of tasks by the size of the bars and leave most cores without work.
    """
    return bars.repartition(4 * bars.sparkSession.sparkContext.defaultParallelism, "symbol")


def _spread_features(spark, data_dir):
    return ind.feature_table(_spread(_hourly(spark, data_dir)))


def _positions(spark, data_dir):
    t = _t(spark, data_dir)
    return positions.positions_with_coin(t.transactions, t.coins)


def _quotes(spark, data_dir):
    return exchange.parse_quotes(_t(spark, data_dir).quotes)


def _polls(spark, data_dir):
    """Priced quotes for live prices, which need no de-duplicated history."""
    return exchange.priced_quotes(_t(spark, data_dir).quotes)


def _config(spark, data_dir):
    return exchange.typed_config(_t(spark, data_dir).trade_config)


def _lots(spark, data_dir):
    return exchange.parse_lot_rules(_t(spark, data_dir).symbol_info)


def _balances(spark, data_dir, account_id, as_of):
    bal = exchange.parse_account_balances(_t(spark, data_dir).account_snapshots, keep_empty=True)
    return exchange.latest_balances(bal, account_id, as_of)


def _classes(spark, data_dir, as_of=None):
    """Each symbol's latest stand-in class at ``as_of``, materialised once.

    The table has one row per symbol; checkpointing it lets the exit and entry
    plans of one cycle share it instead of each recomputing the features.
    """
    latest = decisions.latest_classes(decisions.macd_classes(_features(spark, data_dir)), as_of)
    shared_dir(spark)
    return latest.checkpoint(eager=True)


def _run_dir(spark, name, data_dir, out_dir):
    """The caller's folder, where a stream continues an earlier run, or a new one."""
    return out_dir or f"{job_dir(spark, name, data_dir)}/{uuid.uuid4().hex}"


# ---------------------------------------------------------------- sources


def normalize_candles(spark, data_dir):
    return candle_src.normalize_candles(_t(spark, data_dir).candles)


def compact_candle_archives(spark, data_dir, out_dir=None):
    clean, quarantine = candle_src.compact_candles(_t(spark, data_dir).candles)
    out = out_dir or job_dir(spark, "compact_candle_archives", data_dir)
    path = candle_src.write_compacted(clean, quarantine, out)
    return candle_src.read_compacted(spark, path)


def import_candle_archives(spark, data_dir, out_dir=None):
    """The clean candle table from downloaded archives; what can't be used is written to the quarantine folders."""
    out = out_dir or job_dir(spark, "import_candle_archives", data_dir)
    shared_dir(spark)
    candles, lines, broken = archives.unpack_archives(_t(spark, data_dir).candle_archives)
    lines.write.mode("overwrite").parquet(f"{out}/quarantine_lines")
    broken.write.mode("overwrite").parquet(f"{out}/quarantine_archives")
    clean, quarantine = candle_src.compact_candles(candles)
    return candle_src.read_compacted(spark, candle_src.write_compacted(clean, quarantine, out))


def update_candle_store(spark, store_dir, folder, landings):
    """Merge a folder of unpacked monthly candle files into the stored table and return it whole.

    ``store_dir`` is where ``compact_candle_archives`` or an import wrote; what can't be used
    goes to quarantine folders beside the table.
    """
    candles, lines, files = archives.read_unpacked(spark, folder, landings)
    lines.write.mode("overwrite").parquet(f"{store_dir}/quarantine_lines")
    files.write.mode("overwrite").parquet(f"{store_dir}/quarantine_files")
    invalid = candle_src.merge_compacted(candles, f"{store_dir}/candles")
    invalid.write.mode("overwrite").parquet(f"{store_dir}/quarantine_merged")
    return candle_src.read_compacted(spark, f"{store_dir}/candles")


def stored_features(spark, store_dir, symbols=None, interval="5m", since=None):
    """The feature table from stored candles; of chosen symbols, only their files are read."""
    return ind.feature_table(bar_ops.hourly_bars(candle_src.read_compacted(spark, f"{store_dir}/candles", symbols, interval, since), interval))


def import_candle_files(spark, folder, out_dir=None):
    """The clean candle table from kline files as the exchange publishes them, CSV or zipped."""
    clean, quarantine = candle_src.compact_candles(archives.read_candle_files(spark, folder))
    out = out_dir or job_dir(spark, "import_candle_files", folder)
    return candle_src.read_compacted(spark, candle_src.write_compacted(clean, quarantine, out))


def parse_kline_payloads(spark, data_dir, out_dir=None):
    """Typed bars of all responses; bodies that hold no bars are written to ``quarantine`` with their request."""
    bars, quarantine = exchange.parse_kline_payloads(_t(spark, data_dir).kline_payloads)
    out = out_dir or job_dir(spark, "parse_kline_payloads", data_dir)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return bars


def parse_account_balances(spark, data_dir):
    return exchange.parse_account_balances(_t(spark, data_dir).account_snapshots)


def parse_lot_rules(spark, data_dir):
    return _lots(spark, data_dir)


def typed_config(spark, data_dir):
    return _config(spark, data_dir)


def parse_quotes(spark, data_dir):
    return _quotes(spark, data_dir)


# ---------------------------------------------------------------- bars


def hourly_bars(spark, data_dir, interval="5m"):
    return _hourly(spark, data_dir, interval)


def resample_ohlcv(spark, data_dir, interval="5m", size="1h"):
    return bar_ops.resample_ohlcv(_t(spark, data_dir).candles, interval, size)


def quote_bars(spark, data_dir, size="1h"):
    return bar_ops.quote_bars(_quotes(spark, data_dir), size)


def latest_bars(spark, data_dir, interval="1h", n=None, as_of=None, offset=0):
    return bar_ops.latest_bars(_t(spark, data_dir).candles, interval, n, as_of, offset)


def daily_mean_close(spark, data_dir, interval="5m"):
    return bar_ops.daily_mean_close(_hourly(spark, data_dir, interval))


def price_range(spark, data_dir, interval="5m"):
    return bar_ops.price_range(_hourly(spark, data_dir, interval))


# ---------------------------------------------------------------- indicators


def ewm_adjusted(spark, data_dir, span=12, alpha=None, min_periods=12):
    return ind.ewm_adjusted(_hourly(spark, data_dir), span=span, alpha=alpha, min_periods=min_periods)


def ewm_recursive(spark, data_dir, span=12):
    return ind.ewm_recursive(_hourly(spark, data_dir), span=span)


def macd(spark, data_dir):
    return ind.add_macd(_hourly(spark, data_dir)).select(
        "symbol", "ts", "close", "volume", "macd", "macd_signal", "macd_hist")


def macd_recursive(spark, data_dir):
    return ind.add_macd_recursive(_hourly(spark, data_dir)).select(
        "symbol", "ts", "close", "volume", "ema12", "ema26", "macd", "macd_signal", "macd_hist")


def rsi(spark, data_dir, period=14):
    return ind.add_rsi(_hourly(spark, data_dir), period).select("symbol", "ts", "close", "volume", "rsi")


def bollinger(spark, data_dir, window=20, k=2.0):
    return ind.add_bollinger(_hourly(spark, data_dir), window, k).select(
        "symbol", "ts", "close", "volume", "bollinger_upper", "bollinger_lower", "bollinger_width",
        "bollinger_pct_b")


def rolling_mean_std(spark, data_dir):
    cols = [f"rolling_{m}_{n}h" for n in (12, 36, 96) for m in ("mean", "std")]
    return ind.add_rolling_mean_std(_hourly(spark, data_dir)).select("symbol", "ts", "close", "volume", *cols)


def vwma(spark, data_dir):
    return ind.add_vwma(_hourly(spark, data_dir)).select(
        "symbol", "ts", "close", "volume", "vwma_4h", "vwma_24h", "vwma_96h")


def feature_table(spark, data_dir, interval="5m", segment_rows=None):
    """The 19 features per symbol and bar; ``segment_rows`` splits long series by time."""
    return ind.feature_table(_hourly(spark, data_dir, interval), segment_rows)


def pct_change_24h(spark, data_dir, n=288):
    return event_ops.pct_change(_t(spark, data_dir).candles, n)


# ---------------------------------------------------------------- signals and events


def signal_macd(spark, data_dir, recursive=False):
    """MACD crossover flags, from the adjusted exponential means or the recursive ones."""
    if recursive:
        flagged = sig.add_macd_flags(ind.add_macd_recursive(_hourly(spark, data_dir)))
        return flagged.select("symbol", "ts", "close", F.col("buy_macd").alias("buy"), F.col("sell_macd").alias("sell"))
    return sig.family_flags(_features(spark, data_dir), "macd").select("symbol", "ts", "close", "buy", "sell")


def signal_rsi(spark, data_dir):
    return sig.family_flags(_features(spark, data_dir), "rsi").select(
        "symbol", "ts", "close", "buy", "sell", "rsi", "rsi_trend")


def signal_bollinger(spark, data_dir):
    return sig.family_flags(_features(spark, data_dir), "bollinger").select(
        "symbol", "ts", "close", "buy", "sell", "prev_close", "bollinger_pct_b_rolling")


def signal_vwma(spark, data_dir):
    return sig.family_flags(_features(spark, data_dir), "vwma").select(
        "symbol", "ts", "close", "buy", "sell", "volume_mean_20")


def signal_rolling(spark, data_dir):
    return sig.family_flags(_features(spark, data_dir), "rolling").select("symbol", "ts", "close", "buy", "sell")


def signal_table(spark, data_dir):
    return sig.signal_table(_features(spark, data_dir))


def surge_events(spark, data_dir, threshold=0.05):
    return event_ops.surge_events(pct_change_24h(spark, data_dir), threshold)


def first_surge_per_day(spark, data_dir, threshold=0.05):
    return event_ops.first_surge_per_day(surge_events(spark, data_dir, threshold))


def surge_event_windows(spark, data_dir, threshold=0.05):
    changes = pct_change_24h(spark, data_dir)
    firsts = event_ops.first_surge_per_day(event_ops.surge_events(changes, threshold))
    return event_ops.event_windows(firsts, changes)


def round_trips(spark, data_dir, since=None):
    flags = sig.family_flags(_features(spark, data_dir), "macd").select("symbol", "ts", "close", "buy", "sell")
    return trade_ops.round_trips(flags, since)


def compounded_returns(spark, data_dir, since=None):
    return trade_ops.compounded_returns(round_trips(spark, data_dir, since))


# ---------------------------------------------------------------- positions and reports


def positions_with_coin(spark, data_dir):
    return _positions(spark, data_dir)


def asof_price(spark, data_dir):
    pos = _positions(spark, data_dir).withColumn("buy_ts", seconds_to_ts("buy_timestamp"))
    probes = pos.select("id", F.col("name").alias("symbol"), "name", "buy_ts", "buy_price")
    joined = asof_join(probes, _quotes(spark, data_dir), "id", "buy_ts")
    slip = F.when(F.col("quote_price") != 0, F.col("buy_price") / F.col("quote_price") - F.lit(1.0))
    return joined.select("id", "name", "buy_ts", "buy_price", "quote_ts", "quote_price", slip.alias("slippage"))


def realized_pnl(spark, data_dir):
    return positions.realized_pnl(_positions(spark, data_dir))


def unrealized_pnl(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return positions.unrealized_pnl(_positions(spark, data_dir), _polls(spark, data_dir), as_of)


def position_report(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return positions.position_report(_positions(spark, data_dir), _polls(spark, data_dir), as_of)


def history_summary(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return positions.history_summary(_t(spark, data_dir).transactions,
                                     _balances(spark, data_dir, account_id, as_of))


def live_summary(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    report = positions.unrealized_pnl(_positions(spark, data_dir), _polls(spark, data_dir), as_of)
    return positions.live_summary(report, _balances(spark, data_dir, account_id, as_of))


def latest_sell_time(spark, data_dir):
    """Time of the ledger's latest sell: the default ``as_of`` of the exit digest."""
    return _t(spark, data_dir).transactions.agg(F.max(seconds_to_ts("sell_timestamp"))).first()[0]


def recent_exit_digest(spark, data_dir, as_of=None, look_back_hours=0.5):
    as_of = as_of if as_of is not None else latest_sell_time(spark, data_dir)
    return positions.recent_exit_digest(_positions(spark, data_dir), as_of, look_back_hours)


def export_positions_json(spark, data_dir, as_of=None, out_dir=None):
    records = positions.positions_json(position_report(spark, data_dir, as_of))
    out = out_dir or job_dir(spark, "export_positions_json", data_dir)
    positions.write_positions_json(records, out)
    back = spark.read.text(out).select(F.get_json_object("value", "$.id").cast("long").alias("id"),
                                       F.col("value").alias("json"))
    return back


def filter_positions(spark, data_dir, **filters):
    return positions.filter_positions(_positions(spark, data_dir), **filters)


def filter_coins(spark, data_dir, **filters):
    return positions.filter_coins(_t(spark, data_dir).coins, **filters)


def filter_report(spark, data_dir, as_of=None, **filters):
    return positions.filter_report(position_report(spark, data_dir, as_of), **filters)


def ranked_positions(spark, data_dir, as_of=None):
    return positions.ranked_positions(position_report(spark, data_dir, as_of))


def position_detail(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return positions.position_detail(_positions(spark, data_dir), _t(spark, data_dir).candles, as_of)


# ---------------------------------------------------------------- decisions


def latest_decision(spark, data_dir, as_of=None):
    return decisions.latest_decision(decisions.macd_classes(_features(spark, data_dir)), as_of)


def size_exits(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return decisions.size_exits(_balances(spark, data_dir, account_id, as_of), _lots(spark, data_dir))


def size_entries(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return decisions.size_entries(_lots(spark, data_dir), _polls(spark, data_dir), _config(spark, data_dir), as_of)


def order_lookups(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return decisions.order_lookups(_positions(spark, data_dir), _t(spark, data_dir).coins, _lots(spark, data_dir),
                                   _balances(spark, data_dir, account_id, as_of), as_of)


def stop_loss_exits(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return decisions.stop_loss_exits(_positions(spark, data_dir), _t(spark, data_dir).candles,
                                     _polls(spark, data_dir), _config(spark, data_dir), as_of)


def expiry_exits(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return decisions.expiry_exits(_positions(spark, data_dir), _polls(spark, data_dir), _config(spark, data_dir),
                                  _balances(spark, data_dir, account_id, as_of), _lots(spark, data_dir), as_of)


def risk_exit_cycle(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None, out_dir=None):
    as_of = _as_of(spark, data_dir, as_of)
    cycle = decisions.risk_exit_cycle(stop_loss_exits(spark, data_dir, as_of),
                                      expiry_exits(spark, data_dir, account_id, as_of))
    out = out_dir or job_dir(spark, "risk_exit_cycle", data_dir)
    decisions.write_intents(cycle, out, as_of)
    return decisions.read_intents(spark, out, as_of, cycle.schema)


def signal_exits(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return decisions.signal_exits(_positions(spark, data_dir), _classes(spark, data_dir, as_of), _polls(spark, data_dir),
                                  _config(spark, data_dir), as_of)


def entry_selection(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return decisions.entry_selection(
        _positions(spark, data_dir), _t(spark, data_dir).coins, _classes(spark, data_dir, as_of),
        _lots(spark, data_dir), _polls(spark, data_dir), _config(spark, data_dir),
        _balances(spark, data_dir, account_id, as_of), as_of)


def decision_batch(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None, out_dir=None):
    as_of = _as_of(spark, data_dir, as_of)
    intents = decisions.decision_batch(
        _positions(spark, data_dir), _t(spark, data_dir).coins, _classes(spark, data_dir, as_of),
        _lots(spark, data_dir), _polls(spark, data_dir), _config(spark, data_dir),
        _balances(spark, data_dir, account_id, as_of), as_of)
    out = out_dir or job_dir(spark, "decision_batch", data_dir)
    decisions.write_intents(intents, out, as_of)
    return decisions.read_intents(spark, out, as_of, intents.schema)


# ---------------------------------------------------------------- ledger


def apply_ledger_writes(spark, data_dir, out_dir=None, snapshot_name="merged"):
    t = _t(spark, data_dir)
    merged = ledger.apply_ledger_writes(t.transactions, t.ledger_writes)
    out = out_dir or job_dir(spark, "apply_ledger_writes", data_dir)
    path = ledger.write_snapshot(merged, out, snapshot_name)
    return spark.read.parquet(path)


def open_positions(spark, data_dir):
    t = _t(spark, data_dir)
    return ledger.open_positions(t.transactions, t.ledger_writes)


def close_positions(spark, data_dir):
    t = _t(spark, data_dir)
    return ledger.close_positions(t.transactions, t.ledger_writes)


def upsert_dimensions(spark, data_dir, out_dir=None, config_values=None):
    t = _t(spark, data_dir)
    coins = ledger.upsert_coins(t.coins, _lots(spark, data_dir))
    out = out_dir or job_dir(spark, "upsert_dimensions", data_dir)
    path = ledger.write_snapshot(coins, out, "coins")
    if config_values:
        ledger.write_snapshot(ledger.replace_config(t.trade_config, **config_values), out, "trade_config")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- training data


def forward_labels(spark, data_dir, horizon=3, threshold=0.02, train=False):
    return datasets.forward_labels(_hourly(spark, data_dir), horizon, threshold, train)


def complete_feature_rows(spark, data_dir, horizon=3, threshold=0.02):
    return datasets.complete_feature_rows(_features(spark, data_dir), horizon, threshold)


def sliding_windows(spark, data_dir, window=24):
    return datasets.sliding_windows(complete_feature_rows(spark, data_dir), window)


def flatten_windows(spark, data_dir, window=24):
    return datasets.flatten_windows(sliding_windows(spark, data_dir, window)).select(
        "symbol", "ts", "label", "features")


def chronological_split(spark, data_dir, window=24, test_share=0.2):
    return datasets.chronological_split(flatten_windows(spark, data_dir, window), test_share)


def training_samples(spark, data_dir, window=24, threshold=0.02, horizon=3, test_share=0.2):
    return datasets.training_samples(_spread_features(spark, data_dir), window, threshold, horizon, test_share)


def standard_scale(spark, data_dir, out_dir=None):
    out = _run_dir(spark, "standard_scale", data_dir, out_dir)
    samples = builds.write_once(training_samples(spark, data_dir), f"{out}/unscaled")
    stats = datasets.fit_scaler(samples)
    stats.write.mode("overwrite").parquet(f"{out}/scaler")
    return datasets.standard_scale(samples, spark.read.parquet(f"{out}/scaler"))


def apply_fixed_scale(spark, data_dir, means=None, stds=None):
    """Standardise with supplied vectors; by default the unit scale (mean 0, deviation 1)."""
    samples = training_samples(spark, data_dir)
    width = 24 * len(ind.FEATURES)
    means = means if means is not None else [0.0] * width
    stds = stds if stds is not None else [1.0] * width
    return datasets.apply_fixed_scale(samples, means, stds)


def undersample(spark, data_dir, seed=42):
    train = standard_scale(spark, data_dir).where(F.col("split") == "train")
    return datasets.undersample(train, seed)


def oversample(spark, data_dir, seed=42):
    train = standard_scale(spark, data_dir).where(F.col("split") == "train")
    return datasets.oversample(train, seed)


def class_distribution(spark, data_dir):
    return datasets.class_distribution(training_samples(spark, data_dir))


def build_training_set(spark, data_dir, window=24, threshold=0.02, horizon=3, test_share=0.2, out_dir=None):
    out = out_dir or job_dir(spark, "build_training_set", data_dir)
    samples = builds.write_once(training_samples(spark, data_dir, window, threshold, horizon, test_share),
                                f"{out}/unscaled")
    stats = datasets.fit_scaler(samples)
    scaled = datasets.standard_scale(samples, stats)
    builds.write_training_set(scaled, stats, out, window, threshold, horizon)
    return builds.read_training_set(spark, out, window, threshold, horizon)


# ---------------------------------------------------------------- models and metrics


def _train_model(spark, data_dir, kind, balancing, out_dir):
    scaled = standard_scale(spark, data_dir)
    train = builds.balance(scaled.where(F.col("split") == "train"), balancing)
    if train.isEmpty():
        return None, scaled.where(F.col("split") == "test")
    model = models.fit(builds.estimator(kind), train)
    path = models.save_model(model, f"{out_dir}/model")
    reloaded = models.load_model(kind, path)
    return reloaded, scaled.where(F.col("split") == "test")


def train_random_forest(spark, data_dir, balancing="none", out_dir=None):
    out = out_dir or job_dir(spark, f"train_random_forest_{balancing}", data_dir)
    model, test = _train_model(spark, data_dir, "forest", balancing, out)
    if model is None:
        return test.select("symbol", "ts", "label", F.lit(None).cast("int").alias("prediction")).where(F.lit(False))
    return models.predict(model, test).select("symbol", "ts", "label", "prediction")


def train_boosted_trees(spark, data_dir, balancing="none", out_dir=None):
    out = out_dir or job_dir(spark, f"train_boosted_trees_{balancing}", data_dir)
    model, test = _train_model(spark, data_dir, "boosted", balancing, out)
    if model is None:
        return test.select("symbol", "ts", "label", F.lit(None).cast("int").alias("prediction")).where(F.lit(False))
    return models.predict(model, test).select("symbol", "ts", "label", "prediction")


def train_and_evaluate_models(spark, data_dir, out_dir=None):
    out = out_dir or job_dir(spark, "train_and_evaluate_models", data_dir)
    scaled = build_training_set(spark, data_dir, out_dir=f"{out}/training_set")
    return builds.train_and_evaluate(scaled.drop("window_size", "threshold", "horizon"), out)


def score_windows(spark, data_dir, kind="forest", out_dir=None):
    """Score every closed-bar window with a saved model and saved scaling statistics."""
    out = out_dir or job_dir(spark, "score_windows", data_dir)
    loaded, stats = _offline_model(spark, data_dir, out, kind)
    rows = datasets.complete_feature_rows(_spread_features(spark, data_dir))
    live = datasets.flatten_windows(datasets.sliding_windows(rows.drop("label"), 24, include_current=True))
    if loaded is None:
        return live.select("symbol", "ts", F.lit(None).cast("int").alias("prediction")).where(F.lit(False))
    live = datasets.apply_fixed_scale(live, stats["means"], stats["stds"])
    return models.predict(loaded, live).select("symbol", "ts", "prediction")


def _macd_test_predictions(spark, data_dir, family="macd"):
    test = training_samples(spark, data_dir).where(F.col("split") == "test").select("symbol", "ts", "label")
    flags = sig.family_flags(_features(spark, data_dir), family).select(
        "symbol", "ts", sig.stand_in_class(F.col("buy"), F.col("sell")).alias("prediction"))
    return test.join(flags, ["symbol", "ts"])


def confusion_matrix(spark, data_dir):
    return models.confusion_matrix(_macd_test_predictions(spark, data_dir))


def macro_metrics(spark, data_dir):
    return models.macro_metrics(confusion_matrix(spark, data_dir))


def compare_rule_signals(spark, data_dir):
    """Macro scores of the five rule families as stand-in classifiers, in one pass."""
    feats = _features(spark, data_dir)
    test = datasets.training_samples(feats).where(F.col("split") == "test").select("symbol", "ts", "label")
    flagged = sig.add_all_flags(feats)
    preds = flagged.select("symbol", "ts", *[sig.stand_in_class(F.col(f"buy_{f}"), F.col(f"sell_{f}")).alias(f)
                                             for f in sig.FAMILIES])
    joined = test.join(preds, ["symbol", "ts"])
    # One row per (sample, family): the five families are scored in one aggregation.
    stacked = joined.select("label", F.explode(F.array(*[
        F.struct(F.lit(f).alias("model"), F.col(f).alias("prediction")) for f in sig.FAMILIES])).alias("p")
    ).select("label", "p.model", "p.prediction")
    return models.grouped_macro_metrics(stacked, "model")


# ---------------------------------------------------------------- series


def trim_warmup(spark, data_dir):
    return series.trim_warmup(_t(spark, data_dir).series_points)


def daily_with_trailing_mean(spark, data_dir, smoothing=None):
    return series.daily_with_trailing_mean(_t(spark, data_dir).series_points, smoothing)


def smoothed_alerts(spark, data_dir, suffix="heat_prob", mode="hourly"):
    return series.smoothed_alerts(_t(spark, data_dir).series_points, suffix, mode)


def smoothed_resample(spark, data_dir):
    return series.smoothed_resample(_t(spark, data_dir).series_points)


def recent_typed_events(spark, data_dir, event_type="heat", as_of=None, recent=False):
    return series.recent_typed_events(_t(spark, data_dir).series_events, event_type, as_of, recent)


# ---------------------------------------------------------------- builds and exports


def build_feature_tables(spark, data_dir, interval="5m", out_dir=None, symbols=None):
    """The feature table and its measurement lines, of all symbols or anew for the chosen ones."""
    feats = _features(spark, data_dir, interval, symbols)
    out = out_dir or job_dir(spark, "build_feature_tables", data_dir)
    builds.write_by_symbol(feats, f"{out}/features", symbols)
    builds.write_lines(builds.measurement_lines(feats, ind.FEATURES, "coinsH"), f"{out}/measurements", symbols)
    return spark.read.schema(feats.schema).parquet(f"{out}/features").select(*feats.columns)


def build_signal_tables(spark, data_dir, interval="5m", out_dir=None, symbols=None):
    """The signal table and its measurement lines, of all symbols or anew for the chosen ones."""
    table = sig.signal_table(_features(spark, data_dir, interval, symbols))
    out = out_dir or job_dir(spark, "build_signal_tables", data_dir)
    builds.write_by_symbol(table, f"{out}/signals", symbols)
    fields = [c for c in table.columns if c not in ("symbol", "ts")]
    builds.write_lines(builds.measurement_lines(table, fields, "signalsv1"), f"{out}/measurements", symbols)
    return spark.read.schema(table.schema).parquet(f"{out}/signals").select(*table.columns)


def export_measurements(spark, data_dir, measurement="coinsH", out_dir=None):
    lines = builds.measurement_lines(_features(spark, data_dir), ind.FEATURES, measurement)
    out = out_dir or job_dir(spark, "export_measurements", data_dir)
    builds.write_lines(lines, out)
    return builds.read_lines(spark, out)


# ---------------------------------------------------------------- streams


def stream_closed_bars(spark, data_dir, lateness_minutes=10, out_dir=None):
    root = _run_dir(spark, "stream_closed_bars", data_dir, out_dir)
    return streaming_bars.stream_closed_bars(spark, f"{data_dir}/candles.parquet", root, lateness_minutes)


def stream_quote_bars(spark, data_dir, lateness_minutes=5, out_dir=None):
    root = _run_dir(spark, "stream_quote_bars", data_dir, out_dir)
    return streaming_bars.stream_quote_bars(spark, f"{data_dir}/quotes.parquet", root, lateness_minutes)


def stream_features(spark, data_dir, out_dir=None):
    """Closed bars are streamed first; their emitted files feed the feature stream."""
    root = _run_dir(spark, "stream_features", data_dir, out_dir)
    stream_closed_bars(spark, data_dir, out_dir=f"{root}/bars")
    return stateful.stream_features(spark, f"{root}/bars/out", f"{root}/features")


def stream_ledger_upserts(spark, data_dir, out_dir=None):
    root = _run_dir(spark, "stream_ledger_upserts", data_dir, out_dir)
    snapshot = _t(spark, data_dir).transactions
    return stateful.stream_ledger_upserts(spark, snapshot, f"{data_dir}/ledger_writes.parquet", root)


def stream_exit_digest(spark, data_dir, out_dir=None):
    root = _run_dir(spark, "stream_exit_digest", data_dir, out_dir)
    snapshot = _t(spark, data_dir).transactions
    return stateful.stream_exit_digest(spark, snapshot, f"{data_dir}/ledger_writes.parquet", root)


def stream_sensor_alerts(spark, data_dir, out_dir=None):
    root = _run_dir(spark, "stream_sensor_alerts", data_dir, out_dir)
    return stateful.stream_sensor_alerts(spark, f"{data_dir}/series_points.parquet", root)


# ---------------------------------------------------------------- live cycle


def _offline_model(spark, data_dir, out, kind="forest"):
    """The scoring model and scaler of the offline build, trained once and then reloaded.

    They lie in a folder named for the kind of model and the candle files it was trained
    on, so new or changed candles lead to a new model.  The scaler is written last: a model
    beside it is complete.
    """
    folder = f"{out}/{kind}-{fingerprint(spark, f'{data_dir}/candles.parquet')}"
    saved = read_written(spark, f"{folder}/scaler", "means array<double>, stds array<double>")
    stats = saved.first() if saved is not None else None
    if stats is None:
        scaled = build_training_set(spark, data_dir, out_dir=f"{folder}/training_set")
        train = scaled.where(F.col("split") == "train")
        if train.isEmpty():
            return None, None
        models.save_model(models.fit(builds.estimator(kind), train), f"{folder}/model")
        scaler = builds.read_scaler(spark, f"{folder}/training_set", 24, 0.02, 3)
        scaler.write.mode("overwrite").parquet(f"{folder}/scaler")
        stats = scaler.first()
    return models.load_model(kind, f"{folder}/model"), stats


def hourly_trade_cycle(spark, data_dir, account_id=DEFAULT_ACCOUNT, as_of=None, kind="forest", out_dir=None):
    """The live hourly job: landed recent klines, features, scored windows, order intents.

    The model and scaler come from the offline build over the candle history.
    ``as_of`` defaults to the latest response time of the landed klines.
    """
    out = out_dir or job_dir(spark, "hourly_trade_cycle", data_dir)
    model, stats = _offline_model(spark, data_dir, out, kind)
    t = _t(spark, data_dir)
    payload_bars, _ = exchange.parse_kline_payloads(t.kline_payloads)
    if as_of is None:
        as_of = t.kline_payloads.agg(F.max("requested_at")).first()[0]
    bars = _spread(live.closed_payload_bars(payload_bars))
    if model is None or stats is None:
        classes = bars.select("symbol", "ts", F.lit(0).alias("class")).where(F.lit(False))
    else:
        classes = live.score_bars(bars, model, stats["means"], stats["stds"])
    latest = decisions.latest_classes(classes, as_of).checkpoint(eager=True)
    intents = decisions.decision_batch(
        _positions(spark, data_dir), t.coins, latest, _lots(spark, data_dir), _polls(spark, data_dir),
        _config(spark, data_dir), _balances(spark, data_dir, account_id, as_of), as_of)
    decisions.write_intents(intents, f"{out}/intents", as_of)
    return decisions.read_intents(spark, f"{out}/intents", as_of, intents.schema)


def stream_decisions(spark, data_dir, account_id=DEFAULT_ACCOUNT, kind="forest", out_dir=None):
    """Closed bars and their features are streamed first; every closed hour then gets its decisions."""
    root = _run_dir(spark, "stream_decisions", data_dir, out_dir)
    offline = f"{out_dir}/offline" if out_dir else job_dir(spark, "stream_decisions_model", data_dir)
    model, stats = _offline_model(spark, data_dir, offline, kind)
    stream_features(spark, data_dir, out_dir=f"{root}/upstream")
    t = _t(spark, data_dir)
    context = {
        "positions": _positions(spark, data_dir), "coins": t.coins, "lots": _lots(spark, data_dir),
        "quotes": _quotes(spark, data_dir), "config": decisions.ConfigValues(_config(spark, data_dir)),
        "balances": exchange.parse_account_balances(t.account_snapshots, keep_empty=True), "account_id": account_id,
    }
    width = 24 * len(ind.FEATURES)
    means = stats["means"] if stats is not None else [0.0] * width
    stds = stats["stds"] if stats is not None else [1.0] * width
    return stream_decisions_run(spark, f"{root}/upstream/features/out", f"{root}/decisions", model, means, stds,
                                context)


def quarantine_report(spark, data_dir):
    """Counts of candle rows and kline bodies rejected on ingest, by reason and day."""
    t = _t(spark, data_dir)
    _, candle_q = candle_src.compact_candles(t.candles)
    _, payload_q = exchange.parse_kline_payloads(t.kline_payloads)
    return exchange.quarantine_report(candle_q, payload_q)


def stream_risk_exits(spark, data_dir, account_id=DEFAULT_ACCOUNT, out_dir=None):
    """Stop-loss and expiry exits at five-minute ticks as one-minute candles and quotes land."""
    root = _run_dir(spark, "stream_risk_exits", data_dir, out_dir)
    t = _t(spark, data_dir)
    context = {
        "positions": _positions(spark, data_dir), "config": decisions.ConfigValues(_config(spark, data_dir)),
        "balances": exchange.parse_account_balances(t.account_snapshots, keep_empty=True), "lots": _lots(spark, data_dir),
        "account_id": account_id,
    }
    return streaming_risk.stream_risk_exits(spark, f"{data_dir}/candles.parquet", f"{data_dir}/quotes.parquet", root, context)
