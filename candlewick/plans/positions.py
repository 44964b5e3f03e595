"""Position ledger reports: profit and loss, dashboards, digests, filters and rankings.

A position is a ledger row (``transactions``) with its coin's symbol name.
Closed positions are valued at their sell price, open ones at the live quote of
an explicit ``as_of``.  Prices are rounded to 5 places and money to 2, half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import minute_text, norm_token, round_half_up, seconds_to_ts
from candlewick.functions.ranking import global_rank, rank_within
from candlewick.operators.asof import live_prices
from candlewick.operators.bars import resample_ohlcv
from candlewick.sources.candles import DEDUP_CANDLES_CTE, null_nans
from candlewick.sources.exchange import BALANCES_CTE, CLEAN_QUOTES_CTE

POSITION_COLUMNS = ["id", "coin_id", "name", "buy_price", "sell_price", "quantity",
                    "buy_timestamp", "sell_timestamp", "status"]
REPORT_COLUMNS = ["id", "name", "status", "buy_price", "sell_price", "quantity", "profit",
                  "profit_percent", "is_profit", "buy_time", "sell_time"]


def positions_with_coin(transactions: DataFrame, coins: DataFrame) -> DataFrame:
    """Every ledger row with ``name`` of its coin (null when no coin matches).

    ``coins.id`` is unique, so the left join never duplicates a position.  The
    coin dimension is small; Spark broadcasts it when its measured size is under
    the broadcast threshold (AQE re-checks at run time) and falls back to a
    shuffle join otherwise.  NaN prices and quantities are missing values.
    """
    c = coins.select(F.col("id").alias("__cid"), "name")
    joined = transactions.join(c, transactions["coin_id"] == c["__cid"], "left")
    return null_nans(joined.select(*POSITION_COLUMNS), ["buy_price", "sell_price", "quantity"])


def open_positions_at(positions: DataFrame, as_of_s: Column) -> DataFrame:
    """Open positions bought at or before ``as_of_s`` (epoch seconds)."""
    return positions.where((F.col("status") == 1) & (F.col("buy_timestamp") <= as_of_s))


def _pnl(buy: Column, sell: Column, qty: Column):
    profit = round_half_up((sell - buy) * qty, 2)
    cost = buy * qty
    percent = F.when(cost != 0, round_half_up(F.try_divide(profit, cost) * 100.0, 2))
    is_profit = F.when(profit.isNotNull(), F.when(profit >= 0, F.lit(1)).otherwise(F.lit(0)))
    return profit, percent, is_profit.cast("int")


def realized_pnl(positions: DataFrame, with_times: bool = False) -> DataFrame:
    """Closed positions valued at their rounded sell price.

    Break-even counts as a profit here (``is_profit = 1``).  A closed row without
    a sell price has null profit, percent and flag.  ``with_times`` adds the
    exact ``sell_ts`` timestamp for time-window filters.
    """
    closed = positions.where(F.col("status") == 0)
    buy = round_half_up("buy_price", 5)
    sell = round_half_up("sell_price", 5)
    profit, percent, is_profit = _pnl(buy, sell, F.col("quantity"))
    return closed.select(
        "id", "name", "status", buy.alias("buy_price"), sell.alias("sell_price"), "quantity",
        profit.alias("profit"), percent.alias("profit_percent"), is_profit.alias("is_profit"),
        minute_text(seconds_to_ts("buy_timestamp")).alias("buy_time"),
        minute_text(seconds_to_ts("sell_timestamp")).alias("sell_time"),
        *([seconds_to_ts("sell_timestamp").alias("sell_ts")] if with_times else []))


def unrealized_pnl(positions: DataFrame, clean_quotes: DataFrame, as_of) -> DataFrame:
    """Open positions valued at the live quote at ``as_of`` (unrounded, shown as sell price)."""
    live = live_prices(clean_quotes, as_of).select(F.col("symbol").alias("__sym"), F.col("price").alias("__live"))
    opened = positions.where(F.col("status") == 1)
    joined = opened.join(live, opened["name"] == live["__sym"], "left")
    buy = round_half_up("buy_price", 5)
    profit, percent, is_profit = _pnl(buy, F.col("__live"), F.col("quantity"))
    return joined.select(
        "id", "name", "status", buy.alias("buy_price"), F.col("__live").alias("sell_price"), "quantity",
        profit.alias("profit"), percent.alias("profit_percent"), is_profit.alias("is_profit"),
        minute_text(seconds_to_ts("buy_timestamp")).alias("buy_time"),
        F.lit(None).cast("string").alias("sell_time"))


def position_report(positions: DataFrame, clean_quotes: DataFrame, as_of) -> DataFrame:
    """Every closed position realised and every open one at the live quote."""
    return realized_pnl(positions).unionByName(unrealized_pnl(positions, clean_quotes, as_of))


def cash_balance(balances: DataFrame) -> Column:
    """Free USDT of a balance set rounded to 2 places, as a scalar sub-query."""
    usdt = balances.where(F.col("asset") == F.lit("USDT")).agg(F.max("free").alias("f"))
    return usdt.select(round_half_up("f", 2)).scalar()


def history_summary(transactions: DataFrame, balances: DataFrame) -> DataFrame:
    """One dashboard row over the whole ledger.

    Break-even counts as failed here, unlike ``is_profit`` in the report.
    """
    both = F.col("buy_price").isNotNull() & F.col("sell_price").isNotNull()
    agg = transactions.agg(
        F.sum(F.when(both, (F.col("sell_price") - F.col("buy_price")) * F.col("quantity"))).alias("p"),
        F.count_if(F.col("buy_price") < F.col("sell_price")).alias("successful"),
        F.count_if(F.col("buy_price") >= F.col("sell_price")).alias("failed"),
        F.count_if(F.col("status") == 1).alias("active"),
        F.count_if(F.col("status") == 0).alias("completed"),
    )
    return agg.select(
        F.coalesce(round_half_up("p", 2), F.lit(0.0)).alias("total_profit"),
        "successful", "failed", "active", "completed", cash_balance(balances).alias("balance"))


def live_summary(open_report: DataFrame, balances: DataFrame) -> DataFrame:
    """One dashboard row over open positions: summed profit, mean percent, balance."""
    agg = open_report.agg(F.sum("profit").alias("p"), F.avg("profit_percent").alias("m"),
                          F.count(F.lit(1)).alias("open_positions"))
    return agg.select(
        F.coalesce(round_half_up("p", 2), F.lit(0.0)).alias("total_profit"),
        F.coalesce(round_half_up("m", 2), F.lit(0.0)).alias("mean_profit_percent"),
        "open_positions", cash_balance(balances).alias("balance"))


def recent_exit_digest(positions: DataFrame, as_of, look_back_hours: float = 0.5) -> DataFrame:
    """Digest of exits with sell time in ``(as_of - look_back, as_of]``.

    One row with the exit count, one ``NAME : P %`` line per exit (by sell time,
    then id), the total profit and a colour; no row when there are no exits.
    """
    t = F.lit(as_of).cast("timestamp")
    lo = t - F.make_dt_interval(secs=F.lit(look_back_hours * 3600.0))
    realized = realized_pnl(positions, with_times=True)
    exits = realized.withColumn("__ts", F.col("sell_ts")).where((F.col("__ts") > lo) & (F.col("__ts") <= t))
    line = F.concat(F.coalesce("name", F.lit("null")), F.lit(" : "),
                    F.coalesce(F.format_string("%.2f", "profit_percent"), F.lit("null")), F.lit(" %"))
    agg = exits.agg(
        F.count(F.lit(1)).alias("exits"),
        F.array_sort(F.collect_list(F.struct(F.col("__ts"), F.col("id"), line.alias("line")))).alias("__l"),
        F.sum("profit").alias("__p"))
    total = F.coalesce(round_half_up("__p", 2), F.lit(0.0))
    return agg.where(F.col("exits") > 0).select(
        t.alias("as_of"), "exits", F.transform("__l", lambda s: s["line"]).alias("lines"),
        total.alias("total_profit"),
        F.when(total <= 0, F.lit("danger")).otherwise(F.lit("good")).alias("color"))


def positions_json(report: DataFrame) -> DataFrame:
    """One JSON object per position; nulls are written as JSON null."""
    return report.select("id", F.to_json(F.struct(*REPORT_COLUMNS), {"ignoreNullFields": "false"}).alias("json"))


def write_positions_json(records: DataFrame, out_dir: str) -> None:
    """Write the JSON records as JSON-lines text files, replacing the folder."""
    records.select("json").write.mode("overwrite").text(out_dir)


def filter_positions(positions: DataFrame, id=None, coin_id=None, status=None, symbol=None,
                     last_n_hours=None, as_of_s=None) -> DataFrame:
    """Positions narrowed by optional, ANDed filters; an absent filter keeps all."""
    cond = F.lit(True)
    if id is not None:
        cond = cond & (F.col("id") == F.lit(id))
    if coin_id is not None:
        cond = cond & (F.col("coin_id") == F.lit(coin_id))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if symbol is not None:
        cond = cond & (norm_token("name") == norm_token(F.lit(symbol)))
    if last_n_hours is not None:
        if as_of_s is None:
            raise ValueError("last_n_hours needs as_of_s")
        cond = cond & (F.col("sell_timestamp") > F.lit(as_of_s - last_n_hours * 3600)) & (
            F.col("sell_timestamp") <= F.lit(as_of_s))
    return positions.where(F.coalesce(cond, F.lit(False)))


def filter_coins(coins: DataFrame, id=None, name=None, status=None) -> DataFrame:
    """Coins narrowed by optional, ANDed filters on id, name and status."""
    cond = F.lit(True)
    if id is not None:
        cond = cond & (F.col("id") == F.lit(id))
    if name is not None:
        cond = cond & (norm_token("name") == norm_token(F.lit(name)))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return coins.where(F.coalesce(cond, F.lit(False)))


def _display_text(c: str, dtype: str) -> Column:
    """Text a reader sees: doubles in plain decimal notation without trailing zeros."""
    if dtype == "double":
        # The shortest round-trip text of the double, re-read as a decimal so that
        # exponents become plain digits.
        plain = F.col(c).cast("string").try_cast("decimal(38,18)").cast("string")
        plain = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        return F.coalesce(plain, F.col(c).cast("string"), F.lit(""))
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def filter_report(report: DataFrame, is_profit=None, status=None, text: dict | None = None) -> DataFrame:
    """The report narrowed by profit flag, status and per-column contains-text filters.

    A text filter matches when the column's displayed value (numbers as plain
    decimal text, null as empty) contains the text, ignoring case.
    """
    cond = F.lit(True)
    if is_profit is not None:
        cond = cond & (F.col("is_profit") == F.lit(is_profit))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    types = dict(report.dtypes)
    for column, needle in (text or {}).items():
        shown = _display_text(column, types[column])
        cond = cond & F.lower(shown).contains(str(needle).lower())
    return report.where(F.coalesce(cond, F.lit(False)))


def ranked_positions(report: DataFrame) -> DataFrame:
    """Dashboard rankings: open by percent, closed by sell time (pages of 20), per coin by id.

    ``open`` and ``closed`` rank the whole ledger in one ordering; they use
    ``global_rank`` (range-partitioned sort plus per-partition offsets), and the
    per-coin view uses ``rank_within``, so no single task holds the ledger or a
    whole coin's positions.
    """
    opened = global_rank(report.where(F.col("status") == 1),
                         [F.col("profit_percent").desc_nulls_last(), F.col("id").desc()]).select(
        F.lit("open").alias("view"), "id", "name", "rank",
        F.lit(None).cast("int").alias("page"), "profit_percent")
    closed = global_rank(report.where(F.col("status") == 0),
                         [F.col("sell_time").desc_nulls_last(), F.col("id").desc()]).select(
        F.lit("closed").alias("view"), "id", "name", "rank",
        F.ceil(F.col("rank") / 20).cast("int").alias("page"), "profit_percent")
    coin = rank_within(report, "name", [F.col("id").desc()]).select(
        F.lit("coin").alias("view"), "id", "name", "rank", F.lit(None).cast("int").alias("page"), "profit_percent")
    return opened.unionByName(closed).unionByName(coin).withColumn("rank", F.col("rank").cast("int"))


def position_detail(positions: DataFrame, candles: DataFrame, as_of, n: int = 240) -> DataFrame:
    """Chart series of each named position in long format (id, series, ts, value).

    ``price``: the symbol's last ``n`` fifteen-minute closes at or before
    ``as_of``; ``daily_mean``: their mean per UTC date at midnight; ``buy`` and
    ``sell``: one marker each (sell only when both its time and price exist).
    The bars are computed once per symbol and joined to the positions.
    """
    # Only the named symbols, and only candles of bars that start by as_of: the
    # time bound reaches the scan as a pushed filter.
    t = F.lit(as_of).cast("timestamp")
    names = positions.where(F.col("name").isNotNull()).select(F.col("name").alias("symbol")).distinct()
    recent = candles.where(F.col("open_time") < F.unix_millis(t) + F.lit(15 * 60_000)).join(
        names, "symbol", "left_semi")
    bars = resample_ohlcv(recent, "5m", "15m").where(F.col("ts") <= t)
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    last = bars.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).select(
        F.col("symbol").alias("name"), "ts", "close")
    named = positions.where(F.col("name").isNotNull())
    ids = named.select("id", "name")
    price = ids.join(last, "name").select("id", F.lit("price").alias("series"), "ts", F.col("close").alias("value"))
    daily = last.groupBy("name", F.to_date("ts").alias("d")).agg(F.avg("close").alias("value"))
    daily = ids.join(daily, "name").select(
        "id", F.lit("daily_mean").alias("series"), F.col("d").cast("timestamp").alias("ts"), "value")
    buy = named.select("id", F.lit("buy").alias("series"), seconds_to_ts("buy_timestamp").alias("ts"),
                       F.col("buy_price").alias("value"))
    sell = named.where(F.col("sell_timestamp").isNotNull() & F.col("sell_price").isNotNull()).select(
        "id", F.lit("sell").alias("series"), seconds_to_ts("sell_timestamp").alias("ts"),
        F.col("sell_price").alias("value"))
    return price.unionByName(daily).unionByName(buy).unionByName(sell)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)
# Defaults: as_of is the latest clean quote time, account 1.


def _r(x: str, k: int) -> str:
    return f"floor(({x}) * {10 ** k} + 0.5) / {10 ** k}"


def _minute(sec: str) -> str:
    return f"strftime(make_timestamp(({sec}) * 1000000), '%Y-%m-%d %H:%M')"


POSITIONS_CTE = CLEAN_QUOTES_CTE + f""",
as_of AS (SELECT max(ts) AS t FROM quotes_clean),
positions AS (
  SELECT t.id, t.coin_id, c.name, t.buy_price, t.sell_price, t.quantity, t.buy_timestamp, t.sell_timestamp,
         t.status
  FROM transactions t LEFT JOIN coins c ON c.id = t.coin_id
),
live AS (
  SELECT symbol, arg_max(price, ts) AS price FROM quotes_clean WHERE ts <= (SELECT t FROM as_of) GROUP BY symbol
),
realized AS (
  SELECT id, name, status, {_r('buy_price', 5)} AS buy_price, {_r('sell_price', 5)} AS sell_price, quantity,
    {_r(f"({_r('sell_price', 5)} - {_r('buy_price', 5)}) * quantity", 2)} AS profit,
    sell_timestamp
  FROM positions WHERE status = 0
),
realized_pnl AS (
  SELECT id, name, status, buy_price, sell_price, quantity, profit,
    CASE WHEN buy_price * quantity <> 0 THEN {_r('profit / (buy_price * quantity) * 100', 2)} END AS profit_percent,
    CAST(CASE WHEN profit IS NULL THEN NULL WHEN profit >= 0 THEN 1 ELSE 0 END AS INTEGER) AS is_profit,
    {_minute('p.buy_timestamp')} AS buy_time, {_minute('sell_timestamp')} AS sell_time
  FROM realized JOIN (SELECT id, buy_timestamp FROM positions) p USING (id)
),
opened AS (
  SELECT p.id, p.name, p.status, {_r('p.buy_price', 5)} AS buy_price, l.price AS sell_price, p.quantity,
    {_r(f"(l.price - {_r('p.buy_price', 5)}) * p.quantity", 2)} AS profit, p.buy_timestamp
  FROM positions p LEFT JOIN live l ON l.symbol = p.name WHERE p.status = 1
),
unrealized_pnl AS (
  SELECT id, name, status, buy_price, sell_price, quantity, profit,
    CASE WHEN buy_price * quantity <> 0 THEN {_r('profit / (buy_price * quantity) * 100', 2)} END AS profit_percent,
    CAST(CASE WHEN profit IS NULL THEN NULL WHEN profit >= 0 THEN 1 ELSE 0 END AS INTEGER) AS is_profit,
    {_minute('buy_timestamp')} AS buy_time, CAST(NULL AS VARCHAR) AS sell_time
  FROM opened
),
report AS (SELECT * FROM realized_pnl UNION ALL SELECT * FROM unrealized_pnl),
""" + BALANCES_CTE.lstrip() + """,
balance AS (
  SELECT max(free) AS free FROM balances_parsed WHERE snapshot_id = (
    SELECT arg_max(snapshot_id, (taken_at, snapshot_id)) FROM snapshots_utc
    WHERE account_id = 1 AND taken_at <= (SELECT t FROM as_of)) AND asset = 'USDT'
)"""

POSITIONS_WITH_COIN_SQL = "WITH " + POSITIONS_CTE + "\nSELECT * FROM positions"
REALIZED_PNL_SQL = "WITH " + POSITIONS_CTE + "\nSELECT * FROM realized_pnl"
UNREALIZED_PNL_SQL = "WITH " + POSITIONS_CTE + "\nSELECT * FROM unrealized_pnl"
POSITION_REPORT_SQL = "WITH " + POSITIONS_CTE + "\nSELECT * FROM report"

HISTORY_SUMMARY_SQL = "WITH " + POSITIONS_CTE + f"""
SELECT coalesce({_r('sum((sell_price - buy_price) * quantity)', 2)}, 0) AS total_profit,
  count(*) FILTER (WHERE buy_price < sell_price) AS successful,
  count(*) FILTER (WHERE buy_price >= sell_price) AS failed,
  count(*) FILTER (WHERE status = 1) AS active, count(*) FILTER (WHERE status = 0) AS completed,
  (SELECT {_r('free', 2)} FROM balance) AS balance
FROM transactions"""

LIVE_SUMMARY_SQL = "WITH " + POSITIONS_CTE + f"""
SELECT coalesce({_r('sum(profit)', 2)}, 0) AS total_profit,
  coalesce({_r('avg(profit_percent)', 2)}, 0) AS mean_profit_percent, count(*) AS open_positions,
  (SELECT {_r('free', 2)} FROM balance) AS balance
FROM unrealized_pnl"""

RECENT_EXIT_DIGEST_SQL = "WITH " + POSITIONS_CTE + """,
digest_at AS (SELECT make_timestamp(max(sell_timestamp) * 1000000) AS t FROM transactions),
exits AS (
  SELECT r.*, make_timestamp(r_ts.sell_timestamp * 1000000) AS sell_ts
  FROM realized_pnl r JOIN (SELECT id, sell_timestamp FROM positions) r_ts USING (id)
  WHERE make_timestamp(r_ts.sell_timestamp * 1000000) > (SELECT t FROM digest_at) - INTERVAL 30 minute
    AND make_timestamp(r_ts.sell_timestamp * 1000000) <= (SELECT t FROM digest_at)
)
SELECT (SELECT t FROM digest_at) AS as_of, count(*) AS exits,
  list(coalesce(name, 'null') || ' : ' || coalesce(printf('%.2f', profit_percent), 'null') || ' %'
       ORDER BY sell_ts, id) AS lines,
  """ + _r("coalesce(sum(profit), 0)", 2) + """ AS total_profit,
  CASE WHEN """ + _r("coalesce(sum(profit), 0)", 2) + """ <= 0 THEN 'danger' ELSE 'good' END AS color
FROM exits HAVING count(*) > 0"""

RANKED_POSITIONS_SQL = "WITH " + POSITIONS_CTE + """
SELECT 'open' AS view, id, name,
  CAST(row_number() OVER (ORDER BY profit_percent DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
  CAST(NULL AS INTEGER) AS page, profit_percent FROM report WHERE status = 1
UNION ALL
SELECT 'closed', id, name, rk, CAST(ceil(rk / 20) AS INTEGER), profit_percent FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY sell_time DESC NULLS LAST, id DESC) AS INTEGER) AS rk
  FROM report WHERE status = 0)
UNION ALL
SELECT 'coin', id, name, CAST(row_number() OVER (PARTITION BY name ORDER BY id DESC) AS INTEGER), NULL,
  profit_percent FROM report"""

FILTER_POSITIONS_SQL = POSITIONS_WITH_COIN_SQL
FILTER_COINS_SQL = "SELECT id, name, status FROM coins"
FILTER_REPORT_SQL = POSITION_REPORT_SQL

ASOF_PRICE_SQL = "WITH " + POSITIONS_CTE + """,
probes AS (SELECT id, name, make_timestamp(buy_timestamp * 1000000) AS buy_ts, buy_price FROM positions)
SELECT p.id, p.name, p.buy_ts, p.buy_price, q.ts AS quote_ts, q.price AS quote_price,
  CASE WHEN q.price <> 0 THEN p.buy_price / q.price - 1 END AS slippage
FROM probes p ASOF LEFT JOIN quotes_clean q ON p.name = q.symbol AND p.buy_ts >= q.ts"""

POSITION_DETAIL_SQL = "WITH " + POSITIONS_CTE + "," + DEDUP_CANDLES_CTE + """,
bars15 AS (
  SELECT symbol, epoch_ms(open_time // 900000 * 900000) AS ts,
    arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
    arg_max(close_time, open_time) FILTER (WHERE close_time IS NOT NULL) AS close_time,
    arg_max("ignore", open_time) FILTER (WHERE "ignore" IS NOT NULL) AS "ignore"
  FROM candles_dedup WHERE "interval" = '5m' GROUP BY ALL
),
last240 AS (
  SELECT symbol, ts, close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rk FROM bars15
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND close_time IS NOT NULL AND "ignore" IS NOT NULL AND ts <= (SELECT t FROM as_of)) WHERE rk <= 240
),
named AS (SELECT * FROM positions WHERE name IS NOT NULL)
SELECT n.id, 'price' AS series, l.ts, l.close AS value FROM named n JOIN last240 l ON l.symbol = n.name
UNION ALL
SELECT n.id, 'daily_mean', CAST(CAST(l.ts AS DATE) AS TIMESTAMP), avg(l.close)
FROM named n JOIN last240 l ON l.symbol = n.name GROUP BY n.id, CAST(l.ts AS DATE)
UNION ALL
SELECT id, 'buy', make_timestamp(buy_timestamp * 1000000), buy_price FROM named
UNION ALL
SELECT id, 'sell', make_timestamp(sell_timestamp * 1000000), sell_price FROM named
WHERE sell_timestamp IS NOT NULL AND sell_price IS NOT NULL"""
