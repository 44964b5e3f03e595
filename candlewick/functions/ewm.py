"""Exponentially weighted means with built-in window functions only.

Spark has no EWM aggregate.  With ``d = 1 - alpha`` the adjusted mean at row t is

    sum(d^(t-s) * x[s]) / sum(d^(t-s))      over earlier-or-equal rows s with x[s] not null

and the recursive (unadjusted) mean with ``y[1] = x[1]`` is
``alpha * sum(d^(t-s) * x[s]) + d^t * x[1]``.

A single running sum of ``x * d^-s`` overflows after a few thousand rows, so the
sums restart in blocks of ``B`` rows, where ``d^B`` is below 1e-17: inside a
block the running sum of ``x * d^-j`` stays below about 1e17 times the data, and
the final sums of all earlier blocks are carried in with weight ``d^(j+1)``, each
older block decayed by another ``d^B``.  That matters where recent values are all
zero: ratios of two means then still follow from the older ones.
Everything is a window over ``(key, block)`` or ``key`` ordered by time, so no
Python runs on executors.

Rows per key are the hourly bars of one symbol: their number is bounded by the
time span covered, not by the data volume, so a key-partitioned window holds at
scale.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NEGLIGIBLE = 1e-17


def block_rows(alpha: float) -> int:
    """Rows per block so that a block-old weight is below 1e-17."""
    d = 1.0 - alpha
    if d <= 0.0:
        return 1
    return max(1, math.ceil(math.log(_NEGLIGIBLE) / math.log(d)))


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def _windows(key, order):
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return keys, orders


def _carried(ends: str, before, decay: float, blocks):
    """Sum of the first ``blocks`` blocks' final sums, decayed to the end of the last; ``ends`` is null but on last rows."""
    done = F.slice(F.collect_list(ends).over(before), F.lit(1), F.greatest(blocks, F.lit(0)).cast("int"))
    return F.aggregate(done, F.lit(0.0), lambda total, end: total * decay + end)


def add_ewm(df: DataFrame, value: str, out: str, *, alpha: float, key="symbol", order="ts",
            min_periods: int = 0, adjust: bool = True, skip_nulls: bool = False) -> DataFrame:
    """Add column ``out``: the EWM of ``value`` per ``key`` in ``order``.

    ``skip_nulls`` counts only non-null rows as steps (null rows neither decay
    the weights nor count); otherwise weights decay by row distance across null
    rows.  The value is null until ``min_periods`` non-null values were seen.
    ``adjust=False`` gives the recursive form, which expects non-null input.
    """
    keys, orders = _windows(key, order)
    x = F.col(value)
    w_run = Window.partitionBy(*keys).orderBy(*orders).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.count(x).over(w_run)
    tmp = f"__ewm_{out}"

    if alpha >= 1.0:
        result = F.last(x, ignorenulls=True).over(w_run)
        return df.withColumn(out, F.when(seen >= F.lit(max(min_periods, 1)), result))

    d = 1.0 - alpha
    B = block_rows(alpha)
    step = seen if skip_nulls else F.row_number().over(Window.partitionBy(*keys).orderBy(*orders))
    staged = (
        df.withColumn(f"{tmp}_r", step)
        .withColumn(f"{tmp}_n", seen)
        .withColumn(f"{tmp}_b", F.floor((F.col(f"{tmp}_r") - 1) / B))
        .withColumn(f"{tmp}_j", F.col(f"{tmp}_r") - 1 - F.col(f"{tmp}_b") * B)
    )
    j = F.col(f"{tmp}_j").cast("double")
    w_blk = (Window.partitionBy(*keys, f"{tmp}_b").orderBy(*orders)
             .rowsBetween(Window.unboundedPreceding, 0))
    decay_j = F.pow(F.lit(d), j)
    local_num = decay_j * F.coalesce(
        F.sum(F.when(x.isNotNull(), x * F.pow(F.lit(d), -j))).over(w_blk), F.lit(0.0))
    local_den = decay_j * F.coalesce(
        F.sum(F.when(x.isNotNull(), F.pow(F.lit(d), -j))).over(w_blk), F.lit(0.0))
    staged = staged.withColumn(f"{tmp}_ln", local_num).withColumn(f"{tmp}_ld", local_den)

    # The carry of a block is the final local sum of the previous full block.
    w_blk_all = Window.partitionBy(*keys, f"{tmp}_b").orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    w_before = Window.partitionBy(*keys).orderBy(*orders).rowsBetween(Window.unboundedPreceding, -1)
    is_block_end = (F.col(f"{tmp}_j") == F.lit(B - 1)) & (F.col(f"{tmp}_r") >= 1)
    if skip_nulls:  # null rows repeat the step of the row before
        is_block_end = is_block_end & x.isNotNull()
    end_num = F.last(F.col(f"{tmp}_ln")).over(w_blk_all)
    end_den = F.last(F.col(f"{tmp}_ld")).over(w_blk_all)
    staged = staged.withColumn(f"{tmp}_en", F.when(is_block_end, end_num)).withColumn(
        f"{tmp}_ed", F.when(is_block_end, end_den))
    # A block's last row belongs to the block, so its sum counts from the next block on.
    carry_w = F.pow(F.lit(d), j + 1.0)
    earlier = F.col(f"{tmp}_b")
    num = F.col(f"{tmp}_ln") + carry_w * _carried(f"{tmp}_en", w_before, d**B, earlier)
    den = F.col(f"{tmp}_ld") + carry_w * _carried(f"{tmp}_ed", w_before, d**B, earlier)

    ready = F.col(f"{tmp}_n") >= F.lit(max(min_periods, 1))
    if adjust:
        result = F.try_divide(num, den)
    else:
        first = F.first(x, ignorenulls=True).over(w_run)
        t = F.col(f"{tmp}_r").cast("double")
        result = F.lit(alpha) * num + F.pow(F.lit(d), t) * first
    out_df = staged.withColumn(out, F.when(ready & F.col(f"{tmp}_r").isNotNull(), result))
    return out_df.drop(*[c for c in out_df.columns if c.startswith(tmp)])



def sum_columns(out: str) -> list[str]:
    """Columns from which the mean ``out`` goes on: weighted sum of values, sum of weights, values seen."""
    return [f"{out}_num", f"{out}_den", f"{out}_seen"]


def add_ewms(df: DataFrame, specs, key="symbol", order="ts", resume: bool = False) -> DataFrame:
    """Several EWMs in one pass, sharing row numbers, blocks and window specs.

    ``specs`` is a list of ``(value, out, alpha, min_periods, adjust)``.  Steps
    are rows (weights decay by row distance), which equals the non-null-step
    form when a value's nulls all come before its first value, as in the
    feature table.  One block length serves all specs: long enough for the
    slowest decay, short enough that the fastest ``d^-B`` stays finite.  Because
    every expression uses the same few window specs, Spark evaluates them in a
    handful of window operators instead of several per mean.

    With ``resume`` the means go on from rows processed before.  Those come first in each
    key and hold their ``sum_columns``, which are null on new rows; all rows return with
    these columns filled, ready for the next call.  Only for ``adjust=True``.
    """
    if resume and not all(adjust for *_, adjust in specs):
        raise ValueError("only adjusted means can be resumed")
    keys, orders = _windows(key, order)
    decays = [1.0 - a for _, _, a, _, _ in specs if a < 1.0]
    if len(decays) != len(specs):
        raise ValueError("add_ewms needs alpha < 1")
    B = max(block_rows(1.0 - d) for d in decays)
    if B * math.log(1.0 / min(decays)) > 690:
        raise ValueError("decays too far apart for one block length")
    tmp = "__ewms"
    w_all = Window.partitionBy(*keys).orderBy(*orders)
    w_run = w_all.rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn(f"{tmp}_r", F.row_number().over(w_all))
    staged = staged.withColumn(f"{tmp}_b", F.floor((F.col(f"{tmp}_r") - 1) / B)).withColumn(
        f"{tmp}_j", (F.col(f"{tmp}_r") - 1 - F.col(f"{tmp}_b") * B).cast("double"))
    j = F.col(f"{tmp}_j")
    w_blk = Window.partitionBy(*keys, f"{tmp}_b").orderBy(*orders).rowsBetween(Window.unboundedPreceding, 0)
    w_blk_all = Window.partitionBy(*keys, f"{tmp}_b").orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    w_before = w_all.rowsBetween(Window.unboundedPreceding, -1)
    is_end = F.col(f"{tmp}_j") == F.lit(float(B - 1))
    new = F.col(sum_columns(specs[0][1])[0]).isNull() if resume else F.lit(True)
    first = {f"{tmp}_new": F.count(F.when(new, 1)).over(w_run)} if resume else {}
    for i, (value, out, alpha, _, _) in enumerate(specs):
        d, x, p = 1.0 - alpha, F.when(new, F.col(value)) if resume else F.col(value), f"{tmp}{i}"
        if resume:
            first |= {f"{tmp}_{c}": F.coalesce(F.last(c, ignorenulls=True).over(w_run), F.lit(0)) for c in sum_columns(out)}
        first[f"{p}_ln"] = F.pow(F.lit(d), j) * F.coalesce(
            F.sum(F.when(x.isNotNull(), x * F.pow(F.lit(d), -j))).over(w_blk), F.lit(0.0))
        first[f"{p}_ld"] = F.pow(F.lit(d), j) * F.coalesce(
            F.sum(F.when(x.isNotNull(), F.pow(F.lit(d), -j))).over(w_blk), F.lit(0.0))
        first[f"{p}_n"] = F.count(x).over(w_run)
        first[f"{p}_x1"] = F.first(x, ignorenulls=True).over(w_run)
    staged = staged.withColumns(first)
    ends = {}
    for i, _ in enumerate(specs):
        p = f"{tmp}{i}"
        ends[f"{p}_en"] = F.when(is_end, F.last(f"{p}_ln").over(w_blk_all))
        ends[f"{p}_ed"] = F.when(is_end, F.last(f"{p}_ld").over(w_blk_all))
    staged = staged.withColumns(ends)
    outs = {}
    for i, (value, out, alpha, min_periods, adjust) in enumerate(specs):
        d, p = 1.0 - alpha, f"{tmp}{i}"
        w = F.pow(F.lit(d), j + 1.0)
        num = F.col(f"{p}_ln") + w * _carried(f"{p}_en", w_before, d**B, F.col(f"{tmp}_b"))
        den = F.col(f"{p}_ld") + w * _carried(f"{p}_ed", w_before, d**B, F.col(f"{tmp}_b"))
        seen = F.col(f"{p}_n")
        if resume:
            faded = F.pow(F.lit(d), F.col(f"{tmp}_new").cast("double"))
            sums = sum_columns(out)
            num, den, seen = num + faded * F.col(f"{tmp}_{sums[0]}"), den + faded * F.col(f"{tmp}_{sums[1]}"), seen + F.col(f"{tmp}_{sums[2]}")
            outs |= dict(zip(sums, (num, den, seen)))
        if adjust:
            result = F.try_divide(num, den)
        else:
            result = F.lit(alpha) * num + F.pow(F.lit(d), F.col(f"{tmp}_r").cast("double")) * F.col(f"{p}_x1")
        outs[out] = F.when(seen >= F.lit(max(min_periods, 1)), result)
    staged = staged.withColumns(outs)
    return staged.drop(*[c for c in staged.columns if c.startswith(tmp)])
