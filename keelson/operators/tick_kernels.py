"""Vectorised trailing-window kernels for one (asset, time block) of ticks.

Spark evaluates a sliding time frame by re-aggregating every frame, which costs O(frame) per tick. Here
each block (its own ticks plus the halo of the lookback before it, see ``ticks.blocked``) arrives as one
Arrow batch; frame starts are found with a binary search over the sorted times and every frame sum is a
difference of cumulative sums, so a block costs O(n log n). Frames end at the current tick in (time, seq)
order, so ticks with the same time but a later ``seq`` are never inside.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions run in Python workers; ship them by value so workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

US = 1_000_000
#: Rows of a block: its own ticks, ticks of the lookback before it, what came before the block, and times to look at.
OWN, EARLIER, BEFORE, PROBE = range(4)


def opened(pdf: pd.DataFrame) -> pd.DataFrame:
    """The ticks of a block of ``ticks.blocked`` in order, with their 1-based position in the asset's whole series.

    ``_prev_price`` and ``_prev_us`` are those of the tick before the first one. They are needed only where the block's own
    ticks come first, as frames never reach back to the first tick of the lookback's copies."""
    kind = pdf["_kind"].to_numpy()
    ticks = pdf[kind <= EARLIER].sort_values(["_us", "seq"], kind="mergesort", ignore_index=True)
    own = ticks["_kind"].to_numpy() == OWN
    earlier = int((~own).sum())
    n, price, us = 0, np.nan, np.nan
    if len(ticks):
        n, price, us = pdf.loc[kind == BEFORE, ["_n", "price", "_us"]].iloc[0]
    if earlier or np.isnan(price):
        price = us = np.nan
    return ticks.assign(_prev_price=price, _prev_us=us, _idx=int(n) - earlier + 1 + np.arange(len(ticks)), _own=own)


def _steps(price: np.ndarray, us: np.ndarray, prev_price: np.ndarray, prev_us: np.ndarray):
    """Per-tick step from the previous tick: up flag, gap (s, NaN when not positive), log return, r^2/dt."""
    before = np.concatenate([[prev_price[0]], price[:-1]])
    before_us = np.concatenate([[prev_us[0]], us[:-1]]).astype("float64")
    dt = (us - before_us) / US
    up = (price > before).astype("float64")
    up[np.isnan(before)] = 0.0
    ok = dt > 0
    step_dt = np.where(ok, dt, np.nan)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(ok, np.log(price / before), np.nan)
        r2 = r * r / step_dt
    return up, step_dt, r, r2, ok.astype("float64"), before


def _csum(x: np.ndarray) -> np.ndarray:
    return np.cumsum(np.nan_to_num(x, nan=0.0))


def _frame_start(us: np.ndarray, lookback_s: float) -> np.ndarray:
    return np.searchsorted(us, us - int(lookback_s * US), side="left")


def momentum_block(pdf: pd.DataFrame, lookbacks: list[int]) -> pd.DataFrame:
    pdf = pdf.sort_values(["_us", "seq"], kind="mergesort")
    us = pdf["_us"].to_numpy("int64")
    price = pdf["price"].to_numpy("float64")
    up, _, _, _, _, before = _steps(price, us, pdf["_prev_price"].to_numpy("float64"),
                                    pdf["_prev_us"].to_numpy("float64"))
    cu = _csum(up)
    idx = pdf["_idx"].to_numpy("int64")
    n_all = np.arange(len(us))
    out = {"seq": pdf["seq"].to_numpy(), "us": us, "_own": pdf["_own"].to_numpy()}
    with np.errstate(divide="ignore", invalid="ignore"):
        pair = 0.65 * np.tanh(500 * (price / before - 1)) + 0.35 * ((price > before).astype("float64") - 0.5)
        for lb in lookbacks:
            j0 = _frame_start(us, lb)
            n = n_all - j0 + 1
            ups = cu - cu[j0]
            frame = 0.65 * np.tanh(500 * (price / price[j0] - 1)) + 0.35 * (ups / (n - 1) - 0.5)
            out[f"mom_{lb}"] = np.where(idx < 2, 0.0, np.where(n >= 2, frame, pair))
    res = pd.DataFrame(out)
    return res[res["_own"]].drop(columns="_own")


def volatility_block(pdf: pd.DataFrame, lookback_s: int, min_idx: int = 10, min_frame: int = 5,
                     min_steps: int = 3) -> pd.DataFrame:
    pdf = pdf.sort_values(["_us", "seq"], kind="mergesort")
    us = pdf["_us"].to_numpy("int64")
    price = pdf["price"].to_numpy("float64")
    _, dt, r, r2, has, _ = _steps(price, us, pdf["_prev_price"].to_numpy("float64"),
                                  pdf["_prev_us"].to_numpy("float64"))
    cdt, cr, cr2, ch = _csum(dt), _csum(r), _csum(r2), _csum(has)
    j0 = _frame_start(us, lookback_s)
    n = np.arange(len(us)) - j0 + 1
    big_t = cdt - cdt[j0]
    steps = ch - ch[j0]
    with np.errstate(divide="ignore", invalid="ignore"):
        m = (cr - cr[j0]) / big_t
        var = (cr2 - cr2[j0]) / big_t - m * m
        vol = np.sqrt(np.maximum(var, 1e-20))
    idx = pdf["_idx"].to_numpy("int64")
    vol = np.where((idx < min_idx) | (n < min_frame) | (steps < min_steps), 0.0, vol)
    res = pd.DataFrame({"seq": pdf["seq"].to_numpy(), "us": us, "vol": vol, "_own": pdf["_own"].to_numpy()})
    return res[res["_own"]].drop(columns="_own")


def acceleration_block(pdf: pd.DataFrame, half_s: int, min_ticks: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["_us", "seq"], kind="mergesort")
    us = pdf["_us"].to_numpy("int64")
    price = pdf["price"].to_numpy("float64")
    i = np.arange(len(us))
    j_recent = _frame_start(us, half_s)
    j_early = _frame_start(us, 2 * half_s)
    j_early_last = j_recent - 1
    n_recent = i - j_recent + 1
    n_early = j_early_last - j_early + 1
    safe_last = np.maximum(j_early_last, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        accel = np.tanh(1000 * ((price / price[j_recent] - 1) - (price[safe_last] / price[j_early] - 1)))
    idx = pdf["_idx"].to_numpy("int64")
    accel = np.where((idx < min_ticks) | (n_recent < 2) | (n_early < 2), 0.0, accel)
    res = pd.DataFrame({"seq": pdf["seq"].to_numpy(), "us": us, "accel": accel, "_own": pdf["_own"].to_numpy()})
    return res[res["_own"]].drop(columns="_own")


def drift_block(pdf: pd.DataFrame, windows: list[int], min_idx: int = 10, min_frame: int = 5,
                min_steps: int = 3) -> pd.DataFrame:
    """Drift inputs for the probe rows (feature observations) of one block: for each window W, the log
    return per second between the first and last tick in [t - W, t] and the realized volatility there."""
    ticks, probes = opened(pdf), pdf[pdf["_kind"] == PROBE]
    out = {"obs_id": probes["seq"].to_numpy("int64")}
    if len(probes) == 0:
        for w in windows:
            out[f"mu_{w}"], out[f"sigma_{w}"], out[f"n_{w}"] = [], [], []
        return pd.DataFrame(out)
    us = ticks["_us"].to_numpy("int64")
    price = ticks["price"].to_numpy("float64")
    pu = probes["_us"].to_numpy("int64")
    if len(ticks) == 0:
        for w in windows:
            out[f"mu_{w}"] = np.zeros(len(pu))
            out[f"sigma_{w}"] = np.zeros(len(pu))
            out[f"n_{w}"] = np.zeros(len(pu), dtype="int64")
        return pd.DataFrame(out)
    _, dt, r, r2, has, _ = _steps(price, us, ticks["_prev_price"].to_numpy("float64"),
                                  ticks["_prev_us"].to_numpy("float64"))
    cdt, cr, cr2, ch = _csum(dt), _csum(r), _csum(r2), _csum(has)
    idx = ticks["_idx"].to_numpy("int64")
    j1 = np.searchsorted(us, pu, side="right") - 1
    last_ok = j1 >= 0
    j1c = np.maximum(j1, 0)
    idx_upto = np.where(last_ok, idx[j1c], 0)
    for w in windows:
        j0 = np.searchsorted(us, pu - w * US, side="left")
        n = np.where(last_ok, j1 - j0 + 1, 0)
        j0c = np.minimum(j0, len(us) - 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            elapsed = (us[j1c] - us[j0c]) / US
            mu = np.where((n >= 2) & (elapsed > 0), np.log(price[j1c] / price[j0c]) / elapsed, 0.0)
            big_t = cdt[j1c] - cdt[j0c]
            m = (cr[j1c] - cr[j0c]) / big_t
            var = (cr2[j1c] - cr2[j0c]) / big_t - m * m
            sigma = np.sqrt(np.maximum(var, 1e-20))
        steps = np.where(n >= 1, ch[j1c] - ch[j0c], 0)
        sigma = np.where((idx_upto < min_idx) | (n < min_frame) | (steps < min_steps), 0.0, sigma)
        out[f"mu_{w}"], out[f"sigma_{w}"], out[f"n_{w}"] = mu, sigma, n.astype("int64")
    return pd.DataFrame(out)


def features_block(pdf: pd.DataFrame, lookbacks: list[int], vol_lookback: int, half_s: int,
                   min_ticks: int) -> pd.DataFrame:
    """Momentum for every lookback, acceleration and volatility of one block in a single pass."""
    mom = momentum_block(pdf, lookbacks)
    vol = volatility_block(pdf, vol_lookback)
    acc = acceleration_block(pdf, half_s, min_ticks)
    return mom.assign(accel=acc["accel"], vol=vol["vol"])  # all three have the ticks in the same order
