"""Trading jobs over the ledger, the market catalogue, order books and price ticks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import ledger as lg
from keelson.operators import markets as mk
from keelson.operators import ticks as tk
from keelson.session import run_folder
from keelson.sources.tables import read_table


def parsed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return lg.parse(read_table(spark, folder, "trade_ledger"))


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    return lg.pair_outcomes(parsed_ledger(spark, folder))


def docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_docs")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return mk.catalog(docs(spark, folder))


def clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return tk.clean_ticks(read_table(spark, folder, "price_ticks"))


def kept(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to a folder of its own and read back, for jobs that need it several times."""
    folder = os.path.join(run_folder(frame.sparkSession, job), "rows")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def kept_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ticks, parsed and freed of repeats once."""
    return kept(clean_ticks(spark, folder), "clean_ticks")


def outcomes(spark: SparkSession, folder: str, ticks: DataFrame | None = None) -> DataFrame:
    return tk.window_outcomes(clean_ticks(spark, folder) if ticks is None else ticks, catalog(spark, folder))


# ---------------------------------------------------------------- ledger


def ledger_parse(spark, folder):
    return parsed_ledger(spark, folder).select(*lg.PARSE_COLUMNS)


def ledger_recent_page(spark, folder, limit: int = 50, offset: int = 0, action: str | None = None):
    return lg.recent_page(parsed_ledger(spark, folder), limit, offset, action)


def ledger_totals(spark, folder):
    return lg.totals(parsed_ledger(spark, folder))


def ledger_arbitrage_pnl(spark, folder):
    return lg.arbitrage_pnl(read_table(spark, folder, "trade_ledger"))


def ledger_resolved_pnl(spark, folder):
    return lg.resolved_pnl(parsed_ledger(spark, folder), mk.resolutions(docs(spark, folder)))


def ledger_pnl_summary(spark, folder):
    return lg.pnl_summary(parsed_ledger(spark, folder))


def ledger_recent_buys(spark, folder, as_of=None):
    return lg.recent_buys(parsed_ledger(spark, folder), as_of)


def ledger_pair_outcomes(spark, folder):
    return pairs(spark, folder)


def ledger_price_buckets(spark, folder):
    return lg.price_buckets(pairs(spark, folder))


def ledger_calibration_edge(spark, folder, settle_only: bool = False):
    return lg.calibration_edge(pairs(spark, folder), settle_only)


def ledger_entry_timing(spark, folder):
    return lg.entry_timing(pairs(spark, folder))


def ledger_bucket_kelly(spark, folder):
    return lg.bucket_kelly(pairs(spark, folder))


def ledger_kelly_by_outcome(spark, folder):
    return lg.kelly_by_outcome(pairs(spark, folder))


def ledger_threshold_sweep(spark, folder):
    return lg.threshold_sweep(pairs(spark, folder))


def ledger_cohorts(spark, folder):
    return lg.cohorts(pairs(spark, folder))


def ledger_recommendations(spark, folder):
    return lg.recommendations(pairs(spark, folder))


def _write_sections(spark: SparkSession, sections: dict[str, DataFrame], job: str, out_dir: str | None) -> DataFrame:
    """Write each section as its own Parquet table and return (section, rows, path)."""
    out_dir = out_dir or run_folder(spark, job)
    rows = []
    for name, df in sections.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows bigint, path string")


def ledger_threshold_study(spark, folder, out_dir: str | None = None):
    """The whole study: pairs are computed once and checkpointed, then every analysis reads them."""
    from keelson.session import work_root

    work_root(spark)
    p = pairs(spark, folder).checkpoint(eager=True)
    sections = {
        "pairs": p,
        "price_buckets": lg.price_buckets(p),
        "calibration_edge": lg.calibration_edge(p),
        "calibration_edge_settled": lg.calibration_edge(p, settle_only=True),
        "entry_timing": lg.entry_timing(p),
        "bucket_kelly": lg.bucket_kelly(p),
        "kelly_by_outcome": lg.kelly_by_outcome(p),
        "threshold_sweep": lg.threshold_sweep(p),
        "cohorts": lg.cohorts(p),
        "recommendations": lg.recommendations(p),
    }
    return _write_sections(spark, sections, "threshold_study", out_dir)


def ledger_win_loss_profile(spark, folder):
    return lg.win_loss_profile(parsed_ledger(spark, folder))


def ledger_conviction_bins(spark, folder):
    return lg.conviction_bins(parsed_ledger(spark, folder))


def ledger_entry_prices(spark, folder):
    return lg.entry_prices(parsed_ledger(spark, folder))


def ledger_drag_bins(spark, folder):
    return lg.drag_bins(parsed_ledger(spark, folder))


def ledger_first_vs_last(spark, folder):
    return lg.first_vs_last(parsed_ledger(spark, folder))


def ledger_extreme_trades(spark, folder):
    return lg.extreme_trades(parsed_ledger(spark, folder))


def ledger_market_rollup(spark, folder):
    return lg.market_rollup(parsed_ledger(spark, folder))


def ledger_exit_kpis(spark, folder):
    return lg.exit_kpis(parsed_ledger(spark, folder))


def ledger_exit_audit(spark, folder):
    return lg.exit_audit(parsed_ledger(spark, folder), outcomes(spark, folder))


def ledger_trade_report(spark, folder, out_dir: str | None = None):
    """The whole live-trade report, each section written as its own table."""
    from keelson.session import work_root

    work_root(spark)
    parsed = parsed_ledger(spark, folder).checkpoint(eager=True)
    sections = {
        "win_loss_profile": lg.win_loss_profile(parsed),
        "conviction_bins": lg.conviction_bins(parsed),
        "entry_prices": lg.entry_prices(parsed),
        "drag_bins": lg.drag_bins(parsed),
        "first_vs_last": lg.first_vs_last(parsed),
        "extreme_trades": lg.extreme_trades(parsed),
        "market_rollup": lg.market_rollup(parsed),
        "exit_kpis": lg.exit_kpis(parsed),
    }
    return _write_sections(spark, sections, "trade_report", out_dir)


# ---------------------------------------------------------------- markets and books


def market_catalog(spark, folder, out_dir: str | None = None):
    """Build the catalogue and write it as a table; returns the written table."""
    out_dir = out_dir or run_folder(spark, "market_catalog")
    catalog(spark, folder).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def active_markets(spark, folder, as_of=None):
    return mk.active(catalog(spark, folder), as_of)


def market_resolutions(spark, folder):
    return mk.resolutions(docs(spark, folder))


def binary_arbitrage(spark, folder, as_of=None):
    return mk.binary_arbitrage(docs(spark, folder), as_of)


def multi_outcome_arbitrage(spark, folder):
    return mk.multi_outcome_arbitrage(docs(spark, folder)).select(*mk.MULTI_COLUMNS)


def ranked_opportunities(spark, folder):
    d = docs(spark, folder)
    return mk.rank_opportunities(mk.binary_arbitrage(d), mk.multi_outcome_arbitrage(d), d)


def top_of_book(spark, folder):
    return mk.top_of_book(read_table(spark, folder, "book_messages"))


def pair_quotes(spark, folder):
    return mk.pair_quotes(top_of_book(spark, folder), catalog(spark, folder))


# ---------------------------------------------------------------- ticks


def tick_momentum(spark, folder):
    return tk.momentum(clean_ticks(spark, folder))


def tick_acceleration(spark, folder):
    return tk.acceleration(clean_ticks(spark, folder))


def tick_volatility(spark, folder):
    return tk.volatility(clean_ticks(spark, folder))


def window_outcomes(spark, folder):
    return outcomes(spark, folder)
