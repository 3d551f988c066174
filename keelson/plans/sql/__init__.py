"""Reference SQL (DuckDB dialect) that states independently what some jobs return.

Each file is named for what it computes and reads the landed tables as views named after them. Tests
run these statements over the same tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


# Statements that others embed as a subquery, by placeholder.
SHARED = {
    "{validity}": "retail_row_validity",
    "{payload}": "ledger_payload_fields",
    "{kept}": "kept_retail_orders",
    "{events}": "event_payloads",
}


def load(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    for placeholder, shared in SHARED.items():
        if placeholder in text:
            text = text.replace(placeholder, load(shared))
    return text


# Reference statement per job, by the job's query name.
REFERENCE = {
    "retail_quarantine": "rejected_retail_rows",
    "retail_dedup_first": "retail_duplicate_flags",
    "retail_load_audit": "retail_load_counts",
    "order_grain_duplicates": "repeated_status_keys",
    "invoice_amount_conflicts": "conflicting_invoice_amounts",
    "site_bad_coordinates": "invalid_site_coordinates",
    "order_attempt_rollup": "order_attempt_summary",
    "gate_funnel": "blocked_observations_by_gate",
    "downsampled_history": "evenly_spaced_history",
    "price_snapshot_history": "recent_quote_snapshots",
    "ledger_recent_page": "newest_ledger_page",
    "ledger_arbitrage_pnl": "row_arbitrage_profit",
    "ledger_extreme_trades": "extreme_live_trades",
    "binary_arbitrage": "two_outcome_arbitrage",
    "latest_route_alert": "current_route_alerts",
    "retail_dim_date": "order_calendar",
    "retail_dim_product": "first_seen_products",
    "retail_monthly_revenue": "monthly_category_revenue",
    "ledger_totals": "ledger_action_totals",
    "latency_percentiles": "recent_latency_percentiles",
    "ledger_pnl_summary": "account_settled_pnl",
    "collapsed_log": "collapsed_log_lines",
    "ledger_win_loss_profile": "live_closed_profile",
    "ledger_conviction_bins": "conviction_bin_performance",
    "ledger_entry_prices": "entry_price_by_outcome",
    "redemption_backlog": "unredeemed_value",
    "fill_slippage": "fill_slippage_by_side",
    "equity_curve": "settled_equity_curve",
    "ledger_first_vs_last": "first_and_last_trades",
    "ledger_exit_kpis": "exit_cut_kpis",
}


def reference_sql() -> dict[str, str]:
    return {query: load(name) for query, name in REFERENCE.items()}
