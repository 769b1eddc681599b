"""Refresh the dashboard from the stored marts, without touching any other layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.profiling import union_all
from vaultline.plans import reports
from vaultline.plans.pipeline import GOLD
from vaultline.storage import TableStore

DASHBOARD = "dashboard"
#: Tile: the mart it reads, its report, and the column whose total is reported.
TILES = {
    "kpi_summary": ("customer_360", reports.kpi_summary, "total_deposits"),
    "monthly_spend_by_channel": ("daily_transactions", reports.monthly_spend_by_channel, "spend"),
    "decline_rate_by_channel": ("daily_transactions", reports.decline_rate_by_channel, "transactions"),
    "loan_exposure": ("loan_portfolio_risk", reports.loan_exposure, "outstanding_balance"),
    "risk_by_segment": ("customer_360", reports.risk_by_segment, "customers"),
    "high_risk_watchlist": ("customer_360", reports.high_risk_watchlist, "loan_outstanding"),
}


def refresh_dashboard(store: TableStore) -> DataFrame:
    """Write every tile's rows as a table of the layer ``dashboard``; returns each tile's row count and total."""
    sizes = []
    for tile, (mart, report, measure) in TILES.items():
        store.replace(report(store.read(GOLD, mart)), DASHBOARD, tile)
        total = F.sum(measure).cast("decimal(38,2)").alias("total")
        sizes.append(store.read(DASHBOARD, tile).agg(F.count("*").alias("rows"), total).select(F.lit(tile).alias("tile"), "rows", "total"))
    return union_all(sizes)
