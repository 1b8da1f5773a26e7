"""Warehouse table names shared across jobs."""

LANDING_FILES = "landing_files"
BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
MERCHANT_MART = "gold_merchant_daily"
KPI_MART = "gold_daily_kpis"

# Tables written by a full run, in dependency order.
LAYERS = (BRONZE, SILVER, QUARANTINE, MERCHANT_MART, KPI_MART)
