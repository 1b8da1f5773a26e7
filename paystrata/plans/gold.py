"""Build the two gold marts: daily spend per merchant and company-wide daily KPIs.

Revenue counts completed payments only. Spend, averages and the top category cover all statuses.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.exact import cents, percent, ratio
from paystrata.functions.measures import failure_count, is_completed, revenue, spend
from paystrata.functions.times import processing_time
from paystrata.operators.ranking import top_per_group
from paystrata.plans.tables import KPI_MART, MERCHANT_MART, SILVER
from paystrata.sources.warehouse import Tags, Warehouse, Commit

MERCHANT_DAY_KEY = ("merchant_name", "merchant_category", "txn_date")
UPDATED_AT_COLUMN = "_gold_updated_at"

_SILVER_VERSION_TAG = "silver_version"


def merchant_aggregates(payments: Column, users: Column) -> list[Column]:
    """Return the merchant mart's unrounded aggregates, given payment and user count expressions."""
    return [
        payments.alias("payments"),
        users.alias("users"),
        F.count_if(is_completed()).alias("completed"),
        F.count_if("is_online").alias("online"),
        failure_count().alias("failed"),
        spend().alias("spend"),
        F.max("amount_usd").alias("largest"),
    ]


def merchant_metrics() -> list[Column]:
    """Return the merchant mart's metrics, derived from the `merchant_aggregates` columns."""
    payment_count = F.col("payments")
    return [
        payment_count.alias("total_txn_count"),
        F.col("completed").alias("completed_count"),
        cents("spend").alias("total_amount_usd"),
        ratio(F.col("spend"), payment_count, 2).alias("avg_amount_usd"),
        cents("largest").alias("max_amount_usd"),
        F.col("users").alias("unique_users"),
        percent(F.col("online"), payment_count, 1).alias("online_pct"),
        percent(F.col("failed"), payment_count, 2).alias("failed_pct"),
    ]


def daily_kpi_aggregates(users: Column) -> list[Column]:
    """Return the KPI mart's aggregates, given a distinct user count expression."""
    payment_count = F.count("*")
    return [
        cents(revenue()).alias("daily_revenue_usd"),
        payment_count.alias("total_transactions"),
        users.alias("active_users"),
        ratio(spend(), payment_count, 2).alias("avg_txn_value"),
        percent(failure_count(), payment_count, 2).alias("failed_txn_rate_pct"),
        percent(F.count_if("is_online"), payment_count, 1).alias("online_share_pct"),
    ]


def merchant_daily(silver: DataFrame) -> DataFrame:
    """Aggregate counts, spend, users, online share and failure rate by merchant, category and day.

    Spark's distinct count first groups by user as well, which mitigates skew from hot merchants.
    """
    aggregates = merchant_aggregates(F.count("*"), F.count_distinct("user_id"))
    aggregated_df = _drop_null_dates(silver).groupBy(*MERCHANT_DAY_KEY).agg(*aggregates)
    return aggregated_df.select(*MERCHANT_DAY_KEY, *merchant_metrics())


def daily_totals(silver: DataFrame) -> DataFrame:
    """Compute daily revenue, volume, active users, mean payment, failure rate and online share."""
    return (
        _drop_null_dates(silver)
        .groupBy("txn_date")
        .agg(*daily_kpi_aggregates(F.count_distinct("user_id")))
    )


def rank_categories(silver: DataFrame) -> DataFrame:
    """Rank each day's categories by unrounded spend. Ties share a rank."""
    spend_window = Window.partitionBy("txn_date").orderBy(F.desc("spend_usd"))
    return _category_spend(silver).withColumn("spend_rank", F.rank().over(spend_window))


def top_categories(silver: DataFrame, *, keep_ties: bool = False) -> DataFrame:
    """Return each day's top category by spend, breaking ties by name unless `keep_ties` is set."""
    order_by = [F.desc("spend_usd")]
    if not keep_ties:
        order_by.append(F.asc_nulls_last("merchant_category"))
    spend_df = _category_spend(silver)
    top_categories_df = top_per_group(
        spend_df, ["txn_date"], order_by, 1, "place", keep_ties=keep_ties
    )
    return top_categories_df.selectExpr("txn_date", "merchant_category AS top_category")


def daily_kpis(silver: DataFrame, *, keep_ties: bool = False) -> DataFrame:
    """Join daily totals to the top category. With `keep_ties`, each tied category gets a row."""
    top_categories_df = top_categories(silver, keep_ties=keep_ties)
    return daily_totals(silver).join(top_categories_df, "txn_date", "left")


def with_update_time(mart_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the processing timestamp to a mart's rows."""
    return mart_df.withColumn(UPDATED_AT_COLUMN, processing_time(now))


def create_marts(warehouse: Warehouse) -> None:
    """Create each mart as an empty table if it does not exist."""
    empty_df = warehouse.table(SILVER).read(days=[])
    for name, transform in ((MERCHANT_MART, merchant_daily), (KPI_MART, daily_kpis)):
        if not warehouse.table(name).exists:
            warehouse.table(name).create(
                dict(with_update_time(transform(empty_df)).dtypes)
            )


def build_merchant_mart(
    warehouse: Warehouse,
    silver: DataFrame,
    now: datetime | None = None,
    tags: Tags | None = None,
) -> Commit:
    """Recompute and overwrite the merchant mart."""
    mart_df = with_update_time(merchant_daily(silver), now)
    return warehouse.table(MERCHANT_MART).overwrite(mart_df, tags=tags)


def build_kpi_mart(
    warehouse: Warehouse,
    silver: DataFrame,
    now: datetime | None = None,
    tags: Tags | None = None,
) -> Commit:
    """Recompute and overwrite the KPI mart."""
    mart_df = with_update_time(daily_kpis(silver), now)
    return warehouse.table(KPI_MART).overwrite(mart_df, tags=tags)


def refresh_merchant_mart(
    warehouse: Warehouse, now: datetime | None = None
) -> list[str]:
    """Recompute the days that changed in silver since the last refresh, and return those days.

    The first refresh computes all days and partitions the mart by date, so later refreshes only
    rewrite the affected partitions.
    """
    return _refresh_mart(warehouse, MERCHANT_MART, merchant_daily, now)


def refresh_kpi_mart(warehouse: Warehouse, now: datetime | None = None) -> list[str]:
    """Incrementally refresh the KPI mart. See `refresh_merchant_mart` for details."""
    return _refresh_mart(warehouse, KPI_MART, daily_kpis, now)


def refresh_marts(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Incrementally refresh both marts from the silver table."""
    refresh_merchant_mart(warehouse, now)
    refresh_kpi_mart(warehouse, now)


def _refresh_mart(
    warehouse: Warehouse,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    now: datetime | None,
) -> list[str]:
    silver = warehouse.table(SILVER)
    mart = warehouse.table(name)
    tags = {**mart.tags, _SILVER_VERSION_TAG: silver.current.version}
    if (last_processed_version := mart.tags.get(_SILVER_VERSION_TAG)) is None:
        return mart.overwrite(
            with_update_time(transform(silver.read()), now), "txn_date", tags
        ).days
    if changed_days := silver.days_changed_since(last_processed_version):
        mart.replace_days(
            changed_days,
            with_update_time(transform(silver.read(changed_days)), now),
            tags,
        )
    return changed_days


def _drop_null_dates(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("txn_date").isNotNull())


def _category_spend(silver: DataFrame) -> DataFrame:
    return (
        _drop_null_dates(silver)
        .groupBy("txn_date", "merchant_category")
        .agg(spend().alias("spend_usd"))
    )
