"""Maintain streaming aggregates in warehouse tables.

Spark keeps the running aggregates in its state store and emits the complete new values of each
group updated by a micro-batch. Upserting these rows is idempotent, so retrying a batch produces the
same table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.functions.measures import failure_count, is_failed, sum_if
from paystrata.functions.times import utc_date
from paystrata.operators.merge import replace_rows
from paystrata.operators.ranking import first_per_group
from paystrata.operators.reuse import cached
from paystrata.plans.cleaning import flag_rows
from paystrata.plans.gold import daily_kpi_aggregates
from paystrata.plans.policy import DEFAULT_POLICY, Policy
from paystrata.sources.warehouse import Warehouse
from paystrata.streaming.batches import MicroBatch, start_job

DAILY_METRICS = "live_daily_metrics"
RULE_MONITOR = "dq_monitor"
FAILURE_ALERTS = "failure_alerts"
WINDOW_DATE = "window_date"


def track_daily_metrics(
    warehouse: Warehouse, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily KPIs. Active users are an HLL estimate (about 1% error); the rest are exact."""
    approx_users = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("user_id"), 14))
    daily_kpis = silver.groupBy("txn_date").agg(*daily_kpi_aggregates(approx_users))
    return _start_aggregate_sink(
        warehouse, DAILY_METRICS, daily_kpis, ["txn_date"], every
    )


def monitor_rules(
    warehouse: Warehouse,
    bronze: DataFrame,
    every: str | None = None,
    max_failed_pct: int = 10,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Count failures per rule and six-hour ingest window, alerting above `max_failed_pct`."""
    rule_stats = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(~F.col(rule.flag)).alias("failed_rows"),
        )
        for rule in policy.rules
    ]
    window_stats = (
        flag_rows(bronze, policy)
        .groupBy(F.window("_ingest_timestamp", "6 hours"))
        .agg(F.array(*rule_stats).alias("lines"))
        .select(F.col("window.start").alias("window_start"), F.inline("lines"))
        .withColumn(
            "alert", F.col("failed_rows") * 100 > F.col("checked_rows") * max_failed_pct
        )
    )
    return _start_aggregate_sink(
        warehouse, RULE_MONITOR, window_stats, ["window_start", "rule_name"], every
    )


def watch_failures(
    warehouse: Warehouse,
    silver: DataFrame,
    every: str | None = None,
    min_failures: int = 2,
    min_failed_pct: int = 25,
) -> StreamingQuery:
    """Maintain an alert per merchant and one-hour sliding window while both thresholds are met.

    The table is partitioned by day, and a batch rewrites only the partitions with updated windows.
    """
    failed_count = F.col("failed_count")
    window_stats = (
        silver.groupBy(
            "merchant_name", F.window("txn_timestamp", "60 minutes", "15 minutes")
        )
        .agg(
            F.count("*").alias("txn_count"),
            failure_count().alias("failed_count"),
            sum_if(is_failed(), "amount_usd").alias("failed_usd"),
        )
        # Failure counts never decrease, so a window below the minimum has no alert to retract.
        .filter(failed_count >= min_failures)
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
        .withColumn(WINDOW_DATE, utc_date("window_start"))
    )
    alerts_table = warehouse.table(FAILURE_ALERTS).create(
        dict(window_stats.dtypes), WINDOW_DATE
    )
    should_alert = failed_count * 100 >= F.col("txn_count") * min_failed_pct

    def update_alerts(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates_df:
            keys_df = updates_df.select("merchant_name", "window_start", WINDOW_DATE)
            replace_rows(alerts_table, keys_df, updates_df.filter(should_alert))

    return start_job(
        warehouse, FAILURE_ALERTS, window_stats, update_alerts, every, large_state=True
    )


def _start_aggregate_sink(
    warehouse: Warehouse,
    name: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Intended for aggregates with few rows per day."""
    table = warehouse.table(name).create(dict(aggregated_df.dtypes))

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = batch.rows.withColumn("is_stale", F.lit(False))
        combined_df = updates_df.union(table.read().withColumn("is_stale", F.lit(True)))
        table.overwrite(
            first_per_group(combined_df, keys, ["is_stale"]).drop("is_stale")
        )

    return start_job(warehouse, name, aggregated_df, upsert_batch, every)
