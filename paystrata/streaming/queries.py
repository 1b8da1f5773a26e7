"""Entry points that run the streaming jobs on a directory of input tables.

Each replays its input in several batches, restarts the job for every batch, and returns the job's
output table from a scratch warehouse.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.functions.exact import cast_decimals_to_double
from paystrata.operators.joins import lookup_side
from paystrata.operators.rules import REASON_COLUMN
from paystrata.plans.gold import MERCHANT_DAY_KEY, UPDATED_AT_COLUMN
from paystrata.plans.silver import union_silver_and_quarantine
from paystrata.plans.tables import BRONZE, MERCHANT_MART
from paystrata.schemas import PAYMENT_COLUMNS, SENDER_FIELDS
from paystrata.sources.archive import get_file_arrival_times, restore_files
from paystrata.sources.folders import new_scratch_path
from paystrata.sources.inputs import read_input
from paystrata.sources.replay import (
    NUM_REPLAY_BATCHES,
    StreamReplay,
    run_replay,
    assign_replay_batches,
)
from paystrata.sources.warehouse import Warehouse, create_scratch_warehouse
from paystrata.streaming import aggregates, ingest, merchants, sessions, settlement
from paystrata.streaming.routing import route_first_deliveries

# Silver columns used by every job. A replay includes only the columns its job needs.
_OUTCOME_COLUMNS = ("status", "amount_usd")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landing files from a watched directory and return the bronze table.

    The result matches a full batch load, without the need to schedule one.
    """
    warehouse = create_scratch_warehouse(spark)
    lines = read_input(spark, data_dir, "landing_lines")
    _replay_landing_files(
        lines,
        _build_arrival_schedule(lines),
        partial(ingest.stream_into_bronze, warehouse),
    )
    return warehouse.table(BRONZE).read().select(*SENDER_FIELDS, "_source_file")


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landing files through every layer and return the merchant mart.

    A later delivery fully replaces an earlier one in all five tables.
    """
    warehouse = create_scratch_warehouse(spark)
    lines = read_input(spark, data_dir, "landing_lines")
    arrivals = _build_arrival_schedule(lines)
    _replay_landing_files(
        lines, arrivals, partial(ingest.stream_into_marts, warehouse, arrivals=arrivals)
    )
    return _read_result_table(warehouse, MERCHANT_MART).drop(UPDATED_AT_COLUMN)


def stream_silver_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of silver and quarantine, containing each payment's first delivery.

    Both tables are append-only, so downstream consumers never have to handle retractions.
    """
    warehouse = _run_streaming_job(
        route_first_deliveries, _build_bronze_replay(spark, data_dir)
    )
    return cast_decimals_to_double(
        union_silver_and_quarantine(warehouse).select(
            *PAYMENT_COLUMNS, "destination", REASON_COLUMN
        )
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming daily KPIs, with approximate active user counts.

    The state is one small row per day, which makes this cheap enough for a live dashboard.
    """
    payments = _build_silver_replay(spark, data_dir, "txn_date", "user_id", "is_online")
    return _read_result_table(
        _run_streaming_job(aggregates.track_daily_metrics, payments),
        aggregates.DAILY_METRICS,
    )


def stream_merchant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming merchant mart, with exact metrics.

    Each batch is merged into the affected groups without rereading earlier payments.
    """
    payments = _build_silver_replay(
        spark, data_dir, *MERCHANT_DAY_KEY, "user_id", "is_online"
    )
    warehouse = _run_streaming_job(merchants.track_merchant_mart, payments)
    return _read_result_table(warehouse, merchants.LIVE_MERCHANT_MART).drop(
        UPDATED_AT_COLUMN, merchants.PARTIAL_AGGREGATES
    )


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and alerts per data quality rule and six-hour ingest window.

    A rule alerts as soon as more than 10% of a window's rows fail it, so bad loads surface early.
    """
    warehouse = _run_streaming_job(
        aggregates.monitor_rules, _build_bronze_replay(spark, data_dir)
    )
    return _read_result_table(warehouse, aggregates.RULE_MONITOR)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a merchant had many failed payments.

    These suggest a merchant outage. An alert is retracted if late payments bring the failure rate
    below the threshold.
    """
    payments = _build_silver_replay(spark, data_dir, "merchant_name", "txn_timestamp")
    warehouse = _run_streaming_job(aggregates.watch_failures, payments)
    return _read_result_table(warehouse, aggregates.FAILURE_ALERTS).drop(
        aggregates.WINDOW_DATE
    )


def stream_pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending payment's settlement outcome, or that it didn't settle within three days.

    A status change is matched whether it arrives before its payment or long after.
    """
    payments = _build_silver_replay(
        spark, data_dir, "transaction_id", "txn_timestamp", "txn_date"
    )
    status_changes = StreamReplay(
        read_input(spark, data_dir, "status_changes"), "received_at"
    )
    warehouse = _run_streaming_job(
        settlement.track_settlements, payments, status_changes
    )
    return _read_result_table(warehouse, settlement.SETTLEMENTS).drop("txn_date")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's spending sessions, using a 30-minute inactivity gap.

    A session represents one shopping trip. A late payment may merge two sessions.
    """
    payments = _build_silver_replay(spark, data_dir, "user_id", "txn_timestamp")
    warehouse = _run_streaming_job(sessions.track_sessions, payments)
    return _read_result_table(warehouse, sessions.SESSIONS).drop(
        sessions.PARTITION_COLUMN
    )


def _build_bronze_replay(spark: SparkSession, data_dir: str) -> StreamReplay:
    return StreamReplay(read_input(spark, data_dir, "bronze_txns"), "_ingest_timestamp")


def _build_silver_replay(
    spark: SparkSession, data_dir: str, *columns: str
) -> StreamReplay:
    silver = read_input(spark, data_dir, "silver_txns")
    return StreamReplay(
        silver.select(*columns, *_OUTCOME_COLUMNS, "_ingest_timestamp"),
        "_ingest_timestamp",
    )


def _run_streaming_job(
    job: Callable[..., StreamingQuery], *replays: StreamReplay
) -> Warehouse:
    warehouse = create_scratch_warehouse(replays[0].stream.sparkSession)
    run_replay(partial(job, warehouse), *replays)
    return warehouse


def _build_arrival_schedule(lines: DataFrame) -> DataFrame:
    return lookup_side(
        assign_replay_batches(get_file_arrival_times(lines), "arrived_at")
    )


def _replay_landing_files(
    lines: DataFrame, arrivals: DataFrame, start: Callable[[str], StreamingQuery]
) -> None:
    landing = new_scratch_path(lines.sparkSession, "landing")
    scheduled_lines = lines.join(arrivals, "file_path")
    for batch_index in range(NUM_REPLAY_BATCHES):
        restore_files(scheduled_lines.filter(F.col("wave") == batch_index), landing)
        start(landing).awaitTermination()


def _read_result_table(warehouse: Warehouse, name: str) -> DataFrame:
    return cast_decimals_to_double(warehouse.table(name).read())
