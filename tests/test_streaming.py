"""Streaming jobs include late-arriving rows and process each batch exactly once across failures."""

import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from paystrata import schemas
from paystrata.plans.drills import FaultInjectingWarehouse
from paystrata.plans.tables import BRONZE, KPI_MART, MERCHANT_MART, QUARANTINE, SILVER
from paystrata.sources.warehouse import Table
from paystrata.streaming import aggregates, ingest, queries, sessions, settlement
from paystrata.streaming.merchants import LIVE_MERCHANT_MART, track_merchant_mart
from paystrata.streaming.routing import route_first_deliveries
from paystrata.streaming.sql import EXACT_DAILY_METRICS
from tests.builders import (
    HEADER,
    at,
    delivery,
    make_df,
    write_landing_files,
    status_change,
    payment,
    record,
)
from tests.compare import connect_duckdb, sort_rows, collect_sorted_rows

NOON = "2025-03-03 12:00"
HISTORY = [(day, at(NOON, 86_400 * day)) for day in range(20)]


class InputStream:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, source_dir, columns):
        source_dir.mkdir()
        self._spark = spark
        self._path = str(source_dir)
        self._columns = columns
        self.stream = spark.readStream.schema(schemas.ddl(columns)).parquet(self._path)

    def add(self, *rows):
        make_df(self._spark, self._columns, rows).coalesce(1).write.parquet(
            self._path, mode="append"
        )


@pytest.fixture
def payments(spark, tmp_path):
    return InputStream(spark, tmp_path / "payments", schemas.SILVER)


@pytest.fixture
def run_twice(monkeypatch):
    """Fail a job between its write and checkpoint commit, then restart it to replay the batch."""

    def fail_after_write(table):
        if table.current.operation != "create":
            raise ConnectionError("lost after the write")

    def run(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "publish", fail_after_write)
            with pytest.raises(StreamingQueryException, match="lost after the write"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def days_read(monkeypatch):
    """Record the date partitions that jobs read, across all tables."""
    partitions, original_read = set(), Table.read

    def read_spy(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        partitions.update(re.findall(r"=(\d{4}-\d\d-\d\d)/", " ".join(df.inputFiles())))
        return df

    monkeypatch.setattr(Table, "read", read_spy)
    return partitions


def read_table_rows(warehouse, table_name, *columns):
    return collect_sorted_rows(warehouse.table(table_name).read().select(*columns))


@pytest.mark.parametrize("stop_at", [BRONZE, SILVER, KPI_MART])
def test_files_load_into_marts_exactly_once_after_failure(warehouse, tmp_path, stop_at):
    earlier_record = record("2", timestamp="2025-03-31 10:00:00")
    landing = write_landing_files(
        tmp_path / "in", {"a.csv": [HEADER, record("1"), earlier_record]}
    )
    ingest.stream_into_marts(warehouse, landing).awaitTermination()
    late_files = {
        "late/drop[1] 08:30.csv": [HEADER, record("2", amount="0"), record("3")]
    }
    write_landing_files(tmp_path / "in", late_files)
    with pytest.raises(StreamingQueryException, match="stopped while writing"):
        ingest.stream_into_marts(
            FaultInjectingWarehouse(warehouse, stop_at), landing
        ).awaitTermination()
    ingest.stream_into_marts(warehouse, landing).awaitTermination()

    assert warehouse.table(BRONZE).read().count() == 4
    assert read_table_rows(warehouse, SILVER, "transaction_id") == [("1",), ("3",)]
    assert read_table_rows(warehouse, QUARANTINE, "transaction_id") == [("2",)]
    assert read_table_rows(warehouse, MERCHANT_MART, "total_txn_count") == [(2,)]
    assert read_table_rows(warehouse, KPI_MART, "daily_revenue_usd") == [(20,)]


def test_running_stream_ingests_new_files(warehouse, tmp_path):
    landing = write_landing_files(
        tmp_path / "in", {f"{txn_id}.csv": [HEADER, record(txn_id)] for txn_id in "12"}
    )
    query = ingest.stream_into_bronze(
        warehouse, landing, every="0 seconds", files_per_batch=1
    )
    try:
        query.processAllAvailable()
        write_landing_files(tmp_path, {"3.csv": [HEADER, record("3")]})
        (tmp_path / "3.csv").rename(tmp_path / "in/3.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_table_rows(warehouse, BRONZE, "transaction_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert read_table_rows(warehouse, BRONZE, "load_no") == [(1,), (2,), (3,)]


def test_routing_recovers_from_failure_between_writes(spark, warehouse, tmp_path):
    source = InputStream(spark, tmp_path / "bronze", schemas.BRONZE)
    source.add(delivery("good"), delivery("bad", amount="-1"), delivery(None))
    failing_warehouse = FaultInjectingWarehouse(warehouse, QUARANTINE)
    with pytest.raises(StreamingQueryException, match="stopped while writing"):
        route_first_deliveries(failing_warehouse, source.stream).awaitTermination()
    later_ingest = {"_ingest_timestamp": at("2026-01-01")}
    source.add(
        delivery("good", amount="99", **later_ingest),
        delivery("bad", **later_ingest),
        delivery(None),
    )
    route_first_deliveries(warehouse, source.stream).awaitTermination()
    assert read_table_rows(warehouse, SILVER, "transaction_id", "amount") == [
        ("good", 10)
    ]
    assert read_table_rows(warehouse, QUARANTINE, "transaction_id") == [
        ("bad",),
        (None,),
        (None,),
    ]


def test_user_is_counted_once_across_batches(warehouse, payments, run_twice):
    for txn_id in "ab":
        payments.add(payment(txn_id, merchant_name=None))
        run_twice(lambda: track_merchant_mart(warehouse, payments.stream))
    assert read_table_rows(
        warehouse, LIVE_MERCHANT_MART, "total_txn_count", "unique_users"
    ) == [(2, 1)]


def test_alert_clears_when_late_payments_lower_failure_rate(warehouse, payments):
    def process_batch(*rows):
        payments.add(*rows)
        aggregates.watch_failures(warehouse, payments.stream).awaitTermination()
        return read_table_rows(warehouse, aggregates.FAILURE_ALERTS, "txn_count")

    failed_payments = [payment(txn_id, status="failed") for txn_id in "ab"]
    assert (
        process_batch(*failed_payments, payment("z", txn_timestamp=at("2026-01-01")))
        == [(2,)] * 4
    )
    assert process_batch(*map(payment, "cdefgh")) == [(8,)] * 4
    assert process_batch(payment("i")) == []


def test_payment_arriving_weeks_late_updates_txn_and_user_counts(warehouse, payments):
    for user_id in ("early", "late"):
        timestamps = (at(NOON), at("2025-04-20"))
        payments.add(
            *(payment(user_id, user_id=user_id, txn_timestamp=ts) for ts in timestamps)
        )
        track_merchant_mart(warehouse, payments.stream).awaitTermination()
    counts = read_table_rows(
        warehouse, LIVE_MERCHANT_MART, "total_txn_count", "unique_users"
    )
    assert counts == [(2, 2), (2, 2)]


def test_routing_does_not_read_existing_partitions(
    spark, warehouse, tmp_path, days_read
):
    source = InputStream(spark, tmp_path / "bronze", schemas.BRONZE)
    for txn_ids in ("ab", "bc"):
        source.add(*map(delivery, txn_ids))
        route_first_deliveries(warehouse, source.stream).awaitTermination()
    assert days_read == set()
    assert read_table_rows(warehouse, SILVER, "transaction_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_late_file_ingestion_reads_only_affected_partitions(
    warehouse, tmp_path, days_read
):
    history = [record(str(day), timestamp=f"{ts:%Y-%m-%d %T}") for day, ts in HISTORY]
    landing = write_landing_files(tmp_path / "in", {"a.csv": [HEADER, *history]})
    ingest.stream_into_marts(warehouse, landing).awaitTermination()
    days_read.clear()
    write_landing_files(tmp_path / "in", {"b.csv": [HEADER, record("4", amount="7")]})
    ingest.stream_into_marts(warehouse, landing).awaitTermination()
    assert days_read == {"2025-03-07", "2025-04-01"}
    assert len(read_table_rows(warehouse, SILVER, "transaction_id")) == len(HISTORY)


@pytest.mark.parametrize(
    "job, table",
    [
        (aggregates.watch_failures, aggregates.FAILURE_ALERTS),
        (sessions.track_sessions, sessions.SESSIONS),
    ],
)
def test_late_payment_reads_and_rewrites_only_its_partition(
    warehouse, payments, days_read, job, table
):
    payments.add(
        *(payment("p", status="failed", txn_timestamp=ts) for _, ts in HISTORY * 2)
    )
    job(warehouse, payments.stream).awaitTermination()
    previous_version = warehouse.table(table).current.version
    days_read.clear()
    payments.add(payment("late", txn_timestamp=at("2025-03-07 12:30")))
    job(warehouse, payments.stream).awaitTermination()
    assert days_read == {"2025-03-07"}
    assert warehouse.table(table).days_changed_since(previous_version) == ["2025-03-07"]
    assert max(read_table_rows(warehouse, table, "txn_count")) == (3,)


def test_settlement_updates_only_matching_payment_and_tolerates_sentinel_date(
    spark, warehouse, payments, tmp_path, days_read
):
    status_changes = InputStream(spark, tmp_path / "notices", schemas.STATUS_CHANGES)
    payments.add(
        *(payment(str(day), status="pending", txn_timestamp=ts) for day, ts in HISTORY)
    )
    settlement.track_settlements(
        warehouse, payments.stream, status_changes.stream
    ).awaitTermination()
    settlements_table = warehouse.table(settlement.SETTLEMENTS)
    previous_version = settlements_table.current.version
    status_changes.add(status_change(1, "4", "failed", at("2025-03-08")))
    status_changes.add(status_change(2, "unknown", "failed", at("9999-12-31")))
    settlement.track_settlements(
        warehouse, payments.stream, status_changes.stream
    ).awaitTermination()
    assert days_read == {f"2025-03-0{day}" for day in "5678"}
    assert settlements_table.days_changed_since(previous_version) == ["2025-03-07"]
    settled_df = settlements_table.read().dropna().select("transaction_id", "outcome")
    assert collect_sorted_rows(settled_df) == [("4", "failed")]


def test_late_payment_merges_two_sessions(warehouse, payments, run_twice):
    def process_batch(*timestamps):
        payments.add(*(payment(ts, txn_timestamp=at(ts)) for ts in timestamps))
        run_twice(lambda: sessions.track_sessions(warehouse, payments.stream))
        return read_table_rows(
            warehouse, sessions.SESSIONS, "session_start", "txn_count"
        )

    assert (
        len(
            process_batch("2025-03-03 23:40", "2025-03-04 00:40", "2025-03-04 01:10:01")
        )
        == 3
    )
    assert process_batch("2025-03-04 00:10") == [
        (datetime(2025, 3, 3, 23, 40), 3),
        (datetime(2025, 3, 4, 1, 10, 1), 1),
    ]


def test_late_payment_extends_multi_day_session(warehouse, payments):
    half_hourly_timestamps = [at(NOON, 1800 * step) for step in range(200)]
    for timestamps in (half_hourly_timestamps, [at(NOON, -1800)]):
        payments.add(*(payment(str(ts), txn_timestamp=ts) for ts in timestamps))
        sessions.track_sessions(warehouse, payments.stream).awaitTermination()
    assert read_table_rows(warehouse, sessions.SESSIONS, "txn_count") == [(201,)]


def test_status_changes_settle_payments_regardless_of_arrival_order(
    spark, warehouse, payments, tmp_path, run_twice
):
    status_changes = InputStream(spark, tmp_path / "notices", schemas.STATUS_CHANGES)

    def run_settlement():
        run_twice(
            lambda: settlement.track_settlements(
                warehouse, payments.stream, status_changes.stream
            )
        )
        return read_table_rows(
            warehouse, settlement.SETTLEMENTS, "transaction_id", "outcome"
        )

    payments.add(payment("first", status="pending"))
    status_changes.add(status_change(1, "second", "voided", at(NOON)))
    assert run_settlement() == [("first", "timed_out")]
    payments.add(payment("second", status="pending"))
    status_changes.add(status_change(2, "first", "failed", at(NOON, 72 * 3600)))
    assert run_settlement() == [("first", "failed"), ("second", "voided")]


def test_streaming_daily_metrics_are_exact_except_for_user_count(spark, data_dir):
    actual = collect_sorted_rows(queries.stream_daily_metrics(spark, data_dir))
    exact_rows = sort_rows(connect_duckdb(data_dir).sql(EXACT_DAILY_METRICS).fetchall())
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2), *row[4:])
        for row in exact_rows
    ]
    assert actual == expected
