"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from paystrata.plans import sql as batch
from paystrata.plans.sql import (
    BRONZE,
    FAILED_COUNT,
    NOTICES,
    RULES,
    SILVER,
    with_rule_flags,
)

LOADED_RECORDS = batch.LOADED_RECORDS

MERCHANT_MART = batch.MERCHANT_MART

MERCHANT_MART_OF_LANDING = batch.merchant_mart(batch.clean_rows(batch.ARRIVED_RECORDS))

EXACT_DAILY_METRICS = batch.day_totals("silver_txns")

FIRST_DELIVERIES = f"""
    SELECT {batch.PAYMENT_COLUMNS}, if(_dq_passed, 'silver', 'quarantine') AS destination,
        _quarantine_reason
    FROM {with_rule_flags(batch.deduplicate_by_id(BRONZE, "ASC"))}"""

RULE_FAILURES_BY_WINDOW = f"""
    SELECT window_start, rule_name, count(*) AS checked_rows,
        count(*) FILTER (NOT holds) AS failed_rows, 10 * failed_rows > checked_rows AS alert
    FROM (
        SELECT time_bucket(INTERVAL 6 HOURS, _ingest_timestamp) AS window_start,
            unnest({list(RULES)}) AS rule_name, unnest([{", ".join(RULES)}]) AS holds
        FROM {with_rule_flags(BRONZE)})
    GROUP BY 1, 2"""

FAILURE_ALERTS = f"""
    SELECT merchant_name, window_start, count(*) AS txn_count, {FAILED_COUNT} AS failed_count,
        (sum(amount_usd) FILTER (status = 'failed'))::DOUBLE AS failed_usd
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, txn_timestamp)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {SILVER})
    GROUP BY 1, 2 HAVING failed_count >= 2 AND 4 * failed_count >= txn_count"""

SETTLEMENTS = f"""
    SELECT s.transaction_id, txn_timestamp, amount_usd::DOUBLE AS amount_usd,
        coalesce(new_status, 'timed_out') AS outcome, changed_at AS settled_at
    FROM {SILVER} s LEFT JOIN (SELECT * FROM {NOTICES} WHERE new_status <> 'pending') n
        ON s.transaction_id = n.transaction_id
        AND changed_at BETWEEN txn_timestamp AND txn_timestamp + INTERVAL 72 HOURS
    WHERE status = 'pending'
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY changed_at, change_id) = 1"""

SESSIONS = f"""
    WITH gaps AS (
        SELECT *, txn_timestamp > INTERVAL 30 MINUTES
            + lag(txn_timestamp) OVER (PARTITION BY user_id ORDER BY txn_timestamp) AS opens
        FROM {SILVER}),
    numbered AS (
        SELECT *,
            count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY txn_timestamp) AS visit
        FROM gaps)
    SELECT user_id, min(txn_timestamp) AS session_start, max(txn_timestamp) AS session_end,
        count(*) AS txn_count, {FAILED_COUNT} AS failed_count, {batch.REVENUE}::DOUBLE AS completed_usd
    FROM numbered GROUP BY user_id, visit"""
