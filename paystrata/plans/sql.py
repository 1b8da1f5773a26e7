"""Expected outputs of the layer jobs, written as plain DuckDB SQL over the input tables.

These queries are not optimized for scale. Tests use them as an independent reference implementation.
"""

FIELDS = (
    "transaction_id, user_id, merchant_name, merchant_category, amount, currency, card_type, "
    "country, is_online, timestamp, status"
)
FIELD_LIST = FIELDS.split(", ")

RULES = {
    "dq_valid_amount": "amount_usd > 0",
    "dq_valid_amount_ceiling": "amount_usd < 50000",
    "dq_no_null_txn_id": "transaction_id IS NOT NULL",
    "dq_no_null_user": "user_id IS NOT NULL",
    "dq_valid_status": "status IN ('completed', 'pending', 'failed')",
    "dq_valid_timestamp": "txn_timestamp IS NOT NULL",
    "dq_valid_currency": "currency IN ('USD', 'EUR', 'GBP', 'CAD')",
}

DEFAULT_USD_RATE = (
    "CASE currency WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 WHEN 'CAD' THEN 0.74 END"
)
REVENUE = "coalesce(sum(amount_usd) FILTER (status = 'completed'), 0)"
FAILED_COUNT = "count(*) FILTER (status = 'failed')"

PAYMENT_COLUMNS = """
    transaction_id, user_id, merchant_name, merchant_category, amount::DOUBLE AS amount, currency,
    card_type, country, is_online, status, _ingest_timestamp, _source_file, txn_timestamp, txn_date,
    txn_hour, amount_usd::DOUBLE AS amount_usd"""


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide by a positive denominator, rounding half away from zero with integer arithmetic."""
    dividend = f"(({numerator})::DECIMAL(30,4) * 10000)::HUGEINT"
    divisor = f"nullif((({denominator})::DECIMAL(30,4) * 10000)::HUGEINT, 0)"
    unscaled = f"(2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor})"
    return f"(sign({dividend}) * ({unscaled}))::DOUBLE / {10**scale}"


def percent(numerator: str, denominator: str, scale: int) -> str:
    """Compute a percentage rounded to `scale` decimal places."""
    return ratio(f"100 * ({numerator})", denominator, scale)


def in_utc(table: str, *timestamp_columns: str) -> str:
    """Select a table with the given columns converted to timezone-naive UTC timestamps."""
    conversions = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_columns
    )
    return f"(SELECT * REPLACE ({conversions}) FROM {table})"


def number(expr: str) -> str:
    """Parse a string as a decimal amount, or NULL if it is invalid."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS DECIMAL(18,4)), NULL)"


def parse_timestamp(expr: str) -> str:
    """Parse a string as a timestamp, or NULL if it doesn't round-trip to the same string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}, {parsed}, NULL)"


def with_rule_flags(
    raw: str, undecided: str = "false", rate: str = DEFAULT_USD_RATE, **rules: str
) -> str:
    """Cast raw rows and add rule flags, a pass flag and a reason. `rules` override the defaults."""
    rules = RULES | rules
    flags = ", ".join(
        f"coalesce({rule}, {undecided}) AS {name}" for name, rule in rules.items()
    )
    failed_rules = ", ".join(f"if(NOT {name}, '{name}', NULL)" for name in RULES)
    online_text = r"lower(regexp_replace(is_online, '^\s+|\s+$', '', 'g'))"
    return f"""(
    WITH typed AS (
        SELECT * REPLACE (
            trim(merchant_name, ' ') AS merchant_name,
            lower(trim(merchant_category, ' ')) AS merchant_category,
            {number("amount")} AS amount,
            upper(trim(country, ' ')) AS country,
            CASE WHEN {online_text} IN ('true', 't', 'yes', 'y', '1') THEN true
                 WHEN {online_text} IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_online,
            lower(trim(status, ' ')) AS status),
            {parse_timestamp("timestamp")} AS txn_timestamp
        FROM {raw}),
    derived AS (
        SELECT *, txn_timestamp::DATE AS txn_date, hour(txn_timestamp)::INT AS txn_hour,
            coalesce(round(amount::DECIMAL(30,4) * {rate}, 2)::DECIMAL(30,4), amount) AS amount_usd
        FROM typed),
    checked AS (SELECT *, {flags} FROM derived)
    SELECT *, {" AND ".join(RULES)} AS _dq_passed,
        nullif(concat_ws(', ', {failed_rules}), '') AS _quarantine_reason
    FROM checked)"""


def deduplicate_by_id(
    raw: str, direction: str = "DESC", spared: str = "transaction_id IS NULL"
) -> str:
    """Keep the latest or earliest ingested row per id, plus all rows matching `spared`."""
    tie_breakers = ", ".join(f"{field} NULLS LAST" for field in FIELD_LIST)
    return f"""(
    SELECT * FROM {raw}
    QUALIFY {spared} OR 1 = row_number() OVER (PARTITION BY transaction_id
        ORDER BY _ingest_timestamp {direction}, _source_file {direction}, {tie_breakers}))"""


def clean_rows(raw: str) -> str:
    """Deduplicate and validate raw rows to produce silver rows."""
    return f"(SELECT * FROM {with_rule_flags(deduplicate_by_id(raw))} WHERE _dq_passed)"


def merchant_mart(payments: str) -> str:
    """Aggregate payments by merchant, category and date into the merchant mart."""
    return f"""
    SELECT merchant_name, merchant_category, txn_date, count(*) AS total_txn_count,
        count(*) FILTER (status = 'completed') AS completed_count,
        round(sum(amount_usd), 2)::DOUBLE AS total_amount_usd,
        {ratio("sum(amount_usd)", "count(*)", 2)} AS avg_amount_usd,
        round(max(amount_usd), 2)::DOUBLE AS max_amount_usd,
        count(DISTINCT user_id) AS unique_users,
        {percent("count(*) FILTER (is_online)", "count(*)", 1)} AS online_pct,
        {percent(FAILED_COUNT, "count(*)", 2)} AS failed_pct
    FROM {payments} GROUP BY 1, 2, 3"""


def day_totals(payments: str) -> str:
    """Aggregate payments into daily metrics."""
    return f"""
    SELECT txn_date, round({REVENUE}, 2)::DOUBLE AS daily_revenue_usd,
        count(*) AS total_transactions, count(DISTINCT user_id) AS active_users,
        {ratio("sum(amount_usd)", "count(*)", 2)} AS avg_txn_value,
        {percent(FAILED_COUNT, "count(*)", 2)} AS failed_txn_rate_pct,
        {percent("count(*) FILTER (is_online)", "count(*)", 1)} AS online_share_pct
    FROM {payments} GROUP BY 1"""


def kpi_mart(payments: str, tie_break: str = ", merchant_category NULLS LAST") -> str:
    """Build the KPI mart: daily metrics joined to each day's top category by spend."""
    return f"""
    WITH payments AS (SELECT * FROM {payments}),
    leaders AS (
        SELECT txn_date, merchant_category AS top_category FROM payments GROUP BY 1, 2
        QUALIFY rank() OVER (PARTITION BY txn_date ORDER BY sum(amount_usd) DESC {tie_break}) = 1)
    SELECT * FROM ({day_totals("payments")}) JOIN leaders USING (txn_date)"""


def load_records(fields: list[str], header_filter: str) -> str:
    """Load landing files whose header matches `header_filter`, mapping `fields` by name."""
    projection = ", ".join(
        f"nullif(cells[list_position(header, '{f}')], '') AS {f}" for f in fields
    )
    return f"SELECT {projection}, file_path AS _source_file FROM {RECORDS} WHERE {header_filter}"


def with_final_status(notice_filter: str = "true", payments: str | None = None) -> str:
    """Add `final_status` and `change_id` to silver from the latest notice matching the filter."""
    return f"""(
    SELECT s.*, coalesce(n.new_status, s.status) AS final_status, n.change_id
    FROM {payments or SILVER} s LEFT JOIN (
        SELECT * FROM {NOTICES} WHERE {notice_filter}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC)
    ) n USING (transaction_id))"""


def merge_batches(*batches: str) -> str:
    """Return silver after cleaning each raw batch independently and upserting it."""
    unions = (
        f"UNION ALL BY NAME SELECT *, true AS incoming FROM {clean_rows(b)}"
        for b in batches
    )
    return f"""(
    SELECT * FROM (SELECT *, false AS incoming FROM {SILVER} {" ".join(unions)})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingest_timestamp DESC, incoming))"""


def managed_table_counts(run_no: int, table_format: str, arrival_filter: str) -> str:
    """Count rows in the five managed tables after a run over files matching `arrival_filter`."""
    return f"""(
    WITH bronze AS MATERIALIZED (
        SELECT * FROM {LOADED_AT_ONCE}
        WHERE _source_file IN (SELECT _source_file FROM {ARRIVED_RECORDS} WHERE {arrival_filter})),
    kept AS MATERIALIZED {with_rule_flags(deduplicate_by_id("bronze"))},
    silver AS (SELECT * FROM kept WHERE _dq_passed)
    SELECT {run_no} AS run_no, table_name, '{table_format}' AS stored_format, row_count,
        row_count AS folder_rows
    FROM (
        SELECT 'bronze_transactions' AS table_name, count(*) AS row_count FROM bronze
        UNION ALL SELECT 'silver_transactions', count(*) FROM silver
        UNION ALL SELECT 'silver_quarantine', count(*) FROM kept WHERE NOT _dq_passed
        UNION ALL SELECT 'gold_merchant_agg', count(*) FROM ({merchant_mart("silver")})
        UNION ALL SELECT 'gold_daily_kpis', count(DISTINCT txn_date) FROM silver))"""


BRONZE = in_utc("bronze_txns", "_ingest_timestamp")
SILVER = in_utc("silver_txns", "_ingest_timestamp", "txn_timestamp")
LINES = in_utc("landing_lines", "landed_at")

NOTICES = f"""(
    SELECT * REPLACE (lower(trim(new_status, ' ')) AS new_status)
    FROM {in_utc("status_changes", "changed_at", "received_at")}
    WHERE lower(trim(new_status, ' ')) IN ('completed', 'pending', 'failed', 'voided'))"""

IS_DATA_FILE = (
    "(ends_with(file_path, '.csv') AND NOT regexp_matches(file_path, '(^|/)[_.]'))"
)
HAS_SENDER_HEADER = f"list_sort(header) = {sorted(FIELD_LIST)}"

SPLIT_LINES = rf"""(
    WITH split AS (
        SELECT *, regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"[^,]*|".*|[^,]*)', 1) AS parts
        FROM landing_lines WHERE {IS_DATA_FILE}),
    unquoted AS (
        SELECT *, list_transform(parts, lambda part: if(regexp_full_match(part, '".*"'),
            regexp_replace(part[2:-2], '\\(["\\])', '\1', 'g'), part)) AS cells
        FROM split)
    SELECT *, first_value(cells) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
    FROM unquoted WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no))"""

RECORDS = f"(SELECT * FROM {SPLIT_LINES} WHERE NOT is_header AND trim(line, ' ') <> '')"

EXPORTED_BATCHES = f"""
    SELECT 'batch_' || coalesce(strftime({parse_timestamp("timestamp")}, '%Y-%m-%d'), 'undated') AS batch,
        {", ".join(f"nullif({field}, '') AS {field}" for field in FIELD_LIST)}
    FROM bronze_txns"""

LOADED_RECORDS = load_records(FIELD_LIST, HAS_SENDER_HEADER)

RECORDS_WITH_TERMINALS = load_records(
    [*FIELD_LIST, "terminal_id"], "'transaction_id' IN header"
)

ARRIVED_RECORDS = f"""(
    SELECT * FROM ({LOADED_RECORDS}) JOIN (
        SELECT file_path AS _source_file, max(landed_at) AS _ingest_timestamp
        FROM {LINES} GROUP BY 1) USING (_source_file))"""

RECORDS_BY_LOAD = f"""
    SELECT {FIELDS}, _source_file, CASE WHEN _ingest_timestamp < '2025-05-05' THEN 1
        WHEN _ingest_timestamp < '2025-05-09' THEN 2 ELSE 3 END AS load_no
    FROM {ARRIVED_RECORDS}"""

LATEST_WRITES = f"""
    WITH placed AS (
        SELECT len(list_filter([6, 11, 16, 21, 26],
            lambda d: _ingest_timestamp >= make_date(2025, 4, d))) AS span
        FROM {BRONZE})
    SELECT version, 'append' AS operation,
        (SELECT count(*) FROM placed WHERE span = version) AS rows_written,
        (SELECT count(*) FROM placed WHERE span <= version) AS table_rows
    FROM range(2, 6) versions(version)
    UNION ALL
    SELECT 6, 'overwrite', count(*), count(*) FROM (SELECT DISTINCT * FROM bronze_txns)"""

CONFORMED_ROWS = f"SELECT {PAYMENT_COLUMNS} FROM {with_rule_flags(BRONZE)}"

CLEAN_PAYMENTS = f"SELECT {PAYMENT_COLUMNS} FROM {clean_rows(BRONZE)}"

QUARANTINED_PAYMENTS = f"""
    SELECT {PAYMENT_COLUMNS}, {", ".join(RULES)}, _dq_passed, _quarantine_reason
    FROM {with_rule_flags(deduplicate_by_id(BRONZE))} WHERE NOT _dq_passed"""

QUARANTINED_WITH_PLAIN_NULLS = f"""
    SELECT {PAYMENT_COLUMNS}, {", ".join(RULES)}, _dq_passed, _quarantine_reason
    FROM {with_rule_flags(deduplicate_by_id(BRONZE, spared="false"), undecided="NULL")} WHERE NOT _dq_passed"""

_MERGED = merge_batches(BRONZE)

MERGED_PAYMENTS = f"SELECT {PAYMENT_COLUMNS} FROM {_MERGED}"

REFRESHED_MERCHANT_MART = f"""
    WITH merged AS MATERIALIZED {_MERGED},
    touched AS (
        SELECT txn_date FROM merged WHERE incoming
        UNION
        SELECT s.txn_date FROM silver_txns s JOIN merged USING (transaction_id) WHERE incoming)
    SELECT *, txn_date IN (SELECT * FROM touched) AS refreshed FROM ({merchant_mart("merged")})"""

_REPAIRED = rf"""(
    SELECT * REPLACE (
        upper(trim(currency, ' ')) AS currency,
        regexp_replace(if(starts_with(amount, '$'), amount[2:], amount),
            '^([0-9]+),([0-9][0-9]?)$', '\1.\2') AS amount,
        if(timestamp LIKE '____-__-__T__:__:__Z', timestamp[:10] || ' ' || timestamp[12:19],
            timestamp) AS timestamp)
    FROM {deduplicate_by_id(BRONZE)}
    WHERE transaction_id IS NOT NULL
        AND transaction_id NOT IN (SELECT transaction_id FROM {clean_rows(BRONZE)}))"""

REPLAY_OUTCOMES = f"""
    SELECT transaction_id, currency, amount_usd::DOUBLE AS amount_usd, txn_timestamp,
        _dq_passed AS released, _quarantine_reason AS remaining_reason
    FROM {with_rule_flags(_REPAIRED)}"""

PAYMENTS_AFTER_NOTICES = f"""
    SELECT transaction_id, txn_date, amount_usd::DOUBLE AS amount_usd, final_status AS status,
        change_id
    FROM {with_final_status()} WHERE final_status <> 'voided'"""

STATUS_PERIODS = f"""
    WITH events AS (
        SELECT transaction_id, status, txn_timestamp AS valid_from FROM {SILVER}
        UNION ALL
        SELECT transaction_id, arg_max(new_status, change_id), changed_at
        FROM {NOTICES} JOIN {SILVER} USING (transaction_id)
        WHERE changed_at > txn_timestamp GROUP BY 1, 3),
    changes AS (
        SELECT * FROM events QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY transaction_id ORDER BY valid_from))
    SELECT transaction_id, (row_number() OVER payment)::INT AS version, status, valid_from,
        lead(valid_from) OVER payment AS valid_to
    FROM changes WINDOW payment AS (PARTITION BY transaction_id ORDER BY valid_from)"""

PENDING_BALANCE = f"""
    WITH waits AS (
        SELECT valid_from::DATE AS first_day, valid_to::DATE AS last_day, amount_usd
        FROM ({STATUS_PERIODS}) periods JOIN silver_txns USING (transaction_id)
        WHERE periods.status = 'pending'),
    days AS (
        SELECT unnest(generate_series(
            min(first_day), max(greatest(first_day, last_day)), INTERVAL 1 DAY))::DATE AS day
        FROM waits)
    SELECT day, count(*) FILTER (first_day = day) AS opened,
        count(*) FILTER (last_day = day) AS closed, count(*) FILTER (is_open) AS pending_count,
        round(sum(if(is_open, amount_usd, 0)), 2)::DOUBLE AS pending_usd
    FROM (SELECT *, first_day <= day AND coalesce(last_day > day, true) AS is_open FROM days, waits)
    GROUP BY 1"""

RESTATED_KPIS = f"""
    WITH days AS (
        SELECT txn_date, count(*) AS old_transactions, {FAILED_COUNT} AS old_failed,
            round({REVENUE}, 2) AS old_revenue,
            count(*) FILTER (final_status <> 'voided') AS new_transactions,
            count(*) FILTER (final_status = 'failed') AS new_failed,
            round(sum(if(final_status = 'completed', amount_usd, 0)), 2) AS new_revenue
        FROM {with_final_status()} GROUP BY 1)
    SELECT txn_date, old_transactions, new_transactions, old_revenue::DOUBLE AS old_revenue_usd,
        new_revenue::DOUBLE AS new_revenue_usd,
        (new_revenue - old_revenue)::DOUBLE AS revenue_change_usd,
        {percent("old_failed", "old_transactions", 2)} AS old_failed_pct,
        {percent("new_failed", "new_transactions", 2)} AS new_failed_pct
    FROM days"""

PENDING_BY_AGE = f"""
    SELECT merchant_name,
        CASE WHEN txn_date >= '2025-03-29' THEN '1-3' WHEN txn_date >= '2025-03-25' THEN '4-7'
             WHEN txn_date >= '2025-03-02' THEN '8-30' ELSE '31+' END AS age_band,
        count(*) AS pending_count, round(sum(amount_usd), 2)::DOUBLE AS pending_usd,
        min(txn_timestamp) AS oldest_txn_timestamp
    FROM {with_final_status("greatest(changed_at, received_at) < '2025-04-01'")}
    WHERE final_status = 'pending' AND txn_timestamp < '2025-04-01' GROUP BY 1, 2"""

MERCHANT_MART = merchant_mart("silver_txns")

KPI_MART = kpi_mart("silver_txns")

KPI_MART_WITH_TIES = kpi_mart("silver_txns", tie_break="")

CATEGORY_RANKS = """
    SELECT txn_date, merchant_category, sum(amount_usd)::DOUBLE AS spend_usd,
        (rank() OVER (PARTITION BY txn_date ORDER BY sum(amount_usd) DESC))::INT AS spend_rank
    FROM silver_txns GROUP BY 1, 2"""

TOP_MERCHANTS = """
    SELECT (row_number() OVER (ORDER BY sum(spend) DESC, merchant_name NULLS LAST))::INT
            AS merchant_rank,
        merchant_name, sum(spend)::DOUBLE AS total_usd, sum(payments)::BIGINT AS total_txns
    FROM (
        SELECT merchant_name, round(sum(amount_usd), 2) AS spend, count(*) AS payments
        FROM silver_txns GROUP BY merchant_name, merchant_category, txn_date)
    GROUP BY merchant_name QUALIFY merchant_rank <= 10"""

BUSINESS_REPORT = f"""
    WITH days AS ({day_totals("silver_txns")}),
    period AS (
        SELECT sum(daily_revenue_usd::DECIMAL(30,2))::DOUBLE AS total_revenue_usd,
            sum(total_transactions)::BIGINT AS total_transactions,
            {ratio("sum(failed_txn_rate_pct::DECIMAL(5,2))", "count(*)", 2)}
                AS avg_failure_rate_pct,
            first(txn_date ORDER BY daily_revenue_usd DESC, txn_date) AS peak_date,
            max(daily_revenue_usd) AS peak_revenue_usd
        FROM days)
    SELECT merchant_rank, merchant_name, total_usd, total_txns AS txns, period.*
    FROM ({TOP_MERCHANTS}), period WHERE merchant_rank <= 5"""

LOADED_AT_ONCE = (
    f"(SELECT *, TIMESTAMP '2025-06-01' AS _ingest_timestamp FROM ({LOADED_RECORDS}))"
)

KPI_MART_OF_LANDING = kpi_mart(clean_rows(LOADED_AT_ONCE))

TABLES_AFTER_RESTART = f"""
    WITH bronze AS MATERIALIZED {LOADED_AT_ONCE},
    kept AS MATERIALIZED {with_rule_flags(deduplicate_by_id("bronze"))},
    silver AS (SELECT * FROM kept WHERE _dq_passed)
    SELECT 'bronze' AS table_name, count(*) AS row_count, 1 AS written_by_run FROM bronze
    UNION ALL SELECT 'silver', count(*), 1 FROM silver
    UNION ALL SELECT 'quarantine', count(*), 1 FROM kept WHERE NOT _dq_passed
    UNION ALL SELECT 'gold_merchant_daily', count(*), 2 FROM ({merchant_mart("silver")})
    UNION ALL SELECT 'gold_daily_kpis', count(DISTINCT txn_date), 2 FROM silver"""

MANAGED_TABLES_BY_RUN = f"""
    {managed_table_counts(1, "parquet", "_ingest_timestamp < '2025-05-06'")}
    UNION ALL {managed_table_counts(2, "orc", "true")}"""

_UPDATE_NO = "(_ingest_timestamp >= '2025-04-03')::INT + (_ingest_timestamp >= '2025-04-16')::INT"
_UPDATED = merge_batches(
    *(f"(SELECT * FROM {BRONZE} WHERE {_UPDATE_NO} = {n})" for n in range(3))
)

KPI_MART_AFTER_UPDATES = kpi_mart(f"""(
    SELECT * REPLACE (final_status AS status) FROM {with_final_status(payments=_UPDATED)}
    WHERE final_status <> 'voided')""")

ENABLED_RULES = f"""(
    SELECT *, field_name IN {FIELD_LIST} AND CASE
        WHEN kind = 'not_null' THEN true
        WHEN kind = 'one_of' THEN allowed IS NOT NULL
        WHEN kind IN ('max_length', 'greater_than', 'less_than') THEN threshold IS NOT NULL
        ELSE false END AS usable
    FROM dq_rules WHERE enabled)"""

TEXT_VIOLATES_RULE = f"""(text IS NULL OR CASE kind
    WHEN 'not_null' THEN true
    WHEN 'one_of' THEN list_contains(allowed, text)
    WHEN 'max_length' THEN length(text) <= threshold
    WHEN 'greater_than' THEN {number("text")} > threshold
    WHEN 'less_than' THEN {number("text")} < threshold END IS NOT TRUE)"""

_HAS_RATE = "currency = 'USD' OR own_rate IS NOT NULL"

PAYMENTS_UNDER_CUSTOM_POLICY = f"""
    WITH rates AS (
        SELECT currency, last(usd_rate ORDER BY rate_date, published_at, usd_rate) AS own_rate
        FROM fx_rates WHERE currency <> 'USD' AND usd_rate > 0 GROUP BY 1),
    kept AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no
        FROM {deduplicate_by_id(BRONZE)} LEFT JOIN rates USING (currency)),
    extras AS (
        SELECT row_no, string_agg(rule_name, ', ' ORDER BY rule_name) AS broken
        FROM (SELECT row_no, unnest({FIELD_LIST}) AS field_name, unnest([{FIELDS}]) AS text
            FROM kept)
        JOIN {ENABLED_RULES} USING (field_name) WHERE usable AND {TEXT_VIOLATES_RULE} GROUP BY 1)
    SELECT transaction_id, _source_file, txn_date, amount::DOUBLE AS amount, currency,
        amount_usd::DOUBLE AS amount_usd,
        if(_dq_passed AND broken IS NULL, 'silver', 'quarantine') AS destination,
        nullif(concat_ws(', ', _quarantine_reason, broken), '') AS _quarantine_reason
    FROM {with_rule_flags("kept", rate="own_rate", dq_valid_currency=_HAS_RATE)}
    LEFT JOIN extras USING (row_no)"""

RETRACTED_PAYMENTS = f"""
    WITH faulty AS (
        SELECT _source_file FROM {with_rule_flags(BRONZE)} GROUP BY 1
        HAVING count(*) FILTER (_dq_passed) < 0.8 * count(*)),
    remaining AS (SELECT * FROM {BRONZE} ANTI JOIN faulty USING (_source_file))
    SELECT transaction_id, was._source_file AS old_file,
        if(was._dq_passed, 'silver', 'quarantine') AS old_destination,
        becomes._source_file AS new_file,
        CASE becomes._dq_passed WHEN true THEN 'silver' WHEN false THEN 'quarantine'
             ELSE 'removed' END AS new_destination,
        becomes.amount_usd::DOUBLE AS amount_usd
    FROM {with_rule_flags(deduplicate_by_id(BRONZE))} was
    LEFT JOIN {with_rule_flags(deduplicate_by_id("remaining"))} becomes USING (transaction_id)
    WHERE transaction_id IS NOT NULL AND was._source_file IN (SELECT * FROM faulty)"""
