"""DuckDB reference queries that the tests use to verify the data quality checks."""

from paystrata.plans.sql import (
    BRONZE,
    ENABLED_RULES,
    FIELD_LIST,
    FIELDS,
    HAS_SENDER_HEADER,
    IS_DATA_FILE,
    LINES,
    LOADED_AT_ONCE,
    RECORDS,
    RULES,
    SPLIT_LINES,
    TEXT_VIOLATES_RULE,
    with_rule_flags,
    in_utc,
    deduplicate_by_id,
    percent,
)

BATCH_INVENTORY = f"""
    WITH marked AS (
        SELECT *, line_no > min(line_no) OVER (PARTITION BY file_path)
            AND trim(line, ' ') <> '' AND {IS_DATA_FILE} AS is_record
        FROM {LINES}),
    files AS (
        SELECT file_path, {IS_DATA_FILE} AS is_data, count(*) FILTER (is_record) AS file_records,
            max(landed_at) AS landed_at
        FROM marked GROUP BY 1)
    SELECT if(contains(file_path, '/'), split_part(file_path, '/', 1), NULL) AS batch,
        count(*) FILTER (is_data) AS csv_files, count(*) FILTER (NOT is_data) AS ignored_files,
        sum(file_records)::BIGINT AS records,
        count(*) FILTER (is_data AND file_records = 0) AS empty_files,
        max(landed_at) AS last_landed_at
    FROM files GROUP BY 1"""

HEADER_VERDICTS = f"""
    SELECT file_path,
        CASE WHEN header = {FIELD_LIST} THEN 'exact' WHEN {HAS_SENDER_HEADER} THEN 'reordered'
             ELSE 'mismatch' END AS verdict,
        coalesce(array_to_string(
            list_filter({FIELD_LIST}, lambda name: NOT list_contains(header, name)), ','), '')
            AS missing_fields,
        len(list_filter(header, lambda name: NOT list_contains({FIELD_LIST}, name)))::INT
            AS unknown_fields
    FROM {SPLIT_LINES} WHERE is_header"""

MALFORMED_RECORDS = rf"""
    SELECT file_path, line_no, line,
        if(regexp_full_match(parts[-1], '"([^"\\]|\\.)*\\?'), NULL, len(parts))::INT AS field_count,
        CASE WHEN field_count IS NULL THEN 'unclosed' WHEN field_count < 11 THEN 'short'
             ELSE 'long' END AS problem
    FROM {RECORDS} WHERE {HAS_SENDER_HEADER} AND field_count IS DISTINCT FROM 11"""

_FIELD_VALUES = f"""(
    SELECT _source_file, unnest({FIELD_LIST}) AS field_name, unnest([{FIELDS}]) AS text
    FROM bronze_txns)"""

FIELD_PROFILE = f"""
    WITH fields AS (
        SELECT field_name, CASE field_name
            WHEN 'transaction_id' THEN '(?i)[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}'
            WHEN 'amount' THEN '-?[0-9]+([.][0-9]+)?'
            WHEN 'timestamp' THEN replace('####-##-## ##:##:##', '#', '[0-9]') END AS shape
        FROM unnest({FIELD_LIST}) names(field_name))
    SELECT field_name, count(_source_file) AS total_rows,
        count(_source_file) - count(text) AS null_rows,
        count(*) FILTER (text <> trim(text, ' ')) AS padded_rows,
        count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length,
        if(shape IS NULL, NULL, count(*) FILTER (regexp_full_match(text, shape)))
            AS well_formed_rows
    FROM fields LEFT JOIN {_FIELD_VALUES} USING (field_name) GROUP BY field_name, shape"""

ROW_FLAGS = f"""
    SELECT transaction_id, _source_file, {", ".join(RULES)}, _dq_passed FROM {with_rule_flags(BRONZE)}"""

RULE_FAILURES = f"""
    WITH checked AS MATERIALIZED {with_rule_flags(BRONZE)},
    counted AS (
        SELECT rule_name,
            (SELECT count(*) FROM checked
                WHERE rule_name IN string_split(_quarantine_reason, ', ')) AS failed_rows,
            (SELECT count(*) FROM checked WHERE rule_name = _quarantine_reason) AS sole_failures
        FROM unnest({list(RULES)}) names(rule_name))
    SELECT *, {percent("failed_rows", "SELECT count(*) FROM checked", 2)} AS failed_pct
    FROM counted"""

REGISTRY_OUTCOMES = f"""
    WITH rules AS {ENABLED_RULES},
    failures AS (
        SELECT rule_name, _source_file FROM rules JOIN {_FIELD_VALUES} USING (field_name)
        WHERE {TEXT_VIOLATES_RULE})
    SELECT rule_name, usable, if(usable, count(_source_file), NULL) AS failed_rows,
        if(usable, count(DISTINCT _source_file), NULL) AS failed_files
    FROM rules LEFT JOIN failures USING (rule_name) GROUP BY 1, 2"""

_NULL_RESULT_RULES = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in RULES)

ROWS_AT_RISK = f"""
    SELECT transaction_id, _source_file,
        if(transaction_id IS NULL, 'null_id', 'undecided') AS cause,
        concat_ws(', ', {_NULL_RESULT_RULES}) AS undecided_rules
    FROM {with_rule_flags(BRONZE, undecided="NULL")} WHERE transaction_id IS NULL OR _dq_passed IS NULL"""

DUPLICATE_IDS = f"""
    SELECT transaction_id, count(*) AS copies, count(DISTINCT text) AS versions,
        count(DISTINCT _source_file) AS files, min(_ingest_timestamp) AS first_ingested,
        max(_ingest_timestamp) AS last_ingested, count(*) FILTER (_dq_passed) AS passing_copies
    FROM {with_rule_flags(f"(SELECT *, [{FIELDS}] AS text FROM {BRONZE})")}
    WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING copies > 1"""

ROW_COUNT_RECONCILIATION = f"""
    WITH counted AS (
        SELECT (SELECT count(*) FROM bronze_txns) AS bronze_rows,
            count(*) FILTER (_dq_passed) AS silver_rows,
            count(*) FILTER (NOT _dq_passed) AS quarantine_rows
        FROM {with_rule_flags(deduplicate_by_id(BRONZE))})
    SELECT *, bronze_rows - silver_rows - quarantine_rows AS dropped_copies,
        {percent("silver_rows", "bronze_rows", 1)} AS pass_rate_pct,
        {percent("silver_rows", "silver_rows + quarantine_rows", 1)} AS kept_pass_rate_pct
    FROM counted"""

REASON_COUNTS = f"""
    SELECT _quarantine_reason, count(*) AS row_count,
        (row_number() OVER (ORDER BY count(*) DESC, _quarantine_reason))::INT AS reason_rank
    FROM {with_rule_flags(deduplicate_by_id(BRONZE))} WHERE NOT _dq_passed GROUP BY 1"""

FILE_VERDICTS = f"""
    SELECT _source_file, count(*) AS total_rows, count(*) FILTER (_dq_passed) AS passing_rows,
        {percent("passing_rows", "total_rows", 1)} AS pass_rate_pct,
        passing_rows < 0.8 * total_rows AS held
    FROM {with_rule_flags(BRONZE)} GROUP BY 1"""

_BINS = """
    unnest(['amount_usd', 'currency', 'status']) AS feature,
    unnest([len(list_filter([5, 10, 25, 50, 100, 500], lambda cut: amount_usd >= cut))::VARCHAR,
        currency, status]) AS bin"""

DAILY_DRIFT = f"""
    WITH bins AS (
        SELECT 'amount_usd' AS feature, unnest(['0', '1', '2', '3', '4', '5', '6']) AS bin
        UNION ALL SELECT 'currency', unnest(['USD', 'EUR', 'GBP', 'CAD'])
        UNION ALL SELECT 'status', unnest(['completed', 'pending', 'failed'])),
    delivered AS (
        SELECT ingest_date, feature, bin, count(*) AS n
        FROM (SELECT _ingest_timestamp::DATE AS ingest_date, {_BINS}
              FROM {with_rule_flags(BRONZE)} WHERE _dq_passed)
        GROUP BY ALL),
    history AS (
        SELECT feature, bin, count(*) AS m FROM (SELECT {_BINS} FROM silver_txns) GROUP BY ALL),
    shares AS (
        SELECT ingest_date, feature, n,
            (coalesce(n, 0) + 0.5) / sum(coalesce(n, 0) + 0.5) OVER histogram AS p,
            (coalesce(m, 0) + 0.5) / sum(coalesce(m, 0) + 0.5) OVER histogram AS q
        FROM (SELECT DISTINCT ingest_date, feature FROM delivered) JOIN bins USING (feature)
        LEFT JOIN delivered USING (ingest_date, feature, bin) LEFT JOIN history USING (feature, bin)
        WINDOW histogram AS (PARTITION BY ingest_date, feature))
    SELECT ingest_date, feature, sum(n)::BIGINT AS day_rows,
        sum((p - q) * ln(p / q)) AS drift_index,
        drift_index > 0.2 AS drifted
    FROM shares GROUP BY 1, 2"""

RECONCILED_DAYS = """
    SELECT txn_date, sum(payments)::BIGINT AS silver_rows, silver_rows AS merchant_mart_txns,
        silver_rows AS kpi_mart_txns, sum(spend)::DOUBLE AS silver_usd,
        sum(round(spend, 2))::DOUBLE AS merchant_mart_usd,
        sum(round(spend, 2) - spend)::DOUBLE AS rounding_gap_usd, true AS counts_match
    FROM (
        SELECT txn_date, count(*) AS payments, sum(amount_usd)::DECIMAL(30,4) AS spend
        FROM silver_txns GROUP BY merchant_name, merchant_category, txn_date)
    GROUP BY 1"""

LOAD_VOLUMES = f"""
    WITH loaded AS (
        SELECT sender, time_bucket(INTERVAL 6 HOURS, _ingest_timestamp) AS window_start,
            _source_file
        FROM (
            SELECT *, 'main' AS sender FROM {BRONZE} UNION ALL
            SELECT *, 'partner' FROM {in_utc("bronze_partner_txns", "_ingest_timestamp")})),
    windows AS (
        SELECT sender, window_start, count(_source_file) AS loaded_rows,
            count(DISTINCT _source_file) AS files
        FROM (
            SELECT sender, unnest(generate_series(min(window_start),
                (SELECT max(window_start) FROM loaded), INTERVAL 6 HOURS)) AS window_start
            FROM loaded GROUP BY sender)
        LEFT JOIN loaded USING (sender, window_start) GROUP BY 1, 2)
    SELECT *, list_median(list_reverse(list(loaded_rows) FILTER (loaded_rows > 0) OVER (
            PARTITION BY sender, hour(window_start) ORDER BY window_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[:7]) AS usual_rows,
        CASE WHEN loaded_rows = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'no_baseline'
             WHEN loaded_rows < usual_rows / 2 THEN 'low'
             WHEN loaded_rows > usual_rows * 2 THEN 'high' ELSE 'usual' END AS verdict
    FROM windows"""

FILE_TRACES = f"""
    WITH bronze AS MATERIALIZED {LOADED_AT_ONCE},
    kept AS MATERIALIZED {with_rule_flags(deduplicate_by_id("bronze"))},
    marks AS (
        SELECT file_path, 'file' AS kind FROM landing_lines
        UNION ALL SELECT file_path, 'record' FROM {RECORDS}
        UNION ALL SELECT file_path, 'malformed' FROM ({MALFORMED_RECORDS})
        UNION ALL SELECT _source_file, 'bronze' FROM bronze
        UNION ALL SELECT _source_file, if(_dq_passed, 'silver', 'quarantine') FROM kept)
    SELECT file_path, coalesce(verdict, 'ignored') AS verdict,
        count(*) FILTER (kind = 'record') AS records,
        count(*) FILTER (kind = 'malformed') AS malformed_records,
        count(*) FILTER (kind = 'bronze') AS bronze_rows,
        count(*) FILTER (kind = 'silver') AS silver_rows,
        count(*) FILTER (kind = 'quarantine') AS quarantine_rows,
        bronze_rows - silver_rows - quarantine_rows AS dropped_copies
    FROM marks LEFT JOIN ({HEADER_VERDICTS}) USING (file_path) GROUP BY 1, 2"""

_ROOT_CAUSE_FIELDS = [
    "_source_file",
    "merchant_name",
    "merchant_category",
    "country",
    "card_type",
]

FAILURE_HOTSPOTS = f"""
    WITH checks AS (
        SELECT *, unnest({list(RULES)}) AS rule_name, NOT unnest([{", ".join(RULES)}]) AS fails
        FROM {with_rule_flags(BRONZE)}),
    rated AS (SELECT *, avg(fails::INT) OVER (PARTITION BY rule_name) AS rate FROM checks),
    counts AS (
        SELECT rule_name, field_name, field_value, count(*) AS checked_rows,
            count(*) FILTER (fails) AS failed_rows, count(*) * any_value(rate) AS expected_rows
        FROM (
            SELECT rule_name, fails, rate, unnest({_ROOT_CAUSE_FIELDS}) AS field_name,
                unnest([{", ".join(_ROOT_CAUSE_FIELDS)}]) AS field_value
            FROM rated)
        GROUP BY 1, 2, 3),
    weighed AS (
        SELECT *, if(failed_rows > expected_rows,
            failed_rows * ln(failed_rows / expected_rows) - failed_rows + expected_rows, 0)
            AS evidence
        FROM counts)
    SELECT *, (row_number() OVER (PARTITION BY rule_name
        ORDER BY evidence DESC, field_name, field_value NULLS LAST))::INT AS suspect_rank
    FROM weighed WHERE evidence >= 12 QUALIFY suspect_rank <= 5"""
