"""Reference DuckDB SQL that the tests use to verify the analytics reports."""

from paystrata.plans.sql import FAILED_COUNT, REVENUE, SILVER, percent

HOURLY_PROFILE = f"""
    SELECT merchant_category, isodow(txn_date)::INT AS weekday, txn_hour, count(*) AS txn_count,
        round(sum(amount_usd), 2)::DOUBLE AS spend_usd,
        {percent(FAILED_COUNT, "count(*)", 2)} AS failed_pct,
        {percent("count(*)", "sum(count(*)) OVER (PARTITION BY merchant_category)", 2)}
            AS category_share_pct
    FROM silver_txns GROUP BY 1, 2, 3"""

SLICE_CUBE = f"""
    SELECT grouping(merchant_category, country, card_type, is_online)::INT AS rolled_up,
        merchant_category, country, card_type, is_online, count(*) AS txn_count,
        round({REVENUE}, 2)::DOUBLE AS revenue_usd, count(DISTINCT user_id) AS unique_users,
        {percent(FAILED_COUNT, "count(*)", 2)} AS failed_pct
    FROM silver_txns GROUP BY CUBE (merchant_category, country, card_type, is_online)
    HAVING count(*) > 0"""

DAILY_TRENDS = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS today
        FROM silver_txns),
    days AS (
        SELECT today, round({REVENUE}, 2) AS revenue,
            lag(revenue, 7) OVER (ORDER BY today) AS before
        FROM calendar LEFT JOIN silver_txns ON txn_date = today GROUP BY 1)
    SELECT today AS txn_date, revenue::DOUBLE AS daily_revenue_usd,
        (sum(revenue) OVER (ORDER BY today ROWS 6 PRECEDING))::DOUBLE AS revenue_7d_usd,
        (sum(revenue) OVER (PARTITION BY last_day(today) ORDER BY today))::DOUBLE
            AS month_to_date_usd,
        {percent("revenue - before", "before", 2)} AS week_change_pct,
        (SELECT count(DISTINCT user_id) FROM silver_txns s
            WHERE s.txn_date BETWEEN today - 6 AND today) AS active_users_7d,
        (SELECT count(DISTINCT user_id) FROM silver_txns s
            WHERE s.txn_date BETWEEN today - 27 AND today) AS active_users_28d
    FROM days"""

ARRIVAL_LAGS = """
    WITH lagged AS (
        SELECT *, (floor(epoch(_ingest_timestamp)) - floor(epoch(txn_timestamp)))::BIGINT AS delay
        FROM silver_txns)
    SELECT txn_date, count(*) AS txn_count, count(*) FILTER (delay > 86400) AS late_count,
        round(sum(if(delay > 86400 AND status = 'completed', amount_usd, 0)), 2)::DOUBLE
            AS late_revenue_usd,
        list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS p50_lag_seconds,
        list(delay ORDER BY delay)[ceil(0.99 * count(*))::BIGINT] AS p99_lag_seconds,
        max(delay) AS max_lag_seconds
    FROM lagged GROUP BY 1"""

_CURRENCY_TOTALS = ", ".join(
    f"round(sum(if(status = 'completed' AND currency = '{code}', amount, 0)), 2)::DOUBLE"
    f" AS {code.lower()}_total"
    for code in ("USD", "EUR", "GBP", "CAD")
)

REVENUE_BY_CURRENCY = f"""
    SELECT txn_date, {_CURRENCY_TOTALS}, round({REVENUE}, 2)::DOUBLE AS revenue_usd,
        {percent("sum(if(status = 'completed' AND currency <> 'USD', amount_usd, 0))", REVENUE, 2)}
            AS foreign_share_pct
    FROM silver_txns GROUP BY 1"""

REVALUED_PAYMENTS = """
    WITH rates AS (
        SELECT * FROM fx_rates WHERE usd_rate > 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY currency, rate_date ORDER BY published_at DESC, usd_rate DESC)),
    dated AS (
        SELECT s.*, rate_date, usd_rate, round(amount::DECIMAL(30,4) * usd_rate, 2) AS worth
        FROM silver_txns s ASOF LEFT JOIN rates r
            ON s.currency = r.currency AND s.txn_date >= r.rate_date)
    SELECT transaction_id, currency, rate_date, usd_rate::DOUBLE AS usd_rate,
        worth::DOUBLE AS dated_usd, (worth - amount_usd)::DOUBLE AS difference_usd
    FROM dated WHERE currency <> 'USD'"""

MONTHLY_FIGURES = f"""
    WITH payments AS (
        SELECT *, date_trunc('month', txn_date)::DATE AS month_start,
            min(txn_date) OVER (PARTITION BY merchant_name, user_id) AS first_visit
        FROM silver_txns),
    months AS (
        SELECT merchant_name, month_start, count(*) AS txn_count, sum(amount_usd) AS spend,
            count(DISTINCT user_id) AS unique_users,
            count(DISTINCT user_id) FILTER (first_visit >= month_start) AS new_users
        FROM payments GROUP BY 1, 2)
    SELECT m.merchant_name, m.month_start, m.txn_count, round(m.spend, 2)::DOUBLE AS spend_usd,
        m.unique_users, m.new_users,
        {percent("m.spend", "sum(m.spend) OVER (PARTITION BY m.month_start)", 2)}
            AS market_share_pct,
        {percent("m.spend - before.spend", "before.spend", 2)} AS growth_pct
    FROM months m
    LEFT JOIN months before ON m.merchant_name IS NOT DISTINCT FROM before.merchant_name
        AND m.month_start = before.month_start + INTERVAL 1 MONTH"""

WEEKLY_TOP_MERCHANTS = """
    SELECT date_trunc('week', txn_date)::DATE AS week_start, merchant_category, merchant_name,
        sum(amount_usd)::DOUBLE AS spend_usd, count(*) AS txn_count,
        (rank() OVER (
            PARTITION BY week_start, merchant_category ORDER BY sum(amount_usd) DESC))::INT
            AS spend_rank
    FROM silver_txns GROUP BY 1, 2, 3 QUALIFY spend_rank <= 3"""

CUSTOMER_OVERLAP = """
    WITH customers AS (
        SELECT merchant_name, user_id, count(*) OVER (PARTITION BY merchant_name) AS size
        FROM silver_txns WHERE status = 'completed' GROUP BY 1, 2)
    SELECT a.merchant_name, b.merchant_name AS other_merchant,
        (row_number() OVER (PARTITION BY a.merchant_name ORDER BY count(*) DESC, b.merchant_name)
            )::INT AS other_rank,
        count(*) AS shared_users, count(*) / (a.size + b.size - count(*)) AS overlap
    FROM customers a
    JOIN customers b ON a.user_id = b.user_id AND a.merchant_name <> b.merchant_name
    GROUP BY 1, 2, a.size, b.size HAVING count(*) >= 2 QUALIFY other_rank <= 5"""

FAILURE_SPIKES = f"""
    WITH days AS (
        SELECT merchant_name, txn_date, count(*) AS txn_count, {FAILED_COUNT} AS failed_count
        FROM silver_txns GROUP BY 1, 2),
    compared AS (
        SELECT *, coalesce(sum(txn_count) OVER recent, 0)::BIGINT AS baseline_txns,
            coalesce(sum(failed_count) OVER recent, 0)::BIGINT AS baseline_failed
        FROM days WINDOW recent AS (PARTITION BY merchant_name ORDER BY txn_date
            RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT *, failed_count >= 3 AND baseline_txns >= 10
        AND failed_count * baseline_txns >= 3 * baseline_failed * txn_count AS is_spike
    FROM compared WHERE failed_count > 0"""

_REGISTRY_JOIN = """(
    SELECT s.*, m.merchant_id, m.merchant_category AS listed
    FROM silver_txns s LEFT JOIN merchants m
        ON lower(trim(s.merchant_name, ' ')) = lower(trim(m.merchant_name, ' '))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY merchant_id DESC) = 1)"""

REGISTERED_CATEGORIES = f"""
    SELECT transaction_id, merchant_id, coalesce(listed, merchant_category) AS category,
        CASE WHEN merchant_id IS NULL THEN 'unregistered' WHEN listed IS NULL THEN 'uncategorised'
             WHEN merchant_category IS NULL THEN 'filled'
             WHEN merchant_category = listed THEN 'agrees' ELSE 'differs' END AS verdict
    FROM {_REGISTRY_JOIN}"""

SPEND_BY_OWNER = f"""
    WITH RECURSIVE owned AS (
        SELECT merchant_id, merchant_id AS root_id FROM merchants
        WHERE parent_id IS NULL OR parent_id NOT IN (SELECT merchant_id FROM merchants)
        UNION ALL
        SELECT m.merchant_id, root_id
        FROM merchants m JOIN owned ON m.parent_id = owned.merchant_id)
    SELECT root_id, count(DISTINCT merchant_id) AS merchant_count, count(*) AS txn_count,
        count(DISTINCT user_id) AS unique_users, round(sum(amount_usd), 2)::DOUBLE AS spend_usd
    FROM {_REGISTRY_JOIN} LEFT JOIN owned USING (merchant_id) GROUP BY 1"""

SPEND_PROFILES = f"""
    WITH favourites AS (
        SELECT user_id, merchant_category AS top_category FROM silver_txns
        WHERE merchant_category IS NOT NULL GROUP BY 1, 2
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id ORDER BY sum(amount_usd) DESC, merchant_category))
    SELECT user_id, min(txn_timestamp) AS first_txn, max(txn_timestamp) AS last_txn,
        count(*) AS txn_count, count(DISTINCT txn_date) AS active_days,
        count(DISTINCT merchant_name) AS merchant_count,
        round({REVENUE}, 2)::DOUBLE AS completed_usd,
        {percent("count(*) FILTER (is_online)", "count(*)", 1)} AS online_pct,
        {percent(FAILED_COUNT, "count(*)", 2)} AS failed_pct, top_category
    FROM {SILVER} LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_category"""

WEEKLY_RETENTION = f"""
    WITH visits AS (
        SELECT user_id, date_trunc('week', txn_date)::DATE AS monday,
            min(monday) OVER (PARTITION BY user_id) AS cohort_week, max(monday) OVER () AS last_week
        FROM silver_txns WHERE status = 'completed' GROUP BY 1, 2),
    grid AS (
        SELECT cohort_week, unnest(range((last_week - cohort_week) // 7 + 1))::INT AS week_offset,
            count(DISTINCT user_id) AS cohort_users
        FROM visits GROUP BY cohort_week, last_week)
    SELECT grid.*, count(user_id) AS active_users,
        {percent("count(user_id)", "cohort_users", 1)} AS retention_pct
    FROM grid LEFT JOIN visits
        ON visits.cohort_week = grid.cohort_week AND monday = grid.cohort_week + 7 * week_offset
    GROUP BY 1, 2, 3"""

REVENUE_CONCENTRATION = """
    SELECT user_id, revenue::DOUBLE AS revenue_usd, row_number() OVER richest AS user_rank,
        (sum(revenue) OVER richest)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share,
        ceil(10 * user_rank / count(*) OVER ())::INT AS decile
    FROM (
        SELECT user_id, sum(amount_usd) AS revenue FROM silver_txns
        WHERE status = 'completed' GROUP BY 1)
    WINDOW richest AS (ORDER BY revenue DESC, user_id)"""

AMOUNT_OUTLIERS = """
    WITH medians AS (
        SELECT merchant_name, median(amount_usd::DECIMAL(18,5)) AS middle
        FROM silver_txns GROUP BY 1 HAVING count(*) >= 5)
    SELECT transaction_id, merchant_name, amount_usd::DOUBLE AS amount_usd,
        middle::DOUBLE AS median_usd, amount_usd::DOUBLE / middle::DOUBLE AS times_median
    FROM silver_txns JOIN medians USING (merchant_name) WHERE amount_usd > 15 * middle"""

REPEATED_CHARGES = """
    WITH charges AS (
        SELECT *, lag(transaction_id) OVER purchase AS previous_id,
            epoch_us(txn_timestamp) - lag(epoch_us(txn_timestamp)) OVER purchase AS gap
        FROM silver_txns WHERE status = 'completed' AND merchant_name IS NOT NULL
        WINDOW purchase AS (PARTITION BY user_id, merchant_name, currency, amount
            ORDER BY txn_timestamp, transaction_id))
    SELECT transaction_id, previous_id, user_id, merchant_name, amount_usd::DOUBLE AS amount_usd,
        gap // 1000000 AS gap_seconds
    FROM charges WHERE gap <= 120000000"""

RETRIED_FAILURES = """
    SELECT f.transaction_id, f.merchant_name, f.amount_usd::DOUBLE AS amount_usd,
        r.transaction_id IS NOT NULL AS recovered, r.transaction_id AS retry_id,
        (epoch_us(r.txn_timestamp) - epoch_us(f.txn_timestamp)) // 1000000 AS wait_seconds
    FROM silver_txns f LEFT JOIN (SELECT * FROM silver_txns WHERE status = 'completed') r
        ON f.user_id = r.user_id AND f.merchant_name = r.merchant_name AND f.currency = r.currency
        AND f.amount = r.amount AND r.txn_timestamp > f.txn_timestamp
        AND epoch_us(r.txn_timestamp) <= epoch_us(f.txn_timestamp) + 3600000000
    WHERE f.status = 'failed'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f.transaction_id ORDER BY r.txn_timestamp, r.transaction_id)"""

BURSTS = f"""
    SELECT transaction_id, user_id, txn_timestamp, count(*) OVER recent AS window_count,
        {FAILED_COUNT} OVER recent AS window_failed, (sum(amount_usd) OVER recent)::DOUBLE AS window_usd
    FROM {SILVER} WINDOW recent AS (
        PARTITION BY user_id ORDER BY txn_timestamp RANGE INTERVAL 600 SECONDS PRECEDING)
    QUALIFY window_count >= 5"""
