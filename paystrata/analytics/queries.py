"""Entry points for running the silver payment reports against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.analytics import (
    activity,
    amounts,
    cardholders,
    currencies,
    identities,
    merchants,
    reach,
    sequences,
)
from paystrata.functions.exact import cast_decimals_to_double
from paystrata.sources.inputs import read_input
from paystrata.sources.warehouse import create_scratch_warehouse


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, spend and failure rate by category, weekday and hour.

    Useful for capacity planning and for checking whether failures depend on the time of day.
    """
    return cast_decimals_to_double(
        activity.compute_hourly_profile(_read_silver(spark, data_dir))
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics by category, country, card type and channel.

    Distinct user counts are not additive, so each of the 16 grouping sets has its own exact count.
    """
    return cast_decimals_to_double(activity.slice_cube(_read_silver(spark, data_dir)))


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue, running totals, and exact 7-day and 28-day active users.

    Whole-week windows smooth out day-of-week seasonality. Days without payments are included.
    """
    return cast_decimals_to_double(
        activity.compute_daily_trends(_read_silver(spark, data_dir))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze ingestion lag for each day's payments.

    The lag indicates how long to wait before treating a day's KPIs as final.
    """
    return cast_decimals_to_double(
        activity.compute_arrival_lags(_read_silver(spark, data_dir))
    )


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue by original currency.

    The foreign share is the portion of revenue exposed to exchange rate movements.
    """
    return cast_decimals_to_double(
        currencies.compute_revenue_by_currency(_read_silver(spark, data_dir))
    )


def fx_dated_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue non-USD payments at the published daily rate and compare with the booked amount.

    Silver converts at fixed rates, and this report measures the resulting difference.
    """
    rates = read_input(spark, data_dir, "fx_rates")
    return cast_decimals_to_double(
        currencies.revalue_payments(_read_silver(spark, data_dir), rates)
    )


def merchant_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's monthly spend, customers, market share and growth.

    Customers who had not paid the merchant in an earlier month are also counted as new.
    """
    return cast_decimals_to_double(
        merchants.monthly_figures(_read_silver(spark, data_dir))
    )


def top_merchants_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by spend per week and category.

    Ranking per category keeps small categories represented. Merchants with equal spend share a
    rank.
    """
    return cast_decimals_to_double(
        merchants.rank_weekly_top_merchants(_read_silver(spark, data_dir))
    )


def merchant_shared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top five peers by number of shared customers.

    These are likely partners or competitors. `overlap` is the Jaccard similarity, which accounts
    for the size of both customer bases.
    """
    return merchants.compute_customer_overlap(_read_silver(spark, data_dir))


def failure_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant-days with failures, flagging spikes in the failure rate.

    Normal rates vary widely between merchants, so the baseline is each merchant's prior two weeks.
    """
    return merchants.failure_spikes(_read_silver(spark, data_dir))


def merchant_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment's category in the merchant registry.

    Fills in missing categories and flags mismatches between the source data and the registry.
    """
    registry = read_input(spark, data_dir, "merchants")
    return identities.resolve_registered_categories(
        _read_silver(spark, data_dir), registry
    )


def merchant_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend to each merchant's ultimate owner.

    Shows spend concentration by ownership group, regardless of hierarchy depth.
    """
    registry = read_input(spark, data_dir, "merchants")
    return cast_decimals_to_double(
        identities.compute_spend_by_owner(_read_silver(spark, data_dir), registry)
    )


def merchant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant name variant to a suggested canonical name.

    Typos and branch numbers would otherwise split a merchant across several mart rows.
    """
    return identities.cluster_merchant_names(_read_silver(spark, data_dir))


def user_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cardholder mart: one row per user with activity, spend, habits and top category.

    Customer-level queries can then be answered without scanning silver.
    """
    mart = create_scratch_warehouse(spark).table("gold_user_profile")
    mart.overwrite(cardholders.spend_profiles(_read_silver(spark, data_dir)))
    return cast_decimals_to_double(mart.read())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cardholder retention in the weeks after their first payment.

    Grouping users into cohorts by their first week separates retention from new user growth.
    """
    return cast_decimals_to_double(
        cardholders.compute_weekly_retention(_read_silver(spark, data_dir))
    )


def user_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cardholders by revenue and compute their cumulative share.

    Shows how much revenue is concentrated in the top accounts.
    """
    return cast_decimals_to_double(
        cardholders.compute_revenue_concentration(_read_silver(spark, data_dir))
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that exceed 15 times their merchant's median amount.

    Most amounts inflated by data entry errors pass the fixed ceiling but are caught here.
    """
    return cast_decimals_to_double(
        amounts.find_amount_outliers(_read_silver(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts per category and month.

    Unlike the mean, quantiles are robust to a few inflated amounts.
    """
    return amounts.compute_monthly_quantiles(_read_silver(spark, data_dir))


def category_amount_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an amount ceiling for each category from its own payments.

    A single fixed ceiling must be high enough for hotels, which makes it too permissive for cafes.
    """
    return amounts.compute_trimmed_ceilings(_read_silver(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made within two minutes under a different transaction id.

    Deduplication by id misses these, and they are likely to result in refunds.
    """
    return cast_decimals_to_double(
        sequences.repeated_charges(_read_silver(spark, data_dir))
    )


def failed_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to its first successful retry within one hour, if any.

    Only failures without a successful retry count as lost revenue.
    """
    return cast_decimals_to_double(sequences.retries(_read_silver(spark, data_dir)))


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments where the cardholder has five or more in the trailing ten-minute window.

    Such bursts are typical of card testing fraud.
    """
    return cast_decimals_to_double(sequences.bursts(_read_silver(spark, data_dir)))


def approx_unique_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users at four grains from stored daily HyperLogLog sketches.

    Daily distinct counts are not additive, but their sketches can be merged.
    """
    sketch_table = create_scratch_warehouse(spark).table("gold_user_sketches")
    sketch_table.overwrite(reach.build_user_sketches(_read_silver(spark, data_dir)))
    return reach.estimate_users_by_grain(sketch_table.read())


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_txns")
