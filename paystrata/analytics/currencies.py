"""Currency reports: FX exposure and revaluation at daily exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.exact import cents, percent
from paystrata.functions.measures import is_completed, revenue, sum_if
from paystrata.operators.joins import lookup_side
from paystrata.schemas import CURRENCIES


def compute_revenue_by_currency(silver: DataFrame) -> DataFrame:
    """Compute daily completed totals in each original currency and the non-USD share of revenue."""
    currency = F.col("currency")
    currency_totals = [
        cents(sum_if(is_completed() & (currency == code), "amount")).alias(
            f"{code.lower()}_total"
        )
        for code in CURRENCIES
    ]
    fx_revenue = sum_if(is_completed() & (currency != "USD"), "amount_usd")
    return silver.groupBy("txn_date").agg(
        *currency_totals,
        cents(revenue()).alias("revenue_usd"),
        percent(fx_revenue, revenue(), 2).alias("foreign_share_pct"),
    )


def revalue_payments(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Revalue non-USD payments at the transaction date's rate and compare with the booked amount.

    The effective rate is resolved once per currency and date, so payments only need a lookup join.
    """
    fx_payments = silver.filter(F.col("currency") != "USD")
    effective_rates = _get_effective_rates(
        rates, fx_payments.select("currency", "txn_date")
    )
    revalued_usd = cents(F.col("amount") * F.col("usd_rate"))
    return fx_payments.join(
        lookup_side(effective_rates), ["currency", "txn_date"], "left"
    ).select(
        "transaction_id",
        "currency",
        "rate_date",
        "usd_rate",
        revalued_usd.alias("dated_usd"),
        (revalued_usd - F.col("amount_usd")).alias("difference_usd"),
    )


def _get_effective_rates(rates: DataFrame, currency_dates: DataFrame) -> DataFrame:
    """Forward-fill rates to the given currencies and dates, using each rate's latest publication.

    The result may also include currency and date pairs that appear only in `rates`.
    """
    quotes = rates.filter(F.col("usd_rate") > 0).select(
        "currency",
        F.col("rate_date").alias("txn_date"),
        F.struct("rate_date", "published_at", "usd_rate").alias("quote"),
    )
    latest_quote = F.max("quote").over(
        Window.partitionBy("currency").orderBy("txn_date")
    )
    return (
        quotes.unionByName(currency_dates.distinct(), allowMissingColumns=True)
        .groupBy("currency", "txn_date")
        .agg(F.max("quote").alias("quote"))
        .withColumn("quote", latest_quote)
        .select("currency", "txn_date", "quote.rate_date", "quote.usd_rate")
    )
