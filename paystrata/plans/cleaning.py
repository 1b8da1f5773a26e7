"""Clean raw payment records: type casting, USD conversion, validation and deduplication."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.exact import cents
from paystrata.functions.parsing import parse_amount, parse_flag, parse_timestamp
from paystrata.functions.times import utc_date, utc_hour
from paystrata.operators.ranking import deduplicate
from paystrata.operators.rules import PASSED_COLUMN, apply_rules
from paystrata.operators.sieve import split_duplicate_candidates
from paystrata.plans.policy import RAW_COLUMN, DEFAULT_POLICY, USD_RATES, Policy
from paystrata.schemas import BRONZE, SENDER_FIELDS, require_columns

# Wider than the amount type, so converting an extreme value fails a rule rather than the job.
_CONVERTED_AMOUNT_TYPE = "decimal(24,4)"


def to_usd(
    amount: Column, currency: Column, rates: Mapping[str, Decimal] = USD_RATES
) -> Column:
    """Convert an amount to USD, rounded to cents. Amounts with no exchange rate are unchanged."""
    rate = F.coalesce(
        *(F.when(currency == code, usd_rate) for code, usd_rate in rates.items()),
        F.lit(None)
    )
    return F.coalesce(cents(amount * rate), amount).try_cast(_CONVERTED_AMOUNT_TYPE)


def normalize_status(status: Column | str) -> Column:
    """Trim and lowercase a status."""
    return F.lower(F.trim(status))


def conform(
    bronze: DataFrame, usd_rates: Mapping[str, Decimal] = USD_RATES
) -> DataFrame:
    """Cast and normalize the sender fields, and derive date, hour and USD amount. Keeps all rows.

    IDs, currency, card type and any extra columns pass through unchanged.
    """
    typed_df = bronze.withColumns(
        {
            "merchant_name": F.trim("merchant_name"),
            "merchant_category": F.lower(F.trim("merchant_category")),
            "amount": parse_amount(F.col("amount")),
            "country": F.upper(F.trim("country")),
            "is_online": parse_flag(F.col("is_online")),
            "status": normalize_status("status"),
            "txn_timestamp": parse_timestamp(F.col("timestamp")),
        }
    )
    derived_columns = {
        "txn_date": utc_date("txn_timestamp"),
        "txn_hour": utc_hour("txn_timestamp"),
        "amount_usd": to_usd(F.col("amount"), F.col("currency"), usd_rates),
    }
    return typed_df.withColumns(derived_columns).drop("timestamp")


def flag_rows(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Conform every bronze row and add per-rule flags and an overall pass/fail flag."""
    return flag_rows_with_raw_text(bronze, policy).drop(RAW_COLUMN)


def flag_rows_with_raw_text(
    bronze: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Like `flag_rows`, but keep the raw values of invalid rows in `RAW_COLUMN`."""
    typed_df = conform(
        bronze.withColumn(RAW_COLUMN, F.struct(*SENDER_FIELDS)), policy.usd_rates
    )
    flagged_df = apply_rules(
        typed_df, policy.rules, undecided_fails=policy.undecided_fails
    )
    return flagged_df.withColumn(
        RAW_COLUMN, F.when(~F.col(PASSED_COLUMN), F.col(RAW_COLUMN))
    )


def flag_payments(
    bronze: DataFrame, policy: Policy = DEFAULT_POLICY, *, earliest: bool = False
) -> DataFrame:
    """Deduplicate, conform and flag payments. Invalid rows keep their raw values in `RAW_COLUMN`.

    Keeps the latest record (or the first, with `earliest`), whether or not it is valid. Ties within
    a file are broken by the raw field values, so the result never depends on row order.
    Deduplication runs first to keep the shuffled rows narrow and avoid parsing duplicates.
    """
    require_columns(bronze, BRONZE)
    direction = F.asc if earliest else F.desc
    order_by = [
        direction("_ingest_timestamp"),
        direction("_source_file"),
        *map(F.asc_nulls_last, SENDER_FIELDS),
    ]
    deduplicated_df = deduplicate(
        bronze.select(*BRONZE),
        ["transaction_id"],
        order_by,
        merge_null_keys=policy.merge_null_ids,
    )
    return flag_rows_with_raw_text(deduplicated_df, policy)


def flag_payments_low_shuffle(
    bronze: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the same rows as `flag_payments`, pre-scanning IDs so unique rows skip the shuffle."""
    require_columns(bronze, BRONZE)
    candidates_df, unique_df = split_duplicate_candidates(
        bronze.select(*BRONZE), "transaction_id"
    )
    deduplicated_df = flag_payments(candidates_df, policy).hint("rebalance", "txn_date")
    return flag_rows_with_raw_text(unique_df, policy).unionByName(deduplicated_df)
