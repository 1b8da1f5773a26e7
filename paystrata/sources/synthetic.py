"""Generate synthetic raw payments to populate a landing area for demos and load tests.

Every value is a deterministic function of the seed and the row ID, so the output is reproducible
across clusters and task retries.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.times import floor_divide
from paystrata.operators.skew import repartition_across_cores

# Fictional merchants and their categories.
MERCHANTS = {
    "Parcelwick Market": "marketplace",
    "Oakhollow Grocers": "groceries",
    "Tuppence Pantry": "groceries",
    "Quillfern Coffee": "dining",
    "Ladlebrook Kitchen": "dining",
    "Marrowgate Fuel": "motoring",
    "Lanternreel Films": "memberships",
    "Voltmere Devices": "gadgets",
    "Swiftlark Cabs": "rides",
    "Thistledown Chemist": "wellness",
}

# Sampling weights for the other categorical fields.
CURRENCY_WEIGHTS = {"USD": 4, "EUR": 1, "GBP": 1, "CAD": 1}
CARD_TYPE_WEIGHTS = {"credit": 3, "debit": 2}
COUNTRY_WEIGHTS = {"US": 4, "GB": 1, "CA": 1, "DE": 1, "FR": 1}
CHANNEL_WEIGHTS = {"True": 1, "False": 1}
STATUS_WEIGHTS = {"completed": 90, "pending": 7, "failed": 3}

# Amounts are log-normal. Anomalous amounts are negated or inflated with equal probability.
LOG_AMOUNT_MEAN, LOG_AMOUNT_SPREAD = 3.5, 1.2
AMOUNT_INFLATION_FACTOR = 50

# Generate large merchant-day groups in chunks of this size to spread them across tasks.
ROWS_PER_CHUNK = 10_000


def generate_payments(
    spark: SparkSession,
    days: int = 10,
    per_day: int = 500,
    start_date: date = date(2024, 1, 1),
    num_users: int = 500,
    anomaly_rate: float = 0.03,
    seed: int = 42,
) -> DataFrame:
    """Generate `per_day` payments for each of `days` days, with the sender fields as strings."""
    merchant_index = _SeededSampler(seed).below(len(MERCHANTS), "merchant").cast("int")
    base_df = spark.range(days * per_day).withColumns(
        {
            "merchant_name": F.lit(list(MERCHANTS))[merchant_index],
            "merchant_category": F.lit(list(MERCHANTS.values()))[merchant_index],
            "txn_date": F.lit(start_date)
            + floor_divide(F.col("id"), per_day).cast("int"),
        }
    )
    return _generate_payment_fields(
        base_df, F.lit(num_users), anomaly_rate, _SeededSampler(seed)
    )


def generate_payments_like(
    silver_df: DataFrame,
    anomaly_rate: float = 0.03,
    seed: int = 42,
    lot_size: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Generate payments matching the merchant-day counts and approximate user count of `silver_df`.

    This gives load tests real volumes and merchant skew without any real IDs, users or amounts.
    """
    group_keys = ("merchant_name", "merchant_category", "txn_date")
    chunk_start = F.col("first")
    last_index = F.col("count") - 1
    chunks_df = (
        silver_df.groupBy(*group_keys)
        .count()
        .withColumn("cell", F.md5(F.to_json(F.struct(*group_keys))))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(lot_size)))
        )
    )
    base_df = (
        repartition_across_cores(chunks_df, "cell", "first")
        .withColumn(
            "number",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + lot_size - 1, last_index))
            ),
        )
        .withColumn("id", F.concat_ws(":", "cell", "number"))
    )
    num_users = silver_df.agg(F.approx_count_distinct("user_id")).scalar()
    return _generate_payment_fields(
        base_df, num_users, anomaly_rate, _SeededSampler(seed)
    )


class _SeededSampler:
    """Deterministic sampler that derives values by hashing the seed, the row's `id` and a salt."""

    def __init__(self, seed: int):
        self._inputs = (F.lit(seed), F.col("id"))

    def uniform(self, salt: str) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(salt), *self._inputs), 12)
        return (bits + 0.5) / 2**52

    def normal(self, salt: str) -> Column:
        radius = F.sqrt(-2 * F.ln(self.uniform(f"{salt} radius")))
        return radius * F.cos(math.tau * self.uniform(f"{salt} angle"))

    def below(self, upper_bound: int | Column, salt: str) -> Column:
        return F.floor(self.uniform(salt) * upper_bound)

    def pick(self, weights: Mapping[str, int], salt: str) -> Column:
        population = [value for value, weight in weights.items() for _ in range(weight)]
        return F.lit(population)[self.below(len(population), salt).cast("int")]

    def uuid(self) -> Column:
        digest = F.md5(F.concat_ws(":", *self._inputs))
        return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def _generate_payment_fields(
    base_df: DataFrame, num_users: Column, anomaly_rate: float, sampler: _SeededSampler
) -> DataFrame:
    """Generate one payment per input row from its `id`, merchant and transaction date."""
    amount = F.exp(LOG_AMOUNT_MEAN + LOG_AMOUNT_SPREAD * sampler.normal("amount"))
    anomaly_draw = sampler.uniform("fault")
    multiplier = (
        F.when(anomaly_draw < anomaly_rate / 2, -1)
        .when(anomaly_draw < anomaly_rate, AMOUNT_INFLATION_FACTOR)
        .otherwise(1)
    )
    time_of_day = F.make_dt_interval(secs=sampler.below(86_400, "second"))
    fields = {
        "transaction_id": sampler.uuid(),
        "user_id": F.format_string("USR_%05d", sampler.below(num_users, "user") + 1),
        "merchant_name": F.col("merchant_name"),
        "merchant_category": F.col("merchant_category"),
        "amount": amount.cast("decimal(12,2)") * multiplier,
        "currency": sampler.pick(CURRENCY_WEIGHTS, "currency"),
        "card_type": sampler.pick(CARD_TYPE_WEIGHTS, "card"),
        "country": sampler.pick(COUNTRY_WEIGHTS, "country"),
        "is_online": sampler.pick(CHANNEL_WEIGHTS, "channel"),
        "timestamp": F.col("txn_date").cast("timestamp_ntz") + time_of_day,
        "status": sampler.pick(STATUS_WEIGHTS, "status"),
    }
    return base_df.select(
        *(value.cast("string").alias(name) for name, value in fields.items())
    )
