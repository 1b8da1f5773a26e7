"""Sample payments for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import null_safe_join
from paystrata.operators.ranking import top_per_group


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding `stratum_rows` and `weight` columns.

    Selects the rows with the lowest hash of `id_col`, which must be unique. Sampling is uniform
    within a stratum and deterministic for a given seed, regardless of row order or partitioning.
    """
    hash_order = [F.xxhash64(id_col, F.lit(seed)), id_col]
    sampled_df = top_per_group(df, strata_cols, hash_order, size, "draw").drop("draw")
    stratum_sizes = df.groupBy(*strata_cols).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return null_safe_join(sampled_df, stratum_sizes, strata_cols).withColumn(
        "weight", weight
    )
