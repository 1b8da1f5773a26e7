"""Bitmaps for exact distinct counts that can be rolled up, packing up to 64 members per row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_COLUMNS = ("_shard", "_word")
BIT_COLUMN = "_bit"

# Shards are hash-partitioned, so several per partition are needed to balance the load.
_SHARDS_PER_PARTITION = 8


def with_member_bits(df: DataFrame, member_column: str) -> DataFrame:
    """Assign each distinct member a bit (`BIT_COLUMN`) in the word identified by `WORD_COLUMNS`.

    To count a group's distinct members, take `bit_or` within each word and sum `bit_count` across
    words. All rows for a member are shuffled to one task, so pre-aggregate the input.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_column, word_column = WORD_COLUMNS
    member_index = F.dense_rank().over(
        Window.partitionBy(shard_column).orderBy(member_column)
    )
    return (
        df.withColumn(
            shard_column,
            F.pmod(F.xxhash64(member_column), num_partitions * _SHARDS_PER_PARTITION),
        )
        .withColumn("_number", member_index)
        .withColumns(
            {
                word_column: F.expr("_number div 64"),
                BIT_COLUMN: F.expr("shiftleft(1L, _number % 64)"),
            }
        )
        .drop("_number")
    )
