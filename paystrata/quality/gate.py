"""Quality gate that holds whole files with a low pass rate, as even their valid rows are suspect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.exact import percent
from paystrata.operators.joins import lookup_side
from paystrata.operators.rules import PASSED_COLUMN
from paystrata.plans.cleaning import flag_rows
from paystrata.plans.policy import DEFAULT_POLICY, Policy
from paystrata.sources.warehouse import Warehouse

FILE_VERDICTS = "file_verdicts"
HELD_ROWS = "bronze_held"
RELEASED_ROWS = "bronze_released"

MIN_PASS_PCT = 80


def file_verdicts(
    bronze: DataFrame, min_pass_pct: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each file's pass rate and set `held` if the unrounded rate is below `min_pass_pct`."""
    total_rows = F.count("*")
    passing_rows = F.count_if(PASSED_COLUMN)
    return (
        flag_rows(bronze, policy)
        .groupBy("_source_file")
        .agg(
            total_rows.alias("total_rows"),
            passing_rows.alias("passing_rows"),
            percent(passing_rows, total_rows, 1).alias("pass_rate_pct"),
            (passing_rows * 100 < total_rows * min_pass_pct).alias("held"),
        )
    )


def apply_file_quality_gate(
    warehouse: Warehouse,
    bronze: DataFrame,
    min_pass_pct: int = MIN_PASS_PCT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write rows from held and released files to separate tables, and return per-file results."""
    results_table = warehouse.table(FILE_VERDICTS)
    results_table.overwrite(file_verdicts(bronze, min_pass_pct, policy))
    held_files = lookup_side(results_table.read().filter("held").select("_source_file"))
    for table_name, join_type in (
        (HELD_ROWS, "left_semi"),
        (RELEASED_ROWS, "left_anti"),
    ):
        rows = bronze.join(held_files, "_source_file", join_type)
        warehouse.table(table_name).overwrite(rows.select(*bronze.columns))
    return results_table.read()
