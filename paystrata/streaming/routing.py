"""Clean and deduplicate a bronze stream into append-only silver and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.operators.joins import sized
from paystrata.operators.reuse import cached
from paystrata.plans.cleaning import flag_payments
from paystrata.plans.policy import Policy, resolve_update_policy
from paystrata.plans.silver import create_silver_tables, split_payments
from paystrata.sources.warehouse import Warehouse
from paystrata.streaming.batches import IS_NEW, MicroBatch, flag_new_keys, start_job

_JOB_NAME = "routing"


def route_first_deliveries(
    warehouse: Warehouse,
    bronze: DataFrame,
    every: str | None = None,
    policy: Policy | None = None,
) -> StreamingQuery:
    """Append each payment's first delivery to silver or quarantine, and drop later duplicates.

    Duplicates can arrive arbitrarily late, so every ID seen stays in the on-disk state store. A
    batch looks up only its own IDs and never reads the tables, so this job must be their only writer.
    """
    policy = resolve_update_policy(warehouse, policy)
    tables = create_silver_tables(warehouse, policy)
    if any(
        table.current.table_rows and _JOB_NAME not in table.tags for table in tables
    ):
        raise ValueError(
            "silver or quarantine holds payments that this job has not seen"
        )
    key = "transaction_id"
    duplicate_markers = flag_new_keys(bronze.dropna(subset=key), [key]).filter(
        ~F.col(IS_NEW)
    )
    is_delivery = F.col(IS_NEW).isNull()

    def route_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            seen_ids = sized(batch_df.filter(~is_delivery).select(key))
            new_payments = batch_df.filter(is_delivery).join(seen_ids, key, "left_anti")
            with cached(
                flag_payments(new_payments, policy, earliest=True)
            ) as flagged_df:
                for table, routed_df in zip(tables, split_payments(flagged_df, policy)):
                    if batch.is_new_to(table):
                        table.append(routed_df, batch.tags)

    stream = bronze.unionByName(duplicate_markers, allowMissingColumns=True)
    return start_job(warehouse, _JOB_NAME, stream, route_batch, every, large_state=True)
