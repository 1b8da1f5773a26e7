"""Shared operator helpers for text selection, row indexing and sampling training examples."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.llm.arrays import CHUNK_BYTES, release_memory
from paystrata.llm.expressions import uniform_draw
from paystrata.operators.joins import lookup_side
from paystrata.operators.ordered import with_running_totals
from paystrata.operators.ranking import Order, first_per_group
from paystrata.operators.reuse import materialize

# A column with more distinct values than this is not a class label.
MAX_CLASSES = 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES`, unless the session already sets a limit.

    Spark's default batches are much larger, and the JVM and Python each hold several off-heap copies.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, CHUNK_BYTES)


def sanitize_text(text: str | Column) -> Column:
    """Cast to string, replace invalid UTF-8 and convert nulls to empty strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, `text` cleaned by `sanitize_text`, and any `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text"), *extra_cols
    )


def filter_documents_by_id(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `doc_id` in `ids_to_keep`.

    The join shuffles the texts only if there are too many ids to broadcast.
    """

    def semi_join_docs(id_df: DataFrame) -> DataFrame:
        return docs.join(id_df, docs["doc_id"] == id_df["doc_id"], "semi")

    id_counts = docs.select("doc_id").groupBy("doc_id").count()
    ids = lookup_side(id_counts.join(ids_to_keep.select("doc_id"), "doc_id", "semi"))
    unique_docs = semi_join_docs(ids.filter("count = 1"))
    duplicate_ids = ids.filter("count > 1")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicates = semi_join_docs(duplicate_ids).select(
        "doc_id", F.struct("*").alias("row")
    )
    return unique_docs.union(
        first_per_group(duplicates, ["doc_id"], [F.to_json("row")]).select("row.*")
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document a holdout fold: the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def with_global_row_index(df: DataFrame, order: Order) -> DataFrame:
    """Add `place`, the zero-based row index in `order`, without a single-partition shuffle."""
    with_counts = with_running_totals(df, order, {"rows": F.lit(1)})
    return with_counts.select(*df.columns, (F.col("running_rows") - 1).alias("place"))


def count_by_label(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count for each non-null value of `label_col`, sorted by value."""
    counts = (
        df.select(label_col)
        .dropna()
        .groupBy(label_col)
        .count()
        .orderBy(label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
    return dict(counts)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents by id hash, with `doc_id`, `label_col` and `text`.

    Null ids and labels are dropped. Duplicate ids get their maximum label and their maximum text.
    """
    valid_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
        .orderBy(uniform_draw("sample", "doc_id"), "doc_id")
        .limit(limit)
    )
    examples = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", label_col).agg(F.max("text").alias("text"))


@contextmanager
def returning_memory() -> Iterator[None]:
    """On exit, release memory freed by training to the OS so the rest of a long job can use it.

    Arrow's default allocator would retain it, so the system allocator is used inside the context.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        release_memory()


def release_driver_memory(spark: SparkSession) -> bool:
    """Release freed native memory from this process and the driver JVM to the OS.

    The JVM would otherwise retain memory its compiler used for earlier jobs. Returns False if the
    JVM does not support the trim command.
    """
    release_memory()
    jvm = spark._jvm
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # Py4J cannot access the implementation class, so use reflection on the interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
        )
    except Py4JJavaError:
        return False
    return True


def collect_examples(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the output of `limit_examples_by_bytes` as an Arrow table sorted by `turn`."""
    return limit_examples_by_bytes(sample, max_bytes).toArrow().sort_by("turn")


def limit_examples_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Limit a bounded `sample` to `max_bytes` of text, using a deterministic random sort key, `turn`.

    Texts that would use a large share of the byte budget sort last.
    """
    size = F.octet_length("text")
    sort_key = uniform_draw("turn", *sample.columns) + (size > max_bytes // 16).cast(
        "int"
    )
    keyed = materialize(sample.withColumns({"size": size, "turn": sort_key}))
    running_bytes = keyed.select(
        "turn", F.sum("size").over(Window.orderBy("turn")).alias("spent")
    )
    cutoff = (
        running_bytes.filter(F.col("spent") <= max_bytes).agg(F.max("turn")).first()[0]
    )
    return keyed.filter(F.col("turn") <= F.lit(cutoff))
