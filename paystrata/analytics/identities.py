"""Merchant entity resolution: registry lookup, ownership rollup and name clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.exact import cents
from paystrata.functions.measures import spend
from paystrata.operators.graph import find_roots, connected_components
from paystrata.operators.joins import lookup_side
from paystrata.operators.ranking import first_per_group
from paystrata.operators.reuse import materialize
from paystrata.operators.similarity import find_one_edit_edges


def resolve_registered_categories(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Look up each payment's category in the registry and compare it with the source category."""
    source_category = F.col("merchant_category")
    registry_category = F.col("listed")
    entries = _get_latest_registry_entries(merchants).select(
        "name_key", "merchant_id", source_category.alias("listed")
    )
    match_status = (
        F.when(F.col("merchant_id").isNull(), "unregistered")
        .when(registry_category.isNull(), "uncategorised")
        .when(source_category.isNull(), "filled")
        .when(source_category == registry_category, "agrees")
        .otherwise("differs")
    )
    return _join_registry(silver, entries).select(
        "transaction_id",
        "merchant_id",
        F.coalesce(registry_category, source_category).alias("category"),
        match_status.alias("verdict"),
    )


def compute_spend_by_owner(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute merchant, payment and user counts and total spend per ultimate owner.

    Payments to unregistered merchants or merchants with cyclic ownership have a null `root_id`.
    """
    roots = find_roots(merchants, "merchant_id", "parent_id")
    entries = _get_latest_registry_entries(merchants).select("name_key", "merchant_id")
    return (
        _join_registry(silver, entries.join(roots, "merchant_id"))
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.count_distinct("merchant_id").alias("merchant_count"),
            F.count("*").alias("txn_count"),
            F.count_distinct("user_id").alias("unique_users"),
            cents(spend()).alias("spend_usd"),
        )
    )


def normalize_merchant_name(name: Column | str) -> Column:
    """Lowercase a merchant name and strip any trailing branch number, such as " #12"."""
    has_hash = F.contains(name, F.lit(" #"))
    return F.lower(
        F.coalesce(F.when(has_hash, F.regexp_replace(name, r" #\d+\z", "")), name)
    )


def cluster_merchant_names(silver: DataFrame) -> DataFrame:
    """Cluster names into connected components, linking normalized names within edit distance 1.

    The name with the most payments becomes each cluster's canonical name.
    """
    names = materialize(
        silver.filter(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.count("*").alias("payments"))
        .withColumn("plain", normalize_merchant_name("merchant_name"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    normalized = names.groupBy("plain").agg(F.min("node").alias("form"))
    exact_edges = names.join(normalized, "plain").select("node", "form")
    components = connected_components(
        exact_edges.union(find_one_edit_edges(normalized, "form", "plain"))
    )
    members = names.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    payments_desc_key = F.struct(-F.col("payments"), "merchant_name")
    clusters = members.groupBy("component").agg(
        F.min_by("merchant_name", payments_desc_key).alias("canonical_name"),
        F.count("*").alias("cluster_names"),
        F.sum("payments").alias("cluster_txns"),
    )
    name_variants = members.select("merchant_name", "component")
    return name_variants.join(clusters, "component").drop("component")


def _name_key() -> Column:
    return F.lower(F.trim("merchant_name"))


def _get_latest_registry_entries(merchants: DataFrame) -> DataFrame:
    keyed_merchants = merchants.withColumn("name_key", _name_key())
    return first_per_group(keyed_merchants, ["name_key"], [F.desc("merchant_id")])


def _join_registry(silver: DataFrame, entries: DataFrame) -> DataFrame:
    return silver.withColumn("name_key", _name_key()).join(
        lookup_side(entries), "name_key", "left"
    )
