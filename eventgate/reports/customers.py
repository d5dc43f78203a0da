"""Loyalty tier history and identity resolution, built from the customer snapshots in valid events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.functions.values import ascii_lower
from eventgate.operators.components import connected_components
from eventgate.operators.groups import build_scd2_history, with_group_aggregate
from eventgate.operators.validation import DEFAULT_RULES, Rules, filter_valid_rows
from eventgate.retail import event_time, order_field
from eventgate.session import materialize


def build_tier_history(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 history of each customer's loyalty tier. Timestamp ties resolve to the maximum tier value."""
    snapshots = (
        filter_valid_rows(events, rules)
        .select(
            order_field("customer.customer_id"),
            event_time().alias("time"),
            order_field("customer.loyalty_tier"),
        )
        .dropna()
        .groupBy("customer_id", "time")
        .agg(F.max("loyalty_tier").alias("loyalty_tier"))
    )
    history = build_scd2_history(snapshots, "customer_id", "time", "loyalty_tier")
    return history.withColumn("is_current", F.col("valid_to").isNull())


def build_identity_clusters(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster customers that share an email address or phone number, directly or transitively.

    The cluster id is the smallest customer id in the cluster. Each customer is linked only to the smallest customer id
    with the same contact, so a widely shared contact adds one edge per customer rather than one per pair.
    """
    contacts = materialize(_extract_contacts(events, rules))
    edges = with_group_aggregate(
        contacts, "contact", F.min("customer_id").alias("first_holder"), "customer_id"
    )
    clusters = connected_components(edges.select("customer_id", "first_holder")).toDF(
        "customer_id", "cluster_id"
    )
    clusters_with_size = with_group_aggregate(
        clusters, "cluster_id", F.count("*").alias("cluster_size"), "customer_id"
    )
    return (
        contacts.select("customer_id")
        .distinct()
        .join(clusters_with_size, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def _extract_contacts(events: DataFrame, rules: Rules) -> DataFrame:
    """Return each customer's distinct contacts, replacing empty values and placeholder emails with null."""
    email = ascii_lower(F.trim("email"))
    phone = F.trim("phone")
    contacts = F.array(
        F.when(
            (email != "") & ~email.endswith(".invalid"),
            F.concat(F.lit("email:"), email),
        ),
        F.when(phone != "", F.concat(F.lit("phone:"), phone)),
    )
    return (
        filter_valid_rows(events, rules)
        .select(
            *(
                order_field(f"customer.{name}")
                for name in ("customer_id", "email", "phone")
            )
        )
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", F.explode(contacts).alias("contact"))
        .distinct()
    )
