"""Identity resolution: group customer keys that refer to the same entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.text import ascii_lower
from histore.operators.components import connected_components
from histore.operators.joins import null_safe_join
from histore.sources.schemas import read_source
from histore.sources.snapshots import CUSTOMERS


def extract_contact_points(customers: DataFrame) -> DataFrame:
    """Return each customer's normalised current and historical phones and addresses, excluding placeholders."""
    digits = F.regexp_replace("c_phone", "[^0-9]+", "")
    normalised = customers.select(
        F.col("c_custkey").alias("customer_id"),
        F.when(F.col("c_phone").rlike("[1-9]"), digits).alias("phone"),
        ascii_lower(F.trim("c_address")).alias("address"),
    )
    return (
        normalised.unpivot("customer_id", ["phone", "address"], "kind", "text")
        .filter("text <> ''")
        .distinct()
    )


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Group customers by shared contact points and return each with its group's minimum key and size.

    Customers sharing a contact point are linked only to the lowest customer ID among them, so a shared
    switchboard number produces one edge per customer rather than one per pair.
    """
    customers = customers.filter("c_custkey IS NOT NULL")
    contacts = extract_contact_points(customers)
    contact_stats = contacts.groupBy("kind", "text").agg(
        F.expr("min(customer_id) AS first_id"), F.expr("count(*) AS users")
    )
    edges = null_safe_join(
        contacts, contact_stats.filter("users > 1"), ["kind", "text"]
    )
    members = connected_components(edges, "customer_id", "first_id").toDF(
        "customer_id", "master_customer_id"
    )

    group_sizes = members.groupBy("master_customer_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    customer_groups = null_safe_join(
        members, group_sizes, ["master_customer_id"]
    ).unionByName(group_sizes.selectExpr("master_customer_id AS customer_id", "*"))
    customer_ids = customers.selectExpr("c_custkey AS customer_id").distinct()
    return customer_ids.join(customer_groups, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(master_customer_id, customer_id) AS master_customer_id",
        "coalesce(group_size, 1) AS group_size",
    )


def same_as_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the same-as link by grouping customer keys transitively on shared phones or addresses."""
    return resolve_customer_identities(read_source(spark, source_dir, CUSTOMERS))
