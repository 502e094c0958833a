"""Identity resolution for members with multiple loyalty ids."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import find_connected_components
from tillroll.operators.joins import lookup
from tillroll.plans.sales import open_sales

# Values with fewer digits are placeholders or extensions rather than phone numbers.
MIN_PHONE_DIGITS = 7


def link_duplicate_members(spark: SparkSession, source: str) -> DataFrame:
    """Return every member with the minimum customer id and the size of their duplicate group."""
    return group_people(open_sales(spark, source).members())


def group_people(members: DataFrame) -> DataFrame:
    """Group members that are transitively linked by a shared e-mail address or phone number.

    Each member is linked only to the minimum id with the same contact, so the number of edges
    grows linearly rather than quadratically with the number of members sharing a contact.
    """
    email_sql = f"IF(contains(e_mail, '@'), translate(e_mail, '{ascii_uppercase}', '{ascii_lowercase}'), NULL)"
    phone_sql = f"IF(length(digits) >= {MIN_PHONE_DIGITS}, digits, NULL)"
    contacts = (
        members.withColumn("digits", F.regexp_replace("phone_number", "[^0-9]+", ""))
        .selectExpr(
            "customer_id", f"explode(array({email_sql}, {phone_sql})) AS contact"
        )
        .filter("contact IS NOT NULL")
    )
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("holders")
    )
    edges = lookup(
        contacts, contact_stats.filter("holders > 1"), "contact", "inner"
    ).select("customer_id", "first_id")

    components = find_connected_components(edges).toDF("customer_id", "person_id")
    group_sizes = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    root_members = group_sizes.withColumn("customer_id", F.col("person_id"))
    linked_members = lookup(components, group_sizes, "person_id", "inner").unionByName(
        root_members
    )
    return (
        members.select("customer_id")
        .join(linked_members, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(person_id, customer_id) AS person_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
