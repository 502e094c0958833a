"""Serve role-specific views from a single stored copy of each table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.governance.masking import ANALYST, GRANTS, mask_pii
from tillroll.governance.tagging import build_tag_inventory
from tillroll.jobs.dimensions import merge_staged
from tillroll.jobs.layers import open_or_build_warehouse
from tillroll.jobs.staging import load_stg_customer_loyalty
from tillroll.model.raw import DEFAULT_RUN_TIME, INITIAL_LOAD_TIME
from tillroll.model.staging import STG_CUSTOMER_LOYALTY
from tillroll.plans.dimensions import MEMBERS
from tillroll.session import union_all
from tillroll.sources.warehouse import Warehouse

MEMBER_PROFILE_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "e_mail",
    "phone_number",
    "birthday_date",
    "city",
    "sign_up_date",
)


def mask_customers_for_analyst(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the loyalty members and return them with PII masked for the analyst role."""
    staged_df = load_stg_customer_loyalty(spark, source, target)
    return mask_pii(staged_df, ANALYST).selectExpr(
        *STG_CUSTOMER_LOYALTY.business_columns
    )


def mask_members_by_role(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    roles: Sequence[str] = tuple(GRANTS),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage and load the members, then return one row per member and role, masked for that role."""
    warehouse = Warehouse(spark, target)
    load_stg_customer_loyalty(spark, source, warehouse.root, run_time)
    merge_staged(warehouse, warehouse, MEMBERS, run_time, INITIAL_LOAD_TIME)
    members_df = warehouse.read(MEMBERS.table)
    return union_all(
        mask_pii(members_df, role).select(
            F.lit(role).alias("role_name"), *MEMBER_PROFILE_COLUMNS
        )
        for role in roles
    )


def governance_tag_inventory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cost_center: str | None = None,
) -> DataFrame:
    """Return the warehouse's tags with their coverage counts, building the layers first if needed."""
    _, warehouse = open_or_build_warehouse(spark, source, target, cost_center)
    return build_tag_inventory(warehouse)
