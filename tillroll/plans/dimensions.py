"""Dimension definitions: snapshot sources and change detection rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import date_sql, day_attributes, time_literal
from tillroll.model import star
from tillroll.model.raw import INITIAL_LOAD_TIME, RELOADS
from tillroll.model.staging import (
    STG_COUNTRY,
    STG_CUSTOMER_LOYALTY,
    STG_LOCATION,
    STG_MENU,
    StagedTable,
)
from tillroll.model.table import Table
from tillroll.operators.changes import ChangeRules, find_initial_changes
from tillroll.operators.joins import allow_skew_split
from tillroll.operators.screening import (
    REJECT_REASON,
    accepted,
    validate_keys,
    validate_table_keys,
)
from tillroll.plans.staging import clean, staged_rows
from tillroll.session import union_all
from tillroll.sources.extract import TableSource


@dataclass(frozen=True)
class Dimension:
    """A dimension table, the staging table it is merged from, and its change detection rules."""

    table: Table
    staged: StagedTable
    rules: ChangeRules

    @property
    def reloads(self) -> Table:
        """The raw table of timestamped snapshots."""
        return RELOADS[self.staged.source]

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def surrogate_key(self) -> str:
        return self.table.columns[0]

    @property
    def keeps_history(self) -> bool:
        return "valid_from" in self.table.columns

    @property
    def live(self) -> str:
        """The SQL condition for the active rows that new sales may reference."""
        if self.keeps_history:
            return "is_current"
        return "NOT is_deleted" if self.rules.retire_absent else "true"

    @property
    def rejects(self) -> Table:
        return star.rejects_table(
            self.table.name, self.staged.business_fields, self.key
        )


# A change of name, category, cost or price creates a new version of a menu item.
MENU_TRACKED_COLUMNS = (
    "menu_item_name",
    "item_category",
    "item_subcategory",
    "cost_of_goods_usd",
    "sale_price_usd",
)

MEMBER_ATTRIBUTES = tuple(
    name for name in STG_CUSTOMER_LOYALTY.business_columns if name != "customer_id"
)

MENU = Dimension(star.DIM_MENU, STG_MENU, ChangeRules(MENU_TRACKED_COLUMNS))

STRICT_MENU = Dimension(
    star.DIM_MENU_STRICT,
    STG_MENU,
    ChangeRules(
        MENU_TRACKED_COLUMNS,
        nulls_differ=True,
        retire_absent=True,
        revive_unchanged=True,
    ),
)

MEMBERS = Dimension(
    star.DIM_CUSTOMER,
    STG_CUSTOMER_LOYALTY,
    ChangeRules(
        [
            name
            for name in MEMBER_ATTRIBUTES
            if name not in ("sign_up_date", "birthday_date")
        ],
        null_as={"children_count": -1},
        retire_absent=True,
        null_key_spares_absent=True,
    ),
)

STRICT_MEMBERS = Dimension(
    star.DIM_CUSTOMER_STRICT,
    STG_CUSTOMER_LOYALTY,
    ChangeRules(
        MEMBER_ATTRIBUTES, nulls_differ=True, retire_absent=True, revive_unchanged=True
    ),
)

MEMBER_HISTORY = Dimension(
    star.DIM_CUSTOMER_HISTORY,
    STG_CUSTOMER_LOYALTY,
    ChangeRules(("city", "country", "postal_code", "favourite_brand")),
)

LOCATIONS = Dimension(
    star.DIM_LOCATION,
    STG_LOCATION,
    ChangeRules(
        [field.name for field in star.LOCATION_FIELDS if field.name != "location_id"],
        nulls_differ=True,
    ),
)


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day with its calendar attributes and a 1-based `day_number`."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.selectExpr(
        "id + 1 AS day_number",
        f"date_add({date_sql(start_date)}, CAST(id AS INT)) AS date",
    )
    return dates_df.withColumns(day_attributes("date"))


def with_city_facts(places: DataFrame, tables: TableSource) -> DataFrame:
    """Add each location's currency and city population, or nulls if the source has conflicting rows for its city."""
    cities_df = staged_rows(tables, STG_COUNTRY).select(
        "city", "country", "iso_currency", "city_population"
    )
    valid_cities_df = accepted(validate_keys(cities_df, "city", within=["country"]))
    return places.join(
        allow_skew_split(valid_cities_df, "city"), ["city", "country"], "left"
    )


def content_digest(tables: TableSource, dimension: Dimension) -> str:
    """Return a checksum of a dimension's staged input rows, independent of row order and file layout."""
    inputs = (
        (dimension.staged, STG_COUNTRY)
        if dimension is LOCATIONS
        else (dimension.staged,)
    )
    json_dfs = (
        staged_rows(tables, table).select(F.to_json(F.struct(table.business_columns)))
        for table in inputs
    )
    content_df = union_all(df.toDF("content") for df in json_dfs)
    return str(
        content_df.selectExpr("sum(CAST(xxhash64(content) AS DECIMAL(28)))").first()[0]
    )


def with_load_ts(staged_df: DataFrame, load_ts: datetime) -> DataFrame:
    return staged_df.withColumn("load_ts", time_literal(load_ts))


def read_reloads(tables: TableSource, dimension: Dimension) -> DataFrame:
    return clean(tables.read(dimension.reloads), dimension.staged)


def read_all_deliveries(tables: TableSource, dimension: Dimension) -> DataFrame:
    """Return the staged rows of the initial and all later snapshots, distinguished by `load_ts`."""
    initial_df = with_load_ts(staged_rows(tables, dimension.staged), INITIAL_LOAD_TIME)
    return initial_df.unionByName(read_reloads(tables, dimension))


def select_dimension_columns(
    validated_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Select the dimension's columns, `load_ts` and `reject_reason`, after keys have been validated on all columns."""
    dimension_columns = [
        name for name in validated_df.columns if name in dimension.table.columns
    ]
    return validated_df.selectExpr(*dimension_columns, "load_ts", REJECT_REASON)


def validate_all_deliveries(tables: TableSource, dimension: Dimension) -> DataFrame:
    """Return a validation result for each key in each snapshot."""
    return select_dimension_columns(
        validate_table_keys(
            read_all_deliveries(tables, dimension), dimension.key, within=["load_ts"]
        ),
        dimension,
    )


def find_dimension_changes(
    validated_df: DataFrame, dimension: Dimension, stored_df: DataFrame | None = None
) -> DataFrame:
    """Return the changes that validated snapshots make to `stored_df`, or to an empty dimension if it is None."""
    current_df = None
    if stored_df is not None:
        latest_df = (
            stored_df.filter(dimension.live) if dimension.keeps_history else stored_df
        )
        current_df = latest_df.withColumn("live", F.expr(dimension.live))
    return find_initial_changes(
        validated_df,
        dimension.key,
        dimension.rules,
        _collect_retirement_times(validated_df, dimension),
        current_df,
    )


def _collect_retirement_times(
    validated_df: DataFrame, dimension: Dimension
) -> list[datetime]:
    """Return the load timestamps of the snapshots that soft-delete missing keys. Collects one row per snapshot."""
    if not dimension.rules.retire_absent:
        return []
    snapshots_df = validated_df.groupBy("load_ts").agg(
        F.expr(f"any({dimension.key} IS NULL)")
    )
    skip_on_null_key = dimension.rules.null_key_spares_absent
    return sorted(
        load_ts
        for load_ts, has_null_key in snapshots_df.collect()
        if not (skip_on_null_key and has_null_key)
    )
