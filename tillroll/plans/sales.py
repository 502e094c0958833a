"""Read sales and their dimensions for analysis, from a warehouse or directly from raw tables.

Only the dimensions that an analysis requests are joined. Each join adds the dimension's
attributes to every row and sets the natural key to null where there is no match.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cost_of_goods, total
from tillroll.functions.times import date_sql, month_start
from tillroll.model import star
from tillroll.model.reporting import (
    ITEM_LABELS,
    LOCATION_LABELS,
    RPT_MONTHLY_MENU_SALES,
)
from tillroll.model.staging import (
    DIETARY_FLAGS,
    STG_CUSTOMER_LOYALTY,
    STG_LOCATION,
    STG_MENU,
    STG_ORDER_DETAIL,
    STG_ORDER_HEADER,
    StagedTable,
)
from tillroll.operators.changes import get_final_states, opened_versions
from tillroll.operators.joins import link, lookup, lookup_as_of
from tillroll.operators.salting import plan_salt
from tillroll.operators.screening import get_valid_rows
from tillroll.plans.dimensions import (
    MEMBERS,
    MENU,
    find_dimension_changes,
    validate_all_deliveries,
    with_city_facts,
)
from tillroll.plans.fact import (
    LINE_KEY,
    ORDER_COLUMNS,
    ORDER_KEY,
    rename_line_measures,
    plan_order_salt,
    with_items,
    with_orders,
)
from tillroll.plans.report import REPORT_FILTER, monthly_menu_sales
from tillroll.plans.staging import staged_rows
from tillroll.session import Save, run_in_parallel, keep
from tillroll.sources.extract import TableSource, open_tables
from tillroll.sources.warehouse import Warehouse

ITEM_ATTRIBUTES = (*ITEM_LABELS, *DIETARY_FLAGS, "cost_of_goods_usd", "sale_price_usd")


class Sales(ABC):
    """Base class for reading sales that have a valid order line and a valid header.

    `save` materializes small intermediate tables. `valid_rows` holds the rows of tables that are already validated.
    """

    def __init__(
        self,
        tables: TableSource,
        save: Save = keep,
        valid_rows: Mapping[StagedTable, DataFrame] | None = None,
    ):
        self.tables = tables
        self.save = save
        self._screened = valid_rows or {}

    def usable(self, table: StagedTable) -> DataFrame:
        """Return staged rows deduplicated by key, excluding keys with conflicting rows."""
        if table in self._screened:
            return self._screened[table]
        return get_valid_rows(staged_rows(self.tables, table), table.key, self.save)

    def report_lines(self) -> DataFrame:
        """Return the lines included in the monthly report, with item and location attributes."""
        return self.lines(items=True, places=True).filter(REPORT_FILTER)

    def monthly_report(self) -> DataFrame:
        return monthly_menu_sales(self.report_lines())

    def lines_as_of_sale(self) -> DataFrame:
        """Join each line to its menu item version as of the order timestamp and compute COGS."""
        lines = self.lines().select(
            LINE_KEY, "order_ts", "menu_item_id", "quantity", "line_price"
        )
        versions = self.menu_versions().selectExpr(
            "menu_item_id", "valid_from", *ITEM_ATTRIBUTES
        )
        joined_lines = lookup_as_of(
            lines, versions, "menu_item_id", "order_ts", reach_back=True
        )
        return joined_lines.withColumn("cogs_amount", cost_of_goods())

    @abstractmethod
    def lines(
        self, *, items: bool = False, places: bool = False, members: bool = False
    ) -> DataFrame:
        """Return one row per line with its order's columns, `order_date` and `month_start_date`.

        Both dates are null outside the calendar range. `items` also adds `cogs_amount`.
        """

    @abstractmethod
    def orders(
        self,
        *group_by: str,
        items: bool = False,
        places: bool = False,
        members: bool = False,
    ) -> DataFrame:
        """Aggregate `lines` by order and the menu item columns in `group_by`.

        The aggregates are `line_count`, `quantity`, `line_price` and, with `items`, `cogs_amount`.
        """

    @abstractmethod
    def items(self) -> DataFrame:
        """Return the active menu items that new sales join to."""

    @abstractmethod
    def members(self) -> DataFrame:
        """Return the active loyalty members that new sales join to, with PII columns tagged."""

    @abstractmethod
    def places(self) -> DataFrame:
        """Return the sales locations with their city's currency and population."""

    @abstractmethod
    def menu_versions(self) -> DataFrame:
        """Return the menu's version history after all deliveries."""

    @abstractmethod
    def members_ever(self) -> DataFrame:
        """Return each member's latest record after all deliveries, including deleted members."""


class DerivedSales(Sales):
    """Sales computed on demand from raw or staged tables, matching the result of an initial load."""

    def lines(
        self, *, items: bool = False, places: bool = False, members: bool = False
    ) -> DataFrame:
        lines, orders = self._lines_and_headers(places, members)
        joined_lines = with_orders(
            lines, orders, plan_order_salt(staged_rows(self.tables, STG_ORDER_DETAIL))
        )
        return self.link_items(joined_lines) if items else joined_lines

    def orders(
        self,
        *group_by: str,
        items: bool = False,
        places: bool = False,
        members: bool = False,
    ) -> DataFrame:
        lines, orders = self._lines_and_headers(places, members)
        line_measures = rename_line_measures(self.link_items(lines) if items else lines)
        # Aggregate before the join to avoid skew: even the largest order is reduced to at most one row per item.
        return (
            line_measures.groupBy(ORDER_KEY, *group_by)
            .agg(*_line_sums(items))
            .join(orders, ORDER_KEY)
        )

    def items(self) -> DataFrame:
        return self.usable(STG_MENU)

    def members(self) -> DataFrame:
        return self.usable(STG_CUSTOMER_LOYALTY).to(
            STG_CUSTOMER_LOYALTY.business_schema
        )

    def places(self) -> DataFrame:
        return with_city_facts(self.usable(STG_LOCATION), self.tables)

    def menu_versions(self) -> DataFrame:
        return opened_versions(
            find_dimension_changes(validate_all_deliveries(self.tables, MENU), MENU)
        )

    def members_ever(self) -> DataFrame:
        return get_final_states(
            find_dimension_changes(
                validate_all_deliveries(self.tables, MEMBERS), MEMBERS
            )
        )

    def link_items(self, lines: DataFrame) -> DataFrame:
        """Add menu item attributes and COGS to each line."""
        return with_items(
            lines, self.items().selectExpr("menu_item_id", *ITEM_ATTRIBUTES)
        )

    def link_headers(
        self, headers: DataFrame, *, places: bool = False, members: bool = False
    ) -> DataFrame:
        """Return the valid staged headers with date columns, joined to the requested dimensions."""
        orders = get_valid_rows(headers, ORDER_KEY, self.save).selectExpr(
            *ORDER_COLUMNS
        )
        for should_join, table, labels in (
            (members, STG_CUSTOMER_LOYALTY, ()),
            (places, STG_LOCATION, LOCATION_LABELS),
        ):
            if should_join:
                dimension_rows = self.usable(table).selectExpr(table.key, *labels)
                orders = link(
                    orders,
                    dimension_rows,
                    table.key,
                    plan_salt(headers, table.key, ORDER_KEY),
                )
        orders_with_date = orders.withColumn("order_date", calendar_day("order_ts"))
        return orders_with_date.withColumn(
            "month_start_date", month_start("order_date")
        )

    def _lines_and_headers(self, places: bool, members: bool) -> list[DataFrame]:
        return run_in_parallel(
            self.tables.spark,
            lambda: self.usable(STG_ORDER_DETAIL),
            lambda: self.link_headers(
                staged_rows(self.tables, STG_ORDER_HEADER),
                places=places,
                members=members,
            ),
        )


class StoredSales(Sales):
    """Sales read from the stored star schema, including corrections."""

    def monthly_report(self) -> DataFrame:
        report_exists = self.tables.exists(RPT_MONTHLY_MENU_SALES)
        return (
            self.tables.read(RPT_MONTHLY_MENU_SALES)
            if report_exists
            else super().monthly_report()
        )

    def lines(
        self, *, items: bool = False, places: bool = False, members: bool = False
    ) -> DataFrame:
        lines = self.tables.read(star.FACT_ORDER_LINE).withColumnRenamed(
            "order_month", "month_start_date"
        )
        if places:
            labels = self.places().select("dim_location_sk", *LOCATION_LABELS)
            lines = lookup(
                lines,
                labels,
                "dim_location_sk",
                salt=plan_salt(lines, "dim_location_sk", LINE_KEY),
            )
        if items:
            lines = lookup(
                lines,
                self.menu_versions().select("dim_menu_sk", *ITEM_ATTRIBUTES),
                "dim_menu_sk",
            )
        unjoined_keys = [
            key
            for key, is_joined in (("menu_item_id", items), ("customer_id", members))
            if not is_joined
        ]
        return lines.withColumns({key: F.col(f"source_{key}") for key in unjoined_keys})

    def orders(
        self,
        *group_by: str,
        items: bool = False,
        places: bool = False,
        members: bool = False,
    ) -> DataFrame:
        order_columns = (
            *ORDER_COLUMNS,
            "order_date",
            "month_start_date",
            *(LOCATION_LABELS if places else ()),
        )
        lines = self.lines(items=items, places=places, members=members)
        return lines.groupBy(*order_columns, *group_by).agg(*_line_sums(items))

    def items(self) -> DataFrame:
        return self.menu_versions().filter(MENU.live)

    def members(self) -> DataFrame:
        return self.members_ever().filter(MEMBERS.live)

    def places(self) -> DataFrame:
        return self.tables.read(star.DIM_LOCATION)

    def menu_versions(self) -> DataFrame:
        return self.tables.read(star.DIM_MENU)

    def members_ever(self) -> DataFrame:
        return self.tables.read(star.DIM_CUSTOMER)


def open_sales(spark: SparkSession, source: str) -> Sales:
    """Return `StoredSales` if `source` is a warehouse with a loaded fact table, otherwise `DerivedSales`."""
    tables = open_tables(spark, source)
    is_loaded = isinstance(tables, Warehouse) and tables.exists(star.FACT_ORDER_LINE)
    return StoredSales(tables) if is_loaded else DerivedSales(tables)


def calendar_day(timestamp_column: str) -> Column:
    """Cast a timestamp to a date, returning null outside the standard calendar range."""
    date_expr = f"CAST({timestamp_column} AS DATE)"
    start_date = date_sql(star.CALENDAR_START)
    end_date = date_sql(star.CALENDAR_END)
    return F.expr(
        f"IF({date_expr} >= {start_date} AND {date_expr} <= {end_date}, {date_expr}, NULL)"
    )


def _line_sums(include_cogs: bool) -> list[Column]:
    amounts = ("line_price", "cogs_amount") if include_cogs else ("line_price",)
    counts = (F.expr("count(*) AS line_count"), F.expr("sum(quantity) AS quantity"))
    return [*counts, *(total(name).alias(name) for name in amounts)]
