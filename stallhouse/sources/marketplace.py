"""Source datasets for reports, read from a warehouse or derived directly from raw tables."""

from pyspark.sql import DataFrame, SparkSession

from stallhouse import tables
from stallhouse.operators import history, star
from stallhouse.operators.access import SellerTables
from stallhouse.operators.cleaning import clean_clicks, clean_customers, clean_orders
from stallhouse.sources.messages import extract_customer_candidates
from stallhouse.sources.raw import RAW_SCHEMAS, RawTables
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table


class Marketplace:
    """The silver and gold tables as lazy DataFrames over a directory of raw tables.

    Nothing is written. Facts, products and sellers match a single full load of bronze;
    SCD2 histories match daily incremental loads.
    """

    order_grain = "order"

    def __init__(self, spark: SparkSession, location: str, inputs: str | None = None):
        self.raw = RawTables(spark, location)
        self._inputs = inputs

    def input(self, name: str) -> DataFrame:
        """Read a raw input outside the medallion layers, such as messages, responses or requests."""
        return RawTables(self.raw.spark, self._inputs or self.raw.folder).read(name)

    def unloaded(self, table: Table) -> DataFrame:
        """Return the unprocessed rows of a bronze table, pending the next silver load."""
        return self.bronze(table).limit(0)

    def loaded_orders(self) -> DataFrame:
        """Return rows with the keys of the orders already loaded into silver."""
        return self.valid_orders().select("order_id").distinct()

    def bronze(self, table: Table) -> DataFrame:
        """Read a bronze table."""
        return self.raw.history(table)

    def erasure_log(self) -> DataFrame:
        """Read the log of past erasures."""
        return self.raw.history(tables.ERASURE_LOG)

    def order_messages(self) -> DataFrame:
        """Read the retained raw order messages."""
        return self.input("order_messages")

    def valid_orders(self) -> DataFrame:
        """Return all valid order lines, including duplicates."""
        return clean_orders(self.bronze(tables.BRONZE_ORDERS))

    def valid_clicks(self) -> DataFrame:
        """Return all valid clicks, including duplicates."""
        return clean_clicks(self.bronze(tables.BRONZE_CLICKSTREAM))

    def complete_customers(self) -> DataFrame:
        """Return each customer's first-seen record, if it is complete."""
        return clean_customers(self.bronze(tables.BRONZE_CUSTOMER))

    def sightings(self, dimension: history.DimensionSpec) -> DataFrame:
        """Return a dimension's snapshots per key and load date."""
        if dimension is history.CUSTOMERS:
            candidates_df = extract_customer_candidates(self.order_messages())
            return history.get_customer_snapshots(
                self.bronze(tables.BRONZE_CUSTOMER), candidates_df
            )
        table = (
            tables.BRONZE_PRODUCT
            if dimension is history.PRODUCTS
            else tables.BRONZE_SELLER
        )
        return history.get_daily_snapshots(self.bronze(table), dimension)

    def product_history(self) -> DataFrame:
        """Return the SCD2 history of all products."""
        return history.build_scd2_history(
            self.sightings(history.PRODUCTS), history.PRODUCTS
        )

    def seller_history(self) -> DataFrame:
        """Return the SCD2 history of all sellers."""
        return history.build_scd2_history(
            self.sightings(history.SELLERS), history.SELLERS
        )

    def customers(self) -> DataFrame:
        """Return the customer dimension."""
        history_df = history.build_scd2_history(
            self.sightings(history.CUSTOMERS), history.CUSTOMERS
        )
        return history_df.filter("is_current").select(*tables.GOLD_CUSTOMER.columns)

    def products(self) -> DataFrame:
        """Return the product dimension."""
        latest_df = history.get_latest_records(
            self.bronze(tables.BRONZE_PRODUCT), history.PRODUCTS
        )
        return latest_df.select(*tables.GOLD_PRODUCT.columns)

    def sellers(self) -> DataFrame:
        """Return the seller dimension."""
        latest_df = history.get_latest_records(
            self.bronze(tables.BRONZE_SELLER), history.SELLERS
        )
        return latest_df.select(*tables.GOLD_SELLER.columns)

    def orders(self, grain: str | None = None) -> DataFrame:
        """Return the order fact, with each row's current seller."""
        latest_df = star.deduplicate_orders(
            self.valid_orders(), grain or self.order_grain
        )
        return star.build_order_fact(latest_df, self.products()).select(
            *tables.GOLD_ORDERS.columns
        )

    def lines(self) -> DataFrame:
        """Return the order fact at line grain, omitting sellers to avoid the join to products."""
        latest_df = star.deduplicate_orders(self.valid_orders(), "line")
        return star.with_order_measures(latest_df).drop("load_datetime")

    def clicks(self) -> DataFrame:
        """Return the click fact."""
        latest_df = star.deduplicate_clicks(self.valid_clicks())
        return star.build_click_fact(latest_df).select(*tables.GOLD_CLICKSTREAM.columns)

    def seller_tables(self) -> SellerTables:
        """Return sellers, products and orders with no row-level access filter applied."""
        return SellerTables(
            self.sellers(), self.products(), self.orders(), self.order_grain
        )


class StoredMarketplace(Marketplace):
    """A ``Marketplace`` that reads persisted warehouse tables where available.

    If no ``inputs`` directory is given, raw inputs come from the warehouse's landing tables.
    """

    def __init__(self, spark: SparkSession, location: str, inputs: str | None = None):
        super().__init__(spark, location, inputs)
        self.warehouse = Warehouse.open(spark, location)
        self.order_grain = self.warehouse.settings.order_grain

    def bronze(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    def erasure_log(self) -> DataFrame:
        return self.warehouse.read(tables.ERASURE_LOG)

    def input(self, name: str) -> DataFrame:
        if self._inputs:
            return super().input(name)
        if name in tables.LANDING_TABLES:
            return self.warehouse.read(tables.LANDING_TABLES[name]).drop("outcome")
        return self.raw.spark.createDataFrame([], RAW_SCHEMAS[name])

    def unloaded(self, table: Table) -> DataFrame:
        return self.warehouse.read_unprocessed(table, tables.SILVER_TABLE_LOOKUP[table])

    def loaded_orders(self) -> DataFrame:
        return self.warehouse.read(tables.SILVER_ORDERS)

    def product_history(self) -> DataFrame:
        return self.warehouse.read(tables.SILVER_PRODUCT)

    def seller_history(self) -> DataFrame:
        return self.warehouse.read(tables.SILVER_SELLER)

    def customers(self) -> DataFrame:
        return self.warehouse.read(tables.GOLD_CUSTOMER)

    def products(self) -> DataFrame:
        return self.warehouse.read(tables.GOLD_PRODUCT)

    def sellers(self) -> DataFrame:
        return self.warehouse.read(tables.GOLD_SELLER)

    def orders(self, grain: str | None = None) -> DataFrame:
        if grain in (None, self.order_grain):
            return self.warehouse.read(tables.GOLD_ORDERS)
        return super().orders(grain)

    def lines(self) -> DataFrame:
        return (
            self.orders().drop("seller_id")
            if self.order_grain == "line"
            else super().lines()
        )

    def clicks(self) -> DataFrame:
        return self.warehouse.read(tables.GOLD_CLICKSTREAM)


def open_marketplace(
    spark: SparkSession, location: str, inputs: str | None = None
) -> Marketplace:
    """Open the marketplace at a location that contains either a warehouse or raw tables.

    ``inputs`` is a separate directory of raw tables that supplies data not yet loaded.
    """
    marketplace_cls = (
        StoredMarketplace if Warehouse.exists(spark, location) else Marketplace
    )
    return marketplace_cls(spark, location, inputs)
