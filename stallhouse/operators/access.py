"""Row-level access control: sellers see their own rows and administrators see all rows.

Scoping only filters query results and does not restrict direct access to warehouse files. Give
sellers extracts or run queries on their behalf, and never expose the warehouse location.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.star import sales_by_seller
from stallhouse.vocabulary import ADMINISTRATORS


def seller_predicate(
    principal: str | None = None, administrators: Collection[str] = ADMINISTRATORS
) -> Column:
    """Return the ``seller_id`` row filter for ``principal``, which defaults to the session user.

    The predicate folds to a constant or to an equality that is pushed down to the Parquet scan.
    Rows with a null ``seller_id`` are visible only to administrators.
    """
    user = F.current_user() if principal is None else F.lit(principal)
    return user.isin(list(administrators)) | F.col("seller_id").eqNullSafe(user)


@dataclass(frozen=True)
class SellerTables:
    """The gold tables that sellers may read. Customers and clicks are excluded."""

    seller: DataFrame
    product: DataFrame
    orders: DataFrame
    order_grain: str = "order"

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by gold table name."""
        return {"seller": self.seller, "product": self.product, "orders": self.orders}

    def scoped_to(
        self,
        principal: str | None = None,
        administrators: Collection[str] = ADMINISTRATORS,
    ) -> "SellerTables":
        """Return these tables filtered to the rows the principal may access."""
        row_filter = seller_predicate(principal, administrators)
        scoped_tables = {
            name: df.filter(row_filter) for name, df in self.by_name().items()
        }
        return SellerTables(**scoped_tables, order_grain=self.order_grain)

    def sales(self) -> DataFrame:
        """Build the sales-by-seller report from these tables."""
        return sales_by_seller(self.seller, self.orders, self.order_grain)

    def create_views(self, prefix: str) -> None:
        """Register the tables and sales report as temp views, such as ``<prefix>seller``."""
        for name, df in {**self.by_name(), "sales_by_seller": self.sales()}.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
