"""Loading the sales tables the invoice reports read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.tables import read_table

INVOICES = "customer_invoices"
ORDERS = "sale_orders"
PARTS = "order_parts"
TAX_PRICES = "part_tax_prices"
REGIONS = "tax_regions"


@dataclass(frozen=True)
class SalesTables:
    """The five tables of the invoice report, as lazily read DataFrames."""

    invoices: DataFrame
    orders: DataFrame
    parts: DataFrame
    tax_prices: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "SalesTables":
        return cls(read_table(spark, source, INVOICES), read_table(spark, source, ORDERS),
                   read_table(spark, source, PARTS), read_table(spark, source, TAX_PRICES),
                   read_table(spark, source, REGIONS))

    def args(self) -> tuple[DataFrame, ...]:
        return (self.invoices, self.orders, self.parts, self.tax_prices, self.regions)
