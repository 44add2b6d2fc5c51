"""Readers for the shop tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("shop_orders", "shop_customers", "shop_products", "shop_returns", "landing_lines", "landing_json")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_pattern(path: str) -> str:
    """A pattern that only this path fits; a stream takes a table of a single file only as a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder; Parquet lets Catalyst prune columns and push filters."""
    return spark.read.parquet(table_path(root, name))


class ShopData:
    """The raw shop tables of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.root, "shop_orders")

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.root, "shop_customers")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.root, "shop_products")

    @property
    def returns(self) -> DataFrame:
        return read_table(self.spark, self.root, "shop_returns")

    @property
    def landing_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "landing_lines")

    @property
    def landing_json(self) -> DataFrame:
        return read_table(self.spark, self.root, "landing_json")
