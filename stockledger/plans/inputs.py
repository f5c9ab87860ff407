"""Lazy, typed access to the raw tables of one ledger folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockledger.sources.tables import read_table


class Inputs:
    """The eight raw tables under ``root``, each read once under its declared schema."""

    def __init__(self, spark: SparkSession, root: str, fmt: str | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @cached_property
    def product_log(self) -> DataFrame:
        return self.read("product_log")

    @cached_property
    def product_changes(self) -> DataFrame:
        return self.read("product_changes")

    @cached_property
    def material_log(self) -> DataFrame:
        return self.read("material_log")

    @cached_property
    def material_changes(self) -> DataFrame:
        return self.read("material_changes")

    @cached_property
    def gtin_skus(self) -> DataFrame:
        return self.read("gtin_skus")

    @cached_property
    def customer_skus(self) -> DataFrame:
        return self.read("customer_skus")

    @cached_property
    def production_forecast(self) -> DataFrame:
        return self.read("production_forecast")

    @cached_property
    def planned_shipments(self) -> DataFrame:
        return self.read("planned_shipments")
