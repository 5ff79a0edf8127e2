"""Named input tables of the lakehouse, stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STATION_RECORDS = "station_records"
BRONZE_LINES = "bronze_lines"
PAGE_PROBES = "page_probes"
REGISTRY_PAGES = "registry_pages"
PRICE_SURVEYS = "price_surveys"
UNIT_SPELLINGS = "unit_spellings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet" if "://" in root else os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
