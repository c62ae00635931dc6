"""The feeds as CSV files: fields bound by position, then typed like the Parquet feeds.

A CSV feed has a header line, which is skipped; fields are bound to the
feed's columns by position, whatever the header says.  Short rows are
tolerated (missing fields are null), doubled quotes escape a quote, and
``multi_line`` allows line breaks inside quoted fields (it keeps each file
in one split, so leave it off for large single-line files).  Ids are
trimmed and rows with a blank id are dropped.  Typed columns are then cast
strictly: a value that does not parse fails the load.

The category feed carries no row number, so one is made from the file
path, the split's starting offset and the row's place in the split, which
keeps the file order the latest-row-wins rule needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderwell.functions.text import strip_ws
from orderwell.sources.feeds import ORDER_COLUMNS

FEED_COLUMNS = {
    "purchase_orders": ORDER_COLUMNS,
    "supplier_records": ("id", "name", "email", "rating", "country", "active", "created_at"),
    "catalog_products": ("id", "name", "category_id", "sku", "price"),
    "product_categories": ("id", "name", "parent_id"),
}

FEED_TYPES = {
    "purchase_orders": {
        "quantity": "int",
        "unit_price": "decimal(18,2)",
        "total_price": "decimal(18,2)",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "catalog_products": {"price": "decimal(18,2)"},
}


def scan_csv(spark: SparkSession, path: str, columns, multi_line: bool = False) -> DataFrame:
    """All-text rows of a CSV file or folder, fields bound to ``columns`` by position."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    rows = spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=True,
        escape='"',
        multiLine=multi_line,
        mode="PERMISSIVE",
    )
    return rows.withColumn("id", strip_ws("id")).filter(F.col("id").isNotNull() & (F.col("id") != ""))


def read_csv_feed(spark: SparkSession, csv_dir: str, name: str, multi_line: bool = False) -> DataFrame:
    """One feed from ``csv_dir/name.csv`` with the column names and types of the Parquet feed."""
    path = f"{csv_dir.rstrip('/')}/{name}.csv"
    if name == "product_categories":
        rows = scan_csv(spark, path, FEED_COLUMNS[name], multi_line).select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        # Only the order of row_no matters: rank rows by their place in the files.
        order = F.struct("_file", "_block", "_pos")
        return rows.select(*FEED_COLUMNS[name], order.alias("row_no"))
    rows = scan_csv(spark, path, FEED_COLUMNS[name], multi_line)
    casts = FEED_TYPES.get(name, {})
    empty_as_null = {c: F.nullif(F.col(c), F.lit("")) for c in casts}
    return rows.select(
        *[
            (empty_as_null[c].cast(casts[c]) if c in casts else F.col(c)).alias(c)
            for c in FEED_COLUMNS[name]
        ]
    )
