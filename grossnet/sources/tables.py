"""Table schemas, the table bundle and the conformed table scan.

Every table of the star schema has one declared Spark schema.  Reads go
through ``Tables``, which opens each Parquet table lazily and casts it to that
schema, so operators always see the same column types whatever the storage
wrote.  Casting a column to its own type is free, and Catalyst still prunes
columns and pushes filters into the Parquet scan through the projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.functions.fiscal import fiscal_year


def _schema(spec: str) -> T.StructType:
    return T._parse_datatype_string(spec)


# Declared column types of each table, in stored column order.
SCHEMAS: dict[str, str] = {
    "dim_customer": (
        "customer_code bigint, customer string, platform string, channel string, "
        "market string, sub_zone string, region string"
    ),
    "dim_product": (
        "product_code string, division string, segment string, category string, "
        "product string, variant string"
    ),
    "fact_gross_price": "product_code string, fiscal_year int, gross_price decimal(12,4)",
    "fact_cost_of_goods": (
        "product_code string, fiscal_year int, manufacturing_cost decimal(12,4), freight_cost decimal(12,4)"
    ),
    "fact_pre_invoice_deductions": (
        "customer_code bigint, fiscal_year int, pre_invoice_discount_pct decimal(6,4)"
    ),
    "fact_post_invoice_deductions": (
        "customer_code bigint, product_code string, date date, "
        "discounts_pct decimal(6,4), other_deductions_pct decimal(6,4)"
    ),
    "fact_sales_monthly": (
        "date date, product_code string, customer_code bigint, sold_quantity bigint, "
        "fiscal_year int, loaded_at timestamp"
    ),
    "fact_forecast_monthly": (
        "date date, fiscal_year int, product_code string, customer_code bigint, "
        "forecast_quantity bigint"
    ),
    "fact_invoice_lines": (
        "invoice_id bigint, line_number int, invoice_date date, customer_code bigint, product_code string, "
        "quantity bigint, net_price decimal(12,2)"
    ),
    "expenses": "expense_id bigint, date date, category string, amount decimal(12,2), note string",
    "student_marks": "student_id bigint, student_name string, marks int",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    return _schema(SCHEMAS[name])


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or holds an incompatible type."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of ``name`` with their declared types.

    A missing ``fiscal_year`` on a dated fact is derived from its date.  Any other
    missing column, or a stored type that cannot be read as the declared one
    (text where a number is declared, for example), raises ``SchemaMismatch``.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema_of(name).fields:
        if field.name not in stored:
            if field.name == "fiscal_year" and "date" in stored:
                cols.append(fiscal_year(F.col("date")).alias("fiscal_year"))
                continue
            raise SchemaMismatch(f"{name}: column {field.name!r} is missing")
        have = stored[field.name]
        if not _compatible(have, field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        cols.append(col if have == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _compatible(have: T.DataType, want: T.DataType) -> bool:
    """Whether every value of type ``have`` is one of ``want``, but for the time of day of a date."""
    digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    if have == want:
        return True
    if type(want) in digits:
        return type(have) in digits or isinstance(have, T.DecimalType) and have.scale == 0
    if isinstance(want, T.DecimalType):
        return type(have) in digits or isinstance(have, T.DecimalType) and have.scale <= want.scale
    if isinstance(want, T.TimestampType):
        return isinstance(have, (T.TimestampType, T.TimestampNTZType))
    if isinstance(want, T.DateType):
        return isinstance(have, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return isinstance(want, T.StringType) and isinstance(have, T.StringType)


# Columns that hold names typed by people; codes are not among them.
NAMES = ("customer", "platform", "channel", "market", "sub_zone", "region", "division", "segment", "category", "product", "variant", "student_name")


def collated(df: DataFrame, collation: str | None) -> DataFrame:
    """``df`` with its name columns compared by ``collation``; without one, ``df`` itself."""
    names = [c for c in df.columns if c in NAMES] if collation else []
    return df.withColumns({c: F.collate(c, collation) for c in names}) if names else df


class Tables:
    """The star-schema tables under one folder, read lazily and conformed.

    ``Tables(spark, base_dir)["fact_sales_monthly"]`` reads
    ``base_dir/fact_sales_monthly.parquet``.  ``Tables.catalog(spark, "sales_db")`` reads
    the tables of that database in Spark's catalog.  ``replace`` returns a bundle in which
    some tables are other DataFrames, for instance the clean tables of the load
    jobs or a micro-batch of a stream, so every operator runs unchanged on them.

    By default names match exactly.  With ``collation``, for instance "UNICODE_CI_AI", the columns of NAMES compare
    by it in joins, groups, filters and sorts: that one takes ``Café`` and ``CAFE`` for one name.
    """

    def __init__(self, spark: SparkSession, base_dir: str, frames: dict[str, DataFrame] | None = None, collation: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.collation = collation
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def catalog(cls, spark: SparkSession, database: str, collation: str | None = None) -> "Tables":
        """The declared tables that ``database`` of Spark's catalog holds."""
        held = [name for name in SCHEMAS if spark.catalog.tableExists(f"{database}.{name}")]
        return cls(spark, "", {name: collated(conform(spark.table(f"{database}.{name}"), name), collation) for name in held}, collation)

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The stored table as written, without conforming."""
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = collated(conform(self.raw(name), name), self.collation)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, merged, self.collation)


def table_scan(t: Tables, name: str = "fact_sales_monthly") -> DataFrame:
    """All rows of table ``name`` with its declared column types.

    Repeated rows, nulls and values pass through unchanged; nothing is trimmed,
    recased, dropped or added.
    """
    return t[name]


def table_scan_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_scan(Tables(spark, base_dir), "fact_sales_monthly")


# Reference SQL (DuckDB) for the sales scan.  The arrival time is given as UTC
# wall time without a zone, as Spark returns timestamps to Python.
TABLE_SCAN_SQL = "SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM fact_sales_monthly"
