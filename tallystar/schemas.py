"""Explicit schemas for every table, as mappings from column names to Spark SQL types.

Schemas are never inferred: readers and writers take their columns and types from this module.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

PRICE = "decimal(18,6)"
MONEY = "decimal(18,2)"
EXACT_AMOUNT = "decimal(38,6)"

# Ingestion schemas.

XML_FILES = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "xml_text": "string",
}
POSITION = {"file_name": "string", "record_no": "int"}
ARRIVAL = {**POSITION, "received_at": "timestamp_ntz"}
TXN = {
    "txn_id": "bigint",
    "rep_id": "bigint",
    "customer_name": "string",
    "product_name": "string",
    "country": "string",
    "sale_date": "date",
    "qty": "int",
    "unitcost": PRICE,
    "currency": "string",
}
RAW_TXN = dict.fromkeys(TXN, "string")
RAW_REP = {
    "rep_code": "string",
    "surname": "string",
    "first_name": "string",
    "phone": "string",
    "hire_date": "string",
    "commission": "string",
    "territory": "string",
    "certified": "string",
}
TXN_RECORDS = {**ARRIVAL, **RAW_TXN}
REP_RECORDS = {**ARRIVAL, **RAW_REP}
REJECTS = {**POSITION, "reason": "string", "bad_field": "string", "record": "string"}
SKIPPED_FILES = {"file_path": "string", "reason": "string"}

# Normalized store tables.

REPS = {
    "rep_id": "bigint",
    "surname": "string",
    "first_name": "string",
    "phone": "string",
    "hire_date": "date",
    "commission": "double",
    "territory": "string",
    "certified": "boolean",
}
PRODUCTS = {
    "product_id": "bigint",
    "product_name": "string",
    "unitcost": PRICE,
    "currency": "string",
}
CUSTOMERS = {"customer_id": "bigint", "customer_name": "string", "country": "string"}
STAGED_SALES = {
    "sale_id": "bigint",
    "txn_id": "bigint",
    "rep_id": "bigint",
    "customer_name": "string",
    "product_name": "string",
    "country": "string",
    "sale_date": "date",
    "qty": "int",
}
SALES = {"year": "int", **STAGED_SALES}
SOURCED_SALES = {**SALES, "file_name": "string"}
LOAD_ORDERED_SALES = {
    "year": "int",
    "sale_id": "bigint",
    "load_no": "bigint",
    **STAGED_SALES,
}
TRACED_SALES = {"file_path": "string", "record_no": "int", "year": "int", **TXN}
REP_HISTORY = {
    "rep_id": "bigint",
    "version": "int",
    "territory": "string",
    "commission": "double",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

# Star schema dimension and fact tables.

PRODUCT_DIM = {**PRODUCTS, "unitcost": MONEY}
TIME_DIM = {
    "date_id": "int",
    "date": "date",
    "month": "int",
    "quarter": "int",
    "year": "int",
}
COUNTRY_DIM = {"country_name": "string"}
SALES_FACTS = {
    "sale_fact_id": "bigint",
    "date_id": "int",
    "product_id": "bigint",
    "country": "string",
    "total_amount": MONEY,
    "total_units": "bigint",
    "year": "int",
}
REPS_FACTS = {
    "fact_id": "bigint",
    "rep_id": "bigint",
    "rep_name": "string",
    "date_id": "int",
    "total_sales_amount": MONEY,
    "average_sales_amount": MONEY,
    "txn_count": "bigint",
    "year": "int",
}
TERRITORY_FACTS = {
    "territory": "string",
    "date_id": "int",
    "total_amount": MONEY,
    "total_units": "bigint",
    "active_reps": "bigint",
    "year": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def drop_columns(schema: Schema, *names: str) -> Schema:
    """Return the schema without the given columns."""
    return {name: data_type for name, data_type in schema.items() if name not in names}


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {data_type})" for name, data_type in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform(
        spark.range(0).withColumns(dict.fromkeys(schema, F.lit(None))), schema
    )
