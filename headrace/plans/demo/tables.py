"""Synthetic customer and product tables, and table-valued functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.invented import DEFAULT_SEED, generate_fake_value
from headrace.plans.inputs import CUSTOMER, PART
from headrace.session import resolve_output_folder
from headrace.sources.routines import (
    call_table_function,
    create_table_function,
    parquet_relation,
)
from headrace.sources.tables import open_table, save_table

DEFAULT_ROWS = 1000

# Map each column name to its fake data provider.
CUSTOMER_COLUMNS = {
    "customer_id": "random_id",
    "first_name": "first_name",
    "last_name": "last_name",
    "phone_no": "phone_number",
    "email": "free_email",
    "state": "state_abbr",
}
PRODUCT_COLUMNS = {
    "department": "department",
    "product_name": "product_name",
    "company_name": "company",
    "price": "price",
    "promotion_code": "promotion_code",
}


def generate_synthetic_data(
    spark: SparkSession,
    providers: Mapping[str, str],
    num_rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate rows with a zero-based ``id`` and one column per provider, without a shuffle."""
    fake_cols = {
        name: generate_fake_value(F.col("id"), provider, seed=seed)
        for name, provider in providers.items()
    }
    return spark.range(num_rows).withColumns(fake_cols)


def create_customers(
    spark: SparkSession,
    store: str,
    num_rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Create or replace the ``customers`` table."""
    save_table(
        generate_synthetic_data(spark, CUSTOMER_COLUMNS, num_rows, seed).drop("id"),
        f"{store}/customers",
    )


def create_products(
    spark: SparkSession,
    store: str,
    num_rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create or replace the ``products`` table and return it."""
    return save_table(
        generate_synthetic_data(spark, PRODUCT_COLUMNS, num_rows, seed),
        f"{store}/products",
    )


def read_customers(spark: SparkSession, store: str) -> DataFrame:
    """Read the current contents of the ``customers`` table."""
    return open_table(spark, f"{store}/customers")


def count_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Count the stored customers by state."""
    return (
        read_customers(spark, store)
        .groupBy("state")
        .agg(F.count("*").alias("customer_count"))
    )


def synthetic_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
) -> DataFrame:
    """Generate and save synthetic customers. ``rows`` defaults to the row count of the ``customer`` input."""
    store = resolve_output_folder(spark, store)
    create_customers(
        spark,
        store,
        CUSTOMER.read(spark, data_dir).count() if rows is None else rows,
        seed,
    )
    return read_customers(spark, store)


def synthetic_products(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
) -> DataFrame:
    """Generate and save synthetic products. ``rows`` defaults to the row count of the ``part`` input."""
    rows = PART.read(spark, data_dir).count() if rows is None else rows
    return create_products(spark, resolve_output_folder(spark, store), rows, seed)


def customers_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
) -> DataFrame:
    """Generate synthetic customers and count them by state."""
    store = resolve_output_folder(spark, store)
    synthetic_customers(spark, data_dir, seed=seed, store=store)
    return count_by_state(spark, store)


def fake_values(
    spark: SparkSession,
    data_dir: str,
    *,
    locale: str = "en_US",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a fake first name, state and score for each input customer."""
    key = F.col("c_custkey")
    return CUSTOMER.read(spark, data_dir).select(
        key,
        generate_fake_value(key, "first_name", locale=locale, seed=seed).alias(
            "first_name"
        ),
        generate_fake_value(key, "state_abbr", locale=locale, seed=seed).alias("state"),
        generate_fake_value(
            key, "random_int", {"min": 1, "max": 6}, locale=locale, seed=seed
        ).alias("score"),
    )


def employee_titles(
    spark: SparkSession, data_dir: str, *, below: int = 100
) -> DataFrame:
    """Create and call the ``employee_titles`` SQL table function, using customers as sample employees."""
    employees = parquet_relation(CUSTOMER.path(data_dir))
    query = f"SELECT c_custkey AS employee_id, c_mktsegment AS title FROM {employees} WHERE c_custkey < below"
    create_table_function(
        spark,
        "employee_titles",
        "below bigint DEFAULT 100",
        "id bigint, title string",
        query,
    )
    return call_table_function(spark, "employee_titles", below)


def demo_contacts(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a fake company, phone number and email address for each input customer."""
    key = F.col("c_custkey")
    fake_cols = [
        generate_fake_value(key, name, seed=seed).alias(name)
        for name in ("company", "phone_number", "free_email")
    ]
    return CUSTOMER.read(spark, data_dir).select(key, *fake_cols)


def demo_ids(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a random non-negative demo ID for each input customer."""
    demo_id = generate_fake_value(F.col("c_custkey"), "random_id", seed=seed).alias(
        "demo_id"
    )
    return CUSTOMER.read(spark, data_dir).select("c_custkey", demo_id)


def vouchers(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many numbered vouchers as there are customers."""
    return generate_synthetic_data(
        spark, {"code": "promotion_code"}, CUSTOMER.read(spark, data_dir).count(), seed
    )


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input customers by market segment."""
    return (
        CUSTOMER.read(spark, data_dir)
        .groupBy("c_mktsegment")
        .agg(F.count("*").alias("customer_count"))
    )
