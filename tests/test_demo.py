from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headrace.functions.invented import generate_fake_value
from headrace.plans.demo import sql, tables
from headrace.plans.inputs import CUSTOMER, PART
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    read_input_rows,
    collect_rows,
    settings,
)

NAME, STATE = "[A-Z][a-z]+", "[A-Z]{2}"


def assert_varied(rows, patterns, least=20):
    for values, pattern in zip(zip(*rows), patterns, strict=True):
        assert all(
            re.fullmatch(pattern, str(value)) and value is not None for value in values
        )
        assert len(set(values)) >= least


def test_synthetic_customers_match_expected_formats(spark, sample_dir):
    customers = collect_rows(tables.synthetic_customers(spark, sample_dir))
    assert len(customers) == len(read_input_rows(sample_dir, CUSTOMER))
    assert_varied(
        customers,
        ["[0-9]+", NAME, NAME, r"(\D*\d){10}", r"[a-z.0-9]+@[a-z]+\.[a-z]+", STATE],
    )
    assert_same_rows(
        tables.customers_by_state(spark, sample_dir),
        Counter(row[-1] for row in customers).items(),
    )


def test_synthetic_products_have_sequential_ids_and_valid_prices(spark, sample_dir):
    products_df = tables.synthetic_products(spark, sample_dir)
    assert sorted(row.id for row in products_df.collect()) == list(
        range(len(read_input_rows(sample_dir, PART)))
    )
    assert dict(products_df.dtypes)["price"] == "decimal(38,0)"
    assert_varied(
        collect_rows(products_df.drop("id", "department")),
        [".+", ".+", "[1-9][0-9]*", "[A-Z]+[0-9]{4}"],
    )
    assert_varied(collect_rows(products_df.select("department")), [NAME], least=5)


def test_synthetic_data_depends_on_seed_not_partitioning(spark):
    def generate_rows(seed, num_partitions):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}):
            return collect_rows(
                tables.generate_synthetic_data(
                    spark, tables.CUSTOMER_COLUMNS, seed=seed
                )
            )

    assert generate_rows(1, "1") == generate_rows(1, "7")
    assert (
        len(set(generate_rows(1, "1") + generate_rows(2, "1")))
        == 2 * tables.DEFAULT_ROWS
    )
    assert "Exchange" not in get_final_plan(
        tables.generate_synthetic_data(spark, tables.PRODUCT_COLUMNS)
    )


def test_fake_values_are_deterministic_per_customer(spark, sample_dir, inbox):
    all_rows = collect_rows(tables.fake_values(spark, sample_dir))
    assert_varied([row[1:3] for row in all_rows], [NAME, STATE])
    assert {row[3] for row in all_rows} == {1, 2, 3, 4, 5, 6}
    inbox.add(CUSTOMER, read_input_rows(sample_dir, CUSTOMER)[::-7])
    assert set(collect_rows(tables.fake_values(spark, inbox.path))) < set(all_rows)


@pytest.mark.parametrize(
    "arguments",
    [
        {"provider": "first_name", "locale": "xx_XX"},
        {"provider": "shoe_size"},
        {"provider": "first_name", "parameters": {"min": 1}},
        {"provider": "random_int", "parameters": {"least": 1}},
        {"provider": "random_int", "parameters": {"min": 2, "max": 1}},
    ],
)
def test_generate_fake_value_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        generate_fake_value(F.col("id"), **arguments)


def test_employee_titles_match_sql(spark, data_dir):
    assert_matches_sql(
        tables.employee_titles(spark, data_dir), sql.EMPLOYEE_TITLES, data_dir
    )


def test_table_function_reads_current_data_on_each_call(spark, inbox):
    inbox.add(CUSTOMER, [{"c_custkey": 99, "c_mktsegment": "CHEF"}, {"c_custkey": 100}])
    assert collect_rows(tables.employee_titles(spark, inbox.path)) == [(99, "CHEF")]
    inbox.add(CUSTOMER, [{"c_custkey": -1}])
    assert_same_rows(
        spark.sql("SELECT id, title FROM employee_titles()"), [(99, "CHEF"), (-1, None)]
    )


def test_generates_contacts_id_and_voucher_per_customer(spark, sample_dir):
    customer_keys = sorted(
        row["c_custkey"] for row in read_input_rows(sample_dir, CUSTOMER)
    )
    for job, expected_keys, patterns in [
        (
            tables.demo_contacts,
            customer_keys,
            [f"{NAME} {NAME}", r"\(\d{3}\) 555-01\d\d", ".+@example[.].+"],
        ),
        (tables.demo_ids, customer_keys, ["[0-9]+"]),
        (tables.vouchers, list(range(len(customer_keys))), ["[A-Z]+[0-9]{4}"]),
    ]:
        rows = sorted(collect_rows(job(spark, sample_dir)))
        assert [row[0] for row in rows] == expected_keys
        assert_varied([row[1:] for row in rows], patterns)


def test_segment_counts_match_sql(spark, data_dir):
    assert_matches_sql(
        tables.customers_by_segment(spark, data_dir), sql.CUSTOMERS_BY_SEGMENT, data_dir
    )
