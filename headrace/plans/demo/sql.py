"""DuckDB SQL reference queries that compute the expected output of the demo jobs from the input tables."""

EMPLOYEE_TITLES = (
    "SELECT c_custkey AS id, c_mktsegment AS title FROM customer WHERE c_custkey < 100"
)

CUSTOMERS_BY_SEGMENT = (
    "SELECT c_mktsegment, count(*) AS customer_count FROM customer GROUP BY ALL"
)
