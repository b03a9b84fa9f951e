"""Regex-based extraction of header fields and line items from invoice text.

The expressions are SQL strings so that DataFrame jobs and the line-item view share one definition.
Each returns null for text it cannot parse, so a malformed invoice never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.functions.times import date_pattern

# Field positions in the standard layout: the number after '#', the balance at the first dollar
# sign, the sender below the number, the date below 'To:' and three items below the item table header.
NUMBER_PATTERN = r"# [0-9]+"
BALANCE_PATTERN = r"\$[^A-Z]+"
SENDER_PATTERN = r"[0-9]+\n[^\n]+"
DATE_PATTERN = r"To:\n([^\n]+)"
DATE_FORMAT = "MMM d, yyyy"
FIRST_ITEMS_PATTERN = r"Amount\n([^\n]*\n[^\n]*\n[^\n]*)"

# Patterns for parsing a line item, such as 'oak crate 2 $10.00 $20.00'.
QUANTITY_PATTERN = r" ([0-9]+) \$"
PRICE_PATTERN = r"\$[^ ]+"
ITEM_LINE_PATTERN = r"(?dm)^.+ [0-9]+ \$[^ \n]+ \$[^ \n]+$"


def _regexp_extract_sql(text_expr: str, pattern: str, group: int) -> str:
    return f"nullif(regexp_extract({text_expr}, r'{pattern}', {group}), '')"


def _parse_money_sql(text_expr: str) -> str:
    numeric_expr = _regexp_extract_sql(
        f"replace({text_expr}, ',', '')", r"\A\s*(-?[0-9]+(?:\.[0-9]+)?)\s*\z", 1
    )
    return f"try_cast({numeric_expr} AS decimal(10,2))"


def amount(text_expr: str) -> str:
    """Build SQL that parses ``text_expr`` as a monetary amount, ignoring commas and leading dollar signs."""
    return _parse_money_sql(f"trim(LEADING '$' FROM {text_expr})")


_NUMBER_MATCH = _regexp_extract_sql("parsed_text", NUMBER_PATTERN, 0)
# The first match never starts mid-number, so the lookbehind skips those positions to keep long digit runs cheap.
_SENDER_MATCH = _regexp_extract_sql("parsed_text", f"(?<![0-9]){SENDER_PATTERN}", 0)
BALANCE_MATCH = _regexp_extract_sql("parsed_text", BALANCE_PATTERN, 0)
_DATE_TEXT = _regexp_extract_sql(
    _regexp_extract_sql("parsed_text", DATE_PATTERN, 1),
    rf"\A{date_pattern(DATE_FORMAT)}\z",
    0,
)

HEADER_EXPRESSIONS = {
    "invoice_number": f"try_cast(substr({_NUMBER_MATCH}, 3) AS bigint)",
    "balance_due": _parse_money_sql(f"substr({BALANCE_MATCH}, 2)"),
    # Skip the leading invoice number and newline, which are one character shorter than the '# <digits>' match.
    "invoice_from": f"substr({_SENDER_MATCH}, length({_NUMBER_MATCH}))",
    "invoice_date": f"try_to_date({_DATE_TEXT}, '{DATE_FORMAT}')",
}

_PRICES = f"regexp_extract_all(line, r'{PRICE_PATTERN}', 0)"
ITEM_EXPRESSIONS = {
    "item_quantity": f"try_cast({_regexp_extract_sql('line', QUANTITY_PATTERN, 1)} AS bigint)",
    "item_unit_cost": amount(f"get({_PRICES}, 0)"),
    "item_name": f"split(line, r'{QUANTITY_PATTERN}', 2)[0]",
    "item_total_cost": amount(f"get({_PRICES}, 1)"),
}


def _build_select_list(fields: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in fields.items()]


def headers(texts_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract the four header fields from ``parsed_text``, retaining ``keep_cols``."""
    return texts_df.selectExpr(*keep_cols, *_build_select_list(HEADER_EXPRESSIONS))


def _build_line_item_projections(key_col: str) -> list[list[str]]:
    # Parse the header before exploding the lines so it is evaluated once per invoice.
    lines_expr = (
        f"split({_regexp_extract_sql('parsed_text', FIRST_ITEMS_PATTERN, 1)}, char(10))"
    )
    return [
        [key_col, "parsed_text", *_build_select_list(HEADER_EXPRESSIONS)],
        [key_col, *HEADER_EXPRESSIONS, f"posexplode({lines_expr}) AS (place, line)"],
        [
            key_col,
            "place + 1 AS line_no",
            *HEADER_EXPRESSIONS,
            *_build_select_list(ITEM_EXPRESSIONS),
        ],
    ]


def line_items(texts_df: DataFrame, key_col: str) -> DataFrame:
    """Parse the three lines below the item table header as line items, regardless of their content.

    Each row also includes the invoice's header fields.
    """
    for projection in _build_line_item_projections(key_col):
        texts_df = texts_df.selectExpr(*projection)
    return texts_df


def build_line_items_query(relation: str, key_col: str) -> str:
    """Build the SQL equivalent of ``line_items`` over a named relation."""
    for projection in _build_line_item_projections(key_col):
        relation = f"(SELECT {', '.join(projection)} FROM {relation})"
    return relation


def extract_all_line_items(
    texts_df: DataFrame, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Extract every line that matches the line item pattern, anywhere in the text, numbered by ``item_no``.

    With ``keep_empty``, an invoice without items produces one row with null item columns.
    """
    lines = F.regexp_extract_all(
        F.replace("parsed_text", F.lit("\r\n"), F.lit("\n")),
        F.lit(ITEM_LINE_PATTERN),
        0,
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    # The last three tokens of a line item are its quantity, unit cost and total.
    quantity_and_prices, prices, total = (
        f"substring_index(line, ' ', -{num_tokens})" for num_tokens in (3, 2, 1)
    )
    quantity, unit_cost = (
        f"substring_index({suffix}, ' ', 1)" for suffix in (quantity_and_prices, prices)
    )
    return texts_df.select(
        *keep_cols, explode(lines).alias("place", "line")
    ).selectExpr(
        *keep_cols,
        "place + 1 AS item_no",
        f"try_cast({quantity} AS bigint) AS item_quantity",
        f"{amount(unit_cost)} AS item_unit_cost",
        f"left(line, length(line) - length({quantity_and_prices}) - 1) AS item_name",
        f"{amount(total)} AS item_total_cost",
    )
