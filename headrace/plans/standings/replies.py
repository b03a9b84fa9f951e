"""Fetch standings responses and parse them into team rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

from headrace.functions.json_values import (
    as_json,
    extract_element_fields,
    elements,
    json_object,
    parse_tagged_json,
    extract_nested_fields,
    strict_cast,
)
from headrace.functions.times import parse_date
from headrace.operators.evaluation import with_columns_no_pushdown
from headrace.operators.latest import latest_per_key
from headrace.sources.web import HTTP_OK, RESPONSE_ORDER, WebClient

LEAGUE = "NHL"
STANDINGS_PATH = "/standings/"
URL_DATE = "yyyy-MM-dd"
OUTCOME_OK = "ok"

# Map each output column to its JSON path within an element of the standings array.
TEXT_FIELDS = {
    "conference": "conferenceName",
    "division": "divisionName",
    "team": "teamName.default",
    "team_abbv": "teamAbbrev.default",
}
NUMBER_FIELDS = {
    "gp": "gamesPlayed",
    "w": "wins",
    "l": "losses",
    "ot": "otLosses",
    "pts": "points",
    "pts_pct": "pointPctg",
    "rank": "leagueSequence",
}

TEAM_COLUMNS = ["league", *TEXT_FIELDS, *NUMBER_FIELDS]
TEAM_SCHEMA = """league string, conference string, division string, team string, team_abbv string,
    gp bigint, w bigint, l bigint, ot bigint, pts bigint, pts_pct decimal(38,0), rank bigint"""


def build_standings_url(site: Column, as_of: Column) -> Column:
    """Build the standings URL for a site and date."""
    return F.concat(
        F.lit("https://"),
        site,
        F.lit(f"/v1{STANDINGS_PATH}"),
        F.date_format(as_of, URL_DATE),
    )


def get_standings_sites(responses_df: DataFrame) -> DataFrame:
    """Return the distinct sites that have been queried for standings."""
    return (
        responses_df.where(F.col("url").contains(STANDINGS_PATH))
        .select("site")
        .distinct()
    )


def fetch_site_responses(
    site_dates_df: DataFrame,
    client: WebClient,
    *,
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Send one request for each distinct ``site`` and ``as_of``, and add the response columns.

    ``between`` is a date range covering all requests, applied as a filter on the URL. Spark pushes this predicate
    through a join on the URL, so a recorded client drops other dates and endpoints before sorting and shuffling
    the response bodies.
    """
    url = build_standings_url(F.col("site"), F.col("as_of"))
    requests_df = with_columns_no_pushdown(
        site_dates_df.select("site", "as_of"), url=url
    ).withColumnRenamed("site", "asked")
    if between:
        requests_df = requests_df.where(
            F.col("url").isNull() | _url_date_between(F.col("url"), between)
        )
    return client.get(requests_df).drop("site").withColumnRenamed("asked", "site")


def get_dated_responses(responses_df: DataFrame) -> DataFrame:
    """Return successful standings responses with the URL date as ``as_of``. Accepts batch or streaming input."""
    url_date = F.regexp_extract("url", rf"{STANDINGS_PATH}([^/]*)\z", 1)
    dated_df = responses_df.where(F.col("http_status") == HTTP_OK).withColumn(
        "as_of", parse_date(url_date, "yyyy-MM-dd")
    )
    return dated_df.where(F.col("as_of").isNotNull()).select(
        "site", "as_of", *RESPONSE_ORDER, "reply_body"
    )


def get_latest_responses(
    responses_df: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Return the latest successful response per site and date, even if its body is invalid."""
    dated_df = get_dated_responses(responses_df)
    if dates is not None:
        dated_df = dated_df.where(F.col("as_of").isin(list(dates)))
    return latest_per_key(dated_df, ["site", "as_of"], RESPONSE_ORDER)


def with_elements(responses_df: DataFrame, *, whole: bool = True) -> DataFrame:
    """Parse each standings array into tagged ``elements``; null if the body is not JSON or has no such array.

    With ``whole=False``, each element is a struct of only the fields needed for team rows, avoiding a second parse.
    """
    return _apply_projections(
        responses_df, _build_element_projections(responses_df.columns, whole)
    )


def with_outcomes(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, if the request succeeded, its standings ``elements``."""
    is_success = F.col("http_status").eqNullSafe(HTTP_OK)
    is_json = F.expr(parse_tagged_json("reply_body")).isNotNull()
    outcome = (
        F.when(~is_success, "failed")
        .when(F.array_size("elements") > 0, OUTCOME_OK)
        .when(F.array_size("elements") == 0, "empty")
        .when(is_json, "no_array")
        .otherwise("invalid_json")
    )
    parsed_df = with_elements(
        responses_df.withColumn("reply_body", F.when(is_success, F.col("reply_body"))),
        whole=False,
    )
    return with_columns_no_pushdown(parsed_df, outcome=outcome)


def parse_team_rows(
    responses_df: DataFrame, *, percentage_scale: int = 0, with_data: bool = False
) -> DataFrame:
    """Replace each response body with one row per standings element, with ``entry_no`` and ``TEAM_COLUMNS``.

    Numeric fields are rounded to integers, including the points percentage unless ``percentage_scale`` is set.
    The rank is taken from the response. ``with_data`` adds a ``data`` column containing the element as JSON text.
    """
    passthrough_columns = [
        name for name in responses_df.columns if name != "reply_body"
    ]
    projections = [
        *_build_element_projections(passthrough_columns, whole=with_data),
        *_build_entry_projections(passthrough_columns, whole=with_data),
    ]
    return _apply_projections(
        responses_df,
        [
            *projections,
            _build_team_projection(passthrough_columns, percentage_scale, with_data),
        ],
    )


def explode_entries(responses_df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode ``elements`` into one row each, with the index in ``entry_no`` and the tagged fields in ``entry``."""
    has_string_elements = isinstance(
        responses_df.schema["elements"].dataType.elementType, StringType
    )
    return _apply_projections(
        responses_df,
        _build_entry_projections(
            [name for name in responses_df.columns if name != "elements"],
            keep_empty,
            has_string_elements,
        ),
    )


def explode_team_rows(
    responses_df: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Explode ``elements`` into team rows like those from ``parse_team_rows``.

    With ``keep_empty``, a response with no elements produces one row with null team columns.
    """
    passthrough_columns = [name for name in responses_df.columns if name != "elements"]
    return _apply_projections(
        explode_entries(responses_df, keep_empty=keep_empty),
        [_build_team_projection(passthrough_columns)],
    )


def build_standings_query(relation: str) -> str:
    """Build SQL that selects team rows from the latest successful response per site and date in ``relation``."""
    date_expr = rf"try_to_date(regexp_extract(url, r'{STANDINGS_PATH}(\d{{4}}-\d\d-\d\d)\z', 1), 'yyyy-MM-dd')"
    query = f"""SELECT site, {date_expr} AS as_of, max_by(reply_body, struct({", ".join(RESPONSE_ORDER)})) AS reply_body
        FROM {relation} WHERE http_status = {HTTP_OK} GROUP BY site, as_of"""
    key_columns = ["site", "as_of"]
    for projection in [
        *_build_element_projections(key_columns),
        *_build_entry_projections(key_columns),
        _build_team_projection(key_columns),
    ]:
        query = f"SELECT {', '.join(projection)} FROM ({query})"
    return query


def entry_text_sql(column_name: str) -> str:
    """Build SQL that extracts the string value of a ``TEXT_FIELDS`` column from ``entry``."""
    return strict_cast(f"entry.{TEXT_FIELDS[column_name]}", StringType())


def _url_date_between(url: Column, date_range: tuple[date, date]) -> Column:
    start_date, end_date = (
        F.date_format(F.lit(day), URL_DATE) for day in sorted(date_range)
    )
    return F.right(url, F.lit(len(URL_DATE))).between(start_date, end_date)


def _apply_projections(
    df: DataFrame, projections: Sequence[Sequence[str]]
) -> DataFrame:
    return reduce(lambda acc, projection: acc.selectExpr(*projection), projections, df)


def _evaluate_once_sql(expr: str, alias: str) -> str:
    """Wrap an expression in a generator so Spark does not recompute it at each reference."""
    return f"explode(array({expr})) AS {alias}"


def _build_entry_schema() -> StructType:
    schema = StructType()
    for path in (TEXT_FIELDS | NUMBER_FIELDS).values():
        key, _, nested_key = path.partition(".")
        schema.add(
            key,
            StructType().add(nested_key, StringType()) if nested_key else StringType(),
        )
    return schema


def _build_element_projections(
    passthrough_columns: Sequence[str], whole: bool = False
) -> list[list[str]]:
    standings_expr = f"{json_object('reply_body', ['standings'])}.standings"
    elements_expr = (
        elements("standings")
        if whole
        else extract_element_fields("standings", _build_entry_schema())
    )
    return [
        [*passthrough_columns, _evaluate_once_sql(standings_expr, "standings")],
        [*passthrough_columns, _evaluate_once_sql(elements_expr, "elements")],
    ]


def _build_entry_projections(
    passthrough_columns: Sequence[str], keep_empty: bool = False, whole: bool = False
) -> list[list[str]]:
    explode_expr = f"posexplode{'_outer' * keep_empty}(elements)"
    if not whole:
        return [[*passthrough_columns, f"{explode_expr} AS (entry_no, entry)"]]
    return [
        [*passthrough_columns, f"{explode_expr} AS (entry_no, element)"],
        [
            "*",
            _evaluate_once_sql(
                extract_nested_fields("element", _build_entry_schema()), "entry"
            ),
        ],
    ]


def _build_team_projection(
    passthrough_columns: Sequence[str],
    percentage_scale: int = 0,
    with_data: bool = False,
) -> list[str]:
    def entry_decimal_sql(column_name: str, scale: int = 0) -> str:
        return strict_cast(
            f"entry.{NUMBER_FIELDS[column_name]}", DecimalType(38, scale)
        )

    column_exprs = {"league": f"if(entry_no IS NULL, null, '{LEAGUE}')"} | {
        name: entry_text_sql(name) for name in TEXT_FIELDS
    }
    column_exprs |= {
        name: f"try_cast({entry_decimal_sql(name)} AS bigint)" for name in NUMBER_FIELDS
    }
    column_exprs["pts_pct"] = entry_decimal_sql("pts_pct", percentage_scale)
    if with_data:
        column_exprs["data"] = as_json("element")
    return [
        *passthrough_columns,
        "entry_no",
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()],
    ]
