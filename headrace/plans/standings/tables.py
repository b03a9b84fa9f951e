"""Jobs that flatten, store, serve and compare standings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.functions.json_values import is_number, object_keys
from headrace.operators.evaluation import with_columns_no_pushdown, repartition_if_small
from headrace.operators.latest import latest_per_key
from headrace.plans.inputs import EXPORT_DATE, WEB_REPLIES
from headrace.plans.standings.replies import (
    LEAGUE,
    NUMBER_FIELDS,
    STANDINGS_PATH,
    TEAM_COLUMNS,
    TEAM_SCHEMA,
    TEXT_FIELDS,
    get_latest_responses,
    fetch_site_responses,
    get_dated_responses,
    explode_entries,
    entry_text_sql,
    build_standings_query,
    get_standings_sites,
    build_standings_url,
    parse_team_rows,
    with_elements,
    with_outcomes,
)
from headrace.session import materialize, resolve_output_folder
from headrace.sources.routines import (
    call_table_function,
    create_table_function,
    create_view,
    parquet_relation,
    quoted,
)
from headrace.sources.tables import ReplacedTable, save_table
from headrace.sources.web import RESPONSE_ORDER, WebClient
from headrace.streaming.sinks import IncrementalAggregateTable

REPORT_DATES = (date(2024, 1, 15), date(2024, 2, 29), date(2024, 3, 15))

# Maps each scope to the names that get their own dashboard list.
DASHBOARD_LISTS = {
    "league": (LEAGUE,),
    "conference": ("Eastern", "Western"),
    "division": ("Metropolitan", "Atlantic", "Central", "Pacific"),
}
CURRENT_COLUMNS = [
    "site",
    "team_abbv",
    "as_of",
    "reply_id",
    "team",
    "gp",
    "w",
    "l",
    "ot",
    "pts",
    "rank",
]


def standings_flatten(
    spark: SparkSession, data_dir: str, *, percentage_scale: int = 0
) -> DataFrame:
    """Flatten each standings response into team rows, sorted in league table order.

    All rows of a response are in the same partition, so the sort needs no shuffle.
    """
    responses = repartition_if_small(
        get_dated_responses(WEB_REPLIES.read(spark, data_dir))
    )
    sort_order = [
        F.asc_nulls_last("conference"),
        F.desc_nulls_last("pts"),
        F.asc_nulls_last("gp"),
    ]
    return (
        parse_team_rows(responses, percentage_scale=percentage_scale, with_data=True)
        .select("reply_id", "entry_no", "site", "as_of", *TEAM_COLUMNS, "data")
        .sortWithinPartitions("reply_id", *sort_order, "entry_no")
    )


def get_standings_for_dates(responses: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each site's standings on each of ``days``, with no fallback for missing dates."""
    output_schema = StructType.fromDDL(
        f"site string, as_of date, entry_no int, {TEAM_SCHEMA}"
    )
    return parse_team_rows(get_latest_responses(responses, days)).to(output_schema)


def _load_responses(
    spark: SparkSession, data_dir: str, days: Sequence[date], web: WebClient | None
) -> DataFrame:
    """Read the recorded responses, or fetch one per known site and day if ``web`` is given."""
    recorded_responses = WEB_REPLIES.read(spark, data_dir)
    if web is None:
        return recorded_responses
    site_dates = get_standings_sites(recorded_responses).withColumn(
        "as_of", F.explode(F.lit(sorted(set(days))).cast("array<date>"))
    )
    return materialize(fetch_site_responses(site_dates, web), "replies")


def standings_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = REPORT_DATES,
    web: WebClient | None = None,
) -> DataFrame:
    """Return the standings for the requested dates, using recorded responses unless ``web`` is given."""
    return get_standings_for_dates(_load_responses(spark, data_dir, days, web), days)


def create_standings_function(
    spark: SparkSession, responses_path: str, name: str = "standings"
) -> None:
    """Register a SQL table function over the current responses: ``SELECT * FROM standings(DATE '2024-03-31')``."""
    view_name = f"{name}_by_date"
    create_view(
        spark, view_name, build_standings_query(parquet_relation(responses_path))
    )
    query = f"SELECT site, {', '.join(TEAM_COLUMNS)} FROM {quoted(view_name)} WHERE as_of = day"
    create_table_function(spark, name, "day date", f"site string, {TEAM_SCHEMA}", query)


def standings_by_function(
    spark: SparkSession, data_dir: str, *, day: date = EXPORT_DATE
) -> DataFrame:
    """Register the SQL table function ``standings`` and call it for ``day``."""
    create_standings_function(spark, WEB_REPLIES.path(data_dir))
    return call_table_function(spark, "standings", day)


def standings_requests(
    spark: SparkSession, data_dir: str, *, day: date = EXPORT_DATE
) -> DataFrame:
    """Build the request URL for ``day`` for each site previously queried for standings."""
    sites = get_standings_sites(WEB_REPLIES.read(spark, data_dir))
    return sites.withColumn("url", build_standings_url(F.col("site"), F.lit(day)))


def standings_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = EXPORT_DATE,
    web: WebClient | None = None,
    store: str | None = None,
) -> DataFrame:
    """Overwrite the standings table with every site's standings on ``day``.

    Uses recorded responses unless ``web`` is given. Sites that returned no rows are written to ``silent_sites``.
    """
    store = resolve_output_folder(spark, store)
    responses = _load_responses(spark, data_dir, [day], web)
    table = ReplacedTable(
        spark,
        f"{store}/standings",
        f"site string, entry_no int, {TEAM_SCHEMA}, data string",
    )
    standings = table.replace(
        parse_team_rows(get_latest_responses(responses, [day]), with_data=True)
    )
    sites = get_standings_sites(WEB_REPLIES.read(spark, data_dir))
    missing_sites = sites.join(standings.select("site").distinct(), "site", "left_anti")
    save_table(missing_sites, f"{store}/silent_sites")
    return standings


def standings_dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = EXPORT_DATE,
    web: WebClient | None = None,
) -> DataFrame:
    """Return the standings on ``day`` as dashboard lists, using recorded responses unless ``web`` is given."""
    return explode_dashboard_lists(
        standings_as_of(spark, data_dir, days=[day], web=web)
    )


def explode_dashboard_lists(standings: DataFrame) -> DataFrame:
    """Explode each team row into its league, conference and division lists, so all derive from the same response."""
    scope_structs = [
        F.when(
            F.col(scope).isin(*scope_names),
            F.struct(F.lit(scope).alias("scope"), F.col(scope).alias("scope_name")),
        )
        for scope, scope_names in DASHBOARD_LISTS.items()
    ]
    display_columns = [name for name in TEAM_COLUMNS if name not in ("league", "rank")]
    exploded_df = standings.select(
        "*", F.inline(F.array_compact(F.array(*scope_structs)))
    )
    return exploded_df.select(
        "site", "scope", "entry_no", "scope_name", *display_columns
    )


def wins_chart(
    spark: SparkSession, data_dir: str, *, day: date = EXPORT_DATE
) -> DataFrame:
    """Aggregate wins by team for the bar chart above each dashboard list."""
    grouped_by_team = standings_dashboard_feed(spark, data_dir, day=day).groupBy(
        "site", "scope", "scope_name", "team_abbv"
    )
    return grouped_by_team.agg(F.try_sum("w").alias("wins"))


def standings_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's standing with its standing one calendar month earlier."""
    teams = parse_team_rows(
        repartition_if_small(get_latest_responses(WEB_REPLIES.read(spark, data_dir)))
    ).where(F.col("team_abbv").isNotNull())
    key_columns = ["site", "as_of", "team_abbv"]
    metric_columns = ["gp", "pts", "rank"]
    deduplicated_df = latest_per_key(
        teams.select(*key_columns, "entry_no", *metric_columns),
        key_columns,
        [-F.col("entry_no")],
    )
    standings = materialize(deduplicated_df, "standings")
    previous_standings = standings.select(
        *key_columns, F.struct(*metric_columns).alias("was")
    ).withColumnRenamed("as_of", "earlier_date")
    return (
        standings.withColumn("earlier_date", F.add_months("as_of", -1))
        .join(previous_standings, ["site", "team_abbv", "earlier_date"])
        .select(
            *key_columns,
            "earlier_date",
            F.try_subtract("gp", "was.gp").alias("games_added"),
            F.try_subtract("pts", "was.pts").alias("points_added"),
            F.try_subtract("was.rank", "rank").alias("places_gained"),
        )
    )


def standings_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each standings response to catch bad data before it overwrites a table."""
    responses = repartition_if_small(
        WEB_REPLIES.read(spark, data_dir).where(F.col("url").contains(STANDINGS_PATH))
    )
    entries = explode_entries(
        with_outcomes(responses).select("reply_id", "outcome", "elements"),
        keep_empty=True,
    )
    completeness_checks = [
        f"{entry_text_sql(name)} IS NOT NULL"
        for name in TEXT_FIELDS
        if name != "team_abbv"
    ]
    completeness_checks += [
        "team IS NOT NULL",
        *[is_number(f"entry.{key}") for key in NUMBER_FIELDS.values()],
    ]
    return (
        with_columns_no_pushdown(entries, team=F.expr(entry_text_sql("team_abbv")))
        .groupBy("reply_id", "outcome")
        .agg(
            F.count("entry_no").cast("int").alias("entries"),
            (
                F.count("entry_no")
                - F.count_if(F.expr(" AND ".join(completeness_checks)))
            )
            .cast("int")
            .alias("incomplete_entries"),
            (F.count("team") - F.size(F.collect_set("team")))
            .cast("int")
            .alias("repeated_teams"),
        )
    )


def standings_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each JSON key in the response elements to detect schema drift."""
    responses = with_elements(
        repartition_if_small(get_dated_responses(WEB_REPLIES.read(spark, data_dir)))
    )
    entries = responses.select(F.explode("elements").alias("element"))
    keys = entries.select(
        F.explode(F.expr(object_keys("element"))).alias("element_key")
    )
    return keys.groupBy("element_key").agg(F.count("*").alias("elements"))


def _get_latest_per_team(teams: DataFrame) -> DataFrame:
    return latest_per_key(
        teams, ["site", "team_abbv"], ["as_of", *RESPONSE_ORDER, -F.col("entry_no")]
    )


def current_standings(responses: DataFrame, store: str) -> IncrementalAggregateTable:
    """Build a table of each team's latest standing from a stream of responses that may arrive out of order."""
    teams = parse_team_rows(get_dated_responses(responses)).where(
        F.col("team_abbv").isNotNull()
    )
    teams = teams.select(*CURRENT_COLUMNS, "fetched_at", "entry_no")
    output_path = f"{store}/current_standings"
    checkpoint_path = f"{store}/checkpoints/current_standings"
    return IncrementalAggregateTable(
        teams, _get_latest_per_team, ["site", "team_abbv"], output_path, checkpoint_path
    )


def standings_stream_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Upsert each team's latest standing as responses arrive."""
    responses = WEB_REPLIES.stream(spark, data_dir, all_cores=True)
    table = current_standings(responses, resolve_output_folder(spark, store))
    table.run(continuous=continuous)
    return table.read().select(*CURRENT_COLUMNS)
