"""A persistent history of daily standings that tracks which dates are still missing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.plans.inputs import EXPORT_DATE, WEB_REPLIES
from headrace.plans.standings.replies import (
    TEAM_SCHEMA,
    OUTCOME_OK,
    fetch_site_responses,
    get_standings_sites,
    explode_team_rows,
    with_outcomes,
)
from headrace.plans.standings.tables import explode_dashboard_lists
from headrace.session import resolve_output_folder
from headrace.sources.datasets import create_literal_df
from headrace.sources.web import RecordedWebClient, WebClient
from headrace.streaming.upserts import UpsertTable

SEASON_START = date(2023, 10, 1)
REQUEST_KEY_COLUMNS = ["site", "as_of"]


class StandingsHistory:
    """Team rows stored per site and date. A request with no usable response has one row with ``entry_no = -1``."""

    def __init__(self, sites: DataFrame, web: WebClient, path: str) -> None:
        self._sites = sites.select("site").distinct()
        self._web = web
        schema = f"site string, as_of date, entry_no int, outcome string, {TEAM_SCHEMA}"
        self.table = UpsertTable(sites.sparkSession, path, schema, REQUEST_KEY_COLUMNS)

    def request(self, first_day: date, last_day: date) -> None:
        """Fetch and upsert each site and date in the range that is not already stored as ``ok``.

        Each is requested once. All other rows are left unchanged.
        """
        requests_df = self._sites.withColumn(
            "as_of", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        loaded_df = self.table.read().where(
            (F.col("outcome") == OUTCOME_OK) & (F.col("entry_no") == 0)
        )
        responses_df = fetch_site_responses(
            requests_df.join(loaded_df, REQUEST_KEY_COLUMNS, "left_anti"),
            self._web,
            between=(first_day, last_day),
        )
        teams_df = explode_team_rows(
            with_outcomes(responses_df).select(
                *REQUEST_KEY_COLUMNS, "outcome", "elements"
            ),
            keep_empty=True,
        )
        self.table.put(teams_df.fillna(-1, ["entry_no"]))

    def standings(self, as_of: date) -> DataFrame:
        """Return the team rows for a date, first fetching them for any site that has none stored."""
        self.request(as_of, as_of)
        return (
            self.table.read()
            .where((F.col("as_of") == as_of) & (F.col("outcome") == OUTCOME_OK))
            .drop("outcome")
        )

    def dashboard(self, as_of: date) -> DataFrame:
        """Return the ``standings`` for a date as league, conference and division lists."""
        return explode_dashboard_lists(self.standings(as_of))


def standings_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[str] = (),
    first_day: date = SEASON_START,
    last_day: date = EXPORT_DATE,
    web: WebClient | None = None,
    store: str | None = None,
) -> DataFrame:
    """Backfill each site's standings for the missing dates in a range, and return the full history.

    By default, uses the sites previously queried for standings and replays recorded responses.
    """
    recorded_df = WEB_REPLIES.read(spark, data_dir)
    sites_df = (
        create_literal_df(spark, [(site,) for site in sites], "site string")
        if sites
        else get_standings_sites(recorded_df)
    )
    history = StandingsHistory(
        sites_df,
        web or RecordedWebClient(recorded_df),
        f"{resolve_output_folder(spark, store)}/standings_history",
    )
    history.request(first_day, last_day)
    return history.table.read()
