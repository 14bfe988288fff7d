"""Input tables for queries, derived lazily from the feeds in a landing directory."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairline.concurrency import run_concurrently
from fairline.defaults import BASKETBALL, FOOTBALL
from fairline.desk import Desk
from fairline.operators import history, labels, market, team_stats
from fairline.operators.games import final_results
from fairline.operators.payloads import extract_live_quotes
from fairline.operators.prices import with_best_price_as_of
from fairline.operators.team_names import filter_roster
from fairline.operators.ticks import clean_ticks
from fairline.sources import landing
from fairline.sources.scratch import materialize
from fairline.sources.tables import Table


@dataclass(frozen=True)
class QueryInputs:
    """Reader for the feeds under ``data_dir``. If set, ``league`` filters multi-league feeds."""

    spark: SparkSession
    data_dir: str
    league: str | None = None

    def raw(self, feed: landing.Feed) -> DataFrame:
        df = feed.read(self.spark, self.data_dir)
        if self.league is None or "league" not in df.columns:
            return df
        return df.filter(col("league") == self.league)

    def schedule(self) -> DataFrame:
        return self.raw(landing.GAME_SCHEDULE)

    def results(self) -> DataFrame:
        return final_results(self.raw(landing.GAME_RESULTS))

    def ticks(self) -> DataFrame:
        return clean_ticks(self.raw(landing.VENDOR_ODDS))

    def stored_prices(self) -> DataFrame:
        """Materialize tick keys and prices for analyses that read them more than once."""
        return materialize(self.ticks().drop("market", "landed_at"))

    def snapshots(self, ticks: DataFrame | None = None) -> DataFrame:
        return market.compute_snapshot_features(
            self.ticks() if ticks is None else ticks, self.schedule()
        )

    def labels(self, ticks: DataFrame | None = None) -> DataFrame:
        return labels.build_decision_labels(self.snapshots(ticks), self.results())

    def ticks_and_labels(self) -> tuple[DataFrame, DataFrame]:
        """Materialize ticks and labels for analyses that join back to the ticks for prices."""
        ticks = self.stored_prices()
        return ticks, materialize(self.labels(ticks))

    def priced_labels(self) -> DataFrame:
        ticks, labels_df = self.ticks_and_labels()
        return with_best_price_as_of(labels_df, ticks)

    def history(self, duplicate_policy: str = "multiply") -> DataFrame:
        source_dfs = self.raw(landing.LEGACY_GAMES), self.raw(landing.TEAM_GAME_LOGS)
        return history.build_game_history(*source_dfs, duplicate_policy)

    def unambiguous_history(self) -> DataFrame:
        """Return modern-era games with no conflicting records. Features use only these games."""
        return history.build_game_history(
            None, self.raw(landing.TEAM_GAME_LOGS), "unambiguous"
        )

    def pregame_features(self) -> DataFrame:
        ticks = QueryInputs(self.spark, self.data_dir, BASKETBALL).ticks()
        return market.pregame_features(ticks, self.unambiguous_history())

    def roster(self) -> DataFrame:
        return self.raw(landing.TEAM_ROSTER)

    def aliases(self) -> DataFrame:
        return self.raw(landing.TEAM_ALIASES)

    def quotes(self) -> DataFrame:
        return extract_live_quotes(
            self.raw(landing.ODDS_PAYLOADS), self.roster(), self.aliases()
        )

    def hoop_teams(self) -> DataFrame:
        latest_stats = team_stats.get_latest_download(self.raw(landing.HOOP_TEAM_STATS))
        stats_with_league = latest_stats.withColumn("league", lit(BASKETBALL))
        return filter_roster(stats_with_league, self.roster(), ["team_name"])

    def grid_teams(self) -> DataFrame:
        teams = team_stats.team_efficiency(self.raw(landing.GRID_TEAM_STATS))
        return teams.withColumn("league", lit(FOOTBALL))

    def teams(self) -> DataFrame:
        """Return current team statistics for both leagues; the other sport's columns are null."""
        all_teams = self.hoop_teams().unionByName(
            self.grid_teams(), allowMissingColumns=True
        )
        return team_stats.current_stats(all_teams, team_stats.ALL_STATS)

    def desk_with(self, table_dfs: dict[Table, DataFrame], keep: bool = False) -> Desk:
        """Create a temporary ``Desk`` and write the given tables to its warehouse.

        The tables are read in full and never updated, so they are not sorted or range-partitioned.
        """
        desk = Desk.temporary(self.spark, keep)

        def write_table(table: Table) -> None:
            unsorted_table = Table(table.name, table.schema)
            desk.warehouse.replace(unsorted_table, table_dfs[table], self.league)

        run_concurrently(
            self.spark, [partial(write_table, table) for table in table_dfs]
        )
        return desk
