"""Versioned storage for each league's models."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fairline.models.win_model import MANIFEST, MissingModelError, WinModel
from fairline.sources import files

MARKET = "market"
MARKET_TRIALS = "market_trials"
MARKET_STOPPED = "market_stopped"
MARKET_CHALLENGER = "market_challenger"
TEAM = "team"
MATCHUP = "matchup"
INPLAY = "inplay"


@dataclass(frozen=True)
class ModelStore:
    """Stores models under ``<root>/<league>/<name>/<version>``.

    The store is append-only, so running scoring jobs see a consistent model and paths in the run
    log stay valid. The latest complete version is the current one.
    """

    spark: SparkSession
    root: str

    def save(self, model: WinModel, league: str, name: str) -> str:
        """Save the model as the league's current version of ``name`` and return its path."""
        path = self.next_folder(league, name)
        model.save(self.spark, path)
        return path

    def load(self, league: str, name: str) -> WinModel:
        path = self.current_folder(league, name)
        if path is None:
            raise MissingModelError(
                f"League {league} has no {name} model in {self.root}."
            )
        return WinModel.load(self.spark, path)

    def has(self, league: str, name: str) -> bool:
        return self.current_folder(league, name) is not None

    def leagues_with(self, name: str) -> list[str]:
        leagues = [entry.name for entry in files.list_folder(self.spark, self.root)]
        return [league for league in leagues if self.has(league, name)]

    def next_folder(self, league: str, name: str) -> str:
        latest_version = max(
            (int(version.name) for version in self._versions(league, name)), default=0
        )
        return f"{self.root}/{league}/{name}/{latest_version + 1:06d}"

    def current_folder(self, league: str, name: str) -> str | None:
        paths = (version.path for version in reversed(self._versions(league, name)))
        return next(
            (path for path in paths if files.exists(self.spark, f"{path}/{MANIFEST}")),
            None,
        )

    def _versions(self, league: str, name: str) -> list[files.FileInfo]:
        entries = files.list_folder(self.spark, f"{self.root}/{league}/{name}")
        return [entry for entry in entries if entry.name.isdigit()]
