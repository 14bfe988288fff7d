"""Build feature and label tables from stored inputs.

Each job raises ``MissingTableError`` if an input table is missing. Where ``league`` accepts None,
passing None builds all leagues in one pass.
"""

from pyspark.sql import DataFrame

from fairline import defaults
from fairline.desk import Desk
from fairline.operators import inplay, labels, market
from fairline.sources import tables


def build_pregame_features(desk: Desk, league: str) -> DataFrame:
    """Rebuild the league's training table from its ticks and game history."""
    warehouse = desk.warehouse
    features = market.pregame_features(
        warehouse.read(tables.TICKS, league), warehouse.read(tables.HISTORY, league)
    )
    return warehouse.replace(tables.PREGAME_FEATURES, features, league)


def build_snapshot_features(desk: Desk, league: str | None) -> DataFrame:
    """Rebuild the snapshot features for every quote timestamp from the ticks and schedule."""
    warehouse = desk.warehouse
    features = market.compute_snapshot_features(
        warehouse.read(tables.TICKS, league), warehouse.read(tables.SCHEDULE, league)
    )
    return warehouse.replace(tables.SNAPSHOT_FEATURES, features, league)


def build_labels(
    desk: Desk, league: str | None, offset_min: float = defaults.DECISION_OFFSET_MIN
) -> DataFrame:
    """Rebuild the labels with a decision time ``offset_min`` minutes before each game starts.

    An offset of 0 uses the start time.
    """
    warehouse = desk.warehouse
    decision_labels = labels.build_decision_labels(
        warehouse.read(tables.SNAPSHOT_FEATURES, league),
        warehouse.read(tables.RESULTS, league),
        offset_min,
    )
    return warehouse.replace(tables.LABELS, decision_labels, league)


def build_inplay_features(desk: Desk, league: str, ticks: DataFrame) -> DataFrame:
    """Rebuild the league's rolling features from its landed in-play ticks."""
    return desk.warehouse.replace(
        tables.INPLAY_FEATURES, inplay.inplay_features(ticks), league
    )
