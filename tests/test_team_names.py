import random

import pytest

from fairline.operators import team_names, team_stats
from fairline.sources import landing
from tests.helpers import NAN, at, collect_sorted_tuples

MATCHUPS_SCHEMA = "league string, home_team string, away_team string"


def count_matching_characters(candidate: str, input_name: str) -> int:
    """Count Ratcliff/Obershelp matches: take the first longest common substring, then recurse on both sides."""
    for size in range(min(len(candidate), len(input_name)), 0, -1):
        for i in range(len(candidate) - size + 1):
            j = input_name.find(candidate[i : i + size])
            if j >= 0:
                left = count_matching_characters(candidate[:i], input_name[:j])
                return (
                    left
                    + size
                    + count_matching_characters(
                        candidate[i + size :], input_name[j + size :]
                    )
                )
    return 0


def brute_force_best_match(input_name: str, candidates: list[str]) -> tuple:
    scores = [
        (2 * count_matching_characters(c, input_name) / (len(c) + len(input_name)), c)
        for c in candidates
    ]
    similarity, name = max(scores, default=(0, None))
    return (name, similarity) if similarity >= 0.6 else (None, None)


@pytest.mark.parametrize("block_size", [3, 256])
def test_fuzzy_match_agrees_with_brute_force(frame, monkeypatch, block_size):
    monkeypatch.setattr(team_names, "CANDIDATES_PER_BLOCK", block_size)
    rng = random.Random(5)
    words = ["".join(rng.choices("abé ", k=rng.randint(3, 9))) for _ in range(160)]
    long_name = "Harbour " * 30
    roster = {
        "L": sorted({*words[:12], "Boston Celtics", "🏀🏀 Club", long_name}),
        "M": ["abab"],
    }
    input_names = {
        *words,
        "",
        "Celtics",
        "BOSTON CELTICS",
        "🏀 Club",
        "abé",
        f"x{long_name}",
    }
    input_rows = [
        (league, name) for league in ("L", "M", "no roster") for name in input_names
    ]
    matches_df = team_names.fuzzy_match_teams(
        frame("league string, typed_name string", input_rows),
        frame(
            "league string, team_name string",
            [(k, n) for k in roster for n in roster[k]],
        ),
    )
    expected = [
        (k, name, *brute_force_best_match(name, roster.get(k, [])))
        for k, name in sorted(input_rows)
    ]
    assert collect_sorted_tuples(matches_df) == expected
    assert ("L", "Celtics", "Boston Celtics", pytest.approx(2 / 3)) in expected


def test_aliases_resolve_once_and_never_override_canonical_names(frame):
    aliases_df = frame(
        landing.TEAM_ALIASES.schema, [("Ays", "A"), ("A", "B"), ("B", "B")]
    )
    roster_df = frame(landing.TEAM_ROSTER.schema, [("A", "L"), ("B", "L")])
    rows = [("L", "Ays", "B"), ("L", "A", "ays"), ("L", None, ""), ("M", "Ays", "B")]
    canonical_df = team_names.canonicalize_teams(
        frame(MATCHUPS_SCHEMA, rows), aliases_df
    )
    assert collect_sorted_tuples(team_names.flag_roster(canonical_df, roster_df)) == [
        ("L", None, "", False),
        ("L", "A", "B", True),
        ("L", "A", "ays", False),
        ("M", "A", "B", False),
    ]


def test_team_missing_from_latest_download_is_not_backfilled(frame):
    regular_season = ("2024-25", "Regular Season")
    downloads = [
        (1, at(days=1), *regular_season, 1, "Old"),
        (2, at(days=2), *regular_season, 2, "New", 5, NAN),
        (3, at(days=3), "2024-25", "Playoffs", 3, "Other phase"),
    ]
    latest_df = team_stats.get_latest_download(
        frame(landing.HOOP_TEAM_STATS.schema, downloads)
    )
    assert collect_sorted_tuples(latest_df, "team_name", "fg_pct") == [("New", None)]


def test_team_efficiency_drops_incomplete_rows(frame):
    rows = [
        (1, " A", 6.0, 5.5, 3.0, 1),
        (2, "", 6.0, 5.5, 3.0, 1),
        (3, "C", NAN, 5.5, 3.0, 1),
        (4,),
    ]
    teams_df = team_stats.team_efficiency(frame(landing.GRID_TEAM_STATS.schema, rows))
    assert collect_sorted_tuples(teams_df) == [(1, " A", 6.0, 5.5, 3.0, 1, 0.5)]


def test_differentials_use_first_row_per_team(frame):
    teams_df = frame(
        "league string, team_name string, row_id bigint, plus_minus double",
        [
            ("L", "A", 2, 9.0),
            ("L", "A", 1, 4.0),
            ("L", "B", 3, 1.0),
            ("L", "C", 4, None),
        ],
    )
    matchups_df = frame(
        MATCHUPS_SCHEMA,
        [("L", "A", "B"), ("L", "A", "C"), ("L", "A", "D"), ("M", "A", "B")],
    )
    differentials_df = team_stats.with_differentials(
        matchups_df, teams_df, ["plus_minus"]
    )
    assert collect_sorted_tuples(differentials_df) == [
        ("L", "A", "B", 3.0),
        ("L", "A", "C", None),
    ]
