"""Team name resolution by alias lookup, roster membership and fuzzy matching.

Strings are not normalized: comparisons are sensitive to case, whitespace and Unicode form.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pandas_udf,
)

from fairline.operators.keyed import join_lookup, last_per_key

TEAM_COLUMNS = ("home_team", "away_team")
MIN_SIMILARITY = 0.6
CANDIDATES_PER_BLOCK = 256


def canonicalize_teams(
    df: DataFrame, aliases: DataFrame, columns: Sequence[str] = TEAM_COLUMNS
) -> DataFrame:
    """Replace aliases with canonical names. Canonical and unknown names are left unchanged."""
    canonical = aliases.select(col("team_name").alias("alias_name"))
    alias_mapping = aliases.join(canonical, "alias_name", "left_anti")
    mapped = df
    for column in columns:
        lookup = alias_mapping.select(
            col("alias_name").alias(column), col("team_name").alias("_name")
        )
        mapped = mapped.join(lookup, column, "left")
        mapped = mapped.withColumn(column, coalesce("_name", column)).drop("_name")
    return mapped.select(*df.columns)


def filter_roster(
    df: DataFrame, roster: DataFrame, columns: Sequence[str] = TEAM_COLUMNS
) -> DataFrame:
    """Keep the rows whose teams all belong to the row's league."""
    filtered = df
    for column in columns:
        members = roster.select("league", col("team_name").alias(column))
        filtered = filtered.join(members, ["league", column], "left_semi")
    return filtered.select(*df.columns)


def flag_roster(
    df: DataFrame, roster: DataFrame, columns: Sequence[str] = TEAM_COLUMNS
) -> DataFrame:
    """Add ``in_roster``: whether the row's teams all belong to its league."""
    members = (
        roster.select("league", "team_name").distinct().withColumn("_member", lit(True))
    )
    flagged = df.withColumn("in_roster", lit(True))
    for column in columns:
        flagged = (
            flagged.join(
                members.withColumnRenamed("team_name", column),
                ["league", column],
                "left",
            )
            .withColumn("in_roster", col("in_roster") & col("_member").isNotNull())
            .drop("_member")
        )
    return flagged.select(*df.columns, "in_roster")


def distinct_input_names(
    df: DataFrame, columns: Sequence[str] = TEAM_COLUMNS
) -> DataFrame:
    """Return the distinct non-null names in ``columns``, as ``league`` and ``typed_name``."""
    names = df.select("league", explode(array(*columns)).alias("typed_name"))
    return names.where(col("typed_name").isNotNull()).distinct()


def fuzzy_match_teams(
    names: DataFrame, teams: DataFrame, cutoff: float = MIN_SIMILARITY
) -> DataFrame:
    """Match each distinct input name to the most similar ``team_name`` in its league.

    ``similarity`` is the Ratcliff/Obershelp ratio. The match is null if no team reaches ``cutoff``,
    and ties go to the name that sorts last. Exact matches are resolved with a join. Other names
    are joined to a few arrays of their league's teams to avoid one row per pair, and are scored
    only against candidates that share enough characters to tie or beat the current best match.
    """
    known_teams = teams.select("league", "team_name").dropna().distinct()
    exact_lookup = known_teams.withColumns(
        {"typed_name": col("team_name"), "similarity": lit(1.0)}
    )
    join_keys = ["league", "typed_name"]
    joined = names.select(*join_keys).join(exact_lookup, join_keys, "left")
    row_number = F.row_number().over(Window.partitionBy("league").orderBy("team_name"))
    blocks = (
        known_teams.withColumn("block", floor((row_number - 1) / CANDIDATES_PER_BLOCK))
        .groupBy("league", "block")
        .agg(collect_list("team_name").alias("candidates"))
    )
    match = _make_best_match_udf(cutoff)("typed_name", "candidates").alias("match")
    unmatched = joined.where(col("team_name").isNull())
    scored = join_lookup(unmatched, blocks, ["league"], "left").select(
        *join_keys, match
    )
    matches = scored.select(*join_keys, "match.team_name", "match.similarity")
    best_matches = last_per_key(matches, join_keys, ["similarity", "team_name"])
    return best_matches.unionByName(joined.where(col("team_name").isNotNull()))


def resolve_teams(
    df: DataFrame, matches: DataFrame, columns: Sequence[str] = TEAM_COLUMNS
) -> DataFrame:
    """Replace input names with their matches from ``fuzzy_match_teams``, or null if unmatched."""
    resolved = df
    for column in columns:
        lookup = matches.select("league", col("typed_name").alias(column), "team_name")
        resolved = join_lookup(resolved, lookup, ["league", column], "left")
        resolved = resolved.drop(column).withColumnRenamed("team_name", column)
    return resolved.select(*df.columns)


def _make_best_match_udf(cutoff: float):
    """Build a pandas UDF that returns a name's best match in a block, with its similarity."""

    def count_chars(names, alphabet):
        return np.array([[name.count(char) for char in alphabet] for name in names])

    def find_best_candidate(input_name, candidates, alphabet, char_counts):
        overlap = np.minimum(char_counts, count_chars([input_name], alphabet)).sum(
            axis=1
        )
        lengths = char_counts.sum(axis=1) + len(input_name)
        upper_bounds = np.divide(
            2.0 * overlap, lengths, out=np.ones(len(lengths)), where=lengths > 0
        )
        best = None
        for index in np.argsort(-upper_bounds):
            if upper_bounds[index] < (best[0] if best else cutoff):
                break
            ratio = SequenceMatcher(
                None, candidates[index], input_name, autojunk=False
            ).ratio()
            if ratio >= cutoff and (best is None or (ratio, candidates[index]) > best):
                best = (ratio, candidates[index])
        return best or (None, None)

    @pandas_udf("similarity double, team_name string")
    def best_match(names: pd.Series, blocks: pd.Series) -> pd.DataFrame:
        block_cache, matches = {}, []
        for input_name, block in zip(names, blocks):
            candidates = () if block is None else tuple(block)
            if not candidates:
                matches.append((None, None))
                continue
            if candidates not in block_cache:
                alphabet = sorted(set("".join(candidates)))
                block_cache[candidates] = alphabet, count_chars(candidates, alphabet)
            matches.append(
                find_best_candidate(input_name, candidates, *block_cache[candidates])
            )
        return pd.DataFrame(matches, columns=["similarity", "team_name"])

    return best_match
