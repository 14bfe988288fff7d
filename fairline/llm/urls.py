"""URL filtering for web pages: explicit rules first, then a weighted term blocklist."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from fairline.llm.frames import AliasedFrame, columns, text_or_empty

# A starter blocklist for pornography, gambling, pharmacy spam, piracy and advertising. One strict
# term is enough to block a URL. Soft terms also have legitimate uses; weaker signals weigh less.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
SOFT_TERMS = {
    "ads": 1.0,
    "adult": 1.0,
    "bet": 1.0,
    "bets": 1.0,
    "betting": 1.0,
    "bonus": 0.5,
    "buy": 0.5,
    "cheap": 1.0,
    "click": 0.5,
    "crack": 1.0,
    "dating": 1.0,
    "download": 0.5,
    "escort": 1.0,
    "free": 0.5,
    "jackpot": 1.0,
    "loans": 1.0,
    "nude": 1.0,
    "payday": 1.0,
    "pharmacy": 0.5,
    "pills": 1.0,
    "poker": 1.0,
    "replica": 1.0,
    "sex": 1.0,
    "slots": 1.0,
    "spam": 1.0,
    "torrent": 1.0,
    "track": 0.5,
    "webcam": 1.0,
    "win": 0.5,
}
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HITS_SCHEMA = "strict_hits array<string>, soft_hits array<string>, soft_weight double"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, scoped to a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks on any strict term, or on 2+ distinct soft terms with total weight >= ``soft_limit``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 1.5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add an allow or block ``verdict`` and match details for each ``url``, without a shuffle.

    ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and ``path`` from there to the next ``?`` or ``#``. The longest matching rule
    applies (the first listed on a tie) and is recorded in ``rule``. If no rule matches, the verdict
    falls back to the ``vocabulary`` blocklist.

    Terms are matched case-insensitively against the whole percent-decoded URL and must have no
    letter on either side: ``sex`` matches ``sex-4u`` but not ``sussex``. Distinct matches are listed
    in ``strict_hits`` and ``soft_hits``, and ``soft_weight`` is the total weight of the soft hits.

    A null or empty URL has an empty host and path, and is allowed. A URL without ``://`` also has
    an empty host and path, but is still searched for terms regardless of length. Rows are classified
    independently, other columns pass through, and empty input produces empty output.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block.")
    url = text_or_empty("url")
    host = regexp_extract(url, HOST_PATH_PATTERN, 1)
    aliased = AliasedFrame(
        pages,
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=regexp_extract(url, HOST_PATH_PATTERN, 2),
        hits=_find_terms(url, vocabulary),
    )
    matches_df = aliased.rows.select(
        "*", "hits.*", _longest_matching_rule(rules).alias("ruling")
    )
    meets_soft_limit = (size("soft_hits") > 1) & (
        col("soft_weight") >= vocabulary.soft_limit
    )
    term_verdict = when(
        (size("strict_hits") > 0) | meets_soft_limit, "block"
    ).otherwise("allow")
    return aliased.restore(
        matches_df,
        **columns("host", "path"),
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", term_verdict),
        **columns("strict_hits", "soft_hits", "soft_weight"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule string, verdict string>")
    )


def _find_terms(url: Column, vocabulary: TermBlocklist) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {
            "strict_hits": terms_type,
            "soft_hits": terms_type,
            "soft_weight": pa.float64(),
        }
    )

    def match_url(automaton: ahocorasick.Automaton, raw_url: str) -> tuple:
        padded = f" {unquote(raw_url).lower()} "
        matches = {
            term
            for end_idx, term in (automaton.iter(padded) if len(automaton) else ())
            if not (
                padded[end_idx - len(term)].isalpha() or padded[end_idx + 1].isalpha()
            )
        }
        soft_hits = sorted(matches - strict_terms)
        return (
            sorted(matches & strict_terms),
            soft_hits,
            sum(soft_weights[term] for term in soft_hits),
        )

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            yield pa.array(
                [match_url(automaton, raw_url) for raw_url in batch.to_pylist()],
                result_type,
            )

    return arrow_udf(match_batches, HITS_SCHEMA)(url)
