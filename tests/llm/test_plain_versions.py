"""Compare the sampling, learning and matching operators with naive, dense reference implementations."""

import math
import random
import re
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, pmod, to_json, xxhash64
from pytest import approx

from fairline.llm import bpe, mixing, quality
from fairline.llm.frames import collect_at_most, uniform
from fairline.llm.ftrl import Ftrl, SparseRows
from fairline.llm.queries import MIXTURE, URL_RULES
from fairline.llm.sharding import assign_shards
from fairline.llm.text_statistics import text_statistics
from fairline.llm.urls import SOFT_TERMS, STRICT_TERMS, classify_urls
from tests.helpers import collect_records, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA, generate_prose

SOURCES = ["web"] * 700 + ["books"] * 150 + ["code"] * 20 + [None] * 30
ROWS = [
    (n, generate_prose(n, 1 + n % 23), "ka", source) for n, source in enumerate(SOURCES)
]


def group_by_source(rows, *sort_columns):
    ordered = sorted(
        rows,
        key=lambda row: [str(row["source"]), *[row[name] for name in sort_columns]],
    )
    return [list(group) for _, group in groupby(ordered, lambda row: row["source"])]


def test_copy_counts_match_systematic_sampling(frame):
    offset = pmod(xxhash64(lit(0), "source"), lit(mixing.UNIT)) / mixing.UNIT
    random_columns = {"draw": xxhash64(lit(0), "doc_id", "text"), "offset": offset}
    planned = mixing.plan_mix(frame(DOCS_SCHEMA, ROWS), MIXTURE).withColumns(
        random_columns
    )
    for rows in group_by_source(collect_records(planned), "size", "draw"):
        sampling_rate = rows[0]["target"] / rows[0]["source_size"]
        cumulative_copies = [
            math.floor(rows[0]["offset"] + n * sampling_rate)
            for n in range(len(rows) + 1)
        ]
        assert [row["copies"] for row in rows] == list(np.diff(cumulative_copies))


def test_shard_assignment_matches_global_sort_by_fractional_rank(frame):
    phase = uniform(lit(0), to_json(array("source")))
    random_columns = {"draw": xxhash64(lit(0), "doc_id", "text"), "phase": phase}
    assigned = assign_shards(frame(DOCS_SCHEMA, ROWS), 9).withColumns(random_columns)
    ranked_slots = [
        ((rank + row["phase"]) / len(rows), row["shard"], row["slot"])
        for rows in group_by_source(collect_records(assigned), "draw")
        for rank, row in enumerate(rows)
    ]
    assert [entry[1:] for entry in sorted(ranked_slots)] == [
        divmod(n, 100) for n in range(900)
    ]


def test_sparse_ftrl_updates_match_dense_reference():
    rng = np.random.default_rng(0)
    learner = Ftrl(batch_rows=4)
    dense = rng.random((40, 12)) * (rng.random((40, 12)) < 0.3)
    labels = rng.integers(0, 3, 40)
    state = np.zeros((2, 12, 3))
    row_indices, features = np.nonzero(dense)
    offsets = np.searchsorted(row_indices, np.arange(41))
    learner.learn(
        state, SparseRows(features, dense[row_indices, features], offsets), labels
    )

    z, n = np.zeros((2, 12, 3))
    for x, y in zip(np.split(dense, 10), np.split(np.eye(3)[labels], 10)):
        w = (
            -np.sign(z)
            * np.maximum(abs(z) - learner.l1, 0)
            / (1 + np.sqrt(n) + learner.l2)
        )
        exp_logits = np.exp(x @ w)
        gradient = x.T @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - y)
        z = z + gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) * w
        n = n + gradient**2
    assert state == approx(np.stack([z, n]))


def test_url_verdicts_match_brute_force(frame):
    # Build synthetic URLs from fragments that exercise rule and term boundaries.
    rng = random.Random(0)
    hosts = [
        "example.org",
        "a.EXAMPLE.org",
        "x.com",
        "telecom",
        "sex.net",
        "sussex.net",
        "",
    ]
    fragments = [
        "/",
        "/es/",
        "/en/1",
        "/de/",
        "/fr/",
        "-",
        "%20",
        "?",
        "bet",
        "s",
        "Free",
        "porn",
    ]
    paths = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)]
    pages = frame(
        "url string", [(f"http://{rng.choice(hosts)}{path}",) for path in paths]
    )
    for url, verdict in collect_sorted_tuples(
        classify_urls(pages, URL_RULES), "url", "verdict"
    ):
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(rule.host + rule.path), rule.verdict)
            for rule in URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        terms = set(re.findall("[a-z]+", unquote(url).lower()))
        soft_weights = [SOFT_TERMS[term] for term in terms & SOFT_TERMS.keys()]
        blocked_by_terms = terms & set(STRICT_TERMS) or (
            len(soft_weights) > 1 and sum(soft_weights) >= 1.5
        )
        assert verdict == (
            max(matching_rules)[1]
            if matching_rules
            else "block" if blocked_by_terms else "allow"
        ), url


def test_quality_model_matches_dense_ridge_and_isotonic_regression(frame):
    rng = random.Random(0)
    docs = frame(DOCS_SCHEMA, ROWS[:200])
    label_values = np.array([int(n % 23 > rng.randint(0, 22)) for n in range(200)])
    labels = frame("doc_id long, quality int", enumerate(label_values.tolist()))
    model = quality.fit_quality_model(docs, labels)
    doc_stats = docs.select(
        "doc_id", text_statistics("text"), uniform(lit(0), "text") < 0.25
    )
    _, statistics, is_calibration = map(list, zip(*collect_sorted_tuples(doc_stats)))
    design = model.features(pa.array(statistics))
    is_calibration = np.array(is_calibration)

    augmented_design = np.vstack(
        [design[~is_calibration], 0.1 * np.eye(design.shape[1])]
    )
    targets = np.concatenate(
        [label_values[~is_calibration] - 0.5, np.zeros(design.shape[1])]
    )
    scores = design @ np.linalg.lstsq(augmented_design, targets)[0] + 0.5
    assert design @ model.coefficients == approx(scores)

    bins = np.searchsorted(quality.SCORE_BIN_EDGES, [0, 1, *scores[is_calibration]])
    outcomes = np.array([0, 1, *label_values[is_calibration]])
    used_bins = np.unique(bins)

    def min_interval_mean(low, min_high):
        masks = [
            (low <= bins) & (bins <= high) for high in used_bins[used_bins >= min_high]
        ]
        return min(outcomes[mask].mean() for mask in masks)

    fitted = [
        max(min_interval_mean(low, bin_no) for low in used_bins[used_bins <= bin_no])
        for bin_no in used_bins
    ]
    assert np.unique(model.probabilities.round(9)) == approx(
        np.unique(np.round(fitted, 9))
    )


def test_size_limits_raise_instead_of_truncating(spark, frame):
    assert len(collect_at_most(spark.range(256), 256, "languages")) == 256
    with pytest.raises(ValueError, match="more than 256 languages"):
        collect_at_most(spark.range(257), 256, "languages")
    docs = frame(DOCS_SCHEMA, [(1, "ka")])
    byte_ranks = {bytes([value]): value for value in range(256)}
    max_token_id = bpe.MAX_TOKENS - 1
    assert collect_sorted_tuples(
        bpe.encode(docs, byte_ranks | {b"ka": max_token_id}), "ids"
    ) == [([max_token_id],)]
    with pytest.raises(ValueError, match=f"below {bpe.MAX_TOKENS}"):
        bpe.encode(docs, byte_ranks | {b"ka": bpe.MAX_TOKENS})
