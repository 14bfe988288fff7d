import math

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fairline.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from fairline.llm.text_statistics import text_statistics
from tests.helpers import collect_records, collect_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_synthetic_text(seed: int) -> str:
    """Generate prose, corrupting it in one of three ways for every fourth seed."""
    text = generate_prose(seed, 30 + seed % 170)
    if seed % 4:
        return text
    all_caps = text.upper().replace(" ", "!! ")
    repetitive = f"{text[:4]} " * 80
    return (all_caps, repetitive, text.replace(" ", "### "))[seed % 3]


@pytest.fixture(scope="module")
def model(frame):
    docs = frame(
        DOCS_SCHEMA,
        [(n, generate_synthetic_text(n)) for n in range(600)] + make_edge_case_rows(),
    )
    labels = [(n, int(n % 4 > 0)) for n in range(600)]
    labels += [
        (1, 1),
        (2, None),
        (None, 0),
        (9000, 1),
        (9003, 1),
        (9006, 1),
        (77_777, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs, "quality"),
        with_conflicting_columns(frame(LABELS_SCHEMA, labels)),
    )


def test_text_statistics_on_short_texts(frame):
    texts = frame(
        "text string", [("Éa b!\nb 7,\nb 7,🙂",), (" ",), ("x\nx",)]
    ).coalesce(1)
    first, blank, last = (
        row[0] for row in texts.select(text_statistics("text")).collect()
    )
    char_ratios = [count / 16 for count in (4, 1, 2, 5, 2, 1, 1)]
    assert first == approx(
        [*char_ratios, math.log(6), math.log(3.5), math.log(3), 5 / 6, 1 / 6, 1]
    )
    assert blank is None
    assert last[-3:] == [0.5, 0.5, 0.5]


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    feature_map = FourierFeatures(
        rng.normal(size=(2, 8000)), rng.uniform(0, 2 * np.pi, 8000)
    )
    features = feature_map(pa.array([[0.0, 0.0], [1.0, 0.0], [2.0, 2.0]]))[:, :-1]
    assert list(features @ features[0]) == approx(
        [1, math.exp(-0.5), math.exp(-4)], abs=0.03
    )


def test_filter_keeps_only_clean_held_out_documents(frame, model):
    held_out = frame(
        DOCS_SCHEMA, [(n, generate_synthetic_text(n)) for n in range(1000, 1200)]
    )
    accepted_ids = collect_sorted_tuples(
        filter_by_quality(held_out, model, 0.3), "doc_id"
    )
    assert accepted_ids == [(n,) for n in range(1000, 1200) if n % 4]
    assert (np.diff(model.knots) > 0).all() and (
        np.diff(model.probabilities) >= 0
    ).all()


def test_scoring_handles_edge_cases_and_empty_input(frame, model):
    actual = collect_records(
        score_quality(
            with_conflicting_columns(
                frame(DOCS_SCHEMA, make_edge_case_rows()), "score"
            ),
            model,
        )
    )
    assert_passed_through(actual, make_edge_case_rows())
    for row in actual:
        assert (
            0.3 < row["score"] <= 1
            if (row["text"] or "").strip()
            else row["score"] == 0
        )
    assert collect_records(score_quality(frame(DOCS_SCHEMA, []), model)) == []


def test_score_defaults_to_one_half_without_labels(frame):
    docs = frame(DOCS_SCHEMA, [(1, "some words")])
    [row] = collect_records(
        score_quality(docs, fit_quality_model(docs, frame(LABELS_SCHEMA, [])))
    )
    assert row["score"] == approx(0.5)
