import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fairline.llm.ftrl import Ftrl, SparseRows
from fairline.llm.language import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.helpers import collect_records, collect_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    assert_passed_through,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

TRAINING_CONFIG = LanguageTrainingConfig(
    feature_bits=12, max_examples=1800, shard_examples=400, epochs=2
)


@pytest.fixture(scope="module")
def model(frame):
    """Train on two languages with 20% of their labels swapped, plus a rare third language."""
    rows = [(n, generate_prose(n, 25, "жи"), "жи", "web") for n in range(60)]
    for n in range(100, 3100):
        true_lang, swapped_lang = ("ka", "ör") if n % 2 else ("ör", "ka")
        rows.append(
            (
                n,
                generate_prose(n, 25, true_lang),
                true_lang if n % 5 else swapped_lang,
                "web",
            )
        )
    return fit_language_model(
        with_conflicting_columns(frame(DOCS_SCHEMA, rows + make_edge_case_rows())),
        TRAINING_CONFIG,
    )


def test_classifies_unseen_texts_with_calibrated_confidence(model):
    for lang in SYLLABLES:
        predictions = model.predict(
            pa.array([generate_prose(n, 25, lang) for n in range(10_000, 10_200)])
        )
        assert predictions.field("lang_pred").to_pylist().count(lang) >= 190
        if lang != "жи":
            assert predictions.field("score").to_numpy().mean() == approx(0.8, abs=0.1)


def test_handles_edge_case_rows(frame, model):
    mixed_language_text = generate_prose(1, 300) + generate_prose(2, 60_000, "жи")
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 34 = 46!", "ka", "web"),
        (2, mixed_language_text, "ka", "web"),
    ]
    actual = collect_records(
        identify_languages(
            with_conflicting_columns(frame(DOCS_SCHEMA, rows), "score"), model
        )
    )
    assert_passed_through(actual, rows)
    expected = ["und"] * 3 + ["ka", "жи", "ör"] + ["ka"] * 5 + ["und", "und", "жи"]
    assert [row["lang_pred"] for row in actual] == expected
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in actual)
    assert collect_records(identify_languages(frame(DOCS_SCHEMA, []), model)) == []


def test_fits_model_on_zero_or_one_example(frame):
    docs = frame(DOCS_SCHEMA, [(1, "kari", "ka")])
    for training_df, expected in (
        (frame(DOCS_SCHEMA, []), ("und", 0)),
        (docs, ("ka", 1)),
    ):
        predictions_df = identify_languages(
            docs, fit_language_model(training_df, TRAINING_CONFIG)
        )
        assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [expected]


def test_l1_penalty_keeps_weak_feature_weight_at_zero():
    optimizer = Ftrl(rate=1, smoothing=1, l1=0.1, l2=0.5)
    features = SparseRows(np.array([0, 1]), np.array([1.0, 0.1]), np.array([0, 2]))
    state = np.zeros((2, 3, 2))
    optimizer.learn(state, features, np.array([0]))
    weights = optimizer.weights(state)
    assert list(weights[0]) == approx([0.2, -0.2])
    assert not weights[1:].any()
