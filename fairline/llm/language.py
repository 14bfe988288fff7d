"""Language identification using character n-grams.

Texts are converted to TF-IDF vectors of hashed n-grams and classified by sparse softmax regression.
Training uses follow-the-regularised-leader (FTRL) with elastic-net regularisation: in each epoch,
all shards train from the same state and Spark averages their updates. Probabilities are then
calibrated by temperature scaling on a held-out set.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from fairline.llm.arrays import (
    flatten_code_points,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from fairline.llm.frames import (
    AliasedFrame,
    collect_at_most,
    sum_over_groups,
    sum_over_partitions,
    iter_text_chunks,
    text_udf,
    uniform,
)
from fairline.llm.ftrl import Ftrl, SparseRows, log_softmax
from fairline.sources.scratch import materialize

UNDETERMINED = "und"
# Caps the model size (one weight per feature and language), since it is sent to every executor.
MAX_WEIGHTS = 1 << 26
NGRAM_HASH_MULTIPLIER = 0x9E3779B1
TEMPERATURES = np.geomspace(0.05, 20, 241)

Vectorizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training configuration for the language identification model.

    Document frequencies use all labelled rows. The classifier uses a seeded sample of up to roughly
    ``max_examples`` distinct texts, stratified with an equal quota per language so that rare
    languages keep all their examples. ``calibration_share`` is the fraction of that sample held out
    for temperature scaling.
    """

    longest_gram: int = 4
    feature_bits: int = 18
    max_examples: int = 24_000
    calibration_share: float = 0.15
    shard_examples: int = 2000
    epochs: int = 3
    learner: Ftrl = Ftrl()
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a row per hashed n-gram and a column per language."""

    languages: list[str]
    longest_gram: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = np.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )
        if self.languages:
            logits = _tf_idf(
                texts.filter(has_letters), self.idf, self.longest_gram
            ).times(self.weights)
            predictions[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[has_letters] = np.exp(
                log_softmax(logits / self.temperature).max(axis=1)
            )
        return struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model using only ``text`` and ``lang``, skipping rows where either is null."""
    labelled_df = docs.select("text", "lang").dropna()
    n_features = 1 << config.feature_bits
    longest = config.longest_gram
    counts_df = labelled_df.groupBy("lang").count()
    lang_counts = dict(
        sorted(collect_at_most(counts_df, MAX_WEIGHTS // n_features, "languages"))
    )
    compute_doc_freqs = partial(
        _document_frequencies, n_features=n_features, longest=longest
    )
    doc_freqs = sum_over_partitions(
        labelled_df.select("text"), compute_doc_freqs, (n_features,)
    )
    idf = (np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs)) + 1).astype(
        np.float32
    )
    if not lang_counts:
        return LanguageModel([], longest, idf, np.zeros((n_features, 0)), 1.0)

    examples_df = materialize(_examples(labelled_df, lang_counts, config))
    vectorize = partial(_tf_idf, idf=idf, longest=longest)
    shape = (n_features, len(lang_counts))
    weights = _train(examples_df.filter(~col("calibrates")), vectorize, shape, config)
    temperature = _fit_temperature(examples_df.filter("calibrates"), vectorize, weights)
    return LanguageModel(list(lang_counts), longest, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability, ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties are broken by language name, ascending. Rows are scored independently,
    without a shuffle. Other columns pass through, and empty input produces empty output.
    """
    predict_udf = text_udf(model.predict, "lang_pred string, score double")
    aliased = AliasedFrame(docs, found=predict_udf("text"))
    prediction = col("found")
    return aliased.restore(
        aliased.rows, lang_pred=prediction["lang_pred"], score=prediction["score"]
    )


def _count_ngrams(texts: pa.Array, n_features: int, longest: int) -> SparseRows:
    """Count each text's hashed n-grams after lowercasing it and padding both ends with a space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points, offsets = flatten_code_points(padded)
    feature_bits = n_features.bit_length() - 1
    key_dtype = np.uint32 if len(texts) << feature_bits < 2**32 else np.uint64
    row_keys = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << feature_bits, np.diff(offsets)
    )
    packed_keys = []
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(longest):
        last_chars = code_points[shift:]
        hashes = ((hashes ^ hashes >> 15)[: len(last_chars)] + last_chars) * np.uint32(
            NGRAM_HASH_MULTIPLIER
        )
        start_row_keys = row_keys[: len(last_chars)]
        packed_keys.append(
            (start_row_keys | hashes >> (32 - feature_bits))[
                start_row_keys == row_keys[shift:]
            ]
        )
    packed_keys = np.sort(np.concatenate(packed_keys))
    runs = run_offsets(packed_keys)
    packed_keys = packed_keys[runs[:-1]].astype(np.int64)
    row_offsets = np.searchsorted(packed_keys, np.arange(len(offsets)) << feature_bits)
    return SparseRows(packed_keys & (n_features - 1), np.diff(runs), row_offsets)


def _tf_idf(texts: pa.Array, idf: np.ndarray, longest: int) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency (1 + log count)."""
    counts = _count_ngrams(texts, len(idf), longest)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values**2), dtype=np.float32)
    return counts._replace(
        values=values / norms[offsets_to_row_indices(counts.offsets)]
    )


def _document_frequencies(
    batch: pa.RecordBatch, n_features: int, longest: int
) -> np.ndarray:
    doc_freqs = np.zeros(n_features)
    texts = batch["text"]
    for chunk in iter_text_chunks(texts):
        np.add.at(
            doc_freqs, _count_ngrams(texts[chunk], n_features, longest).features, 1.0
        )
    return doc_freqs


def _examples(
    labelled_df: DataFrame, lang_counts: dict[str, int], config: LanguageTrainingConfig
) -> DataFrame:
    """Build a deduplicated, stratified sample and flag the rows held out for calibration.

    Sampling by text hash prevents duplicates from leaking across the split. Examples are stored as
    text and vectorised on each pass, because the vectors would be several times larger.
    """
    fractions = lit(
        [
            config.max_examples / len(lang_counts) / count
            for count in lang_counts.values()
        ]
    )
    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    hashed_df = labelled_df.withColumns(
        {"label": label, "draw": xxhash64(lit(config.seed), "text")}
    )
    sample_df = hashed_df.filter(
        uniform("draw") < get(fractions, "label")
    ).dropDuplicates(["draw", "label"])
    is_calibration = uniform("draw", lit("split")) < config.calibration_share
    return sample_df.select("label", "draw", "text", is_calibration.alias("calibrates"))


def _train(
    train_df: DataFrame,
    vectorize: Vectorizer,
    shape: tuple[int, int],
    config: LanguageTrainingConfig,
) -> np.ndarray:
    n_shards = max(math.ceil(train_df.count() / config.shard_examples), 1)
    shards = train_df.withColumn("shard", pmod("draw", lit(n_shards))).groupBy("shard")
    state = np.zeros((2, *shape), np.float32)
    for _ in range(config.epochs):
        compute_delta = partial(_compute_shard_delta, state, config.learner, vectorize)
        state = (
            state + sum_over_groups(shards, compute_delta, state.shape) / n_shards
        ).astype("f4")
    return config.learner.weights(state)


def _compute_shard_delta(
    state: np.ndarray, learner: Ftrl, vectorize: Vectorizer, shard: pa.Table
) -> np.ndarray:
    shuffled = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    texts = shuffled["text"].combine_chunks()
    labels = shuffled["label"].to_numpy()
    updated_state = state.copy()
    for chunk in iter_text_chunks(texts):
        learner.learn(updated_state, vectorize(texts[chunk]), labels[chunk])
    return updated_state - state


def _fit_temperature(
    calibration_df: DataFrame, vectorize: Vectorizer, weights: np.ndarray
) -> float:
    """Grid search for the temperature that minimises log loss; return 1 if there are no examples.

    As in Platt scaling, labels are smoothed by about one pseudocount. Otherwise, a calibration set
    with no misclassifications would push the predicted probabilities to 0 and 1.
    """
    n_examples = calibration_df.count()
    smoothing = 1 / (n_examples + 1)

    def compute_losses(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        logits = np.vstack(
            [
                vectorize(texts[chunk]).times(weights)
                for chunk in iter_text_chunks(texts)
            ]
        )
        targets = np.full(logits.shape, smoothing / logits.shape[1])
        targets[np.arange(len(logits)), batch["label"].to_numpy()] += 1 - smoothing
        return np.array(
            [
                -(targets * log_softmax(logits / temperature)).sum()
                for temperature in TEMPERATURES
            ]
        )

    if not n_examples:
        return 1.0
    return float(
        TEMPERATURES[
            sum_over_partitions(
                calibration_df, compute_losses, TEMPERATURES.shape
            ).argmin()
        ]
    )
