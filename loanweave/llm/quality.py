"""Score document quality with an additive model over language-independent features."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from loanweave.functions.batches import from_matrix, to_matrix
from loanweave.llm.additive_model import AdditiveModel, BoostingConfig
from loanweave.llm.arrays import iter_values, configure_arrow_batch_size
from loanweave.llm.joins import to_utf8

MAX_TRAINING_ROWS = 50_000
DEFAULT_MIN_SCORE = 0.7

# The fraction of a text's bytes in each class is used as a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+@^",
    "brackets": b"<>[]{}",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "log_line_length",
    "distinct_lines",
    "finished_lines",
)

# Fallback when there are no labels: with no evidence of low quality, every text scores 0.88.
_ACCEPT_ALL = AdditiveModel(2.0, ())


def measure_text(text: bytes) -> np.ndarray:
    """Compute a text's features in `FEATURE_NAMES` order. Most are ratios, and all are 0 for an empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_class_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    structural_features = (
        math.log(n_words),
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(zip(words, words[1:]))) / max(n_words - 1, 1),
        math.log1p(len(text) / n_lines),
        len(set(lines)) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    )
    return np.concatenate([byte_class_ratios, structural_features])


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.array(list(map(measure_text, iter_values(texts)))).reshape(
        len(texts), len(FEATURE_NAMES)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a quality model on at most `max_training_rows` labelled texts, sampled by key hash.

    Features are extracted on the executors, so the texts are never collected to the driver. Null keys and labels
    other than 0 and 1 are ignored. Multiple labels for a key are averaged, and duplicate rows count once. If there
    are no labelled texts, the returned model accepts everything.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sampled_labels = (
        labels.filter(col(key).isNotNull() & col(label).isin(0, 1))
        .groupBy(col(key).alias("id"))
        .agg(avg(label).alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_training_rows)
    )

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return from_matrix(_extract_features(texts))

    examples = (
        docs.select(col(key).alias("id"), to_utf8(text).alias("bytes"))
        .join(broadcast(sampled_labels), "id")
        .select("id", "label", compute_features("bytes").alias("measures"))
        .distinct()
        .orderBy(xxhash64("id", "measures"))
        .limit(max_training_rows)
        .repartition(1)
        .toArrow()
        .sort_by("id")
    )
    if not examples.num_rows:
        return _ACCEPT_ALL
    features = to_matrix(examples["measures"].combine_chunks(), len(FEATURE_NAMES))
    return AdditiveModel.fit(features, examples["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """Return the probability that a text is high quality, using only the text and no shuffle. Null scores as empty."""
    configure_arrow_batch_size(SparkSession.active())

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_extract_features(texts)))

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter and column that uses it.
    return score.asNondeterministic()(to_utf8(text))


def filter_by_quality_score(
    docs: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, unchanged and including duplicates."""
    return docs.filter(quality_score(model, text) >= min_score)
