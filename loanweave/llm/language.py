"""Identify the language of documents by averaging the per-byte predictions of a recurrent network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from loanweave.llm.arrays import configure_arrow_batch_size, iter_slices
from loanweave.llm.joins import to_utf8, flatten_with_results
from loanweave.llm.recurrent import PADDING, Network, train

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Texts are split into segments of this length and processed in parallel, so long texts need no extra time steps.
_SEGMENT_BYTES = 128
_LANES = 1024
_EXCERPT_BYTES = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training uses one 1 kB excerpt from each of at most `max_documents` texts."""

    max_documents: int = 20_000
    steps: int = 400
    batch_size: int = 64
    width: int = 16
    learning_rate: float = 0.03
    seed: int = 0


def _to_padded_sequences(segments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(_SEGMENT_BYTES)[:, None] < lengths,
        segments.T.astype(np.intp, order="C"),
        PADDING,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language labels of its output classes."""

    languages: Sequence[str]
    network: Network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. Empty texts get all zeros."""
        lengths = np.array(list(map(len, texts)))
        n_segments = -(-lengths // _SEGMENT_BYTES)
        padded = b"".join(
            text.ljust(count * _SEGMENT_BYTES) for text, count in zip(texts, n_segments)
        )
        segments = np.frombuffer(padded, np.uint8).reshape(-1, _SEGMENT_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), n_segments)
        remaining = (
            lengths[text_idx]
            - (np.arange(len(text_idx)) - text_idx.searchsorted(text_idx))
            * _SEGMENT_BYTES
        )

        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(segments), _LANES):
            batch = slice(start, start + _LANES)
            tokens = _to_padded_sequences(segments[batch], remaining[batch])
            byte_probs = self.network.probabilities(tokens)
            byte_probs *= (tokens != PADDING).astype(np.float32)[:, None]
            np.add.at(totals, text_idx[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(lengths, 1)[:, None]


def _sample_excerpts(
    docs: DataFrame, text: str, language: str, limit: int
) -> dict[str, list[bytes]]:
    """Sample at most `limit` excerpts by text hash, stratified so that languages are roughly balanced."""
    labelled = docs.filter(col(language).isNotNull()).select(
        col(language).cast("string"), col(text)
    )
    labelled = labelled.toDF("language", "text")
    language_counts = (
        labelled.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language} holds more than {MAX_LANGUAGES} languages"
        )
    if not language_counts:
        return {}

    # Redistribute the unused quota of small languages to the larger ones.
    counts = np.sort([count for _, count in language_counts])
    quota = float(
        ((limit - counts.cumsum() + counts) / np.arange(len(counts), 0, -1)).max()
    )
    language_size = create_map(
        *(lit(value) for row in language_counts for value in row)
    )[col("language")]
    start = pmod(
        F.hash("text"), greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1))
    )
    sample = (
        labelled.filter(col("text").rlike(r"\p{L}"))
        .select(
            (pmod(xxhash64("text"), 2**40) / 2**40 * language_size).alias("draw"),
            "language",
            substring(to_utf8("text"), start + 1, _EXCERPT_BYTES).alias("excerpt"),
        )
        .filter(col("draw") < quota)
        .distinct()
        .orderBy("draw", "language", "excerpt")
        .limit(limit)
        .repartition(1)
        .toArrow()
    )
    excerpts: dict[str, list[bytes]] = {}
    for name, excerpt in sorted(
        zip(sample["language"].to_pylist(), sample["excerpt"].to_pylist())
    ):
        excerpts.setdefault(name, []).append(excerpt)
    return excerpts


def _iter_training_batches(
    excerpts: Sequence[Sequence[bytes]], batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random segments, sampling languages uniformly. Some are truncated or uppercased to cover rare inputs."""
    while True:
        labels, segments = rng.integers(len(excerpts), size=batch_size), []
        for label, (excerpt_frac, start_frac, augment_draw, length_frac) in zip(
            labels, rng.random((batch_size, 4))
        ):
            excerpt = excerpts[label][int(excerpt_frac * len(excerpts[label]))]
            if augment_draw < 0.08:
                excerpt = excerpt.decode(errors="replace").upper().encode()
            length = 4 + int(length_frac * 40) if augment_draw > 0.8 else _SEGMENT_BYTES
            start = int(start_frac * max(len(excerpt) - length + 1, 1))
            segments.append(excerpt[start : start + length])
        padded = np.frombuffer(
            b"".join(segment.ljust(_SEGMENT_BYTES) for segment in segments), np.uint8
        )
        yield _to_padded_sequences(
            padded.reshape(batch_size, -1), np.array(list(map(len, segments)))
        ), labels


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a classifier on rows that have a language label and at least one letter. Duplicates count once.

    If there are no such rows, the model predicts UNDETERMINED for every text.
    """
    excerpts = _sample_excerpts(docs, text, language, training.max_documents)
    rng = np.random.default_rng(training.seed)
    network = Network.untrained(len(excerpts), training.width, rng)
    if len(excerpts) > 1:
        lr_schedule = training.learning_rate * np.minimum(
            1, np.linspace(2, 0, training.steps, endpoint=False)
        )
        train(
            network,
            _iter_training_batches(list(excerpts.values()), training.batch_size, rng),
            lr_schedule.tolist(),
        )
    return LanguageModel(list(excerpts), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language (`lang_pred`) and its probability (`score`) to each row, without a shuffle.

    Texts that are null or contain no letters get UNDETERMINED with score 0. Ties are broken by language name.
    Existing `lang_pred` and `score` columns are replaced; all other columns pass through unchanged.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(model.languages)))
        for bounds in iter_slices(texts):
            probs[bounds] = model.probabilities(texts[bounds].to_pylist())
        scores = np.minimum(probs.max(axis=1), 1)
        labels = np.where(
            scores > 0,
            np.array(model.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "score"]
        )

    prediction = predict(to_utf8(when(col(text).rlike(r"\p{L}"), col(text))))
    scored = docs.select(struct("*").alias("doc"), prediction.alias("best"))
    return flatten_with_results(
        scored, {"lang_pred": col("best.language"), "score": col("best.score")}
    )
