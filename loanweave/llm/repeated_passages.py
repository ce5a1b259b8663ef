"""Find and remove every passage that occurs more than once in a corpus, with byte-exact boundaries.

A byte-level suffix array would shuffle dozens of times the corpus size. This one is built over phrases (see
`phrases`), which need about 1/60 as many entries:

1. Each distinct text is chunked into phrases. No match can extend through a unique phrase, so only runs of
   recurring phrases are kept as candidates.
2. Their suffixes are sorted and adjacent prefixes compared (see `suffix_array`). A cell of windows is repeated if
   a neighbour shares its core and the phrases on both sides, and unique if no neighbour shares its core.
3. Otherwise a repeat begins or ends within the cell, and the bytes flanking the core determine the boundary. The
   same check handles the few windows that contain no complete phrase, as in periodic text.

Phrases are compared by 63-bit hashes, and flanking bytes by 128-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from loanweave import settings
from loanweave.llm.arrays import (
    Batches,
    to_list_array,
    configure_arrow_batch_size,
    from_list_array,
    split_batches,
)
from loanweave.llm.joins import (
    skew_aware_join,
    text_hash,
    to_utf8,
    flatten_with_results,
)
from loanweave.llm.phrases import WindowCells, PhraseChunker
from loanweave.llm.suffix_array import UNKNOWN, suffix_array
from loanweave.sources.scratch import Workspace

MIN_REPEAT_BYTES = 400

_NO_CORE = -1
_NEIGHBOUR_FIELDS = (
    "shared_before",
    "shared_after",
    "same_lead_before",
    "same_lead_after",
)
_PHRASE_SCHEMA = "key binary, n_bytes int, anchors array<int>, symbols array<bigint>, depth int, has_gap boolean"
_EDGE_SCHEMA = "string bigint, start bigint, n_windows bigint, core bigint, lead bigint, flanks binary"


def _estimate_num_partitions(df: DataFrame, n_keys: int) -> int:
    """Estimate how many partitions are needed for each task to count its share of `n_keys` in memory."""
    return min(
        max(1, 4 * n_keys // settings.rows_per_task(df.sparkSession)),
        1 + n_keys // 1000,
    )


def _build_phrase_table(
    docs: DataFrame, text_col: str, chunker: PhraseChunker
) -> DataFrame:
    """Return one row, with its phrases and a unique id, per distinct text long enough to contain a repeat."""

    def chunk_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "bytes"):
            texts = batch["bytes"].to_pylist()
            anchors = list(map(chunker.anchors, texts))
            core_sizes = [
                chunker.cells(offsets, len(data)).core_phrases
                for offsets, data in zip(anchors, texts)
            ]
            columns = {
                "key": batch["key"],
                "n_bytes": pa.array(map(len, texts), pa.int32()),
                "anchors": to_list_array(anchors, np.int32),
                "symbols": to_list_array(
                    list(map(chunker.symbols, texts, anchors)), np.int64
                ),
                "depth": pa.array(
                    [sizes.max() + 1 for sizes in core_sizes], pa.int32()
                ),
                "has_gap": pa.array(
                    [sizes.min() < 1 for sizes in core_sizes], pa.bool_()
                ),
            }
            yield pa.record_batch(columns)

    eligible_docs = docs.filter(octet_length(text_col) >= chunker.length)
    phrases = eligible_docs.select(
        text_hash(text_col).alias("key"), to_utf8(text_col).alias("bytes")
    ).mapInArrow(chunk_batches, _PHRASE_SCHEMA)
    first_values = (
        first(name).alias(name) for name in phrases.columns if name != "key"
    )
    deduplicated = phrases.groupBy("key").agg(count("*").alias("n_rows"), *first_values)
    return deduplicated.withColumn("string", monotonically_increasing_id())


def _find_unique_occurrences(
    occurrences: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the positions (`string`, `at`) of keys that occur once. Aggregating without a join avoids key skew."""
    counts = occurrences.groupBy(*key_cols).agg(
        count("*").alias("n"), F.min("string"), F.min("at")
    )
    return counts.filter("n = 1").drop(*key_cols, "n").toDF("string", "at")


def _pack_bitmaps(positions: DataFrame, output_col: str) -> DataFrame:
    """Encode each string's positions as a sparse bitmap of flattened (word index, 64-bit word) pairs."""
    words = positions.groupBy("string", expr("bigint(at >> 6) AS word")).agg(
        expr("bit_or(1L << int(at & 63)) AS bits")
    )
    return words.groupBy("string").agg(
        flatten(collect_list(array("word", "bits"))).alias(output_col)
    )


def _unpack_bitmap(pairs: np.ndarray, size: int) -> np.ndarray:
    words = np.zeros(size // 64 + 1, "<i8")
    words[pairs[::2]] = pairs[1::2]
    return np.unpackbits(words.view(np.uint8), count=size, bitorder="little").view(bool)


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _ranges_to_mask(ranges: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true at positions covered by any of the ranges."""
    starts, ends = (
        np.bincount(bounds, minlength=size)[:size] for bounds in ranges.reshape(-1, 2).T
    )
    return np.cumsum(starts - ends) > 0


def _find_candidate_runs(
    texts: DataFrame, n_phrases: int, chunker: PhraseChunker, workspace: Workspace
) -> DataFrame:
    """Return, per text, the positions (`places`) and `symbols` of the phrases that a repeat could span.

    Each run keeps the unique phrase after it as a separator, so matches cannot extend into the next run.
    """

    def find_candidate_positions(
        anchors: np.ndarray, n_bytes: int, unique_bitmap: np.ndarray
    ) -> np.ndarray:
        runs = _find_true_runs(~_unpack_bitmap(unique_bitmap, len(anchors) + 1))
        starts, ends = chunker.bounds(anchors, n_bytes)
        max_lengths = (
            ends[np.minimum(runs[:, 1], len(anchors))]
            - starts[np.maximum(runs[:, 0] - 1, 0)]
        )
        return np.flatnonzero(
            _ranges_to_mask(
                runs[max_lengths >= chunker.length] + [0, 1], len(anchors) + 1
            )
        )

    def select_candidates(batches: Batches) -> Batches:
        for batch in batches:
            fields = (
                from_list_array(batch["anchors"]),
                batch["n_bytes"].to_pylist(),
                from_list_array(batch["unique"]),
            )
            positions = list(map(find_candidate_positions, *fields))
            symbols = to_list_array(
                list(map(np.take, from_list_array(batch["symbols"]), positions)),
                np.int64,
            )
            yield pa.record_batch(
                {
                    "string": batch["string"],
                    "places": to_list_array(positions, np.int32),
                    "symbols": symbols,
                }
            )

    n_partitions = _estimate_num_partitions(texts, n_phrases)
    partitioned = texts.select("string", "symbols").repartition(n_partitions, "string")
    unique_phrases = _find_unique_occurrences(
        partitioned.selectExpr("string", "posexplode(symbols) AS (at, symbol)"),
        ["symbol"],
    )
    if chunker.length < MIN_REPEAT_BYTES:
        # Shorter windows produce more phrases, so materialize the result to release its shuffles before the join.
        unique_phrases = workspace.store(unique_phrases)
    n_unique = expr(
        "aggregate(filter(`unique`, (word, at) -> at % 2 = 1), 0, (n, bits) -> n + bit_count(bits))"
    )
    return (
        texts.join(_pack_bitmaps(unique_phrases, "unique"), "string", "left")
        .filter(coalesce(n_unique, lit(0)) < array_size("symbols"))
        .select("string", "n_bytes", "anchors", "symbols", "unique")
        .mapInArrow(
            select_candidates, "string bigint, places array<int>, symbols array<bigint>"
        )
        .filter("array_size(places) > 0")
    )


def _classify_cells(
    cells: WindowCells, n_phrases: int, positions: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the cells that are known to be repeated and of those that need a byte-level check.

    Suffixes with the same core are adjacent. Among those that also match on both sides, only the ones next to a
    different suffix or a bucket boundary are checked: they represent the rest as match candidates.
    """
    by_phrase = np.zeros((n_phrases + 1, 4), np.int64)
    by_phrase[positions] = neighbours.reshape(-1, 4)
    lcp, same_lead = np.hsplit(by_phrase[cells.first + 1], 2)
    core_sizes = cells.core_phrases[:, None]
    identical = (core_sizes > 0) & (lcp > core_sizes) & (same_lead > 0)
    undecided = (core_sizes < 1) | (lcp == UNKNOWN) | (lcp >= core_sizes) & ~identical
    return identical.any(axis=1), undecided.any(axis=1)


def _classify_windows(
    texts: DataFrame, runs: DataFrame, suffixes: DataFrame, chunker: PhraseChunker
) -> DataFrame:
    """Return, per text, the ranges of `repeated` windows and the `undecided` cells with their core bounds."""

    def classify_text(
        anchors: np.ndarray, n_bytes: int, *suffix_info: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = chunker.cells(anchors, n_bytes)
        repeated, undecided = _classify_cells(cells, len(anchors) + 1, *suffix_info)
        padded = np.append(anchors, 0)
        core_bounds = np.where(
            cells.core_phrases < 0,
            0,
            [padded[cells.first], padded[cells.end - 1] + chunker.anchor_bytes],
        )
        ranges = np.append(cells.start, cells.stop[-1])[_find_true_runs(repeated)]
        return (
            ranges,
            np.column_stack([cells.start, cells.stop, *core_bounds])[undecided],
        )

    def classify_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            anchors, positions, neighbours = (
                from_list_array(batch[name])
                for name in ("anchors", "places", "neighbours")
            )
            repeated, undecided = zip(
                *map(
                    classify_text,
                    anchors,
                    batch["n_bytes"].to_pylist(),
                    positions,
                    neighbours,
                )
            )
            result = batch.select(["string", "key", "n_rows", "n_bytes"])
            result = result.append_column("repeated", to_list_array(repeated, np.int32))
            yield result.append_column(
                "undecided",
                pa.array([cells.astype("<i4").tobytes() for cells in undecided]),
            )

    comparisons = array(
        *(col(name).cast("tinyint") for name in _NEIGHBOUR_FIELDS)
    ).alias("compared")
    sorted_comparisons = flatten(
        sort_array(collect_list(struct("position", "compared")))["compared"]
    )
    by_text = (
        suffixes.select("string", "position", comparisons)
        .repartition("string")
        .groupBy("string")
    )
    schema = "string bigint, key binary, n_rows bigint, n_bytes int, repeated array<int>, undecided binary"
    return (
        texts.drop("symbols")
        .join(
            runs.drop("symbols").join(
                by_text.agg(sorted_comparisons.alias("neighbours")), "string"
            ),
            "string",
            "left",
        )
        .filter("places IS NOT NULL OR has_gap OR n_rows > 1")
        .mapInArrow(classify_batches, schema)
    )


def _extract_cell_flanks(
    docs: DataFrame, text_col: str, classified: DataFrame, window_size: int
) -> DataFrame:
    """Return each undecided cell with its core hash and `flanks`, whose first `lead` bytes precede the core."""

    def iter_cells(string_id: int, data: bytes, undecided: bytes) -> Iterator[tuple]:
        for start, stop, core_start, core_end in (
            np.frombuffer(undecided, "<i4").reshape(-1, 4).tolist()
        ):
            if core_end:
                core_hash = xxh3_64_intdigest(data[core_start:core_end]) >> 1
                flanks = (
                    data[start:core_start] + data[core_end : stop - 1 + window_size]
                )
                yield string_id, start, stop - start, core_hash, core_start - start, flanks
                continue
            for offset in range(start, stop, window_size):
                n_windows = min(window_size, stop - offset)
                yield string_id, offset, n_windows, _NO_CORE, 0, data[
                    offset : offset + n_windows - 1 + window_size
                ]

    def extract_flanks(batches: Batches) -> Batches:
        for batch in split_batches(batches, "bytes"):
            cells = [
                cell
                for row in dict.fromkeys(zip(*batch.to_pydict().values()))
                for cell in iter_cells(*row)
            ]
            names = ["string", "start", "n_windows", "core", "lead", "flanks"]
            yield pa.record_batch(list(map(pa.array, zip(*cells))), names)

    undecided_texts = classified.filter("length(undecided) > 0").select(
        "key", "n_rows", "string", "undecided"
    )
    joined = skew_aware_join(
        _with_text_hash(docs, text_col),
        undecided_texts,
        ["key"],
        to_json("doc"),
        "inner",
    )
    cells = joined.select(
        "string", to_utf8(col("doc")[text_col]).alias("bytes"), "undecided"
    )
    return cells.mapInArrow(extract_flanks, _EDGE_SCHEMA).distinct()


def _find_unique_windows(cell_flanks: DataFrame, workspace: Workspace) -> DataFrame:
    """Return, per text, a bitmap of the windows that occur only once among the undecided cells.

    Cells are partitioned by core before being exploded into windows. Those without a core, or with a skewed core
    that would fill over half a partition, are exploded first and shuffled by window.
    """
    n_windows = cell_flanks.agg(F.sum("n_windows")).first()[0] or 0
    n_partitions = max(
        _estimate_num_partitions(cell_flanks, n_windows),
        int(workspace.spark.conf.get("spark.sql.shuffle.partitions")),
    )
    core_counts = cell_flanks.groupBy("core").agg(
        count("*").alias("n_rows"), F.sum("n_windows").alias("total")
    )
    skewed_cores = workspace.store(
        core_counts.filter(
            (col("total") > n_windows / n_partitions / 2) | (col("core") == _NO_CORE)
        )
    )
    flagged = skew_aware_join(
        cell_flanks, skewed_cores, ["core"], struct("string", "start")
    )

    def find_unique(cells: DataFrame) -> DataFrame:
        windows = cells.selectExpr(
            "*", "explode(sequence(0, int(n_windows) - 1)) AS step"
        ).selectExpr(
            "core",
            "string",
            "start + step AS at",
            "greatest(lead - step, 0) AS lead",
            "substring(flanks, step + 1, int(length(flanks) - n_windows + 1)) AS rest",
        )
        hashes = {"high": xxhash64("lead", "rest"), "low": xxhash64("rest", "lead")}
        return _find_unique_occurrences(windows.withColumns(hashes), ["core", *hashes])

    by_core = find_unique(
        flagged.filter("total IS NULL").repartition(n_partitions, "core")
    )
    by_window = find_unique(
        flagged.filter("total IS NOT NULL").repartition(n_partitions, "string")
    )
    return _pack_bitmaps(by_core.unionByName(by_window), "unique")


def _build_repeated_spans(
    classified: DataFrame, unique_windows: DataFrame, window_size: int, merged: bool
) -> DataFrame:
    """Return the repeated spans of each text that has any, as alternating start and end offsets.

    Each run of repeated windows yields one span. Adjacent or overlapping spans are combined only if `merged` is set.
    """

    def compute_spans(
        n_rows: int,
        n_bytes: int,
        undecided: bytes,
        repeated: np.ndarray,
        unique_bitmap: np.ndarray,
    ) -> np.ndarray:
        if n_rows > 1:
            return np.array([0, n_bytes])
        checked_mask = _ranges_to_mask(
            np.frombuffer(undecided, "<i4").reshape(-1, 4)[:, :2], n_bytes
        )
        windows = np.concatenate(
            [
                repeated.reshape(-1, 2),
                _find_true_runs(checked_mask & ~_unpack_bitmap(unique_bitmap, n_bytes)),
            ]
        )
        if merged:
            return _find_true_runs(
                _ranges_to_mask(windows + [0, window_size - 1], n_bytes)
            )
        return _find_true_runs(_ranges_to_mask(windows, n_bytes)) + [0, window_size - 1]

    def add_spans(batches: Batches) -> Batches:
        for batch in batches:
            values = (
                batch[name].to_pylist() for name in ("n_rows", "n_bytes", "undecided")
            )
            spans = list(
                map(
                    compute_spans,
                    *values,
                    from_list_array(batch["repeated"]),
                    from_list_array(batch["unique"])
                )
            )
            yield batch.select(["key", "n_rows"]).append_column(
                "cuts", to_list_array(spans, np.int32)
            )

    joined = classified.join(unique_windows, "string", "left")
    return joined.mapInArrow(
        add_spans, "key binary, n_rows bigint, cuts array<int>"
    ).filter("array_size(cuts) > 0")


def _with_text_hash(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(text_hash(text_col).alias("key"), struct("*").alias("doc"))


def _with_repeated_spans(
    docs: DataFrame, text_col: str, min_bytes: int, merged: bool = True
) -> DataFrame:
    """Return each row as the struct `doc`, with its repeated span offsets in `cuts` (null if there are none)."""
    chunker = PhraseChunker(min_bytes)
    configure_arrow_batch_size(docs.sparkSession)
    with Workspace(docs.sparkSession, "repeated-passages") as workspace:
        texts = workspace.store(_build_phrase_table(docs, text_col, chunker))
        depth, n_phrases = texts.agg(
            F.max("depth"), F.sum(array_size("symbols"))
        ).first()
        runs = workspace.store(
            _find_candidate_runs(texts, n_phrases or 0, chunker, workspace)
        )
        suffixes = suffix_array(runs.drop("places"), max(depth or 0, 1), workspace)
        classified = workspace.store(_classify_windows(texts, runs, suffixes, chunker))
        cell_flanks = workspace.store(
            _extract_cell_flanks(docs, text_col, classified, min_bytes)
        )
        spans = workspace.keep(
            _build_repeated_spans(
                classified,
                _find_unique_windows(cell_flanks, workspace),
                min_bytes,
                merged,
            )
        )
    return skew_aware_join(
        _with_text_hash(docs, text_col), spans, ["key"], to_json("doc")
    )


def _remove_spans(
    data: Column, whole_characters: bool, goes: Callable[[bytes], bool] | None = None
) -> Column:
    """Return the bytes outside the spans in `cuts`, or null if it is null. Texts without spans are not sent to Python.

    If the predicate `goes` is given, a span is removed only when it returns true for the span's bytes.
    """

    def remove_from_text(text: bytes, offsets: np.ndarray) -> bytes:
        if goes:
            offsets = offsets[
                np.repeat(
                    [
                        goes(text[start:end])
                        for start, end in offsets.reshape(-1, 2).tolist()
                    ],
                    2,
                )
            ]
        bounds = [0, *offsets.tolist(), len(text)]
        remaining = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            remaining.decode(errors="ignore").encode()
            if whole_characters
            else remaining
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), from_list_array(offsets))
        return pa.array(
            [
                None if text is None else remove_from_text(text, bounds)
                for text, bounds in pairs
            ],
            pa.binary(),
        )

    return remove_spans_udf(when(col("cuts").isNotNull(), data), "cuts")


def find_repeated_passages(
    docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return every row with `removed_spans` (byte offsets `start` and `end`) and the `kept_bytes` outside them.

    A byte is removed if it lies in a window of `min_bytes` UTF-8 bytes that also occurs at another position, in
    the same row or another; all occurrences are removed. Matches never cross rows. Null text is treated as empty,
    and text shorter than `min_bytes` is left unchanged. Duplicate rows count as repeats of each other. Other
    columns, including ids, are passed through, except that the two output columns overwrite any with the same
    names. Empty input produces an empty result.
    """
    data = to_utf8(col("doc")[text_col])
    spans = expr(
        "transform(filter(coalesce(cuts, array()), (cut, at) -> at % 2 = 0),"
        " (start, at) -> named_struct('start', start, 'end', cuts[2 * at + 1]))"
    )
    results = {
        "removed_spans": spans,
        "kept_bytes": coalesce(_remove_spans(data, whole_characters=False), data),
    }
    return flatten_with_results(
        _with_repeated_spans(docs, text_col, min_bytes), results
    )


def remove_repeated_passages(
    docs: DataFrame,
    text_col: str = "text",
    min_bytes: int = MIN_REPEAT_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans that `find_repeated_passages` reports from each text, keeping the same columns.

    A character split by a span boundary is removed entirely, and a row that loses all its text is dropped. Rows
    whose text was already null or empty are kept.

    If `min_words` (at least 11) is set, repeats of that many words are also removed, regardless of byte length. The
    search window then shrinks to fit that many one-letter words, and a run of repeated windows is removed if it
    meets either threshold. Words are split on ASCII whitespace, and partial words at either end of the run count.
    """
    window_size = min_bytes if min_words is None else min(min_bytes, 2 * min_words - 1)

    def meets_threshold(passage: bytes) -> bool:
        return len(passage) >= min_bytes or len(passage.split()) >= min_words

    original = col("doc")[text_col]
    cleaned = _remove_spans(
        to_utf8(original),
        whole_characters=True,
        goes=meets_threshold if window_size < min_bytes else None,
    )
    # Drop fully removed texts by exploding an empty array. A filter would send each text to the UDF a second time.
    remaining_text = explode(array_remove(array(cleaned.cast("string")), "")).alias(
        "rest"
    )
    remaining_docs = _with_repeated_spans(
        docs, text_col, window_size, merged=False
    ).select("doc", remaining_text)
    return flatten_with_results(remaining_docs, {text_col: coalesce("rest", original)})
