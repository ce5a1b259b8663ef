"""Distributed suffix array construction over many integer strings, using the difference cover algorithm (DC3).

Positions 1 and 2 modulo 3 form the sample: any two suffixes reach sampled positions at a common shift of at most two.
The triples at sampled positions are sorted and given lexicographic names, the strings of names are ranked recursively,
and those ranks are used to merge in the remaining suffixes (Kärkkäinen, Sanders and Burkhardt, "Linear Work
Suffix Array Construction", 2006). Every sort is a sample sort whose buckets are tasks of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, collect_list, sort_array, struct

from loanweave import settings
from loanweave.llm.arrays import Batches, concat_ranges, flatten_binary, pack_rows
from loanweave.sources.scratch import Workspace

# End-of-string sentinel. It sorts before every symbol and must not appear in the input.
END = np.iinfo(np.int64).min
# Placeholder for the longest common prefix (LCP) length when the adjacent suffix is in another bucket.
UNKNOWN = -1

# Row layout: every row starts with string id and position. Suffix rows add three ranks, then their leading symbols.
_STRING, _POSITION, _RANKS, _SYMBOLS = 0, 1, 2, 5
_TRIPLE_COLUMNS = [2, 3, 4]

_NARROW_ROWS_PER_SUFFIX = 16
_SYMBOLS_PER_SLICE = 100_000
_SAMPLES_PER_BUCKET = 16
_MAX_SAMPLES = 1_000_000
_VALUE_SCHEMA = "string bigint, position bigint, value bigint"
_ARRAY_SCHEMA = (
    "string bigint, position bigint, rank bigint, shared_before bigint, shared_after bigint, "
    "same_lead_before boolean, same_lead_after boolean"
)


class _StringBatch:
    """A flattened batch of strings, with one entry per position of each string."""

    def __init__(self, batch: pa.RecordBatch, extra_positions: int = 0):
        self.lengths = batch["symbols"].value_lengths().to_numpy().astype(np.int64)
        self.owner = np.repeat(np.arange(len(batch)), self.lengths + extra_positions)
        self.string = batch["string"].to_numpy()[self.owner]
        self.position = concat_ranges(self.lengths + extra_positions)
        self.length = self.lengths[self.owner]
        self._batch = batch

    def symbol(self, shift: int) -> np.ndarray:
        """Return the symbol at offset `shift` from each position, or END if out of bounds."""
        positions = self.position + shift
        return self._look_up(
            "symbols", positions, (positions >= 0) & (positions < self.length)
        )

    def sample_rank(self, shift: int) -> np.ndarray:
        """Return the rank of the suffix at offset `shift` from each position, or END if it is not sampled."""
        positions = self.position + shift
        return self._look_up(
            "ranks",
            self.place_in_sample(positions),
            (positions % 3 > 0) & (positions < self.length),
        )

    def place_in_sample(self, positions: np.ndarray) -> np.ndarray:
        """Map positions to indices in the string of names, which lists 1, 4, 7, ... followed by 2, 5, 8, ..."""
        return positions // 3 + (positions % 3 == 2) * ((self.length + 2) // 3)

    def _look_up(
        self, column: str, indices: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        lists = self._batch[column]
        result = np.full(len(indices), END)
        result[valid_mask] = lists.values.to_numpy()[
            (lists.offsets.to_numpy()[self.owner] + indices)[valid_mask]
        ]
        return result


def _all_triples(batch: pa.RecordBatch) -> np.ndarray:
    strings = _StringBatch(batch)
    return np.column_stack(
        [strings.string, strings.position, *map(strings.symbol, range(3))]
    )


def _sampled_triples(batch: pa.RecordBatch) -> np.ndarray:
    """Return the triples at sampled positions.

    The position just past the end is included if it is 1 modulo 3, so the last triple in the first half of the
    names always contains END.
    """
    strings = _StringBatch(batch, extra_positions=1)
    positions = strings.position
    rows = np.column_stack(
        [
            strings.string,
            strings.place_in_sample(positions),
            *map(strings.symbol, range(3)),
        ]
    )
    return rows[
        (positions % 3 == 1) | (positions % 3 == 2) & (positions < strings.length)
    ]


def _build_suffix_rows(batch: pa.RecordBatch, shifts: list[int]) -> np.ndarray:
    strings = _StringBatch(batch)
    ranks = map(strings.sample_rank, range(3))
    return np.column_stack(
        [strings.string, strings.position, *ranks, *map(strings.symbol, shifts)]
    )


def _sort_key(rows: np.ndarray, columns: list[int]) -> np.ndarray:
    """Encode signed columns as one byte string per row that sorts in the same order as their tuple."""
    return (
        np.ascontiguousarray(rows[:, columns] ^ END, ">i8")
        .view(f"S{8 * len(columns)}")
        .ravel()
    )


def _count_smaller_suffixes(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count how many of `others` sort before each suffix. Each comparison uses at most two symbols and a rank."""
    counts = np.zeros(len(suffixes), np.int64)
    suffixes = suffixes[:, : _SYMBOLS + 2]
    others = others[:, : _SYMBOLS + 2]
    for residue, other_residue in product(range(3), repeat=2):
        shift = next(
            step
            for step in range(3)
            if (residue + step) % 3 and (other_residue + step) % 3
        )
        columns = [
            *range(_SYMBOLS, _SYMBOLS + shift),
            _RANKS + shift,
            _STRING,
            _POSITION,
        ]
        sorted_keys = np.sort(
            _sort_key(others[others[:, _POSITION] % 3 == other_residue], columns)
        )
        mask = suffixes[:, _POSITION] % 3 == residue
        counts[mask] += sorted_keys.searchsorted(_sort_key(suffixes[mask], columns))
    return counts


def _merge_suffixes(suffixes: np.ndarray) -> np.ndarray:
    return suffixes[
        np.argsort(_count_smaller_suffixes(suffixes, suffixes), kind="stable")
    ]


def _unpack_rows(table: pa.Table) -> np.ndarray:
    return (
        flatten_binary(table["row"].combine_chunks())[0]
        .view(np.int64)
        .reshape(table.num_rows, -1)
    )


def _sort_deterministically(rows: np.ndarray) -> np.ndarray:
    """Sort by string id and position, so that task retries assign the same ranks regardless of shuffle order."""
    return rows[np.lexsort((rows[:, _POSITION], rows[:, _STRING]))]


def _values(
    rows: np.ndarray, bucket: int, local_ranks: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert per-bucket ranks to globally ordered values. Gaps are allowed, so buckets need no coordination."""
    return {
        "string": rows[:, _STRING],
        "position": rows[:, _POSITION],
        "value": (bucket << 32) + local_ranks,
    }


class _SampleSort:
    """Range-partitions the rows that `make_rows` derives from materialized strings into ordered buckets."""

    def __init__(
        self,
        strings: DataFrame,
        n_symbols: int,
        make_rows: Callable[[pa.RecordBatch], np.ndarray],
    ):
        rows_per_bucket = max(
            8, settings.rows_per_task(strings.sparkSession) // _NARROW_ROWS_PER_SUFFIX
        )
        self.n_buckets = max(1, math.ceil(n_symbols / rows_per_bucket))
        self._share = min(self.n_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES) / max(
            n_symbols, 1
        )
        self._strings = strings

        def iter_matrices(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                slice_ids = (
                    batch["symbols"].offsets.to_numpy()[:-1] // _SYMBOLS_PER_SLICE
                )
                starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
                yield from (
                    make_rows(batch[start:end])
                    for start, end in zip(starts, [*starts[1:], len(batch)])
                )

        self._matrices = iter_matrices

    def splitters(self, sort_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return evenly spaced rows of a bounded sample as bucket boundaries. They affect only load balance."""
        iter_matrices = self._matrices
        fraction = self._share

        def sample_rows(batches: Batches) -> Batches:
            for rows in filter(len, iter_matrices(batches)):
                rng = np.random.default_rng(abs(int(rows[0, _STRING])))
                yield pa.record_batch(
                    {
                        "row": pack_rows(
                            rows[rng.random(len(rows)) < fraction, : _SYMBOLS + 2]
                        )
                    }
                )

        if self.n_buckets == 1 or not (
            sample := self._strings.mapInArrow(sample_rows, "row binary").toArrow()
        ):
            return np.empty((0, _SYMBOLS + 2), np.int64)
        step = max(1, sample.num_rows // self.n_buckets)
        return sort_rows(_unpack_rows(sample))[step::step]

    def apply(
        self,
        partition_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        reduce_fn: Callable[[np.ndarray, int], dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Group rows by the (bucket, part) that `partition_fn` assigns, and apply `reduce_fn` to each group."""
        iter_matrices = self._matrices

        def assign_buckets(batches: Batches) -> Batches:
            for rows in iter_matrices(batches):
                yield pa.record_batch(
                    [*partition_fn(rows), pack_rows(rows)], ["bucket", "part", "row"]
                )

        def reduce_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return pa.table(reduce_fn(_unpack_rows(group), key[0].as_py()))

        bucketed = self._strings.mapInArrow(
            assign_buckets, "bucket bigint, part bigint, row binary"
        )
        return bucketed.groupBy("bucket", "part").applyInArrow(reduce_group, schema)


def _rank_triples(sorter: _SampleSort) -> DataFrame:
    """Assign lexicographic names to triples. A triple equal to a splitter gets its own bucket, salted to limit skew."""
    splitter_rows = sorter.splitters(
        lambda rows: rows[np.argsort(_sort_key(rows, _TRIPLE_COLUMNS))]
    )
    splitters = _sort_key(splitter_rows, _TRIPLE_COLUMNS)

    def partition_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = _sort_key(rows, _TRIPLE_COLUMNS)
        left = splitters.searchsorted(keys)
        right = splitters.searchsorted(keys, "right")
        return left + right, (rows[:, _STRING] + rows[:, _POSITION]) % np.maximum(
            right - left, 1
        )

    def assign_names(rows: np.ndarray, bucket: int) -> dict[str, np.ndarray]:
        return _values(
            rows,
            bucket,
            np.unique(_sort_key(rows, _TRIPLE_COLUMNS), return_inverse=True)[1],
        )

    return sorter.apply(partition_rows, assign_names, _VALUE_SCHEMA)


def _collect_by_string(values: DataFrame, output_col: str) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct("position", "value")))
    return (
        values.repartition("string")
        .groupBy("string")
        .agg(sorted_entries["value"].alias(output_col))
    )


def _sort_suffixes(
    strings: DataFrame,
    n_symbols: int,
    depth: int,
    shifts: list[int],
    reduce_fn: Callable[[np.ndarray, int], dict[str, np.ndarray]],
    schema: str,
    workspace: Workspace,
) -> DataFrame:
    """Run one recursion level. `reduce_fn` receives each bucket's sorted suffixes, with their symbols at `shifts`."""
    n_sampled = 2 * n_symbols // 3
    names = _collect_by_string(
        _rank_triples(_SampleSort(strings, n_sampled, _sampled_triples)), "symbols"
    )
    ranks = _ranks(names, n_sampled, math.ceil(depth / 3), workspace)
    sorter = _SampleSort(
        workspace.store(strings.join(ranks, "string")),
        n_symbols,
        lambda batch: _build_suffix_rows(batch, shifts),
    )
    splitters = sorter.splitters(_merge_suffixes)
    return sorter.apply(
        lambda rows: (
            _count_smaller_suffixes(rows, splitters),
            np.zeros(len(rows), np.int64),
        ),
        lambda rows, bucket: reduce_fn(
            _merge_suffixes(_sort_deterministically(rows)), bucket
        ),
        schema,
    )


def _ranks(
    strings: DataFrame, n_symbols: int, depth: int, workspace: Workspace
) -> DataFrame:
    """Return, per string, `ranks` that order its suffixes globally by at least their first `depth` symbols."""
    if depth == 1:
        return strings.withColumnRenamed("symbols", "ranks")
    strings = workspace.store(strings)
    if depth <= 3:
        return _collect_by_string(
            _rank_triples(_SampleSort(strings, n_symbols, _all_triples)), "ranks"
        )

    def assign_ranks(rows: np.ndarray, bucket: int) -> dict[str, np.ndarray]:
        return _values(rows, bucket, np.arange(len(rows)))

    return _collect_by_string(
        _sort_suffixes(
            strings, n_symbols, depth, [0, 1], assign_ranks, _VALUE_SCHEMA, workspace
        ),
        "ranks",
    )


def suffix_array(strings: DataFrame, depth: int, workspace: Workspace) -> DataFrame:
    """Return one row per suffix of the materialized `strings` (a unique bigint `string` and bigint array `symbols`).

    `rank` orders the suffixes by their first `depth` symbols, breaking ties arbitrarily; the recursion stops once
    a name spans that many symbols. `shared_before` and `shared_after` are the LCP lengths with the previous and
    next suffix, capped at `depth`, or UNKNOWN at a bucket boundary. `same_lead_before` and `same_lead_after`
    indicate whether that neighbour is also preceded by the same symbol.
    """

    def compare_adjacent(rows: np.ndarray, bucket: int) -> dict[str, np.ndarray]:
        symbols = rows[:, _SYMBOLS:]
        matches = (symbols[1:] == symbols[:-1]) & (symbols[1:] != END)
        lcp = np.logical_and.accumulate(matches[:, :depth], axis=1).sum(axis=1)
        lcp = np.pad(lcp, 1, constant_values=UNKNOWN)
        same_lead = np.pad(matches[:, -1], 1)
        return {
            "string": rows[:, _STRING],
            "position": rows[:, _POSITION],
            "rank": (bucket << 32) + np.arange(len(rows)),
            "shared_before": lcp[:-1],
            "shared_after": lcp[1:],
            "same_lead_before": same_lead[:-1],
            "same_lead_after": same_lead[1:],
        }

    n_symbols = strings.agg(F.sum(array_size("symbols"))).first()[0] or 0
    shifts = [*range(max(depth, 2)), -1]
    return _sort_suffixes(
        strings, n_symbols, depth, shifts, compare_adjacent, _ARRAY_SCHEMA, workspace
    )
