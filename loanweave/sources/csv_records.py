"""Split large CSV files into records in parallel, with support for multiline quoted fields.

A newline terminates a record only after an even number of quotes. Each task counts the quotes in its byte range,
and the cumulative parity shows whether a range starts inside a quoted field. Lines that continue a record from an
earlier range are then passed to that range. Only one row per range is collected to the driver.
"""

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, octet_length, replace, rtrim

# An input split: (file path, start offset, length in bytes).
_ByteRange = tuple[str, int, int]
_BYTE_RANGE_COLUMNS = ["path", "start", "length"]
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?\z"


def _group_by_byte_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_ByteRange, Iterator[pa.Array]]]:
    """Group lines by byte range. Relies on each task reading its ranges sequentially and their lines in order."""

    def iter_chunks() -> Iterator[tuple[_ByteRange, pa.Array]]:
        for batch in filter(len, batches):
            range_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _BYTE_RANGE_COLUMNS[:2]
                )
            )
            boundaries = [
                0,
                *(pc.indices_nonzero(range_changed).to_numpy() + 1).tolist(),
                len(batch),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                yield tuple(
                    batch[name][start].as_py() for name in _BYTE_RANGE_COLUMNS
                ), batch["value"][start:end]

    return (
        (byte_range, map(itemgetter(1), group))
        for byte_range, group in groupby(iter_chunks(), itemgetter(0))
    )


def _assemble_records(
    chunks: Iterable[pa.Array], starts_inside: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Join consecutive lines into records, yielding `(records, is_complete)` pairs.

    If `starts_inside` is set, a placeholder quote is prepended to represent the field opened in an earlier range.
    """
    pending_lines = pa.array(['"'] * starts_inside, pa.string())
    for chunk in chunks:
        lines = pa.concat_arrays([pending_lines, chunk])
        end_offsets = (
            np.flatnonzero(pc.count_substring(lines, '"').to_numpy().cumsum() % 2 == 0)
            + 1
        )
        pending_lines = lines[end_offsets[-1] :] if len(end_offsets) else lines
        if len(end_offsets):
            yield pc.binary_join(
                pa.ListArray.from_arrays(
                    np.append(0, end_offsets).astype(np.int32), lines
                ),
                "\n",
            ), True
    if len(pending_lines):
        yield pa.array(["\n".join(pending_lines.to_pylist())]), False


class QuotedLines:
    """CSV line reader that tracks quote parity per byte range to reassemble multiline records."""

    def __init__(self, spark: SparkSession, path: str):
        metadata_columns = (
            f"_metadata.{field}"
            for field in ("file_path", "file_block_start", "file_block_length")
        )
        self._lines = (
            spark.read.text(path, lineSep="\n")
            .select(*metadata_columns, "value")
            .toDF(*_BYTE_RANGE_COLUMNS, "value")
        )
        n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
        odd_line_counts = (
            self._lines.groupBy(_BYTE_RANGE_COLUMNS)
            .agg(count_if(n_quotes % 2 == 1))
            .collect()
        )
        self._odd_lines = {
            tuple(byte_range): count for *byte_range, count in sorted(odd_line_counts)
        }

    @property
    def span_lines(self) -> bool:
        """Whether any quoted field spans multiple lines."""
        return any(self._odd_lines.values())

    @property
    def are_balanced(self) -> bool:
        """Whether the quotes in every file are balanced."""
        ranges_by_file = groupby(self._odd_lines, itemgetter(0))
        return not any(
            sum(map(self._odd_lines.get, byte_ranges)) % 2
            for _, byte_ranges in ranges_by_file
        )

    def records(self, header: Sequence[str]) -> DataFrame:
        """Return one `value` row per CSV record, excluding headers and blank lines.

        Consume the result immediately: it requires the same input splits that were used to count the quotes.
        """
        counts = np.array(list(self._odd_lines.values()))
        starts_inside = dict(
            zip(self._odd_lines, ((counts.cumsum() - counts) % 2 == 1).tolist())
        )
        suffixes = self._endings(starts_inside)
        expected_header = [name.lower() for name in header]

        def read_range(
            byte_range: _ByteRange, chunks: Iterator[pa.Array]
        ) -> Iterator[pa.Array]:
            if byte_range not in starts_inside:
                raise RuntimeError(
                    f"{byte_range[0]} or the size of its splits changed while it was read"
                )
            for index, (records, is_complete) in enumerate(
                _assemble_records(chunks, starts_inside[byte_range])
            ):
                records = (
                    records
                    if is_complete
                    else pa.array([records[0].as_py() + suffixes[byte_range]])
                )
                if (
                    index == byte_range[1] == 0
                    and next(csv.reader([records[0].as_py().lower()]))
                    != expected_header
                ):
                    raise ValueError(
                        f"{byte_range[0]} has another header than the table's first file"
                    )
                if index == 0 and (byte_range[1] == 0 or starts_inside[byte_range]):
                    records = records[1:]
                multiline_records = records.filter(pc.match_substring(records, "\n"))
                if pc.match_substring_regex(
                    multiline_records, _VALID_RECORD_PATTERN
                ).false_count:
                    raise ValueError(
                        f"{byte_range[0]} has a quote inside a field that is not quoted"
                    )
                yield records

        def assemble_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"value": records})
                for group in _group_by_byte_range(batches)
                for records in read_range(*group)
            )

        records_df = self._lines.mapInArrow(assemble_partition, "value string")
        return records_df.select(rtrim("value", lit("\r")).alias("value")).filter(
            "value != ''"
        )

    def _endings(
        self, starts_inside: Mapping[_ByteRange, bool]
    ) -> dict[_ByteRange, str]:
        """Map each byte range to the text from subsequent ranges that completes its last record."""
        continuation_ranges = {
            byte_range for byte_range, in_quotes in starts_inside.items() if in_quotes
        }

        def extract_leading_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for byte_range, chunks in _group_by_byte_range(batches):
                if byte_range in continuation_ranges:
                    records, is_complete = next(
                        _assemble_records(chunks, starts_inside=True)
                    )
                    row = dict(
                        zip(_BYTE_RANGE_COLUMNS, byte_range),
                        text=records[0].as_py()[1:],
                        finished=is_complete,
                    )
                    yield pa.RecordBatch.from_pylist([row])

        schema = (
            "path string, start bigint, length bigint, text string, finished boolean"
        )
        lines_df = self._lines.filter(
            col("start").isin([start for _, start, _ in continuation_ranges])
        )
        leading_fragments = {
            row[:3]: row[3:]
            for row in lines_df.mapInArrow(extract_leading_fragments, schema).collect()
        }
        suffixes, suffix = {}, ""
        for byte_range in reversed(starts_inside):
            suffixes[byte_range] = suffix
            fragment, is_complete = leading_fragments.get(byte_range, ("", True))
            suffix = fragment if is_complete else fragment + suffix
        return suffixes
