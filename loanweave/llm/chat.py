"""Render conversations as training text with a loss mask, using a compiled chat template."""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanweave.llm.arrays import Batches
from loanweave.llm.joins import skew_aware_join
from loanweave.llm.templates import compile_template
from loanweave.operators.running import with_rank
from loanweave.sources.scratch import materialize

TURNS_PER_PART = 256

_ROWS_PER_BATCH = 256
_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_PART_FIELDS = "part bigint, n_parts bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
_AUDIT_FIELDS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see `template_syntax`) with its constants and reserved control strings.

    Each message's `role` and `text` are escaped so that its content cannot open or close a turn: backslashes
    are doubled, and the control string at index n is replaced with a backslash, n and a semicolon.
    """

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def _codes(self) -> dict[str, str]:
        return {
            control: f"\\{i};" for i, control in enumerate(self.control_strings)
        } | {"\\": "\\\\"}

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self._codes, key=len, reverse=True)))
        )

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in `text`."""
        return self._special.sub(lambda match: self._codes[match[0]], text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return re.sub(
            r"\\(?:\\|(\d+);)",
            lambda match: self.control_strings[int(match[1])] if match[1] else "\\",
            text,
        )


TAGGED_TURNS = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ open_turn }}{{ message.role }}{{ open_text }}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.text }}{% endgeneration %}
            {%- else -%}
                {{ message.text }}
            {%- endif -%}
            {{ close_turn ~ '\\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ open_turn }}assistant{{ open_text }}{% endif -%}
    """,
    control_strings=("<turn>", "<text>", "</turn>"),
    constants={
        "open_turn": "<turn>",
        "open_text": "<text>",
        "close_turn": "</turn>",
        "add_generation_prompt": False,
    },
)
_TAGGED_TURN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(rows: Iterator[dict], schema: StructType) -> Batches:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))


def _schema_with_id(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"id {df.schema['id'].dataType.simpleString()}, {fields_ddl}"
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `part` index to each row, and `n_rows` for multi-part conversations.

    Only multi-part conversations are sorted and ranked.
    """
    # Wrap the id in a struct to make the join key null-safe.
    df = df.withColumn("conversation", struct("id"))
    salt_col = struct(*_SORT_COLUMNS)
    counts_df = df.groupBy("conversation").agg(count("*").alias("n_rows"))
    long_counts_df = materialize(
        counts_df.where(col("n_rows") > turns_per_part), "long-conversations"
    )
    joined_df = skew_aware_join(df, long_counts_df, ["conversation"], salt_col)
    single_part_df = joined_df.where("n_rows IS NULL").withColumn("part", lit(0))
    if long_counts_df.isEmpty():
        return single_part_df
    ranked_df = with_rank(
        joined_df.where("n_rows IS NOT NULL"),
        [col(name) for name in ("id", *_SORT_COLUMNS)],
        "rank",
    )
    starts_df = materialize(
        ranked_df.groupBy("conversation", "n_rows").agg(F.min("rank").alias("start")),
        "first-turns",
    )
    multi_part_df = skew_aware_join(
        ranked_df.drop("n_rows"), starts_df, ["conversation"], col("rank")
    )
    return single_part_df.unionByName(
        multi_part_df.selectExpr(
            *joined_df.columns, f"(rank - start) DIV {turns_per_part} AS part"
        )
    )


def format_conversations(
    messages_df: DataFrame,
    chat_format: ChatFormat = TAGGED_TURNS,
    key_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render messages with a chat template, returning one row per conversation part.

    The output has `key_col`, `part` (zero-based), `n_parts`, `text` and `loss_spans` (code point offsets into
    `text`). A part holds up to `turns_per_part` messages, so most conversations have one part, while very long
    ones are distributed across tasks. Concatenating the parts reproduces the full conversation exactly.

    Messages are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are kept. A null
    role or text is treated as an empty string, and all rows with a null key form one conversation. Other columns
    are ignored, and empty input produces no rows.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    df = messages_df.select(
        key_col,
        isnull(turn_col),
        turn_col,
        coalesce(role_col, lit("")),
        coalesce(text_col, lit("")),
    )
    df = df.toDF("id", *_SORT_COLUMNS)
    schema = _schema_with_id(df, _PART_FIELDS)

    def format_part(row: dict) -> dict:
        escaped = [
            {name: chat_format.escape(message[name]) for name in ("role", "text")}
            for message in row["messages"]
        ]
        n_turns = row["n_rows"] or len(escaped)
        rendered = render(escaped, row["part"] * turns_per_part, n_turns)
        return row | {
            "n_parts": math.ceil(n_turns / turns_per_part),
            "text": rendered.text,
            "loss_spans": rendered.generated,
        }

    return (
        _assign_parts(df, turns_per_part)
        .groupBy("id", "part", "n_rows")
        .agg(sort_array(collect_list(struct(*_SORT_COLUMNS))).alias("messages"))
        .mapInArrow(
            lambda batches: _to_record_batches(
                map(format_part, _iter_rows(batches)), schema
            ),
            schema,
        )
        .withColumnRenamed("id", key_col)
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with TAGGED_TURNS into (role, text) pairs."""
    return [
        (TAGGED_TURNS.unescape(role), TAGGED_TURNS.unescape(content))
        for role, content in _TAGGED_TURN.findall(text)
    ]


def _audit_conversation(conversation_id: Any, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    audit = {"id": conversation_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        audit["formatted_chars"] += len(part["text"])
        for role, content in parse_turns(part["text"]):
            audit["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = TAGGED_TURNS.unescape(part["text"][span["start"] : span["end"]])
            audit["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return audit | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_conversations(formatted_df: DataFrame, key_col: str = "conv_id") -> DataFrame:
    """Parse TAGGED_TURNS conversations and return counts and SHA-256 digests of their turns and loss spans.

    Hashing is sequential, so all parts of a conversation are streamed through a single task in small batches.
    """
    parts_df = formatted_df.select(
        col(key_col).alias("id"), "part", "text", "loss_spans"
    )
    schema = _schema_with_id(parts_df, _AUDIT_FIELDS)

    def audit_partition(batches: Batches) -> Batches:
        return _to_record_batches(
            (
                _audit_conversation(*group)
                for group in groupby(_iter_rows(batches), itemgetter("id"))
            ),
            schema,
        )

    sorted_df = parts_df.repartition("id").sortWithinPartitions("id", "part")
    return sorted_df.mapInArrow(audit_partition, schema).withColumnRenamed(
        "id", key_col
    )
