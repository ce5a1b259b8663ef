"""Byte-pair encoding (BPE) and decoding that match the output of the `tokenizers` library.

Text is pre-tokenized into words, then the bytes of each word are merged. Two kinds of tokenizer JSON are supported:

- End-of-word suffix: text is lowercased, whitespace is dropped, and the last byte of each word carries a suffix.
- Byte-level: words keep their leading space and nothing is normalized or dropped, so decoding is lossless.
"""

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Sequence
from itertools import accumulate, filterfalse, groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from loanweave.llm.arrays import (
    Batches,
    flatten_binary,
    configure_arrow_batch_size,
    split_batches,
)
from loanweave.llm.joins import to_utf8
from loanweave.llm.word_trie import WORD_END, TrieEncoder
from loanweave.sources import files

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_DTYPE = np.dtype("<u4")

# Normalizers and pre-tokenizer pattern required of a tokenizer with an end-of-word suffix.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Pre-tokenizer pattern shared by all byte-level tokenizers.
_SPACED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
# Safe split point: neither pattern matches across a non-whitespace character and the newline after it.
_LINE_END = re.compile(r"(?<=\S)(?=\n)")

# Words as Python objects take many times the memory of the raw text, so limit the characters split per batch.
_CHARS_AT_ONCE = 1 << 19
_MAX_KNOWN_BYTES = 36 << 20
# Overhead per cache entry, excluding the word's characters and tokens.
_CACHE_ENTRY_BYTES = 128


def _byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _end_of_word_suffix(spec: dict[str, Any]) -> str:
    """Return the end-of-word suffix, or an empty string for a byte-level tokenizer."""
    return spec["model"].get("end_of_word_suffix") or ""


def _is_supported(spec: dict[str, Any]) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("normalized", "single_word")
    ]
    if "merges" not in model or any(unsupported_options):
        return False
    if not _end_of_word_suffix(spec):
        return (
            pre_tokenizer.get("type")
            == (spec["decoder"] or {}).get("type")
            == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
            and not any(
                token["lstrip"] or token["rstrip"] for token in spec["added_tokens"]
            )
        )
    steps = pre_tokenizer.get("pretokenizers", [])
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0] == _SPLIT
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec["decoder"]
        )
    )


def read_tokenizer(spark: SparkSession, path: str | None = None) -> dict[str, Any]:
    """Load a tokenizer spec, by default DEFAULT_TOKENIZER_FILE in $TOKENIZER_DIR. Raise ValueError if unsupported."""
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        path = path if "://" in path else f"file://{os.path.abspath(path)}"
    spec = files.read_json(spark, path)
    if not _is_supported(spec):
        raise ValueError(
            f"{path} is neither a byte-level byte-pair tokenizer nor a lower-casing one with word ends"
        )
    return spec


class _WordSplitter:
    """Pre-tokenizer that splits text into words, normalizing it first unless `lossless` is set.

    Python and `tokenizers` use different Unicode versions. Characters whose category is unchanged since Unicode 3.2
    take the much faster Python path; lines containing any other character fall back to the library.
    """

    def __init__(self, lossless: bool) -> None:
        def get_stable_category(code_point: int) -> str:
            forms = chr(code_point) + chr(code_point).lower()
            categories = [
                (unicodedata.ucd_3_2_0.category(form), unicodedata.category(form))
                for form in forms
            ]
            is_stable = all(
                old[0] == new[0] and old not in ("Cn", "Cs") for old, new in categories
            )
            return unicodedata.category(chr(code_point))[0] if is_stable else "?"

        ranges = dict.fromkeys("CLMNPSZ?", "")
        for category, run in groupby(range(0x10000), get_stable_category):
            code_points = list(run)
            ranges[category] += f"\\u{code_points[0]:04x}-\\u{code_points[-1]:04x}"
        self._lossless = lossless
        word_pattern = _SPACED_WORD_PATTERN if lossless else _WORD_PATTERN
        pattern = word_pattern.replace(r"\p{L}", ranges["L"]).replace(
            r"\p{N}", ranges["N"]
        )
        self._word = re.compile(pattern.replace(r"\s", r"\t-\r\x85" + ranges["Z"]))
        self._recent = re.compile(f"[{ranges['?']}\\U00010000-\\U0010ffff]")
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(word_pattern), "removed", invert=True
        )

    def words(self, text: str) -> list[str]:
        if text.isascii() or not self._recent.search(text):
            # The library lowercases one character at a time, so it never produces a final sigma.
            text = (
                text
                if self._lossless
                else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            )
            return self._word.findall(text)
        if len(lines := _LINE_END.split(text)) > 1:
            return [word for line in lines for word in self.words(line)]
        text = text if self._lossless else self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


class Encoder:
    """Encodes texts as packed token IDs, with a size-bounded word cache shared across calls."""

    def __init__(self, spec: dict[str, Any]):
        vocabulary = spec["model"]["vocab"]
        word_suffix = _end_of_word_suffix(spec)
        self._end_shift = WORD_END if word_suffix else 0
        symbols = {
            chr(byte + shift): vocabulary[char + suffix]
            for byte, char in enumerate(_byte_level_alphabet())
            for shift, suffix in ((0, ""), (self._end_shift, word_suffix))
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._trie = TrieEncoder(
            symbols,
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        )
        self._splitter = _WordSplitter(lossless=not word_suffix)
        # Wrap added tokens in a space and a newline so their cache keys cannot collide with a word.
        self._added = {
            f" {token['content']}\n": array("I", [token["id"]]).tobytes()
            for token in spec["added_tokens"]
        }
        patterns = sorted(
            (re.escape(token["content"]) for token in spec["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_pattern = re.compile(f"({'|'.join(patterns) or '(?!)'})")
        self._known = dict(self._added)
        self._known_bytes = 0

    def _forget_words(self) -> None:
        """Evict the newest entries down to 75% of the cache limit. Frequent words tend to appear early, so they stay."""
        while 4 * self._known_bytes > 3 * _MAX_KNOWN_BYTES:
            word, packed = self._known.popitem()
            self._known_bytes -= _CACHE_ENTRY_BYTES + len(word) + len(packed)

    def _words(self, text: str) -> list[str]:
        segments = self._added_pattern.split(text)
        words = self._splitter.words(segments[0])
        for added_token, segment in zip(segments[1::2], segments[2::2]):
            words += [f" {added_token}\n", *self._splitter.words(segment)]
        return words

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token IDs of each text, packed as little-endian uint32."""
        batches = groupby(
            zip(accumulate(map(len, texts)), texts),
            lambda pair: pair[0] // _CHARS_AT_ONCE,
        )
        return [
            packed
            for _, batch in batches
            for packed in self._encode_together([text for _, text in batch])
        ]

    def _encode_together(self, texts: Sequence[str]) -> list[bytes]:
        if self._known_bytes > _MAX_KNOWN_BYTES:
            self._forget_words()
        cache = self._known
        words_by_text = list(map(self._words, texts))
        uncached_words = {}
        for word in filterfalse(cache.__contains__, set().union(*words_by_text)):
            symbols = word.encode().decode("latin-1")
            uncached_words[symbols[:-1] + chr(ord(symbols[-1]) + self._end_shift)] = (
                word
            )
        for symbols, tokens in self._trie.encode(uncached_words):
            word = uncached_words[symbols]
            cache[word] = packed = array("I", tokens).tobytes()
            self._known_bytes += _CACHE_ENTRY_BYTES + len(word) + len(packed)
        return [b"".join(map(cache.__getitem__, words)) for words in words_by_text]


class Decoder:
    """Decodes packed token IDs to text, matching the `tokenizers` library.

    With an end-of-word suffix, vocabulary entries are joined by spaces. Byte-level tokens are decoded to their
    original bytes, and incomplete UTF-8 sequences become U+FFFD.
    """

    def __init__(self, spec: dict[str, Any]):
        self._lossless = not _end_of_word_suffix(spec)
        char_to_byte = {char: byte for byte, char in enumerate(_byte_level_alphabet())}
        added_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        entries = added_tokens | {
            token_id: (
                bytes(map(char_to_byte.__getitem__, entry))
                if self._lossless
                else entry.encode()
            )
            for entry, token_id in spec["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        self._entries = pa.array(
            [entries.get(token_id, b"") for token_id in range(max(entries) + 1)]
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(packed)
        entries = self._entries.take(data.view(TOKEN_DTYPE))
        entries_by_text = pa.ListArray.from_arrays(
            (offsets // TOKEN_DTYPE.itemsize).astype(np.int32), entries
        )
        if not self._lossless:
            return pc.binary_join(entries_by_text, b" ").view(pa.string())
        texts = pc.binary_join(entries_by_text, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Replace the text column with `token_ids` (packed little-endian uint32) and `n_tokens`, without a shuffle.

    With `round_trip`, the same task also adds the `decoded` text. Null text is treated as empty and yields no tokens.
    Nothing is truncated, and invalid UTF-8 is replaced with U+FFFD. Other columns and duplicate rows are preserved,
    but output columns overwrite input columns of the same name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_spec = docs.sparkSession.sparkContext.broadcast(
        json.dumps(read_tokenizer(docs.sparkSession, tokenizer_path))
    )
    result_schema = StructType.fromDDL(
        "token_ids binary, n_tokens bigint" + ", decoded string" * round_trip
    )
    passthrough_schema = docs.drop(text, *result_schema.names).schema

    def encode_batches(batches: Batches) -> Batches:
        encoder = decoder = None
        for batch in split_batches(batches, "token_ids"):
            if encoder is None:
                # A reused worker's Arrow pool retains memory freed by earlier tasks, which Python objects cannot use.
                pa.default_memory_pool().release_unused()
                decoder = (
                    Decoder(json.loads(broadcast_spec.value)) if round_trip else None
                )
                encoder = Encoder(json.loads(broadcast_spec.value))
            texts = [
                data.decode(errors="replace") for data in batch["token_ids"].to_pylist()
            ]
            packed = pa.array(encoder.encode(texts), pa.binary())
            counts = pc.divide(
                pc.binary_length(packed).cast(pa.int64()), TOKEN_DTYPE.itemsize
            )
            results = (
                [packed, counts, decoder.decode(packed)]
                if round_trip
                else [packed, counts]
            )
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *results],
                passthrough_schema.names + result_schema.names,
            )

    drop_cols = {text, *result_schema.names} - {"token_ids"}
    input_df = docs.withColumn("token_ids", to_utf8(text)).drop(*drop_cols)
    return input_df.mapInArrow(
        encode_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None, tokens: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` text column from packed token IDs, without a shuffle. Null decodes to an empty string."""
    decoder = Decoder(read_tokenizer(encoded_df.sparkSession, tokenizer_path))

    @arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return decoder.decode(packed)

    return encoded_df.withColumn("decoded", decode(coalesce(tokens, lit(b""))))
