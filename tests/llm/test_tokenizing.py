"""Test tokenization against a reference BPE implementation and the tokenizers library."""

import json
import os
import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanweave.llm import tokenizing
from loanweave.llm.tokenizing import (
    DEFAULT_TOKENIZER_FILE,
    TOKEN_DTYPE,
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
    read_tokenizer,
)
from loanweave.llm.word_trie import TrieEncoder
from tests.llm.samples import make_documents_df, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, rows

BYTE_LEVEL_FILE = "byte_bpe_50k.json"

# Synthetic edge-case inputs.
TEXTS = [
    "",
    " \t\n\x85\u00a0\u2028",
    "It's WE'LL 'twas ''s 12.5% x²½ a_b \x00\x1c\x1f\u200b\u180e",
    "ΟΔΟΣ ΣΑΣ İstanbul ẞ ǅ e\u0301 \u212b \u1100\u1161\u11a8",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "冷蔵庫 🙂👩‍👩‍👧\nplain line\n𝒳 \U0001e030",
    "🙂 \n\n  indented\n\n\n🙂\r\n\tend\x1c\n  ",
    "a" * 5001 + " " + "ab" * 3000 + "!" * 999,
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER_FILE, BYTE_LEVEL_FILE])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_bpe_merge(word, merges):
    parts = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(parts))
        if pair in merges
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(10))
def test_trie_encoder_matches_reference_bpe_on_all_short_words(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 25:
        if (
            merged := "".join(pair := tuple(rng.choices(vocab, k=2)))
        ) not in vocab and len(merged) < 7:
            vocab.append(merged)
            merges.append(pair)
    ids = {token: token_id for token_id, token in enumerate(vocab)}
    encoder = TrieEncoder(
        {"a": 0, "b": 1}, [(ids[a], ids[b], ids[a + b]) for a, b in merges]
    )
    words = [
        "".join(chars)
        for length in range(1, 10)
        for chars in product("ab", repeat=length)
    ]
    actual = {
        word: [vocab[token_id] for token_id in token_ids]
        for word, token_ids in encoder.encode(words)
    }
    assert actual == {word: reference_bpe_merge(word, merges) for word in words}


def test_unicode_encoding_matches_tokenizers_library(spark, path, library):
    chars = [
        chr(code)
        for code in (
            *range(0xD800),
            *range(0xE000, 0x10000),
            *range(0x10000, 0x20000, 13),
        )
    ]
    rng = random.Random(1)
    texts = [f"a{char}B {char}{char}1" for char in chars]
    texts += [
        "".join(rng.choices(chars[i : i + 128] + ["\u0301", "\u0323"], k=30))
        for i in range(12800)
    ]
    expected = (
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    )
    actual = (
        np.frombuffer(packed, TOKEN_DTYPE).tolist()
        for packed in Encoder(read_tokenizer(spark, path)).encode(texts)
    )
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids != expected_ids
    ] == []


def test_document_round_trip_matches_tokenizers_library(spark, path, library):
    texts = [None, *TEXTS, *TEXTS, generate_text(1, 60_000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "n_tokens", "token_ids"
    )
    encoded_df = encode_documents(docs_df, path, round_trip=True)
    assert "Exchange" not in get_physical_plan(encoded_df)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                np.array(ids, TOKEN_DTYPE).tobytes(),
                len(ids),
                library.decode(ids, False),
                "own bytes",
            )
        )
    columns = ("doc_id", "token_ids", "n_tokens", "decoded", "bytes")
    assert rows(encoded_df, *columns) == expected
    assert (
        rows(decode_documents(encode_documents(docs_df, path), path), *columns)
        == expected
    )
    assert encode_documents(docs_df.limit(0)).count() == 0


def test_encoding_peak_memory_is_bounded_relative_to_input_size(library):
    encoder = Encoder(json.loads(library.to_str()))
    texts = ["so it is to be " * 100] * 2100
    tracemalloc.start()
    try:
        encoder.encode(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * sum(map(len, texts))


def test_word_cache_eviction_does_not_change_tokens(library, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CHARS_AT_ONCE", 30)
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 500)
    encoded = Encoder(json.loads(library.to_str())).encode(2 * TEXTS)
    expected = [
        encoding.ids
        for encoding in library.encode_batch(2 * TEXTS, add_special_tokens=False)
    ]
    assert [
        np.frombuffer(packed, TOKEN_DTYPE).tolist() for packed in encoded
    ] == expected


def test_byte_level_decoding_is_lossless_and_replaces_truncated_character(spark):
    spec = read_tokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
    )
    *intact, to_truncate = Encoder(spec).encode([*TEXTS, "a蔵"])
    assert Decoder(spec).decode(
        pa.array([*intact, to_truncate[: -TOKEN_DTYPE.itemsize]])
    ).to_pylist() == [*TEXTS, "a\ufffd"]


@pytest.mark.parametrize(
    "step",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": None},
        {"model": {"vocab": {}}},
    ],
)
def test_unsupported_tokenizer_is_rejected(spark, library, tmp_path, step):
    (spec_path := tmp_path / "altered.json").write_text(
        json.dumps(json.loads(library.to_str()) | step)
    )
    with pytest.raises(ValueError, match="word ends"):
        read_tokenizer(spark, str(spec_path))
