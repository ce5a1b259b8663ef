"""Tests for the reports, checked against reference implementations on the smallest dataset."""

import os
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanweave.llm import reports
from loanweave.llm.__main__ import main
from loanweave.llm.tokenizing import DEFAULT_TOKENIZER_FILE
from loanweave.sources.tables import read_table
from tests.llm import brute_force
from tests.support import rows


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return dict(rows(read_table(spark, tiny_dir, "documents"), "doc_id", "text"))


def test_repeated_passage_report(spark, tiny_dir, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.find_repeated_spans(list(texts.values()), 400)
    ):
        n_bytes = len(text.encode())
        kept_bytes = brute_force.without_spans(text, spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows(reports.repeated_passage_report(spark, tiny_dir)) == expected


def test_document_duplicates(spark, tiny_dir, texts):
    actual = dict(
        rows(reports.document_duplicates(spark, tiny_dir), "doc_id", "component_id")
    )
    assert actual == brute_force.text_components(texts, 85)


def test_embedding_neighbours(spark, tiny_dir):
    vectors = dict(
        rows(read_table(spark, tiny_dir, "embeddings"), "vec_id", "embedding")
    )
    expected = {
        (query_id, *match)
        for query_id in vectors
        if query_id % 20 == 0
        for match in brute_force.nearest(vectors, query_id, 20)
    }
    actual = set(
        rows(
            reports.embedding_neighbours(spark, tiny_dir), "query_id", "vec_id", "score"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_token_digests(spark, tiny_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(reports.token_digests(spark, tiny_dir)) == expected


def test_cli_writes_report(spark, tiny_dir, tmp_path):
    main(["chats", tiny_dir, str(tmp_path / "chats")])
    assert (
        spark.read.parquet(str(tmp_path / "chats"))
        .filter("text LIKE '<turn>%'")
        .count()
        == 20
    )
