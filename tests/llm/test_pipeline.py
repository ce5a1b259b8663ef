"""Tests for the corpus pipeline, in which each stage processes the previous stage's output."""

from string import ascii_letters

import corpus_pipeline
from loanweave.sources.tables import create_local_table, write_table
from tests.llm.samples import generate_text
from tests.support import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_removes_only_repeats_of_at_least_51_words_or_300_bytes(spark):
    # Synthetic passages on either side of each threshold.
    removed_passages = [
        " ".join(ascii_letters[:51]),
        "\n".join(f"ä{i}" for i in range(51)),
        ascii_letters[:30] + "_" * 270,
    ]
    retained_passages = [
        " ".join(f"w{i}" for i in range(50)),
        generate_text(1, 90).replace(" ", "-")[:299],
    ]
    data, expected = [], []
    for doc_id, passage in enumerate(2 * (removed_passages + retained_passages)):
        prefix = f"{generate_text(10 + doc_id, 30)}{doc_id}"
        suffix = f"{doc_id}{generate_text(30 + doc_id, 30)}"
        data.append((doc_id, prefix + passage + suffix, None, None, 0))
        expected_text = prefix + passage * (passage in retained_passages) + suffix
        expected.append((doc_id, expected_text, len(expected_text)))
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, create_local_table(spark, data, DOCUMENTS_SCHEMA), ""
    )
    assert rows(result_df, "doc_id", "text", "n_chars") == expected
