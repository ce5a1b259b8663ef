"""Tests for the suffix array and repeated-passage removal, checked against naive suffix sorting and window counting."""

import random
from os.path import commonprefix

import pytest

from loanweave import settings
from loanweave.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from loanweave.llm.suffix_array import UNKNOWN, suffix_array
from loanweave.sources.scratch import Workspace
from loanweave.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, replace_words, generate_text
from tests.support import rows


def assert_matches_brute_force(spark, texts, min_bytes):
    docs_df = make_documents_df(spark, enumerate(texts))
    actual = find_repeated_passages(docs_df, min_bytes=min_bytes)
    assert actual.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    actual, expected = sorted(actual.collect()), brute_force.find_repeated_spans(
        texts, min_bytes
    )
    assert [list(map(tuple, row.removed_spans)) for row in actual] == expected
    assert [row.kept_bytes for row in actual] == list(
        map(brute_force.without_spans, texts, expected)
    )
    return expected


def test_suffix_array_is_sorted_across_three_levels_and_many_buckets(spark):
    rng, depth = random.Random(3), 25
    strings = [
        [rng.choice([-5, 0, 0, 0, 2**62]) for _ in range(size)]
        for size in (*range(1, 9), 90, 91, 92)
    ]
    strings += [[0] * 70, [0] * 71, [1, 2] * 30, strings[-1]]
    spark.conf.set(settings.ROWS_PER_TASK_KEY, 800)
    try:
        with Workspace(spark, "test") as workspace:
            stored_strings = workspace.store(
                create_local_table(
                    spark, enumerate(strings), "string bigint, symbols array<bigint>"
                )
            )
            suffixes = (
                suffix_array(stored_strings, depth, workspace).orderBy("rank").collect()
            )
    finally:
        spark.conf.unset(settings.ROWS_PER_TASK_KEY)

    prefixes = [strings[row.string][row.position :][:depth] for row in suffixes]
    assert prefixes == sorted(
        symbols[i : i + depth] for symbols in strings for i in range(len(symbols))
    )
    assert (
        len({row[:2] for row in suffixes})
        == len({row["rank"] for row in suffixes})
        == len(suffixes)
    )
    assert 5 < sum(row.shared_before == UNKNOWN for row in suffixes) < 25
    for i, (prev_row, row) in enumerate(zip(suffixes, suffixes[1:])):
        assert prev_row.shared_after == row.shared_before
        assert row.shared_before in (UNKNOWN, len(commonprefix(prefixes[i : i + 2])))


def test_repeats_of_at_least_400_bytes_are_removed_at_exact_offsets(spark):
    passage = generate_text(1, 300)
    long_text = generate_text(2, 40_000)
    texts = [
        *(f"{marker}{generate_text(3, 90)[:399]}{marker}" for marker in "AB"),
        *(f"{marker}{generate_text(4, 90)[:400]}{marker}" for marker in "AB"),
        None,
        "",
        *["too short to count"] * 2,
        *[generate_text(5, 100)] * 3,
        *(
            generate_text(10 + i, i * 7)
            + passage[i * 31 :][: 390 + i * 23]
            + generate_text(50 + i, 20)
            for i in range(20)
        ),
        replace_words(passage, 70, 150, 151),
        long_text + long_text[1000:1500],
        *("z" * size for size in (399, 400)),
        "y" * 401,
        "ab " * 500 + "cde " * 80 + "ab " * 100,
        generate_text(6, 90)[:200],
        generate_text(6, 90)[200:],
        generate_text(6, 90),
        *(marker + generate_text(7, 90, "äö冷🙂") for marker in "ÄĄ"),
    ]
    assert assert_matches_brute_force(spark, texts, 400)[:4] == [
        [],
        [],
        [(1, 401)],
        [(1, 401)],
    ]


def test_large_data_plan_matches_brute_force_on_repetitive_texts(spark, small_limits):
    rng = random.Random(8)
    fragments = [
        "".join(rng.choices("abc", k=rng.randint(1, 50))) * rng.choice([1, 1, 4])
        for _ in range(12)
    ]
    texts = [
        "".join(rng.choices([*fragments, "a", "b", "ab" * 30], k=rng.randint(1, 6)))
        for _ in range(50)
    ]
    assert_matches_brute_force(spark, texts + texts[:1] * 25, 44)


def test_removal_preserves_schema_and_utf8_boundaries_and_drops_emptied_rows(spark):
    shared_text = generate_text(1, 100)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"xÄ{shared_text}1"),
            (1, f"yĄ{shared_text}2"),
            (None, None),
            (3, ""),
            *[(4, generate_text(2, 99))] * 2,
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(None, None), (1, "x1"), (1, "y2"), (3, "")]
    assert rows(cleaned_df, "doc_id", "text", "cuts") == [
        (*row, "own cuts") for row in expected
    ]


def test_min_words_applies_to_each_repeat_independently(spark):
    def make_words(marker, count):
        return "".join(f"{marker}{i}{marker} " for i in range(count))

    first = make_words("a", 40)
    second = make_words("b", 40)
    overlap = make_words("c", 11)
    left = make_words("d", 40)
    right = make_words("e", 40)
    unchanged_texts = [first + second, first, second, second, "", None]
    dropped_texts = [
        left + overlap + right,
        left + overlap,
        overlap + right,
        *[make_words("f", 51)] * 2,
    ]
    docs_df = make_documents_df(
        spark,
        enumerate([*unchanged_texts, first + make_words("f", 51), *dropped_texts]),
    )
    cleaned_df = remove_repeated_passages(docs_df, min_bytes=300, min_words=51)
    assert rows(cleaned_df, "doc_id", "text") == list(
        enumerate([*unchanged_texts, first])
    )


def test_empty_input_returns_no_repeats(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError, match="at least 20"):
        find_repeated_passages(make_documents_df(spark, []), min_bytes=5)
