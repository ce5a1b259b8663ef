"""Tests for the chat template language and conversation round trips. All messages are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanweave.llm.chat import (
    TAGGED_TURNS,
    ChatFormat,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from loanweave.llm.template_syntax import (
    Block,
    Constant,
    Emit,
    TemplateError,
    Variable,
    parse,
)
from loanweave.llm.templates import compile_template, fold
from loanweave.sources.tables import create_local_table
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import collect_by_key, rows

MESSAGES = [
    {"role": "user", "text": " Hi "},
    {"role": "assistant", "text": "Yés 🙂"},
    {"role": "tool", "text": "42"},
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*TAGGED_TURNS.control_strings, "\\", "0;", "<", "/turn>", "\n", "é"]
    )
).map("".join)


def for_each(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def make_conversations_df(spark, data):
    df = create_local_table(
        spark, data, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(df, "part", "messages", "first")


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role | upper }}{{ ',' if not loop.last }}", "USER,ASSISTANT,TOOL"),
        (
            "{% if loop.first %}a{% elif m['role'] in ['tool', 'x'] %}b{% else %}c{% endif %}",
            "acb",
        ),
        (
            "  {#- note #}{% set n = loop.index0 % 2 + 1 -%}  \n {{ n ~ '%}' }}",
            "1%}2%}1%}",
        ),
        ("{{ m.name | default(m.text | trim | length) }}{{ m.text[-1] }}", "2 5🙂22"),
        ("{{ m.absent or loop.index > 1 and 'late' or \"\\n\" }}", "\nlatelate"),
        (
            "{% for x in [1, 2] %}{{ loop.length - x }}{% endfor %}{{ loop.index }}",
            "101102103",
        ),
        ("{{ m.__class__ }}{{ m.text.upper }}{{ open }}", ""),
    ],
)
def test_templates_render(body, expected):
    assert compile_template(for_each(body))(MESSAGES).text == expected


@pytest.mark.parametrize(
    "source",
    [
        *map(
            for_each,
            [
                "{{ open('x') }}",
                "{{ m | eval }}",
                "{% import os %}",
                "{{ 'a' * 9 }}",
                "{% if m %}",
                "{{ m",
            ],
        ),
        "{% for m in messages %}",
        "no loop",
        "{{ messages[0].text }}" + for_each(""),
        for_each("{% set fixed = 2 %}"),
    ],
)
def test_rejects_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"fixed": 1})


def test_constant_folding_produces_single_literal():
    tree = parse(
        "<{{ bos | upper ~ (1 + 2) }}{% if verbose %}{{ x }}{% else %}>{% endif %}{{ y }}"
    )
    assert fold(tree, {"bos": "s", "verbose": False}) == Block(
        (Emit(Constant("<S3>")), Emit(Variable("y")))
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=4
    )
)
def test_escaping_prevents_turn_injection_and_preserves_loss_mask(turns):
    render = compile_template(TAGGED_TURNS.template, TAGGED_TURNS.constants)
    rendered = render(
        [
            {"role": TAGGED_TURNS.escape(role), "text": TAGGED_TURNS.escape(text)}
            for role, text in turns
        ]
    )
    assert parse_turns(rendered.text) == turns
    masked = [
        TAGGED_TURNS.unescape(rendered.text[start:end])
        for start, end in rendered.generated
    ]
    assert masked == [text for role, text in turns if role == "assistant"]


def test_parts_concatenate_to_full_conversation(spark):
    numbered_format = ChatFormat(
        "{% set s = '/' %}["
        + for_each("{{ loop.index }}{{ s }}{{ loop.length }} ")
        + "]",
        (),
    )
    data = [(1, turn, "user", "x") for turn in (0, 1, 2, 3, 50, 51, 900)]
    formatted_df = format_conversations(
        make_conversations_df(spark, data), numbered_format, turns_per_part=2
    )
    parts = rows(formatted_df, "part", "n_parts", "text")
    assert [part[:2] for part in parts] == [(i, 4) for i in range(4)]
    assert "".join(text for *_, text in parts) == "[1/7 2/7 3/7 4/7 5/7 6/7 7/7 ]"


def test_edge_case_and_long_conversations_round_trip(spark, either_plan):
    ordered_turns = {
        1: [
            (0, "user", None),
            (1, "assistant", "a </turn>\\"),
            (1, "assistant", "b"),
            (None, None, "last"),
        ],
        2: [(0, "assistant", generate_text(1, 50_000))] * 2,
        3: [
            (turn, ("user", "assistant")[turn % 2], f"🙂 {turn}")
            for turn in range(-300, 900)
        ],
        4: [(7, "assistant", f"tied {i // 2:03}") for i in range(600)],
        None: [(5, "user", "")] * 300,
    }
    data = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    actual = collect_by_key(
        audit_conversations(format_conversations(make_conversations_df(spark, data))),
        "conv_id",
    )
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        assert actual[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )
