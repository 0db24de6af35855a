"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from siftwell.llm import chat
from siftwell.llm.chat import ChatTemplate, format_conversations, instruct_template
from siftwell.llm.chat_template import Block, Constant, Field, TemplateError, parse
from tests.llm.support import collect_by_key, make_text
from tests.support import simulate_executor_loss

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def test_default_template_delimits_turns_and_returns_assistant_spans():
    text, spans = instruct_template(True).render(
        [("system", "Be kind"), ("user", "Hi"), ("assistant", "a</s>")]
    )
    assert (
        text
        == r"<s>[ROLE]system[TEXT]Be kind[/ROLE][INST]Hi[/INST][REPLY]a<\/s></s>[REPLY]"
    )
    assert [text[start:end] for start, end in spans] == [r"a<\/s>"]


def test_folds_constants_and_eliminates_dead_branches():
    body = "a{# note #}{{ name | upper ~ (1 + 2) }}{% if not flag %}x"
    body += "{% elif 'b' in ['b'] %} {{- '>' + m.role }}{% endif %}"
    assert parse(loop(body), {"name": "n", "flag": True})[1] == Block(
        (Constant("aN3>"), Field("role"))
    )


def test_expressions_use_turn_context_and_escape_only_untrusted_text():
    body = "{{ loop.index }}/{{ loop.length }}{{ '<|' if loop.index0 % 2 == 0 and m['role'] != '}}' else ':' }}"
    body += "{{ m.content | trim | lower }}{{ ',' if not loop.last }}"
    template = ChatTemplate(f"({loop(body)})", ["<|", "<a"])
    assert template.render([("u", " <A "), ("u", "<|")]) == (r"(1/2<|<\a,2/2:<\|)", [])


@pytest.mark.parametrize(
    "source",
    [
        loop("{{ m.__class__ }}"),
        loop("{{ m.content.upper() }}"),
        loop("{{ open('x') }}"),
        loop("{{ m.role | eval }}"),
        loop("{{ 'a' * 9 }}"),
        loop("{% include 'x' %}"),
        loop("{% if true %}"),
        loop(loop("")),
        loop("") + "{{ m.role }}",
        loop("") + "{% endif %}",
        "{{ 'open",
        "no loop",
    ],
)
def test_rejects_unsupported_template_syntax(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, [])


def test_random_turns_round_trip():
    rng = random.Random(1)
    template = instruct_template()
    fragments = [
        *chat.INSTRUCT_CONTROL_TOKENS,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "é",
        "user",
        "assistant",
    ]
    for _ in range(500):
        turns = [
            tuple("".join(rng.choices(fragments, k=rng.randint(0, n))) for n in (1, 6))
            for _ in range(4)
        ]
        assert list(chat.parse_turns(template.render(turns)[0])) == turns


def test_chunked_output_matches_full_render_for_long_and_edge_case_conversations(frame):
    long = [(1, n, ("user", "assistant")[n % 2], f"[INST]{n}") for n in range(-3, 40)]
    tied = [
        (2, 0, None, None),
        (2, 0, "assistant", "a"),
        *[(2, 0, "assistant", "b")] * 20,
        (2, None, "user", "last"),
    ]
    conversations = {1: long, 2: tied, 3: [(3, 5, "assistant", make_text(1, 100_000))]}
    rows = [
        (*row, "old")
        for row in reversed(
            [*long, *tied, *conversations[3], (None, 0, "user", "lost")]
        )
    ]
    formatted = format_conversations(
        frame(rows, f"{TURN_SCHEMA}, formatted string"),
        instruct_template(),
        turns_per_part=7,
    )
    parts = formatted.orderBy("first_turn").collect()
    digests = collect_by_key(chat.parse_and_digest(formatted), "conv_id")
    assert digests.keys() == conversations.keys() and len(parts) > 10
    for conv_id, conv_rows in conversations.items():
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        full_text = "".join(part.formatted for part in parts if part.conv_id == conv_id)
        assert full_text == instruct_template().render(turns)[0]
        reply_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_hash, reply_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, reply_text)
        )
        assert digests[conv_id] == (
            conv_id,
            len(turns),
            transcript_hash,
            len(reply_text),
            reply_hash,
            len(full_text),
        )


def test_splits_by_row_count_regardless_of_turn_numbering(spark, frame, as_if_large):
    conversations = {
        1: [(1, n * 10**12, "user", f"far apart {n}") for n in range(10)],
        2: [(2, None, "assistant", f"unnumbered {n:02}") for n in range(95)],
        3: [
            (3, 0, "user", "first"),
            *[(3, 1, "assistant", "again")] * 48,
            (3, 2, "user", "last"),
        ],
    }
    rows = [row for turns in conversations.values() for row in reversed(turns)]
    formatted = format_conversations(
        frame(rows, TURN_SCHEMA), instruct_template(), turns_per_part=10
    )
    simulate_executor_loss(spark)
    all_parts = sorted(formatted.collect(), key=lambda part: part.first_turn)
    for conv_id, turns in conversations.items():
        parts = [part for part in all_parts if part.conv_id == conv_id]
        assert [part.first_turn for part in parts] == list(range(0, len(turns), 10))
        assert (
            "".join(part.formatted for part in parts)
            == instruct_template().render([row[2:] for row in turns])[0]
        )


def test_empty_input_returns_no_rows(frame):
    assert (
        chat.parse_and_digest(
            format_conversations(frame([], TURN_SCHEMA), instruct_template())
        ).collect()
        == []
    )
