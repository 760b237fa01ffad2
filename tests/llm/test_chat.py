"""Tests for the template compiler and chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paykiln.llm.chat import (
    INSTRUCT,
    ChatFormat,
    audit_conversations,
    format_conversations,
    parse_instruct_turns,
    unescape,
)
from paykiln.llm.template_compiler import (
    Output,
    Scope,
    Template,
    Turn,
    compile_template,
    fold,
)
from paykiln.llm.template_syntax import Constant, Emit, Name, TemplateError, parse
from tests.comparing import SMALL_PARTITION_SETTINGS, assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns

adversarial_text = st.lists(
    st.sampled_from([*INSTRUCT.control_strings, *"\\[]</>s\n", "INST"])
).map("".join)


def render_with_spans(
    template: Template, turns: list[tuple[str, str]]
) -> tuple[str, list[str]]:
    output = Output()
    template.head(None, output)
    for index, turn in enumerate(turns):
        template.turn(Turn(*turn, index, len(turns)), output)
    template.tail(None, output)
    text = "".join(output.pieces)
    return text, [text[start:stop] for start, stop in output.spans]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def build_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(df.repartition(3))


def expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    rendered_length = len(render_with_spans(INSTRUCT.compile(), turns)[0])
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1], rendered_length


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role | upper ~ ':' + m.content | trim }};", "USER:hi;BOT:yo;"),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        ("{{ 'even' if loop.index0 % 2 == 0 else 'odd' }}", "evenodd"),
        (
            "{% if 'h' in m.content and loop.first %}a{% elif false or true %}b{% endif %}",
            "ab",
        ),
        (
            "{% if (m.content | length) - 1 >= 2 %}long{% else %}short{% endif %}",
            "longshort",
        ),
        (" a {#- note -#} \n b {{- '}}\\n\\'' -}} ", " ab}}\n' ab}}\n'"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    turns = [("user", " hi "), ("bot", "yo")]
    assert (
        render_with_spans(compile_template(wrap_in_message_loop(body)), turns)[0]
        == expected
    )


def test_folds_constants_and_eliminates_dead_branches():
    body = "<{{ (tag ~ 1 + '') | upper }}{% if n % 2 %}odd{% else %}{{ m.role }}{% endif %}>"
    scope = Scope({"tag": "v", "n": 3}, facts={"m.role": None})
    folded = fold(parse(wrap_in_message_loop(body + "{{ m.role }}")).body, scope)
    assert folded == (Emit(Constant("<V1odd>")), Emit(Name("m.role")))


def test_nested_generation_blocks_produce_a_single_span():
    inner = "{% generation %}{{ m.content }}{% endgeneration %}"
    body = "<{% generation %}" + inner + "!{% endgeneration %}>"
    assert render_with_spans(
        compile_template(wrap_in_message_loop(body)), [("a", "x"), ("b", "y")]
    )[1] == ["x!", "y!"]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.content.__class__ }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ m['role'] }}"),
        wrap_in_message_loop("{{ m.content | eval }}"),
        wrap_in_message_loop("{{ 'a' * 999999999 }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{{ (1 }}"),
        wrap_in_message_loop("{{ 'open }}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.role }}",
        "{% for m in range %}{% endfor %}",
        "no loop",
    ],
)
def test_compile_rejects_unsupported_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        )
    )
)
def test_adversarial_text_cannot_inject_turns_or_alter_loss_mask(turns):
    text, loss_texts = render_with_spans(INSTRUCT.compile(), turns)
    assert list(parse_instruct_turns(text)) == turns
    assert list(map(unescape, loss_texts)) == [
        content for role, content in turns if role == "assistant"
    ]
    assert text.count("</s>") == len(loss_texts)


def test_formats_conversation_as_one_row_with_loss_mask(spark):
    rows = [(1, 2, "assistant", "b</s>"), (1, 0, "system", "\xe9"), (1, 1, "user", "a")]
    text = "<s>[ROLE]system[TEXT]\xe9[/ROLE][INST]a[/INST][ANSWER]b<\\/s></s>"
    formatted_df = format_conversations(build_conversations_df(spark, rows))
    assert collect_rows(formatted_df) == [(1, 0, [{"start": 51, "stop": 57}], text)]


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts, start=-2)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, None, "c"),
    ]
    rows += [(2, 5, "user", "a"), (None, 0, "user", None), (None, 2**62, "tool", "x")]
    expected = [
        expected_digests(1, [("assistant", text or "") for text in texts]),
        expected_digests(
            2,
            [("", "c"), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        ),
        expected_digests(None, [("user", ""), ("tool", "x")]),
    ]
    assert_rows_equal(
        audit_conversations(format_conversations(build_conversations_df(spark, rows))),
        expected,
    )
    assert_rows_equal(
        audit_conversations(format_conversations(build_conversations_df(spark, []))), []
    )


def test_long_conversation_parts_concatenate_to_full_text(spark, settings):
    settings(SMALL_PARTITION_SETTINGS)
    body = "{{ loop.index }} of {{ loop.length }}{% generation %}{{ m.content }}{% endgeneration %}"
    chat_format = ChatFormat(f"start {wrap_in_message_loop(body)} end", ())
    turns = [("user", f"<{turn}>") for turn in range(500)]
    df = build_conversations_df(
        spark, [(1, 3 * index - 90, *turn) for index, turn in enumerate(turns)]
    )
    formatted_df = format_conversations(
        df, chat_format, segment_turns=100, part_chars=200
    )
    parts = sorted(collect_rows(formatted_df))
    assert len(parts) > 30 and max(len(text) for *_, text in parts) < 230
    loss_texts = [
        text[span["start"] : span["stop"]]
        for *_, spans, text in parts
        for span in spans
    ]
    assert ("".join(text for *_, text in parts), loss_texts) == render_with_spans(
        chat_format.compile(), turns
    )
