"""Render conversations for training with a compiled chat template, and parse them back."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from paykiln.llm.arrays import BATCH_BYTES, rebatch_by_bytes
from paykiln.llm.columns import sanitized_text
from paykiln.llm.template_compiler import Output, Template, Turn, compile_template

# Conversations are partitioned across tasks in segments spanning this many turn numbers.
SEGMENT_TURNS = 4096

# Target characters per output part. A part ends with the turn that reaches this size.
PART_CHARS = 2**22

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "text": pa.string(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its settings, and the control strings handled by its ``escape`` filter.

    Escaping doubles every backslash and inserts one after the first character of each control
    string, so content cannot open or close a turn. :func:`unescape` always restores the original.
    """

    template: str
    control_strings: tuple[str, ...]
    settings: Mapping[str, str | int | bool] = field(default_factory=dict)

    def compile(self) -> Template:
        """Validate the control strings and compile the template into renderers."""
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        first_char_patterns = [
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.control_strings
        ]
        escape = partial(
            re.compile("|".join([r"\\", *first_char_patterns])).sub, r"\g<0>\\"
        )
        return compile_template(self.template, self.settings, {"escape": escape})


def unescape(text: str) -> str:
    """Undo a chat format's ``escape`` filter."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCT = ChatFormat(
    template="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- if message.role == 'user' -%}
                [INST]{{ message.content | escape }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [ANSWER]{% generation %}{{ message.content | escape }}{% endgeneration %}
                {{- eos_token }}
            {%- else -%}
                [ROLE]{{ message.role | escape }}[TEXT]{{ message.content | escape }}[/ROLE]
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[ANSWER]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
    settings={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)

_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ANSWER\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/ROLE\]",
    re.DOTALL,
)


def parse_instruct_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in ``INSTRUCT``-formatted text."""
    for turn in _INSTRUCT_TURN_PATTERN.finditer(formatted):
        role = unescape(turn["role"]) if turn.lastgroup == "other" else turn.lastgroup
        yield role, unescape(turn[turn.lastgroup])


def _iter_rows(stream: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in rebatch_by_bytes(stream):
        yield from zip(*batch.to_pydict().values(), strict=True)


def _render_segment(
    template: Template, part_chars: int, rows: Iterator[tuple]
) -> Iterator[dict]:
    """Render a segment into parts. Its header row holds the turn offset and total turn count."""
    conv_id, _, first_turn, n_turns, _, _ = next(rows)

    def build_part(output: Output, first_turn: int) -> dict:
        text = "".join(output.pieces)
        return {
            "conv_id": conv_id,
            "first_turn": first_turn,
            "loss_spans": output.spans,
            "text": text,
        }

    output = Output()
    for turn_index, (*_, role, content) in enumerate(rows, first_turn):
        if output.length >= part_chars:
            yield build_part(output, first_turn)
            output, first_turn = Output(), turn_index
        if turn_index == 0:
            template.head(None, output)
        template.turn(Turn(role, content, turn_index, n_turns), output)
        if turn_index == n_turns - 1:
            template.tail(None, output)
    yield build_part(output, first_turn)


def _render_batches(
    chat_format: ChatFormat, part_chars: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    template = chat_format.compile()
    parts = []
    estimated_bytes = 0
    for _, rows in groupby(_iter_rows(stream), itemgetter(0, 1)):
        for part in _render_segment(template, part_chars, rows):
            parts.append(part)
            estimated_bytes += len(part["text"]) + 256
            if estimated_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)
                parts, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    segment_turns: int = SEGMENT_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` with ``loss_spans``.

    Each span is the character range of a generation block's output within its row's text. A typical
    conversation yields one row. A very long one is rendered by several tasks into multiple parts,
    to be concatenated in ``first_turn`` order; a turn is never split.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    # Fail fast on the driver if the template is invalid, rather than in every task.
    chat_format.compile()
    partition_keys = ["conv_id", "segment"]
    segmented_df = turns.select(
        col("conv_id").cast("bigint"),
        expr(f"CAST(turn AS BIGINT) DIV {segment_turns}").alias("segment"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    conversation_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(
        conversation_window.orderBy(asc_nulls_last("segment"))
    )
    headers_df = (
        segmented_df.groupBy(*partition_keys)
        .count()
        .select(
            *partition_keys,
            (running_count - col("count")).alias("before"),
            F.sum("count").over(conversation_window).alias("n_turns"),
        )
    )
    # Union the headers and sort each ahead of its turns to avoid a second shuffle of the text.
    sort_keys = asc_nulls_last("before"), asc_nulls_last("turn"), "role", "text"
    return (
        segmented_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, *sort_keys)
        .select(*partition_keys, "before", "n_turns", "role", "text")
        .mapInArrow(
            partial(_render_batches, chat_format, part_chars),
            from_arrow_schema(_PARTS_SCHEMA),
        )
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[tuple]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for _, spans, text in parts:
        counts["formatted_chars"] += len(text)
        for role, content in parse_instruct_turns(text):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in spans:
            loss_text = unescape(text[span["start"] : span["stop"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _digest_batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(_iter_rows(stream), itemgetter(0))
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGESTS_SCHEMA)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse and checksum ``INSTRUCT`` conversations so lost or leaked content can be detected.

    ``turns_sha256`` hashes the role and text, each newline-terminated, of all ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters in the loss spans. The digests
    are order-dependent, so a single task streams through all parts of a conversation.
    """
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    parts_df = sorted_df.select("conv_id", "loss_spans", "text")
    return parts_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGESTS_SCHEMA))
