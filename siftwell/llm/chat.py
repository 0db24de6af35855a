"""Format conversations for training, using a template that delimits turns and marks the spans included in the loss."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.llm.chat_template import RenderBuffer, compile_renderer, parse
from siftwell.llm.frames import arrow_schema, with_arrow_columns, record_batch
from siftwell.operators.joins import broadcast_if_small
from siftwell.operators.ordered import with_running_aggregates

TURNS_PER_PART = 1000

INSTRUCT_TEMPLATE = """
{{- bos_token }}
{%- for message in messages %}
    {%- if message.role == 'user' %}
        {{- '[INST]' + message.content + '[/INST]' }}
    {%- elif message.role == 'assistant' %}
        {{- '[REPLY]' }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
    {%- else %}
        {{- '[ROLE]' + message.role + '[TEXT]' + message.content + '[/ROLE]' }}
    {%- endif %}
{%- endfor %}
{%- if add_generation_prompt %}[REPLY]{% endif -%}
"""
INSTRUCT_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)
_INSTRUCT_TURN = re.compile(
    r"\[INST](?P<user>.*?)\[/INST]|\[REPLY](?P<assistant>.*?)</s>|\[ROLE](?P<role>.*?)\[TEXT](?P<other>.*?)\[/ROLE]",
    re.DOTALL,
)

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``ChatTemplate``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class ChatTemplate:
    """A compiled chat template. See ``chat_template`` for the supported syntax.

    Message text is escaped to prevent injection of ``control_tokens``: a backslash is inserted after each token's
    first character, and existing backslashes are doubled. Raises TemplateError on invalid or unsupported syntax.
    """

    def __init__(
        self,
        source: str,
        control_tokens: Sequence[str],
        constants: Mapping[str, object] | None = None,
    ) -> None:
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError("a control string needs two characters, and no backslash")
        token_start_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        escape_pattern = re.compile("|".join([r"\\", *token_start_patterns]))

        def escape(text: str) -> str:
            return escape_pattern.sub(r"\g<0>\\", text)

        self._opening, self._turn, self._closing = (
            compile_renderer(tree, escape) for tree in parse(source, constants or {})
        )

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        first_turn: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns to text and loss spans, for a full conversation or a part starting at ``first_turn``."""
        total_turns = first_turn + len(turns) if total_turns is None else total_turns
        buffer = RenderBuffer()
        if first_turn == 0:
            self._opening({}, buffer)
        for i, (role, content) in enumerate(turns, first_turn):
            loop_vars = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i + 1 == total_turns,
                "length": total_turns,
            }
            self._turn({"role": role, "content": content, **loop_vars}, buffer)
        if first_turn + len(turns) == total_turns:
            self._closing({}, buffer)
        return "".join(buffer.pieces), buffer.loss_spans


def instruct_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build the default template, which accepts any roles in any order and includes only assistant text in the loss."""
    constants = {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(INSTRUCT_TEMPLATE, INSTRUCT_CONTROL_TOKENS, constants)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse the default template's output back into (role, text) pairs."""
    for match in _INSTRUCT_TURN.finditer(formatted):
        yield (
            unescape(match["role"]) if match.lastgroup == "other" else match.lastgroup
        ), unescape(match[match.lastgroup])


def _to_message_struct(turn: Column) -> Column:
    return F.struct(turn["role"].alias("role"), turn["text"].alias("text"))


def _group_conversations(turns_df: DataFrame) -> DataFrame:
    """Aggregate each single-part conversation into a row of ``conv_id``, ``first_turn``, ``total`` and ``messages``."""
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    total = F.count("*").alias("total")
    messages = F.transform(sorted_turns, _to_message_struct).alias("messages")
    return (
        turns_df.groupBy("conv_id")
        .agg(total, messages)
        .withColumn("first_turn", F.lit(0).cast("long"))
    )


def _group_conversations_in_parts(
    turns_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Like ``_group_conversations``, but split conversations into parts so that no task has to hold a whole one.

    Sorting cannot separate duplicate rows, so they are collapsed into a counted run, numbered, and expanded per part.
    """
    runs_df = turns_df.groupBy("conv_id", "turn", "role", "text").count()
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    run_length = F.col("count")
    stop = F.col("stop")
    numbered_df = with_running_aggregates(
        runs_df,
        ["conv_id"],
        sort_keys,
        sums={"stop": run_length},
        totals={"total": run_length},
    )
    start = stop - run_length
    first_turn = F.col("first_turn")
    part_starts = F.sequence(
        start - start % turns_per_part, stop - 1, F.lit(turns_per_part)
    )
    copies_in_part = (
        F.least(stop, first_turn + turns_per_part) - F.greatest(start, first_turn)
    ).cast("int")
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("stop", copies_in_part.alias("copies"), "role", "text"))
    )
    messages = F.flatten(
        F.transform(
            sorted_runs,
            lambda run: F.array_repeat(_to_message_struct(run), run["copies"]),
        )
    )
    exploded_df = numbered_df.withColumn("first_turn", F.explode(part_starts))
    return exploded_df.groupBy("conv_id", "first_turn", "total").agg(
        messages.alias("messages")
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation: ``conv_id``, ``first_turn`` (0), ``formatted`` and ``loss_spans`` (in code points).
    Conversations longer than ``turns_per_part`` are split into parts of that size and rendered in parallel, one row
    per part. Concatenating the parts in ``first_turn`` order gives the full text.

    Rows are sorted by ``turn`` (gaps allowed, nulls last), then by role and text. Duplicate rows are kept as repeated
    turns. A null role or text is treated as an empty string, and text length is unlimited. Rows with a null
    ``conv_id`` are dropped, and empty input gives empty output. All other columns are ignored, regardless of name.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    cleaned_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        *(
            F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    long_conv_ids_df = broadcast_if_small(
        cleaned_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    parts_df = _group_conversations(
        cleaned_df.join(long_conv_ids_df, "conv_id", "anti")
    ).unionByName(
        _group_conversations_in_parts(
            cleaned_df.join(long_conv_ids_df, "conv_id", "semi"), turns_per_part
        )
    )

    def render_batch(batch: pa.StructArray) -> Iterable:
        rendered = (
            template.render(
                [(m["role"], m["text"]) for m in part["messages"]],
                part["first_turn"],
                part["total"],
            )
            for part in batch.to_pylist()
        )
        return zip(*rendered)

    input_col = F.struct("messages", "first_turn", "total")
    added_ddl = "formatted string, loss_spans array<struct<begin: long, end: long>>"
    return with_arrow_columns(
        parts_df,
        input_col,
        render_batch,
        added_ddl,
        ["messages", "total"],
        turns_per_part,
    )


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, parts in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            for role, text in parse_turns(part["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(part["formatted"][span["begin"] : span["end"]])
                for span in part["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(part["formatted"])
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def parse_and_digest(formatted_df: DataFrame) -> DataFrame:
    """Parse the default template's output and compute SHA-256 digests of each conversation's turns and loss text.

    Used to verify that formatting is lossless. Hashing is order-dependent, so all parts of a conversation are
    streamed through a single task, which holds only one batch in memory at a time.
    """
    schema = arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_digest_conversations(batches), 1000):
            yield record_batch(list(zip(*rows)), schema)

    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )
