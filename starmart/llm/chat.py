"""Format conversations for fine-tuning using prefix-target expansion.

Each assistant turn becomes a separate training example: the conversation up to and including that
turn, with loss computed only on the reply.
"""

import operator
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import prefix_scan, text_or_empty, with_fields

ASSISTANT = "assistant"

# Conversations with more examples than this are split into chunks and expanded across multiple tasks.
_EXAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class Template:
    """A chat template that renders each turn as `opening`, role, `divider`, text, `closing`.

    These three delimiters and the `reserved` markers of other templates are the control strings. A control
    string inside a role or text is escaped by inserting a backslash after its first character, even if
    backslashes are already there, so that escaping is always reversible. All other text is unchanged.
    """

    opening: str = "<|turn|>"
    divider: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or special_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string has no backslash, and no first character of one after its own"
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters() + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of turns with their original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.divider, 1), F.lit(len(self.opening) + 1)
            )
            text = F.substring_index(turn, self.divider, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )

    def _first_characters(self) -> str:
        """A pattern for the first character of a control string, whether that is escaped or not."""
        suffixes_by_char: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes_by_char.setdefault(control[0], []).append(rf"\Q{control[1:]}\E")
        return (
            "("
            + "|".join(
                rf"\Q{char}\E(?=\\*+(?:{'|'.join(suffixes)}))"
                for char, suffixes in suffixes_by_char.items()
            )
            + ")"
        )


TEMPLATE = Template()


def expand_replies(
    turns: DataFrame, template: Template = TEMPLATE, keep_unanswered: bool = False
) -> DataFrame:
    """Create one example per assistant turn in `turns`, which has columns `conv_id`, `turn`, `role` and `text`.

    Each example has a `conv_id`, the formatted `text`, its turn count `n_turns`, and `is_complete`, which
    is true if it contains the whole conversation. The loss mask is the zero-based code point range
    [`loss_start`, `loss_end`) and covers the last reply, excluding its closing marker. With
    `keep_unanswered`, a conversation that does not end in a reply also yields a complete example with an
    empty mask, so that no turn is dropped.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns
    are sorted by number, nulls last, with ties broken by role and then text. Duplicate rows are kept,
    and other columns are ignored. A conversation's last example can contain all of it, so the
    conversation must fit in one row; prefix expansion is distributed across tasks.
    """
    turn_struct = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        body = template.escape(turn["text"])
        header = F.concat(
            F.lit(template.opening),
            template.escape(turn["role"]),
            F.lit(template.divider),
        )
        return F.struct(
            F.concat(header, body, F.lit(template.closing)).alias("text"),
            F.length(header).alias("heading_chars"),
            (turn["role"] == ASSISTANT).alias("is_reply"),
        )

    def build_target(end: Column, index: Column) -> Column:
        turn = F.get("turns", index)
        is_complete = index == F.size("turns") - 1
        loss_end = end - len(template.closing)
        loss_start = F.when(
            turn["is_reply"], end - F.length(turn["text"]) + turn["heading_chars"]
        ).otherwise(loss_end)
        fields = {
            "n_turns": index + 1,
            "is_complete": is_complete,
            "loss_start": loss_start,
            "loss_end": loss_end,
        }
        is_example = turn["is_reply"] | (is_complete & F.lit(keep_unanswered))
        return F.when(
            is_example, F.struct(*[value.alias(name) for name, value in fields.items()])
        )

    def get_prefix(target: Column) -> Column:
        return F.left("transcript", target["loss_end"] + len(template.closing))

    end_offsets = prefix_scan(
        F.transform("turns", lambda turn: F.length(turn["text"])), operator.add
    )
    rendered = with_fields(
        conversations, F.struct(F.transform("turns", render_turn).alias("turns"))
    )
    transcript = F.array_join("turns.text", "")
    targets = F.array_compact(F.transform(end_offsets, build_target))
    with_targets = with_fields(
        rendered, F.struct(transcript.alias("transcript"), targets.alias("targets"))
    )
    transcripts = with_targets.drop("turns")
    needs_chunking = F.size("targets") > _EXAMPLES_PER_CHUNK
    chunks = (
        transcripts.where(needs_chunking)
        .withColumn(
            "run",
            F.explode(
                F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_CHUNK))
            ),
        )
        .withColumn("targets", F.slice("targets", F.col("run"), _EXAMPLES_PER_CHUNK))
        .withColumn("transcript", get_prefix(F.element_at("targets", -1)))
        .repartition("conv_id", "run")
        .drop("run")
    )
    examples = (
        transcripts.where(~needs_chunking)
        .unionByName(chunks)
        .withColumn("target", F.explode("targets"))
    )
    return examples.select(
        "conv_id", get_prefix(F.col("target")).alias("text"), "target.*"
    )


def trainable_text(template: Template = TEMPLATE) -> Column:
    """Return the unescaped text covered by the loss mask of an example from `expand_replies`."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return template.unescape(F.substring("text", start + 1, end - start))
