"""Convert conversations to training examples: one per assistant turn, with all preceding turns.

This module uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Long conversations are spread across tasks in shards of this many examples.
_EXAMPLES_PER_SHARD = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within roles and texts, these three markers and the ``reserved`` strings are escaped with a
    backslash after their first character, and backslashes are doubled. This prevents marker
    injection and lets ``parse`` recover the original turns exactly.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self._controls()
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        for (i, a), (j, b) in product(enumerate(controls), repeat=2):
            suffixes = (a[start:] for start in range(i == j, len(a)))
            if any(suffix.startswith(b) or b.startswith(suffix) for suffix in suffixes):
                raise ValueError(
                    f"Control strings must not overlap, as {a!r} and {b!r} do"
                )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self._controls():
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.split_part(body, F.lit(self.role_end), F.lit(n)) for n in (1, 2)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(turns, parse_turn)

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns`` and the formatted ``text`` of the turns up to and
    including its reply. Only that reply is trainable: the loss mask spans ``loss_start`` to
    ``loss_end`` (exclusive), as zero-based code point offsets. ``is_whole`` flags an example that
    contains the entire conversation. With ``keep_unanswered``, a conversation that does not end in
    a reply also gets such an example, with an empty mask.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is
    treated as empty, duplicate rows become duplicate turns, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Each conversation must fit in a single column
    value, as must its last example.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn = F.struct(
        F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    n_turns = F.size("turns")

    def format_turn(turn: Column) -> Column:
        header = (
            F.lit(template.turn_start),
            template.escape(turn["role"]),
            F.lit(template.role_end),
        )
        return F.concat(
            *header, template.escape(turn["text"]), F.lit(template.turn_end)
        )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == trained_role
        is_last = index + 1 == n_turns
        loss_chars = F.when(
            is_reply, F.length(template.escape(turn["text"]))
        ).otherwise(0)
        fields = (
            (index + 1).alias("n_turns"),
            loss_chars.alias("loss"),
            is_last.alias("is_whole"),
        )
        return F.when(is_reply | (is_last & F.lit(keep_unanswered)), F.struct(*fields))

    formatted = conversations.select(
        "conv_id",
        F.transform("turns", format_turn).alias("written"),
        F.array_compact(F.transform("turns", build_target)).alias("targets"),
    )
    shard_starts = F.expr(
        f"sequence(1, greatest(size(targets), 1), {_EXAMPLES_PER_SHARD})"
    )
    shards = formatted.select("*", F.explode(shard_starts).alias("first")).repartition(
        "conv_id", "first"
    )
    examples = shards.select(
        "conv_id", "written", F.inline(F.slice("targets", "first", _EXAMPLES_PER_SHARD))
    ).withColumn("text", F.array_join(F.slice("written", 1, F.col("n_turns")), ""))
    loss_end = F.length("text") - len(template.turn_end)
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (loss_end - F.col("loss")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )


def compute_audit_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the examples' actual content, for auditing.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline per turn) are derived from
    the ``is_whole`` example, and are null if there is none. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text of all loss masks, in order. ``formatted_chars`` is the total length
    of all examples.
    """
    start = F.col("loss_start")
    end = F.col("loss_end")
    newline = F.lit("\n")
    parsed = examples.select(
        "conv_id",
        F.length("text").alias("n_chars"),
        template.unescape(F.substr("text", start + 1, end - start)).alias("trained"),
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sort_array(F.collect_list(F.struct("n_chars", "trained"))).alias("masked"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    loss_text = F.array_join("masked.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
