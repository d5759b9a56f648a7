"""Chat formatting by prefix-target expansion, in built-in expressions only.

Every assistant turn becomes its own training example: all earlier turns are its context, and only the reply lies
under the loss mask.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rateloom.llm.spreading import Materializer, with_offsets
from rateloom.operators.skew import salted_join
from rateloom.sources.storage import checkpoint, scratch_tables

_LAST_BLOCK_ID = 2**63 - 1

# A long conversation's context is handed out by one task per so many blocks.
_BLOCKS_PER_BUCKET = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Inside a role or text, these markers and the ``reserved`` strings get a backslash after their first character.
    So do strings that already look escaped, which makes the escaping reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self._controls()
        openers = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or openers & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash and no opening character inside."
            )

    def render(self, role: Column, text: Column) -> Column:
        """One formatted turn."""
        return concat(self.header(role), self.escape(text), lit(self.turn_end))

    def header(self, role: Column) -> Column:
        """What comes before the text of a turn."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted string, as they were before formatting."""

        def turn(role: Column, text: Column) -> Column:
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        start, middle, end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        pattern = lit(f"(?s){start}(.*?){middle}(.*?){end}")
        roles, texts = (
            regexp_extract_all(formatted, pattern, group) for group in (1, 2)
        )
        return zip_with(roles, texts, turn)

    def escape(self, text: Column) -> Column:
        """A text in which no control string is left."""
        return regexp_replace(text, self._opener(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return regexp_replace(text, rf"({self._opener()})\\", "$1")

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _opener(self) -> str:
        """Matches the first character of a control string, however often that has been escaped."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self._controls()
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    block_turns: int = 64,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per turn of ``trained_role``.

    A result row has ``conv_id``, ``example`` (a key that sorts as the conversation runs), ``part``, ``text``, and
    ``loss_start`` and ``loss_end``: the code points of ``text`` to train on, or null. An example has one part for
    each block of at most ``block_turns`` turns that it spans, to be joined in the order of ``part``. Usually that is
    one row, and no task ever gathers a long conversation. ``complete`` marks the example that holds all turns. If a
    conversation does not end in a reply, that is an extra example without loss, so that no turn is dropped.

    A null role or text is empty. Null turn numbers come last, equal ones are ordered by role and text, and repeated
    rows are repeated turns. Rows without a ``conv_id`` form one conversation. Texts of any length stay whole, other
    columns are ignored, and an empty table gives an empty result.
    """
    with scratch_tables(turns.sparkSession) as store:
        blocks = checkpoint(
            _format_blocks(_assign_turn_blocks(turns, block_turns, store), template)
        )
    header = template.header(lit(trained_role))

    def ending(turn: Column, place: Column) -> Column:
        return struct(
            struct(col("part"), place.alias("place")).alias("example"),
            ((col("part") == col("last_part")) & (place == size("turns") - 1)).alias(
                "complete"
            ),
            turn.startswith(header).alias("trained"),
        )

    endings = F.filter(
        transform("turns", ending), lambda end: end.trained | end.complete
    )
    examples = blocks.select("*", inline(endings))
    place = col("example.place")
    reply_start = length("text") - length(col("turns")[place]) + length(header)
    last_parts = examples.withColumn(
        "text", array_join(F.slice("turns", 1, place + 1), "")
    ).select(
        "conversation.conv_id",
        "example",
        "part",
        "text",
        when(col("trained"), reply_start).alias("loss_start"),
        when(col("trained"), length("text") - len(template.turn_end)).alias("loss_end"),
        "complete",
    )
    return last_parts.unionByName(
        _get_preceding_blocks(blocks, examples), allowMissingColumns=True
    )


def _assign_turn_blocks(
    turns: DataFrame, block_turns: int, store: Materializer
) -> DataFrame:
    """Each ``turn``, as a struct that sorts in order, with its ``conversation`` and its block there, ``part``.

    The turn number gives the block, except in conversations whose equal or missing numbers would overfill one.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    placed = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(expr(f"turn DIV {block_turns}"), lit(_LAST_BLOCK_ID)).alias("part"),
        struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias("turn"),
    )
    overfull = (
        placed.groupBy("conversation", "part")
        .count()
        .filter(col("count") > block_turns)
    )
    crowded = store(
        overfull.select("conversation", lit(True).alias("crowded")).distinct()
    )
    if crowded.count() == 0:
        return placed
    marked = salted_join(placed, crowded, ["conversation"], "left")
    by_rank = _assign_blocks_by_rank(marked.filter("crowded"), block_turns, store)
    return marked.filter("crowded IS NULL").drop("crowded").unionByName(by_rank)


def _assign_blocks_by_rank(
    turns: DataFrame, block_turns: int, store: Materializer
) -> DataFrame:
    """Fill each conversation's blocks in order. The repeats of a turn are ranked as one run, which may span blocks."""
    runs = store(turns.groupBy("conversation", "turn").agg(count("*").alias("repeats")))
    ranked = with_offsets(
        runs, [col("conversation"), col("turn")], col("repeats"), store
    )
    firsts = ranked.groupBy("conversation").agg(F.min("offset").alias("first"))
    start = col("offset") - col("first")
    end = start + col("repeats")
    block_start = col("part") * block_turns
    parts = explode(
        sequence(floor(start / block_turns), floor((end - 1) / block_turns))
    )
    n_within = (
        least(end, block_start + block_turns) - greatest(start, block_start)
    ).cast("int")
    spread = salted_join(ranked, firsts, ["conversation"]).withColumn("part", parts)
    return spread.select(
        "conversation", "part", explode(array_repeat("turn", n_within)).alias("turn")
    )


def _format_blocks(placed: DataFrame, template: ChatTemplate) -> DataFrame:
    """One row per block of a conversation, with its formatted turns in order and the conversation's extent."""
    formatted = transform(
        sort_array(collect_list("turn")),
        lambda turn: template.render(turn.role, turn.text),
    )
    blocks = placed.groupBy("conversation", "part").agg(formatted.alias("turns"))
    extents = blocks.groupBy("conversation").agg(
        F.max("part").alias("last_part"), count("*").alias("n_parts")
    )
    measured = salted_join(
        blocks, extents.filter("n_parts > 1"), ["conversation"], "left"
    )
    return measured.withColumn("last_part", coalesce("last_part", "part")).fillna(
        {"n_parts": 1}
    )


def _get_preceding_blocks(blocks: DataFrame, examples: DataFrame) -> DataFrame:
    """The whole blocks before each example's own. Only the examples' keys are repeated for the join."""
    n_lanes = ceil(col("n_parts") / _BLOCKS_PER_BUCKET)
    own_lane = pmod(xxhash64("part"), n_lanes).alias("lane")
    text = array_join("turns", "").alias("text")
    context = blocks.filter("part < last_part").select(
        "conversation", own_lane, "part", text
    )
    all_lanes = explode(sequence(lit(0), n_lanes - 1)).alias("lane")
    wanted = examples.filter("n_parts > 1").select(
        "conversation", all_lanes, "example", "complete"
    )
    earlier = context.join(wanted, ["conversation", "lane"]).filter(
        col("part") < col("example.part")
    )
    return earlier.select("conversation.conv_id", "example", "part", "text", "complete")


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Read examples back into one row per conversation, to check them against their source.

    ``turns_sha256`` covers role, newline, text and newline of each turn of the complete example, and ``loss_sha256``
    the unescaped text under all loss masks in order. ``formatted_chars`` is the length of all examples. SHA-256
    cannot be computed in pieces, so this check, unlike the expansion, holds one conversation at a time.
    """
    masked = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    reply = when(
        col("loss_start").isNotNull(),
        struct("example", template.unescape(masked).alias("text")),
    )
    part = when(
        col("complete"), struct("part", template.parse(col("text")).alias("turns"))
    )
    gathered = examples.select(
        "conv_id",
        reply.alias("reply"),
        part.alias("part"),
        length("text").alias("chars"),
    )
    read_back = gathered.groupBy("conv_id").agg(
        flatten(sort_array(collect_list("part")).turns).alias("turns"),
        sort_array(collect_list("reply")).text.alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    loss = array_join("replies", "")
    return read_back.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        size("replies").cast("long").alias("n_examples"),
    )
