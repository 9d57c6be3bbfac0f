"""Chat transcripts as training text, with a loss mask over assistant turns.

Every step is a DataFrame expression. The rows of a conversation are collected
as structs and sorted, adjacent turns of one role are merged into one block,
and the blocks are concatenated:

    <|im_start|>role
    first text<|im_sep|>second text of the same role<|im_end|>

Control strings inside texts and roles are escaped reversibly: a backslash is
doubled and ``<|`` becomes ``<\\|``, so no text can open or close a turn.

The result also holds the same string cut into segments with a loss flag;
joined together they give ``formatted``, and the flagged ones are the escaped
assistant texts, each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# A line break inside a role would end the role line.
ROLE_BREAK = "<|nl|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


# Runs of one role: a run starts where the role differs from the turn before
# and ends where the next run starts. A one-element array makes the lambda
# evaluate the list of starts once.
BLOCKS = """
transform(array(filter(sequence(0, size(turns) - 1),
                       i -> i = 0 OR get(turns, i).role != get(turns, i - 1).role)), starts ->
  transform(starts, (s, k) -> struct(
    get(turns, s).role AS role,
    transform(slice(turns, s + 1, coalesce(get(starts, k + 1), size(turns)) - s), t -> t.text) AS texts)))[0]
"""


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_blocks, formatted and segments.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn,
    then role, then text, nulls first, so ties and repeated rows have one
    fixed order and each row stays a turn of its own. Null roles and texts
    count as empty. Rows with a null conv_id form one conversation. An empty
    table gives an empty table; extra columns are ignored.
    """
    role = F.replace(escape(F.coalesce(F.col("role"), F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    text = escape(F.coalesce(F.col("text"), F.lit("")))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    blocks = turns.groupBy("conv_id").agg(sorted_turns.alias("turns")).select("conv_id", F.expr(BLOCKS).alias("blocks"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block_segments(block: Column) -> Column:
        head = F.concat(F.lit(START), block["role"], F.lit("\n"))
        texts = F.transform(
            block["texts"],
            lambda t, i: F.array(
                segment(F.when(i == 0, head).otherwise(F.lit(SEPARATOR)), F.lit(False)),
                segment(t, block["role"] == TRAINED_ROLE),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END + "\n"), F.lit(False))))

    segments = F.flatten(F.transform("blocks", block_segments))
    return blocks.select("conv_id", F.size("blocks").alias("n_blocks"), segments.alias("segments")).select(
        "conv_id", "n_blocks", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"
    )


def parse_turns(formatted: Column) -> Column:
    """The original turns, array<struct<role, text>>, read back from a formatted string."""
    # Nothing precedes the first start mark.
    blocks = F.filter(F.split(formatted, r"\Q" + START + r"\E"), lambda _, i: i > 0)

    def block_turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(ROLE_BREAK), F.lit("\n")))
        body = F.substring_index(F.substr(block, F.instr(block, "\n") + 1), END, 1)
        return F.transform(
            F.split(body, r"\Q" + SEPARATOR + r"\E"),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, block_turns))


def trained_text(segments: Column) -> Column:
    """The assistant texts under the loss mask, unescaped and joined without a separator."""
    chosen = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(chosen, lambda s: unescape(s["text"])), "")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations and summarise what can be read back from the output.

    Per conversation: the number of turns, the SHA-256 of ``role\\ntext\\n`` over
    them, the length and SHA-256 of the text under the loss mask, and the
    length of the formatted string.
    """
    read = format_conversations(turns).select(
        "conv_id",
        "n_blocks",
        parse_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("segments")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )
