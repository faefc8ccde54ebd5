"""Chat formatting: conversations as training texts with a loss mask.

A formatted conversation looks like this::

    ### user:
    first question</part>second question</turn>
    ### assistant:
    answer</turn>

Adjacent turns of one role share a header and stay apart by ``</part>``. Marks
that occur inside texts or roles are escaped, so no text can open or close a
turn and ``read_turns`` gets back exactly what went in. The result is a list of
pieces with a flag each: end to end they are the formatted text, and the flagged
ones, the assistant's texts, are what a model is trained to say.

Everything is built-in expressions. A conversation becomes one value, so it must
fit a task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, HEAD_END, PART, CLOSE = "### ", ":\n", "</part>", "</turn>\n"
LEARNED_ROLE = "assistant"

#: Every backslash starts an escape of two characters; the backslash itself is escaped first and restored last.
ESCAPES = (("\\", "\\0"), ("###", "\\1"), ("</part>", "\\2"), ("</turn>", "\\3"))
COLON = (":", "\\4")


def escaped(text: Column, role: bool = False) -> Column:
    """Text without marks. The header ends at its first colon, so roles escape theirs too."""
    for mark, code in ESCAPES + ((COLON,) if role else ()):
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for mark, code in reversed((*ESCAPES, COLON)):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def merged(turns: Column) -> Column:
    """Ordered ``role, text`` turns with the texts of adjacent turns of one role in one array: ``role, texts``."""

    def add(done: Column, turn: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def pieces(turns: Column) -> Column:
    """``text, learned`` pieces of merged turns, in order."""

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def block(turn: Column) -> Column:
        head = F.concat(F.lit(HEAD), escaped(turn["role"], role=True), F.lit(HEAD_END))
        texts = F.transform(
            turn["texts"],
            lambda text, i: F.array(piece(F.when(i == 0, head).otherwise(F.lit(PART)), F.lit(False)), piece(escaped(text), turn["role"] == LEARNED_ROLE)),
        )
        return F.concat(F.flatten(texts), F.array(piece(F.lit(CLOSE), F.lit(False))))

    return F.flatten(F.transform(turns, block))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of every conversation: ``conv_id, pieces``, where pieces are ``text, learned``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns stand by ``turn``, nulls first, then by role and text. Null roles and
    texts count as empty, repeated rows are turns of their own, and rows without
    a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return collected.select("conv_id", pieces(merged(F.col("turns"))).alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: Column) -> Column:
    """What a model learns to say: the flagged texts as they were, end to end."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescaped(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` turns that a formatted text was made of."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, HEAD_END, 1)
        role = unescaped(F.substring(head, F.lit(len(HEAD) + 1), F.length(head)))
        texts = F.split(F.substring(block, F.length(head) + len(HEAD_END) + 1, F.length(block)), PART)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, CLOSE)
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))
