"""Chat formatting against a plain formatter, and back. All turns are made up for the tests."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from shoptide.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, pieces string"
SCRAPS = ["\\", "0", "1", "4", "#", "###", " user:\n", "</turn>", "</turn>\n", "</part>", "<", "é", "\n", ":", "word ", ""]


def plain(turns):
    def mask(text):
        return text.replace("\\", "\\0").replace("###", "\\1").replace("</part>", "\\2").replace("</turn>", "\\3")

    blocks = groupby(turns, key=lambda t: t[0])
    return "".join(f"### {mask(role).replace(':', chr(92) + '4')}:\n{'</part>'.join(mask(t) for _, t in run)}</turn>\n" for role, run in blocks)


def formatted(spark, rows):
    made = chat.format_conversations(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA))
    text = chat.formatted_text(F.col("pieces"))
    return {r.conv_id: r for r in made.select("conv_id", text.alias("text"), chat.learned_text(F.col("pieces")).alias("learned"), chat.read_turns(text).alias("turns")).collect()}


def test_round_trip(spark):
    draw = random.Random(1)
    turns = {c: [(draw.choice(["user", "assistant", "system", "a:\nb", ""]), "".join(draw.choices(SCRAPS, k=draw.randint(0, 9)))) for _ in range(draw.randint(1, 9))] for c in range(150)}
    rows = [(c, i, *t) for c, ts in turns.items() for i, t in enumerate(ts)]
    draw.shuffle(rows)
    got = formatted(spark, rows)
    for c, ts in turns.items():
        assert [tuple(t) for t in got[c].turns] == ts
        assert got[c].text == plain(ts)
        assert got[c].learned == "".join(text for role, text in ts if role == "assistant")


def test_odd_rows(spark):
    long = "very long </turn> " * 100_000
    rows = [(1, 1, "user", None), (1, None, None, "first"), (1, 1, "user", "b"), (1, 1, "user", "b"), (None, 0, "assistant", long), (None, None, None, None)]
    got = formatted(spark, rows)
    assert [tuple(t) for t in got[1].turns] == [("", "first"), ("user", ""), ("user", "b"), ("user", "b")]
    assert [tuple(t) for t in got[None].turns] == [("", ""), ("assistant", long)] and got[None].learned == long
    assert formatted(spark, []) == {}


def test_many_turns(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"t{i}") for i in range(5000)]
    assert [t.text for t in formatted(spark, rows)[1].turns] == [f"t{i}" for i in range(5000)]
