"""Rule counts against plain Python, cutoffs against their guarantee."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import junk, prose

from shoptide.llm import rules
from shoptide.llm.textblocks import text_blocks


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines), len(re.findall("[A-Z]", text))]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aAé \n\r#漢|", max_size=40), min_size=1, max_size=6))
def test_counts_match_plain_python(texts):
    got = []
    for block in text_blocks(pa.array(texts), max_bytes=60):
        counts = rules.text_counts(block)
        got += [[int(counts[c][i]) for c in rules.COUNTS] for i in range(len(block))]
    assert got == [plain_counts(t) for t in texts]


def test_exact_binomial_tail():
    assert abs(rules.at_most(0, 10, 0.1) - 0.9**10) < 1e-12
    assert abs(rules.at_most(1, 3, 0.5) - 0.5) < 1e-12
    assert rules.at_most(5, 5, 0.2) == 1.0 and rules.at_most(0, 0, 0.2) == 1.0


def test_cutoff_stops_at_the_first_failed_test():
    grid = [3.0, 2.0, 1.0]
    assert rules.certified_cutoff(grid, [0, 0, 300], [5, 50, 90], 1000, 100, 0.02, 0.01) == 2.0
    assert rules.certified_cutoff(grid, [0, 300, 0], [0, 50, 90], 1000, 100, 0.02, 0.01) is None
    assert rules.certified_cutoff(grid, [0, 0, 0], [5, 50, 90], 20, 100, 0.02, 0.01) is None  # too few labels


def test_verdicts(spark, scratch_dir):
    draw = random.Random(2)
    docs = [(i, (junk if i % 4 == 0 else prose)(draw), "xa", 1) for i in range(1600)]
    labels = [(i, int(i % 4 != 0)) for i in range(1500)] + [(None, 1), (3000, None), (5, None)]
    odd = [(2000, None, "xa", None), (2001, "", None, None), (2002, prose(draw, words=500), None, None), (2003, prose(draw), "new", None)]
    spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, n_words int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = {r.doc_id: r for r in rules.rule_verdicts(spark, scratch_dir).collect()}
    assert len(got) == 1604
    new = range(1500, 1600)
    assert all(got[i].kept for i in new if i % 4) and not any(got[i].kept for i in new if i % 4 == 0)
    assert got[2000].base_failed and got[2001].base_failed and got[2002].kept and got[2003].kept


def test_empty_tables(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert rules.rule_verdicts(spark, scratch_dir).count() == 0
