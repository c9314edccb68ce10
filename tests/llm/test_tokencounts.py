"""Section counts against the tokenizers library's own token offsets."""

import os
import re

import pytest
from tokenizers import Tokenizer

from careops.llm.plans import count_section_tokens
from careops.llm.tokencounts import count_by_section

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "\n\n", "one line", "Two lines\nof unequal length, really\n", "crossing-words|inside|longerwordshere it's", "é\nÀ 12 34|5"]


@pytest.mark.parametrize("boundary", ["\n", r"\||o"])
def test_counts_follow_the_first_character(spark, boundary):
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 0)], "doc_id long, text string, n_tokens int")
    found = count_by_section(docs, PATH, boundary).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = TEXTS[row.doc_id] or ""
        starts = sorted({0, *(m.end() for m in re.finditer(boundary, text))})
        expected = [0] * len(starts)
        for start, _ in library.encode(text, add_special_tokens=False).offsets:
            expected[sum(s <= start for s in starts) - 1] += 1
        assert (row.section_starts, row.section_tokens, row.n_tokens) == (starts, expected, sum(expected))
    assert count_by_section(docs.limit(0), PATH).count() == 0


def test_sentences_can_end_inside_a_token(spark, tmp_path):
    text = 'He said "stop." Then... nothing?!\nThe end'
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = count_section_tokens(spark, str(tmp_path)).first()
    offsets = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).offsets
    assert any(start < section < end for section in row.section_starts for start, end in offsets)
    ends = [*row.section_starts[1:], len(text) + 1]
    assert row.section_tokens == [sum(a <= start < b for start, _ in offsets) for a, b in zip(row.section_starts, ends)]
