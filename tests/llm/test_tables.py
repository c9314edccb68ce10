"""How much Python workers hold while they work on texts, and afterwards."""

import os
import shutil

from careops.llm.bpe import encode_documents, load_bpe
from careops.llm.tables import SLICE_ROWS, per_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_values_of_few_texts_are_held_at_once(spark):
    held = [0]

    class Values(tuple):
        def __del__(self):
            held[0] -= 1

    def count(text):
        held[0] += 1
        return Values([held[0], len(text)])
    docs = spark.range(0, 6 * SLICE_ROWS + 1, 1, 1).selectExpr("id AS doc_id", "repeat('a', int(id % 7)) AS text")
    rows = per_text(docs, count, "held int, length int").collect()
    assert [(r.doc_id, r.length) for r in rows] == [(i, i % 7) for i in range(6 * SLICE_ROWS + 1)]
    assert max(r.held for r in rows) <= 2 * SLICE_ROWS


def test_workers_keep_no_words_after_encoding(spark, tmp_path):
    # Workers have one encoder per file, so a copy's encoder has served no other test.
    path = shutil.copy(PATH, str(tmp_path / "copy.json"))
    docs = spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", "concat('word', id, ' and more') AS text")
    assert encode_documents(docs, path).where("size(token_ids) > 3").count() == 4000

    def known(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.record_batch([pa.array([len(load_bpe(path)._index)], pa.int64())], ["known"])
    assert {r.known for r in spark.range(0, 4, 1, 4).mapInArrow(known, "known bigint").collect()} == {0}
