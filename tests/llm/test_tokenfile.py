"""Exact round trips of token blocks and files."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from careops.llm import tokenfile
from careops.llm.tokenfile import LANES, decode_block, decode_segment, encode_segment, read_token_file, write_token_file

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("tokens", [np.array([7]), np.full(5000, 3), np.arange(49000), np.random.default_rng(1).zipf(1.3, 700_000) % 49408])
def test_segments_round_trip(tokens):
    table, blocks = encode_segment(tokens)
    sums = list(map(zlib.crc32, blocks))
    assert (decode_segment(table, blocks, sums) == tokens).all()
    with pytest.raises(ValueError, match="damaged"):
        decode_segment(table, [blocks[0][:-1] + b"\x99\x99", *blocks[1:]], sums)


def test_decoding_can_start_at_a_checkpoint():
    tokens = np.random.default_rng(2).integers(0, 900, 200_000)
    table, blocks = encode_segment(tokens)
    slots = np.repeat(np.arange(len(table.symbols)), table.shares.astype(int))
    skipped = tokenfile.CHECKPOINT_STEPS * LANES
    assert (decode_block(blocks[0], table, slots, checkpoint=1) == tokens[skipped:]).all()


def test_file_holds_all_documents_in_order(spark, tmp_path, monkeypatch):
    rows = [(i * 7 % 400, f"word{i} and the rest " * (i % 9)) for i in range(400)]
    rows += [(500, None), (501, ""), (3, "repeated id"), (3, "repeated id"), (502, "long " * 9000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(4)
    write_token_file(docs, PATH, str(tmp_path / "tokens"))
    found = read_token_file(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    library, start = Tokenizer.from_file(PATH), 0
    by_id = {}
    for i, text in rows:
        by_id.setdefault(i, []).append([*library.encode(text or "", add_special_tokens=False).ids, 2])
    assert [r.doc_id for r in found] == sorted(i for i, _ in rows)
    for r in found:
        by_id[r.doc_id].remove(r.token_ids)
        assert (r.start, r.n_tokens) == (start, len(r.token_ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4"))
        start += r.n_tokens


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenfile.round_trip(docs, PATH).count() == 0
