"""Encoding equals the tokenizers library on ordinary, odd and random texts."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from careops.llm.bpe import SpeculativeBpe, decode_documents, encode_documents, encoding_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n\t", "it's I'LL we've 's s's", "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|endoftext|",
       "a\x1cb\x1f c\x85d\xa0e", "the" * 3000, "a" * 5000, "1234 5.6 !?!? ...", "é ́x ΣΣ İ",
       "中文 한글 한 \U0001f600\U0001f600 ﬁ ½", "word " * 2000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def bpe():
    return SpeculativeBpe(PATH, known_words=3000)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_random_words_equal_the_library(library, bpe):
    rnd = random.Random(5)
    letters = "aeiounrstlhdm" * 4 + "'éßİσ́!.,<|>09 \n"
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 400))) for _ in range(600)]
    assert [ids.tolist() for ids in bpe.encode_texts(texts)] == [expected(library, t) for t in texts]


def test_pieces_that_words_share_are_encoded_once(library, monkeypatch):
    bpe, encoded = SpeculativeBpe(PATH), []
    encode_pieces = bpe.encode_pieces

    def watched(data, starts, ends):
        encoded.extend(data[a:b].tobytes() for a, b in zip(starts, ends))
        return encode_pieces(data, starts, ends)
    monkeypatch.setattr(bpe, "encode_pieces", watched)
    texts = [" Meadow, meadow. (Meadow)\n", "", "meadow! <|endoftext|> MEADOW,meadow  ", " \n", "pr\u00e9 \u4e2d\u6587, Pr\u00e9."]
    assert [ids.tolist() for ids in bpe.encode_texts(texts)] == [expected(library, t) for t in texts]
    assert b"meadow" in encoded and len(encoded) == len(set(encoded))


def test_greedy_proposal_is_repaired(library, bpe):
    """Many of these words have a longest-match cut that merging does not produce."""
    import numpy as np

    words = ["".join(p) for p in zip(*[iter(random.Random(1).choices("thanerisoundly", k=8 * 2000))] * 8)]
    data = np.frombuffer(" ".join(words).encode() + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    proposed = bpe.propose(data, starts, ends)
    found = bpe.encode_pieces(data, starts, ends)
    wrong = 0
    for word, a, b in zip(words, starts, ends):
        tokens = [t for t in found[a:b] if t >= 0]
        assert tokens == expected(library, word) == bpe.merge(word.encode())
        wrong += [t for t in proposed[a:b] if t >= 0] != tokens
    assert wrong > 100


def test_documents_with_odd_rows(spark, library):
    rows = [(i, text, "clash") for i, text in enumerate(ODD)] + [(3, ODD[3], None), (None, "null id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    encoded = encode_documents(docs, PATH)
    by_id = sorted((r.doc_id if r.doc_id is not None else -1, r.token_ids) for r in encoded.collect())
    assert by_id == sorted((-1 if i is None else i, expected(library, t)) for i, t, _ in rows)
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, PATH).collect()}
    digests = {r.doc_id: r for r in encoding_digests(docs, PATH).collect()}
    for i, text, _ in rows:
        ids = expected(library, text)
        plain = library.decode(ids, skip_special_tokens=False)
        assert decoded[i] == plain
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, PATH).count() == encoding_digests(docs, PATH).count() == 0
