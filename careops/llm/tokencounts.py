"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections one by one would cost more and give other tokens at their edges.
Here the document is encoded once, and the tokens' character positions are joined to
the sections' intervals. A token that crosses a boundary counts for the section that
holds its first character, so the sections' counts always add up to the document's.

A section starts at the beginning of the text and after each match of ``boundary``
(by default a line break). Null and empty texts have one empty section. Repeated rows
each give their own result, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careops.llm.bpe import SpeculativeBpe, load_bpe, split_words
from careops.llm.tables import texts

# Fewer than the encoder takes at once, since all words of these texts are held as Python strings.
GROUP_CHARS = 4_000_000


def word_starts(text: str, words: list[str]) -> np.ndarray:
    """Position of each word, given all words of ``text`` in order."""
    starts, at = np.empty(len(words), np.int64), 0
    for i, word in enumerate(words):
        at = text.index(word, at)
        starts[i] = at
        at += len(word)
    return starts


def section_counts(bpe: SpeculativeBpe, text: str, words: list[str], tokens: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens per section, given each word's tokens and the sections' sorted starts (the first is 0)."""
    starts = word_starts(text, words)
    first = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, starts + np.fromiter(map(len, words), np.int64, len(words)) - 1, side="right") - 1
    crossing = first != last
    counts = np.bincount(first[~crossing], tokens[~crossing], len(sections)).astype(np.int64)
    for i in np.flatnonzero(crossing).tolist():
        at = starts[i] + np.array(bpe.word_offsets(words[i]), np.int64)
        np.add.at(counts, np.searchsorted(sections, at, side="right") - 1, 1)
    return counts


def count_by_section(docs: DataFrame, tokenizer_file: str, boundary: str = "\n") -> DataFrame:
    """doc_id, n_tokens, and of each section its start (section_starts) and tokens (section_tokens)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, pattern = load_bpe(tokenizer_file), re.compile(boundary)

        def rows(group: list[tuple[int, str]]) -> pa.RecordBatch:
            words = [split_words(text) for _, text in group]
            tokens = map(bpe.word_counts, bpe.learn_group(pa.array(words, pa.list_(pa.string()))))
            starts = [np.unique([0, *(m.end() for m in pattern.finditer(text))]) for _, text in group]
            counts = [section_counts(bpe, text, own, n, at) for (_, text), own, n, at in zip(group, words, tokens, starts)]
            return pa.record_batch([pa.array([i for i, _ in group], pa.int64()), pa.array([int(c.sum()) for c in counts], pa.int64()),
                                    pa.array(starts, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                                   ["doc_id", "n_tokens", "section_starts", "section_tokens"])
        for batch in batches:
            group, chars = [], 0
            for row in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                group.append(row)
                chars += len(row[1])
                if chars >= GROUP_CHARS:
                    yield rows(group)
                    group, chars = [], 0
            if group:
                yield rows(group)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, section_starts array<bigint>, section_tokens array<bigint>")
