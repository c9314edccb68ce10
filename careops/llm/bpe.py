"""Byte-pair encoding and decoding of documents: propose tokens greedily, verify, repair.

Merging a word pair by pair is the slow part of byte-pair encoding. Here each
new word is first cut greedily into the longest vocabulary entries. That guess
equals the true encoding exactly when every proposed token is one that merging
can produce and no two neighbours would have merged across their boundary.
Both conditions are table lookups, made for all new words of a batch at once
with numpy; only words that fail them are merged step by step.

Texts are cut at white space first, which no token of the supported
vocabularies crosses, so each distinct word is encoded once per worker and then
looked up. The store of known words is bounded. New words that differ only in
case or punctuation share their pieces, which are encoded once for all of them.

Null and empty texts give no tokens. Rows are independent: repeated rows and
repeated IDs each give their own result, and an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from careops.llm.tables import slices, texts

WORD_END = "</w>"
KNOWN_WORDS = 700_000
# Texts are encoded in groups of about this many characters, so new words are verified together.
GROUP_CHARS = 8_000_000
# Words of more bytes are merged one at a time.
LONG_WORD = 96
# The turn of pairs that no merge joins; later than any rank, with room for a position below it.
NEVER = 1 << 40
POSITION_BITS = 7
# Python's split() also cuts at these four controls, which are ordinary characters to the tokenizer.
_CONTROLS = "\x1c\x1d\x1e\x1f"
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Beyond Latin script (or in controls) the tokenizer's own normalizer and splitter are used.
_OTHER_SCRIPT = re.compile(r"[^\x21-\x7e\xa1-\u024f]")
_ASCII_CONTROL = re.compile(r"[\x00-\x09\x0b-\x20\x7f]")


def split_words(text: str) -> list[str]:
    """``text`` cut at Unicode white space; the information separators 1C-1F are not white space."""
    if any(control in text for control in _CONTROLS):
        return [word for word in _SPACES.split(text) if word]
    return text.split()


def split_texts(group: list[str]) -> pa.ListArray:
    """The words of each text as ``split_words`` gives them, and an empty word where white space begins or ends a text."""
    if any(control in text for text in group for control in _CONTROLS):
        return pa.array(map(split_words, group), pa.list_(pa.string()))
    return pc.utf8_split_whitespace(pa.array(group, pa.string()))


class LookupTable:
    """Whole numbers by key, looked up for whole arrays at once: hashed, with the next free slot on a collision.

    A slot holds key and value in one number, so a lookup reads memory once. Together they need at most 63 bits.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = max(int(4 * len(keys)).bit_length(), 4)
        self._shift, self._last, self._missing = np.uint64(64 - bits), (1 << bits) - 1, missing
        self._value_bits = int(values.max(initial=0)).bit_length()
        self._held = np.full(1 << bits, -1, np.int64)
        slots, entries = self._slots(keys), keys << self._value_bits | values
        while len(entries):
            free = np.flatnonzero(self._held[slots] < 0)
            # Of several keys for one slot, the first gets it.
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self._held[slots[placed]] = entries[placed]
            entries, slots = np.delete(entries, placed), np.delete(slots, placed)
            slots = (slots + 1) & self._last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        held = self._held[slots]
        differs = held >> self._value_bits != keys
        found = np.where(differs, self._missing, held & ((1 << self._value_bits) - 1))
        other = np.flatnonzero(differs & (held >= 0))
        slots, keys = slots[other], keys[other]
        while other.size:
            slots = (slots + 1) & self._last
            held = self._held[slots]
            same = held >> self._value_bits == keys
            found[other[same]] = held[same] & ((1 << self._value_bits) - 1)
            going = ~same & (held >= 0)
            other, slots, keys = other[going], slots[going], keys[going]
        return found


def _runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[start: start + count]`` of every start and count, one after another."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


class SpeculativeBpe:
    """A word-based byte-pair encoder read from a tokenizer file.

    The file's normalizer and word splitter are kept; the merging is done here.
    ``encode_texts`` gives the same IDs as the tokenizers library without added
    start and end tokens.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} is not a byte-pair vocabulary with word ends")
        self._library = Tokenizer.from_file(path)
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocab: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        size = max([*vocab.values(), *special.values()]) + 1
        self.token_text = [""] * size
        for text, token in [*vocab.items(), *special.items()]:
            self.token_text[token] = text

        # The vocabulary writes bytes as printable characters: themselves, or the n-th spare one from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        spare = [b for b in range(256) if b not in printable]
        symbols = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(spare)}
        self._byte_of = {ord(c): b for c, b in symbols.items()}
        self._inner, self._final = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for character, byte in symbols.items():
            self._inner[byte], self._final[byte] = vocab[character], vocab[character + WORD_END]

        # Of each token: the merge that makes it (-1: a single symbol) and its two parts.
        self._made = np.full(size, -1, np.int64)
        self._left, self._right = np.arange(size), np.arange(size)
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = vocab[first], vocab[second], vocab[first + second]
            self._merges[left, right] = rank, token
            self._made[token], self._left[token], self._right[token] = rank, left, right
        # ``size`` stands for no token, so that a missing neighbour never merges.
        self._no_token = size
        keys = np.array([left * (size + 1) + right for left, right in self._merges], np.int64)
        self._ranks = LookupTable(keys, np.array([rank for rank, _ in self._merges.values()], np.int64), NEVER)
        self._merged = np.zeros(len(spec["model"]["merges"]), np.int64)
        self._merged[[rank for rank, _ in self._merges.values()]] = [token for _, token in self._merges.values()]
        self._producible = self._find_producible()
        self._build_trie(vocab)
        self._known_words = known_words
        self.forget()

    # -- tables ---------------------------------------------------------------------------------

    def _find_producible(self) -> np.ndarray:
        """Whether merging a token's own symbols ends in that token."""
        good = np.ones(len(self._made), bool)
        merged = self._merged
        apart = self._stay_apart(self._left[merged], self._right[merged], self._made[merged])
        for token, ok in zip(merged.tolist(), apart.tolist()):
            good[token] = ok and good[self._left[token]] and good[self._right[token]]
        return good

    def _build_trie(self, vocab: dict[str, int]) -> None:
        """Prefix tree of the vocabulary as edges (node * 256 + byte -> node); no edge leads to node 0."""
        edges: dict[int, int] = {}
        inner, final = [-1], [-1]
        for text, token in vocab.items():
            ends = text.endswith(WORD_END) and text != WORD_END
            node = 0
            for character in text.removesuffix(WORD_END) if ends else text:
                key = node * 256 + self._byte_of[ord(character)]
                node = edges.get(key, 0)
                if not node:
                    node = edges[key] = len(inner)
                    inner.append(-1)
                    final.append(-1)
            (final if ends else inner)[node] = token
        self._edges = LookupTable(np.fromiter(edges, np.int64), np.fromiter(edges.values(), np.int64), 0)
        self._token_inside, self._token_at_end = np.array(inner), np.array(final)

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge that joins each pair, or NEVER."""
        return self._ranks[left * (self._no_token + 1) + right]

    # -- propose, verify, repair ----------------------------------------------------------------

    def _stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the boundary between neighbours ``left`` and ``right``.

        Goes back in time from the two finished tokens: at each moment one piece
        touches the boundary from either side, and a merge of the two would have
        happened if its turn came before either piece was absorbed by its own
        side. Equal turns go to the pair further left. ``before`` limits the
        check to merges earlier than that rank.
        """
        result = np.ones(len(left), bool)
        live = np.arange(len(left))
        x, y = left, right
        x_gone = np.full(len(left), NEVER) if before is None else before
        y_gone = x_gone
        while live.size:
            rank = self._merge_ranks(x, y)
            crossed = (rank < x_gone) & (rank <= y_gone)
            result[live[crossed]] = False
            x_made, y_made = self._made[x], self._made[y]
            undo_right = y_made >= x_made
            going = ~crossed & (np.maximum(x_made, y_made) >= 0)
            x_gone = np.where(undo_right, x_gone, x_made)[going]
            y_gone = np.where(undo_right, y_made, y_gone)[going]
            x, y = np.where(undo_right, x, self._right[x])[going], np.where(undo_right, self._left[y], y)[going]
            live = live[going]
        return result

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Greedy longest match of many words at once.

        ``data`` holds the words' bytes. Returns an array as long as ``data``
        with each proposed token at the position where it starts, else -1.
        """
        proposed = np.full(len(data), -1, np.int64)
        start, at, end = starts.copy(), starts.copy(), ends.copy()
        node, best, best_end = np.zeros(len(at), np.int64), np.full(len(at), -1), starts.copy()
        while at.size:
            # No word is at its end here: words move on to their next token, or leave, below.
            node = self._edges[node * 256 + data[at]]
            found = node > 0
            at = at + found
            token = np.where(found, np.where(at == end, self._token_at_end[node], self._token_inside[node]), -1)
            better = token >= 0
            best, best_end = np.where(better, token, best), np.where(better, at, best_end)
            stop = ~found | (at == end)
            proposed[start[stop]] = best[stop]
            start, at, node = np.where(stop, best_end, start), np.where(stop, best_end, at), np.where(stop, 0, node)
            going = start < end
            start, at, end, node, best, best_end = (v[going] for v in (start, at, end, node, best, best_end))
        return proposed

    def _merge_columns(self, tokens: np.ndarray) -> np.ndarray:
        """Exact merging of many words: each column holds a word's symbols, then no tokens.

        Each round joins every word's first pair in turn. The joined token stays
        at the left part's place, and the right part's place is left without one.
        """
        width, words = tokens.shape
        places = np.arange(width + 1)[:, None]
        # The row below all words stands for missing neighbours.
        tokens = np.vstack([tokens, np.full(words, self._no_token)])
        after, before = np.repeat(np.minimum(places + 1, width), words, 1), np.repeat(places - 1, words, 1)
        before[0] = width
        # Turns hold rank and place, so the least is the earliest merge furthest left.
        ranks = self._merge_ranks(tokens.ravel(), np.roll(tokens, -1, 0).ravel()).reshape(tokens.shape)
        turns = (ranks << POSITION_BITS) + places
        turns[width] = NEVER << POSITION_BITS
        word = np.arange(words)
        while True:
            turn = turns.min(axis=0)
            going = turn < NEVER << POSITION_BITS
            if not going.all():
                turns, turn, word = turns[:, going], turn[going], word[going]
            if not word.size:
                return tokens[:width]
            at, column = turn & ((1 << POSITION_BITS) - 1), np.arange(len(word))
            gone, previous = after[at, word], before[at, word]
            following = after[gone, word]
            joined = self._merged[turn >> POSITION_BITS]
            tokens[at, word], tokens[gone, word] = joined, self._no_token
            after[at, word], before[following, word] = following, at
            turns[gone, column] = NEVER << POSITION_BITS
            turns[at, column] = (self._merge_ranks(joined, tokens[following, word]) << POSITION_BITS) + at
            turns[previous, column] = (self._merge_ranks(tokens[previous, word], joined) << POSITION_BITS) + previous

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding of one word of any length."""
        symbols = [*self._inner[list(word[:-1])].tolist(), int(self._final[word[-1]])]
        count, merges = len(symbols), self._merges
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        waiting = [(*merges[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        waiting = [(rank, i, left, right, token) for rank, token, i, left, right in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, i, left, right, token = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] != left or j >= count or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = token, -1, after[j]
            if after[i] < count:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < count and (found := merges.get((symbols[a], symbols[b]))):
                    heapq.heappush(waiting, (found[0], a, symbols[a], symbols[b], found[1]))
        return [s for s in symbols if s >= 0]

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of the words at ``data[starts:ends]``, each at a position inside its word in order; -1 elsewhere."""
        lengths = ends - starts
        short = lengths <= LONG_WORD
        result = self.propose(data, starts[short], ends[short])
        where = np.flatnonzero(result >= 0)
        tokens = result[where]
        owner = np.searchsorted(starts, where, side="right") - 1
        failed = np.zeros(len(starts), bool)
        failed[owner[~self._producible[tokens]]] = True
        inside = owner[1:] == owner[:-1]
        failed[owner[1:][inside][~self._stay_apart(tokens[:-1][inside], tokens[1:][inside])]] = True
        wrong = np.flatnonzero(failed)
        wrong = wrong[np.argsort(lengths[wrong], kind="stable")]
        # Words of similar length share a block, so columns need little padding.
        for block in np.array_split(wrong, len(wrong) // 4096 + 1):
            if not block.size:
                continue
            places = np.arange(lengths[block].max())[:, None]
            at = starts[block] + places
            filled = places < lengths[block]
            symbols = np.where(filled, self._inner[data[np.minimum(at, len(data) - 1)]], self._no_token)
            symbols[lengths[block] - 1, np.arange(len(block))] = self._final[data[ends[block] - 1]]
            merged = self._merge_columns(symbols)[filled]
            result[at[filled]] = np.where(merged == self._no_token, -1, merged)
        for i in np.flatnonzero(~short).tolist():
            merged = self.merge(data[starts[i]: ends[i]].tobytes())
            result[starts[i]: starts[i] + len(merged)] = merged
        return result

    # -- words and texts ------------------------------------------------------------------------

    def forget(self) -> None:
        """Drop all known words; they are encoded anew when they come again."""
        # Looking up a new word gives it the next number.
        self._index: dict[str, int] = defaultdict(count().__next__)
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._tokens = np.zeros(0, np.int32)

    def _cut(self, words: list[str]) -> bytes:
        """The words, each as its pieces and a newline, with a space after every one of them."""
        return self._pattern.sub(r"\g<0> ", "\n ".join(words).lower() + "\n ").encode()

    def _cut_other(self, word: str) -> bytes:
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(word))
        return b"".join(bytes(map(self._byte_of.__getitem__, map(ord, piece))) + b" " for piece, _ in pieces) + b"\n "

    def _encode_cut(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of words cut by ``_cut``, and their number in each word. Words share many pieces; each is encoded once."""
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20) + 1
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).dictionary_encode()
        data = np.frombuffer(b"".join(pieces.dictionary.to_numpy(zero_copy_only=False)), np.uint8)
        ends = np.flatnonzero(data == 0x20)
        starts = np.concatenate([[0], ends[:-1] + 1])
        found = self.encode_pieces(data, starts, ends)
        at = np.flatnonzero(found >= 0)
        first = np.searchsorted(at, starts)
        newline = data[starts] == 0x0A
        counts = np.where(newline, 0, np.searchsorted(at, ends) - first)
        order = pieces.indices.to_numpy()
        upto = np.cumsum(counts[order])[newline[order]]
        return _runs(found[at], first[order], counts[order]), np.diff(upto, prepend=0)

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``, which have just been given the numbers after those of all known ones."""
        joined = "\n".join(words)
        special = [i for i, w in enumerate(words) if "<" in w and self._special.search(w)] if "<" in joined else []
        if "" in words:
            special.append(words.index(""))
        rare_ascii = bool(_ASCII_CONTROL.search(joined))
        other = [i for i, w in enumerate(words) if (rare_ascii or not w.isascii()) and _OTHER_SCRIPT.search(w)]
        apart = {*special, *other}
        plain = [i for i in range(len(words)) if i not in apart] if apart else range(len(words))
        other = sorted(apart.difference(special))
        text = self._cut([words[i] for i in plain]) if plain else b""
        text += b"".join(self._cut_other(words[i]) for i in other)
        tokens, counts = self._encode_cut(text) if text else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        tokens = [tokens]
        for i in special:
            ids = self._library.encode(words[i], add_special_tokens=False).ids
            tokens.append(np.array(ids, np.int64))
            counts = np.append(counts, len(ids))
        order = np.array([*plain, *other, *special], np.int64)
        own_starts, own_counts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        own_starts[order], own_counts[order] = len(self._tokens) + np.cumsum(counts) - counts, counts
        self._tokens = np.concatenate([self._tokens, *tokens]).astype(np.int32)
        self._starts = np.concatenate([self._starts, own_starts])
        self._counts = np.concatenate([self._counts, own_counts])

    def learn_group(self, group: pa.ListArray) -> list[np.ndarray]:
        """Number the words of each text; all words not known yet are encoded together."""
        if len(self._index) > self._known_words:
            self.forget()
        # Most words come often, so only the distinct ones become Python strings.
        coded = group.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self._index.__getitem__, distinct), np.int64, len(distinct))
        if len(self._index) > len(self._starts):
            self._learn(distinct[numbers >= len(self._starts)].tolist())
        return np.split(numbers[coded.indices.to_numpy()], group.offsets.to_numpy()[1:-1])

    def word_counts(self, numbers: np.ndarray) -> np.ndarray:
        """Tokens of each word, given the numbers that ``learn_group`` returned last."""
        return self._counts[numbers]

    def word_offsets(self, word: str) -> list[int]:
        """Where in ``word`` each of its tokens starts."""
        return [start for start, _ in self._library.encode(word, add_special_tokens=False).offsets]

    def _encode_group(self, group: list[str]) -> Iterator[np.ndarray]:
        for index in self.learn_group(split_texts(group)):
            yield _runs(self._tokens, self._starts[index], self._counts[index])

    def encode_texts(self, batch: Iterable[str]) -> Iterator[np.ndarray]:
        """Token IDs of each text, in order."""
        group, chars = [], 0
        for text in batch:
            group.append(text)
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        if group:
            yield from self._encode_group(group)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' own texts joined by one space, special tokens included."""
        return " ".join(map(self.token_text.__getitem__, ids))


@lru_cache(maxsize=2)
def load_bpe(path: str) -> SpeculativeBpe:
    """One encoder per worker process and vocabulary file."""
    return SpeculativeBpe(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and token_ids (array of int) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer_file)
        for batch in slices(batches):
            ids = pa.array(bpe.encode_texts(texts(batch.column("text"))), pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), ids], ["doc_id", "token_ids"])
        # The worker may serve other stages next, which need the memory.
        bpe.forget()
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and text of every row of token IDs; null IDs give the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer_file)
        for batch in batches:
            decoded = [bpe.decode(ids or ()) for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(decoded, pa.string())], ["doc_id", "text"])
    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, text string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document in one pass and keep only counts and digests.

    ids_sha256 is of the decimal IDs joined by one space, decoded_sha256 of the
    decoded text in UTF-8. Comparing two runs, versions or vocabularies needs
    no more than these.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer_file)
        decimal = list(map(str, range(len(bpe.token_text))))
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for ids in bpe.encode_texts(texts(batch.column("text"))):
                ids = ids.tolist()
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()),
                                   pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
