"""Toxicity scores from a small grammar of weighted clause patterns.

A lexicon turns each word of a clause into a symbol (insult, threat, target,
negation, report, ...). Four finite-state transducers then rewrite the symbols:
one marks what a negation denies, one what is only reported speech, one what is
aimed at somebody, one what is announced as an act. They are composed into a
single transducer, so a clause is read once. The strongest pattern of each clause
counts, not the single word: "you are an idiot" is aimed, "he is not an idiot" is
denied, 'they called him an "idiot"' is reported.

Insults the lexicon lacks, as in other languages, are learned from labelled
documents: word stems that toxic documents share and clean ones lack. The
patterns' weights start from fixed values and are fitted to the same documents.

Every text is read whole. A text without any matched clause, null and empty ones
included, gets the lowest score. Repeated rows each get their own score; several
labels of one document count as toxic if any is. Without labels the starting
weights are used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.tables import per_text, store

LEXICON = {
    "insult": "idiot idiots moron morons imbecile stupid dumb dumbass clown clowns loser losers scum trash garbage "
              "pathetic worthless disgusting vermin filth filthy pig pigs bastard bastards bitch bitches asshole "
              "assholes retard retarded scumbag creep freak ugly coward crap shit shitty "
              "idiota imbécil estúpido estúpida connard salaud idiote crétin arschloch dummkopf abschaum",
    "threat": "kill murder hurt destroy strangle stab shoot burn beat crush hang",
    "target": "you your you're yourself u ur he she they them him her his these those people tu vous du ihr tú",
    "will": "will gonna i'll we'll going must should deserve deserves",
    "negation": "not isn't aren't wasn't weren't never nobody no-one don't doesn't didn't can't nicht kein jamais nunca",
    "report": "said says wrote writes called calls claimed quoted reported alleged according accused quote",
}
SYMBOL_OF = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}
# Features of a document: clauses whose strongest pattern is this, with the starting weight of each.
PATTERNS = {"aimed": 4.5, "act": 4.5, "insult": 4.0, "reported": 1.0, "denied": 0.5, "threat": 0.5}
BIAS = -3.0
MAX_TRAINING_ROWS = 20_000

STEM_LENGTHS = range(4, 9)
MAX_CANDIDATE_STEMS = 20_000
# A stem must explain at least this many toxic documents that nothing else explains.
MIN_STEM_SUPPORT = 4

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;\n]+(?=\s|$)")
_TOKEN = re.compile(r"[\w'’-]+|[\"“”«»]")

State = int
Step = Callable[[State, str], tuple[State, str]]


def _deny(state: State, symbol: str) -> tuple[State, str]:
    """An insult or threat within three words after a negation is denied."""
    if symbol == "negation":
        return 3, symbol
    hit = state > 0 and symbol in ("insult", "threat")
    return max(state - 1, 0), "denied" if hit else symbol


def _report(state: State, symbol: str) -> tuple[State, str]:
    """After a verb of speech, an opening quotation mark makes the rest of the quotation reported."""
    if symbol == "report":
        return max(state, 1), symbol
    if symbol == "quote":
        return (2 if state == 1 else min(state, 1)), symbol
    return state, "reported" if state == 2 and symbol in ("insult", "threat", "denied") else symbol


def _aim(state: State, symbol: str) -> tuple[State, str]:
    """An insult after somebody it can be aimed at."""
    if symbol == "target":
        return 1, symbol
    return state, "aimed" if state and symbol == "insult" else symbol


def _announce(state: State, symbol: str) -> tuple[State, str]:
    """A threat is an act once it is announced and then has a target: "will hurt you"."""
    if symbol == "will":
        return 1, symbol
    if symbol == "threat":
        return (2 if state else 0), symbol
    return (0, "act") if state == 2 and symbol == "target" else (state if symbol != "other" else min(state, 1), symbol)


def compose(*steps: Step) -> dict[tuple[int, str], tuple[int, str]]:
    """One transition table that feeds each transducer's output to the next; state 0 is the start."""
    numbers, table = {(0,) * len(steps): 0}, {}
    waiting = list(numbers)
    while waiting:
        states = waiting.pop()
        for symbol in (*LEXICON, "quote", "other"):
            new, output = [], symbol
            for step, state in zip(steps, states):
                state, output = step(state, output)
                new.append(state)
            if (target := tuple(new)) not in numbers:
                numbers[target] = len(numbers)
                waiting.append(target)
            table[numbers[states], symbol] = numbers[target], output
    return table


GRAMMAR = compose(_deny, _report, _aim, _announce)
_STRENGTH = {pattern: i for i, pattern in enumerate(PATTERNS)}


class ClauseReader:
    """Finds the grammar's patterns in texts; ``stems`` are word beginnings that count as insults."""

    def __init__(self, stems: Sequence[str] = ()):
        self._stems = tuple(stems)
        words = [w for s in ("insult", "threat") for w in LEXICON[s].split()]
        ends = "|".join([*(rf"{re.escape(w)}(?!\w)" for w in words), *map(re.escape, stems)])
        self._trigger = re.compile(rf"(?<!\w)(?:{ends})", re.I)

    def _symbol(self, token: str) -> str:
        if token in "\"“”«»":
            return "quote"
        return SYMBOL_OF.get(token) or ("insult" if self._stems and token.startswith(self._stems) else "other")

    def pattern(self, clause: str) -> str | None:
        """The strongest pattern that the grammar finds in one clause."""
        state, found = 0, []
        for token in _TOKEN.findall(clause.lower()):
            state, output = GRAMMAR[state, self._symbol(token)]
            if output in _STRENGTH:
                found.append(output)
        return min(found, key=_STRENGTH.__getitem__, default=None)

    def counts(self, text: str) -> tuple[int, ...]:
        """Clauses per pattern. Only clauses holding an insult or threat can match, so only those are read."""
        counts = dict.fromkeys(PATTERNS, 0)
        hits = [m.start() for m in self._trigger.finditer(text)]
        upto = at = 0
        for end in (*(m.end() for m in _CLAUSE_END.finditer(text)), len(text)) if hits else ():
            if at < len(hits) and hits[at] < end:
                if pattern := self.pattern(text[upto:end]):
                    counts[pattern] += 1
                while at < len(hits) and hits[at] < end:
                    at += 1
            upto = end
        return tuple(counts.values())


def stems_of(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {word[:n] for word in words for n in STEM_LENGTHS if n <= len(word)}


def choose_stems(clean: dict[str, int], toxic: Sequence[set[str]]) -> list[str]:
    """Stems that together explain the toxic documents, given in how many clean ones each occurs."""
    where: dict[str, set[int]] = {}
    for i, stems in enumerate(toxic):
        for stem in stems:
            where.setdefault(stem, set()).add(i)
    # Almost no clean document may hold a stem; labels have some errors.
    good = {s: docs for s, docs in where.items() if len(docs) >= MIN_STEM_SUPPORT and 20 * clean.get(s, 0) <= len(docs)}
    chosen: list[str] = []
    open_docs = set(range(len(toxic)))
    while good:
        stem = max(good, key=lambda s: (len(good[s] & open_docs), len(s), s))
        if len(good[stem] & open_docs) < MIN_STEM_SUPPORT:
            break
        open_docs -= good[stem]
        own = good[stem]
        # Other insults of the same documents, none of them a longer or shorter form of one chosen before.
        friends = sorted((s for s, docs in good.items() if s not in clean and len(docs) >= 5 * MIN_STEM_SUPPORT
                          and 4 * len(docs & own) >= len(own)), key=lambda s: (-len(good[s]), -len(s), s))
        for s in (stem, *friends):
            if not any(s.startswith(c) or c.startswith(s) for c in chosen):
                chosen.append(s)
        good = {s: docs for s, docs in good.items() if s not in chosen}
    return sorted(chosen)


def learn_stems(sample: DataFrame) -> list[str]:
    """Insult stems from a bounded sample with doc_id, text and toxic.

    Only toxic documents that the lexicon does not explain suggest stems; the
    driver receives at most ``MAX_CANDIDATE_STEMS`` of them with their counts.
    """
    reader = ClauseReader()
    unexplained = per_text(sample.where("toxic = 1"), lambda text: ([] if any(reader.counts(text)) else
                                                                    sorted(stems_of(text)),), "stems array<string>")
    common = (unexplained.select(F.explode("stems").alias("stem")).groupBy("stem").count()
              .where(F.col("count") >= MIN_STEM_SUPPORT).orderBy(F.desc("count"), "stem").limit(MAX_CANDIDATE_STEMS))
    candidates = frozenset(row["stem"] for row in common.collect())
    if not candidates:
        return []
    found = per_text(sample, lambda text: (sorted(candidates & stems_of(text)), any(reader.counts(text))),
                     "stems array<string>, explained boolean", ["toxic"])
    clean = (found.where("toxic = 0").select(F.explode("stems").alias("stem")).groupBy("stem").count())
    clean_counts = {row["stem"]: row["count"] for row in clean.collect()}
    rare = frozenset(s for s in candidates if clean_counts.get(s, 0) <= 100)
    toxic = [rare.intersection(row["stems"]) for row in found.where("toxic = 1 and not explained").select("stems").collect()]
    return choose_stems(clean_counts, toxic)


def fit_weights(rows: Sequence[tuple[tuple[int, ...], int, int]], trust: float = 2.0) -> np.ndarray:
    """Logistic weights (bias first) for log clause counts, pulled towards the starting weights by ``trust``.

    Each row is a document's clause counts, its label, and how many documents are like it.
    """
    start = np.array([BIAS, *PATTERNS.values()])
    if not rows:
        return start
    rows = sorted(rows)
    x = np.column_stack([np.ones(len(rows)), np.log2(1 + np.array([counts for counts, _, _ in rows], float))])
    y, n = np.array([row[1:] for row in rows], float).T
    weights = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + trust * (weights - start)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + trust * np.eye(len(start))
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5,
                    max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Toxicity score of every document.

    One of ``folds`` parts of the documents, chosen by a checksum of doc_id, is
    held out: its labels are never read. Of the other labelled documents at most
    ``max_training_rows`` fit the weights; labels serve no other purpose.
    """
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    sample = (labels.where(part != 0).where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows))
    sample = store(sample, "toxicity-labels")
    labelled = store(docs.select("doc_id", "text").join(sample, "doc_id").dropDuplicates(["text", "toxic"]), "toxicity-sample")
    reader = ClauseReader(learn_stems(labelled))
    columns = ", ".join(f"{p} int" for p in PATTERNS)
    training = per_text(labelled, reader.counts, columns, ["toxic"]).groupBy("toxic", *PATTERNS).count().collect()
    bias, *weights = fit_weights([(tuple(r[p] for p in PATTERNS), r["toxic"], r["count"]) for r in training]).tolist()
    total = sum((F.log2(1 + F.col(p)) * w for p, w in zip(PATTERNS, weights)), F.lit(bias))
    score = 1 / (1 + F.exp(-total))
    return per_text(docs, reader.counts, columns).select(
        "doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"), *PATTERNS)
