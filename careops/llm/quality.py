"""Quality rules for documents, judged with the record of the host they come from.

Two rules hold everywhere: a document with too few words, or one that mostly
repeats its own phrases, goes. The other rules (symbols among the words,
repeated lines) also hit tables, code and verse. They are enforced only on hosts
where they catch a habit: failures are counted per host, each host's rate is
shrunk towards all hosts by a beta prior fitted to the hosts' rates, and where
the shrunk rate reaches ``enforce_from`` a failing document goes.

Null and empty texts have no words and fail. Documents without a source count as
one host. Rows are independent, repeated rows included; an empty table gives an
empty result.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.llm.tables import per_text, store

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"
HOST_RULES = ("fails_symbols", "fails_lines")
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, fails_symbols boolean, fails_lines boolean")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs at least twice."""
    if len(words) <= window:
        return 0
    codes: dict[bytes, int] = {}
    code = np.fromiter(map(codes.setdefault, words, count()), np.int64, len(words))
    # Number the windows: extend by one word at a time, renumbering before 64 bits run out.
    keys, bound = code, len(words)
    for k in range(1, window):
        if bound > 2**62 // len(words):
            keys, bound = np.unique(keys, return_inverse=True)[1], len(words)
        keys, bound = keys[:-1] * len(words) + code[k:], bound * len(words)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys) + 1, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str) -> tuple:
    """The values named in ``MEASURES`` for one text."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    n_words = len(words)
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    return (n_words, len(text) - sum(map(text.count, SPACES)), symbols, dup_lines, repeats,
            n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words,
            10 * symbols > 3 * n_words, len(lines) >= 4 and 2 * dup_lines > len(lines))


def host_verdicts(measured: DataFrame, enforce_from: float = 0.01) -> DataFrame:
    """Per source: its documents, each host rule's shrunk failure rate, and whether the rule is enforced.

    ``measured`` holds source and the host rules' outcomes. The prior is fitted
    by moments to the hosts' rates, weighted by their documents.
    """
    hosts = store(measured.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"),
        *(F.count_if(F.col(rule)).alias(rule) for rule in HOST_RULES)), "host-failures")
    total = F.sum("n_docs")
    moments = hosts.agg(*(expression.alias(f"{rule}_{what}") for rule in HOST_RULES for what, expression in (
        ("mean", F.sum(rule) / total), ("square", F.sum(F.col(rule) * F.col(rule) / F.col("n_docs")) / total)))).first()
    columns = []
    for rule in HOST_RULES:
        mean = moments[f"{rule}_mean"] or 0.0
        variance = max((moments[f"{rule}_square"] or 0.0) - mean * mean, 1e-9)
        # Documents' worth of trust in the common rate.
        weight = min(max(mean * (1 - mean) / variance - 1, 1.0), 1e4)
        rate = (F.col(rule) + mean * weight) / (F.col("n_docs") + weight)
        columns += [rate.alias(f"{rule}_rate"), (rate >= enforce_from).alias(f"enforce_{rule}")]
    return store(hosts.select(F.col("source").alias("host"), "n_docs", *columns), "host-verdicts")


def _kept() -> Column:
    failed = F.col("base_failed")
    for rule in HOST_RULES:
        failed = failed | (F.col(rule) & F.col(f"enforce_{rule}"))
    return ~failed


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, rule outcomes and verdict of every document."""
    measured = store(per_text(docs, measure, MEASURES, ["doc_id", "source"]), "quality-measures")
    verdicts = host_verdicts(measured)
    judged = measured.join(verdicts, measured["source"].eqNullSafe(verdicts["host"]), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         _kept().alias("kept"), *HOST_RULES)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    The texts are measured twice, for the hosts' records and for the verdicts,
    so that they need not be shuffled or stored in between.
    """
    verdicts = host_verdicts(per_text(docs, measure, MEASURES, ["source"]))
    # Columns travel under names of their own, so none can clash with the measures.
    own = {f"own_{i}": name for i, name in enumerate(docs.columns)}
    by_name = {name: alias for alias, name in own.items()}
    carried = docs.toDF(*own)
    measured = per_text(carried, measure, MEASURES, list(own), by_name["text"])
    judged = measured.join(verdicts, measured[by_name["source"]].eqNullSafe(verdicts["host"]), "left")
    return judged.where(_kept()).select(*(F.col(alias).alias(name) for alias, name in own.items()))
