"""The secret scan's counts, spans and digests against a scanner that reads one character at a time."""

import hashlib
import random
import string

from careops.llm.secrets import scan_documents

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
VALUE = set(string.ascii_letters + string.digits + "+/_.=-")
UPPER, HEX = set(string.ascii_uppercase + string.digits), set("0123456789abcdef")


def run_end(text, at, allowed):
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def assignment(text, start):
    """End of the assignment at ``start`` and the length of its value, or None."""
    name = next((n for n in NAMES if text[start:start + len(n)].lower() == n and text[start:start + len(n)].isascii()), None)
    if not name:
        return None
    at = start + len(name)
    at += text[at:at + 1] in ("'", '"')
    at = run_end(text, at, " ")
    if text[at:at + 1] not in (":", "="):
        return None
    at = run_end(text, at + 1, " ")
    at += text[at:at + 1] in ("'", '"')
    end = run_end(text, at, VALUE)
    return (end, end - at) if end > at else None


def slow_scan(text):
    spans = []
    for order, kind in enumerate(("assign", "access", "hex")):
        at = 0
        while at < len(text):
            if kind == "assign":
                end, size = assignment(text, at) or (at, 0)
                good = size >= 6
            elif kind == "access":
                end = run_end(text, at + 4, UPPER) if text.startswith("AKIA", at) else at
                end, good = (end, end - at >= 20) if end > at + 4 else (at, False)
            else:
                end = run_end(text, at, HEX)
                good = end - at >= 24
            if good:
                spans.append((at, order, f"{kind}:{at}:{end}"))
            at = max(end, at + 1)
    return [span for _, _, span in sorted(spans)]


def test_digests_equal_a_slow_scan(spark):
    """Random texts from made-up pieces; none holds a real credential."""
    rnd = random.Random(8)
    pieces = [*NAMES, "Token", "PASSWORD", "ſecret", "=", ":", " = ", '": "', "'", '"', " ", "\n", "\t", "\U0001f600", "é", "AKIA",
              "ABCD1234" * 2, "AKIA" + "WXYZ5678" * 2, "0123456789abcdef", "beef", "hunter", "abc", "x+/_.=-"]
    texts = [None, "", *("".join(rnd.choices(pieces, k=rnd.randint(1, 30))) for _ in range(1500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = scan_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = slow_scan(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[row.doc_id]
        assert [s for s in row.spans.split(",") if s and not s.startswith("named")] == want
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex"))
    assert sum(r.n_assign for r in rows) > 100 and sum(r.n_access for r in rows) > 100 and sum(r.n_hex for r in rows) > 20
