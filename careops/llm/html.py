"""Main text of web pages: suffix arrays find what a host repeats, page structure checks it.

The words of all pages of a host form a suffix array, in which equal neighbours are runs
that the host repeats. Runs of ``RUN`` words on at least ``SHARE`` of the distinct pages
are boilerplate; they cover longer repeats as well. A host with much text has several arrays,
each over an even share of its pages, so it is spread over tasks.

Page structure then checks each page. Menus, forms, adverts and comments go even if no other
page has them. A marked article (``article`` or ``main``) stays whole even if other pages repeat
it, since articles quote each other, and a run that more articles hold than pages around them is
no boilerplate anywhere. On a page without such a mark, the text between the repeated runs stays.
Names such as ``sidebar`` tell what an element is, but on the layout around the article they only
tell what the page has, so there they do not count. Copies of a page count once, so a text is never
removed for being stored twice, and phrases that a few articles of a large host have in common stay as well.

Null and empty pages give the empty text, and an empty table an empty result. Tags that
end by implication, such as a paragraph's, end there, and a tag that the page breaks off
in is left out. Pages without a host count as one host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careops.llm.tables import per_text

RUN = 8
# A run is boilerplate on this share of a host's distinct pages, or of those without a marked article, and on MIN_PAGES at least.
SHARE = 0.2
MIN_PAGES = 3
# Markup, in characters, of the pages that share a suffix array; it bounds a task's memory.
ARRAY_CHARS = 8_000_000
CONTENT = {"article", "main"}
# Elements whose text is never part of the article, and those whose content is not even markup.
NOISE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "option", "iframe", "object", "noscript",
         "template", "head"}
RAW = ("script", "style", "textarea", "title", "svg")
# Names in class, id or role that say the same of a neutral element. Several words joined by hyphens count if all are such
# names or words for a part of a page, so "share-buttons" does and "related-work" does not.
NOISE_NAMES = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|sidebar|menu|nav\w*|"
                         r"breadcrumbs?|footer|comments?|replies|respond|disqus|newsletter|subscribe|signup|login|search|share|"
                         r"sharing|social|related|popup|modal|complementary|contentinfo|masthead|toolbar|pagination|widget")
PAGE_PARTS = re.compile(r"\d*|area|articles?|bar|block|bottom|box|button|buttons|container|content|entry|form|global|icons?|inner|item|left|"
                        r"links?|list|main|message|outer|page|panel|posts?|primary|right|secondary|section|site|slot|thread|top|unit|wrap|wrapper")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# These may stay open in valid pages, so they never hold others.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end where one of these starts beside them. A paragraph ends at any start of another block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "thead", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "thead", "tbody", "tfoot"}, "th": {"td", "th", "tr", "thead", "tbody", "tfoot"}}

_TAG = re.compile(r"<!--.*?(?:-->|(?P<open>\Z))|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<unclosed>\Z))|"
                  r"<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?<![\w:-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BROKEN_TAG = re.compile(r"<[a-zA-Z/!?]")


def _names_noise(names: str) -> bool:
    """Whether one of the names, given apart by white space, is that of boilerplate."""
    for name in names.lower().split():
        words = re.split("[_-]+", name)
        noisy = [NOISE_NAMES.fullmatch(word) is not None for word in words]
        if any(noisy) and all(found or PAGE_PARTS.fullmatch(word) for found, word in zip(noisy, words)):
            return True
    return False


def _is_noise(name: str, attributes: str, in_content: bool, layout: bool = False) -> bool:
    if name in NOISE or (name == "header" and not in_content):
        return True
    if not attributes or layout or name in ("html", "body") or name in HEADINGS:
        return False
    return any(_names_noise("".join(value)) for value in _NAMES.findall(attributes))


class Hidden(NamedTuple):
    """An article or main element that is noise only because of names: its own or those of elements around it."""
    name: str
    tags: tuple[int, ...]  # where it and the elements around it start


class Element(NamedTuple):
    name: str
    place: str
    start: int
    hidden: Hidden | None


def _read(page: str, layout: Set[int]) -> Iterator[tuple[str, str, Hidden | None]]:
    """Place and text of each block, and the hidden article it is in; names do not count on tags that start at ``layout``."""
    # Open elements that can hold others, each with the place its text belongs to.
    stack: list[Element] = []
    place, hidden, parts, upto = "open", None, [], 0

    def close() -> Iterator[tuple[str, str, Hidden | None]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield place, text, hidden
    # No tag ends after the last ">", so broken ones there are not looked at one by one.
    for tag in _TAG.finditer(page, 0, page.rfind(">") + 1):
        parts.append(page[upto:tag.start()])
        upto = tag.end() if tag["open"] is None and tag["unclosed"] is None else len(page)
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            # Inline elements matter only as the bounds of noise.
            opens = not tag["close"] and (place == "noise" or _is_noise(name, tag["attributes"], False))
            if not opens and not (tag["close"] and stack and stack[-1].name == name):
                continue
        yield from close()
        while not tag["close"] and stack and (name in ENDED_BY.get(stack[-1].name, ()) or stack[-1].name == "p" and name not in INLINE | VOID):
            stack.pop()
            place, hidden = (stack[-1].place, stack[-1].hidden) if stack else ("open", None)
        if tag["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID and (name not in LOOSE or _is_noise(name, tag["attributes"], place == "content")):
            if place != "noise":
                noisy = _is_noise(name, tag["attributes"], place == "content", tag.start() in layout)
                inner = "noise" if noisy else "content" if name in CONTENT else place
            else:
                inner = place
            within = hidden
            if inner == "noise" and name in CONTENT and not hidden and not any(e.name in NOISE or e.name == "header" for e in stack):
                within = Hidden(name, (*(e.start for e in stack), tag.start()))
            stack.append(Element(name, inner, tag.start(), within))
        place, hidden = (stack[-1].place, stack[-1].hidden) if stack else ("open", None)
    parts.append(_BROKEN_TAG.split(page[upto:], maxsplit=1)[0])
    yield from close()


def blocks(page: str) -> list[tuple[str, str]]:
    """(place, text) of each block in page order; place is 'content', 'noise' or 'open' (neither).

    Related pages and comments can be articles too, and stay noise. So a hidden article
    counts as the page's own if it is longer than all text that is not noise; a main element always does.
    """
    layout: set[int] = set()
    while True:
        found = list(_read(page, layout))
        sizes, seen = Counter(), Counter()
        for place, text, hidden in found:
            seen[place] += len(text)
            if hidden:
                sizes[hidden] += len(text)
        own = {h for h in sizes if h.name == "main"}
        if not own and sizes:
            longest = max(sizes, key=sizes.__getitem__)
            own = {longest} if sizes[longest] > (seen["content"] or seen["open"]) else set()
        more = {start for h in own for start in h.tags} - layout
        if not more:
            return [(place, text) for place, text, _ in found]
        layout |= more


def _parse(page: str) -> tuple[str | None, str, str]:
    """The marked article (None without one), the text of open blocks, and that of noise."""
    found = blocks(page)
    article, rest, noise = (" ".join(text for where, text in found if where == place) for place in ("content", "open", "noise"))
    return article or None, rest, noise


def suffix_array(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes of at least RUN words, sorted by their first RUN words, and the rank of these.

    ``words`` holds the numbers of all texts' words, and ``ends`` where the text of each word ends.
    Ranks of twice as many words come from pairs of ranks; suffixes that begin alike share one.
    """
    rank, length = words.astype(np.int64), 1
    while length < RUN:
        follower = np.zeros_like(rank)
        follower[:-length] = rank[length:] + 1
        rank = np.unique(rank * (len(rank) + 2) + follower, return_inverse=True)[1]
        length *= 2
    starts = np.flatnonzero(np.arange(len(words)) + RUN <= ends)
    starts = starts[np.argsort(rank[starts], kind="stable")]
    return starts, rank[starts]


def _boilerplate(article: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts``, where each text begins, and whether a word is in a run that the pages repeat.

    ``texts`` has the articles of all pages, then their open texts, then their noise.
    """
    pages = len(article)
    split = pc.split_pattern(pc.fill_null(texts, ""), " ")
    words, bounds = split.flatten(), split.offsets.to_numpy()
    sizes = np.diff(bounds)
    covered = np.zeros(len(words) + 1, np.int64)
    starts, rank = suffix_array(words.dictionary_encode().indices.to_numpy(), np.repeat(bounds[1:], sizes))
    same = rank[1:] == rank[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False) if len(rank) else np.zeros(0, bool)
    starts, run = starts[shared], np.unique(rank[shared], return_inverse=True)[1]
    # Copies of a page have the same wording, whatever their address and the menus around them.
    wording = pc.coalesce(article, texts[pages:2 * pages]).dictionary_encode().indices.to_numpy()
    plain = np.zeros(pages, bool)
    plain[wording[article.is_null().to_numpy(zero_copy_only=False)]] = True
    text = np.searchsorted(bounds, starts, side="right") - 1
    of, in_article = wording[text % pages], text < pages

    def pages_with(which: np.ndarray) -> np.ndarray:
        """Number of distinct pages that hold each run at one of these places."""
        return np.bincount(np.unique(run[which] * pages + of[which]) // pages, minlength=run.max(initial=-1) + 1)
    on, on_plain = pages_with(~in_article), pages_with(~in_article & plain[of])
    often = (on >= SHARE * (wording.max() + 1)) | ((on_plain >= MIN_PAGES) & (on_plain >= SHARE * plain.sum()))
    repeated = starts[((on >= MIN_PAGES) & often & (on > pages_with(in_article)))[run]]
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + RUN, -1)
    return words, bounds, np.cumsum(covered)[:-1] > 0


def _main_texts(pages: pa.Table) -> pa.Array:
    """Main text of each of the pages, which share a host."""
    article, rest, noise = (pages[name].combine_chunks() for name in ("article", "rest", "noise"))
    words, bounds, repeated = _boilerplate(article, pa.concat_arrays([article, rest, noise]))
    found = []
    for i, (own, other) in enumerate(zip(article.to_pylist(), rest.to_pylist())):
        begin, end = bounds[len(article) + i], bounds[len(article) + i + 1]
        if own is None and repeated[begin:end].any():
            other = " ".join(words.slice(begin, end - begin).filter(pa.array(~repeated[begin:end])).to_pylist())
        found.append(other if own is None else own)
    return pa.array(found, pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's main text."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", F.col("html").alias("page"), host.alias("host"),
                         F.coalesce(F.col("html").rlike(r"(?i)<(article|main)\b"), F.lit(False)).alias("tagged"))
    # Pages without an article are spread apart from the others, so a few of them on a large host still meet in one array.
    # At most one row per ARRAY_CHARS of input is left here, so this fits into every task.
    large = (keyed.groupBy("host", "tagged").agg(F.ceil(F.sum(F.length("page")) / ARRAY_CHARS).alias("arrays"))
             .where("arrays > 1"))
    share = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("arrays", F.lit(1)))
    spread = keyed.join(F.broadcast(large), ["host", "tagged"], "left").withColumn("array", share)
    parsed = per_text(spread, _parse, "article string, rest string, noise string", ["page_id", "url", "host", "array"], "page")

    def main_text(group: pa.Table) -> pa.Table:
        return group.select(["page_id", "url"]).append_column("text", _main_texts(group))
    schema = StructType([*pages.select("page_id", "url").schema]).add("text", "string")
    return parsed.groupBy("host", "array").applyInArrow(main_text, schema).withColumn("n_chars", F.length("text").cast("long"))
