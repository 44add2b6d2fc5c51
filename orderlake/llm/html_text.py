"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of text slots, each named by the elements around it.
Slots or runs of slots that follow each other again and again fold into
repeated groups.  The streams of one host are then aligned one after another:
what only some of them have becomes optional, what has one or many becomes
repeated, and text that differs becomes an open slot.  The result is a regular
expression without unions, the host's wrapper, which also knows how much text
each slot holds, how much of it is links and whether it is the same everywhere.

Each page of the host is aligned to the wrapper, which tells the page's article
from everything around it, whatever other layouts the host has.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import as_text, stored

#: Comments, scripts and styles; without an end they run to the end of the page.  Self-closed ones are empty.
CODE = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style)\b(?:(?:[^>]*[\s"'])?/>|[^>]*>.*?(?:</\1\b[^>]*>|\Z))""", re.S | re.I)
#: Other elements whose content is never text of the page, and those of them that end at the next tag if they aren't closed.
HIDDEN = re.compile(r"<(/?)(noscript|template|textarea|select|option|svg|iframe|object|title)\b([^>]*)>", re.I)
PLAIN_TEXT = frozenset("textarea option title".split())
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^<>]*)>|<[!?/][^<>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements inside a run of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that stand for a space between words.
SPACING = frozenset("br td th".split())
#: Elements without content; a head counts as one, since it may end without a tag and its own elements hold no text.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements that end when one of the same set begins beside them.
ENDED_BY_NEXT = tuple(map(frozenset, (("li",), ("dt", "dd"), ("tr",), ("option",))))
#: Elements that never hold an article, and those that do if they are wrapped around a whole page.
AROUND_TAGS = frozenset("nav header footer aside menu button dialog title".split())
FORM_TAGS = frozenset("form fieldset".split())
#: Names in class, id, role or itemprop that mark what surrounds an article, and an article.
AROUND_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())
#: Words that may stand beside those in a compound name, as in site-footer, related-posts or article-body.
BESIDE_WORDS = frozenset("area articles bar block body bottom box buttons byline container form global icons inner left links list main outer page post posts primary right secondary section site text top widgets wrap wrapper".split())
#: Slots in the longest group that folds, and pages that must agree before text counts as the host's own.
GROUP_SLOTS, SAME_ON_PAGES = 4, 5
#: Outermost and innermost elements that name a text.
PATH_ENDS = 24
#: Slots that a wrapper remembers, those of most pages first; a text without a slot counts as the page's own.
KNOWN_SLOTS = 400


@dataclass
class Slot:
    """One or more text slots in a row, by their paths, with what is known of their text."""

    paths: tuple[str, ...]
    repeated: bool
    pages: int = 1
    chars: int = 0
    links: int = 0
    same: int | None = None


@dataclass
class Wrapper:
    pages: int = 0
    slots: list[Slot] = field(default_factory=list)


def _label(tag: str, attributes: str) -> str:
    """An element's name with the names in its class, id, role and itemprop, without numbers."""
    names = {w for m in NAMES.findall(attributes) for name in m.strip("\"'").split() if (w := _name(name))} if attributes else ()
    return ".".join([tag, *sorted(names)])


@lru_cache(maxsize=20_000)
def _name(name: str) -> str:
    """A class name in lower case, its words joined by hyphens."""
    return re.sub(r"[^a-z]+", "-", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()).strip("-")


def _means(name: str, words: frozenset[str]) -> bool:
    """True if the whole name is one of the words, or made up of them and of words that may stand beside them."""
    parts = set(name.split("-"))
    return not parts.isdisjoint(words) and parts <= words | BESIDE_WORDS


def visible(html: str) -> str:
    """The page without comments, code and hidden elements.  Of a hidden element that never ends only the tag goes."""
    html = CODE.sub(" ", html)
    unclosed: list[tuple[str, int, int]] = []
    waiting: Counter[str] = Counter()
    hidden: list[tuple[int, int]] = []
    for m in HIDDEN.finditer(html):
        name = m[2].lower()
        if not m[1] and not SELF_CLOSED.search(m[3]):
            unclosed.append((name, m.start(), m.end()))
            waiting[name] += 1
            continue
        start = m.start()
        if m[1] and waiting[name]:
            while unclosed[-1][0] != name:
                waiting[unclosed.pop()[0]] -= 1
            start = unclosed.pop()[1]
            waiting[name] -= 1
        hidden.append((start, m.end()))
    for name, start, end in unclosed:
        following = html.find("<", end) if name in PLAIN_TEXT else end
        hidden.append((start, following if following >= 0 else len(html)))
    parts, at = [], 0
    for start, end in sorted(hidden):
        if end > at:
            parts += [html[at : max(at, start)], " "]
            at = end
    return "".join(parts) + html[at:]


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """The page's blocks of text in order: path of elements, text, and characters inside links."""
    html = visible(html)
    open_elements: list[tuple[str, str]] = []
    names: Counter[str] = Counter()
    blocks, parts, linked, in_link, at = [], [], 0, False, 0

    def end_block() -> None:
        nonlocal parts, linked
        if text := " ".join(unescape("".join(parts)).split()):
            around = open_elements if len(open_elements) <= 2 * PATH_ENDS else open_elements[:PATH_ENDS] + open_elements[-PATH_ENDS:]
            blocks.append((">".join([label for _, label in around]), text, min(linked, len(text))))
        parts, linked = [], 0

    for m in TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        closing, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        tag = (tag or "").lower()
        if tag == "a":
            in_link = not closing
        if tag in SPACING:
            parts.append(" ")
        if not tag or tag in INLINE or tag in SPACING:
            continue
        end_block()
        if closing:
            while names[tag]:
                last, _ = open_elements.pop()
                names[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            last = open_elements[-1][0] if open_elements else ""
            if last == "p" or any(tag in group and last in group for group in ENDED_BY_NEXT):
                names[open_elements.pop()[0]] -= 1
            open_elements.append((tag, _label(tag, attributes)))
            names[tag] += 1
    parts.append(html[at:])
    end_block()
    return blocks


def fold(paths: list[str]) -> list[tuple[tuple[str, ...], int, int]]:
    """Fold runs that repeat: the paths of one turn, where the run begins and where it ends."""
    found, i = [], 0
    while i < len(paths):
        best = (1, i + 1)
        for size in range(1, GROUP_SLOTS + 1):
            end = i + size
            while paths[end : end + size] == paths[i : i + size] and end + size <= len(paths):
                end += size
            if end > i + size and end > best[1]:
                best = (size, end)
        found.append((tuple(paths[i : i + best[0]]), i, best[1]))
        i = best[1]
    return found


def _align(a: list[tuple[str, ...]], b: list[tuple[str, ...]]) -> list[tuple[int | None, int | None]]:
    """Pairs of places in a longest common subsequence, and the places left over, in order."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    x, y = a[start : len(a) - end], b[start : len(b) - end]
    length = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            length[i][j] = length[i + 1][j + 1] + 1 if x[i] == y[j] else max(length[i + 1][j], length[i][j + 1])
    pairs: list[tuple[int | None, int | None]] = [(i, i) for i in range(start)]
    i = j = 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i] == y[j]:
            pairs.append((start + i, start + j))
            i, j = i + 1, j + 1
        elif j == len(y) or i < len(x) and length[i + 1][j] >= length[i][j + 1]:
            pairs.append((start + i, None))
            i += 1
        else:
            pairs.append((None, start + j))
            j += 1
    return pairs + [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]


def merge(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that fits the pages of both."""
    slots = []
    for i, j in _align([s.paths for s in a.slots], [s.paths for s in b.slots]):
        if i is None or j is None:
            slots.append(a.slots[i] if j is None else b.slots[j])
            continue
        x, y = a.slots[i], b.slots[j]
        slots.append(Slot(x.paths, x.repeated or y.repeated, x.pages + y.pages, x.chars + y.chars, x.links + y.links, x.same if x.same == y.same else None))
    if len(slots) > KNOWN_SLOTS:
        least = sorted((s.pages for s in slots), reverse=True)[KNOWN_SLOTS]
        slots = [s for s in slots if s.pages > least] or slots[:KNOWN_SLOTS]
    return Wrapper(a.pages + b.pages, slots)


def page_wrapper(blocks: list[tuple[str, str, int]]) -> Wrapper:
    slots = []
    for paths, a, b in fold([path for path, _, _ in blocks]):
        texts = [text for _, text, _ in blocks[a:b]]
        slots.append(Slot(paths, b - a > len(paths), 1, sum(map(len, texts)), sum(n for _, _, n in blocks[a:b]), crc32("\n".join(texts).encode("utf-8", "replace"))))
    return Wrapper(1, slots)


@dataclass(frozen=True)
class Place:
    """What the elements around a text say: whether it is outside any article, which of them have a name or form
    that may mean so, the outermost article, main and so named element, and whether one of these or a main title holds it."""

    around: bool
    marks: tuple[str, ...]
    containers: tuple[str | None, str | None, str | None]
    anchored: bool


@lru_cache(maxsize=50_000)
def _place(path: str) -> Place:
    labels = path.split(">")
    around, marks, containers = False, [], [None, None, None]
    for i, label in enumerate(labels):
        tag, *names = label.split(".")
        here = ">".join(labels[: i + 1])
        inside = containers[0] or containers[1]
        around = around or (tag in AROUND_TAGS and not (inside and tag == "header"))
        if tag in ("html", "body"):
            continue
        is_main = any(_means(n, MAIN_WORDS) for n in names)
        marking = AROUND_WORDS - {"header"} if inside or is_main else AROUND_WORDS
        if tag in FORM_TAGS or any(_means(n, marking) for n in names):
            marks.append(here)
        for k, found in enumerate((tag == "article", tag == "main", is_main)):
            if found and not containers[k]:
                containers[k] = here
    return Place(around, tuple(marks), tuple(containers), any(containers) or "h1" in (label.split(".")[0] for label in labels))


def _free(places: list[Place], chars: list[float]) -> list[bool]:
    """Which texts no element marks as outside the article.

    A form or name doesn't count on an element with half of the page's text or
    more, since it then holds the article; a name still does if an article or
    main title is found elsewhere, as beside many comments.
    """
    held: dict[str, float] = defaultdict(float)
    total, anchored = 0.0, False
    for p, n in zip(places, chars, strict=True):
        if not p.around:
            total += n
            anchored = anchored or (p.anchored and not p.marks and n > 0)
            for mark in p.marks:
                held[mark] += n
    ignored = {mark for mark, n in held.items() if 2 * n >= total > 0 and (mark.rpartition(">")[2].split(".")[0] in FORM_TAGS or not anchored)}
    return [not p.around and ignored.issuperset(p.marks) for p in places]


def article_texts(paths: list[str], chars: list[float], is_open: list[bool], is_fixed: list[bool]) -> list[bool]:
    """Which texts of one page are its article: those of its elements if there are any, else all open text.

    ``chars`` has the text outside links that the host's pages hold there on
    average, ``is_open`` whether it is the page's own and not mostly links, and
    ``is_fixed`` whether the host has the same text there on every page.  Such
    text belongs to the host, even inside an article.
    """
    places = [_place(path) for path in paths]
    free = _free(places, chars)
    for k in range(3):
        held: dict[str, float] = defaultdict(float)
        for p, n, ok in zip(places, chars, free, strict=True):
            if ok and p.containers[k]:
                held[p.containers[k]] += n
        if held and (largest := max(held.values())) > 0:
            own = {p.containers[k] for p, ok, o in zip(places, free, is_open, strict=True) if ok and o}
            article = [ok and p.containers[k] is not None and (p.containers[k] in own or 2 * held[p.containers[k]] >= largest) for p, ok in zip(places, free, strict=True)]
            without_fixed = [a and not f for a, f in zip(article, is_fixed, strict=True)]
            return without_fixed if any(without_fixed) else article
    own = [ok and o for ok, o in zip(free, is_open, strict=True)]
    return own if any(own) else [ok and n > 0 for ok, n in zip(free, chars, strict=True)]


def _dumps(wrapper: Wrapper) -> str:
    return json.dumps(asdict(wrapper), separators=(",", ":"))


def _loads(text: str) -> Wrapper:
    found = json.loads(text)
    return Wrapper(found["pages"], [Slot(**s | {"paths": tuple(s["paths"])}) for s in found["slots"]])


@lru_cache(maxsize=2000)
def _known(wrapper: str) -> tuple[list[Slot], list[tuple[str, ...]], dict[tuple[str, ...], Slot]]:
    """The wrapper's slots, their paths, and the slot with most pages for each paths."""
    slots = _loads(wrapper).slots
    return slots, [s.paths for s in slots], {s.paths: s for s in sorted(slots, key=lambda s: s.pages)}


@lru_cache(maxsize=20_000)
def _picked(wrapper: str, slots: tuple[tuple[str, ...], ...]) -> list[list[bool]]:
    """For each path of each folded slot of a page, whether it holds the article, by what the wrapper knows of these slots."""
    known, known_paths, by_paths = _known(wrapper)
    aligned = {j: known[i] for i, j in _align(known_paths, list(slots)) if i is not None and j is not None}
    paths, chars, is_open, is_fixed = [], [], [], []
    for j, turn in enumerate(slots):
        s = aligned.get(j) or by_paths.get(turn) or Slot(turn, False, chars=1)
        paths += turn
        chars += [(s.chars - s.links) / s.pages / len(turn)] * len(turn)
        fixed = s.same is not None and s.pages >= SAME_ON_PAGES and not s.repeated
        is_open += [2 * s.links <= s.chars and not fixed] * len(turn)
        is_fixed += [fixed] * len(turn)
    found = iter(article_texts(paths, chars, is_open, is_fixed))
    return [[next(found) for _ in turn] for turn in slots]


def main_text(html: str, wrapper: str) -> str:
    """The article's blocks, two line ends apart, as the host's wrapper finds them."""
    blocks = text_blocks(html)
    folded = fold([path for path, _, _ in blocks])
    picked = _picked(wrapper, tuple(paths for paths, _, _ in folded))
    return "\n\n".join(text for (_, a, b), ok in zip(folded, picked, strict=True) for i, (_, text, _) in enumerate(blocks[a:b]) if ok[i % len(ok)])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _merged(rows: pd.DataFrame) -> Wrapper:
    wrapper = Wrapper()
    for text in sorted(rows["wrapper"]):
        wrapper = merge(wrapper, _loads(text)) if wrapper.pages else _loads(text)
    return wrapper


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host`` from all its pages (columns host, html).

    Each task first aligns the pages it reads itself, so that a host with a
    third of all pages reaches the next step as one wrapper a task; these are
    merged in two turns.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, dict[tuple, Wrapper]] = defaultdict(dict)

        def ended() -> pd.DataFrame:
            rows = []
            for host, kinds in found.items():
                wrapper = Wrapper()
                for kind in sorted(kinds):
                    wrapper = merge(wrapper, kinds[kind]) if wrapper.pages else kinds[kind]
                rows.append((host, TaskContext.get().partitionId() % 64, _dumps(wrapper)))
            found.clear()
            return pd.DataFrame(rows, columns=["host", "turn", "wrapper"])

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                page = page_wrapper(text_blocks(as_text(html)))
                kinds, kind = found[host], tuple(s.paths for s in page.slots)
                kinds[kind] = merge(kinds[kind], page) if kind in kinds else page
            if sum(map(len, found.values())) > 20_000:
                yield ended()
        yield ended()

    partial = pages.select("host", "html").mapInPandas(align, "host string, turn int, wrapper string")
    for keys in (["host", "turn"], ["host"]):
        one = lambda rows: pd.DataFrame({"host": rows["host"].iloc[:1], "turn": 0, "wrapper": _dumps(_merged(rows))})
        partial = partial.groupBy(*keys).applyInPandas(one, "host string, turn int, wrapper string")
    return partial.select("host", "wrapper")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page as plain text, one row per input row.

    Columns: page_id, url, text and n_chars.  Character references are decoded
    and white space inside a block is one space.  NULL pages give the empty
    text.  Pages with a NULL or broken address share one wrapper.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).withColumn("host", host_of(F.col("url")))
    wrappers = stored(infer_wrappers(rows), "wrappers")

    @F.pandas_udf("string")
    def extract(pages: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series([main_text(as_text(h), w) for h, w in zip(pages, wrappers, strict=True)], dtype=object)

    found = rows.join(wrappers, "host").select("page_id", "url", extract("html", "wrapper").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
