"""The article of a web page, found by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody tfoot thead tr ul""".split())
SPACES = {"br", "td", "th", "img", "wbr"}
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; it is skipped up to their end tag.
RAW = set("iframe noembed noframes script style textarea title xmp".split())
SKIPPED = set("""aside audio button canvas dialog footer form head math menu nav noscript object search select svg
    template video""".split())
LANDMARKS = {"article", "main"}
CELLS = {"td", "th"}
#: What an element ends when it starts, up to the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
P_ENDS = ({"p"}, {"td", "th", "caption", "button", "object", "table"})

#: Words in a class, id or role that mark an element as no part of the article.
ASIDES = set("""ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright discussion disqus footer form gdpr login menu
    modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popup promo
    promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored
    subscribe subscription toolbar topbar widget""".split())
HEADERS = {"header", "masthead"}
NEGATIONS = {"has", "no", "with", "without", "is", "not"}


def _aside(attributes: str) -> tuple[bool, bool]:
    """Whether the attributes mark an aside, and whether they mark a header."""
    aside = header = False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden":
            aside |= name == "hidden" or value.lower() == "true"
            continue
        for label in value.split():
            words = [w.lower() for w in WORDS.findall(label)]
            if words and words[0] not in NEGATIONS:
                aside |= not ASIDES.isdisjoint(words)
                header |= not HEADERS.isdisjoint(words)
    return aside, header


class Page:
    """Elements of a page in order, each with its parent, and the pieces of text between them."""

    def __init__(self, source: str):
        self.names, self.parents, self.skipped, self.landed = ["html"], [0], [False], [False]
        self._open = Counter({"html": 1})
        self.pieces: list[tuple[int, str | None]] = []
        self._stack = [0]
        lower, done, size, last = None, 0, len(source), source.rfind(">") + 1
        while done < size:
            match = TOKEN.search(source, done, last) or source.startswith("<!--", done) and TOKEN.match(source, done)
            self._text(source[done:match.start() if match else size])
            if not match:
                break
            done = match.end()
            closing, name, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if closing:
                self._end(name)
            elif name in RAW:
                lower = lower or source.lower()
                end = lower.find(f"</{name}", done)
                close = lower.find(">", end) if end >= 0 else -1
                done = close + 1 if close >= 0 else size
            else:
                self._start(name, attributes)

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self._stack[-1], html.unescape(text) if "&" in text else text))

    def _cut(self, depth: int) -> None:
        """End all elements from ``depth`` of the open ones on."""
        for node in self._stack[depth:]:
            self._open[self.names[node]] -= 1
        del self._stack[depth:]

    def _close(self, ended: set[str], within: set[str]) -> None:
        if not any(self._open[name] for name in ended):
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            name = self.names[self._stack[depth]]
            if name in ended:
                self._cut(depth)
                return
            if name in within:
                return

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body") and name in self.names[1:] or name == "html":
            return
        if name in BLOCKS:
            self._close(*P_ENDS)
        if name in ENDS:
            self._close(*ENDS[name])
        if name in BLOCKS or name in SPACES:
            self.pieces.append((self._stack[-1], None if name in BLOCKS else " "))
        inside = self.landed[self._stack[-1]]
        aside, header = _aside(attributes) if attributes else (False, False)
        skip = name in SKIPPED or name not in LANDMARKS and name != "body" and (
            aside or not inside and (header or name == "header"))
        self.names.append(name)
        self.parents.append(self._stack[-1])
        self.skipped.append(skip)
        self.landed.append(inside or name in LANDMARKS)
        if name not in EMPTY:
            self._open[name] += 1
            self._stack.append(len(self.names) - 1)

    def _end(self, name: str) -> None:
        if name in BLOCKS or name in SPACES:
            self.pieces.append((self._stack[-1], None if name in BLOCKS else " "))
        for depth in range(len(self._stack) - 1, 0, -1) if self._open[name] else ():
            open_ = self.names[self._stack[depth]]
            if open_ == name:
                self._cut(depth)
                return
            if open_ in BLOCKS and name not in BLOCKS or open_ in CELLS and name not in ("tr", "table", "tbody", "body"):
                return

    def article(self) -> int:
        """The element that holds the article.

        An element's density is its characters for each tag, less for those in links. The
        element whose children have the greatest sum of densities is the core; the article
        is the widest element around it that is at least as dense as the whole body.
        """
        count = len(self.names)
        # A wrapper named like an aside still counts if an article lies in it.
        for i in range(count):
            if self.names[i] in LANDMARKS and not self.landed[self.parents[i]]:
                up = self.parents[i]
                while up and self.names[up] not in SKIPPED:
                    self.skipped[up] = False
                    up = self.parents[up]
        hidden = self.skipped[:]
        links = [name == "a" for name in self.names]
        for i in range(1, count):
            hidden[i] |= hidden[self.parents[i]]
            links[i] |= links[self.parents[i]]
        self.hidden = hidden
        chars, linked, tags, link_tags = [0] * count, [0] * count, [0] * count, [0] * count
        for node, text in self.pieces:
            if text and not hidden[node]:
                size = len(text) - text.count(" ") if not text.isspace() else 0
                chars[node] += size
                linked[node] += size * links[node]
        for i in range(count - 1, 0, -1):
            if not hidden[i]:
                up = self.parents[i]
                chars[up] += chars[i]
                linked[up] += linked[i]
                tags[up] += tags[i] + 1
                link_tags[up] += link_tags[i] + (self.names[i] == "a")
        share = linked[0] / max(1, chars[0])

        def density(i: int) -> float:
            if not chars[i]:
                return 0.0
            plain = max(1, chars[i] - linked[i])
            base = math.log(chars[i] / plain * linked[i] + share * chars[i] + math.e)
            ratio = chars[i] / max(1, linked[i]) * max(1, tags[i]) / max(1, link_tags[i])
            return chars[i] / max(1, tags[i]) * max(0.0, math.log(ratio)) / max(1.0, math.log(base + math.e))

        densities = [0.0 if hidden[i] else density(i) for i in range(count)]
        sums = [0.0] * count
        for i in range(1, count):
            sums[self.parents[i]] += densities[i]
        core = max(range(count), key=lambda i: (sums[i], -i))
        path = [core]
        while path[-1]:
            path.append(self.parents[path[-1]])
        body = next((i for i in path if self.names[i] == "body"), 0)
        wide = [i for i in path if i in (core, body) or densities[i] >= densities[body]]
        best = core
        for i in path[1:]:
            if i == body or i not in wide:
                break
            best = i
        return best

    def text(self) -> str:
        """The article's blocks, white space in each made single, with a blank line between them."""
        top = self.article()
        inside = [False] * len(self.names)
        inside[top] = True
        for i in range(top + 1, len(self.names)):
            inside[i] = inside[self.parents[i]]
        blocks: list[list[str]] = [[]]
        for node, text in self.pieces:
            if text is None:
                blocks.append([])
            elif inside[node] and not self.hidden[node]:
                blocks[-1].append(text)
        lines = (" ".join("".join(block).split()) for block in blocks if block)
        return "\n\n".join(line for line in lines if line)


def extract(source: str | None) -> str:
    """The article of a page's HTML; empty for a null, empty or textless page."""
    return Page(source).text() if source else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` of every page's article, beside ``page_id`` and ``url``.

    Null, empty and broken HTML gives an empty text or what can be read; repeated rows are
    read each; an empty table gives an empty result; other columns are left out.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(source.as_py()) for source in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and markup."""
    return extract_pages(read_table(spark, folder, "pages"))
