"""Main text of web pages, by removing each site's template.

Every element subtree is hashed by its tags and its text, with repeated children counted once.
Outside the main text all numbers are alike, since dates and counters change from page to page.
Spark counts on how many pages of a host each hash occurs.  Subtrees that recur on many of them,
such as adverts, notices and share boxes, belong to the template and are deleted.  Within the page's
``article`` or ``main`` element one sign is not enough, since sentences may recur in articles too: there,
a recurring part is deleted only if it is also a box of its own, or mostly links.  If a page has such an
element, only text in it is returned.

Menus, forms, reader comments and the like are left out by their tag, class or id too.  A class that only
contains such a word, like ``reader-comments``, counts only if elements with that tag and class recur on
the host, as far as the host has enough pages to tell.  Headings, what holds the page's title, and what
encloses the main text are kept, whatever their names.

The templates of a host are a short list: each recurs on a tenth of its pages.  They are joined
to the pages by host, so pages move only if that list is too large for Spark to broadcast.

Defined results: null or empty html gives an empty text; markup that is never closed ends with
the page; a missing url is a host of its own; repeated rows count as one page and get equal texts;
other columns are ignored.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm import arrays
from trustgraph.llm.frames import saved

#: A template subtree recurs on at least this many pages of a host, and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|template|noscript|iframe|svg|annotation|annotation-xml|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_DIGITS = re.compile(r"\d+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
              "samp small span strike strong sub sup time tt u var wbr br "
              "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
              "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: An open element that the start of another one ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
#: Elements whose text may recur by itself in different main texts.
_PARTS = set("h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption figcaption".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements of running text: that one recurs and has a class does not make it a box.
_PROSE = _HEADINGS | set("p blockquote pre figure dl".split())
_MAIN = ("article", "main")
_ASIDE = set("nav aside footer form menu dialog button select".split())
#: Words in a class or id that mark a part as no main text.
_ASIDE_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "consent cookie cookies disqus footer header menu nav navbar navigation newsletter notice popup promo "
                   "promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Page:
    """The elements of a page, in order, and its pieces of text."""

    def __init__(self, source: str):
        self.tags, self.names, self.parents = ["html"], [""], [0]
        self.labels: list[list[str]] = [[]]  # names that may tell what an element is for
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        stack, opened, block, last = [0], Counter(), 0, 0
        for token in _TOKEN.finditer(source):
            if token.start() > last:
                self.pieces.append((stack[-1], block, source[last:token.start()]))
            last = token.end()
            tag = token[3] and token[3].lower()
            if not tag:
                continue
            inline = tag in _INLINE or "-" in tag  # custom elements have a hyphen
            if not inline:
                block += 1
            elif tag == "br":
                self.pieces.append((stack[-1], block, " "))
            if token[2]:
                if opened[tag]:
                    self._close({tag}, stack, opened)
                continue
            if tag in _VOID:
                continue
            ended = _ENDED_BY.get(tag, ())
            if opened["p"] and not inline:
                self._close({"p"}, stack, opened)
            if self.tags[stack[-1]] in ended:
                opened[self.tags[stack.pop()]] -= 1
            self.parents.append(stack[-1])
            self.tags.append(tag)
            names = [(m[0].lower(), "".join(m[1:]).lower()) for m in _NAME.findall(token[4])] if "=" in token[4] else ()
            self.names.append(" ".join(value for _, value in names))
            # Site generators make the ids of headings and sections from their text.
            self.labels.append([] if tag in _HEADINGS else [
                label for kind, value in names if kind != "id" or tag != "section" for label in value.split()])
            opened[tag] += 1
            stack.append(len(self.tags) - 1)
        if last < len(source):
            self.pieces.append((stack[-1], block, source[last:]))
        self.own: dict[int, list[str]] = {}  # text that is in no child
        self.sizes = [0] * len(self.tags)
        for element, _, piece in self.pieces:
            if words := " ".join(piece.split()):
                self.own.setdefault(element, []).append(words)
                self.sizes[element] += len(words)
        self.linked = [0] * len(self.tags)  # size of the text in links
        self.titled = [tag == "h1" for tag in self.tags]
        for i in range(len(self.tags) - 1, 0, -1):
            self.sizes[self.parents[i]] += self.sizes[i]
            self.linked[self.parents[i]] += self.sizes[i] if self.tags[i] == "a" else self.linked[i]
            self.titled[self.parents[i]] |= self.titled[i]

    def _close(self, tags: set[str], stack: list[int], opened: Counter) -> None:
        while len(stack) > 1:
            tag = self.tags[stack.pop()]
            opened[tag] -= 1
            if tag in tags:
                return

    def main(self) -> set[int]:
        """Elements of the main text: those in an ``article``, or else in ``main``."""
        for tag in _MAIN:
            inside: set[int] = set()
            for i, (own, parent) in enumerate(zip(self.tags, self.parents)):
                if own == tag or (parent in inside and i):
                    inside.add(i)
            if inside:
                return inside
        return set()

    def _aside_name(self, i: int) -> str:
        """Whether a name of the element is a word for asides (``whole``), or contains one (``part``)."""
        if not self.labels[i] or self.titled[i]:
            return ""
        if not _ASIDE_NAMES.isdisjoint(self.labels[i]):
            return "whole"
        return "" if all(_ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", label)) for label in self.labels[i]) else "part"

    def _shape(self, i: int) -> int:
        return _hash(f"{self.tags[i]} with {sorted(self.labels[i])}")

    def shapes(self) -> set[int]:
        """Hashes of the tag and names of elements that may be asides by a part of their name."""
        return {self._shape(i) for i in range(len(self.tags)) if self._aside_name(i) == "part"}

    def _named_aside(self, i: int, templates: set[int] | None = None) -> bool:
        name = self._aside_name(i)
        return name == "whole" or name == "part" and (not templates or self._shape(i) in templates)

    def _box(self, i: int) -> bool:
        """Whether an element of the main text is set apart from it, or mostly links."""
        return (self.tags[i] in _ASIDE or bool(self.names[i]) and self.tags[i] not in _PROSE
                or 2 * self.linked[i] >= self.sizes[i])

    def frame(self, main: set[int]) -> set[int]:
        """What holds the main text, and so is no aside whatever its tag or name.

        That is the largest main element and all around it; other articles may be comments.
        Without one, it is each element with half of the page's text or more, but for menus.
        """
        if not main:
            return {i for i, size in enumerate(self.sizes) if 2 * size >= self.sizes[0]
                    and self.tags[i] not in _ASIDE - {"form"}}
        at = max((i for i in main if self.parents[i] not in main),
                 key=lambda i: (not self._named_aside(i), self.sizes[i], -i))
        found = {0}
        while at:
            found.add(at)
            at = self.parents[at]
        return found

    def structures(self, main: set[int]) -> dict[int, int]:
        """A hash of every subtree that may be template, by its tags and text.

        In the main text these are whole blocks: headings, cells, list items and words of a
        sentence may recur in it by themselves.  Elsewhere they are asides and elements with a
        class, id or role.  What holds half of the text or more is no template.
        """
        sizes, around = self.sizes, {0}
        whole, parts = self._size_of(main), self._parts()
        children: list[set[int]] = [set() for _ in self.tags]
        hashes: dict[int, int] = {}
        for i in range(len(self.tags) - 1, 0, -1):
            parent, tag, inside = self.parents[i], self.tags[i], i in main
            if i in around or inside and parent not in main:
                around.add(parent)
                continue
            words = " ".join(self.own.get(i, ()))
            key = _hash(f"{tag} {words if inside else _DIGITS.sub('0', words)} {sorted(children[i])}")
            children[parent].add(key)
            if inside:
                may = 2 * sizes[i] < whole and not parts[i]
            else:
                may = ((main or 2 * sizes[i] < whole) and not (tag in _INLINE and parent in self.own)
                       and (self.names[i] or tag in _ASIDE or tag == "header"))
            if sizes[i] and may:
                hashes[i] = key
        return hashes

    def _size_of(self, main: set[int]) -> int:
        return sum(self.sizes[i] for i in main if self.parents[i] not in main) if main else self.sizes[0]

    def _parts(self) -> list[bool]:
        """Whether each element is, or fills, a part of a sentence, list or table, or a heading."""
        found = [False] * len(self.tags)
        for i, tag in enumerate(self.tags):
            parent = self.parents[i]
            found[i] = tag in _INLINE or tag in _PARTS or found[parent] and self.sizes[parent] == self.sizes[i]
        return found

    def copy_key(self, main: set[int]) -> int:
        """Equal for pages with the same main text."""
        return _hash(" ".join(" ".join(piece.split()) for i, _, piece in self.pieces if not main or i in main))

    def _templates(self, main: set[int], templates: set[int]) -> set[int]:
        """The elements that are template.

        If that is half of the main text or more, the site repeats the article itself, with
        small changes, and it stays whole.
        """
        found = {i for i, key in self.structures(main).items() if key in templates and (i not in main or self._box(i))}
        covered, size = set(), 0
        for i in sorted(main) if found & main else ():
            if self.parents[i] in covered:
                covered.add(i)
            elif i in found:
                covered.add(i)
                size += self.sizes[i]
        return found - main if 2 * size >= self._size_of(main) else found

    def text(self, templates: set[int]) -> str:
        """The blocks of main text that are left without the host's templates.

        ``templates`` is empty if the host has too few pages to tell.
        """
        main = self.main()
        found, frame = self._templates(main, templates) if templates else set(), self.frame(main)
        gone = [False] * len(self.tags)
        for i in range(1, len(gone)):
            gone[i] = (gone[self.parents[i]] or i in found
                       or i not in frame and (self.tags[i] in _ASIDE or self._named_aside(i, templates)
                                              or self.tags[i] == "header" and i not in main))
        blocks: dict[int, list[str]] = {}
        for element, block, piece in self.pieces:
            if not gone[element] and (not main or element in main):
                blocks.setdefault(block, []).append(piece)
        texts = (" ".join(html.unescape("".join(pieces)).split()) for pieces in blocks.values())
        return "\n\n".join(t for t in texts if t)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``host`` and the hashes of the subtrees that recur on many of its pages, and 0 if it has so many.

    Pages with the same main text count once, so an article does not become template by its copies.
    """

    def structures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "html"):
            copies, found = [], []
            for source in part.column(1).to_pylist():
                page = Page(source or "")
                main = page.main()
                copies.append(page.copy_key(main))
                found.append(sorted({0, *page.structures(main).values(), *page.shapes()}))  # 0 counts the pages
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(copies, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["host", "copy", "structures"])

    counts = (pages.select(_host(F.col("url")).alias("host"), "html")
              .mapInArrow(structures, "host string, copy bigint, structures array<bigint>")
              .select("host", "copy", F.explode("structures").alias("structure")).distinct()
              .groupBy("host", "structure").count().where((F.col("structure") == 0) | (F.col("count") >= min_pages)))
    counts = saved(counts, "page-structures")
    total = counts.where("structure = 0").select("host", F.col("count").alias("pages"))
    return (counts.join(total, "host")
            .where((F.col("count") >= min_pages) & (F.col("count") >= min_share * F.col("pages")))
            .groupBy("host").agg(F.collect_list("structure").alias("templates")))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "html"):
            texts = [Page(source or "").text(set(templates or ()))
                     for source, templates in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    templates = saved(site_templates(pages, min_pages, min_share), "site-templates")
    return (pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")).join(templates, "host", "left")
            .select("page_id", "url", "html", "templates").mapInArrow(extract, "page_id bigint, url string, text string"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{base}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
