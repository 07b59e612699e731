"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, and blank lines in place of containers, menus
and other boilerplate. Line lengths summed over a sliding window rise sharply where an article
begins and drop to zero where it ends.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.llm.workers import sanitize_text, with_text_columns

# HTML elements, grouped by their role in text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe xmp".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ARTICLE_TAGS = {"article", "main"}
_CONTAINER_TAGS = _ARTICLE_TAGS | set("body center div header section table".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 hr li menu nav ol p pre summary td th tr ul".split()
)
_CLOSED_BY_SIBLING = set("a dd dt li option td th tr".split())
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes describe a layout ("has-sidebar") or a topic, not the element itself.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Combined with "header", these keywords indicate an article header rather than the site header.
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"<]*"|=\s*'[^'<]*'"""
    r"""|=\s*"[^"]*+"(?=[\s/>])|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class _ElementContext(NamedTuple):
    """The enclosing container and article, as 1-based element indexes within the page."""

    container: int = 0
    article: int = 0


class _Line(NamedTuple):
    text: str = ""
    place: _ElementContext = _ElementContext()
    in_article: bool = False
    headline: bool = False


def extract_main_text(
    pages: DataFrame,
    *,
    window: int = 3,
    min_chars: int = 120,
    max_link_density: float = 0.6,
) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, one line per block, in page order.

    Line lengths are summed over ``window`` lines. A segment between two zero sums is kept if its
    sum reaches ``min_chars``, or the page's maximum if that is lower. Short lines outside these
    segments are kept if they share a container with one. If an article or main element contains a
    headline, the lines outside it are treated as blank. So are lines outside an article element
    whose link density is at least ``max_link_density``. Character references are decoded, and
    whitespace within a block is collapsed to a single space.

    Null, empty and boilerplate-only pages yield an empty string. Unclosed and truncated markup is
    tolerated, long pages are parsed in full, and segments tied for the maximum are all kept. Every
    row is returned, including duplicates and rows with nulls, and empty input yields empty output.
    An existing ``text`` column is replaced.
    """

    def extract_batch(html_array: pa.Array) -> pa.StructArray:
        texts = [
            extract_page_text(page, window, min_chars, max_link_density)
            for page in html_array.to_pylist()
        ]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])

    return with_text_columns(pages, sanitize_text("html"), extract_batch, "text string")


def extract_page_text(
    page: str, window: int, min_chars: int, max_link_density: float
) -> str:
    """Extract the main text of a single page. See ``extract_main_text`` for details."""
    main_lines = _select_main_lines(
        _HtmlLineParser(window, max_link_density).lines_of(page), window, min_chars
    )
    if _total_text_length(main_lines) < min_chars and not any(
        line.in_article for line in main_lines
    ):
        # A label such as "sidebar-left" may have marked the whole layout as boilerplate.
        lines = _HtmlLineParser(window, max_link_density, trust_headline=True).lines_of(
            page
        )
        if (
            _total_text_length(
                fallback_lines := _select_main_lines(lines, window, min_chars)
            )
            >= min_chars
        ):
            main_lines = fallback_lines
    return "\n".join(line.text for line in main_lines)


def find_dense_line_indexes(lines: list[str], window: int, min_chars: int) -> list[int]:
    """Return the indexes of non-blank lines in segments whose window sum reaches the threshold."""
    lengths = list(map(len, lines))
    window_sums = [
        sum(lengths[start : start + window]) for start in range(len(lines) + 1)
    ]
    threshold = min(min_chars, max(window_sums))
    dense_indexes, segment_start, is_dense = [], 0, False
    for position, window_sum in enumerate(window_sums):
        if window_sum:
            is_dense = is_dense or window_sum >= threshold
            continue
        if is_dense:
            dense_indexes += (i for i in range(segment_start, position) if lengths[i])
        segment_start, is_dense = position, False
    return dense_indexes


def _select_main_lines(lines: list[_Line], window: int, min_chars: int) -> list[_Line]:
    headlines = [line for line in lines if line.headline and line.in_article]
    if articles := {line.place.article for line in headlines} - {0}:
        lines = [line if line.place.article in articles else _Line() for line in lines]
    elif headlines:
        lines = [line if line.in_article else _Line() for line in lines]
    dense_indexes = set(
        find_dense_line_indexes([line.text for line in lines], window, min_chars)
    )
    containers = {lines[i].place.container for i in dense_indexes} - {0}
    return [
        x
        for i, x in enumerate(lines)
        if i in dense_indexes or x.place.container in containers
    ]


def _total_text_length(lines: list[_Line]) -> int:
    return sum(len(line.text) for line in lines)


class _HtmlLineParser:
    """Parse a single page into text lines, tracking the open elements by tag name."""

    def __init__(
        self, window: int, max_link_density: float, trust_headline: bool = False
    ):
        self._window = window
        self._link_share = max_link_density
        self._trust_headline = trust_headline
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._linked = self._elements = 0
        self._stack: list[tuple[str, _ElementContext]] = [("", _ElementContext())]
        self._open = Counter()
        # Stack depths of the open boilerplate elements.
        self._furniture: list[int] = []
        self._articles_with_prose: set[int] = set()

    def lines_of(self, page: str) -> list[_Line]:
        position = 0
        for match in _MARKUP.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            if match["name"]:
                self._add_tag(
                    match["name"].lower(), match["attributes"], bool(match["end"])
                )
        self._add_text(page[position:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        if text and not self._furniture:
            self._pieces.append(
                text := html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
            )
            self._linked += len(text.strip()) if self._open["a"] else 0

    def _add_tag(self, name: str, attributes: str, is_closing: bool) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
        if is_closing:
            self._close(name)
        if name in _CONTAINER_TAGS and not self._in_article():
            self._lines += [_Line()] * (self._window if name in _ARTICLE_TAGS else 1)
        if is_closing or name in _VOID_TAGS or _SELF_CLOSING.search(attributes[-2:]):
            return
        if name in _BLOCK_TAGS:
            self._close("p")
        if name in _CLOSED_BY_SIBLING and self._stack[-1][0] == name:
            self._close(name)
        if self._furniture and self._starts_main_content(name):
            self._close("a")
            self._furniture.clear()
        self._push(name, attributes)

    def _push(self, name: str, attributes: str) -> None:
        container, article = self._stack[-1][1]
        # Per the HTML standard, a nested article is a comment or related content.
        is_reply = name == "article" and article in self._articles_with_prose
        if is_reply or _is_boilerplate(name, attributes, self._in_article()):
            self._furniture.append(len(self._stack))
            if name in _BLOCK_TAGS and not self._in_article():
                self._lines.append(_Line())
        self._elements += 1
        if name in _CONTAINER_TAGS and name != "body":
            container = self._elements
        if name == "article":
            article = article or self._elements
        self._stack.append((name, _ElementContext(container, article)))
        self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, and any unclosed descendants."""
        remaining = self._open[name] - 1
        while self._open[name] > max(remaining, 0):
            self._open[self._stack.pop()[0]] -= 1
            if self._furniture and self._furniture[-1] == len(self._stack):
                self._furniture.pop()

    def _starts_main_content(self, name: str) -> bool:
        """Check if the tag starts main content, meaning open boilerplate wraps it or is unclosed."""
        wrapper = self._stack[self._furniture[-1]][0]
        if (
            name in ("article", "h1")
            and wrapper == "form"
            and len(self._furniture) == 1
        ):
            return True
        if name == "h1" and self._trust_headline:
            return (
                not any(self._open[x] for x in _BOILERPLATE_TAGS)
                and wrapper != "header"
            )
        return name == "main"

    def _in_article(self) -> bool:
        return bool(self._open["article"] or self._open["main"])

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            context = self._stack[-1][1]
            is_menu = (
                self._linked >= self._link_share * len(text) and not context.article
            )
            line = _Line(text, context, self._in_article(), bool(self._open["h1"]))
            self._lines.append(_Line() if is_menu else line)
            if context.article and self._open["p"] and not self._open["header"]:
                self._articles_with_prose.add(context.article)
        self._pieces, self._linked = [], 0


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in _BOILERPLATE_TAGS or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").lower().replace(
        " ", ""
    ):
        return True
    # Ignore heading ids: they repeat the heading text, which may contain any keyword.
    keys = (
        ("class", "role")
        if name[0] == "h" and name[1:].isdigit()
        else ("class", "role", "id")
    )
    tokens = _tokenize_labels(" ".join(values.get(key, "") for key in keys))
    is_site_header = (
        "header" in tokens and not in_article and _ARTICLE_KEYWORDS.isdisjoint(tokens)
    )
    return is_site_header or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)


@lru_cache(maxsize=1024)
def _tokenize_labels(labels: str) -> frozenset[str]:
    hyphenated_labels = _CAMEL_CASE_BOUNDARY.sub("-", labels).lower().split()
    element_labels = (
        f"{label} {hyphenated}"
        for label, hyphenated in zip(labels.lower().split(), hyphenated_labels)
        if not hyphenated.startswith(_MODIFIER_PREFIXES)
    )
    return frozenset(re.findall("[a-z0-9]+", " ".join(element_labels)))
