"""Parse HTML, including malformed markup, into flat text blocks in a single pass without building a DOM tree."""

import codecs
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tillmark.llm.batches import arrow_batch_udf, slice_by_bytes
from tillmark.llm.documents import utf8_bytes

# Page regions, inferred from a block's enclosing markup. "furniture" is site boilerplate such as menus and footers.
PLAIN = "plain"
MAIN = "main"
ARTICLE = "article"
FURNITURE = "furniture"

# HTML elements grouped by layout and parsing behaviour.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_ELEMENTS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())

# Elements and class, id or role keywords that identify a region. Everything in a secondary element is boilerplate.
_SECONDARY_ELEMENTS = frozenset("aside dialog footer menu nav".split())
_SECONDARY_WORDS = frozenset(
    "comment comments complementary contentinfo disqus recommended related replies".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs consent cookie cookies copyright footer login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# Combined with an article keyword, as in "entry-content", these identify an article even inside a sidebar wrapper.
_BODY_WORDS = frozenset("body content text".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?![^\s/>])|\Z", re.IGNORECASE) for name in _RAW_TEXT
}
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" describe an element's content, not its own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Kana and Han are written without spaces and average about two characters per word.
_UNSPACED_WORD = re.compile("[ぁ-ヺ一-龥]{2}")

_DECLARED_CHARSET = re.compile(
    rb"""<meta\s[^<>]*?charset\s*+=\s*+["']?([\w-]+)""", re.IGNORECASE
)
# Charsets that browsers decode with a superset of the declared encoding.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

_BATCH_BYTES = 1 << 20


def extract_text_blocks(html: Column | str) -> Column:
    """Return non-empty blocks in page order, with ``text``, ``words``, ``link_density``, ``region`` and ``is_heading``.

    Non-inline tags end a block. Character references are decoded and whitespace is collapsed to a
    single space. Scripts, styles, controls, hidden elements and null pages produce no text.
    Binary input that is not valid UTF-8 is decoded using its byte-order mark or declared charset.
    """

    @arrow_batch_udf(
        "array<struct<text string, words int, link_density double, region string, is_heading boolean>>"
    )
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "text": "string",
            "words": "int32",
            "link_density": "double",
            "region": "string",
            "is_heading": "bool",
        }
        for pages in slice_by_bytes(batches, _BATCH_BYTES):
            page_blocks = [
                _parse_blocks(_decode_html(page)) for page in pages.to_pylist()
            ]
            yield pa.array(page_blocks, pa.list_(pa.struct(fields)))

    return parse_pages(utf8_bytes(html))


def _decode_html(page: bytes) -> str:
    with suppress(UnicodeError):
        return page.decode("utf-8-sig")
    if page.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return page.decode("utf-16", "replace")
    if charset_match := _DECLARED_CHARSET.search(page):
        with suppress(LookupError, UnicodeError):
            encoding = codecs.lookup(charset_match[1].decode()).name
            # A valid declaration decodes unchanged in its own charset. Re-encoding rejects lone surrogates.
            if b"<meta".decode(encoding) == "<meta":
                return (
                    page.decode(_ENCODING_SUPERSETS.get(encoding, encoding), "replace")
                    .encode()
                    .decode()
                )
    return page.decode("utf-8-sig", "replace")


class _Scope(NamedTuple):
    """An open element and the context that applies to its text."""

    name: str = ""
    region: str = PLAIN
    sidelined: bool = False
    hidden: bool = False
    in_link: bool = False
    in_heading: bool = False

    def entering(self, name: str, raw_attributes: str) -> "_Scope":
        if name in ("html", "body"):
            return self._replace(name=name)
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        hint_text = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        is_container = name not in _INLINE and name not in _HEADINGS
        hints = (
            set(
                map(
                    str.lower, _HINT_WORD.findall(_DESCRIPTIVE_CLASS.sub("", hint_text))
                )
            )
            if is_container
            else set()
        )
        is_secondary = (
            self.sidelined
            or name in _SECONDARY_ELEMENTS
            or bool(hints & _SECONDARY_WORDS)
        )
        is_hidden = (
            name in _SKIPPED_ELEMENTS
            or "hidden" in attributes
            or bool(_NOT_DISPLAYED.search(attributes.get("style", "")))
        )
        return _Scope(
            name,
            (
                FURNITURE
                if is_secondary
                else self._region_of(name, attributes.get("role"), hints)
            ),
            is_secondary,
            self.hidden or is_hidden,
            self.in_link or name == "a" and "href" in attributes,
            self.in_heading or name in _HEADINGS,
        )

    def _region_of(self, name: str, role: str | None, hints: set[str]) -> str:
        if "article" in (name, role):
            return ARTICLE
        if "main" in (name, role):
            return ARTICLE if self.region == ARTICLE else MAIN
        is_page_header = "header" in (name, *hints) and self.region != ARTICLE
        if name == "form" or is_page_header or hints & _BOILERPLATE_WORDS:
            return FURNITURE
        if hints & _ARTICLE_WORDS and (self.region != FURNITURE or hints & _BODY_WORDS):
            return ARTICLE
        return MAIN if hints & _MAIN_WORDS and self.region == PLAIN else self.region


class _PageParseState:
    """Tracks open elements and completed blocks while parsing a page."""

    def __init__(self) -> None:
        self.blocks: list[tuple] = []
        self._scopes = [_Scope()]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked_characters = 0

    def text(self, raw: str) -> None:
        if raw and not self._scopes[-1].hidden:
            self._parts.append(
                unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            if self._scopes[-1].in_link:
                self._linked_characters += sum(map(len, self._parts[-1].split()))

    def tag(self, name: str, raw_attributes: str, is_closing: bool) -> None:
        if name == "br":
            self.text(" ")
        elif name not in _INLINE and name not in _RAW_TEXT:
            self.end_block()
        if is_closing:
            self._close(name)
        elif (
            name not in _VOID
            and name not in _RAW_TEXT
            and not (name in _SKIPPED_ELEMENTS and raw_attributes.endswith("/"))
        ):
            if (
                name not in _INLINE
                and name not in _SKIPPED_ELEMENTS
                and not self._scopes[-1].hidden
            ):
                self._close("p")
            if self._scopes[-1].name == name and (
                name == "p" or name in _CLOSED_BY_SIBLING
            ):
                self._close(name)
            self._scopes.append(self._scopes[-1].entering(name, raw_attributes))
            self._open[name] += 1

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text, scope = " ".join(words), self._scopes[-1]
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            word_count = len(words) + (
                0 if text.isascii() else len(_UNSPACED_WORD.findall(text))
            )
            self.blocks.append(
                (text, word_count, link_density, scope.region, scope.in_heading)
            )
        self._parts, self._linked_characters = [], 0

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its unclosed descendants."""
        while self._open[name]:
            closed_name = self._scopes.pop().name
            self._open[closed_name] -= 1
            if closed_name == name:
                return


def _parse_blocks(html: str) -> list[tuple]:
    state, position = _PageParseState(), 0
    while match := _MARKUP.search(html, position):
        state.text(html[position : match.start()])
        position = match.end()
        closing_slash, name, raw_attributes = match.groups("")
        if name := name.lower():
            state.tag(name, raw_attributes, bool(closing_slash))
            if (
                name in _RAW_TEXT
                and not closing_slash
                and not raw_attributes.endswith("/")
            ):
                position = _RAW_TEXT_ENDS[name].search(html, position).start()
    state.text(html[position:])
    state.end_block()
    return state.blocks
