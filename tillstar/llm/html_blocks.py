"""Parse HTML into text blocks annotated with structural features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Tags, roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Maps a start tag to the elements it implicitly closes when one is the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Matches a comment, declaration or tag. As in a browser, unterminated markup runs to the end of the
# page, so no input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<ends>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Inside raw text elements, only the matching end tag is treated as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Used to truncate numeric character references, since Python rejects integers with thousands of
# digits. Eight digits are already outside the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a layout or a topic, such as "has-sidebar" or "tag-cookies".
DESCRIPTIVE_NAME_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Block:
    """Text between two block boundaries.

    `depth` is the number of enclosing block elements, and `shared_depth` is how many of them also
    enclose the previous block. `article_depth` and `main_depth` are the depths of the enclosing
    article and main elements, or 0 outside them. `is_furniture` flags boilerplate.
    """

    text: str
    link_density: float
    tag: str
    is_furniture: bool
    depth: int
    shared_depth: int
    article_depth: int
    main_depth: int


class _Scope(NamedTuple):
    """An open element and the parser state that applies to its content."""

    tag: str = ""
    block: str = ""
    depth: int = 0
    article_depth: int = 0
    main_depth: int = 0
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    header: bool = False


def parse_blocks(html: str, trust_wrappers: bool = True) -> list[Block]:
    """Return the non-empty text blocks in document order.

    Accepts any string; unclosed elements end with the input. If `trust_wrappers` is false, forms
    and class names do not mark the ancestors of an `h1` as boilerplate.
    """
    parser, position = _BlockParser(trust_wrappers), 0
    while markup := MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if markup["ends"]:
            parser.close(tag)
        elif tag in RAW_TEXT_END_PATTERNS and not markup[0].endswith("/>"):
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            pairs = ATTRIBUTE_PATTERN.findall(markup["attributes"])
            parser.open(
                tag, {name.lower(): value.strip("\"'") for name, value in pairs}
            )
            if markup[0].endswith("/>") and tag != "a":
                parser.close(tag)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self, trust_wrappers: bool) -> None:
        self.blocks: list[Block] = []
        self._trust_wrappers = trust_wrappers
        self._scopes = [_Scope()]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._shared_depth = 0
        self._after_break = False

    def open(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS and not self._scopes[-1].unseen:
            self.end_block()
            while (
                block := self._scopes[-1].block
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self.close(block)
        if tag == "h1" and not self._trust_wrappers:
            self._clear_wrappers()
        if tag not in VOID_TAGS:
            self._scopes.append(self._scope_of(tag, attrs))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        while self._open[tag]:
            if self._scopes[-1].depth > self._scopes[-2].depth:
                self.end_block()
                self._shared_depth = min(self._shared_depth, self._scopes[-2].depth)
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, escaped_text: str) -> None:
        scope = self._scopes[-1]
        if escaped_text and not scope.unseen:
            text = unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", escaped_text))
            self._parts.append(text)
            self._link_chars += len(" ".join(text.split())) if scope.link else 0
            self._after_break = self._after_break and text.isspace()

    def end_block(self) -> None:
        scope = self._scopes[-1]
        if text := " ".join("".join(self._parts).split()):
            is_title = scope.block in HEADINGS and bool(
                scope.article_depth or scope.main_depth
            )
            block = Block(
                text=text,
                link_density=self._link_chars / len(text),
                tag=scope.block,
                is_furniture=scope.furniture or scope.header and not is_title,
                depth=scope.depth,
                shared_depth=self._shared_depth,
                article_depth=scope.article_depth,
                main_depth=scope.main_depth,
            )
            self.blocks.append(block)
            self._shared_depth = scope.depth
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _clear_wrappers(self) -> None:
        index = len(self._scopes) - 1
        while self._scopes[index].furniture and not any(
            map(self._open.get, BOILERPLATE_TAGS)
        ):
            self._scopes[index] = self._scopes[index]._replace(furniture=False)
            index -= 1

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        else:
            self._parts.append(" ")
            self._after_break = True

    def _scope_of(self, tag: str, attrs: dict[str, str]) -> _Scope:
        parent = self._scopes[-1]
        if parent.unseen or tag in NON_TEXT_TAGS:
            return parent._replace(tag=tag, unseen=True)
        names = (
            _extract_name_words(attrs)
            if attrs and tag not in ("html", "body", "main")
            else set()
        )
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        is_boilerplate = is_hidden or not BOILERPLATE_WORDS.isdisjoint(names)
        if tag not in BLOCK_TAGS:
            in_code = self._open["pre"] or self._open["code"]
            in_link = parent.link or tag == "a" and "href" in attrs
            return parent._replace(
                tag=tag, link=in_link, unseen=is_boilerplate and not in_code
            )

        depth = parent.depth + 1
        is_main = tag == "main" or attrs.get("role") == "main"
        is_article = tag == "article" and not parent.article_depth
        if is_main:
            parent = parent._replace(furniture=False, header=False)
        # Treat a nested article as a reader comment, and therefore as boilerplate.
        is_boilerplate |= (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or tag == "article"
            and not is_article
        )
        return parent._replace(
            tag=tag,
            block=tag,
            depth=depth,
            article_depth=depth if is_article else parent.article_depth,
            main_depth=depth if is_main else parent.main_depth,
            furniture=parent.furniture or is_boilerplate,
            header=parent.header or tag == "header" or "header" in names,
        )


def _extract_name_words(attrs: dict[str, str]) -> set[str]:
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    return {
        word.lower()
        for word in NAME_WORD_PATTERN.findall(DESCRIPTIVE_NAME_PATTERN.sub("", names))
    }
