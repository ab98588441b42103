"""Classify HTML elements by their tags and attributes."""

import re
from enum import IntEnum, IntFlag, auto
from functools import lru_cache, reduce
from operator import or_
from zlib import crc32


class NodeKind(IntEnum):
    """Node categories. ``BOX`` and later values are containers for paragraphs and lists."""

    TEXT = 0
    INLINE = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    LIST = auto()
    ITEM = auto()
    BOX = auto()
    CELL = auto()
    ARTICLE = auto()
    BANNER = auto()
    FORM = auto()
    MARGIN = auto()


class Hint(IntFlag):
    """Semantic hints inferred from keywords in an element's class, id and role."""

    CONTENT = auto()
    BANNER = auto()
    CHROME = auto()
    COMMENTS = auto()
    INSERT = auto()


# HTML elements that begin a new block of text, by kind.
_BLOCK_TAGS = {
    NodeKind.PARAGRAPH: "p pre blockquote figure figcaption caption address summary legend",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 hgroup",
    NodeKind.LIST: "ul ol dl table thead tbody tfoot",
    NodeKind.ITEM: "li dt dd tr",
    NodeKind.BOX: "div section center details fieldset",
    NodeKind.CELL: "td th",
    NodeKind.ARTICLE: "article main",
    NodeKind.BANNER: "header",
    NodeKind.FORM: "form",
    NodeKind.MARGIN: "nav aside footer menu dialog",
}
TAG_KINDS = {
    tag: int(kind) for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()
}

# Void elements have no end tag, raw elements contain no markup, and ignored ones contain no prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = frozenset("script style title textarea iframe noscript noframes".split())
IGNORED_TAGS = frozenset(
    "template svg select button audio video canvas object datalist".split()
)

# Page-level elements are always treated as visible, since some sites hide them until a script runs.
PAGE_TAGS = frozenset(("html", "body"))

# Keywords commonly used to name page components.
HINT_WORDS = {
    Hint.CONTENT: "article body content entry main post prose story text",
    Hint.BANNER: "head header masthead top topbar",
    Hint.CHROME: """
        aside author banner bottom breadcrumb breadcrumbs byline complementary contentinfo copyright
        foot footer legal links login menu meta modal more nav navbar navigation pagination popular
        rail recommended related search share side sidebar social tags teaser trending widget
    """,
    Hint.CHROME | Hint.INSERT: """
        ad ads advert advertisement adverts consent cookie cookies disclaimer gdpr newsletter notice
        popup promo signup sponsor sponsored subscribe
    """,
    Hint.COMMENTS: "comment comments discussion feedback replies reply respond responses thread",
}
_HINTS = {
    word: int(hint) for hint, words in HINT_WORDS.items() for word in words.split()
}

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@lru_cache(maxsize=4096)
def read_attributes(source: str) -> tuple[int, int, bool]:
    """Parse an element's attributes into its hint flags, class hash and hidden flag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hints = reduce(
        or_, (_HINTS.get(word.lower(), 0) for word in _NAME_WORD.findall(names)), 0
    )
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    return hints, crc32(attrs.get("class", "").encode()), is_hidden
