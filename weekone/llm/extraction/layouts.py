"""Synthetic labelled pages for training the default model, based on common site layouts.

Words are random letters, so the model can only learn structure. A page identifies its components
with semantic HTML5 tags, descriptive class names, both or neither. Some class names are misleading.
"""

from collections.abc import Callable
from functools import cache
from random import Random
from string import ascii_lowercase

# Maps each page component to its HTML5 tag and commonly used class names.
LAYOUT_ELEMENTS = {
    "page": ("div", "page wrapper container layout main content has-sidebar"),
    "main": ("main", "main content primary main-content"),
    "article": ("article", "article post entry story content post-with-comments"),
    "title": ("header", "article-header entry-header title"),
    "body": ("div", "article-body entry-content text prose"),
    "section": ("section", "section part text-block"),
    "byline": ("div", "byline meta author"),
    "header": ("header", "header masthead site-header top"),
    "menu": ("nav", "nav menu navbar breadcrumbs"),
    "sidebar": ("aside", "sidebar side rail sidebar-content"),
    "widget": ("section", "widget box module"),
    "related": ("aside", "related related-posts more-stories recommended"),
    "teaser": ("article", "teaser card item post"),
    "share": ("div", "share social tags"),
    "advert": ("div", "ad advert sponsored promo banner ad-text"),
    "notice": ("div", "cookie-notice consent disclaimer popup"),
    "comments": ("section", "comments discussion responses post-comments"),
    "comment": ("article", "comment reply item post entry"),
    "remark": ("div", "comment-body comment-content text content"),
    "footer": ("footer", "footer site-footer bottom copyright"),
}

# (template, maximum word count) for article blocks whose markup differs from regular paragraphs.
BLOCK_TEMPLATES = [
    ("<h2>{}</h2>", 9),
    ("<h3>{}</h3>", 6),
    ("<blockquote>{}</blockquote>", 60),
    ("<blockquote><p>{}</p></blockquote>", 60),
    ("<pre>{}</pre>", 40),
    ('<div class="highlight"><pre>{}</pre></div>', 40),
    ("<div>{}</div>", 20),
    ("<div>{}</div>", 90),
    ('<p class="lead">{}</p>', 60),
    ('<p class="text">{}</p>', 60),
]


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_lines)


@cache
def _generate_random_words() -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(20_000)
    ]


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.main_lines: list[str] = []
        self.tagged, self.named = self.random.choices([0, 0.6, 1], k=2)
        self.paragraph_words = self.random.choice([8, 30, 60, 150, 400])
        self.stop_chance = self.random.choice([0, 0.05, 0.1, 0.1, 0.2])
        self.paragraph = self.random.choices(
            ["<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", "<br>{}<br>"],
            [15, 2, 2, 1],
        )[0]
        self.markings: dict[str, tuple[str, str]] = {}
        self.in_table = self.chance(0.12)
        self.unboxed = {
            part for part in ("article", "menu", "share") if self.chance(0.15)
        }
        if self.in_table and self.chance(0.7):
            self.unboxed |= {"article", "menu", "sidebar"}

    def page(self) -> str:
        if self.chance(0.15):
            return self.random.choice([self.article, self.article, self.passages])()
        if self.chance(0.22):
            return self.sparse_page()
        main = (
            self.article()
            + self.maybe(0.3, self.related)
            + self.maybe(0.45, self.comments)
        )
        if self.chance(0.5):
            main = self.box("main", main)
        columns = [main, self.maybe(0.5, self.sidebar)]
        self.random.shuffle(columns)
        content = "".join(columns)
        if self.in_table:
            cells = "<td>".join([self.maybe(0.5, self.menu), *columns])
            content = f"<table><tr><td>{cells}</table>"
        elif self.chance(0.4):
            content = self.box("page", content)
        top = [self.maybe(0.6, part) for part in (self.header, self.menu, self.advert)]
        top.insert(self.random.randint(0, 3), self.maybe(0.3, self.notice))
        bottom = [
            self.maybe(0.2, part) for part in (self.advert, self.form, self.notice)
        ]
        bottom.insert(self.random.randint(2, 3), self.maybe(0.9, self.footer))
        body = "".join([*top, content, *bottom])
        if self.chance(0.03):
            return f"<form>{body}</form>"
        return self.box("page", body) if self.chance(0.3) else body

    def sparse_page(self) -> str:
        """Generate a page with one paragraph or no article, distinguishable only by class names."""
        self.named, self.unboxed = 1, set()
        builders = [self.form, self.notice, self.comments, self.advert, self.sidebar]
        builders += [self.marked] * 4
        content = self.maybe(0.4, self.prose)
        content = content or self.several(1, 2, lambda: self.random.choice(builders)())
        if self.chance(0.5):
            content = self.box(self.random.choice(["main", "article"]), content)
        nesting_depth = self.random.choice([0, 0, 1, 3, 12])
        content = "<div>" * nesting_depth + content + "</div>" * nesting_depth
        top = self.maybe(0.3, self.header) + self.maybe(0.3, self.menu)
        return top + content + self.maybe(0.3, self.footer)

    def article(self) -> str:
        tag = self.random.choices(["h1", "h2", ""], [16, 2, 2])[0]
        build_headline = self.kept_link if self.chance(0.1) else self.kept
        title = f"<{tag}>{build_headline(1, 12)}</{tag}>" if tag else ""
        title += self.maybe(0.2, lambda: self.called("byline", "div", self.words(2, 6)))
        if self.chance(0.2):
            title = self.box("title", title)
        if self.chance(0.2):
            body = self.several(2, 4, self.section)
        else:
            body = self.passages()
        if self.chance(0.4):
            body = self.box("body", body)
        ending = self.maybe(0.25, self.share) + self.maybe(0.08, self.comments)
        return self.box(
            "article", title + body + ending + self.maybe(0.05, self.footer)
        )

    def section(self) -> str:
        return self.box("section", self.passages()) + self.maybe(0.3, self.marked)

    def passages(self) -> str:
        boilerplate = [
            self.marked,
            self.marked,
            self.marked,
            self.related,
            self.share,
            self.form,
        ]
        markup = self.maybe(0.05, self.marked) + self.prose()
        for _ in range(self.random.choice([0, 0, 1, 2, 4, 7, 13])):
            markup += self.maybe(0.15, self.random.choice(boilerplate)) + self.passage()
        return markup + self.maybe(0.1, self.marked)

    def prose(self) -> str:
        return self.paragraph.format(self.kept(1, self.paragraph_words, inserts=True))

    def passage(self) -> str:
        if self.chance(0.65):
            return self.prose()
        if self.chance(0.15):
            return (
                f"<ul>{self.several(2, 6, lambda: f'<li>{self.kept(1, 25)}</li>')}</ul>"
            )
        if self.chance(0.08):
            rows = self.several(
                2, 4, lambda: f"<tr><td>{self.kept(1, 4)}<td>{self.kept(1, 8)}"
            )
            return f"<table>{rows}</table>"
        if self.chance(0.25):
            tag = self.random.choice(["h2", "p"])
            return f"<{tag}>{self.kept_link(1, 16)}</{tag}>{self.prose()}"
        template, max_words = self.random.choice(BLOCK_TEMPLATES)
        return template.format(self.kept(1, max_words)) + self.maybe(0.7, self.prose)

    def marked(self) -> str:
        """Generate an advert, notice or comments block identifiable only by its class name."""
        part = self.random.choice(["advert", "advert", "notice", "comments"])
        tag = self.random.choice(["div", "div", "p", "p", "span", "ul"])
        max_words = self.random.choice([8, 25, 90])
        if tag == "ul":
            return self.called(
                part, tag, self.several(1, 4, lambda: f"<li>{self.words(2, max_words)}")
            )
        inner = self.blurb() if tag == "div" else self.words(2, max_words)
        return self.called(part, tag, self.link(12) if self.chance(0.15) else inner)

    def comments(self) -> str:
        author_template = self.random.choice(
            ["<b>{}</b>", "<div><a>{}</a></div>", "<h4>{}</h4>", ""]
        )
        reply_link = self.maybe(0.4, self.link)
        wrap_body = self.chance(0.4)
        as_list = self.chance(0.25)
        max_words = self.random.choice([15, 50, 120])

        def build_comment() -> str:
            body = self.several(
                1, 1 + self.chance(0.3), lambda: f"<p>{self.words(3, max_words)}</p>"
            )
            body = self.box("remark", body) if wrap_body else body
            inner = author_template.format(self.words(1, 4)) + body + reply_link
            return f"<li>{inner}</li>" if as_list else self.box("comment", inner)

        thread = self.several(1, 7, build_comment)
        thread = f"<ol>{thread}</ol>" if as_list else thread
        heading = self.maybe(0.6, self.heading)
        form = self.maybe(0.3, self.form)
        return self.box("comments", heading + thread + form)

    def header(self) -> str:
        logos = [
            "<a>{}</a>",
            "<h1><a>{}</a></h1>",
            "<h1>{}</h1>",
            "<div>{}</div>",
            "<h2>{}</h2>",
        ]
        logo = self.random.choice(logos).format(self.words(1, 3))
        tagline = self.maybe(0.4, lambda: f"<p>{self.words(3, 14)}</p>")
        return self.box("header", logo + tagline + self.maybe(0.5, self.menu))

    def footer(self) -> str:
        return self.box(
            "footer", self.maybe(0.4, self.links) + self.several(1, 2, self.blurb)
        )

    def sidebar(self) -> str:
        if self.chance(0.2):
            return self.box("sidebar", self.blurb())
        builders = [
            self.links,
            self.links,
            self.blurb,
            self.blurb,
            self.advert,
            self.form,
        ]

        def build_widget() -> str:
            inner = self.maybe(0.7, self.heading) + self.random.choice(builders)()
            return self.box("widget", inner) if self.chance(0.6) else inner

        return self.box("sidebar", self.several(1, 3, build_widget))

    def related(self) -> str:
        def build_teaser() -> str:
            return self.box(
                "teaser", f"<h3><a>{self.words(3, 9)}</a></h3>{self.blurb()}"
            )

        inner = self.links(9) if self.chance(0.6) else self.several(2, 4, build_teaser)
        return self.box("related", self.maybe(0.7, self.heading) + inner)

    def menu(self) -> str:
        return self.box("menu", self.links())

    def share(self) -> str:
        return self.box(
            "share", self.maybe(0.4, lambda: self.words(1, 2)) + self.links()
        )

    def advert(self) -> str:
        return self.box("advert", self.blurb() if self.chance(0.7) else self.link(12))

    def notice(self) -> str:
        return self.box("notice", self.blurb() + self.maybe(0.4, self.link))

    def form(self) -> str:
        tag = self.random.choice(["h1", "h2"])
        title = self.maybe(0.4, lambda: f"<{tag}>{self.words(1, 4)}</{tag}>")
        field_template = self.random.choice(
            ["<label>{}</label><input>", "<p>{}<input></p>"]
        )
        fields = self.several(1, 3, lambda: field_template.format(self.words(1, 6)))
        return f"<form>{title}{self.maybe(0.6, self.blurb)}{fields}</form>"

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            separator = self.random.choice([" ", " | ", "<br>"])
            return self.several(1, 7, lambda: self.link(max_words) + separator)
        items = self.several(2, 7, lambda: f"<li>{self.link(max_words)}</li>")
        return f"<ul>{items}</ul>"

    def link(self, max_words: int = 2) -> str:
        return f"<a>{self.words(1, max_words)}</a>"

    def heading(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def blurb(self) -> str:
        text = self.words(1, self.random.choice([8, 20, 60]))
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def kept(self, min_words: int, max_words: int, inserts: bool = False) -> str:
        """Record a main-text block and return its markup. ``inserts`` allows inline boilerplate."""
        text = self.words(min_words, self.random.randint(min_words, max_words))
        self.main_lines.append(text)
        words = text.split()
        num_inline_tags = self.random.choice([0, 0, 1, 3]) if len(words) > 6 else 0
        for tag in self.random.choices(["a", "b"], k=num_inline_tags):
            index = self.random.randrange(len(words))
            words[index] = f"<{tag}>{words[index]}</{tag}>"
        index = self.random.randrange(len(words))
        if len(words) > 3 and self.chance(0.03):
            words[index] = self.called("byline", "span", words[index])
        elif inserts and self.chance(0.05):
            part = self.random.choice(["advert", "notice", "comments"])
            words.insert(
                index + self.chance(0.5), self.called(part, "span", self.words(2, 14))
            )
        return " ".join(words)

    def kept_link(self, min_words: int, max_words: int) -> str:
        self.main_lines.append(self.words(min_words, max_words))
        return f"<a>{self.main_lines[-1]}</a>"

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        words = self.random.choices(_generate_random_words(), k=count)
        num_periods = int(count * self.stop_chance + self.random.random())
        for index in self.random.sample(range(count), num_periods):
            words[index] += "."
        return " ".join(words)

    def box(self, part: str, inner: str) -> str:
        """Wrap ``inner`` in this page's container element for ``part``, if it has one."""
        if part in self.unboxed:
            return f"<br>{inner}<br>"
        if part not in self.markings:
            tag, class_names = LAYOUT_ELEMENTS[part]
            fallback = self.random.choice(
                ["", f"x{len(self.markings)}", f"x{len(self.markings)}"]
            )
            class_name = (
                self.random.choice(class_names.split())
                if self.chance(self.named)
                else fallback
            )
            self.markings[part] = tag if self.chance(self.tagged) else "div", class_name
        tag, class_name = self.markings[part]
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def called(self, part: str, tag: str, inner: str) -> str:
        return f'<{tag} class="{self.random.choice(LAYOUT_ELEMENTS[part][1].split())}">{inner}</{tag}>'

    def several(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, probability: float, build: Callable[[], str]) -> str:
        return build() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
