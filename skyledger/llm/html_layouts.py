"""Synthetic training pages for the content extraction model.

The pages cover common article layouts: semantic tags, descriptive class names, arbitrary or missing
class names, and tables. The text is random filler, since the model uses text structure rather than
topic. Each page has its main content labelled in the same way as a manually annotated page.
"""

import random
from string import ascii_lowercase

from skyledger.llm.html_blocks import LABEL_ATTRIBUTE, ROLE_KEYWORDS

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_BOILERPLATE_PHRASES = {
    "footer": "© All rights reserved.",
    "sidebar": "Related",
    "notice": "We use cookies.",
    "advert": "Advertisement",
    "form": "Subscribe",
    "comments": "Comments",
}


def layout_page(seed: int) -> str:
    """Generate the labelled HTML page for a given seed."""
    return _LayoutGenerator(seed).page()


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        # Probabilities that a section gets a semantic tag or, failing that, a descriptive class name.
        styles = [(1, 1), (1, 0), (0, 1), (0.5, 0.6), (0, 0), (0, 0)]
        self.tagged, self.named = self.random.choice(styles)
        self.idle_names = self.random.choice([ascii_lowercase, "c", [""]])
        self.headline = self.words(3, 10)

    def page(self) -> str:
        site_name = self.words(1, 2)
        title = self.random.choice(
            [self.headline, f"{self.headline} | {site_name}", site_name]
        )
        note = self.main_text("div", self.prose())
        article = self.random.choices([self.article(), note, ""], [96, 3, 1])[0]
        body = article if self.chance(0.08) else self.site_around(article, site_name)
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def site_around(self, article: str, site_name: str) -> str:
        top = self.some(
            0.5, self.notice, lambda: self.masthead(site_name), self.menu, self.advert
        )
        below = self.some(
            0.35, self.share, self.sidebar, self.comments, self.form, self.advert
        )
        centre = self.some(0.2, self.menu, self.advert) + article + below
        if self.chance(0.5):
            centre = self.part("main", centre)
        left = self.some(0.3, self.sidebar)
        right = self.some(0.3, self.sidebar, self.comments)
        middle = left + centre + right
        if self.chance(0.12):
            right_cell = right or self.blurb()
            middle = f"<table><tr><td>{left}<td>{article}<td>{right_cell}<tr><td>{below}</table>"
        body = top + middle + self.some(0.85, self.footer) + self.some(0.2, self.notice)
        if self.chance(0.3):
            wrapper_class = self.random.choice(
                ["page", "wrap", "has-sidebar", "with-ads", "content"]
            )
            return f'<div class="{wrapper_class}">{body}</div>'
        return f"<form>{body}</form>" if self.chance(0.05) else body

    def article(self) -> str:
        tag = self.random.choice(["h1"] * 12 + ["h2", "h2", "div"])
        header = self.main_text(tag, self.headline) if self.chance(0.75) else ""
        if self.chance(0.1):
            lines = "<br><br>".join(
                self.prose() for _ in range(self.random.randint(2, 5))
            )
            tag = self.random.choice(["div", "td"])
            return self.main_text(
                tag, header + lines, self.random.choice(self.idle_names)
            )
        if self.named and self.chance(0.3):
            header += f'<div class="byline">{self.words(2, 6)}</div>'
        if self.chance(0.2):
            header = self.part("header", header)
        body = self.sections()
        body += self.some(
            0.12, self.share, self.footer, self.comments, self.sidebar, self.form
        )
        role = self.random.choice(["article", "article", "main"])
        variants = [
            self.part(role, header + body),
            header + self.part(role, body),
            header + body,
        ]
        return self.random.choices(variants, [14, 2, 2])[0]

    def sections(self) -> str:
        paragraph_tag = self.random.choice(["p"] * 6 + ["div"])
        template = self.random.choice(
            ["{}"] * 12 + ["<div>{}</div>", "<div><div>{}</div></div>"]
        )
        count = self.random.choice([1, 1, 1, 2, 4])
        passages = [self.passage(paragraph_tag, template) for _ in range(count)]
        if count == 1 and self.chance(0.7):
            return passages[0]
        tag = self.random.choice(["div", "section"])
        class_name = self.random.choice(
            ["text", "entry-content"] if self.named else self.idle_names
        )
        containers = (
            f'<{tag} class="{class_name}">{passage}</{tag}>' for passage in passages
        )
        return "".join(
            container + self.some(0.2, self.advert) for container in containers
        )

    def passage(self, paragraph_tag: str, template: str) -> str:
        def build_paragraph() -> str:
            return template.format(self.main_text(paragraph_tag, self.prose()))

        fragments = [build_paragraph()]
        for _ in range(self.random.choice([0, 1, 2, 3, 5, 9])):
            fragments.append(
                self.some(0.04, self.advert, self.sidebar, self.form, self.notice)
            )
            fragments.append(
                self.some(0.25, self.formatted_text) + self.some(0.9, build_paragraph)
            )
        return "".join(fragments)

    def formatted_text(self) -> str:
        def build_items(template: str, max_words: int) -> str:
            count = self.random.randint(2, 4)
            return "".join(
                template.format(self.words(1, max_words)) for _ in range(count)
            )

        content_by_tag = {
            "h2": self.words(1, 8),
            "h3": self.words(1, 8),
            "ul": build_items("<li>{}</li>", 20),
            "ol": build_items("<li>{}.", 30),
            "dl": build_items("<dt>{0}<dd>{0}.", 8),
            "blockquote": self.random.choice(["{}", "<p>{}</p>"]).format(self.prose()),
            "pre": self.words(3, 30),
            "figure": f"<img><figcaption>{self.words(3, 15)}</figcaption>",
            "table": build_items("<tr><th>{0}<td>{0}<td>{0}", 4),
        }
        return self.main_text(*self.random.choice(list(content_by_tag.items())))

    def masthead(self, site_name: str) -> str:
        tag = self.random.choice(["h1", "div", "div"])
        brand = f"<a href=/>{site_name}</a>" if self.chance(0.5) else site_name
        return self.part(
            "header", f"<{tag}>{brand}</{tag}>" + self.some(0.4, self.blurb, self.menu)
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def share(self) -> str:
        return self.part("share", self.links(1))

    def notice(self) -> str:
        button = f"<button>{self.word()}</button>" if self.chance(0.5) else ""
        return self.part("notice", self.blurb("notice") + button)

    def advert(self) -> str:
        ad_text = self.blurb("advert")
        return self.part(
            "advert", f"<a href=/>{ad_text}</a>" if self.chance(0.3) else ad_text
        )

    def form(self) -> str:
        fields = (
            f"<label>{self.words(1, 4)}</label><input><button>{self.word()}</button>"
        )
        return f"<form>{self.blurb('form') if self.chance(0.6) else ''}{fields}</form>"

    def footer(self) -> str:
        return self.part(
            "footer", self.some(0.4, self.menu, self.blurb) + self.blurb("footer")
        )

    def sidebar(self) -> str:
        template = "<div><h4><a href=/>{}</a></h4>{}</div>"
        teasers = "".join(
            template.format(self.words(3, 8), self.blurb()) for _ in range(2)
        )
        content = self.random.choice(
            [self.links(8), teasers, self.blurb(), self.blurb() * 2]
        )
        return self.part("sidebar", self.heading("sidebar") + content)

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        author = self.random.choice(
            ["<b>{}</b>", "<div><a href=/>{}</a></div>", "<h4>{}</h4>", ""]
        )
        repeats = self.random.choice([1, 1, 4])
        entries = "".join(
            f"<{tag}>{author.format(self.words(1, 3))}<p>{self.prose() * repeats}</p></{tag}>"
            for _ in range(self.random.randint(1, 4))
        )
        return self.part("comments", self.heading("comments") + entries)

    def part(self, role: str, content: str) -> str:
        if role in _SEMANTIC_TAGS and self.chance(self.tagged):
            return f"<{_SEMANTIC_TAGS[role]}>{content}</{_SEMANTIC_TAGS[role]}>"
        use_role_class = self.chance(self.named)
        class_name = self.random.choice(
            ROLE_KEYWORDS[role].split() if use_role_class else self.idle_names
        )
        may_be_paragraph = use_role_class and "<" not in content
        tag = self.random.choice(["div"] * 4 + ["p" if may_be_paragraph else "section"])
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def main_text(self, tag: str, content: str, class_name: str = "") -> str:
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="true">{content}</{tag}>'

    def heading(self, role: str) -> str:
        tag = self.random.choice(["h2", "h3", "h4"])
        text = _BOILERPLATE_PHRASES[role] if self.chance(0.5) else self.words(1, 3)
        return f"<{tag}>{text}</{tag}>" if self.chance(0.6) else ""

    def links(self, max_words: int) -> str:
        count = self.random.randint(2, 5)
        links = [f"<a href=/>{self.words(1, max_words)}</a>" for _ in range(count)]
        if self.chance(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return self.random.choice([" ", " | "]).join(links)

    def blurb(self, role: str | None = None) -> str:
        text = self.words(3, self.random.choice([10, 25, 90])) + self.random.choice(
            [".", ".", ""]
        )
        if role and self.chance(0.4):
            text = f"{_BOILERPLATE_PHRASES[role]} {text}"
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def prose(self) -> str:
        text = self.words(1, self.random.choice([3, 12, 40, 90, 150]))
        if self.chance(0.2):
            text += f" <a href=/>{self.words(1, 4)}</a> {self.words(2, 20)}"
        if self.chance(0.03):
            text += " " + self.random.choice(list(_BOILERPLATE_PHRASES.values()))
        return text + self.random.choice(["."] * 8 + ["", ":"])

    def words(self, min_words: int, max_words: int) -> str:
        vocabulary = [self.word() for _ in range(3)]
        return " ".join(
            self.random.choices(vocabulary, k=self.random.randint(min_words, max_words))
        )

    def word(self) -> str:
        return "".join(
            self.random.choices(ascii_lowercase, k=self.random.randint(3, 8))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, probability: float, *builders) -> str:
        """Call each builder with the given probability and concatenate the results in random order."""
        selected = [builder for builder in builders if self.chance(probability)]
        return "".join(
            builder() for builder in self.random.sample(selected, len(selected))
        )
