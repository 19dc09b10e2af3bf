"""Parse possibly malformed HTML into text blocks in nested containers, and score the containers."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
    | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# CSS classes that describe a page's state or topic rather than an element's role in the template.
_MODIFIER_PREFIX = re.compile("(?:has|is|no|with|tag|category|author)[-_]")
_SERIAL = re.compile(r"\d\w*")
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_TITLE = re.compile("<title[^<>]*>([^<]*)", re.IGNORECASE)

_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset("article center div form main section td tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = (_HEADING_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure header hgroup li ol p"
    " pre summary table th ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Open elements that a start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate an element's purpose.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog discussion footer gdpr masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Fraction of a layout container's weight propagated to a parent that also contains other prose.
_DECAY = 0.4
_HINT_BONUS = 1.3


def normalize_path(path: str) -> str:
    """Strip serial numbers, as in ``post-417``, so pages with the same template share a path."""
    return _SERIAL.sub("", path)


@dataclass(slots=True, eq=False)
class Container:
    """A block-level element and its ``path`` of tags and classes from the root.

    Counts include all descendants; ``prose`` excludes boilerplate, links and headings.
    """

    parent: "Container | None"
    tag: str
    path: str
    clutter: bool = False
    named_content: bool = False
    in_article: bool = False
    has_headline: bool = False
    under_title: bool = False
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    prose: int = 0
    weight: float = 0.0

    @property
    def score(self) -> float:
        """Heuristic score for how likely this container is to hold the main content."""
        n_hints = (
            self.named_content
            + self.has_headline
            + self.under_title
            + (self.tag == "article")
        )
        return self.weight * _HINT_BONUS**n_hints


class _Block(NamedTuple):
    container: Container
    text: str
    link_characters: int


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    in_link: bool
    muted: bool


class Outline:
    """The containers and text blocks of one page. ``html`` and ``body`` both map to the root."""

    # Longer paths are truncated to their suffix so that deep nesting cannot use quadratic memory.
    MAX_PATH_LENGTH = 512

    def __init__(self, html: str) -> None:
        self._containers = [Container(None, "body", "body")]
        self._blocks: list[_Block] = []
        self._stack = [_OpenElement("", self._containers[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._pending_link_characters = 0
        for text, closing, tag, attributes in _tokenize(html):
            if text:
                self._add_text(_unescape(text))
            if tag in _VOID_TAGS:
                self._separate(tag)
            elif closing:
                self._close(tag)
            elif tag and tag not in ("html", "head", "body"):
                self._open(tag, attributes)
        self._end_block()
        self._mark_clutter()
        self._weigh()
        if title_match := _TITLE.search(html):
            self._mark_title(" ".join(_unescape(title_match[1]).split()))

    def best_path(self) -> str | None:
        """Return the top-scoring container's path (innermost on ties), or None if there is no text."""
        best = max(self._candidates(), key=lambda container: container.score)
        return best.path if best.weight else None

    def resolve(self, winning_paths: Sequence[str]) -> str | None:
        """Return this page's path for the first of ``winning_paths`` that matches text here.

        Each path resolves to an exact match or, failing that, to the highest-scoring container with
        the same normalized path. If no match contains text, the first match is returned.
        """
        by_normalized_path = defaultdict(list)
        for container in self._candidates():
            by_normalized_path[normalize_path(container.path)].append(container)
        matches = [
            max(
                containers,
                key=lambda container: (container.path == path, container.score),
            )
            for path in winning_paths
            if (containers := by_normalized_path.get(normalize_path(path)))
        ]
        return (
            max(matches, key=lambda container: container.weight > 0).path
            if matches
            else None
        )

    def text_at(self, path: str | None) -> str:
        """Return the text of the containers at ``path`` in document order, excluding boilerplate.

        A path cannot distinguish plain ``div`` or ``td`` elements. For these, only the top-scoring
        one is used if it has the headline; otherwise, those with a comparable score are included.
        """
        selected = [
            node for node in self._containers if node.path == path and not node.clutter
        ]
        if selected and path.endswith(("/div", "/td")):
            best = max(selected, key=lambda container: container.score)
            peers = [
                container
                for container in selected
                if container.score >= _DECAY * best.score
            ]
            selected = [best] if best.has_headline or best.under_title else peers
        included = set(selected)
        for container in self._containers:
            if container.parent in included and not container.clutter:
                included.add(container)
        return " ".join(
            block.text for block in self._blocks if block.container in included
        )

    def _candidates(self) -> list[Container]:
        """Return the candidate containers for the main content, children before parents."""
        root, *descendants = self._containers
        return [
            *(node for node in reversed(descendants) if node.tag in _LAYOUT_TAGS),
            root,
        ]

    def _add_text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.muted:
            self._pending.append(text)
            if top.in_link:
                self._pending_link_characters += len(text.strip())

    def _separate(self, tag: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                link_characters = min(self._pending_link_characters, len(text))
                self._blocks.append(
                    _Block(self._stack[-1].container, text, link_characters)
                )
            self._pending, self._pending_link_characters = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        label, words, hidden = _parse_attributes(attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._stack[-1].container.tag in tags_to_close:
                self._close(self._stack[-1].container.tag)
            container = _create_child_container(
                self._stack[-1].container, tag, label, words
            )
            self._containers.append(container)
        elif tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        else:
            container = self._stack[-1].container
            container.links += tag == "a"
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            hidden |= tag in _NON_TEXT_TAGS or not (
                in_code or words.isdisjoint(_BOILERPLATE_WORDS)
            )
        top = self._stack[-1]
        self._stack.append(
            _OpenElement(tag, container, top.in_link or tag == "a", top.muted or hidden)
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants, ignoring unmatched end tags."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and self._stack[-1].tag != "p":
                    return
                self._end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def _mark_clutter(self) -> None:
        """Flag link lists as boilerplate, exempt page wrappers, and propagate the flag downward."""
        root, *descendants = self._containers
        for container, text, link_characters in self._blocks:
            container.characters += len(text)
            container.link_characters += link_characters
        for container in reversed(descendants):
            container.parent.characters += container.characters
            container.parent.link_characters += container.link_characters
            container.parent.links += container.links
            container.parent.has_headline |= container.has_headline
        for container in descendants:
            is_link_dense = container.link_characters >= 0.8 * container.characters
            is_menu = container.links >= 3 and is_link_dense and container.tag != "p"
            has_most_text = (
                container.tag in _LAYOUT_TAGS
                and 2 * container.characters > root.characters
            )
            is_wrapper = container.has_headline and (
                has_most_text or container.tag == "article"
            )
            likely_boilerplate = container.clutter or (
                is_menu and not container.has_headline
            )
            container.clutter = container.parent.clutter or (
                likely_boilerplate and not is_wrapper
            )

    def _weigh(self) -> None:
        """Compute each container's weight from its own prose and its discounted child weights."""
        for container, text, link_characters in self._blocks:
            if not container.clutter:
                container.weight += max(len(text) - link_characters, 1)
                container.prose += (len(text) - link_characters) * (
                    container.tag not in _HEADING_TAGS
                )
        descendants = self._containers[:0:-1]
        for container in descendants:
            container.parent.prose += container.prose
        for container in descendants:
            parent = container.parent
            has_competing_prose = (
                container.prose < parent.prose and not parent.in_article
            )
            discount = (
                _DECAY if container.tag in _LAYOUT_TAGS and has_competing_prose else 1
            )
            parent.weight += discount * container.weight

    def _mark_title(self, title: str) -> None:
        """Find the heading matching most of the title and flag its nearest ancestor with prose."""
        for container, text, _ in self._blocks:
            if (
                container.tag in _HEADING_TAGS
                and 2 * len(text) >= len(title)
                and text in title
            ):
                while container.parent and not (
                    container.prose and container.tag in _LAYOUT_TAGS
                ):
                    container = container.parent
                container.under_title = True
                return


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield the preceding text, end-tag flag, name and attributes of each tag.

    Comments, declarations and raw-text elements such as scripts are emitted with an empty tag name.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_ENDS and not closing:
            tag, position = "", _RAW_TEXT_ENDS[tag].search(html, position).end()
        yield text, bool(closing), tag, attributes
    yield html[position:], False, "", ""


def _unescape(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is still an invalid code point, because
    ``int`` raises on strings with thousands of digits.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's path label, the words in its class, id and role, and a hidden flag."""
    if not attributes:
        return "", set(), False
    values = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _MODIFIER_PREFIX.match(name)
    ]
    element_id = "".join(values.get("id", "").split())
    label = "".join(sorted(f".{name}" for name in classes)) or (
        element_id and f"#{element_id}"
    )
    names = " ".join([*classes, element_id, values.get("role", "")])
    hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return label, set(map(str.lower, _NAME_WORD.findall(names))), hidden


def _create_child_container(
    parent: Container, tag: str, label: str, words: set[str]
) -> Container:
    has_content_hint = tag in ("article", "main") or not words.isdisjoint(
        _CONTENT_WORDS
    )
    is_header = tag == "header" or "header" in words
    is_page_header = is_header and not (parent.in_article or has_content_hint)
    has_boilerplate_hint = tag not in _HEADING_TAGS and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    return Container(
        parent,
        tag,
        f"{parent.path}/{tag}{label}"[-Outline.MAX_PATH_LENGTH :],
        clutter=tag in _BOILERPLATE_TAGS or is_page_header or has_boilerplate_hint,
        named_content=has_content_hint,
        in_article=parent.in_article or tag == "article",
        has_headline=tag in ("h1", "main"),
    )
