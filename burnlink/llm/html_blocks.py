"""Cut an HTML page into its leaf blocks: runs of text between block-level tags, with their ancestors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
UNSHOWN = {"script", "style", "noscript", "template"}
# Tags that an opening tag closes if they are still open within the same parent.
CLOSES = {tag: {"p"} for tag in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
CLOSES |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
BOUNDS = set("article aside blockquote body div dl fieldset footer form header main nav ol section table ul".split())
CUT_OFF_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
NAMES = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text; `around` names the elements it lies in, as "in TAG" and "named NAME", and `tag` is the innermost one."""

    text: str
    tag: str
    around: frozenset[str]
    link_chars: int
    label: int | None


class _Blocks(HTMLParser):
    """Collects blocks with running counts of what is open, so that deep pages take no longer than flat ones."""

    def __init__(self, known: Container[str] | None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.open: list[tuple[str, list[str], int | None]] = []
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.link_chars = 0
        # Open tags, altogether and since each open bound; the open block-level tags and labels in order.
        self.count: Counter[str] = Counter()
        self.levels: list[Counter[str]] = [Counter()]
        self.tags: list[str] = [""]
        self.labels: list[int | None] = [None]
        self.features: Counter[str] = Counter()
        self.around: frozenset[str] | None = None

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            if self.around is None:
                self.around = frozenset(self.features)
            self.blocks.append(Block(text, self.tags[-1], self.around, self.link_chars, self.labels[-1]))
        self.pieces, self.link_chars = [], 0

    def push(self, tag: str, names: list[str], label: int | None) -> None:
        features = [f"named {name}" for name in names] + [f"in {tag}"] * (tag not in INLINE)
        features = [f for f in features if self.known is None or f in self.known]
        self.open.append((tag, features, label))
        for feature in features:
            self.features[feature] += 1
            if self.features[feature] == 1:
                self.around = None
        self.count[tag] += 1
        self.levels[-1][tag] += 1
        if tag in BOUNDS:
            self.levels.append(Counter())
        if tag not in INLINE:
            self.tags.append(tag)
        if label is not None:
            self.labels.append(label)

    def pop(self) -> str:
        tag, features, label = self.open.pop()
        for feature in features:
            self.features[feature] -= 1
            if not self.features[feature]:
                del self.features[feature]
                self.around = None
        if tag in BOUNDS:
            self.levels.pop()
        self.count[tag] -= 1
        self.levels[-1][tag] -= 1
        if tag not in INLINE:
            self.tags.pop()
        if label is not None:
            self.labels.pop()
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.end_block()
            closed = CLOSES.get(tag, ())
            while any(self.levels[-1][t] for t in closed if t not in BOUNDS):
                while self.pop() not in closed:
                    pass
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        told = dict(attrs)
        names = NAMES.findall(" ".join(told.get(k) or "" for k in ("class", "id", "role")).lower())
        label = told.get("data-main-text")
        self.push(tag, names, int(label) if label in ("0", "1") else None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if (self.levels[-1] if tag in INLINE else self.count)[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not any(self.count[tag] for tag in UNSHOWN):
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.count["a"] else 0


def page_blocks(html: str | None, known: Container[str] | None = None) -> list[Block]:
    """The leaf blocks of a page in order, with character references decoded and white space collapsed.

    Comments, scripts and styles have no text, nor has a tag cut off at the end. An element's
    `data-main-text` attribute, 1 or 0, labels the blocks in it for training. With `known`, blocks tell only those of the
    elements around them.
    """
    parser = _Blocks(known)
    parser.feed(CUT_OFF_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks
