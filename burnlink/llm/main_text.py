"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

Each block is main text or not. The field scores blocks by their ancestors' tags and names, their length, links and
punctuation, and pairs of neighbours by their labels. It is trained by gradient ascent
on labelled pages (`labelled_pages` composes them from common page layouts), and the Viterbi
algorithm finds the best labelling of a page.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from burnlink.llm.html_blocks import Block, page_blocks

N_PAGES = 300
ROUNDS = 100

# How sites name the elements around each kind of content: (tag, names).
ARTICLE = [("article", ""), ("article", "post"), ("main", "content"), ("div", "article body"), ("div", "entry content"), ("div", "post content"), ("section", "story"), ("div", "")]
AROUND = {
    "menu": [("nav", ""), ("nav", "main menu"), ("div", "menu"), ("ul", "nav"), ("div", "navbar"), ("div", "breadcrumb")],
    "header": [("header", ""), ("header", "site header"), ("div", "header"), ("div", "masthead"), ("div", "banner")],
    "footer": [("footer", ""), ("footer", "site footer"), ("div", "footer"), ("div", "copyright")],
    "sidebar": [("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "related"), ("div", "widget"), ("div", "share")],
    "notice": [("div", "notice"), ("div", "cookie consent"), ("div", "alert"), ("section", "cookie notice"), ("div", "gdpr banner"), ("div", "popup modal")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("aside", "advertisement"), ("div", "sponsored"), ("div", "promo")],
    "form": [("form", ""), ("form", "newsletter"), ("form", "search"), ("div", "subscribe signup"), ("form", "login")],
    "comments": [("section", "comments"), ("div", "comments"), ("div", "comment"), ("ol", "comment list"), ("div", "disqus replies")],
}


class PageWriter:
    """Composes labelled pages from made-up words, so that only layout and form tell blocks apart."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        n = self.random.randint(low, high)
        words = ["".join(self.random.choices("abcdefghijklmnoprstuvwz", k=self.random.randint(2, 9))) for _ in range(n)]
        return " ".join(w + ("." if self.random.random() < 0.08 else "," if self.random.random() < 0.05 else "") for w in words)

    def inside(self, kind: str, label: int, content: str) -> str:
        tag, names = self.random.choice(ARTICLE if kind == "article" else AROUND[kind])
        named = f' class="{names}"' if names else ""
        return f'<{tag}{named} data-main-text="{label}">{content}</{tag}>'

    def around(self, kind: str) -> str:
        """A block of page furniture; reader comments and notices may read like an article."""
        if kind in ("menu", "sidebar", "header") and self.random.random() < 0.7:
            items = "".join(f'<li><a href="/">{self.words(1, 4)}</a></li>' for _ in range(self.random.randint(2, 8)))
            return self.inside(kind, 0, f"<ul>{items}</ul>")
        if kind == "form":
            return self.inside(kind, 0, f"<label>{self.words(1, 5)}</label><p>{self.words(2, 20)}.</p><button>{self.words(1, 2)}</button>")
        text = self.words(1, 60 if kind == "comments" else 25)
        wrapped = self.random.choice(["{}", "<p>{}</p>", "<p>{}.</p>", "<h3>{}</h3>", "&copy; {}" if kind == "footer" else "<div>{}.</div>"])
        return self.inside(kind, 0, "".join(wrapped.format(text) for _ in range(self.random.randint(1, 3))))

    def page(self) -> str:
        """A page with furniture before, within and after an article."""
        pick = lambda kinds, chance: [self.around(k) for k in kinds if self.random.random() < chance]
        forms = ["<p>{}.</p>"] * 8 + ["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", '<p><a href="/">{}</a> a.</p>']
        body = [self.random.choice(forms).format(self.words(1, self.random.choice([6, 40, 120]))) for _ in range(self.random.randint(1, 12))]
        for furniture in pick(["advert", "sidebar", "form", "notice", "comments", "menu", "footer"], 0.15):
            body.insert(self.random.randint(0, len(body)), furniture)
        article = self.inside("article", 1, f"<h1>{self.words(2, 12)}</h1>" * self.random.randint(0, 1) + "".join(body))
        before = pick(["menu", "header", "notice", "advert", "sidebar", "form"], 0.5)
        after = pick(["comments", "advert", "sidebar", "form", "footer", "notice"], 0.5)
        head = f'<head data-main-text="0"><title>{self.words(2, 9)}</title></head>'
        return f'<html>{head}<body data-main-text="0">{"".join(before)}{article}{"".join(after)}</body></html>'


def labelled_pages(n: int = N_PAGES, seed: int = 1) -> list[str]:
    writer = PageWriter(seed)
    return [writer.page() for _ in range(n)]


def block_features(block: Block) -> set[str]:
    """Ancestor tags and names, the innermost tag, and the form of the text."""
    chars = len(block.text)
    linked = min(1.0, block.link_chars / chars)
    found = {*block.around, "any", f"tag {block.tag}", f"length {min(5, chars.bit_length() // 2)}", f"links {round(linked * 3)}"}
    return found | {name for name, true in (("ends", block.text[-1] in ".!?…"), ("copyright", "©" in block.text)) if true}


@dataclass(frozen=True)
class Field:
    """A trained field: a weight per feature and label, and one per pair of neighbouring labels."""

    weights: dict[str, tuple[float, float]]
    moves: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks that the best labelling calls main text (Viterbi)."""
        if not blocks:
            return []
        best, back = np.zeros(2), []
        for k, block in enumerate(blocks):
            own = np.sum([self.weights.get(f, (0.0, 0.0)) for f in sorted(block_features(block))], axis=0)
            paths = best[:, None] + self.moves * (k > 0)
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        label, chosen = int(best.argmax()), []
        for block, before in zip(reversed(blocks), reversed(back)):
            if label:
                chosen.append(block)
            label = int(before[label])
        return chosen[::-1]


def train_field(pages: list[str], rounds: int = ROUNDS, decay: float = 1e-3) -> Field:
    """Fits the field to pages whose elements carry `data-main-text` labels, by the exact gradient of their likelihood."""
    parsed = [blocks for page in pages if (blocks := page_blocks(page))]
    longest = max(map(len, parsed))
    features = sorted({f for blocks in parsed for b in blocks for f in block_features(b)})
    number = {f: k for k, f in enumerate(features)}
    shown = np.zeros((len(parsed), longest, len(features)), np.float32)
    truth = np.zeros((len(parsed), longest, 2))
    for i, blocks in enumerate(parsed):
        for t, block in enumerate(blocks):
            shown[i, t, [number[f] for f in block_features(block)]] = 1
            truth[i, t, block.label or 0] = 1
    here = truth.sum(axis=2, keepdims=True)
    flat = shown.reshape(-1, len(features))
    weights, moves = np.zeros((len(features), 2)), np.zeros((2, 2))
    square_w, square_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        own = (flat @ weights.astype(np.float32)).reshape(len(parsed), longest, 2).astype(np.float64)
        forward, backward = np.zeros_like(own), np.zeros_like(own)
        forward[:, 0] = own[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + own[:, t]
            forward[:, t] = np.where(here[:, t] > 0, step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(here[:, t + 1] > 0, step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        expected = np.exp(forward + backward - total[:, None, None]) * here
        pairs = forward[:, :-1, :, None] + moves + (own + backward)[:, 1:, None, :] - total[:, None, None, None]
        pairs = (np.exp(np.minimum(pairs, 0)) * here[:, 1:, :, None]).sum(axis=(0, 1))
        seen = np.einsum("ita,itb->ab", truth[:, :-1], truth[:, 1:])
        slope_w = flat.T @ (truth - expected).reshape(-1, 2) / len(parsed) - decay * weights
        slope_m = (seen - pairs) / len(parsed) - decay * moves
        square_w, square_m = square_w + slope_w**2, square_m + slope_m**2
        weights, moves = weights + 0.3 * slope_w / np.sqrt(square_w), moves + 0.3 * slope_m / np.sqrt(square_m)
    return Field({f: tuple(map(float, weights[k])) for f, k in number.items()}, moves)


@lru_cache(maxsize=1)
def default_field() -> Field:
    """The field trained on `labelled_pages`, once per process."""
    return train_field(labelled_pages())


def main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """One row per page: page_id, url, text (main blocks joined by a space) and n_chars.

    `pages` needs page_id, url and html; other columns are ignored. A null or empty page, or one without main text, has an
    empty text. Labels that a page carries itself are not looked at.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or default_field())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = (page_blocks(html.as_py(), shared.value.weights) for html in batch.column("html"))
            texts = [" ".join(b.text for b in shared.value.main_blocks(blocks)) for blocks in pages]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
