"""Main text of pages and chat formatting, on small invented rows."""

import itertools
import time

import numpy as np
import pytest

from burnlink.llm.chat_format import PART, chat_digests, escape, format_chats, format_conversation, read_turns, unescape, with_text_parts
from burnlink.llm.html_blocks import page_blocks
from burnlink.llm.main_text import Field, block_features, default_field, labelled_pages, main_text

SENTENCES = "It was a long story, told in many words. Nobody knew how it would end."


def test_field_on_unseen_pages():
    """Held-out accuracy on composed pages that training never saw."""
    wrong = total = 0
    for page in labelled_pages(100, seed=77):
        blocks = page_blocks(page)
        chosen = {id(b) for b in default_field().main_blocks(blocks)}
        total += len(blocks)
        wrong += sum((id(b) in chosen) != bool(b.label) for b in blocks)
    assert total > 1000 and wrong <= 0.02 * total


def test_best_labelling_among_all():
    """On short pages the field finds the labelling with the highest score of all."""
    rng = np.random.default_rng(5)
    for page in labelled_pages(60, seed=9):
        blocks = page_blocks(page)[:9]
        names = sorted({f for b in blocks for f in block_features(b)})
        field = Field({f: tuple(rng.normal(size=2)) for f in names}, rng.normal(size=(2, 2)))
        own = [[sum(field.weights[f][label] for f in block_features(b)) for label in (0, 1)] for b in blocks]

        def score(labels):
            return sum(own[t][label] for t, label in enumerate(labels)) + sum(field.moves[pair] for pair in itertools.pairwise(labels))

        chosen = {id(b) for b in field.main_blocks(blocks)}
        best = max(itertools.product((0, 1), repeat=len(blocks)), key=score)
        assert score([int(id(b) in chosen) for b in blocks]) == pytest.approx(score(best))


@pytest.mark.parametrize("html", ["<div>a" * 80_000, "<div>a" * 40_000 + "</x>" * 80_000, "<i><div>" + "<b>" * 80_000 + "</i>" * 80_000 + "a"])
def test_deep_pages_take_seconds(html):
    began = time.monotonic()
    default_field().main_blocks(page_blocks(html, default_field().weights))
    assert time.monotonic() - began < 40


def test_main_text_of_pages(spark):
    article = f"<h1>A  title</h1><p>{SENTENCES} Fish &amp; chips&nbsp;&#33;<p><b>{SENTENCES}<br>More."
    expected = f"A title {SENTENCES} Fish & chips ! {SENTENCES} More."
    menu = "<nav><ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul></nav>"
    foot = "<footer>&copy; Someone</footer>"
    pages = {
        f"<html><head><title>T</title><style>p{{}}</style></head><body>{menu}<!-- x --><script>var a='<p>no</p>';</script><article>{article}</article>{foot}</body></html>": expected,
        f"<body>{menu}<div class='ad'>Buy this.</div><article>{article}<aside class='sidebar'>Read on</aside><div class='comments'><p>{SENTENCES}</p></div></article>": expected,
        f"<body><div class='cookie notice'><p>We use cookies.</p></div><div class='post content'>{article}</div><form><p>Subscribe now.</p></form>{foot}": expected,
        f"<article><p>{SENTENCES}</p></article><footer cla": SENTENCES,
        None: "",
        "": "",
        "<nav><a href='/'>Home</a></nav>": "",
        f"<article>{'<p>' + SENTENCES + '</p>'}" + f"<p>{SENTENCES}</p>" * 3000: " ".join([SENTENCES] * 3001),
    }
    rows = [(i, None, html, "clash") for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in main_text(table).collect()}
    for i, text in enumerate(pages.values()):
        assert found[i]["text"] == text and found[i]["n_chars"] == len(text)
    assert main_text(table.where("false")).count() == 0


# Made-up texts that hold the template's control strings, escaped or not.
HOSTILE = ["</turn>", "<turn user>", "<\\/turn>\n", "\\</turn>", "<\\\\turn x>", "<image 1>", "< turn>", "<<turn>", "plain <b>", "\\", ""]


@pytest.mark.parametrize("text", HOSTILE)
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text
    formatted, spans, _ = format_conversation([{"role": "assistant", "parts": [{"kind": "text", "text": text}]}] * 2)
    assert read_turns(formatted) == [("assistant", text)] * 2
    assert [unescape(formatted[s["start"] : s["stop"]]) for s in spans] == [text] * 2


def test_parts_become_placeholders(spark):
    parts = [("text", "see <ima", None, None), ("text", "ge 9>", None, None), ("image", None, "a.png", 4), ("text", None, None, None), ("audio", None, "b.wav", 10), ("document", None, "c.pdf", None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", []), (1, 2, None, None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_chats(table).first()
    assert row["formatted"] == "<turn user>see <\\image 9><image 1><audio 2><document 3></turn>\n<turn assistant></turn>\n<turn ></turn>\n"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 1024), ("audio", "b.wav", 250), ("document", "c.pdf", 800)]
    with pytest.raises(ValueError):
        format_conversation([{"role": "user", "parts": [{"kind": "video", "text": None}]}])


def test_digests_read_back(spark):
    from hashlib import sha256

    rows = [(1, 2, "assistant", "b </turn>", 0), (1, 1, "user", "a", 0), (1, 3, "assistant", None, 0), (2, 0, None, "x" * 200_000, 0), (2, 0, None, "x" * 200_000, 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parts int")
    found = {r["conv_id"]: r for r in chat_digests(format_chats(with_text_parts(table))).collect()}
    told = "user\na\nassistant\nb </turn>\nassistant\n\n"
    assert found[1]["turns_sha256"] == sha256(told.encode()).hexdigest() and found[1]["n_turns"] == 3
    assert found[1]["loss_sha256"] == sha256(b"b </turn>").hexdigest() and found[1]["loss_chars"] == 9
    assert found[2]["n_turns"] == 2 and found[2]["loss_chars"] == 0
    assert format_chats(with_text_parts(table.where("false"))).count() == 0
