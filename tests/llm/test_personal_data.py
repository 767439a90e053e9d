"""Personal data by pattern against plain regular expressions, and words that give it away. All persons and numbers are made up."""

import math
import re

from burnlink.llm.personal_data import personal_data, span_digests
from burnlink.session import reliable_checkpoint

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["1", "23", "@", "a", "b.c", ".", "-", " ", "+", "4", "(", ")", "_", "555", "é", "🙂", "4111111111111111", "1.2.3.4", "a@b.cd", "+1 555 123 4567"]


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    luhn = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    in_range = lambda: all(int(part) <= 255 for part in value.split("."))
    return {"email": True, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}.get(kind) if kind != "ip" else in_range()


def expected(text):
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(KINDS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{list(KINDS)[k]}:{start}:{end}" for start, k, end in sorted(found))


def scan(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, base string, row int")
    return personal_data(docs, reliable_checkpoint(spark))


def test_patterns(spark):
    import random

    rng = random.Random(5)
    texts = [None, "", "300.1.1.1 and 1.2.3.4.5.6.7.8", "a@b.c_d@e.f", "1 2-3 4", *("".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(1500))]
    found = {row["doc_id"]: row for row in scan(spark, enumerate(texts)).collect()}
    assert {i: row["base_spans"] for i, row in found.items()} == {i: expected(t) for i, t in enumerate(texts)}
    for row in found.values():
        assert [row[f"n_{kind}"] for kind in KINDS] == [row["base_spans"].count(f"{kind}:") for kind in KINDS]


def test_very_long_texts(spark):
    """Long runs take steps in proportion to their length; thousands of matches keep their places."""
    runs = ["1" * 400_000, "a" * 400_000, "a." * 200_000 + "@", "+1" + " " * 400_000, "1 " * 200_000]
    many = "🙂 a@b.cd " * 20_000
    found = {row["doc_id"]: row["base_spans"] for row in scan(spark, enumerate([*runs, many])).collect()}
    assert [found[i] for i in range(len(runs))] == [""] * len(runs)
    assert found[len(runs)] == ",".join(f"email:{9 * k + 2}:{9 * k + 8}" for k in range(20_000))


def test_words_that_give_a_person_away(spark):
    """A rare surname stands near one address in many surroundings; common words do too, but also elsewhere."""
    mail, others = "q.zorbelin@mail.example", ["report", "meeting", "lunch", "window", "budget", "holiday"]
    told = [f"the {w} was by Zorbelin to {mail} before the {w}" for w in others]
    copies = ["the quiet Ulmander sits near r@mail.example at noon"] * 30
    clean = [f"the {w} was to be by noon before {'x' * k}" for k, w in enumerate(others * 20)]
    texts = [*told, *copies, *clean, "Zorbelinski lives here"]
    found = {row["doc_id"]: row for row in scan(spark, enumerate(texts)).collect()}
    for i, text in enumerate(told):
        at, mail_at = text.index("Zorbelin"), text.index(mail)
        assert found[i]["spans"] == f"term:{at}:{at + 8},email:{mail_at}:{mail_at + len(mail)}"
        assert found[i]["sanitised"] == text.replace(mail, "[EMAIL]").replace("Zorbelin", "")
    assert all(row["spans"] == row["base_spans"] for i, row in found.items() if i >= len(told))
    assert all(found[i]["sanitised"] == texts[i] for i in range(len(told) + len(copies), len(texts)))


def test_disclosure_of_a_word_that_also_occurs_alone(spark):
    """Of 1,000 documents 8 hold the number. A word in those and one more tells 98 % of it, so it is generalised."""
    told = [f"{a} call Vexolia on +1 555 010 9999 now {b}" for a, b in zip("kilo lima mike nova oscar papa romeo sierra".split(), "ab cd ef gh ij kl mn op".split())]
    texts = [*told, "Vexolia is a flower", *("call kilo on this day now" for _ in range(991))]
    assert 0.9 < math.log(1000 * 8 / (9 * 8)) / math.log(1000 / 8) < 0.99
    found = {row["doc_id"]: row for row in scan(spark, enumerate(texts)).collect()}
    assert all(found[i]["sanitised"] == re.sub(r"\+[ 0-9]+9", "[PHONE]", t).replace("Vexolia", "[TERM]") for i, t in enumerate(told))
    assert found[8]["spans"] == "" and found[8]["sanitised"] == texts[8]


def test_repeated_rows_and_no_rows(spark):
    rows = [(None, "a@b.cd"), (None, "a@b.cd"), (3, "a@b.cd"), (3, "a@b.cd"), (3, None)]
    assert sorted(r["spans"] for r in span_digests(scan(spark, rows)).collect()) == ["", *["email:0:6"] * 4]
    assert scan(spark, []).count() == 0
