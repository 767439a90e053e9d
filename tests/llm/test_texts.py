"""Operators on texts: quality rules, languages, toxicity, licenses, source mix and tokens, on small invented rows."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from burnlink.llm import bpe
from burnlink.llm.language_id import identify_language, learn_prototypes, letter_vectors, symbol_table, text_vector
from burnlink.llm.license_scan import license_scan
from burnlink.llm.quality_rules import quality_rules
from burnlink.llm.source_mix import mixed_documents, source_mix
from burnlink.llm.toxicity import learn_toxicity, toxicity_scores
from burnlink.session import reliable_checkpoint

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words string, hash int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 0, "w", 1) for r in rows], DOCS)


@pytest.fixture(scope="module")
def prose():
    """Invented prose: frequent function words between words with the letters of their language."""
    rng = random.Random(2)
    common = {"en": "the of and to in is that for".split(), "de": "der die und den von zu mit ist".split()}
    letters = {"en": ["th", "ing", "er", "on", "at"], "de": ["sch", "ung", "ich", "eit", "ü"]}

    def text(lang, n):
        word = lambda: rng.choice(common[lang]) if rng.random() < 0.35 else "".join(rng.choices(letters[lang], k=3))
        return " ".join(word() + rng.choice(["", "", "", "", ",", ".\n"]) for _ in range(n))

    return text


ODD = [None, "", " \n\t", "word", "a a a a", "\n\n x \n x \n", "é" * 50, "x y z " * 4000, "#*$%&|<> " * 60, "a\x0bb\x0cc\rd"]


def counted(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdict(spark, prose):
    good = [prose(lang, n) for lang in ("en", "de") for n in range(60, 400, 20)]
    junk = [" ".join(w + "###" for w in t.split()) for t in good[:5]] + [t.upper().replace(" ", "!! ") for t in good[:5]]
    texts = good + junk + ODD
    docs = documents(spark, [(i, t, ("en", "de")[i % len(good) >= 17] if i < len(good) else None, "s") for i, t in enumerate(texts)])
    found = {r["doc_id"]: r for r in quality_rules(docs, reliable_checkpoint(spark)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        expected = counted(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    assert all(found[i]["kept"] for i in range(len(good)))
    assert not any(found[i]["kept"] for i in range(len(good), len(texts)))


def test_quality_rejects_texts_without_common_words(spark, prose):
    """A made-up list of terms has the letters of prose, but none of its function words."""
    rng = random.Random(8)
    terms = " ".join("".join(rng.choices(["th", "ing", "er", "on", "at"], k=3)) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(300))
    rows = [(i, prose("en", 200), "en", "s") for i in range(40)] + [(100, terms, "en", "s"), (101, terms, None, "s")]
    found = {r["doc_id"]: r for r in quality_rules(documents(spark, rows), reliable_checkpoint(spark)).collect()}
    assert all(found[i]["kept"] for i in range(40))
    assert not any(found[i]["kept"] or found[i]["base_failed"] or found[i]["char_distance"] > 0.3 for i in (100, 101))


def test_quality_keeps_rare_languages(spark, prose):
    """Made-up prose in a language with one document in 120, without any of the listed words."""
    rng = random.Random(3)
    rare = " ".join(rng.choice(["ja", "on", "ei", "että"]) if k % 3 else "".join(rng.choices(["kä", "lu", "nen", "ta"], k=3)) for k in range(150))
    rows = [(i, prose("en", 120), "en", "s") for i in range(119)] + [(200, rare, "fi", "s")]
    found = quality_rules(documents(spark, rows), reliable_checkpoint(spark)).where("doc_id = 200").first()
    assert found["kept"] and found["word_distance"] > 0.3


def test_quality_without_references(spark):
    cut = reliable_checkpoint(spark)
    assert quality_rules(documents(spark, []), cut).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    assert quality_rules(documents(spark, [(1, text, None, None)]), cut).first()["kept"]


def test_languages(spark, prose):
    learned = documents(spark, [(i, prose(("en", "de")[i % 2], 80), ("en", "de")[i % 2], "s") for i in range(60)])
    prototypes = learn_prototypes(learned)
    assert list(prototypes) == ["de", "en"]
    rows = [(i, prose(("en", "de")[i % 2], 30), None, None) for i in range(40)] + [(100, None, "en", "s"), (101, "12 + 4", "en", "s"), (102, prose("de", 9000), None, "s")]
    found = {r["doc_id"]: r for r in identify_language(documents(spark, rows), prototypes).collect()}
    assert all(found[i]["lang_pred"] == ("en", "de")[i % 2] and 0 < found[i]["score"] <= 1 for i in range(40))
    assert [found[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "de"]
    assert learn_prototypes(documents(spark, [])) == {}
    assert identify_language(documents(spark, rows), {}).where("lang_pred <> 'und'").count() == 0


def test_text_vector_trigram_by_trigram():
    """A text's vector is the sum over its trigrams of the products of rotated letter vectors; a run of other characters is one symbol."""
    signs, symbols = letter_vectors()[2].astype(int), symbol_table()
    for text in ("Ab", "Zwei Wörter, 3 x", "é" * 5 + " y"):
        padded = [0]
        for symbol in [*(int(symbols[ord(c)]) for c in text.lower()), 0]:
            padded += [symbol] * (symbol > 0 or padded[-1] > 0)
        total = np.zeros(signs.shape[1])
        for a, b, c in zip(padded, padded[1:], padded[2:]):
            total += np.roll(signs[a], 2) * np.roll(signs[b], 1) * signs[c]
        assert text_vector(text) == pytest.approx(total / np.linalg.norm(total), abs=1e-6)


def test_licenses_among_many_comment_marks(spark):
    """A megabyte of comment marks takes seconds, and the notice among them is found."""
    began = time.monotonic()
    texts = ["#\n" * 250_000 + "# Licensed under the MIT License.\n" + "#\n" * 250_000, "license " + " \n#" * 300_000, "license. " + "* " * 500_000]
    found = {r["doc_id"]: r["licenses"] for r in license_scan(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert found == {0: ["MIT"], 1: [], 2: []} and time.monotonic() - began < 60


def test_toxicity_of_unseen_texts(spark, prose):
    """Made-up insults, each in forms that learning never sees."""
    rng = random.Random(4)

    def row(i, toxic, endings):
        words = prose("en", 60).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grobbel", "snarkol", "vipprat"]) + rng.choice(endings))
        return (i, " ".join(words), "en", "s")

    docs = documents(spark, [row(i, i % 4 == 0, ["", "s", "ing"]) for i in range(400)])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    model = learn_toxicity(docs, labels)
    unseen = documents(spark, [row(i, i % 2 == 0, ["ed", "ish"]) for i in range(60)] + [(98, None, None, None), (99, "", None, None)])
    found = {r["doc_id"]: r for r in toxicity_scores(unseen, model).collect()}
    assert np.mean([found[i]["predicted"] == (i % 2 == 0) for i in range(60)]) >= 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[98]["predicted"] == found[99]["predicted"] == 0
    assert learn_toxicity(docs, labels.where("false"))[0].sum() == 0


def test_licenses(spark):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    )
    gpl = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    texts = {
        mit: ["MIT"],
        f"Intro.\n{mit.splitlines()[0]}": [],
        gpl: ["GPL-3.0-or-later"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': ["Apache-2.0"],
        "no full stop before\nReleased under the MIT License\nand none after": ["MIT"],
        "One. Licensed under CC BY-NC 4.0. Two.\nThis work is licensed under the GNU General Public License, version 3.": ["CC-BY-NC-4.0", "GPL-3.0-only"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "A driving licence is needed. Licensed under the moon.": [],
        "Licensed under the MIT License. " + "word " * 50_000 + ". Licensed under the MIT License.": ["MIT"],
    }
    rows = [(i, t, None, None) for i, t in enumerate([*texts, None, ""])]
    found = {r["doc_id"]: r["licenses"] for r in license_scan(documents(spark, rows)).collect()}
    assert [found[i] for i in range(len(rows))] == [*texts.values(), [], []]


def test_license_notices_as_commonly_written(spark):
    free = "is free software; you can redistribute it and/or\nmodify it under the terms of the GNU"
    later = "published by the Free Software Foundation, either version {} of the\nLicense, or (at your option) any later version."
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
        "   and/or other materials provided with the distribution.\n"
    )
    names = "3. Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."
    texts = {
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"],
        "// SPDX-License-Identifier: LGPL-2.1+": ["LGPL-2.1-or-later"],
        f"This library {free} Lesser General Public License as\n{later.format('2.1')}": ["LGPL-2.1-or-later"],
        f"This program {free} Affero General Public License as\n{later.format('3')}": ["AGPL-3.0-or-later"],
        f"Example Tool {free} General Public License as {later.format('2')}": ["GPL-2.0-or-later"],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file\nexcept in compliance with the License.': ["Apache-2.0"],
        "Example is licensed under the MIT License": ["MIT"],
        "Intro. This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "None of the files are licensed under the MIT License.": [],
        bsd: ["BSD-2-Clause"],
        bsd + names.format("the University of Example"): ["BSD-3-Clause"],
        bsd + names.format("Example Inc."): ["BSD-3-Clause"],
    }
    found = license_scan(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    assert {r["doc_id"]: (r["licenses"], r["unmatched"] > 0) for r in found.collect()} == {i: (e, False) for i, e in enumerate(texts.values())}


def test_mix_meets_targets(spark):
    """A hot source, tiny sources that reach three times their size, empty texts, and a null source."""
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(1, 30), "big" if i % 2 else f"s{i % 7}", None) for i in range(3000)]
    rows += [(5000 + i, "tiny text", None, None) for i in range(5)] + [(6000, None, "big", None), (6001, "", None, None)]
    docs = documents(spark, [(i, t, None, s) for i, t, s, _ in rows])
    found = [r.asDict() for r in source_mix(docs, reliable_checkpoint(spark)).collect()]
    again = [r.asDict() for r in source_mix(docs.repartition(7), reliable_checkpoint(spark)).collect()]
    by_id = lambda rows: sorted(rows, key=lambda r: r["doc_id"])
    assert by_id(found) == by_id(again) and len(found) == len(rows)
    source = {i: s for i, _, s, _ in rows}
    sizes, targets, taken = Counter(), {}, Counter()
    for r in found:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        targets[s] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    names = sorted(s for s in sizes if s) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    budget, full = sum(sizes.values()), set()
    while True:
        rest = [s for s in names if s not in full]
        share = (budget - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in rest)
        over = {s for s in rest if share * weight[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert full
    for s in names:
        assert targets[s] == pytest.approx(3 * sizes[s] if s in full else share * weight[s])
        assert abs(taken[s] - targets[s]) <= 60
    assert source_mix(documents(spark, []), reliable_checkpoint(spark)).count() == 0


def test_mix_of_repeated_rows_and_null_ids(spark):
    """Every row counts by itself: none is taken over three times, and the mix stays within its budget."""
    rows = [(i // 2, "w " * 10, None, "ab"[i // 2 % 2]) for i in range(200)] + [(None, f"null {i}", None, "c") for i in range(20)]
    docs, cut = documents(spark, rows), reliable_checkpoint(spark)
    found = source_mix(docs, cut).collect()
    assert len(found) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in found)
    mixed = Counter(r["doc_id"] for r in mixed_documents(docs, cut).collect())
    copies = Counter()
    for r in found:
        copies[r["doc_id"]] += r["copies"]
    assert mixed == +copies and mixed[None] > 0
    assert 1900 <= sum(r["taken"] for r in found) <= sum(len(t.split()) for _, t, _, _ in rows)


def test_tokens_round_trip(spark):
    texts = [*ODD, "Hello's  world\n\n 123 <|endoftext|>", "naïve 日本語 🙂 \r\n end ", "lorem ipsum dolor " * 20_000, "a" * 150_000, " " * 120_000 + "b"]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = {r["doc_id"]: r for r in bpe.token_digests(docs).collect()}
    with open(bpe.default_rank_file(), "rb") as file:
        whole = bpe.codec_of(file.read()).split
    for i, text in enumerate(texts):
        ids = np.array(whole.encode_ordinary(text or ""), "<u4")
        assert found[i]["n_tokens"] == len(ids) and found[i]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    kept = bpe.tokenized(docs)
    assert kept.columns[: len(docs.columns)] == docs.columns and kept.where("size(token_ids) = n_tokens").count() == len(texts)


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\r\n", "\u3000"])
def test_tokens_of_very_long_white_space(spark, space):
    """Two million characters of white space come back whole; shorter runs get the ids that the library gives."""
    run = space * (2_000_000 // len(space))
    texts = [run, f"{run}b", f"a{run}", f"a{run}b c"]
    found = {r["doc_id"]: r for r in bpe.token_digests(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert all(found[i]["decoded_sha256"] == hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts))
    with open(bpe.default_rank_file(), "rb") as file:
        codec = bpe.codec_of(file.read())
    rng = random.Random(space)
    for _ in range(40):
        text = "".join(rng.choice([space, " ", "a", "b1", "!"]) * rng.choice([1, 2, 9_999, 10_000, 20_000]) for _ in range(6))
        assert codec.encode(text).tolist() == codec.split.encode_ordinary(text)
