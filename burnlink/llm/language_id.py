"""Language identification with hyperdimensional profiles.

Each letter has a random vector of signs. A trigram's vector is the product of its letters' vectors, the first rotated
twice and the second once, so that order counts. A text's vector is the sum over its trigrams, and a
language's prototype the sum of the unit vectors of its texts. A text gets the language whose prototype
has the highest cosine with its own vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink.llm.learning import bounded_sample, held_out

WIDTH = 1024
SYMBOLS = 251  # white space and everything else that is no letter, then letters by code point
LEARN_PER_LANGUAGE = 5000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of each code point: 0 unless it is a letter."""
    return np.array([1 + c % (SYMBOLS - 1) if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.uint8)


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random sign vectors for the symbols, rotated by two, one and no places."""
    signs = np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (SYMBOLS, WIDTH))
    return np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a text's trigrams, or None if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = symbol_table()[points].astype(np.int32)
    if not symbols.any():
        return None
    symbols = np.concatenate([[0], symbols, [0]])
    symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])]
    grams, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
    first, second, third = letter_vectors()
    total = np.zeros(WIDTH, np.float32)
    for at in range(0, len(grams), 2048):
        g = grams[at : at + 2048]
        bound = first[g // SYMBOLS**2] * second[g // SYMBOLS % SYMBOLS] * third[g % SYMBOLS]
        total += counts[at : at + 2048].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of text vectors per language over a task's (lang, text) rows."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            if (vector := text_vector(text.as_py())) is not None:
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "sum"]
    )


def learn_prototypes(docs: DataFrame, per_language: int = LEARN_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A unit prototype per language, from at most about `per_language` texts of each.

    Rows without a language are left out. What returns to the caller is one vector per language and task, from 16 tasks.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sample = bounded_sample(labelled, per_language, "lang").select("lang", "text").repartition(16)
    sums: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(bundled, "lang string, sum array<double>").collect():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["sum"])
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(sums.items()) if np.linalg.norm(v) > 0}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the cosine, 0 to 1) and margin to the next language, with the `carried` columns.

    Only the text is looked at. A text that is null or has no letter is `und` with score 0, as is any text without
    prototypes. Equal cosines go to the first language by name.
    """
    names = list(prototypes)
    profiles = np.array([prototypes[n] for n in names]).reshape(len(names), WIDTH).astype(np.float32)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                vector = text_vector(text.as_py()) if names else None
                if vector is None:
                    found.append((UNKNOWN, 0.0, 0.0))
                    continue
                cosines = profiles @ vector
                best = int(cosines.argmax())
                others = np.delete(cosines, best)
                next_best = float(others.max()) if len(others) else 0.0
                found.append((names[best], min(1.0, max(0.0, float(cosines[best]))), float(cosines[best]) - next_best))
            lang, score, margin = zip(*found) if found else ((), (), ())
            told = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(margin, pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *told], [*kept, "lang_pred", "score", "margin"])

    kept = ["doc_id", *carried]
    rows = docs.select(*kept, *({"text"} - set(carried)))
    schema = rows.select(kept).schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("margin", "double")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(identified, schema)


def document_languages(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Languages of all documents, learned from those that aren't held out; adds `held_out`."""
    prototypes = learn_prototypes(docs.where(~held_out()))
    return identify_language(docs, prototypes, carried).withColumn("held_out", held_out())
