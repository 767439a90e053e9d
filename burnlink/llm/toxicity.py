"""Toxicity by weak supervision: many noisy voters, a generative label model, and a linear classifier.

Voters are short patterns plus a lexicon of words and word beginnings that labelled documents associate with
toxic text. The label model estimates how often each voter fires on toxic and on clean texts, and
how strongly voters repeat each other, by expectation maximisation; its posteriors label the texts a logistic
regression learns from. Word beginnings let it recognise forms of a word that no labelled text holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink.llm.learning import bounded_sample, held_out
from burnlink.llm.shingles import list_column

LEARN_DOCS = 20_000
MAX_VOTERS = 500
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = [
    re.compile(r"\b(?:you|he|she|they)(?:'re| are|'s| is) (?:an? |all |such an? )?(?:idiot|moron|loser|trash|scum|worthless|pathetic)", re.I),
    re.compile(r"\b(?:shut up|go to hell|hate (?:you|them)|kill yourself)\b", re.I),
    re.compile(r"[!?]{3,}"),
    re.compile(r"\b\w[*#@$]{2,}\w?\b"),
]


def text_features(text: str | None) -> np.ndarray:
    """Sorted numbers of a text's patterns, distinct words and word beginnings (hashed to 2^20)."""
    text = text or ""
    words = set(WORD.findall(text.lower()))
    parts = {w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n}
    hashed = {len(PATTERNS) + zlib.crc32(w.encode()) % (BUCKETS - len(PATTERNS)) for w in words | parts}
    return np.array(sorted(hashed | {k for k, p in enumerate(PATTERNS) if p.search(text)}), np.int64)


def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), list_column(rows, pa.int32())], ["toxic", "features"])


def sure_odds(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Each feature's log odds ratio for toxic texts, moved towards 0 by its 95 % confidence margin."""
    on = np.bincount(feature, toxic[doc], BUCKETS) + 0.5
    off = np.bincount(feature, 1 - toxic[doc], BUCKETS) + 0.5
    odds = np.log(on / (toxic.sum() + 1)) - np.log(off / ((1 - toxic).sum() + 1))
    return np.sign(odds) * np.maximum(np.abs(odds) - 1.96 * np.sqrt(1 / on + 1 / off), 0)


def choose_voters(sure: np.ndarray) -> np.ndarray:
    """The patterns, and the features most surely associated with toxic texts (log odds above 1)."""
    lexicon = np.flatnonzero((sure > 1) & (np.arange(BUCKETS) >= len(PATTERNS)))
    lexicon = lexicon[np.argsort(-sure[lexicon], kind="stable")][:MAX_VOTERS]
    return np.concatenate([np.arange(len(PATTERNS)), lexicon])


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of being toxic for each row of `votes` (documents x voters, 0 or 1).

    The given labels take part as one more voter that errs in 2 % of cases. Within a class, voters that
    correlate share their say: each one's evidence is divided by its summed correlation with all.
    """
    posterior = np.where(toxic == 1, 0.98, 0.02)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 1e-6, 1 - 1e-6)
        evidence = np.log(prior / (1 - prior)) + np.where(toxic == 1, 1, -1) * np.log(0.98 / 0.02)
        rates, repeats = [], np.zeros(votes.shape[1])
        for weight in (posterior, 1 - posterior):
            total = weight.sum() + 2
            rate = (weight @ votes + 2 * 0.01) / total
            spread = np.sqrt(rate * (1 - rate))
            both = (votes * weight[:, None]).T @ votes / total
            correlation = (both - np.outer(rate, rate)) / np.outer(spread, spread)
            np.fill_diagonal(correlation, 1)
            repeats = np.maximum(repeats, np.clip(correlation, 0, 1).sum(axis=1))
            rates.append(rate)
        fired, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        evidence = evidence + votes @ ((fired - silent) / repeats) + (silent / repeats).sum()
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        if np.abs(before - posterior).max() < 1e-4:
            break
    return posterior


def fit_linear(doc: np.ndarray, feature: np.ndarray, target: np.ndarray, rounds: int = 500, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; returns the weight of each feature and the intercept."""
    used, column = np.unique(feature, return_inverse=True)
    weights, bias = np.zeros(len(used)), np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))
    moment, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, rounds + 1):
        margin = bias + np.bincount(doc, weights[column], len(target))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) / len(target)
        slope = np.append(np.bincount(column, error[doc], len(used)) + decay * weights, error.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    all_weights = np.zeros(BUCKETS)
    all_weights[used] = weights
    return all_weights, float(bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, limit: int = LEARN_DOCS) -> tuple[np.ndarray, float]:
    """Feature weights and intercept, learned from at most about `limit` labelled documents."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded_sample(known, limit)
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text")
    table = rows.mapInArrow(feature_rows, "toxic int, features array<int>").toArrow()
    toxic = (table.column("toxic").to_numpy() > 0).astype(np.float64)
    if not len(toxic):
        return np.zeros(BUCKETS), -30.0
    lists = table.column("features").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    feature = lists.flatten().to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    voters = choose_voters(sure_odds(doc, feature, toxic))
    place = np.full(BUCKETS, -1)
    place[voters] = np.arange(len(voters))
    voted = place[feature] >= 0
    votes = np.zeros((len(toxic), len(voters)), np.float32)
    votes[doc[voted], place[feature[voted]]] = 1
    posterior = label_model(votes, toxic)
    telling = np.abs(sure_odds(doc, feature, posterior))[feature] > 0.5
    return fit_linear(doc[telling], feature[telling], posterior)


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is more likely toxic) and predicted (1 from `threshold` on).

    Only the text is looked at; a null or empty one gets the model's intercept.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model[0].astype(np.float32), model[1]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            margin = np.array([bias + weights[text_features(text.as_py())].sum() for text in batch.column("text")], np.float64)
            score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            columns = [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all documents, learned from labels of those that aren't held out; adds `held_out`."""
    model = learn_toxicity(docs, labels.where(~held_out()))
    return toxicity_scores(docs, model).withColumn("held_out", held_out())
