"""Toxicity by weak supervision.

Many weak voters look at a document: hand-written lexicons, and single words and word beginnings
that stand out in labelled toxic documents (insults come in families with one stem). A generative
label model, fitted without labels by expectation maximisation, estimates how accurate each voter
is and how strongly voters repeat each other; voters that agree beyond what the class explains
share their weight. Its posterior labels, not the votes, train a linear classifier on all of the
sample, and that classifier scores every document.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.decontamination import index_words
from marketlens.llm.labelled import training_sample
from marketlens.llm.words import as_bytes, schema_with

#: Hand-written voters: English insults by kind.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb imbecile fool cretin dunce halfwit brainless",
    "contempt": "pathetic worthless loser losers clown clowns scum trash garbage vermin filth parasite",
    "disgust": "disgusting repulsive revolting vile sickening hideous",
}
#: Characters of the word beginnings that may become voters.
STEMS = (4, 5, 6)


def terms_of(text: bytes, heads: set[bytes] | None = None) -> set[bytes]:
    """Distinct words and, marked with a star, their beginnings of 4, 5 and 6 characters.

    With `heads`, only words that start with one of these three bytes are looked at.
    """
    found = set(index_words(text))
    if heads is not None:
        found = {w for w in found if w[:3] in heads}
    for w in list(found):
        if len(w) > STEMS[0]:
            chars = w if w.isascii() else w.decode("utf-8", "replace")
            for n in STEMS:
                if len(chars) > n:
                    part = chars[:n]
                    found.add((part if isinstance(part, bytes) else part.encode("utf-8")) + b"*")
    return found


def choose_terms(docs: list[np.ndarray], y: np.ndarray, most: int = 300, least_gain: float = 2.0) -> list[int]:
    """Precise terms that together reach as many documents of label 1 as possible.

    Documents are the numbers of their terms. A term qualifies if nearly all documents that hold
    it have label 1. The next voter is always the one that reaches most documents, each counting a
    quarter for every voter it already has, so the rare words of a much copied document do not
    crowd out the insults.
    """
    places, clean = defaultdict(list), Counter()
    for i, (terms, label) in enumerate(zip(docs, y)):
        if label:
            for t in terms.tolist():
                places[t].append(i)
        else:
            clean.update(terms.tolist())
    reached = np.ones(len(docs))
    queue = [(-float(len(d)), t) for t, d in places.items() if len(d) >= max(least_gain, 9 * clean[t])]
    heapq.heapify(queue)
    chosen = []
    while queue and len(chosen) < most:
        _, t = heapq.heappop(queue)
        gain = reached[places[t]].sum()
        if gain < least_gain:
            continue
        if queue and gain < -queue[0][0]:
            heapq.heappush(queue, (-gain, t))
            continue
        chosen.append(t)
        reached[places[t]] /= 4
    return chosen


def label_model(votes: np.ndarray, prior: float, steps: int = 30) -> np.ndarray:
    """Posterior probability of label 1 per row of a 0/1 vote matrix, learned without labels.

    Each voter has a rate of firing in either class; a silent voter abstains, since an insult in
    one language says nothing in the others; only silence of all counts. A voter's evidence is divided by the number
    of voters that fire with it and that it repeats, measured as the correlation left inside a
    class; without this, ten forms of one insult would count as ten independent witnesses.
    """
    silent = votes.sum(1) == 0
    votes = np.hstack([votes, silent[:, None]])  # that nobody fires is itself a vote
    p = np.where(silent, prior / 10, 0.9)
    for _ in range(steps):
        prior = float(np.clip(p.mean(), 0.01, 0.6))
        on = np.clip((p @ votes + 0.5) / (p.sum() + 5), 1e-4, 0.98)
        off = np.clip(((1 - p) @ votes + 1e-3) / ((1 - p).sum() + 1), 1e-5, 0.98)
        centred = votes - p[:, None] * on - (1 - p)[:, None] * off
        spread = np.sqrt((centred ** 2).sum(0)) + 1e-6
        repeated = np.clip((centred.T @ centred) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeated, 1)
        witnesses = np.maximum(votes @ repeated, 1)
        logit = np.log(prior / (1 - prior)) + (votes / witnesses) @ np.log(on / off)
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def fit_linear(x: np.ndarray, p: np.ndarray, steps: int = 200, rate: float = 0.2, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels (Adam); the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w, first, second = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        g = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - p) / len(p) + decay * w
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w


def fit(texts: list[bytes], y: np.ndarray) -> dict[bytes, float]:
    """Learn the classifier: a weight per term, and the intercept under the empty term.

    Only terms of documents with label 1 can become voters, so the others are not held in memory.
    """
    once = sorted(set(zip(texts, y)))  # a text copied a thousand times is still one witness
    if not once:
        return {b"": -1.0}
    known = {w for v in LEXICONS.values() for w in v.encode().split()}
    for text, label in once:
        if label:
            known |= terms_of(text)
    terms = sorted(known)
    number = {t: k for k, t in enumerate(terms)}
    docs = [np.array([number[t] for t in terms_of(text) if t in number], np.int32) for text, _ in once]
    y = np.array([label for _, label in once])
    used = np.zeros(len(terms))
    for d, label in zip(docs, y):
        used[d] += 1 if label else -1
    # "vile" is a word elsewhere: what clean documents use more often is no insult in this corpus.
    lexicons = [[number[w] for w in v.encode().split() if used[number[w]] >= 0] for v in LEXICONS.values()]
    chosen = choose_terms(docs, y)
    kept = sorted(set(chosen).union(*lexicons))
    column = {t: k for k, t in enumerate(kept)}
    x = np.zeros((len(docs), len(kept)), np.float32)
    for i, d in enumerate(docs):
        x[i, [column[t] for t in d.tolist() if t in column]] = 1
    votes = np.hstack([x[:, [column[t] for t in chosen]]] + [
        x[:, [column[t] for t in lexicon]].max(1, keepdims=True) for lexicon in lexicons if lexicon])
    w = fit_linear(x, label_model(votes, float(y.mean())))
    return {terms[t]: float(v) for t, v in zip(kept, w)} | {b"": float(w[-1])}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 12_000) -> dict[bytes, float]:
    """Fit on at most `max_rows` labelled documents that are not held out."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = [b" ".join(sorted(set(index_words(t)))) for t in as_bytes(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(seen, pa.binary()), b.column("label")],
                                             names=["doc_id", "words", "label"])

    rows = (training_sample(docs, labels, label, max_rows)
            .mapInArrow(encode, "doc_id long, words binary, label int").collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.words)))
    return fit([bytes(r.words) for r in rows], np.array([r.label for r in rows], np.float64))


def score_text(weights: dict[bytes, float], heads: set[bytes], text: bytes) -> float:
    """Probability of label 1 for one text; heads: the first three bytes of all terms."""
    logit = weights[b""] + sum(weights.get(t, 0.0) for t in sorted(terms_of(text, heads)))
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def score(docs: DataFrame, weights: dict[bytes, float]) -> DataFrame:
    """Add `score`, the probability that a document is toxic, to every row, from its whole text.

    NULL and empty texts get the score of a text without any known term. Other columns are kept;
    one named `score` is replaced.
    """
    docs = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = {t[:3] for t in sent.value}
        for b in batches:
            p = [score_text(sent.value, heads, t) for t in as_bytes(b.column(at))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(p, pa.float64())], names=[*b.schema.names, "score"])

    return docs.mapInArrow(run, schema_with(docs, "score", T.DoubleType()))
