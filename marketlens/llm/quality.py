"""Quality classifier: attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded, gated
attention decides how much each passage counts, and the weighted mean of the encodings is scored.
Encoder, gates and scorer are learned together from document labels (gradient descent with Adam
on the driver, over a bounded sample); scoring runs over all documents in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.labelled import training_sample
from marketlens.llm.words import as_bytes, schema_with

PASSAGE_WORDS = 64

#: Kinds of bytes counted in a passage; what is in none of them counts as the first kind.
BYTE_KINDS = (b"", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b".", b",",
              b";:", b"!?", b"\"'`", b"#$%&*+=@^~", b"|\\/_-", b"()[]{}<>", bytes(range(0x80, 0x100)))
KIND_OF = np.zeros(256, np.int64)
for _k, _kind in enumerate(BYTE_KINDS):
    KIND_OF[list(_kind)] = _k
FEATURES = len(BYTE_KINDS) + 4


def passages(text: bytes) -> np.ndarray:
    """One row of surface features per passage of 64 words; an empty text is one empty passage.

    Shares of each kind of byte, share of distinct words, mean word length, share of words
    already seen in earlier passages, and how full the passage is.
    """
    words = text.split()
    rows, seen = [], set()
    for i in range(0, max(1, len(words)), PASSAGE_WORDS):
        part = words[i:i + PASSAGE_WORDS]
        raw = np.frombuffer(b" ".join(part), np.uint8)
        distinct = set(part)
        n = max(1, len(part))
        rows.append(np.concatenate([
            np.bincount(KIND_OF[raw], minlength=len(BYTE_KINDS)) / max(1, len(raw)),
            [len(distinct) / n, min(len(raw) / n, 40) / 10, len(distinct & seen) / n, len(part) / PASSAGE_WORDS]]))
        seen |= distinct
    return np.array(rows, np.float32)


def _forward(model: dict, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict:
    """All passages x of all bags at once; a bag's passages lie together from its start."""
    x = (x - model["mean"]) / model["scale"]
    h = np.tanh(x @ model["encode"] + model["encode_bias"])
    t, s = np.tanh(h @ model["gate_t"]), 1 / (1 + np.exp(-(h @ model["gate_s"])))
    e = (t * s) @ model["attend"]
    e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
    a = e / np.add.reduceat(e, starts)[bag]
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ model["score"] + model["score_bias"], -30, 30)))
    return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "p": p}


def _gradients(m: dict, f: dict, bag: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict:
    d = (f["p"] - y) / len(y)
    dz = d[:, None] * m["score"]
    da = (dz[bag] * f["h"]).sum(1)
    de = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[bag])
    dts = de[:, None] * m["attend"]
    dt, ds = dts * f["s"] * (1 - f["t"] ** 2), dts * f["t"] * f["s"] * (1 - f["s"])
    dh = f["a"][:, None] * dz[bag] + dt @ m["gate_t"].T + ds @ m["gate_s"].T
    dx = dh * (1 - f["h"] ** 2)
    return {"encode": f["x"].T @ dx, "encode_bias": dx.sum(0), "gate_t": f["h"].T @ dt, "gate_s": f["h"].T @ ds,
            "attend": (f["t"] * f["s"]).T @ de, "score": f["z"].T @ d, "score_bias": d.sum(keepdims=True)}


def fit(bags: list[np.ndarray], y: np.ndarray, hidden: int = 12, steps: int = 200, rate: float = 0.04,
        decay: float = 1e-4, seed: int = 7) -> dict:
    """Learn the model from bags of passages and their 0/1 labels.

    Without both labels the model gives every document the share of label 1 (0.5 without rows).
    """
    rng = np.random.default_rng(seed)
    shape = {"encode": (FEATURES, hidden), "encode_bias": (hidden,), "gate_t": (hidden, hidden),
             "gate_s": (hidden, hidden), "attend": (hidden,), "score": (hidden,), "score_bias": (1,)}
    model = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in ("attend", "score") else np.zeros(s)
             for k, s in shape.items()}
    model |= {"mean": np.zeros(FEATURES), "scale": np.ones(FEATURES)}
    share = float(y.mean()) if len(y) else 0.5
    if share in (0.0, 1.0) or not len(y):
        share = min(max(share, 0.01), 0.99)
        return model | {"score": np.zeros(hidden), "score_bias": np.array([np.log(share / (1 - share))])}
    x = np.concatenate(bags).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]])
    bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    model |= {"mean": x.mean(0), "scale": x.std(0) + 0.01}
    first, second = ({k: np.zeros(s) for k, s in shape.items()} for _ in range(2))
    for step in range(1, steps + 1):
        g = _gradients(model, _forward(model, x, starts, bag), bag, starts, y)
        for k in shape:
            g[k] = g[k] + decay * model[k]
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            model[k] = model[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def score_bag(model: dict, bag: np.ndarray) -> float:
    """Probability of label 1 for one document."""
    return float(_forward(model, bag, np.array([0]), np.zeros(len(bag), np.int64))["p"][0])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 4_000) -> dict:
    """Fit on at most `max_rows` labelled documents that are not held out.

    Passages are encoded on the executors; only their features reach the driver.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([passages(t).tobytes() for t in as_bytes(b.column("text"))], pa.binary()),
                 b.column("label")], names=["doc_id", "passages", "label"])

    rows = (training_sample(docs, labels, label, max_rows)
            .mapInArrow(encode, "doc_id long, passages binary, label int").collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.passages)))
    bags = [np.frombuffer(bytes(r.passages), np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r.label for r in rows], np.float64))


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Add `score`, the probability that a document is good, to every row, from its whole text.

    NULL and empty texts are scored as one empty passage. Other columns are kept; one named
    `score` is replaced.
    """
    docs = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = [score_bag(sent.value, passages(t)) for t in as_bytes(b.column(at))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(p, pa.float64())], names=[*b.schema.names, "score"])

    return docs.mapInArrow(run, schema_with(docs, "score", T.DoubleType()))
