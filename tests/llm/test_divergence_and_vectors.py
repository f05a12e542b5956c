"""Source divergence, hard negatives and near-duplicate vectors against plain Python. All rows are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import divergence, hard_negatives, rotated_codes, secrets


def expected_audit(rows, least, top):
    docs, counts = Counter(), defaultdict(Counter)
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(low))
        counts[lang, source].update(found)
        docs.update((lang, t) for t in set(found))
    out = set()
    for lang, source in counts:
        kept = [t for (at, t), n in docs.items() if at == lang and n >= least]
        others = [s for at, s in counts if at == lang]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in others}

        def share(n, of):
            return 1 + 10 ** 9 * (n + 2) // (of + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {t: share(counts[lang, source][t], total[source]) for t in kept}
        pairs = [(-sum(apart(own[t], share(counts[lang, s][t], total[s])) for t in kept), s.encode()) for s in others if s != source]
        usual = {t: share(sum(counts[lang, s][t] for s in others), sum(total.values())) for t in kept}
        terms = [(-apart(own[t], usual[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_source_divergence(table, monkeypatch):
    rng = random.Random(5)
    words = ["Apple", "pear", "été", "ÉTÉ", "x-y", "日本 語", "plum", "fig", "kiwi", "a1b"]
    rows = [(" ".join(rng.choices(words, rng.choices(range(1, 11), k=10), k=rng.randrange(40))), rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "é", None]))
            for _ in range(300)] + [(None, "en", "silent"), ("", "xx", "a"), ("12 34", "xx", "b"), ("only", "yy", "one")]
    monkeypatch.setattr(divergence, "SHARD_ROWS", 20)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 50)
    docs = table(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).withColumn("value", F.lit("x"))
    got = [tuple(r) for r in divergence.audit(docs, 10, 3).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_audit(rows, 10, 3)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_full_blocks_are_merged(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    texts = ["b a a", "c b", "d", "a e f", None]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["l"] * 5, "source": ["s", "t", "s", "s", "s"]})
    runs = pa.Table.from_batches(divergence.write_runs(iter([batch])))
    assert len(set(runs.column("run").to_pylist())) > 1
    merged = {(r["term"], r["source"]): (r["n"], r["in_lang"]) for r in divergence.merge_runs(1)(runs).to_pylist()}
    assert merged == {("", "s"): (0, 0), ("", "t"): (0, 0), ("a", "s"): (3, 3), ("b", "s"): (1, 2), ("b", "t"): (1, 2),
                      ("c", "t"): (1, 1), ("d", "s"): (1, 1), ("e", "s"): (1, 1), ("f", "s"): (1, 1)}


def test_more_sources_than_fit_the_table(monkeypatch):
    import pyarrow as pa
    rng = np.random.default_rng(1)
    posts = [[{"at": {"lang": "l", "source": f"s{i}"}, "p": int(p), "absent": 5} for i, p in zip(np.sort(rng.choice(20, k, replace=False)), rng.integers(5, 900, k))]
             for k in (13, 2, 20, 7)]
    batch = pa.RecordBatch.from_pydict({"posts": posts})
    sums = []
    for side in (4, 6, 64):
        monkeypatch.setattr(divergence, "SIDE", side)
        total = Counter()
        for part in divergence.correct_pairs(iter([batch])):
            for r in part.to_pylist():
                total[frozenset((r["source"], r["item"]))] += r["value"]
        sums.append({k: v for k, v in total.items() if v})
    assert sums[0] == sums[1] == sums[2] and len(sums[0]) > 100


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for n, k, m in ((1, 1, 1), (70, 65, 133), (0, 40, 50), (100, 64, 257)):
        a, b = rng.integers(-300, 300, (n, k)), rng.integers(-2 ** 45, 2 ** 45, (k, m))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


@pytest.mark.parametrize("tile", [(2, 7), (1024, 4096)])
def test_hard_negatives(table, monkeypatch, tile):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(hard_negatives, "ANCHORS", tile[0])
    monkeypatch.setattr(hard_negatives, "OTHERS", tile[1])
    x = rng.normal(size=(60, 6)).round(1)
    x[20:40] = x[0]  # many ties
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    odd = [(100, None, 1), (105, [float("nan")] * 6, 1), (110, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (115, [1.0] * 6, None), (None, [1.0] * 6, 1), (0, x[0].tolist(), 0)]
    vectors = table(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit(1)).withColumn("row", F.lit(1))
    got = sorted(tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect())
    scaled = np.floor(256 * x).astype(int)
    want = []
    for a in range(0, 60, 5):
        score = [int(s) for s in scaled @ scaled[a]]
        order = sorted(range(60), key=lambda i: (-score[i], i))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:5]:
            fits = [i for i in order if i % 3 != a % 3 and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            want += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fits)]
    assert got == sorted(want) and want
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("group", [40, 2048])
def test_near_duplicate_vectors(table, monkeypatch, group):
    rng = np.random.default_rng(7)
    monkeypatch.setattr(rotated_codes, "GROUP", group)
    centres = rng.normal(size=(30, 32))
    x = np.repeat(centres, 10, axis=0) + rng.normal(size=(300, 32)) * rng.choice([0.05, 0.14, 0.2], (300, 1))
    x[100:150] = x[100] * rng.choice([1.0, 2.0], (50, 1))  # copies, some of them longer
    rows = [(i, v.tolist(), 0 if i < 250 else 1) for i, v in enumerate(x)] + [(300, x[0].tolist(), 1), (301, x[0].tolist(), None)]
    odd = [(400, None, 0), (401, [0.0] * 32, 0), (402, [float("inf")] * 32, 0), (403, [1.0, 0.0], 0), (404, [1.0, 0.0], 0), (None, x[0].tolist(), 0)]
    vectors = table(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit(1)).withColumn("key", F.lit(1))
    got = {r.vec_id: tuple(r)[1:] for r in rotated_codes.near_duplicates(vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & ((np.arange(300) < 250)[:, None] == (np.arange(300) < 250))
    np.fill_diagonal(near, False)
    name = np.arange(300)
    for _ in range(300):
        name = np.minimum(name, np.where(near, name, 300).min(axis=1))
    assert {i: got[i] for i in range(300)} == {i: (int(near[i].sum()), int(name[i]), bool(name[i] == i)) for i in range(300)}
    assert near.sum() > 3000 and got[403] == (1, 403, True) and got[404] == (1, 403, False)
    assert all(got[i] == (0, i, True) for i in (300, 301, 400, 401, 402)) and got[None][0] == 0
    assert rotated_codes.near_duplicates(vectors.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2000, 64))
    y = x + rng.normal(size=x.shape) * 0.19
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    codes, factors, _ = rotated_codes.encode(x, 0, 1)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    estimate = (signs * (y @ rotated_codes.rotation(64, 0))).sum(1) / 8 / factors
    assert abs((estimate - (x * y).sum(1)).mean()) < 0.003
    near = np.flatnonzero((x * y).sum(1) >= 0.98)
    maybe = rotated_codes.may_link(codes[near], factors[near], y[near], 0.98)
    assert len(near) > 500 and maybe.diagonal().all() and maybe.mean() < 0.01


def test_secrets_of_a_text_with_many_matches(spark, scratch):
    rng = random.Random(4)
    text = " ".join(rng.choice(["token=abcdEFG%08d" % i, "AKIA%016d" % i, "%040x" % rng.getrandbits(160), "é😀", "token=%040x" % i]) for i in range(3000))
    spark.createDataFrame([(1, "s", text)], "doc_id long, source string, text string").write.parquet(f"{scratch}/docs")
    found = secrets.scan(spark.read.parquet(f"{scratch}/docs"))
    row = found.withColumn("masked", secrets.mask_live(F.col("text"), F.col("secrets"))).first()
    rules = {"assign": "(?<=token=)[A-Za-z0-9]{8,}", "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
    want = sorted((m.start(), m.end(), kind) for kind, rule in rules.items() for m in re.finditer(rule, text))
    assert sorted((s.value_start, s.end, s.kind) for s in row.secrets) == want
    masked, at = [], 0
    for s in sorted((s for s in row.secrets if s.live), key=lambda s: (s.value_start, s.end)):
        if s.value_start >= at:
            masked += [text[at:s.value_start], "[secret]"]
        at = max(at, s.end)
    assert row.masked == "".join(masked) + text[at:] and math.isfinite(at)
