"""Operators on texts against brute force over small made-up rows, odd ones included."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.llm import decontamination, lattice, mixing, secrets, shingle_join

SYLLABLES = "ba ce di fo gu ha je ki lo mu".split()


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def test_near_duplicates_match_brute_force(table):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One  two"), (None, "only this row lacks an id"), (4, " \n")]
    base = words(rng, 120)
    for i in range(60):  # copies with up to 14 changed words: some reach 0.8 only by way of others
        copy = list(base)
        for _ in range(rng.randint(0, 7) * 2):
            copy[rng.randrange(len(copy))] = "x" + str(rng.randrange(10_000))
        rows.append((100 + i, " ".join(copy)))
    rows += [(200 + i, " ".join(words(rng, 60))) for i in range(30)] + [(90, " ".join(base)), (100, rows[6][1])]
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    want = Counter((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))
    docs = table(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash")).repartition(3)
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect())
    assert got == want
    kept = [r.doc_id for r in shingle_join.keep_one(docs).collect()]
    assert Counter(kept) == Counter({x for x in least.values() if x is not None} | {None})


def test_near_duplicates_of_an_empty_table(table):
    assert shingle_join.near_duplicates(table([], "doc_id long, text string")).count() == 0


def test_benchmark_windows_match_brute_force(table):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate((30, 12, 4, 10))] + [(7, None), (8, "-- ?"), (None, "ba ce di"), (1, "ba BA ba")]
    docs = [(0, None), (1, "")]
    for i in range(40):
        item = (items[i % 4][1]).split()
        cut = rng.randrange(len(item))
        docs.append((10 + i, " ".join(words(rng, 20)) + ", " + "-".join(item[cut:] if i % 3 else item).upper() + "! " + " ".join(words(rng, 9))))
    windows = {}
    for item, text in items:
        for w in decontamination.windows(decontamination.index_words((text or "").encode()), 10):
            if item is not None:
                windows.setdefault(tuple(w), set()).add(item)
    want = Counter()
    for doc, text in docs:
        w, hit, found = decontamination.index_words((text or "").encode()), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        want[doc, len(w), len(hit), tuple(sorted(found))] += 1
    for block_words in (1_000_000, 15):  # one pass, and one pass per item
        got = decontamination.find_benchmark(table(docs, "doc_id long, text string").withColumn("items", F.lit(1)),
                                             table(items, "item_id long, text string"), block_words=block_words)
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.withColumn("n_hit", decontamination.hit_words()).collect()) == want


def test_proximity_finds_a_phrase_with_one_word_put_in(table):
    text = "ba ce di fo gu ha je ki lo mu"
    docs = table([(1, text.replace("gu", "gu zz")), (2, text)], "doc_id long, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in decontamination.find_benchmark(docs, table([(5, text)], "item_id long, text string")).collect()}
    assert got == {1: ([], [5]), 2: ([5], [5])}


def test_secret_spans_and_ownership(table):
    # Made-up credentials.
    live, copied = "q7Rw9zKp2LmX4vTb", "Zx81kd92Lw0aPq37"
    texts = [f"é password = '{live}' token: short SECRET=\"{'0a1b2c3d' * 5}\" end", None, "", "AKIA" + "Z9" * 10 + " akia", "token=passwd: longsecret123"]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(10 + i, f"x api_key={copied}", f"s{i}") for i in range(6)] + [(10, f"x api_key={copied}", "s0")]
    found = secrets.scan(table(rows, "doc_id long, text string, source string").withColumn("secrets", F.lit(0)))
    rule = re.compile(secrets.ASSIGN[4:], re.I | re.A)
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        t = r.text or ""
        want = [(m.start(), "assign", m.end()) for m in rule.finditer(t) if len(m[2]) >= 8]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        assert [(s.start, s.kind, s.end) for s in r.secrets] == sorted(want)
        if r.doc_id >= 10:
            assert [(s.owners, s.repositories, s.live) for s in r.secrets] == [(6, 6, False)]
    masked = {r.doc_id: r.m for r in found.select("doc_id", secrets.mask_live(F.col("text"), F.col("secrets")).alias("m")).collect()}
    assert masked[0] == "é password = '[secret]' token: short SECRET=\"[secret]\" end"
    assert masked[1] is None and masked[10].endswith(copied)


def test_mix_meets_targets_and_repeats(table):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(900)] + [(5, None, "a"), (5, "", None), (7, "w w", "b"), (7, "w w", "b")]
    docs = table(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    got = mixing.mix(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    size = {r.source: r.source_size for r in got}
    target = {r.source: r.target for r in got}
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values())) and all(target[s] <= 2 * size[s] for s in size)
    assert all(abs(taken[s] - target[s]) <= 31 for s in size)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_lattice_sums_all_ways_to_cut_a_word():
    pieces = {b" a": -1.0, b"b": -2.0, b" ab": -3.5, b" ": -4.0, b"a": -2.5, b"": -1.5}
    want = math.log(math.exp(-3.0) + math.exp(-3.5) + math.exp(-8.5))
    assert math.isclose(lattice.log_probability(b"ab", pieces, 3), want)
    assert lattice.log_probability(b"", pieces, 3) == -1.5


def test_corpus_scores_match_a_plain_count(table):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randint(0, 40)))) for i in range(80)] + [(3, None), (3, "Été ÉTÉ x"), (None, "ba")]
    got = lattice.score_corpus(table(rows, "doc_id long, text string"), F.coalesce(F.col("doc_id"), F.lit(0)) % 3 != 0).collect()
    own = [(i, lattice.lower_words((t or "").encode()) + [b""]) for i, t in rows]
    seen = Counter(w for i, ws in own if (i or 0) % 3 for w in ws)
    mass = math.log10(sum(seen.values()) + len(seen) + 1)
    want = Counter((i, (i or 0) % 3 == 0, len(ws), sum(seen[w] > 0 for w in ws), round(sum(math.log10(seen[w] + 1) - mass for w in ws), 6)) for i, ws in own)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_words_of_the_corpus_are_pieces_too(table):
    rows = [(i, "zqxjkvbwpf") for i in range(300)]
    got = lattice.score_corpus(table(rows, "doc_id long, text string"), F.col("doc_id") > 0).where("held_out").collect()
    assert len(got) == 1 and -5 < got[0].score < 0


def test_corpus_scores_send_only_what_the_texts_hold(table, monkeypatch):
    rng = random.Random(4)
    rows = [(0, " ".join(words(rng, 400)))] + [(i, "ba") for i in range(1, 4_000)]
    sent, stage = [], workspace.stage

    def weighed(df):
        out = stage(df)
        held = [F.coalesce(F.length(c), F.lit(0)) for c, kind in out.dtypes if kind == "binary"]
        sent.append(out.agg(F.sum(sum(held, F.lit(0)))).first()[0])
        return out

    monkeypatch.setattr(workspace, "stage", weighed)
    docs = table(rows, "doc_id long, text string").coalesce(1)
    assert lattice.score_corpus(docs, F.lit(True)).count() == len(rows)
    assert sum(sent) < 40 * sum(len(text.split()) + 1 for _, text in rows)
