"""Archives, URLs, vectors and classifiers over small made-up rows."""

import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import quality, toxicity, url_filter, vector_search, warc


def test_archive_round_trip_with_segments(spark, table):
    big = b"\r\n\r\nWARC/1.1\r\n" * 400
    rows = [(1, "http://a/", big), (2, None, b""), (3, "u", None), (4, "u", big), (4, "u", big), (None, "v", b"x\x00y")]
    captures = table(rows, "page_id long, url string, payload binary").withColumn("refers_to", F.lit(1))
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    records = warc.records(captures.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")), segment_bytes=700)
    records.repartition(4).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(where)
    got = warc.read_archives(spark, where).collect()
    assert len(got) == len(rows) and all(r.problem is None for r in got)
    by_page = {r.origin.split(":")[2]: r for r in got}
    assert bytes(by_page["4"].payload) == big and by_page["4"].payload_bytes == len(big)
    assert (by_page["1"].record_type, by_page["1"].refers_to, by_page["1"].payload_bytes) == ("revisit", "urn:page:4", len(big))
    assert by_page["2"].refers_to == "urn:page:3" and bytes(by_page[""].payload) == b"x\x00y"


def test_every_record_is_checked_against_its_origin(spark, scratch):
    # A made-up archive that holds one record twice.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 19\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\n"
    for name in ("one", "two"):
        with open(f"{scratch}/{name}.warc", "wb") as f:
            f.write(record)
    assert [(r.origin, r.problem) for r in warc.read_archives(spark, scratch).collect()] == [("urn:a", "segments are missing or repeated")]


def test_damaged_archives_are_reported():
    good = {"segment": 1, "block": b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n", "total": None,
            "segmented": False, "record_type": "response", "url": "u", "refers_to": None, "digest": None}
    assert warc._record("o", [good])["payload"] == b"abc"
    assert warc._record("o", [good | {"segment": 2}])["problem"] == "segments are missing or repeated"
    assert warc._record("o", [good | {"segmented": True, "total": 5}])["problem"] == "the total length differs"
    assert warc._record("o", [good | {"block": good["block"][:50]}])["problem"] == "the transfer framing is broken"
    assert warc._record("o", [good | {"digest": "A"}])["problem"] == "the digest does not fit"


def test_url_rules_and_list(table):
    urls = ["HTTP://www.Bad.example/x/?utm_source=a#t", "http://bad.example/x?b=2&a=1", "http://bad.example/y", "https://m.ok.org/en", "ftp://ok.org",
            "no scheme", None, "http://other.org.net/"]
    pages = table(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string").withColumn("host", F.lit(1))
    listed = table([("bad.example/x",), ("bad.example/x",), ("bad.example/x?a=1&b=2",), ("m.ok.org/en",), (None,)], "url string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, [("allow", "org", "/")]).collect())
    assert got[:2] == [(0, "www.bad.example", "/x/", None, "block")] * 2
    assert got[2:] == [(1, "bad.example", "/x", None, "block"), (2, "bad.example", "/y", None, "allow"), (3, "m.ok.org", "/en", "org/", "allow"),
                       (4, "ok.org", "", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "other.org.net", "/", None, "allow")]


def test_nearest_vectors_match_brute_force(table):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8)).round(2)
    x[50:200] = x[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] + [1.0] * 7), (None, x[1].tolist()), (20, x[20].tolist())]
    got = vector_search.nearest(table(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7, visit_share=1.0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 300, 20):
        score = x @ x[q]
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-round(float(score[i]), 9), i))[:7]
        assert found[q] == want
    assert set(found) == set(range(0, 300, 20))
    assert vector_search.nearest(table([], "vec_id long, embedding array<double>"), F.col("vec_id") == 0).count() == 0


def test_small_tables_give_all_candidates(table):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(15, 8)))]
    many = [(99, v.tolist()) for v in rng.normal(size=(60, 8))]  # one id with many vectors is one candidate
    for vectors, others in ((rows, 14), (rows + many, 15)):
        got = vector_search.nearest(table(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") < 15).groupBy("query_id").count().collect()
        assert [r["count"] for r in got] == [others] * 15


def test_quality_learns_from_documents_with_one_bad_passage():
    rng = random.Random(1)

    def document(bad):
        text = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(250)]
        if bad:
            text[60:130] = [w.upper() + "!!" for w in text[60:130]]
        return " ".join(text).encode()

    y = np.array([i % 4 != 0 for i in range(400)], float)
    bags = [quality.passages(document(not good)) for good in y]
    model = quality.fit(bags[:300], y[:300])
    scores = [quality.score_bag(model, b) for b in bags[300:]]
    assert np.mean([(s >= 0.5) == bool(v) for s, v in zip(scores, y[300:])]) > 0.95


def test_toxicity_learns_new_word_stems(table):
    rng = random.Random(1)

    def document(bad):
        text = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        if bad:
            text[7] = rng.choice(["idiot", "zorgul" + rng.choice("abcdefgh") * 3])  # the second is an invented insult
        return " ".join(text).encode()

    y = np.array([i % 6 == 0 for i in range(900)], float)
    texts = [document(bad) for bad in y]
    weights = toxicity.fit(texts[:600], y[:600])
    heads = {t[:3] for t in weights}
    assert np.mean([(toxicity.score_text(weights, heads, t) >= 0.5) == bool(v) for t, v in zip(texts[600:], y[600:])]) > 0.97


def test_classifiers_keep_rows_and_columns(table):
    docs = table([(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "some text", None)], "doc_id long, text string, score string")
    labels = table([], "doc_id long, quality int, toxic int")
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        got = module.score(docs, module.train(docs, labels, label))
        assert got.columns == ["doc_id", "text", "score"] and got.count() == 4
        assert got.where("score between 0 and 1").count() == 4
