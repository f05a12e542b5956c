"""Corpus, rare words, class weights, the word-list rule and evaluation on hand-made rows."""

from marketlens.operators import corpus


def test_holdout_match_needs_text_and_rating(spark):
    c = spark.createDataFrame([("good", 5, "Positive", 2), ("good", 3, "Neutral", 1),
                               ("bad", None, None, 0)],
                              "clean_content string, rating bigint, sentiment string, label int")
    t = spark.createDataFrame([("good", 5), ("bad", None)], "clean_content string, rating bigint")
    out = {(r[0], r[1]) for r in corpus.training_set(c, t).collect()}
    assert out == {("good", 3), ("bad", None)}


def test_rare_words_and_removal(spark):
    text = " ".join(["nine"] * 9 + ["ten"] * 10)
    train = spark.createDataFrame([(text,)], "clean_content string")
    rare = corpus.rare_words(corpus.word_counts(train))
    assert [r[0] for r in rare.collect()] == ["nine"]
    rows = corpus.with_row_id(spark.createDataFrame(
        [("ten nine unseen ten",), ("nine nine",), ("",)], "clean_content string"))
    out = sorted((r["clean_content"], r["filtered_content"])
                 for r in corpus.drop_rare_words(rows, rare).collect())
    assert out == [("", ""), ("nine nine", ""), ("ten nine unseen ten", "ten unseen ten")]


def test_class_weights(spark):
    rows = [(0,)] * 3 + [(1,)] * 4 + [(2,)] * 10
    w = {r["label"]: (r["n_rows"], r["weight"])
         for r in corpus.class_weights(spark.createDataFrame(rows, "label int")).collect()}
    assert w == {0: (3, 3), 1: (4, 2), 2: (10, 1)}


def test_oversample_copies(spark):
    train = spark.createDataFrame([("a", 1, 0), ("b", 3, 1), ("c", 5, 2)],
                                  "clean_content string, rating bigint, label int")
    weights = spark.createDataFrame([(0, 1, 3), (1, 1, 2), (2, 1, 1)], "label int, n_rows bigint, weight bigint")
    counts = {r["label"]: r["count"] for r in corpus.oversample(train, weights).groupBy("label").count().collect()}
    assert counts == {0: 4, 1: 3, 2: 1}
