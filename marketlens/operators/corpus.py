"""The labelled review corpus: train and test sets, word statistics and rare-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.functions.text import clean_text, tokens, whitespace_tokens
from marketlens.functions.values import rating_sentiment, training_label

ROW_ID = "_rid"
CORPUS_COLUMNS = ["clean_content", "rating", "sentiment", "label"]
MATCH_KEYS = ("clean_content", "rating")


def is_blank(text) -> F.Column:
    return text.isNull() | text.isin("", " ")


def non_blank(reviews: DataFrame, col: str = "clean_content") -> DataFrame:
    """Rows whose text is not NULL, '' or a single space."""
    return reviews.filter(~is_blank(F.col(col)))


def labelled_corpus(reviews: DataFrame) -> DataFrame:
    """Distinct (clean_content, rating, sentiment, label) of non-blank reviews.

    `label` is the training label: 2, 1, 0 by rating, with a NULL rating as 0.
    """
    rows = non_blank(reviews).select(
        "clean_content", "rating", rating_sentiment("rating").alias("sentiment"),
        training_label("rating").alias("label"))
    return rows.distinct()


def holdout_set(holdout_reviews: DataFrame) -> DataFrame:
    """Hand-labelled reviews cleaned like the corpus; blank texts dropped, repeats kept."""
    rows = holdout_reviews.select(
        "review_id", clean_text("content").alias("clean_content"),
        F.col("rating").cast("bigint").alias("rating"), F.col("true_label").cast("int").alias("true_label"))
    return non_blank(rows).select(
        "review_id", "clean_content", "rating", rating_sentiment("rating").alias("sentiment"),
        training_label("rating").alias("label"), "true_label")


def training_set(corpus: DataFrame, test: DataFrame, keys=MATCH_KEYS) -> DataFrame:
    """Corpus rows with no test row of equal text and rating (NULL never matches)."""
    return corpus.join(test.select(*keys), list(keys), "left_anti").select(*CORPUS_COLUMNS)


def split_table(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test in one table with a `split` column."""
    tr = train.select(F.lit("train").alias("split"), F.lit(None).cast("bigint").alias("review_id"),
                      *CORPUS_COLUMNS, F.lit(None).cast("int").alias("true_label"))
    te = test.select(F.lit("test").alias("split"), "review_id", *CORPUS_COLUMNS, "true_label")
    return tr.unionByName(te)


def token_rows(df: DataFrame, keys: list[str], text: str = "clean_content") -> DataFrame:
    """One row per token occurrence (single-space split, empty tokens kept)."""
    return df.select(*keys, F.explode(tokens(text)).alias("word"))


def word_counts(train: DataFrame) -> DataFrame:
    """Occurrences of every token over all training rows."""
    return token_rows(train, []).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def class_word_counts(train: DataFrame) -> DataFrame:
    """Occurrences of every token per training label."""
    return token_rows(train, ["label"]).groupBy("label", "word").agg(F.count(F.lit(1)).alias("count"))


def rare_words(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """Words seen fewer than `min_count` times; words never seen are not listed."""
    return counts.filter(F.col("count") < min_count).select("word")


def with_row_id(df: DataFrame, materialize: bool = True) -> DataFrame:
    """Add a row id that stays the same if a task is recomputed.

    With `materialize`, the rows are checkpointed to the session's checkpoint folder first,
    so ids survive the loss of an executor even when the input came through a shuffle. A
    plain file scan with narrow steps is already deterministic and needs no checkpoint.
    """
    out = df.withColumn(ROW_ID, F.monotonically_increasing_id())
    if not materialize:
        return out
    workspace.root(df.sparkSession)
    return out.checkpoint(eager=True)


def drop_rare_words(rows: DataFrame, rare: DataFrame, text: str = "clean_content",
                    out: str = "filtered_content") -> DataFrame:
    """Remove listed words from each text, keeping the order and repeats of the rest.

    The text is trimmed and split at runs of white space. Every token occurrence is looked up
    in the rare list with a join (the list grows with the corpus, so it is not broadcast
    blindly), the kept tokens are regrouped per row in their original order, and the result
    joins back to its row. `rows` must carry a stable `_rid` (see `with_row_id`).

    The join is on the word and its length. The list is dealt out by word when it is made
    distinct, so this makes Spark deal both sides anew, and adaptive execution can split a word
    that a large part of all texts holds.
    """
    occ = rows.select(ROW_ID, F.posexplode(whitespace_tokens(text)).alias("pos", "word")) \
        .withColumn("_length", F.length("word"))
    listed = rare.groupBy("word").agg(F.max(F.length("word")).alias("_length"))
    kept = occ.join(listed, ["word", "_length"], "left_anti")
    regrouped = kept.groupBy(ROW_ID).agg(
        F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_kept"))
    joined = rows.join(regrouped, ROW_ID, "left")
    return joined.withColumn(out, F.coalesce(
        F.array_join(F.transform("_kept", lambda s: s["word"]), " "), F.lit(""))).drop("_kept")


def class_weights(train: DataFrame) -> DataFrame:
    """Rows per label and weights that balance labels 0 and 1 against label 2.

    weight = 1 for label 2; otherwise the whole part of rows(2) / rows(label), at least 1.
    Absent labels give no row.
    """
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    # At most one row per class, so a window over the whole result is a handful of rows.
    n2 = F.max(F.when(F.col("label") == 2, F.col("n_rows"))).over(Window.partitionBy())
    withn2 = counts.withColumn("_n2", n2)
    w = F.when(F.col("label") == 2, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.coalesce(F.floor(F.col("_n2") / F.col("n_rows")), F.lit(0))))
    return withn2.select("label", "n_rows", w.cast("bigint").alias("weight"))


def with_weights(train: DataFrame, w0: float = 5, w1: float = 5, w2: float = 1) -> DataFrame:
    """Attach a training weight per row by label."""
    weight = (F.when(F.col("label") == 0, F.lit(float(w0)))
              .when(F.col("label") == 1, F.lit(float(w1)))
              .when(F.col("label") == 2, F.lit(float(w2))))
    return train.withColumn("weight", weight.cast("double"))


def oversample(train: DataFrame, weights: DataFrame) -> DataFrame:
    """Repeat rows of labels 0 and 1 weight + 1 times; label 2 rows appear once.

    The weights table has at most one row per class, so it is broadcast.
    """
    copies = weights.select("label", F.when(F.col("label") == 2, F.lit(1))
                            .otherwise(F.col("weight") + 1).alias("_copies"))
    j = train.join(F.broadcast(copies), "label", "left")
    n = F.coalesce(F.col("_copies"), F.lit(1)).cast("int")
    return j.select("clean_content", "rating", "label",
                    F.explode(F.sequence(F.lit(1), n)).alias("_copy")).drop("_copy")
