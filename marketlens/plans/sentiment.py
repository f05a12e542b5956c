"""Sentiment queries: the labelled corpus, train and test sets, word statistics, the
word-list rule and its evaluation, over an input folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.operators import corpus, evaluation, lexicon, ngrams
from marketlens.plans.tables import build_bigram_counts, build_reviews, raw_table
from marketlens.sources.exports import export_report
from marketlens.sources.tables import read_holdout_csv, read_word_lists, write_table

#: Landed tables behind the train and test sets.
CORPUS_FROM = ["review_messages", "holdout_reviews"]
MESSAGE_BYTES_PER_TASK = 1 << 24


# Inputs -----------------------------------------------------------------------------------

def corpus_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus of this input."""
    return corpus.labelled_corpus(build_reviews(spark, data_dir, ["clean_content", "rating"]))


def test_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out test set of this input."""
    return corpus.holdout_set(raw_table(spark, data_dir, "holdout_reviews"))


def train_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set of this input."""
    return corpus.training_set(corpus_of(spark, data_dir), test_of(spark, data_dir))


def test_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with a row id; the hold-out is a file scan with narrow steps, so the ids are
    stable without materialising."""
    return corpus.with_row_id(test_of(spark, data_dir), materialize=False)


def lexicon_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged word lists of this input."""
    return lexicon.merged_lexicon(raw_table(spark, data_dir, "lexicon_lines"))


def scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the word-list rule, with evidence words."""
    return lexicon.lexicon_scores(test_with_ids(spark, data_dir), lexicon_of(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows in one table."""
    return corpus.split_table(train_of(spark, data_dir), test_of(spark, data_dir))


# Corpus queries ---------------------------------------------------------------------------

def non_blank_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose clean text is not blank."""
    reviews = build_reviews(spark, data_dir, ["id", "clean_content", "rating"])
    return corpus.non_blank(reviews).select("id", "clean_content", "rating")


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled clean texts."""
    return corpus_of(spark, data_dir)


def holdout_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-labelled test set."""
    return test_of(spark, data_dir)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus minus texts (with equal rating) held out for testing."""
    return train_of(spark, data_dir)


def sentiment_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test and train sets partitioned by label, and return both as one table."""
    train, test = train_of(spark, data_dir), test_of(spark, data_dir)
    test_path = workspace.path(spark, data_dir, "tables", "sentiment_test")
    train_path = workspace.path(spark, data_dir, "tables", "sentiment_train")
    with workspace.noted(spark, data_dir, "sentiment_split", CORPUS_FROM):
        write_table(test, test_path, partition_by="label")
        write_table(train, train_path, partition_by="label")
    return corpus.split_table(spark.read.schema(train.schema).parquet(train_path),
                              spark.read.schema(test.schema).parquet(test_path))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each training token."""
    return corpus.word_counts(train_of(spark, data_dir))


def class_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per training label, also exported as CSV sorted by count per label."""
    counts = corpus.class_word_counts(train_of(spark, data_dir))
    export_report(counts, workspace.path(spark, data_dir, "reports", "class_word_counts"),
                  split_by="label", order=[F.col("count").desc(), F.col("word").asc()])
    return ngrams.by_frequency(counts, ["label"])


def rare_words(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    """Rare training words, stored as a table."""
    rare = corpus.rare_words(corpus.word_counts(train_of(spark, data_dir)), min_count)
    path = workspace.path(spark, data_dir, "tables", "rare_words")
    write_table(rare, path)
    return spark.read.parquet(path)


def filtered_rows_and_rare(spark: SparkSession, data_dir: str,
                           min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """Train and test rows with rare training words removed (carrying a stable row id), and
    the rare-word list itself."""
    rows = corpus.with_row_id(split_rows(spark, data_dir))
    train = rows.filter(F.col("split") == "train")
    rare = corpus.rare_words(corpus.word_counts(train), min_count)
    return corpus.drop_rare_words(rows, rare), rare


def filtered_rows(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    return filtered_rows_and_rare(spark, data_dir, min_count)[0]


def drop_rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test texts with rare training words removed."""
    return filtered_rows(spark, data_dir).select(
        "split", "clean_content", "filtered_content", "rating", "label", "true_label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per class and the weights balancing them against class 2."""
    return corpus.class_weights(train_of(spark, data_dir))


def weighted_training_rows(spark: SparkSession, data_dir: str, w0: float = 5, w1: float = 5,
                           w2: float = 1) -> DataFrame:
    """Training rows with a per-class weight."""
    return corpus.with_weights(train_of(spark, data_dir), w0, w1, w2) \
        .select("clean_content", "rating", "label", "weight")


def oversampled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with minority classes repeated by their weights."""
    train = train_of(spark, data_dir)
    return corpus.oversample(train, corpus.class_weights(train))


# Word-list rule ---------------------------------------------------------------------------

def merged_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment lexicon built from the word lists."""
    return lexicon_of(spark, data_dir)


def lexicon_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-list rule predictions with hit counts, per test row."""
    return lexicon.lexicon_predictions(scored_test(spark, data_dir))


def classify_files(spark: SparkSession, reviews: str, positive: str, negative: str) -> DataFrame:
    """Word-list rule predictions for hand-labelled reviews in a CSV file, with word lists from two text files."""
    test = corpus.with_row_id(corpus.holdout_set(read_holdout_csv(spark, reviews)))
    words = lexicon.merged_lexicon(read_word_lists(spark, positive, negative))
    return lexicon.lexicon_scores(test, words).select("review_id", "true_label", "pos_hits", "neg_hits", "prediction")


def lexicon_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative lexicon words of each test row, in text order."""
    return lexicon.lexicon_evidence(scored_test(spark, data_dir))


def lexicon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong rule predictions with their evidence words, also exported as CSV."""
    errors = lexicon.lexicon_errors(scored_test(spark, data_dir))
    export_report(errors, workspace.path(spark, data_dir, "reports", "lexicon_errors"))
    return errors


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the word-list rule on the test set."""
    return evaluation.confusion_counts(scored_test(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the word-list rule."""
    return evaluation.class_report(evaluation.confusion_counts(scored_test(spark, data_dir)))


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows the word-list rule gets right."""
    return evaluation.accuracy(scored_test(spark, data_dir))


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule predictions on the test set, labelled as the `rule_based` model."""
    return scored_test(spark, data_dir).select(
        F.lit("rule_based").alias("model"), "review_id", "true_label", "prediction",
        "clean_content")


def lexicon_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the word-list rule on the hold-out and write its reports.

    Writes the per-class report, the confusion matrix, the wrong rows with their evidence
    words and the word counts per training label; returns the one-row summary.
    """
    scored = scored_test(spark, data_dir).persist()
    try:
        conf = evaluation.confusion_counts(scored)
        reports_dir = workspace.path(spark, data_dir, "reports", "lexicon")
        export_report(evaluation.class_report(conf), f"{reports_dir}/class_report")
        export_report(conf, f"{reports_dir}/confusion_matrix")
        export_report(lexicon.lexicon_errors(scored), f"{reports_dir}/errors")
        export_report(corpus.class_word_counts(train_of(spark, data_dir)),
                      f"{reports_dir}/word_counts", split_by="label",
                      order=[F.col("count").desc(), F.col("word").asc()])
        metrics = evaluation.model_metrics(
            scored.withColumn("model", F.lit("rule_based")))
        out = metrics.select("model", "support", "accuracy", "precision", "recall", "f1")
        path = workspace.path(spark, data_dir, "tables", "lexicon_metrics")
        write_table(out, path)
        return spark.read.parquet(path)
    finally:
        scored.unpersist()


# N-gram queries ---------------------------------------------------------------------------

def raw_ngram_counts(spark: SparkSession, data_dir: str, task_bytes: int = MESSAGE_BYTES_PER_TASK) -> DataFrame:
    """Raw-text 1-, 2- and 3-gram counts per label, written sorted by count per label and n.

    The n-grams of about `task_bytes` of messages are counted in one task.
    """
    size = raw_table(spark, data_dir, "review_messages").agg(F.sum(F.octet_length("value"))).first()[0] or 0
    counts = ngrams.raw_ngram_counts(build_reviews(spark, data_dir, ["content", "label"]), parts=size // task_bytes + 1)
    path = workspace.path(spark, data_dir, "tables", "raw_ngram_counts")
    # A global sort deals a large label to several tasks; its files in name order are sorted.
    ngrams.by_frequency(counts, ["label", "n"]).write.mode("overwrite").partitionBy("label", "n").parquet(path)
    written = spark.read.schema(counts.schema).parquet(path)
    return ngrams.by_frequency(written, ["label", "n"]).select("label", "n", "word", "count")


def top_bigrams_per_sentiment(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent bigrams per sentiment, ranked."""
    return ngrams.top_bigrams_per_sentiment(build_bigram_counts(spark, data_dir), k)


def label_slice(spark: SparkSession, data_dir: str, label: int = 2, split: str = "train") -> DataFrame:
    """Rows of one label from the label-partitioned train or test table, read through
    partition pruning; the tables are written first if there are none of the current input."""
    path = workspace.path(spark, data_dir, "tables", f"sentiment_{split}")
    if not workspace.is_current(spark, data_dir, "sentiment_split", CORPUS_FROM):
        sentiment_split_job(spark, data_dir)
    rows = (test_of if split == "test" else train_of)(spark, data_dir)
    table = spark.read.schema(rows.schema).parquet(path)  # an empty table has no files to tell its schema
    cols = ["clean_content", "rating", "sentiment", "label"] + (
        ["review_id", "true_label"] if split == "test" else [])
    return table.filter(F.col("label") == F.lit(label)).select(*cols)
