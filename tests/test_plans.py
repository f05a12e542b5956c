"""Plan shape: no Python evaluation in the hot path, filters and columns pushed to the scan,
partition folders pruned."""

from marketlens.operators import reports
from marketlens.plans import reports as report_queries, sentiment
from marketlens.sources.tables import write_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for q in (report_queries.revenue_by_category, report_queries.review_counts_by_product,
              sentiment.lexicon_predictions, sentiment.word_counts):
        p = plan(q(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, q.__name__


def test_filter_and_columns_reach_the_scan(spark, sf001, scratch):
    facts = report_queries.build_review_facts(spark, sf001)
    write_table(facts, f"{scratch}/facts", partition_by="category_id")
    table = spark.read.parquet(f"{scratch}/facts")
    p = plan(reports.price_above(table))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100000)]" in p
    assert "ReadSchema: struct<p_id:bigint,price:bigint,seller_id:bigint,c_id:bigint>" in p
    s = plan(reports.category_slice(table, 1975))
    assert "PartitionFilters: [isnotnull(category_id" in s and "(category_id" in s
    one = plan(reports.price_column_scan(table))
    assert "ReadSchema: struct<price:bigint>" in one


def test_best_snapshot_is_an_aggregate_not_a_window(spark, sf001):
    p = plan(report_queries.build_products(spark, sf001))
    assert "Window" not in p
    assert "SortAggregate" in p or "HashAggregate" in p


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    p = plan(sentiment.top_bigrams_per_sentiment(spark, sf001))
    assert "WindowGroupLimit" in p


def test_narrow_report_does_not_carry_text(spark, sf001):
    df = report_queries.revenue_by_category(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "clean_description" not in optimized and "specifications#" not in optimized


def test_hot_offer_join_is_split_across_tasks(spark):
    from pyspark.sql import functions as F
    from marketlens.operators import joins
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up offers and reviews: offer (1, 1) holds most of the reviews.
        ps = spark.range(50).select(F.col("id").alias("p_id"), F.lit(1).cast("bigint").alias("seller_id"),
                                    (F.col("id") * 1000).alias("price"))
        # As in the real plan, an aggregate has already dealt the offers out by the join's keys.
        ps = ps.groupBy("p_id", "seller_id").agg(F.max("price").alias("price"))
        hot = spark.range(20000).select(F.lit(1).cast("bigint").alias("product_id"),
                                        F.lit(1).cast("bigint").alias("seller_id"),
                                        F.col("id").alias("id"), F.lit("text").alias("content"))
        cold = spark.range(2000).select((F.col("id") % 50).alias("product_id"),
                                        F.lit(1).cast("bigint").alias("seller_id"),
                                        F.col("id").alias("id"), F.lit("text").alias("content"))
        facts = joins.review_facts(ps, hot.unionByName(cold))
        assert len(facts.collect()) == 22000
        final = facts._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in final
        assert "SortMergeJoin(skew=true)" in final and "AQEShuffleRead skewed" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
