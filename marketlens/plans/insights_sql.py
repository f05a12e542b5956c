"""Reference SQL (DuckDB dialect) for the questions about sellers, customers and categories."""

from __future__ import annotations

from marketlens.plans.report_sql import PRODUCTS_SQL, REVIEW_FACTS_SQL, REVIEWS_SQL, SHOPS_SQL, _double, _long

CUSTOMERS_ALSO_REVIEWED_SQL = f"""WITH {REVIEWS_SQL},
p AS (SELECT DISTINCT customer_id, product_id FROM reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS customers
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_product_id, customers FROM c
WINDOW w AS (PARTITION BY product_id ORDER BY customers DESC, other_product_id) QUALIFY rank <= 10"""

CUSTOMER_RETENTION_SQL = f"""WITH {REVIEWS_SQL},
b AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(date_purchased_at AS DATE)) AS m FROM reviews
      WHERE customer_id IS NOT NULL AND date_purchased_at IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM b GROUP BY ALL),
s AS (SELECT cohort, COUNT(*) AS n FROM f GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_after,
  COUNT(*) AS customers, COUNT(*) / any_value(n) AS share
FROM b JOIN f USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, m"""

LISTING_HISTORY_SQL = f"""WITH m AS (
  SELECT value::JSON AS j, published_at, msg_offset FROM product_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY published_at, msg_offset) = 1),
d AS (SELECT msg_offset, {_long('id')} AS id, TRY_CAST(json_extract_string(j, '$.current_seller.product_id') AS BIGINT) AS spid,
        published_at::TIMESTAMP AS published_at, {_long('price')} AS price, {_double('discount_rate')} AS discount_rate, {_long('all_time_quantity_sold')} AS units FROM m)
SELECT *, price - lag(price) OVER w, discount_rate - lag(discount_rate) OVER w, units - lag(units) OVER w
FROM d WHERE id IS NOT NULL AND spid IS NOT NULL WINDOW w AS (PARTITION BY id, spid ORDER BY published_at, msg_offset)"""

SELLER_PRICE_COMPARISON_SQL = f"""WITH {PRODUCTS_SQL}
SELECT id, COUNT(*) AS sellers, min(price), max(price), (max(price) - min(price)) / nullif(min(price), 0),
  first(seller_id ORDER BY price, seller_id), first(seller_id ORDER BY all_time_quantity_sold DESC NULLS LAST, seller_id)
FROM products WHERE id IS NOT NULL AND seller_id IS NOT NULL AND price IS NOT NULL GROUP BY id HAVING COUNT(*) > 1"""

CATEGORY_MONTHLY_TREND_SQL = f"""WITH {REVIEW_FACTS_SQL},
f AS (SELECT category_id, rating, date_trunc('month', TRY_CAST(left(review_created_date, 10) AS DATE)) AS month FROM review_facts),
c AS (SELECT category_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM f WHERE month IS NOT NULL GROUP BY category_id),
n AS (SELECT c.category_id, c.month, COUNT(f.month) AS reviews, avg(rating) AS avg_rating
      FROM c LEFT JOIN f ON f.category_id IS NOT DISTINCT FROM c.category_id AND f.month = c.month GROUP BY ALL)
SELECT a.category_id, CAST(a.month AS DATE), a.reviews, a.avg_rating, b.reviews
FROM n a LEFT JOIN n b ON a.category_id IS NOT DISTINCT FROM b.category_id AND b.month = a.month - INTERVAL 1 YEAR"""

CATEGORY_REPORT_SQL = f"""WITH {REVIEW_FACTS_SQL},
r AS (SELECT category_id, COUNT(*) AS reviews, avg(rating) AS avg_rating,
        COUNT(*) FILTER (label = 0) / nullif(COUNT(label), 0) AS negative_share FROM review_facts GROUP BY ALL),
s AS (SELECT category_id, COUNT(*) AS offers, COUNT(DISTINCT seller_id) AS sellers, SUM(all_time_quantity_sold) AS units,
        SUM(CAST(all_time_quantity_sold AS HUGEINT) * price) AS revenue FROM product_shop GROUP BY ALL)
SELECT s.*, coalesce(reviews, 0), avg_rating, negative_share FROM s LEFT JOIN r ON s.category_id IS NOT DISTINCT FROM r.category_id"""

RATINGS_BY_STORE_LEVEL_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT store_level, is_official, COUNT(DISTINCT seller_id), COUNT(*), avg(rating) FROM review_facts GROUP BY store_level, is_official"""

DISTINCTIVE_WORDS_SQL = f"""WITH {REVIEWS_SQL},
t AS (SELECT sentiment, unnest(string_split(clean_content, ' ')) AS word FROM reviews WHERE clean_content IS NOT NULL AND sentiment IS NOT NULL),
c AS (SELECT sentiment, word, COUNT(*)::DOUBLE AS a FROM t GROUP BY ALL),
x AS (SELECT sentiment, word, a, SUM(a) OVER (PARTITION BY word) - a AS b, SUM(a) OVER (PARTITION BY sentiment) AS ta, SUM(a) OVER () AS n FROM c),
y AS (SELECT *, n - ta AS tb, (a + b) / n AS s FROM x),
z AS (SELECT sentiment, word, CAST(a AS BIGINT) AS count,
        2 * (a * ln(a / (ta * s)) + CASE WHEN b > 0 THEN b * ln(b / (tb * s)) ELSE 0 END) AS score FROM y WHERE a * tb > b * ta)
SELECT sentiment, CAST(row_number() OVER w AS INTEGER) AS rank, word, count, score FROM z
WINDOW w AS (PARTITION BY sentiment ORDER BY round(score, 9) DESC, word) QUALIFY rank <= 100"""

_FIRST = """SELECT '{topic}' AS topic, COUNT(*), COUNT(DISTINCT msg_offset), COUNT(DISTINCT value),
  COUNT(DISTINCT msg_offset) FILTER (NOT coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)),
  min(published_at)::TIMESTAMP, max(published_at)::TIMESTAMP FROM {topic}_messages"""
INGEST_AUDIT_SQL = " UNION ALL ".join(_FIRST.format(topic=t) for t in ("product", "review", "shop"))

REVIEW_JOIN_AUDIT_SQL = f"""WITH {REVIEWS_SQL}, {PRODUCTS_SQL}, {SHOPS_SQL},
f AS (SELECT CASE WHEN product_id IS NULL OR seller_id IS NULL THEN 'no_key'
    WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = r.product_id) THEN 'unknown_product'
    WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = r.product_id AND p.seller_id = r.seller_id) THEN 'other_seller'
    WHEN NOT EXISTS (SELECT 1 FROM shops s WHERE s.id = r.seller_id) THEN 'unknown_shop'
    WHEN (SELECT COUNT(*) FROM shops s WHERE s.id = r.seller_id) > 1 THEN 'repeated' ELSE 'joined' END AS fate,
    (SELECT COUNT(*) FROM shops s WHERE s.id = r.seller_id) AS n FROM reviews r),
k AS (SELECT unnest(['no_key', 'unknown_product', 'other_seller', 'unknown_shop', 'repeated', 'joined']) AS fate)
SELECT k.fate, COUNT(f.fate), CAST(coalesce(SUM(CASE WHEN k.fate IN ('repeated', 'joined') THEN n END), 0) AS BIGINT),
  COUNT(f.fate) / nullif((SELECT COUNT(*) FROM f), 0) FROM k LEFT JOIN f USING (fate) GROUP BY k.fate"""

REVIEW_PURCHASE_PRICES_SQL = f"""WITH {REVIEWS_SQL},
m AS (SELECT value::JSON AS j, published_at, msg_offset FROM product_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (SELECT DISTINCT {_long('id')} AS p, TRY_CAST(json_extract_string(j, '$.current_seller.id') AS BIGINT) AS s, published_at::TIMESTAMP AS t,
        msg_offset, {_long('price')} AS price, {_double('discount_rate')} AS discount_rate FROM m),
r AS (SELECT row_number() OVER () AS n, * FROM reviews)
SELECT r.id, product_id, seller_id, rating, purchased_at, d.t, d.price, d.discount_rate
FROM r LEFT JOIN d ON p = product_id AND s = seller_id AND epoch_us(t) <= CAST(TRY_CAST(purchased_at AS BIGINT) AS HUGEINT) * 1000000
QUALIFY row_number() OVER (PARTITION BY n ORDER BY t DESC NULLS LAST, msg_offset DESC) = 1"""
