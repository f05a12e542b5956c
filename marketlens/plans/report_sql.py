"""Reference SQL (DuckDB dialect) for the clean tables and reports, used to test the Spark jobs.

The statements read the landed tables registered as views under their own names
(`product_messages`, `review_messages`, `shop_messages`) and restate each query
independently of the Spark code: JSON fields are typed by their JSON type, NULL ordering is
spelled out, and money is summed as HUGEINT so nothing wraps.
"""

from __future__ import annotations


def _long(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS BIGINT) END")


def _double(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS DOUBLE) END")


def _bool(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') = 'BOOLEAN' "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS BOOLEAN) END")


def _text(field: str) -> str:
    return f"json_extract_string(j, '$.{field}')"


def _clean(expr: str) -> str:
    return ("lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
            f"{expr}, '<[^>\\n]*>', ' ', 'g'), '[^\\p{{L}}\\p{{N}}_]+', ' ', 'g'), "
            "'[0-9]', '', 'g'), ' {2,}', ' ', 'g'))")


def _object(table: str, distinct: bool = False) -> str:
    source = f"(SELECT DISTINCT value FROM {table})" if distinct else table
    return (f"SELECT value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' "
            f"THEN value::JSON END AS j FROM {source}")


_SPEC_VALUES = "json_extract(j, '$.specifications[*].attributes[*]')"
_SPEC_BROKEN = (
    "(json_type(j, '$.specifications') IS DISTINCT FROM 'ARRAY' "
    "OR len(list_filter(json_extract(j, '$.specifications[*]'), "
    "lambda s: json_type(s, '$.attributes') IS DISTINCT FROM 'ARRAY')) > 0 "
    f"OR len(list_filter({_SPEC_VALUES}, "
    "lambda a: json_type(a, '$.value') IS NULL OR json_type(a, '$.value') = 'NULL')) > 0)"
)
_SPEC_TEXT = (
    f"CASE WHEN {_SPEC_BROKEN} THEN '' ELSE "
    + _clean(f"array_to_string(list_transform({_SPEC_VALUES}, "
             "lambda a: json_extract_string(a, '$.value')), '')")
    + " END"
)

# Decoded product snapshots with the offer key and the ordering of the best snapshot.
PRODUCT_SNAPSHOTS_SQL = f"""
pmsg AS ({_object('product_messages')}),
psnap AS (
  SELECT value,
    {_long('id')} AS id, {_long('master_id')} AS master_id, {_text('sku')} AS sku,
    {_long('price')} AS price, {_long('list_price')} AS list_price,
    {_long('original_price')} AS original_price, {_long('discount')} AS discount,
    {_double('discount_rate')} AS discount_rate, {_double('rating_average')} AS rating_average,
    {_long('review_count')} AS review_count, {_text('productset_group_name')} AS productset_group_name,
    {_long('all_time_quantity_sold')} AS all_time_quantity_sold,
    {_text('name')} AS name, {_text('short_description')} AS short_description,
    {_text('description')} AS description,
    {_SPEC_TEXT} AS clean_specifications,
    json_extract_string(j, '$.breadcrumbs[0].name') AS category_name,
    TRY_CAST(json_extract_string(j, '$.breadcrumbs[0].category_id') AS BIGINT) AS category_id,
    TRY_CAST(json_extract_string(j, '$.current_seller.id') AS BIGINT) AS seller_id,
    json_extract_string(j, '$.current_seller.name') AS seller_name,
    TRY_CAST(json_extract_string(j, '$.current_seller.store_id') AS BIGINT) AS seller_store_id,
    TRY_CAST(json_extract_string(j, '$.current_seller.product_id') AS BIGINT) AS spid
  FROM pmsg
),
pranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, seller_id
    ORDER BY all_time_quantity_sold DESC NULLS LAST, spid ASC NULLS LAST, value ASC) AS rn
  FROM psnap
)"""

# The products table: one row per offer.
PRODUCTS_SQL = f"""
{PRODUCT_SNAPSHOTS_SQL},
products AS (
  SELECT id, master_id, sku, price, list_price, original_price, discount, discount_rate,
    rating_average, review_count, productset_group_name, all_time_quantity_sold, name,
    short_description, {_clean('name')} AS clean_name, {_clean('description')} AS clean_description,
    clean_specifications, category_name, category_id, seller_id, seller_name, seller_store_id, spid
  FROM pranked WHERE rn = 1
)"""

# The shops table: every decoded message.
SHOPS_SQL = f"""
smsg AS ({_object('shop_messages')}),
shops AS (
  SELECT {_long('id')} AS id, {_long('store_id')} AS store_id, {_text('name')} AS name,
    {_text('icon')} AS icon, {_text('url')} AS url, {_text('store_level')} AS store_level,
    {_bool('is_official')} AS is_official, {_bool('is_followed')} AS is_followed,
    {_double('avg_rating_point')} AS avg_rating_point, {_long('review_count')} AS review_count,
    {_long('total_follower')} AS total_follower, {_long('days_since_joined')} AS days_since_joined
  FROM smsg
)"""

_RATING = _long("rating")
# The reviews table: one row per distinct message.
REVIEWS_SQL = f"""
rmsg AS ({_object('review_messages', distinct=True)}),
rdec AS (
  SELECT {_long('id')} AS id, {_text('content')} AS content,
    {_long('thank_count')} AS thank_count, {_long('customer_id')} AS customer_id,
    {_RATING} AS rating, {_long('spid')} AS spid,
    TRY_CAST(json_extract_string(j, '$.seller.id') AS BIGINT) AS seller_id,
    {_long('product_id')} AS product_id,
    json_extract_string(j, '$.created_by.full_name') AS customer_full_name,
    json_extract_string(j, '$.created_by.purchased_at') AS purchased_at,
    json_extract_string(j, '$.timeline.review_created_date') AS review_created_date,
    json_extract_string(j, '$.timeline.delivery_date') AS delivery_date
  FROM rmsg
),
reviews AS (
  SELECT id, content, {_clean('content')} AS clean_content, thank_count, customer_id, rating,
    spid, seller_id, product_id, customer_full_name, purchased_at,
    CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(purchased_at AS BIGINT) / 86400) AS INTEGER)
      AS VARCHAR) AS date_purchased_at,
    review_created_date, delivery_date,
    CAST(datediff('day', TRY_CAST(left(delivery_date, 10) AS DATE),
                  TRY_CAST(left(review_created_date, 10) AS DATE)) AS INTEGER) AS review_after_delivery,
    CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral'
         WHEN rating < 3 THEN 'Negative' END AS sentiment,
    CAST(CASE WHEN rating >= 4 THEN 2 WHEN rating = 3 THEN 1 WHEN rating < 3 THEN 0 END AS INTEGER)
      AS label
  FROM rdec
)"""

# product_shop: offers joined to shops on seller id.
PRODUCT_SHOP_SQL = f"""
{PRODUCTS_SQL},
{SHOPS_SQL},
product_shop AS (
  SELECT p.id AS p_id, p.master_id, p.price, p.list_price, p.original_price, p.discount,
    p.discount_rate, p.productset_group_name, p.all_time_quantity_sold, p.name AS p_name,
    p.short_description, p.clean_name AS p_clean_name, p.clean_description,
    p.clean_specifications, p.category_name, p.category_id, p.seller_id, s.store_id,
    s.name AS s_name, s.icon, s.url, s.is_official, s.store_level, s.is_followed,
    s.avg_rating_point, s.review_count, s.total_follower, s.days_since_joined
  FROM products p JOIN shops s ON p.seller_id = s.id
)"""

# review_facts: product_shop joined to reviews on product id and seller id.
REVIEW_FACTS_SQL = f"""
{PRODUCT_SHOP_SQL},
{REVIEWS_SQL},
review_facts AS (
  SELECT ps.*, r.id AS c_id, r.content, r.clean_content, r.thank_count, r.customer_id, r.rating,
    r.customer_full_name, r.purchased_at, r.date_purchased_at, r.review_created_date,
    r.delivery_date, r.review_after_delivery, r.sentiment, r.label
  FROM product_shop ps JOIN reviews r ON r.product_id = ps.p_id AND r.seller_id = ps.seller_id
)"""

CLEAN_PRODUCTS_SQL = f"WITH {PRODUCTS_SQL} SELECT * FROM products"
CLEAN_SHOPS_SQL = f"WITH {SHOPS_SQL} SELECT * FROM shops"
CLEAN_REVIEWS_SQL = f"WITH {REVIEWS_SQL} SELECT * FROM reviews"
PRODUCT_SHOP_TABLE_SQL = f"WITH {PRODUCT_SHOP_SQL} SELECT * FROM product_shop"
REVIEW_FACTS_TABLE_SQL = f"WITH {REVIEW_FACTS_SQL} SELECT * FROM review_facts"

BEST_OFFER_SNAPSHOT_SQL = f"""WITH {PRODUCT_SNAPSHOTS_SQL}
SELECT id, seller_id, spid, all_time_quantity_sold, price FROM pranked WHERE rn = 1"""

DECODE_SHOPS_SQL = CLEAN_SHOPS_SQL

CLEAN_REVIEW_TEXT_SQL = f"""WITH m AS ({_object('review_messages')})
SELECT {_long('id')} AS id, {_text('content')} AS content,
  {_clean(_text('content'))} AS clean_content FROM m"""

PRODUCT_SPEC_TEXT_SQL = f"""WITH m AS ({_object('product_messages')})
SELECT {_long('id')} AS id, CASE WHEN j IS NULL THEN '' ELSE {_SPEC_TEXT} END AS clean_specifications
FROM m"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {PRODUCT_SHOP_SQL}
SELECT category_name,
  CAST(SUM(CAST(all_time_quantity_sold AS HUGEINT) * price) AS DOUBLE) / 1e9 AS revenue_bn
FROM product_shop GROUP BY category_name
ORDER BY revenue_bn DESC NULLS LAST, category_name ASC NULLS LAST"""

BEST_SELLERS_SQL = f"""WITH {PRODUCT_SHOP_SQL},
g AS (SELECT p_name, CAST(SUM(all_time_quantity_sold) AS BIGINT) AS cnt FROM product_shop GROUP BY p_name)
SELECT p_name, cnt, CAST(row_number() OVER (ORDER BY cnt DESC NULLS LAST, p_name ASC NULLS LAST) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 30"""

CATEGORY_PRICE_RANKING_SQL = f"""WITH {PRODUCT_SHOP_SQL},
g AS (SELECT category_name, CAST(SUM(price * 10) AS BIGINT) AS price_x10,
        SUM(CAST(price AS HUGEINT) * COALESCE(all_time_quantity_sold, 0)) AS revenue
      FROM product_shop GROUP BY category_name)
SELECT category_name, price_x10,
  CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category_name ASC NULLS LAST) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 30"""

PRICE_BY_CATEGORY_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT category_id, CAST(SUM(price) AS BIGINT) AS total_price FROM review_facts GROUP BY category_id"""

ROWS_BY_CATEGORY_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT category_id, COUNT(*) AS n_rows FROM review_facts GROUP BY category_id"""

TOTAL_UNITS_SQL = f"""WITH {PRODUCT_SHOP_SQL}
SELECT 'products' AS stage, CAST(SUM(all_time_quantity_sold) AS BIGINT) AS total_units FROM products
UNION ALL
SELECT 'product_shop', CAST(SUM(all_time_quantity_sold) AS BIGINT) FROM product_shop"""

TABLE_COUNTS_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT 'product_messages' AS table_name, COUNT(*) AS row_count FROM product_messages
UNION ALL SELECT 'review_messages', COUNT(*) FROM review_messages
UNION ALL SELECT 'shop_messages', COUNT(*) FROM shop_messages
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
UNION ALL SELECT 'shops', COUNT(*) FROM shops
UNION ALL SELECT 'product_shop', COUNT(*) FROM product_shop
UNION ALL SELECT 'review_facts', COUNT(*) FROM review_facts"""

DISTINCT_CATEGORIES_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT DISTINCT category_id FROM review_facts"""

OFFERS_NAMED_SQL = f"""WITH {PRODUCTS_SQL}
SELECT id, seller_id, all_time_quantity_sold, seller_name FROM products
WHERE name IN (SELECT name FROM products WHERE id = 7301455)"""

PRICE_ABOVE_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT p_id, seller_id, c_id, category_id, price FROM review_facts WHERE price > 100000"""

CATEGORY_SLICE_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT p_id, seller_id, c_id, category_id, rating FROM review_facts WHERE category_id = 1975"""

PRICE_COLUMN_SCAN_SQL = f"""WITH {REVIEW_FACTS_SQL} SELECT price FROM review_facts"""

CATEGORY_SENTIMENT_MIX_SQL = f"""WITH {REVIEW_FACTS_SQL},
g AS (SELECT category_id, sentiment, COUNT(*) AS reviews FROM review_facts GROUP BY category_id, sentiment)
SELECT category_id, sentiment, reviews,
  CAST(reviews AS DOUBLE) / SUM(reviews) OVER (PARTITION BY category_id) AS share FROM g"""

SHOP_SALES_RANKING_SQL = f"""WITH {PRODUCT_SHOP_SQL},
g AS (SELECT seller_id, COUNT(*) AS offers, CAST(SUM(all_time_quantity_sold) AS BIGINT) AS units,
        SUM(CAST(all_time_quantity_sold AS HUGEINT) * price) AS revenue
      FROM product_shop GROUP BY seller_id)
SELECT seller_id, offers, units, CAST(revenue AS BIGINT) AS revenue,
  CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id ASC NULLS LAST) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 100"""

REVIEW_COUNTS_BY_PRODUCT_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT p_id, seller_id, COUNT(*) AS reviews, AVG(rating) AS avg_rating,
  CAST(COUNT(*) FILTER (WHERE label = 2) AS DOUBLE) / NULLIF(COUNT(label), 0) AS positive_share
FROM review_facts GROUP BY p_id, seller_id"""

SELLER_FETCH_LIST_SQL = f"""WITH m AS ({_object('product_messages')}),
ids AS (
  SELECT json_extract_string(j, '$.current_seller.id') AS sid FROM m
  UNION ALL
  SELECT json_extract_string(s, '$.id') FROM m, unnest(json_extract(j, '$.other_sellers[*]')) AS t(s)
)
SELECT DISTINCT TRY_CAST(sid AS BIGINT) AS seller_id FROM ids
WHERE TRY_CAST(sid AS BIGINT) IS NOT NULL AND regexp_full_match(trim(sid), '[+-]?[0-9]+')"""

SHOPS_LATEST_SQL = f"""WITH m AS (
  SELECT published_at, msg_offset, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
    THEN value::JSON END AS j FROM shop_messages
),
s AS (
  SELECT published_at, msg_offset, {_long('id')} AS id, {_long('store_id')} AS store_id,
    {_text('name')} AS name, {_text('icon')} AS icon, {_text('url')} AS url,
    {_text('store_level')} AS store_level, {_bool('is_official')} AS is_official,
    {_bool('is_followed')} AS is_followed, {_double('avg_rating_point')} AS avg_rating_point,
    {_long('review_count')} AS review_count, {_long('total_follower')} AS total_follower,
    {_long('days_since_joined')} AS days_since_joined
  FROM m
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY published_at DESC, msg_offset DESC) AS rn
      FROM s WHERE id IS NOT NULL)
SELECT id, store_id, name, icon, url, store_level, is_official, is_followed, avg_rating_point,
  review_count, total_follower, days_since_joined FROM r WHERE rn = 1"""

PRODUCT_SHOP_LATEST_SQL = f"""WITH {PRODUCTS_SQL},
m AS (
  SELECT published_at, msg_offset, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
    THEN value::JSON END AS j FROM shop_messages
),
s AS (
  SELECT published_at, msg_offset, {_long('id')} AS id, {_long('store_id')} AS store_id,
    {_text('name')} AS name, {_text('icon')} AS icon, {_text('url')} AS url,
    {_text('store_level')} AS store_level, {_bool('is_official')} AS is_official,
    {_bool('is_followed')} AS is_followed, {_double('avg_rating_point')} AS avg_rating_point,
    {_long('review_count')} AS review_count, {_long('total_follower')} AS total_follower,
    {_long('days_since_joined')} AS days_since_joined
  FROM m
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY published_at DESC, msg_offset DESC) AS rn
      FROM s WHERE id IS NOT NULL),
shops AS (SELECT id, store_id, name, icon, url, store_level, is_official, is_followed, avg_rating_point,
  review_count, total_follower, days_since_joined FROM r WHERE rn = 1)
SELECT p.id AS p_id, p.master_id, p.price, p.list_price, p.original_price, p.discount,
  p.discount_rate, p.productset_group_name, p.all_time_quantity_sold, p.name AS p_name,
  p.short_description, p.clean_name AS p_clean_name, p.clean_description,
  p.clean_specifications, p.category_name, p.category_id, p.seller_id, s.store_id,
  s.name AS s_name, s.icon, s.url, s.is_official, s.store_level, s.is_followed,
  s.avg_rating_point, s.review_count, s.total_follower, s.days_since_joined
FROM products p JOIN shops s ON p.seller_id = s.id"""


REVIEW_DELAY_BY_CATEGORY_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT category_id, COUNT(*) AS reviews, COUNT(review_after_delivery) AS dated,
  AVG(review_after_delivery) AS avg_delay_days, MAX(review_after_delivery) AS max_delay_days,
  CAST(COUNT(*) FILTER (WHERE review_after_delivery < 0) AS DOUBLE)
    / NULLIF(COUNT(review_after_delivery), 0) AS before_delivery_share
FROM review_facts GROUP BY category_id"""

UNIGRAM_COUNTS_SQL = f"""WITH {REVIEWS_SQL}
SELECT sentiment, word, COUNT(*) AS count FROM (
  SELECT sentiment, unnest(string_split(clean_content, ' ')) AS word FROM reviews
  WHERE clean_content IS NOT NULL) GROUP BY sentiment, word"""
