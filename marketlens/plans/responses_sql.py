"""Reference SQL (DuckDB dialect) for the stored-response queries, the offer closure and the
storage workloads, used to test the Spark jobs."""

from __future__ import annotations

from marketlens.plans.report_sql import REVIEW_FACTS_SQL, _object

_OK = """SELECT *, body::JSON AS j FROM api_responses
  WHERE kind = '{kind}' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"""

PARSE_CATEGORIES_SQL = f"""WITH ok AS ({_OK.format(kind='categories')}),
e AS (
  SELECT response_id, unnest(json_extract(j, '$.data[*]')) AS e,
    generate_subscripts(json_extract(j, '$.data[*]'), 1) - 1 AS position
  FROM ok WHERE json_type(j, '$.data') = 'ARRAY'
),
p AS (SELECT response_id, position, string_split(json_extract_string(e, '$.url'), '/') AS parts FROM e)
SELECT response_id, CAST(position AS INTEGER) AS position,
  CASE WHEN len(parts) >= 2 THEN parts[-2] END AS slug,
  TRY_CAST(replace(parts[-1], 'c', '') AS BIGINT) AS category_id
FROM p WHERE position > 0"""

LISTING_OFFERS_SQL = f"""WITH ok AS ({_OK.format(kind='listing')}),
e AS (SELECT category_id, unnest(json_extract(j, '$.data[*]')) AS e FROM ok
      WHERE json_type(j, '$.data') = 'ARRAY')
SELECT category_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
  TRY_CAST(json_extract_string(e, '$.seller_product_id') AS BIGINT) AS seller_product_id FROM e"""

ACCEPT_PRODUCTS_SQL = """
SELECT response_id, product_id, spid, body FROM api_responses
WHERE kind = 'product' AND status <> 204
  AND starts_with(regexp_replace(content_type, '^\\s+|\\s+$', '', 'g'), 'application/json')
  AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.other_sellers') IS NOT NULL AND json_type(body, '$.other_sellers') <> 'NULL'"""

DISCOVER_OFFERS_SQL = f"""WITH acc AS ({ACCEPT_PRODUCTS_SQL}),
c AS (
  SELECT CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END AS product_id,
    TRY_CAST(json_extract_string(o, '$.product_id') AS BIGINT) AS spid
  FROM acc, unnest(json_extract(body, '$.other_sellers[*]')) AS t(o)
)
SELECT DISTINCT product_id, spid FROM c
WHERE product_id IS NOT NULL AND spid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM api_responses r WHERE r.kind = 'product'
                  AND r.product_id = c.product_id AND r.spid = c.spid)"""

REVIEW_PAGE_REQUESTS_SQL = f"""WITH ok AS ({_OK.format(kind='reviews')}),
l AS (SELECT response_id, product_id, spid,
        TRY_CAST(json_extract_string(j, '$.paging.last_page') AS INTEGER) AS last FROM ok)
SELECT response_id, product_id, spid, CAST(page AS INTEGER) AS page
FROM l, range(1, last + 1) AS t(page) WHERE last >= 1"""

OFFER_CLOSURE_SQL = f"""WITH RECURSIVE m AS ({_object('product_messages')}),
cur AS (SELECT TRY_CAST(json_extract_string(j, '$.current_seller.product_id') AS BIGINT) AS a, j FROM m),
links0 AS (
  SELECT a, TRY_CAST(json_extract_string(o, '$.product_id') AS BIGINT) AS b
  FROM cur, unnest(json_extract(j, '$.other_sellers[*]')) AS t(o)
),
links AS (
  SELECT a, b FROM links0 WHERE a IS NOT NULL AND b IS NOT NULL
  UNION SELECT b, a FROM links0 WHERE a IS NOT NULL AND b IS NOT NULL
),
nodes AS (
  SELECT a AS spid FROM cur WHERE a IS NOT NULL
  UNION SELECT TRY_CAST(json_extract_string(o, '$.product_id') AS BIGINT)
  FROM m, unnest(json_extract(j, '$.other_sellers[*]')) AS t(o)
  WHERE TRY_CAST(json_extract_string(o, '$.product_id') AS BIGINT) IS NOT NULL
),
reach(spid, other) AS (
  SELECT spid, spid FROM nodes
  UNION
  SELECT r.spid, l.b FROM reach r JOIN links l ON r.other = l.a
)
SELECT spid, MIN(other) AS group_id FROM reach GROUP BY spid"""

ROUNDTRIP_SQL = f"WITH {REVIEW_FACTS_SQL} SELECT * FROM review_facts"

FILE_COUNT_SWEEP_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT CAST(n AS INTEGER) AS files, category_id, CAST(4 * SUM(price) AS BIGINT) AS total_price
FROM review_facts, (VALUES (1), (8), (9), (20), (100)) AS f(n) GROUP BY n, category_id"""

# Exact while no benchmark category holds more than 20,000 review_facts rows; above that the
# choice of rows is open and only n_rows is fixed.
FORMAT_BENCHMARK_SQL = f"""WITH {REVIEW_FACTS_SQL}
SELECT fmt AS format, category_id, LEAST(COUNT(*), 20000) AS n_rows,
  COUNT(*) FILTER (WHERE price > 100000) AS filtered, CAST(SUM(price) AS BIGINT) AS total_price
FROM review_facts, (VALUES ('csv'), ('json'), ('orc'), ('parquet')) AS f(fmt)
WHERE category_id IN (1975, 6000, 4384, 2549, 27498) GROUP BY fmt, category_id"""
