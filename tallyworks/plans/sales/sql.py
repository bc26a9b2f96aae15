"""DuckDB SQL versions of the sales queries, run against views named after the raw tables."""

_FIELD_NAMES = (
    "order_id",
    "product",
    "quantity_ordered",
    "price_each",
    "order_date",
    "purchase_address",
)
_FIELDS = ", ".join(_FIELD_NAMES)
_FIELDS_OR_NULL = ", ".join(f"nullif({name}, '')" for name in _FIELD_NAMES)
_MISSING_NAMES = ", ".join(
    f"CASE WHEN nullif({name}, '') IS NULL THEN '{name}' END" for name in _FIELD_NAMES
)
_UNITS = "sum(quantity_ordered)::BIGINT AS units"
_REVENUE = "sum(amount)::DECIMAL(28, 2) AS revenue"

_JUDGED = rf"""
SELECT *,
       CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d\d \d\d:\d\d')
            THEN try_strptime(order_date[:6] || '20' || order_date[7:], '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(order_date, '\d\d/\d\d/\d\d\d\d \d\d:\d\d') AND order_date[7:10] <> '0000'
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS ordered_at,
       CASE WHEN coalesce({_FIELDS_OR_NULL}) IS NULL THEN 'blank'
            WHEN starts_with(order_date, 'Or') THEN 'header'
            WHEN line_id > min(line_id) OVER (PARTITION BY {_FIELDS_OR_NULL}) THEN 'duplicate'
            WHEN regexp_full_match(order_id, '\d{{1,18}}') IS NOT TRUE THEN 'bad_order_id'
            WHEN regexp_full_match(quantity_ordered, '\d{{1,6}}') IS NOT TRUE THEN 'bad_quantity'
            WHEN regexp_full_match(price_each, '\d{{1,10}}(\.\d\d?)?') IS NOT TRUE THEN 'bad_price'
            WHEN ordered_at IS NULL THEN 'bad_date' END AS reason
FROM order_lines
"""

SALES_REJECTED_ROWS = f"SELECT line_id, source_file, reason, {_FIELDS} FROM ({_JUDGED}) WHERE reason IS NOT NULL"

CLEAN_SALES = f"""
SELECT line_id, order_id, product, quantity_ordered, price_each,
       (quantity_ordered * price_each::DECIMAL(24, 2))::DECIMAL(18, 2) AS amount, ordered_at,
       month(ordered_at)::INT AS order_month, hour(ordered_at)::INT AS order_hour,
       minute(ordered_at)::INT AS order_minute, purchase_address,
       string_split(purchase_address, ',')[2] AS city,
       city || ' (' || string_split(string_split(purchase_address, ',')[3], ' ')[2] || ')' AS city_state
FROM (SELECT line_id, TRY_CAST(order_id AS BIGINT) AS order_id, nullif(product, '') AS product,
             TRY_CAST(quantity_ordered AS INT) AS quantity_ordered, ordered_at,
             TRY_CAST(price_each AS DECIMAL(12, 2)) AS price_each, nullif(purchase_address, '') AS purchase_address
      FROM ({_JUDGED}) WHERE reason IS NULL)
"""

_PRODUCT_LINES = (
    f"lines AS MATERIALIZED (SELECT * FROM ({CLEAN_SALES}) WHERE product IS NOT NULL)"
)

INCOMPLETE_ORDER_ROWS = f"""
SELECT line_id, source_file, len(string_split(missing_fields, ','))::INT AS missing_count, missing_fields,
       missing_count = 6 AS is_blank
FROM (SELECT *, concat_ws(',', {_MISSING_NAMES}) AS missing_fields FROM order_lines) WHERE missing_fields <> ''
"""

ORDER_FILE_PREVIEW = f"""
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY line_id))::INT AS row_no,
       count(*) OVER (PARTITION BY source_file) AS file_rows, line_id, {_FIELDS}
FROM order_lines QUALIFY row_no <= 10
"""

ORDER_LINES_STRIDE = """
SELECT row_number() OVER (ORDER BY product NULLS LAST, line_id) - 1 AS row_pos, line_id, order_id, product
FROM order_lines QUALIFY row_pos >= 7 AND (row_pos - 7) % 2 = 0
"""

MONTHLY_SALES = f"""
SELECT order_month, {_UNITS}, {_REVENUE}, rank() OVER (ORDER BY sum(amount) DESC) AS rank_no
FROM ({CLEAN_SALES}) GROUP BY 1
"""

CITY_SALES = f"""
SELECT city_state, count(*) AS line_count, {_UNITS}, {_REVENUE}, rank() OVER (ORDER BY sum(amount) DESC) AS rank_no
FROM ({CLEAN_SALES}) GROUP BY 1
"""

HOURLY_ORDER_LINES = (
    f"SELECT order_hour, count(*) AS line_count FROM ({CLEAN_SALES}) GROUP BY 1"
)

PRODUCT_QUANTITY_PRICE = f"""
SELECT product, {_UNITS}, avg(price_each) AS mean_price, rank() OVER (ORDER BY units DESC) AS rank_no
FROM ({CLEAN_SALES}) GROUP BY 1
"""

MONTHLY_BEST_PRODUCTS = f"""
WITH {_PRODUCT_LINES}, sums AS (SELECT order_month, product, {_UNITS}, {_REVENUE} FROM lines GROUP BY 1, 2)
SELECT order_month, 'units' AS measure, product, units, revenue
FROM sums QUALIFY units = max(units) OVER (PARTITION BY order_month)
UNION ALL
SELECT order_month, 'revenue', product, units, revenue
FROM sums QUALIFY revenue = max(revenue) OVER (PARTITION BY order_month)
"""

CITY_PEAK_HOURS = f"""
SELECT *, line_count / sum(line_count) OVER city AS line_share, line_count = max(line_count) OVER city AS is_peak
FROM (SELECT city_state, order_hour, count(*) AS line_count
      FROM ({CLEAN_SALES}) WHERE city_state IS NOT NULL GROUP BY 1, 2)
WINDOW city AS (PARTITION BY city_state)
"""

EXACT_DISTINCT_BUYERS = f"""
SELECT order_month, count(*) AS line_count, count(DISTINCT order_id) AS orders,
       count(DISTINCT purchase_address) AS buyers
FROM ({CLEAN_SALES}) GROUP BY ROLLUP (order_month) HAVING count(*) > 0
"""

MULTI_ITEM_ORDERS = f"""
SELECT order_id, count(*) AS line_count, string_agg(product, ', ' ORDER BY line_id) AS product_combo
FROM ({CLEAN_SALES}) GROUP BY 1 HAVING count(*) > 1
"""

MULTI_ITEM_ORDER_LINES = f"""
SELECT line_id, order_id, product, quantity_ordered, product_combo
FROM ({CLEAN_SALES}) JOIN ({MULTI_ITEM_ORDERS}) USING (order_id)
"""

PRODUCT_PAIR_COUNTS = f"""
WITH {_PRODUCT_LINES}
SELECT a.product AS product_1, b.product AS product_2, count(*) AS occurrences
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.line_id < b.line_id GROUP BY 1, 2
"""

TOP_PRODUCT_PAIRS = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, product_1, product_2) AS rank_no, *
FROM ({PRODUCT_PAIR_COUNTS}) QUALIFY rank_no <= 10
"""

TOP_PRODUCT_TRIPLES = f"""
WITH {_PRODUCT_LINES}
SELECT row_number() OVER (ORDER BY occurrences DESC, product_1, product_2, product_3) AS rank_no, *
FROM (SELECT a.product AS product_1, b.product AS product_2, c.product AS product_3, count(*) AS occurrences
      FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.line_id < b.line_id
                   JOIN lines c ON b.order_id = c.order_id AND b.line_id < c.line_id
      GROUP BY 1, 2, 3)
QUALIFY rank_no <= 10
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_PRODUCT_LINES},
total AS (SELECT count(DISTINCT order_id) AS n FROM lines),
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product) / (SELECT n FROM total) AS share
    FROM (SELECT DISTINCT order_id, product FROM lines)),
held(order_id, products, chance) AS (
    SELECT order_id, [product], share FROM members
    UNION ALL
    SELECT order_id, list_append(products, product), chance * share
    FROM held JOIN members USING (order_id) WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= greatest(3, (SELECT n FROM total) / 10000))
SELECT products, len(products)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT n FROM total) AS support, count(*) / (SELECT n FROM total) / max(chance) AS lift
FROM held WHERE len(products) > 1 GROUP BY products
"""

SALES_BUSINESS_REPORT = f"""
(SELECT 'best_month' AS question, order_month::VARCHAR AS answer, revenue AS figure
 FROM ({MONTHLY_SALES}) ORDER BY revenue DESC, order_month LIMIT 1)
UNION ALL (SELECT 'best_city', city_state, revenue
           FROM ({CITY_SALES}) WHERE city_state IS NOT NULL ORDER BY revenue DESC, city_state LIMIT 1)
UNION ALL (SELECT 'busiest_hour', order_hour::VARCHAR, line_count
           FROM ({HOURLY_ORDER_LINES}) ORDER BY line_count DESC, order_hour LIMIT 1)
UNION ALL (SELECT 'top_pair', product_1 || ' + ' || product_2, occurrences
           FROM ({TOP_PRODUCT_PAIRS}) WHERE rank_no = 1)
UNION ALL (SELECT 'top_product', product, units
           FROM ({PRODUCT_QUANTITY_PRICE}) WHERE product IS NOT NULL ORDER BY units DESC, product LIMIT 1)
"""

CATEGORY_SEASONALITY = f"""
WITH {_PRODUCT_LINES},
sold AS (SELECT regexp_replace(lower(trim(product)), '^[^ ]* ', '') AS category, order_month, {_UNITS}, {_REVENUE}
         FROM lines GROUP BY 1, 2),
cells AS (SELECT category, order_month, coalesce(units, 0) AS units, coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue
          FROM (SELECT category, unnest((SELECT list(DISTINCT order_month) FROM sold)) AS order_month
                FROM (SELECT DISTINCT category FROM sold))
          LEFT JOIN sold USING (category, order_month))
SELECT *, rank() OVER (PARTITION BY order_month ORDER BY units DESC) AS rank_no,
       units / nullif(sum(units) OVER (PARTITION BY order_month), 0)
           / nullif(sum(units) OVER own / nullif(sum(units) OVER (), 0), 0) AS seasonal_index,
       CASE WHEN min(units) OVER own < max(units) OVER own
            THEN round(corr(order_month, units) OVER own, 14) END AS month_r
FROM cells WINDOW own AS (PARTITION BY category)
"""
