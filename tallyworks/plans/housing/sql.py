"""DuckDB SQL equivalents of the housing queries and jobs, over views named after the raw tables."""

_FILLED_ADDRESSES_SQL = """
SELECT * REPLACE (coalesce(property_address, donor) AS property_address),
       property_address IS NULL AND donor IS NOT NULL AS was_filled
FROM (SELECT *, CASE WHEN parcel_id IS NOT NULL
                     THEN min(property_address) OVER (PARTITION BY parcel_id) END AS donor
      FROM housing_sales)
"""

_NUMBERED_SALES_SQL = f"""
SELECT *, row_number() OVER sale AS row_num, first_value(unique_id) OVER sale AS kept_id
FROM ({_FILLED_ADDRESSES_SQL})
WINDOW sale AS (PARTITION BY parcel_id, property_address, sale_date, sale_price, legal_reference
                ORDER BY unique_id)
"""

HOUSING_FILL_ADDRESSES = f"SELECT unique_id, parcel_id, property_address, was_filled FROM ({_FILLED_ADDRESSES_SQL})"

CLEAN_HOUSING = f"""
SELECT unique_id, parcel_id, sale_date::DATE AS sale_day, sale_price, legal_reference,
       CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
       string_split(property_address, ',')[1] AS property_street,
       substr(property_address, nullif(strpos(property_address, ','), 0) + 1) AS property_city,
       string_split(owner_address, ',')[-3] AS owner_street,
       string_split(owner_address, ',')[-2] AS owner_city,
       string_split(owner_address, ',')[-1] AS owner_state
FROM ({_NUMBERED_SALES_SQL}) WHERE row_num = 1
"""

HOUSING_DUPLICATE_SALES = f"""
SELECT unique_id, kept_id, row_num, parcel_id, property_address, sale_date, sale_price, legal_reference
FROM ({_NUMBERED_SALES_SQL}) WHERE row_num > 1
"""

HOUSING_ADDRESS_CANDIDATES = """
SELECT gap.unique_id, gap.parcel_id, sibling.property_address AS candidate_address, count(*) AS sibling_count
FROM (SELECT * FROM housing_sales WHERE property_address IS NULL) gap
JOIN housing_sales sibling USING (parcel_id)
WHERE sibling.unique_id <> gap.unique_id
GROUP BY ALL
"""

HOUSING_VACANT_FLAG_COUNTS = """
SELECT stage, flag AS sold_as_vacant, count(flag) AS flag_count
FROM (SELECT 'before' AS stage, sold_as_vacant AS flag FROM housing_sales
      UNION ALL
      SELECT 'after', CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END
      FROM housing_sales)
GROUP BY ALL
"""

HOUSING_PROPERTY_GROUPS = """
WITH RECURSIVE
links AS (SELECT unique_id, 'parcel ' || parcel_id AS link FROM housing_sales WHERE parcel_id <> ''
          UNION ALL
          SELECT unique_id, 'address ' || property_address FROM housing_sales WHERE property_address <> ''),
steps AS (SELECT DISTINCT a.link, b.link AS neighbour FROM links a JOIN links b USING (unique_id)),
reach(link, first_id) AS (SELECT link, min(unique_id) FROM links GROUP BY 1
                          UNION
                          SELECT neighbour, first_id FROM reach JOIN steps USING (link)),
lowest AS (SELECT link, min(first_id) AS first_id FROM reach GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT unique_id, coalesce(min(first_id), unique_id) AS group_id
      FROM housing_sales LEFT JOIN links USING (unique_id) LEFT JOIN lowest USING (link) GROUP BY 1)
"""
