"""DuckDB reference queries over the raw tables, giving each stream's expected output after all files are processed."""

from tallyworks.plans.epidemic.sql import EPIDEMIC_RELEASE_UPSERT, NEW_CASE_SUMS
from tallyworks.plans.sales.sql import CLEAN_SALES
from tallyworks.plans.videos.sql import NEWEST_VIDEO_STATISTICS

STREAM_MONTHLY_SALES = f"""
SELECT year(ordered_at)::INT AS order_year, order_month, count(*) AS line_count,
       sum(quantity_ordered)::BIGINT AS units, sum(amount)::DECIMAL(28, 2) AS revenue
FROM ({CLEAN_SALES}) GROUP BY 1, 2
"""

STREAM_CITY_SALES_WINDOWS = f"""
SELECT ordered_at::DATE + to_hours(order_hour // 6 * 6) AS window_start, city_state, count(*) AS line_count,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM ({CLEAN_SALES}) GROUP BY 1, 2
"""

STREAM_PRODUCT_PAIRS = f"""
WITH members AS MATERIALIZED (SELECT DISTINCT order_id, product FROM ({CLEAN_SALES}))
SELECT a.product AS product_1, b.product AS product_2, count(*) AS order_count
FROM members a JOIN members b USING (order_id) WHERE a.product < b.product GROUP BY 1, 2
"""

STREAM_VIDEO_REFRESH = NEWEST_VIDEO_STATISTICS

STREAM_REVISED_DAILY_TOTALS = f"""
SELECT report_date, {NEW_CASE_SUMS}, count(revision_id) AS revised_rows
FROM ({EPIDEMIC_RELEASE_UPSERT}) WHERE continent IS NOT NULL GROUP BY 1
"""
