"""DuckDB SQL equivalent of the profiling query, over views named after the raw tables."""

from tallyworks.sources.tables import SCHEMAS

RAW_TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_pos, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count({column}) AS null_count, null_count > 0 AS has_null
    FROM {table}
    """
    for table in ("movies", "order_lines", "housing_sales", "epidemic_deaths")
    for position, (column, data_type) in enumerate(
        map(str.split, SCHEMAS[table].split(",")), 1
    )
)
