"""DuckDB SQL equivalents of the movie queries, over views named after the raw tables."""

_CATEGORICAL_COLUMNS = (
    "title",
    "rating",
    "genre",
    "released",
    "director",
    "writer",
    "star",
    "country",
    "company",
)
_NUMERIC_FEATURES = ("score", "votes", "budget", "gross", "runtime", "correct_year")


def _encode_categories_sql(table: str) -> str:
    encoded_columns = ", ".join(
        f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1) AS {name}"
        for name in _CATEGORICAL_COLUMNS
    )
    return f"SELECT * REPLACE ({encoded_columns}) FROM {table}"


def _correlation_matrix_sql(movies_sql: str, columns: tuple[str, ...]) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""
    WITH cells AS MATERIALIZED (SELECT film, unnest({list(columns)}) AS name, unnest([{values}]) AS v
                                FROM (SELECT *, row_number() OVER () AS film FROM ({movies_sql}))),
    found AS (SELECT a.name AS col_a, b.name AS col_b, count(*) AS n,
                     CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
              FROM cells a JOIN cells b USING (film) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY 1, 2)
    SELECT col_a, col_b, r, coalesce(n, 0) AS pair_count
    FROM (SELECT col_a, unnest({list(columns)}) AS col_b FROM unnest({list(columns)}) names(col_a))
    LEFT JOIN found USING (col_a, col_b)
    """


def _bin_index_sql(column: str) -> str:
    min_sql = f"min({column}) OVER ()"
    max_sql = f"max({column}::HUGEINT) OVER ()"
    return f"least(49, 50 * ({column}::HUGEINT - {min_sql}) // greatest({max_sql} - {min_sql}, 1))::INT"


_CORRELATION_RANK_SQL = "row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, col_a, col_b) AS rank_no"

CLEAN_MOVIES = """
SELECT * REPLACE (TRY_CAST(trunc(budget) AS BIGINT) AS budget, TRY_CAST(trunc(gross) AS BIGINT) AS gross),
       TRY_CAST(regexp_extract(released, '[0-9]{4}') AS INT) AS correct_year
FROM (SELECT DISTINCT * FROM movies WHERE COLUMNS(*)::VARCHAR <> '')
"""

_WITH_BUDGET_AND_GROSS_SQL = (
    f"SELECT * FROM ({CLEAN_MOVIES}) WHERE budget IS NOT NULL AND gross IS NOT NULL"
)

TOP_GROSSING = f"""
SELECT row_number() OVER (ORDER BY gross DESC NULLS LAST, title, released, budget NULLS LAST) AS rank_no,
       title, released, correct_year, budget, gross
FROM ({CLEAN_MOVIES}) QUALIFY rank_no <= 8
"""

BUDGET_GROSS_FIT = f"""
SELECT count(*) AS film_count,
       CASE WHEN min(budget) < max(budget) THEN regr_slope(gross, budget) END AS slope,
       CASE WHEN min(budget) < max(budget) THEN regr_intercept(gross, budget) END AS intercept,
       CASE WHEN min(budget) < max(budget) AND min(gross) < max(gross) THEN corr(gross, budget) END AS r,
       r * r AS r_squared
FROM ({_WITH_BUDGET_AND_GROSS_SQL})
"""

BUDGET_GROSS_SCATTER = f"""
SELECT budget_bin, gross_bin, count(*) AS film_count
FROM (SELECT {_bin_index_sql("budget")} AS budget_bin, {_bin_index_sql("gross")} AS gross_bin FROM ({_WITH_BUDGET_AND_GROSS_SQL})) GROUP BY ALL
"""

MOVIE_CORRELATION_MATRIX = _correlation_matrix_sql(
    CLEAN_MOVIES, ("listed_year", *_NUMERIC_FEATURES)
)

NUMERIC_FEATURE_CORRELATIONS = f"""
SELECT col_a, col_b, r, abs(r) AS abs_r, {_CORRELATION_RANK_SQL}
FROM ({_correlation_matrix_sql(CLEAN_MOVIES, _NUMERIC_FEATURES)}) WHERE col_a < col_b
"""

ENCODE_MOVIE_CATEGORIES = _encode_categories_sql("movies")

STRONG_FEATURE_CORRELATIONS = f"""
SELECT *, {_CORRELATION_RANK_SQL}
FROM ({_correlation_matrix_sql(_encode_categories_sql(f"({CLEAN_MOVIES})"), _CATEGORICAL_COLUMNS + _NUMERIC_FEATURES)}) WHERE col_a < col_b AND abs(r) > 0.4
"""

MOVIE_CORRELATION_STUDY = STRONG_FEATURE_CORRELATIONS

DIRECTOR_TRACK_RECORD = f"""
SELECT *, nullif(corr(gross, prior_score) OVER (), 'nan') AS score_r,
       nullif(corr(gross, prior_gross) OVER (), 'nan') AS gross_r
FROM (SELECT title, released, director, correct_year, gross, count(*) OVER earlier AS prior_films,
             avg(score) OVER earlier AS prior_score, avg(gross) OVER earlier AS prior_gross
      FROM ({CLEAN_MOVIES}) WHERE correct_year IS NOT NULL AND gross IS NOT NULL
      WINDOW earlier AS (PARTITION BY director ORDER BY correct_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""
