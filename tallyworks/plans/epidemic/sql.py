"""DuckDB SQL equivalents of the epidemic queries and jobs, over views named after the raw tables."""


def _parse_count_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({column}) AS BIGINT) END"


_MORTALITY = f"{_parse_count_sql('total_deaths')} / nullif(total_cases, 0) * 100"
_ON_LATEST_DATE = "report_date = (SELECT max(report_date) FROM epidemic_deaths)"
_INFECTION = """max(total_cases) AS infection_count,
       max(total_cases / nullif(population, 0)) * 100 AS infected_percent"""
NEW_CASE_SUMS = f"""sum(new_cases) AS cases, sum({_parse_count_sql("new_deaths")})::BIGINT AS deaths,
       deaths / nullif(cases, 0) * 100 AS death_percent"""

PEAK_MORTALITY = f"SELECT location_name, max({_MORTALITY}) AS mortality_percent FROM epidemic_deaths GROUP BY 1"

LATEST_MORTALITY = f"""
SELECT location_name, report_date, {_MORTALITY} AS mortality_percent
FROM epidemic_deaths WHERE {_ON_LATEST_DATE}
"""

PEER_MORTALITY = f"""
SELECT *, rank() OVER (ORDER BY mortality_percent NULLS FIRST) AS rank_no
FROM ({LATEST_MORTALITY} AND iso_code IN ('IDN', 'SGP', 'MYS'))
"""

CONTINENT_CODES = "SELECT DISTINCT iso_code, location_name FROM epidemic_deaths WHERE continent = 'Asia'"

COUNTRY_LIST = (
    "SELECT DISTINCT location_name FROM epidemic_deaths WHERE continent IS NOT NULL"
)

INFECTION_BY_LOCATION = (
    f"SELECT location_name, population, {_INFECTION} FROM epidemic_deaths GROUP BY 1, 2"
)

INFECTION_RANKING = f"""
SELECT *, rank() OVER (ORDER BY infected_percent DESC NULLS LAST) AS rank_no FROM ({INFECTION_BY_LOCATION})
"""

INFECTION_TIMELINE = f"""
SELECT location_name, population, report_date, {_INFECTION} FROM epidemic_deaths GROUP BY 1, 2, 3
"""

DEATH_COUNT_TEXT_VS_NUMERIC = f"""
SELECT *, {_parse_count_sql("text_max")} IS DISTINCT FROM numeric_max AS differs
FROM (SELECT location_name, max(total_deaths) AS text_max, max({_parse_count_sql("total_deaths")}) AS numeric_max
      FROM epidemic_deaths GROUP BY 1)
"""

COUNTRY_DEATH_RANKING = f"""
SELECT *, rank() OVER (ORDER BY death_count DESC NULLS LAST) AS rank_no
FROM (SELECT location_name, max({_parse_count_sql("total_deaths")}) AS death_count
      FROM epidemic_deaths WHERE continent IS NOT NULL GROUP BY 1)
"""

DEATHS_PER_POPULATION = f"""
SELECT *, rank() OVER (ORDER BY death_percent DESC NULLS LAST) AS rank_no
FROM (SELECT location_name, population, max({_parse_count_sql("total_deaths")}) AS death_count,
             death_count / nullif(population, 0) * 100 AS death_percent
      FROM epidemic_deaths WHERE continent IS NOT NULL GROUP BY 1, 2)
"""

DAILY_TOTALS = f"SELECT report_date, {NEW_CASE_SUMS} FROM epidemic_deaths WHERE continent IS NOT NULL GROUP BY 1"

GLOBAL_SUMMARY = (
    f"SELECT {NEW_CASE_SUMS} FROM epidemic_deaths WHERE continent IS NOT NULL"
)

CONTINENT_DEATHS = f"""
SELECT *, rank() OVER (ORDER BY death_count DESC NULLS LAST) AS rank_no
FROM (SELECT location_name, sum({_parse_count_sql("new_deaths")})::BIGINT AS death_count
      FROM epidemic_deaths
      WHERE continent IS NULL AND NOT ends_with(location_name, 'income')
        AND location_name NOT IN ('World', 'European Union', 'International')
      GROUP BY 1)
"""

POPULATION_VACCINATIONS = f"""
SELECT d.continent, location_name, report_date, population, {_parse_count_sql("v.new_vaccinations")} AS new_vaccinations
FROM epidemic_deaths d JOIN epidemic_vaccinations v USING (location_name, report_date)
WHERE d.continent IS NOT NULL
"""

FIRST_VACCINATION = f"""
SELECT location_name, min(report_date) AS first_date, rank() OVER (ORDER BY min(report_date)) AS rank_no
FROM epidemic_vaccinations
WHERE continent IS NOT NULL AND year(report_date) < 2021 AND {_parse_count_sql("new_vaccinations")} IS NOT NULL
GROUP BY 1
"""

TOTAL_VACCINATIONS = f"SELECT sum(new_vaccinations)::BIGINT AS total_doses FROM ({POPULATION_VACCINATIONS})"

DAILY_DOSES = f"""
SELECT report_date, sum({_parse_count_sql("new_vaccinations")})::BIGINT AS doses,
       count({_parse_count_sql("new_vaccinations")}) AS report_count
FROM epidemic_vaccinations
WHERE continent IS NOT NULL AND report_date >= DATE '2020-12-09'
  AND report_date <= (SELECT max(report_date) FROM epidemic_deaths)
GROUP BY 1
"""

ROLLING_VACCINATIONS = f"""
SELECT *, (sum(new_vaccinations) OVER so_far)::BIGINT AS total_vaccinations
FROM ({POPULATION_VACCINATIONS}) WHERE report_date >= DATE '2020-12-09'
WINDOW so_far AS (PARTITION BY location_name ORDER BY report_date)
"""

VACCINATED_PERCENT = f"""
SELECT *, total_vaccinations / nullif(population, 0) * 100 AS vaccinated_percent FROM ({ROLLING_VACCINATIONS})
"""

VACCINATED_PERCENT_STAGED = f"""
SELECT *, total_vaccinations::DOUBLE / nullif(population::DOUBLE, 0) * 100 AS vaccinated_percent
FROM (SELECT * REPLACE (TRY_CAST(round(population) AS DECIMAL(18, 0)) AS population,
                        TRY_CAST(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations,
                        TRY_CAST(total_vaccinations AS DECIMAL(18, 0)) AS total_vaccinations)
      FROM ({ROLLING_VACCINATIONS}))
"""

EPIDEMIC_LOAD_CHECK = f"""
WITH d AS (SELECT location_name, report_date, count(*) AS n,
                  count(total_deaths) - count({_parse_count_sql("total_deaths")})
                  + count(new_deaths) - count({_parse_count_sql("new_deaths")}) AS bad
           FROM epidemic_deaths GROUP BY 1, 2),
     v AS (SELECT location_name, report_date, count(*) AS n,
                  count(new_vaccinations) - count({_parse_count_sql("new_vaccinations")}) AS bad
           FROM epidemic_vaccinations GROUP BY 1, 2)
SELECT location_name, report_date, coalesce(d.n, 0) AS death_rows, coalesce(v.n, 0) AS vaccination_rows,
       coalesce(d.bad, 0) + coalesce(v.bad, 0) AS unreadable_counts
FROM d FULL JOIN v USING (location_name, report_date)
WHERE death_rows <> 1 OR vaccination_rows <> 1 OR unreadable_counts > 0
"""

EPIDEMIC_RELEASE_UPSERT = """
SELECT d.*, NULL::BIGINT AS revision_id
FROM epidemic_deaths d ANTI JOIN epidemic_revisions USING (location_name, report_date)
UNION ALL BY NAME
SELECT * EXCLUDE (released_at) FROM epidemic_revisions
QUALIFY row_number() OVER (PARTITION BY location_name, report_date
                           ORDER BY released_at DESC, revision_id DESC) = 1
"""

EPIDEMIC_DASHBOARD_EXPORT = f"""
SELECT 'timeline' AS feed, location_name, population, report_date, infection_count AS cases,
       NULL::BIGINT AS deaths, infected_percent AS percentage
FROM ({INFECTION_TIMELINE})
UNION ALL SELECT 'locations', location_name, population, NULL, infection_count, NULL, infected_percent
FROM ({INFECTION_BY_LOCATION})
UNION ALL SELECT 'continents', location_name, NULL, NULL, NULL, death_count, NULL FROM ({CONTINENT_DEATHS})
UNION ALL SELECT 'global', NULL, NULL, NULL, cases, deaths, death_percent FROM ({GLOBAL_SUMMARY})
"""

EPIDEMIC_EXPLORATION_JOB = " UNION ALL ".join(
    f"SELECT '{name}' AS result_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "peak_mortality": PEAK_MORTALITY,
        "latest_mortality": LATEST_MORTALITY,
        "continent_codes": CONTINENT_CODES,
        "peer_mortality": PEER_MORTALITY,
        "infection_ranking": INFECTION_RANKING,
        "death_count_text_vs_numeric": DEATH_COUNT_TEXT_VS_NUMERIC,
        "country_list": COUNTRY_LIST,
        "country_death_ranking": COUNTRY_DEATH_RANKING,
        "deaths_per_population": DEATHS_PER_POPULATION,
        "daily_totals": DAILY_TOTALS,
        "population_vaccinations": POPULATION_VACCINATIONS,
        "first_vaccination": FIRST_VACCINATION,
        "total_vaccinations": TOTAL_VACCINATIONS,
        "vaccinated_percent": VACCINATED_PERCENT,
    }.items()
)


def _region_profile_sql(
    run_name: str, continent: str, codes: str, before: str, start: str
) -> str:
    return f"""
    WITH region AS (SELECT * FROM epidemic_deaths WHERE continent = '{continent}'),
    mortality AS (SELECT location_name, max(mortality_percent) AS mortality_percent
                  FROM ({LATEST_MORTALITY} AND iso_code IN ({codes})) GROUP BY 1),
    firsts AS (SELECT location_name, min(report_date) AS first_date FROM epidemic_vaccinations
               WHERE continent IS NOT NULL AND report_date < DATE '{before}'
                 AND {_parse_count_sql("new_vaccinations")} IS NOT NULL GROUP BY 1),
    last_days AS (SELECT *, (sum(new_vaccinations) OVER country)::BIGINT AS total
                  FROM ({POPULATION_VACCINATIONS}) WHERE report_date >= DATE '{start}'
                  WINDOW country AS (PARTITION BY location_name) QUALIFY report_date = max(report_date) OVER country),
    totals AS (SELECT location_name, max(total) AS total_vaccinations,
                      max(total / nullif(population, 0) * 100) AS vaccinated_percent FROM last_days GROUP BY 1)
    SELECT '{run_name}' AS run_name, * FROM (SELECT DISTINCT location_name FROM region)
    NATURAL LEFT JOIN mortality NATURAL LEFT JOIN firsts NATURAL LEFT JOIN totals
    """


def _most_frequent_value_sql(rows: str, key: str, value: str) -> str:
    return f"""
    SELECT {key}, {value} FROM {rows} WHERE {value} IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {value}) = 1
    """


EPIDEMIC_REGION_PROFILE = _region_profile_sql(
    "default", "Asia", "'IDN', 'SGP', 'MYS'", "2021-01-01", "2020-12-09"
)

EPIDEMIC_REGIONAL_REPORT = f"""
({EPIDEMIC_REGION_PROFILE})
UNION ALL ({_region_profile_sql("europe", "Europe", "SELECT iso_code FROM region", "2021-03-01", "2021-07-01")})
"""

_FIGURES = (
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "new_vaccinations",
)

CLEAN_EPIDEMIC_PANEL = f"""
WITH typed AS MATERIALIZED (
    SELECT * REPLACE (trim(location_name) AS location_name,
                      {", ".join(f"{_parse_count_sql(name)} AS {name}" for name in _FIGURES[3:])}),
           lower(trim(location_name)) AS name_key
    FROM (SELECT *, 1 AS is_death FROM epidemic_deaths UNION ALL BY NAME SELECT * FROM epidemic_vaccinations)),
coded AS MATERIALIZED (
    SELECT typed.* REPLACE (coalesce(typed.iso_code, usual.iso_code) AS iso_code)
    FROM typed JOIN ({_most_frequent_value_sql("typed", "name_key", "iso_code")}) usual USING (name_key))
SELECT iso_code, report_date::DATE AS report_day, names.location_name, continents.continent,
       {", ".join(f"max({name}) AS {name}" for name in _FIGURES)},
       count(is_death) AS death_rows, count(*) - count(is_death) AS vaccination_rows,
       {" OR ".join(f"count(DISTINCT {name}) > 1" for name in _FIGURES)} AS conflicting
FROM coded JOIN ({_most_frequent_value_sql("coded", "iso_code", "location_name")}) names USING (iso_code)
LEFT JOIN ({_most_frequent_value_sql("coded", "iso_code", "continent")}) continents USING (iso_code)
GROUP BY 1, 2, 3, 4
"""
