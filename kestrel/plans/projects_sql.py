"""Plain-SQL statements (DuckDB dialect) of what several project jobs compute, over views named
like the input tables; the test oracle of the DataFrame code."""

# First country name, resolved code and the non-country flag of every project row.
RESOLVED_PROJECTS_CTE = r"""
ov AS (SELECT name, min(code) AS code FROM country_lookup WHERE kind = 'override' GROUP BY name),
al AS (SELECT lower(name) AS lname, min(code) AS code FROM country_lookup WHERE kind = 'alias' GROUP BY lower(name)),
nc AS (SELECT DISTINCT name FROM country_lookup WHERE kind = 'non_country'),
named AS (SELECT *, split_part(countryname, ';', 1) AS cname FROM projects),
resolved AS (
  SELECT named.*,
         CASE WHEN ov.name IS NOT NULL THEN coalesce(ov.code, '')
              WHEN al.lname IS NOT NULL THEN coalesce(al.code, '') ELSE '' END AS countrycode,
         CASE WHEN ov.name IS NOT NULL THEN 'override' WHEN al.lname IS NOT NULL THEN 'alias' ELSE 'none' END AS matched_by,
         nc.name IS NOT NULL AS is_non_country
  FROM named LEFT JOIN ov ON ov.name = named.cname LEFT JOIN al ON al.lname = lower(named.cname)
  LEFT JOIN nc ON nc.name = named.cname)
"""

PROJECTS_TRANSFORM_SQL = f"""
WITH {RESOLVED_PROJECTS_CTE}
SELECT id, cname AS countryname,
       CASE WHEN sector1 IS NULL THEN '' WHEN sector1 = '!$!0' THEN NULL
            ELSE regexp_replace(regexp_replace(sector1, '!.+', ''), '^\\(Historic\\)', '') END AS sector1,
       countrycode,
       TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS totalamt,
       coalesce(CAST(year(TRY_CAST(boardapprovaldate AS TIMESTAMPTZ)) AS VARCHAR), '') AS year,
       coalesce(CAST(year(TRY_CAST(closingdate AS TIMESTAMPTZ)) AS VARCHAR), '') AS year_close,
       CASE WHEN year(TRY_CAST(closingdate AS TIMESTAMPTZ)) IS NOT NULL THEN 1 ELSE 0 END AS target
FROM resolved WHERE countrycode <> '' AND NOT is_non_country
"""

COUNTRY_NAME_RESOLUTION_SQL = f"""
WITH {RESOLVED_PROJECTS_CTE}
SELECT cname AS name, any_value(countrycode) AS code, any_value(matched_by) AS matched_by,
       any_value(is_non_country) AS is_non_country, count(*) AS project_rows
FROM resolved WHERE countryname IS NOT NULL GROUP BY cname
"""

SECTOR_TEXT_CLEAN_SQL = r"""
SELECT sector1 AS raw_sector,
       CASE WHEN sector1 IS NULL THEN '' WHEN sector1 = '!$!0' THEN NULL
            ELSE regexp_replace(regexp_replace(sector1, '!.+', ''), '^\(Historic\)', '') END AS clean_sector,
       count(*) AS project_rows
FROM projects GROUP BY sector1
"""

FUNDING_BY_REGION_DECADE_SQL = r"""
WITH p AS (SELECT DISTINCT ON (id) * FROM projects),
a AS (SELECT regionname, CAST(floor(year(TRY_CAST(boardapprovaldate AS TIMESTAMPTZ)) / 10) * 10 AS INT) AS decade,
             TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS amount FROM p)
SELECT regionname, decade, count(*) AS projects, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (WHERE amount = 0) AS zero_amount_projects
FROM a GROUP BY regionname, decade
"""

HOT_PROJECT_COUNTRIES_SQL = """
WITH t AS (SELECT count(*) AS total FROM projects),
g AS (SELECT split_part(countryname, ';', 1) AS name, count(*) AS n FROM projects WHERE countryname IS NOT NULL GROUP BY 1)
SELECT name, n / (SELECT total FROM t) AS share FROM g WHERE n >= 0.05 * (SELECT total FROM t)
"""

# The four indicator tables as long, gap-filled series and their alignment.
_YEARS = [str(y) for y in range(1960, 2018)]


def _long_sql(source: str) -> str:
    cols = ", ".join(f"y{y}" for y in _YEARS)
    casts = ", ".join(f"CAST(y{y} AS VARCHAR) AS y{y}" for y in _YEARS)
    return f"""(SELECT country_name, country_code, substr(col, 2) AS year, TRY_CAST(val AS DOUBLE) AS value
     FROM (SELECT country_name, country_code, {casts}
           FROM (SELECT DISTINCT ON (country_name, country_code) * FROM {source})) src
     UNPIVOT INCLUDE NULLS (val FOR col IN ({cols})))"""


def _filled_sql(name: str, source: str) -> str:
    return f"""
{name}_raw AS (SELECT * FROM {_long_sql(source)} WHERE country_name NOT IN (SELECT name FROM groups)),
{name} AS (
  SELECT country_name, country_code, year,
         coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY country_name, country_code ORDER BY year
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(value IGNORE NULLS) OVER (PARTITION BY country_name, country_code ORDER BY year
                                                       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
  FROM {name}_raw)"""


POPULATION_CTE = """
population_src AS (
  SELECT a.*, b.* EXCLUDE (country_name, country_code, indicator_name, indicator_code)
  FROM (SELECT DISTINCT * FROM population_1960_1980) a
  LEFT JOIN (SELECT b1.*, b2.* EXCLUDE (country_name, country_code, indicator_name, indicator_code)
             FROM (SELECT DISTINCT * FROM population_1981_2000) b1
             LEFT JOIN (SELECT DISTINCT * FROM population_2001_2017) b2
               ON b1.country_name = b2.country_name AND b1.country_code = b2.country_code
              AND b1.indicator_name = b2.indicator_name AND b1.indicator_code = b2.indicator_code) b
    ON a.country_name = b.country_name AND a.country_code = b.country_code
   AND a.indicator_name = b.indicator_name AND a.indicator_code = b.indicator_code)"""

PANEL_CTE = f"""
groups AS (SELECT DISTINCT name FROM country_lookup WHERE kind = 'non_country'),
{POPULATION_CTE},
{_filled_sql("vvp", "gdp_data")},
{_filled_sql("population", "population_src")},
{_filled_sql("electricity", "electricity_access_percent")},
{_filled_sql("rural", "rural_population_percent")},
panel AS (
  SELECT v.country_name AS countryname, v.country_code AS countrycode, v.year, v.value AS vvp,
         p.value AS population, e.value AS electricity, r.value AS rural
  FROM vvp v
  JOIN population p ON p.country_name = v.country_name AND p.country_code = v.country_code AND p.year = v.year
  JOIN electricity e ON e.country_name = v.country_name AND e.country_code = v.country_code AND e.year = v.year
  JOIN rural r ON r.country_name = v.country_name AND r.country_code = v.country_code AND r.year = v.year)"""

INDICATOR_PANEL_ALIGNED_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

# Each project id once, cleaned and joined to the panel (the project statistics table without ids).
PROJECT_STATISTICS_CTE = f"""
{RESOLVED_PROJECTS_CTE},
{PANEL_CTE},
cleaned AS (
  SELECT id, cname AS countryname_off, countrycode,
         CASE WHEN sector1 IS NULL THEN '' WHEN sector1 = '!$!0' THEN NULL
              ELSE regexp_replace(regexp_replace(sector1, '!.+', ''), '^\\(Historic\\)', '') END AS sector1,
         coalesce(CAST(year(TRY_CAST(boardapprovaldate AS TIMESTAMPTZ)) AS VARCHAR), '') AS year,
         coalesce(CAST(year(TRY_CAST(closingdate AS TIMESTAMPTZ)) AS VARCHAR), '') AS year_close,
         TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS totalamt
  FROM (SELECT DISTINCT ON (id) * FROM resolved) WHERE countrycode <> '' AND NOT is_non_country),
stats AS (
  SELECT c.id AS project_id_alt, c.countryname_off, p.countryname, c.countrycode, c.sector1, c.year, c.year_close,
         c.totalamt, p.vvp, p.population, p.electricity, p.rural, CASE WHEN c.year_close <> '' THEN 1 ELSE 0 END AS target
  FROM cleaned c LEFT JOIN panel p ON p.countrycode = c.countrycode AND p.year = c.year)"""

COUNTRY_YEAR_FUNDING_SQL = f"""
WITH {PROJECT_STATISTICS_CTE}
SELECT countrycode, year, count(*) AS projects, CAST(sum(target) AS BIGINT) AS closed,
       coalesce(sum(totalamt), 0) AS total_amount, max(population) AS population, max(vvp) AS vvp,
       max(electricity) AS electricity, max(rural) AS rural,
       CASE WHEN max(population) IS NOT NULL AND max(population) <> 0 THEN coalesce(sum(totalamt), 0) / max(population) END
         AS amount_per_capita
FROM stats GROUP BY countrycode, year
"""

ELECTRICITY_GAP_FUNDING_SQL = f"""
WITH {PROJECT_STATISTICS_CTE},
latest AS (SELECT countrycode, max(electricity) FILTER (WHERE year = '2017') AS electricity_2017,
                  max(rural) FILTER (WHERE year = '2017') AS rural_2017 FROM panel GROUP BY countrycode),
funded AS (SELECT countrycode, count(*) AS n, coalesce(sum(totalamt), 0) AS amount FROM stats
           WHERE year BETWEEN '2000' AND '2017' GROUP BY countrycode)
SELECT l.countrycode, l.electricity_2017, l.rural_2017, coalesce(f.n, 0) AS projects_since_2000,
       coalesce(f.amount, 0) AS amount_since_2000
FROM latest l LEFT JOIN funded f ON f.countrycode = l.countrycode
"""

TOP_FUNDED_COUNTRIES_PER_DECADE_SQL = f"""
WITH {RESOLVED_PROJECTS_CTE},
p AS (SELECT countrycode, year(TRY_CAST(boardapprovaldate AS TIMESTAMPTZ)) AS y,
             TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS amount
      FROM (SELECT DISTINCT ON (id) * FROM resolved) WHERE countrycode <> '' AND NOT is_non_country),
g AS (SELECT CAST(y // 10 * 10 AS INT) AS decade, countrycode, coalesce(sum(amount), 0) AS total_amount,
             count(*) AS projects FROM p WHERE y IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY total_amount DESC, countrycode) AS rank FROM g)
SELECT decade, CAST(rank AS INT) AS rank, countrycode, total_amount, projects FROM r WHERE rank <= 5
"""

SECTOR_FUNDING_SHARE_SQL = r"""
WITH p AS (SELECT DISTINCT ON (id) * FROM projects),
s AS (SELECT CASE WHEN sector1 IS NULL THEN '' WHEN sector1 = '!$!0' THEN NULL
                  ELSE regexp_replace(regexp_replace(sector1, '!.+', ''), '^\(Historic\)', '') END AS sector,
             TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS amount FROM p),
t AS (SELECT sum(amount) AS total FROM s)
SELECT sector, count(*) AS projects, coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount), 0) / (SELECT total FROM t) AS share
FROM s GROUP BY sector
"""

PROJECT_DURATION_BY_SECTOR_SQL = r"""
WITH p AS (SELECT DISTINCT ON (id) * FROM projects),
s AS (SELECT CASE WHEN sector1 IS NULL THEN '' WHEN sector1 = '!$!0' THEN NULL
                  ELSE regexp_replace(regexp_replace(sector1, '!.+', ''), '^\(Historic\)', '') END AS sector,
             year(TRY_CAST(closingdate AS TIMESTAMPTZ)) - year(TRY_CAST(boardapprovaldate AS TIMESTAMPTZ)) AS d FROM p)
SELECT sector, count(*) AS projects, avg(d) AS mean_years, CAST(min(d) AS INT) AS min_years, CAST(max(d) AS INT) AS max_years
FROM s WHERE d IS NOT NULL GROUP BY sector
"""

PROJECT_COLUMNS = ["id", "regionname", "countryname", "project_name", "status", "lendinginstr", "boardapprovaldate",
                   "closingdate", "totalamt", "sector1", "sector2", "project_abstract"]

PROJECTS_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_nulls, count(*) AS total_rows FROM projects"
    for c in PROJECT_COLUMNS)

PROJECTS_DUPLICATE_KEYS_SQL = f"""
WITH k AS (SELECT id, count(*) AS n FROM projects WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT count(*) AS n FROM projects GROUP BY {", ".join(PROJECT_COLUMNS)})
SELECT (SELECT count(*) FROM projects) AS total_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM k WHERE n > 1) AS repeated_key_rows,
       (SELECT count(*) FROM k WHERE n > 1) AS repeated_keys,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM r WHERE n > 1) AS exact_repeat_rows
"""

PROJECT_SOURCE_VALIDATION_SQL = r"""
WITH p AS (SELECT *, split_part(countryname, ';', 1) AS cname,
                  regexp_full_match(boardapprovaldate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                    AND TRY_CAST(boardapprovaldate AS TIMESTAMPTZ) IS NOT NULL AS ok_a,
                  regexp_full_match(closingdate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                    AND TRY_CAST(closingdate AS TIMESTAMPTZ) IS NOT NULL AS ok_c
           FROM projects),
known AS (SELECT name AS k FROM country_lookup WHERE kind IN ('override', 'non_country')),
aliases AS (SELECT lower(name) AS a FROM country_lookup WHERE kind = 'alias'),
t AS (SELECT count(*) AS total FROM projects)
SELECT 'null_id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS bad_rows, (SELECT total FROM t) AS total_rows FROM p
UNION ALL SELECT 'repeated_id', (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM projects WHERE id IS NOT NULL GROUP BY 1) WHERE n > 1), (SELECT total FROM t)
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE countryname IS NULL), (SELECT total FROM t) FROM p
UNION ALL SELECT 'unresolved_country', count(*) FILTER (WHERE cname IS NOT NULL AND cname NOT IN (SELECT k FROM known)
                                                       AND lower(cname) NOT IN (SELECT a FROM aliases)), (SELECT total FROM t) FROM p
UNION ALL SELECT 'bad_approval_date', count(*) FILTER (WHERE boardapprovaldate IS NOT NULL AND NOT coalesce(ok_a, false)), (SELECT total FROM t) FROM p
UNION ALL SELECT 'bad_closing_date', count(*) FILTER (WHERE closingdate IS NOT NULL AND NOT coalesce(ok_c, false)), (SELECT total FROM t) FROM p
UNION ALL SELECT 'bad_amount', count(*) FILTER (WHERE totalamt IS NULL OR NOT regexp_full_match(totalamt, '(\d+|\d{1,3}(,\d{3})+)')), (SELECT total FROM t) FROM p
UNION ALL SELECT 'close_before_approval', count(*) FILTER (WHERE coalesce(ok_a AND ok_c AND TRY_CAST(closingdate AS TIMESTAMPTZ) < TRY_CAST(boardapprovaldate AS TIMESTAMPTZ), false)), (SELECT total FROM t) FROM p
"""

INDICATOR_PANELS_LONG_SQL = f"""
WITH {PANEL_CTE}
SELECT 'vvp' AS indicator, * FROM vvp UNION ALL SELECT 'population', * FROM population
UNION ALL SELECT 'electricity', * FROM electricity UNION ALL SELECT 'rural', * FROM rural
"""

PROJECT_FUNDING_BY_STATUS_SQL = r"""
WITH p AS (SELECT DISTINCT ON (id) *, TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS amount FROM projects)
SELECT status, lendinginstr, count(*) AS projects, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (WHERE amount = 0) AS zero_amount_projects
FROM p GROUP BY status, lendinginstr
"""

PROJECT_FUNDING_STREAMING_TOTALS_SQL = f"""
WITH {RESOLVED_PROJECTS_CTE},
p AS (SELECT countrycode, TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS amount
      FROM (SELECT DISTINCT ON (id) * FROM resolved) WHERE countrycode <> '' AND NOT is_non_country)
SELECT countrycode, count(*) AS projects, coalesce(sum(amount), 0) AS total_amount FROM p GROUP BY countrycode
"""

COUNTRY_OVERRIDE_SUGGESTIONS_SQL = rf"""
WITH {RESOLVED_PROJECTS_CTE},
n AS (SELECT cname AS name, count(*) AS project_rows FROM resolved
      WHERE countryname IS NOT NULL AND countrycode = '' AND NOT is_non_country GROUP BY cname),
fits AS (SELECT n.name, l.name AS s, l.kind, l.code,
                row_number() OVER (PARTITION BY n.name ORDER BY length(l.name) DESC, l.name) AS place
         FROM n JOIN country_lookup l ON (l.kind = 'non_country' OR l.code <> '')
          AND regexp_matches(n.name, '(^|[^\p{{L}}\p{{Nd}}])' || regexp_escape(l.name) || '($|[^\p{{L}}\p{{Nd}}])', 'i'))
SELECT n.name, n.project_rows, s AS suggested_name, kind AS suggested_kind, code AS suggested_code
FROM n LEFT JOIN fits ON fits.name = n.name AND place = 1
"""

ACTIVE_PORTFOLIO_BY_COUNTRY_YEAR_SQL = f"""
WITH {RESOLVED_PROJECTS_CTE},
p AS (SELECT countrycode, year(TRY_CAST(boardapprovaldate AS TIMESTAMPTZ)) AS a, year(TRY_CAST(closingdate AS TIMESTAMPTZ)) AS z,
             TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS amount
      FROM (SELECT DISTINCT ON (id) * FROM resolved) WHERE countrycode <> '' AND NOT is_non_country),
y AS (SELECT *, unnest(generate_series(a, z)) AS year FROM p WHERE z >= a)
SELECT countrycode, CAST(year AS INT) AS year, count(*) AS active_projects, coalesce(sum(amount), 0) AS active_amount,
       count(*) FILTER (year = a) AS starting, count(*) FILTER (year = z) AS closing
FROM y GROUP BY countrycode, year
"""

COUNTRY_NAME_CORRECTIONS_SQL = f"""
WITH names AS (SELECT name, project_rows FROM ({COUNTRY_NAME_RESOLUTION_SQL}) WHERE code = '' AND NOT is_non_country),
pairs AS (
  SELECT n.name, l.name AS suggested_name, l.kind AS suggested_kind, l.code AS suggested_code,
         CAST(levenshtein(lower(n.name), lower(l.name)) AS INT) AS edits, project_rows
  FROM names n, country_lookup l WHERE l.kind = 'non_country' OR l.code IS NOT NULL)
SELECT name, suggested_name, suggested_kind, suggested_code, edits,
       row_number() OVER (PARTITION BY name ORDER BY edits, suggested_name) AS rank, project_rows
FROM pairs WHERE edits <= 2
"""

PROJECT_COUNTRY_HISTORY_SQL = f"""
WITH {RESOLVED_PROJECTS_CTE},
p AS (SELECT DISTINCT ON (id) id, countrycode, CAST(TRY_CAST(boardapprovaldate AS TIMESTAMPTZ) AS DATE) AS approval_date,
             TRY_CAST(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE) AS amount
      FROM resolved WHERE countrycode <> '' AND NOT is_non_country)
SELECT a.id, a.countrycode, a.approval_date, count(b.id) AS earlier_projects, coalesce(sum(b.amount), 0) AS earlier_amount,
       date_diff('day', max(b.approval_date), a.approval_date) AS days_since_last,
       arg_max(b.amount, (b.approval_date, b.id)) FILTER (WHERE b.amount IS NOT NULL) AS last_amount
FROM p a LEFT JOIN p b ON b.countrycode = a.countrycode AND b.approval_date < a.approval_date
WHERE a.approval_date IS NOT NULL GROUP BY a.id, a.countrycode, a.approval_date
"""
