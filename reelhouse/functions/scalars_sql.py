"""Reference SQL (DuckDB dialect) for the column functions applied to the stored tables."""

from __future__ import annotations

from reelhouse.operators.merge_sql import _WS
from reelhouse.operators.quality_sql import CALENDAR_CTE
from reelhouse.sources.landed_sql import DECODED_DOCUMENTS_CTE

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

EMPTY_TO_NULL_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, release_date, nullif(release_date, '') AS release_date_or_null FROM docs
"""

FIRST_NON_EMPTY_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, title, name, coalesce(nullif(title, ''), name) AS display_title FROM docs
"""

NULL_TO_DEFAULT_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, budget, revenue, coalesce(budget, 0) AS budget_usd, coalesce(revenue, 0) AS revenue_usd FROM docs
"""

TO_FLAG_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, adult, coalesce(adult, false) AS adult_flag FROM docs
"""

ISO_DATE_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, release_date,
       CASE WHEN regexp_full_match(release_date, {_ISO}) THEN try_strptime(release_date, '%Y-%m-%d')::DATE END
       AS release_day,
       coalesce(release_date <> '' AND NOT coalesce(regexp_full_match(release_date, {_ISO})
                AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL, false), false) AS bad_release_date
FROM docs
"""

STRIP_WHITESPACE_SQL = f"""
SELECT line_no, regexp_replace(iso_3166_1, '^{_WS}+|{_WS}+$', '', 'g') AS iso_3166_1,
       regexp_replace(continent, '^{_WS}+|{_WS}+$', '', 'g') AS continent
FROM continent_lookup
"""

UPPER_CODE_SQL = "SELECT line_no, iso_3166_1, upper(iso_3166_1) AS code FROM continent_lookup"

DATE_ARITHMETIC_SQL = """
SELECT DISTINCT date_id, CAST(date_id - INTERVAL 36 MONTH AS DATE) AS calendar_start,
       CAST(date_id + INTERVAL 24 MONTH AS DATE) AS calendar_end, CAST(date_id + INTERVAL 1 DAY AS DATE) AS next_day
FROM fact_movie_daily
"""

DATE_PARTS_SQL = """
SELECT DISTINCT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month, CAST(day(date_id) AS INTEGER) AS day,
       CAST(weekofyear(date_id) AS INTEGER) AS week, CAST(dayofweek(date_id) AS INTEGER) AS dow
FROM fact_movie_daily
"""

BUILD_DIM_DATE_SQL = f"""
WITH {CALENDAR_CTE},
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM calendar)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month, CAST(day(date_id) AS INTEGER) AS day,
       CAST(weekofyear(date_id) AS INTEGER) AS week, CAST(dayofweek(date_id) AS INTEGER) AS dow
FROM days
"""
