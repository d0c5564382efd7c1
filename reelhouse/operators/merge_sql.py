"""Reference SQL (DuckDB dialect) for the lookup cleaning, the keyed merges of one
run, the delete cascade and the calendar.

The run is the newest daily run by start, and the run time is its start.
"""

from __future__ import annotations

from reelhouse.functions.timestamps_sql import naive_timestamps
from reelhouse.sources.landed_sql import DECODED_DOCUMENTS_CTE, DEFAULT_RUN_CTE, DIMENSION_ELEMENTS_CTE

# Leading and trailing Unicode white space (separators plus the ASCII and other
# White_Space controls).
_WS = r"[\s\pZ\x{85}\x{0B}]"

CLEAN_LOOKUP_CTE = f"""
clean AS (
  SELECT line_no, iso_3166_1, continent FROM (
    SELECT line_no, upper(regexp_replace(iso_3166_1, '^{_WS}+|{_WS}+$', '', 'g')) AS iso_3166_1,
           regexp_replace(continent, '^{_WS}+|{_WS}+$', '', 'g') AS continent
    FROM continent_lookup)
  WHERE iso_3166_1 <> '' AND continent <> '')
"""

CLEAN_LOOKUP_SQL = f"WITH {CLEAN_LOOKUP_CTE} SELECT * FROM clean"

SCAN_LOOKUP_CSV_SQL = "SELECT line_no, iso_3166_1, continent FROM continent_lookup"

ENRICH_CONTINENT_SQL = f"""
WITH {CLEAN_LOOKUP_CTE},
last_row AS (SELECT iso_3166_1, arg_max(continent, line_no) AS continent FROM clean GROUP BY iso_3166_1)
SELECT d.iso_3166_1, d.name, coalesce(l.continent, d.continent) AS continent
FROM dim_country d LEFT JOIN last_row l ON l.iso_3166_1 = d.iso_3166_1
"""

ENRICHMENT_SUMMARY_SQL = f"""
WITH {CLEAN_LOOKUP_CTE}
SELECT CAST(count(*) FILTER (WHERE iso_3166_1 IN (SELECT iso_3166_1 FROM dim_country)) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE iso_3166_1 NOT IN (SELECT iso_3166_1 FROM dim_country
                                                      WHERE iso_3166_1 IS NOT NULL)) AS BIGINT) AS skipped
FROM clean
"""

LOAD_CONTINENTS_SQL = ENRICHMENT_SUMMARY_SQL

# The chosen run's movie rows: newest document per movie wins.
RUN_MOVIES_CTE = f"""
{DECODED_DOCUMENTS_CTE}, {DEFAULT_RUN_CTE},
run_docs AS (SELECT * FROM docs WHERE run_id = (SELECT run_id FROM chosen_run)),
src AS (
  SELECT * FROM (
    SELECT doc_id AS movie_id, coalesce(nullif(title, ''), name) AS title, original_title,
           CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS release_date,
           status, original_language, runtime AS runtime_minutes, coalesce(budget, 0) AS budget_usd,
           coalesce(revenue, 0) AS revenue_usd, coalesce(adult, false) AS adult, homepage, imdb_id,
           row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM run_docs WHERE doc_id IS NOT NULL) WHERE rn = 1)
"""

UPSERT_UPDATE_SQL = f"""
WITH {RUN_MOVIES_CTE}
SELECT s.movie_id, s.title, s.original_title, s.release_date, s.status, s.original_language, s.runtime_minutes,
       s.budget_usd, s.revenue_usd, s.adult, s.homepage, s.imdb_id,
       coalesce(d.inserted_at, (SELECT run_time FROM chosen_run)) AS inserted_at,
       (SELECT run_time FROM chosen_run) AS updated_at
FROM src s LEFT JOIN dim_movie d ON d.movie_id = s.movie_id
UNION ALL
SELECT d.* FROM dim_movie d WHERE d.movie_id NOT IN (SELECT movie_id FROM src)
"""

INSERT_DEFAULTS_SQL = f"""
WITH {RUN_MOVIES_CTE}
SELECT s.movie_id, s.adult, (SELECT run_time FROM chosen_run) AS inserted_at,
       (SELECT run_time FROM chosen_run) AS updated_at
FROM src s WHERE s.movie_id NOT IN (SELECT movie_id FROM dim_movie WHERE movie_id IS NOT NULL)
"""

TOUCH_UPDATED_AT_SQL = f"""
WITH {RUN_MOVIES_CTE}
SELECT s.movie_id, d.inserted_at, (SELECT run_time FROM chosen_run) AS updated_at,
       (s.title IS DISTINCT FROM d.title OR s.original_title IS DISTINCT FROM d.original_title
        OR s.release_date IS DISTINCT FROM d.release_date OR s.status IS DISTINCT FROM d.status
        OR s.original_language IS DISTINCT FROM d.original_language
        OR s.runtime_minutes IS DISTINCT FROM d.runtime_minutes OR s.budget_usd IS DISTINCT FROM d.budget_usd
        OR s.revenue_usd IS DISTINCT FROM d.revenue_usd OR s.adult IS DISTINCT FROM d.adult
        OR s.homepage IS DISTINCT FROM d.homepage OR s.imdb_id IS DISTINCT FROM d.imdb_id) AS changed
FROM src s JOIN dim_movie d ON d.movie_id = s.movie_id
"""

INSERT_IGNORE_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}, {DEFAULT_RUN_CTE},
incoming AS (SELECT DISTINCT doc_id AS movie_id, genre_id FROM genre_elements
             WHERE run_id = (SELECT run_id FROM chosen_run) AND doc_id IS NOT NULL AND genre_id IS NOT NULL)
SELECT movie_id, genre_id FROM bridge_movie_genre
UNION ALL
SELECT i.movie_id, i.genre_id FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM bridge_movie_genre b WHERE b.movie_id = i.movie_id AND b.genre_id = i.genre_id)
"""

LOAD_DAILY_SNAPSHOT_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}, {DEFAULT_RUN_CTE},
day AS (SELECT DISTINCT snapshot_date AS d FROM movie_docs WHERE run_id = (SELECT run_id FROM chosen_run)),
incoming AS (
  SELECT * FROM (
    SELECT snapshot_date AS date_id, doc_id AS movie_id, popularity, vote_average, vote_count,
           row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM docs WHERE run_id = (SELECT run_id FROM chosen_run) AND doc_id IS NOT NULL) WHERE rn = 1),
stored AS (SELECT * FROM fact_movie_daily WHERE date_id IN (SELECT d FROM day))
SELECT i.date_id, i.movie_id, i.popularity, i.vote_average, i.vote_count,
       coalesce((SELECT min(s.inserted_at) FROM stored s WHERE s.date_id = i.date_id AND s.movie_id = i.movie_id),
                (SELECT run_time FROM chosen_run)) AS inserted_at
FROM incoming i
UNION ALL
SELECT s.* FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.date_id = s.date_id AND i.movie_id = s.movie_id)
"""

_RUN_FIRSTS_CTE = f"""
{DECODED_DOCUMENTS_CTE}, {DIMENSION_ELEMENTS_CTE}, {DEFAULT_RUN_CTE},
firsts AS (
  SELECT dim, key, arg_min_null(name, struct_pack(t := fetched_at, f := fetch_id, p := pos)) AS name
  FROM elements WHERE key IS NOT NULL AND run_id = (SELECT run_id FROM chosen_run) GROUP BY dim, key)
"""

UPSERT_GENRES_SQL = f"""
WITH {_RUN_FIRSTS_CTE}
SELECT CAST(key AS BIGINT) AS genre_id, name FROM firsts WHERE dim = 'genre'
UNION ALL
SELECT genre_id, name FROM dim_genre
WHERE CAST(genre_id AS VARCHAR) NOT IN (SELECT key FROM firsts WHERE dim = 'genre')
"""

UPSERT_COUNTRIES_SQL = f"""
WITH {_RUN_FIRSTS_CTE}
SELECT f.key AS iso_3166_1, f.name, d.continent
FROM firsts f LEFT JOIN dim_country d ON d.iso_3166_1 = f.key WHERE f.dim = 'country'
UNION ALL
SELECT * FROM dim_country WHERE iso_3166_1 NOT IN (SELECT key FROM firsts WHERE dim = 'country')
"""

CASCADE_DELETE_SQL = """
WITH doomed AS (SELECT DISTINCT movie_id FROM dim_movie WHERE title IS NULL AND movie_id IS NOT NULL)
SELECT 'dim_movie' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM doomed)) AS BIGINT)
       AS rows_after FROM dim_movie
UNION ALL SELECT 'bridge_movie_genre', count(*),
       count(*) FILTER (WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM doomed)) FROM bridge_movie_genre
UNION ALL SELECT 'bridge_movie_country', count(*),
       count(*) FILTER (WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM doomed)) FROM bridge_movie_country
UNION ALL SELECT 'fact_movie_daily', count(*),
       count(*) FILTER (WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM doomed)) FROM fact_movie_daily
UNION ALL SELECT 'dim_genre', count(*), count(*) FROM dim_genre
UNION ALL SELECT 'dim_country', count(*), count(*) FROM dim_country
"""

EXTEND_DIM_DATE_SQL = """
WITH days AS (SELECT DISTINCT snapshot_date AS d FROM movie_docs WHERE snapshot_date IS NOT NULL
              UNION SELECT DISTINCT date_id FROM fact_movie_daily WHERE date_id IS NOT NULL),
spans AS (SELECT CAST(d - INTERVAL 36 MONTH AS DATE) AS lo, CAST(d + INTERVAL 24 MONTH AS DATE) AS hi FROM days),
all_days AS (SELECT DISTINCT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM spans)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month, CAST(day(date_id) AS INTEGER) AS day,
       CAST(weekofyear(date_id) AS INTEGER) AS week, CAST(dayofweek(date_id) AS INTEGER) AS dow
FROM all_days
"""

UPSERT_UPDATE_SQL = naive_timestamps(UPSERT_UPDATE_SQL, ['inserted_at', 'updated_at'])

INSERT_DEFAULTS_SQL = naive_timestamps(INSERT_DEFAULTS_SQL, ['inserted_at', 'updated_at'])

TOUCH_UPDATED_AT_SQL = naive_timestamps(TOUCH_UPDATED_AT_SQL, ['inserted_at', 'updated_at'])

LOAD_DAILY_SNAPSHOT_SQL = naive_timestamps(LOAD_DAILY_SNAPSHOT_SQL, ['inserted_at'])
