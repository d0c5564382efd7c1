"""Reference SQL (DuckDB dialect) for the constraint checks over the stored warehouse.

The calendar anchor is the newest stored snapshot day; the calendar runs from
three years before it to two years after it.
"""

from __future__ import annotations

CALENDAR_CTE = """
anchor AS (SELECT max(date_id) AS a FROM fact_movie_daily),
calendar AS (SELECT CAST(a - INTERVAL 36 MONTH AS DATE) AS lo, CAST(a + INTERVAL 24 MONTH AS DATE) AS hi FROM anchor)
"""

CHECK_NOT_NULL_SQL = """
SELECT 'dim_movie' AS table_name, 'movie_id' AS column_name, CAST(count(*) FILTER (WHERE movie_id IS NULL) AS BIGINT) AS nulls FROM dim_movie
UNION ALL SELECT 'dim_movie', 'title', count(*) FILTER (WHERE title IS NULL) FROM dim_movie
UNION ALL SELECT 'dim_genre', 'genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM dim_genre
UNION ALL SELECT 'dim_genre', 'name', count(*) FILTER (WHERE name IS NULL) FROM dim_genre
UNION ALL SELECT 'dim_country', 'iso_3166_1', count(*) FILTER (WHERE iso_3166_1 IS NULL) FROM dim_country
UNION ALL SELECT 'bridge_movie_genre', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM bridge_movie_genre
UNION ALL SELECT 'bridge_movie_genre', 'genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM bridge_movie_genre
UNION ALL SELECT 'bridge_movie_country', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM bridge_movie_country
UNION ALL SELECT 'bridge_movie_country', 'iso_3166_1', count(*) FILTER (WHERE iso_3166_1 IS NULL) FROM bridge_movie_country
UNION ALL SELECT 'fact_movie_daily', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM fact_movie_daily
UNION ALL SELECT 'fact_movie_daily', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM fact_movie_daily
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'dim_movie' AS table_name, CAST(movie_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n
FROM dim_movie WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
UNION ALL SELECT 'dim_genre', CAST(genre_id AS VARCHAR), count(*) FROM dim_genre
  WHERE genre_id IS NOT NULL GROUP BY genre_id HAVING count(*) > 1
UNION ALL SELECT 'dim_country', iso_3166_1, count(*) FROM dim_country
  WHERE iso_3166_1 IS NOT NULL GROUP BY iso_3166_1 HAVING count(*) > 1
UNION ALL SELECT 'bridge_movie_genre', CAST(movie_id AS VARCHAR) || '|' || CAST(genre_id AS VARCHAR), count(*)
  FROM bridge_movie_genre WHERE movie_id IS NOT NULL AND genre_id IS NOT NULL GROUP BY movie_id, genre_id
  HAVING count(*) > 1
UNION ALL SELECT 'bridge_movie_country', CAST(movie_id AS VARCHAR) || '|' || iso_3166_1, count(*)
  FROM bridge_movie_country WHERE movie_id IS NOT NULL AND iso_3166_1 IS NOT NULL GROUP BY movie_id, iso_3166_1
  HAVING count(*) > 1
UNION ALL SELECT 'fact_movie_daily', strftime(date_id, '%Y-%m-%d') || '|' || CAST(movie_id AS VARCHAR), count(*)
  FROM fact_movie_daily WHERE date_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY date_id, movie_id
  HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = f"""
WITH {CALENDAR_CTE}
SELECT 'bridge_movie_genre' AS child_table, 'movie_id' AS fk_column, CAST(movie_id AS VARCHAR) AS fk_value,
       CAST(count(*) AS BIGINT) AS rows
FROM bridge_movie_genre WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM dim_movie WHERE movie_id IS NOT NULL)
GROUP BY movie_id
UNION ALL SELECT 'bridge_movie_genre', 'genre_id', CAST(genre_id AS VARCHAR), count(*) FROM bridge_movie_genre
  WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM dim_genre WHERE genre_id IS NOT NULL) GROUP BY genre_id
UNION ALL SELECT 'bridge_movie_country', 'movie_id', CAST(movie_id AS VARCHAR), count(*) FROM bridge_movie_country
  WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM dim_movie WHERE movie_id IS NOT NULL) GROUP BY movie_id
UNION ALL SELECT 'bridge_movie_country', 'iso_3166_1', iso_3166_1, count(*) FROM bridge_movie_country
  WHERE iso_3166_1 IS NOT NULL AND iso_3166_1 NOT IN (SELECT iso_3166_1 FROM dim_country WHERE iso_3166_1 IS NOT NULL)
  GROUP BY iso_3166_1
UNION ALL SELECT 'fact_movie_daily', 'movie_id', CAST(movie_id AS VARCHAR), count(*) FROM fact_movie_daily
  WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM dim_movie WHERE movie_id IS NOT NULL) GROUP BY movie_id
UNION ALL SELECT 'fact_movie_daily', 'date_id', strftime(date_id, '%Y-%m-%d'), count(*) FROM fact_movie_daily, calendar
  WHERE date_id IS NOT NULL AND (date_id < lo OR date_id > hi) GROUP BY date_id
"""

VALIDATE_WAREHOUSE_SQL = f"""
WITH {CALENDAR_CTE},
dup AS (
  SELECT 'dim_movie' AS t, count(*) - 1 AS surplus FROM dim_movie WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_genre', count(*) - 1 FROM dim_genre WHERE genre_id IS NOT NULL GROUP BY genre_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_country', count(*) - 1 FROM dim_country WHERE iso_3166_1 IS NOT NULL GROUP BY iso_3166_1 HAVING count(*) > 1
  UNION ALL SELECT 'bridge_movie_genre', count(*) - 1 FROM bridge_movie_genre WHERE movie_id IS NOT NULL
    AND genre_id IS NOT NULL GROUP BY movie_id, genre_id HAVING count(*) > 1
  UNION ALL SELECT 'bridge_movie_country', count(*) - 1 FROM bridge_movie_country WHERE movie_id IS NOT NULL
    AND iso_3166_1 IS NOT NULL GROUP BY movie_id, iso_3166_1 HAVING count(*) > 1
  UNION ALL SELECT 'fact_movie_daily', count(*) - 1 FROM fact_movie_daily WHERE date_id IS NOT NULL
    AND movie_id IS NOT NULL GROUP BY date_id, movie_id HAVING count(*) > 1),
tables(t) AS (VALUES ('dim_movie'), ('dim_genre'), ('dim_country'), ('bridge_movie_genre'),
                     ('bridge_movie_country'), ('fact_movie_daily')),
nn AS (
  SELECT 'dim_movie' AS t, count(*) FILTER (WHERE movie_id IS NULL OR title IS NULL) AS v FROM dim_movie
  UNION ALL SELECT 'dim_genre', count(*) FILTER (WHERE genre_id IS NULL OR name IS NULL) FROM dim_genre
  UNION ALL SELECT 'dim_country', count(*) FILTER (WHERE iso_3166_1 IS NULL) FROM dim_country
  UNION ALL SELECT 'bridge_movie_genre', count(*) FILTER (WHERE movie_id IS NULL OR genre_id IS NULL) FROM bridge_movie_genre
  UNION ALL SELECT 'bridge_movie_country', count(*) FILTER (WHERE movie_id IS NULL OR iso_3166_1 IS NULL)
    FROM bridge_movie_country
  UNION ALL SELECT 'fact_movie_daily', count(*) FILTER (WHERE date_id IS NULL OR movie_id IS NULL) FROM fact_movie_daily),
fk AS (
  SELECT 'bridge_movie_genre' AS t, count(*) AS v FROM bridge_movie_genre b
  WHERE (b.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_movie m WHERE m.movie_id = b.movie_id))
     OR (b.genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_genre g WHERE g.genre_id = b.genre_id))
  UNION ALL SELECT 'bridge_movie_country', count(*) FROM bridge_movie_country b
  WHERE (b.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_movie m WHERE m.movie_id = b.movie_id))
     OR (b.iso_3166_1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_country c WHERE c.iso_3166_1 = b.iso_3166_1))
  UNION ALL SELECT 'fact_movie_daily', count(*) FROM fact_movie_daily f, calendar
  WHERE (f.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_movie m WHERE m.movie_id = f.movie_id))
     OR (f.date_id IS NOT NULL AND (f.date_id < lo OR f.date_id > hi)))
SELECT t AS table_name, 'not_null' AS check_name, CAST(v AS BIGINT) AS violations FROM nn
UNION ALL SELECT t, 'primary_key', CAST(coalesce((SELECT sum(surplus) FROM dup WHERE dup.t = tables.t), 0) AS BIGINT)
  FROM tables
UNION ALL SELECT t, 'foreign_key', CAST(coalesce((SELECT sum(v) FROM fk WHERE fk.t = tables.t), 0) AS BIGINT)
  FROM tables
"""
