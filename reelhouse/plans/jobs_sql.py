"""Reference SQL (DuckDB dialect) for the end-to-end jobs: run status, loads, replay,
dimensions built from history, the streaming loads and the latest-table refresh.

A run may publish when none of its listing pages failed for good and none of
its usable documents lacks an id or title, has an invalid release date or an
element without its id, and no first-seen genre or company lacks a name.
"""

from __future__ import annotations

from reelhouse.functions.timestamps_sql import naive_timestamps
from reelhouse.operators.merge_sql import CLEAN_LOOKUP_CTE
from reelhouse.plans.reports_sql import MOVIE_LATEST_CTE
from reelhouse.sources.landed_sql import DECODED_DOCUMENTS_CTE, DEFAULT_RUN_CTE, DIMENSION_ELEMENTS_CTE
from reelhouse.sources.listing_sql import PAGE_OUTCOMES_CTE

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

RUN_STATUS_CTE = f"""
{DECODED_DOCUMENTS_CTE}, {DIMENSION_ELEMENTS_CTE}, {PAGE_OUTCOMES_CTE},
page_runs AS (SELECT run_id, max(snapshot_date) AS s FROM discover_pages GROUP BY run_id),
doc_runs AS (SELECT run_id, max(snapshot_date) AS s, count(DISTINCT requested_id) AS requested
             FROM movie_docs GROUP BY run_id),
all_runs AS (SELECT run_id FROM page_runs UNION SELECT run_id FROM doc_runs),
discovered AS (
  SELECT run_id, count(DISTINCT item.id) AS n FROM (
    SELECT run_id, unnest(results) AS item FROM discover_pages WHERE http_status = 200 AND results IS NOT NULL)
  WHERE item.id IS NOT NULL GROUP BY run_id),
chosen_ok AS (SELECT run_id, requested_id, arg_max_null(decodable, struct_pack(t := fetched_at, f := fetch_id))
                     AS decodable FROM flagged GROUP BY run_id, requested_id),
fetched AS (SELECT run_id, count(*) FILTER (WHERE decodable) AS n FROM chosen_ok GROUP BY run_id),
element_gaps AS (
  SELECT fetch_id FROM genre_elements WHERE genre_id IS NULL
  UNION SELECT fetch_id FROM company_elements WHERE company_id IS NULL
  UNION SELECT fetch_id FROM country_elements WHERE iso_3166_1 IS NULL
  UNION SELECT fetch_id FROM language_elements WHERE iso_639_1 IS NULL),
bad_docs AS (
  SELECT run_id, count(*) AS n FROM docs
  WHERE doc_id IS NULL OR coalesce(nullif(title, ''), name) IS NULL
     OR (release_date <> '' AND NOT coalesce(regexp_full_match(release_date, {_ISO})
         AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL, false))
     OR fetch_id IN (SELECT fetch_id FROM element_gaps)
  GROUP BY run_id),
run_firsts AS (
  SELECT run_id, dim, key, arg_min_null(name, struct_pack(t := fetched_at, f := fetch_id, p := pos)) AS name
  FROM elements WHERE key IS NOT NULL AND dim IN ('genre', 'company') GROUP BY run_id, dim, key),
unnamed AS (SELECT run_id, count(*) AS n FROM run_firsts WHERE name IS NULL GROUP BY run_id),
status AS (
  SELECT r.run_id, coalesce(d.s, p.s) AS snapshot_date, coalesce(a.aborted, false) AS aborted,
         CAST(coalesce(di.n, 0) AS BIGINT) AS discovered, CAST(coalesce(d.requested, 0) AS BIGINT) AS requested,
         CAST(coalesce(f.n, 0) AS BIGINT) AS fetched,
         CAST(coalesce(d.requested, 0) - coalesce(f.n, 0) AS BIGINT) AS rejected,
         NOT coalesce(a.aborted, false) AND coalesce(b.n, 0) = 0 AND coalesce(u.n, 0) = 0 AS publishable
  FROM all_runs r LEFT JOIN page_runs p USING (run_id) LEFT JOIN doc_runs d USING (run_id)
  LEFT JOIN aborted_runs a USING (run_id) LEFT JOIN discovered di USING (run_id) LEFT JOIN fetched f USING (run_id)
  LEFT JOIN bad_docs b USING (run_id) LEFT JOIN unnamed u USING (run_id))
"""

RUN_STATUS_SQL = f"WITH {RUN_STATUS_CTE} SELECT * FROM status"

_RUN_COUNTS = """
SELECT c.run_id,
  CAST((SELECT count(*) FROM docs WHERE run_id = c.run_id) AS BIGINT) AS movies,
  CAST((SELECT count(DISTINCT key) FROM elements WHERE run_id = c.run_id AND dim = 'genre' AND key IS NOT NULL) AS BIGINT) AS genres,
  CAST((SELECT count(DISTINCT key) FROM elements WHERE run_id = c.run_id AND dim = 'company' AND key IS NOT NULL) AS BIGINT) AS companies,
  CAST((SELECT count(DISTINCT key) FROM elements WHERE run_id = c.run_id AND dim = 'country' AND key IS NOT NULL) AS BIGINT) AS countries,
  CAST((SELECT count(DISTINCT key) FROM elements WHERE run_id = c.run_id AND dim = 'language' AND key IS NOT NULL) AS BIGINT) AS languages,
  coalesce((SELECT publishable FROM status WHERE run_id = c.run_id), true) AS published
FROM chosen_run c
"""

LOAD_MOVIES_SQL = f"WITH {RUN_STATUS_CTE}, {DEFAULT_RUN_CTE} {_RUN_COUNTS}"

FULL_REFRESH_SQL = f"""
WITH {RUN_STATUS_CTE}, {DEFAULT_RUN_CTE}, {CLEAN_LOOKUP_CTE},
pub AS (SELECT coalesce((SELECT publishable FROM status WHERE run_id = (SELECT run_id FROM chosen_run)), true) AS p),
codes AS (SELECT iso_3166_1 FROM dim_country WHERE iso_3166_1 IS NOT NULL
          UNION SELECT key FROM elements WHERE dim = 'country' AND key IS NOT NULL
                AND run_id = (SELECT run_id FROM chosen_run)),
summary AS (SELECT count(*) FILTER (WHERE iso_3166_1 IN (SELECT iso_3166_1 FROM codes)) AS updated,
                   count(*) FILTER (WHERE iso_3166_1 NOT IN (SELECT iso_3166_1 FROM codes)) AS skipped FROM clean)
SELECT (SELECT run_id FROM chosen_run) AS run_id, pub.p AS published,
       CAST(CASE WHEN pub.p THEN summary.updated END AS BIGINT) AS updated,
       CAST(CASE WHEN pub.p THEN summary.skipped END AS BIGINT) AS skipped
FROM pub, summary
"""

# Documents of the runs that publish, in start order.
PUBLISHED_DOCS_CTE = f"""
{RUN_STATUS_CTE},
run_start AS (SELECT run_id, min(run_started_at) AS started FROM movie_docs GROUP BY run_id),
good_docs AS (
  SELECT d.*, s.started FROM docs d JOIN run_start s USING (run_id)
  WHERE d.run_id IN (SELECT run_id FROM status WHERE publishable) AND d.doc_id IS NOT NULL)
"""

REPLAY_RUNS_SQL = f"""
WITH {PUBLISHED_DOCS_CTE},
written AS (
  SELECT snapshot_date AS date_id, doc_id AS movie_id,
         arg_max_null(struct_pack(p := popularity, v := vote_average, c := vote_count),
                      struct_pack(s := started, r := run_id, t := fetched_at, f := fetch_id)) AS m,
         min(started) AS first_time
  FROM good_docs GROUP BY snapshot_date, doc_id),
stored_first AS (SELECT date_id, movie_id, min(inserted_at) AS ins FROM fact_movie_daily GROUP BY date_id, movie_id)
SELECT w.date_id, w.movie_id, w.m.p AS popularity, w.m.v AS vote_average, w.m.c AS vote_count,
       coalesce(s.ins, w.first_time) AS inserted_at
FROM written w LEFT JOIN stored_first s USING (date_id, movie_id)
UNION ALL
SELECT f.* FROM fact_movie_daily f
WHERE NOT EXISTS (SELECT 1 FROM written w WHERE w.date_id = f.date_id AND w.movie_id = f.movie_id)
"""

_DIM_FROM_HISTORY = """
WITH {ctes},
per_run AS (
  SELECT e.run_id, s.started, e.key,
         arg_min_null(struct_pack(n := e.name, o := e.origin_country),
                      struct_pack(t := e.fetched_at, f := e.fetch_id, p := e.pos)) AS first
  FROM elements e JOIN run_start s USING (run_id)
  WHERE e.dim = '{dim}' AND e.key IS NOT NULL AND e.run_id IN (SELECT run_id FROM status WHERE publishable)
  GROUP BY e.run_id, s.started, e.key)
SELECT {key_expr}, {columns}
FROM (SELECT key, arg_max_null(first, struct_pack(s := started, r := run_id)) AS last FROM per_run GROUP BY key)
"""

BUILD_DIM_COMPANY_SQL = _DIM_FROM_HISTORY.format(
    ctes=PUBLISHED_DOCS_CTE, dim="company", key_expr="CAST(key AS BIGINT) AS company_id",
    columns="last.n AS name, last.o AS origin_country")

BUILD_DIM_LANGUAGE_SQL = _DIM_FROM_HISTORY.format(
    ctes=PUBLISHED_DOCS_CTE, dim="language", key_expr="key AS iso_639_1", columns="last.n AS name")

STREAM_SNAPSHOT_LOAD_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT snapshot_date AS date_id, doc_id AS movie_id,
       arg_max_null(popularity, struct_pack(t := fetched_at, f := fetch_id)) AS popularity,
       arg_max_null(vote_average, struct_pack(t := fetched_at, f := fetch_id)) AS vote_average,
       arg_max_null(vote_count, struct_pack(t := fetched_at, f := fetch_id)) AS vote_count
FROM docs WHERE doc_id IS NOT NULL GROUP BY snapshot_date, doc_id
"""

STREAM_MOVIE_LATEST_SQL = f"WITH {MOVIE_LATEST_CTE} SELECT * FROM latest"

QUERY_WAREHOUSE_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT l.movie_id, l.title, l.popularity, l.snapshot_date FROM latest l
JOIN bridge_movie_genre b ON b.movie_id = l.movie_id JOIN dim_genre g ON g.genre_id = b.genre_id
WHERE g.name = 'Drama'
"""

# One run's merges, then each movie's newest snapshot over the merged tables.
REFRESH_MOVIE_LATEST_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}, {DEFAULT_RUN_CTE},
run_docs AS (SELECT * FROM docs WHERE run_id = (SELECT run_id FROM chosen_run) AND doc_id IS NOT NULL),
src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, fetch_id DESC)
                       AS rn FROM run_docs) WHERE rn = 1),
day AS (SELECT DISTINCT snapshot_date AS d FROM movie_docs WHERE run_id = (SELECT run_id FROM chosen_run)),
movies_after AS (
  SELECT doc_id AS movie_id, coalesce(nullif(title, ''), name) AS title,
         CASE WHEN regexp_full_match(release_date, {_ISO}) THEN try_strptime(release_date, '%Y-%m-%d')::DATE END
         AS release_date FROM src
  UNION ALL SELECT movie_id, title, release_date FROM dim_movie WHERE movie_id NOT IN (SELECT doc_id FROM src)),
fact_after AS (
  SELECT snapshot_date AS date_id, doc_id AS movie_id, popularity, vote_average, vote_count,
         coalesce((SELECT min(f.inserted_at) FROM fact_movie_daily f WHERE f.date_id = src.snapshot_date
                   AND f.movie_id = src.doc_id), (SELECT run_time FROM chosen_run)) AS inserted_at
  FROM src
  UNION ALL SELECT f.* FROM fact_movie_daily f
  WHERE NOT (f.date_id IN (SELECT d FROM day) AND f.movie_id IN (SELECT doc_id FROM src))),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY date_id DESC, inserted_at DESC,
             popularity DESC NULLS LAST, vote_average DESC NULLS LAST, vote_count DESC NULLS LAST) AS rn
    FROM fact_after WHERE movie_id IS NOT NULL) WHERE rn = 1)
SELECT n.movie_id, m.title, m.release_date, n.popularity, n.vote_average, n.vote_count, n.date_id AS snapshot_date
FROM newest n JOIN movies_after m ON m.movie_id = n.movie_id
"""

INIT_WAREHOUSE_SQL = """
SELECT * FROM (VALUES
  ('dim_movie', 'movie_id', 'bigint', 1, true), ('dim_movie', 'title', 'string', NULL, true),
  ('dim_movie', 'original_title', 'string', NULL, false), ('dim_movie', 'release_date', 'date', NULL, false),
  ('dim_movie', 'status', 'string', NULL, false), ('dim_movie', 'original_language', 'string', NULL, false),
  ('dim_movie', 'runtime_minutes', 'int', NULL, false), ('dim_movie', 'budget_usd', 'bigint', NULL, false),
  ('dim_movie', 'revenue_usd', 'bigint', NULL, false), ('dim_movie', 'adult', 'boolean', NULL, false),
  ('dim_movie', 'homepage', 'string', NULL, false), ('dim_movie', 'imdb_id', 'string', NULL, false),
  ('dim_movie', 'inserted_at', 'timestamp', NULL, false), ('dim_movie', 'updated_at', 'timestamp', NULL, false),
  ('dim_genre', 'genre_id', 'bigint', 1, true), ('dim_genre', 'name', 'string', NULL, true),
  ('dim_company', 'company_id', 'bigint', 1, true), ('dim_company', 'name', 'string', NULL, true),
  ('dim_company', 'origin_country', 'string', NULL, false),
  ('dim_country', 'iso_3166_1', 'string', 1, true), ('dim_country', 'name', 'string', NULL, false),
  ('dim_country', 'continent', 'string', NULL, false),
  ('dim_language', 'iso_639_1', 'string', 1, true), ('dim_language', 'name', 'string', NULL, false),
  ('bridge_movie_genre', 'movie_id', 'bigint', 1, true), ('bridge_movie_genre', 'genre_id', 'bigint', 2, true),
  ('bridge_movie_company', 'movie_id', 'bigint', 1, true),
  ('bridge_movie_company', 'company_id', 'bigint', 2, true),
  ('bridge_movie_country', 'movie_id', 'bigint', 1, true),
  ('bridge_movie_country', 'iso_3166_1', 'string', 2, true),
  ('bridge_movie_language', 'movie_id', 'bigint', 1, true),
  ('bridge_movie_language', 'iso_639_1', 'string', 2, true),
  ('dim_date', 'date_id', 'date', 1, true), ('dim_date', 'year', 'int', NULL, false),
  ('dim_date', 'quarter', 'int', NULL, false), ('dim_date', 'month', 'int', NULL, false),
  ('dim_date', 'day', 'int', NULL, false), ('dim_date', 'week', 'int', NULL, false),
  ('dim_date', 'dow', 'int', NULL, false),
  ('fact_movie_daily', 'date_id', 'date', 1, true), ('fact_movie_daily', 'movie_id', 'bigint', 2, true),
  ('fact_movie_daily', 'popularity', 'decimal(20,6)', NULL, false),
  ('fact_movie_daily', 'vote_average', 'decimal(20,6)', NULL, false),
  ('fact_movie_daily', 'vote_count', 'bigint', NULL, false),
  ('fact_movie_daily', 'inserted_at', 'timestamp', NULL, false))
  AS t(table_name, column_name, data_type, key_position, required)
"""

REPLAY_RUNS_SQL = naive_timestamps(REPLAY_RUNS_SQL, ['inserted_at'])
