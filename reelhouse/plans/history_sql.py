"""Reference SQL (DuckDB dialect) for the history reports, over views named after the tables."""

from __future__ import annotations

from reelhouse.functions.timestamps_sql import naive_timestamps
from reelhouse.plans.jobs_sql import PUBLISHED_DOCS_CTE
from reelhouse.sources.landed_sql import DECODED_DOCUMENTS_CTE, PROJECT_MOVIE_SQL
from reelhouse.sources.listing_sql import DISTINCT_IDS_ORDERED_SQL

_DAILY_CTE = """
daily AS (
  SELECT * FROM fact_movie_daily WHERE movie_id IN (SELECT movie_id FROM dim_movie)
  QUALIFY row_number() OVER (PARTITION BY movie_id, date_id ORDER BY inserted_at DESC NULLS LAST,
          popularity DESC NULLS LAST, vote_average DESC NULLS LAST, vote_count DESC NULLS LAST) = 1)
"""

GENRE_TREND_SQL = f"""
WITH {_DAILY_CTE}
SELECT g.genre_id, d.date_id, g.name,
       CASE WHEN count(d.popularity) > 0 THEN CAST(sum(d.popularity) AS DOUBLE) / count(d.popularity) END AS avg_popularity,
       count(*) AS nb_movies
FROM daily d JOIN (SELECT DISTINCT movie_id, genre_id FROM bridge_movie_genre) USING (movie_id)
JOIN dim_genre g USING (genre_id) GROUP BY ALL
"""

# Every day looks up each movie's newest snapshot anew.
KPI_HISTORY_SQL = f"""
WITH {_DAILY_CTE}, days AS (SELECT DISTINCT date_id AS day FROM fact_movie_daily),
newest AS (
  SELECT day, d.* FROM days JOIN daily d ON d.date_id <= day
  QUALIFY row_number() OVER (PARTITION BY day, movie_id ORDER BY date_id DESC) = 1)
SELECT days.day AS date_id, count(movie_id) AS n_movies,
       CASE WHEN count(movie_id) = 0 THEN 0.0 WHEN count(vote_average) > 0
            THEN CAST(sum(vote_average) AS DOUBLE) / count(vote_average) END AS mean_rating,
       CAST(coalesce(sum(vote_count), 0) AS BIGINT) AS total_votes
FROM days LEFT JOIN newest ON newest.day = days.day GROUP BY days.day
"""

MOVIE_HISTORY_SQL = f"""
WITH {_DAILY_CTE}
SELECT d.movie_id, d.date_id, m.title, d.popularity, d.vote_average, d.vote_count, lag(d.date_id) OVER w AS previous_date,
       CAST(d.popularity - lag(d.popularity) OVER w AS DECIMAL(21, 6)) AS popularity_change,
       d.vote_count - lag(d.vote_count) OVER w AS vote_count_change
FROM daily d JOIN dim_movie m USING (movie_id) WINDOW w AS (PARTITION BY d.movie_id ORDER BY d.date_id)
"""

RUN_LATENCY_SQL = """
WITH deliveries AS (SELECT DISTINCT run_id, fetch_id, run_started_at, fetched_at, landed_at FROM movie_docs)
SELECT run_id, count(*) AS deliveries,
       (epoch_us(max(landed_at)) - epoch_us(min(run_started_at))) / 60e6 AS minutes_to_last,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 24 HOUR) / count(*) AS late_share,
       max(epoch_us(landed_at) - epoch_us(fetched_at)) / 60e6 AS max_delay_minutes
FROM deliveries GROUP BY run_id
"""

MOVIE_VERSIONS_SQL = naive_timestamps(f"""
WITH movies AS ({PROJECT_MOVIE_SQL}),
rows AS (
  SELECT m.*, d.fetched_at, row(title, original_title, release_date, status, original_language, runtime_minutes,
         budget_usd, revenue_usd, adult, homepage, imdb_id) AS held
  FROM movies m JOIN (SELECT DISTINCT fetch_id, fetched_at FROM movie_docs) d USING (fetch_id)
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND NOT bad_release_date),
starts AS (
  SELECT * FROM rows QUALIFY (lag(held) OVER (PARTITION BY movie_id ORDER BY fetched_at, fetch_id)) IS DISTINCT FROM held)
SELECT movie_id, row_number() OVER w AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       title, original_title, release_date, status, original_language, runtime_minutes, budget_usd, revenue_usd,
       adult, homepage, imdb_id
FROM starts WINDOW w AS (PARTITION BY movie_id ORDER BY fetched_at, fetch_id)
""", ["valid_from", "valid_to"])

COMPANY_RETURNS_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE},
newest AS (
  SELECT * FROM docs WHERE doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
listed AS (
  SELECT e.company_id, e.name, n.fetched_at, n.fetch_id, n.budget, n.revenue,
         coalesce(n.budget > 0 AND n.revenue > 0, false) AS known
  FROM newest n JOIN company_elements e USING (fetch_id) WHERE e.company_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.fetch_id, e.company_id ORDER BY e.pos) = 1)
SELECT company_id, arg_max_null(name, struct_pack(t := fetched_at, f := fetch_id)) AS name, count(*) AS n_movies,
       count(*) FILTER (known) AS n_known,
       CAST(coalesce(sum(budget) FILTER (known), 0) AS BIGINT) AS budget_usd,
       CAST(coalesce(sum(revenue) FILTER (known), 0) AS BIGINT) AS revenue_usd,
       CAST(sum(revenue) FILTER (known) AS DOUBLE) / CAST(sum(budget) FILTER (known) AS DOUBLE) AS return_ratio
FROM listed GROUP BY company_id
"""

LISTING_CHANGES_SQL = f"""
WITH places AS (SELECT * FROM ({DISTINCT_IDS_ORDERED_SQL}) WHERE run_id % 10000000 = 0),
lists AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS before FROM (SELECT DISTINCT run_id FROM places)),
pairs AS (
  SELECT l.run_id, p.movie_id, p.ord AS rank, q.ord AS previous_rank
  FROM lists l JOIN places p USING (run_id) LEFT JOIN places q ON q.run_id = l.before AND q.movie_id = p.movie_id
  UNION ALL
  SELECT l.run_id, q.movie_id, NULL, q.ord FROM lists l JOIN places q ON q.run_id = l.before
  WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.run_id = l.run_id AND p.movie_id = q.movie_id))
SELECT r.run_id, r.movie_id, (SELECT max(snapshot_date) FROM discover_pages d WHERE d.run_id = r.run_id) AS snapshot_date,
       rank, previous_rank,
       CASE WHEN rank IS NULL THEN 'out' WHEN f.first = r.run_id THEN 'new' WHEN previous_rank IS NULL THEN 'back'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM pairs r JOIN (SELECT movie_id, min(run_id) AS first FROM places GROUP BY movie_id) f USING (movie_id)
"""

AUDIT_SNAPSHOTS_SQL = f"""
WITH {PUBLISHED_DOCS_CTE},
landed AS (
  SELECT snapshot_date AS date_id, doc_id AS movie_id, popularity AS p, vote_average AS v, vote_count AS c FROM good_docs
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, doc_id ORDER BY started DESC, run_id DESC, fetched_at DESC, fetch_id DESC) = 1),
stored AS (
  SELECT date_id, movie_id, popularity AS p, vote_average AS v, vote_count AS c FROM fact_movie_daily
  QUALIFY row_number() OVER (PARTITION BY movie_id, date_id ORDER BY inserted_at DESC NULLS LAST,
          popularity DESC NULLS LAST, vote_average DESC NULLS LAST, vote_count DESC NULLS LAST) = 1)
SELECT date_id, movie_id,
       CASE WHEN s.movie_id IS NULL THEN 'not_stored' WHEN l.movie_id IS NULL THEN 'not_landed' ELSE 'differs' END AS issue,
       s.p, l.p, s.v, l.v, s.c, l.c
FROM stored s FULL JOIN landed l USING (date_id, movie_id)
WHERE date_id IN (SELECT date_id FROM stored) AND date_id IN (SELECT date_id FROM landed)
  AND (s.movie_id IS NULL OR l.movie_id IS NULL OR abs(s.p - l.p) > 0.001 OR abs(s.v - l.v) > 0.001 OR s.c <> l.c
       OR (s.p IS NULL) <> (l.p IS NULL) OR (s.v IS NULL) <> (l.v IS NULL) OR (s.c IS NULL) <> (l.c IS NULL))
"""
