"""Reference SQL (DuckDB dialect) for the listing-page jobs, over a ``discover_pages`` view."""

from __future__ import annotations

# Per (run, page): attempts, success, and the newest status-200 attempt.
PAGE_OUTCOMES_CTE = """
page_attempts AS (
  SELECT run_id, page, count(*) AS attempts, bool_or(coalesce(http_status = 200, false)) AS succeeded
  FROM discover_pages GROUP BY run_id, page),
newest_ok AS (
  SELECT run_id, page, results FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, page_fetch_id DESC) AS rn
    FROM discover_pages WHERE http_status = 200) WHERE rn = 1),
aborted_runs AS (SELECT run_id, NOT bool_and(succeeded) AS aborted FROM page_attempts GROUP BY run_id),
listed AS (
  SELECT run_id, page, pos, item.id AS movie_id FROM (
    SELECT run_id, page, unnest(range(len(results))) AS pos, unnest(results) AS item
    FROM newest_ok WHERE results IS NOT NULL)
  WHERE item.id IS NOT NULL)
"""

SCAN_DISCOVER_PAGES_SQL = f"""
WITH {PAGE_OUTCOMES_CTE}
SELECT a.run_id, a.page, CAST(a.attempts AS BIGINT) AS attempts, a.succeeded,
       CAST(CASE WHEN a.succeeded THEN coalesce(len(o.results), 0) END AS INTEGER) AS items,
       r.aborted AS run_aborted
FROM page_attempts a LEFT JOIN newest_ok o USING (run_id, page) JOIN aborted_runs r USING (run_id)
"""

EXTRACT_IDS_SQL = f"""
WITH {PAGE_OUTCOMES_CTE}
SELECT run_id, page, CAST(pos AS INTEGER) AS pos, movie_id FROM listed
"""

DISTINCT_IDS_ORDERED_SQL = f"""
WITH {PAGE_OUTCOMES_CTE},
firsts AS (SELECT run_id, movie_id, min((page, pos)) AS first FROM listed GROUP BY run_id, movie_id)
SELECT f.run_id, f.movie_id,
       CAST(row_number() OVER (PARTITION BY f.run_id ORDER BY f.first) AS INTEGER) AS ord
FROM firsts f JOIN aborted_runs r USING (run_id) WHERE NOT r.aborted
"""

STREAM_DISCOVERED_IDS_SQL = """
WITH items AS (
  SELECT run_id, page, pos, item.id AS movie_id FROM (
    SELECT run_id, page, unnest(range(len(results))) AS pos, unnest(results) AS item
    FROM discover_pages WHERE http_status = 200 AND results IS NOT NULL)
  WHERE item.id IS NOT NULL),
firsts AS (SELECT run_id, movie_id, min((page, pos)) AS first, count(DISTINCT page) AS pages
           FROM items GROUP BY run_id, movie_id)
SELECT run_id, movie_id, first[1] AS first_page, CAST(first[2] AS INTEGER) AS first_pos,
       CAST(pages AS BIGINT) AS pages
FROM firsts
"""
