"""Reference SQL (DuckDB dialect) for the dashboard reports, over views named after
the warehouse tables.  Descending orders put NULLs first; rank ties end in a key."""

from __future__ import annotations

from reelhouse.functions.timestamps_sql import naive_timestamps

# Each movie's newest snapshot: greatest date_id, then inserted_at, with title.
MOVIE_LATEST_CTE = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY date_id DESC, inserted_at DESC,
             popularity DESC NULLS LAST, vote_average DESC NULLS LAST, vote_count DESC NULLS LAST) AS rn
    FROM fact_movie_daily WHERE movie_id IS NOT NULL) WHERE rn = 1),
latest AS (
  SELECT n.movie_id, m.title, m.release_date, n.popularity, n.vote_average, n.vote_count,
         n.date_id AS snapshot_date
  FROM newest n JOIN dim_movie m ON m.movie_id = n.movie_id),
genre_rows AS (
  SELECT l.movie_id, b.genre_id, g.name, l.popularity, l.vote_average, l.vote_count
  FROM latest l JOIN (SELECT DISTINCT movie_id, genre_id FROM bridge_movie_genre) b ON b.movie_id = l.movie_id
  JOIN dim_genre g ON g.genre_id = b.genre_id),
country_rows AS (
  SELECT l.movie_id, l.title, b.iso_3166_1, c.continent, l.popularity, l.vote_average, l.vote_count
  FROM latest l JOIN (SELECT DISTINCT movie_id, iso_3166_1 FROM bridge_movie_country) b ON b.movie_id = l.movie_id
  JOIN dim_country c ON c.iso_3166_1 = b.iso_3166_1),
genre_pop AS (
  SELECT genre_id, name,
         CASE WHEN count(popularity) > 0 THEN CAST(sum(popularity) AS DOUBLE) / count(popularity) END AS avg_popularity,
         CAST(sum(vote_count) AS BIGINT) AS total_votes, CAST(count(DISTINCT movie_id) AS BIGINT) AS nb_movies
  FROM genre_rows GROUP BY genre_id, name),
continent_pop AS (
  SELECT continent,
         CASE WHEN count(popularity) > 0 THEN CAST(sum(popularity) AS DOUBLE) / count(popularity) END AS avg_popularity,
         CAST(count(DISTINCT movie_id) AS BIGINT) AS n_movies, CAST(sum(vote_count) AS BIGINT) AS total_votes
  FROM country_rows WHERE coalesce(continent, '') <> '' GROUP BY continent),
top_continent AS (
  SELECT continent FROM continent_pop ORDER BY avg_popularity DESC NULLS FIRST, continent LIMIT 1)
"""

MOVIE_LATEST_SQL = f"WITH {MOVIE_LATEST_CTE} SELECT * FROM latest"

JOIN_FACT_MOVIE_SQL = """
SELECT f.date_id, f.movie_id, m.title, m.release_date, f.popularity, f.vote_average, f.vote_count
FROM fact_movie_daily f JOIN dim_movie m ON m.movie_id = f.movie_id
"""

JOIN_LATEST_FACT_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT f.movie_id, f.date_id, f.popularity, f.vote_average, f.vote_count, f.inserted_at
FROM fact_movie_daily f JOIN latest l ON l.movie_id = f.movie_id AND l.snapshot_date = f.date_id
"""

JOIN_GENRE_BRIDGE_SQL = f"WITH {MOVIE_LATEST_CTE} SELECT * FROM genre_rows"

JOIN_COUNTRY_BRIDGE_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT movie_id, iso_3166_1, continent, popularity, vote_average, vote_count FROM country_rows
"""

JOIN_DRILLDOWN_SQL = f"WITH {MOVIE_LATEST_CTE} SELECT * FROM country_rows"

DISTINCT_DRILLDOWN_ROWS_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT DISTINCT title, popularity, vote_average, vote_count FROM country_rows
WHERE continent = (SELECT continent FROM top_continent)
"""

KPI_MOVIE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM dim_movie"

KPI_MEAN_RATING_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT CASE WHEN count(*) = 0 THEN 0.0
            WHEN count(vote_average) = 0 THEN NULL
            ELSE CAST(sum(vote_average) AS DOUBLE) / count(vote_average) END AS mean_rating
FROM latest
"""

KPI_TOTAL_VOTES_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT CAST(coalesce(sum(vote_count), 0) AS BIGINT) AS total_votes FROM latest
"""

GENRE_POPULARITY_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT * FROM genre_pop ORDER BY avg_popularity DESC NULLS FIRST, genre_id
"""

CONTINENT_POPULARITY_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT * FROM continent_pop ORDER BY avg_popularity DESC NULLS FIRST, continent
"""

TOP_MOVIES_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, vote_average DESC NULLS FIRST,
                               vote_count DESC NULLS FIRST, movie_id) AS INTEGER) AS rank,
       movie_id, title, release_date, popularity, vote_average, vote_count, snapshot_date
FROM latest
ORDER BY rank LIMIT 200
"""

TOP_N_MOVIES_SQL = f"""
WITH {MOVIE_LATEST_CTE},
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, vote_average DESC NULLS FIRST,
                                 vote_count DESC NULLS FIRST, movie_id) AS INTEGER) AS rank, *
  FROM latest)
SELECT rank, title, popularity, vote_average, vote_count FROM ranked WHERE rank <= 20 ORDER BY rank
"""

TOP_GENRES_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC NULLS FIRST, genre_id) AS INTEGER) AS rank,
       name, avg_popularity, total_votes, nb_movies
FROM genre_pop ORDER BY rank LIMIT 10
"""

CONTINENT_RANKING_SQL = f"""
WITH {MOVIE_LATEST_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC NULLS FIRST, continent) AS INTEGER) AS rank,
       continent, avg_popularity, n_movies, total_votes
FROM continent_pop ORDER BY rank
"""

TOP_MOVIES_IN_CONTINENT_SQL = f"""
WITH {MOVIE_LATEST_CTE},
rows_c AS (SELECT DISTINCT title, popularity, vote_average, vote_count FROM country_rows
           WHERE continent = (SELECT continent FROM top_continent))
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, vote_average DESC NULLS FIRST,
                               vote_count DESC NULLS FIRST, title ASC NULLS FIRST) AS INTEGER) AS rank,
       title, popularity, vote_average, vote_count
FROM rows_c ORDER BY rank LIMIT 10
"""

TOP_MOVIES_PER_CONTINENT_SQL = f"""
WITH {MOVIE_LATEST_CTE},
rows_c AS (SELECT DISTINCT continent, title, popularity, vote_average, vote_count FROM country_rows
           WHERE coalesce(continent, '') <> ''),
ranked AS (
  SELECT continent, CAST(row_number() OVER (PARTITION BY continent ORDER BY popularity DESC NULLS FIRST,
           vote_average DESC NULLS FIRST, vote_count DESC NULLS FIRST, title ASC NULLS FIRST) AS INTEGER) AS rank,
         title, popularity, vote_average, vote_count
  FROM rows_c)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY continent, rank
"""

FILTER_KNOWN_CONTINENT_SQL = "SELECT * FROM dim_country WHERE coalesce(continent, '') <> ''"

FILTER_BY_CONTINENT_SQL = """
SELECT * FROM dim_country WHERE continent = (
  SELECT continent FROM dim_country WHERE continent <> '' GROUP BY continent ORDER BY count(*) DESC, continent LIMIT 1)
"""

FORMAT_KPIS_SQL = f"""
WITH {MOVIE_LATEST_CTE},
k AS (SELECT (SELECT count(*) FROM dim_movie) AS movies,
             CASE WHEN count(*) = 0 THEN 0.0 WHEN count(vote_average) = 0 THEN NULL
                  ELSE CAST(sum(vote_average) AS DOUBLE) / count(vote_average) END AS rating,
             CAST(coalesce(sum(vote_count), 0) AS BIGINT) AS votes
      FROM latest)
SELECT CAST(movies AS BIGINT) AS movies, CASE WHEN rating IS NOT NULL THEN format('{{:.2f}}', rating) END AS rating,
       replace(format('{{:,}}', votes), ',', ' ') AS votes
FROM k
"""

HAS_DATA_SQL = "SELECT count(*) > 0 AS has_data FROM dim_movie"

JOIN_LATEST_FACT_SQL = naive_timestamps(JOIN_LATEST_FACT_SQL, ['inserted_at'])

# A movie stands once in each of its rows: its genres, continents and decade, each with NULL for all.
CATALOGUE_CUBE_SQL = f"""
WITH {MOVIE_LATEST_CTE},
g AS (SELECT DISTINCT movie_id, genre_id FROM genre_rows UNION ALL SELECT movie_id, NULL FROM latest),
c AS (SELECT DISTINCT movie_id, continent FROM country_rows WHERE continent <> '' UNION ALL SELECT movie_id, NULL FROM latest),
d AS (SELECT movie_id, CAST(year(release_date) // 10 * 10 AS INTEGER) AS decade FROM latest WHERE release_date IS NOT NULL
      UNION ALL SELECT movie_id, NULL FROM latest),
cells AS (
  SELECT g.genre_id, c.continent, d.decade, count(*) AS n_movies,
         CAST(sum(popularity) AS DOUBLE) / nullif(count(popularity), 0) AS avg_popularity,
         CAST(sum(vote_average) AS DOUBLE) / nullif(count(vote_average), 0) AS mean_rating, CAST(sum(vote_count) AS BIGINT) AS total_votes
  FROM latest JOIN g USING (movie_id) JOIN c USING (movie_id) JOIN d USING (movie_id) GROUP BY ALL)
SELECT x.genre_id, continent, decade, n.name AS genre, n_movies, avg_popularity, mean_rating, total_votes
FROM cells x LEFT JOIN dim_genre n ON n.genre_id = x.genre_id
"""
