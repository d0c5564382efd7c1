"""Reference SQL (DuckDB dialect) for the landed-response jobs.

Each constant states what a job returns, written independently of the Spark
code, over views named after the input tables.  Tests run both and compare.
The decoding rules are spelled out with JSON type checks: a body decodes
when it is a JSON object whose read fields have the expected JSON types
(numbers for ids, counts and measures, true/false for flags, arrays of
objects for the four lists); text fields accept any value.
"""

from __future__ import annotations

from reelhouse.functions.timestamps_sql import naive_timestamps

_INT = "('BIGINT', 'UBIGINT', 'NULL')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
_BOOL = "('BOOLEAN', 'NULL')"


def _typed(path: str, kinds: str, on: str = "body") -> str:
    return f"coalesce(json_type({on}, '{path}'), 'NULL') IN {kinds}"


def _array_ok(path: str, element_checks: list[str]) -> str:
    checks = " AND ".join(["json_type(e) IN ('OBJECT', 'NULL')"] + element_checks)
    return (f"({_typed(path, "('ARRAY', 'NULL')")} AND coalesce(list_bool_and(list_transform("
            f"json_extract(body, '{path}[*]'), lambda e: {checks})), true))")


_DECODABLE = " AND ".join([
    _typed("$.id", _INT), _typed("$.runtime", _INT), _typed("$.budget", _INT), _typed("$.revenue", _INT),
    _typed("$.vote_count", _INT), _typed("$.adult", _BOOL),
    _typed("$.popularity", _NUM), _typed("$.vote_average", _NUM),
    _array_ok("$.genres", [_typed("$.id", _INT, "e")]),
    _array_ok("$.production_companies", [_typed("$.id", _INT, "e")]),
    _array_ok("$.production_countries", []),
    _array_ok("$.spoken_languages", []),
])


def _measure(path: str) -> str:
    return (f"CAST(round(CAST(json_extract_string(body, '{path}') AS DECIMAL(38, 10)), 6) "
            f"AS DECIMAL(20, 6))")


# Distinct status-200 deliveries with a decodability flag and the decoded fields.
DECODED_DOCUMENTS_CTE = f"""
deliveries AS (SELECT DISTINCT * FROM movie_docs),
ok_deliveries AS (SELECT * FROM deliveries WHERE http_status = 200),
flagged AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN {_DECODABLE} ELSE false END AS decodable
  FROM ok_deliveries),
decoded AS (
  SELECT fetch_id, run_id, run_kind, run_started_at, snapshot_date, requested_id, fetched_at, decodable,
    CASE WHEN decodable THEN CAST(json_extract(body, '$.id') AS BIGINT) END AS doc_id,
    CASE WHEN decodable THEN json_extract_string(body, '$.title') END AS title,
    CASE WHEN decodable THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN decodable THEN json_extract_string(body, '$.original_title') END AS original_title,
    CASE WHEN decodable THEN json_extract_string(body, '$.release_date') END AS release_date,
    CASE WHEN decodable THEN json_extract_string(body, '$.status') END AS status,
    CASE WHEN decodable THEN json_extract_string(body, '$.original_language') END AS original_language,
    CASE WHEN decodable THEN CAST(json_extract(body, '$.runtime') AS INTEGER) END AS runtime,
    CASE WHEN decodable THEN CAST(json_extract(body, '$.budget') AS BIGINT) END AS budget,
    CASE WHEN decodable THEN CAST(json_extract(body, '$.revenue') AS BIGINT) END AS revenue,
    CASE WHEN decodable THEN CAST(json_extract(body, '$.adult') AS BOOLEAN) END AS adult,
    CASE WHEN decodable THEN json_extract_string(body, '$.homepage') END AS homepage,
    CASE WHEN decodable THEN json_extract_string(body, '$.imdb_id') END AS imdb_id,
    CASE WHEN decodable THEN {_measure('$.popularity')} END AS popularity,
    CASE WHEN decodable THEN {_measure('$.vote_average')} END AS vote_average,
    CASE WHEN decodable THEN CAST(json_extract(body, '$.vote_count') AS BIGINT) END AS vote_count,
    CASE WHEN decodable AND json_type(body, '$.genres') = 'ARRAY' THEN list_transform(
      json_extract(body, '$.genres[*]'), lambda e: struct_pack(id := CAST(json_extract(e, '$.id') AS BIGINT),
      name := json_extract_string(e, '$.name'))) END AS genres,
    CASE WHEN decodable AND json_type(body, '$.production_companies') = 'ARRAY' THEN list_transform(
      json_extract(body, '$.production_companies[*]'), lambda e: struct_pack(
      id := CAST(json_extract(e, '$.id') AS BIGINT), name := json_extract_string(e, '$.name'),
      origin_country := json_extract_string(e, '$.origin_country'))) END AS production_companies,
    CASE WHEN decodable AND json_type(body, '$.production_countries') = 'ARRAY' THEN list_transform(
      json_extract(body, '$.production_countries[*]'), lambda e: struct_pack(
      iso_3166_1 := json_extract_string(e, '$.iso_3166_1'), name := json_extract_string(e, '$.name')))
      END AS production_countries,
    CASE WHEN decodable AND json_type(body, '$.spoken_languages') = 'ARRAY' THEN list_transform(
      json_extract(body, '$.spoken_languages[*]'), lambda e: struct_pack(
      iso_639_1 := json_extract_string(e, '$.iso_639_1'), english_name := json_extract_string(e, '$.english_name'),
      name := json_extract_string(e, '$.name'))) END AS spoken_languages,
    CASE WHEN decodable THEN json_extract(body, '$.genres[*]') END AS genres_json,
    CASE WHEN decodable THEN json_extract(body, '$.production_companies[*]') END AS companies_json,
    CASE WHEN decodable THEN json_extract(body, '$.production_countries[*]') END AS countries_json,
    CASE WHEN decodable THEN json_extract(body, '$.spoken_languages[*]') END AS languages_json
  FROM flagged),
docs AS (SELECT * FROM decoded WHERE decodable),
genre_elements AS (
  SELECT fetch_id, run_id, fetched_at, doc_id, pos, CAST(json_extract(e, '$.id') AS BIGINT) AS genre_id,
         json_extract_string(e, '$.name') AS name
  FROM (SELECT *, unnest(range(len(genres_json))) AS pos, unnest(genres_json) AS e FROM docs)),
company_elements AS (
  SELECT fetch_id, run_id, fetched_at, doc_id, pos, CAST(json_extract(e, '$.id') AS BIGINT) AS company_id,
         json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.origin_country') AS origin_country
  FROM (SELECT *, unnest(range(len(companies_json))) AS pos, unnest(companies_json) AS e FROM docs)),
country_elements AS (
  SELECT fetch_id, run_id, fetched_at, doc_id, pos, json_extract_string(e, '$.iso_3166_1') AS iso_3166_1,
         json_extract_string(e, '$.name') AS name
  FROM (SELECT *, unnest(range(len(countries_json))) AS pos, unnest(countries_json) AS e FROM docs)),
language_elements AS (
  SELECT fetch_id, run_id, fetched_at, doc_id, pos, json_extract_string(e, '$.iso_639_1') AS iso_639_1,
         coalesce(nullif(json_extract_string(e, '$.english_name'), ''), json_extract_string(e, '$.name')) AS name
  FROM (SELECT *, unnest(range(len(languages_json))) AS pos, unnest(languages_json) AS e FROM docs))
"""

DEDUP_DELIVERIES_SQL = "SELECT DISTINCT * FROM movie_docs"

PARSE_DOCUMENTS_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, run_id, requested_id, doc_id, title, name, original_title, release_date, status,
       original_language, runtime, budget, revenue, adult, homepage, imdb_id, popularity, vote_average,
       vote_count, genres, production_companies, production_countries, spoken_languages, NOT decodable AS corrupt
FROM decoded
"""

FETCH_DETAILS_SQL = """
WITH d AS (SELECT DISTINCT fetch_id, run_id, requested_id, fetched_at, http_status FROM movie_docs),
ok AS (SELECT run_id, requested_id, fetch_id,
              row_number() OVER (PARTITION BY run_id, requested_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
       FROM d WHERE http_status = 200)
SELECT d.run_id, d.requested_id, CAST(count(*) AS BIGINT) AS attempts,
       max(ok.fetch_id) AS ok_fetch_id, max(ok.fetch_id) IS NOT NULL AS succeeded
FROM d LEFT JOIN ok ON ok.run_id = d.run_id AND ok.requested_id = d.requested_id AND ok.rn = 1
GROUP BY d.run_id, d.requested_id
"""

SKIP_FAILED_RECORDS_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE},
req AS (SELECT run_id, requested_id, CAST(count(*) AS BIGINT) AS attempts,
               arg_max_null(error, struct_pack(a := attempt, f := fetch_id)) AS last_error
        FROM deliveries GROUP BY run_id, requested_id),
chosen AS (SELECT run_id, requested_id, arg_max_null(decodable, struct_pack(t := fetched_at, f := fetch_id)) AS decodable
           FROM flagged GROUP BY run_id, requested_id)
SELECT req.run_id, req.requested_id,
       CASE WHEN chosen.decodable IS NULL THEN 'fetch_failed' ELSE 'undecodable' END AS reason,
       req.attempts, req.last_error
FROM req LEFT JOIN chosen USING (run_id, requested_id)
WHERE chosen.decodable IS NULL OR NOT chosen.decodable
"""

PROJECT_MOVIE_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, doc_id AS movie_id, coalesce(nullif(title, ''), name) AS title, original_title,
       CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS release_date,
       status, original_language, runtime AS runtime_minutes, coalesce(budget, 0) AS budget_usd,
       coalesce(revenue, 0) AS revenue_usd, coalesce(adult, false) AS adult, homepage, imdb_id,
       coalesce(release_date <> '' AND NOT (regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL), false) AS bad_release_date
FROM docs
"""

PROJECT_FACT_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, snapshot_date AS date_id, doc_id AS movie_id, popularity, vote_average, vote_count FROM docs
"""

EXPLODE_GENRES_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, genre_id, name FROM genre_elements
"""

EXPLODE_COMPANIES_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, company_id, name, origin_country FROM company_elements
"""

EXPLODE_COUNTRIES_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, iso_3166_1, name FROM country_elements
"""

EXPLODE_LANGUAGES_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, iso_639_1, name FROM language_elements
"""


def _bridge(elements: str, key: str) -> str:
    return f"""
WITH {DECODED_DOCUMENTS_CTE}
SELECT DISTINCT run_id, doc_id AS movie_id, {key} FROM {elements}
WHERE doc_id IS NOT NULL AND {key} IS NOT NULL
"""


BRIDGE_GENRE_SQL = _bridge("genre_elements", "genre_id")
BRIDGE_COMPANY_SQL = _bridge("company_elements", "company_id")
BRIDGE_COUNTRY_SQL = _bridge("country_elements", "iso_3166_1")
BRIDGE_LANGUAGE_SQL = _bridge("language_elements", "iso_639_1")

# All dimension elements of every batch, keyed as text.
DIMENSION_ELEMENTS_CTE = """
elements AS (
  SELECT run_id, fetched_at, fetch_id, pos, 'genre' AS dim, CAST(genre_id AS VARCHAR) AS key, name,
         CAST(NULL AS VARCHAR) AS origin_country FROM genre_elements
  UNION ALL SELECT run_id, fetched_at, fetch_id, pos, 'company', CAST(company_id AS VARCHAR), name, origin_country
         FROM company_elements
  UNION ALL SELECT run_id, fetched_at, fetch_id, pos, 'country', iso_3166_1, name, NULL FROM country_elements
  UNION ALL SELECT run_id, fetched_at, fetch_id, pos, 'language', iso_639_1, name, NULL FROM language_elements)
"""

LOAD_SUMMARY_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}, {DIMENSION_ELEMENTS_CTE},
runs AS (SELECT DISTINCT run_id FROM movie_docs),
m AS (SELECT run_id, count(*) AS movies FROM docs GROUP BY run_id),
k AS (SELECT run_id, count(DISTINCT key) FILTER (WHERE dim = 'genre') AS genres,
             count(DISTINCT key) FILTER (WHERE dim = 'company') AS companies,
             count(DISTINCT key) FILTER (WHERE dim = 'country') AS countries,
             count(DISTINCT key) FILTER (WHERE dim = 'language') AS languages
      FROM elements WHERE key IS NOT NULL GROUP BY run_id)
SELECT runs.run_id, CAST(coalesce(movies, 0) AS BIGINT) AS movies, CAST(coalesce(genres, 0) AS BIGINT) AS genres,
       CAST(coalesce(companies, 0) AS BIGINT) AS companies, CAST(coalesce(countries, 0) AS BIGINT) AS countries,
       CAST(coalesce(languages, 0) AS BIGINT) AS languages
FROM runs LEFT JOIN m USING (run_id) LEFT JOIN k USING (run_id)
"""

# The newest daily run by start, and its start time: the default run of a load.
DEFAULT_RUN_CTE = """
chosen_run AS (SELECT run_id, run_started_at AS run_time FROM movie_docs WHERE run_kind = 'daily'
               ORDER BY run_started_at DESC, run_id DESC LIMIT 1)
"""

DEDUP_FIRST_SQL = f"""
WITH {DECODED_DOCUMENTS_CTE}, {DIMENSION_ELEMENTS_CTE}, {DEFAULT_RUN_CTE}
SELECT dim, key, arg_min_null(name, struct_pack(t := fetched_at, f := fetch_id, p := pos)) AS name,
       arg_min_null(origin_country, struct_pack(t := fetched_at, f := fetch_id, p := pos)) AS origin_country
FROM elements WHERE key IS NOT NULL AND run_id = (SELECT run_id FROM chosen_run)
GROUP BY dim, key
"""

DEDUP_DELIVERIES_SQL = naive_timestamps(DEDUP_DELIVERIES_SQL, ['run_started_at', 'fetched_at', 'landed_at'])
