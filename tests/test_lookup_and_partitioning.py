"""The lookup file is read by header names with values kept as they are, and report
results do not depend on how the inputs are partitioned.

The lookup rows are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import catalog
from reelhouse.plans import reports as R
from reelhouse.session import scratch_path
from reelhouse.sources.lookup import read_lookup_csv


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_lookup_csv_binds_by_header_and_keeps_values(spark):
    folder = _local(scratch_path(spark, "lookup"))
    os.makedirs(folder)
    path = os.path.join(folder, "continents.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("continent,iso_3166_1\n")
        f.write("Africa,NA\n")
        f.write('Europe," fr "\n')
        f.write(",US\n")
        f.write("Asia, JP\n")
    rows = [tuple(r) for r in read_lookup_csv(spark, path).orderBy("line_no").collect()]
    assert rows == [(2, "NA", "Africa"), (3, " fr ", "Europe"), (4, "US", ""), (5, " JP", "Asia")]


def test_missing_lookup_file_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_lookup_csv(spark, os.path.join(_local(scratch_path(spark, "nothing")), "absent.csv"))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_reports_do_not_depend_on_partitioning(spark, small_dir, parts):
    fact = catalog.table(spark, small_dir, "fact_movie_daily")
    movies = catalog.table(spark, small_dir, "dim_movie")
    bridge = catalog.table(spark, small_dir, "bridge_movie_genre")
    genres = catalog.table(spark, small_dir, "dim_genre")

    def run(f, m, b):
        latest = R.movie_latest(f, m)
        return (sorted(tuple(r) for r in R.genre_popularity(R.join_genre_bridge(latest, b, genres)).collect()),
                sorted(tuple(r) for r in R.top_movies(latest).collect()))

    base = run(fact, movies, bridge)
    shuffled = run(fact.repartition(parts, F.rand(parts)), movies.repartition(parts), bridge.repartition(parts))
    assert base == shuffled


def test_reach_estimates_lie_within_five_percent(spark, small_dir):
    latest = R.movie_latest(catalog.table(spark, small_dir, "fact_movie_daily"),
                            catalog.table(spark, small_dir, "dim_movie"))
    rows = R.join_genre_bridge(latest, catalog.table(spark, small_dir, "bridge_movie_genre"),
                               catalog.table(spark, small_dir, "dim_genre"))
    exact = {r.genre_id: r.nb_movies for r in R.genre_popularity(rows).collect()}
    approx = {r.genre_id: r.approx_movies for r in R.genre_reach_approx(rows).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[g] - exact[g]) <= 0.05 * exact[g] for g in exact)
    crow = R.join_country_bridge(latest, catalog.table(spark, small_dir, "bridge_movie_country"),
                                 catalog.table(spark, small_dir, "dim_country"))
    cexact = {r.continent: r.n_movies for r in R.continent_popularity(crow).collect()}
    capprox = {r.continent: r.approx_movies for r in R.continent_reach_approx(crow).collect()}
    assert set(cexact) == set(capprox)
    assert all(abs(capprox[c] - cexact[c]) <= 0.05 * cexact[c] for c in cexact)
