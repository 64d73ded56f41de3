"""Similar films on ratings made up for the test."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from math import sqrt

import numpy as np

from reelflow.operators.similar import rounded, similar_films


def test_similar_equals_plain_cosines_without_rows_for_pairs(spark):
    rows = [(user, film, (user * film) % 5 + 1) for user in range(40) for film in range(30) if (user + film) % 3 or user == 7]
    found = similar_films(spark.createDataFrame(rows, "userId int, movieId int, rating bigint"), k=4, least_common=12)
    films = {}
    for user, film, rating in rows:
        films.setdefault(film, {})[user] = rating
    length = {film: sqrt(sum(r * r for r in raters.values())) for film, raters in films.items()}
    expected = set()
    for film, raters in films.items():
        alike = []
        for other, theirs in films.items():
            common = raters.keys() & theirs.keys()
            if other != film and len(common) >= 12:
                cosine = sum(raters[u] * theirs[u] for u in common) / (length[film] * length[other])
                alike.append((-float(Decimal(repr(cosine)).quantize(Decimal("0.000001"), ROUND_HALF_UP)), other, len(common)))
        expected |= {(film, rank, other, -minus, n) for rank, (minus, other, n) in enumerate(sorted(alike)[:4], 1)}
    assert {tuple(row) for row in found.collect()} == expected
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_rounding_is_sparks(spark):
    values = [0.1234565, 0.0078125, 0.9999995, 0.5, 1.0, 0.1234564999, 0.3333335, 0.0000005]
    ours = rounded(np.array(values)).tolist()
    assert ours == [row[0] for row in spark.sql(
        "SELECT round(x, 6) FROM VALUES " + ", ".join(f"(double('{x!r}'))" for x in values) + " AS t(x)").collect()]
