"""New member vectors, recommendations by interest and the choice of settings."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from reelflow.operators import held_out
from reelflow.operators import recommend as rec
from reelflow.plans import feed, recommender


def test_interest_finds_held_out_films(spark, tmp_path):
    root = data_dir("sf0.01")
    listed = recommender.recommend_by_interest(spark, root, model_path=str(tmp_path / "model"))
    base, known, held = recommender._known_and_held_out(spark, root)
    popular = held_out.popular_hits(held, known, held_out.popularity(base), 10).count()
    assert listed.where("held_out").count() >= 0.75 * popular > 0
    assert listed.join(known, ["userId", "movieId"], "left_semi").isEmpty()
    assert listed.select("userId").distinct().count() == known.select("userId").distinct().count()
    assert rec.load_model(spark, str(tmp_path / "model")).rank == 20


def test_one_setting_is_chosen(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recommender, "RANKS", (2, 3))
    monkeypatch.setattr(recommender, "REGULARISATIONS", (0.1, 0.5))
    rows = recommender.tune_recommender(spark, data_dir("sf0.001"), k=2, model_path=str(tmp_path / "model")).collect()
    best = min(rows, key=lambda r: (r.rmse, r["rank"], -r.regularisation))
    assert [r for r in rows if r.chosen] == [best] and len(rows) == 4
    assert rec.load_model(spark, str(tmp_path / "model")).rank == best["rank"]


@pytest.mark.parametrize("folder", ["odd"])
def test_refreshed_recommendations(spark, folder):
    rows = recommender.refresh_recommendations(spark, data_dir(folder)).collect()
    assert rows and len({(r.userId, r["rank"]) for r in rows}) == len(rows) and {r["rank"] for r in rows} == {1, 2}
