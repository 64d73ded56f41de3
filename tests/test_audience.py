"""Members and films of any period from daily summaries, against exact counts."""

from __future__ import annotations

from datetime import date, timedelta

from conftest import data_dir
from reelflow.operators import stats
from reelflow.plans import inputs
from reelflow.sources.ratings import valid_ratings


def near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_trend_against_exact_counts(spark):
    rows = inputs.rating_rows(spark, data_dir("sf0.01"))
    days = {}
    for r in valid_ratings(rows).collect():
        days.setdefault(date(1970, 1, 1) + timedelta(r.unix_s // 86400), []).append(r)
    got = {(r.day, r.n_days): r for r in stats.audience_trend(stats.daily_audience(rows), (1, 7, 30)).collect()}
    assert set(got) == {(day, n) for day in days for n in (1, 7, 30)}
    for (day, n), row in got.items():
        counted = [r for back in range(n) for r in days.get(day - timedelta(back), [])]
        assert row.n_ratings == len(counted)
        assert near(row.n_members, len({r.user_id for r in counted})) and near(row.n_films, len({r.item_id for r in counted}))


def test_period_totals(spark):
    rows = inputs.rating_rows(spark, data_dir("sf0.1"))
    summaries = stats.daily_audience(rows)
    first, last = date(2019, 1, 1), date(2023, 12, 31)
    counted = valid_ratings(rows).where("date_from_unix_date(int(floor(unix_s / 86400))) BETWEEN '2019-01-01' AND '2023-12-31'")
    total = stats.period_audience(summaries, first, last).first()
    assert total.n_ratings == counted.count() > 0
    assert near(total.n_members, counted.select("user_id").distinct().count())
    assert near(total.n_films, counted.select("item_id").distinct().count())
    assert tuple(stats.period_audience(summaries, date(1990, 1, 1), date(1990, 1, 2)).first()) == (0, 0, 0)
