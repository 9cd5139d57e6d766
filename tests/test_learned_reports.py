"""Learned reports: their summaries follow from their own rows."""

import math

import pytest

from shoprank.plans import learning


def test_repeated_folds_report_their_mean(spark, sf001):
    rows = learning.repeated_kfold_scores(spark, sf001, k=3, repeats=2).collect()
    scores = [r.r2 for r in rows if r.r2 is not None]
    assert [(r.repeat, r.fold) for r in rows] == [(r, f) for r in (1, 2) for f in range(3)] and scores
    assert all(r.mean_r2 == pytest.approx(sum(scores) / len(scores)) for r in rows)
    assert all(r.mean_abs_r2 == pytest.approx(sum(map(abs, scores)) / len(scores)) for r in rows)


def test_leaderboard_ranks_by_explained_variance(spark, sf001):
    rows = sorted(learning.regressor_leaderboard(spark, sf001, k=2).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len({r.model for r in rows}) == len(rows)
    assert [r.mean_r2 for r in rows] == sorted((r.mean_r2 for r in rows), reverse=True)
    assert all(0 <= r.mean_mae <= r.mean_rmse for r in rows)


def test_fold_errors_report_their_mean(spark, sf001):
    rows = learning.boosted_kfold_rmse(spark, sf001, k=2).collect()
    assert [r.fold for r in rows] == [0, 1] and all(math.isclose(r.mean_rmse, (rows[0].rmse + rows[1].rmse) / 2) for r in rows)


def test_split_shares_follow_from_split_counts(spark, sf001):
    rows = learning.boosted_split_importances(spark, sf001).collect()
    total = sum(r.splits for r in rows)
    assert len(rows) == 3 and total > 0 and all(math.isclose(r.weight, r.splits / total) for r in rows)


def _jobs_of(spark, run) -> int:
    """How many Spark jobs ``run`` starts."""
    tracker = spark.sparkContext.statusTracker()
    first = max(tracker.getJobIdsForGroup(), default=-1)
    run()
    return max(tracker.getJobIdsForGroup()) - first


def test_repeated_folds_are_fitted_side_by_side(spark, sf001):
    found = []
    assert _jobs_of(spark, lambda: found.extend(learning.repeated_kfold_scores(spark, sf001).collect())) < 150
    once = {r.fold: r.r2 for r in learning.repeated_kfold_scores(spark, sf001, repeats=1).collect()}
    assert len(found) == 100 and {r.fold: r.r2 for r in found if r.repeat == 1} == pytest.approx(once, abs=1e-6)


def test_leaderboard_fits_its_folds_side_by_side(spark, sf001):
    assert _jobs_of(spark, lambda: learning.regressor_leaderboard(spark, sf001)) < 250
