"""Test the hyperparameter search: early stopping and resuming partially trained fits."""

from itertools import accumulate

import pytest

from tests.odd_tables import generate_labelled_rows
from wakeline.cli import main
from wakeline.learning import shards
from wakeline.learning.grid import Hyperparameters
from wakeline.learning.shards import sharded
from wakeline.operators.dataset import FOLDS, Scaler
from wakeline.queries.models import search_learning_curves
from wakeline.schema import TABLE_SCHEMAS

QUICK = Hyperparameters("identity", hidden_size=5)
SLOW = Hyperparameters("tanh", 0.0005, 10, 0.001, "adam")


@pytest.fixture(scope="module")
def table(spark):
    return (
        spark.createDataFrame(
            generate_labelled_rows(1500), TABLE_SCHEMAS["feature_rows"]
        )
        .coalesce(1)
        .cache()
    )


@pytest.fixture
def rows(table, configure):
    """Yield training data in shards small enough that the fit state includes block momentum."""
    configure(shards.MIN_SHARDS_KEY, 4)
    with sharded(table, Scaler.fit(table)) as training_rows:
        yield training_rows


def test_cli_pauses_when_time_budget_is_exhausted(table, tmp_path, capsys):
    table.write.parquet(f"{tmp_path}/rows")
    options = ["--grid", "{}", "--ids", "row_id", "--minutes", "0"]
    main(["tune", f"{tmp_path}/rows", f"{tmp_path}/tuned", *options])
    assert "|running|    5|" in capsys.readouterr().out


def test_learning_curves_resume_without_gaps_and_follow_early_stopping_rule(
    spark, odd_dir, empty_dir
):
    fits = (
        search_learning_curves(spark, odd_dir).toPandas().groupby(["candidate", "fold"])
    )
    assert len(fits) == 4 * FOLDS and fits.run_number.max().max() == 2
    for _, fit in fits:
        fit = fit.sort_values("passes")
        scores = fit.validation_r2.tolist()
        no_improvement = [
            score < best + 0.001
            for score, best in zip(scores[1:], accumulate(scores, max))
        ]
        stop_indices = [
            end
            for end in range(2, len(no_improvement) + 1)
            if all(no_improvement[end - 2 : end])
        ]
        assert fit.passes.tolist() == list(range(10, 10 * len(fit) + 1, 10))
        assert (stop_indices, *set(fit.status)) in [
            ([len(no_improvement)], "converged"),
            ([], "exhausted"),
        ]
        assert fit.is_best.tolist() == [
            i == scores.index(max(scores)) for i in range(len(fit))
        ]
    assert search_learning_curves(spark, empty_dir).isEmpty()
