"""Tests for the rolling forecast: daily increments, late-arriving data and recovery after a failure."""

import datetime as dt

import pytest

from roadflow.models import incremental, risk
from roadflow.plans import rolling
from roadflow.queries import inputs
from roadflow.runtime import checkpoint
from tests.builders import make_observation, make_input_df
from tests.compare import collect_rows


def june_date(day: int) -> dt.date:
    return dt.date(2024, 6, day)


def raise_os_error(*_args, **_kwargs):
    raise OSError("lost the file system")


@pytest.fixture(scope="module")
def unbroken(spark, tiny_dir, tmp_path_factory) -> str:
    """Output directory of a single uninterrupted run over the full month."""
    output_dir = str(tmp_path_factory.mktemp("rolling"))
    rolling.reforecast_new_days(inputs.load_history(spark, tiny_dir), output_dir)
    return output_dir


def test_observations_and_road_summaries_are_each_shuffled_once(spark, monkeypatch):
    def count_shuffles(df) -> int:
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    def checkpoint_spy(df):
        shuffle_counts.append(count_shuffles(df))
        return checkpoint(df)

    shuffle_counts = []
    monkeypatch.setattr(incremental, "checkpoint", checkpoint_spy)
    rows = [
        make_observation(n, f"{june_date(2 + n % 2)} 08:00", 15.0 + n // 2)
        for n in range(120)
    ]
    daily_summaries = incremental.summarize_days(
        make_input_df(spark, "observations", rows), ["obs_id"]
    )
    assert shuffle_counts == [1] and count_shuffles(daily_summaries["roads"]) == 0

    checkpointed_summaries = {
        name: checkpoint(summary_df) for name, summary_df in daily_summaries.items()
    }
    models, _ = incremental.fit_models_as_of(
        checkpointed_summaries, [june_date(2), june_date(3)]
    )
    shuffle_counts.clear()
    profiles_df = incremental.profiles_as_of(checkpointed_summaries, models)
    assert shuffle_counts == [1]
    assert sorted(collect_rows(profiles_df.select("step", "mean_volume"))) == [
        (0, 60.0),
        (1, 60.0),
    ]
