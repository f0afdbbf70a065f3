"""Fare model training jobs use every eligible ride with a small per-row memory footprint."""

import numpy as np
import pytest

from farelane.jobs import discover_jobs
from farelane.models import fares
from farelane.operators import boosting
from tests.support import query_duckdb

# Nine 1-byte features, plus 8 bytes each for the price and the prediction.
BYTES_PER_RIDE = 25

TRAINING_CUTOFFS = {
    "model_residuals_by_tier": ["2018-12-14"],
    "stream_model_replacement": ["2018-12-14", "9999-01-01"],
    "fare_feature_importance": ["2018-12-14"],
    "dashboard_view": ["2018-12-14"],
    "fare_model_rolling_backtest": ["2018-11-30", "2018-12-07", "2018-12-14"],
}


def count_rides_before(data_dir, cutoff):
    statement = f"""
        SELECT count(*) AS rides FROM ride_history SEMI JOIN locations ON source = location_name
        WHERE event_time < '{cutoff}'"""
    return query_duckdb(data_dir, statement)[0]["rides"]


@pytest.mark.parametrize("job", TRAINING_CUTOFFS)
def test_training_uses_all_rides_at_fixed_row_size(
    spark, odd_dir, warehouse, monkeypatch, job
):
    dataset_sizes = []
    original_store = boosting._stored

    def store_and_measure(blocks):
        sizes = original_store(blocks).map(
            lambda block: (len(block[1]), sum(a.nbytes for a in block))
        )
        dataset_sizes.append(tuple(sizes.reduce(np.add)))
        return blocks

    monkeypatch.setitem(fares.GBT_PARAMS, "maxIter", 2)
    monkeypatch.setattr(boosting, "_stored", store_and_measure)
    assert discover_jobs()[job](spark, odd_dir, warehouse).count()
    ride_counts = [
        count_rides_before(odd_dir, cutoff) for cutoff in TRAINING_CUTOFFS[job]
    ]
    assert sorted(dataset_sizes) == [
        (count, count * BYTES_PER_RIDE) for count in ride_counts if count
    ]
