"""Validate the estimation and prediction jobs against exact results and held-out rows."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest

from quayside.jobs import backfills, meters, reading_reports

KEY = ["obs_time", "sensor_id", "station"]
MARCH = datetime(2024, 3, 1)


def _row_key(row, columns=KEY):
    return tuple("NaN" if row[name] != row[name] else row[name] for name in columns)


def _assert_quantile(values, estimate, quantile, rank_error):
    values = sorted(values)
    assert estimate in values
    assert bisect_left(values, estimate) <= (quantile + rank_error) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - rank_error) * len(values) - 1


@pytest.mark.parametrize("job", [backfills.balanced_chunk_boundaries])
def test_chunk_boundaries_are_observed_timestamps_within_rank_error(archive, result):
    timestamps = [
        row["obs_time"] for row in archive.rows("readings") if row["obs_time"]
    ]
    assert result["boundary_no"].to_pylist() == list(range(1, 32))
    for row in result.to_pylist():
        assert row["n_total"] == len(timestamps)
        _assert_quantile(timestamps, row["boundary"], row["boundary_no"] / 32, 0.002)


@pytest.mark.parametrize("job", [reading_reports.estimate_arrival_lag])
def test_lag_quantiles_are_within_rank_error(archive, result):
    lags = defaultdict(list)
    for row in archive.rows("readings"):
        if row["obs_time"]:
            lag = row["_landed_at"] - row["obs_time"]
            seconds = abs(lag) // timedelta(seconds=1)
            lags[row["station"]].append(seconds if lag > timedelta(0) else -seconds)
    assert result.num_rows == len(lags)
    for row in result.to_pylist():
        assert row["n_rows"] == len(lags[row["station"]])
        for percentile in (50, 95, 99):
            _assert_quantile(
                lags[row["station"]], row[f"lag_p{percentile}"], percentile / 100, 0.005
            )


@pytest.mark.parametrize("job", [reading_reports.estimate_dedup_state])
def test_distinct_key_estimates_are_within_five_percent(archive, result):
    readings = archive.rows("readings")
    keys = {"declared": KEY, "default": [*KEY, "measured", "quality", "remark"]}
    assert result.num_rows == 2 * len({row["_landed_at"].date() for row in readings})
    for estimate in result.to_pylist():
        cumulative_rows = [
            row
            for row in readings
            if row["_landed_at"].date() <= estimate["landed_day"]
        ]
        n_keys = len(
            {_row_key(row, keys[estimate["key_choice"]]) for row in cumulative_rows}
        )
        assert estimate["n_rows"] == len(cumulative_rows)
        assert abs(estimate["est_keys"] - n_keys) <= max(2, 0.05 * n_keys)


@pytest.mark.parametrize("job", [reading_reports.prefilter_seen_keys])
def test_prefilter_has_no_false_negatives_and_few_false_positives(archive, result):
    readings = archive.rows("readings")
    stored_keys = {_row_key(row) for row in readings if row["_landed_at"] < MARCH}
    batch_keys = {
        row["_seq"]: _row_key(row) for row in readings if row["_landed_at"] >= MARCH
    }
    assert sorted((row["_seq"], _row_key(row)) for row in result.to_pylist()) == sorted(
        batch_keys.items()
    )
    predicted_new_keys = {
        _row_key(row) for row in result.to_pylist() if row["maybe_seen"] is False
    }
    new_keys = set(batch_keys.values()) - stored_keys
    assert predicted_new_keys <= new_keys
    assert len(new_keys - predicted_new_keys) <= 0.02 * len(new_keys) + 5


@pytest.mark.parametrize("job", [reading_reports.learn_late_arrivals])
def test_late_arrival_model_performs_as_well_as_per_station_baseline(archive, result):
    first_by_key = {}
    for row in sorted(
        archive.rows("readings"), key=lambda row: (row["_landed_at"], row["_seq"])
    ):
        if None not in _row_key(row):
            is_late = row["_landed_at"] - row["obs_time"] > timedelta(hours=24)
            first_by_key.setdefault(_row_key(row), {**row, "is_late": is_late})
    train_labels = defaultdict(list)
    for row in first_by_key.values():
        if row["obs_time"] < MARCH:
            train_labels[row["station"]].append(row["is_late"])
            train_labels[None].append(row["is_late"])
    held_out = {
        row["_seq"]: row for row in first_by_key.values() if row["obs_time"] >= MARCH
    }
    baseline_brier_score = mean(
        (mean(train_labels.get(row["station"], train_labels[None])) - row["is_late"])
        ** 2
        for row in held_out.values()
    )

    predictions = result.to_pylist()
    assert sorted(result["_seq"].to_pylist()) == sorted(held_out)
    assert all(
        row["is_late"] == held_out[row["_seq"]]["is_late"] for row in predictions
    )
    assert all(0 <= row["p_late"] <= 1 for row in predictions)
    brier_score = mean((row["p_late"] - row["is_late"]) ** 2 for row in predictions)
    assert brier_score <= 1.05 * baseline_brier_score + 0.002


def test_distinguishes_renamed_meter_columns_from_added_columns(spark, data_root):
    matches = meters.match_renamed_columns(spark, str(data_root / "sf0.01")).collect()
    assert {
        row.new_name: row.pinned_name if row.is_rename else None for row in matches
    } == {
        "energy_kwh": "kwh",
        "Tariff": "tariff",
        "firmware": None,
        "Volt/Phase": None,
    }
