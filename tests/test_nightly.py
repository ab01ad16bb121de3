"""The whole batch flow on the smallest folder."""

import os

import pytest

from playstats.operators.quality import QualityGateError
from playstats.plans.nightly import run_nightly


def test_whole_flow_writes_every_step(spark, data_root, tmp_path):
    result = run_nightly(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "night"), with_churn=False)
    assert result.catalog.bronze.count() == result.catalog.loaded_rows
    assert result.events_loaded == result.build.row_counts["stage_events"]
    assert result.build.row_counts["fact_streams_full"] == result.events_loaded
    assert set(result.report) >= {"numeric_profile", "plays_by_weekday", "engagement_segments"}


def test_strict_model_gate_stops_the_flow(spark, data_root, tmp_path):
    with pytest.raises(QualityGateError):
        run_nightly(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "strict"), strict_models=True,
                    with_churn=False)
