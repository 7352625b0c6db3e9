"""Tests for the models on holdout data and edge-case inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, hour, when

from tests.builders import make_cities_df, make_event, make_log_df
from tests.compare import collect_sorted_rows, run_sql
from waybill.functions.clock import DAY, HOUR
from waybill.models.delivery_time import evaluate_delivery_times
from waybill.models.features import is_holdout
from waybill.models.lane_segments import segment_lanes
from waybill.models.stall_risk import evaluate_stall_risk
from waybill.models.volume_forecast import evaluate_volume_forecast
from waybill.plans.catalog import load_statement
from waybill.plans.predictions import queries
from waybill.plans.streams.queries import stream_eta_scoring
from waybill.sources import datasets


def query_sql(sql: str, data_dir: str):
    return run_sql(sql, data_dir).to_pandas()


def error_ratio(actual, predicted, baseline: float) -> float:
    return (actual - predicted).abs().mean() / (actual - baseline).abs().mean()


def test_delivery_time_model_beats_median_baseline_on_holdout(spark, medium_data):
    scored_pdf = queries.delivery_time_model(spark, medium_data).toPandas().dropna()
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    median = train_pdf.actual_hours.median()
    assert len(holdout_pdf) >= 500
    assert (
        error_ratio(holdout_pdf.actual_hours, holdout_pdf.predicted_hours, median)
        <= 0.7
    )


def test_stall_risk_model_meets_auc_threshold_on_holdout(spark, medium_data):
    pdf = queries.stall_risk_model(spark, medium_data).where("held_out").toPandas()
    pairwise_diffs = np.subtract.outer(
        pdf.risk[pdf.stalled].values, pdf.risk[~pdf.stalled].values
    )
    assert min(pairwise_diffs.shape) >= 50
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.68


@pytest.mark.parametrize("prediction", ["predicted_hours", "risk"])
def test_holdout_labels_do_not_leak_into_model(spark, small_data, prediction):
    def predict(log_df):
        if prediction == "risk":
            scored_df = evaluate_stall_risk(log_df)
        else:
            scored_df = evaluate_delivery_times(
                log_df, datasets.cities(spark, small_data)
            )
        return dict(collect_sorted_rows(scored_df.select("shipment_id", prediction)))

    log_df = datasets.log(spark, small_data)
    altered_status = when(is_holdout() & (col("status") == "Delivered"), "Lost")
    altered_df = log_df.withColumn("status", altered_status.otherwise(col("status")))
    assert predict(altered_df) == pytest.approx(predict(log_df), rel=1e-6)


@pytest.mark.parametrize(("scale", "error_share"), [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_forecast_beats_city_mean_baseline(spark, data_root, scale, error_share):
    """Noise dominates the error at one or two events per hour; seasonality emerges at higher volumes."""
    data_dir = str(data_root / scale)
    baseline_sql = load_statement("mean_hourly_volume")
    forecast_pdf = queries.volume_forecast(spark, data_dir).toPandas()
    forecast_pdf = forecast_pdf.merge(
        query_sql(baseline_sql, data_dir), how="left"
    ).fillna(0)
    squared_error = ((forecast_pdf.actual - forecast_pdf.forecast) ** 2).sum()
    assert (
        squared_error
        < error_share * ((forecast_pdf.actual - forecast_pdf.baseline) ** 2).sum()
    )


def test_forecast_fits_training_data_and_ignores_test_week(spark):
    train_events = [make_event(second=day * DAY) for day in range(14) for _ in range(3)]
    test_events = [make_event(second=17 * DAY + HOUR)] * 50 + [
        make_event(second=21 * DAY - HOUR)
    ]
    result_df = evaluate_volume_forecast(
        make_log_df(spark, train_events + test_events), make_cities_df(spark)
    )
    peak_flags_df = result_df.select(
        ((col("destination") == "Birch") & (hour("hour_start") == 9))
    )
    forecasts = [row.forecast for row in result_df.collect()]
    assert forecasts == pytest.approx(
        [3.0 * is_peak for (is_peak,) in peak_flags_df.collect()]
    )


def test_lane_clusters_are_compact_and_converged(spark, medium_data):
    lanes_pdf = queries.lane_segments(spark, medium_data).toPandas()
    features = np.column_stack(
        [np.log(lanes_pdf.events), lanes_pdf.avg_weight, lanes_pdf.high_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(lanes_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[lanes_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(lanes_pdf)), lanes_pdf.segment]
    assert assigned_sq_distances.sum() <= 0.6 * (features**2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def test_single_lane_forms_one_segment(spark):
    lanes_df = segment_lanes(make_log_df(spark, [make_event()]), make_cities_df(spark))
    assert collect_sorted_rows(lanes_df) == [("Alder", "Birch", 1, 100.0, 0.0, 0)]
