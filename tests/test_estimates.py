"""Tests that sketches stay within their error bounds and models outperform naive baselines on holdout data."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from catchwork.models import (
    anomalies,
    concept_class,
    forecast,
    household_size,
    unit_matcher,
)
from catchwork.operators import name_matching
from catchwork.plans.distribution.facility import plan_facilities
from catchwork.sources.tables import read_table, read_tables
from catchwork.statements import build_statement
from tests.support import (
    NOON,
    connect_duckdb,
    data_dir,
    collect_sorted,
    read_rows,
    make_table,
)

MODEL_QUERIES = [
    "impute_household_size",
    "learned_unit_matcher",
    "predict_concept_class",
    "catchment_segments",
    "worker_anomaly_scores",
    "facility_demand_forecast",
]


def run_exact_query(folder: str, select: str, clauses: str) -> list[tuple]:
    return (
        connect_duckdb(folder)
        .sql(
            f"SELECT {select} FROM ({build_statement('registration_needs')}) {clauses}"
        )
        .fetchall()
    )


def test_approx_household_counts_are_within_tolerance(query_rows, datasets, dataset):
    select = "coalesce(facility, 'NATIONAL TOTAL'), facility IS NULL, count(*), count(DISTINCT household_id)"
    expected = sorted(
        run_exact_query(datasets[dataset], select, "GROUP BY ROLLUP (facility)")
    )
    actual = sorted(
        tuple(row.values()) for row in query_rows("approx_household_counts", dataset)
    )
    assert actual == [(*row[:3], pytest.approx(row[3], rel=0.03)) for row in expected]


def test_approx_delay_percentiles_are_within_rank_error(query_rows, datasets, dataset):
    select = "facility, list_sort(list((epoch_us(synced_at) - epoch_us(registered_at)) // 1000000))"
    expected = dict(
        run_exact_query(
            datasets[dataset],
            select,
            "WHERE registered_at <= synced_at GROUP BY facility",
        )
    )
    actual = query_rows("approx_sync_delay", dataset)
    assert sorted(row["facility"] for row in actual) == sorted(expected)
    for row in actual:
        delays = expected[row["facility"]]
        count = len(delays)
        assert (row["measured"], row["max_seconds"]) == (count, delays[-1])
        for percent in (50, 90, 99):
            acceptable_delays = [
                delay
                for rank, delay in enumerate(delays, 1)
                if abs(rank - count * percent / 100) <= count / 100 + 1
            ]
            assert row[f"p{percent}_seconds"] in acceptable_delays


def test_approx_frequent_head_ids_includes_frequent_and_excludes_rare_ids(
    query_rows, datasets, dataset
):
    counts = Counter(
        (row["head_id"] or "").strip().upper()
        for row in read_rows(datasets[dataset], "registrations")
    )
    del counts[""]
    tolerance = counts.total() / 1000
    actual = {
        row["card"]: row["uses"]
        for row in query_rows("approx_frequent_head_ids", dataset)
    }
    assert {
        card for card, count in counts.items() if count > 2 * tolerance
    } <= actual.keys()
    assert all(
        counts[card] >= tolerance and abs(counts[card] - count) <= tolerance
        for card, count in actual.items()
    )


@pytest.mark.parametrize("name", [*MODEL_QUERIES, "fuzzy_match_nationwide"])
def test_queries_handle_edge_cases_and_empty_input(start_query, name):
    edge_case_future = start_query(name, "awkward")
    empty_future = start_query(name, "empty")
    assert empty_future.result().num_rows == 0
    assert edge_case_future.result().num_rows > 0
    assert edge_case_future.result().schema.types == empty_future.result().schema.types


def test_size_imputation_beats_mean_baseline_without_leakage(spark, output):
    registrations = read_table(spark, data_dir("sf0.01"), "registrations")
    predictions = collect_sorted(
        household_size.run_size_imputation(spark, registrations, output.root)
    )
    members = dict(collect_sorted(registrations, "row_order members"))
    y_train = [
        size for row, size in members.items() if row % 5 and 1 <= (size or 0) <= 30
    ]
    y_true, y_pred = np.array(
        [
            (members[row], size)
            for row, split, size, _ in predictions
            if split == "holdout"
        ]
    ).T
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((y_true - pred) ** 2)) for pred in (y_pred, np.mean(y_train))
    )
    assert model_rmse < 0.85 * baseline_rmse
    assert collect_sorted(output.read("evaluation")) == [
        (len(y_true), pytest.approx(model_rmse), pytest.approx(baseline_rmse))
    ]
    assert all(
        1 <= size <= 30 and nets == min(np.ceil(size / 2), 4)
        for *_, size, nets in predictions
    )
    assert {row for row, split, *_ in predictions if split == "missing"} == {
        row for row in members if (members[row] or 0) < 1
    }

    is_holdout = (F.col("row_order") % 5 == 0) & F.col("members").between(1, 30)
    masked_df = registrations.withColumns(
        {
            "members": F.when(is_holdout, 9).otherwise(F.col("members")),
            "nets_reported": F.lit(0),
        }
    )
    rerun_df = household_size.run_size_imputation(
        spark, masked_df.repartition(5), output.path("again")
    )
    assert collect_sorted(rerun_df) == predictions


def test_matcher_predicts_confirmed_units(spark, output):
    roster, units = read_tables(spark, data_dir("sf0.1"), "roster_fuzzy", "org_units")
    predictions = collect_sorted(
        unit_matcher.run_unit_matcher(spark, roster, units, output.root)
    )
    confirmed = dict(collect_sorted(roster, "row_order confirmed_unit_id"))
    is_correct = [
        unit == confirmed[row]
        for row, split, unit, _ in predictions
        if split == "holdout"
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.94
    assert collect_sorted(output.read("evaluation")) == [
        (len(is_correct), pytest.approx(np.mean(is_correct)))
    ]
    assert all(0 <= confidence <= 1 for *_, unit, confidence in predictions if unit)

    uppercase_df = roster.withColumn(
        "org_unit_name", F.upper("org_unit_name")
    ).repartition(3)
    assert (
        collect_sorted(
            unit_matcher.run_unit_matcher(
                spark, uppercase_df, units, output.path("again")
            )
        )
        == predictions
    )


def test_matcher_returns_match_for_every_row_with_candidates(query_rows):
    def get_match_flags(query_name: str) -> dict[int, bool]:
        return {
            row["row_order"]: row["unit_id"] is not None
            for row in query_rows(query_name, "awkward")
        }

    assert get_match_flags("learned_unit_matcher") == get_match_flags(
        "fuzzy_best_match"
    )


def test_classifier_fits_on_training_rows_only(spark, output):
    concepts = read_table(spark, data_dir("sf0.01"), "concepts")
    predictions = collect_sorted(
        concept_class.run_class_prediction(spark, concepts, output.root)
    )
    labels = dict(collect_sorted(concepts, "row_order concept_class"))
    is_correct = [
        pred == labels[row].strip()
        for row, split, pred, _ in predictions
        if split == "holdout"
    ]
    assert np.mean(is_correct) >= 0.7
    assert sum(
        count for (count,) in collect_sorted(output.read("evaluation"), "holdout_rows")
    ) == len(is_correct)

    is_holdout = (F.col("row_order") % 5 == 0) & (F.trim("concept_class") != "")
    masked_df = concepts.withColumn(
        "concept_class", F.when(is_holdout, "Hidden").otherwise(F.col("concept_class"))
    )
    masked_df = masked_df.withColumn("description", F.upper("description")).repartition(
        3
    )
    assert (
        collect_sorted(
            concept_class.run_class_prediction(spark, masked_df, output.path("again"))
        )
        == predictions
    )


def test_segments_are_compact_and_ordered_by_large_household_share(query_rows):
    catchments = pd.DataFrame(query_rows("catchment_segments", "campaign"))
    shares = catchments.filter(like="share_")
    segments = shares.groupby(catchments["segment"])
    assert np.allclose(shares.sum(axis=1), 1)
    assert segments.mean().sort_values("share_4").index.tolist() == [1, 2, 3, 4]
    within_segment_sse = np.square(shares - segments.transform("mean")).values.sum()
    assert within_segment_sse <= 0.45 * np.square(shares - shares.mean()).values.sum()


def test_injected_anomalies_rank_first_with_expected_signal(spark):
    rng = Random(8)

    def make_visit(worker: str, index: int) -> tuple:
        members = {"large_households": 8, "odd_sizes": 3}.get(worker, rng.randint(1, 8))
        nets_reported = (members + 1) // 2 + (
            worker == "over_reporting" or rng.random() < 0.05
        )
        registered_at = NOON + index * timedelta(
            seconds=10 if worker == "rushed" else 600
        )
        return (
            worker,
            f"H{index % 5 if worker == 'repeats' else index}",
            members,
            nets_reported,
            registered_at,
        )

    workers = [*anomalies.SIGNALS, *(f"honest {index}" for index in range(60))]
    visits = [
        make_visit(worker, index) for worker in workers for index in range(80)
    ] + [("newcomer", "H1", 9, 9, NOON)]
    registrations = make_table(
        spark,
        "registrations",
        "created_by household_id members nets_reported registered_at",
        *visits,
    )
    ranked = collect_sorted(
        anomalies.score_workers(registrations),
        "place created_by main_signal needs_review",
    )
    assert {row[1:] for row in ranked[:5]} == {
        (signal, signal, True) for signal in anomalies.SIGNALS
    }
    assert not any(
        flagged for _, worker, _, flagged in ranked if worker.startswith("honest")
    )


@pytest.mark.parametrize(
    ("size", "day"),
    [("sf0.1", 18), ("sf0.1", 25), ("sf0.1", 31), ("sf0.01", 21), ("sf0.01", 29)],
)
def test_mid_campaign_forecast_beats_running_total_baseline(spark, size, day):
    registrations, units = read_tables(
        spark, data_dir(size), "registrations", "org_units"
    )
    forecasts = forecast.forecast_demand(
        registrations, units, as_of=datetime(2025, 3, day, tzinfo=timezone.utc)
    )
    results = forecasts.join(plan_facilities(registrations), "facility").toPandas()
    final_nets = results["nets"]
    ordered_estimates = results[
        ["nets_so_far", "low_nets", "forecast_nets", "high_nets"]
    ]
    assert (ordered_estimates.diff(axis=1).fillna(0) >= 0).all(axis=None)
    assert (results["forecast_nets"] - final_nets).abs().sum() < 0.75 * (
        final_nets - results["nets_so_far"]
    ).sum()
    assert final_nets.between(results["low_nets"], results["high_nets"]).mean() >= 0.8


def test_forecast_query_intervals_have_positive_width_and_cover_final_demand(
    query_rows,
):
    results = pd.DataFrame(query_rows("facility_demand_forecast", "campaign"))
    final_nets = results["registered_nets"]
    assert 0.4 < results["nets_so_far"].sum() / final_nets.sum() < 0.6
    assert (results["high_nets"] > results["low_nets"]).mean() > 0.9
    assert final_nets.between(results["low_nets"], results["high_nets"]).mean() >= 0.8


def test_matcher_considers_all_tied_candidates(spark, output):
    areas = [
        (f"a{number}", f"Area {number}", 5, {"id": "d", "name": "Alpha"})
        for number in (10, 11, 12, 13, 1)
    ]
    units = make_table(
        spark,
        "org_units",
        "unit_id unit_name unit_level parent",
        ("d", "Lake-DHO", 3, None),
        *areas,
    )
    roster = make_table(
        spark,
        "roster_fuzzy",
        "district org_unit_name",
        ("Lake", "Area 1"),
        ("Lake", "Aria 13"),
    )
    assert collect_sorted(
        unit_matcher.run_unit_matcher(spark, roster, units, output.root), "unit_id"
    ) == [("a1",), ("a13",)]


def test_matcher_predictions_are_independent_of_district_size_limits(
    spark, query_rows, datasets, output, monkeypatch
):
    for limit in ("INDEXED_CHOICES", "TILE_CHOICES"):
        monkeypatch.setattr(name_matching, limit, 16)
    tables = read_tables(spark, datasets["campaign"], "roster_fuzzy", "org_units")
    expected = sorted(
        tuple(row.values()) for row in query_rows("learned_unit_matcher", "campaign")
    )
    assert (
        collect_sorted(unit_matcher.run_unit_matcher(spark, *tables, output.root))
        == expected
    )


def test_class_probabilities_match_naive_bayes_over_full_vocabulary(spark):
    schema = "row_order bigint, known_class string, tokens array<string>"
    train_df = spark.createDataFrame(
        [(1, "A", ["x", "y"]), (2, "A", ["x"]), (3, "B", ["z"])], schema
    )
    test_df = spark.createDataFrame(
        [(4, None, ["z", "new"]), (5, None, ["new"])], schema
    )
    score_a = 2 * 0.3 / (3 + 0.9)
    score_b = 1 * 1.3 / (1 + 0.9)
    predictions = concept_class.predict_classes(
        test_df, concept_class.fit_classifier(train_df)
    )
    assert collect_sorted(predictions, "predicted_class confidence") == [
        ("A", 0.666667),
        ("B", round(score_b / (score_a + score_b), 6)),
    ]
