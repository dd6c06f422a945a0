"""Check ML jobs' exact outputs against SQL and their predictions against held-out labels."""

from __future__ import annotations

import functools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import DecisionTreeClassifier

from assetlife import DRIVE, VEHICLE
from assetlife.learning.recipes import FeatureRecipe
from assetlife.learning.training import predict
from assetlife.plans import drive_models, modelling, sql, streams
from assetlife.sources.reports import read_reports
from assetlife.sources.stored import ModelStore
from assetlife.sources.tables import FleetTables
from tests.helpers import assert_same_rows, collect_rows, run_sql

SQL_STATEMENTS = sql.get_statements()


def query_job_sql(
    data_dir: str, job: str, columns: str, clauses: str = ""
) -> list[tuple]:
    """Select ``columns`` from a job's reference SQL query, with optional trailing ``clauses``."""
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({SQL_STATEMENTS[job]}) {clauses}"
    )[1]


def accuracy_gain_over_baseline(rows) -> float:
    correct = sum(row.label == row.prediction for row in rows)
    return (correct - max(Counter(row.label for row in rows).values())) / len(rows)


def read_csv_data_lines(csv_dir) -> list[str]:
    files = [path.read_text().splitlines() for path in csv_dir.rglob("*.csv")]
    assert files and all(lines[0] == "id,label" for lines in files)
    return sorted(line for lines in files for line in lines[1:])


def test_saved_model_scores_fleet_without_training_data(spark, small_tables, tmp_path):
    model_dir = str(tmp_path / "trained")
    holdout_dir = tmp_path / "held_out"
    submission = modelling.score_fleet(spark, small_tables, output=model_dir)
    assert_same_rows(
        submission.select("id"),
        query_job_sql(small_tables, "vehicle_baseline_submission", "id"),
    )

    tables = FleetTables(spark, small_tables, VEHICLE)
    tables.readouts("validation").write.parquet(
        str(holdout_dir / "vehicle_readouts.parquet")
    )
    tables.raw("specs").write.parquet(str(holdout_dir / "vehicle_specs.parquet"))
    scored = modelling.score_fleet(
        spark, str(holdout_dir), split="validation", trained=model_dir
    )
    pairs = scored.withColumnRenamed("label", "prediction").join(
        tables.case_labels(), "id"
    )
    assert accuracy_gain_over_baseline(pairs.collect()) > 0.1


def test_scoring_features_match_training_features(spark, small_tables, tmp_path):
    recipe = FeatureRecipe(sensors=["sensor_837_0"], window=7, forward_fill=True)
    model_dir = str(tmp_path)
    fitted = modelling.train_and_predict(
        spark, small_tables, VEHICLE, recipe=recipe, output=model_dir
    )
    validation_df = fitted.scored.where("split = 'validation'")
    readouts = FleetTables(spark, small_tables, VEHICLE).readouts("validation")
    features_df = ModelStore(spark, model_dir).load().stages[0].transform(readouts)
    features_df = features_df.join(validation_df.select("seq"), "seq")
    assert (
        "sensor_837_0_diff" in features_df.columns
        and "sensor_171_0_diff" not in features_df.columns
    )
    assert_same_rows(features_df, validation_df.select(features_df.columns).collect())

    scored = modelling.score_fleet(
        spark, small_tables, split="validation", trained=model_dir
    )
    assert set(collect_rows(validation_df, "vehicle_id", "prediction")) <= set(
        collect_rows(scored)
    )


def test_drive_submission_has_case_ids_and_all_three_classes(spark, small_tables):
    submission = modelling.score_fleet(spark, small_tables, fleet="drive")
    labels = FleetTables(spark, small_tables, DRIVE).case_labels()
    pairs = (
        submission.withColumnRenamed("label", "prediction").join(labels, "id").collect()
    )
    cases = query_job_sql(
        small_tables, "drive_evaluation_set", "id", "WHERE split = 'test'"
    )
    assert_same_rows([row[:1] for row in pairs], cases)
    assert {row.prediction for row in pairs} == {
        0,
        1,
        2,
    } and accuracy_gain_over_baseline(pairs) > 0.1


def test_feature_ablation(spark, small_tables):
    result = modelling.vehicle_feature_ablation(spark, small_tables)
    readouts = pd.read_parquet(f"{small_tables}/vehicle_readouts.parquet")
    readouts = readouts.replace([np.inf, -np.inf], np.nan).sort_values(
        ["time_step", "seq"]
    )
    readouts = readouts.set_index("seq")
    wear = readouts.sensor_837_0
    group_keys = [readouts.split, readouts.vehicle_id]
    filled = (
        wear.groupby(group_keys).ffill().fillna(wear[readouts.split == "train"].mean())
    )
    means = {
        "plain": wear * np.nan,
        "trends": wear.groupby(group_keys).transform(
            lambda values: values.tail(5).mean()
        ),
        "filled": filled.groupby(group_keys).transform(
            lambda values: values.tail(7).mean()
        ),
    }
    groups = result.toArrow().to_pandas().groupby(["recipe", "split"])
    assert len(groups) == 6
    for (recipe, split), pdf in groups:
        job = "vehicle_training_set" if split == "train" else "vehicle_validation_set"
        expected = query_job_sql(small_tables, job, "vehicle_id, label")
        assert_same_rows(zip(pdf.vehicle_id, pdf.label), expected)
        np.testing.assert_allclose(
            pdf.sensor_837_0_rolling_mean, means[recipe][pdf.seq]
        )
        assert np.array_equal(
            pdf.cost, np.array(VEHICLE.costs)[pdf.label, pdf.prediction]
        )
        assert accuracy_gain_over_baseline(list(pdf.itertuples())) > 0.05


def test_non_writable_estimator_predicts_but_raises_on_save(
    spark, tiny_tables, tmp_path
):
    class ConstantClassifier(Estimator, Transformer):
        def _fit(self, dataset):
            return self

        def _transform(self, dataset):
            return dataset.selectExpr("*", "2D AS prediction")

    fit = functools.partial(
        modelling.plugin_classifier_fit, classifier=ConstantClassifier()
    )
    assert set(collect_rows(fit(spark, tiny_tables), "prediction")) == {(2,)}
    with pytest.raises(ValueError, match="cannot be saved"):
        fit(spark, tiny_tables, output=str(tmp_path))


def test_train_and_predict_rejects_unknown_fleet(spark, tiny_tables):
    with pytest.raises(ValueError, match="unknown fleet"):
        modelling.train_and_predict(spark, tiny_tables, "turbine")


@pytest.mark.parametrize(
    "job",
    [drive_models.drive_horizon_train_and_evaluate, drive_models.drive_boosted_trees],
)
def test_drive_models_on_held_out_drives(spark, small_tables, tmp_path, job):
    rows = job(spark, small_tables, output=str(tmp_path)).collect()
    cases = query_job_sql(
        small_tables, "drive_evaluation_set", "split, id, serial_number, label"
    )
    assert_same_rows([row[:4] for row in rows], cases)
    assert accuracy_gain_over_baseline(rows) > 0.1
    assert all(row.cost == DRIVE.costs[row.label][row.prediction] for row in rows)

    reports = read_reports(spark, str(tmp_path))
    assert set(reports) == {"fit", "class_counts", "scores", "classes", "confusion"}
    assert reports["fit"].first().dropped_columns == ["smart_2_raw", "smart_22_raw"]
    for split, cost in collect_rows(reports["scores"], "split", "total_cost"):
        assert cost == sum(row.cost for row in rows if row.split == split)


def test_random_search(spark, small_tables):
    rows = drive_models.drive_random_search(spark, small_tables).collect()
    aggregates = "count(*), sum([0, 4, 15][label + 1])"
    [expected] = query_job_sql(small_tables, "drive_horizon_training_set", aggregates)
    assert [row.trial for row in rows] == [1, 2, 3, 4] and len(
        {row[1:4] for row in rows}
    ) == 4
    assert all((row.samples, row.baseline_cost) == expected for row in rows)
    best = min(rows, key=lambda row: row.total_cost)
    assert [row for row in rows if row.best] == [best]
    assert best.total_cost <= best.baseline_cost / 2


def test_model_selection(spark, small_tables, tmp_path):
    job = functools.partial(
        drive_models.drive_model_selection, trees=10, boosting_steps=2
    )
    result = job(spark, small_tables, output=str(tmp_path))
    samples = query_job_sql(
        small_tables, "drive_horizon_training_set", "seq, serial_number, label"
    )
    assert_same_rows(result.select("seq", "serial_number", "label"), samples * 3)

    pdf = result.toArrow().to_pandas()
    cost_matrix = np.array(DRIVE.costs)
    fold_sizes = pdf.groupby("fold").serial_number.nunique()
    assert (
        fold_sizes.sum() == pdf.serial_number.nunique()
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    assert np.array_equal(pdf.cost, cost_matrix[pdf.label, pdf.prediction])
    costs = pdf.groupby("candidate").cost.sum()
    assert list(costs.index) == ["boosted_3", "boosted_6", "forest"]
    assert np.array_equal(pdf.best, pdf.candidate == costs.idxmin())
    assert costs.max() < cost_matrix[pdf.label].sum(axis=0).min() / 3

    submission = dict(
        map(int, line.split(","))
        for line in read_csv_data_lines(tmp_path / "submission")
    )
    cases = query_job_sql(
        small_tables, "drive_evaluation_set", "id, label", "WHERE split = 'test'"
    )
    reported_costs = dict(
        collect_rows(
            read_reports(spark, str(tmp_path))["scores"], "split", "total_cost"
        )
    )
    assert reported_costs["test"] == sum(
        cost_matrix[label, submission[case_id]] for case_id, label in cases
    )


def test_model_selection_breaks_ties_by_candidate_name(spark, awkward_tables):
    tied_candidates = {
        name: DecisionTreeClassifier(maxDepth=1, seed=0) for name in "ba"
    }
    result = drive_models.drive_model_selection(
        spark, awkward_tables, classifiers=tied_candidates, folds=2
    )
    assert set(collect_rows(result, "candidate", "best")) == {("a", True), ("b", False)}


def test_alarms_precede_failures_with_few_false_positives(
    spark, small_tables, tmp_path
):
    result = drive_models.drive_alarm_lead_times(
        spark, small_tables, output=str(tmp_path)
    )
    _, expected = run_sql(
        small_tables,
        "SELECT serial_number, failed, count(*) FILTER (failed IS NULL OR date <= failed) FROM ("
        "SELECT *, max(date) FILTER (failure = 1) OVER (PARTITION BY serial_number) AS failed "
        "FROM drive_readouts WHERE split = 'train' AND serial_number IS NOT NULL "
        "AND date IS NOT NULL) GROUP BY ALL",
    )
    assert_same_rows(result.select("serial_number", "failure_date", "scored"), expected)

    drives = result.toArrow().to_pandas()
    failed = drives[drives.failure_date.notna()]
    survivors = drives[drives.failure_date.isna()]
    assert np.ptp(drives.fold.value_counts()) <= 1
    assert (
        failed.lead_days.between(1, 30).mean() > 0.7
        and (survivors.alarms == 0).mean() > 0.7
    )
    true_positives = (failed.lead_days >= 1).sum()
    false_positives = (survivors.alarms > 0).sum()
    counts = (
        true_positives,
        len(failed) - true_positives,
        false_positives,
        len(survivors) - false_positives,
    )
    assert collect_rows(read_reports(spark, str(tmp_path))["alarms"]) == [counts]


def test_no_alarms_when_training_data_has_no_failures(spark, tiny_tables, tmp_path):
    healthy = FleetTables(spark, tiny_tables, DRIVE).readouts().where("failure = 0")
    healthy.write.parquet(str(tmp_path / "drive_readouts.parquet"))
    result = drive_models.drive_alarm_lead_times(spark, str(tmp_path))
    assert set(collect_rows(result, "alarms", "first_alarm", "lead_days")) == {
        (0, None, None)
    }


def test_backtest_trains_only_on_data_before_cutoff(spark, small_tables):
    rows = drive_models.drive_rolling_backtest(spark, small_tables).collect()
    columns = "date_trunc('month', date)::DATE, count(*), sum([0, 4, 15][label + 1])"
    monthly_stats = query_job_sql(
        small_tables, "drive_horizon_training_set", columns, "GROUP BY ALL"
    )
    expected = []
    for cutoff, *test_stats in monthly_stats:
        _, [(train_count,)] = run_sql(
            small_tables,
            "SELECT count(*) FROM (SELECT 1 FROM drive_readouts "
            f"WHERE split = 'train' AND serial_number IS NOT NULL AND date < '{cutoff}' "
            "QUALIFY max(date) FILTER (failure = 1) OVER (PARTITION BY serial_number) - date "
            "BETWEEN 0 AND 60)",
        )
        if train_count:
            expected.append((cutoff, train_count, *test_stats))
    assert_same_rows([(*row[:3], row.baseline_cost) for row in rows], expected)
    large_folds = [
        row for row in rows if min(row.train_samples, row.test_samples) > 200
    ]
    assert large_folds and all(
        row.total_cost < row.baseline_cost for row in large_folds
    )


def test_streaming_predictions_match_saved_model_in_batch(
    spark, small_tables, tmp_path
):
    output = str(tmp_path)
    streams.stream_drive_scoring(spark, small_tables, output=output)
    resumed = streams.stream_drive_scoring(spark, small_tables, output=output)
    assert len(ModelStore(spark, output).versions()) == 1

    readouts = FleetTables(spark, small_tables, DRIVE).readouts("validation", "test")
    batch = predict(ModelStore(spark, output).load(), readouts)
    assert_same_rows(resumed, batch.select(resumed.columns).collect())
    scores = read_reports(spark, output)["scores"].first()
    class_counts = Counter(query_job_sql(small_tables, "drive_evaluation_set", "label"))
    assert scores.scored == class_counts.total()
    assert scores.accuracy > max(class_counts.values()) / class_counts.total() + 0.1
