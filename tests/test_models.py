"""Tests for the ML models, evaluated on holdout data or against reference computations."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from fleetgauge.functions.times import DAY, HOUR
from fleetgauge.models.host_anomalies import MIN_HOURS, MIN_STDDEVS, SHRINKAGE, SIGNALS
from fleetgauge.queries import models
from fleetgauge.queries.defaults import HOLDOUT_START, RECORDS_SINCE
from fleetgauge.queries.layers_sql import DAILY_LEVELS, METRIC_HOURS
from tests.builders import NOW, make_item, make_problem, make_bronze_trend, volume
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

ALL_MODELS = [
    models.capacity_forecast_model,
    models.host_usage_clusters,
    models.transient_alert_model,
    models.host_anomaly_model,
    models.alert_template_mining,
    models.alert_template_summary,
]


@pytest.mark.parametrize("query", ALL_MODELS)
def test_empty_input_returns_no_rows(spark, empty_export, query):
    assert query(spark, empty_export.folder).isEmpty()


def test_forecast_beats_naive_baseline_and_interval_is_calibrated(
    spark, large_sample_export
):
    scored_pdf = (
        models.capacity_forecast_model(spark, large_sample_export.folder)
        .toPandas()
        .dropna()
    )
    assert len(scored_pdf) >= 500
    assert (scored_pdf.predicted - scored_pdf.actual).abs().mean() <= 0.7 * (
        scored_pdf.baseline - scored_pdf.actual
    ).abs().mean()
    assert (
        0.80
        <= scored_pdf.actual.between(
            scored_pdf.lower_bound, scored_pdf.upper_bound
        ).mean()
        <= 0.97
    )


def test_volumes_with_five_days_of_history_get_seven_day_forecast_with_ordered_bounds(
    spark, any_export
):
    expected_sql = f"""
    SELECT host, hostid, filesystem, day, baseline, level AS actual
    FROM (
        SELECT host, hostid, filesystem, arg_max(level, l.day) AS baseline,
               unnest(generate_series(TIMESTAMP '2025-03-24', TIMESTAMP '2025-03-30', INTERVAL 1 DAY)) AS day
        FROM ({DAILY_LEVELS}) AS l WHERE l.day < '2025-03-24' GROUP BY 1, 2, 3 HAVING count(*) >= 5
    ) LEFT JOIN ({DAILY_LEVELS}) USING (host, hostid, filesystem, day)
    """
    forecasts_df = models.capacity_forecast_model(spark, any_export.folder)
    assert_matches_sql(
        forecasts_df.drop("predicted", "lower_bound", "upper_bound"),
        any_export.folder,
        expected_sql,
    )
    for lower, predicted, upper in collect_sorted_tuples(
        forecasts_df, "lower_bound", "predicted", "upper_bound"
    ):
        assert 0 <= lower <= predicted <= upper <= 100


def test_forecast_ignores_holdout_data_and_is_robust_to_outlier_volume(
    spark, export_of
):
    def run_forecast(holdout_level: float, outlier: float) -> list[dict]:
        rng = Random(1)
        trends = [
            make_bronze_trend(
                itemid,
                clock,
                holdout_level if day >= 23 else 20 + day * itemid / 20 + rng.random(),
            )
            for itemid in range(1, 30)
            for day, clock in enumerate(range(RECORDS_SINCE, NOW, DAY))
        ]
        trends += [
            make_bronze_trend(
                0, RECORDS_SINCE + day * DAY, outlier if day == 12 else 50.0
            )
            for day in range(23)
        ]
        export = export_of(
            api_items=[volume(itemid, hostid=itemid) for itemid in range(30)],
            bronze_trends=trends,
        )
        inliers_df = models.capacity_forecast_model(spark, export.folder).where(
            "hostid > 0"
        )
        return collect_dicts(inliers_df.drop("actual").orderBy("hostid", "day"))

    expected = run_forecast(holdout_level=1.0, outlier=50.0)
    assert_same_rows(run_forecast(holdout_level=99.0, outlier=50.0), expected)
    predictions_with_outlier = [
        row["predicted"] for row in run_forecast(holdout_level=1.0, outlier=9e11)
    ]
    assert predictions_with_outlier == pytest.approx(
        [row["predicted"] for row in expected], abs=0.2
    )


def test_clusters_are_compact_and_hosts_are_assigned_to_nearest_centroid(
    spark, large_sample_export
):
    profiles_sql = f"""
    SELECT hostid, list(pct ORDER BY hour) AS profile
    FROM (
        SELECT hostid, hour(hour_ts) AS hour, avg(value_avg) AS pct FROM ({METRIC_HOURS})
        WHERE metric_family = 'system.cpu.util' AND value_avg IS NOT NULL AND hostid != 0 GROUP BY ALL
    ) GROUP BY hostid HAVING count(*) = 24 ORDER BY hostid
    """
    expected = run_sql(large_sample_export.folder, profiles_sql).to_pydict()
    points = np.array(expected["profile"])
    clusters_pdf = (
        models.host_usage_clusters(spark, large_sample_export.folder)
        .orderBy("hostid")
        .toPandas()
    )
    assert (clusters_pdf.hostid.tolist(), set(clusters_pdf.cluster_id)) == (
        expected["hostid"],
        {0, 1, 2, 3},
    )

    centroids = np.array(
        [
            points[clusters_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert clusters_pdf.mean_pct.tolist() == pytest.approx(points.mean(axis=1))
    assert clusters_pdf.distance.tolist() == pytest.approx(
        distances[range(len(points)), clusters_pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.98
    assert (clusters_pdf.distance**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_cluster_and_incomplete_profiles_are_excluded(
    spark, export_of
):
    cpu_by_host = {1: 5.0, 2: 5.0, 3: 90.0, 4: 50.0}
    trends = [
        make_bronze_trend(n, hour * HOUR, cpu_by_host[n])
        for n in cpu_by_host
        for hour in range(24)
    ]
    trends[-1]["value_avg"] = None
    export = export_of(
        api_items=[make_item(n, hostid=n) for n in cpu_by_host], bronze_trends=trends
    )
    cluster_by_host = dict(
        collect_sorted_tuples(
            models.host_usage_clusters(spark, export.folder), "hostid", "cluster_id"
        )
    )
    assert (
        set(cluster_by_host),
        cluster_by_host[1] == cluster_by_host[2] != cluster_by_host[3],
    ) == ({1, 2, 3}, True)


def test_transient_alert_model_meets_auc_and_brier_score_thresholds(
    spark, large_sample_export
):
    scored_pdf = models.transient_alert_model(
        spark, large_sample_export.folder
    ).toPandas()
    labels = scored_pdf.is_transient.astype(float)
    num_positives = scored_pdf.is_transient.sum()
    mean_rank = scored_pdf.probability.rank()[scored_pdf.is_transient].mean()
    assert (mean_rank - (num_positives + 1) / 2) / (
        len(scored_pdf) - num_positives
    ) >= 0.75
    assert ((scored_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_every_holdout_alert_gets_a_probability(spark, awkward_export):
    scored_df = models.transient_alert_model(spark, awkward_export.folder)
    labels_sql = f"""
    SELECT eventid, r_clock != 0 AND r_clock - clock <= 900 AS is_transient FROM api_problems
    WHERE clock BETWEEN {HOLDOUT_START} AND {NOW} - 900
    """
    assert_matches_sql(scored_df.drop("probability"), awkward_export.folder, labels_sql)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_tuples(scored_df, "probability")
    )


def test_labels_unknown_at_cutoff_do_not_leak_into_training(spark, export_of):
    unlabelled = [
        make_problem(n, clock=HOLDOUT_START - 900, r_clock=HOLDOUT_START)
        for n in range(20)
    ]
    holdout = [
        make_problem(50, clock=HOLDOUT_START),
        make_problem(51, clock=HOLDOUT_START, r_clock=HOLDOUT_START + 1),
    ]
    scored_df = models.transient_alert_model(
        spark, export_of(api_problems=unlabelled + holdout).folder
    )
    assert [
        probability
        for (probability,) in collect_sorted_tuples(scored_df, "probability")
    ] == pytest.approx([0.5, 0.5])


def test_detects_multivariate_anomaly_with_individually_normal_values(spark, export_of):
    rng, anomalous_hour, trends = Random(6), 100, []
    for hour in range(400):
        cpu = 75 if hour == anomalous_hour else rng.uniform(10, 90)
        memory = 25 if hour == anomalous_hour else cpu + rng.gauss(0, 2)
        trends += [
            make_bronze_trend(1, hour * HOUR, cpu),
            make_bronze_trend(2, hour * HOUR, memory),
        ]
    export = export_of(
        api_items=[make_item(1), make_item(2, "vm.memory.util")], bronze_trends=trends
    )
    anomalies_df = models.host_anomaly_model(spark, export.folder).where("is_anomaly")
    assert collect_sorted_tuples(anomalies_df, "cpu_pct", "memory_pct", "signals") == [
        (75, 25, 2)
    ]


def test_anomaly_scores_match_reference_mahalanobis_computation(spark, any_export):
    scores_pdf = models.host_anomaly_model(spark, any_export.folder).toPandas()
    assert len(scores_pdf) and not scores_pdf.duplicated(["hostid", "hour_ts"]).any()
    fleet_signals = scores_pdf[list(SIGNALS)].astype(float)
    assert (scores_pdf.anomaly_score.notna() == fleet_signals.notna().any(axis=1)).all()
    for _, host_pdf in scores_pdf.groupby("hostid"):
        signals = host_pdf[list(SIGNALS)].astype(float).dropna(axis=1, how="all")
        lacks_history = signals.count() < MIN_HOURS
        means = signals.mean().mask(lacks_history, fleet_signals.mean())
        stddevs = signals.std(ddof=0).mask(lacks_history, fleet_signals.std(ddof=0))
        stddevs = np.maximum(stddevs, pd.Series(MIN_STDDEVS)[signals.columns])
        z_scores = ((signals - means) / stddevs).to_numpy()
        counts = signals.count().to_numpy()
        imputed = np.nan_to_num(z_scores)
        correlations = (
            SHRINKAGE * imputed.T @ imputed / np.sqrt(np.outer(counts, counts))
        )
        np.fill_diagonal(correlations, 1)
        for z, score in zip(z_scores, host_pdf.anomaly_score):
            observed = ~np.isnan(z)
            if observed.any():
                squared_distance = z[observed] @ np.linalg.solve(
                    correlations[observed][:, observed], z[observed]
                )
                variance = 2 / 9 / observed.sum()
                assert score == pytest.approx(
                    (np.cbrt(squared_distance / observed.sum()) - 1 + variance)
                    / variance**0.5,
                    abs=1e-6,
                )
            else:
                assert np.isnan(score)


def test_templates_merge_variants_missed_by_masking_and_keep_distinct_alerts_separate(
    spark, export_of
):
    mounts = ["/", "C:", "D:", "/var"]
    names_by_template = {
        "Rack <*>: over 90% load": [
            f"Rack {n}: over 90% load" for n in (1, 12, 130, "spare")
        ],
        "Worker job_<*> crashed": [
            f"Worker job_{instance} crashed"
            for instance in ("4a2ba6", "a91c0", "deabd")
        ],
        "Volume <*> has little room <*>": [
            f"Volume {mount} has little room {n}" for n, mount in enumerate(mounts)
        ],
        "Backup job has started": ["Backup job has started"],
        "Backup job has failed": ["Backup job has failed"],
        "E404": ["E404"],
        "E500": ["E500"],
        "": ["", " "],
    }
    expected = [
        (name, template)
        for template, names in names_by_template.items()
        for name in names
    ]
    export = export_of(
        api_problems=[
            make_problem(eventid, name) for eventid, (name, _) in enumerate(expected)
        ]
    )
    templates_df = models.alert_template_mining(spark, export.folder)
    assert collect_sorted_tuples(templates_df, "name", "template") == sorted(expected)
    assert collect_sorted_tuples(
        templates_df.where("name LIKE 'Volume C:%'"), "parameters"
    ) == [(["C:", "1"],)]
    group_key_counts = dict(
        collect_sorted_tuples(
            models.alert_template_summary(spark, export.folder),
            "template",
            "group_keys",
        )
    )
    assert (
        group_key_counts["Rack <*>: over 90% load"],
        group_key_counts["Worker job_<*> crashed"],
    ) == (4, 1)


def test_template_and_parameters_reconstruct_every_alert_name(spark, any_export):
    rows = collect_dicts(models.alert_template_mining(spark, any_export.folder))
    assert len(rows) == any_export.problems().count()
    for row in rows:
        parameters = iter(row["parameters"])
        assert [
            next(parameters) if "<*>" in token else token
            for token in row["template"].split()
        ] == row["name"].split()
    assert (
        len({row["template"] for row in rows})
        < len({row["group_key"] for row in rows}) / 3
    )
