"""Tests for sketch-based estimates and similarity search against exact brute-force results."""

import math
import re
from random import Random

import pytest

from fleetgauge.functions.times import DAY
from fleetgauge.operators import alert_names
from fleetgauge.queries import alerts, capacity, samples
from fleetgauge.queries.layers_sql import NUMERIC_ITEMS, NUMERIC_SAMPLES, PROBLEMS
from tests.builders import (
    NOW,
    make_item,
    make_problem,
    sample,
    make_bronze_trend,
    write_export,
)
from tests.comparison import collect_dicts, run_sql


@pytest.fixture(scope="module")
def crowded_export(spark, tmp_path_factory):
    """Build an export with high enough cardinality that every sketch has to approximate."""
    rng = Random(11)
    names = (
        [f"rare {n}" for n in range(30_000)]
        + ["loud"] * 15_000
        + ["just over"] * 462
        + ["just under"] * 365
    )
    rng.shuffle(names)
    return write_export(
        spark,
        tmp_path_factory.mktemp("crowded"),
        api_items=[make_item(itemid, hostid=itemid // 3) for itemid in range(30_000)],
        api_history=[
            sample(1, NOW - n, rng.lognormvariate(0, 2)) for n in range(120_000)
        ],
        bronze_trends=[
            make_bronze_trend(rng.randrange(40_000), rng.randrange(9) * DAY, 1.0)
            for _ in range(80_000)
        ],
        api_problems=[
            make_problem(eventid, name) for eventid, name in enumerate(names)
        ],
    )


@pytest.fixture(
    params=["sample_export", "awkward_export", "crowded_export", "empty_export"]
)
def folder(request):
    return request.getfixturevalue(request.param).folder


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    numeric_join_sql = f"({NUMERIC_SAMPLES}) JOIN ({NUMERIC_ITEMS}) USING (itemid)"
    exact_sql = (
        f"SELECT itemid, list_sort(list(value)) AS v FROM {numeric_join_sql} GROUP BY 1"
    )
    values_by_item = {
        row["itemid"]: row["v"] for row in run_sql(folder, exact_sql).to_pylist()
    }
    estimates = collect_dicts(samples.approx_sample_percentiles(spark, folder))
    assert sorted(row["itemid"] for row in estimates) == sorted(values_by_item)
    for row in estimates:
        values = values_by_item[row["itemid"]]
        assert (row["samples"], row["value_min"], row["value_max"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert (
                values[max(min_rank, 1) - 1]
                <= row[name]
                <= values[min(max_rank, len(values)) - 1]
            )


def test_coverage_is_within_five_percent(spark, folder):
    exact_sql = """
    WITH seen AS (
        SELECT make_timestamp(clock * 1000000)::date::timestamp AS day, itemid, hosts[1].hostid AS hostid
        FROM bronze_trends LEFT JOIN api_items USING (itemid)
    )
    SELECT d.day, count(*) FILTER (seen.day = d.day) AS rows_loaded,
           count(DISTINCT itemid) FILTER (seen.day = d.day) AS items_day,
           count(DISTINCT hostid) FILTER (seen.day = d.day) AS hosts_day,
           count(DISTINCT itemid) AS items_week, count(DISTINCT hostid) AS hosts_week
    FROM (SELECT DISTINCT day FROM seen) AS d JOIN seen ON seen.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
    GROUP BY d.day ORDER BY d.day
    """
    estimates = collect_dicts(
        capacity.approx_reporting_coverage(spark, folder).orderBy("day")
    )
    for estimate, expected in zip(
        estimates, run_sql(folder, exact_sql).to_pylist(), strict=True
    ):
        assert (estimate.pop("day"), estimate["rows_loaded"]) == (
            expected.pop("day"),
            expected["rows_loaded"],
        )
        assert estimate == pytest.approx(expected, rel=0.05, abs=2)


def test_noisy_alerts_include_all_heavy_hitters_and_exclude_infrequent_keys(
    spark, folder
):
    exact_rows = run_sql(
        folder, f"SELECT group_key, count(*) AS n FROM ({PROBLEMS}) GROUP BY 1"
    ).to_pylist()
    counts = {row["group_key"]: row["n"] for row in exact_rows}
    total = sum(counts.values())
    reported = collect_dicts(alerts.approx_noisy_alerts(spark, folder))
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
        row["group_key"] for row in reported
    }
    for row in reported:
        assert counts[row["group_key"]] >= 0.008 * total
        assert (
            abs(row["estimated_problems"] - counts[row["group_key"]]) <= 0.002 * total
        )
        assert row["total_problems"] == total


def assert_best_matches(spark, folder: str) -> None:
    counts_sql = f"""
    SELECT group_key, count(*) FILTER (r_clock = 0 AND code >= 2) AS open, count(*) FILTER (r_clock != 0) AS resolved
    FROM ({PROBLEMS}) GROUP BY 1
    """
    counts_by_key = {
        row["group_key"]: row for row in run_sql(folder, counts_sql).to_pylist()
    }
    tokens = {
        key: {token.lower() for token in re.findall("[A-Za-z0-9]+", key)}
        for key in counts_by_key
    }

    def jaccard_similarity(key, other_key):
        return len(tokens[key] & tokens[other_key]) / max(
            len(tokens[key] | tokens[other_key]), 1
        )

    matches = collect_dicts(alerts.similar_past_incidents(spark, folder))
    assert sorted(row["group_key"] for row in matches) == sorted(
        key for key in counts_by_key if counts_by_key[key]["open"]
    )
    for key, matched_key, score, resolved_count in (row.values() for row in matches):
        best_score = max(
            (
                jaccard_similarity(key, k)
                for k in counts_by_key
                if k != key and counts_by_key[k]["resolved"]
            ),
            default=0,
        )
        if best_score < 0.5:
            assert (matched_key, score, resolved_count) == (None, None, None)
        else:
            assert matched_key != key
            assert (score, jaccard_similarity(key, matched_key), resolved_count) == (
                best_score,
                best_score,
                counts_by_key[matched_key]["resolved"],
            )


def test_similarity_search_finds_most_similar_resolved_alert(spark, any_export):
    assert_best_matches(spark, any_export.folder)


def test_similarity_search_is_exact_for_random_names(spark, export_of, as_if_large):
    rng = Random(2)
    vocabulary = [f"w{n}" for n in range(25)]
    names = [
        " ".join(rng.choices(vocabulary, range(25, 0, -1), k=rng.randrange(12)))
        for _ in range(500)
    ]
    problems = [
        make_problem(eventid, name, r_clock=rng.choice([0, NOW]))
        for eventid, name in enumerate(names * 2)
    ]
    assert_best_matches(spark, export_of(api_problems=problems).folder)


def test_similarity_search_prunes_candidate_pairs_with_small_vocabulary(
    spark, export_of, monkeypatch
):
    rng = Random(3)
    vocabulary = [f"w{n}" for n in range(60)]
    pair_counts = []
    problems = [
        make_problem(n, " ".join(rng.sample(vocabulary, 8)), r_clock=NOW * (n % 2))
        for n in range(2_000)
    ]
    original_scorer = alert_names._scored
    monkeypatch.setattr(
        alert_names,
        "_scored",
        lambda pairs_df: pair_counts.append(pairs_df.count())
        or original_scorer(pairs_df),
    )
    assert_best_matches(spark, export_of(api_problems=problems).folder)
    assert sum(pair_counts) < 1_000 * 1_000 / 40
