"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pinfold.learning.models import classify
from pinfold.learning.suggestions import suggest
from pinfold.operators.inventories import approx_hosts_per_package
from pinfold.plans import predictions
from pinfold.plans.builds import approx_build_durations
from pinfold.plans.fleet import approx_install_reach
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, frame, june_timestamp, records, run_reference_sql

MAY = datetime(2025, 5, 1, tzinfo=UTC)


def month(timestamp):
    return timestamp.astimezone(UTC).strftime("%Y-%m")


def area_under_roc(labels, scores):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def get_successful_builds(input_dir):
    steps = records(run_reference_sql(input_dir, "build_steps"))
    return [
        step
        for step in steps
        if not step["failed"] and step["files"] and step["duration_ms"] is not None
    ]


def test_approx_host_count_is_exact_at_low_cardinality(cluster_like, awkward_folder):
    distinct_installs = {
        (row["name"], period, row["host"])
        for row in records(run_reference_sql(awkward_folder, "dump_contents"))
        for period in (month(row["captured_at"]), "all")
    }
    expected = Counter((name, period) for name, period, _ in distinct_installs)
    assert to_multiset(
        approx_install_reach(cluster_like, awkward_folder)
    ) == to_multiset([(*key, n) for key, n in expected.items()])


def test_approx_host_count_is_accurate_at_high_cardinality_and_ignores_duplicates_and_order(
    spark,
):
    inventory_df = spark.range(0, 80_000, 1, 1).selectExpr(
        "string(id) AS host", "now() AS captured_at", "'ant 1-1' AS line"
    )
    estimates = to_multiset(approx_hosts_per_package(inventory_df), "approx_hosts")
    assert all(estimate == pytest.approx(80_000, rel=0.03) for (estimate,) in estimates)
    assert (
        to_multiset(
            approx_hosts_per_package(inventory_df.union(inventory_df).repartition(5)),
            "approx_hosts",
        )
        == estimates
    )


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_duration_quantiles_are_within_rank_error_bounds(request, cluster_like, tables):
    input_dir = request.getfixturevalue(tables)
    durations = defaultdict(list)
    for step in get_successful_builds(input_dir):
        if step["host"] is not None:
            durations[step["host"], month(step["started_at"])].append(
                step["duration_ms"]
            )
    result = records(approx_build_durations(cluster_like, input_dir))
    assert {(row["host"], row["period"]): row["n"] for row in result} == {
        key: len(values) for key, values in durations.items()
    }
    for row in result:
        sorted_durations = sorted(durations[row["host"], row["period"]])
        n = row["n"]
        for percentile in (50, 90, 99):
            min_rank = math.floor((percentile - 1) * n / 100)
            max_rank = math.ceil((percentile + 1) * n / 100)
            assert (
                row[f"p{percentile}_ms"]
                in sorted_durations[max(min_rank - 1, 0) : max_rank]
            )


def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, sample_folder):
    scored_pdf = predictions.predict_build_failure(spark, sample_folder).toPandas()
    assert len(scored_pdf) >= 300 and scored_pdf.p_fail.between(0, 1).all()
    assert area_under_roc(scored_pdf.failed, scored_pdf.p_fail) >= 0.62
    assert scored_pdf.p_fail.mean() == pytest.approx(scored_pdf.failed.mean(), abs=0.05)


def test_duration_model_outperforms_median_baseline(spark, sample_folder):
    scored_rows = records(predictions.predict_build_duration(spark, sample_folder))
    median = statistics.median(
        step["duration_ms"]
        for step in get_successful_builds(sample_folder)
        if step["started_at"] < MAY and step["duration_ms"]
    )
    abs_log_error = sum(
        abs(math.log(row["predicted_ms"] / row["duration_ms"])) for row in scored_rows
    )
    assert len(scored_rows) >= 200 and abs_log_error <= 0.7 * sum(
        abs(math.log(median / row["duration_ms"])) for row in scored_rows
    )


def test_decline_model_meets_auc_threshold(spark, sample_folder):
    scored_pdf = predictions.predict_update_decline(spark, sample_folder).toPandas()
    assert (
        len(scored_pdf) >= 120
        and area_under_roc(scored_pdf.declined, scored_pdf.p_decline) >= 0.75
    )


@pytest.mark.parametrize(
    ("job", "table", "time_place", "outcome_place", "altered"),
    [
        (
            predictions.predict_build_failure,
            "run_results",
            8,
            4,
            lambda exit_code: int(not exit_code),
        ),
        (
            predictions.predict_build_duration,
            "run_results",
            8,
            9,
            lambda duration_ms: duration_ms and duration_ms * 50,
        ),
        (
            predictions.predict_update_decline,
            "requests",
            7,
            5,
            lambda answer: None if answer is None else not answer,
        ),
    ],
    ids=["failure", "duration", "decline"],
)
def test_predictions_have_no_label_leakage(
    spark, inputs, job, table, time_place, outcome_place, altered
):
    tables = generate_edge_case_tables(seed=1)

    def compute_scores(transform_label):
        rows = [list(row) for row in tables[table]]
        for row in rows:
            if row[time_place] >= MAY:
                row[time_place], row[outcome_place] = june_timestamp(), transform_label(
                    row[outcome_place]
                )
        scored_pdf = job(spark, inputs(**{**tables, table: rows})).toPandas()
        return (
            scored_pdf.sort_values(list(scored_pdf.columns[:2]))
            .iloc[:, -1]
            .reset_index(drop=True)
        )

    baseline_scores = compute_scores(lambda label: label)
    assert (
        len(baseline_scores) > 10
        and baseline_scores.notna().all()
        and baseline_scores.nunique() > 1
    )
    pd.testing.assert_series_equal(baseline_scores, compute_scores(altered), rtol=1e-9)


@pytest.mark.parametrize("history", [[], [0], [0, 0], [0, 2], [2, 2]])
def test_failure_model_returns_valid_probability_with_minimal_training_data(
    spark, inputs, history
):
    steps = [
        (
            run_id,
            0,
            "build",
            "ant",
            exit_code,
            None,
            None,
            None,
            june_timestamp(-90 + run_id),
        )
        for run_id, exit_code in enumerate(history)
    ]
    input_dir = inputs(
        run_results=[
            *steps,
            (9, 0, "build", "unseen", 0, None, None, None, june_timestamp()),
        ]
    )
    (row,) = records(predictions.predict_build_failure(spark, input_dir))
    assert 0 < row["p_fail"] < 1


def test_clustering_isolates_signature_failures(spark, sample_folder, tmp_path):
    failures_pdf = predictions.cluster_build_failures(
        spark, sample_folder, str(tmp_path)
    ).toPandas()
    cluster_stats = failures_pdf.groupby("cluster_id").needs_key.agg(["size", "sum"])
    assert (
        len(cluster_stats) >= 5
        and set(cluster_stats.index) <= set(range(12))
        and cluster_stats["size"].max() <= 0.6 * len(failures_pdf)
    )
    assert (
        cluster_stats["sum"][2 * cluster_stats["sum"] > cluster_stats["size"]].sum()
        >= 0.9 * failures_pdf.needs_key.sum()
    )
    summaries = records(pq.read_table(tmp_path / "groups"))
    assert {
        row["cluster_id"]: row["size"] for row in summaries if row["typical_log"]
    } == cluster_stats["size"].to_dict()


def test_clustering_ignores_ansi_codes_line_endings_and_numbers(spark, inputs):
    # The logs are synthetic test data.
    base_logs = {
        "disk": "no space left on disk 1\nstopped",
        "net": "mirror 22 timed out\nstopped",
        "blank": "",
    }
    variants = [
        lambda log: log,
        lambda log: f"\x1b[1m{log}\x1b[0m".replace("\n", "\r\n").replace("2", "907"),
    ] * 2
    steps = [
        (run_id, pos, "build", name, 1, variant(log), None, None, june_timestamp())
        for run_id, (name, log) in enumerate(base_logs.items())
        for pos, variant in enumerate(variants)
    ]
    assignments = set(
        to_multiset(
            predictions.cluster_build_failures(spark, inputs(run_results=steps)),
            "name",
            "cluster_id",
        )
    )
    assert len(assignments) == len({cluster_id for _, cluster_id in assignments}) == 3


@pytest.mark.parametrize(
    ("tables", "min_hit_rate"), [("sample_folder", 0.65), ("awkward_folder", 0.0)]
)
def test_recommendations_exclude_installed_packages_and_meet_holdout_hit_rate(
    request, spark, tables, min_hit_rate
):
    input_dir = request.getfixturevalue(tables)
    approved = set(pq.read_table(f"{input_dir}/packages.parquet")["name"].to_pylist())
    installed_pdf = pd.DataFrame(
        records(run_reference_sql(input_dir, "ingest_installed"))
    ).query("name in @approved")
    recommendations_pdf = predictions.recommend_packages(spark, input_dir).toPandas()
    assert set(recommendations_pdf.host) == {
        host
        for host, host_pdf in installed_pdf.groupby("host")
        if host_pdf.is_explicit.sum() >= 5
    }
    for host, host_pdf in recommendations_pdf.groupby("host"):
        candidates = (
            approved - set(installed_pdf.name[installed_pdf.host == host])
        ) | set(host_pdf.hidden_name)
        assert set(host_pdf.name) <= candidates and host_pdf.name.is_unique
        assert sorted(host_pdf.place) == list(range(1, min(len(candidates), 10) + 1))
    assert (
        recommendations_pdf.name == recommendations_pdf.hidden_name
    ).sum() >= min_hit_rate * recommendations_pdf.host.nunique()


def test_clustering_does_not_merge_long_tail_causes_into_one_cluster(spark, inputs):
    def make_log(cause):
        # The logs are synthetic test data.
        token = "".join(chr(ord("a") + int(digit)) for digit in f"{cause:02d}")
        return f"starting the build\n{token}lib lacks {token}header near {token}file\nthe build was stopped"

    causes = [0, 1] * 100 + list(range(2, 42)) * 20
    steps = [
        (
            run_id,
            0,
            "build",
            f"c{cause}",
            1,
            make_log(cause),
            None,
            None,
            june_timestamp(),
        )
        for run_id, cause in enumerate(causes)
    ]
    failures_pdf = predictions.cluster_build_failures(
        spark, inputs(run_results=steps)
    ).toPandas()
    cluster_sizes = failures_pdf.cluster_id.value_counts()
    assert (
        len(cluster_sizes) >= 5
        and cluster_sizes.max() <= 0.6 * len(causes)
        and set(cluster_sizes.index) <= set(range(12))
    )
    assert (failures_pdf.groupby("name").cluster_id.nunique() == 1).all()


def test_clustering_keeps_dominant_cause_in_one_cluster(spark, inputs):
    def make_token(number):
        return "".join(chr(ord("a") + int(digit)) for digit in f"{number:03d}")

    # The logs are synthetic test data.
    causes = [0] * 550 + list(range(1, 16)) * 30
    logs = [
        f"making {make_token(run_id)}pkg\n{make_token(cause)}lib lacks {make_token(cause)}file\nit stopped"
        for run_id, cause in enumerate(causes)
    ]
    steps = [
        (run_id, 0, "build", f"c{causes[run_id]}", 1, log, None, None, june_timestamp())
        for run_id, log in enumerate(logs)
    ]
    failures_pdf = predictions.cluster_build_failures(
        spark, inputs(run_results=steps)
    ).toPandas()
    assert (failures_pdf.groupby("name").cluster_id.nunique() == 1).all()
    assert failures_pdf.cluster_id.value_counts().max() == 550


def test_classifier_learns_rare_predictive_token_among_common_tokens(spark):
    rng = random.Random(0)
    common_tokens = [f"common {i}" for i in range(300)]
    labels = [float(rng.random() < 0.05) for _ in range(1_500)]
    rows = [
        (rng.sample(common_tokens, 40) + ["rare"] * int(label), label, i < 1_000)
        for i, label in enumerate(labels)
    ]
    scored_pdf = classify(
        frame(spark, "tokens array<string>, label double, is_training boolean", rows),
        [],
    ).toPandas()
    assert area_under_roc(scored_pdf.label == 1, scored_pdf.score) >= 0.99


def test_niche_package_in_large_cohort_outranks_package_popular_elsewhere(spark):
    installs = [
        (f"lab{host}", f"tool{tool}", True) for host in range(100) for tool in range(20)
    ]
    installs += [(f"lab{host}", "niche", True) for host in (1, 2, 3)] + [
        (f"desk{host}", "hit", True) for host in range(500)
    ]
    packages_df = frame(
        spark, "name string", [(name,) for name in {row[1] for row in installs}]
    )
    installed_df = frame(
        spark, "host string, name string, is_explicit boolean", installs
    )
    recommendations_df = suggest(
        frame(spark, "host string", [("lab0",)]), installed_df, packages_df
    )
    assert to_multiset(recommendations_df) == to_multiset(
        [("lab0", 1, "niche"), ("lab0", 2, "hit")]
    )
