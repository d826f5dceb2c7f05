"""Test the corpus jobs on the sample tables against SQL, pure-Python references or held-out labels."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest

from pinfold.llm import jobs
from pinfold.llm.__main__ import main
from pinfold.llm.quality import METRICS
from pinfold.llm.untied_model import train_untied_model
from pinfold.statements import build_statement
from tests.llm.test_quality import reference_measures
from tests.llm.test_secret_scan import reference_findings
from tests.llm.test_url_filter import reference_site_verdict
from tests.support import to_multiset

SQL_JOBS = [
    "repeated_passages",
    "near_copy_groups",
    "benchmark_hits",
    "filter_interactions",
    "embedding_groups",
]
NON_SQL_JOBS = [
    "language_model_scores",
    "toxicity_scores",
    "quality_verdicts",
    "secret_findings",
    "url_verdicts",
    "training_mixture",
]


@pytest.fixture(scope="module")
def result(spark, sample_folder):
    """Yield a function that returns a job's result by name. Small jobs are mostly idle, so they run concurrently."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda job=getattr(jobs, name): job(spark, sample_folder).toArrow()
            )
            for name in SQL_JOBS + NON_SQL_JOBS
        }
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def given(sample_folder):
    return lambda name: pd.read_parquet(f"{sample_folder}/{name}.parquet")


def run_reference_sql(folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(build_statement(name)).to_arrow_table()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(result, sample_folder, name):
    expected = run_reference_sql(sample_folder, name)
    assert result(name).column_names == expected.column_names and to_multiset(
        result(name)
    ) == to_multiset(expected)


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    result, sample_folder
):
    scores, expected = (
        table.to_pandas().set_index("doc_id").sort_index()
        for table in (
            result("language_model_scores"),
            run_reference_sql(sample_folder, "unigram_scores"),
        )
    )
    pd.testing.assert_frame_equal(scores[expected.columns], expected, rtol=1e-9)
    held_out = scores[scores.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_tying_rare_tokens_does_not_reduce_held_out_likelihood(
    result, spark, sample_folder
):
    documents = jobs.read_documents(spark, sample_folder)
    untied = train_untied_model(documents.where(~jobs.is_held_out(10))).score(
        documents.where(jobs.is_held_out(10))
    )
    untied = untied.toPandas().sum()
    tied = result("language_model_scores").to_pandas().query("held_out").sum()
    assert (
        tied.base_score == pytest.approx(untied.base_score)
        and untied.base_score < untied.score < tied.score
    )


def test_toxicity_classifier_is_accurate_on_held_out_documents(result, given):
    scores = result("toxicity_scores").to_pandas()
    assert (
        len(scores) == len(given("documents"))
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(given("labels"))
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95


def test_quality_verdicts_agree_with_labels(result, given):
    documents = given("documents")
    expected = [
        (doc_id, *reference_measures(text))
        for doc_id, text in zip(documents.doc_id, documents.text)
    ]
    assert to_multiset(
        result("quality_verdicts"), "doc_id", *METRICS, "base_failed"
    ) == to_multiset(expected)
    verdicts = (
        result("quality_verdicts")
        .to_pandas()
        .query("not base_failed")
        .merge(given("labels"))
    )
    keep_rate = verdicts.groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.97 and keep_rate[0] <= 0.3


def test_secret_digests_match_reference_findings(result, given):
    findings = result("secret_findings").to_pandas().merge(given("documents"))
    expected = [
        ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_findings(text)
        )
        for text in findings.text
    ]
    assert (
        findings.base_sha256.tolist() == list(map(sha256, expected))
        and findings.spans.tolist() == expected
    )
    assert (
        findings.n_assign.tolist() == [spans.count("assign") for spans in expected]
        and findings.n_hex.sum() > 0
    )


def test_site_rules_take_precedence_over_pattern_rules(result, given):
    for page in result("url_verdicts").to_pandas().merge(given("pages")).itertuples():
        action, rule = reference_site_verdict(page.url, jobs.SITE_RULES)
        assert (page.rule, page.verdict) == (
            rule,
            action or ("block" if page.pattern_rule else "allow"),
        )


def test_mixture_meets_token_budget_and_domain_weights(result, given):
    tokens = result("training_mixture").to_pandas().groupby("domain").n_tokens.sum()
    budget = jobs.MIXTURE.share * given("documents").text.str.split().str.len().sum()
    assert budget <= tokens.sum() <= 1.15 * budget
    assert (10 * tokens / tokens.sum()).to_dict() == pytest.approx(
        jobs.DOMAIN_WEIGHTS, abs=0.3
    )


def test_conversations_round_trip_through_chat_trees(spark, sample_folder, given):
    expected = []
    for conv_id, turns in given("conversations").sort_values("turn").groupby("conv_id"):
        assistant_text = "".join(turns.text[turns.role == "assistant"])
        transcript = "".join(turns.role + "\n" + turns.text + "\n")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    audit = jobs.audit_chat_trees(
        jobs.read_table(spark, sample_folder, "conversations")
    )
    assert to_multiset(audit.drop("formatted_chars")) == to_multiset(expected)


def test_cli_writes_job_output(spark, sample_folder, given, tmp_path):
    main(
        ["chat_sequences", "--input", sample_folder, "--output", str(tmp_path / "out")]
    )
    assert (
        0
        < pd.read_parquet(tmp_path / "out").endings.map(len).sum()
        <= given("conversations").conv_id.nunique()
    )


def test_repaired_conversations_have_alternating_roles_and_consecutive_turns(
    spark, sample_folder, given
):
    repaired = (
        jobs.repaired_conversations(spark, sample_folder).toPandas().sort_values("turn")
    )
    assert (
        set(repaired.text) <= {"", *given("conversations").text}
        and repaired.conv_id.nunique() > 50
    )
    for _, turns in repaired.groupby("conv_id"):
        assert re.fullmatch(
            "s?(ua)+", "".join(turns.role.str[0])
        ) and turns.turn.tolist() == list(range(len(turns)))


def test_job_leaves_session_config_unchanged(result, spark, sample_folder):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    assert to_multiset(
        jobs.training_mixture(new_session, sample_folder)
    ) == to_multiset(result("training_mixture"))
    assert new_session.conf.getAll == original_conf
