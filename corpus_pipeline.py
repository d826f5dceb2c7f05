"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a session, the previous stage's output and the input table directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most one stage. Each
stage inherits its handling of nulls, ties, duplicate rows and empty tables from the operator it calls. Texts are
processed in full, regardless of length. All columns pass through unchanged, except that the last stage adds or
replaces ``domain``, ``n_tokens``, ``epoch`` and ``draw``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.llm.contamination import drop_contaminated
from pinfold.llm.jaccard import drop_near_duplicates
from pinfold.llm.jobs import MIXTURE, read_table, fit_toxicity_model
from pinfold.llm.mixing import mix
from pinfold.llm.secret_scan import redact_secrets
from pinfold.llm.tasks import limit_arrow_batch_bytes, ensure_parallelism, store
from pinfold.session import ARROW_BATCH_BYTES_SETTING, SQL_DEFAULTS, start_session


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Ensure enough parallelism and set an Arrow batch limit if unset, as Python workers accumulate across stages."""
    conf = docs.sparkSession.conf
    conf.set(
        ARROW_BATCH_BYTES_SETTING,
        conf.get(ARROW_BATCH_BYTES_SETTING, None)
        or SQL_DEFAULTS[ARROW_BATCH_BYTES_SETTING],
    )
    return ensure_parallelism(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop any scoring 0.5 or more. Texts without words are kept."""
    docs = _prepare_stage_input(docs)
    return fit_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles, keeping one row with each group's smallest id."""
    return drop_near_duplicates(
        _prepare_stage_input(docs), shingle_words=5, similarity=0.8
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(
        _prepare_stage_input(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null texts keep their existing count."""
    redacted = redact_secrets(_prepare_stage_input(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain and language weights. Texts without words are never sampled."""
    return mix(_prepare_stage_input(docs), MIXTURE)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, then restore the session config."""
    docs = read_table(spark, sf_dir, "documents")
    with limit_arrow_batch_bytes(spark):
        for _, apply_stage in STAGES:
            docs = store(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "input", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(start_session(), arguments.input).write.parquet(arguments.output)
