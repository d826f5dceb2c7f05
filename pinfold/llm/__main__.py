"""Run a corpus job and write its result: ``python -m pinfold.llm JOB --input DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from pinfold.llm import jobs
from pinfold.session import start_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.language_model_scores,
        jobs.chat_sequences,
        jobs.toxicity_scores,
        jobs.quality_verdicts,
        jobs.secret_findings,
        jobs.repeated_passages,
        jobs.url_verdicts,
        jobs.near_copy_groups,
        jobs.benchmark_hits,
        jobs.training_mixture,
        jobs.repaired_conversations,
        jobs.filter_interactions,
        jobs.embedding_groups,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one job."""
    parser = argparse.ArgumentParser(
        prog="pinfold.llm", description="Score, filter, format or mix a text corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](start_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
