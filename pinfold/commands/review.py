"""The review command: show the offered updates and record the answers that match them exactly."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run, Selection
from pinfold.operators import updates
from pinfold.operators.review import review_patches
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join
from pinfold.sources.outputs import OutputLayout
from pinfold.sources.schemas import INPUT_SCHEMAS
from pinfold.sources.store import Changes, Replace, Snapshot, Upsert


class Answer(NamedTuple):
    """An approval or rejection of a package's ``offered`` revision (kind ``recipe``) or version (kind ``vcs``)."""

    kind: str
    name: str
    offered: str
    approved: bool


def _answers_to_requests(estate: Estate, answers: Sequence[Answer]) -> DataFrame:
    """Convert ``answers`` to ``requests`` rows, with ``seq`` values following those of all existing answers."""
    next_seq = (estate.answers.agg(F.max("seq")).first()[0] or 0) + 1
    now = datetime.now(UTC)
    rows = [
        (seq, 0, *answer, None, now) for seq, answer in enumerate(answers, next_seq)
    ]
    return estate.spark.createDataFrame(rows, INPUT_SCHEMAS["requests"])


def _review_changes(
    estate: Estate, selection: Selection, answers: Sequence[Answer]
) -> Changes:
    selected = selection.narrow(estate)
    submitted = (
        _answers_to_requests(estate, answers) if answers else estate.answers.distinct()
    )
    if not selection.everything:
        submitted = skew_safe_join(
            submitted,
            selection.distinct_names(estate).toDF("argument"),
            "argument",
            "left_semi",
        )
    patches = materialize(review_patches(selected.comparison))
    offers = updates.get_current_offers(selected.comparison, selected.build_plan)
    classified = materialize(updates.classify_answers(submitted, offers, patches))
    is_active = F.col("status").isin("approved", "declined")
    return {
        "patches": Replace(OutputLayout(patches, order=("name", "path"))),
        "reviewed_answers": Replace(classified),
        "answers": Upsert(
            classified.where(is_active).select(INPUT_SCHEMAS["requests"].names),
            ["kind", "argument"],
        ),
        "refused_answers": Replace(
            classified.where(~is_active).selectExpr(
                "seq", "argument", "status AS reason"
            )
        ),
    }


def review(run: Run, selection: Selection, answers: Sequence[Answer] = ()) -> Snapshot:
    """Write ``patches`` for the selected packages and process ``answers``, defaulting to the queued ones.

    Active answers are upserted into the ``answers`` table, which update and upgrade read. Pins are not changed.
    """
    return run.phase(
        "review", lambda estate: _review_changes(estate, selection, answers)
    )


def record_update_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each queued answer to an update prompt, with the size of the corresponding diff."""
    state = review(
        create_dry_run(spark, folder, catalog=True, index=True),
        Selection(everything=True),
    )
    return state.read("reviewed_answers").selectExpr(
        "seq",
        "kind",
        "argument AS name",
        "target",
        "status",
        "n_files",
        "n_added",
        "n_removed",
    )
