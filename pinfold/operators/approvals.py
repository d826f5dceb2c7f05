"""Match approved updates to the builds that start within the next 24 hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_date
from pinfold.operators.builds import STEP_KEY, build_steps
from pinfold.operators.common import first_match
from pinfold.scale.ordering import with_as_of_aggregates, min_aggregate, total

DEADLINE_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND

APPROVAL_COLUMNS = ["seq", "name", "requested_at"]
ATTEMPT_COLUMNS = [*STEP_KEY, "name", "failed", "started_at"]
NAME_AND_DAY = ["name", "day"]


def approved_updates(requests: DataFrame) -> DataFrame:
    """Return the requests that approved a recipe or VCS update."""
    approved = requests.where(F.col("kind").isin("recipe", "vcs") & F.col("approved"))
    return approved.withColumnRenamed("argument", "name").select(*APPROVAL_COLUMNS)


def select_attempts(results: DataFrame) -> DataFrame:
    """Return the build steps with only the columns needed for matching."""
    return build_steps(results).select(*ATTEMPT_COLUMNS)


def with_day(approvals: DataFrame) -> DataFrame:
    """Add each approval's UTC date as ``day``."""
    return approvals.withColumn("day", utc_date(F.col("requested_at")))


def explode_approval_days(steps: DataFrame) -> DataFrame:
    """Explode each attempt into one row per approval ``day`` it can match: its start date and the previous day."""
    day = utc_date(F.col("started_at"))
    return steps.withColumn("day", F.explode(F.array(day, F.date_sub(day, 1))))


def match_builds(approvals: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``n_attempts``, ``built_at`` and ``status`` to each approval. Duplicate steps count once.

    ``n_attempts`` is the number of attempts from the start of the 24-hour window onward, minus those after its end.
    Both counts come from one scan, which avoids a many-to-many join of approvals and attempts on hot keys.
    """
    window_start = F.unix_micros("requested_at")
    bounds = approvals.select(
        *APPROVAL_COLUMNS,
        F.explode(F.array(window_start, window_start + DEADLINE_MICROS + 1)).alias(
            "bound"
        )
    )
    bound_stats = with_as_of_aggregates(
        bounds,
        steps.distinct().withColumn("started", F.unix_micros("started_at")),
        ["name"],
        ("started", ">=", "bound"),
        n_later=total(F.lit(1)),
        next_success=min_aggregate(F.when(~F.col("failed"), F.col("started_at"))),
    )
    success_in_window = F.when(
        F.unix_micros("next_success") <= window_start + DEADLINE_MICROS,
        F.col("next_success"),
    )
    matched = bound_stats.groupBy(*APPROVAL_COLUMNS).agg(
        (F.max("n_later") - F.min("n_later")).alias("n_attempts"),
        F.min(success_in_window).alias("built_at"),
    )
    return matched.withColumn(
        "status",
        first_match(
            "missed", built=F.isnotnull("built_at"), failed=F.col("n_attempts") > 0
        ),
    )
