"""Plan pinned revision updates and VCS package rebuilds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.operators.catalog import ENTRY_COLUMNS
from pinfold.operators.common import first_match, latest
from pinfold.operators.journal import pin_changes
from pinfold.operators.upstream import Comparison
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import with_as_of_aggregates, max_aggregate, min_aggregate

OFFER_KINDS = ("recipe", "vcs")
ACCEPTED_ACTIONS = ("recipe_update", "vcs_update")


def get_latest_answers(requests: DataFrame) -> DataFrame:
    """Return the latest approval or rejection for each ``kind``, ``argument`` and ``offered`` value."""
    answered = requests.where(
        F.col("kind").isin(*OFFER_KINDS) & F.isnotnull("approved")
    )
    return latest(
        answered, ["kind", "argument", "offered"], ["seq", "requested_at"], ["approved"]
    )


def _with_answer(offers: DataFrame, requests: DataFrame, kind: str) -> DataFrame:
    """Add the latest answer that matches ``<kind>_offer``. Answers to other offers are stale and ignored."""
    answers = get_latest_answers(requests.where(F.col("kind") == kind)).selectExpr(
        "argument AS name",
        f"offered AS {kind}_offer",
        f"approved AS {kind}_approved",
        f"requested_at AS {kind}_at",
    )
    return offers.join(answers, ["name", f"{kind}_offer"], "left")


def get_current_offers(comparison: Comparison, build_plan: DataFrame) -> DataFrame:
    """Return each package with its ``recipe_offer`` and ``vcs_offer``, which are null if there is no offer.

    ``recipe_offer`` is the head revision if the recipe directory has changed. ``vcs_offer`` is the
    ``wanted`` version of a VCS package that is not built at that version.
    """
    recipe_offer = F.when(F.col("n_files") > 0, F.col("head_rev"))
    vcs_offer = F.when(
        F.col("is_vcs") & ~F.equal_null("wanted", "built_version"), F.col("wanted")
    )
    return (
        comparison.file_counts()
        .select(*ENTRY_COLUMNS, "obstacle", recipe_offer.alias("recipe_offer"))
        .join(
            build_plan.select("name", "is_vcs", "wanted", vcs_offer.alias("vcs_offer")),
            "name",
        )
    )


def classify_answers(
    requests: DataFrame, offers: DataFrame, patches: DataFrame
) -> DataFrame:
    """Return each answer with the currently offered ``target``, its ``status`` and the size of the reviewed diff."""
    diff_sizes = patches.groupBy("name").agg(
        F.count("*").alias("n_files"),
        *(
            F.sum(F.zeroifnull(column)).alias(column)
            for column in ("n_added", "n_removed")
        ),
    )
    offers_with_sizes = offers.join(diff_sizes, "name", "left").withColumn(
        "argument", F.col("name")
    )
    latest_answers = get_latest_answers(requests).selectExpr(
        "kind", "argument", "offered", "struct(seq, requested_at) AS last"
    )
    answers = skew_safe_join(
        requests.where(F.col("kind").isin(*OFFER_KINDS)), offers_with_sizes, "argument"
    )
    answers = skew_safe_join(answers, latest_answers, ["kind", "argument", "offered"])
    is_current = F.col("offered") == F.col("target")
    status = first_match(
        "declined",
        not_found=F.isnull("name"),
        no_offer=F.isnull("target"),
        lapsed=~is_current.eqNullSafe(True),
        unanswered=F.isnull("approved"),
        superseded=F.struct("seq", "requested_at") != F.col("last"),
        approved=F.col("approved"),
    )
    size_columns = (
        F.when((F.col("kind") == "recipe") & is_current, F.col(column)).alias(column)
        for column in diff_sizes.columns[1:]
    )
    answers_with_target = answers.withColumn(
        "target", F.expr("if(kind = 'recipe', recipe_offer, vcs_offer)")
    )
    return answers_with_target.select(
        *requests.columns, "target", status.alias("status"), *size_columns
    )


def plan_updates(
    comparison: Comparison, build_plan: DataFrame, requests: DataFrame
) -> DataFrame:
    """Choose one ``action`` per package, with the ``target`` and ``approved_at`` of any accepted offer.

    A declined recipe offer does not block a VCS offer. ``open_offers`` lists the ``kind``
    and ``offered`` value of each unanswered offer.
    """
    offers = get_current_offers(comparison, build_plan)
    open_offer_exprs = (
        F.when(
            F.isnotnull(f"{kind}_offer") & F.isnull(f"{kind}_approved"),
            F.struct(
                F.lit(kind).alias("kind"), F.col(f"{kind}_offer").alias("offered")
            ),
        )
        for kind in OFFER_KINDS
    )
    offers_with_answers = _with_answer(
        _with_answer(offers, requests, "recipe"), requests, "vcs"
    )
    action = first_match(
        "unchanged",
        recipe_update=F.col("recipe_approved"),
        vcs_update=F.col("vcs_approved"),
        pending=F.size("open_offers") > 0,
        declined=F.isnotnull("recipe_offer") | F.isnotnull("vcs_offer"),
        unreachable=F.isnotnull("obstacle"),
        unknown_version=F.col("is_vcs") & F.isnull("wanted"),
    )

    def get_accepted_value(suffix: str) -> Column:
        recipe_value = F.when(F.col("recipe_approved"), F.col(f"recipe_{suffix}"))
        return recipe_value.when(F.col("vcs_approved"), F.col(f"vcs_{suffix}"))

    return offers_with_answers.withColumn(
        "open_offers", F.array_compact(F.array(*open_offer_exprs))
    ).select(
        "name",
        "git_url",
        "pkgbuild_path",
        F.col("pinned_rev").alias("previous_rev"),
        action.alias("action"),
        get_accepted_value("offer").alias("target"),
        get_accepted_value("at").alias("approved_at"),
        "open_offers",
    )


def filter_accepted_updates(update_plan: DataFrame) -> DataFrame:
    """Return the accepted updates, which require a rebuild."""
    return update_plan.where(F.col("action").isin(*ACCEPTED_ACTIONS))


def advance_pins(packages: DataFrame, update_plan: DataFrame) -> DataFrame:
    """Apply approved recipe updates to the catalog's ``pinned_rev``. Pins are per package, never shared."""
    pin_updates = update_plan.where(F.col("action") == "recipe_update").select(
        "name", "target"
    )
    joined = packages.join(pin_updates, "name", "left")
    return joined.withColumn("pinned_rev", F.coalesce("target", "pinned_rev")).drop(
        "target"
    )


def open_offers(update_plan: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the unanswered offers, with one row per changed file for recipe offers."""
    offers = update_plan.select("name", F.inline("open_offers"))
    files = changes.select("name", F.lit("recipe").alias("kind"), "path", "change")
    return offers.join(files, ["name", "kind"], "left")


def audit_pin_moves(journal: DataFrame, requests: DataFrame) -> DataFrame:
    """Check whether each pin update in the change feed had approval for that exact revision when it was made.

    Host clocks may lag, so the update time is the later of its commit and its first push. The ``status``
    is ``approved`` if the latest answer as of that time was an approval, and ``approved_late`` if an approval
    came only afterwards. Otherwise it is ``withdrawn`` (an earlier approval was revoked), ``declined`` or
    ``unanswered``. ``approved_at`` is the time of the approval that determines the status.
    """
    answers = requests.where(
        (F.col("kind") == "recipe") & F.isnotnull("approved") & F.isnotnull("offered")
    )
    answers = answers.selectExpr(
        "argument AS name", "offered AS pinned_rev", "seq", "approved", "requested_at"
    )
    revision_keys = ["name", "pinned_rev"]
    approval_time = F.when(F.col("approved"), F.col("requested_at"))
    pin_updates = pin_changes(journal).withColumn(
        "made_by", F.greatest("committed_at", "pushed_at")
    )
    latest_answer = max_aggregate(F.struct("seq", "approved", "requested_at"))
    pin_updates = with_as_of_aggregates(
        pin_updates,
        answers,
        revision_keys,
        ("requested_at", "<=", "made_by"),
        last=latest_answer,
        earlier_yes=max_aggregate(approval_time),
    )
    pin_updates = with_as_of_aggregates(
        pin_updates,
        answers,
        revision_keys,
        ("requested_at", ">", "made_by"),
        later_yes=min_aggregate(approval_time),
    )
    status = first_match(
        "declined",
        approved=F.col("last.approved"),
        approved_late=F.isnotnull("later_yes"),
        withdrawn=F.isnotnull("earlier_yes"),
        unanswered=F.isnull("last"),
    )
    approved_at = F.expr(
        "if(last.approved, last.requested_at, coalesce(later_yes, earlier_yes)) AS approved_at"
    )
    return pin_updates.select(
        "seq", *revision_keys, "committed_at", approved_at, status.alias("status")
    )
