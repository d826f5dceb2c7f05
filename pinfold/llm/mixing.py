"""Mix sources to target weights by allocating token budgets over a tree of domains, languages and sources.

A leaf's capacity is its token count times ``max_epochs``, and an internal node's is the sum over its leaves. Each
node splits its budget among its children by weight. Budget beyond a child's capacity is redistributed to its
siblings, and moves to other subtrees only when all the siblings are also at capacity.

Each leaf then samples its documents in epochs, each in a new seeded order, until it reaches its budget. Only that
cutoff is computed, from token counts alone, and it is applied as a filter to avoid shuffling the texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinfold.llm.tasks import store, make_text_udf
from pinfold.llm.words import Words
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import with_running_aggregates, total

LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a data mixture.

    ``weights`` maps a node's path, such as ``("web",)``, ``("web", "en")`` or ``("web", "en", "forum")``, to its
    weight relative to its siblings; the default is 1, and 0 excludes it. ``domains`` maps sources to domains. The
    total budget is ``tokens`` if set, otherwise the fraction ``share`` of the corpus token count.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.tokens or 0, self.share, self.max_epochs, *self.weights.values())
            < 0
        ):
            raise ValueError("weights, budgets and epochs cannot be negative")


def _map_lookup(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _weight(path: list[str], mixture: Mixture) -> Column:
    weights = {
        "\0".join(node): float(weight)
        for node, weight in mixture.weights.items()
        if len(node) == len(path)
    }
    return _map_lookup(F.array_join(F.array(*path), "\0", "\0"), weights, 1.0)


def _allocate_budget(children: DataFrame, path: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children using weighted water-filling.

    Sorting by capacity per unit weight puts saturated nodes first. A node is saturated if its share of the budget
    left by preceding nodes reaches its capacity. The others split the remainder, rounded to preserve the total.
    """
    sibling_window = Window.partitionBy(*path[:-1])
    ordered_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), path[-1]
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = F.col("budget") - F.zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    remaining_weight = F.sum("weight").over(sibling_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    flagged = children.withColumn(
        "is_full",
        F.col("capacity") * remaining_weight <= remaining_budget * F.col("weight"),
    )

    unsaturated_weight = F.when(~F.col("is_full"), F.col("weight"))
    unsaturated_budget = F.col("budget") - F.zeroifnull(
        F.sum(F.when(F.col("is_full"), F.col("capacity"))).over(sibling_window)
    )
    cumulative_share = F.sum(unsaturated_weight).over(ordered_window) / F.sum(
        unsaturated_weight
    ).over(sibling_window)
    cumulative_budgets = flagged.withColumn(
        "upto",
        F.zeroifnull(F.round(unsaturated_budget * cumulative_share).cast("long")),
    )
    node_budget = F.when(F.col("is_full"), F.col("capacity")).otherwise(
        F.col("upto") - F.lag("upto", 1, 0).over(ordered_window)
    )
    return cumulative_budgets.select(
        F.struct(*path).alias("node"), F.least(node_budget, "capacity").alias("budget")
    )


def _compute_leaf_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    leaves = store(
        token_counts.groupBy("leaf").agg(F.sum("n_tokens").alias("tokens"))
    ).select("*", "leaf.*")
    budget = mixture.tokens
    if budget is None:
        budget = round(mixture.share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    paths = [LEVELS[: depth + 1] for depth in range(len(LEVELS))]
    included_leaves = leaves.where(
        F.least(*(_weight(path, mixture) for path in paths)) > 0
    )
    nodes = None
    for path in paths:
        children = included_leaves.groupBy(*path).agg(
            (F.sum("tokens") * mixture.max_epochs).alias("capacity")
        )
        if nodes is None:
            children = children.withColumn("budget", F.lit(budget).cast("long"))
        else:
            children = children.withColumn("node", F.struct(*path[:-1])).join(
                nodes, "node"
            )
        nodes = _allocate_budget(
            children.withColumn("weight", _weight(path, mixture)), path
        )
    return leaves.join(nodes.withColumnRenamed("node", "leaf"), "leaf", "left").fillna(
        {"budget": 0}
    )


def _assign_leaves(
    documents: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    """Return each input ``row`` that has tokens, with its ``leaf``, ``n_tokens`` and ``identity`` hash for ordering."""
    text, lang, source = (
        F.col(name).cast("string") for name in ("text", "lang", "source")
    )
    if tokens is None:
        tokens = make_text_udf(
            lambda texts: {"n": Words.split(texts).counts}, "n long"
        )(text).n
    domain = _map_lookup(source, mixture.domains, mixture.default_domain)
    return documents.select(
        F.struct("*").alias("row"),
        F.struct(
            domain.alias("domain"), lang.alias("lang"), source.alias("source")
        ).alias("leaf"),
        F.xxhash64("doc_id", text).alias("identity"),
        tokens.cast("long").alias("n_tokens"),
    ).where("n_tokens > 0")


def _sampling_hash(epoch: Column, mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed), epoch.cast("long"), "identity")


def _break_cutoff_ties(candidates: DataFrame) -> DataFrame:
    """Break ties at a leaf's cutoff by row hash, keeping rows that start within the remaining budget, ``stop.room``."""
    is_tied = F.expr("epoch = whole AND draw = stop.draw AND stop.n_rows > 1")
    tiebreakers = {
        "luck": F.xxhash64(F.col("row").cast("string")),
        "copy": F.monotonically_increasing_id(),
    }
    tied_rows = store(candidates.where(is_tied).withColumns(tiebreakers))
    within_budget = with_running_aggregates(
        tied_rows, ["leaf"], list(tiebreakers), before=total(F.col("n_tokens"))
    ).where("before < stop.room")
    return candidates.where(~is_tied).unionByName(
        within_budget.select(candidates.columns)
    )


def plan_mixture(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return the ``tokens`` and the ``budget`` that :func:`mix` allocates per ``domain``, ``lang`` and ``source``."""
    return _compute_leaf_budgets(
        _assign_leaves(documents, mixture, tokens), mixture
    ).select(*LEVELS, "tokens", "budget")


def mix(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample: the document's columns plus ``domain``, ``n_tokens``, ``epoch`` and ``draw``.

    These four replace input columns of the same name. Sorting a leaf by ``epoch`` and ``draw`` gives its sampling
    order. ``tokens`` is a document's size and defaults to its word count. Documents are never truncated, so a leaf
    can exceed its budget by less than the size of its last document. Rows with the same id and text tie; if the
    cutoff falls among them, only enough to fill the budget are sampled. If all leaves reach capacity, the result
    is under budget. The result does not depend on input order or partitioning.

    Documents without tokens, such as null or empty texts, are never sampled. A null ``lang`` or ``source`` forms a
    regular node with the default weight, and null ids are treated like any other id. Empty input returns no rows.
    """
    rows = _assign_leaves(documents, mixture, tokens)
    by_identity = rows.groupBy("leaf", "identity")
    token_counts = store(
        by_identity.agg(
            F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")
        )
    )
    epochs = _compute_leaf_budgets(token_counts, mixture).selectExpr(
        "leaf", "budget div tokens AS whole", "budget % tokens AS remainder"
    )
    epochs = materialize_with_stats(epochs)
    last_epoch = skew_safe_join(token_counts, epochs.join_side, "leaf", "inner").where(
        "remainder > 0"
    )
    last_epoch = last_epoch.withColumn("draw", _sampling_hash(F.col("whole"), mixture))
    within_budget = with_running_aggregates(
        last_epoch, ["leaf"], ["draw"], before=total(F.col("n_tokens"))
    ).where("before < remainder")
    last_samples = within_budget.groupBy("leaf").agg(
        F.expr("max(struct(draw, n_rows, remainder - before AS room)) AS stop")
    )
    cutoffs = materialize_with_stats(
        epochs.frame.join(last_samples, "leaf", "left"),
        has_ties=F.expr("any(stop.n_rows > 1)"),
    )

    candidates = (
        skew_safe_join(rows, cutoffs.join_side, "leaf", "inner")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("whole").cast("int")))
        )
        .withColumn("draw", _sampling_hash(F.col("epoch"), mixture))
        .where("epoch < whole OR draw <= stop.draw")
    )
    sampled = (
        _break_cutoff_ties(candidates) if cutoffs.figures["has_ties"] else candidates
    )
    added_cols = ["domain", "n_tokens", "epoch", "draw"]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_cols
    ]
    return sampled.withColumn("domain", F.col("leaf.domain")).select(
        *passthrough_cols, *added_cols
    )
