"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.llm.chat_template import ChatTokenizer
from pinfold.llm.chat_trees import format_chat_trees, read_dialogues
from pinfold.llm.contamination import MatchConfig, find_contamination
from pinfold.llm.embedding_dedup import near_embedding_groups
from pinfold.llm.filter_audit import audit_filters, flag_exact_duplicates
from pinfold.llm.jaccard import find_similar_groups
from pinfold.llm.language_model import train_language_model
from pinfold.llm.mixing import Mixture, mix
from pinfold.llm.quality import evaluate_quality
from pinfold.llm.repair import COUNTS, repair_conversations
from pinfold.llm.repeats import remove_repeats
from pinfold.llm.secret_scan import find_secrets
from pinfold.llm.tasks import in_small_batches, ensure_parallelism
from pinfold.llm.toxicity import ToxicityModel, train_toxicity
from pinfold.llm.url_filter import (
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from pinfold.scale.joins import skew_safe_join
from pinfold.sources.tables import table_path

# (action, host, path) rules for entire sites or site sections.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# (action, pattern) rules for spam, ads, login pages and executables.
PATTERN_RULES = [
    ("block", "||cheap-pills."),
    ("block", "||casino."),
    ("block", "||casino-"),
    ("block", "-casino."),
    ("block", "||porn."),
    ("block", "||xxx^"),
    ("block", "||ads."),
    ("block", "/adserver/"),
    ("block", "/wp-login.php^"),
    ("block", "/checkout/*?session="),
    ("block", ".exe|"),
    ("allow", "||ads.*/policy^"),
]

DOMAIN_WEIGHTS = {"web": 5, "books": 2, "papers": 2, "forums": 1}
LANGUAGE_WEIGHTS = {"en": 5, "de": 2, "fr": 2, "es": 2}
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "papers": ["src4", "src5"],
    "forums": ["src6", "src7", "src8", "src9"],
}
MIXTURE = Mixture(
    weights={
        **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
        **{
            (domain, lang): weight
            for domain in DOMAIN_WEIGHTS
            for lang, weight in LANGUAGE_WEIGHTS.items()
        },
    },
    domains={
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    },
    default_domain="web",
    share=0.8,
    max_epochs=2,
)
PLAINTEXT_SECRET_KINDS = ["assign", "access", "hex"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with enough partitions for text processing."""
    return ensure_parallelism(read_table(spark, folder, "documents"))


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds``. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


@in_small_batches
def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log-likelihood under a hidden Markov model trained on 90% of the documents."""
    documents = read_documents(spark, folder)
    scores = train_language_model(documents.where(~is_held_out(10))).score(documents)
    return scores.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


def chat_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all conversations to token sequences, with shared turns deduplicated."""
    return format_chat_trees(
        read_table(spark, folder, "conversations"), ChatTokenizer()
    ).sequences


def audit_chat_trees(
    conversations: DataFrame, tokenizer: ChatTokenizer | None = None
) -> DataFrame:
    """Reconstruct each conversation from its prefix tree and compute digests of its turns and loss text."""
    tokenizer = tokenizer or ChatTokenizer()
    trees = format_chat_trees(conversations, tokenizer)
    digests = read_dialogues(trees.sequences, tokenizer).selectExpr(
        "dialogue",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
    return skew_safe_join(trees.members, digests, "dialogue").drop("dialogue")


def fit_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels."""
    return train_toxicity(
        documents,
        read_table(documents.sparkSession, folder, "labels").where(~is_held_out(5)),
    )


@in_small_batches
def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = read_documents(spark, folder)
    scores = fit_toxicity_model(documents, folder).score(documents)
    return scores.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


@in_small_batches
def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and flag outliers for its language and source."""
    return evaluate_quality(read_documents(spark, folder)).withColumn(
        "outliers", F.array_join("outliers", ",")
    )


@in_small_batches
def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the common plaintext kinds."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    def filter_plaintext(*kinds: str) -> Column:
        return F.filter(
            "findings", lambda x: x.kind.isin(*kinds) & (F.size(x.layers) == 0)
        )

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_plaintext(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAINTEXT_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_plaintext(*PLAINTEXT_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


@in_small_batches
def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and return word counts and a digest of the remainder."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(read_documents(spark, folder), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching site or pattern rule."""
    site_rules = compile_site_rules(
        spark.createDataFrame(SITE_RULES, "action string, host string, path string")
    )
    pattern_rules = compile_pattern_rules(
        spark.createDataFrame(PATTERN_RULES, "action string, pattern string")
    )
    classified = classify_urls(
        read_table(spark, folder, "pages"), site_rules.union(pattern_rules)
    )
    return classified.selectExpr(
        "page_id", "host", "path", "site_rule AS rule", "verdict", "pattern_rule"
    )


@in_small_batches
def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similar_groups(
        read_documents(spark, folder), shingle_words=4, similarity=0.85
    )


@in_small_batches
def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(
        read_documents(spark, folder), benchmark, MatchConfig(window=10)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


@in_small_batches
def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents to match the target weights, returning one row per sampled document and epoch."""
    return mix(read_documents(spark, folder), MIXTURE)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair conversations with minimum-cost edits so that roles alternate and no turn is blank or repeated."""
    return repair_conversations(read_table(spark, folder, "conversations")).turns()


def audit_repairs(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """Report the errors, edits and repaired digest for each ``expected`` id. An id with no rows is treated as empty."""
    digests = repair_conversations(conversations).digests()
    expected_ids = expected.select(F.col("conv_id").alias("expected")).distinct()
    return expected_ids.join(
        digests, F.expr("expected <=> conv_id"), "left"
    ).selectExpr(
        "expected AS conv_id",
        *(f"zeroifnull({name}) AS {name}" for name in COUNTS),
        "coalesce(audit, '') AS audit",
        "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
    )


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the good and toxic documents removed per source at each step of every permutation of five filters.

    A rejects short texts, B repetitive texts, C excessive uppercase, D markup, and E duplicates after the first. A
    null text or source is treated as empty, and a document has a label if any of its rows in ``labels`` does.
    """
    texts = documents.selectExpr(
        "doc_id",
        "coalesce(string(source), '') AS part",
        "coalesce(string(text), '') AS text",
    )
    tokenized = texts.withColumn(
        "words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]"), "")
    )
    fail_conditions = {
        "A": F.size("words") < 200,
        "B": 2 * F.size(F.array_distinct("words")).cast("long") < F.size("words"),
        "C": 50 * F.regexp_count("text", F.lit("[A-Z]")).cast("long")
        > F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS is_good"), F.expr("any(toxic = 1) AS is_toxic")
    )
    flagged = skew_safe_join(
        flag_exact_duplicates(tokenized, {"part": F.col("part"), **fail_conditions}),
        doc_labels,
        "doc_id",
    )
    audit = audit_filters(
        flagged,
        fails={
            **{name: F.col(name) for name in fail_conditions},
            "E": F.col("is_copy"),
        },
        part=F.col("part"),
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
    return audit.steps(permutations(audit.filters)).drop("filter")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of five quality filters removes from each source, for every filter order."""
    return audit_text_filters(
        read_documents(spark, folder), read_table(spark, folder, "labels")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings within each label by cosine similarity of at least 0.93, and flag one to keep per group."""
    groups = near_embedding_groups(
        read_table(spark, folder, "embeddings"), cosine=0.93, within="label"
    )
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
