"""URL filtering against large lists of allow and block rules, without evaluating every rule on every URL.

Each rule is indexed by one literal token that any matching URL must contain: the one that occurs in the fewest URLs.
A join on each URL's tokens then retrieves a few candidate rules, and only those are evaluated as regular expressions.
A keyword such as ``casino`` may occur inside a longer token, so it is indexed by its rarest character n-gram instead.
So are rules whose only whole tokens are common, if they yield too many candidates. URLs are split into n-grams only
when some rule needs them.

Patterns use the common ad-blocking filter syntax. They are matched against the URL's host, path and
query, excluding the scheme and fragment:

======  ==========================================================================
``||``  at the start: the beginning of the host or of one of its labels
``|``   at the start or the end: the beginning or the end of the address
``*``   any characters
``^``   the end, or a character other than a letter, a digit, ``_ - . %``
======  ==========================================================================
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.llm.tasks import store
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join, prune_by_keys

# Added to every URL's tokens. It is the join key for the few possible rules that have no literal characters.
CATCH_ALL_TOKEN = ""
MAX_NGRAM_SIZE = 5
# A token is common if more than this fraction of URLs contain it. N-gram indexing is worthwhile once common tokens
# yield more than NGRAM_FALLBACK_THRESHOLD candidate rules per URL.
COMMON_TOKEN_FRACTION = 0.001
NGRAM_FALLBACK_THRESHOLD = 20
TOKEN = "[A-Za-z0-9]+"
# A pattern token is guaranteed to be a whole URL token only if no wildcard or unanchored end can extend it.
WHOLE_TOKEN = f"(?<=[^A-Za-z0-9*]){TOKEN}(?=[^A-Za-z0-9*])"
LABEL_START = r"\A(?:[^/?]*\.)?"
SEPARATOR = r"(?:[^A-Za-z0-9_.%-]|\z)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column, metacharacters: str = r"[\\.\[\]{}()*+?^$|]") -> Column:
    return F.regexp_replace(text, metacharacters, r"\\$0")


def _extract_ngrams(text: Column, size: Column) -> Column:
    """Extract all character n-grams of the given size. A lookahead finds them in one pass, regardless of text length."""
    return F.regexp_extract_all(
        text, F.concat(F.lit("(?s)(?=(.{"), size.cast("string"), F.lit("}))")), 1
    )


def _compile_rules(
    rules: DataFrame,
    name: Column,
    regex: Column,
    pattern: Column,
    literals: Column,
    tier: int,
) -> DataFrame:
    """Compile valid rules, ranked by higher ``tier``, then longer name, then block over allow, then name descending.

    ``tokens`` holds the whole tokens of ``pattern``, and ``grams`` holds the n-grams of ``literals``.
    """
    capped_length = F.least(
        F.array_max(F.transform(literals, lambda part: F.length(part))),
        F.lit(MAX_NGRAM_SIZE),
    )
    ngram_size = F.when(capped_length > 0, capped_length)
    is_block = F.col("action") == "block"
    rank = F.struct(
        F.lit(tier).alias("tier"),
        F.length(name).alias("length"),
        is_block.alias("blocks"),
        name.alias("rule"),
    )
    return rules.where(
        F.col("action").isin("allow", "block") & name.isNotNull()
    ).select(
        rank.alias("rank"),
        F.concat(F.lit("(?s)"), regex).alias("regex"),
        F.regexp_extract_all(pattern, F.lit(WHOLE_TOKEN), 0).alias("tokens"),
        F.flatten(
            F.transform(literals, lambda part: _extract_ngrams(part, ngram_size))
        ).alias("grams"),
        ngram_size.alias("gram_size"),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with ``action`` (allow or block) and ``pattern`` columns, dropping rows that lack either."""
    pattern = F.col("pattern").cast("string")
    unanchored = F.regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    escaped = _escape_regex(unanchored, r"[\\.\[\]{}()+?$|]")
    regex = F.concat(
        F.when(pattern.startswith("||"), LABEL_START)
        .when(pattern.startswith("|"), r"\A")
        .otherwise(""),
        F.replace(
            F.replace(escaped, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit(SEPARATOR)
        ),
        F.when(pattern.rlike(r"[^|]\|\z"), r"\z").otherwise(""),
    )
    return _compile_rules(
        rules, pattern, regex, pattern, F.split(unanchored, r"[*^]"), tier=0
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with ``action``, ``host`` and ``path`` columns. These take precedence over all pattern rules.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. A null path is treated as empty.
    """
    host = _lower_ascii(F.col("host").cast("string"))
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    regex = F.concat(
        F.lit(LABEL_START),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    name = F.concat(host, path)
    pattern = F.concat(F.lit("|"), host, F.lit("|"), path)
    return _compile_rules(rules, name, regex, pattern, F.array(name), tier=1)


def _with_tokens(addresses: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    whole_tokens = F.regexp_extract_all("address", F.lit(TOKEN), 0)
    tokens = F.concat(
        whole_tokens,
        *(_extract_ngrams(F.col("address"), F.lit(size)) for size in ngram_sizes),
        F.lit([CATCH_ALL_TOKEN]),
    )
    return addresses.withColumn("token", F.explode(F.array_distinct(tokens)))


def _with_rarest_token(
    rules: DataFrame, candidate_tokens: Column, address_tokens: DataFrame
) -> DataFrame:
    """Add each rule's rarest candidate ``token`` and the ``count`` of addresses that contain it."""
    exploded = rules.withColumn("token", F.explode_outer(candidate_tokens)).fillna(
        {"token": CATCH_ALL_TOKEN}
    )
    counts = (
        prune_by_keys(address_tokens.select("token"), exploded.select("token"))
        .groupBy("token")
        .count()
    )
    rarest = F.min(F.struct(F.zeroifnull("count").alias("count"), "token")).alias(
        "rarest"
    )
    return (
        skew_safe_join(exploded, counts, "token")
        .groupBy(rules.columns)
        .agg(rarest)
        .select(*rules.columns, "rarest.*")
    )


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each compiled rule by its rarest ``token``. ``gram_size`` is set only if the token may be an n-gram."""
    n_addresses = addresses.count()
    columns = ["rank", "regex", "token"]
    is_keyword = F.isnotnull("gram_size") & (F.col("token") == CATCH_ALL_TOKEN)
    is_unselective = is_keyword | F.isnotnull("gram_size") & (
        F.col("count") > COMMON_TOKEN_FRACTION * n_addresses
    )
    token_index = materialize_with_stats(
        _with_rarest_token(rules, F.col("tokens"), _with_tokens(addresses, [])),
        n_keywords=F.count_if(is_keyword),
        fetched=F.zeroifnull(F.sum(F.when(is_unselective, F.col("count")))),
    )
    has_too_many_candidates = (
        token_index.figures["fetched"] > NGRAM_FALLBACK_THRESHOLD * n_addresses
    )
    needs_ngrams = is_unselective if has_too_many_candidates else is_keyword
    index = token_index.frame.where(~needs_ngrams).selectExpr(
        *columns, "int(NULL) AS gram_size"
    )
    if not (has_too_many_candidates or token_index.figures["n_keywords"]):
        return index
    ngram_rules = token_index.frame.where(needs_ngrams).select(rules.columns)
    address_tokens = _with_tokens(
        addresses, ngram_rules.agg(F.collect_set("gram_size")).first()[0]
    )
    return index.union(
        _with_rarest_token(
            ngram_rules, F.concat("tokens", "grams"), address_tokens
        ).select(index.columns)
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``addresses`` with the ``rank`` and ``regex`` of every rule indexed by one of its tokens."""
    index = materialize_with_stats(
        index_rules(rules, addresses), gram_sizes=F.collect_set("gram_size")
    )
    return skew_safe_join(
        _with_tokens(addresses, index.figures["gram_sizes"]),
        index.join_side,
        "token",
        "inner",
    )


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``verdict`` and deciding ``site_rule`` or ``pattern_rule``.

    ``rules`` is any union of :func:`compile_site_rules` and :func:`compile_pattern_rules` outputs. Site rules take
    precedence, then the longest matching rule, then block over allow. Unmatched URLs are allowed. The host runs from
    the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port or user name, and has its ASCII letters
    lowercased. Paths keep their case.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated. Duplicate
    rows and null IDs are classified normally, other columns are ignored, and empty input returns no rows.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    url_parts = pages.select(
        "page_id",
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    parsed_urls = store(url_parts.withColumn("row", F.monotonically_increasing_id()))
    addresses = parsed_urls.select(
        "row", F.concat("host", "path", "query").alias("address")
    )
    best_matches = (
        find_candidate_rules(addresses, rules)
        .where(F.regexp_like("address", "regex"))
        .groupBy("row")
        .agg(F.max("rank").alias("winner"))
    )
    return parsed_urls.join(best_matches, "row", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "if(winner.blocks, 'block', 'allow') AS verdict",
        "if(winner.tier = 1, winner.rule, NULL) AS site_rule",
        "if(winner.tier = 0, winner.rule, NULL) AS pattern_rule",
    )
