"""Quality filters with outlier thresholds computed per language and source.

A single pass computes metrics for every text. Quantile sketches per language and source give interquartile range
(IQR) fences, which are joined back to the documents. A table-heavy source or a language with long words is
therefore compared with its own distribution, and a source without outliers loses no documents.
"""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.llm import sketches
from pinfold.llm.arrays import combine, coverage_mask, ngram_fingerprints, segment_sum
from pinfold.llm.tasks import Columns, store, make_text_udf
from pinfold.llm.words import Words, all_bytes_but, byte_class
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join

NON_NEWLINE = all_bytes_but(b"\n")
COUNTED_BYTES = {
    # Counts code points: each has exactly one byte that is not a UTF-8 continuation byte.
    "word_chars": all_bytes_but(string.whitespace.encode() + bytes(range(0x80, 0xC0))),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_punctuation": byte_class(string.punctuation.encode()),
}
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA_METRICS = ["n_lines", "n_capitals", "n_digits", "n_punctuation"]


class Signal(NamedTuple):
    """A ratio of metrics. ``noise`` is a floor on its IQR, since many ratios are 0 for most documents."""

    ratio: str
    noise: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.5, can_be_too_low=True),
    "symbols": Signal("n_symbols / n_words", 0.02),
    "capitals": Signal("n_capitals / word_chars", 0.05),
    "digits": Signal("n_digits / word_chars", 0.05),
    "punctuation": Signal("n_punctuation / word_chars", 0.025),
    # Smooth the denominator by 5 so that a short text whose footer repeats its header is not flagged.
    "duplicate_lines": Signal("n_dup_lines / (n_lines + 5)", 0.1),
    "repeated_words": Signal("n_repeat_words / n_words", 0.1),
}


def _compute_metrics(texts: pa.Array) -> Columns:
    words = Words.split(texts)
    lines = Words.split(texts, NON_NEWLINE)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_keys = (
        lines.owners() << 32 | lines.strings().dictionary_encode().indices.to_numpy()
    )
    starts = words.window_starts(3)
    trigram_keys = combine(
        ngram_fingerprints(words.fingerprints(), 3)[starts], words.owners()[starts]
    )
    repeat_starts = starts[pd.Series(trigram_keys).duplicated(keep=False)]
    return {
        "n_words": words.counts,
        "n_lines": segment_sum(has_word, lines.bounds),
        "n_dup_lines": segment_sum(
            has_word & pd.Series(line_keys).duplicated().to_numpy(), lines.bounds
        ),
        "n_repeat_words": segment_sum(
            coverage_mask(len(words), repeat_starts, repeat_starts + 3), words.bounds
        ),
        **{
            name: words.count_bytes(byte_set)
            for name, byte_set in COUNTED_BYTES.items()
        },
    }


def fences(metrics_df: DataFrame, reach: float, min_documents: int) -> DataFrame:
    """Return a map from signal to ``low`` and ``high`` thresholds for each ``peers`` group (language and source)."""
    ratios = ", ".join(f"'{name}', {signal.ratio}" for name, signal in SIGNALS.items())
    signals_df = metrics_df.selectExpr(
        "peers", "language", f"stack({len(SIGNALS)}, {ratios}) AS (signal, value)"
    )
    source_sketches = store(
        sketches.sketch(signals_df, ["peers", "language", "signal"], "value")
    )

    def estimate_quartiles(level: str, *keys: str) -> DataFrame:
        estimates_df = sketches.estimate_quantiles(
            sketches.merge(source_sketches, keys), keys, lower=0.25, upper=0.75
        )
        return estimates_df.select(*keys, F.struct("n", "lower", "upper").alias(level))

    quartiles_df = estimate_quartiles("own", "peers", "language", "signal")
    quartiles_df = skew_safe_join(
        quartiles_df,
        estimate_quartiles("lingual", "language", "signal"),
        ["language", "signal"],
    )
    quartiles_df = quartiles_df.join(
        F.broadcast(estimate_quartiles("overall", "signal")), "signal"
    )
    candidates = [
        F.when(F.col(level).n >= min_documents, F.col(level))
        for level in ("own", "lingual")
    ]
    baseline = F.coalesce(*candidates, "overall")
    min_iqr = F.create_map(
        *(
            F.lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.noise)
        )
    )
    margin = reach * F.greatest(
        baseline.upper - baseline.lower, min_iqr[F.col("signal")]
    )
    fence = F.struct(
        (baseline.lower - margin).alias("low"), (baseline.upper + margin).alias("high")
    )
    return quartiles_df.groupBy("peers").agg(
        F.map_from_entries(F.collect_list(F.struct("signal", fence))).alias("fences")
    )


def evaluate_quality(
    documents: DataFrame,
    reach: float = 3.0,
    min_documents: int = 100,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept`` and the signals flagged as ``outliers``.

    A text fails the base checks if it has no words or fewer than ``min_words``, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. These texts are excluded when computing the
    fences. Any other text is kept unless a signal is more than ``reach`` IQRs outside the quartiles of its language
    and source. Fences are inclusive. A group with fewer than ``min_documents`` documents falls back to the merged
    sketch of its language, then to that of the whole corpus.

    A null text is treated as empty, and a null ``lang`` or ``source`` is a regular grouping value. Texts are never
    truncated. Duplicate rows are counted and evaluated individually. Other columns are ignored, and empty input
    returns no rows.
    """
    metrics_udf = make_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS + EXTRA_METRICS)
    )
    metrics_df = documents.select(
        "doc_id",
        F.expr("struct(string(lang) AS lang, string(source) AS source) AS peers"),
        F.expr("struct(string(lang) AS lang) AS language"),
        metrics_udf(F.col("text").cast("string")).alias("measures"),
    )
    fail_condition = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    metrics_df = store(
        metrics_df.select("*", "measures.*")
        .drop("measures")
        .withColumn("base_failed", F.expr(fail_condition))
    )
    thresholds = materialize_with_stats(
        fences(metrics_df.where("NOT base_failed"), reach, min_documents)
    )

    def build_outlier_expr(name: str, signal: Signal) -> str:
        too_low = (
            f"{signal.ratio} < fences['{name}'].low"
            if signal.can_be_too_low
            else "false"
        )
        return (
            f"if({signal.ratio} > fences['{name}'].high OR {too_low}, '{name}', NULL)"
        )

    outlier_exprs = ", ".join(
        build_outlier_expr(name, signal) for name, signal in SIGNALS.items()
    )
    flagged_df = skew_safe_join(metrics_df, thresholds.join_side, "peers").withColumn(
        "outliers",
        F.expr(f"if(base_failed, array(), array_compact(array({outlier_exprs})))"),
    )
    return flagged_df.selectExpr(
        "doc_id",
        *METRICS,
        "base_failed",
        "NOT base_failed AND size(outliers) = 0 AS kept",
        "outliers",
    )
