"""Toxicity scoring with a bidirectional GRU with attention, trained on labelled documents.

Spark draws a bounded sample of the labelled documents and partitions it into shards. In each training step, every
shard backpropagates through all windows of its part of the batch, and the gradients are summed. Scoring is one pass
over all windows of all texts, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.llm.arrays import combine, ngram_fingerprints
from pinfold.llm.gru import Weights, sigmoid
from pinfold.llm.optimizers import Adam, DualAveraging
from pinfold.llm.tasks import (
    Columns,
    map_chunks,
    map_partitions,
    store,
    make_text_udf,
    select_texts,
)
from pinfold.llm.window_classifier import ForwardPass, initialize_weights
from pinfold.llm.words import ALPHANUMERIC, Words

MIN_HASHES = ["min_hash_1", "min_hash_2"]
MIN_HASH_WORDS = 8
# Each shard returns one gradient of under 3 MB per step.
MAX_SHARDS = 16
NETWORK_LEARNING_RATE = 0.05
# The short training run leaves the model underconfident, so logits are scaled by this factor before adding the prior.
CONFIDENCE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Without ``weights``, every text that contains words scores ``base_rate``.

    ``prior`` corrects for class rebalancing: the log odds of a toxic text in the corpus minus those in a training batch.
    """

    base_rate: float
    weights: Weights | None = None
    prior: float = 0.0

    def _judge(self, texts: pa.Array) -> Columns:
        if self.weights is None:
            return {
                "score": self.base_rate * (Words.split(texts, ALPHANUMERIC).counts > 0)
            }
        logits, starts = ForwardPass(texts, self.weights).classify()
        scores = sigmoid(CONFIDENCE * logits + self.prior) * (starts >= 0)
        return {"score": scores, "worst_window": pa.array(starts, mask=starts < 0)}

    def judge(self, text: Column) -> Column:
        """Return a struct of the text's ``score`` and ``worst_window``, the word offset of its most toxic window."""
        return make_text_udf(self._judge, "score double, worst_window long")(
            F.make_valid_utf8(text.cast("string"))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, with a ``score`` from 0 to 1 and ``worst_window`` based only on its text.

        A text that is null or has no words scores 0. Texts are never truncated, and ties for the worst window go to
        the first. Duplicate rows and null IDs are scored normally, other columns are ignored, and empty input
        returns no rows.
        """
        return documents.select(
            "doc_id", self.judge(F.col("text")).alias("judged")
        ).select("doc_id", "judged.*")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows whose :meth:`score` is below the threshold, preserving all columns."""
        return documents.where(self.judge(F.col("text")).score < threshold)


def _with_min_hashes(chunk: pa.RecordBatch) -> Columns:
    words = Words.split(chunk["text"], ALPHANUMERIC)
    starts = words.window_starts(MIN_HASH_WORDS)
    shingles = ngram_fingerprints(words.fingerprints(), MIN_HASH_WORDS)[starts]
    doc_indices = words.owners()[starts]
    columns = dict(zip(chunk.column_names, chunk.columns))
    for hash_seed, name in enumerate(MIN_HASHES):
        min_hashes = chunk["draw"].to_numpy().copy()
        np.minimum.at(
            min_hashes, doc_indices, combine(shingles, hash_seed).view(np.int64)
        )
        columns[name] = pa.array(min_hashes)
    return {name: column.filter(words.counts > 0) for name, column in columns.items()}


def _limit_per_class(df: DataFrame, max_toxic: int, max_clean: int) -> DataFrame:
    """Take at most ``max_toxic`` toxic rows and ``max_clean`` clean rows, in ``draw`` order."""
    by_class = [
        df.where(f"label = {label}").orderBy("draw").limit(n)
        for label, n in enumerate([max_clean, max_toxic])
    ]
    return DataFrame.union(*by_class)


def _sample(
    texts: DataFrame, labels: DataFrame, sample_rows: int, seed: int
) -> DataFrame:
    """Sample labelled texts that contain words and remove near-duplicates.

    Without deduplication, the model would associate every word of a large toxic cluster with toxicity.
    """
    hashed_labels = labels.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    sampled_labels = _limit_per_class(
        hashed_labels, sample_rows // 4, sample_rows - sample_rows // 4
    ).drop("draw")
    row = F.expr(
        f"struct(label, xxhash64({seed}, text) AS draw, make_valid_utf8(text) AS text)"
    )
    # Keep one text per ID so that the sample size stays bounded.
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(row).alias("row"))
        .select("row.*")
    )
    schema = "label int, draw long, text string, " + ", ".join(
        f"{name} long" for name in MIN_HASHES
    )
    sample = store(map_chunks(sample, _with_min_hashes, schema))
    representatives = sample.select(F.struct("draw", "label", *MIN_HASHES).alias("row"))
    for name in MIN_HASHES:
        representatives = representatives.groupBy(f"row.{name}").agg(
            F.min("row").alias("row")
        )
    n_shards = min(texts.sparkSession.sparkContext.defaultParallelism, MAX_SHARDS)
    deduped = sample.join(
        F.broadcast(representatives.select("row.draw", "row.label")),
        ["draw", "label"],
        "left_semi",
    )
    return store(
        deduped.drop(*MIN_HASHES).repartition(n_shards, "draw").dropDuplicates(["draw"])
    )


def _shard_gradients(
    chunks: Iterator[pa.RecordBatch], weights: Weights
) -> Iterator[Columns]:
    totals = {}
    for chunk in chunks:
        for name, gradient in (
            ForwardPass(chunk["text"], weights)
            .gradients(chunk["label"].to_numpy())
            .items()
        ):
            totals[name] = totals.get(name, 0) + gradient
    yield {
        "name": list(totals),
        "gradient": [gradient.tobytes() for gradient in totals.values()],
    }


def compute_batch_gradients(batch: DataFrame, weights: Weights) -> Weights:
    """Compute gradients for a batch of ``text`` and ``label`` rows, summed within and then across partitions."""
    func = partial(_shard_gradients, weights=weights)
    partials = map_partitions(
        batch.select("text", "label").coalesce(MAX_SHARDS),
        func,
        "name string, gradient binary",
    )
    totals = {
        name: np.zeros_like(values)
        for name, values in (weights | {"noise": weights["table"][:, 0]}).items()
    }
    for name, gradient in zip(*partials.toArrow().columns):
        acc = totals[name.as_py()]
        acc += np.frombuffer(gradient.as_buffer(), acc.dtype).reshape(acc.shape)
    return totals


def _fit(sample: DataFrame, n_batches: list[int], steps: int, seed: int) -> Weights:
    """Train on one clean and one toxic mini-batch per step, cycling through each class independently."""
    weights = initialize_weights(seed)
    network_optimizer = Adam(weights)
    embedding_optimizer = DualAveraging(weights["table"])
    for step in range(steps):
        is_in_batch = (
            F.pmod(F.shiftright("draw", 1) - step, F.lit(n_batches)[F.col("label")])
            == 0
        )
        gradients = compute_batch_gradients(sample.where(is_in_batch), weights)
        if gradients["noise"].any():
            embedding_optimizer.step(gradients.pop("table"), gradients.pop("noise"))
            network_optimizer.step(
                gradients, NETWORK_LEARNING_RATE * (1 - step / steps)
            )
    return weights


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 16_000,
    batch_size: int = 1024,
    steps: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``sample_rows`` labelled documents, up to ``sample_rows // 4`` toxic.

    Each batch has up to about ``batch_size`` texts, half from each class. Training runs for ``steps`` batches, or
    more if needed to cover the whole sample.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and IDs, labels without a document and texts
    without words are excluded. An ID with conflicting labels is toxic, and an ID with several texts contributes one.
    If the sample does not contain both classes, training is skipped and every text with words scores the fraction
    of labels that are toxic, or 0 if there are no labels.
    """
    texts = select_texts(documents)
    labels = store(
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.expr("int(boolean(toxic))")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    base_rate = labels.agg(F.avg("label")).first()[0] or 0.0
    sample = _sample(texts, labels, sample_rows, seed)
    class_counts = [
        count for _, count in sorted(sample.groupBy("label").count().collect())
    ]
    if len(class_counts) < 2:
        return ToxicityModel(base_rate)
    n_batches = [math.ceil(2 * count / batch_size) for count in class_counts]
    clean_per_batch, toxic_per_batch = np.divide(class_counts, n_batches)
    prior = math.log(base_rate / (1 - base_rate) * clean_per_batch / toxic_per_batch)
    return ToxicityModel(
        base_rate, _fit(sample, n_batches, max(steps, *n_batches), seed), prior
    )
