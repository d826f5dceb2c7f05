"""Iterative recompression in Spark, using a global dictionary that assigns a symbol ID to every word, run and pair.

A chunk of texts is a *block*. In each round, every block requests IDs for the distinct keys that its next step
replaces: first its words, then alternately its runs and pairs. Spark assigns IDs to the distinct keys of all blocks
and joins them back. Each block requests a key only once, regardless of its frequency.

Two symbols share an ID only if they represent the same words, so passages with the same symbols are guaranteed to be
equal. The trade-off is that the whole corpus is shuffled in every round.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinfold.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix,
    packed,
    concat_ranges,
)
from pinfold.llm.recompression import (
    SymbolEncoder,
    anchor_windows,
    compute_step_keys,
    compute_signatures,
)
from pinfold.llm.tasks import Columns, map_chunks, map_slices, store
from pinfold.llm.words import Words
from pinfold.scale.joins import repartition_for_parallelism, skew_safe_join

LOOKUP_REQUEST_SCHEMA = "codes array<int>, keys array<binary>"
MEMBERS_SCHEMA = "doc_id array<long>, variant array<long>, counts array<long>"
# Passage positions are relative to the document. ``shift`` is that document's word offset within its ``block``.
PASSAGE_SCHEMA = "doc_id long, variant long, start long, end long, anchor long, block long, shift long"


def _build_lookup_request(
    keys: pa.Array, **extra_columns: pa.Array | np.ndarray
) -> Columns:
    """Dictionary-encode the keys into one row: the distinct ``keys`` and the ``codes`` that index into them."""
    encoded = keys.dictionary_encode()
    columns = {"codes": encoded.indices, "keys": encoded.dictionary, **extra_columns}
    return {
        name: to_list_array(values, [len(values)]) for name, values in columns.items()
    }


def _build_word_request(chunk: pa.RecordBatch) -> Columns:
    words = Words.split(chunk["text"])
    return _build_lookup_request(
        words.strings(),
        doc_id=chunk["doc_id"],
        variant=chunk["variant"],
        counts=words.counts,
    )


def _replay_lookups(block: pa.RecordBatch) -> tuple[np.ndarray, SymbolEncoder]:
    """Return the symbol IDs of a block's words and an encoder that replays later rounds' lookup results in order."""
    rounds = zip(block["names"].flatten(), block["codes"].flatten())
    # Mix the IDs bijectively so that their bits can assign each symbol to the left or right side of a pair.
    round_symbols = (
        mix(ids.values.to_numpy().view(np.uint64))[codes.values.to_numpy()]
        for ids, codes in rounds
    )
    return next(round_symbols), lambda *_: next(round_symbols)


def _build_step_request(block: pa.RecordBatch, step: int) -> Columns:
    keys = compute_step_keys(*_replay_lookups(block), step)
    return {
        "block": block["block"],
        **_build_lookup_request(packed(keys.ravel(), np.full(*keys.shape))),
    }


def _stretches(block: pa.RecordBatch, window: int, depth: int) -> Columns:
    (words, encoder), counts = (
        _replay_lookups(block),
        block["counts"].flatten().to_numpy(),
    )
    offsets = sizes_to_offsets(counts)
    runs = anchor_windows(
        words,
        concat_ranges(offsets[:-1], np.maximum(counts - window + 1, 0)),
        window,
        depth,
        encoder,
    )
    doc_indices = np.searchsorted(offsets, runs.first, "right") - 1
    return {
        **{
            name: block[name].flatten().take(doc_indices)
            for name in ("doc_id", "variant")
        },
        "start": runs.first - offsets[doc_indices],
        "end": runs.last + window - offsets[doc_indices],
        "anchor": runs.anchor.view(np.int64),
        "block": np.full(len(doc_indices), block["block"][0].as_py()),
        "shift": offsets[doc_indices],
    }


def _with_signatures(block: pa.RecordBatch, depth: int) -> Columns:
    (words, encoder), passages = _replay_lookups(
        block
    ), pa.RecordBatch.from_struct_array(block["passages"].flatten())
    starts, ends = (
        passages[bound].to_numpy() + passages["shift"].to_numpy()
        for bound in ("start", "end")
    )
    signatures = packed(*compute_signatures(words, starts, ends, depth, encoder))
    return {**dict(zip(passages.column_names, passages.columns)), "name": signatures}


@dataclass(frozen=True)
class DictionaryParse:
    """Texts parsed to ``depth``: each block's documents (``members``) and each round's lookup request and result."""

    members: DataFrame
    depth: int
    questions: tuple[DataFrame, ...] = ()
    answers: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, texts: DataFrame, depth: int) -> "DictionaryParse":
        """Parse a DataFrame with ``doc_id``, ``variant`` and ``text`` columns."""
        blocks = map_chunks(
            texts, _build_word_request, f"{LOOKUP_REQUEST_SCHEMA}, {MEMBERS_SCHEMA}"
        )
        blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
        parse = cls(blocks.drop("codes", "keys"), depth)._answered(blocks)
        for step in range(2 * depth):
            request = parse._on_blocks(
                partial(_build_step_request, step=step),
                f"block long, {LOOKUP_REQUEST_SCHEMA}",
            )
            parse = parse._answered(store(request))
        return parse

    def _answered(self, request: DataFrame) -> "DictionaryParse":
        """Resolve a lookup request and return the parse with that round appended. IDs never collide across rounds."""
        block_keys = request.selectExpr("block", "posexplode(keys) AS (code, key)")
        round_index = F.lit(len(self.answers))
        symbol_id = F.monotonically_increasing_id() * (2 * self.depth + 1) + round_index
        dictionary = store(
            block_keys.select("key").distinct().withColumn("name", symbol_id)
        )
        ids_by_code = F.expr(
            "sort_array(collect_list(struct(code, name))).name AS names"
        )
        result = store(
            skew_safe_join(block_keys, dictionary, "key", "inner")
            .groupBy("block")
            .agg(ids_by_code)
        )
        return replace(
            self,
            questions=(
                *self.questions,
                request.select("block", "codes", round_index.alias("round")),
            ),
            answers=(*self.answers, result.withColumn("round", round_index)),
        )

    def _on_blocks(
        self,
        func: Callable[[pa.RecordBatch], Columns],
        schema: str,
        extra_df: DataFrame | None = None,
    ):
        """Apply ``func`` to each block's lookup history, joined with ``extra_df`` on ``block`` if provided."""
        history = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            self.questions + self.answers,
        )
        lookup = F.expr(
            "struct(round, any_value(codes, true) AS codes, nvl(any_value(names, true), array()) AS names)"
        )
        rounds = (
            repartition_for_parallelism(history, "block")
            .groupBy("block", "round")
            .agg(lookup.alias("it"))
        )
        rounds_by_block = rounds.groupBy("block").agg(
            F.sort_array(F.collect_list("it")).alias("it")
        )
        blocks = rounds_by_block.select("block", "it.codes", "it.names")
        return map_slices(
            blocks if extra_df is None else blocks.join(extra_df, "block"),
            func,
            schema,
            n_rows=1,
        )

    def stretches(self, window: int) -> DataFrame:
        """Return one passage for each run of consecutive windows with the same ``anchor``."""
        return self._on_blocks(
            partial(_stretches, window=window, depth=self.depth),
            PASSAGE_SCHEMA,
            self.members,
        )

    def named(self, passages: DataFrame) -> DataFrame:
        """Add each passage's signature (the symbols that make it up) as the ``name`` column."""
        passage = F.struct(*StructType.fromDDL(PASSAGE_SCHEMA).names)
        grouped = passages.groupBy("block").agg(
            F.collect_list(passage).alias("passages")
        )
        return self._on_blocks(
            partial(_with_signatures, depth=self.depth),
            f"{PASSAGE_SCHEMA}, name binary",
            grouped,
        )
