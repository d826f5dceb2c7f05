"""Test that each pipeline stage removes exactly the content injected for it. All injected text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from pinfold.llm.tasks import store
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table
from tests.llm.test_toxicity import insert_insults, generate_labelled_texts
from tests.support import make_arrow_table, records

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(session, tmp_path):
    rng = random.Random(0)
    examples = generate_labelled_texts(rng, 300)
    original = generate_text(rng, 300)
    question = generate_text(rng, 15)
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text))
        for doc_id, (text, _) in enumerate(examples)
    ]
    rows += [
        (400, original),
        (401, apply_random_edits(rng, original, 2)),
        (402, original),
    ]
    rows += [
        (403, insert_insults(rng, generate_text(rng, 90))),
        (406, generate_text(rng, 100_000)),
    ]
    rows += [
        (404, f"{generate_text(rng, 80)} {question}"),
        (405, "log in with password=made.up.1234 today", "en", "a", 39),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 500), (None, "ka lo mi"), rows[1]]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    folder = write_corpus(tmp_path, labels=labels, benchmark=[(1, question)])

    docs = input_docs = table(session, rows, SCHEMAS["documents"])
    expected_ids = {row[0] for row in rows}
    removed_ids_by_stage = [
        {403, *(doc_id for doc_id, label in labels if label)},
        {401, 402},
        {404},
        set(),
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs, expected_ids = (
            store(stage(session, docs, folder)),
            expected_ids - removed_ids,
        )
        assert (
            docs.dtypes == input_docs.dtypes
            and {row["doc_id"] for row in records(docs)} == expected_ids
        )
    docs_by_id = {row["doc_id"]: row for row in records(docs)}
    assert docs.count() == len(expected_ids)
    assert (docs_by_id[405]["text"], docs_by_id[405]["n_chars"]) == (
        "log in with [REDACTED] today",
        28,
    )
    mixed = records(corpus_pipeline.STAGES[-1][1](session, docs, folder))
    assert mixed and all(
        row["text"] == docs_by_id[row["doc_id"]]["text"] for row in mixed
    )


def test_empty_tables_pass_through_all_stages(session, tmp_path):
    assert corpus_pipeline.run(session, write_corpus(tmp_path)).isEmpty()
