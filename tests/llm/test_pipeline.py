"""Check that each corpus pipeline stage correctly transforms the previous stage's output."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from fleetspark.llm.frames import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    table,
    split_words,
)


def write_inputs(session, folder, rows, trusted_ids):
    make_documents_df(session, rows).write.parquet(str(folder / "documents.parquet"))
    labels_df = table(
        session,
        [(doc_id, 1, 0) for doc_id in trusted_ids],
        doc_id=pa.int64(),
        quality=pa.int32(),
        toxic=pa.int32(),
    )
    labels_df.write.parquet(str(folder / "labels.parquet"))


def test_each_stage_produces_expected_output(session, tmp_path):
    rng = random.Random(1)
    texts = [generate_words(rng, 300) for _ in range(90)] + [
        generate_words(rng, 12) for _ in range(30)
    ]
    rows = [
        (doc_id, " ".join(words), "en", ("a", "b", None)[doc_id % 3])
        for doc_id, words in enumerate(texts)
    ]
    # Add a fake credential and deliberately garbled text.
    rows[7] = (7, f"{rows[7][1]} password=Zq8vK3pLm2", "en", "b")
    rows += [
        (200, "$$$ zz### q!! " * 30, "en", "a"),
        (201, " ".join(apply_random_edits(rng, texts[5], 2)), "en", "b"),
        rows[9],
    ]
    rows += [(doc_id, text, None, None) for doc_id, text in EDGE_CASE_TEXTS]
    write_inputs(session, tmp_path, rows, range(20, 120))

    stage_dfs = [make_documents_df(session, rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(session, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[:-1]
    )
    assert raw - filtered == Counter([200, *dict(EDGE_CASE_TEXTS)])
    assert filtered - deduplicated == Counter([201, 9]) and redacted == deduplicated
    assert (
        stage_dfs[3].filter("doc_id = 7").first().text.endswith(" password=[REDACTED]")
    )
    assert set(mixed) < set(deduplicated) and set(mixed.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in stage_dfs[-1].filter("start = 0").collect())
        == mixed
    )
    assert Counter(corpus_pipeline.run(session, str(tmp_path)).collect()) == Counter(
        stage_dfs[-1].collect()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_accept_edge_cases_rejected_by_first_stage(session, stage):
    results = stage(
        session, make_documents_df(session, EDGE_CASE_TEXTS * 2), "unused"
    ).collect()
    assert {row.doc_id for row in results} >= {
        doc_id for doc_id, text in EDGE_CASE_TEXTS if split_words(text)
    }


def test_empty_input_returns_no_sequences(session, tmp_path):
    write_inputs(session, tmp_path, [], [])
    assert corpus_pipeline.run(session, str(tmp_path)).isEmpty()
