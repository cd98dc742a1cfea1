"""Tests for each stage of the corpus pipeline. The texts and email address are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laneledger.runtime import checkpoint, shared_folder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    generate_prose,
    build_documents_df,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    bodies = [generate_prose(n, 120) for n in range(12)] + [generate_prose(99, 40_000)]
    texts = [f"{body}\nShare this page" for body in bodies]
    texts += [
        f"{bodies[0]} again",
        f"{generate_prose(50, 60)} jo@example.org",
        generate_prose(51, 90).replace(" ", "## "),
    ]
    docs_df = build_corpus(spark, texts + EDGE_CASE_TEXTS).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "lang": F.lit(None).cast("string"),
            "n_lines": F.lit("x"),
        }
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter("n_chars != length(text) OR n_lines != 'x'").isEmpty()
        outputs.append({row.doc_id: row.text for row in docs_df.collect()})

    clean_texts = dict(enumerate(bodies))
    assert outputs == [
        dict(enumerate(texts[:15])),
        clean_texts | {13: texts[13], 14: texts[14]},
        clean_texts | {14: texts[14]},
        clean_texts | {14: f"{generate_prose(50, 60)} [EMAIL]"},
    ]
    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir).collect()
    assert {row.doc_id for row in packed_rows} == {*clean_texts, 14}


@pytest.mark.parametrize(
    ("texts", "packed"), [([], []), ([generate_prose(1, 50)] * 3 + [None], [0])]
)
def test_full_run_cleans_up_intermediate_files(spark, tmp_path, texts, packed):
    build_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    existing_files = set(Path(shared_folder(spark)).rglob("part-*"))
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == packed
    new_files = set(Path(shared_folder(spark)).rglob("part-*")) - existing_files
    assert {path.parent.name.partition("-")[0] for path in new_files} == {"sequences"}


def test_deduplication_keeps_one_intact_copy_regardless_of_duplicate_count(
    spark, sample_dir
):
    originals = [
        "\n".join(generate_prose(10 * n + line, 60) for line in range(5))
        for n in range(4)
    ]
    texts = originals + originals[:1] * 8 + originals[1:2] * 9 + originals[2:3] * 999
    texts += [f"{originals[3]}\nRevision {index % 2}" for index in range(30)]
    docs_df = build_corpus(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs_df = checkpoint(stage(spark, docs_df, sample_dir))
    assert collect_by_doc_id(docs_df, "text") == [
        *originals,
        "Revision 0",
        "Revision 1",
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [3, 3, 3]),
        ("line_dedup", [3, 3, 3]),
        ("near_duplicates", [0, 1, 2, 3, 3, 3]),
        ("pii", [0, 1, 2, 3, 3, 3]),
        ("packing", [0, 1, 2, 3, 3, 3]),
    ],
)
def test_each_stage_handles_nulls_blanks_and_duplicate_ids(
    spark, sample_dir, name, ids
):
    rows = [(0, None), (1, ""), (2, " \n\t"), (None, generate_prose(1, 60))]
    rows += [
        (3, generate_prose(2, 60)),
        (3, generate_prose(2, 60)),
        (3, generate_prose(3, 60)),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, build_documents_df(spark, rows), sample_dir
    )
    assert sorted(row.doc_id for row in result_df.collect()) == ids
