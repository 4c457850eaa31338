import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
)
from tests.llm.test_packing import (
    assert_complete_and_contiguous,
    expected_ids,
    tokenise_texts,
)
from tests.support.compare import collect_sorted_rows

FIRST, LAST = -(2**63), 2**63 - 1
ALL_IDS = {FIRST, *range(14), 50, 51, LAST}
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": {FIRST, 11, 12, 13, 50, 51, LAST},
    "line_dedup": ALL_IDS - {13, LAST},
    "simhash_near_dedup": ALL_IDS - {1, 2, 13, LAST},
    "suffix_array_dedup": ALL_IDS - {13, LAST},
    "packing": ALL_IDS,
}


def write_labels(spark, data_dir, rows) -> str:
    labels(spark, "quality", rows).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: generate_text(n, 60 + n) for n in range(100)} | {
        100: generate_text(100, 3000)
    }
    dirty_texts = {
        200: generate_text(200, 99).replace(" ", " ### "),
        201: f"{generate_text(201, 60)}\n{clean_texts[1]}",
        202: f"{clean_texts[100]} more",
        203: f"{generate_text(203, 60)}<{clean_texts[2]}>",
    }
    documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    data_dir = write_labels(
        spark, tmp_path, [*((n, 1) for n in (*clean_texts, 203)), (200, 0)]
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    ids = tokenise_texts(
        clean_texts | {201: generate_text(201, 60), 203: f"{generate_text(203, 60)}<>"}
    )
    assert_complete_and_contiguous(pieces, ids, 4096)
    assert all(piece.ids == expected_ids(piece, ids) for piece in pieces)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    data_dir = write_labels(spark, tmp_path, [(n, 1) for n in ALL_IDS])
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result = stage(spark, docs_df, data_dir)
    empty_result = stage(spark, documents(spark, []), data_dir)
    assert empty_result.isEmpty()
    if name == "packing":
        assert {row.doc_id for row in result.collect()} == EXPECTED_EDGE_CASE_IDS[name]
    else:
        assert result.dtypes == empty_result.dtypes == docs_df.dtypes
        expected = [
            (doc_id, None, *CONFLICTING_COLUMNS)
            for doc_id in sorted(EXPECTED_EDGE_CASE_IDS[name])
        ]
        assert collect_sorted_rows(result.drop("text", "n_chars")) == expected
