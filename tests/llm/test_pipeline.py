"""Test the output of each corpus pipeline stage and that it is the input to the next stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from syncgauge.llm.corpus import save_stage
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_document_rows,
    prose,
    write_documents,
)
from tests.tables import make_arrow_table


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [(doc_id, prose(200, doc_id)) for doc_id in range(30)]
    # The password is a fake test value.
    edge_cases = [
        (30, f"{prose(200, 30)} password=made-up-1"),
        (31, prose(20_000, 31), None, None),
    ]
    edge_cases += [(None, prose(200, 32)), clean[5]]
    low_quality = [
        (40, None),
        (41, ""),
        (42, "too short"),
        (43, prose(200, 43).replace(" ", " ### ")),
    ]
    duplicates = [(50, clean[0][1].capitalize()), (51, f"{clean[1][1]} and more")]
    table = make_arrow_table(
        DOCUMENTS_SCHEMA,
        make_document_rows(clean + edge_cases + low_quality + duplicates),
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["mine"] * len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")

    stage_dfs = []

    def spy_save_stage(df):
        stage_dfs.append(save_stage(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "save_stage", spy_save_stage)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(stage_df.columns == table.column_names for stage_df in stage_dfs[:-1])
    filtered, exact_deduplicated, near_deduplicated, redacted = (
        stage_df.collect() for stage_df in stage_dfs[:-1]
    )

    def sorted_ids(rows) -> list[int]:
        return sorted(-1 if row.doc_id is None else row.doc_id for row in rows)

    assert sorted_ids(filtered) == sorted([*range(-1, 32), 5, 50, 51])
    assert sorted_ids(exact_deduplicated) == [-1, *range(1, 32), 50, 51]
    assert (
        sorted_ids(near_deduplicated) == sorted_ids(redacted) == [-1, *range(1, 32), 50]
    )
    (changed_row,) = set(redacted) - set(near_deduplicated)
    assert changed_row.text.endswith(
        " password=[REDACTED]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert all(set(row[5:]) == {"mine"} for row in redacted)
    assert sorted_ids(row for row in packed if row.piece == 0) == sorted_ids(redacted)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
