from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import (
    find_connected_components,
    find_plain_pii_spans,
    find_benchmark_overlaps,
    get_sequence_lengths,
)
from tests.llm.corpus import assert_rows, encode_reference_ids, read_rows, write_tables
from tillroll.cli import find_jobs_in_modules, main
from tillroll.llm import queries
from tillroll.llm.queries import read_table
from tillroll.session import keep


def test_each_stage_processes_previous_stage_output(spark, tables):
    results = [read_table(spark, tables, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(keep(stage(spark, results[-1], tables)))
    raw, identified, deduped, clean, redacted, chunks = (
        result.collect() for result in results
    )

    rejected = Counter(raw) - Counter(identified)
    assert Counter(identified) <= Counter(raw)
    assert all(any(map(str.isalpha, row.text)) for row in identified)
    assert all(len(set((row.text or "").split())) < 12 for row in rejected)

    component_by_row = dict(
        zip(identified, find_connected_components([row.text for row in identified]))
    )
    assert sorted(component_by_row[row] for row in deduped) == sorted(
        set(component_by_row.values())
    )

    overlaps = find_benchmark_overlaps(
        [row.text for row in deduped], read_rows(tables, "benchmark", "item_id", "text")
    )
    assert Counter(clean) == Counter(
        row
        for row, (size, hits, _) in zip(deduped, overlaps)
        if not hits or 20 * hits < size
    )

    assert Counter(row.doc_id for row in redacted) == Counter(
        row.doc_id for row in clean
    )
    assert Counter(
        row for row in clean if not find_plain_pii_spans(row.text)
    ) <= Counter(redacted)
    assert all(
        not find_plain_pii_spans(row.text) and row.n_chars == len(row.text)
        for row in redacted
    )

    assert sum(get_sequence_lengths(chunks)) == sum(
        len(encode_reference_ids(row.text, 0)) for row in redacted
    )
    assert_rows(corpus_pipeline.run(spark, tables), chunks)


def test_each_operator_is_exposed_as_cli_command(spark, tmp_path):
    source = write_tables(tmp_path, documents=[(1, "made.up@example.org")])
    output = str(tmp_path / "spans")
    assert len(find_jobs_in_modules(queries)) == 10
    main(
        ["personal_data_spans", source, "--output", output],
        find_jobs_in_modules(queries),
    )
    assert_rows(spark.read.parquet(output).select("spans"), [("email:0:19",)])
