"""Each pipeline stage applies its changes to the corpus. The email address here is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.odd_corpus import make_document, prose, write_documents
from tests.support import to_multiset, collect_column


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    pii_text = prose(4) + " Write to ada@example.org today."
    rows = [
        make_document(0, "Too short."),
        make_document(1, prose(1) + "\nHome | News | About", "rare"),
        make_document(2, prose(1).replace(" ", "  ")),
        make_document(3, prose(3).replace(" ", "### ")),
        make_document(4, pii_text, "rare"),
        *(make_document(doc_id, prose(doc_id)) for doc_id in range(5, 45)),
    ]
    result = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows), f"{tmp_path}/out"
    )
    cleaned, deduplicated, redacted, mixed = (
        to_multiset(spark.read.parquet(f"{tmp_path}/out/{name}.parquet"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    cleaned_doc = make_document(1, prose(1), "rare")
    redacted_doc = make_document(
        4, pii_text.replace("ada@example.org", "[EMAIL]"), "rare"
    )
    assert cleaned == to_multiset([cleaned_doc, rows[2], *rows[4:]])
    assert deduplicated == to_multiset([cleaned_doc, *rows[4:]])
    assert redacted == to_multiset([cleaned_doc, redacted_doc, *rows[5:]])
    assert mixed[cleaned_doc] == mixed[redacted_doc] == 3
    assert mixed.keys() < redacted.keys()
    assert sorted(collect_column(result, "doc_id")) == sorted(
        row[0] for row in mixed.elements()
    )
    assert "[</w> email</w> ]</w>" in result.filter("doc_id = 4").first().decoded_text


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, "")
    assert {*result.select("kept", "spans", "size", "text_hash").collect()} == {
        ("mine",) * 4
    }
    assert name == "bpe" or result.dtypes == odd_docs.dtypes
    assert stage(spark, no_docs, "").isEmpty()
