from collections import Counter

import pytest

import corpus_pipeline
from ledgerloom.llm.corpus import SCHEMAS, read_corpus
from ledgerloom.llm.training import held_out
from ledgerloom.sources.scratch import materialize
from tests.llm import test_exact_dedup, test_near_dedup
from tests.llm.samples import documents, make_edge_case_rows, sha256, split_words
from tests.support import make_df


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    sample = (
        read_corpus(spark, corpus_dir)
        .selectExpr("doc_id + 1000", "text", "source")
        .collect()
    )
    docs = documents([*map(tuple, sample), *make_edge_case_rows()])
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        outputs[name] = docs.collect()

    def count_doc_ids(name):
        return Counter(row.doc_id for row in outputs[name])

    for doc_id, quality_label, _ in (
        read_corpus(spark, corpus_dir, "labels").filter(~held_out()).collect()
    ):
        assert (doc_id + 1000 in count_doc_ids("quality")) == quality_label
    for upstream, downstream, test_module in (
        ("quality", "exact_dedup", test_exact_dedup),
        ("exact_dedup", "near_dedup", test_near_dedup),
    ):
        reference_rows = test_module.by_brute_force(outputs[upstream]).elements()
        expected = Counter(
            doc_id for doc_id, _, _, is_kept, *_ in reference_rows if is_kept
        )
        assert count_doc_ids(downstream) == expected != count_doc_ids(upstream)
    deduped_words, mixed_words = (
        sum(len(split_words(r.text)) for r in outputs[n])
        for n in ("near_dedup", "mixing")
    )
    assert mixed_words == pytest.approx(1.5 * deduped_words, abs=15)
    decoded_hashes = Counter((row.doc_id, row.decoded_sha256) for row in outputs["bpe"])
    assert decoded_hashes == Counter(
        (row.doc_id, sha256(row.text)) for row in outputs["mixing"]
    )


def test_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        make_df(SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
