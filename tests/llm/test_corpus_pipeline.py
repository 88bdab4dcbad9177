"""The corpus pipeline end to end on small and odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from keyflow.llm.tables import stored


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_what_they_should(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, f"{data_root}/{folder}"), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    assert docs.filter("text rlike '@mail[0-9]+[.]example[.]com'").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id").distinct()
    assert packed.count() == counts[-1]


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
