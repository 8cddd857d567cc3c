"""The corpus pipeline over odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_run_over_a_data_folder(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 4096
    assert not set(packed.doc_id.dropna()) & {103, 104, 105, 106}
