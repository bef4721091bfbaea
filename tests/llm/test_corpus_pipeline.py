"""The corpus pipeline's stored tables."""

import corpus_pipeline


def test_packed_sequences_are_stored_by_length(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    plain = corpus_pipeline.pack_tokens(spark, spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), "")
    assert packed.dtypes == plain.dtypes and packed.count() == plain.count()
    files = packed.select("length", "_metadata.file_path").distinct().collect()
    assert files and all(f"/length={r['length']}/" in r["file_path"] for r in files)
