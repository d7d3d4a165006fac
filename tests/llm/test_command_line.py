"""Test the corpus CLI in-process."""

from tripmill.llm import __main__ as command_line


def test_writes_result_as_parquet(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents([(1, "some words"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(["document_fingerprints", str(tmp_path), str(tmp_path / "out")])
    output_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert {row.doc_id: len(row.fingerprint) for row in output_rows} == {1: 1, 2: 0}
