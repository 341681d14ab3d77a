from tests.llm.support import documents
from tests.support import assert_rows_equal
from ticscope.llm.cli import main


def test_runs_job_with_cli_options(spark, tmp_path):
    documents(spark, ["Menu\none", "two\nMenu"], sources=["a", "b"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        main(
            [
                "boilerplate_removal",
                str(tmp_path),
                "--min-sites",
                "2",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), [(0, "one", 1), (1, "two", 1)]
    )


def test_reports_missing_vocabulary_without_traceback(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert main(["byte_pair_round_trip", str(tmp_path)]) == 1
    assert "Set TOKENIZER_DIR" in capsys.readouterr().err
