from docferry.llm import __main__ as command_line
from tests.helpers import assert_rows_equal, frame


def test_cli_writes_job_output_to_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    pages = [(1, "/a", "<nav>Home</nav><p>Fish &amp; chips</p>")]
    frame(spark, "page_id long, url string, html string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    command_line.main(["page_texts", str(tmp_path), "--output", f"{tmp_path}/texts"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/texts"), [(1, "/a", "Fish & chips", 12)]
    )
