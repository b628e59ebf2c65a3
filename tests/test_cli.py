from scorewise.__main__ import JOBS, main


def test_every_job_takes_session_and_folder():
    import inspect
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_cli_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "rfm")
    assert main(["rfm", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["CustomerId", "Recency", "Frequency", "Monetary"]
