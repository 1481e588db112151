import pytest

from innclime import cli
from innclime.plans.catalog import get_jobs
from innclime.sources.outputs import load_table
from innclime.sources.tables import read_table
from innclime.sources.topics import FolderTopic
from tests.comparing import assert_matches_reference_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs())
    assert all(len(line.split()) > 5 for line in lines)


def test_run_writes_report_under_job_name(sample_dir, folder):
    cli.main(["run", "day_list_gaps", "--data", sample_dir, "--out", folder.path])
    assert_matches_reference_sql(
        load_table(folder / "day_list_gaps"), "day_list_gaps", sample_dir
    )


def test_run_passes_options_to_job(sample_dir, folder):
    job = "warmest_hotels_per_country"
    cli.main(
        ["run", job, "--data", sample_dir, "--out", folder.path, "--option", "places=1"]
    )
    assert {row.place for row in load_table(folder / job).collect()} == {1}


@pytest.mark.parametrize("option", ["colour=red", "places=many"])
def test_invalid_option_exits_with_helpful_message(sample_dir, option):
    with pytest.raises(SystemExit, match="places"):
        cli.main(
            [
                "run",
                "warmest_hotels_per_country",
                "--data",
                sample_dir,
                "--option",
                option,
            ]
        )


def test_serve_reads_input_topics_and_publishes_to_output_topic(
    spark, sample_dir, folder
):
    args = [
        "serve",
        "--once",
        "--out",
        folder.path,
        "--publish-to",
        (folder / "means").path,
    ]
    for flag, table in (("hotels", "hotel"), ("days", "day"), ("weather", "weather")):
        FolderTopic(folder / flag).append(
            read_table(spark, sample_dir, f"{table}_messages")
        )
        args += [f"--{flag}", (folder / flag).path]
    cli.main(args)
    records = FolderTopic(folder / "means").read()
    assert 0 < records.count() == records.select("msg_key").distinct().count()
