import csv
import json
from datetime import datetime, timedelta, timezone

import pytest

from swelter.cli import main
from swelter.jobs import summary
from swelter.sources.topics import FolderTopic
from tests.rows import append_rows, messages, make_raw_payload
from tests.statements import JOBS


def test_enrich_supports_processing_time_in_custom_time_zone(spark, tmp_path):
    append_rows(tmp_path, "raw_messages", messages([make_raw_payload()]))
    path_args = [
        "--source",
        f"{tmp_path}/raw_messages.parquet",
        "--target",
        f"{tmp_path}/enriched",
    ]
    main(
        [
            "enrich",
            *path_args,
            "--progress",
            f"{tmp_path}/progress",
            "--processing-clock",
            "--zone",
            "+09:00",
        ],
        spark,
    )
    published = json.loads(
        FolderTopic(f"{tmp_path}/enriched").read(spark).first().payload
    )
    key_timestamp = datetime.fromisoformat(
        f"{published['date_id']} {published['time_id']}+09:00"
    )
    assert (
        timedelta(0)
        <= datetime.now(timezone.utc) - key_timestamp
        < timedelta(minutes=3)
    )


def test_job_accepts_parameters_as_cli_options(spark, small_warehouse, tmp_path):
    job_args = [
        "--today",
        "2025-10-19",
        "--period-grain",
        "month",
        "--period-measures",
        "humidity",
        "--daily-measures",
    ]
    output_args = ["--save", f"{tmp_path}/page", "--format", "csv"]
    main(
        ["dashboard_refresh", "--source", small_warehouse, *output_args, *job_args],
        spark,
    )
    rows = [
        row
        for part in (tmp_path / "page").glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    chart_points = {
        (row["panel"], row["label"], row["measure"]) for row in rows if row["label"]
    }
    assert chart_points == {
        ("period", "2025-9", "humidity"),
        ("period", "2025-10", "humidity"),
    }


def test_help_lists_every_job_with_summary(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and summary(job).endswith(".") for name, job in JOBS.items()
    )
