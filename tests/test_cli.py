"""The commands that a scheduler runs."""

import json
import os

import pytest

from quayside import UpdatableTable
from quayside.cli import main
from tests.compare import assert_rows_equal


def only_positive(rows):
    return rows.filter("n > 0")


def test_ingest_then_publish(spark, landing, target, tmp_path, capsys):
    (landing / "a.csv").write_text("the id;n\n1;5\n1;5\n2;-1")
    feed = {
        "source": str(landing),
        "target": target,
        "delimiter": ";",
        "keys": ["the id"],
    }
    feeds = {
        "good": feed | {"transform": f"{__name__}:only_positive"},
        "bad": feed | {"keys": []},
    }
    (tmp_path / "feeds.json").write_text(json.dumps(feeds))

    assert main(["ingest", str(tmp_path / "feeds.json")], spark) == 1
    good, bad = map(json.loads, capsys.readouterr().out.splitlines())
    assert (good["rows_read"], good["rows_stored"], bad["status"]) == (3, 1, "failed")

    assert (
        main(["publish", target, "from_cli", "--column", "the_id", "varchar(9)"], spark)
        == 0
    )
    assert_rows_equal(spark.table("from_cli"), [("1",)])


def test_fetch(spark, landing, tmp_path, capsys):
    (landing / "a").write_text("x")
    os.utime(landing / "a", (1, 1))
    for _ in range(2):
        assert (
            main(["fetch", str(landing), f"{tmp_path}/to", f"{tmp_path}/marks"], spark)
            == 0
        )
    assert capsys.readouterr().out == "fetched 1 files\nfetched 0 files\n"


def test_backfill_then_compact(spark, data_root, target, capsys):
    source = str(data_root / "sf0.001" / "readings.parquet")
    period = (
        "--time obs_time --start 2024-01-01 --end 2024-02-01 --step-days 10".split()
    )
    for options in ([], ["--reload", "1"], ["--refresh"]):
        assert main(["backfill", source, target, *period, *options], spark) == 0
    assert main(["compact", target], spark) == 0
    assert capsys.readouterr().out == "merged 0 small files\n"
    january = spark.read.parquet(source).filter(
        "trunc(obs_time, 'month') = '2024-01-01'"
    )
    assert UpdatableTable(spark, target).read().count() == january.count()


def test_job(spark, data_root, target):
    command = ["job", "publishing.serving_overflow_audit", str(data_root / "sf0.001")]
    assert main([*command, "--output", target], spark) == 0
    assert spark.read.parquet(target).count() == 8


def test_the_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    listed = capsys.readouterr().out
    assert "orders.ingest_csv_orders\n    Load the order files" in listed
    assert "orders_feed" not in listed
