"""Tests for the command-line interface."""

import pytest

from tests.builders import make_messages_df, make_quote_rows, make_ticks_df, values
from tickscale.analytics.tracking import latest_states
from tickscale.batch.trend_archive import TrendArchive
from tickscale.cli import main
from tickscale.plans.catalog import QUERIES
from tickscale.sources.topics import FolderTopics

PRICES = [100, 102, 100.5]


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_writes_its_result(spark, odd_market, tmp_path):
    main(
        [
            "query",
            "overshoot_latest",
            "--data",
            odd_market,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    expected_df = QUERIES["overshoot_latest"](spark, odd_market)
    assert values(spark.read.parquet(f"{tmp_path}/result"), "*") == values(
        expected_df, "*"
    )


def test_live_reads_arguments_from_file(spark, tmp_path):
    make_messages_df(spark, make_quote_rows(PRICES)).write.parquet(
        f"{tmp_path}/in/topic=quotes"
    )
    args = [
        f"--source={tmp_path}/in",
        f"--output={tmp_path}/out",
        f"--checkpoint-dir={tmp_path}/saved",
        "--application-id=desk",
        "--quote-topic=quotes",
        "--scales=1",
    ]
    (tmp_path / "desk.args").write_text("\n".join(args))
    main(["live", "feeds", f"@{tmp_path}/desk.args", "--once"])
    events_df = FolderTopics(f"{tmp_path}/out").read(spark, "dchange")
    assert values(events_df, "msg_key", "seq") == [
        ("EUR_USD_1.0", 1),
        ("EUR_USD_1.0", 3),
    ]
    assert (tmp_path / "saved/desk/feeds").is_dir()


def test_live_resumes_without_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    def fake_conf_get(conf, name, *default, original_get=type(spark.conf).get):
        overrides = {
            "spark.checkpoint.dir": None,
            "spark.sql.warehouse.dir": f"{tmp_path}/warehouse",
        }
        return (
            overrides[name] if name in overrides else original_get(conf, name, *default)
        )

    monkeypatch.setattr(type(spark.conf), "get", fake_conf_get)
    for quotes in (make_quote_rows(PRICES)[:2], make_quote_rows(PRICES)[2:]):
        make_messages_df(spark, quotes).write.mode("append").parquet(
            f"{tmp_path}/in/topic=pricing"
        )
        main(
            [
                "live",
                "feeds",
                f"--source={tmp_path}/in",
                f"--output={tmp_path}/out",
                "--once",
            ]
        )
    events_df = FolderTopics(f"{tmp_path}/out").read(spark, "dchange")
    assert values(events_df.where("msg_key = 'EUR_USD_1.0'"), "seq") == [(1,), (3,)]


def test_live_initializes_from_saved_states(spark, tmp_path):
    latest_states(make_ticks_df(spark, PRICES[:2]), [1.0]).write.parquet(
        f"{tmp_path}/states"
    )
    make_messages_df(spark, make_quote_rows(PRICES[2:])).write.parquet(
        f"{tmp_path}/in/topic=pricing"
    )
    dir_by_option = {
        "source": "in",
        "output": "out",
        "checkpoint-dir": "saved",
        "saved-states": "states",
    }
    path_args = (
        f"--{option}={tmp_path}/{name}" for option, name in dir_by_option.items()
    )
    main(["live", "directional-changes", *path_args, "--scales=1", "--once"])
    events_df = spark.read.parquet(f"{tmp_path}/out")
    assert values(events_df, "direction", "prev_ext", "is_seed") == [(-1, 102, False)]


def test_table_job_rejects_kafka_sink():
    with pytest.raises(SystemExit, match="writes to a folder"):
        main(["live", "bars", "--source=in", "--output=kafka://broker.invalid:9092"])


def test_backfill_writes_both_feeds(spark, tmp_path):
    make_messages_df(spark, make_quote_rows(PRICES)).write.parquet(f"{tmp_path}/log")
    main(
        [
            "backfill",
            f"--input={tmp_path}/log",
            f"--output={tmp_path}/out",
            "--scales=1",
        ]
    )
    feeds_df = spark.read.parquet(f"{tmp_path}/out/feeds")
    assert values(feeds_df.groupBy("feed").count(), "*") == [
        ("dchange", 2),
        ("overshoot", 3),
    ]


def test_update_writes_run_to_archive(spark, tmp_path):
    make_ticks_df(spark, PRICES).write.parquet(f"{tmp_path}/new")
    path_args = [f"--input={tmp_path}/new", f"--archive={tmp_path}/out"]
    main(["update", *path_args, "--run=1", "--scales=1"])
    assert values(TrendArchive(spark, f"{tmp_path}/out").events(), "seq", "run") == [
        (1, 1),
        (3, 1),
    ]
