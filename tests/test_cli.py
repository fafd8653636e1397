"""The command line, from landed files to a dashboard."""

import json
from types import SimpleNamespace

import pytest

from tests import builders
from tests.builders import make_message, collect_rows, collect_column
from ticklane.cli import COMMANDS, build_parser, main
from ticklane.plans.dashboard.refresh import read_dashboard
from ticklane.plans.learning.examples import get_imported_tables
from ticklane.sources.dataset import table_path
from ticklane.sources.exports import write_json
from ticklane.sources.history import read_history
from ticklane.sources.log import read_log
from ticklane.sources.tables import Table, read_result
from ticklane.streaming.aggregates import latest_prices


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("ticklane.cli.build_session", lambda name: spark)


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_each_command_explains_itself(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_each_job_reads_what_the_one_before_wrote(spark, tiny_dir, tmp_path, capsys):
    model, log, history = (f"{tmp_path}/{name}" for name in ("model", "log", "trades"))
    frames = table_path(tiny_dir, "feed_frames")
    connections = table_path(tiny_dir, "feed_connections")

    run(
        "label",
        history=table_path(tiny_dir, "trade_history"),
        output=tmp_path / "training",
    )
    run(
        "train", examples=f"text:{tmp_path}/training/csv", model=model, trees=3, depth=3
    )
    run(
        "ingest",
        frames=frames,
        connections=connections,
        log=log,
        checkpoint=tmp_path / "ingest",
    )
    run("enrich", log=log, model=model, history=history, checkpoint=tmp_path / "enrich")
    run(
        "keep",
        table="latest-prices",
        log=log,
        output=tmp_path / "prices",
        checkpoint=tmp_path / "keep",
    )
    run("compact", history=history)
    run("train-on-history", history=history, model=model, trees=3, depth=3)
    run("rescore", history=history, model=model, output=history)
    run("report", name="quality", history=f"{history}*", output=tmp_path / "quality")
    run("dashboard", history=history, output=tmp_path / "dashboard", start="2025-01-01")
    run("show", table=tmp_path / "prices")

    assert "USDT" in capsys.readouterr().out
    published = read_log(
        spark,
        log,
        origin="received_at timestamp, frame_id bigint, frame_row bigint, pos int",
    )
    in_feed_order = collect_rows(
        published, "received_at", "frame_id", "frame_row", "pos", "message_id"
    )
    assert [row[-1] for row in in_feed_order] == list(range(len(in_feed_order)))
    assert collect_rows(read_result(spark, f"{tmp_path}/prices")) == collect_rows(
        latest_prices(read_history(spark, history))
    )
    messages = read_log(spark, log).count()
    assert collect_rows(
        Table(spark, f"{tmp_path}/quality").read(), "row_count", "unscored"
    ) == [(messages, 0)]
    shown = (
        read_dashboard(spark, f"{tmp_path}/dashboard")
        .filter("panel = 4")
        .groupBy()
        .sum("metric")
        .first()[0]
    )
    assert (
        0
        < shown
        == read_history(spark, history)
        .filter("symbol IS NOT NULL AND year(trade_date) = 2025")
        .count()
    )


BUYS_GO_UP = SimpleNamespace(
    score=lambda price, quantity, is_buy: {"prediction": int(is_buy)}
)


def test_the_live_job_takes_a_scorer_and_a_sink_of_the_users_own(spark, tmp_path):
    builders.log(
        spark, [make_message(), make_message(S="Sell"), make_message(p="NaN")]
    ).write.parquet(f"{tmp_path}/log")
    sink = {
        "sink_format": "orc",
        "sink_options": json.dumps({"path": f"{tmp_path}/out"}),
    }
    run(
        "enrich",
        log=tmp_path / "log",
        checkpoint=tmp_path / "progress",
        scorer=f"{__name__}:BUYS_GO_UP.score",
        **sink,
    )
    assert collect_column(
        spark.read.orc(f"{tmp_path}/out"), "prediction", by="side"
    ) == [0, 1, 0]


def test_a_users_own_csv_files_are_loaded_by_header_and_trained_on(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    lines = [
        "note,target,is_buy,quantity,price",
        *['"a,""b""",1,0,2,3'] * 9,
        "x,2,0,2,3",
    ]
    (tmp_path / "csv/own.csv").write_text("\n".join(lines))
    (tmp_path / "csv/other.csv").write_text("line_id,Price,quantity,is_buy\n7,1,1,1\n")
    run("load-csv", folder=tmp_path / "csv", output=tmp_path / "loaded")
    run(
        "train",
        examples=f"table:{tmp_path}/loaded",
        model=tmp_path / "model",
        trees=1,
        depth=1,
    )

    tables = get_imported_tables(spark, f"{tmp_path}/loaded")
    assert (
        collect_rows(
            tables.accepted().distinct(), "price", "quantity", "is_buy", "target"
        )
        == [(3.0, 2.0, 0.0, 1)] * 9
    )
    assert collect_column(tables.quarantined(), "outcome", by="line_id") == [
        "bad_value",
        "missing_column",
    ]
    assert collect_rows(
        read_result(spark, f"{tmp_path}/loaded/_refused"), "lacking"
    ) == [(["price", "target"],)]


def test_old_exports_are_listed_but_left_in_place(spark, tmp_path, capsys):
    for _ in range(3):
        write_json(spark.range(1), str(tmp_path))
    run("superseded", output=tmp_path)
    oldest, *newer = sorted(tmp_path.glob("commit=*"))
    assert capsys.readouterr().out.split() == [f"file:{oldest}"] and len(newer) == 2


INPUTS = {
    "catalog": "catalog_responses",
    "connections": "feed_connections",
    "frames": "feed_frames",
    "log": "trade_log",
    "history": "trade_history",
    "examples": "training_lines",
}


@pytest.mark.parametrize(
    ("command", "inputs", "output"),
    [
        ("universe", "catalog", "output"),
        ("instruments", "catalog", "output"),
        ("audit", "frames connections log", "output"),
        ("validate", "log", "output"),
        ("rollup", "log", "output"),
        ("backfill", "log", "history"),
        ("replay", "history", "log"),
        ("export", "history", "output"),
        ("dedupe", "history", "output"),
        ("merge", "history log", "output"),
        ("import-examples", "examples", "output"),
        ("drift", "examples history", "output"),
    ],
)
def test_a_batch_command_writes_where_it_is_told(
    tiny_dir, tmp_path, command, inputs, output
):
    run(
        command,
        **{option: table_path(tiny_dir, INPUTS[option]) for option in inputs.split()},
        **{output: tmp_path},
    )
    assert any(tmp_path.rglob("part-*"))
