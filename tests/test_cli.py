from __future__ import annotations

import pytest

from scoreloom import cli
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.tables import table_path
from tests import onnx_graphs
from tests.helpers import get_file_mtimes
from tests.odd_tables import write_table


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its stdout and stderr."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: str, status: int = 0) -> str:
        assert cli.main(["--lake", lake.root, *args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_end_to_end_from_empty_lake_to_production_scoring(run, lake, odd_dir, tmp_path):
    run("generate", "2025-03-01", "--until", "2025-03-02", "--rows", "500")
    assert "|A       |25.0 " in run("usage-features", "2025-03-01")
    assert "num_products" in run("screen", "2025-03-01")
    assert "|400    |100   |17 " in run("prepare", "2025-03-01", "--strict")
    assert "has no version" in run("score", "2025-03-02", status=1)
    run("train", "2025-03-01", "--candidates", "linear_regression")
    assert "Low Risk ->" in run("score", "2025-03-02")

    run("set-stage", "1", "Staging")
    run("promote")
    assert "Production" in run("versions")
    assert "Production" in run(
        "score", "2025-03-03", "--by-stage", "--fallback", "previous-day"
    )
    assert "|ok " in run("answer", table_path(odd_dir, "scoring_requests"))
    assert "|ok " not in run(
        "answer", table_path(odd_dir, "scoring_requests"), "--by-stage"
    )

    write_csv(
        lake.raw_customers.read().drop("ds", "churn_probability"),
        str(tmp_path / "file"),
    )
    run("score-file", str(tmp_path / "file"), str(tmp_path / "scored"))
    assert get_file_mtimes(str(tmp_path / "scored"))
    assert "|2            |test " in run("cycle", "spring")
    assert "predictions/prediction_date=2025-03-03" in run("--show", "99", "inventory")


def test_registers_and_backtests_external_models(run, lake, odd_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(onnx_graphs.stumps(1, [(0, 2.5, 0.25, 0.5)]))
    run("generate", "2025-03-01", "--rows", "50")
    for _ in range(2):
        run(
            "register-model",
            str(tmp_path / "model.onnx"),
            "2025-02-01",
            "--inputs",
            "engagement_score",
        )
    run("register-trees", odd_dir)
    assert (
        run("backtest", "2025-03-01").count("|2025-03-01|")
        == lake.registry.versions.count()
        == 5
    )


@pytest.mark.parametrize(
    "arguments", [["versions"], ["query", "tables", "scoring.no_such_query"]]
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
