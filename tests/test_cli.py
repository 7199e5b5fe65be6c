from pathlib import Path

import pytest

from rarescore.cli import main
from rarescore.queries.common import PROCESSED_TABLES, input_paths
from tests.invented_tables import make_csv_header, make_csv_line
from tests.support import load, read_score_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inputs(invented_dir):
    return input_paths(invented_dir, PROCESSED_TABLES)


def test_passes_options_to_job_and_reports_errors_on_stderr(inputs, output, capsys):
    command = [
        "rounds",
        *inputs,
        output,
        "--rounds",
        "2",
        "--max-depth",
        "1",
        "--single-file",
    ]
    assert main(command) == 0
    assert len(list(Path(output).glob("rounds/*/*.csv"))) == 2
    assert read_score_files(f"{output}/rounds/round_no=1").score.nunique() == 2
    assert main(command) == 2
    assert "already exists" in capsys.readouterr().err
    assert main([*command, "--resume"]) == 0


def test_fit_score_and_evaluate(invented_dir, inputs, tmp_path, output, capsys):
    model_dir = str(tmp_path / "model")
    assert main(["fit", inputs[0], model_dir, "--rounds", "1", "--no-deduplicate"]) == 0
    assert main(["score", model_dir, inputs[1], output]) == 0
    assert (
        main(["evaluate", f"{output}/scores", f"{invented_dir}/outcomes.parquet"]) == 0
    )
    assert "private: AUC 0." in capsys.readouterr().out


def test_check_returns_nonzero_exit_code_for_invalid_inputs(inputs, output, capsys):
    assert main(["check", *inputs, output]) == 1
    assert "id_in_both: 6" in capsys.readouterr().out


def test_merge_and_export_produce_training_and_scoring_extracts(tmp_path, output):
    landing_dir = tmp_path / "landing"
    merged_dir = str(tmp_path / "merged")
    landing_dir.mkdir()
    landing_files = {
        "first.csv": [
            make_csv_header(),
            make_csv_line(1, var38=5),
            make_csv_line(2, var38=6),
        ],
        "second.csv": [make_csv_header("target"), make_csv_line(1, 0, var38=7)],
    }
    for name, lines in landing_files.items():
        (landing_dir / name).write_text("\n".join(lines))
        assert main(["merge", str(landing_dir), merged_dir]) == 0
    assert main(["export", merged_dir, output]) == 0
    assert load(output, "training")[["id", "var38", "target"]].to_numpy().tolist() == [
        [1, 7, 0]
    ]
    assert load(output, "scoring")[["id", "var38"]].to_numpy().tolist() == [[2, 6]]
