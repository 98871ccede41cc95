"""End-to-end CLI tests, from input files to printed summaries."""

import pandas as pd
import pytest

from stayscope.cli import main
from tests.support import read_json_file


@pytest.fixture(scope="module")
def exports_dir(spark, small_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("exports")
    files = pd.read_parquet(f"{small_dir}/booking_files.parquet").dropna()
    for file in files.itertuples():
        (directory / f"{file.file_id} {file.file_name}").write_bytes(
            file.content.encode()
        )
    return str(directory)


def test_load_watch_and_prepare_agree_on_record_count(spark, exports_dir, tmp_path):
    for command in ("load", "watch", "watch", "prepare"):
        main([command, exports_dir, str(tmp_path)])
    row_count = read_json_file(tmp_path / "preparation/preparation_notes.json")[
        "initial_shape"
    ]["rows"]
    assert row_count > 100
    for table in ("loaded/records", "records"):
        records = spark.read.parquet(str(tmp_path / table))
        assert records.where("outcome = 'accepted'").count() == row_count


def test_describe_train_and_score_accept_arbitrary_labelled_csv(
    spark, tmp_path, capsys
):
    pdf = pd.DataFrame({"Months Active": range(200), "Plan": ["basic", "plus"] * 100})
    pdf.assign(Churned=pdf["Months Active"] < 60).to_csv(
        tmp_path / "old.csv", index=False
    )
    pdf.to_csv(tmp_path / "new.csv", index=False)
    output = tmp_path / "out"
    options = [str(output), "--format", "csv", "--label", "churned"]

    main(["describe", str(tmp_path / "old.csv"), *options, "--brief"])
    assert read_json_file(output / "description/overview.json")["canceled_rows"] == 60
    search_options = [
        "--family",
        "decision_tree",
        "--draws",
        "1",
        "--search",
        '{"max_depth": [2]}',
    ]
    main(["train", str(tmp_path / "old.csv"), *options, *search_options])
    assert '"max_depth": 2' in capsys.readouterr().out
    main(
        [
            "score",
            str(tmp_path / "new.csv"),
            *options,
            "--model",
            f"{output}/decision_tree/model",
        ]
    )
    assert pd.read_parquet(output / "predictions").y_pred.sum() == pytest.approx(
        60, abs=4
    )
    with pytest.raises(
        FileNotFoundError, match="Logistic Regression, Random Forest, Gradient"
    ):
        main(["compare", str(tmp_path / "old.csv"), *options])
