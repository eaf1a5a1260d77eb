import pytest

from tonemill import cli, queries
from tonemill.plans.datasets import read_dataset


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--output" in capsys.readouterr().out


def test_invalid_argument_exits_before_reading_input(capsys):
    args = [
        "--csv-folder",
        "in",
        "--base-model",
        "base",
        "--output",
        "out",
        "--model-name",
        "tone",
    ]
    with pytest.raises(SystemExit, match="2"):
        cli.main(["train-sentiment", *args, "--optimizer-name", "SGD"])
    assert "unknown optimizer" in capsys.readouterr().err


def test_options_are_passed_to_job(spark, odd_dir, tmp_path):
    args = [
        "--posts",
        f"{odd_dir}/posts.parquet",
        "--tokenizer",
        odd_dir,
        "--output",
        str(tmp_path),
    ]
    cli.main(["build-sentiment-dataset", *args, "--max-len", "8", "--epochs", "2"])
    sizes_df = read_dataset(spark, tmp_path).selectExpr(
        "max(size(input_ids))", "max(size(batch_nos))"
    )
    assert tuple(sizes_df.first()) == (8, 2)


def test_queries_are_resolved_by_name(spark, odd_dir, capsys):
    cli.main(["query", "--name", "best_epoch_by_loss", "--data-dir", odd_dir])
    assert "best_epoch" in capsys.readouterr().out
    for name in ("read_table", "post_texts", "_batches", "missing"):
        with pytest.raises(ValueError, match="no query"):
            queries.find(name)
