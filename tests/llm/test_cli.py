"""Test that CLI commands forward their options to the operators and write the results."""

import inspect

import pytest
from pyspark.errors import AnalysisException

from eventgate.llm.cli import COMMANDS, main
from eventgate.llm.queries import rank_file
from tests.llm.corpora import collect_and_check_passthrough, documents


@pytest.mark.parametrize("name", COMMANDS)
def test_options_match_operator_signature(name, capsys):
    operator, required, optional = COMMANDS[name]
    for options in (required, required | optional):
        inspect.signature(operator).bind("rows", **options)
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert "output" in capsys.readouterr().out


def test_commands_can_be_chained_and_never_overwrite(spark, tmp_path):
    def run_command(command, source, target, *options):
        main([command, f"{tmp_path}/{source}", f"{tmp_path}/{target}", *options], spark)

    documents(
        spark, [(1, "Menu\nred green blue"), (2, "menu\nplain"), (3, None)]
    ).write.parquet(f"{tmp_path}/raw")
    spark.createDataFrame(
        [(7, "Green, blue")], "item_id int, text string"
    ).write.parquet(f"{tmp_path}/items")
    run_command("drop-lines", "raw", "cut", "--min-documents", "2")
    run_command(
        "decontaminate",
        "cut",
        "clean",
        "--text",
        "kept_text",
        "--benchmark",
        f"{tmp_path}/items",
    )
    run_command(
        "encode", "clean", "tokens", "--text", "kept_text", "--rank-file", rank_file()
    )
    run_command("decode", "tokens", "decoded", "--rank-file", rank_file())
    with pytest.raises(AnalysisException, match="already exists"):
        run_command("fingerprint", "raw", "decoded")
    rows = collect_and_check_passthrough(spark.read.parquet(f"{tmp_path}/decoded"), 3)
    assert {row.doc_id: row.decoded for row in rows} == {
        1: b"red ",
        2: b"plain",
        3: b"",
    }
