"""Command-line interface for the corpus operators. Each command reads one Parquet dataset and writes a new one."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from eventgate.llm import bpe
from eventgate.llm.decontamination import decontaminate
from eventgate.llm.extraction import (
    extract_main_text,
    fit_default_extractor,
    fit_extractor,
)
from eventgate.llm.fingerprints import compare_versions, with_fingerprint
from eventgate.llm.licenses import scan_licenses
from eventgate.llm.lines import drop_repeated_lines
from eventgate.llm.repeats import remove_repeats
from eventgate.llm.simhash import drop_near_duplicates
from eventgate.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from eventgate.llm.urls import judge_urls
from eventgate.session import build_session


class DatasetPath(str):
    """A Parquet dataset path that is loaded as a DataFrame before being passed to the operator."""


class Command(NamedTuple):
    """An operator and the types of its required and optional keyword arguments."""

    operator: Callable[..., DataFrame]
    required: dict[str, type]
    optional: dict[str, type]


def _run_extraction(
    pages: DataFrame, labelled: DataFrame | None = None, html: str = "html"
) -> DataFrame:
    """Extract main content into ``text``. ``labelled`` is optional training data with ``html`` and ``main_text``."""
    model = (
        fit_default_extractor(pages, html)
        if labelled is None
        else fit_extractor(labelled)
    )
    return extract_main_text(pages, model, html)


def _run_toxicity_scoring(
    documents: DataFrame,
    labels: DataFrame | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add toxicity ``score`` and ``hits`` columns. ``labels`` is optional training data with IDs and ``toxic``."""
    model = (
        ToxicityModel()
        if labels is None
        else fit_toxicity(documents, labels, id_column=id_column, text=text)
    )
    return score_toxicity(documents, model, text)


_TEXT_OPTIONS = {"text": str}
_ID_AND_TEXT_OPTIONS = {"id_column": str, **_TEXT_OPTIONS}
COMMANDS = {
    "judge-urls": Command(
        judge_urls, {"rules": DatasetPath}, {"blocked_urls": DatasetPath, "url": str}
    ),
    "extract": Command(_run_extraction, {}, {"labelled": DatasetPath, "html": str}),
    "toxicity": Command(
        _run_toxicity_scoring, {}, {"labels": DatasetPath, **_ID_AND_TEXT_OPTIONS}
    ),
    "licenses": Command(scan_licenses, {}, {"min_coverage": float, **_TEXT_OPTIONS}),
    "drop-lines": Command(
        drop_repeated_lines, {}, {"min_documents": int, **_TEXT_OPTIONS}
    ),
    "drop-copies": Command(
        drop_near_duplicates,
        {},
        {"shingle_words": int, "max_distance": int, **_ID_AND_TEXT_OPTIONS},
    ),
    "remove-repeats": Command(
        remove_repeats, {}, {"min_length": int, **_ID_AND_TEXT_OPTIONS}
    ),
    "decontaminate": Command(
        decontaminate,
        {"benchmark": DatasetPath},
        {"window_words": int, **_TEXT_OPTIONS},
    ),
    "fingerprint": Command(with_fingerprint, {}, {"width": int, **_TEXT_OPTIONS}),
    "compare": Command(compare_versions, {"old": str, "new": str}, {"width": int}),
    "encode": Command(bpe.encode, {"rank_file": str}, _TEXT_OPTIONS),
    "decode": Command(bpe.decode, {"rank_file": str}, {"token_ids": str}),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Fail without overwriting if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path, master = (
        options.pop(name) for name in ("command", "input", "output", "master")
    )
    spark = spark or build_session(master)
    datasets = {
        name: spark.read.parquet(str(path))
        for name, path in options.items()
        if isinstance(path, DatasetPath)
    }
    COMMANDS[command].operator(
        spark.read.parquet(input_path), **options | datasets
    ).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m eventgate.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (operator, required, optional) in COMMANDS.items():
        summary = operator.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=operator.__doc__
        )
        subparser.add_argument("input", help="the Parquet dataset to read")
        subparser.add_argument("output", help="the new folder to write")
        subparser.add_argument(
            "--master", help="such as local[*]; leave it out under spark-submit"
        )
        for option, option_type in (required | optional).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=option_type,
                required=option in required,
                default=argparse.SUPPRESS,
            )
    return parser
