"""Run one corpus operator from a Parquet table to a new one: ``python -m ratewood.llm JOB``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ratewood.llm.exact_dedup import drop_exact_copies
from ratewood.llm.html_extraction import extract_main_text
from ratewood.llm.language_id import fit_language_model
from ratewood.llm.line_dedup import remove_repeated_lines
from ratewood.llm.mixing import mix_sources, named_weights
from ratewood.llm.packing import assemble_sequences, pack_documents
from ratewood.llm.quality_classifier import co_train
from ratewood.llm.quality_rules import calibrate_rules
from ratewood.llm.simhash_dedup import drop_near_copies
from ratewood.llm.suffix_dedup import remove_repeated_passages
from ratewood.session import get_session

_COMMAND_HELP = {
    "extract": "take the main text out of web pages",
    "languages": "learn from the documents that have a lang, and name the language of all",
    "rules": "calibrate the quality rules on labels, and keep the documents that pass",
    "quality": "co-train the quality classifiers from labels, and score all documents",
    "exact-copies": "keep one document of each group of identical texts",
    "near-copies": "keep one document of each group of near copies",
    "lines": "remove repeated and nearly repeated lines",
    "passages": "remove every long passage that occurs more than once",
    "mix": "give each document as often as weights such as web=3,books=1 take it",
    "pack": "tokenise the documents, and pack their ids into training sequences",
}


def _identify_languages(docs: DataFrame, **settings: int) -> DataFrame:
    return fit_language_model(docs, **settings).predict(docs)


def _apply_rules(docs: DataFrame, labels: str, **settings: str | float) -> DataFrame:
    return calibrate_rules(
        docs, docs.sparkSession.read.parquet(labels), **settings
    ).filter(docs)


def _score_quality(docs: DataFrame, labels: str, **settings: int) -> DataFrame:
    _, scores_df = co_train(docs, docs.sparkSession.read.parquet(labels), **settings)
    return scores_df


def _mix_documents(
    docs: DataFrame, weights: dict[str, float], **settings: float
) -> DataFrame:
    return mix_sources(docs, named_weights(weights), **settings).documents()


def _pack_sequences(
    docs: DataFrame, window: int = 2048, **settings: object
) -> DataFrame:
    return assemble_sequences(pack_documents(docs, window=window, **settings), window)


def _parse_weights(text: str) -> dict[str, float]:
    pairs = (pair.rpartition("=") for pair in text.split(","))
    return {source: float(weight) for source, _, weight in pairs}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m ratewood.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        job: Callable,
        required_options: Sequence[str] = (),
        **options: Callable,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=_COMMAND_HELP[name], argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for option, arg_type in {"input": str, "output": str, **options}.items():
            required = option in ("input", "output", *required_options)
            subparser.add_argument(
                f"--{option.replace('_', '-')}", type=arg_type, required=required
            )

    add_command("extract", extract_main_text)
    add_command(
        "languages", _identify_languages, max_snippets=int, n_units=int, n_updates=int
    )
    add_command(
        "rules",
        _apply_rules,
        ["labels"],
        labels=str,
        stratum=str,
        max_false_rejection=float,
    )
    add_command(
        "quality",
        _score_quality,
        ["labels"],
        labels=str,
        n_rounds=int,
        max_labelled=int,
    )
    add_command("exact-copies", drop_exact_copies, keep=str)
    add_command("near-copies", drop_near_copies, shingle_words=int, max_distance=int)
    add_command("lines", remove_repeated_lines, max_distance=int, min_similarity=float)
    add_command("passages", remove_repeated_passages, window=int)
    add_command(
        "mix",
        _mix_documents,
        ["weights"],
        weights=_parse_weights,
        budget=float,
        max_epochs=int,
        seed=int,
    )
    tokenizer_options = {"tokenizer_file": str, "end_id": int}
    add_command(
        "pack",
        _pack_sequences,
        list(tokenizer_options),
        **tokenizer_options,
        window=int,
        weights=_parse_weights,
        seed=int,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Omitted options use operator defaults; output is never overwritten."""
    options = vars(_build_parser().parse_args(argv))
    job, input_path, output_path = (
        options.pop(name) for name in ("job", "input", "output")
    )
    job(get_session().read.parquet(input_path), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
