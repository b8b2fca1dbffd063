"""Command-line interface with one subcommand per job and options derived from the job function's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from types import NoneType

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonebridge.jobs import (
    alignment,
    audit,
    chinese,
    crosslingual,
    discovery,
    english,
    ingest,
    lexicon,
    publishing,
    reviews,
    transfer,
    vectors,
)
from tonebridge.jobs.inputs import READERS, VECTOR_READERS, InputContext
from tonebridge.jobs.results import JobResult, finish_job
from tonebridge.queries.catalog import all_queries
from tonebridge.session import build_session
from tonebridge.sources.tables import write_table
from tonebridge.streaming import (
    evaluation,
    landing,
    live_scoring,
    review_dumps,
    translation_table,
)


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> JobResult:
    """Run a built-in query on a directory of tables and write the result to ``output/result``."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"there is no query {name}; choose from: {', '.join(queries)}")
    result_df = write_table(queries[name](spark, tables), f"{output}/result")
    return finish_job(output, result_df, {"query": name, "n_rows": result_df.count()})


COMMANDS: dict[str, Callable] = {
    "ingest-reviews": ingest.ingest_reviews,
    "prepare-reviews": reviews.prepare_reviews,
    "prepare-balanced-reviews": reviews.prepare_balanced_reviews,
    "build-lexicon": lexicon.build_lexicon,
    "merge-lexicon": lexicon.merge_lexicon,
    "retract-pairs": lexicon.retract_pairs,
    "restore-lexicon": lexicon.restore_lexicon,
    "lexicon-changes": lexicon.lexicon_changes,
    "embed-lexicon": lexicon.embed_lexicon,
    "load-vectors": vectors.load_vectors,
    "learn-word-vectors": vectors.learn_word_vectors,
    "export-models": vectors.export_models,
    "publish-crosslingual": publishing.publish_crosslingual,
    "publish-chinese": publishing.publish_chinese,
    "restore-model": publishing.restore_model,
    "align-languages": alignment.align_languages,
    "refine-alignment": alignment.refine_alignment,
    "evaluate-word-similarity": alignment.evaluate_word_similarity,
    "measure-discovery": discovery.measure_discovery,
    "train-english": english.train_english,
    "score-english": english.score_english,
    "train-chinese": chinese.train_chinese,
    "score-chinese": chinese.score_chinese,
    "score-crosslingual": crosslingual.score_crosslingual,
    "train-and-transfer": transfer.train_and_transfer,
    "stream-scores": live_scoring.start_polarity_scores,
    "serve-chinese": live_scoring.start_serving,
    "serve-published": live_scoring.start_published_scores,
    "stream-crosslingual": live_scoring.start_transfer_scores,
    "stream-hourly-polarity": live_scoring.start_hourly_polarity,
    "stream-translations": translation_table.start_translation_table,
    "stream-evaluation": evaluation.start_evaluation,
    "stream-reviews": review_dumps.start_review_ingestion,
    "stream-landing": landing.start_landing_ingestion,
    "audit-landing": audit.audit_landing,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: path and format options per input, and one option per settings field or other parameter."""
    parser = argparse.ArgumentParser(
        prog="tonebridge", description="Cross-lingual review sentiment on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        hints = typing.get_type_hints(job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name in READERS:
                subparser.add_argument(
                    _flag(name),
                    metavar="PATH",
                    required=NoneType not in typing.get_args(hints[name]),
                )
                formats = list(READERS[name])
                subparser.set_defaults(**{f"{name}_format": formats[0]})
                if len(formats) > 1:
                    subparser.add_argument(
                        _flag(f"{name}_format"),
                        choices=formats,
                        help="default: %(default)s",
                    )
                if READERS[name] is VECTOR_READERS and f"{name}_limit" not in hints:
                    _add_option(subparser, f"{name}_limit", int, None)
            elif dataclasses.is_dataclass(parameter.default):
                for field, hint in typing.get_type_hints(
                    type(parameter.default)
                ).items():
                    _add_option(
                        subparser, field, hint, getattr(parameter.default, field)
                    )
            elif name != "spark":
                _add_option(subparser, name, hints[name], parameter.default)
    return parser


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _require_non_empty(text: str) -> str:
    # Prevent an unset shell variable from turning an output path into the root directory.
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: typing.Any, default: typing.Any
) -> None:
    arg_type = (typing.get_args(hint) or [hint])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _require_non_empty if arg_type is str else arg_type}
    )
    if typing.get_origin(hint) is typing.Literal:
        kwargs = {"choices": typing.get_args(hint)}
    elif typing.get_origin(hint) in (list, Sequence):
        kwargs["nargs"] = "+"
    if default is inspect.Parameter.empty:
        parser.add_argument(_flag(name), required=True, **kwargs)
    else:
        parser.add_argument(
            _flag(name), default=default, help="default: %(default)s", **kwargs
        )


def _build_job_arguments(spark: SparkSession, job: Callable, args: dict) -> dict:
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in READERS and args[name] is not None:
            context = InputContext(
                spark, name, args[name], args["output"], args.get(f"{name}_limit")
            )
            job_kwargs[name] = READERS[name][args[f"{name}_format"]](context)
        elif dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: args[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            job_kwargs[name] = dataclasses.replace(parameter.default, **fields)
        else:
            job_kwargs[name] = spark if name == "spark" else args[name]
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A batch job prints its report as JSON; a streaming query runs until it ends or is stopped."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tonebridge").setLevel(logging.INFO)
    job = COMMANDS[args["command"]]
    result = job(
        **_build_job_arguments(
            build_session(f"tonebridge {args['command']}"), job, args
        )
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(json.dumps(result.report, indent=2))
