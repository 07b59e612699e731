"""Run a CLI command: read its inputs, call its function and handle the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.cli.inputs import read_input_stream, read_input_table
from gaugeline.cli.options import build_parser, get_parameter_types, has_return_type
from gaugeline.session import build_session
from gaugeline.sources.export import export_result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process arguments."""
    run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv`` with a parser from ``build_parser`` and run the selected command."""
    options = parser.parse_args(argv)
    spark = build_session(dict(options.conf))
    try:
        kwargs = _resolve_arguments(spark, options)
    except FileNotFoundError as error:
        parser.error(str(error))
    _handle_result(options.function(**kwargs), options)


def _resolve_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    """Build the command's kwargs. A streaming job streams its first input; the rest are static."""
    kwargs = {}
    for name, param_type in get_parameter_types(options.function).items():
        value = spark if param_type is SparkSession else getattr(options, name)
        if param_type is DataFrame and value is not None:
            if has_return_type(options.function, StreamingQuery) and not kwargs:
                value = read_input_stream(spark, name, value, options.max_batch_bytes)
            else:
                value = read_input_table(spark, name, value, options.dates)
        kwargs[name] = value
    return kwargs


def _handle_result(result: object, options: argparse.Namespace) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if options.csv:
            export_result(result, options.csv)
        case DataFrame() if options.parquet:
            result.write.parquet(options.parquet)
        case DataFrame():
            result.show(options.show, truncate=60)
        case _ if result is not None:
            print(result)
