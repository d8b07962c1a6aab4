"""Sales analytics and monthly demand forecasting on Apache Spark."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from demandloom.functions.errors import ErrorMetric
from demandloom.models.ensemble import Blend
from demandloom.models.presets import PRESETS, RULE_MEMBERS
from demandloom.operators.scoring import RepeatedIdError, score_forecast, value_added
from demandloom.operators.series import LEVELS
from demandloom.plans.analysis import SECTIONS, export_summaries, run_analysis
from demandloom.plans.forecast import (
    ForecastConfig,
    LevelDisabledError,
    backtested,
    run_forecast,
)
from demandloom.plans.ingest import (
    IncrementalDemandTable,
    convert_inputs,
    load_deliveries,
)
from demandloom.session import build_session
from demandloom.settings import (
    Calendar,
    FeatureSettings,
    FoldSettings,
    TrainingSettings,
    shift_month,
)
from demandloom.sources.deliveries import read_delivered_files
from demandloom.sources.schemas import (
    ACTUALS,
    DELIVERY_KINDS,
    PRODUCTS,
    SALES,
    SUBMISSION,
    SUBMISSIONS,
    TEMPLATE,
    TEXT,
    Table,
)
from demandloom.sources.sinks import OutputFolder
from demandloom.sources.tables import MalformedRecordError, read_table, stream_table
from demandloom.streaming.accuracy import ForecastErrorStream
from demandloom.streaming.sales import (
    CategoryFeatureStream,
    MonthlyDemandStream,
    SalesQualityStream,
)

_PATH_HELP = {
    "sales": "sales as CSV or Parquet",
    "products": "the product master as CSV or Parquet",
    "template": "the cells to forecast as CSV or Parquet",
    "actuals": "the reported quantities as CSV or Parquet",
    "submission": "one forecast, with ID and quantity, as CSV or Parquet",
    "submissions": "named forecasts as CSV or Parquet",
    "files": "a folder or pattern of delivered CSV files",
    "source": "the folder in which Parquet files arrive",
    "output": "the folder to write to",
}

# Maps each streaming command to its job class, source table and static tables (keyed by option name).
_STREAMS = {
    "stream-monthly-demand": (MonthlyDemandStream, SALES, {}),
    "stream-category-features": (CategoryFeatureStream, SALES, {"products": PRODUCTS}),
    "stream-sales-quality": (SalesQualityStream, SALES, {"products": PRODUCTS}),
    "stream-forecast-error": (
        ForecastErrorStream,
        ACTUALS,
        {"submissions": SUBMISSIONS},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (LevelDisabledError, MalformedRecordError, RepeatedIdError) as error:
        parser.exit(1, f"{error}\n")


def _run_analyze_command(spark: SparkSession, options: argparse.Namespace) -> None:
    report_index = run_analysis(
        spark, options.sales, options.products, options.output, options.sections
    )
    report_index.show(sum(map(len, SECTIONS.values())), truncate=False)


def _run_export_command(spark: SparkSession, options: argparse.Namespace) -> None:
    export_summaries(spark, options.sales, options.products, options.output)


def _run_forecast_command(spark: SparkSession, options: argparse.Namespace) -> None:
    config = ForecastConfig(
        calendar=_calendar(options),
        features=FeatureSettings(tuple(options.lags), tuple(options.windows)),
        folds=FoldSettings(
            options.folds, options.validation_months, options.gap_months
        ),
        strategy=options.strategy,
        levels=tuple(level for level in LEVELS if level.name in options.levels),
        members=PRESETS[options.members],
        training=TrainingSettings(options.shards, options.numeric_bins),
    )
    run_forecast(
        spark,
        options.sales,
        options.products,
        options.template,
        options.output,
        config,
        options.review,
    )


def _run_score_command(spark: SparkSession, options: argparse.Namespace) -> None:
    actuals = _read_actuals(spark, options, options.group_columns)
    submission = read_table(
        spark, options.submission, _with_header_mapping(SUBMISSION, options)
    )
    metric = replace(_metric(options), baseline=options.baseline)
    score = score_forecast(
        actuals, submission, group_columns=options.group_columns, metric=metric
    )
    print(json.dumps(score.first().asDict()))


def _run_value_added_command(spark: SparkSession, options: argparse.Namespace) -> None:
    sales = read_table(spark, options.sales, SALES)
    products = read_table(spark, options.products, PRODUCTS)
    with backtested(
        sales, products, ForecastConfig(_calendar(options), members=RULE_MEMBERS)
    ) as forecaster:
        baseline = forecaster.fill(
            read_table(spark, options.template, _with_header_mapping(TEMPLATE, options))
        )
    actuals = _read_actuals(
        spark,
        options,
        [name for name in options.group_columns if name not in TEMPLATE.columns],
    )
    submissions = read_table(
        spark, options.submissions, _with_header_mapping(SUBMISSIONS, options)
    )
    comparison = value_added(
        actuals, submissions, baseline, options.group_columns, _metric(options)
    )
    OutputFolder(options.output).write_csv("value_added", comparison)


def _read_actuals(
    spark: SparkSession, options: argparse.Namespace, group_columns: Sequence[str]
) -> DataFrame:
    columns = {
        name: ACTUALS.columns.get(name, TEXT)
        for name in ("id", *group_columns, "quantity")
    }
    return read_table(
        spark,
        options.actuals,
        _with_header_mapping(replace(ACTUALS, columns=columns), options),
    )


def _with_header_mapping(table: Table, options: argparse.Namespace) -> Table:
    return replace(
        table, headings={"id": options.id_column, "quantity": options.target}
    )


def _metric(options: argparse.Namespace) -> ErrorMetric:
    return ErrorMetric(options.forecast_weight, options.bias_weight, options.epsilon)


def _run_convert_command(spark: SparkSession, options: argparse.Namespace) -> None:
    convert_inputs(
        spark, {kind: getattr(options, kind) for kind in DELIVERY_KINDS}, options.output
    )


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    records = load_deliveries(
        read_delivered_files(spark, options.files),
        DELIVERY_KINDS[options.kind],
        options.output,
    )
    records.groupBy("is_valid").count().show()


def _run_merge_command(spark: SparkSession, options: argparse.Namespace) -> None:
    demand = IncrementalDemandTable(spark, options.output)
    demand.initialize(read_table(spark, options.sales, SALES))
    demand.merge(read_delivered_files(spark, options.files))


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job_type, source_table, static_tables = _STREAMS[options.command]
    job_args = [
        read_table(spark, getattr(options, name), table)
        for name, table in static_tables.items()
    ]
    if job_type is CategoryFeatureStream:
        job_args.append(_calendar(options))
    stream = stream_table(spark, options.source, source_table, options.files_per_batch)
    job_type(spark, options.output, *job_args).start(
        stream, options.every
    ).awaitTermination()


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _calendar(options: argparse.Namespace) -> Calendar:
    return Calendar(
        options.history_start, shift_month(options.forecast_start, -1), options.horizon
    )


def _add_calendar_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--history-start", type=_parse_month, default=Calendar.start, metavar="YYYY-MM"
    )
    parser.add_argument(
        "--forecast-start",
        type=_parse_month,
        default=Calendar().forecast_start,
        metavar="YYYY-MM",
    )
    parser.add_argument(
        "--horizon", type=int, default=Calendar.horizon, help="months to forecast"
    )


def _add_scoring_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--id-column", default="ID", help="the column that pairs forecasts with actuals"
    )
    parser.add_argument(
        "--target", default="quantity", help="the column that is compared"
    )
    parser.add_argument(
        "--group-columns",
        nargs="+",
        default=["unique_code"],
        help="the columns that name a series",
    )
    parser.add_argument(
        "--forecast-weight", type=float, default=ErrorMetric.forecast_weight
    )
    parser.add_argument("--bias-weight", type=float, default=ErrorMetric.bias_weight)
    parser.add_argument("--epsilon", type=float, default=ErrorMetric.epsilon)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], summary: str, *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path in paths:
            subparser.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_HELP[path]
            )
        return subparser

    analyze = add_command(
        "analyze",
        _run_analyze_command,
        "Write the exploratory reports.",
        "sales",
        "products",
        "output",
    )
    analyze.add_argument(
        "--sections", nargs="+", choices=list(SECTIONS), default=list(SECTIONS)
    )
    add_command(
        "export",
        _run_export_command,
        "Write the four summary tables as CSV.",
        "sales",
        "products",
        "output",
    )

    forecast = add_command(
        "forecast",
        _run_forecast_command,
        "Fill a forecast template.",
        "sales",
        "products",
        "template",
        "output",
    )
    _add_calendar_arguments(forecast)
    levels = [level.name for level in LEVELS]
    forecast.add_argument("--folds", type=int, default=FoldSettings.count)
    forecast.add_argument(
        "--validation-months", type=int, default=FoldSettings.validation_months
    )
    forecast.add_argument("--gap-months", type=int, default=FoldSettings.gap_months)
    forecast.add_argument("--lags", type=int, nargs="+", default=FeatureSettings.lags)
    forecast.add_argument(
        "--windows", type=int, nargs="+", default=FeatureSettings.windows
    )
    forecast.add_argument(
        "--strategy", type=Blend, choices=list(Blend), default=Blend.WEIGHTED_AVERAGE
    )
    forecast.add_argument("--levels", nargs="+", choices=levels, default=levels)
    forecast.add_argument(
        "--members",
        choices=list(PRESETS),
        default="full",
        help="the preset of ensemble members",
    )
    forecast.add_argument(
        "--shards",
        type=int,
        help="parts of the training rows; by default from their number",
    )
    forecast.add_argument(
        "--numeric-bins", type=int, default=TrainingSettings.numeric_bins
    )
    forecast.add_argument(
        "--review",
        action="store_true",
        help="also write reports on the training demand",
    )

    score = add_command(
        "score",
        _run_score_command,
        "Score a forecast against the actuals.",
        "actuals",
        "submission",
    )
    score.add_argument(
        "--baseline",
        type=float,
        default=ErrorMetric.baseline,
        help="the error that scores 1",
    )
    _add_scoring_arguments(score)
    paths = (*DELIVERY_KINDS, "actuals", "submissions", "output")
    compare = add_command(
        "value-added",
        _run_value_added_command,
        "Compare submissions with the rule-based forecast.",
        *paths,
    )
    _add_calendar_arguments(compare)
    _add_scoring_arguments(compare)

    add_command(
        "convert",
        _run_convert_command,
        "Store the three CSV inputs as typed Parquet tables.",
        *DELIVERY_KINDS,
        "output",
    )
    load = add_command(
        "load",
        _run_load_command,
        "Load delivered files into a typed table.",
        "files",
        "output",
    )
    load.add_argument("--kind", required=True, choices=list(DELIVERY_KINDS))
    add_command(
        "merge",
        _run_merge_command,
        "Merge delivered sales files into stored monthly demand.",
        "sales",
        "files",
        "output",
    )

    for name, (job_type, _, static_tables) in _STREAMS.items():
        stream = add_command(
            name,
            _run_stream_command,
            job_type.__doc__.splitlines()[0],
            "source",
            *static_tables,
            "output",
        )
        stream.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for example every '10 minutes'",
        )
        stream.add_argument("--files-per-batch", type=int)
        if job_type is CategoryFeatureStream:
            _add_calendar_arguments(stream)
    return parser
