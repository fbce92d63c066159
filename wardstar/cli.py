"""Command-line interface, run with ``python -m wardstar <command>`` or ``spark-submit``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardstar import jobs
from wardstar.config import RED_CELLS, LoadConfig
from wardstar.operators.counts import row_counts
from wardstar.plans.concept_merges import merge_concepts
from wardstar.plans.deliveries import append_delivery
from wardstar.plans.erasure import erase_patients
from wardstar.plans.load import published_row_counts, run_load
from wardstar.plans.warehouse import Warehouse
from wardstar.quality.differences import differences_by_key, star_differences
from wardstar.reports import cohorts, control_totals, usage
from wardstar.session import build_session
from wardstar.sources.conversion import ConversionPolicy
from wardstar.sources.extracts import ingest
from wardstar.sources.receipts import profile_ingested_tables
from wardstar.sources.records import Records, SchemaMismatch
from wardstar.sources.sampling import write_patient_sample
from wardstar.sources.schemas import SOURCE_TABLES
from wardstar.star.constraints import ConstraintViolation
from wardstar.storage.layers import Layer
from wardstar.streaming.feeds import Feeds

REPORTS = {
    "product_usage_report": usage.product_usage_report,
    "product_usage_elapsed": usage.product_usage_elapsed,
    "product_calendar_rollup": usage.product_calendar_rollup,
    "unit_weekday_hour_profile": usage.unit_weekday_hour_profile,
    "encounter_summary": cohorts.encounter_summary,
    "concept_path_rollup": cohorts.concept_path_rollup,
    "cohort_selection": cohorts.cohort_selection,
    "totals_by_dimension": control_totals.by_dimension,
    "totals_by_encounter": control_totals.by_encounter,
}
USER_ERRORS = (
    ConstraintViolation,
    SchemaMismatch,
    usage.AmbiguousName,
    FileNotFoundError,
    FileExistsError,
)


def _build_config(options: argparse.Namespace) -> LoadConfig:
    return LoadConfig(
        source_name=options.source_name,
        staging_name=options.staging_name,
        provider_scope=options.provider_scope,
        cohort_scope=options.cohort_scope,
        unify_spellings=options.unify_spellings,
    )


def _get_warehouse_layer(options: argparse.Namespace) -> Layer:
    return Layer(options.warehouse_name, options.warehouse)


def _load(options: argparse.Namespace) -> DataFrame:
    published = run_load(
        build_session(),
        options.source,
        Layer(options.staging_name, options.staging),
        _get_warehouse_layer(options),
        _build_config(options),
        strict=options.strict,
        product=options.product,
        conversion=(
            ConversionPolicy(options.source_zone) if options.convert_types else None
        ),
    )
    return published_row_counts(published)


def _append(options: argparse.Namespace) -> DataFrame:
    published = append_delivery(
        build_session(),
        options.loaded,
        options.delivery,
        options.name,
        Layer(options.staging_name, options.staging),
        _get_warehouse_layer(options),
        _build_config(options),
        options.product,
    )
    return published_row_counts(published)


def _merge(options: argparse.Namespace) -> DataFrame:
    mapping = build_session().read.csv(options.mapping, header=True)
    return published_row_counts(
        merge_concepts(mapping, _get_warehouse_layer(options), options.product)
    )


def _erase(options: argparse.Namespace) -> DataFrame:
    # Fail fast on malformed requests; otherwise those patients would be silently retained.
    reader = build_session().read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    published = erase_patients(
        reader.csv(options.requests, "subject_id long"),
        options.staging,
        options.warehouse,
        Layer(options.staging_name, options.new_staging),
        Layer(options.warehouse_name, options.new_warehouse),
        options.product,
    )
    print(
        f"wardstar: now destroy {options.staging} and {options.warehouse}",
        file=sys.stderr,
    )
    return published_row_counts(published)


def _report(options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(build_session(), options.warehouse)
    report = REPORTS[options.name]
    if report is usage.product_usage_report:
        return report(warehouse, options.product, options.clock)
    return report(warehouse)


def _diff(options: argparse.Namespace) -> DataFrame:
    spark = build_session()
    compare = differences_by_key if options.by_key else star_differences
    return compare(
        *(Warehouse(spark, options.warehouse, versions_ago) for versions_ago in (1, 0))
    )


def _ingest(options: argparse.Namespace) -> DataFrame:
    return profile_ingested_tables(
        ingest(build_session(), options.extracts, options.target, options.tables)
    )


def _sample(options: argparse.Namespace) -> DataFrame:
    records = Records(build_session(), options.source)
    sample = write_patient_sample(records, options.target, options.share, options.seed)
    return row_counts(sample, "table_name", "row_count")


def _run(options: argparse.Namespace) -> DataFrame:
    return jobs.all_jobs()[options.job](build_session(), options.source)


def _stream(options: argparse.Namespace) -> DataFrame:
    records = Records(build_session(), options.source)
    feeds = Feeds(
        records, options.inboxes, dict.fromkeys(SOURCE_TABLES, options.files_per_batch)
    )
    stream = jobs.all_streams()[options.name](feeds, options.target)
    if options.every:
        stream.follow(options.every).awaitTermination()
    else:
        stream.catch_up()
    return stream.read()


def _list(options: argparse.Namespace) -> None:
    groups = {package: jobs.jobs_of(package) for package in jobs.PACKAGES}
    for group, group_jobs in (groups | {"streams": jobs.all_streams()}).items():
        print(f"{group}:")
        for name, job in group_jobs.items():
            print(f"  {name}: {jobs.summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardstar", description="A blood-product warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs and streams").set_defaults(
        action=_list
    )

    def add_command(
        name: str, action, help_text: str, *folders: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(action=action)
        for folder in folders:
            command_parser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        command_parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        return command_parser

    defaults = LoadConfig()
    load = add_command(
        "load", _load, "stage and publish the star", "source", "staging", "warehouse"
    )
    load.add_argument(
        "--strict", action="store_true", help="publish only if no row is rejected"
    )
    load.add_argument(
        "--convert-types", action="store_true", help="where no value changes"
    )
    load.add_argument(
        "--source-zone", default="UTC", help="in which to read zoned timestamps"
    )

    append = add_command(
        "append", _append, "add new patients", "delivery", "staging", "warehouse"
    )
    append.add_argument("--name", required=True, help="a name is appended only once")
    append.add_argument(
        "--loaded", required=True, nargs="+", help="the sources loaded so far"
    )

    for subparser in (load, append):
        subparser.add_argument("--source-name", default=defaults.source_name)
        subparser.add_argument("--staging-name", default=defaults.staging_name)
        subparser.add_argument(
            "--provider-scope", choices=["patient", "stay"], default="patient"
        )
        subparser.add_argument(
            "--cohort-scope", choices=["code", "stay"], default="code"
        )
        subparser.add_argument(
            "--unify-spellings", action="store_true", help="compare keys case-blind"
        )

    merge = add_command(
        "merge", _merge, "merge concepts in the published star", "warehouse"
    )
    merge.add_argument(
        "--mapping", required=True, help="a CSV file of old_code and new_code"
    )

    erase_folders = ("staging", "warehouse", "new-staging", "new-warehouse")
    erase = add_command(
        "erase", _erase, "move the star, leaving some patients behind", *erase_folders
    )
    erase.add_argument("--requests", required=True, help="a CSV file of subject_id")
    erase.add_argument("--staging-name", default=defaults.staging_name)
    for subparser in (load, append, merge, erase):
        subparser.add_argument("--warehouse-name", default="warehouse")

    report = add_command(
        "report", _report, "answer a report from a published star", "warehouse"
    )
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--clock", choices=["rebased", "source"], default="rebased")
    for subparser in (load, append, merge, erase, report):
        subparser.add_argument(
            "--product", default=RED_CELLS, help="for the usage report"
        )

    diff = add_command(
        "diff", _diff, "count what the last edition changed", "warehouse"
    )
    diff.add_argument(
        "--by-key", action="store_true", help="list each key that changed"
    )

    ingest_parser = add_command(
        "ingest", _ingest, "turn CSV extracts into raw tables", "extracts", "target"
    )
    ingest_parser.add_argument(
        "--tables", nargs="+", default=list(SOURCE_TABLES), metavar="TABLE"
    )

    sample = add_command(
        "sample", _sample, "copy a share of the patients", "source", "target"
    )
    sample.add_argument("--share", type=float, default=0.1)
    sample.add_argument("--seed", type=int, default=1)

    run = add_command("run", _run, "run one job over raw tables", "source")
    run.add_argument("job", choices=jobs.all_jobs(), metavar="job")

    stream = add_command(
        "stream", _stream, "keep a table current", "source", "inboxes", "target"
    )
    stream.add_argument("name", choices=jobs.all_streams(), metavar="stream")
    stream.add_argument(
        "--every", type=int, metavar="SECONDS", help="don't stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 if the input is rejected."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.action(options)
    except USER_ERRORS as error:
        print(f"wardstar: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(100, truncate=60)
    return 0
