"""Command-line interface for running and exporting surveys and inspecting their files."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.failures import STORAGE_ERROR
from rollbook.operators.catalog import inventory
from rollbook.operators.validation import load_control_file, validate_control_file
from rollbook.plans import republish, survey_run
from rollbook.plans.archive_index import ArchiveIndex
from rollbook.plans.current_outputs import list_outputs
from rollbook.plans.drafting import draft_controls
from rollbook.plans.file_intake import SurveyFileSource
from rollbook.plans.intake import LandedTables
from rollbook.plans.screening import screen_surveys
from rollbook.session import build_session
from rollbook.sinks.output_folder import DEFAULT_OUTPUT_DIR, OutputFolder
from rollbook.sinks.survey_files import NOTE_FILE
from rollbook.sources import archive
from rollbook.sources.decoders import DECODERS
from rollbook.sources.stored_files import read_as_archive
from rollbook.sources.tables import read_table
from rollbook.workspace import written


def _print_table(df: DataFrame) -> None:
    """Print a DataFrame as tab-separated text, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _print_report(report_df: DataFrame, success_condition: str) -> int:
    """Print one row per survey and return exit code 0 if any survey succeeded, otherwise 1."""
    _print_table(report_df.orderBy("survey_id"))
    return int(report_df.where(success_condition).isEmpty())


def _run(spark: SparkSession, given: argparse.Namespace) -> int:
    resume_options = {"label": given.resume, "resume": True} if given.resume else {}
    report_df = survey_run.run(
        spark,
        given.control,
        given.output,
        source=(
            LandedTables.in_folder(spark, given.tables)
            if given.tables
            else SurveyFileSource(given.data)
        ),
        countries=given.countries,
        indicators=given.indicators,
        history=given.history,
        dry_run=given.dry_run,
        settings=survey_run.RunSettings(**resume_options),
    )
    return _print_report(report_df, "true" if given.dry_run else "status = 'done'")


def _validate(spark: SparkSession, given: argparse.Namespace) -> int:
    print(
        f"{given.control} is valid; surveys: {validate_control_file(spark, given.control)}"
    )
    return 0


def _inventory(spark: SparkSession, given: argparse.Namespace) -> int:
    _print_table(
        inventory(load_control_file(spark, given.control), given.country).orderBy(
            "survey_id"
        )
    )
    return 0


def _export(spark: SparkSession, given: argparse.Namespace) -> int:
    catalog = load_control_file(spark, given.control)
    report_df = republish.export_folder(
        catalog, given.output, given.countries, given.format
    )
    return _print_report(report_df.drop("run_id"), "status = 'exported'")


def _notes(spark: SparkSession, given: argparse.Namespace) -> int:
    folder = OutputFolder(spark, given.output)
    surveys_df = load_control_file(spark, given.control).select(given.countries).surveys
    for (survey_id,) in (
        surveys_df.select("survey_id").orderBy("survey_id").toLocalIterator()
    ):
        print(
            survey_id,
            folder.current_files(survey_id).get(NOTE_FILE, "no note yet"),
            sep="\t",
        )
    return int(surveys_df.isEmpty())


def _outputs(spark: SparkSession, given: argparse.Namespace) -> int:
    outputs_df = list_outputs(
        load_control_file(spark, given.control), given.output, given.countries
    )
    _print_table(outputs_df.orderBy("survey_id", "artifact"))
    return 0


def _screen(spark: SparkSession, given: argparse.Namespace) -> int:
    tables = LandedTables.in_folder(spark, given.tables)
    scores_df = screen_surveys(
        load_control_file(spark, given.control), tables, given.output
    )
    return _print_report(scores_df, "true")


def _load_data_files(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return read_as_archive(
        spark, given.path, given.format or given.path.rpartition(".")[2]
    )


def _variables(spark: SparkSession, given: argparse.Namespace) -> int:
    decode_results_df = archive.decode_files(
        _load_data_files(spark, given), (), list(DECODERS)
    )
    manifest_df = written(decode_results_df, "manifest")
    matches_df = archive.search_codebook(
        archive.build_codebook(manifest_df), given.search
    )
    _print_table(matches_df.select("variable", "label"))
    if quarantined_file := archive.get_quarantined_files(manifest_df).first():
        raise ValueError(f"{quarantined_file.file_path}: {quarantined_file.reason}")
    return 0


def _draft(spark: SparkSession, given: argparse.Namespace) -> int:
    submission_dfs = (
        read_table(spark, given.tables, name)
        for name in ("control_files", "survey_files")
    )
    suggestions_df = draft_controls(
        *submission_dfs, given.output, _load_data_files(spark, given)
    )
    _print_table(suggestions_df.orderBy("file_id", "field"))
    return int(suggestions_df.isEmpty())


def _index(spark: SparkSession, given: argparse.Namespace) -> int:
    files_df = ArchiveIndex(spark, given.index).refresh(given.folder)
    changed_df = files_df.where("change != 'unchanged'")
    _print_table(
        changed_df.select("name", "change", "status", "n_rows", "reason").orderBy(
            "name"
        )
    )
    return int(not files_df.where(files_df.status == STORAGE_ERROR).isEmpty())


def _search(spark: SparkSession, given: argparse.Namespace) -> int:
    index = ArchiveIndex(spark, given.index)
    matches_df = index.search(given.pattern).join(index.files(), "file_id")
    _print_table(
        matches_df.select("name", "variable", "label").orderBy("name", "variable")
    )
    return 0


def _parser() -> argparse.ArgumentParser:
    control_options = argparse.ArgumentParser(add_help=False)
    control_options.add_argument(
        "--control", "-c", default="config/control_file.csv", help="control file"
    )
    output_options = argparse.ArgumentParser(add_help=False, parents=[control_options])
    output_options.add_argument(
        "--output", "-o", default=DEFAULT_OUTPUT_DIR, help="output folder"
    )
    output_options.add_argument(
        "--countries", nargs="+", action="extend", default=[], metavar="ISO3"
    )

    parser = argparse.ArgumentParser(
        prog="rollbook", description="Education indicators on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    run_parser = add_command(
        "run", _run, "compute and publish the control file's surveys", output_options
    )
    run_parser.add_argument(
        "--indicators", nargs="+", action="extend", default=[], metavar="NAME"
    )
    run_parser.add_argument("--history", help="folder of earlier indicator files")
    run_parser.add_argument(
        "--dry-run", action="store_true", help="only list what would be written"
    )
    run_parser.add_argument(
        "--resume", metavar="LABEL", help="skip surveys finished under this label"
    )
    source_group = run_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data", default="", help="folder that relative file paths start from"
    )
    source_group.add_argument(
        "--tables", help="read landed tables in this folder instead of files"
    )

    add_command(
        "validate", _validate, "report every problem of a control file", control_options
    )
    inventory_parser = add_command(
        "inventory", _inventory, "list the control file's surveys", control_options
    )
    inventory_parser.add_argument("--country", metavar="ISO3")
    export_parser = add_command(
        "export", _export, "rebuild layouts from published estimates", output_options
    )
    export_parser.add_argument(
        "--format", "-f", choices=republish.LAYOUTS, default="both"
    )
    add_command(
        "notes",
        _notes,
        "show where each survey's methodological note is",
        output_options,
    )
    add_command(
        "outputs",
        _outputs,
        "list each survey's current files and their sizes",
        output_options,
    )
    screen_parser = add_command(
        "screen",
        _screen,
        "quarantine impossible records and score surveys",
        control_options,
    )
    screen_parser.add_argument(
        "--tables", required=True, help="folder of the landed tables"
    )
    screen_parser.add_argument(
        "--output", "-o", required=True, help="new folder for the sorted records"
    )

    data_options = argparse.ArgumentParser(add_help=False)
    data_options.add_argument(
        "path", help="a data file, or a folder of files of one format"
    )
    data_options.add_argument(
        "--format", "-f", help="csv, dta, parquet or sav; else the extension"
    )
    variables_parser = add_command(
        "variables",
        _variables,
        "list or search the variables of data files",
        data_options,
    )
    variables_parser.add_argument("--search", metavar="PATTERN")
    draft_parser = add_command(
        "draft", _draft, "draft control rows for data files", data_options
    )
    draft_parser.add_argument(
        "--tables", required=True, help="folder with the submissions to learn from"
    )
    draft_parser.add_argument(
        "--output", "-o", required=True, help="new folder for the drafts"
    )

    index_options = argparse.ArgumentParser(add_help=False)
    index_options.add_argument(
        "--index", "-i", required=True, help="folder of the index"
    )
    index_parser = add_command(
        "index",
        _index,
        "build or refresh the index of a folder of files",
        index_options,
    )
    index_parser.add_argument("folder")
    search_parser = add_command(
        "search", _search, "find variables in an index by name or label", index_options
    )
    search_parser.add_argument("pattern", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    given = _parser().parse_args(argv)
    try:
        return given.action(build_session(), given)
    except (ValueError, OSError) as error:
        print(error, file=sys.stderr)
        return 1
