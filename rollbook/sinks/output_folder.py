"""Versioned storage for published results: one folder per survey, one subfolder per edition."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import (
    NO_LOCAL_CHECKSUMS,
    FileSystem,
    build_name_glob,
    parallel_map,
    literal_glob,
    to_reader_paths,
)
from rollbook.functions.csv_text import CSV_OPTIONS
from rollbook.operators.layouts import LONG_COLUMNS
from rollbook.operators.scaling import numbered
from rollbook.sinks.editions import INDEX_FILE, Publication, folder_name, read_index
from rollbook.sinks.survey_files import (
    FLAGS_FILE,
    INDICATORS_FILE,
    LONG_FILE,
    RECEIPT_FILE,
    RECEIPT_SCHEMA,
)
from rollbook.sources.history import read_indicator_files
from rollbook.sources.tables import create_empty_table, create_local_table
from rollbook.vocabulary import CELL_KEY, ESTIMATE_SCHEMA, FLAG_SCHEMA, column_names

DEFAULT_OUTPUT_DIR = "data/outputs"
SURVEYS_PER_BATCH = 1_000

_SURVEYS_PER_TASK = 50


class StagedOutput:
    """Staged survey files that are not yet visible to readers. Jobs may add files concurrently."""

    def __init__(self, staging_dir: str):
        self._staging = staging_dir
        self.folders: list[str] = []

    def add(self, *line_dfs: DataFrame) -> None:
        """Write DataFrames of text lines to staged files in a single job."""
        folder = f"{self._staging}/{uuid4().hex}"
        (
            reduce(DataFrame.unionByName, line_dfs)
            .withColumn("survey", F.md5("survey_id"))
            .repartition(
                line_dfs[0].sparkSession.sparkContext.defaultParallelism, "survey"
            )
            .sortWithinPartitions("survey", "file", "sort_key")
            .select("survey", "file", "line")
            .write.partitionBy("survey", "file")
            .options(compression="none", maxRecordsPerFile=0, **NO_LOCAL_CHECKSUMS)
            .text(folder)
        )
        self.folders.append(folder)


class OutputFolder:
    """Reader and writer for the folder that pipeline runs publish to.

    Each publication writes a survey's files to a new edition folder, then replaces the survey's
    ``current.json`` index, which lists the paths of its current files. As a result, published
    files are immutable, partial output from an interrupted run never becomes current, and obsolete
    files drop out of the index. Previous editions remain until the storage retention policy
    expires them.

    Executor tasks write and commit the files, so the number of storage calls on the driver does
    not grow with the number of surveys. The driver commits only the surveys that failed in tasks,
    or all surveys if ``place_in_tasks`` is false.
    """

    def __init__(self, spark: SparkSession, root: str, place_in_tasks: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self._place_in_tasks = place_in_tasks
        self.store = FileSystem(spark, root)

    def exists(self) -> bool:
        """Return whether the output folder exists."""
        return self.store.exists(self.root)

    def current_files(self, survey_id: str) -> dict[str, str]:
        """Return the paths of a survey's current files, keyed by file name."""
        index = read_index(self.store, self.root, survey_id)
        return {name: f"{self.root}/{path}" for name, path in index.items()}

    def publish(
        self,
        lines: DataFrame,
        survey_ids: Sequence[str],
        only: Collection[str] | None = None,
    ) -> dict[str, str]:
        """Replace the surveys' files and return any error messages, keyed by survey ID.

        Executors write all files to a staging folder in one job; each is then renamed into place.
        If ``only`` is set, a survey's files that are not listed in it remain current.
        """
        with self.draft() as staged_output:
            staged_output.add(lines)
            return self.release(staged_output, survey_ids, only)

    @contextmanager
    def draft(self) -> Iterator[StagedOutput]:
        """Yield a staging area. Files not committed with :meth:`release` are discarded on exit."""
        with self.store.staging_folder(self.root) as staging_dir:
            yield StagedOutput(staging_dir)

    def release(
        self,
        staged_output: StagedOutput,
        survey_ids: Sequence[str],
        only: Collection[str] | None = None,
    ) -> dict[str, str]:
        """Commit files already staged by one or more jobs; otherwise like :meth:`publish`."""
        edition = Publication(
            f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}",
            tuple(
                folder.removeprefix(f"{self.root}/") for folder in staged_output.folders
            ),
            tuple(only or ()),
        )
        if self._place_in_tasks and survey_ids and edition.staged:
            root_uri = self.store.uri(self.root)
            failed_surveys = (
                create_local_table(self.spark, zip(survey_ids), "survey_id string")
                .coalesce(len(survey_ids) // _SURVEYS_PER_TASK + 1)
                .mapInArrow(
                    lambda batches: edition.place_in_task(root_uri, batches),
                    "survey_id string",
                )
            )
            survey_ids = [row.survey_id for row in failed_surveys.collect()]

        def try_commit(survey_id: str) -> str | None:
            try:
                edition.place(self.store, self.root, survey_id)
            except OSError as error:
                return str(error)
            return None

        errors = parallel_map(try_commit, survey_ids)
        return {
            survey_id: error for survey_id, error in zip(survey_ids, errors) if error
        }

    def receipts(self) -> DataFrame:
        """Return one row per fully published survey, describing its run and contents."""
        return self._read(RECEIPT_FILE, RECEIPT_SCHEMA)

    def estimates(self) -> DataFrame:
        """Read the estimates of all fully published surveys, with their ``run_label``."""
        return self._complete(self._read(INDICATORS_FILE, ESTIMATE_SCHEMA))

    def flags(self) -> DataFrame:
        """Read the quality flags of all fully published surveys, with their ``run_label``."""
        return self._complete(self._read(FLAGS_FILE, FLAG_SCHEMA))

    def flagged_estimates(self) -> DataFrame:
        """Return the published estimates, each with the sorted ``flag_codes`` for its cell."""
        join_keys = ["survey_id", *CELL_KEY]
        flag_codes = (
            self.flags()
            .groupBy(*join_keys)
            .agg(F.sort_array(F.collect_set("flag_code")).alias("codes"))
        )
        return (
            self.estimates()
            .join(flag_codes, join_keys, "left")
            .selectExpr(
                *column_names(ESTIMATE_SCHEMA), "coalesce(codes, array()) AS flag_codes"
            )
        )

    def long_exports(self) -> DataFrame:
        """Read all current long-format exports, adding each row's ``position`` within its file."""
        column_types = {"year": "int", "value": "double", "n_unweighted": "bigint"}
        schema = ", ".join(
            f"{name} {column_types.get(name, 'string')}" for name in LONG_COLUMNS
        )
        paths = self._current_paths(LONG_FILE)
        if not paths:
            return create_empty_table(
                self.spark, f"survey_id string, position int, {schema}"
            )
        # Multiline CSV is not splittable, so a single task reads each file in row order.
        records = self._scan(paths, schema).selectExpr(
            "*",
            f"{_survey_id_from_path_sql(-3)} AS survey_id",
            "monotonically_increasing_id() AS read_as",
        )
        numbered_records = numbered(records.fillna(""), ["survey_id"], ["read_as"])
        return numbered_records.selectExpr(
            "survey_id", "int(position) AS position", *LONG_COLUMNS
        )

    def locate(
        self, survey_ids: Sequence[str], file_names: Collection[str]
    ) -> DataFrame:
        """Return the ``survey_id``, ``file``, ``path`` and ``uri`` of the requested current files.

        ``path`` is relative to the output folder. Indexed files that no longer exist are omitted.
        An indicators file placed directly in a survey's folder takes precedence if it is newer.
        Only the indexes of the given surveys are read.
        """
        survey_glob = (
            f"{literal_glob(self.root)}/{build_name_glob(map(folder_name, survey_ids))}"
        )
        edition_files = self._listed(
            f"{survey_glob}/*/{build_name_glob(file_names)}", depth=3
        )
        candidates = edition_files.join(
            self._indexed(survey_glob), ["file", "path"], "semi"
        )
        if INDICATORS_FILE in file_names:
            candidates = candidates.unionByName(
                self._listed(f"{survey_glob}/{INDICATORS_FILE}", depth=2)
            )
        latest_expr = F.max(F.struct("modified", "path", "uri")).alias("newest")
        latest_files = candidates.groupBy("survey_id", "file").agg(latest_expr)
        return latest_files.select("survey_id", "file", "newest.path", "newest.uri")

    def stored_results(self, survey_ids: Sequence[str]) -> DataFrame:
        """Read the given surveys' current indicators files without opening other surveys' files.

        Columns are matched by name, and ``run_id`` is the file's modification time.
        """
        file_rows = (
            self.locate(survey_ids, [INDICATORS_FILE])
            .select("uri", "survey_id")
            .collect()
        )
        df = read_indicator_files(
            self.spark,
            to_reader_paths(row.uri for row in file_rows),
            run_id="unix_micros(_metadata.file_modification_time)",
            survey_id="_metadata.file_path",
        )
        survey_lookup = create_local_table(
            self.spark, file_rows, "uri string, survey_id string"
        )
        return (
            df.withColumnRenamed("survey_id", "uri")
            .join(survey_lookup, "uri")
            .select(*df.columns)
        )

    def _complete(self, df: DataFrame) -> DataFrame:
        return df.join(self.receipts().select("survey_id", "run_label"), "survey_id")

    def _listed(self, pattern: str, depth: int) -> DataFrame:
        """List files matching a glob ``depth`` levels below the root, without opening them."""
        if not self.store.matches(pattern):
            schema = "survey_id string, file string, path string, uri string, modified timestamp"
            return create_empty_table(self.spark, schema)
        return self.spark.read.load(pattern, "binaryFile").selectExpr(
            f"{_survey_id_from_path_sql(-depth)} AS survey_id",
            "substring_index(path, '/', -1) AS file",
            f"substring_index(path, '/', -{depth}) AS path",
            "_metadata.file_path AS uri",
            "modificationTime AS modified",
        )

    def _indexed(self, survey_glob: str) -> DataFrame:
        """Read the ``file`` and ``path`` index entries of the survey folders matching a glob."""
        if not self.store.matches(f"{survey_glob}/{INDEX_FILE}"):
            return create_empty_table(self.spark, "file string, path string")
        index_map = F.from_json("value", "map<string, string>")
        indexes = self.spark.read.text(f"{survey_glob}/{INDEX_FILE}")
        return indexes.select(F.explode(index_map).alias("file", "path"))

    def _current_paths(self, file_name: str) -> list[str]:
        """Collect a file's current paths, at most one per survey. Any scan needs this list anyway."""
        paths = self._indexed(f"{literal_glob(self.root)}/[!._]*").where(
            F.col("file") == file_name
        )
        return [f"{self.root}/{row.path}" for row in paths.collect()]

    def _read(self, file_name: str, schema: str) -> DataFrame:
        paths = self._current_paths(file_name)
        return (
            self._scan(paths, schema).fillna("")
            if paths
            else create_empty_table(self.spark, schema)
        )

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        reader = self.spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema)
        return reader.csv(list(map(literal_glob, paths)))


def _survey_id_from_path_sql(segment_index: int) -> str:
    """Build a SQL expression that extracts the survey ID from a segment of the input file path.

    The segment is percent-encoded twice: once by ``folder_name`` and once as part of the URI.
    """
    sql = f"split_part(_metadata.file_path, '/', {segment_index})"
    for _ in range(2):
        sql = f"try_url_decode(replace({sql}, '+', '%2B'))"
    return sql
