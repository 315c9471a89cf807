"""Generate draft control files for data files that lack one, for submitters to complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import CSV_OPTIONS
from rollbook.models.mappings import MappingModel, profile_columns
from rollbook.operators import validation
from rollbook.plans.landing import land_files
from rollbook.plans.submissions import with_file_status
from rollbook.sources import archive
from rollbook.sources.tables import CONTROL_FIELDS
from rollbook.workspace import new_scratch_path, written

_KNOWN_FIELDS = ("file_path", "file_format")


def draft_controls(
    controls: DataFrame,
    files: DataFrame,
    output_dir: str,
    new_files: DataFrame | None = None,
) -> DataFrame:
    """Suggest variables and codes for ``new_files`` (default: ``files``) and write the drafts.

    The model is trained on surveys from valid ``controls`` that have a usable file in ``files``.
    Drafts are written to a new directory as CSV with the control file schema, one record per file.
    Fields that cannot be inferred are left blank, and files that fail to load are skipped.
    Returns one row per file and field.
    """
    manifest, profiles = _profile_files(files)
    accepted_surveys = validation.get_accepted_surveys(
        validation.check_records(controls)
    )
    training_surveys = written(
        with_file_status(accepted_surveys, manifest), "surveys"
    ).where("status = 'done'")
    model = MappingModel.learn(profiles, training_surveys)
    if new_files is not None:
        manifest, profiles = _profile_files(new_files)
    suggestions = written(model.suggest(profiles), "suggestions")

    suggestion_map = F.map_from_entries(
        F.collect_list(F.struct("field", "suggestion"))
    ).alias("cells")
    drafts = manifest.join(
        suggestions.groupBy("file_id").agg(suggestion_map), "file_id"
    ).selectExpr(
        *(
            name if name in _KNOWN_FIELDS else f"cells['{name}'] AS {name}"
            for name in CONTROL_FIELDS
        )
    )
    drafts.write.options(**CSV_OPTIONS).csv(output_dir)
    return suggestions


def _profile_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    staged_df = land_files(files, new_scratch_path(files.sparkSession, "landed"))
    return archive.build_manifest(staged_df), written(
        profile_columns(staged_df), "profiles"
    )
