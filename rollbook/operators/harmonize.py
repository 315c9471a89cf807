"""Map person records with survey-specific column names and codes to one canonical schema.

All surveys in a table are harmonized in one pass. Each record is joined to its survey's column
mappings and code definitions, so the query plan does not grow with the number of surveys.
"""

from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from rollbook.functions import parsing
from rollbook.functions.sql_text import quoted, string_array_literal
from rollbook.operators.catalog import Catalog, variable_name_sql
from rollbook.sources.tables import BOOKKEEPING_COLUMNS
from rollbook.vocabulary import CONCEPTS, Concept

ALL_CONCEPTS = tuple(concept.name for concept in CONCEPTS)

# Parsing more concepts than this in one step generates a method too large for the JVM to compile.
_CONCEPTS_PER_STEP = 5


def get_variable_columns(records: DataFrame) -> list[str]:
    """Return the columns of a landed table that a catalog field may reference."""
    return [name for name in records.columns if name not in BOOKKEEPING_COLUMNS]


def unbound_fields(variables_sql: str) -> Column:
    """Return the required catalog fields with no match in ``variables_sql``, comma-separated."""
    field_exprs = ", ".join(
        f"if(array_contains({variables_sql}, {variable_name_sql(c.field)}), NULL, '{c.field}')"
        for c in CONCEPTS
        if c.required
    )
    return F.expr(f"concat_ws(', ', {field_exprs})")


def check_bindings(catalog: Catalog, variables: Sequence[str]) -> DataFrame:
    """Add ``missing_fields`` to the catalog's rows; a survey that has any cannot be harmonized."""
    return catalog.surveys.withColumn(
        "missing_fields", unbound_fields(string_array_literal(variables))
    )


def harmonize(
    records: DataFrame,
    catalog: Catalog,
    concepts: Sequence[str] = ALL_CONCEPTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map each record to the canonical schema, skipping surveys that lack a required variable.

    The result has ``survey_id``, the ``keep`` columns, which may come from the records or from
    the catalog, and the requested ``concepts``. Sex is 1 for male and 2 for female.
    """
    persons = harmonize_as_coded(records, catalog, concepts, keep)
    if "sex" not in concepts:
        return persons
    sex_shifts = (
        harmonize_as_coded(records, catalog, ["sex"])
        .groupBy("survey_id")
        .agg(sex_shift().alias("sex_shift"))
    )
    return with_normalized_sex(persons, sex_shifts, catalog).select(
        "survey_id", *keep, *concepts
    )


def with_normalized_sex(
    persons: DataFrame, sex_shifts: DataFrame, catalog: Catalog
) -> DataFrame:
    """Replace ``sex_code`` with ``sex``, given each survey's ``sex_shift``."""
    return (
        persons.join(catalog.lookup(sex_shifts), "survey_id")
        .withColumn("sex", F.expr("sex_code + sex_shift"))
        .drop("sex_code", "sex_shift")
    )


def sex_shift() -> Column:
    """Aggregate ``sex_code`` to an offset: 1 if only 0 (male) and 1 (female) occur, otherwise 0."""
    return F.expr("min(CASE WHEN sex_code NOT IN (0, 1) THEN 0 ELSE 1 END)")


def harmonize_as_coded(
    records: DataFrame,
    catalog: Catalog,
    concepts: Sequence[str] = ALL_CONCEPTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like ``harmonize``, but return the survey-specific ``sex_code`` in place of ``sex``.

    Detecting the coding scheme requires all of a survey's records. Estimation does this after
    aggregating to avoid a second scan. If the codes are known to be 1 and 2, rename the column to
    ``sex`` to disable detection.
    """
    variables = get_variable_columns(records)
    selected_concepts = [concept for concept in CONCEPTS if concept.name in concepts]
    candidate_columns = {
        concept: catalog.named_by(concept.field, variables)
        for concept in selected_concepts
    }
    valid_surveys = check_bindings(catalog, variables).where("missing_fields = ''")
    bound_records = _bind_records(
        records,
        catalog,
        valid_surveys,
        candidate_columns,
        [*keep, *_get_code_fields(selected_concepts)],
    )

    numeric_columns = {
        field.name
        for field in records.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    }
    raw_exprs = {}
    for concept, columns in candidate_columns.items():
        numeric_candidates = set(columns) & numeric_columns
        text_candidates = set(columns) - numeric_columns
        if numeric_candidates:
            raw_exprs[f"{concept.name}_number"] = _select_column_sql(
                concept, columns, numeric_candidates, "double"
            )
        if text_candidates or not numeric_candidates:
            raw_exprs[f"{concept.name}_text"] = _select_column_sql(
                concept, columns, text_candidates, "string"
            )
    return _canonicalize(
        bound_records, raw_exprs, selected_concepts, ["survey_id", *keep]
    )


def harmonize_landed(
    records: DataFrame, catalog: Catalog, concepts: Sequence[str] = ALL_CONCEPTS
) -> DataFrame:
    """Like ``harmonize_as_coded``, but for records from landed files.

    The records store their values in the ``numbers`` and ``texts`` map columns, and each catalog
    survey references its data by ``file_id``.
    """
    selected_concepts = [concept for concept in CONCEPTS if concept.name in concepts]
    return _canonicalize(
        *_bind_landed(records, catalog, selected_concepts),
        selected_concepts,
        catalog.keys,
    )


def extract_landed_codes(
    records: DataFrame, catalog: Catalog, concepts: Sequence[Concept]
) -> DataFrame:
    """Parse landed values without recoding them, naming each column after its catalog field."""
    bound_records, raw_exprs = _bind_landed(records, catalog, concepts)
    raw_values = bound_records.selectExpr(
        *catalog.keys, *(f"{expr} AS {name}" for name, expr in raw_exprs.items())
    )
    return raw_values.select(
        *catalog.keys, *(_read(c, raw_exprs).alias(c.field) for c in concepts)
    )


def _bind_landed(
    records: DataFrame, catalog: Catalog, concepts: Sequence[Concept]
) -> tuple[DataFrame, dict[str, str]]:
    """Return landed records joined to their surveys, and the SQL for each concept's raw values."""
    variable_exprs = [
        f"{variable_name_sql(concept.field)} AS {concept.field}" for concept in concepts
    ]
    bindings = catalog.surveys.selectExpr(
        "file_id", *catalog.keys, *_get_code_fields(concepts), *variable_exprs
    )
    raw_exprs = {
        f"{concept.name}_{kind}": f"try_element_at({kind}s, {concept.field})"
        for concept in concepts
        for kind in ("text", "number")
    }
    return records.join(catalog.lookup(bindings), "file_id"), raw_exprs


def extract_raw_values(
    records: DataFrame, catalog: Catalog, concepts: Sequence[Concept]
) -> DataFrame:
    """Extract the concepts as unparsed strings, naming each column after its catalog field."""
    variables = get_variable_columns(records)
    candidate_columns = {
        concept: catalog.named_by(concept.field, variables) for concept in concepts
    }
    raw_exprs = [
        f"{_select_column_sql(concept, columns, columns, 'string')} AS {concept.field}"
        for concept, columns in candidate_columns.items()
    ]
    return _bind_records(
        records, catalog, catalog.surveys, candidate_columns, []
    ).selectExpr("survey_id", *raw_exprs)


def _bind_records(
    records: DataFrame,
    catalog: Catalog,
    surveys: DataFrame,
    candidate_columns: dict[Concept, list[str]],
    keep: Sequence[str],
) -> DataFrame:
    """Join records to their survey, adding a ``<concept>_slot`` column for each concept.

    The slot is the 1-based index of the candidate column the survey uses, or 0 if none matches.
    """
    slot_exprs = [
        f"coalesce(int(array_position({string_array_literal(columns)}, {variable_name_sql(c.field)})), 0)"
        f" AS {c.name}_slot"
        for c, columns in candidate_columns.items()
    ]
    survey_columns = [name for name in keep if name in surveys.columns]
    source_columns = sorted(
        {name for columns in candidate_columns.values() for name in columns}
    )
    return records.selectExpr(
        "survey_id",
        *(name for name in keep if name not in survey_columns),
        *(f"{quoted(name)} AS {quoted('raw_' + name)}" for name in source_columns),
    ).join(
        catalog.lookup(surveys.selectExpr("survey_id", *survey_columns, *slot_exprs)),
        "survey_id",
    )


def _select_column_sql(
    concept: Concept,
    columns: Sequence[str],
    allowed_columns: Collection[str],
    sql_type: str,
) -> str:
    """Build SQL to select the column at the survey's slot; null if not in ``allowed_columns``."""
    expr = f"CAST(NULL AS {sql_type})"
    for slot, column in enumerate(columns, start=1):
        if column in allowed_columns:
            cast_expr = f"CAST({quoted('raw_' + column)} AS {sql_type})"
            expr = f"if({concept.name}_slot = {slot}, {cast_expr}, {expr})"
    return expr


def _get_code_fields(concepts: Sequence[Concept]) -> list[str]:
    return [concept.code_field for concept in concepts if concept.code_field]


def _canonicalize(
    bound_records: DataFrame,
    raw_exprs: dict[str, str],
    concepts: Sequence[Concept],
    keep: Sequence[str],
) -> DataFrame:
    """Convert each concept's raw ``_text`` and ``_number`` SQL expressions to canonical values."""
    df = bound_records.selectExpr(
        *keep,
        *_get_code_fields(concepts),
        *(f"{expr} AS {name}" for name, expr in raw_exprs.items()),
    )
    for batch in batched(concepts, _CONCEPTS_PER_STEP):
        raw_columns = [
            f"{concept.name}_{kind}" for concept in batch for kind in ("text", "number")
        ]
        parsed_df = df.withColumns(
            {concept.name: _read(concept, raw_exprs) for concept in batch}
        )
        df = parsing.add_pushdown_barrier(parsed_df.drop(*raw_columns))
    canonical_columns = {
        concept.name: to_canonical_value(concept, concept.name) for concept in concepts
    }
    return (
        df.withColumns(canonical_columns)
        .select(*keep, *canonical_columns)
        .withColumnRenamed("sex", "sex_code")
    )


def _read(concept: Concept, raw_columns: Collection[str]) -> Column:
    """Parse a concept's available raw columns to its type and return the first non-null value."""
    match concept.kind:
        case "text":
            from_number = parsing.code_from_number
            from_text = parsing.trimmed
        case "number":
            from_number = F.col
            from_text = parsing.decimal_number
        case _:
            from_number = parsing.whole
            from_text = parsing.whole_number
    # Prefer the text column: large integers appear in both, and only the text is exact.
    parsers = {f"{concept.name}_text": from_text, f"{concept.name}_number": from_number}
    return F.coalesce(
        *(parse(name) for name, parse in parsers.items() if name in raw_columns)
    )


def to_canonical_value(concept: Concept, column_name: str) -> Column:
    """Convert a parsed column to its canonical value, using the survey's codes in the same row."""
    match concept.kind:
        case "text":
            return parsing.parse_category_code(column_name)
        case "number":
            return parsing.finite_or_null(column_name)
        case "flag":
            return F.expr(f"int({column_name} = {concept.code_field or 1})")
        case "quintile":
            return F.expr(
                f"if({column_name} >= 1 AND {column_name} <= 5, {column_name}, NULL)"
            )
        case _:
            return F.expr(column_name)
