"""Decode an archive of survey files, stored as a table with one binary ``content`` value per file.

Files are decoded in parallel, each exactly once, into three row types identified by the ``table``
column:

* ``files``: one row per loaded file, with its size and its variable names and labels;
* ``quarantine``: one row per rejected file, with its status and the reason;
* ``records``: one row per record of a loaded file, with its values in the ``numbers`` and
  ``texts`` maps. Maps let files with different schemas share one table. An integer too large for
  a double to represent exactly is also stored in ``texts`` at full precision.

The ``files`` and ``quarantine`` rows form the *manifest*. Validation covers the entire file, so a
file's status does not depend on which columns are loaded.
"""

import hashlib
import io
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.failures import STORAGE_ERROR, UNREADABLE
from rollbook.functions.parsing import (
    MISSING_MARKERS,
    WHITESPACE_CHARS,
    code_from_number,
)
from rollbook.operators.scaling import broadcast_if_small, repartition_if_small
from rollbook.shipping import register_module_by_value
from rollbook.sources.decoders import DECODERS, DecodedFile, normal_names
from rollbook.task_storage import StorageError, open_file

register_module_by_value(__name__)

STANDARD_FORMATS = ("csv", "dta", "parquet")
FILE_STATUS_COLUMNS = (
    "status string, reason string, n_rows bigint,"
    " variables array<struct<name: string, is_number: boolean, label: string,"
    " value_labels: array<string>>>"
)
# SQL that converts a variable's ``value_labels`` to a map from code to label.
VALUE_LABEL_MAP_SQL = """map_from_entries(transform(value_labels, entry -> (
    substring_index(entry, '=', 1), substring(entry, instr(entry, '=') + 1))))"""

_DECODED_COLUMNS = (
    f"{FILE_STATUS_COLUMNS}, row_no bigint, numbers map<string, double>, texts map<string, string>,"
    " table string"
)
_MAX_BUFFERED_BYTES = 64 << 20
_MAX_EXACT_DOUBLE = 2.0**53


def normalized_format() -> Column:
    """Return ``file_format`` in lower case, without leading or trailing dots."""
    return F.expr("btrim(lower(file_format), '.')")


def filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Return the files whose declared format matches ``file_format``."""
    return files.where(normalized_format() == file_format)


def get_decoded_schema(files: DataFrame) -> StructType:
    """Return the output schema of ``decode_files``: file metadata, then the decoded columns."""
    metadata_schema = files.drop("content", "wanted").schema.toNullable()
    return StructType([*metadata_schema, *StructType.fromDDL(_DECODED_COLUMNS)])


def decode_files(
    files: DataFrame,
    columns: Collection[str] | DataFrame | Column | None = None,
    formats: Sequence[str] = STANDARD_FORMATS,
    digest: bool = False,
    is_spread: bool = False,
) -> DataFrame:
    """Decode the given ``columns`` of each file: all columns if None, or no records if empty.

    Columns are matched by stored name, ignoring case and surrounding whitespace. They can also be
    selected per file, with an array expression or with a DataFrame of join keys from ``files`` and
    a ``wanted`` array, in which case unmatched files are dropped. Only selected columns are
    converted. Each file is fully validated before any of its records are emitted, so a corrupt
    file produces only a quarantine row.

    A file too large to store inline may have a storage ``location`` instead of ``content``; if that
    read fails, its status is "storage_error". ``digest`` adds a ``sha256`` column. Set
    ``is_spread`` to skip repartitioning when the files are already well distributed across tasks.
    """
    if digest:
        files = files.withColumn("sha256", F.lit(None).cast("string"))
    decoders = {name: DECODERS[name] for name in formats}
    schema = get_decoded_schema(files)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.drop_columns("content").to_pylist()
            for entry, content in zip(entries, batch["content"]):
                status_fields, records = _validate_and_decode(
                    entry, content.as_py(), decoders, arrow_schema
                )
                entry.update(status_fields)
                yield from records
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    normalized_df = files.withColumn("file_format", normalized_format())
    if isinstance(columns, DataFrame):
        join_keys = columns.drop("wanted").columns
        partitioned_df = (
            normalized_df
            if is_spread
            else repartition_if_small(normalized_df, *join_keys)
        )
        input_df = partitioned_df.join(broadcast_if_small(columns), join_keys)
    else:
        is_collection = columns is not None and not isinstance(columns, Column)
        requested_columns = F.lit(list(columns) if is_collection else columns).cast(
            "array<string>"
        )
        input_df = (
            normalized_df
            if is_spread
            else repartition_if_small(normalized_df, "file_id")
        ).withColumn("wanted", requested_columns)
    return input_df.mapInArrow(decode_batches, schema)


def _validate_and_decode(
    entry: dict, content: bytes | None, decoders: dict, arrow_schema: pa.Schema
) -> tuple[dict, Iterable[pa.RecordBatch]]:
    """Return a file's status fields and records. Large files are decoded twice, not buffered."""

    def reject(status: str, reason: str) -> tuple[dict, list]:
        return {"table": "quarantine", "status": status, "reason": reason}, []

    if content is None and not entry.get("location"):
        return reject("missing", "the file never arrived")
    buffered_batches, n_rows, n_bytes = [], 0, 0
    try:
        source = (
            open_file(entry["location"]) if content is None else io.BytesIO(content)
        )
        if "sha256" in entry:
            entry["sha256"] = hashlib.file_digest(source, "sha256").hexdigest()
            source.seek(0)
        if entry["file_format"] not in decoders:
            return reject(
                "unsupported", f"the format is not one of {', '.join(decoders)}"
            )
        if content == b"":
            return reject(UNREADABLE, "the file is empty")
        decoded = decoders[entry["file_format"]](source, entry.get("text_encoding"))
        variables = list(_describe_variables(decoded))
        for batch in _iter_record_batches(entry, decoded, arrow_schema):
            n_rows, n_bytes = n_rows + len(batch), n_bytes + batch.nbytes
            if n_bytes <= _MAX_BUFFERED_BYTES:
                buffered_batches.append(batch)
    except MemoryError:
        raise
    except StorageError as error:
        return reject(STORAGE_ERROR, str(error))
    except Exception as error:
        # The readers can raise almost any exception type on corrupt input.
        return reject(UNREADABLE, str(error) or type(error).__name__)
    status_fields = {
        "table": "files",
        "status": "loaded",
        "n_rows": n_rows,
        "variables": variables,
    }
    if entry["wanted"] == []:
        return status_fields, []
    return status_fields, (
        buffered_batches
        if n_bytes <= _MAX_BUFFERED_BYTES
        else _iter_record_batches(entry, decoded, arrow_schema)
    )


def _is_numeric_type(dtype: pa.DataType) -> bool:
    dtype = dtype.value_type if pa.types.is_dictionary(dtype) else dtype
    checks = (
        pa.types.is_integer,
        pa.types.is_floating,
        pa.types.is_decimal,
        pa.types.is_boolean,
    )
    return any(check(dtype) for check in checks)


def _cast_to_string(column: pa.Array) -> pa.Array:
    try:
        return column.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(
            [None if v is None else str(v) for v in column.to_pylist()], pa.string()
        )


def _describe_variables(decoded: DecodedFile) -> Iterator[dict]:
    for name, field in zip(normal_names(decoded.schema.names), decoded.schema):
        value_labels = sorted(decoded.value_labels.get(field.name, {}).items())
        yield {
            "name": name,
            "is_number": _is_numeric_type(field.type),
            "label": decoded.labels.get(field.name) or None,
            "value_labels": [
                f"{str(code).removesuffix('.0')}={label}"
                for code, label in value_labels
            ],
        }


def _iter_record_batches(
    entry: dict, decoded: DecodedFile, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    names = normal_names(decoded.schema.names)
    requested_names = names if entry["wanted"] is None else entry["wanted"]
    selected_names = {name.strip(WHITESPACE_CHARS).lower() for name in requested_names}
    indices = [index for index, name in enumerate(names) if name in selected_names]
    is_missing = _is_missing_marker if entry["file_format"] == "csv" else pc.is_null
    start = 1
    for n_rows, columns in decoded.chunks(indices):
        numbers, texts = {}, {}
        for index, column in zip(indices, columns):
            if not _is_numeric_type(column.type):
                texts[names[index]] = _cast_to_string(column)
                continue
            numbers[names[index]] = doubles = column.cast(pa.float64(), safe=False)
            is_float = pa.types.is_floating(column.type)
            if (
                not is_float
                and (pc.max(pc.abs(doubles)).as_py() or 0) >= _MAX_EXACT_DOUBLE
            ):
                texts[names[index]] = _cast_to_string(column)
        data = {
            "file_id": pa.array(np.full(n_rows, entry["file_id"])),
            "table": pa.repeat("records", n_rows),
            "row_no": pa.array(np.arange(start, start + n_rows)),
            "numbers": _build_cell_maps(numbers, n_rows, pa.float64(), pc.is_nan),
            "texts": _build_cell_maps(texts, n_rows, pa.string(), is_missing),
        }
        arrays = [
            data[f.name] if f.name in data else pa.nulls(n_rows, f.type)
            for f in arrow_schema
        ]
        yield pa.record_batch(arrays, schema=arrow_schema)
        start += n_rows


def _is_missing_marker(cells: pa.Array) -> pa.Array:
    return pc.is_in(pc.ascii_trim(cells, WHITESPACE_CHARS), pa.array(MISSING_MARKERS))


def _build_cell_maps(
    columns: dict[str, pa.Array], n_rows: int, dtype: pa.DataType, is_missing
) -> pa.MapArray:
    """Combine columns of the same type into one map per record, with missing values as null."""
    names = list(columns)
    column_major = pa.chunked_array(columns.values(), dtype).combine_chunks()
    row_major_indices = (
        np.arange(len(column_major)).reshape(len(names), n_rows).T.ravel()
    )
    cells = pc.if_else(is_missing(column_major), None, column_major).take(
        row_major_indices
    )
    keys = pa.array(names, pa.string()).take(row_major_indices // n_rows)
    return pa.MapArray.from_arrays(
        np.arange(n_rows + 1, dtype="int32") * len(names), keys, cells
    )


def decode_columns(
    files: DataFrame, file_format: str, column_types: Mapping[int, str]
) -> DataFrame:
    """Decode validated files that share a schema into flat columns instead of maps.

    ``column_types`` maps the zero-based index of each variable to read to "double" or "string".
    The output has ``file_id``, ``row_no`` and one ``c<index>`` column per variable. Decoding
    failures at this stage are raised rather than quarantined.
    """
    decoder = DECODERS[file_format]
    output_types = {"file_id": "bigint", "row_no": "bigint"} | {
        f"c{i}": dtype for i, dtype in column_types.items()
    }

    def cast_column(column: pa.Array) -> pa.Array:
        if not _is_numeric_type(column.type):
            return _cast_to_string(column)
        doubles = column.cast(pa.float64(), safe=False)
        return pc.if_else(pc.is_nan(doubles), None, doubles)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                source = (
                    io.BytesIO(content.as_py())
                    if content.is_valid
                    else open_file(file["location"])
                )
                start = 1
                for n_rows, columns in decoder(source, None).chunks(list(column_types)):
                    keys = np.full(n_rows, file["file_id"]), np.arange(
                        start, start + n_rows
                    )
                    yield pa.record_batch(
                        [*keys, *map(cast_column, columns)], list(output_types)
                    )
                    start += n_rows

    return files.mapInArrow(
        decode_batches, ", ".join(map(" ".join, output_types.items()))
    )


def get_loaded_records(decoded: DataFrame) -> DataFrame:
    """Return the records of all loaded files."""
    return decoded.where("table = 'records'").select(
        "file_id", "row_no", "numbers", "texts"
    )


def build_manifest(decoded: DataFrame) -> DataFrame:
    """Return one row per file, whether loaded or quarantined."""
    return decoded.where("table != 'records'").drop(
        "table", "row_no", "numbers", "texts"
    )


def get_quarantined_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed to load, with their status and reason."""
    return build_manifest(decoded.where("table = 'quarantine'")).drop(
        "n_rows", "variables"
    )


def explode_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per record and variable, with a ``number_value`` or a ``text_value``."""
    cells_sql = """concat(
        arrays_zip(map_keys(numbers), map_values(numbers), CAST(array() AS array<string>)),
        arrays_zip(map_keys(texts), CAST(array() AS array<double>), map_values(texts)))"""
    non_numeric_texts = F.expr(
        "map_filter(texts, (name, text) -> NOT map_contains_key(numbers, name))"
    )
    records = get_loaded_records(decoded).withColumn("texts", non_numeric_texts)
    return records.selectExpr(
        "file_id",
        "row_no",
        f"inline({cells_sql}) AS (variable, number_value, text_value)",
    )


def explode_labelled_cells(decoded: DataFrame) -> DataFrame:
    """Apply ``explode_cells`` to landed files and add the variable ``label`` and ``value_label``."""
    labels = (
        build_manifest(decoded)
        .selectExpr("file_id", "inline(variables)")
        .selectExpr(
            "file_id", "name AS variable", "label", f"{VALUE_LABEL_MAP_SQL} AS meanings"
        )
    )
    code = F.coalesce(code_from_number("number_value"), "text_value")
    cells = explode_cells(decoded)
    return cells.join(labels, ["file_id", "variable"]).select(
        *cells.columns, "label", F.try_element_at("meanings", code).alias("value_label")
    )


def build_codebook(manifest: DataFrame) -> DataFrame:
    """Return one row per variable of each loaded file, with its label and value labels."""
    return (
        manifest.where("status = 'loaded'")
        .selectExpr("file_id", "n_rows", "posexplode(variables) AS (index, entry)")
        .selectExpr(
            "file_id",
            "index + 1 AS position",
            "entry.name AS variable",
            "entry.label",
            "entry.value_labels",
            "n_rows",
        )
    )


def search_codebook(codebook: DataFrame, pattern: str | None = None) -> DataFrame:
    """Return the variables whose name or label matches a case-insensitive regular expression.

    Without a pattern, all variables are returned and ``matched_on`` is null.
    """
    variables = codebook.select("file_id", "variable", "label")
    if not pattern:
        return variables.withColumn("matched_on", F.lit(None).cast("string"))
    in_name, in_label = (
        F.col(name).rlike(f"(?iu){pattern}") for name in ("variable", "label")
    )
    matched_on = (
        F.when(in_name & in_label, "both")
        .when(in_name, "variable")
        .when(in_label, "label")
    )
    return variables.withColumn("matched_on", matched_on).dropna(subset="matched_on")
