"""Simple row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import math
import re
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

from rollbook.sources.tables import CONTROL_FIELDS

PADDING = " \t\r\n"
MISSING_MARKERS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "<NA>"}
INDICATORS = {"oosr", "attendance", "completion", "literacy", "repetition"}
LEVELS = ["primary", "lower_secondary", "upper_secondary"]
REQUIRED_VARIABLES = ["weight_var", "age_var", "sex_var", "school_attendance_var"]
INTEGER_FIELDS = [name for name, dtype in CONTROL_FIELDS.items() if dtype == "int"]
DEFAULTS = {
    "notes": "",
    "school_attendance_value_yes": 1,
    **dict(zip(INTEGER_FIELDS[-6:], [6, 11, 12, 14, 15, 17])),
}


def number(cell) -> float | None:
    if isinstance(cell, str):
        match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip(PADDING), re.A
        )
        cell = float(match[0]) if match else None
    return float(cell) if cell is not None and math.isfinite(cell) else None


def whole(cell) -> int | None:
    value = number(cell)
    is_int32 = value is not None and value.is_integer() and -(2**31) <= value < 2**31
    return int(value) if is_int32 else None


def category(cell) -> str | None:
    if cell is None or (text := str(cell).strip(PADDING)) in MISSING_MARKERS:
        return None
    return text[:-2] if re.fullmatch(r"[0-9]+\.0", text) else text


def control_file(content: str | None) -> tuple[list[dict], list[tuple]]:
    """Parse a control file into survey configs and (row number, field, rule) findings."""
    lines = [
        line
        for line in io.StringIO(content or "", newline="")
        if not line.startswith("##")
    ]
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    surveys, findings = [], []
    for row_no, record in enumerate(records, start=2):
        if not any(record):
            continue
        if len(record) != len(header):
            findings.append((row_no, "row", "ragged"))
            continue
        row = dict(zip(header, record))
        raw_config = {name: row.get(name, "").strip(PADDING) for name in CONTROL_FIELDS}
        survey = _parse_survey_config(raw_config) | {"row_no": row_no}
        findings += [
            (row_no, *finding)
            for finding in _validate_survey_config(raw_config, survey, surveys)
        ]
        surveys.append(survey)
    return surveys, findings


def _parse_survey_config(raw_config: dict) -> dict:
    survey = {
        name: (
            (whole(text) if name in INTEGER_FIELDS else text)
            if text
            else DEFAULTS.get(name)
        )
        for name, text in raw_config.items()
    }
    survey["country_iso3"] = raw_config["country_iso3"].upper() or None
    items = (item.strip(PADDING) for item in raw_config["indicators"].split(","))
    survey["indicators"] = list(dict.fromkeys(filter(None, items)))
    id_parts = [survey[name] for name in ("country_iso3", "survey_year", "survey_name")]
    return survey | {
        "survey_id": None if None in id_parts else "_".join(map(str, id_parts))
    }


def _validate_survey_config(
    raw_config: dict, survey: dict, previous_surveys: list[dict]
):
    required = list(CONTROL_FIELDS)[:7] + REQUIRED_VARIABLES
    required += ["literacy_var", "literacy_value_literate"] * (
        "literacy" in survey["indicators"]
    )
    required += ["urban_value"] * bool(raw_config["urban_rural_var"])
    yield from ((name, "required") for name in required if not raw_config[name])
    yield from (
        (name, "not_whole")
        for name in INTEGER_FIELDS
        if raw_config[name] and survey[name] is None
    )
    if len(raw_config["country_iso3"]) not in (0, 3):
        yield "country_iso3", "bad_value"
    if raw_config["file_format"] not in ("", "dta", "sav", "csv", "parquet"):
        yield "file_format", "bad_value"
    if not INDICATORS.issuperset(survey["indicators"]):
        yield "indicators", "bad_value"
    if survey["survey_id"] and any(
        survey["survey_id"] == other["survey_id"] for other in previous_surveys
    ):
        yield "survey_id", "repeated"


def parse_survey_file(file: dict) -> tuple[str | None, str, dict[str, list] | None]:
    """Return a file's format, load status and values by column (None if it does not load)."""
    file_format = file["file_format"] and file["file_format"].lower().strip(".")
    if file["content"] is None:
        return file_format, "missing", None
    if file_format not in ("csv", "dta", "parquet"):
        return file_format, "unsupported", None
    try:
        raw_columns = list(_read_columns(file, file_format))
    except (ValueError, OSError, csv.Error):
        return file_format, "unreadable", None
    columns = {name.strip(PADDING).lower(): values for name, values in raw_columns}
    if len(columns) < len(raw_columns):
        return file_format, "unreadable", None
    return file_format, "loaded", columns


def _read_columns(file: dict, file_format: str):
    source = io.BytesIO(file["content"])
    if file_format == "parquet":
        table = pq.ParquetFile(source).read()
        for name, column in zip(table.column_names, table.columns):
            yield name, [
                None if pd.isna(value) else value for value in column.to_pylist()
            ]
    elif file_format == "dta":
        for name, column in pd.read_stata(source, convert_categoricals=False).items():
            yield name, [
                None if pd.isna(value) or value == "" else value for value in column
            ]
    else:
        text = file["content"].decode(file["text_encoding"] or "utf-8")
        text = text.removeprefix("\N{BYTE ORDER MARK}")
        header, *records = filter(
            None, csv.reader(io.StringIO(text, newline=""), strict=True)
        )
        if any(len(record) > len(header) for record in records):
            raise ValueError("long record")
        for index, name in enumerate(header):
            cells = [record[index] if index < len(record) else "" for record in records]
            yield name, [
                None if cell.strip(PADDING) in MISSING_MARKERS else cell
                for cell in cells
            ]


def indicators(survey: dict, columns: dict[str, list]) -> list[tuple]:
    """Compute the weighted estimate and unweighted count for each published cell of a survey."""
    if any(survey[field].lower() not in columns for field in REQUIRED_VARIABLES):
        return []
    n_rows = len(next(iter(columns.values())))

    def parse_column(field: str, parser=whole) -> list:
        return list(
            map(parser, columns.get((survey[field] or "").lower(), [None] * n_rows))
        )

    def parse_flags(field: str, code_field: str) -> list:
        code = survey[code_field]
        return [
            None if None in (value, code) else value == code
            for value in parse_column(field)
        ]

    sex_codes = parse_column("sex_var")
    male_code = 0 if set(sex_codes) <= {0, 1, None} else 1
    sex_labels = {male_code: "male", male_code + 1: "female", None: None}
    subgroups = {
        "total": ["total"] * n_rows,
        "sex": [sex_labels.get(code, str(code)) for code in sex_codes],
        "urban": [
            {True: "urban", False: "rural"}.get(flag)
            for flag in parse_flags("urban_rural_var", "urban_value")
        ],
        "wealth": [
            f"q{q}" if q in range(1, 6) else None
            for q in parse_column("wealth_quintile_var")
        ],
        "ethnicity": parse_column("ethnicity_var", category),
    }
    responses = zip(
        parse_column("age_var"),
        parse_flags("school_attendance_var", "school_attendance_value_yes"),
        parse_column("highest_grade_var"),
        parse_flags("literacy_var", "literacy_value_literate"),
    )
    cells = defaultdict(list)
    for i, (weight, person) in enumerate(
        zip(parse_column("weight_var", number), responses)
    ):
        for indicator, level, outcome in _compute_outcomes(survey, *person):
            for group, values in subgroups.items():
                if indicator in survey["indicators"] and None not in (
                    weight,
                    values[i],
                ):
                    cells[indicator, level, group, values[i]].append(
                        (max(weight, 0), outcome)
                    )
    return [
        (
            *key,
            round(sum(w * y for w, y in observations) / total_weight * 1e4) / 1e4,
            len(observations),
        )
        for key, observations in cells.items()
        if len(cells[*key[:2], "total", "total"]) >= 10
        and len(observations) >= 5
        and (total_weight := sum(w for w, _ in observations)) > 0
    ]


def _compute_outcomes(survey: dict, age, attending, grade, literate):
    if age is None:
        return
    final_grade = 0
    for level in LEVELS:
        min_age = survey[f"age_{level}_min"]
        max_age = survey[f"age_{level}_max"]
        final_grade += max_age - min_age + 1
        if min_age <= age <= max_age and attending is not None:
            yield "oosr", level, not attending
            yield "attendance", level, attending
            if level == "primary" and attending and grade is not None:
                yield "repetition", level, grade < age - min_age
        if 3 <= age - max_age <= 5 and grade is not None:
            yield "completion", level, grade >= final_grade
    for level, max_literacy_age in (("youth_15_24", 24), ("adult_15plus", 99)):
        if 15 <= age <= max_literacy_age and literate is not None:
            yield "literacy", level, literate
