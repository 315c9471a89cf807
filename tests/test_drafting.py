"""Tests for drafting control file rows, using held-out submissions and synthetic files."""

from collections import defaultdict

from rollbook import cli
from rollbook.models.mappings import CODE_FIELDS, VARIABLE_FIELDS
from rollbook.queries.control import draft_control_mappings
from rollbook.sources.tables import CONTROL_FIELDS
from tests import brute_force
from tests.builders import (
    make_control_files_df,
    make_csv_text,
    make_files_df,
    read_csv,
    make_stata_bytes,
    read_table_rows,
    survey,
)


def test_drafts_match_held_out_submissions(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    drafts = defaultdict(dict)
    for row in draft_control_mappings(spark, data_dir).collect():
        assert 0 <= row.confidence <= 1 and row.field not in drafts[row.file_id]
        drafts[row.file_id][row.field] = row.suggestion

    loaded_files = {}
    for file in read_table_rows(data_dir, "survey_files"):
        if columns := brute_force.parse_survey_file(file)[2]:
            draft = drafts.pop(file["file_id"])
            loaded_files[file["submission_id"], file["file_path"]] = draft, columns
            assert {draft[field] for field in VARIABLE_FIELDS} <= {None, *columns}
            assert all(
                (draft[var_field] is None) == (draft[code_field] is None)
                for var_field, code_field in CODE_FIELDS.items()
            )
    assert not drafts

    matches_by_field = defaultdict(list)
    for control_file in read_table_rows(data_dir, "control_files"):
        surveys, findings = brute_force.control_file(control_file["content"])
        for config in [] if findings or control_file["submission_id"] % 5 else surveys:
            draft, columns = loaded_files.get(
                (control_file["submission_id"], config["file_path"]), ({}, {})
            )
            if all(
                config[field].lower() in columns
                for field in brute_force.REQUIRED_VARIABLES
            ):
                expected = {
                    field: config[field] and config[field].lower()
                    for field in VARIABLE_FIELDS
                }
                matches_by_field["variables"] += [
                    draft[field] == expected[field] for field in expected
                ]
                for field in CODE_FIELDS.values():
                    if config[field] is not None:
                        matches_by_field[field].append(
                            draft[field] == str(config[field])
                        )
    accuracies = {
        name: sum(matches) / len(matches) for name, matches in matches_by_field.items()
    }
    assert accuracies.pop("variables") >= 0.95 and min(accuracies.values()) >= 0.85


def test_maps_unseen_variable_names_by_label_and_suffix(spark, tmp_path):
    def make_survey_file(names, yes_code):
        columns = dict(
            zip(names, ([1.5, 2.5], [7, 8], [1, 2], [yes_code, 5], ["a", "b"]))
        )
        variable_labels = {names[0]: "Sampling weight", names[3]: "Goes to school"}
        value_labels = {names[3]: {yes_code: "Yes", 5: "No"}}
        return make_stata_bytes(
            columns, variable_labels=variable_labels, value_labels=value_labels
        )

    train_bytes = make_survey_file(["wgt", "age", "sex", "attend", "remark"], 1)
    train_files_df = make_files_df(
        spark, *[{"content": train_bytes, "file_format": "dta"}] * 3
    )
    control_csv = make_csv_text(
        [survey(str(n), file_path=f"{n}.dat") for n in (1, 2, 3)]
    )
    train_files_df.write.parquet(f"{tmp_path}/survey_files.parquet")
    make_control_files_df(spark, control_csv).write.parquet(
        f"{tmp_path}/control_files.parquet"
    )
    (tmp_path / "new").mkdir()
    (tmp_path / "new/a b").write_bytes(
        make_survey_file(["q1", "child_age", "Sex", "q4", "q5"], 4)
    )
    # This file is deliberately truncated for the test.
    (tmp_path / "new/cut").write_bytes(train_bytes[:-30])

    options = ["--format=dta", f"--tables={tmp_path}", f"--output={tmp_path}/drafts"]
    assert cli.main(["draft", f"{tmp_path}/new", *options]) == 0
    parts = [read_csv(part) for part in tmp_path.glob("drafts/part-*")]
    ((header, record),) = (part for part in parts if len(part) > 1)
    assert header == list(CONTROL_FIELDS)
    assert {name: value for name, value in zip(header, record) if value} == {
        "file_path": f"file:{tmp_path}/new/a b",
        "file_format": "dta",
        "weight_var": "q1",
        "age_var": "child_age",
        "sex_var": "sex",
        "school_attendance_var": "q4",
        "school_attendance_value_yes": "4",
    }
