"""Suggest mappings for a control row's variable and code fields, learned from accepted surveys.

Every column of a file is a candidate for every variable field, and the frequent and labelled codes
of the chosen column are candidates for its code field. Each candidate has features (``cues``), such
as its name or label. Training counts how often the submitter chose a candidate with each feature.
Features are ordered from general to specific, and each updates the probability from the preceding
ones, weighted by its observation count. A known name therefore dominates, while an unseen name
backs off to its label or its last word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import parsing
from rollbook.functions.formatting import lookup_label
from rollbook.functions.sql_text import string_array_literal
from rollbook.operators.catalog import variable_name_sql
from rollbook.operators.scaling import broadcast_if_small
from rollbook.sources import archive
from rollbook.vocabulary import CONCEPTS
from rollbook.workspace import written

VARIABLE_FIELDS = tuple(concept.field for concept in CONCEPTS)
CODE_FIELDS = {
    concept.field: concept.code_field for concept in CONCEPTS if concept.code_field
}

# Larger numbers are measurements rather than codes; this bounds the codes counted per column.
_MAX_CODE_VALUE = 999
# Weight of the prior probability, in observations, when updating it with the next feature.
_PRIOR_PSEUDOCOUNT = 0.5
# The usual questionnaire code for "yes"; it is a candidate even in a file without records.
_DEFAULT_CODE = "1"

_VARIABLE_FEATURES = (
    r"nullif(regexp_extract(name, r'(\p{L}+)\P{L}*$'), '')",
    "lower(label)",
    "name",
    "concat(name, ' ', string(has_values))",
)
_CODE_FEATURES = (
    "string(array_contains(frequent_codes, candidate))",
    "concat(candidate, ' ', string(array_contains(frequent_codes, candidate)))",
    "concat(candidate, ' of ', array_join(sort_array(frequent_codes), ' '))",
    "concat(candidate, ' of ', array_join(frequent_codes, ' then '))",
    "lower(try_element_at(code_labels, candidate))",
)
_EXPLODE_FEATURES_SQL = "posexplode(cues) AS (step, cue)"


def profile_columns(landed: DataFrame) -> DataFrame:
    """Profile each column of each loaded file: labels, whether it has values, and top two codes."""
    integer_value = F.coalesce(
        parsing.whole("number_value"), parsing.whole_number("text_value")
    )
    code_sql = f"if(abs(bigint(number)) <= {_MAX_CODE_VALUE}, number, NULL)"
    ranked_codes_sql = (
        "sort_array(collect_list(if(code IS NULL, NULL, (-count, code))))"
    )
    top_codes = (
        archive.explode_cells(landed)
        .where(F.col("number_value").isNotNull() | ~parsing.is_missing("text_value"))
        .select(
            "file_id", F.col("variable").alias("name"), integer_value.alias("number")
        )
        .groupBy("file_id", "name", F.expr(code_sql).alias("code"))
        .count()
        .groupBy("file_id", "name")
        .agg(
            F.expr(
                f"CAST(slice({ranked_codes_sql}.code, 1, 2) AS array<string>) AS codes"
            )
        )
    )
    return (
        archive.build_manifest(landed)
        .selectExpr("file_id", "inline(variables)")
        .join(top_codes, ["file_id", "name"], "left")
        .selectExpr(
            "file_id",
            "name",
            "label",
            f"{archive.VALUE_LABEL_MAP_SQL} AS code_labels",
            "codes IS NOT NULL AS has_values",
            "coalesce(codes, array()) AS frequent_codes",
        )
    )


@dataclass(frozen=True)
class MappingModel:
    """Per-field counts of how often each feature occurred and its candidate was chosen."""

    counts: DataFrame

    @classmethod
    def learn(cls, profiles: DataFrame, surveys: DataFrame) -> "MappingModel":
        """Fit the model on control rows, which are joined to the profiles on ``file_id``."""
        variable_entries = ", ".join(
            f"'{field}', {variable_name_sql(field)}" for field in VARIABLE_FIELDS
        )
        code_entries = ", ".join(
            f"'{field}', string({field})" for field in CODE_FIELDS.values()
        )
        ground_truth = surveys.selectExpr(
            "file_id", f"map({variable_entries}, {code_entries}) AS given"
        )
        is_chosen = "given[field] <=> candidate"
        variables = _build_variable_candidates(profiles.join(ground_truth, "file_id"))
        codes = _build_code_candidates(variables.where(is_chosen)).where(
            "given[field] IS NOT NULL"
        )
        counts = (
            variables.unionByName(codes)
            .selectExpr("field", f"{is_chosen} AS is_chosen", _EXPLODE_FEATURES_SQL)
            .dropna(subset="cue")
            .groupBy("field", "step", "cue")
            .agg(
                F.count("*").alias("n_seen"), F.count_if("is_chosen").alias("n_chosen")
            )
        )
        return cls(broadcast_if_small(counts))

    def suggest(self, profiles: DataFrame) -> DataFrame:
        """Return a ``suggestion`` and its ``confidence`` (0 to 1) for each file and field.

        A variable field gets the most probable column, or null unless its probability exceeds 0.5.
        A code field gets the most probable code if and only if its variable field gets a column.
        Ties are broken by name, so results are deterministic.
        """
        best_columns = self._likeliest(_build_variable_candidates(profiles)).selectExpr(
            "file_id",
            "field",
            "if(confidence > 0.5, suggestion, NULL) AS suggestion",
            "greatest(confidence, 1 - confidence) AS confidence",
        )
        columns = written(best_columns, "suggestions")
        chosen_columns = columns.selectExpr("file_id", "field", "suggestion AS name")
        codes = self._likeliest(
            _build_code_candidates(profiles.join(chosen_columns, ["file_id", "name"]))
        )
        return columns.union(codes).union(
            _map_to_code_fields(columns.where("suggestion IS NULL"))
        )

    def _likeliest(self, candidates: DataFrame) -> DataFrame:
        def update_probability(prior: Column, feature: Column) -> Column:
            return (feature["n_chosen"] + _PRIOR_PSEUDOCOUNT * prior) / (
                feature["n_seen"] + _PRIOR_PSEUDOCOUNT
            )

        ordered_features = F.sort_array(
            F.collect_list(F.struct("step", "n_seen", "n_chosen"))
        )
        return (
            candidates.selectExpr(
                "file_id", "field", "candidate", _EXPLODE_FEATURES_SQL
            )
            .join(self.counts, ["field", "step", "cue"], "left")
            .fillna(0, ["n_seen", "n_chosen"])
            .groupBy("file_id", "field", "candidate")
            .agg(
                F.aggregate(ordered_features, F.lit(0.0), update_probability).alias(
                    "chance"
                )
            )
            .groupBy("file_id", "field")
            .agg(
                F.expr("min_by(candidate, (-chance, candidate)) AS suggestion"),
                F.max("chance").alias("confidence"),
            )
        )


def _build_variable_candidates(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr(
        "*",
        "name AS candidate",
        f"array({', '.join(_VARIABLE_FEATURES)}) AS cues",
        f"explode({string_array_literal(VARIABLE_FIELDS)}) AS field",
    )


def _build_code_candidates(mapped_profiles: DataFrame) -> DataFrame:
    """Build code field candidates from profiles already mapped to a variable ``field``."""
    codes_sql = (
        f"concat(frequent_codes, map_keys(code_labels), array('{_DEFAULT_CODE}'))"
    )
    return (
        _map_to_code_fields(mapped_profiles)
        .withColumn("candidate", F.explode(F.array_distinct(F.expr(codes_sql))))
        .withColumn("cues", F.expr(f"array({', '.join(_CODE_FEATURES)})"))
    )


def _map_to_code_fields(df: DataFrame) -> DataFrame:
    """Replace each variable ``field`` with its code field, dropping rows that have none."""
    return df.withColumn("field", lookup_label("field", CODE_FIELDS)).dropna(
        subset="field"
    )
