"""Validate statistical jobs against brute-force results, defining equations or holdout data."""

import numpy as np
import pandas as pd
import pytest

from rollbook.models import (
    assets,
    bootstrap,
    odds,
    prediction,
    small_areas,
    variance,
    weighting,
)
from rollbook.operators import scaling
from rollbook.operators.estimation import estimate_indicators, get_required_concepts
from rollbook.operators.harmonize import harmonize
from rollbook.queries import statistics
from rollbook.queries.inputs import load_persons
from rollbook.queries.statements import load_statement, with_dependencies
from rollbook.sources.tables import ASSET_COLUMNS, read_table
from rollbook.vocabulary import CELL_KEY
from tests.builders import (
    SURVEY_ID,
    make_catalog,
    make_df,
    make_household_row,
    make_households_df,
    make_person_rows,
    make_persons_df,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.probes import count_max_stage_tasks

SURVEY_CELL_KEY = ["survey_id", *CELL_KEY]


@pytest.fixture(scope="module")
def persons(data_dir):
    sql = """SELECT p.*, hhid, country_iso3, survey_year, age_primary_min, age_upper_secondary_max
             FROM harmonize_persons p JOIN catalog_surveys USING (survey_id)
             JOIN (SELECT DISTINCT record_id, hhid FROM persons) USING (record_id)"""
    result = run_sql(with_dependencies(sql), data_dir)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


@pytest.fixture(scope="module")
def ownership(data_dir):
    households = pd.read_parquet(f"{data_dir}/ghs_households.parquet").dropna(
        subset="uqnr"
    )
    deduplicated = (
        households.sort_values("row_id")
        .drop_duplicates(["survey_id", "uqnr"])
        .astype({"uqnr": int})
    )
    return (
        deduplicated.set_index(["survey_id", "uqnr"])[list(ASSET_COLUMNS)] == 1
    ).astype(float)


def make_sample_design(spark, rows):
    persons_df = make_persons_df(spark, rows)
    catalog = make_catalog(spark)
    return (
        *variance.build_sample_design(
            persons_df, catalog, get_required_concepts(["oosr"])
        ),
        catalog,
    )


def test_standard_errors_include_clusters_with_no_observations_in_cell(spark):
    rows = (
        make_person_rows(5, strata="a", psu=1, attend=0)
        + make_person_rows(5, strata="a", psu=2)
        + make_person_rows(1, strata="a", psu=3, age=70)
        + make_person_rows(10, strata="lone", psu=1)
    )
    total = (
        variance.compute_standard_errors(*make_sample_design(spark, rows))
        .where("group_name = 'total'")
        .first()
    )
    scores = np.array([5 * 0.75, 5 * -0.25, 0]) / 20
    assert (total.estimate, total.n_clusters, total.ci_low) == (0.25, 3, 0.0)
    assert total.std_error == round(np.sqrt(3 * scores.var(ddof=1)), 6)


def test_aggregation_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 50)
    design = make_sample_design(
        spark, [row for psu in range(500) for row in make_person_rows(2, psu=psu)]
    )
    assert (
        count_max_stage_tasks(
            spark, lambda: variance.compute_standard_errors(*design).collect()
        )
        >= 100
    )


@pytest.mark.parametrize("max_unsplit", [1000, 10, 0])
def test_cluster_split_across_tasks_is_counted_once(spark, monkeypatch, max_unsplit):
    monkeypatch.setattr(variance, "MAX_UNSPLIT_PERSONS", max_unsplit)
    monkeypatch.setattr(variance, "PERSONS_PER_SLICE", 2)
    rows = [
        make_person_rows(psu=1, wgt=weight, attend=weight % 2)[0]
        for weight in range(1, 21)
    ]
    rows += [make_person_rows(psu=2, wgt=-weight)[0] for weight in range(12)]
    rows += make_person_rows(2, record_id=-1, wgt=5, attend=0) + make_person_rows(
        record_id=-2, wgt=30
    )
    rows += make_person_rows(psu=3, wgt=None) + make_person_rows(
        psu=4, age=None, sex=None
    )
    total = (
        variance.compute_standard_errors(*make_sample_design(spark, rows))
        .where("group_name = 'total'")
        .first()
    )
    # Six clusters with no stratum: four PSUs, plus two records that each form their own cluster.
    outcomes = np.array([110, 0, 10, 0, 0, 0])
    weights = np.array([210, 0, 10, 30, 0, 0])
    scores = (outcomes - 0.48 * weights) / 250
    assert (total.estimate, total.n_clusters) == (0.48, 3)
    assert total.std_error == round(np.sqrt(6 * scores.var(ddof=1)), 6)


def test_standard_errors_are_empty_without_matching_persons(spark):
    assert variance.compute_standard_errors(
        *make_sample_design(spark, make_person_rows(1, "TST_2023_Other"))
    ).isEmpty()


def test_blockwise_stratum_draws_follow_single_multinomial():
    stratum, n_replicates = range(5, 28), 20_000
    blocks = [
        bootstrap.resample_block([1], stratum, range(start, start + 4), n_replicates)
        for start in range(4, 28, 4)
    ]
    assert [index for indices, _ in blocks for index in indices] == list(stratum)
    draws = np.hstack([counts for _, counts in blocks])
    m = len(stratum)
    assert (draws.sum(axis=1) == m - 1).all()
    assert draws.mean(axis=0) == pytest.approx((m - 1) / m, abs=0.03)
    assert np.cov(draws.T) == pytest.approx(
        (m - 1) * (np.eye(m) / m - 1 / m**2), abs=0.06
    )


def test_bootstrap_is_deterministic_and_correct_when_stratum_spans_blocks(spark):
    unclustered_rows = make_person_rows(30, attend=0) + make_person_rows(70)
    design = make_sample_design(
        spark, unclustered_rows + make_person_rows(10, strata="x", psu=1, age=13)
    )
    runs = [
        bootstrap.percentile_intervals(*design, 1000, block_size=16) for _ in range(2)
    ]
    assert collect_sorted_rows(runs[0]) == collect_sorted_rows(runs[1])
    std_errors = dict(
        collect_sorted_rows(runs[0].where("group_name = 'total'"), "level", "std_error")
    )
    assert std_errors == {
        "primary": pytest.approx(np.sqrt(0.3 * 0.7 / 99), 0.1),
        "lower_secondary": 0,
    }


def test_bootstrap_agrees_with_linearization(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    linearized = (
        run_sql(load_statement("design_standard_errors"), dataset_dir)
        .df()
        .query("indicator == 'oosr'")
    )
    actual = statistics.bootstrap_intervals(spark, dataset_dir).toPandas()
    joined = actual.merge(linearized, on=SURVEY_CELL_KEY, suffixes=("", "_linear"))
    assert len(joined) == len(actual) == len(linearized)
    assert joined.eval(
        "n_clusters == n_clusters_linear and 0 <= ci_low <= ci_high <= 1"
    ).all()
    stable_cells = joined.query("n_clusters >= 30 and 0.05 <= estimate <= 0.95")
    within_tolerance = stable_cells.eval(
        "abs(std_error / std_error_linear - 1) <= 0.25"
    )
    assert len(stable_cells) > 500
    assert (
        within_tolerance & stable_cells.eval("ci_low <= estimate <= ci_high")
    ).mean() > 0.95


def test_raking_matches_brute_force(spark, data_dir, persons):
    census = pd.read_parquet(f"{data_dir}/census_counts.parquet").query(
        "population > 0"
    )
    eligible = persons.drop_duplicates("record_id").dropna(subset="urban")
    eligible = eligible.query("weight > 0 and sex in (1, 2) and 0 <= age <= 120")
    age_groups = pd.cut(
        eligible["age"], [-1, 5, 14, 24, 120], labels=["0-5", "6-14", "15-24", "25+"]
    )
    surveys = eligible.assign(age_group=age_groups.astype(str)).groupby(
        ["survey_id", "country_iso3", "survey_year"]
    )
    expected = []
    for (_, country, year), rows in surveys:
        counts = census[
            (census["country_iso3"] == country) & (census["census_year"] == year)
        ]
        weight = rows["weight"]
        for margin in weighting.MARGINS * 10:
            target = rows[margin].map(counts.groupby(margin)["population"].sum())
            weight = weight * (
                target / weight.groupby(rows[margin]).transform("sum")
            ).fillna(1)
        if len(counts):
            expected += zip(
                rows["record_id"], rows["survey_id"], rows["weight"], weight
            )
    assert_same_rows(
        collect_sorted_rows(statistics.rake_weights(spark, data_dir)), expected
    )


def test_raking_skips_categories_without_target(spark):
    persons_df = make_persons_df(
        spark,
        make_person_rows(2, urbrur=1)
        + make_person_rows(1, sex=1, urbrur=0, age=40, wgt=7),
    )
    census_row = {
        "country_iso3": "TST",
        "census_year": 2023,
        "sex": 2,
        "urban": 1,
        "age_group": "6-14",
    }
    census_df = make_df(
        spark,
        "census_counts",
        [census_row | {"population": 50}, census_row | {"sex": 1}],
    )
    catalog = make_catalog(spark)
    raked_df = weighting.apply_raking(
        harmonize(persons_df, catalog, keep=["record_id"]), catalog, census_df
    )
    assert collect_sorted_rows(raked_df, "record_id", "raked_weight") == [
        (0, 25.0),
        (1, 25.0),
        (2, 7.0),
    ]


@pytest.mark.parametrize(
    "weights",
    [
        [1.0, 2.0, 3.0],
        [1.0, 1.0, 1.0, 1e9],
        [2.0**n for n in range(60)],
        [1.0] * 2000 + [1e4] + list(np.linspace(3.975, 3.985, 250)),
    ],
    ids=["nothing to trim", "one outlier", "a cascade", "a crowd at the cap"],
)
def test_trimming_matches_bisection(spark, weights):
    rows = (
        {"record_id": n, "survey_id": SURVEY_ID, "weight": w}
        for n, w in enumerate(weights)
    )
    weights_df = make_df(
        spark, "record_id bigint, survey_id string, weight double", rows
    )
    trimmed_df = weighting.trimmed(
        weights_df.union(weights_df), make_catalog(spark)
    ).orderBy("record_id")
    weights, low, high = np.array(weights), 1.0, 1e30
    cap = 3 * weights.mean()
    for _ in range(200):
        mid = np.sqrt(low * high)
        below_target = np.minimum(cap, mid * weights).sum() < weights.sum()
        low, high = (mid, high) if below_target else (low, mid)
    expected = pytest.approx(np.minimum(cap, high * weights), rel=1e-11)
    assert [row.trimmed_weight for row in trimmed_df.collect()] == expected


def test_weight_percentiles_are_within_rank_tolerance(spark, data_dir, persons):
    weights_by_survey = persons.query("weight > 0").groupby("survey_id")["weight"]
    actual = statistics.approx_weight_quantiles(spark, data_dir).collect()
    assert len(actual) == 7 * weights_by_survey.ngroups
    for survey_id, percentile, n, weight in actual:
        weights = np.sort(weights_by_survey.get_group(survey_id))
        ranks = np.flatnonzero(weights == weight) + 1
        assert (
            n == len(weights)
            and np.abs(ranks - n * percentile / 100).min() <= 0.005 * n + 1
        )


def test_design_counts_are_exact_within_sketch_capacity(spark, data_dir, persons):
    def compute_exact_counts(rows):
        households = rows.dropna(subset="hhid").drop_duplicates(["survey_id", "hhid"])
        clusters = rows.dropna(subset="psu").drop_duplicates(
            ["survey_id", "strata", "psu"]
        )
        return len(rows), len(households), len(clusters)

    expected = [("all", "all", *compute_exact_counts(persons))]
    for unit_type, column in (("survey", "survey_id"), ("country", "country_iso3")):
        expected += [
            (unit_type, unit, *compute_exact_counts(rows))
            for unit, rows in persons.groupby(column)
        ]
    assert_same_rows(
        collect_sorted_rows(statistics.approx_design_counts(spark, data_dir)), expected
    )


def test_wealth_scores_match_reference_pca(spark, data_dir, ownership):
    expected = []
    for _, features in ownership.groupby("survey_id"):
        features = features.loc[:, features.nunique() > 1]
        if len(features) >= 10 and features.shape[1] >= 2:
            standardized = (features - features.mean()) / features.std(ddof=0)
            _, singular_values, components = np.linalg.svd(
                standardized, full_matrices=False
            )
            scores = standardized @ (components[0] * np.sign(components[0].sum()))
            explained_ratio = float(singular_values[0] ** 2 / standardized.size)
            expected += [
                (*key, features.shape[1], score, explained_ratio)
                for key, score in scores.items()
            ]
    assert_same_rows(
        collect_sorted_rows(statistics.pca_wealth_index(spark, data_dir)), expected
    )


def test_asset_clustering_converges_and_outperforms_score_bands(
    spark, data_dir, ownership
):
    actual = statistics.household_asset_segments(spark, data_dir).toPandas()
    actual = actual.set_index(["survey_id", "uqnr"], verify_integrity=True).loc[
        ownership.index
    ]
    assert (actual["asset_score"] == ownership.sum(axis=1)).all()
    centroids = ownership.groupby(actual["segment"]).mean()
    assert list(centroids.sum(axis=1).sort_values().index) == [1, 2, 3, 4, 5]
    distances = ((ownership.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) + 1 == actual["segment"]).all()
    band_means = ownership.groupby(
        np.digitize(actual["asset_score"], [3, 5, 7, 9])
    ).transform("mean")
    assert (
        distances.min(axis=1).sum() <= ((ownership - band_means) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("scores", [[], [7, 2, 2], [7, 8, 9, 10, 11, 12, 12]])
def test_small_samples_use_as_many_segments_as_possible(spark, scores):
    households_df = make_households_df(
        spark, (make_household_row(n, score) for n, score in enumerate(scores))
    )
    actual = sorted(
        set(
            collect_sorted_rows(
                assets.asset_segments(households_df), "asset_score", "segment"
            )
        )
    )
    segments = [segment for _, segment in actual]
    assert len(actual) == len(set(scores)) and segments == sorted(segments)
    assert set(segments) == set(range(1, min(5, len(actual)) + 1))
    assert assets.principal_component_scores(households_df).isEmpty()


def test_odds_ratios_minimise_penalised_loss(spark, data_dir, persons):
    children = persons.dropna(subset=["attending", "urban", "wealth"]).query(
        "age_primary_min <= age <= age_upper_secondary_max and weight > 0 and sex in (1, 2)"
    )
    actual = statistics.out_of_school_odds(spark, data_dir).toPandas()
    fits = dict(list(actual.groupby("survey_id")))
    for survey_id, rows in children.groupby("survey_id"):
        labels = 1 - rows["attending"]
        if min(labels.sum(), len(labels) - labels.sum()) < 10:
            continue
        fit = fits.pop(survey_id).set_index("term")
        beta = np.log(fit["odds_ratio"])
        features = rows.eval(
            "age = age - age_primary_min\nfemale = sex - 1\nrural = 1 - urban"
        )
        features = features.assign(intercept=1, wealth=rows["wealth"] - 3)[beta.index]
        residual = (
            (1 / (1 + np.exp(-features @ beta)) - labels)
            * rows["weight"]
            / rows["weight"].mean()
        )
        gradient = features.T @ residual + beta * (beta.index != "intercept")
        assert np.abs(gradient).max() < 1e-7 and set(fit["n_persons"]) == {len(rows)}
    assert not fits


def evaluate_holdout(predictions, label_col, probability_col):
    """Validate predictions and return the labelled train and test rows and the test Brier score."""
    assert predictions[probability_col].between(0, 1).all()
    assert (predictions["held_out"] == (predictions["hhid"] % 5 == 0)).all()
    labelled = predictions.dropna(subset=label_col)
    train = labelled.query("not held_out")
    test = labelled.query("held_out")
    assert (
        len(test) >= 1000
        and abs((test[probability_col] - test[label_col]).mean()) < 0.03
    )
    return train, test, ((test[probability_col] - test[label_col]) ** 2).mean()


def test_risk_scores_outperform_age_baseline_on_holdout(spark, data_dir, persons):
    children = persons.drop_duplicates("record_id").query(
        "age_primary_min <= age <= age_upper_secondary_max"
    )
    predictions = statistics.out_of_school_risk_scores(spark, data_dir).toPandas()
    assert sorted(predictions["record_id"]) == sorted(children["record_id"])
    train, test, brier_score = evaluate_holdout(
        predictions.merge(children), "out_of_school", "risk"
    )
    age_baseline = test["age"].map(train.groupby("age")["out_of_school"].mean())
    assert brier_score < ((age_baseline - test["out_of_school"]) ** 2).mean()


def test_imputed_literacy_outperforms_mean_baseline_on_holdout(
    spark, data_dir, persons
):
    adults = persons.drop_duplicates("record_id").query("15 <= age <= 99")[
        ["record_id", "hhid"]
    ]
    predictions = statistics.impute_literacy(spark, data_dir).toPandas()
    assert sorted(predictions["record_id"]) == sorted(adults["record_id"])
    train, test, brier_score = evaluate_holdout(
        predictions.merge(adults), "literate", "p_literate"
    )
    assert (
        brier_score <= 0.8 * ((train["literate"].mean() - test["literate"]) ** 2).mean()
    )


@pytest.mark.parametrize(
    "trained_on", [[], [1, 1], [0, 1, 1]], ids=["none", "one class", "both"]
)
def test_holdout_labels_do_not_leak_into_predictions(spark, trained_on):
    def predict_risks(holdout_label):
        rows = [
            make_person_rows(hhid=1, attend=label, wealth=label + 1)[0]
            for label in trained_on
        ]
        rows += make_person_rows(hhid=5, attend=holdout_label) + make_person_rows(
            attend=None, sex=None
        )
        keep_columns = ["record_id", "hhid", *odds.SCHOOL_AGE_FIELDS]
        children_df = harmonize(
            make_persons_df(spark, rows), make_catalog(spark), keep=keep_columns
        )
        return collect_sorted_rows(
            prediction.predict_out_of_school_risk(children_df), "record_id", "risk"
        )

    baseline = predict_risks(0)
    assert len(baseline) == len(trained_on) + 2 and all(
        0 < risk < 1 for _, risk in baseline
    )
    assert_same_rows(baseline, predict_risks(1))


def test_small_area_model_outperforms_direct_estimates_on_holdout(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    concepts = get_required_concepts(dimensions=small_areas.AREA_DIMENSIONS)
    persons_df, catalog = load_persons(spark, dataset_dir, concepts, ["hhid"])
    census_df = read_table(spark, dataset_dir, "census_counts")
    train_df = persons_df.where("hhid % 10 = 0")
    modelled = small_areas.estimate_small_area_rates(
        train_df, catalog, census_df
    ).toPandas()
    assert not modelled.duplicated(SURVEY_CELL_KEY).any()
    assert modelled.eval(
        "0 <= estimate <= 1 and std_error >= 0 and 0 <= direct_weight <= 1"
    ).all()
    holdout_df = estimate_indicators(
        persons_df.where("hhid % 10 != 0"), catalog, small_areas.AREA_DIMENSIONS
    ).where("n_unweighted >= 20")
    suppressed_cells = modelled.query("withheld").dropna(subset="direct_estimate")
    joined = suppressed_cells.merge(
        holdout_df.toPandas(), on=SURVEY_CELL_KEY, suffixes=("", "_held_out")
    )
    assert len(joined) > 1000 and "strata" in set(joined["group_name"])
    model_mse = joined.eval("(estimate - estimate_held_out) ** 2").mean()
    assert (
        model_mse
        < 0.4 * joined.eval("(direct_estimate - estimate_held_out) ** 2").mean()
    )
