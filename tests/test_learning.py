"""Tests for ML models and approximate queries, evaluated on held-out data or against exact results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.oracle import Oracle
from tests.rows import timestamp_at_day, collect_sorted_tuples, make_cv_file_row
from vitaweave.jobs import learning
from vitaweave.learning import latent, shortlisting
from vitaweave.operators import market
from vitaweave.queries.matching import match_approx, match_shared_model
from vitaweave.queries.skills import skill_reach_approx
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables

TRAINING_JOBS = (
    learning.learn_shortlisting,
    learning.learn_topics,
    learning.cluster_postings,
    learning.match_by_meaning,
    learning.route_cvs,
    learning.learn_categories,
    learning.learn_levels,
    learning.learn_salaries,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def oracle(folder) -> Oracle:
    return Oracle(folder)


@pytest.fixture(scope="module")
def trained(spark, folder, tmp_path_factory):
    """Run the training jobs concurrently on the sample data and return a lookup from job to (result, store)."""

    def run_job(job, output_dir):
        store = Store(spark, str(output_dir))
        return to_pandas_df(job(Tables(spark, folder), store)), store

    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("models"))
            for job in TRAINING_JOBS
        }
    return lambda job: futures[job].result()


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_term_matrix(oracle: Oracle, table_name: str, index_col: str) -> pd.DataFrame:
    return (
        oracle.table(table_name)
        .to_pandas()
        .pivot(index=index_col, columns="term", values="weight")
        .fillna(0)
    )


@pytest.mark.parametrize(
    ("job", "report", "lead"),
    [
        (learning.learn_categories, "category_accuracy", 0.3),
        (learning.learn_levels, "level_accuracy", 0.2),
    ],
)
def test_classifiers_beat_majority_class_baseline(trained, job, report, lead):
    predictions, store = trained(job)
    train = predictions[predictions.split_name == "train"]
    test = predictions[predictions.split_name == "test"]
    accuracy = (test.predicted == test.label).mean()
    assert accuracy >= (test.label == train.label.mode()[0]).mean() + lead
    assert predictions.predicted.isin(train.label).all()
    assert dict(collect_sorted_tuples(store.read(report), "label", "accuracy"))[
        "all"
    ] == pytest.approx(accuracy)


@pytest.mark.parametrize(("train_label", "predicted"), [(3, "3"), (None, None)])
def test_held_out_labels_do_not_leak_into_training(
    tables, store, train_label, predicted
):
    held_out = {"row_pos": 0, "job_id": 5, "title": "cook", "category_id": 8}
    postings = [held_out, {"row_pos": 1, "category_id": train_label}]
    predictions = learning.learn_categories(tables(job_postings=postings), store)
    assert collect_sorted_tuples(predictions, "predicted") == [
        (predicted,),
        (predicted,),
    ]


def test_rare_terms_affect_predictions(tables, store):
    def make_posting(
        row_pos: int, title: str, category: int | None, salary: str | None
    ) -> dict:
        return {
            "row_pos": row_pos,
            "title": title,
            "category_id": category,
            "salary": salary,
            "salary_unit": "USD",
        }

    frequent_terms = " ".join(f"w{n}" for n in range(2500))
    postings = [
        *(make_posting(n, frequent_terms, 1, "30k-30k") for n in (0, 1)),
        make_posting(2, "zymurgist brewer", 2, "90k-90k"),
    ]
    postings += [
        make_posting(3, "clerk", 1, "30k-30k"),
        make_posting(4, "zymurgist", None, None),
        make_posting(5, "other", None, None),
    ]
    inputs = tables(
        job_postings=postings,
        cv_files=[
            make_cv_file_row(1, "brewer"),
            make_cv_file_row(2, "unheard"),
            make_cv_file_row(3, None),
        ],
    )
    assert collect_sorted_tuples(
        learning.learn_categories(inputs, store), "row_pos", "predicted"
    )[4:] == [(4, "2"), (5, "1")]
    (_, rare_term_pay), (_, unseen_term_pay) = collect_sorted_tuples(
        learning.learn_salaries(inputs, store), "row_pos", "predicted_pay"
    )[4:]
    assert rare_term_pay > 1.2 * unseen_term_pay
    matches = collect_sorted_tuples(
        learning.match_by_meaning(inputs, store, k=2, dimensions=2),
        "cv_id",
        "row_pos",
        "score",
    )
    assert matches == [
        (1, 2, pytest.approx(1)),
        (1, 4, pytest.approx(1)),
        (2, 4, 0),
        (2, 5, 0),
    ]
    assert collect_sorted_tuples(store.read("unreadable_cvs"), "cv_id") == [(3,)]


def test_terms_do_not_collide_without_slot_limit(tables, store):
    titles = ["baker oven", "baker dough", "welder steel", "welder torch"]
    postings = [
        {"row_pos": row_pos, "title": title} for row_pos, title in enumerate(titles)
    ]
    inputs = tables(job_postings=postings, cv_files=[make_cv_file_row(1, "oven")])
    single_slot_matches, exact_matches = (
        learning.match_by_meaning(inputs, store, k=2, dimensions=2, slots=slots)
        for slots in (1, None)
    )
    assert collect_sorted_tuples(single_slot_matches, "row_pos") == [
        (2,),
        (3,),
    ] and collect_sorted_tuples(exact_matches, "row_pos") == [(0,), (1,)]
    assert learning.learn_topics(inputs, store, topic_count=2, slots=None).count() == 8
    assert all(
        set(terms) == set(" ".join(titles).split())
        for _, terms in collect_sorted_tuples(store.read("topic_terms"))
    )


def test_postings_without_terms_have_no_topics(tables, store):
    assert (
        collect_sorted_tuples(
            learning.learn_topics(tables(job_postings=[{"row_pos": 7}]), store)
        )
        == []
    )
    assert collect_sorted_tuples(store.read("topic_terms")) == []
    assert collect_sorted_tuples(store.read("postings_without_topics"), "row_pos") == [
        (7,)
    ]


def test_routing_predicts_applied_category(trained, oracle):
    routes = trained(learning.route_cvs)[0].dropna().set_index("cv_id")
    applied_categories = {
        row["cv_id"]: row["applied_category"]
        for row in oracle.rows("applied_categories")
    }
    assert all(
        applied_categories[cv_id] == category
        for cv_id, category in routes.applied_category.items()
    )
    accuracy = (routes.predicted_category == routes.applied_category).mean()
    assert accuracy >= routes.applied_category.value_counts(normalize=True).max() + 0.2


def test_salary_model_beats_median_baseline(trained):
    predictions, store = trained(learning.learn_salaries)
    train = predictions[predictions.split_name == "train"]
    test = predictions[predictions.split_name == "test"]
    mae = (test.predicted_pay - test.stated_pay).abs().mean()
    assert mae <= 0.7 * (train.stated_pay.median() - test.stated_pay).abs().mean()
    assert np.isfinite(predictions.predicted_pay).all()
    assert store.read("salary_errors").first().model_error == pytest.approx(mae)


@pytest.mark.parametrize(
    ("unit", "predicted"), [("usd", pytest.approx(50_000)), ("EUR", None)]
)
def test_salary_model_handles_one_or_zero_training_rows(tables, store, unit, predicted):
    postings = [
        {"row_pos": 0, "salary": "40k-60k", "salary_unit": unit},
        {"row_pos": 1, "title": "Cook"},
    ]
    predictions = learning.learn_salaries(tables(job_postings=postings), store)
    assert collect_sorted_tuples(predictions, "row_pos", "predicted_pay") == [
        (0, predicted),
        (1, predicted),
    ]


def test_shortlist_model_meets_auc_threshold_on_test_split(trained):
    predictions, store = trained(learning.learn_shortlisting)
    test = predictions.query("split_name == 'test'")
    positive_probs, negative_probs = (
        test.probability[test.shortlisted == outcome].round(9).to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2
    assert auc >= 0.65
    assert dict(collect_sorted_tuples(store.read("shortlist_auc"), "measure", "auc"))[
        "probability"
    ] == pytest.approx(auc)


def test_shortlist_model_requires_both_classes(frame):
    examples = frame(
        "split_name string, shortlisted boolean", ("train", True), ("test", False)
    )
    assert shortlisting.fit_shortlist_model(examples) is None


def test_unsupervised_topics_align_with_categories(trained, oracle):
    topic_shares = trained(learning.learn_topics)[0].pivot(
        index="row_pos", columns="topic_id", values="share"
    )
    categories = (
        oracle.table("job_postings").to_pandas().set_index("row_pos").category_id
    )
    counts = pd.crosstab(topic_shares.idxmax(axis=1), categories).to_numpy()
    assert np.allclose(topic_shares.sum(axis=1), 1)
    assert len(topic_shares) + trained(learning.learn_topics)[1].read(
        "postings_without_topics"
    ).count() == len(categories)
    assert (
        counts.max(axis=1).sum() / counts.sum()
        >= categories.value_counts(normalize=True).max() + 0.2
    )


def test_cooccurring_terms_are_similar_in_latent_space(frame):
    vector_schema = "id long, terms array<int>, weights array<double>"
    postings = frame(vector_schema, (0, [1, 2], [0.6, 0.8]), (1, [3, 4], [0.6, 0.8]))
    space = latent.fit_latent_space(postings, width=5, dimensions=3)
    one_hot_vectors = frame(
        vector_schema, *((term, [term], [1.0]) for term in (1, 2, 3, 5))
    )
    vec1, vec2, vec3, unseen_vec = (
        np.array(weights)
        for *_, weights in collect_sorted_tuples(latent.project(one_hot_vectors, space))
    )
    assert (vec1 @ vec2, vec1 @ vec3, unseen_vec @ unseen_vec) == pytest.approx(
        (1, 0, 0), abs=1e-9
    )


def test_latent_matches_align_with_applied_category(trained, oracle):
    matches, _ = trained(learning.match_by_meaning)
    labeled_matches = matches.merge(
        oracle.table("applied_categories").to_pandas()
    ).merge(oracle.table("job_postings").to_pandas()[["row_pos", "category_id"]])
    majority_baseline = labeled_matches.applied_category.value_counts(
        normalize=True
    ).max()
    assert (
        labeled_matches.category_id == labeled_matches.applied_category
    ).mean() >= majority_baseline + 0.2


def test_reach_estimates_are_close_to_exact_counts(spark, folder, oracle):
    exact_counts = {
        (row["skill"], row["applied_month"]): row["cvs"]
        for row in oracle.rows("exact_skill_reach")
    }
    estimates = {
        (skill, month): cv_count
        for skill, month, cv_count in collect_sorted_tuples(
            skill_reach_approx(spark, folder)
        )
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_monthly_sketches_merge_without_double_counting(frame):
    applications = [
        (0, 10_000 * month + n, 1, timestamp_at_day(31 * month))
        for month in range(3)
        for n in range(30_000)
    ]
    postings = frame(
        "job_postings", {"row_pos": 0, "job_id": 1, "required_skills": "SQL"}
    )
    sketches = market.monthly_reach_sketches(
        frame("applications", *applications), postings
    )
    assert collect_sorted_tuples(
        market.reach_over_period(sketches, "2025-01", "2025-02")
    ) == [("sql", pytest.approx(40_000, rel=0.05))]
