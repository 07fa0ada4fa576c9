"""Worked examples of the cohort rules."""

from foldsafe.plans import cohorts, features
from tests.made_up import timestamp_at_hour, make_passenger, write_tables


def make_female_passenger(passenger_id, **fields):
    return make_passenger(passenger_id, sex="female", **fields)


def test_tiers_apply_in_priority_order(spark, tmp_path):
    train = [
        make_female_passenger(1, ticket="lost", survived=0),
        make_passenger(2, ticket="party", survived=1),
        make_passenger(3, ticket="party", survived=1),
        make_female_passenger(4, ticket="mixed", survived=1, full_name="Vale, Mrs. A"),
        make_female_passenger(5, ticket="mixed", survived=0),
    ]
    test = [
        make_female_passenger(10, ticket=" lost ", full_name="Vale, Miss. B"),
        make_passenger(11, ticket="party"),
        make_passenger(12, ticket="mixed", age=None, full_name="Vale, Master. C"),
        make_female_passenger(13, ticket="mixed", pclass=2),
        make_passenger(14, ticket="lost"),
        make_passenger(15, pclass=1),
    ]
    data_dir = write_tables(tmp_path, train_passengers=train, test_passengers=test)

    result = sorted(cohorts.predict_by_cohort_tiers(spark, data_dir).collect())

    assert [(row.rule_name, row.prediction) for row in result] == [
        ("ticket_protected", 0),
        ("ticket_all", 1),
        ("family_protected", 1),
        ("female_upper", 1),
        ("male_lower", 0),
        ("borderline", 1),
    ]
    assert "family Vale_3" in result[2].explanation


def test_overrides_only_women_and_children_in_unanimous_cohorts(spark, tmp_path):
    train = [
        make_passenger(1),
        make_female_passenger(2, ticket="PC", survived=1),
        make_female_passenger(3, ticket="PC", survived=1),
    ]
    test = [
        make_passenger(10, ticket="PC"),
        make_female_passenger(11, ticket="unseen"),
        make_passenger(12, ticket="unseen", age=5.0),
        make_female_passenger(13, ticket="PC"),
    ]
    scores = [
        {
            "passenger_id": passenger_id,
            "bag": 42,
            "scored_at": timestamp_at_hour(0),
            "boost_a": score,
        }
        for passenger_id, score in enumerate([0.1, 0.8, 0.4, 0.2], 10)
    ]
    tables = {"train_passengers": train, "test_passengers": test, "test_scores": scores}

    result = sorted(
        cohorts.cohort_override(spark, write_tables(tmp_path, **tables)).collect()
    )

    assert [row.probability for row in result] == [0.1, 0.8, 0.4, 1.0]


def test_cohort_encoding_excludes_own_label(spark, tmp_path):
    train = [
        make_passenger(1, ticket="T", survived=1),
        make_passenger(2, ticket="T"),
        make_passenger(3),
    ]
    data_dir = write_tables(tmp_path, train_passengers=train)

    result = sorted(features.cohort_outcome_encoding(spark, data_dir).collect())

    assert [row.cohort_outcome for row in result] == [0.0, 1.0, 0.5]
