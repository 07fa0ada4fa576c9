"""Builders for small test input tables. All data is synthetic; malformed text is intentional."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldsafe.settings import MODELS, SEEDS
from foldsafe.sources.schemas import CSV_HEADERS, MANIFEST_TYPES

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_REAL = pa.float64()
_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {"bigint": _LONG, "string": _TEXT, "double": _REAL}
_MANIFEST_SCHEMAS = {
    dataset: {col: _ARROW_TYPES[dtype] for col, dtype in dtypes.items()}
    for dataset, dtypes in MANIFEST_TYPES.items()
}
_SCORE_COLUMN_TYPES = dict.fromkeys(MODELS, _REAL)

_SCHEMAS = {
    "train_passengers": _MANIFEST_SCHEMAS["train"],
    "test_passengers": _MANIFEST_SCHEMAS["test"],
    "manifest_lines": dict(
        delivery_id=_LONG, file_name=_TEXT, line_no=_LONG, raw_line=_TEXT
    ),
    "manifest_updates": dict(
        update_id=_LONG, changed_at=_TIMESTAMP, received_at=_TIMESTAMP
    )
    | _MANIFEST_SCHEMAS["train"],
    "oof_scores": dict(passenger_id=_LONG, fold=_INT) | _SCORE_COLUMN_TYPES,
    "test_scores": dict(passenger_id=_LONG, bag=_INT, scored_at=_TIMESTAMP)
    | _SCORE_COLUMN_TYPES,
    "submission_rows": dict(
        file_name=_TEXT, written_at=_TIMESTAMP, passenger_id=_LONG, survived=_LONG
    ),
    "trial_steps": dict(
        study_id=_LONG,
        trial_no=_INT,
        step_no=_INT,
        model_name=_TEXT,
        params=pa.struct(dict(max_depth=_INT, n_trees=_INT, learning_rate=_REAL)),
        train_accuracy=_REAL,
        valid_accuracy=_REAL,
    ),
    "run_reports": dict(
        report_id=_LONG,
        experiment_id=_LONG,
        report_name=_TEXT,
        written_at=_TIMESTAMP,
        report_json=_TEXT,
    ),
    "model_files": dict(
        file_id=_LONG,
        experiment_id=_LONG,
        model_name=_TEXT,
        bag=_INT,
        saved_at=_TIMESTAMP,
        importances=pa.list_(pa.struct(dict(feature=_TEXT, importance=_REAL))),
    ),
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table_name])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in _SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def timestamp_at_hour(hours: float) -> datetime:
    """Return 2025-03-01 00:00 UTC offset by the given number of hours."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_passenger(passenger_id: int, **overrides) -> dict:
    """Return a passenger record, defaulting to a man travelling alone in third class."""
    return {
        "passenger_id": passenger_id,
        "survived": 0,
        "pclass": 3,
        "full_name": f"Name{passenger_id}, Mr. Given",
        "sex": "male",
        "age": 30.0,
        "sibsp": 0,
        "parch": 0,
        "ticket": f"T{passenger_id}",
        "fare": 10.0,
        "cabin": None,
        "embarked": "S",
    } | overrides


def update(update_id: int, passenger_id: int, changed: float, **overrides) -> dict:
    """Return a passenger update record with both timestamps at hour offset `changed`."""
    timestamps = {
        "changed_at": timestamp_at_hour(changed),
        "received_at": timestamp_at_hour(changed),
    }
    return (
        {"update_id": update_id}
        | timestamps
        | make_passenger(passenger_id, **overrides)
    )


def _make_edge_case_passenger(rng: random.Random, passenger_id: int) -> dict:
    choice = rng.choice
    surname = choice(
        [
            "Ash",
            " Ash\t",
            "ash",
            "Ørn",
            "de St. Vale",
            "A_1",
            "",
            "𝒵ed",
            "ｚed",
            "X" * 3000,
        ]
    )
    surname = choice([surname, f"Family{rng.randrange(40)}"])
    title = choice(
        [
            "Mr",
            "Mrs",
            "Miss",
            "Master",
            "Mlle",
            "Ms",
            "Mme",
            "Rev",
            "MR",
            "the Dame",
            "",
        ]
    )
    name_formats = ["{}, {}. Al", "{}, {}. Al", "{} {}. Al", "{}, {} Al"]
    name_formats += ['{},  {} . "Al", Jr.', "{},{}.\r\n"]
    ages = [None, None, -1.0, -0.5, 0.0, 12.0, 14.0, 15.0, 18.0, 50.0, 140.0]
    tickets = [" pc 1", "PC 1", "PC 1 ", "A./5. 7", ". 9", "", *map(str, range(60))]
    fares = [
        None,
        0.0,
        -0.0,
        -1.0,
        7.8,
        7.8,
        10.0,
        20.0,
        1e-9,
        round(rng.uniform(5, 500), 4),
    ]
    return make_passenger(
        passenger_id,
        survived=choice([0, 1]),
        pclass=choice([1, 2, 3, 3]),
        full_name=choice(name_formats).format(surname, title),
        sex=choice(["male", "female"] * 4 + [" female", "FEMALE", "male\t", ""]),
        age=choice([*ages, rng.random() * 70]),
        sibsp=choice([0, 0, 1, 4]),
        parch=choice([0, 0, 1, 2]),
        ticket=choice(["CHARTER", choice(tickets), choice(tickets)]),
        fare=choice(fares + [float(rng.randrange(30))] * 4),
        cabin=choice(
            [None] * 12 + ["C85", "c1 D2", " B3", "7A", "Z9", "T", "U1", "É2", "", "  "]
        ),
        embarked=choice(["S", "S", "C", "Q", None]),
    )


def _make_edge_case_scores(rng: random.Random) -> dict:
    edge_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.1,
        1.1,
        0.0,
        1.0,
        0.5,
        0.3,
        0.6,
    ]

    def sample_score() -> float | None:
        return (
            rng.choice(edge_values) if rng.random() < 0.15 else round(rng.random(), 2)
        )

    return {model: sample_score() for model in MODELS}


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    column_values = {
        "PassengerId": ["7", " 8 ", '"9"', "007", "x1", "-1", "+1", "9" * 20, ""],
        "Survived": ["1", "0", "01", "2", ""],
        "Pclass": ["3", "1", "first", "4"],
        "Name": [
            *('"Ash, Mr. Al"', '"Ørn, Ms. ""Bo"", Jr."', ' " Pad, Mr. " '),
            *("Plain", "A, B", '"Open'),
        ],
        "Sex": ["male", " FEMALE", '""'],
        "Age": ["22", "", "-1.5", ".5", "5.", "1e3", "NaN", "?"],
        "SibSp": ["0", "1.0"],
        "Parch": ["2", ""],
        "Ticket": ["PC 1", "a\\b", "#7", " "],
        "Fare": ["7.25", " ", '"7,25"'],
        "Cabin": ["", "C1 C2", '"' + "D" * 9000 + '"'],
        "Embarked": ["S", "", "q", "S,extra"],
    }
    rows = []
    for delivery_id in range(1, 9):
        for dataset, header in CSV_HEADERS.items():
            header_variants = {1: header[::-1], 2: header[:-2], 3: [*header, "Extra"]}
            lines = [
                ",".join(
                    header_variants.get(delivery_id, header)
                    if dataset == "test"
                    else header
                )
            ]
            for _ in range(40):
                fuzzed_columns = rng.sample(header, 2)
                fields = [
                    (
                        rng.choice(column_values[c])
                        if c in fuzzed_columns
                        else column_values[c][0]
                    )
                    for c in header
                ]
                lines.append(",".join(fields))
            lines += ["", lines[0], lines[1][:12]]
            file_metadata = {"delivery_id": delivery_id, "file_name": f"{dataset}.csv"}
            n_skipped = {(4, "train"): len(lines), (5, "test"): 1}.get(
                (delivery_id, dataset), 0
            )
            rows += [
                file_metadata | {"line_no": n, "raw_line": line}
                for n, line in enumerate(lines, 1)
            ][n_skipped:]
    return rows


def _make_edge_case_report(rng: random.Random, report_id: int) -> dict:
    choice = rng.choice

    def sample_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.8}

    def make_metrics() -> dict:
        values = [0.8, 0.818, 0.83, 0.83, 0.85, 1, "0.9", None, True, [0.9]]
        return sample_fields(
            {name: choice(values) for name in ("accuracy", "roc_auc", "f1_macro")}
        )

    def make_cv_result() -> dict:
        metrics = {name: {"mean": value} for name, value in make_metrics().items()}
        return sample_fields(
            {
                "model": choice(["boost_a", "forest", "neural", None, 5]),
                "metrics": metrics,
            }
        )

    payloads = {
        "cv_results": [
            choice([make_cv_result()] * 5 + [None, 3]) for _ in range(rng.randrange(6))
        ],
        "stacking_results": sample_fields(
            {
                "stacker": make_metrics(),
                "submission": {
                    "survival_rate": choice([0.328, 0.4, 0.428, 0.5, "0.4"])
                },
            }
        ),
        "submission_summary": sample_fields(
            {
                "optimal_threshold": choice([0.41, 1, None, "0.4"]),
                "generated_at": choice(["2025-03-01T00:00:00+00:00", 'é"', 7]),
                "rows": choice([418, 2.5, "418", None]),
                "submissions": choice(
                    [{"final_blend": "a.csv"}, {"final_blend": 1}, {}, [], None]
                ),
                "note": {"kept": [1, None]},
            }
        ),
    }
    name = choice(list(payloads))
    text = json.dumps(payloads[name], indent=choice([None, 2]))
    return {
        "report_id": report_id,
        "experiment_id": choice([0, rng.randrange(40)]),
        "report_name": name,
        "written_at": timestamp_at_hour(rng.randrange(6)),
        "report_json": choice(
            [text] * 12
            + [None, "", text[:-1], text + "x", text + "]", "null", "[]", "{}"]
        ),
    }


def _make_edge_case_model_file(rng: random.Random, file_id: int) -> dict:
    choice = rng.choice
    features = [
        "num__Age",
        "cat__Sex_male",
        "num__PassengerId",
        "cat__a/b__ørn  X_",
        " NaN_",
        "_",
    ]
    features += [None, "num__Fare", "x1y", "cat__num__PCLASS"]
    weights = [0.1, 0.1, 0.3, 0.0, -0.2, None, math.nan, math.inf, rng.random()]
    n_features = choice([0, 2, 40])
    importances = [
        {"feature": choice(features), "importance": choice(weights)}
        for _ in range(n_features)
    ]
    return {
        "file_id": file_id,
        "experiment_id": choice([0, rng.randrange(25)]),
        "model_name": choice([*MODELS, "Forest"]),
        "bag": choice([None, None, 7, *SEEDS[:3]]),
        "saved_at": timestamp_at_hour(rng.randrange(3)),
        "importances": choice([importances, importances, None]),
    }


def _make_edge_case_trial_steps(rng: random.Random) -> list[dict]:
    rows = []
    for study_id, n_trials in enumerate([120, 45, 8, 3]):
        for trial_no in rng.sample(range(n_trials + 10), n_trials):
            base_accuracy = rng.choice([0.75, 0.8125, 0.8125, 0.8125, 0.82])
            params = rng.choice([{"max_depth": trial_no % 7, "n_trees": 100}, None])
            trial_metadata = {
                "study_id": study_id,
                "trial_no": trial_no,
                "model_name": "forest",
                "params": params,
            }
            for step_no in range(-1, 16):
                valid_accuracy = base_accuracy + rng.choice([0.0] * 20 + [0.015625])
                overfit_gap = (
                    0.0625 if study_id == 3 or rng.random() < 0.005 else 0.03125
                )
                logged_accuracy = None if rng.random() < 0.005 else valid_accuracy
                if rng.random() > 0.005:
                    accuracies = {
                        "train_accuracy": valid_accuracy + overfit_gap,
                        "valid_accuracy": logged_accuracy,
                    }
                    rows.append(trial_metadata | {"step_no": step_no} | accuracies)
    return rows


def _make_edge_case_submissions(rng: random.Random, test_ids: list[int]) -> list[dict]:
    valid_rows = [
        (passenger_id, int(i % 8 < 3)) for i, passenger_id in enumerate(test_ids)
    ]
    fuzzed_rows = [
        (rng.choice([None, -5, *test_ids]), rng.choice([0, 1, 2, None]))
        for _ in valid_rows
    ]
    files = {
        ("submission_final_blend_20250309_000000.csv", 1): valid_rows,
        ("submission_final_blend_20250301_000000.csv", 5): valid_rows[:9],
        ("submission_final_blend_20250302_000000.csv", 5): fuzzed_rows,
        ("SUBMISSION_FINAL_BLEND_20250303_000000.csv", 9): [(None, None)],
    }
    return [
        {
            "file_name": name,
            "written_at": timestamp_at_hour(hour),
            "passenger_id": passenger_id,
            "survived": label,
        }
        for (name, hour), rows in files.items()
        for passenger_id, label in rows
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return all tables with nulls, ties, duplicates, boundary values and a hot key in each.

    Some ids appear in both the train and test manifests, and fold numbers are not consecutive.
    """
    rng = random.Random(seed)
    train_ids = list(range(-3, 240))
    test_ids = [*range(235, 340), 2**62]

    def shuffle_and_add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 5)

    updates = [
        _make_edge_case_passenger(
            rng, rng.choice([7, rng.randrange(400), rng.randrange(400)])
        )
        | {"update_id": update_id, "changed_at": timestamp_at_hour(rng.randrange(4))}
        | {"received_at": timestamp_at_hour(rng.randrange(99))}
        for update_id in range(300)
    ]
    bag_scores = [
        {
            "passenger_id": passenger_id,
            "bag": bag,
            "scored_at": timestamp_at_hour(rng.randrange(96)),
        }
        | _make_edge_case_scores(rng)
        for passenger_id in [*test_ids, 999]
        for bag in rng.sample(SEEDS, rng.randrange(4))
    ]
    return {
        "train_passengers": [
            _make_edge_case_passenger(rng, i) for i in reversed(train_ids)
        ],
        "test_passengers": [_make_edge_case_passenger(rng, i) for i in test_ids],
        "manifest_lines": shuffle_and_add_duplicates(_make_edge_case_lines(rng)),
        "manifest_updates": shuffle_and_add_duplicates(updates),
        "oof_scores": [
            {"passenger_id": i, "fold": rng.choice([0, 1, 2, 7])}
            | _make_edge_case_scores(rng)
            for i in [*train_ids[5:], 998]
        ],
        "test_scores": shuffle_and_add_duplicates(bag_scores),
        "submission_rows": _make_edge_case_submissions(rng, test_ids),
        "trial_steps": shuffle_and_add_duplicates(_make_edge_case_trial_steps(rng)),
        "run_reports": shuffle_and_add_duplicates(
            [_make_edge_case_report(rng, report_id) for report_id in range(300)]
        ),
        "model_files": [
            _make_edge_case_model_file(rng, file_id) for file_id in range(120)
        ],
    }


def make_minimal_tables() -> dict[str, list[dict]]:
    """Return one- or two-row tables with a single label value and nulls in nullable columns."""
    null_fields = {"age": None, "fare": None, "embarked": None}
    timestamp = timestamp_at_hour(0)
    return {
        "train_passengers": [
            make_passenger(1, **null_fields),
            make_passenger(2, **null_fields),
        ],
        "test_passengers": [
            make_passenger(3, pclass=1, **null_fields),
            make_passenger(4),
        ],
        "manifest_lines": [
            dict(delivery_id=1, file_name="test.csv", line_no=2, raw_line="")
        ],
        "manifest_updates": [update(1, 1, 0, survived=None, **null_fields)],
        "oof_scores": [
            dict(passenger_id=1, fold=3),
            dict(passenger_id=2, fold=3, boost_a=0.5),
        ],
        "test_scores": [dict(passenger_id=3, bag=42, scored_at=timestamp)],
        "submission_rows": [
            dict(file_name="submission_final_blend_.csv", written_at=timestamp)
        ],
        "trial_steps": [dict(study_id=1, trial_no=4, step_no=3, model_name="forest")],
        "run_reports": [
            dict(
                report_id=1,
                experiment_id=1,
                report_name="cv_results",
                written_at=timestamp,
            )
        ],
        "model_files": [
            dict(file_id=1, experiment_id=1, model_name="other", saved_at=timestamp)
        ],
    }
