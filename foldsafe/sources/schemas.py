"""Declared schemas of the input tables."""

from foldsafe.settings import ID, LABEL, MODELS

# Manifest fields in file order: (CSV header, column name, data type).
MANIFEST_FIELDS = (
    ("PassengerId", "passenger_id", "bigint"),
    ("Survived", "survived", "bigint"),
    ("Pclass", "pclass", "bigint"),
    ("Name", "full_name", "string"),
    ("Sex", "sex", "string"),
    ("Age", "age", "double"),
    ("SibSp", "sibsp", "bigint"),
    ("Parch", "parch", "bigint"),
    ("Ticket", "ticket", "string"),
    ("Fare", "fare", "double"),
    ("Cabin", "cabin", "string"),
    ("Embarked", "embarked", "string"),
)

DATASETS = ("train", "test")

_FIELDS = {
    "train": MANIFEST_FIELDS,
    "test": tuple(field for field in MANIFEST_FIELDS if field[1] != LABEL),
}
CSV_HEADERS = {
    dataset: [header for header, _, _ in fields] for dataset, fields in _FIELDS.items()
}
MANIFEST_TYPES = {
    dataset: {name: dtype for _, name, dtype in fields}
    for dataset, fields in _FIELDS.items()
}
MANIFEST_COLUMNS = list(MANIFEST_TYPES["train"])


def to_ddl(dtypes: dict[str, str]) -> str:
    """Format column names and their data types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())


_RECORD_DDL = to_ddl(
    {name: dtype for name, dtype in MANIFEST_TYPES["train"].items() if name != ID}
)
_SCORES_DDL = to_ddl(dict.fromkeys(MODELS, "double"))

SCHEMAS = {
    "train_passengers": to_ddl(MANIFEST_TYPES["train"]),
    "test_passengers": to_ddl(MANIFEST_TYPES["test"]),
    "manifest_lines": "delivery_id bigint, file_name string, line_no bigint, raw_line string",
    "manifest_updates": (
        "update_id bigint, passenger_id bigint, changed_at timestamp, received_at timestamp, "
        + _RECORD_DDL
    ),
    "oof_scores": f"passenger_id bigint, fold int, {_SCORES_DDL}",
    "test_scores": f"passenger_id bigint, bag int, scored_at timestamp, {_SCORES_DDL}",
    "submission_rows": (
        "file_name string, written_at timestamp, passenger_id bigint, survived bigint"
    ),
    "trial_steps": (
        "study_id bigint, trial_no int, step_no int, model_name string, "
        "params struct<max_depth: int, n_trees: int, learning_rate: double>, "
        "train_accuracy double, valid_accuracy double"
    ),
    "run_reports": (
        "report_id bigint, experiment_id bigint, report_name string, written_at timestamp, "
        "report_json string"
    ),
    "model_files": (
        "file_id bigint, experiment_id bigint, model_name string, bag int, saved_at timestamp, "
        "importances array<struct<feature: string, importance: double>>"
    ),
}
