"""The misclassification report does not materialise the passenger table. All data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

from foldsafe.plans.explanation import attribution
from foldsafe.sources.scratch import get_scratch_dir


def test_error_report_materialises_only_predictions(spark, workspace):
    train = spark.range(1000).selectExpr(
        *("id AS passenger_id", "id % 2 AS survived", "1 AS pclass", "'male' AS sex"),
        *(
            "'S' AS embarked",
            "30.0D AS age",
            "repeat(sha2(string(id), 512), 8) AS ticket",
        ),
    )
    scores = train.selectExpr(
        "passenger_id", "IF(passenger_id < 100, 0.5D, survived) AS score"
    )
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    existing_paths = set(scratch_dir.iterdir())

    report = attribution._report_errors(train, scores, workspace)

    written = spark.read.csv(report["path"], header=True)
    assert report["count"] == written.count() == 50
    assert written.columns == [*train.columns, "prediction"]
    assert [row["error_rate"] for row in report["rates"]["rows"]] == [0.05] * 4
    new_files = (
        file
        for path in set(scratch_dir.iterdir()) - existing_paths
        for file in path.iterdir()
    )
    assert sum(file.stat().st_size for file in new_files) < 100_000
