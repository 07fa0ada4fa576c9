"""Feature encoding runs through Spark codegen. All data is synthetic."""

import pytest

from foldsafe.operators.encoding import (
    ScalerParams,
    encode_categories,
    standardize_to_array,
)
from foldsafe.session import limit_codegen_method_size


def test_numeric_and_categorical_encoding_avoids_interpreted_functions(spark, capsys):
    rows = [(0, 5.0, 1, "b"), (0, None, 2, "new"), (1, 5.0, 3, None), (2, 5.0, 4, "a")]
    df = spark.createDataFrame(rows, "split int, x double, y long, kind string")
    scalers = {
        0: {"x": ScalerParams(2.0, 1.0, 2.0)},
        1: {"y": ScalerParams(0.0, 1.0, 4.0)},
    }
    categories = {0: {"kind": ["a", "b"]}, 1: {"kind": ["Unknown"]}}

    result = df.select(
        standardize_to_array(scalers, "xy"), encode_categories(categories, ["kind"])
    )

    assert result.collect() == [
        ([2, 0], [2]),
        ([0.5, 0], [0]),
        ([0, 0.5], [1]),
        ([0, 0], None),
    ]
    result.explain()
    assert "lambdafunction" not in capsys.readouterr().out


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("20000", "20000")])
def test_limits_codegen_method_size_unless_already_configured(spark, chosen, expected):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    if chosen:
        session.conf.set(config_key, chosen)

    limit_codegen_method_size(session)

    assert session.conf.get(config_key) == expected
