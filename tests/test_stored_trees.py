"""Tests that trees stored as a node table predict directly from Arrow buffers."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col
from pyspark.util import PythonEvalType

from spendcast.models.boosting import BoostedValues
from tests.support import assert_rows


def test_prediction_handles_unbalanced_trees_and_uses_arrow_udf(frame, capsys):
    unbalanced_tree = [
        (0, 0, 1, 2, 0.5),
        (1, -1, -1, -1, 1.0),
        (2, 1, 3, 4, -2.0),
        (3, -1, -1, -1, 2.0),
        (4, -1, -1, -1, 4.0),
    ]
    nodes = [*((0, 0, *node) for node in unbalanced_tree), (0, 1, 0, -1, -1, -1, 10.0)]
    model = BoostedValues(
        frame(
            nodes,
            "part int, tree int, node int, feature int, left int, right int, value double",
        )
    )
    features_df = frame(
        [(1, [0.5, 9.0]), (2, [0.6, -2.0]), (3, [7.0, -1.9])],
        "id int, numbers array<double>",
    )
    scored_df = features_df.withColumn(
        "vector", array_to_vector(col("numbers"))
    ).select("id", model.prediction("vector"))
    assert_rows(scored_df.toDF("id", "value"), [(1, 11.0), (2, 12.0), (3, 14.0)])
    scored_df.explain()
    assert f"], {PythonEvalType.SQL_SCALAR_ARROW_UDF}\n" in capsys.readouterr().out
