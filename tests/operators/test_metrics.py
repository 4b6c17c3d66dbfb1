"""Test metrics and curves against hand-checked values and MLlib's evaluators."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from broadsheet.functions.scores import has_party_label
from broadsheet.operators import curves, metrics
from broadsheet.queries.tables import InputTables
from tests.support import assert_same_rows


def test_evaluation_report_overall_and_per_group(twelve):
    assert list(metrics.evaluation_report(twelve).first()) == pytest.approx(
        [12, 0.71875, 0.843056, 0.5, 0.342857, 0.5, 0.404040], abs=1e-6
    )
    grouped_df = metrics.evaluation_report(
        twelve.withColumn("party", has_party_label()), ["party"]
    )
    other_metrics, party_metrics = (
        list(row[1:]) for row in grouped_df.orderBy("party").collect()
    )
    assert party_metrics == pytest.approx(
        [8, 0.8125, 0.835417, 0.75, 0.75, 0.75, 0.75], abs=1e-6
    )
    assert other_metrics == [4, None, None, 0.0, 0.0, 0.0, 0.0]


def test_evaluation_report_matches_mllib(spark, odd_folder):
    df = curves.filter_evaluable(InputTables(spark, odd_folder).predictions())
    binary_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="margin", numBins=0
    )
    multiclass_evaluator = MulticlassClassificationEvaluator()
    evaluators = {
        "areaUnderROC": binary_evaluator,
        "areaUnderPR": binary_evaluator,
        **dict.fromkeys(
            ["accuracy", "weightedPrecision", "weightedRecall", "f1"],
            multiclass_evaluator,
        ),
    }
    expected = [
        evaluator.setLabelCol("issue_label").setMetricName(name).evaluate(df)
        for name, evaluator in evaluators.items()
    ]
    assert list(metrics.evaluation_report(df).drop("n").first()) == pytest.approx(
        expected
    )


def test_curves_have_one_point_per_distinct_score(twelve):
    points_df = curves.curve_points(twelve).where("class_label = 0")
    roc = curves.roc_curve(points_df).orderBy("point_no").collect()
    assert [point.fp for point in roc] == [0, 0, 0, 1, 2, 4, 4, 5, 5, 6, 7, 8]
    assert [point.tp for point in roc] == [0, 1, 2, 2, 2, 2, 3, 3, 4, 4, 4, 4]
    corners = curves.drop_intermediate_points(points_df).orderBy("point_no").collect()
    assert [point.point_no for point in corners] == [0, 1, 2, 4, 5, 6, 7, 8, 11]


def test_confusion_matrix_is_square(twelve):
    matrix = [[3, 1, 0, 0], [1, 3, 0, 0], [1, 1, 0, 0], [2, 0, 0, 0]]
    expected = [
        (label, prediction, n)
        for label, row in enumerate(matrix)
        for prediction, n in enumerate(row)
    ]
    assert_same_rows(metrics.confusion_matrix(twelve), expected)
