"""Results must not change when shuffle outputs are lost, such as after an executor failure."""

import pytest

from plumbline.cli import QUERIES
from tests.compare import assert_rows, collect_rows


def drop_shuffle_outputs(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "applicant_dimension",
        "permit_date_bridge",
        "knn_predictions",
        "decision_tree_predictions",
        "sample_with_replacement",
        "systematic_sample",
    ],
)
def test_stage_recomputation_preserves_ids_samples_and_predictions(
    spark, odd_folder, name
):
    result_df = QUERIES[name](spark, odd_folder)
    expected = collect_rows(result_df)
    drop_shuffle_outputs(spark)
    assert_rows(result_df, expected)
