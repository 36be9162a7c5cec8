import pytest
from pyspark.sql.functions import input_file_name

from ratewright.operators import ranking
from ratewright.operators.scoring import score
from ratewright.session import overridden

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FLAT_MODELS = {"frequency": {}, "severity": {}, "pure_premium": {}}


@pytest.mark.parametrize(
    "expected", [[1], [1, 10], [1, 5, 10], [1, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 10]]
)
def test_rank_to_decile(spark, expected):
    deciles_df = spark.range(1, len(expected) + 1).select(
        ranking.rank_to_decile("id", str(len(expected)))
    )
    assert [row[0] for row in deciles_df.collect()] == expected


def test_add_row_number_splits_skewed_key_across_tasks(spark):
    skewed_df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "IF(id % 10 = 0, id, 4444) AS value"
    )
    with overridden(spark, NO_COALESCE_CONF):
        numbered_df = ranking.add_row_number(skewed_df, ["value"], "place")
    values = sorted(row.value for row in skewed_df.collect())
    assert sorted((r.place, r.value) for r in numbered_df.collect()) == list(
        enumerate(values, 1)
    )
    partition_sizes = numbered_df.groupBy(input_file_name()).count().collect()
    assert max(size for _, size in partition_sizes) < 9000 / 2
