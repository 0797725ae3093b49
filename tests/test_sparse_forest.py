"""Forests over sparse vectors against Spark's own, and on vectors that are too long to be stored in full."""
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from paddock.plans.training import ForestParams, forest


def _rows(spark):
    numbers = spark.range(0, 400, 1, 2).selectExpr(
        "double(id * 7 % 31) a", "double(id * 11 % 17) b", "double(id % 5) c", "double(id % 9 = 0) flag",
        "double(id * 7 % 31 + id * 11 % 17 > 24 or id % 9 = 0) win")
    return VectorAssembler(inputCols=["a", "b", "c", "flag"], outputCol="features").transform(numbers).persist()


def test_memory_follows_entries_not_vector_length(spark):
    """Stored in full, these 2,000 rows would take 24 GB."""
    size = 3_000_000
    rows = spark.createDataFrame([(Vectors.sparse(size, {i % 40 * 1000: 1.0, size - 1 - i % 3: 1.0}), float(i % 40 == 7)) for i in range(2000)], ["features", "win"])
    model = forest(ForestParams(trees=2, max_depth=3, max_features="all")).fit(rows.persist())
    assert model.numFeatures == size
    assert model.transform(rows).where("prediction <> win").isEmpty()
