import pytest
from llm_rows import ROWS
from pyspark.sql import types as T

# Names that operators also use inside.
CLASHING = ["id", "row", "row_id", "key", "score", "fingerprint", "length", "copies", "_row"]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """The rows above as a stored table with extra columns whose names clash."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           *(T.StructField(c, T.StringType()) for c in CLASHING)])
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    spark.createDataFrame([(*r, *"x" * len(CLASHING)) for r in ROWS], schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(odd, spark):
    return spark.createDataFrame([], odd.schema)
