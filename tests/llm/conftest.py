import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "a.b",
    "bucket",
    "count",
    "found",
    "label",
    "listed_id",
    "row",
    "score",
    "spans",
    "words",
]


@pytest.fixture(scope="session")
def frame(spark):
    def create_df(rows, schema):
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
        return spark.createDataFrame(table, struct_type).coalesce(2)

    return create_df


@pytest.fixture(scope="session")
def documents(frame):
    """Build a DataFrame from (doc_id, text[, lang]) rows and add ``CONFLICTING_COLUMNS``."""
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return lambda rows: frame(
        rows, "doc_id long, text string, lang string"
    ).withColumns(extra_cols)
