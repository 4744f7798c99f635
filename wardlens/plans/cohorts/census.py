"""Care unit occupancy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.sources import Source, open_tables


def icu_daily_census(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily entries, exits and end-of-day occupancy per care unit, omitting all-zero days.

    Studies use this to adjust outcomes for capacity strain. A stay counts toward its first care
    unit and must have ``intime <= outtime``. Stays are aggregated to daily counts whose running sum
    is the occupancy, so a long stay costs no more to process than a short one.
    """
    movements_expr = "stack(2, date(intime), 1, 0, date(outtime), 0, 1) AS (changed_on, entries, exits)"
    window = Window.partitionBy("first_careunit").orderBy("changed_on")
    end_date = F.when(
        F.col("occupied") > 0, F.date_sub(F.lead("changed_on").over(window), 1)
    )
    return (
        open_tables(spark, source)["icustays"]
        .filter(F.col("intime") <= F.col("outtime"))
        .selectExpr("first_careunit", movements_expr)
        .groupBy("first_careunit", "changed_on")
        .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))
        .withColumn("occupied", F.sum(F.col("entries") - F.col("exits")).over(window))
        .withColumn("until", F.coalesce(end_date, "changed_on"))
        .withColumn("census_date", F.explode(F.sequence("changed_on", "until")))
        .selectExpr(
            "first_careunit",
            "census_date",
            "IF(census_date = changed_on, entries, 0) AS entries",
            "IF(census_date = changed_on, exits, 0) AS exits",
            "occupied",
        )
    )
