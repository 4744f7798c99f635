"""Patient-level attributes and timelines across all admissions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.times import DAY, epoch, time_bucket
from wardlens.operators.frames import materialize, union_all
from wardlens.operators.running import rows_before, with_running_aggregates
from wardlens.plans.extracts.ventilation import ventilation_events
from wardlens.plans.records import STAY_IDS
from wardlens.sources import Source, open_tables

# Race values treated as missing, compared after trimming and uppercasing.
UNKNOWN_RACE_VALUES = ("", "UNKNOWN")

# Timeline event types, in tie-break order for events with the same timestamp.
EVENT_KINDS = [
    "admit",
    "icu_in",
    "vent_first",
    "vent_last",
    "icu_out",
    "discharge",
    "death",
]

# Deaths only have a date, so this offset sorts them after all other events on that day.
TIME_OF_DEATH = timedelta(hours=23, minutes=59, seconds=59)


def patient_race_resolved(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's most frequent race value, breaking ties by recency, then by name.

    ``agreeing`` and ``distinct_races`` indicate how consistently the race was recorded.
    """
    normalised_race = F.upper(F.trim("race"))
    race_counts = (
        open_tables(spark, source)["admissions"]
        .groupBy(
            "subject_id",
            F.when(~normalised_race.isin(*UNKNOWN_RACE_VALUES), normalised_race).alias(
                "race"
            ),
        )
        .agg(F.count("*").alias("votes"), F.max("admittime").alias("latest"))
    )
    sort_key = F.struct(-F.col("votes"), epoch() - F.col("latest"), "race", "votes")
    top_race = F.min(F.when(F.col("race").isNotNull(), sort_key))
    return race_counts.groupBy("subject_id").agg(
        top_race["race"].alias("race"),
        F.sum("votes").alias("admission_count"),
        F.zeroifnull(top_race["votes"]).alias("agreeing"),
        F.count("race").alias("distinct_races"),
    )


def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return admission, ICU, first/last ventilation and death events, sequenced per patient."""
    tables = open_tables(spark, source)
    admissions = tables["admissions"].selectExpr(
        "subject_id", "hadm_id", "admittime AS admit", "dischtime AS discharge"
    )
    stays = tables["icustays"].selectExpr(
        *STAY_IDS, "intime AS icu_in", "outtime AS icu_out"
    )
    ventilation = (
        ventilation_events(spark, tables)
        .groupBy(STAY_IDS)
        .agg(
            F.min("charttime").alias("vent_first"),
            F.max("charttime").alias("vent_last"),
        )
    )
    deaths = tables["patients"].select(
        "subject_id",
        (F.col("dod").cast("timestamp_ntz") + F.lit(TIME_OF_DEATH)).alias("death"),
    )
    events = materialize(
        union_all(map(_unpivot_events, [admissions, stays, ventilation, deaths]))
    )
    sequenced = with_running_aggregates(
        events.withColumn(
            "kind_no", F.array_position(F.lit(EVENT_KINDS), F.col("kind"))
        ),
        ["subject_id"],
        ["event_time", "kind_no", "hadm_id", "stay_id"],
        time_bucket("event_time", DAY),
        earlier_events=rows_before(),
    )
    event_seq = (F.col("earlier_events") + 1).alias("event_seq")
    return sequenced.select(
        "subject_id", event_seq, "event_time", "kind", "hadm_id", "stay_id"
    )


def _unpivot_events(rows: DataFrame) -> DataFrame:
    """Unpivot the columns named in ``EVENT_KINDS`` into one row per non-null timestamp."""
    id_cols = [column for column in rows.columns if column not in EVENT_KINDS]
    return rows.unpivot(id_cols, None, "kind", "event_time").dropna(subset="event_time")
