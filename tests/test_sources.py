"""Test that tables round-trip unchanged through every source type."""

import json
import uuid
from bisect import bisect_left
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_tuples
from tests.samples import read_rows, small_cohort
from wardlens import (
    SourceError,
    from_files,
    from_frames,
    from_jdbc,
    jobs,
    open_tables,
    register_tables,
)
from wardlens.plans import get_reference_sql
from wardlens.sources import CLINICAL_TABLES, SCHEMAS
from wardlens.sources.jdbc import compute_partition_bounds, sanitize_jdbc_url


def write_csv(
    path: Path, columns: list[str], rows: list[dict], newline: str = "\n"
) -> None:
    """Write CSV like a database export: strings always quoted, nulls as empty fields."""

    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        if isinstance(value, float):
            return json.dumps(value)
        return "" if value is None else str(value)

    lines = [
        columns,
        *([format_field(row.get(column)) for column in columns] for row in rows),
    ]
    path.write_bytes("".join(",".join(line) + newline for line in lines).encode())


@pytest.fixture
def delivery(awkward, tmp_path):
    """Write the edge-case tables as CSV, with reversed column order and one extra column."""
    for table in CLINICAL_TABLES:
        columns = [*reversed(SCHEMAS[table].names), "extra"]
        write_csv(tmp_path / f"{table}.csv", columns, read_rows(awkward, table))
    return tmp_path


@pytest.fixture
def namespaces():
    return [f"{prefix}_{uuid.uuid4().hex}" for prefix in ("hosp", "icu")]


@pytest.fixture(scope="module")
def database(spark, cohort):
    """Load the small cohort into in-memory Derby in the Spark JVM and return the JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    tables = open_tables(spark, cohort)
    for table, db_schema in CLINICAL_TABLES.items():
        tables[table].write.jdbc(f"{url};create=true", f"{db_schema}.{table}")
    return url


def test_csv_with_crlf_line_endings_round_trips(spark, awkward, tmp_path):
    table = "chartevents"
    write_csv(
        tmp_path / f"{table}.csv",
        SCHEMAS[table].names,
        read_rows(awkward, table),
        "\r\n",
    )
    assert_same_rows(
        from_files(spark, tmp_path, "csv")[table], open_tables(spark, awkward)[table]
    )


def test_missing_csv_column_fails_load_before_writing(spark, delivery):
    write_csv(delivery / "d_items.csv", ["itemid", "label"], [])
    with pytest.raises(SourceError, match="d_items lacks .* category"):
        jobs.load_delivery(spark, delivery, delivery / "loaded")
    assert not (delivery / "loaded").exists()


def test_malformed_csv_value_raises_instead_of_becoming_null(spark, tmp_path):
    write_csv(
        tmp_path / "patients.csv", SCHEMAS["patients"].names, [{"subject_id": "one"}]
    )
    with pytest.raises(Exception, match="patients.csv"):
        from_files(spark, tmp_path, "csv")["patients"].collect()


@pytest.mark.parametrize("format", ["json", "orc"])
def test_reads_and_validates_json_and_orc_with_path_template(
    spark, awkward, tmp_path, format
):
    df = open_tables(spark, awkward)["chartevents"]
    writer = df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.save(str(tmp_path / "icu_chartevents"), format)
    df.drop("itemid").write.save(str(tmp_path / "bad_chartevents"), format)

    assert_same_rows(
        from_files(spark, tmp_path / "icu_{table}", format)["chartevents"], df
    )
    with pytest.raises(SourceError, match="itemid"):
        from_files(spark, tmp_path / "bad_{table}", format)["chartevents"]


def test_parquet_columns_are_validated_cast_and_reordered(spark, tmp_path):
    columns = {"extra": [1], "SUBJECT_ID": pa.array([7], pa.int32()), "study_id": ["5"]}
    pq.write_table(pa.table(columns), tmp_path / "study_subjects.parquet")
    pq.write_table(pa.table(columns), tmp_path / "patients.parquet")
    tables = open_tables(spark, tmp_path)
    assert to_tuples(tables["study_subjects"]) == [(5, 7)]
    with pytest.raises(SourceError, match="patients lacks .* gender, anchor_age"):
        tables["patients"]


def test_reads_partitioned_parquet_from_path_with_special_characters(
    spark, cohort, tmp_path
):
    df = open_tables(spark, cohort)["chartevents"]
    folder = tmp_path / "100% of März"
    df.write.partitionBy("itemid").parquet(str(folder / "chartevents.parquet"))
    assert_same_rows(open_tables(spark, folder)["chartevents"], df)


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ({"kind": "ledger"}, "unknown kind of source 'ledger'"),
        ({"location": "somewhere"}, "unknown kind of source None"),
        ({"kind": "jdbc", "url": "jdbc:none", "schema": ""}, "schema"),
        ({"kind": "files", "location": "somewhere", "colour": "red"}, "colour"),
    ],
)
def test_invalid_source_config_is_rejected(spark, source, message):
    with pytest.raises(SourceError, match=message):
        open_tables(spark, source)


def test_register_tables_does_not_drop_managed_table(spark, cohort, namespaces):
    spark.sql(f"CREATE NAMESPACE {namespaces[0]}")
    spark.range(3).write.saveAsTable(f"{namespaces[0]}.patients")
    with pytest.raises(SourceError, match="not an external table"):
        register_tables(spark, cohort, *namespaces)
    assert spark.table(f"{namespaces[0]}.patients").count() == 3


@pytest.mark.parametrize("connections", [1, 3, 20])
def test_partitioned_jdbc_read_returns_each_row_once(
    spark, cohort, database, connections
):
    # Dummy credentials; the test database does not authenticate.
    tables = from_jdbc(
        spark, database, "hosp", "icu", "reader", "not-a-password", connections
    )
    for table in CLINICAL_TABLES:
        assert_same_rows(tables[table], open_tables(spark, cohort)[table], table)
    assert tables["chartevents"].rdd.getNumPartitions() == connections


@pytest.mark.parametrize(
    "job", [jobs.vital_signs, jobs.sepsis_multi_diagnosis, jobs.icu_mortality]
)
def test_extracts_run_on_jdbc_source(spark, cohort, database, job):
    source = {"kind": "jdbc", "url": database, "schema": "hosp", "icu_schema": "icu"}
    assert_same_rows(job(spark, source, subject_id=1), job(spark, cohort, subject_id=1))


def test_decimals_stored_as_integers_keep_their_value(spark, cohort, tmp_path):
    patients_df = open_tables(spark, cohort)["patients"]
    decimal_df = patients_df.withColumn(
        "anchor_age", F.col("anchor_age").cast("decimal(5,1)")
    )
    decimal_df.write.parquet(str(tmp_path / "patients.parquet"))
    assert decimal_df.first().anchor_age == Decimal("40.0")
    assert_same_rows(open_tables(spark, tmp_path)["patients"], patients_df)


def test_run_sql_supports_custom_tables_and_requires_only_referenced_tables(
    spark, cohort
):
    patients_df = open_tables(spark, cohort)["patients"].selectExpr(
        "subject_id", "1 AS ward"
    )
    tables = from_frames(patients=patients_df, wards=spark.range(3))
    spark.range(1).createOrReplaceTempView("wards")
    query = "WITH w AS (SELECT id FROM Wards) SELECT * FROM patients JOIN w ON id = ward + ?"
    assert jobs.run_sql(spark, tables, query, [1]).count() == len(
        small_cohort()["patients"]
    )

    assert jobs.run_sql(spark, cohort, "SELECT * FROM admissions").count() == 5
    with pytest.raises(SourceError, match="no table admissions"):
        jobs.run_sql(spark, tables, "SELECT * FROM admissions")


def test_partitions_stay_balanced_with_outlier_date():
    times = [datetime(1970, 1, 1)]
    times += [datetime(2150, 1, 1) + timedelta(days=n**0.5) for n in range(7_999)]
    bounds = compute_partition_bounds(
        times[0],
        times[-1],
        len(times),
        8,
        lambda probes: [bisect_left(times, v) for v in probes],
    )
    offsets = [0, *(bisect_left(times, bound) for bound in bounds), len(times)]
    assert [stop - start for start, stop in pairwise(offsets)] == pytest.approx(
        [1_000] * 8, abs=250
    )


@pytest.mark.parametrize(
    ("url", "shown"),
    # These URLs and passwords are dummy test values.
    [
        (
            "jdbc:postgresql://db.test:1/icu?user=a&password=b",
            "jdbc:postgresql://db.test:1/icu",
        ),
        (
            "jdbc:sqlserver://db;password=b;database=icu",
            "jdbc:sqlserver://db;database=icu",
        ),
        ("jdbc:oracle:thin:a/b@db.test:1:icu", "jdbc:oracle:db.test:1:icu"),
    ],
)
def test_jdbc_origin_identifies_database_without_credentials(spark, url, shown):
    assert sanitize_jdbc_url(url) == shown and from_jdbc(
        spark, url, "hosp"
    ).origin.endswith(shown)
