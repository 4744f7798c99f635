"""Declared schemas for all input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SourceError(ValueError):
    """Raised when a source is misconfigured or is missing required data."""


class MissingTable(SourceError):
    def __init__(self, table: str):
        super().__init__(f"the source has no table {table}")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "patients": _schema(
        subject_id=LongType(),
        gender=StringType(),
        anchor_age=IntegerType(),
        anchor_year=IntegerType(),
        dod=DateType(),
    ),
    "admissions": _schema(
        hadm_id=LongType(),
        subject_id=LongType(),
        admittime=TimestampNTZType(),
        dischtime=TimestampNTZType(),
        race=StringType(),
        hospital_expire_flag=IntegerType(),
    ),
    "diagnoses_icd": _schema(
        hadm_id=LongType(),
        seq_num=IntegerType(),
        icd_code=StringType(),
        icd_version=IntegerType(),
    ),
    "d_icd_diagnoses": _schema(
        icd_code=StringType(),
        icd_version=IntegerType(),
        long_title=StringType(),
    ),
    "icustays": _schema(
        stay_id=LongType(),
        subject_id=LongType(),
        hadm_id=LongType(),
        first_careunit=StringType(),
        last_careunit=StringType(),
        intime=TimestampNTZType(),
        outtime=TimestampNTZType(),
        los=DoubleType(),
    ),
    "chartevents": _schema(
        subject_id=LongType(),
        hadm_id=LongType(),
        stay_id=LongType(),
        charttime=TimestampNTZType(),
        storetime=TimestampNTZType(),
        itemid=LongType(),
        valuetext=StringType(),
        valuenum=DoubleType(),
        valueuom=StringType(),
    ),
    "d_items": _schema(
        itemid=LongType(),
        label=StringType(),
        category=StringType(),
        unitname=StringType(),
        lownormalvalue=DoubleType(),
        highnormalvalue=DoubleType(),
    ),
    "studies": _schema(
        study_id=LongType(),
        study_name=StringType(),
        diagnosis_term=StringType(),
        vital_type=StringType(),
        limit_days=IntegerType(),
    ),
    "study_subjects": _schema(
        study_id=LongType(),
        subject_id=LongType(),
    ),
    "transfers": _schema(
        transfer_id=LongType(),
        stay_id=LongType(),
        transfertime=TimestampNTZType(),
        careunit=StringType(),
    ),
}

# Maps each of the seven clinical tables to its module: hospital or ICU.
CLINICAL_TABLES = {
    "patients": "hosp",
    "admissions": "hosp",
    "diagnoses_icd": "hosp",
    "d_icd_diagnoses": "hosp",
    "icustays": "icu",
    "chartevents": "icu",
    "d_items": "icu",
}


def qualified_name(table: str, hosp_namespace: str, icu_namespace: str) -> str:
    """Return the qualified table name. All non-ICU tables use the hospital namespace."""
    return f"{icu_namespace if CLINICAL_TABLES.get(table) == 'icu' else hosp_namespace}.{table}"


def require_columns(
    table: str, actual: Iterable[str], required: Iterable[str] | None = None
) -> None:
    """Raise if any required column (by default, any declared one) is missing, ignoring case."""
    present = {name.lower() for name in actual}
    required = SCHEMAS[table].names if required is None else required
    if missing := [name for name in required if name not in present]:
        raise SourceError(
            f"table {table} lacks the declared column(s) {', '.join(missing)}"
        )


def conform_to_schema(
    table: str, df: DataFrame, required: Iterable[str] | None = None
) -> DataFrame:
    """Select the table's declared columns in schema order and cast them to their declared types.

    If ``required`` is given, all other columns are optional and filled with nulls when missing.
    """
    schema = SCHEMAS[table]
    if df.schema == schema:
        return df
    require_columns(table, df.columns, required)
    present = {name.lower() for name in df.columns}
    exprs = (name if name in present else "NULL" for name in schema.names)
    return df.selectExpr(
        *(
            f"CAST({expr} AS {f.dataType.simpleString()}) {f.name}"
            for expr, f in zip(exprs, schema)
        )
    )


def with_declared_types(table: str, df: DataFrame) -> DataFrame:
    """Cast columns to their declared types, leaving undeclared columns unchanged."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatched = (
        f
        for f in SCHEMAS.get(table, ())
        if actual_types.get(f.name, f.dataType) != f.dataType
    )
    casts = {field.name: df[field.name].cast(field.dataType) for field in mismatched}
    return df.withColumns(casts) if casts else df


def rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename mapped columns to their declared names, dropping other columns that would collide."""
    if not column_mapping:
        return df
    renames = {
        source_name.lower(): name for name, source_name in column_mapping.items()
    }
    pruned_df = df.drop(*(column_mapping.keys() - renames.keys()))
    return pruned_df.toDF(
        *(renames.get(name.lower(), name) for name in pruned_df.columns)
    )


def get_source_column_types(
    table: str, column_mapping: Mapping[str, str]
) -> dict[str, DataType]:
    """Return the declared types, keyed by lowercase source column name."""
    return {
        column_mapping.get(f.name, f.name).lower(): f.dataType
        for f in SCHEMAS.get(table, ())
    }
