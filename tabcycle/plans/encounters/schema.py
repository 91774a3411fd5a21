"""Schema, reader and preprocessing helpers for the hospital encounters dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.operators.cleaning import binarize_target, nullify_sentinels
from tabcycle.sources.tables import read_table

KEY = ["line_no"]
LABEL = "readmitted"
# Label values: readmitted within 30 days, readmitted after 30 days, or not readmitted.
EARLY, LATE, NEVER = "<30", ">30", "NO"
MISSING_MARKER = "?"
MISSING_MARKERS = ("", MISSING_MARKER)

COLUMN_TYPES = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    "race": "string",
    "gender": "string",
    "age": "string",
    "weight": "string",
    "admission_type_id": "int",
    "discharge_disposition_id": "int",
    "admission_source_id": "int",
    "time_in_hospital": "int",
    "payer_code": "string",
    "medical_specialty": "string",
    "num_lab_procedures": "int",
    "num_procedures": "int",
    "num_medications": "int",
    "number_outpatient": "int",
    "number_emergency": "int",
    "number_inpatient": "int",
    "diag_1": "string",
    "diag_2": "string",
    "diag_3": "string",
    "number_diagnoses": "int",
    "max_glu_serum": "string",
    "a1cresult": "string",
    "insulin": "string",
    "med_change": "string",
    "diabetesmed": "string",
    LABEL: "string",
}
ID_COLUMNS = tuple(
    name for name, data_type in COLUMN_TYPES.items() if data_type == "bigint"
)
NUMERIC_COLUMNS = tuple(
    name for name, data_type in COLUMN_TYPES.items() if data_type == "int"
)
STRING_COLUMNS = tuple(
    name for name, data_type in COLUMN_TYPES.items() if data_type == "string"
)
UTILIZATION_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
)
# Columns excluded from training because they are mostly missing or uninformative.
SPARSE_COLUMNS = ("weight", "payer_code", "medical_specialty", "max_glu_serum")
# The 20 features of the early-readmission models.
FEATURES = tuple(
    name
    for name in COLUMN_TYPES
    if name not in (*ID_COLUMNS, *SPARSE_COLUMNS, "number_diagnoses", LABEL)
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name in NUMERIC_COLUMNS)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name in STRING_COLUMNS)


def read_encounters(
    spark: SparkSession, data_dir: str, heavy: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "encounters", heavy)


def nullify_missing_markers(encounters_df: DataFrame) -> DataFrame:
    """Replace values that are exactly '?' or the empty string with null."""
    return nullify_sentinels(encounters_df, MISSING_MARKERS)


def add_early_readmission_target(encounters_df: DataFrame) -> DataFrame:
    """Drop unlabelled encounters and add a binary `target` that is 1 for readmission within 30 days."""
    return encounters_df.filter(F.isnotnull(LABEL)).withColumn(
        "target", binarize_target(F.col(LABEL), positive=EARLY)
    )
