"""Schemas and readers for the forest plot feed (13 string fields per row) and the wide one-hot encoded file."""

from pyspark.sql import DataFrame, SparkSession

from tabcycle.sources.replies import unpack_row_envelopes
from tabcycle.sources.tables import read_table

MEASURES = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
CATEGORICAL = ("wilderness_area", "soil_type")
LABEL = "cover_type"
FIELDS = (*MEASURES, *CATEGORICAL, LABEL)
CODE_COLUMNS = {"wilderness_area": "area_code", "soil_type": "soil_code"}

FEED_KEY = ["reply_id", "row_no"]
REPLY_SCHEMA = "reply_id bigint, fetched_at timestamp, group_number int, batch_number int, data_rows array<array<string>>"
DEFAULT_GROUP = 1
TEXT_WIDTH = 255
# Placeholder category for missing values.
UNKNOWN = "Desconocido"

# Wilderness area and soil map unit codes, in the order of the wide file's one-hot columns.
AREA_CODES = "Rawah Neota Commanche Cache".split()
SOIL_CODES = """
    C2702 C2703 C2704 C2705 C2706 C2717 C3501 C3502 C4201 C4703
    C4704 C4744 C4758 C5101 C5151 C6101 C6102 C6731 C7101 C7102
    C7103 C7201 C7202 C7700 C7701 C7702 C7709 C7710 C7745 C7746
    C7755 C7756 C7757 C7790 C8703 C8707 C8708 C8771 C8772 C8776
""".split()
AREA_FLAGS = {
    f"wilderness_area{number}": code for number, code in enumerate(AREA_CODES, 1)
}
SOIL_FLAGS = {f"soil_type{number}": code for number, code in enumerate(SOIL_CODES, 1)}
WIDE_COLUMNS = (*MEASURES, *AREA_FLAGS, *SOIL_FLAGS, LABEL)


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_replies", heavy=True)


def read_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_wide")


def parse_feed_rows(responses_df: DataFrame) -> DataFrame:
    """Explode feed responses into rows of named string columns, keeping only rows with all 13 fields."""
    return unpack_row_envelopes(
        responses_df.fillna({"group_number": DEFAULT_GROUP}), "data_rows", FIELDS
    )


def extract_feed_categories(responses_df: DataFrame) -> DataFrame:
    """Return each feed row's wilderness area and soil type, filling missing values with `UNKNOWN`."""
    return (
        parse_feed_rows(responses_df)
        .select(*FEED_KEY, *CATEGORICAL)
        .fillna("")
        .replace("", UNKNOWN)
    )
