"""Column names and declared schemas shared by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER = "newuserid"
SONG = "newsongid"
COUNT = "listen_count"
FEATURES = "features"
PREDICTION = "prediction"
SONG_RANK = "song_rank"

OPPOSITE_KEY = {USER: SONG, SONG: USER}
ENTITY_TYPE_NAMES = {USER: "user", SONG: "song"}


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PLAYS = build_schema(
    tid=LongType(),
    user_id=StringType(),
    song_id=StringType(),
    listen_count=DoubleType(),
    newuserid=LongType(),
    newsongid=LongType(),
)
SONGS = build_schema(
    mid=LongType(),
    song_id=StringType(),
    title=StringType(),
    release_name=StringType(),
    artist_name=StringType(),
    release_year=IntegerType(),
    newsongid=LongType(),
)
DELIVERED_PLAYS = PLAYS[:4]
DELIVERED_SONGS = SONGS[:6]
LINES = build_schema(line_id=LongType(), file_name=StringType(), line_text=StringType())
MESSAGES = build_schema(
    msg_id=LongType(),
    msg_key=StringType(),
    msg_value=StringType(),
    sent_at=TimestampType(),
    arrived_at=TimestampType(),
)
LOGGED_PLAYS = build_schema(
    newuserid=LongType(),
    newsongid=LongType(),
    listen_count=DoubleType(),
    tid=LongType(),
)
FACTORS = {
    USER: build_schema(newuserid=LongType(), features=ArrayType(FloatType())),
    SONG: build_schema(newsongid=LongType(), features=ArrayType(FloatType())),
}


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name, raising ``ValueError`` if any are missing."""
    missing = [name for name in schema.names if name not in frame.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {frame.columns}")
    return frame.select(*(F.col(field.name).cast(field.dataType) for field in schema))
