"""Schemas of all persisted tables. Every column is nullable."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import (
    ArrayType,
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

PARAGRAPH_KEY = ("series", "issue", "para_pos")
SCORE_COLUMNS = (
    "prediction",
    "max_prob",
    "democrat_probability",
    "republican_probability",
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Inputs.
ISSUES = _build_schema(series=_TEXT, issue=_TEXT, issue_date=_DATE, text=_TEXT)
CATALOG = _build_schema(series=_TEXT, contents=_TEXT)
DIRECTORY = _build_schema(
    series=_TEXT, title=_TEXT, town=_TEXT, territory=_TEXT, contents=_TEXT
)
CATALOG_LINES = _build_schema(line_id=_LONG, file_name=_TEXT, raw_line=_TEXT)
STOP_WORDS = _build_schema(word=_TEXT)

# Change feeds and their target tables.
_DELIVERY_METADATA = _build_schema(kind=_TEXT, delivered_at=_TIME, delivery_id=_LONG)
_EDIT_METADATA = _build_schema(kind=_TEXT, edited_at=_TIME, edit_id=_LONG)
DELIVERIES = _build_schema(
    _DELIVERY_METADATA, series=_TEXT, issue=_TEXT, date_text=_TEXT, text=_TEXT
)
DELIVERED_ISSUES = _build_schema(ISSUES, _DELIVERY_METADATA)
CATALOG_EDITS = _build_schema(CATALOG, _EDIT_METADATA)

# Dataset tables.
LABELS = _build_schema(series=_TEXT, metadata=_TEXT, issue_label=_DOUBLE)
PARAGRAPHS = _build_schema(
    series=_TEXT,
    issue=_TEXT,
    para_pos=_INT,
    issue_date=_DATE,
    issue_label=_DOUBLE,
    cleaned_paragraph=_TEXT,
)
MASTER = _build_schema(
    PARAGRAPHS, metadata=_TEXT, side=_TEXT, words=ArrayType(_TEXT), features=VectorUDT()
)
FREQUENCIES = _build_schema(bucket=_INT, doc_freq=_LONG)

# Models and predictions.
MODEL_BUCKETS = _build_schema(bucket=_LONG, idf=_DOUBLE)
PREDICTIONS = _build_schema(
    PARAGRAPHS,
    margin=_DOUBLE,
    prediction=_DOUBLE,
    max_prob=_DOUBLE,
    democrat_probability=_DOUBLE,
    republican_probability=_DOUBLE,
)
TIMED_PREDICTIONS = _build_schema(PREDICTIONS, scored_at=_TIME)

# Reports.
_VOTE_FIELDS = _build_schema(dem_count=_LONG, rep_count=_LONG, majority_vote=_INT)
_MEAN_SCORE_FIELDS = _build_schema(
    n_paragraphs=_LONG, mean_democrat_probability=_DOUBLE
)
VOTES = _build_schema(_build_schema(issue=_TEXT), _VOTE_FIELDS)
DECIDED_VOTES = _build_schema(VOTES, winner_label=_DOUBLE)
LEANINGS = _build_schema(
    series=_TEXT,
    n_paragraphs=_LONG,
    n_scored=_LONG,
    mean_democrat_probability=_DOUBLE,
    leaning=_TEXT,
)
ISSUE_SCORES = _build_schema(
    _build_schema(series=_TEXT, issue=_TEXT, issue_date=_DATE),
    _MEAN_SCORE_FIELDS,
    _VOTE_FIELDS,
)
SERIES_STANDINGS = _build_schema(
    _build_schema(series=_TEXT),
    _MEAN_SCORE_FIELDS,
    leaning=_TEXT,
    issue=_TEXT,
    para_pos=_INT,
    side_probability=_DOUBLE,
)
DAILY_ACCURACY = _build_schema(
    scored_on=_DATE,
    n_paragraphs=_LONG,
    n_confident=_LONG,
    n_judged=_LONG,
    accuracy=_DOUBLE,
)
