"""Explicit schemas for the raw exports and the readers that apply them.

Every job reads with a fixed schema instead of inferring one, so a changed
export fails loudly at the scan and column pruning / filter pushdown reach
the Parquet reader.  Timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROPERTY_SALES = _schema(
    ("unique_id", _L), ("parcel_id", _S), ("land_use", _S), ("property_address", _S),
    ("sale_date", _TS), ("sale_price", _L), ("legal_reference", _S), ("sold_as_vacant", _S),
    ("owner_name", _S), ("owner_address", _S), ("acreage", _D), ("tax_district", _S),
    ("land_value", _L), ("building_value", _L), ("total_value", _L), ("year_built", _I),
    ("bedrooms", _I), ("full_bath", _I), ("half_bath", _I), ("recorded_at", _TS),
)

# Batches of newly recorded sales, and of changes to known ones.
SALE_ARRIVALS = _schema(
    ("unique_id", _L), ("batch", _L), ("parcel_id", _S), ("property_address", _S), ("sale_date", _TS),
    ("sale_price", _L), ("legal_reference", _S), ("sold_as_vacant", _S), ("recorded_at", _TS),
)
SALE_CHANGES = T.StructType([*_schema(("change_id", _L), ("batch", _L), ("action", _S)), *PROPERTY_SALES])

WORKER = _schema(
    ("worker_id", _L), ("first_name", _S), ("last_name", _S), ("salary", _L),
    ("joining_date", _TS), ("department", _S),
)

TITLE = _schema(("worker_ref_id", _L), ("worker_title", _S), ("affected_from", _TS))

# Body measures (doubles) and the 0/1 or level indicators of the screening survey.
KIDNEY_MEASURES = ["age", "weight", "height", "bmi", "waist", "sbp", "dbp", "hdl", "ldl",
                   "total_chol"]
KIDNEY_SCREEN = _schema(
    ("row_id", _L), ("age", _D), ("female", _I), ("racegrp", _S), ("educ", _I),
    ("unmarried", _I), ("income", _I), ("care_source", _S), ("insured", _I),
    ("weight", _D), ("height", _D), ("bmi", _D), ("obese", _I), ("waist", _D),
    ("sbp", _D), ("dbp", _D), ("hdl", _D), ("ldl", _D), ("total_chol", _D),
    ("dyslipidemia", _I), ("pvd", _I), ("activity", _I), ("poor_vision", _I),
    ("smoker", _I), ("hypertension", _I), ("fam_hypertension", _I), ("diabetes", _I),
    ("fam_diabetes", _I), ("stroke", _I), ("cvd", _I), ("fam_cvd", _I), ("chf", _I),
    ("anemia", _I), ("ckd", _I),
)

MODEL_SCORES = _schema(
    ("score_id", _L), ("model", _S), ("row_id", _L), ("score", _D), ("label", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "property_sales": PROPERTY_SALES,
    "sale_arrivals": SALE_ARRIVALS,
    "sale_changes": SALE_CHANGES,
    "worker": WORKER,
    "worker_clone": WORKER,
    "title": TITLE,
    "kidney_screen": KIDNEY_SCREEN,
    "model_scores": MODEL_SCORES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one exported table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a headed CSV export: explicit schema, ``NA`` and empty numbers as null."""
    return (spark.read.schema(schema)
            .option("header", True).option("nullValue", "NA").option("mode", "FAILFAST")
            .csv(path))
