"""Score newly arriving screening rows with fixed logistic coefficients.

Stateless: each unlabelled row with every needed feature yields row_id, the
probability and the outcome at the cut.  The file sink's commit log makes a
restart from the checkpoint emit each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.numeric import inverse_logit
from scrubjay.operators.logistic import linear_predictor
from scrubjay.sources.tables import KIDNEY_SCREEN
from scrubjay.streaming.common import read_stream, run_to_end


def predictions(df: DataFrame, coefficients: dict[str, float], cut: float = 0.119,
                label: str = "ckd") -> DataFrame:
    """row_id, probability, outcome for unlabelled rows with complete features
    (works on a stream or a table)."""
    eta, needed = linear_predictor(df, coefficients)
    keep = F.col(label).isNull()
    for f in needed:
        keep = keep & F.col(f).isNotNull()
    p = inverse_logit(eta)
    return df.filter(keep).select("row_id", p.alias("probability"),
                                  (p > cut).cast("int").alias("outcome"))


def run_scoring_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                    coefficients: dict[str, float], cut: float = 0.119,
                    max_files_per_trigger: int | None = None) -> str:
    stream = read_stream(spark, source, KIDNEY_SCREEN, max_files_per_trigger)
    run_to_end(predictions(stream, coefficients, cut).writeStream.format("parquet")
               .outputMode("append").option("path", output)
               .option("checkpointLocation", checkpoint))
    return output
