from fractions import Fraction

from pyspark.sql import functions as F

from trustgraph.schemas import REVIEW_SCHEMA


def reviews_frame(spark, rows, arrival=None):
    """Typed reviews from (reviewer_id, asin, overall) triples; other columns filled in.

    ``arrival`` gives each row's load time in seconds after 2010-01-01 (all 0 by default).
    """
    arrival = arrival or [0] * len(rows)
    full = [(u, p, None, None, "text", s, "summary", a, "01 01, 2010", None)
            for (u, p, s), a in zip(rows, arrival)]
    df = spark.createDataFrame(full, REVIEW_SCHEMA)
    return df.withColumn("loaded_at", F.timestamp_seconds(F.lit(1262304000) + F.col("unix_review_time")))


def lines_frame(spark, values, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def approx_equal(a, b, tol=1e-12):
    return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))


def frac(x):
    return float(Fraction(x))
