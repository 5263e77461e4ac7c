"""The raw JSON-lines review feed.

Each line is judged alone.  Blank lines (empty or white space only) are skipped.  A line
is a rating when it is exactly one JSON object whose ``reviewerID`` and ``asin`` are
non-null JSON strings and whose ``overall`` is a JSON number within [1, 5].  Any other
non-blank line goes to the quarantine with the first reason that applies:

``malformed``       not exactly one JSON object (truncated, not JSON, unquoted keys,
                    trailing text after the object)
``missing_id``      ``reviewerID`` or ``asin`` absent, null or not a string
``missing_rating``  ``overall`` absent or null
``bad_rating``      ``overall`` not a number (``"4.0"`` is a string) or outside [1, 5]

Parsing goes through Spark's VARIANT type, which keeps the JSON type of every value, so a
quoted number is told apart from a number without any Python in the loop.  The line is
wrapped in ``[`` ``]`` before parsing so that text after the object is a syntax error and
a second object shows up as a second array element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.functions.ratings import HIGH_STARS, LOW_STARS
from trustgraph.sources.text_io import read_numbered_lines

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_json_type(v) == "STRING", F.lit(False))


def classify_feed_lines(lines: DataFrame, value: str = "value",
                        low: float = LOW_STARS, high: float = HIGH_STARS) -> DataFrame:
    """Add ``blank``, ``reason`` (null for a rating) and the typed fields to each line."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    obj = F.try_variant_get(F.get(items, 0), "$", "map<string,variant>")
    # Text after the object can close one wrapper and still parse, but not both.
    named = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(value), F.lit("}")))
    one_object = F.coalesce((F.size(items) == 1) & obj.isNotNull() & named.isNotNull(), F.lit(False))

    staged = lines.withColumn("_obj", F.when(one_object, obj))
    o = F.col("_obj")
    uid, pid, stars, rtime = o["reviewerID"], o["asin"], o["overall"], o["unixReviewTime"]
    stars_type = _json_type(stars)
    stars_value = F.try_variant_get(stars, "$", "double")
    is_number = F.coalesce(stars_type.rlike(_NUMBER_TYPE), F.lit(False))
    in_range = F.coalesce(stars_value.between(F.lit(low), F.lit(high)), F.lit(False))
    blank = F.coalesce(F.col(value).rlike(r"^\s*$"), F.lit(True))
    reason = (F.when(blank, None)
              .when(o.isNull(), "malformed")
              .when(~_is_string(uid) | ~_is_string(pid), "missing_id")
              .when(stars.isNull() | F.is_variant_null(stars), "missing_rating")
              .when(~is_number | ~in_range, "bad_rating"))
    review_time = F.when(F.coalesce(_json_type(rtime).rlike(_INTEGER_TYPE), F.lit(False)),
                         F.try_variant_get(rtime, "$", "bigint"))
    judged = F.struct(blank.alias("blank"), reason.alias("reason"),
                      F.try_variant_get(uid, "$", "string").alias("user_id"),
                      F.try_variant_get(pid, "$", "string").alias("product_id"),
                      stars_value.alias("stars"), review_time.alias("review_time"))
    # The one-row generator keeps later filters on the verdict above it, so the optimizer
    # cannot push them down and re-parse the line once per condition.
    return staged.select(*lines.columns, F.inline(F.array(judged)))


def parse_review_feed(lines: DataFrame, low: float = LOW_STARS,
                      high: float = HIGH_STARS) -> DataFrame:
    """Typed ratings, one per valid line, with the line's origin; nothing deduplicated."""
    c = classify_feed_lines(lines, low=low, high=high)
    return (c.where(~F.col("blank") & F.col("reason").isNull())
            .select("file_name", "line_no", "user_id", "product_id", "stars", "review_time"))


def invalid_review_lines(lines: DataFrame, low: float = LOW_STARS,
                         high: float = HIGH_STARS) -> DataFrame:
    """The quarantine: every non-blank line that is not a rating, with its reason."""
    c = classify_feed_lines(lines, low=low, high=high)
    return (c.where(~F.col("blank") & F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "value"))


def read_review_feed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, quarantine) from JSON-lines review files under ``path``, lines numbered."""
    lines = read_numbered_lines(spark, path)
    return parse_review_feed(lines), invalid_review_lines(lines)
