"""Secrets in documents, with multipart credentials linked.

Three kinds of findings stand alone: a value assigned to a name like ``password`` or ``token``,
an access identifier, and a long run of hex digits.  Other parts of a credential are too weak to
report by themselves: key identifiers, bare secrets of mixed characters, user names and endpoint
addresses.  A weak part is reported only if a complementary part (see ``COMPLEMENTS``) begins within
``SCOPE`` characters of it in the same document, without overlapping it.  An address is one part:
its path is no bare secret.

The interval join works on cells as long as the scope, so a part meets only those in its own cell
and the two beside it.  Parts are several characters long, so a cell holds few of them, and work
grows in proportion to the text, even if one document holds very many parts.

What is linked depends on the text alone, so links are found once for all copies of a text and
joined back by its hash.

Everything is built from Spark functions.  Positions are code points, ends exclusive.

Defined results: a null text counts as empty and has no findings; repeated rows are reported row
by row; a null id is kept; other columns are ignored, or carried along by ``redact_secrets``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm.frames import saved, unused_name

#: Farthest that two parts of one credential lie apart, in characters.
SCOPE = 400

#: Findings that stand alone: kind, pattern, the group whose length counts, and that length.
BASE = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
]

_ADDRESS = r"\b[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9][^\s\"'<>]*"

#: Parts that count only beside a complement.
WEAK = [
    # Addresses are matched first, and then left out as their group 1 is empty.
    ("bare_secret", _ADDRESS + r"|((?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
                    r"[A-Za-z0-9+/]{32,}+(?![A-Za-z0-9+/]))", 1, 32),
    ("user", r"""(?i)\b(user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 2, 3),
    ("endpoint", _ADDRESS, 0, 10),
]

#: For each weak kind, the kinds of which one must be near.
COMPLEMENTS = {
    "bare_secret": ["access", "user", "endpoint"],
    "user": ["assign", "bare_secret"],
    "endpoint": ["assign", "access", "bare_secret"],
}

MASK = "[SECRET]"
#: Matches, and characters of text, that one step works on: steps copy what they have so far.
_STEP_MATCHES, _STEP_CHARS = 256, 1 << 15

_ORDER = {kind: i for i, (kind, *_) in enumerate([*BASE, *WEAK])}
_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated only once."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters, as (start, rank, end).

    The text between the matches gives their positions.
    """
    regex, none = F.lit(pattern), F.lit(None).cast(_SPANS)

    def one(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(_ORDER[kind]).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["value"] >= least, F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    def in_steps(matches: Column) -> Column:
        def some(seen: Column, step: Column) -> Column:
            return F.aggregate(F.slice(matches, step * _STEP_MATCHES + 1, _STEP_MATCHES),
                               F.struct(seen["at"].alias("at"), F.array().cast(_SPANS).alias("spans")), one,
                               lambda done: F.struct(done["at"].alias("at"), F.concat(
                                   seen["lists"], F.array(done["spans"])).alias("lists")))

        steps = F.sequence(F.lit(0), F.floor(F.size(matches) / _STEP_MATCHES).cast("int"))
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("lists"))
        return F.flatten(F.aggregate(steps, nothing, some)["lists"])

    def located(matches: Column) -> Column:
        return _let(F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                                 F.transform(matches, F.length).alias("size"),
                                 F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length).alias("value")),
                    in_steps)

    found = _let(F.regexp_extract_all(text, regex, F.lit(0)),
                 lambda m: F.when(F.size(m) > 0, located(m)).otherwise(none))
    return F.coalesce(found, F.array().cast(_SPANS))


def _all_spans(text: Column, kinds: list[tuple]) -> Column:
    return F.array_sort(F.concat(*(find_spans(text, *kind) for kind in kinds)))


def listed(spans: Column) -> Column:
    """Sorted spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, _ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def linked_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``text_hash`` and its weak parts (``added``) that have a complement within ``scope``.

    ``found`` has ``text_hash`` and the sorted spans ``base`` and ``weak``.
    """
    parts = (found.where(F.size("weak") > 0).dropDuplicates(["text_hash"])
             .select("text_hash", F.explode(F.concat("base", "weak")).alias("part"))
             .select("text_hash", "part", F.col("part.rank").alias("rank"), F.col("part.start").alias("start"),
                     F.col("part.end").alias("end"), F.floor(F.col("part.start") / scope).alias("cell")))
    needs = F.create_map(*[x for kind, others in COMPLEMENTS.items()
                           for x in (F.lit(_ORDER[kind]), F.array(*(F.lit(_ORDER[o]) for o in others)))])
    weak = (parts.where(F.col("rank") >= len(BASE))
            .withColumn("rank", F.explode(F.element_at(needs, F.col("rank"))))
            .withColumn("cell", F.explode(F.array(*(F.col("cell") + i for i in (-1, 0, 1))))))
    w, p = weak.alias("w"), parts.alias("p")
    near = w.join(p, (F.col("w.text_hash") == F.col("p.text_hash")) & (F.col("w.rank") == F.col("p.rank"))
                  & (F.col("w.cell") == F.col("p.cell")) & (F.abs(F.col("w.start") - F.col("p.start")) <= scope)
                  & ((F.col("w.end") <= F.col("p.start")) | (F.col("p.end") <= F.col("w.start"))), "left_semi")
    return near.groupBy("text_hash").agg(F.collect_set("part").alias("added"))


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: ``base`` findings, and linked weak parts in ``added``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = saved(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), _all_spans(text, BASE).alias("base"),
                              _all_spans(text, WEAK).alias("weak")), "secret-parts")
    linked = saved(linked_parts(found, scope), "secret-links")
    return found.join(linked, "text_hash", "left").select(
        "doc_id", "text_hash", "base", F.coalesce("added", F.array().cast(_SPANS)).alias("added"))


def redact_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """The documents with every finding in their text replaced by ``mask``."""
    key, spans = unused_name(docs, "secret_hash"), unused_name(docs, "secret_spans")
    secrets = (scan_secrets(docs).where(F.size("base") + F.size("added") > 0).dropDuplicates(["text_hash"])
               .select(F.col("text_hash").alias(key), F.array_sort(F.concat("base", "added")).alias(spans)))
    text = F.col("text")

    def masked(block: Column, number: Column) -> Column:
        begin = number * _STEP_CHARS

        def replace(seen: Column, s: Column) -> Column:
            start = s["start"] - begin
            more = F.concat(seen["out"], F.substring(block, seen["at"] + 1, start - seen["at"]), F.lit(mask))
            # A span may begin in the block before, or inside the last one, which then grows.
            return F.struct(F.greatest(seen["at"], s["end"] - begin).alias("at"),
                            F.when((start >= 0) & (start >= seen["at"]), more).otherwise(seen["out"]).alias("out"))

        inside = F.filter(F.col(spans), lambda s: (s["end"] > begin) & (s["start"] < begin + _STEP_CHARS))
        return F.aggregate(inside, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                           lambda seen: F.concat(seen["out"], F.substring(block, seen["at"] + 1, _STEP_CHARS)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_STEP_CHARS}}}+"), F.lit(0))
    redacted = F.array_join(F.transform(blocks, masked), "")
    return (docs.withColumn(key, F.xxhash64(text)).join(saved(secrets, "secret-spans"), key, "left")
            .withColumn("text", F.when(F.col(spans).isNull(), text).otherwise(redacted)).select(docs.columns))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the plain findings, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{base}/documents.parquet"))
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["rank"] == _ORDER[kind]), False))
              .cast("long").alias(f"n_{kind}") for kind, *_ in BASE]
    return found.select("doc_id", *counts,
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
