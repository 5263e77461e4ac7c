"""Language identification by compression.

Each language has a dictionary of raw sample text.  A text is compressed once with every
dictionary; the one that makes it smallest names the language, and the lead over the second
best is the confidence.  A text with a narrow lead, mostly a short one, is compressed again with
a longer search for matches; if the lead stays narrow, the answer is not accepted.

Upper and lower case count as the same; ASCII digits and punctuation are left out.

Only the dictionaries are learned, from a bounded sample of labelled rows: about
``SAMPLE_ROWS`` different texts of each language, ``SAMPLE_CHARS`` characters of each, in random
order, cut to ``DICTIONARY_BYTES``.  They are all that is sent to the tasks.  Texts are compressed whole, in
pieces that each start from the dictionary, so the end of a long text counts like its beginning.

Defined results: a text that is null or has no letter is ``und`` with score 0, as is every text
if no labelled row exists; ties go to the language with more different texts; labelled rows without a
language or text are ignored; repeated rows get equal answers.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm import arrays

UNDETERMINED = "und"
DICTIONARY_BYTES = 1 << 16
SAMPLE_ROWS = 200
SAMPLE_CHARS = 1000
PIECE_BYTES = 4096
FAST, THOROUGH = 1, 9
#: Smallest lead over the second language, as a share of its size, for an accepted answer.
MIN_MARGIN = 0.02

PREDICTION = "lang_pred string, score double, accepted boolean"
_IGNORED = (string.punctuation + string.digits).encode()


def _plain(text: str) -> bytes:
    return text.lower().encode().translate(None, _IGNORED)


def learn_dictionaries(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS,
                       most_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text of every language in ``labelled`` (columns lang and text), common ones first.

    Texts are chosen by a hash, with a chance that makes the expected number of different ones the
    same for every language, however common it is.  Each language gets at least one.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", "text", F.pmod(F.xxhash64("text"), F.lit(1 << 62)).alias("draw"))
    counts = {lang: (n, least) for lang, n, least in usable.select("lang", "draw").distinct().groupBy("lang").agg(
        F.count(F.lit(1)), F.min("draw")).collect()}
    if not counts:
        return {}
    limit = F.create_map(*[F.lit(x) for lang, (n, least) in counts.items()
                           for x in (lang, max(least, int(min(1.0, rows / n) * (1 << 62))))])
    parts = defaultdict(dict)
    for lang, draw, text in (usable.where(F.col("draw") <= F.element_at(limit, F.col("lang")))
                             .select("lang", "draw", F.substring("text", 1, chars)).distinct().collect()):
        parts[lang][draw] = text
    return {lang: _plain("\n".join(text for _, text in sorted(parts[lang].items())))[:most_bytes]
            for lang in sorted(parts, key=lambda x: (-counts[x][0], x))}


def _compressors(dictionaries: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    out = []
    for sample in dictionaries.values():
        raw = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=level)
        out.append(zstandard.ZstdCompressor(level=level, dict_data=raw, write_content_size=False,
                                            write_dict_id=False))
    return out


class Classifier:
    """Names the language of one text at a time."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN):
        self.min_margin = min_margin
        self.langs = list(dictionaries)
        self.fast, self.thorough = (_compressors(dictionaries, x) for x in (FAST, THOROUGH))

    def _best(self, pieces: list[bytes], compressors: list) -> tuple[str, float]:
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
        first = min(range(len(sizes)), key=sizes.__getitem__)
        second = min(sizes[:first] + sizes[first + 1:], default=0)
        return self.langs[first], 1 - sizes[first] / second if second else 1.0

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        data = _plain(text)
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        lang, margin = self._best(pieces, self.fast)
        if margin < 2 * self.min_margin:
            lang, margin = self._best(pieces, self.thorough)
        return lang, margin, margin >= self.min_margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes],
                       min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id`` of every document with its language, score and whether that is accepted."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(dictionaries, min_margin)
        for part in arrays.slices(batches, "text"):
            found = [classify(text.as_py()) for text in part.column(1)]
            langs, scores, accepted = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id bigint, {PREDICTION}")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return (identify_languages(docs, dictionaries)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))
