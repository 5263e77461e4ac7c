"""Small tables that the tests make up."""

import random
import re


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def odd_documents(spark, texts=()):
    """Documents with nulls, empty texts, repeated rows and ids, and columns with awkward names."""
    rows = [(None, None), (None, "a text without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "word"),
            (5, "same row"), (5, "same row"), (6, "one id"), (6, "two texts"), (7, "x " * 3000)]
    rows += [(10 + i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None, 1, 2, "k") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, matches int, "
                                 "n_words int, `secret_hash` string")


def random_text(rng: random.Random, n, vocabulary=300, separators=" "):
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice(separators)}" for _ in range(n))
