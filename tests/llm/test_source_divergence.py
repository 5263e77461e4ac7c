import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tests.llm.rows import odd_documents
from trustgraph.llm import source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, top):
    """The same report by direct sums over all words."""
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        of = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            parts = {"pair": [(sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept), o) for o in names - {s}],
                     "term": [((of[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept
                              if counts[lang, s][t] and of[s][t] > whole[t]]}
            for part, values in parts.items():
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:top if part == "term" else None]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def text(rng):
    return " ".join(rng.choice(["The", "é", "ÀB", "x1y", "w%d" % int(rng.paretovariate(0.6))])
                    for _ in range(rng.randrange(60)))


def test_report_equals_direct_sums(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "B", "c", "é", None, ""]), text(rng))
            for _ in range(400)]
    rows += [("en", "empty", None), ("none", "x", "once"), ("none", "y", ""), ("alone", "z", "a a. a a a b-a")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 value", "2 n")
    got = [tuple(r) for r in source_divergence.compare_sources(docs, top=20).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 20)


def test_shared_nodes_count_for_all_words_below_them():
    def path(*items):
        return [{"source": s, "share": p, "rest": 5} for s, p in items]

    paths = [path(("a", 9), ("b", 7), ("c", 8)), path(("a", 9), ("b", 7), ("d", 6)), path(("a", 9), ("c", 8))]
    rows = [{"lang": "en", "path": p, "n": n} for p, n in zip(paths, (2, 3, 4), strict=True)]
    got = Counter()
    for r in source_divergence._tree_corrections(pa.RecordBatch.from_pylist(rows)).to_pylist():
        got[r["source"], r["item"]] += r["value"]
    expected = Counter()
    d = source_divergence._distances
    for row in rows:
        for a in row["path"]:
            for b in row["path"]:
                if a is not b:
                    p, q, r = (np.int64(v) for v in (a["share"], b["share"], 5))
                    expected[a["source"], b["source"]] += row["n"] * int(d(p, q) - d(p, r) - d(r, q) + d(r, r))
    assert got == expected


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark, ["a b c"] * 5)
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert {tuple(r) for r in source_divergence.compare_sources(docs).collect()} == brute_force(rows, 200)
    assert not source_divergence.compare_sources(docs.limit(0)).collect()
