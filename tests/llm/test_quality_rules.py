import random
import re
from collections import Counter

import pyarrow as pa

from tests.llm.rows import odd_documents, words
from trustgraph.llm import quality_rules


def counts(text):
    """What the rules count, by comparing all places with each other."""
    w = words(text)
    n = len(w)
    windows = Counter(tuple(w[i:i + 8]) for i in range(n - 7))
    covered = {j for i in range(n - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
    longest = 0
    for i in range(n):
        for j in range(i + 1, n):
            same = 0
            while j + same < n and w[i + same] == w[j + same]:
                same += 1
            longest = max(longest, same)
    lines = [x for x in (text or "").split("\n") if words(x)]
    return [n, sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), longest if longest >= 8 else 0]


def test_counts_equal_those_of_a_plain_search():
    rng = random.Random(5)
    texts = [None, "", " \n", "é" * 3]
    for _ in range(150):
        vocabulary = rng.choice([["ab"], ["ab", "é"], ["#x", "b", "c\x1cd"], [f"w{k}" for k in range(30)]])
        texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", "\n", " \t"]) for _ in range(rng.choice([5, 30, 80]))))
    texts.append(" ".join(f"u{i}" for i in [*range(60), *range(3, 55)]))
    found = quality_rules.measure(pa.array(texts))
    assert [[int(v[i]) for v in found.values()] for i in range(len(texts))] == [counts(t) for t in texts]


def test_odd_rows_are_judged_and_clean_documents_stay(spark):
    clean = " ".join(f"word{i}" for i in range(500))
    docs = odd_documents(spark, [clean, clean + " " + " ".join(f"word{i}" for i in range(40))])
    report = {(r.doc_id, r.n_words): r.kept for r in quality_rules.quality_report(docs).collect()}
    assert report[10, 500] and report[11, 540]
    assert not report[7, 3000] and not report[1, 0] and not report[None, 0]
    kept = quality_rules.keep_good_documents(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [10, 11]
    assert quality_rules.quality_report(docs.limit(0)).count() == 0
