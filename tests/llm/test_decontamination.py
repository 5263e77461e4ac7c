import hashlib
import random
import re

import pyarrow as pa

from tests.llm.rows import odd_documents, random_text
from trustgraph.llm import arrays, decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, content in items:
        test = words(content)
        size = min(13, len(test))
        windows = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if test else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                found.add(str(item))
                hit.update(range(i, i + size))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


def test_report_equals_a_plain_search_for_any_number_of_passes(spark):
    rng = random.Random(3)
    items = [(i, random_text(rng, rng.choice([3, 13, 20, 40]), 40, " .-\n")) for i in range(20)]
    items += [(20, None), (21, ""), (22, "..."), (23, items[0][1] + items[3][1])]
    texts = []
    for _ in range(60):
        passage = rng.choice(items)[1] or ""
        texts.append(random_text(rng, rng.choice([2, 10, 400]), 40) + passage[rng.randrange(40):].upper())
    docs = odd_documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((str(r.doc_id), *expected(r.text, items)) for r in docs.collect())
    for block_bytes in (1 << 20, 900):
        report = decontamination.contamination_report(docs, benchmark, block_bytes=block_bytes)
        assert sorted((str(r[0]), *r[1:6]) for r in report.collect()) == want
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.schema == docs.schema
    assert clean.count() == sum(not row[5] for row in want) < len(want)


def test_neighbouring_windows_join_into_the_longest_match(spark):
    passage = " ".join(f"t{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"before {passage} after")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, f"x {passage} y")], "item_id long, text string")
    row = decontamination.contamination_report(docs, tests).first()
    assert row.longest_match == 30
    assert [tuple(m) for m in row.matches] == [("7", 1, 30)]
    assert decontamination.contamination_report(docs, tests.limit(0)).first().n_hit == 0


def test_longest_matches_equal_those_of_comparing_all_places():
    rng = random.Random(5)
    items = [random_text(rng, rng.choice([13, 30, 60]), 2) for _ in range(12)]
    docs = [random_text(rng, 50, 2) + rng.choice(items) for _ in range(12)]
    found = decontamination.search(arrays.find_words(pa.array(docs), arrays.NOT_ALPHANUMERIC),
                                   decontamination.Benchmark.of(items))
    got = {(doc, start): length for doc, _, start, length in zip(*(x.tolist() for x in found[:4]), strict=True)}
    want = {}
    for d, doc in enumerate(map(words, docs)):
        longest = [max(next((n for n, (x, y) in enumerate(zip(doc[i:], item[j:])) if x != y), min(len(doc) - i, len(item) - j))
                       for item in map(words, items) for j in range(len(item))) for i in range(len(doc))]
        want |= {(d, i): n for i, n in enumerate(longest) if n >= 13 and (i == 0 or longest[i - 1] != n + 1)}
    assert got == want


def test_texts_that_repeat_one_word_take_little_memory(spark):
    docs = spark.createDataFrame([(1, "no " * 100_000), (2, "yes " * 50)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, "no " * 2000) for i in range(20)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contamination_report(docs, tests).drop("matches").collect()}
    assert (rows[1].n_hit, rows[1].n_items, rows[1].longest_match) == (100_000, 20, 2000)
    assert rows[2].n_hit == 0
