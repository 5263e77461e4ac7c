import random
from itertools import combinations

import pytest

from tests.llm.rows import odd_documents, random_text, words
from trustgraph.llm import ngram_join


def ngrams(text):
    w = words(text)
    n = min(5, len(w))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()


def groups(rows):
    """Least id of each row's group and its links, from comparing all pairs."""
    sets = [ngrams(text) if doc is not None else set() for doc, text in rows]
    links, least = [0] * len(rows), [doc for doc, _ in rows]
    linked = []
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            linked.append((i, j))
            links[i] += 1
            links[j] += 1
    for _ in rows:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    return sorted((str(doc), str(root), n) for (doc, _), root, n in zip(rows, least, links))


def test_bands_reach_the_recall_with_the_hashes_allowed():
    bands, rows = ngram_join.choose_bands(0.8, 0.9999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8 ** rows) ** bands >= 0.9999
    with pytest.raises(ValueError):
        ngram_join.choose_bands(0.2, 0.9999, 16)


def test_groups_and_links_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for copies in (1, 2, 5, 30, 12, 3):
        base = random_text(rng, rng.choice([30, 120, 300])).split()
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                edited[rng.randrange(len(edited))] = "edit"
            texts.append(" ".join(edited))
    docs = odd_documents(spark, texts)
    want = groups([(r.doc_id, r.text) for r in docs.collect()])
    found = ngram_join.near_duplicates(docs, block_members=7).collect()  # buckets of several blocks
    assert sorted((str(r[0]), str(r[1]), r[2]) for r in found) == want
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.schema == docs.schema
    one_each = [d for d, _, links in want if not links] + list({root for _, root, links in want if links})
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(one_each)


def test_one_row_of_each_group_stays_even_if_ids_repeat(spark):
    text, near, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "a", "b"))
    rows = [(1, text), (1, text), (2, near + " end"), (2, other), (3, "c d e f g h"), (3, "c d e f g h")]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, text), (2, other), (3, "c d e f g h")]


def test_empty_table(spark):
    assert ngram_join.near_duplicates(odd_documents(spark).limit(0)).count() == 0
