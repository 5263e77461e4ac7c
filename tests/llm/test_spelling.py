import random
import re
from collections import Counter

from tests.llm.rows import odd_documents
from trustgraph.llm import spelling


def near(a, b):
    """Whether one edit turns one word into the other, by trying all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(count, min_letters=6, min_count=5):
    words = {w: n for w, n in count.items() if len(w) >= min_letters and n >= min_count}
    links = {w: [v for v in words if near(w, v)] for w in words}
    forms = {}
    for w, others in links.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= 5 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        out.add((w, forms[w], root, n, len(links[w]), forms[w] and words[forms[w]]))
    return out


def variants(rng, word):
    """Made-up misspellings, among them repeated letters and edits at both ends."""
    yield word
    for _ in range(12):
        i, letter = rng.randrange(len(word) + 1), rng.choice("abé÷")
        word = rng.choice([word[:i] + letter + word[i:], word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:]])
        yield word


def test_variants_equal_trying_all_edits(spark):
    rng = random.Random(5)
    count = Counter()
    for size in [5, 6, 7, 8, 9, 12, 23, 24, 25, 26, 60] * 4:
        for word in variants(rng, "".join(rng.choice("abé") for _ in range(size))):
            if word:
                count[word] = rng.choice([1, 5, 5, 25, 26, 130, 700, 4000])
    words = spark.createDataFrame([(w, n, 0) for w, n in count.items()], "word string, n long, tile int")
    got = [tuple(r) for r in spelling.group_variants(words).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(count)
    assert any(form is not None and root != form for _, form, root, *_ in got)


def test_words_are_runs_of_latin_letters(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("aB É÷ñ1-\nœ’日") for _ in range(rng.randrange(80))) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    expected = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(spelling.count_words(docs).collect()) == expected


def test_odd_rows_long_words_and_empty_tables(spark):
    long = "ab" * 20_000
    docs = odd_documents(spark, [f"{long} {long}c spelled"] * 3 + [f"{long} spelled speled"] * 5)
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert set(got) == {long, "spelled", "speled"}
    docs = odd_documents(spark, [f"{long}c {long}"] * 5 + [long] * 20)
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert (got[long + "c"].form, got[long].form, got[long].n_near) == (long, None, 1)
    assert not spelling.spelling_variants(docs.limit(0)).collect()
