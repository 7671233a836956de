"""Spelling variants against brute force over all pairs of words. All words are made up."""

import random
from collections import Counter

from pollbook.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    form, out = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * n else None
        out[w] = (form[w], n, len(others), counts[form[w]] if form[w] else None)
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def test_variants_match_brute_force(spark):
    rnd = random.Random(8)
    # Short words over few letters lie close together and repeat letters; equal counts make ties.
    counts = {"".join(rnd.choice("abé") for _ in range(rnd.randrange(1, 7))): 2 ** rnd.randrange(8) for _ in range(260)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == brute_force(counts)
    assert any(form and found[form][0] for form, *_ in found.values())  # some chains have several steps


def test_counted_words(make_docs, spark):
    rnd = random.Random(9)
    texts = [" ".join(rnd.choice(["Straße", "STRASSE", "Über", "überall", "ÜBERALL", "it's", "colour7colour", "words,words"]) for _ in range(40)) for _ in range(20)]
    expected = Counter()
    for text in [*texts, "no id here", "same row twice", "same row twice"]:
        run = ""
        for c in text + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                expected[run] += 1
                run = ""
    docs = make_docs(list(enumerate(texts)))
    assert dict(spelling.count_words(docs).collect()) == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
