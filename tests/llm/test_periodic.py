"""Periodic runs against brute force over all places and periods. All texts are made up."""

import random

from pollbook.llm import periodic


def brute_force(words):
    n, runs, seen = len(words), [], set()
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(24, 3 * q) and (start, length) not in seen:
                seen.add((start, length))
                runs.append((start, length, q))
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rnd):
    """Words of a small vocabulary with loops of many periods, some next to each other or within one another."""
    words = [rnd.choice("abcdefghij") for _ in range(rnd.randrange(60))]
    for _ in range(rnd.randrange(4)):
        unit = [rnd.choice("abcäö") for _ in range(rnd.randrange(1, 30))]
        if rnd.random() < 0.3:
            unit = unit[:2] * 14 + unit
        words += (unit * 9)[:rnd.randrange(1, len(unit) * 6 + 2)] + [rnd.choice("abcdefghij") for _ in range(rnd.randrange(9))]
    return words


def test_runs_match_brute_force(make_docs):
    rnd = random.Random(3)
    texts = {i: looping(rnd) for i in range(300)}
    found = {r.doc_id: r for r in periodic.find_runs(make_docs([(i, " \n".join(w)) for i, w in texts.items()])).collect()}
    assert sum(len(found[i].runs) for i in texts) > 200
    for i, words in texts.items():
        runs, rest = brute_force(words)
        assert [tuple(r) for r in found[i].runs] == runs, words
        assert found[i].collapsed == rest
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (901, 902, 903))
    assert found[904].collapsed == "same row twice" and found[None].collapsed == "no id here"


def test_long_texts_and_empty_tables(make_docs, spark):
    rnd = random.Random(4)
    unit = [str(rnd.randrange(1000)) for _ in range(70_000)]
    loop = ["x"] * 100_000
    docs = make_docs([(1, " ".join(unit * 4)), (2, " ".join(loop)), (3, " ".join(map(str, range(200_000))))])
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic.find_runs(docs).collect()}
    assert found[1] == [(0, 280_000, 70_000)] and found[2] == [(0, 100_000, 1)] and found[3] == []
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    runs = spark.sql("SELECT array(named_struct('start', 5L, 'length', 30L, 'period', 10L), named_struct('start', 9L, 'length', 24L, 'period', 2L),"
                     " named_struct('start', 40L, 'length', 48L, 'period', 4L)) AS runs")
    top = runs.select(periodic.strongest("runs").alias("top")).first().top
    assert (top.start, top.length, top.period) == (9, 24, 2)
