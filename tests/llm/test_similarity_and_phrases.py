"""Similar texts, typical phrases and hard negatives against brute-force versions, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedline.llm import hard_negatives, phrases, shingle_join

SCHEMA = "doc_id long, text string, lang string, node string, component string, batch string"


def components(n, links):
    """Smallest connected number of each of ``n`` numbers."""
    label = list(range(n))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def shingles(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def similar(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, components(len(sets), links), strict=True))]


def edited(r, words, vocabulary, edits):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = r.choice(vocabulary)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Texts of all lengths, with large groups of edited copies and a passage in every third one."""
    r = random.Random(11)
    vocabulary = ["".join(r.choices("aeiostrné", k=r.randint(2, 7))) for _ in range(400)]
    passage = " ".join(r.choices(vocabulary, k=30))
    out = [None, "", " \n ", "One.", "one.", "a b", "A  b", "a b c", "x " * 2000, "x " * 1990 + "y"]
    bases = [r.choices(vocabulary, k=k) for k in (12, 40, 90, 400)]
    for i in range(330):
        base = r.choice(bases)
        own = edited(r, base, vocabulary, r.randint(0, 1 + len(base) // 25))
        out.append(r.choice([own, own, f"{own} {passage}", " ".join(r.choices(vocabulary, k=r.randint(1, 25))) + " " + passage,
                             " ".join(r.choices(vocabulary, k=r.randint(5, 60)))]))
    return out


@pytest.mark.parametrize("size, percent", [(4, 85), (1, 50), (2, 70)])
@pytest.mark.parametrize("cell", [1 << 20, 8000])  # small cells make groups of candidates meet in blocks
def test_similar_groups(spark, texts, size, percent, cell):
    docs = spark.createDataFrame([(i, t, "en", "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    found = shingle_join.similar_groups(docs.repartition(5), size, percent, batch_bytes=20_000, cell_shingles=cell)
    assert sorted(map(tuple, found.collect())) == similar(texts, size, percent)


def test_similar_groups_odd_ids(spark):
    """Rows that repeat an id or have none, and an empty table."""
    text = "one two three four five six seven eight nine ten"
    rows = [(7, text), (7, text), (3, text + " eleven"), (None, text), (None, "alone here"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, shingle_join.similar_groups(docs, 4, 85).collect()))
    assert found == Counter([(7, 7, 3), (7, 7, 3), (3, 8, 3), (None, 7, 3), (None, 1, None), (9, 0, 9)])
    assert shingle_join.similar_groups(docs.limit(0)).count() == 0


def typical(rows, max_words, least, covered, top):
    total, count = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = [w for w in re.split(r"[\x20\x09]+", re.sub("[A-Z]", lambda c: c[0].lower(), piece)) if w]
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                count[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, covered, top, hot", [(5, 100, 2000, 20_000), (3, 80, 10, 4)])
def test_collocations(spark, monkeypatch, least, covered, top, hot):
    monkeypatch.setattr(phrases, "HOT_PAIR", hot)  # few enough that pairs of the test are divided between groups
    r = random.Random(3)
    vocabulary = ["the", "The", "of", "\x01", "a\x01", "a", "é", "Éa", "new", "york", "　", "b\xa0c", *"defgh"]
    rows = [(0, None, "en"), (1, "", None), (2, ". ,\n", "en"), (3, "the " * 3000, "en")]
    for i in range(4, 150):
        words = [r.choice([r.choice(vocabulary), "new york city hall", "a b\tc"]) for _ in range(r.randint(1, 60))]
        rows.append((i, "".join(w + r.choice([" ", " ", " ", "  ", ", ", ".\n", "\r"]) for w in words), r.choice(["en", "de", None, "und"])))
    rows.append(rows[-1])
    rows = [(*row, "clash", "clash", "clash") for row in rows]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = phrases.collocations(docs, min_count=least, covered_percent=covered, top=top)
    assert sorted(map(tuple, found.collect())) == typical(rows, 5, least, covered, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrase_counts_of_odd_texts(spark):
    """Made-up texts without words, with breaks and white space at their ends, and a row that comes twice."""
    rows = [(None, "en"), ("", None), (" .\n!", "en"), (".a b\tc.", "en"), ("\tA  b\r", "en"), ("c\x1cd a", "en"), ("a b", None), ("a b", None)]
    found, totals = phrases.count_phrases(spark.createDataFrame(rows, "text string, lang string").coalesce(1), min_count=2)
    assert sorted(map(tuple, found.collect())) == [
        ("en", "a", 1, 3), ("en", "a b", 2, 2), ("en", "b", 1, 2), ("und", "a", 1, 2), ("und", "a b", 2, 2), ("und", "b", 1, 2)]
    assert sorted(map(tuple, totals.collect())) == [("en", 7), ("und", 4)]


def test_suffixes_may_be_added_up_at_any_time(monkeypatch):
    texts = pa.record_batch({"lang": ["en", "de", "en"] * 5, "text": ["a b a b c", "a b. a", "b a b a b c"] * 5})
    frequent = pa.compress(b"\xff" * ((1 << phrases.TABLE_BITS) // 8), codec="zstd", asbytes=True)
    packed = [b for _ in range(4) for b in phrases._cut_suffixes(3, frequent, np.zeros(0, np.uint64), 1)(iter([texts]))]

    def counted():
        return sorted(tuple(row.values()) for batch in phrases._count_nodes(3, 1)(iter(packed)) for row in batch.to_pylist())

    at_once = counted()
    monkeypatch.setattr(phrases, "MERGED_ROWS", 1)
    assert counted() == at_once and ("de", "a b", 2, 20) in at_once and ("en", "a b c", 3, 40) in at_once


def negatives(rows, is_anchor, positives, k, percent, scale):
    usable = [(i, label, np.floor(np.array(v, np.float64) * scale).astype(np.int64)) for i, v, label, *_ in rows
              if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    width = max(len(v) for *_, v in usable)
    usable = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in usable]
    out = []
    for i, label, v in usable:
        if is_anchor(i):
            ranked = sorted((-int(v @ w), j, other) for j, other, w in usable if j != i)
            for p, positive, _ in [x for x in ranked if x[2] == label][:positives]:
                near = [(s, j) for s, j, other in ranked if other != label and percent[0] * -p <= 100 * -s <= percent[1] * -p]
                out += [(i, positive, rank, j, -p, -s) for rank, (s, j) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, part_rows", [(1.0, 100_000), (0.15, 300)])
def test_hard_negatives(spark, monkeypatch, spread, part_rows):
    """Vectors around a few centres, so that coordinates prune much or little; equal ones make ties."""
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + spread * r.normal(size=16)], int(r.integers(0, 4))) for i in range(900)]
    rows += [(i, rows[5][1], i % 3) for i in range(900, 960)]
    rows += [(960, None, 1), (970, [1.0, None], 1), (980, [float("nan")] * 16, 1), (990, [float("inf")] * 16, 1), (1000, [0.5] * 16, None),
             (1010, [], 2), (1020, [3.0, -1.0], 2), (1030, [0.0] * 16, 3)]
    rows = [(*row, "clash", 1) for row in rows]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, part string, block int").repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, part_rows=part_rows)
    want = negatives(rows, lambda i: i % 10 == 0, 5, 3, (50, 95), 256)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
