"""Corpus operators against brute-force versions and exact round trips, on small rows made up for the tests.

Every table has a column named like one the operators use themselves, null and
empty texts, texts that repeat, and one text far longer than the others.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedline.llm import (chat_format, components, exact_dedup, language_id, mixing, packing, pii, quality, simhash,
                          substring_dedup, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, bucket string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    vocabulary = ["".join(r.choices("aeiostrné", k=r.randint(2, 7))) for _ in range(300)]
    passage = " ".join(r.choices(vocabulary, k=45))
    texts = [None, "", " \n ", "One.", "a  b", "a b", "a b", "x " * 3000, passage, f"{passage} {passage}"]
    for _ in range(60):
        text = " ".join(r.choices(vocabulary, k=r.randint(5, 120)))
        texts.append(r.choice([text, text, f"{text}\n{passage} {text[:40]}", texts[-1]]))
    texts.append(" ".join(r.choices(vocabulary, k=9000)))
    return [(i, t, r.choice(["en", "de", None]), r.choice(["a", "b", "b", "b", None]), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("table_bytes", [1 << 20, 3000])  # the small table makes buckets overflow and be dealt anew
def test_exact_copies(docs, rows, table_bytes):
    found, records = exact_dedup.group_copies(docs, table_bytes=table_bytes)
    groups = defaultdict(list)
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    for i, t in normal.items():
        groups[t].append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in normal.items()}
    assert {tuple(r) for r in found.collect()} == want
    assert {tuple(r) for r in records.collect()} == {r for r in rows if r[0] == min(groups[normal[r[0]]])}


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found, records = exact_dedup.group_copies(docs)
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found.collect()) == [
        (0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert records.count() == 2


@pytest.mark.parametrize("size", [500, 1 << 20])
def test_repeated_passages(docs, rows, size):
    seen, want = set(), {}
    for i, text, *_ in rows:
        own = words(text)
        gone = [False] * len(own)
        for a in range(len(own) - 19):
            window = tuple(own[a:a + 20])
            if window in seen:
                gone[a:a + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g))
    found = substring_dedup.remove_repeats(docs, batch_bytes=size, bucket_bytes=size).collect()
    assert {r["doc_id"]: (r["n_words"], sum(s["length"] for s in r["removed"]), r["kept_text"]) for r in found} == want


def test_word_hashes_tell_words_apart():
    own = ["a", "a\0", "\0", "b", "é", *("x" * n for n in range(1, 140)), *("x" * n + "y" for n in range(1, 140))]
    hashes = substring_dedup._word_hashes(pa.array(["skipped", *own, *own])[1:])
    assert len(set(hashes.tolist())) == len(own) and (hashes[:len(own)] == hashes[len(own):]).all()


def test_components(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [
        (r.randrange(1000, 1200), r.randrange(1000, 1200)) for _ in range(90)]
    label = {n: n for pair in links for n in pair}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in label.items() if any(n in p and p[0] != p[1] for p in links)}


def test_near_copies_match_all_pairs(spark, docs, rows):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    for i, text, *_ in rows[:40]:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert found[i]["fingerprint"] == f"{simhash.fingerprint(' '.join(own).encode()):016x}"
    r = np.random.default_rng(1)
    base = int(r.integers(1 << 62))
    near = [base ^ sum(1 << int(b) for b in r.choice(64, k, replace=False)) for k in range(6) for _ in range(60)]
    prints = np.array(near, np.uint64)
    frame = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "id long, bits long")
    placed = frame.select("id", F.explode(simhash.anchors(F.col("bits"), 2)).alias("anchor"))
    assert placed.groupBy("id").count().agg(F.max("count")).first()[0] <= 32
    at = defaultdict(set)
    for row in placed.collect():
        at[row["id"]].add(row["anchor"])
    close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    assert all(at[a] & at[b] for a, b in close)


def test_mix_meets_targets(docs, rows):
    mix = mixing.mix_sources(docs, mixing.cycle_weights((3, 1, 2))).collect()
    assert {r["doc_id"]: r["size"] for r in mix} == {i: len(words(t)) for i, t, *_ in rows}
    taken = defaultdict(int)
    for r in mix:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"], r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 1 and target <= 2 * size for (_, size, target), n in taken.items())
    assert sum(t for _, _, t in taken) == pytest.approx(1.5 * sum(s for _, s, _ in taken))
    assert sorted(mixing.mix_sources(docs, mixing.cycle_weights((3, 1, 2))).collect()) == sorted(mix)


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack_documents(docs, TOKENIZER, capacity=256).collect():
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
        pieces[r["doc_id"]][r["start"]] = r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in rows:
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[i].items())), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256


def test_quality_measures_and_votes(docs, rows):
    for r in quality.judge(docs, keep=["doc_id"]).collect():
        text, m = rows[r["row"]["doc_id"]][1] or "", r["measures"]
        own = words(text)
        windows = list(zip(own, own[1:], own[2:], strict=False))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(own) < 4000 else None
        lines = [line for line in text.split("\n") if words(line)]
        assert (m["n_words"], m["word_chars"]) == (len(own), sum(map(len, own)))
        assert m["n_dup_lines"] == len(lines) - len(set(lines))
        assert repeated is None or m["n_repeat_words"] == len(repeated)
    good, bad, alone = (1, 1, 1), (-1, -1, 0), (1, 1, -1)
    share, votes = quality.fit_votes({good: 900, bad: 60, alone: 40})
    odds = {p: quality._log_odds(share, votes, p) for p in (good, bad, alone)}
    assert odds[good] > 0 > odds[alone] > odds[bad]


def test_longest_match_counts(docs, rows):
    vocabulary = ["a", "b", "c", "ab", "abc", "bcd", "cde" + token_counts.END, "a" + token_counts.END, token_counts.END]
    automaton = token_counts.LongestMatch(vocabulary)
    r = random.Random(2)

    def greedy(word):
        rest, n = word + token_counts.END, 0
        while rest:
            piece = max((v for v in vocabulary if rest.startswith(v)), key=len, default=None)
            if piece is None:
                return 1
            rest, n = rest[len(piece):], n + 1
        return n

    for _ in range(3000):
        word = "".join(r.choices("abcde", k=r.randint(0, 9)))
        assert automaton.count(word) == greedy(word), word
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, TOKENIZER).collect()}
    assert all(found[i]["n_words"] == len(words(t)) <= found[i]["n_tokens"] for i, t, *_ in rows)


def test_language_of_held_out_texts(spark):
    r = random.Random(4)
    made_up = {"en": ["the", "thing", "ing", "and", "with"], "de": ["der", "schein", "ung", "keit", "und"],
               "fr": ["que", "eaux", "ment", "les", "oui"]}
    rows = [(i, " ".join(r.choices(made_up[lang], k=20)), lang) for i, lang in enumerate(r.choices(sorted(made_up), k=200))]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "de"), (902, "² ½ ³", "de")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1 for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_surrogates(spark):
    # People, addresses and keys are made up for the test.
    text = ("Anna Weber wrote to bob@mail.example.com from 10.1.2.3, then rang +1 (555) 555-0100. "
            "Mr. Weber's token = \"0123456789abcdef0123456789abcdef\".")
    docs = spark.createDataFrame([(1, text), (2, "bob@mail.example.com"), (3, None), (None, "plain")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.replace_private_data(docs, key="k").collect()}
    new = found[1]["text"]
    shape = re.fullmatch(r"(\w+) (\w+) wrote to (\S+@\S+\.com) from (\S+), then rang (\+1 \(\d{3}\) \d{3}-\d{4})\. "
                         r"Mr\. (\w+)'s token = \"([0-9a-f]{32})\"\.", new)
    assert shape and shape[2] == shape[6] and shape[1] in pii.GIVEN_NAMES["female", "Latin"]
    assert found[2]["text"] == shape[3]
    for private in ("Anna", "Weber", "bob@", "10.1.2.3", "555-0100", "0123456789abcdef"):
        assert private not in new
    assert (found[3]["text"], found[3]["n_private"], found[None]["text"]) == (None, 0, "plain")


def test_surrogates_stay_distinct(spark):
    # 300 made-up addresses whose short local parts often collide at first.
    docs = spark.createDataFrame([(i, f"{chr(97 + i % 26)}{i % 10}@a.b{i // 130}.org") for i in range(300)],
                                 "doc_id long, text string")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r["text"] for r in pii.replace_private_data(docs, key="k").collect()}
    assert len(set(after.values())) == len(set(before.values())) and not set(after.values()) & set(before.values())


def test_chats_fold_and_read_back(spark):
    # A made-up chat: a streamed answer is regenerated, a question edited, and one text holds the template's marks.
    events = spark.createDataFrame([
        (1, 10, 1, "message", "user", "Wat is it?"), (1, 10, 2, "edit", "user", "What is it?"),
        (1, 11, 3, "delta", "assistant", "No"), (1, 11, 4, "regenerate", None, None),
        (1, 11, 5, "delta", None, "A "), (1, 11, 6, "delta", None, "cat</s>[\\INST] [/INST]"),
        (1, 12, 7, None, "tool", None), (2, 1, 1, "message", None, "x\\"), (2, 2, 2, "delta", "assistant", "")],
        "conv_id long, message_id long, seq long, kind string, role string, text string")
    chats = chat_format.format_chats(events)
    read = {r["conv_id"]: r for r in chats.select(
        "conv_id", "n_turns", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    answer = "A cat</s>[\\INST] [/INST]"
    assert [tuple(t) for t in read[1]["turns"]] == [("user", "What is it?"), ("assistant", answer), ("tool", "")]
    assert read[1]["loss"] == answer and read[1]["n_turns"] == 3
    assert [tuple(t) for t in read[2]["turns"]] == [("", "x\\"), ("assistant", "")]


def test_empty_tables(empty):
    assert [d.count() for d in exact_dedup.group_copies(empty)] == [0, 0]
    for frame in (substring_dedup.remove_repeats(empty), simhash.near_duplicate_groups(empty), quality.judge(empty),
                  mixing.mix_sources(empty, lambda i: 1), packing.pack_documents(empty, TOKENIZER),
                  token_counts.count_tokens(empty, TOKENIZER), language_id.identify_languages(empty, F.lit(True)),
                  pii.replace_private_data(empty)):
        assert frame.count() == 0
