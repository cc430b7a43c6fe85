"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake import config
from feedlake.llm import (hamming_search, language_id, ngram_join, personal_data, quality_grade,
                          quoted_threads, repeated_spans, sentencepiece_codec, simple8b, token_store,
                          word_encoding)
from feedlake.llm.burrows_wheeler import first_sources

WORDS = {"en": "the thing was with that from other there", "de": "der sich nicht schon über eine auch zwischen"}


def _sentence(rng, lang="en", n=40):
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "er", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, null, empty, wordless and long texts."""
    rng = random.Random(5)
    base = [_sentence(rng, n=rng.randrange(5, 120)) for _ in range(25)]
    near = []
    for text in base[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        near.append(" ".join(words))
    passage = _sentence(rng, n=30)
    odd = [None, None, "", " \t\n", "one", "ONE", "...", "é É \U0001f600", "x" * 3000, _sentence(rng, n=4000)]
    rows = base + base[:8] + near + [f"{_sentence(rng, n=9)} {passage} {_sentence(rng, n=9)}" for _ in range(9)] + odd
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, group string, print int")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("words", "threshold"), [(4, 85), (5, 80), (2, 60)])
def test_near_duplicates(documents, texts, words, threshold):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           ngram_join.near_duplicates(documents, words, threshold).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_large_groups_are_compared_in_blocks(spark):
    """A family of near copies that spans several blocks is still one component."""
    rng = random.Random(1)
    words = _sentence(rng, n=200).split()
    rows = []
    for i in range(30):
        copy = list(words)
        copy[i * 6] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = ngram_join.fresh_dir(spark, "test")
    docs.mapInArrow(ngram_join._profiles(4, 85), ngram_join.PROFILE).write.parquet(path)
    links = ngram_join.linked_pairs(docs, spark.read.parquet(path), 4, 85, block_sets=7)
    assert {r.label for r in ngram_join.smallest_reachable(links).collect()} == {0}


def test_a_common_passage_opens_no_group(spark):
    """Texts that share only a passage are not compared, however many there are; near copies among them are."""
    rng = random.Random(3)
    passage = " ".join(f"common{k}" for k in range(12))
    rows = [(i, f"{' '.join(f'w{rng.random()}' for _ in range(100))} {passage}") for i in range(60)]
    rows.append((60, f"edited {rows[7][1]}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = ngram_join.fresh_dir(spark, "test")
    docs.mapInArrow(ngram_join._profiles(5, 80), ngram_join.PROFILE).write.parquet(path)
    opened = ngram_join.opened_groups(spark.read.parquet(path)).collect()
    assert {tuple(r) for r in opened} == {(7, 7), (7, 60)}


def test_personal_data(spark):
    # All addresses, numbers and tokens are made up.
    token = "5aad00685accefdd91653537b82ad0dab34e35e3"
    rows = [(1, "\U0001f600 a@b.c_x@y.z and 4111 1111 1111 1111, 1.2.3.4.5"), (2, None), (3, "1 " * 9000),
            (4, "999.1.1.1 +1 (930) 555-2361, 12345678901234567890"), (5, f'token = "{token}" end'), (6, "plain words 12")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {}
    for r in personal_data.find_spans(docs).collect():
        spans.setdefault(r.doc_id, set()).add((r.kind, rows[r.doc_id - 1][1][r.start:r.end]))
    assert spans == {1: {("email", "a@b.c"), ("email", "_x@y.z"), ("card", "4111 1111 1111 1111"), ("ip", "1.2.3.4")},
                     4: {("phone", "+1 (930) 555-2361")}, 5: {("secret", token)}}
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[5] == 'token = "<SECRET>" end' and masked[2] is None and masked[6] == rows[5][1]


def test_personal_data_against_brute_force(spark):
    """Made-up texts of the characters that matter, and runs of a million of them."""
    rng = random.Random(11)
    pieces = ["1", "12", "255", "300", ".", ".", " ", "-", "@", "a.b", "c", "+", "(", ")", "é", "4111111111111111", "+49 30 12345"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [c * 1_000_000 for c in ("1", "1.", "a-", "1-", "a.", "+1 ")] + ["x" * 60 + "q7-" + "y" * 50]

    def luhn(digits):
        twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in twice) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(x := re.sub("[^0-9]", "", m)) <= 19 and luhn(x)),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    expected = {(i, kind, m.start(), m.end()) for i, text in enumerate(texts) if len(text) < 9999
                for kind, (pattern, keeps) in rules.items() for m in re.finditer(pattern, text) if keeps(m[0])}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in personal_data.find_spans(documents).collect()}
    assert {r for r in got if r[1] != "secret" and len(texts[r[0]]) < 9999} == expected
    rows = personal_data._matches(documents.where("doc_id = 406"), {"secret": personal_data.VALUE}).collect()
    assert [(r.start, r.end) for r in rows] == [(0, 113)]


@pytest.mark.parametrize("crowded", [repeated_spans.CROWDED, 4, 0])
def test_repeated_passages(documents, texts, crowded):
    first = {}
    for i, text in texts:
        b = (text or "").encode()
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], i)
    expected = {}
    for i, text in texts:
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = True
        expected[i] = (int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone]))
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_spans.remove_repeats(documents, crowded).collect()}
    assert got == expected


def test_merged_tables_hold_whole_anchors():
    """A partition is merged in pieces, and no anchor is parted."""
    anchor = np.repeat(np.arange(-50, 50), 7)
    batches = pa.table({"anchor": anchor}).to_batches(max_chunksize=10)
    got = [t.column("anchor").to_numpy() for t in repeated_spans._whole_anchors(iter(batches), 60)]
    assert np.array_equal(np.concatenate(got), anchor) and max(map(len, got)) < 80
    assert all(a[-1] < b[0] for a, b in zip(got, got[1:], strict=False))


def test_only_fragments_that_share_an_anchor_are_merged(monkeypatch):
    merged = []
    monkeypatch.setattr(repeated_spans, "first_sources",
                        lambda texts, *rest: merged.extend(texts) or first_sources(texts, *rest))
    a, b, c = (bytes([x]) * 5 + b"-" * 50 for x in b"abc")
    table = pa.table({"anchor": [1, 2, 2, 3], "key_a": [1, 2, 3, 4], "key_b": [1, 2, 3, 4], "first_doc": [7, 8, 5, 9],
                      "fragment": pa.array([a, b, c, a], pa.binary())})
    runs = [[tuple(x.values()) for x in r["runs"]] for batch in repeated_spans._merged(table) for r in batch.to_pylist()]
    assert merged == [b, c]
    assert runs == [[(0, 6, 7)], [(0, 5, 8), (5, 6, 5)], [(0, 6, 5)], [(0, 6, 9)]]


@pytest.mark.parametrize("job", [ngram_join.near_duplicates, repeated_spans.remove_repeats])
def test_finished_steps_leave_no_shuffle_files(spark, documents, job):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        names = [files.apply(i).getName() for i in range(files.size())]
        return {n.split("_")[1] for n in names if n.startswith("shuffle_")}

    before = shuffles()
    job(documents)
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert shuffles() <= before


@pytest.mark.parametrize(("module", "job"), [
    (language_id, language_id.with_known_language), (ngram_join, ngram_join.near_duplicates),
    (sentencepiece_codec, lambda d: sentencepiece_codec.encode(d, sentencepiece_codec.default_model()))])
def test_whole_texts_reach_workers_in_small_batches(spark, documents, monkeypatch, module, job):
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(setting)
    monkeypatch.setattr(module, "fresh_dir",
                        lambda *args: seen.append(int(spark.conf.get(setting))) or config.fresh_dir(*args))
    job(documents.withColumn("lang", F.lit("en")))
    assert seen and max(seen) <= config.TEXTS_PER_BATCH
    assert spark.conf.get(setting) == before


def test_language_is_learned(spark):
    rng = random.Random(2)
    rows = [(i, _sentence(rng, lang), lang) for i in range(200) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 120"))
    held_out = language_id.identify(docs.where("doc_id >= 120"), model).collect()
    assert {r.lang_pred for r in held_out} == set(WORDS)
    truth = [(r.doc_id, lang) for r in held_out for lang in [r.lang_pred]]
    assert sum(lang == "en" for _, lang in truth) == pytest.approx(80, abs=4)
    odd = spark.createDataFrame([(1, None), (2, "12 ..."), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()} == {("und", 0.0)}


def test_grades_are_learned(spark):
    rng = random.Random(3)
    signs = {0: " nasty", 1: " ###", 2: ""}  # made-up marks of bad and poor texts
    rows = [(i * 3 + g, _sentence(rng) + signs[g], g) for i in range(150) for g in signs]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_grade.fit(docs.where("doc_id < 300"))
    truth = {r[0]: r[2] for r in rows}
    got = quality_grade.grade(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([truth[r.doc_id] == r.grade for r in got]) > 0.9
    assert all(0 <= r.tail_probability <= 1 and 0 <= r.expected_grade <= 2 for r in got)


def test_hamming_neighbours(spark):
    rng = np.random.default_rng(4)
    codes = [int(x) for x in rng.integers(-2**63, 2**63, 60)] * 2 + [7] * 30
    frame = spark.createDataFrame(list(enumerate(codes)), "id long, code long")
    got = {}
    for r in hamming_search.nearest(frame, frame.where("id % 20 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    for q in range(0, len(codes), 20):
        distances = sorted(((codes[q] ^ c) & (2**64 - 1)).bit_count() * 1000 + i for i, c in enumerate(codes) if i != q)
        assert sorted(got[q]) == [divmod(x, 1000) for x in distances[:5]]


def test_replies_find_what_they_quote(spark):
    # Made-up mails: the second and third quote what they answer, the fourth quotes something unknown.
    rows = [("a", 1, "Lunch?"), ("a", 2, "> Lunch?\nYes, at noon"), ("a", 3, "Good\n> yes, at  noon\n> > Lunch?"),
            ("a", 4, "> never said\nhm"), ("b", 1, None), ("b", 2, "> Lunch?\nelsewhere")]
    mails = spark.createDataFrame(rows, "box string, no long, text string")
    got = {(r.box, r.no): (r.text, r.reply_to, r.thread, r.depth) for r in
           quoted_threads.link_replies(mails, ["box"], "no").collect()}
    assert got == {("a", 1): ("Lunch?", None, 1, 0), ("a", 2): ("Yes, at noon", 1, 1, 1), ("a", 3): ("Good", 2, 1, 2),
                   ("a", 4): ("hm", None, 4, 0), ("b", 1): ("", None, 1, 0), ("b", 2): ("elsewhere", None, 2, 0)}


def test_replies_that_quote_parts(spark):
    # Made-up mails.
    rows = [(1, "Hi,\n\nthe train leaves at nine. Bring the blue folder\nand two pens.\n\nThanks"),
            (2, "Hi,\n\nwho cooks on Friday?\n\nThanks"),
            (3, "> Hi,\n>\n> the train leaves at nine.\nToo early"),  # one sentence and a greeting
            (4, "> bring the blue\n> folder and two pens.\nI will\n> who cooks on Friday?\nMe"),  # passages of two mails
            (5, "> Too early\n> > the train leaves at nine."),  # no words of its own
            (6, "> \n> > Too early\n> > > the train leaves at nine.\nNo words?"),  # answers the one before
            (7, "> lost mail\n>> Me\nstill here"),  # only the second level is known
            (8, "> Hi,\n> nobody ever wrote this line here\nhm")]
    mails = spark.createDataFrame([("a", *r) for r in rows], "box string, no long, text string")
    got = {r.no: (r.reply_to, r.thread) for r in quoted_threads.link_replies(mails, ["box"], "no").collect()}
    assert got == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (2, 2), 5: (3, 1), 6: (5, 1), 7: (4, 2), 8: (None, 8)}


@pytest.mark.parametrize("numbers", [[], [5], [0] * 5000, [2**64 - 1, 1, 2**60, 2**60 - 1],
                                     [random.Random(6).getrandbits(k % 64) for k in range(9000)]])
def test_simple8b_round_trip(numbers):
    numbers = np.array(numbers, np.uint64)
    assert np.array_equal(simple8b.unpack(simple8b.pack(numbers)), numbers)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])  # the second one tells cases apart
def test_stored_tokens(spark, documents, texts, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    path = token_store.fresh_dir(spark, "test")
    token_store.write_tokens(documents, file, path, end_id=1)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.read_digests(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_pieces_are_remembered(monkeypatch):
    """Ids stay right while rare pieces are forgotten, and frequent ones are encoded once."""
    monkeypatch.setattr(word_encoding, "REMEMBERED", 60)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder, rng = word_encoding.PieceEncoder(tokenizer), random.Random(12)
    for k in range(40):
        pieces = ["the", "", "é", "und"] + [f"{rng.choice('abc')}{k}x{rng.randrange(9)}" for _ in range(rng.randrange(50))]
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        ids, offsets = encoder.encode(data, np.cumsum([0, *(len(p.encode()) for p in pieces)]))
        for i, piece in enumerate(pieces):
            assert ids[offsets[i]:offsets[i + 1]].tolist() == tokenizer.encode(piece, add_special_tokens=False).ids
    assert "the" in encoder.known.to_pylist()[:5] and len(encoder.known) <= 60


def test_sentencepiece_texts_decode(documents, texts):
    got = {r.doc_id: r for r in sentencepiece_codec.encode(documents, sentencepiece_codec.default_model()).collect()}
    assert set(got) == {i for i, _ in texts} and all(r.decodes for r in got.values())
    assert all(not got[i].input_ids for i, text in texts if not text)
