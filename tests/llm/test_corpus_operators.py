"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import arc_to_warc, bpe, decontaminate, jaccard_join, language, licenses, sharding, token_files
from ledgerfold.llm import toxicity, vector_links
from ledgerfold.llm.recent import Recent
from ledgerfold.llm.subwords import WordValues
from ledgerfold.llm.text import BLANK_SEPARATED, split_words

DOCS = "doc_id long, text string, score string, lang string"  # two columns clash with result names


def docs(spark, texts):
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


ENGLISH, GERMAN = "the and of with that from they have this will".split(), "der und die mit nicht auch eine wird sich".split()


@pytest.fixture(scope="module")
def languages():
    rng = random.Random(1)
    texts = [prose(rng, w, 30) for _ in range(60) for w in (ENGLISH, GERMAN)]
    return language.fit(texts, ["en", "de"] * 60)


def test_languages_of_plain_mixed_and_odd_texts(spark, languages):
    table = docs(spark, ["the and of", "und die mit nicht", None, "", "12 34 !?", "wird " * 20_000, "THE AND"])
    found = table.select("doc_id", language.language_of(spark, F.col("text"), languages).alias("f")).orderBy("doc_id")
    assert [r.f.lang for r in found.collect()] == ["en", "de", "und", "und", "und", "de", "en"]


def test_code_switched_words_get_their_own_language(languages):
    words = split_words("the and of with that from der und die mit nicht auch")
    found = language.marginals(languages.emissions(words), np.array([0, len(words)]), languages.transitions)
    assert [languages.languages[k] for k in found.argmax(1)] == ["en"] * 6 + ["de"] * 6


def test_no_labelled_text_gives_no_language(spark):
    model = language.fit_language_model(docs(spark, ["a b c"]))
    assert language.main_languages(pa.array(["a b"]), model, WordValues(model.emissions)) == (["und"], [0.0])


def test_misspelled_insult_in_a_long_text_scores_high():
    rng = random.Random(2)  # "blockhead" stands for real insults here
    clean = [prose(rng, ENGLISH, 80) for _ in range(120)]
    toxic = [prose(rng, ENGLISH, 40) + " you blockhead " + prose(rng, ENGLISH, 40) for _ in range(60)]
    model = toxicity.fit(clean + toxic, [0] * 120 + [1] * 60)
    texts = pa.array([prose(rng, ENGLISH, 900) + " blockheadd " + prose(rng, ENGLISH, 900), prose(rng, ENGLISH, 900),
                      None, ""])
    insult, plain, *empty = toxicity.text_scores(texts, model, WordValues(model.word_parts))
    assert insult > 0.3 > plain and empty == [0, 0]


def test_similarity_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [prose(rng, words, n) for n in (3, 8, 15, 40, 90, 400) for _ in range(4)]
    shared = prose(rng, words, 50)
    texts = base + [t.replace(" ", "  ").upper() for t in base] + [None, "", " ", "one two", "one two", "x" * 100_000]
    texts += [" ".join(t.split()[:-1] + ["edited"]) for t in base] + [shared + " " + prose(rng, words, 60) for _ in range(20)]
    assert_groups_equal_brute_force(spark, texts)


def test_groups_of_many_loosely_alike_texts_equal_brute_force(spark):
    """Copies whose edits put most pairs near the limit, so that many are linked only through third texts."""
    rng = random.Random(8)
    texts = []
    for length, copies in ((120, 150), (300, 60), (40, 60)):
        original = prose(rng, [f"w{i}" for i in range(2000)], length).split()
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.randint(1, max(2, length // 40))):
                copy[rng.randrange(length)] = rng.choice(["red", "green", f"new{rng.randrange(10**6)}"])
            texts.append(" ".join(copy))
    assert_groups_equal_brute_force(spark, texts)


def test_texts_that_only_share_a_passage_are_told_apart_without_splitting_them(spark, monkeypatch):
    """Forty texts of 66 shingles, 60 of them common to all: too few for a link, which a few bits of each set show."""
    monkeypatch.setattr(jaccard_join, "_split", None)
    shared = prose(random.Random(9), [f"w{i}" for i in range(2000)], 62)
    assert_groups_equal_brute_force(spark, [f"{shared} " + " ".join(f"own{i}-{k}" for k in range(6)) for i in range(40)])


def test_large_crowds_of_loosely_alike_texts_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SHORT", 16)
    test_groups_of_many_loosely_alike_texts_equal_brute_force(spark)


def assert_groups_equal_brute_force(spark, texts):
    sets = [set(zip(w, w[1:], w[2:])) or ({tuple(w)} if w else set()) for w in
            (split_words(t, BLANK_SEPARATED) for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = jaccard_join.similarity_groups(spark, docs(spark, texts), 90, 3).orderBy("id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_no_documents_give_no_groups(spark):
    assert jaccard_join.similarity_groups(spark, docs(spark, []).limit(0)).count() == 0


def test_benchmark_items_are_found_in_long_texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    items = [(i, prose(rng, words, n)) for i, n in enumerate((2, 7, 12, 30, 60))] + [(9, ""), (10, "zz")]
    around = [prose(rng, words, 3000) for _ in items]
    texts = pa.array([a + " " + t.upper() + ", " + a for a, (_, t) in zip(around, items)] + [None, "", around[0]])
    found = decontaminate.find_items(texts, decontaminate.partitions(items), 80)
    assert [[m["item_id"] for m in row] for row in found] == [[0], [1], [2], [3], [4], [], [10], [], [], []]


def test_every_benchmark_item_with_the_same_words_is_found():
    items = [(3, "One two three four five six."), (1, "one two three four five six"), (2, "one, two")]
    found = decontaminate.find_items(pa.array(["zero one two three four five six seven"]), decontaminate.partitions(items), 80)
    assert [(m["item_id"], m["n_found"]) for m in found[0]] == [(1, 2), (2, 1), (3, 2)]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


ODD_TEXTS = ["", " ", "Don't  STOP", "a\n\n b\t c  ", "ΑΣ éé", "<|endoftext|> x", "ab" * 3000, "1 2 ...!!"]


def test_word_encoding_equals_the_tokenizers_library(tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    theirs = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        ours = bpe.WordBpe(f.read())
    for text in ODD_TEXTS:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_tokenized_tables_equal_the_tokenizers_library(spark, tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(bpe, "_SLICE", 50)  # many slices
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    theirs, texts = Tokenizer.from_file(path), [*ODD_TEXTS, None]
    table = docs(spark, texts).withColumn("decoded", F.lit("old"))
    found, digests = (f(spark, table, path).orderBy("doc_id").collect() for f in (bpe.tokenized, bpe.token_digests))
    for text, row, digest in zip(texts, found, digests, strict=True):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        decoded = theirs.decode(ids, skip_special_tokens=False)
        assert (row.token_ids, row.decoded, row.score) == (ids, decoded, "x")
        assert (digest.n_tokens, digest.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert digest.decoded_sha256 == sha256(decoded.encode()).hexdigest() and digest.decoded == "old"


def test_elias_fano_round_trip():
    rng = np.random.default_rng(5)
    for numbers in ([], [0], [7], [0, 0, 0], np.sort(rng.integers(0, 10**9, 5000)), np.arange(3000)):
        code = token_files.EliasFano.of(np.array(numbers, np.uint64))
        assert code.all().tolist() == list(numbers)
        assert [code.select(i) for i in range(len(numbers))] == list(numbers)


def test_token_files_hold_every_document(spark, tokenizer_dir, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    files = token_files.write_token_files(spark, docs(spark, [*ODD_TEXTS, None]), path, scratch)
    found = token_files.read_documents(files).orderBy("id").collect()
    start = 0
    for row, text in zip(found, [*ODD_TEXTS, ""], strict=True):
        ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_chunks_are_remembered_and_forgotten(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        ours = token_files.ChunkEncoder(f.read(), remember=12)
    rng = random.Random(7)
    for text in [prose(rng, [*ENGLISH, *GERMAN], rng.randrange(30)) for _ in range(60)] + ODD_TEXTS:
        got = np.frombuffer(ours.encode(text), f"<u{ours.width}").tolist()
        assert got == ours.tokenizer.encode(text, add_special_tokens=False).ids
        # A text's own chunks stay while it is encoded, however many they are.
        assert len(ours.known) <= max(12, len(ours._CHUNK.findall(text)))


def columns_of_texts():
    rng = random.Random(9)
    texts = [*ODD_TEXTS, None, "", " \u0301a <|endoftext|>\n\n", *(prose(rng, [*ENGLISH, "x\n", "", "\t"], 20) for _ in range(50))]
    return texts, pa.array(["before", *texts])[1:]  # a slice, as record batches are cut


def test_columns_of_texts_become_the_same_chunks_as_single_texts(tokenizer_dir):
    texts, column = columns_of_texts()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        ours = token_files.ChunkEncoder(f.read(), remember=12)
    assert ours.encode_all(column) == [ours.encode(t or "") for t in texts]


def test_columns_of_texts_become_the_same_words_as_single_texts(tokenizer_dir):
    texts, column = columns_of_texts()
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        ours = bpe.WordBpe(f.read(), remember=12)
    ids, starts = ours.encode_all(column)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [ours.encode(t or "").tolist() for t in texts]


def test_word_encoder_remembers_a_bounded_number_of_words(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        ours = bpe.WordBpe(f.read())
    for start in range(0, 180_000, 20_000):  # made-up words, none twice
        ours.encode_all(pa.array([" ".join(f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop"))
                                           for i in range(start, start + 20_000))]))
    assert sum(len(m) + len(m.older) for m in (ours.known, ours.known_chunks)) <= 300_000


def test_a_lookup_does_not_walk_through_what_is_remembered():
    class Counted(Recent):
        def __iter__(self):
            raise AssertionError("went through all remembered keys")

    known = Counted(1000)
    known.update((str(i), i) for i in range(500))
    assert known.missing({"7", "new"}) == ["new"]


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(6)
    texts = ["copy " * 20] * 700 + [prose(rng, ENGLISH, rng.randrange(60)) for _ in range(1300)] + [None, ""]
    rows = sharding.size_balanced_shards(spark, docs(spark, texts), 4, 64).collect()
    shards = [[r for r in rows if r.shard == k] for k in range(4)]
    sizes = [sum(r["size"] for r in s) for s in shards]
    assert len(rows) == len(texts) and max(sizes) < 1.1 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)


def test_notices_with_edits_and_exact_places():
    known = licenses.notices()
    count, spans = licenses.find_notices("See the MIT-License, or the Apache Licence; gnu general public license", known)
    assert count == 12
    assert [(s["label"], s["first_word"], s["edits"]) for s in spans] == [("mit", 2, 0), ("apache", 6, 1), ("gpl", 8, 0)]
    assert licenses.find_notices(None, known) == (0, [])


def test_a_changed_letter_is_one_edit_in_any_alphabet():
    texts = ["the apache licemse", "the apache licénse", "the \u0430pache license", "ééé 語 apache license"]
    found = [licenses.find_notices(text, licenses.notices())[1] for text in texts]
    assert [[(s["label"], s["first_word"], s["last_word"], s["edits"]) for s in spans] for spans in found] == [
        [("apache", 1, 2, 1)], [("apache", 1, 2, 1)], [("apache", 1, 2, 1)], [("apache", 2, 3, 0)]]


def test_both_arc_versions_become_warc(spark, scratch):
    def archive(version, records):  # made-up captures
        fields = arc_to_warc.FIELDS[version]
        more = b" 200 - - 0 -" if version == 2 else b""
        about = f"{version} 0 test\n{' '.join(fields)}\n".encode()
        out = b"filedesc://t 0.0.0.0 20080101 text/plain" + more + b" %d\n" % len(about) + about
        for url, body in records:
            block = b"HTTP/1.1 200 OK\r\n\r\n" + body
            out += b"\n" + url + b" 192.0.2.1 20080102030405 text/html" + more + b" %d\n" % len(block) + block
        return out
    arcs = spark.createDataFrame([("a", archive(1, [(b"u1", b"same"), (b"u 2", b"")])),
                                  ("b", archive(2, [(b"u3", b"same"), (b"u4", b"\n\nWARC/1.1")]))], "path string, content binary")
    files = arc_to_warc.convert(spark, arcs, scratch, F.col("uri"))
    found = {r.uri: (r.record_type, r.payload_bytes, r.refers_to_uri) for r in arc_to_warc.warc_payloads(files).collect()}
    assert found == {"u1": ("response", 4, None), "u 2": ("response", 0, None), "u3": ("revisit", 4, "u1"),
                     "u4": ("response", 10, None)}
    assert arc_to_warc.split_http(b"HTTP/1.1 200 OK\r\nServer: cut o") == (b"HTTP/1.1 200 OK\r\nServer: cut o", b"")
    assert arc_to_warc.warc_date("2008") == "2008-01-01T00:00:00Z"
    with pytest.raises(ValueError):
        list(arc_to_warc.parse_arc(b"u1 192.0.2.1 20080102030405 text/html 99\nshort"))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16))
    vectors = [(centres[i % 20] + rng.normal(size=16) * 0.12).tolist() for i in range(120)] + [centres[0].tolist()] * 5
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    rows = [(i, v, i % 2 if i < 124 else None) for i, v in enumerate(vectors + odd)]
    unit = np.array(vectors[:124]) / np.linalg.norm(vectors[:124], axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(124)[:, None] % 2 == np.arange(124) % 2) & ~np.eye(124, dtype=bool)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_links.vector_links(spark, table, block=30).orderBy("id").collect()
    assert [r.n_links for r in found] == [*near.sum(1).tolist(), *[0] * (len(rows) - 124)]
