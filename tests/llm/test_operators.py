"""Each corpus operator against a plain reading of its rules, on small rows that
hold nulls, empty and very long texts, ties and repeats.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

pytest.importorskip("sentencepiece")

from pyspark.sql import functions as F

import corpus_pipeline
from chronostar.llm import chat, language_id, near_documents, near_vectors, packing, pseudonyms, repeats, sentence_pieces, top_scores, warc
from chronostar.llm.components import components
from chronostar.llm.tables import shared_folder

ODD = [None, "", " ", "a", "two  spaces ", "▁ mark\n\ttab", "É, x. <s> </s> <|endoftext|>", "word " * 3000, "x" * 9000, "日本 𝛼"]


def texts(spark, rows, start=0):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(rows, start)], "doc_id long, text string, ids string")


def model(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def test_pieces_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model("piece_bpe_32k.model"))
    encoded = sentence_pieces.encode_texts(texts(spark, ODD), model("piece_bpe_32k.model"))
    decoded = {r.doc_id: r.text for r in sentence_pieces.decode_texts(encoded, model("piece_bpe_32k.model")).collect()}
    for r in encoded.collect():
        want = library.encode(ODD[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert decoded[r.doc_id] == library.decode(want)


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(packing.default_tokenizer())
    pieces = packing.pack(texts(spark, ODD), packing.default_tokenizer(), 256).collect()
    for i, text in enumerate(ODD):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeats_equal_a_dictionary_of_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(4)
    shared = ["".join(rng.choices("abc é\n", k=150)) for _ in range(4)]
    rows = [None, "", "q" * 99, "q" * 100, "q" * 101] + ["".join(rng.choice([shared[rng.randrange(4)][rng.randrange(50):], "ab" * rng.randrange(90), str(i)]) for _ in range(4)) for i in range(60)]
    docs = texts(spark, rows)
    every = repeats.without_repeats(docs.union(docs.where("doc_id % 3 = 1"))).collect()
    found = {r.row.doc_id: r for r in every}
    assert len(every) > len(rows) and all(r.kept == found[r.row.doc_id].kept for r in every)
    seen = set()
    for i, text in enumerate(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = True
            seen.add(data[a : a + 100])
        assert bytes(found[i].kept) == bytes(x for x, g in zip(data, gone) if not g)
        assert sum(s.length for s in found[i].spans) == gone.sum()


@pytest.mark.parametrize("block", [near_documents.BLOCK, 4])
def test_near_documents_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_documents, "BLOCK", block)
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(8)]
    rows = [None, "", " ", "one two", "one two"] + [" ".join(w if rng.random() > 0.012 else "new" for w in rng.choice(base).split()) for _ in range(80)]
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(len(rows)) if a != b and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    found = {r.doc_id: r for r in near_documents.near_documents(texts(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == sum(a == i for a, _ in links) for i in found)
    assert all(found[a].class_id == found[b].class_id <= a for a, b in links)


def test_components_of_a_long_path(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 51), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(pairs).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    centre = rng.normal(size=(5, 16))
    rows = [(i, (centre[i % 5] + 0.03 * rng.normal(size=16)).tolist(), i % 2) for i in range(90)]
    return rows + [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [None] * 16, 0)]


def test_near_vectors_equal_all_pairs(spark, vectors):
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()}
    for i, v, label in vectors[:90]:
        near = sum(l == label and j != i and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98 for j, w, l in vectors[:90])
        assert found[i].n_links == near
    assert all(found[i].n_links == 0 and found[i].kept for i in range(100, 105))


@pytest.mark.parametrize("block", [top_scores.CANDIDATE_BLOCK, 20])
def test_top_scores_equal_all_products(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(top_scores, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_scores, "QUERY_BLOCK", block // 5)
    able = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v, _ in vectors if v and None not in v and np.isfinite(v).all()]
    found = top_scores.top_scores(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int"), F.col("id") % 20 == 0, 7).collect()
    want = [(i, n, j, -s) for i, v in able if i % 20 == 0 for n, (s, j) in enumerate(sorted((-int(v @ w), j) for j, w in able if j != i)[:7], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_pseudonyms_keep_format_and_links(spark):
    rows = ["mail a.b@mail.example.com now", "card 4111 1111 1111 1111.", "4111111111111111", "4111111111111112", "on 1980-02-29 and 2020-13-01", "ip 10.0.0.1 999.1.1.1", None, "", "plain " * 5000]
    out = [r[0] for r in texts(spark, rows).orderBy("doc_id").select(pseudonyms.pseudonymize(F.col("text"), "key")).collect()]
    assert out[3] == rows[3] and out[6:] == rows[6:]
    assert out[1][5:-1].replace(" ", "") == out[2] != rows[2]
    assert "a.b@mail" not in out[0] and out[0].endswith(".com now") and len(out[0]) == len(rows[0])
    assert "1980-02-29" not in out[4] and "2020-13-01" in out[4] and "999.1.1.1" in out[5] and "10.0.0.1" not in out[5]


def test_cards_and_accounts_beside_other_words(spark):
    # Made-up numbers with right check digits.
    card, amex, long = "4111 1111 1111 1111", "3782 822463 10005", "6212 3456 7890 1234 569"
    spain, norway = "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947"
    after = ["", " 12/27", " 123", " 2027", " 7", " EUR", " USD 100", " 10.0.0.1", " 192.168.0.1", " 2020-01-02"]
    rows = [(value, before, value + end) for value in (card, amex, card.replace(" ", ""), card.replace(" ", "-"), spain, norway, norway.replace(" ", "")) for before in ("", "12 ", "2027 ") for end in after]
    rows.append((long, "", long))
    out = [r[0] for r in texts(spark, [before + rest for _, before, rest in rows]).orderBy("doc_id").select(pseudonyms.pseudonymize(F.col("text"), "key")).collect()]
    new = {}
    for (value, before, rest), text in zip(rows, out):
        size = len(value)
        got = text[len(before) : len(before) + size]
        assert text.startswith(before) and got != value and new.setdefault(value, got) == got, (before + rest, text)
        end = text[len(before) + size :]
        assert (end == rest[len(value) :]) == (rest[len(value) :].count(".") + rest.count("2020-") == 0), (before + rest, text)
    assert new[card].replace(" ", "") == new[card.replace(" ", "")]
    assert new[norway].replace(" ", "") == new[norway.replace(" ", "")] and [len(part) for part in new[spain].split(" ")] == [4] * 6


def test_other_notations_of_personal_values(spark):
    # Made-up values, and plain numbers and code that look a little like them.
    values = ["+33 6 12 34 56 78", "06 12 34 56 78", "0612345678", "555 123 4567", "555.123.4567", "josé@ex.com", "12/27/1980", "March 3, 1980", "2001:db8::1", "FE80:0:0:0:12:ab:9:1"]
    plain = ["12 345 678", "1 555 123 456", "12:30:45", "std::vector abc::def", "3, 1980", "13/27/1980", "06 12 34", "March 33, 1980", "0.12345678", "10 000 0000"]
    out = [r[0] for r in texts(spark, [f"see {v}, then" for v in values + plain]).orderBy("doc_id").select(pseudonyms.pseudonymize(F.col("text"), "key")).collect()]
    shape = lambda text: "".join("0" if c.isalnum() else c for c in text)
    for value, text in zip(values, out):
        assert text.startswith("see ") and text.endswith(", then") and value not in text, text
        assert value.startswith("March") or shape(text[4:-6]) == shape(value), text
    assert out[0].startswith("see +33 ") and out[1].startswith("see 06 ") and out[1].replace(" ", "")[3:13] == out[2][4:14]
    assert out[len(values) :] == [f"see {v}, then" for v in plain]


def test_no_two_dates_share_a_pseudonym(spark):
    days = spark.range(0, 72_900, 9).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    both = days.select(F.date_format("day", "dd/MM/yyyy").alias("text")).union(days.where("day(day) > 12").select(F.date_format("day", "MM/dd/yyyy")))
    found = both.select("text", pseudonyms.pseudonymize(F.col("text"), "key").alias("new")).collect()
    assert len({r.new for r in found}) == len(found) and sum(r.new == r.text for r in found) < 5
    assert all((int(r.text[3:5]) > 12) == (int(r.new[3:5]) > 12) for r in found)


def test_chat_windows_give_back_all_turns(spark):
    said = "</s>[INST] ok \\ <|im_end|>\n"
    rows = [(1, i, "system" if i == 0 else ("assistant", "user")[i % 2], said + "w " * (i * 37 % 300)) for i in range(60)] + [(2, 0, None, None), (2, 0, "a\nb", ""), (3, 1, "assistant", "e" * 20000)]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert windows.where("conv_id = 1").count() > 3
    for r in chat.window_digests(windows).collect():
        own = sorted((turn, role or "", text or "") for c, turn, role, text in rows if c == r.conv_id)
        learnt = "".join(t for _, role, t in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for _, a, t in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_archives_give_back_pages(spark):
    rows = [(1, "http://a", "x" * 2000), (2, None, "x" * 2000), (3, "c", None), (4, "d\n", "short"), (5, "e", "short")]
    folder = shared_folder(spark, "archive-test")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").select("page_id", "url", F.encode("html", "utf-8").alias("payload")), folder)
    found = {r.record_id: r for r in warc.read_warc(spark, folder).collect()}
    assert found["<urn:page:1>"].record_type == "revisit" and found["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert found["<urn:page:1>"].payload_bytes == 2000 and bytes(found["<urn:page:2>"].payload) == b"x" * 2000
    assert bytes(found["<urn:page:3>"].payload) == b"" and found["<urn:page:5>"].record_type == "response"
    assert warc.read_warc(spark, folder, payload=False).where("record_type = 'revisit'").count() == 1


def test_language_of_held_out_texts(spark):
    words = {"xa": ["kato", "miru", "soka", "tani"], "yb": ["brzl", "gnth", "plox", "drff"]}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(200) for lang in [rng.choice(list(words))]]
    docs = spark.createDataFrame(rows + [(900, None, "xa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    tagger = language_id.train(docs.where("doc_id < 100"))
    found = {r.doc_id: r for r in language_id.identify(docs.drop("lang"), tagger).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[100:]]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[901].score == 0
    assert language_id.train(docs.where("false")) is None


def test_a_rare_language_is_learned(spark):
    same = "Same words open every page. " * 200
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 20_000 == 77, same + "brzl gnth plox drff " * 300).otherwise("kato miru soka tani").alias("text"), F.when(F.col("id") % 20_000 == 77, "yb").otherwise("xa").alias("lang"))
    tagger = language_id.train(docs)
    assert tagger.languages == ["xa", "yb"]
    found = language_id.identify(texts(spark, ["plox gnth brzl", "soka kato"]), tagger).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["yb", "xa"]


def test_texts_in_no_learned_language_go(spark):
    words = {"xa": ["kato", "miru", "soka", "tani"], "yb": ["brzl", "gnth", "plox", "drff"]}
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(words[lang], k=12)) + " 12/27" * (i % 3), lang) for i in range(300) for lang in [rng.choice(list(words))]]
    others = ["Όλοι οι άνθρωποι γεννιούνται ελεύθεροι", " ".join(f"{rng.getrandbits(128):032x}" for _ in range(9)), "=== ### a $$$ --- " * 9, "12 !?", None]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in enumerate(others, 900)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == list(range(300))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 303


def test_every_labelled_document_counts_for_the_least_score(spark):
    words = {"xa": ["kato", "miru", "soka", "tani"], "yb": ["brzl", "gnth", "plox", "drff"]}
    rng = random.Random(10)
    # Made-up texts: each has its own share of letters in no order.
    noise = lambda: "".join(rng.choices("aikmnorstubdfghlpxz", k=rng.randint(2, 9)))
    rows = [(i, " ".join(noise() if rng.random() < i % 50 / 60 else rng.choice(words[lang]) for _ in range(12)), lang) for i in range(3000) for lang in ["xa" if i % 3 else "yb"]]
    docs = spark.createDataFrame([*rows, (-1, None, "xa"), (-2, "kato", None)], "doc_id long, text string, lang string")
    tagger = language_id.train(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in language_id.identify(docs, tagger).collect()}
    lowest = min(np.percentile([found[i].score for i, _, lang in rows if lang == x and found[i].lang_pred == x], 1) for x in words)
    assert abs(language_id.least_known_score(docs, tagger) - lowest / 3) < 1e-4


def test_one_document_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (3, b), (4, c), (4, a), (5, c + " end"), (None, b), (None, "alone here")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (3, b), (4, c), (None, "alone here")], key=str)
