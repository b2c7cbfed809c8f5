"""What the stages of the corpus pipeline leave as it is.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

pytest.importorskip("tokenizers")

from pyspark.sql import functions as F

import corpus_pipeline
from chronostar.llm import packing, pseudonyms, repeats


def test_columns_with_names_of_our_own_stay(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "a"), (2, text + " end", "b"), (3, "other words", "c")], "doc_id long, text string, document string")
    assert sorted(map(tuple, corpus_pipeline.one_of_each_group(spark, docs, "").collect())) == [(1, text, "a"), (3, "other words", "c")]


def test_cuts_leave_whole_characters_and_replacement_signs(spark):
    shared = "".join(random.Random(1).choices("abcdefgh", k=120))
    rows = [(1, "é" + shared + "日本"), (2, "kept � sign é" + shared + "日本 � more"), (3, "x日" + shared + "日x")]
    found = dict(map(tuple, corpus_pipeline.no_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()))
    assert found == {1: rows[0][1], 2: "kept � sign  � more", 3: "x日x"}
    assert repeats.widened("a日b本c".encode(), [[2, 3], [5, 7]]) == [[1, 4], [5, 8]]
    assert repeats.widened("日本".encode(), [[1, 2], [4, 5]]) == [[0, 6]]


def test_words_have_the_tokenizer_s_own_ids():
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = "aAiIİıéÉßſKΣσςǅ,.!?'-_0９日า́<|>"
    rng = random.Random(2)
    words = ["İ,", "BİLGİ.", "İ.,", "Σ.", *{"".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(4000)}]
    plain = Tokenizer(models.WordLevel({"?": 0, "Ab": 1, "ab": 2, ",": 3}, unk_token="?"))
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    for tokenizer in (Tokenizer.from_str(packing.default_tokenizer()), plain):
        found = packing.WordTokens(tokenizer.to_str(), "<u4").blobs(packing.pa.array(words, packing.pa.large_string())).to_pylist()
        for word, ids in zip(words, found):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_the_session_s_key_decides_the_pseudonyms(spark):
    own = spark.conf.get(pseudonyms.KEY_SETTING, None)
    spark.conf.unset(pseudonyms.KEY_SETTING)
    try:
        drawn = pseudonyms.session_key(spark)
        assert len(drawn) == 64 and pseudonyms.session_key(spark) == drawn
        spark.conf.set(pseudonyms.KEY_SETTING, "a secret made up for the test")
        assert pseudonyms.session_key(spark) == "a secret made up for the test"
        spark.conf.set(pseudonyms.KEY_SETTING, "")
        assert pseudonyms.session_key(spark) not in ("", drawn)
    finally:
        spark.conf.set(pseudonyms.KEY_SETTING, own or "")
