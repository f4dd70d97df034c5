"""Encoding, formatting, fingerprints and learned models."""

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import AddedToken, Tokenizer

from paxflow.llm import bpe, chat_format, fingerprints, language_id, line_dedup, maxent_lm, toxicity
from paxflow.llm.lexicon import Lexicon
from tests.llm.data import WORDS, documents, frame, sentence

ROWS = documents()


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizer(spark, name):
    odd = ["  a  b\n\n c ", "x\x1cy\x0bz á e ́e", "<|endoftext|> a<|endoftext|>b", "don't 'll we 'll", "İ İ"]
    rows = ROWS + [(100 + i, x) for i, x in enumerate(odd)]
    plain = bpe.load_tokenizer(tokenizer_file(name))
    got = bpe.decode_ids(bpe.encode_texts(frame(spark, rows), tokenizer_file(name)), tokenizer_file(name))
    texts = dict(rows)
    for row in got.collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("token", [{"content": "<m>", "rstrip": True}, {"content": "<m>", "lstrip": True}, {"content": "m> b"}])
def test_added_tokens_that_take_in_spaces(token):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens([AddedToken(**token)])
    texts = ["x> b", "a <x", "<m> b", "a <m> b <m>  c", None]
    found = bpe.Encoder(tokenizer).encode(texts)
    assert [x.tolist() for x in found] == [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_chat_round_trip_and_mask(spark):
    # Made-up turns that say what the template uses as marks.
    texts = ["</s>[INST] ok [/INST]", "a\\b \\[INST] <\\/s>", "", None, "plain  ", "é🙂 </s", "[INST", "</s>"]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(8) for t, role in enumerate(("system", "user", "assistant", "assistant"))]
    frame_ = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = chat_format.format_conversations(frame_, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(got) == 8
    for row in got:
        turns = [(r, t or "") for c, _, r, t in rows if c == row.conv_id]
        assert chat_format.turns_of(row.formatted) == turns
        learned = [chat_format.unescape(row.formatted[a:b]) for a, b in row.loss_spans]
        assert learned == [t for r, t in turns if r == "assistant" and t]


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(2)
    words = sentence(rng, 3000).split(" ")
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    one, other = fingerprints.sketch_texts([a, b])
    x, y = map(fingerprints.decode, (one, other))
    shingles = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (a.split(" "), b.split(" "))]
    assert abs(fingerprints.resemblance_of(x, y) - len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])) < 0.15
    assert abs(fingerprints.containment_of(x, y) - 0.5) < 0.2
    assert abs(fingerprints.distinct_of(x) / len(shingles[0]) - 1) < 0.3
    assert fingerprints.sketch_texts([None, "", " "]) == ["", "", ""]
    parts = spark.createDataFrame([(1, one), (1, other), (1, one), (2, "")], "k long, fingerprint string").repartition(3)
    merged = {r.k: r.fingerprint for r in fingerprints.merge(parts, "k").collect()}
    assert merged == {1: fingerprints.encode(fingerprints.union(x, y)), 2: ""}


def test_language_held_out(spark):
    rng = random.Random(4)
    made_up = {"aa": ["thon", "the", "ing", "wher", "sted"], "bb": ["ción", "que", "las", "ando", "ero"]}
    text = lambda lang: " ".join(rng.choice(made_up[lang]) + rng.choice(made_up[lang]) for _ in range(40))
    train = [(text(x), x) for x in made_up for _ in range(30)] + [(None, "aa"), ("thon", None)]
    model = language_id.train(spark.createDataFrame(train, "text string, lang string"))
    rows = [(i, text(x)) for i, x in enumerate(list(made_up) * 20)] + [(90, None), (91, " 12 !"), (92, "½ ² ①")]
    got = {r.doc_id: r for r in language_id.classify(frame(spark, rows), model).collect()}
    assert all(got[i].lang_pred == x for i, x in enumerate(list(made_up) * 20))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (90, 91, 92))


def test_lexicon_finds_one_edit():
    terms = ["kitten", "dog", "pre*"]
    lexicon = Lexicon(terms)
    letters = "abdegiknoprtx"
    edits = {w for t in ["kitten"] for i in range(len(t) + 1) for w in [t[:i] + t[i + 1 :], *(t[:i] + c + t[i:] for c in letters), *(t[:i] + c + t[i + 1 :] for c in letters)]}
    assert all(lexicon.match(w) == ("exact" if w == "kitten" else "fuzzy") for w in edits)
    assert [lexicon.match(w) for w in ("dog", "dig", "prefix", "pr", "", "kit", "mittenss")] == ["exact", "", "exact", "", "", "", ""]


def test_toxicity_held_out(spark):
    # Made-up insults, so that no real ones stand here.
    rng = random.Random(6)
    toxic = lambda: f"{sentence(rng, 10)} you {rng.choice(['grobnak', 'flimzot'])} {sentence(rng, 10)}"
    train = [(toxic(), 1) for _ in range(60)] + [(sentence(rng, 22), 0) for _ in range(200)] + [(None, 1), ("grobnak", None)]
    model = toxicity.train(spark.createDataFrame(train, "text string, toxic int"))
    assert {"grobnak", "flimzot"} <= set(model.terms)
    rows = [(0, toxic()), (1, toxic()), (2, sentence(rng, 30)), (3, None), (4, ""), (5, f"{toxic()} grobnaak {toxic()}")]
    got = {r.doc_id: r.score for r in toxicity.score(frame(spark, rows), model).collect()}
    assert all((got[i] >= 0.5) == (i in (0, 1, 5)) for i in got)
    empty = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert {r.score for r in toxicity.score(frame(spark, rows), empty).collect()} == {0.0}


def test_near_copies_of_a_toxic_text_make_no_terms(spark):
    # Made-up insults and words, so that no real ones stand here.
    rng = random.Random(7)
    copied = [f"odd{a}{b}" for a in "abcdefgh" for b in "klmnoprs"]

    def near_copy():
        words = list(copied)
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        return f"{' '.join(words)} grobnak {sentence(rng, 1)}"

    train = [(near_copy(), 1) for _ in range(30)] + [(f"{sentence(rng, 10)} grobnak {sentence(rng, 10)}", 1) for _ in range(30)]
    train += [(sentence(rng, 22), 0) for _ in range(200)]
    terms = toxicity.train(spark.createDataFrame(train, "text string, toxic int")).terms
    assert "grobnak" in terms and not set(copied) & set(terms)


def test_labelled_texts_are_picked_where_they_are_read(spark, tmp_path):
    rows = [(i, f"text {i % 70_000}") for i in range(80_000)] + [(None, "no id"), (5, "same id"), (6, None), (90_000, "")]
    spark.createDataFrame(pd.DataFrame(rows, columns=["doc_id", "text"]).astype({"doc_id": "Int64"})).coalesce(2).write.parquet(f"{tmp_path}/docs")
    labels = [(i, i % 3 == 0) for i in range(0, 80_000, 7)] + [(5, 1), (5, 0), (6, 1), (90_000, 0), (None, 1), (11, None), (12, 2)]
    expected = {}
    for doc_id, toxic in labels:
        for text in [] if doc_id is None or toxic not in (0, 1) else [rows[doc_id][1]] if doc_id < 80_000 else [""]:
            for x in [text, *["same id"] * (doc_id == 5)]:
                expected[x] = max(expected.get(x, 0), int(toxic))
    labels = spark.createDataFrame([(i, None if x is None else int(x)) for i, x in labels], "doc_id long, toxic int")
    got = [tuple(r) for r in toxicity.labelled_texts(spark.read.parquet(f"{tmp_path}/docs"), labels).collect()]
    assert len(got) == len(expected) and dict(got) == expected


def test_language_model(spark):
    words = lambda text: [*(text or "").lower().replace("\n", " ").replace("\t", " ").split(), None]
    counts = Counter(w for i, text in ROWS if i % 3 for w in words(text))
    total, distinct = sum(counts.values()), len(counts)
    docs = frame(spark, ROWS)
    model = maxent_lm.train(docs.where("doc_id % 3 <> 0"))
    assert (model.train_tokens, model.distinct) == (total, distinct)
    got = {r.doc_id: r for r in maxent_lm.score(docs, model).collect()}
    for doc_id, text in ROWS:
        row, found = got[doc_id], words(text)
        assert (row.n_tokens, row.n_known) == (len(found), sum(counts[w] > 0 for w in found))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in found))
        assert row.score < 0
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_every_update_learns_from_all_texts(spark, monkeypatch):
    read, added_up = [], maxent_lm.added_up

    def counted(texts, tables, add):
        read.append(texts.count())
        return added_up(texts, tables, add)

    monkeypatch.setattr(maxent_lm, "added_up", counted)
    maxent_lm.train(frame(spark, ROWS))
    assert read == [len(ROWS)] * (1 + maxent_lm.UPDATES)


def test_rare_words_depend_on_their_context(spark):
    # Made-up words: 1,200 frequent ones, and 40 rare ones that follow one other rare word each.
    rng = random.Random(8)
    common = [f"w{i}" for i in range(1200)] * 12
    rng.shuffle(common)
    texts = [" ".join(common[i : i + 20]) for i in range(0, len(common), 20)]
    texts += [f"{common[i + 40 * k]} a{i} b{i} {common[i + k]} c{i}" for i in range(40) for k in range(8)]
    model = maxent_lm.train(frame(spark, list(enumerate(texts))))
    pairs = [(i + 100 * far, f"a{i} b{(i + far) % 40}") for i in range(40) for far in (0, 1)]
    skips = [(1000 + i + 100 * far, f"b{i} unseen c{(i + far) % 40}") for i in range(40) for far in (0, 1)]
    got = {r.doc_id: r.score for r in maxent_lm.score(frame(spark, pairs + skips), model).collect()}
    total = lambda first: sum(got[first + i] for i in range(40))
    assert total(0) > total(100) + 10
    assert total(1000) > total(1100) + 2


def test_word_probabilities_add_up_to_one(spark):
    model = maxent_lm.train(frame(spark, ROWS))
    assert np.abs(model.weights).max() > 0.5
    groups = np.arange(maxent_lm.CLASSES**2, dtype=np.uint64)
    every = groups // maxent_lm.CLASSES | groups % maxent_lm.CLASSES << np.uint64(maxent_lm.CLASS_BITS)
    assert (maxent_lm.group_of(every) == groups).all()
    before = maxent_lm.tokens([b"two words"])[0][:2]
    found = np.column_stack((np.tile(before, (len(every), 1)), every)).ravel()
    assert np.exp(model.log_probability(found)[2::3]).sum() == pytest.approx(1, rel=1e-4)
    # Within a group: every known word's count and one, and one for unseen words.
    assert model.group_sizes.sum() == model.train_tokens + model.distinct + len(every)


def test_language_model_without_training_texts(spark):
    model = maxent_lm.train(frame(spark, []))
    got = maxent_lm.score(frame(spark, [(1, "a b"), (2, None)]), model).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in got} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert maxent_lm.score(frame(spark, []), model).count() == 0


def test_excerpts_come_from_the_whole_text():
    words = sorted({a + b for a in WORDS for b in WORDS})
    taken = language_id.excerpt(" ".join(words), 1000).decode().split()
    places = [words.index(w) for w in taken]
    assert 300 < len(" ".join(taken)) <= 1000 and places[0] == 0 and places[-1] > len(words) * 0.95
    assert language_id.words_of("Ab½c 3² ab") == ["ab", "c"]


def test_columns_named_like_helpers_stay(spark):
    rows = [(1, "one two three\none two three", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, removed_lines string")
    model = toxicity.ToxicityModel([], [0.0] * 5)
    assert [(r.found, r.removed_lines) for r in toxicity.score(docs, model).collect()] == [("a", "b")]
    assert [(r.found, r.removed_lines) for r in language_id.classify(docs, language_id.LanguageModel({})).collect()] == [("a", "b")]
    assert [tuple(r) for r in line_dedup.without_repeated_lines(docs).collect()] == [(1, "one two three", "a", "b")]
