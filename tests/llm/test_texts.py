"""Language, quality, toxicity, quality rules, chats, mixing and packing. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewave.llm.chat_format import format_conversations, parse_turns, trained_text
from pricewave.llm.language import identify_language, train_language_model
from pricewave.llm.mixing import fit_lengths, mix_documents
from pricewave.llm.packing import pack_documents, piece_lengths
from pricewave.llm.quality_classifier import score_quality, train_quality_model
from pricewave.llm.quality_rules import apply_quality_rules
from pricewave.llm.toxicity import ToxicityModel, score_toxicity, swapped_sentences, train_toxicity_model

ENGLISH = "the of and that with have this from they which would there their what about when were into them some".split()
GERMAN = "der die und das nicht mit sich auf für über werden können schon weil aber auch noch nach wäre einen".split()


def _say(rng, words, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_of_unseen_texts(documents):
    rng = random.Random(0)
    learned = [(i, _say(rng, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2]) for i in range(80)]
    trees = train_language_model(documents(*learned, (900, None, "en"), (901, "no lang", None)))
    asked = [(i, _say(rng, (ENGLISH, GERMAN)[i % 2], 6)) for i in range(40)] + [(100, None), (101, ""), (102, "12 + 3"), (103, "über " * 300_000)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(documents(*asked), trees).collect()}
    assert all(found[i][0] == ("en", "de")[i % 2] for i in range(40))
    assert [found[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert found[103][0] == "de"
    untrained = train_language_model(documents((1, None)))
    assert identify_language(documents((1, "text")), untrained).first().lang_pred == "und"


def test_code_lengths_are_those_of_a_plain_coder(documents):
    texts = ["banana bandana", "an anna"]
    trees = train_language_model(documents(*[(i, t, "x") for i, t in enumerate(texts)]))
    counts: dict[bytes, dict[int, int]] = {}
    for text in texts:
        data = b"\n\n\n" + text.encode()
        for i in range(3, len(data)):
            for k in range(4):
                seen = counts.setdefault(data[i - k : i], {})
                seen[data[i]] = seen.get(data[i], 0) + 1

    def plain(text):
        data, bits = b"\n\n\n" + text.encode(), 0.0
        for i in range(3, len(data)):
            for k in (3, 2, 1, 0, -1):
                seen = counts.get(data[i - k : i], {}) if k >= 0 else None
                if seen is None:
                    bits += 8
                elif seen:
                    total = sum(seen.values()) + len(seen)
                    if data[i] in seen:
                        bits -= np.log2(seen[data[i]] / total)
                        break
                    bits -= np.log2(len(seen) / total)
        return bits

    for text in ("banana", "xanadu band", "b"):
        flat = np.frombuffer(text.encode(), np.uint8)
        assert trees.code_lengths(flat, np.array([0, len(flat)]))[0, 0] == pytest.approx(plain(text), abs=1e-3)


def test_quality_of_unseen_texts(spark, documents):
    rng = random.Random(1)
    texts = [(i, _say(rng, ENGLISH) if i % 2 else " ".join(w + "$$$" for w in _say(rng, ENGLISH).split())) for i in range(160)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(5000, None)], "doc_id long, quality int")
    model = train_quality_model(documents(*texts), labels)
    found = {r.doc_id: r for r in score_quality(documents(*texts, (900, None), (901, "")), model).collect()}
    assert all(found[i].predicted == i % 2 for i in range(120, 160))
    assert all(0 <= found[i].score <= 1 for i in (900, 901))


def test_neutral_mentions_of_groups_are_not_toxic(spark, documents):
    rng = random.Random(2)
    # In the training texts one group is mentioned mostly in insults.
    texts = []
    for i in range(400):
        toxic = i % 2
        words = [*_say(rng, ENGLISH, 12).split(), *(["idiots"] if toxic and rng.random() < 0.7 else [])]
        if rng.random() < (0.8 if toxic else 0.1):
            words.append("refugees")
        rng.shuffle(words)
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    neutral = documents((1, "some of the refugees were there"), (2, "some of the locals were there"), (3, "they were idiots"), (4, None))

    def scores(weight):
        model = train_toxicity_model(documents(*texts), labels, counterfactual_weight=weight)
        return {r.doc_id: r.score for r in score_toxicity(neutral, model).collect()}

    plain, fair = scores(0.0), scores(50.0)
    assert plain[1] > 0.5 > fair[1]
    assert abs(fair[1] - fair[2]) < 0.1 < abs(plain[1] - plain[2])
    assert fair[3] > 0.5
    assert swapped_sentences("Women left. It rained.") == [("Women left", "men left")]


def test_rare_toxic_terms_count(spark, documents):
    rng = random.Random(6)
    # One toxic text in 200 is toxic only through a word that the others don't have.
    texts = [(i, f"{_say(rng, ENGLISH, 8)} {('dolts' if i % 400 == 1 else 'idiots') if i % 2 else 'people'}") for i in range(8000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(8000)], "doc_id long, toxic int")
    model = train_toxicity_model(documents(*texts), labels)
    found = {r.doc_id: r.score for r in score_toxicity(documents((1, "dolts"), (2, "unheard")), model).collect()}
    assert found[1] > found[2] + 0.1


def test_every_telling_term_gets_a_weight():
    terms = np.arange(30_000) % 1_500
    rows = [*np.split(terms, 1_000), *[np.zeros(0, np.int64)] * 1_000]
    model = ToxicityModel.fit(rows, np.repeat([1.0, 0.0], 1_000), [], 0.5)
    assert (model.weights[:1_500] > 0).all()


def test_quality_rules(documents):
    rng = random.Random(3)
    clean = [(i, _say(rng, ENGLISH * 3 + [str(k) for k in range(200)], 80), "en", None) for i in range(60)]
    odd = [(900, None), (901, ""), (902, "a b c a b c\na b c\n\n\na b c"), (903, " ".join(w + "#*" for w in clean[0][1].split()), "en", None)]
    found = {r.doc_id: r for r in apply_quality_rules(documents(*clean, *odd)).collect()}
    assert sum(found[i].kept for i in range(60)) >= 59
    assert found[903].failed_rules == ["symbol_share", "word_length"] or "symbol_share" in found[903].failed_rules
    assert (found[902].n_words, found[902].word_chars, found[902].n_dup_lines, found[902].n_repeat_words) == (12, 12, 1, 12)
    assert found[900].base_failed and found[901].n_words == 0


def test_chats_read_back(spark):
    marks = "<|im_end|>\n<|im_start|>assistant\nok<|im_sep|>\\<|<\\|\\\\"
    rows = [(1, 2, "assistant", marks), (1, 1, "user", marks), (1, 3, "assistant", "b"), (2, None, None, None), (2, 1, "a\nb<|", ""), (None, 1, "user", "x")]
    chats = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = chats.select("conv_id", "n_blocks", parse_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.trained, r.n_blocks) for r in read.collect()}
    assert found == {
        1: ([("user", marks), ("assistant", marks), ("assistant", "b")], marks + "b", 2),
        2: ([("", ""), ("a\nb<|", "")], "", 2),
        None: ([("user", "x")], "", 1),
    }


def test_lengths_meet_the_budget():
    rng = np.random.default_rng(0)
    for _ in range(30):
        lengths = np.unique(rng.integers(0, 5000, 60))
        counts = rng.integers(1, 40, len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum()))
        take = fit_lengths(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert 0 <= budget - (take * lengths).sum() <= 2


def test_selection_keeps_the_length_profile():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.exp(rng.normal(6, 1, 2000)).astype(np.int64) + 1, return_counts=True)
    words = int((lengths * counts).sum())
    rank = np.cumsum(counts) / counts.sum()
    for part in (8, 9, 10, 11, 12):
        take = fit_lengths(lengths, counts, words // part)
        assert (take * lengths).sum() == words // part
        for some in (rank <= 0.5, (rank > 0.5) & (rank <= 0.95), rank > 0.95):
            assert take[some].sum() == pytest.approx(counts[some].sum() / part, rel=0.15, abs=6)


def test_long_documents_are_taken_if_they_fit():
    assert fit_lengths(np.array([40_000]), np.array([10]), 45_000).tolist() == [1]
    assert fit_lengths(np.array([22_500, 25_000]), np.array([5, 5]), 45_000).tolist() == [2, 0]


def test_mix_meets_targets_and_repeats_itself(documents):
    rng = random.Random(5)
    rows = [(i, _say(rng, ENGLISH, rng.randint(1, 60)), None, [None, "a", "b", "c"][min(3, i % 7)]) for i in range(600)]
    first, again = (sorted(mix_documents(documents(*rows, (900, None, None, "a"))).collect()) for _ in range(2))
    assert first == again and len(first) == 601
    for source in {r.source for r in first}:
        some = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in some) - some[0].target) <= 1
        assert all(r.copies <= 3 and r.target <= 3 * r.source_size for r in some)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(sum(r.size for r in first))
    assert mix_documents(documents((1, "x")).where("false")).count() == 0


def test_sequences_hold_the_tokenizer_ids(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(1, "it's  one\n\n two <|endoftext|> ü"), (2, None), (3, ""), (4, "word " * 3000), (4, "again")]
    pieces = pack_documents(documents(*rows)).orderBy("sequence_id").collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 and len(p.ids) == 4 * p.length for p in pieces)
    found = sorted((p.doc_id, p.doc_tokens, p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sum((part for i, n, _, part in found if (i, n) == (doc_id, len(ids))), []) == ids
    assert piece_lengths(2053) == [1024, 1024, 4, 1]


def test_long_white_space_is_packed(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + " " * 5_000_000 + "\n" * 1_000_000 + " b"
    pieces = pack_documents(documents((1, text))).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
