"""License wording against a plain backtracking matcher. All texts are made up."""

from __future__ import annotations

import random

import pytest

from pricewave.llm.license_scan import PHRASES, Template, TemplateAutomaton, default_templates, license_report, scan_licenses

WORDS = "a b c d".split()


def _wording(rng, depth=0):
    """A random template as markup and as nested parts."""
    markup, parts = [], []
    for _ in range(rng.randint(1, 4)):
        kind = rng.random()
        if kind < 0.6:
            word = rng.choice(WORDS)
            markup.append(word)
            parts.append(word)
        elif kind < 0.8:
            most = rng.randint(1, 3)
            markup.append("{%d}" % most)
            parts.append(most)
        elif depth < 2:
            inner, inner_parts = _wording(rng, depth + 1)
            markup.append(f"[{inner}]")
            parts.append(inner_parts)
    return " ".join(markup), parts


def _ends(parts, words, at):
    """Every place where a match that begins at ``at`` may end."""
    ends = {at}
    for part in parts:
        if isinstance(part, str):
            ends = {e + 1 for e in ends if e < len(words) and words[e] == part}
        elif isinstance(part, int):
            ends = {e + k for e in ends for k in range(part + 1) if e + k <= len(words)}
        else:
            ends |= {x for e in ends for x in _ends(part, words, e)}
    return ends


def test_automaton_matches_like_backtracking():
    rng = random.Random(3)
    for _ in range(400):
        drawn = [_wording(rng) for _ in range(3)]
        automaton = TemplateAutomaton([Template("x", "a b " + markup) for markup, _ in drawn])
        for _ in range(10):
            words = ["a", "b"] + [rng.choice([*WORDS, "other"]) for _ in range(rng.randint(0, 9))]
            plain = {i: _ends(["a", "b", *parts], words, 0) for i, (_, parts) in enumerate(drawn)}
            assert automaton.matches(w.encode() for w in words) == {i: max(ends) for i, ends in plain.items() if ends}


def test_report_of_phrases_and_templates(documents):
    notice = "This program is free; redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of it."
    mit = next(t.wording for t in default_templates() if t.label == "mit" and not t.phrase)
    mit = mit.replace("[", "").replace("]", "").replace("{12}", "Ann Example and friends")
    texts = {
        1: "Cc by-nc CC BY NC under the MIT license", 2: None, 3: "", 4: notice, 5: mit, 6: mit.replace("free of charge", "for a fee"),
        7: "x " * 200_000 + "Apache License, Version 2.0", 8: "under the mit licenses, apachelicense version 2", 9: "CC BY", 10: "über cc by nc",
    }
    found = {r.doc_id: tuple(r)[1:] for r in license_report(documents(*texts.items(), (1, texts[1]))).collect()}
    assert found[1] == (10, 3, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert found[2] == found[3] == (0, 0, None, None, "", "", 0.0)
    assert found[4][1:6] == (0, None, None, "", "gpl-3")
    assert found[5][1:6] == (0, None, None, "", "mit") and found[5][6] == 1.0
    assert found[6][1:6] == (0, None, None, "", "")
    assert found[7][:4] == (200_005, 1, 200_000, 200_000)
    assert found[8][1:6] == found[9][1:6] == (0, None, None, "", "")
    assert found[10][:6] == (4, 1, 1, 1, "cc-by-nc", "cc-by-nc")


def test_phrases_match_brute_force(documents):
    rng = random.Random(5)
    vocabulary = [*" ".join(PHRASES).split(), "MIT", "other"]
    rows = [(i, " ".join(rng.choice([*PHRASES, *vocabulary]) + rng.choice(["", ",", "\n-"]) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    found = {r.doc_id: r for r in license_report(documents(*rows)).collect()}
    for i, text in rows:
        words = text.lower().replace(",", " ").replace("-", " ").split()
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert (found[i].first_word, found[i].last_word) == (min(places)[0], max(places)[0]) if places else (None, None)


def test_faulty_templates_and_empty_tables(documents):
    for wording in ("one", "[a] b c", "a b [c", "{3} a b"):
        with pytest.raises(ValueError):
            TemplateAutomaton([Template("x", wording)])
    assert scan_licenses(documents((1, "x")).where("false")).count() == 0
