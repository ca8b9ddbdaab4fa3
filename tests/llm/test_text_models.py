"""Language, quality and toxicity: accuracy on rows kept from learning."""

import random

import numpy as np
import pytest

from rxflow.llm import language, quality, toxicity


def sentence(rng, stems, n=40):
    return " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(n))


def test_language_of_held_out_rows(spark):
    rng = random.Random(1)
    stems = {"en": ["the", "ing", "wh", "ou"], "de": ["sch", "ung", "ein", "ü"], "fr": ["eau", "tion", "é", "qu"]}
    rows = [(i, sentence(rng, stems[lang]), lang) for i, lang in enumerate(list(stems) * 40)]
    train = spark.createDataFrame(rows[:60], "id long, text string, lang string")
    test = spark.createDataFrame(rows[60:], "id long, text string, lang string")
    found = language.predict(test, "text", language.train(train, "text", "lang", "id")).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def test_languages_of_odd_rows(odd, empty):
    model = language.train(odd, "text", "lang", "doc_id")
    found = language.predict(odd, "text", model)
    rows = [(r.text, r.lang_pred, r.score) for r in found.collect()]
    assert len(rows) == 9
    assert all((p == "und") == (not t or not any(c.isalpha() for c in t)) for t, p, _ in rows)
    assert language.predict(empty, "text", model).count() == 0
    unlearned = language.predict(odd, "text", language.train(empty, "text", "lang", "doc_id"))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


@pytest.mark.parametrize("classes", [2, 4, 7, 12, 30])
def test_codewords_differ(classes):
    code = language.codewords(classes)
    apart = (code.shape[1] - code @ code.T) / 2
    assert apart[~np.eye(classes, dtype=bool)].min() >= 1


def test_long_texts_are_read_in_slices(monkeypatch):
    text = "abc def " * 5000
    whole = next(language.trigram_features([text]))[0]
    monkeypatch.setattr(language, "BLOCK_BYTES", 1000)
    # Unit vectors: only the trigrams at the 40 cuts differ.
    assert next(language.trigram_features([text]))[0] @ whole > 0.99


def test_quality_of_held_out_rows(spark):
    rng = random.Random(2)
    good = [sentence(rng, ["the", "ing", "wh", "ou", "ed"]) for _ in range(150)]
    bad = [" ".join([sentence(rng, ["TH", "ER"], 3) + "!!"] * 9) for _ in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    rng.shuffle(rows)
    train, test = (spark.createDataFrame(r, "id long, text string, quality int") for r in (rows[:200], rows[200:]))
    found = quality.predict(test, "text", quality.train(train, "text", "quality", "id")).collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95


def test_an_interaction_is_learned():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9


@pytest.mark.parametrize("module,label", [(quality, "quality"), (toxicity, "toxic")])
def test_scores_of_odd_rows(spark, odd, empty, module, label):
    labelled = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(["a b", None, "", "c"])], f"doc_id long, text string, {label} int")
    for train in (labelled, labelled.where("doc_id < 0")):
        model = module.train(train, "text", label, "doc_id")
        rows = module.predict(odd, "text", model).collect()
        assert len(rows) == 9 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
        assert module.predict(empty, "text", model).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_what_edit_distance_accepts():
    terms = ["abcde", "abdde", "bcd", "ccccc", "edcbae"]
    automaton = toxicity.build_automaton(terms)
    rng = random.Random(3)
    tried = ["".join(rng.choice("abcdex") for _ in range(rng.randrange(2, 8))) for _ in range(3000)] + terms
    text = " ".join(tried)
    found = {text[s:e]: d for s, e, _, d in zip(*automaton.matches(text))}
    for word in tried:
        distances = [d for t in terms if (d := edit_distance(word, t)) <= (len(t) >= 5)]
        assert found.get(word) == min(distances, default=None), word


def test_quotation_and_abuse_are_told_apart():
    # Made-up sentences for this test.
    terms = ["moron"]
    model = toxicity.ToxicityModel(terms, np.array([4.0]), toxicity.build_automaton(terms))
    abuse, quotation, misspelled = model.features(["you are a moron", 'he wrote "moron" on the wall', "you morron"])
    assert abuse[0] > 0 and abuse[1] == 0
    assert quotation[1] > 0 and quotation[0] == 0
    assert misspelled[2] > 0


def test_terms_may_have_hundreds_of_letters(spark):
    # Made-up terms over 400 letters of one alphabet.
    terms = ["".join(chr(0x4E00 + 5 * i + k) for k in range(5)) for i in range(80)]
    automaton = toxicity.build_automaton(terms)
    for i in (0, 79):
        start, end, term, edits = automaton.matches(f"x {terms[i]} {terms[i][:2]}{terms[i][3:]} y")
        assert (term.tolist(), edits.tolist()) == ([i, i], [0, 1])
