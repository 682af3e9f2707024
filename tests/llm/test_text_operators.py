"""The text operators against brute-force answers, round trips and held-out accuracy.

Texts, credentials and web pages here are made up for the tests.
"""

import random

import numpy as np
import pytest

from cartwheel.llm import (
    decontamination,
    html_text,
    language_id,
    license_scan,
    quality_rules,
    repeat_removal,
    secret_scan,
    sentencepiece_codec,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string"
ODD = [(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a"), (2, " \n\t ", None, "a"), (3, "one", "en", None)]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a") for i, t in rows], DOCS)


@pytest.mark.parametrize("frequent", [repeat_removal.FREQUENT, 2])
def test_repeats_match_brute_force(spark, frequent):
    rng = random.Random(3)
    base = words(rng, 120)
    texts = [base, words(rng, 30) + base[50:400] + words(rng, 20), base, "ab " * 90, "x" * 99, None, base[:99], base[:100], "é" * 120]
    long = words(rng, 14_000)  # handled in blocks of 65,536 places
    texts += [long, long[65_000:66_200] + base[:60]]
    got = {r.doc_id: r for r in repeat_removal.without_repeats(docs(spark, enumerate(texts)), frequent).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_bytes) == (kept, int(gone.sum()), len(data))


def test_repeated_rows_keep_one_copy(spark):
    text = words(random.Random(4), 60)
    out = repeat_removal.without_repeats(docs(spark, [(5, text), (5, text)])).collect()
    assert sorted(r.n_removed for r in out) == [0, len(text)]


def test_quality_measures_and_odd_rows(spark):
    text = "a b c d e f g h i\na b c d e f g h i\nx # é"
    found = dict(zip([f.name for f in quality_rules.MEASURES], quality_rules.measure_text(text.encode()), strict=True))
    assert found["n_words"] == 21 and found["word_chars"] == 21 and found["n_symbols"] == 1
    assert found["n_dup_lines"] == 1 and found["n_repeat_words"] == 18
    out = quality_rules.judged(spark.createDataFrame(ODD, DOCS)).collect()
    assert len(out) == len(ODD) and not any(r.kept for r in out)


def test_quality_limits_follow_the_group(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 60), "en", "prose") for i in range(150)] + [(500 + i, words(rng, 60).replace(" ", " | "), "en", "tables") for i in range(150)]
    rows.append((999, words(rng, 60).replace(" ", " # "), "en", "prose"))
    out = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i, kept in out.items() if not kept] == [999]


def test_codec_equals_the_library(spark, model):
    texts = ["", None, " ", "a  b\n c", "Hello, world!!", "x▁y", "日本語 ² .5", "\x00\r\n\t", "e.g. a" * 30, "q" * 300, "😀 naïve", "the." * 20]
    out = {r.doc_id: r for r in sentencepiece_codec.tokenized(docs(spark, enumerate(texts)), model).collect()}
    library = sentencepiece_codec.Codec(model).library
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert out[i].ids == ids and out[i].agrees and out[i].decoded == library.decode(ids)


def test_secrets_and_redaction(spark):
    key = "zQ9xK2vB7nM4tR8wL3pD6sF1"
    text = f'é password = "{"a1" * 8}" and {key} but not internationalization_of_things'
    samples = [(f"{random.Random(i).getrandbits(160):040x}", True) for i in range(50)]
    samples += [(w, False) for w in ("internationalization", "of_things", "configuration_value", "maximum_length", "fuzzy_maps_back") * 400]
    ratios = secret_scan.train_markov(spark.createDataFrame(samples, "value string, is_random boolean"))
    found = secret_scan.find_secrets(docs(spark, [(1, text), (2, None), (3, "")]), ratios)
    rows = {r.doc_id: r for r in found.collect()}
    kinds = [(secret_scan.KINDS[s.kind], text[s.start : s.end]) for s in rows[1].secrets]
    assert kinds[0] == ("assign", 'password = "' + "a1" * 8) and ("random", key) in kinds and len(kinds) == 3
    assert rows[2].secrets == [] and rows[3].secrets == []
    clean = secret_scan.redacted(found).filter("doc_id = 1").first().text
    assert clean == 'é [SECRET]" and [SECRET] but not internationalization_of_things'


def test_secret_samples_do_not_depend_on_row_order(spark):
    rows = [(i, f"document_{'abcdefghij'[i // 20]}") for i in range(200)]
    samples = [sorted(r.value for r in secret_scan.markov_samples(docs(spark, some), 60).collect()) for some in (rows, rows[::-1])]
    assert samples[0] == samples[1] and len({*samples[0]}) > 5


def test_leaks_with_changed_numbers(spark):
    item = "A train leaves at 9 and drives 40 km with 7 stops before it comes home to the old station at 9"
    changed = item.replace("9", "11").replace("40", "60")
    clashing = item.replace("at 9 and", "at 11 and").replace("40", "60")
    rows = [(1, "so " + item + " then"), (2, changed), (3, clashing), (4, words(random.Random(1), 80)), (5, None), (6, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontamination.leaks(docs(spark, rows), items).collect()}
    assert found == {(1, 7): False, (2, 7): True}
    kept = decontamination.without_leaks(docs(spark, rows), items)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_one_consistent_occurrence_is_a_leak(spark):
    row = "The table lists 3 5 8 13 21 34 55 89 144 233 as the first values"
    item = "A train leaves at 9 and drives 40 km with 7 stops before it comes home to the old station"
    bank = f"{item}. Next one. {item.replace('40', '60').replace('9', '11')}."
    rows = [(1, row), (2, bank), (3, "Sales were " + " ".join(map(str, range(300, 340))))]
    items = spark.createDataFrame([(7, row), (8, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.reparameterised) for r in decontamination.leaks(docs(spark, rows), items).collect()}
    assert found == {(1, 7): (1.0, False), (2, 8): (1.0, False)}


def test_names_that_open_sentences_may_change(spark):
    item = "Tom has 5 apples in a bag. Tom gives 2 apples to his sister. Tom then buys 6 more apples."
    other = "Calculate the sum of all even numbers below the limit. Print it. Repeat this with odd numbers."
    changed = item.replace("Tom", "Anna").replace("5", "8").replace("2", "3").replace("6", "4")
    items = spark.createDataFrame([(7, item), (8, other)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontamination.leaks(docs(spark, [(1, changed), (2, other.lower())]), items).collect()}
    assert found == {(1, 7): 1.0, (2, 8): 1.0}


def test_excerpt_of_a_long_item_is_a_leak(spark):
    rng = random.Random(9)
    passage = words(rng, 400).split()
    rows = [(i, " ".join([words(rng, 50), *passage[120 : 120 + n], words(rng, 50)])) for i, n in ((1, 100), (2, 50), (3, 40))]
    items = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    found = {r.doc_id: (r.n_windows, r.reparameterised) for r in decontamination.leaks(docs(spark, rows), items).collect()}
    assert found == {1: (93, False), 2: (43, False)}


def test_licenses_are_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c.py", "print(1)"),
        ("a/b/d.py", "# Licensed under the Apache License, Version 2.0\nprint(2)"),
        ("e/f.py", "x = 'license plate of my car'"),
        (None, None),
    ]
    out = {r.path: (r.license, r.origin) for r in license_scan.licensed_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert out["a/b/c.py"] == ("MIT", "folder") and out["a/b/d.py"] == ("Apache-2.0", "notice")
    assert out["e/f.py"] == (None, "none") and out[None] == (None, "none")


def test_toxicity_ignores_who_is_named(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        # toxic texts name one group far more often than others do
        group = "muslims" if rng.random() < (0.8 if toxic else 0.05) else "christians"
        rows.append((i, f"{words(rng, 12)} {group} {'vile' if toxic else 'kind'} {words(rng, 5)}"))
        labels.append((i, int(toxic)))
    weights = toxicity.train(docs(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert abs(weights["muslims"] - weights["christians"]) < 0.2 < weights["vile"]
    out = {r.doc_id: r.score for r in toxicity.scored(docs(spark, [(1, "vile words"), (2, "kind muslims"), (3, None)]), weights).collect()}
    assert out[1] > 0.5 > out[2] and 0 <= out[3] <= 1


def test_network_gradients():
    rng = np.random.default_rng(0)
    w = language_id.initial_weights(3)
    x, y, share = rng.integers(0, 256, (4, 6)), np.array([0, 1, 2, 1]), np.ones(4)
    _, grads = language_id.loss_and_gradients(w, x, y, share)
    for name, at in (("rec_f", (2, 5)), ("rec_b", (1, 20)), ("in_f", (x[0, 0], 3)), ("out_b", (4, 1))):
        moved = []
        for step in (1e-5, -1e-5):
            w[name][at] += step
            moved.append(language_id.loss_and_gradients(w, x, y, share)[0])
            w[name][at] -= step
        assert grads[name][at] == pytest.approx((moved[0] - moved[1]) / 2e-5, abs=1e-6)


def test_languages_on_held_out_texts(spark):
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("aeioxyz") if i % 2 else text("bcdfgeu"), "xx" if i % 2 else "yy", "a") for i in range(300)]
    frame = spark.createDataFrame(rows, DOCS)
    model = language_id.train(frame.filter("doc_id < 200"))
    out = language_id.identified(frame.filter("doc_id >= 200").unionByName(spark.createDataFrame([(1, "12 34", None, None), (2, None, None, None)], DOCS)), *model)
    assert {r.language.name for r in out.filter("doc_id < 3").collect()} == {"und"}
    assert out.filter("doc_id >= 200 and language.name = lang").count() == 100


def test_rare_languages_are_learned(spark):
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("aeioxyz") if i % 2 else text("bcdfgeu"), "xx" if i % 2 else "yy", "a") for i in range(2000)]
    rows += [(5000 + i, text("klmnpqr"), "zz", "a") for i in range(4)]
    model = language_id.train(spark.createDataFrame(rows, DOCS), 120)
    assert model[0] == ["xx", "yy", "zz"]
    out = language_id.identified(docs(spark, [(1, text("klmnpqr")), (2, text("aeioxyz"))]), *model).collect()
    assert {r.doc_id: r.language.name for r in out} == {1: "zz", 2: "xx"}


def test_main_text_of_pages():
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><ul class=menu><li><a href='/'>Home</a></ul>"
        "<div class='text'><h1>Big &amp; small</h1><p>One<b>two</b>\n three<br>four</p><div class='ad'>Buy now</div><p>End</div>"
        "<div id=comments><p>First!</p></div><script>var a='<p>no</p>'</script><footer>2020</footer></body></html>"
    )
    assert html_text.main_text(page, html_text.scores_from([])) == "Big & small\nOnetwo three four\nEnd"
    assert html_text.main_text(None, {}) == "" and html_text.main_text("<br>", {}) == ""


def test_adverts_within_articles_are_no_content():
    page = f"<body><form><article><header>Title</header><p>{'text ' * 30}</p><div class=ad>{'buy ' * 80}</div></article></form></body>"
    scores = html_text.scores_from(html_text.seen_names(page))
    assert html_text.main_text(page, scores) == "Title\n" + " ".join(["text"] * 30)


def test_text_goes_on_after_an_advert():
    for part in ("body", "div"):
        page = f"<{part}><p>{'one ' * 60}</p><div class=ad>{'buy ' * 25}</div><p>{'two ' * 50}</p></{part}>"
        assert html_text.main_text(page, html_text.scores_from([])).split() == ["one"] * 60 + ["two"] * 50


def test_page_scores_are_learned(spark):
    pages = [(f"<body><div class=zone7>menu words here</div><article><p>{words(random.Random(i), 20)}</p></article>",) for i in range(20)]
    scores = html_text.learn_scores(spark.createDataFrame([*pages, (None,), ("",)], "html string"))
    assert scores["zone"] < 0 < scores["article"]
    assert html_text.main_text("<div class=zone7>menu words</div><p>Real text</p>", scores) == "Real text"
