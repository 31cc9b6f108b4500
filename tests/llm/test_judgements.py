import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ovenhouse.llm import toxicity
from ovenhouse.llm.fingerprints import containment, distinct_shingles, merge_sketches, resemblance, shingle_sketch, with_next_text
from ovenhouse.llm.languages import letter_models, page_languages
from ovenhouse.llm.main_text import load_weights, main_texts
from ovenhouse.llm.page_blocks import block_features, page_blocks
from ovenhouse.llm.textscan import blocks
from ovenhouse.llm.toxicity import FEATURE_BITS, fit_rows, fit_toxicity, posterior_labels, score_toxicity, word_features
from ovenhouse.llm.url_reputation import judge_urls
from tests.llm.texts import documents, odd_texts, sentence


def test_sketches_estimate_counts_and_merge(spark):
    r = random.Random(8)
    words = [f"w{r.random()}" for _ in range(3000)]
    rows = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:2000]).upper())], "x string, y string, z string")
    s = rows.select(*(shingle_sketch(c).alias(c) for c in "xyz"))
    got = s.select(
        resemblance("x", "y"), containment("x", "y"), distinct_shingles("x"), F.col("x") == F.col("z"), distinct_shingles(merge_sketches("x", "y"))
    ).first()
    assert abs(got[0] - 1 / 3) < 0.13 and abs(got[1] - 0.5) < 0.2 and abs(got[2] - 1996) < 600 and got[3] and abs(got[4] - 2996) < 900
    empty = documents(spark, [None, "", "one two"]).select(F.size(shingle_sketch("text"))).collect()
    assert [r[0] for r in empty][1:] == [0, 1]


def test_each_text_meets_the_next_one(spark):
    texts = [t or "" for t in odd_texts()]
    placed, order = with_next_text(documents(spark, texts, first=50).repartition(4))
    rows = {r.doc_id - 50: r.next_text for r in placed.where(order.own).collect()}
    assert rows == {i: texts[(i + 1) % len(texts)] for i in range(len(texts))}


def test_toxicity_learns_from_labels(spark):
    # Invented speech: harmful words are made up, so that only the labels tell them apart.
    r, texts, labels = random.Random(4), [], []
    for i in range(600):
        toxic = i % 6 == 0
        words = sentence(r, 60).split()
        for _ in range(6 * toxic):
            words[r.randrange(60)] = r.choice(["grobnik", "snarfle", "plixor", "vrumpet"]) + r.choice(["", "s", "ed"])
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs, known = documents(spark, [*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(docs, known.where("doc_id < 450"))
    scores = {x.doc_id: x.toxicity for x in score_toxicity(docs, model).collect()}
    wrong = [i for i, toxic in labels[450:] if (scores[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 3 and scores[600] == scores[601] < 0.5
    assert 0 <= score_toxicity(docs, fit_toxicity(docs, known.where("false"))).first().toxicity <= 1


def test_votes_mend_wrong_labels():
    """Independent voters of known quality against labels of which a fifth are wrong."""
    r = np.random.default_rng(2)
    truth = r.random(4000) < 0.2
    votes = np.column_stack([r.random(4000) < np.where(truth, yes, no) for yes, no in [(0.6, 0.05), (0.4, 0.02), (0.7, 0.1), (0.5, 0.05), (0.3, 0.01), (0.6, 0.1)]])
    labels = np.where(r.random(4000) < 0.2, ~truth, truth).astype(np.int64)
    found = posterior_labels(votes, labels)
    assert ((labels == 1) != truth).sum() > 700 and ((found > 0.5) != truth).sum() < 250
    # Voters that say nothing leave right labels as they are.
    silent = posterior_labels(r.random((4000, 6)) < 0.1, truth.astype(np.int64))
    assert ((silent > 0.5) == truth).all()


def test_label_model_beats_plain_labels_on_held_out_texts(monkeypatch):
    # Invented speech with made-up harmful words; a fifth of the labels are wrong on purpose.
    r, texts, toxic = random.Random(6), [], []
    harmful = [f"grob{i}nik" for i in range(60)]
    for i in range(3000):
        toxic.append(i % 6 == 0)
        words = sentence(r, 40, 3000).split()
        for _ in range(4 * toxic[-1]):
            words[r.randrange(40)] = r.choice(harmful)
        texts.append(" ".join(words))
    truth = np.array(toxic)
    labels = np.array([t != (r.random() < 0.2) for t in toxic[:2000]], dtype=np.int64)
    (learned,), (held_out,) = blocks(pa.array(texts[:2000])), blocks(pa.array(texts[2000:]))
    features, rows = word_features(learned)
    pairs = np.unique(rows << FEATURE_BITS | features)
    sample = pairs & (1 << FEATURE_BITS) - 1, pairs >> FEATURE_BITS, np.zeros((2000, 2), dtype=bool), labels

    def errors():
        return int(((fit_rows(*sample).score(held_out) >= 0.5) != truth[2000:]).sum())

    with_model = errors()
    monkeypatch.setattr(toxicity, "posterior_labels", lambda votes, given: given.astype(float))
    assert with_model < 0.7 * errors(), with_model


def test_hosts_lean_on_their_domain_and_rules_come_first(spark):
    outcomes = [("https://a.bad.org/1", 1)] * 60 + [("https://b.bad.org/1", 1)] * 60 + [("https://good.org/1", 0)] * 150 + [(None, None)]
    urls = ["https://new.bad.org/x", "http://GOOD.org", "https://a.bad.org/ok/1?q", None, "mailto:x", "http://other.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(outcomes, "url string, bad int"), {"org/ok/": "allow", "a.bad.org/": "block"})
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows[0] == ("new.bad.org", "/x", None, "block")
    assert rows[1] == ("good.org", "", None, "allow")
    assert rows[2] == ("a.bad.org", "/ok/1", "a.bad.org/", "block")
    assert rows[3][:3] == rows[4][:3] == ("", "", None) and rows[5][3] == "allow"


def test_languages_join_text_declaration_and_host(spark):
    words = {"en": ["the", "house", "with", "this", "thing"], "de": ["der", "und", "nicht", "schule", "zeit"]}
    r = random.Random(3)
    text = {lang: [" ".join(r.choice(w) for _ in range(40)) for _ in range(30)] for lang, w in words.items()}
    docs = spark.createDataFrame([(t, lang) for lang, ts in text.items() for t in ts] + [(None, "en"), ("x", None)], "text string, lang string")
    pages = [(f"https://{lang}.example.org/{i}", f"<html lang='{lang}'><p>{t}</p>") for lang, ts in text.items() for i, t in enumerate(ts)]
    pages += [("https://de.example.org/empty", "<html><p></p>"), ("https://en.example.org/wrong", f"<html lang=de><p>{text['en'][0]}</p>"), (None, None)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rows = {x.page_id: x for x in page_languages(table, letter_models(docs)).collect()}
    assert [rows[i].language for i in range(60)] == ["en"] * 30 + ["de"] * 30
    assert rows[60].language == "de" and rows[61].language == "en" and len(rows) == 63


def test_main_text_without_surroundings():
    page = (
        "<html><head><title>T</title><script>x='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie-banner'>We use cookies.</div><article><h1>A  title</h1><p>First &amp; <b>bold</b>\n text.<p>Second&nbsp;one."
        "<div class=ad>Buy now.</div><p>Third one, which is longer.</p></article><section class=comments><p>I disagree with this.</p></section>"
        "<footer>&copy; 2020</footer>"
    )
    assert main_texts([page, "", "<p>"], load_weights()) == ["A title\nFirst & bold text.\nSecond one.\nThird one, which is longer.", "", ""]


def test_hidden_elements_left_open_end_with_their_parents():
    article = "<article><h1>A title</h1><p>The first paragraph of the article.</p></article>"
    hidden = [
        "<svg class='icon' />", "<datalist id=x><option value=a>One<option value=b>Two</datalist>", "<div><button>Menu</div>",
        "<div><select><option>One<optgroup><option>Two</div>", "<div><template><div>No</div>No</template></div>", "<div><canvas><p>No</p>No</div>",
        "<script>x = '</div>'</script>",
    ]
    for code in hidden:
        found = page_blocks(f"<body><div>{code}{article}</div></body>")
        assert [b.text for b in found] == ["A title", "The first paragraph of the article."], code
        assert found[0].path == ("body", "div", "article", "h1"), code


def test_many_elements_left_open_or_closed_without_need():
    for code in ("<div>word ", "<div>word </section>"):
        found = page_blocks(code * 50_000)
        assert len(found) == 50_000 and found[-1].element.depth == 50_000
        assert block_features(found[:3]).shape[0] == 3
