"""Decontamination, toxicity, quality, personal data and url filters on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from courtside.llm import decontamination, pii, quality, toxicity, url_filter
from tests.llm.rows import DOCS_DDL, WORDS, empty_docs, odd_docs, prose


def brute_items(text, items, size=13):
    def cut(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for item, body in items:
        parts = cut(body)
        n = min(size, len(parts))
        for window in {tuple(parts[k:k + n]) for k in range(len(parts) - n + 1)} if parts else ():
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) == window:
                    hit.update(range(k, k + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pass_bytes", [1 << 22, 300])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    items = [(1, prose(1, 60)), (2, prose(1, 60)[60:300]), (3, "Banta, corro!"), (4, None), (5, ""), (None, prose(2, 60)),
             (1, prose(1, 60)), (6, prose(99, 200)), (7, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    known = [i for i in items if i[0] is not None]
    rows = decontamination.find_items(odd_docs(spark), benchmark).select(
        "row", "found", decontamination.hit_words().alias("n_hit")).collect()
    assert len(rows) == 15
    for r in rows:
        assert (r.found["n_words"], r.n_hit, r.found["items"]) == brute_items(r.row.text, known)


def test_toxicity_on_held_out_and_misspelled_words(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(600):
        bad = i % 4 == 0
        words = rng.choices(WORDS, k=40) + (["zorgwump", "zorgwumpish"] if bad else [])  # an invented insult
        rows.append((i, " ".join(rng.sample(words, len(words))), None, None, None, None, None))
        labels.append((i, 1, int(bad)))
    docs = spark.createDataFrame(rows, DOCS_DDL)
    marks = spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    score = toxicity.scorer(*toxicity.train(docs, marks).weights(), spark)
    held = docs.where(toxicity.held_out()).select("doc_id", score("text").alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == (r.doc_id % 4 == 0) for r in held]) > 0.95
    odd = spark.createDataFrame([("banta corro zorgwumpp delmi",), ("banta corro delmi",), (None,), ("",)], "text string")
    unseen, clean, null, empty = [r.p for r in odd.select(score("text").alias("p")).collect()]
    assert unseen > 0.5 > clean
    assert null == empty and 0 <= null <= 1


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity.scorer(*toxicity.train(odd_docs(spark), none).weights(), spark)
    assert all(0 <= r[0] <= 1 for r in odd_docs(spark).select(score("text")).collect())


def test_quality_keeps_prose_and_rejects_noise(spark):
    rng = random.Random(1)
    rows = [(i, prose(i, 50), "en" if i % 2 else None, None, None, None, None) for i in range(200)]
    noise = [(1000 + i, "".join(rng.choices("QXZ#%&$@!|", k=300)), "en", None, None, None, None) for i in range(20)]
    docs = spark.createDataFrame(rows + noise, DOCS_DDL).union(odd_docs(spark).where("doc_id IS NULL"))
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)] + [(i, 1) for i in range(1, 90, 2)] + [(None, 1)],
                                   "doc_id long, quality int")
    kept = quality.drop_poor(docs, labels)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert not any(i in ids for i in range(1000, 1020))
    assert len([i for i in range(200) if i in ids]) >= 198


def test_quality_limit_parts_good_from_bad_labels(spark):
    # Made-up rates: good texts up to 2.4 and bad ones from 2.6 on, some of each on the wrong side.
    good, bad = [2 + i / 100 for i in range(41)] + [5.0], [2.6 + i / 10 for i in range(30)] + [2.1]
    rows = [("en", r, True) for r in good] + [("en", r, False) for r in bad]
    rows += [(None, r, t) for _, r, t in rows] + [("de", 2.0, True), ("fr", 9.0, False)]
    parts = quality.parting_limits(spark.createDataFrame(rows, "lang string, rate double, trusted boolean"))
    assert {r.part_lang: round(r.part, 1) for r in parts.collect()} == {"en": 2.5, None: 2.5}


def test_quality_rejects_what_is_labelled_as_bad(spark):
    # Made up for the test: prose with every second word scrambled is only a little more surprising than prose.
    def broken(i):
        rng = random.Random(i)
        return " ".join("".join(rng.sample(w, len(w))) if k % 2 else w for k, w in enumerate(prose(i, 60).split()))

    rows = [(i, prose(i, 20 + i % 40), "en", None, None, None, None) for i in range(200)]
    rows += [(i, broken(i), "en", None, None, None, None) for i in range(200, 260)]
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(i, 0) for i in range(200, 230)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.drop_poor(spark.createDataFrame(rows, DOCS_DDL), labels).collect()}
    assert len(kept & set(range(200))) >= 196
    assert len(kept & set(range(200, 260))) <= 3


def test_quality_model_is_a_distribution(spark):
    texts = spark.createDataFrame([(1, "abc cab"), (2, ""), (3, "bca")], "key long, text string")
    rows, alone = quality.kneser_ney(quality.count_grams(texts))
    model = {r.gram: r for r in rows.collect()}
    start, end = chr(quality.START), chr(quality.END)
    seen = ["a", "b", "c", " ", end]
    for before in (start * 4, start * 3 + "a", "bc c", "abca", "zzzz", "zzab"):
        left = sum(model[before[k:]].rest for k in range(4) if before[k:] in model)
        gains = [sum(model[g].gain for g in ((before + c)[k:] for k in range(5)) if g in model) for c in seen]
        unseen = (quality.CODE_POINTS - len(seen)) * 2 ** (left - alone)
        assert np.isclose(sum(2 ** (left + g - alone) for g in gains) + unseen, 1, atol=1e-6)


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_quality_tells_scrambled_text_in_a_rare_script(spark, monkeypatch, frequent):
    monkeypatch.setattr(quality, "FREQUENT", frequent)
    # Made up for the test: a little Greek beside much text in scripts with many characters, and the
    # same Greek with its letters shuffled while the spaces stay.
    greek = str.maketrans("abcdefghijklmnorstu", "αβγδεζηθικλμνξορστυ")
    wide = ["".join(chr(0x4E00 + (7 * i + k) % 90) for k in range(1500)) for i in range(60)]
    texts = [prose(i, 60) for i in range(200)] + wide + [prose(i, 60).translate(greek) for i in range(500, 530)]
    scrambled = []
    for t in texts[-10:]:
        letters = iter(random.Random(1).sample(t.replace(" ", ""), len(t.replace(" ", ""))))
        scrambled.append("".join(c if c == " " else next(letters) for c in t))
    rows = [(i, t, "el" if i >= 260 else "en", None, None, None, None) for i, t in enumerate(texts + scrambled)]
    labels = spark.createDataFrame([(i, 1) for i in range(280)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.drop_poor(spark.createDataFrame(rows, DOCS_DDL), labels).collect()}
    assert set(range(280, 290)) <= kept
    assert not kept & set(range(290, 300))


def test_quality_without_trusted_text(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_poor(odd_docs(spark), none).count() == 15


# All identifiers in these tests are made up.
def test_personal_data_spans_and_bootstrapped_ones(spark):
    texts = ["call me at +1 (555) 010-4477 now", "Call me at +44 20 7946 0958", "call me  at +1 555 010 9999, é a.b@c.example.org_x@y.zz",
             "call me at 555-010-1234 today", "see 555-010-7777", "ip 10.0.0.256 or 010.1.2.3 card 4111 1111 1111 1111, 4111111111111112",
             None, "", "1" * 4000, "a" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pii.find_identifiers(docs).collect()}
    values = {i: [(pii.KINDS[s.kind], s.value) for s in r.base] for i, r in rows.items()}
    assert values[2] == [("email", "a.b@c.example.org"), ("email", "_x@y.zz"), ("phone", "+1 555 010 9999")]
    assert values[5] == [("ip", "010.1.2.3"), ("card", "4111 1111 1111 1111")]
    assert not any(values[i] for i in (3, 4, 6, 7, 8, 9))
    for i, r in rows.items():
        assert all(texts[i][s.start:s.end] == s.value for s in [*r.base, *r.added])
    added = {i: [s.value for s in r.added] for i, r in rows.items() if r.added}
    assert added == {} or added == {3: ["555-010-1234"]}


def test_trusted_context_introduces_unseen_numbers(spark):
    texts = [f"call me at +1 555 010 {1000 + i}" for i in range(9)] + ["call me at 555-010-1234 today", "see 555-010-7777"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [s.value for s in r.added] for r in pii.find_identifiers(docs).collect() if r.added}
    assert added == {9: ["555-010-1234"]}


def test_a_long_word_before_an_identifier_hides_no_context(spark):
    word = "at" + "x" * 5000
    texts = [f"call {word} +1 555 010 {1000 + i}" for i in range(9)] + [f"call {word} 555-010-1234 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [s.value for s in r.added] for r in pii.find_identifiers(docs).collect() if r.added}
    assert added == {9: ["555-010-1234"]}


def test_texts_with_very_many_identifiers(spark):
    n = 60_000
    text = "".join(f"from 10.0.{i // 250 % 250}.{i % 250} é " for i in range(n))
    row, = pii.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.base) == n and not row.added
    assert all(text[s.start:s.end] == s.value for s in row.base)


def test_mentions_beside_seeds_are_free_and_overlapping_ones_are_not(spark):
    rows = [(1, 0, 5, True), (1, 5, 8, False), (1, 4, 6, False), (1, 8, 12, False), (1, 10, 11, True), (1, 11, 13, False), (2, 0, 9, False)]
    mentions = spark.createDataFrame(rows, "row long, start long, end long, seed boolean")
    free = {(r.row, r.start) for r in pii.free_mentions(mentions).collect() if not r.seed}
    assert free == {(1, 5), (1, 11), (2, 0)}


@pytest.mark.parametrize("make", [odd_docs, empty_docs])
def test_personal_data_of_odd_and_empty_tables(spark, make):
    docs = make(spark)
    found = pii.find_identifiers(docs)
    assert sorted(map(str, found.select("doc_id").collect())) == sorted(map(str, docs.select("doc_id").collect()))


def test_many_disguised_identifiers_after_a_usual_context(spark):
    texts = [f"write to a{i}@example.org" for i in range(20)] + [f"write to b{i} [at] example [dot] org" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in pii.find_identifiers(docs).collect() if r.added} == set(range(20, 220))


def test_found_numbers_lead_to_further_contexts(spark):
    texts = [f"call me at +1 555 010 {1000 + i}" for i in range(30)]
    texts += [f"call me at 555-010-{2000 + i}" for i in range(15)]
    texts += [f"my fax is 555-010-{2000 + i}" for i in range(12)] + ["my fax is 555-010-3000", "555-010-3000 again"]
    untrusted = len(texts)
    texts += [f"part number is 555-020-{4000 + i}" for i in range(20)] + ["part number is 555-010-2001"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id for r in pii.find_identifiers(docs).collect() if r.added}
    assert added == {*range(30, untrusted), len(texts) - 1}


def test_url_rules_and_templates(spark):
    urls = ["https://a.example.org/es/1", "http://EXAMPLE.org/en/1x?q", "http://example.org/en/2", "http://x.com/fr/9#t",
            None, "no scheme", "http://h.com", "x://y.com/de/1?u=http://z"]
    urls += [f"http://h.com/de/{i}" for i in range(30)] + [f"http://h.com/de?{i}" for i in range(2)]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].rule, rows[i].verdict) for i in (0, 1, 2, 3, 7)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block")]
    assert all((rows[i].host, rows[i].path, rows[i].rule) == ("", "", None) for i in (4, 5))
    assert rows[len(urls) - 1].verdict == "block"
    assert all(r.verdict in ("allow", "block") for r in rows.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r.page_id]: r for r in url_filter.judge_urls(pages).collect()}


def test_undecided_pages_follow_branches_that_continue_alike(spark):
    urls = [f"http://shop.com/{top}/{kind}/{i}" for top, kind in (("de", "casino"), ("fr", "news"), ("es", "casino"), ("en", "news"))
            for i in range(40)]
    rows = judged(spark, urls)
    assert rows["http://shop.com/es/casino/7"].rule is None and rows["http://shop.com/en/news/7"].rule is None
    assert rows["http://shop.com/es/casino/7"].verdict == "block"
    assert rows["http://shop.com/en/news/7"].verdict == "allow"
    assert rows["http://shop.com/es/casino/7"].template == rows["http://shop.com/de/casino/7"].template


def test_unlabelled_branch_joins_no_unlike_ones(spark):
    rows = judged(spark, [f"http://shop.com/{top}/item/{i}" for top in ("de", "fr", "es") for i in range(40)])
    templates = {top: rows[f"http://shop.com/{top}/item/7"].template for top in ("de", "fr", "es")}
    assert len(set(templates.values())) == 3
    assert rows["http://shop.com/de/item/7"].purity < 0.3 < 0.7 < rows["http://shop.com/fr/item/7"].purity


def test_names_and_posts_share_one_template(spark):
    letters = [a + b for a in "abcdefghijklmnopqrst" for b in "klmnopqrst"]
    rows = judged(spark, [f"http://site.net/u/{a}/{a[::-1]}x" for a in letters])
    assert {r.template for r in rows.values()} == {"/u/*/*"}


@pytest.mark.parametrize("make", [odd_docs, empty_docs])
def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path, make):
    root = str(tmp_path)
    make(spark).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 1, None), (None, None, 1)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(2, 60)), (None, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        assert out.count() <= docs.count()
    assert "ids" in corpus_pipeline.run(spark, root).columns
