"""Corpus operators against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paneltrend.llm import decontaminate, extract, language_model, quality, repeats, simhash, toxicity, urls, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp long, n_words string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: edited copies of common passages, exact copies, runs, empty and null ones."""
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rnd.choice(words) for _ in range(80)) for _ in range(6)]
    made = []
    for _ in range(90):
        own = [rnd.choice(words) for _ in range(rnd.randint(0, 60))]
        made.append(" ".join(own) + rnd.choice(["\n", " "]) + rnd.choice(base) + rnd.choice(["", "\nSame line\nSame line", " ###"]))
    for _ in range(20):
        copy = base[0].split(" ")
        copy[rnd.randrange(80)] = "edited"
        made.append(" ".join(copy))
    return [*made, base[1], base[1], "a" * 900, "ab " * 400, "one", " \t\n", "", None, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i % 37 else None, t, ["en", None, "fr"][i % 3], f"s{i % 2}", 0, 5, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_text_measures_match_counting(docs, no_docs):
    def expected(text):
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    rows = quality.quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality.quality_rules(no_docs).count() == 0


def test_learned_limits_reject_what_is_unusual_in_a_group(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    plain = [(i, " ".join(word() for _ in range(80)), "en", "s") for i in range(60)]
    noisy = [(100 + i, " ".join(word() + "###" for _ in range(80)), "en", "s") for i in range(3)]
    kept = {r.doc_id for r in quality.quality_rules(spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(60))


def test_sources_judge_the_same_text_by_their_own_limits(spark):
    rnd = random.Random(3)
    text = lambda size: " ".join("".join(rnd.choice("abcdefgh") for _ in range(size)) for _ in range(60))
    same = text(7)
    rows = [(i, text(5 if i % 2 else 8), "en", "short" if i % 2 else "long") for i in range(80)] + [(100, same, "en", "short"), (101, same, "en", "long")]
    measured = quality.text_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = lambda weight: {r.doc_id for r in quality.judge(measured, quality.learned_limits(measured, group_weight=weight)).where("kept").collect()}
    assert kept(0) == {*range(80), 101}
    assert kept(10**9) >= {100, 101}  # such small groups are judged as their language


def test_windows_that_share_a_rounded_key_are_no_repeats(spark):
    keys = [[1000, 1001, 5000, 1001, 1002, 9000, 9001], [1000, 1001, 1002, 5000, 9000]]
    rows = spark.createDataFrame([(k,) for k in keys], "k array<long>").select(quality._covered_words(F.col("k")).alias("n")).collect()
    assert [r.n for r in rows] == [5, 0]


def test_simhash_groups_match_all_pairs(docs, no_docs):
    rows = docs.collect()
    prints = []
    for r in rows:
        w = (r.text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.simhash_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == want
    assert sum(r.is_first for r in found) == len(set(group))
    assert simhash.simhash_groups(no_docs).count() == 0


def test_thresholds_are_allocated_among_a_hundred_million_fingerprints():
    widths = simhash.part_widths(10**8)
    shares = np.array([[math.comb(w, t) / 2**w for w in widths] for t in range(3)]).cumsum(axis=0)
    evenly = np.hstack([10**8 * shares, [[250], [257], [257]], np.zeros((3, 1))])  # then a crowded value and one of its own
    thresholds, cost = simhash.allocate(np.array([[0, 3], [1, 4], [2, 4]]), evenly, 2, widths)
    assert thresholds[:, 0].tolist() == [0, 0, 0]
    assert sorted(thresholds[1:, 1].tolist()) == [0, 1] and thresholds[0, 1] == -1
    assert cost.max() <= simhash.DENSE


@pytest.mark.parametrize("dense", [8, 256])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_wide_parts_find_all_close_pairs(spark, monkeypatch, dense, max_bits):
    rnd = random.Random(5)
    some = [rnd.getrandbits(63) for _ in range(30)]
    values = sorted({v ^ (1 << rnd.randrange(63)) ^ (1 << rnd.randrange(63)) for v in some for _ in range(4)} | {v - (1 << 63) for v in some} | set(some))
    monkeypatch.setattr(simhash, "MANY", 0)
    monkeypatch.setattr(simhash, "DENSE", dense)
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits
    links = {frozenset((r.a, r.b)) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits).collect()}
    assert all(near(*link) for link in links)
    whole = {frozenset((a, b)) for a in values for b in values if a < b and near(a, b)}
    assert _classes(values, links) == _classes(values, whole)


def test_wide_parts_leave_the_driver_small(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MANY", 0)
    prints = spark.range(100).select(F.xxhash64("id").alias("fp"))
    tracemalloc.start()
    try:
        simhash.close_pairs(prints)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_counts_within_few_bits_of_every_value(max_bits):
    widths, rnd = [5, 4], np.random.default_rng(3)
    counts = rnd.choice([0, 1, 3, 90, simhash.DENSE + 1], 48).astype(np.uint16)
    within = simhash.counts_within(counts, widths, max_bits)
    for first, width in ((0, 5), (32, 4)):
        for value in range(1 << width):
            for t in range(max_bits + 1):
                near = sum(int(counts[first + v]) for v in range(1 << width) if (v ^ value).bit_count() <= t)
                assert within[t, first + value] == min(near, simhash.DENSE + 1)
    full = simhash.counts_within(np.full(1 << 22, simhash.DENSE + 1, np.uint16), [22], max_bits)
    assert (full == simhash.DENSE + 1).all()


def _classes(values, links) -> set[frozenset]:
    """The connected groups of ``values``."""
    group = {v: {v} for v in values}
    for a, b in map(tuple, links):
        if group[a] is not group[b]:
            group[a] |= group[b]
            for v in group[b]:
                group[v] = group[a]
    return {frozenset(g) for g in group.values()}


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_large_groups_are_linked_without_probing(spark, monkeypatch, max_bits):
    rnd = random.Random(max_bits)
    centre = rnd.getrandbits(63)
    values = sorted({centre ^ (1 << rnd.randrange(20)) ^ (1 << rnd.randrange(20)) for _ in range(60)})
    monkeypatch.setattr(simhash, "DENSE", 8)
    links = {frozenset((r.a, r.b)) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits).collect()}
    assert all((a ^ b).bit_count() <= max_bits for a, b in links)

    def groups(pairs):
        group = {v: v for v in values}
        for a, b in pairs:
            old, new = group[a], group[b]
            group = {v: new if g == old else g for v, g in group.items()}
        return {frozenset(v for v in values if group[v] == g) for g in group.values()}

    assert groups(links) == groups((a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits)


def _repeats_by_hand(texts: list[bytes]) -> Counter:
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    out = Counter()
    for t in texts:
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        out[bytes(b for i, b in enumerate(t) if i not in gone), len(t), len(gone), sum(i - 1 not in gone for i in gone)] += 1
    return out


@pytest.mark.parametrize(("held", "hot_rows"), [(2, 10_000), (50_000, 10_000), (50_000, 3)])
def test_repeated_passages_match_brute_force(docs, no_docs, monkeypatch, held, hot_rows):
    monkeypatch.setattr(repeats, "HELD", held)
    monkeypatch.setattr(repeats, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(repeats, "HOT_VALUES", 20)
    found = Counter((bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect())
    assert found == _repeats_by_hand([(r.text or "").encode() for r in docs.select("text").collect()])
    assert repeats.without_repeats(no_docs).count() == 0


def test_deep_shallow_order():
    rnd = random.Random(4)
    texts = [bytes(rnd.choice(b"ab\0") for _ in range(rnd.randint(0, 9))) * rnd.randint(1, 15) for _ in range(300)]
    order, shared = repeats.deep_shallow(texts)
    assert [texts[i] for i in order] == sorted(texts)
    assert all(shared[n] == repeats.common_prefix(texts[order[n - 1]], texts[order[n]]) for n in range(1, len(order)))


def test_leaks_with_other_numbers_and_names(spark, docs):
    items = [("q1", "When the train left Berlin it held 120 people and after Berlin only 80 people were still on the train"), ("short", "two words"), ("none", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    made_up = [
        (1, "Intro text. " + items[0][1] + " and more"),
        (2, "When the train left Madrid it held 300 people and after Madrid only 75 people were still on the train"),
        (3, "When the train left Madrid it held 300 people and after London only 75 people were still on the train"),
        (4, "An unrelated text about trains and people that go somewhere else"),
        (None, None),
    ]
    rows = spark.createDataFrame(made_up, "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.exact) for r in decontaminate.contaminated(rows, benchmark, ["doc_id"]).collect()}
    assert found == {(1, "q1", True), (2, "q1", False)}
    assert {r.doc_id for r in decontaminate.without_leaks(rows, benchmark).collect()} == {3, 4, None}
    assert decontaminate.contaminated(docs, benchmark.where("false"), ["doc_id"]).count() == 0


def test_leaks_whose_names_open_sentences(spark):
    question = "{0} has {1} apples in a basket. {0} gives {2} of them to the old neighbour. {0} then buys {3} more at the market. How many apples are there now in total?"
    benchmark = spark.createDataFrame([("q", question.format("Alice", 12, 5, 7))], "item_id string, text string")
    made_up = [(1, question.format("Alice", 12, 5, 7)), (2, question.format("Maria", 40, 8, 3)), (3, question.replace("{0} then", "Tom then").format("Maria", 40, 8, 3))]
    found = decontaminate.contaminated(spark.createDataFrame(made_up, "doc_id long, text string"), benchmark, ["doc_id"]).collect()
    assert {(r.doc_id, r.exact) for r in found} == {(1, True), (2, False)}


def test_items_without_a_template_are_found_word_by_word(spark):
    items = [("few", "Who wrote Hamlet?"), ("values", "Compute 12 km + 7 km + 30 km"), ("empty", " ")]
    made_up = [(1, "A quiz: who wrote Hamlet? Nobody knew."), (2, "Now compute 12 km + 7 km + 30 km."), (3, "Who wrote Macbeth? Compute 12 km + 8 km + 30 km"), (4, "Hamlet"), (5, "")]
    found = decontaminate.contaminated(spark.createDataFrame(made_up, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(1, "few", True), (2, "values", True)}


def test_ordinary_phrases_are_no_leaks(spark):
    items = [("word", "The"), ("pair", "of the"), ("phrase", "One of the"), ("template", "at the end of the day"), ("question", "Who painted the old mill?")]
    made_up = [(i, f"The day was long. One of the {i} guests left at the end of the day, and none of the others knew.") for i in range(30)]
    rows = spark.createDataFrame([*made_up, (99, "A quiz: who painted the old mill?")], "doc_id long, text string")
    found = decontaminate.contaminated(rows, spark.createDataFrame(items, "item_id string, text string"), ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(99, "question")}


def test_toxicity_learns_words_and_stems_and_weighs_clauses(spark):
    rnd = random.Random(6)
    filler = lambda n: " ".join("".join(rnd.choice("mnoprst") for _ in range(4)) for _ in range(n))
    # Invented insults: one word, and one stem with changing endings.
    rows = [(f"{filler(20)} {'blorg' if i % 2 else 'zurk' + rnd.choice('abcdefgh') * 2} {filler(9)}", 1) for i in range(40)] + [(filler(30), 0) for _ in range(200)]
    entries, prior = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    scorer = toxicity.Scorer(entries, prior)
    assert scorer.score("you are a blorg") > scorer.score("he said you are a blorg") > scorer.score(filler(10))
    assert scorer.score("you blorg") > scorer.score("you are not a blorg")
    assert scorer.score("some zurkxy") > 0.7 > scorer.score(None) == scorer.score("")
    assert toxicity.learn(spark.createDataFrame([], "text string, toxic int"))[0] == {}


@pytest.mark.parametrize(
    "text,toxic",
    [
        ("I will kill you", True),
        ("ich werde dich töten", True),
        ("I will not kill you", False),
        ("he said: fine. They wrote that he will kill them", False),
        ("you should beat the eggs", False),
        ("they beat them at chess", False),
        ("we kill time; you know", False),
        ("you are an idiot", True),
        ("you aren't an idiot", False),
        ("you aren’t an idiot", False),
    ],
)
def test_the_grammar_decides(text, toxic):
    # Made-up sentences, with one insult known.
    assert (toxicity.Scorer({"idiot": 6.0}, -3.0).score(text) >= 0.7) == toxic


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a/ b\n", page), (1, "http://b", page), (1, "http://b", page), (2, None, "short"), (5, "http://c", "short"), (None, "http://d", page), (7, "http://e", None)]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), "2024-01-01T00:00:00Z").collect()
    want = Counter((i, hashlib.sha256((h or "").encode()).hexdigest(), 1 if i == 3 else None) for i, _, h in rows)
    assert Counter((r.page_id, r.payload_digest, r.refers_to) for r in found) == want
    assert all((r.payload is None) == (r.record_type == "revisit") and r.payload_bytes == len((dict((i, h) for i, _, h in rows)[r.page_id] or "").encode()) for r in found)


def test_members_can_be_read_by_their_offsets(tmp_path):
    import gzip
    import json

    records = [warc.render(i, f"http://x/{i}", b"y" * i * 1000, "0", None, "2024-01-01T00:00:00Z") for i in range(5)]
    (tmp_path / "whole.gz").write_bytes(gzip.compress(b"".join(records)))
    store, top = warc.open_folder(str(tmp_path))
    assert warc.normalise(store, f"{top}/whole.gz", f"{top}/new.gz") == 5
    data = (tmp_path / "new.gz").read_bytes()
    index = [json.loads(x) for x in (tmp_path / "new.gz.idx").read_text().splitlines()]
    assert [gzip.decompress(data[e["offset"] : e["offset"] + e["length"]]) for e in index] == records


def test_page_text_keeps_the_article_only():
    html = '<title>T</title><nav>menu</nav><div class="ad">buy<article><h1>A&amp;B</h1><p>one <b>t</b>wo<br>three<div class="comments">me too</div><script>x("</p>")</script></article><footer>f</footer>'
    assert extract.page_text(html) == ("A&B one two three", True)
    assert extract.page_text(None) == ("", False)


def test_class_names_that_only_contain_a_mark_keep_their_text():
    html = "<body class='has-sidebar'>{}<p class='market-share'>b</p><p class='site-footer x'>c</p><div class='top-menu-2'>d</div>{}</body>"
    assert extract.page_text(html.format("<main class='with-sidebar'>a", "</main>")) == ("a b", True)
    assert extract.page_text(html.format("<article class='post share'>a", "</article>")) == ("a b", True)
    assert extract.page_text(html.format("a", "")) == ("a b", False)


def test_furniture_without_markup_is_found_by_repetition(spark):
    head = "home news sport weather travel culture money search login"
    rows = [(i, "http://h/x", f"<div>{head}</div><p>text number n{i} about w{i}</p>") for i in range(4)] + [(9, None, None)]
    found = {r.page_id: r.text for r in extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()}
    assert found[9] == "" and all(head not in t and f"w{i}" in t for i, t in found.items() if i < 4)


def test_furniture_on_few_pages_of_a_large_host_is_found(spark):
    notice = "this shop is closed on monday and tuesday until further notice"
    rows = [(i, "http://h/x", f"<p>n{i} a{i} b{i}</p>" + f"<div>{notice}</div>" * (i % 1000 == 0)) for i in range(3000)]
    found = {r.page_id: r.text for r in extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()}
    assert found == {i: f"n{i} a{i} b{i}" for i in range(3000)}


def test_unmarked_furniture_inside_named_articles_is_found_by_repetition(spark):
    # Made-up pages: a notice in two blocks in most articles, a sentence that some articles share, and versions of one article.
    notice = "<p>sign up today and get our best stories every morning</p><p>it is free</p>"
    quote = "<p>the council will meet again on the first of may</p>"
    own = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(20)]
    rows = [(i, "http://h/x", f"<nav>menu</nav><article><h1>n{i}</h1>{quote * (i % 3 == 0)}<p>{own[i]}</p>{notice * (i < 15)}<p>end {i}</p></article>") for i in range(20)]
    version = "<article><h1>version {}</h1><p>one two three four five six seven eight nine</p><p>a longer block that all versions of this one article have</p></article>"
    rows += [(100 + i, "http://versions/x", version.format(i)) for i in range(20)]
    rows += [(200 + i, "http://few/x", f"<article><p>{own[i]}</p>{notice}</article>") for i in range(3)]
    found = {r.page_id: r.text for r in extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()}
    said = "the council will meet again on the first of may "
    assert {i: found[i] for i in range(15)} == {i: f"n{i} {said * (i % 3 == 0)}{own[i]} end {i}" for i in range(15)}
    assert all(found[i] == extract.page_text(html)[0] for i, _, html in rows[15:])


def test_url_list_and_mined_rules(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/")]
    listed = [f"http://s{i}.bad.com/x/casino/{i}" for i in range(20)] + [f"http://s{i}.com/news/{i}" for i in range(20)]
    rows = [(i, u) for i, u in enumerate([*listed, "http://new.org/casino/5", "https://new.org/news/5", "HTTP://WWW.Com", None, "no address"])]
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found[listed[3]][2:] == ("bad.com/x/", "block") and found[listed[25]][2:] == ("com/", "allow")
    assert found["http://new.org/casino/5"] == ("new.org", "/casino/5", None, "block")
    assert found["https://new.org/news/5"][3] == "allow" and found["HTTP://WWW.Com"][:3] == ("www.com", "", None)
    assert found[None][:3] == found["no address"][:3] == ("", "", None)


def test_a_domain_blocked_in_part_stays_open_elsewhere(spark):
    rules = [("block", "net", "/es/"), ("allow", "com", "/")]
    rows = [(i, f"http://s{i}.{top}/{lang}/{i}") for i, (top, lang) in enumerate([("net", "es"), ("net", "en"), ("net", "de"), ("com", "es")] * 10)]
    rows.append((99, "http://s.net/old/es/1"))
    found = {r.page_id: (r.rule, r.verdict) for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found[0] == ("net/es/", "block") and found[3] == ("com/", "allow")
    assert found[1] == found[2] == (None, "allow") and found[99] == (None, "block")


def test_language_model_counts_and_held_out_gain(docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "VOCABULARY", 100)
    monkeypatch.setattr(language_model, "TOKENS", 2000)
    trained = F.col("doc_id") % 5 != 0
    rows = language_model.score_texts(docs, trained).collect()
    counts = Counter(w for r in docs.collect() if r.doc_id is not None and r.doc_id % 5 for w in language_model.tokens((r.text or "").encode()))
    total = sum(counts.values())
    for r in rows:
        words = language_model.tokens((r.text or "").encode())
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_texts(no_docs, trained).count() == 0
    assert len(language_model.score_texts(docs, F.lit(False)).collect()) == len(rows)


def test_scores_do_not_depend_on_the_table_of_frequent_words(docs, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS", 2000)
    trained, scores = F.col("doc_id") % 5 != 0, []
    for size in (1 << 18, 40, 2):
        monkeypatch.setattr(language_model, "VOCABULARY", size)
        scores.append(sorted(r.score for r in language_model.score_texts(docs, trained).collect()))
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_mixing_weight_follows_the_likelier_estimate():
    classes = np.zeros((language_model.BUCKETS, language_model.RATIOS), np.int64)
    classes[3, 0], classes[9, -1] = 100, 100
    weights = language_model.mixing_weights(classes.ravel())
    assert weights[3] < 0.01 and weights[9] > 0.99 and weights[20] == 0


def test_frequent_words_fit_their_table(spark):
    rnd = random.Random(9)
    counts = spark.createDataFrame([(rnd.randrange(2**63), max(1, int(rnd.paretovariate(0.7)))) for _ in range(30_000)], "word long, n long")
    ranked = counts.toPandas().sort_values(["n", "word"], ascending=[False, True])
    for limit in (500, 5_000, 40_000):
        top = language_model.frequent_words(counts, limit)
        assert 0.9 * min(limit, 30_000) <= len(top) <= limit
        assert top["n"].min() >= ranked["n"].iloc[: int(limit * 1.05)].min()
    assert not len(language_model.frequent_words(counts.where("n < 0"), 5))


def test_scores_leave_columns_of_any_name_alone(spark):
    rows = [(1, "a b a b", "k", "t"), (2, "a b", "l", None), (2, None, None, "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, trained string")
    scored = language_model.score_texts(docs, F.col("doc_id") == 1)
    assert {(r.doc_id, r.text, r.text_key, r.trained) for r in scored.collect()} == set(rows)


def test_open_addresses_follow_the_most_confident_rule(spark):
    """Made-up addresses: every token combination is counted by hand, without pruning or an index."""
    rnd = random.Random(8)
    words = {"bad.com": ["casino", "win", "play"], "good.org": ["news", "win", "play"]}
    made = [f"http://{host}/{'/'.join(rnd.sample(some, 2))}" for host, some in words.items() for _ in range(100)]
    made += [f"http://site{i}.net/{'/'.join(rnd.sample(['casino', 'win', 'play', 'news'], 2))}" for i in range(30)]
    split = lambda url: frozenset(["h:" + t for t in url.split("/")[2].split(".")] + ["p:" + t for t in url.split("/")[3:]])
    listed = lambda url: next((v for v, host in (("block", "bad.com"), ("allow", "good.org")) if host in url), None)

    count, judged = Counter(), Counter()
    for url in made:
        for size in range(1, len(split(url)) + 1):
            for some in combinations(sorted(split(url)), size):
                count[some] += 1
                judged[some, listed(url)] += 1
    rules = [(n / count[some], n, some, verdict) for (some, verdict), n in judged.items() if verdict and n >= 0.02 * len(made) and n >= 0.6 * count[some]]

    def expected(url):
        matching = [r for r in rules if split(url).issuperset(r[2])]
        return listed(url) or (max(matching)[3] if matching else "allow")

    pages = spark.createDataFrame([(u,) for u in made], "url string")
    got = urls.filter_urls(pages, [("block", "bad.com", "/"), ("allow", "good.org", "/")], min_support=0.02, min_confidence=0.6).collect()
    assert Counter((r.url, r.verdict) for r in got) == Counter((u, expected(u)) for u in made)
    assert {r.verdict for r in got if r.rule is None} == {"allow", "block"}
