"""Corpus operators against brute force, exact round trips and odd rows.

All texts, names, numbers and addresses are made up for the tests.
"""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm import (bigru, cube, decontamination, html_tree, language, main_text, mixing, near_copies, order_min_hash,
                           personal_data, repeats, simhash, token_counts, warc, warc_format)

TEXT = "doc_id long, text string, extra int, component long, fingerprint string"
ODD = [(1, None, 0, 0, ""), (2, "", 0, 0, ""), (3, " \n\t ", 0, 0, ""), (4, "é" * 50_000, 0, 0, ""), (4, "é" * 50_000, 0, 0, "")]


def _words(seed, count):
    rng = random.Random(seed)
    return [rng.choice("alder birch cedar dogwood elm fir ginkgo holly ivy juniper kapok larch maple".split())
            + rng.choice("abcdefgh") for _ in range(count)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, TEXT)


# ------------------------------------------------------------- web archives

def test_archives_round_trip(spark, tmp_path):
    long = "<p>é€</p>" * 3000
    rows = [(1, "http://a.example/1", long), (2, None, long), (3, "u", ""), (4, "u", None), (5, "u", "WARC/1.1\r\n\r\n0\r\n\r\n"),
            (6, "u", "short"), (7, "u", "short")]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    warc.write_archives(pages.select(F.col("page_id").cast("string").alias("record_id"), F.col("url").alias("uri"), "payload",
                                     "digest", F.col("refers_to").cast("string").alias("refers_to")), str(tmp_path / "w"), 1000)
    back = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(back) == 7 and all(r["intact"] for r in back.values())
    for key, _, html in rows:
        payload = (html or "").encode()
        row = back[str(key)]
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", "1") if key == 2 else ("response", None))
        assert key == 2 or bytes(row["payload"]) == payload


def test_repeated_rows_and_missing_ids_come_back_one_by_one(spark):
    long = "<p>long</p>" * 9000
    rows = [(1, "u", long, 0), (1, "u", long, 0), (2, "u", long, 0), (None, "u", long, 0), (None, None, "x", 0), (3, "u", "x", 0), (3, "u", "x", 0)]
    found = warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string, digest int")).collect()
    assert sorted(((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found), key=str) == sorted(
        [(1, 99_000, "response", None)] * 2 + [(2, 99_000, "revisit", 1), (None, 99_000, "response", None), (None, 1, "response", None)]
        + [(3, 1, "response", None)] * 2, key=str)
    assert all(r["intact"] for r in found)
    with pytest.raises(ValueError):
        warc.write_archives(None, "", 1 << 24)


def test_a_missing_segment_is_reported():
    import pandas as pd
    block = warc_format.response_block(b"x" * 5000)
    parts = pd.DataFrame([("r", n, len(block) if n == 3 else 0, "u", "sha256:" + hashlib.sha256(b"x" * 5000).hexdigest(),
                           block[a:b]) for n, a, b in ((3, 4000, None), (1, 0, 2000), (2, 2000, 4000))],
                         columns=["origin_id", "number", "total_length", "uri", "digest", "block"])
    assert warc._reassemble(parts)["intact"].tolist() == [True]
    assert warc._reassemble(parts[parts["number"] != 2])["intact"].tolist() == [False]


# ---------------------------------------------------------------- language

def test_gradient_agrees_with_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in bigru._start(2, 3, rng).items()}
    data, target = rng.integers(1, 9, (4, 5)).astype(np.uint8), np.array([0, 1, 1, 0])
    _, grads = bigru.gradients(weights, data, target)
    for name in weights:
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        up, down = ({**weights, name: weights[name].copy()} for _ in range(2))
        up[name][at] += 0.01
        down[name][at] -= 0.01
        slope = (bigru.gradients(up, data, target)[0] - bigru.gradients(down, data, target)[0]) / 0.02
        assert slope == pytest.approx(grads[name][at], rel=0.02, abs=1e-4)


def test_languages_of_held_out_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, data).join(truth, "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() >= 0.95 and found["score"].between(0, 1).all()


def test_texts_without_letters_or_training(spark, odd):
    assert language.learn_languages(spark.createDataFrame([(None, "en"), ("1", "en"), ("a", None)], "text string, lang string")) is None
    rows = odd.select("doc_id", language.language(F.col("text"), None).alias("l")).collect()
    assert {r["l"]["lang_pred"] for r in rows} == {"und"} and {r["l"]["score"] for r in rows} == {0.0}


# ------------------------------------------------------------- near copies

def test_fingerprint_by_definition():
    import xxhash
    text = "The  Quick\tbrown fox jumps over the quick brown fox"
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text.lower()) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42) and simhash.fingerprint(None) == 0


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 6])
def test_every_close_pair_is_found(spark, bits):
    rng = random.Random(bits)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = list({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(8)} | {0})
    signed = [v - (v >> 63 << 64) for v in values]
    found = near_copies.close_pairs(spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long"), bits)
    expected = {frozenset((a, b)) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= bits}
    assert {frozenset(r) for r in found.collect()} == expected


def test_groups_with_odd_rows(spark, odd):
    groups = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(odd).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4}
    assert near_copies.near_copy_groups(odd.limit(0)).count() == 0


# ------------------------------------------------------------ token counts

@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.text(), st.sampled_from(["<|endoftext|>", " the", "  \n", "'ll", " ", "\u0085", "\x1c", "½²"]))).map("".join))
def test_token_counts_equal_the_library(text):
    counter, library = _counter()
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def _counter(made=[]):
    if not made:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            tokenizer = file.read()
        made += [token_counts.TokenCounter(tokenizer, token_counts.proven_tokens(tokenizer)), Tokenizer.from_str(tokenizer)]
    return made


# --------------------------------------------------------- decontamination

def test_reparameterised_questions(spark):
    question = ("A train leaves Boston at noon and travels 60 km in 3 hours before it meets another train that left "
                "Denver with 60 tired passengers on board. How many passengers did the second train carry?")
    changed = question.replace("60", "85").replace("Boston", "Lisbon").replace("km", "miles")
    mixed = question.replace("60", "85", 1)  # equal values replaced by different ones
    shouted = "Explain why the old miller never sold his grain to anyone who came after sunset"
    filler = " ".join(_words(1, 60))
    docs = spark.createDataFrame([(1, f"{filler} {question} {filler}"), (2, f"{filler}. {changed}"), (3, filler), (4, None),
                                  (5, mixed), (1, question), (6, f"{filler.upper()} {shouted.upper()}"), (7, shouted)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "Too short"), (10, shouted)], "item_id long, text string")
    rows = {(r["doc_id"], r["item_id"]): r["reparameterised"] for r in decontamination.contaminated(docs, items).collect()}
    assert rows == {(1, 7): False, (2, 7): True, (6, 10): False, (7, 10): False}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def _leaks(spark, question, texts):
    filler = " ".join(_words(2, 40))
    docs = spark.createDataFrame([(k, f"{filler}. {text} {filler}") for k, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    return {r["doc_id"]: r["reparameterised"] for r in decontamination.contaminated(docs, items).collect()}


def test_questions_with_words_added_or_longer_names(spark):
    question = ("A train leaves Boston at noon and travels for 3 hours before it meets another train that left "
                "the harbour with tired passengers on board")
    texts = [question, question.replace("before it", "before it finally"), question.replace("hours before", "hours"),
             question.replace("Boston", "New York"), "A train leaves Boston at noon and then nothing else is said"]
    assert _leaks(spark, question, texts) == {0: False, 1: False, 2: False, 3: True}


def test_names_at_the_start_of_sentences(spark):
    question = "Tom has 5 apples. Anna has 3 apples. Tom gives Anna 2 apples. How many apples does Tom have now?"
    changed = question.replace("Tom", "Igor").replace("Anna", "Mary Lou")
    assert _leaks(spark, question, [question, changed, question.lower(), question.upper(), changed.replace("Igor", "Ben", 1)]) == {
        0: False, 1: True, 2: False, 3: False}


@pytest.mark.parametrize("question", ["What is the capital of France?", "Add 3, 5, 8, 13, 21, 34, 55, 89 and 144",
                                      "Anna, Tom, Igor, Mary, Ben, Lou, Max, Eva, Jim"])
def test_questions_without_a_template_are_found_as_a_whole(spark, question):
    assert _leaks(spark, question, [question, question.upper(), question[:-4]]) == {0: False, 1: False}


def test_an_ordinary_phrase_is_no_short_question(spark):
    assert _leaks(spark, "What is the name of the capital of France?", [
        "I forgot what is the name of the capital of that country", "What is the name of the capital of Peru?"]) == {1: True}


@pytest.mark.parametrize("shipped", [0, decontamination.MOST_SHIPPED])
def test_items_with_a_common_instruction_equal_brute_force(spark, monkeypatch, shipped):
    monkeypatch.setattr(decontamination, "MOST_SHIPPED", shipped)
    rng = random.Random(8)
    intro = "read the passage below with care and then choose the one answer that fits it best"
    items = {k: f"{intro} {' '.join(_words(300 + k, rng.choice([3, 8, 20, 40])))}" for k in range(30)}
    # The made-up documents hold whole items, the first or last part of one, or only the instruction.
    texts = {None: items[0], 900: intro, 901: None}
    for k, text in items.items():
        words = text.split()
        part = rng.choice([words, words[:len(words) * 2 // 3], words[len(words) // 3:]])
        texts[k] = " ".join([*_words(400 + k, 15), *part, *_words(500 + k, 15)])

    def windows(text):
        words = (text or "").split()
        return [" ".join(words[k:k + 8]) for k in range(len(words) - 7)]
    expected = {}
    for doc, text in texts.items():
        held = set(windows(text))
        for item, question in items.items():
            coverage = np.mean([window in held for window in windows(question)])
            if doc is not None and coverage >= 0.5:
                expected[doc, item] = pytest.approx(coverage)
    found = decontamination.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                         spark.createDataFrame([*items.items(), (None, intro)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["coverage"] for r in found.collect()} == expected and len(expected) > 20


# ------------------------------------------------------------------ mixing

def test_targets_and_totals(spark):
    rng = random.Random(3)
    docs = [(k, rng.choice([None, "a", "a", "a", "b", "c"]), rng.randint(0, 900)) for k in range(3000)] + [(9000, "tiny", 5)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long")
    mixed = mixing.mix(frame, block_documents=200).toPandas()
    again = mixing.mix(frame.repartition(7), block_documents=200).toPandas()
    assert mixed.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert len(mixed) == len(docs) and mixed["copies"].between(0, 3).all()
    by = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "max", "source_size": "max"})
    assert by["target"].sum() == pytest.approx(mixed["size"].sum()) and (by["target"] <= 3 * by["source_size"] + 1e-6).all()
    assert ((by["taken"] - by["target"]).abs() <= 0.01 * by["target"] + 5).all()
    assert mixing.mix(frame.limit(0)).count() == 0


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    chances, sizes = rng.random(500), rng.integers(1, 1000, 500)
    moved = cube.flight(chances, sizes, 5)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(chances.sum()) and (moved * sizes).sum() == pytest.approx((chances * sizes).sum())


# ----------------------------------------------------------------- repeats

def test_later_passages_are_cut(spark):
    passage = ". ".join(" ".join(_words(k, 12)).capitalize() for k in range(10, 15)) + "."
    own = {k: " ".join(_words(100 + k, 30)) for k in (1, 2, 3)}
    texts = {1: f"{own[1]}.\n{passage}", 2: f"{own[2]}.\n{passage.upper()}\nThe end.", 3: own[3], 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeats.repeated_stretches(docs).collect()
    assert [(r["doc_id"], r["words"], r["kept_doc_id"]) for r in found] == [(2, 60, 1)]
    cut = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    assert {k: cut[k]["text"] for k in (1, 3, 4)} == {k: texts[k] for k in (1, 3, 4)}
    assert "".join(texts[2][s["start"]:s["end"]] for s in cut[2]["kept"]) == cut[2]["text"] == f"{own[2]}.\n\nThe end."


def test_phrases_gathered_from_several_documents_stay(spark):
    phrases = [" ".join(_words(k, 12)) for k in range(20, 24)]
    docs = spark.createDataFrame([*enumerate(phrases), (9, ", ".join(phrases)), (10, ", ".join(phrases))],
                                 "doc_id long, text string")
    assert repeats.repeated_stretches(docs.where("doc_id < 10")).count() == 0
    whole = repeats.repeated_stretches(docs.where("doc_id > 4")).collect()
    assert [(r["doc_id"], r["words"], r["kept_doc_id"]) for r in whole] == [(10, 48, 9)]


def test_passages_of_short_clauses_are_cut(spark):
    rhyme = "!! ".join(_words(30, 40)) + "!!"
    texts = {1: f"One, {rhyme}\nThe first text goes on.", 2: f"Here it starts, so: {rhyme} Then more of it.",
             3: f"A clause of its own, {', '.join(_words(31, 35))} at its very end, yes. Other",
             4: f"A clause of its own, {', '.join(_words(31, 35))} at its very end, yes."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cut = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert cut == {1: texts[1], 2: "Here it starts, so: Then more of it.", 3: texts[3], 4: ""}


def test_a_copied_document_goes_though_its_clauses_occur_elsewhere(spark):
    clauses = [" ".join(_words(k, 9)) for k in range(40, 48)]
    singly = [(k, f"{' '.join(_words(200 + k, 20))}. {clause}. Nothing more") for k, clause in enumerate(clauses)]
    whole = ". ".join(clauses)
    docs = spark.createDataFrame([*singly, (90, whole), (91, whole), (92, f"Said before: {'; '.join(clauses[2:6])}; but no more")],
                                 "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert left == dict(singly) | {90: whole, 91: "", 92: "Said before: but no more"}


def test_no_exact_copy_of_a_long_document_is_left(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").dropDuplicates(["doc_id"]).where("text IS NOT NULL")
    left = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    seen, copies = set(), 0
    for doc_id, text in sorted((r["doc_id"], r["text"]) for r in docs.collect()):
        words = re.findall(r"\w+", text.lower())
        if len(words) >= 60 and text in seen:
            copies += 1
            assert len(re.findall(r"\w+", left[doc_id])) < 30, doc_id
        seen.add(text)
    assert copies > 20


def test_every_document_returns_with_its_remaining_text(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    left = {r["doc_id"]: r for r in repeats.document_repeats(spark, data).collect()}
    assert left.keys() == texts.keys() and any(left[k]["text"] != texts[k] for k in texts)
    assert all("".join((texts[k] or "")[s["start"]:s["end"]] for s in r["kept"]) == (r["text"] or "") for k, r in left.items())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "b c", "d e f", "g h i j"]), max_size=9))
def test_every_word_lies_in_a_unit(clauses):
    units = list(repeats.text_units(", ".join(clauses)))
    total = len(" ".join(clauses).split())
    assert {k for n, _, _, words, _ in units for k in range(n, n + words)} == set(range(total if total >= 3 else 0))
    assert len({u[:3] for u in units}) == len(units)


# ------------------------------------------------------- order fingerprints

def test_order_min_hash_sees_order_and_edits(spark):
    words = _words(5, 400)
    texts = [" ".join(words), " ".join(words), " ".join(words[:380]), " ".join(words[::-1]), "", None]
    one = order_min_hash.order_min_hash(F.lit(texts[0]))
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").select(
        "k", order_min_hash.likeness(one, order_min_hash.order_min_hash(F.col("text"))).alias("like"),
        order_min_hash.as_text(order_min_hash.order_min_hash(F.col("text"))).alias("print")).orderBy("k").collect()
    assert rows[0]["like"] == rows[1]["like"] == 1 and rows[2]["like"] > 0.7 > 0.1 > rows[3]["like"]
    assert rows[4]["print"] == rows[5]["print"] != ""


def test_texts_without_spaces_are_compared(spark):
    rng = random.Random(4)
    text, other = ("".join(rng.choices("abcdefghijklmnop天地玄黄", k=900)) for _ in range(2))
    prints = [order_min_hash.order_min_hash(F.lit(t)) for t in (text, text[:600] + other[:300], other)]
    edited, unrelated = spark.range(1).select(order_min_hash.likeness(prints[0], prints[1]),
                                              order_min_hash.likeness(prints[0], prints[2])).first()
    assert edited > 0.3 > 0.05 >= unrelated


# --------------------------------------------------------------- main text

def test_main_text_follows_the_host(spark):
    def page(body):
        return (f"<html><head><title>T</title><script>var a='<p>';</script></head><body><header>Site</header><nav><a href=x>Menu</a>"
                f"</nav><div class='cookie-notice'>We use cookies</div><div class='post-12'>{body}</div>"
                f"<aside>More</aside><div class='comments'><p>{'First! ' * 40}</p></div><footer>&copy; us</footer></body></html>")
    rows = [(k, "http://h.example/x", page(f"<h1>Title</h1><p>Fish &amp;\n <b>ch</b>ips</p><p>{'Long text ' * 9}</p>")) for k in range(3)]
    rows += [(8, "http://h.example/y", page("Tiny")), (9, None, None), (10, "::bad", "<p>Only &eacute;")]
    found = {r["page_id"]: r["text"] for r in main_texts(spark, rows)}
    assert found[0] == "Title Fish & chips " + " ".join(["Long text"] * 9)
    assert (found[8], found[9], found[10]) == ("Tiny", "", "Only é")


@pytest.mark.parametrize("wrapper", ["class='has-sidebar'", "class='elementor-widget'", "class='widget'", "id='related-work'"])
def test_names_of_wrappers_do_not_drop_an_article(wrapper):
    html = (f"<body><div class='site-footer'>About us</div><div {wrapper}><article><h2 id='search'>Search methods</h2>"
            f"<p>{'Long text ' * 9}</p><section id='related'><p>Earlier work</p></section><p>See <span class='ad'>Buy!</span> below</p>"
            f"</article></div><div class='comments'><article>{'First! ' * 60}</article></div></body>")
    page = html_tree.read_page(html)
    assert page.text(page.best_path()[0]) == f"Search methods {'Long text ' * 9}Earlier work See below"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_heading_and_lead_belong_to_the_text_below(tag):
    html = (f"<body><ul><li><a href=x>{'Menu ' * 9}</a></ul><{tag}><h1>Title</h1><p>A lead.</p><div class='body'>"
            f"<p>{'Long text ' * 30}</p></div></{tag}></body>")
    page = html_tree.read_page(html)
    assert page.text(page.best_path()[0]) == f"Title A lead. {'Long text ' * 30}".strip()


def _text(html):
    page = html_tree.read_page(html)
    return page.text((page.best_path() or [None])[0])


@pytest.mark.parametrize("body", [
    f"<p>One {'long text ' * 9}</p><p class='ad'>Buy</p><p>Second paragraph</p><ul><li class='ad'>Buy</li><li>Item</li></ul><p>End</p>",
    "<dl><dt class='ad'>Buy</dt><dd>Term</dd></dl><table><tr><td class='ad'>Buy</td><td>1</td></tr><tr><td>2</td></tr></table>",
    "<div><p>Cell <table><tr><td><p>a</p></td></tr></table></p> after</div><blockquote><p>Quote</p></blockquote>"])
def test_end_tags_may_be_left_out(body):
    html = f"<body><nav>Menu</nav><article>{body}</article><footer>Us</footer></body>"
    short = re.sub("</(p|li|dt|dd|td|tr)>", "", html)
    expected = " ".join(re.sub("<[^>]*>", " ", re.sub(r"<(\w+) class='ad'>Buy</\1>", " ", body)).split())
    assert _text(html) == _text(short) == expected


def test_marked_blocks_go_whatever_their_size():
    links = "<p>Other things to read here</p>" * 40
    assert _text(f"<body><div class='sidebar'>{links}</div><div class='text'><p>A short text.</p></div></body>") == "A short text."
    assert _text(f"<body><div class='widget'>{links}</div></body>") == " ".join(["Other things to read here"] * 40)
    assert _text("<body><article><h2 class='comment'>Comment</h2><p>Text</p></article></body>") == "Comment Text"


@pytest.mark.parametrize("piece", ["<td>x", "<div>x", "<p><b>x", "<li><i>x</u>", "<tr><td><p>x"])
def test_very_long_pages_take_linear_time(piece):
    start = time.process_time()
    assert len(_text(f"<body><table>{piece * 100_000}")) == 199_999
    assert time.process_time() - start < 20


def main_texts(spark, rows):
    return main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()


# ----------------------------------------------------------- personal data

PIECES = ["a@b.co", "a@b", "@", "x.y+z@", "1.2.3.4", "256.1.1.1", "1.2.3", ".", " ", "-", "4111 1111 1111 1111", "4111111111111112",
          "+1 (555) 010-9999", "+", "(", "12", "é", "\n", "a"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_formal_kinds_equal_their_patterns(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    expected = [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]
    assert [s[:3] for s in personal_data.find_spans(text) if s.kind in rules] == expected


def test_checksums_context_and_redaction():
    text = "Mail jo@x.org, pay to GB82 WEST 1234 5698 7654 32. My ssn: 123-45-6789."
    assert personal_data.redact(text) == "Mail <EMAIL>, pay to <IBAN>. My ssn: <SSN>."
    assert personal_data.redact("Part 123-45-6789") == "Part 123-45-6789" and personal_data.redact(None) is None
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_accounts_end_where_their_country_ends_them():
    # Published example accounts, not those of people.
    spain, austria, norway = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947"
    for text in (f"{spain} BIC CAIXESBB", f"{spain} 2024", f"{spain} {austria} {norway} EUR", f"REF12 AB12 CDEF {spain} BIC",
                 f"{austria.replace(' ', '')} BIC"):
        found = [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind == "iban"]
        assert found == [a for a in (spain, austria, norway, austria.replace(" ", "")) if a in text], text
    assert personal_data.redact(f"Pay to {spain} BIC X") == "Pay to <IBAN> BIC X"


# ---------------------------------------------------------------- pipeline

def test_repeated_rows_stay_once_and_are_mixed_one_by_one(spark, odd_dir):
    text = " ".join(_words(7, 50))
    rows = [(1, text), (1, text), (2, text), (3, " ".join(_words(8, 50))), (3, " ".join(_words(9, 50)))]
    docs = spark.createDataFrame([(k, t, "en", "s", 0, 0, "") for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, copies int, component_id string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, odd_dir).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([rows[0], *rows[3:]])
    mixed = corpus_pipeline.mix_sources(spark, docs, odd_dir)
    assert [r["copies"] for r in mixed.collect()] == [1] * 5


def test_pipeline_on_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), odd_dir)
        assert empty.count() == 0 and empty.columns[:5] == corpus_pipeline.COLUMNS, name
    assert 0 < corpus_pipeline.run(spark, odd_dir).count() < docs.count()
