"""Text operators against brute-force versions, on rows made up for each test."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import (byte_pairs, components, decontamination, html_text, near_duplicates, personal_data, quality_rules,
                          token_store, toxicity, url_filter, warc_derivatives)
from tests.helpers import broadcast_joins

TEXTS = "doc_id long, text string, source string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(parts, count, longest, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, longest))) for _ in range(count)]


def frame(spark, texts):
    return spark.createDataFrame([(at, text, "made up") for at, text in enumerate(texts)], TEXTS).repartition(3)


def test_tree_encoding_equals_the_library_and_decodes_back(spark):
    texts = random_texts(["a", "b ", " ", "  ", "\n", "'", "re", "'s", "1", "é", "漢", "! ", "the "], 1500, 50)
    with open(vocabulary(byte_pairs.RANKS), "rb") as file:
        tree = byte_pairs.TreeEncoder(file.read(), leaf_chars=5)
    assert all(tree.encode(text) == tree.leaf.encode_ordinary(text) for text in texts)
    odd = [None, "", "x" * 50_000, "word " * 20_000, *texts[:50]]
    rows = byte_pairs.with_decoded(byte_pairs.with_tokens(frame(spark, odd), vocabulary(byte_pairs.RANKS)),
                                   vocabulary(byte_pairs.RANKS)).collect()
    assert {row["doc_id"]: bytes(row["decoded"]).decode() for row in rows} == {at: text or "" for at, text in enumerate(odd)}
    assert rows[0]["source"] == "made up"


@pytest.mark.parametrize("width", [1, 7, 16, 17])
def test_packed_ids_are_read_back_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 999).astype(np.uint32)
    packed = token_store.pack(ids, width)
    assert len(packed) == -(-999 * width // 8)
    assert (token_store.unpack(packed, width, 123, 777) == ids[123:777]).all()


def test_token_store_round_trip(spark, out_dir):
    texts = [None, "", "a  b", "é, word, word", "<|endoftext|>", *random_texts(["a", " ", "Bc, ", "\n", "'s", "²", "é"], 200, 30)]
    width = token_store.write_tokens(frame(spark, texts), out_dir + "/store", vocabulary(token_store.VOCABULARY), block_tokens=50)
    store = token_store.read_tokens(spark, out_dir + "/store")
    rows = sorted(token_store.document_checksums(store, width).collect())
    library = token_store.PieceEncoder(open(vocabulary(token_store.VOCABULARY), encoding="utf-8").read()).tokenizer
    wanted = [library.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    assert [row["n_tokens"] for row in rows] == [len(ids) for ids in wanted]
    assert [row["start"] for row in rows] == np.cumsum([0, *map(len, wanted)])[:-1].tolist()
    assert token_store.read_document(spark, out_dir + "/store", width, 3).tolist() == wanted[3]


def test_words_are_encoded_once_also_beside_wide_spaces():
    encoder = token_store.PieceEncoder(open(vocabulary(token_store.VOCABULARY), encoding="utf-8").read())
    for text in ("one two  three two", "été two \n three", " two three\t", "  "):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoder.memo) == {"two"}


def test_variants_of_fingerprints_are_never_broadcast(spark):
    prints = spark.createDataFrame([(0,), (7,), (1 << 40,), (-1,)], "fingerprint long")
    pairs = near_duplicates.close_pairs(prints, max_bits=3)
    assert sorted(map(tuple, pairs.collect())) == [(0, 7), (0, 1 << 40)]
    assert not broadcast_joins(pairs)


def test_simhash_components_match_all_pairs(spark):
    base = "the quick brown fox jumps over the lazy dog while seven grey geese look on".split()
    rng = random.Random(2)
    texts = [None, "", "one", " ".join(base), " ".join(base)]
    for _ in range(150):
        words = base * 6
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("abcdef")
        texts.append(" ".join(words))
    rows = near_duplicates.simhash_components(frame(spark, texts)).collect()
    prints = [near_duplicates.fingerprint(text, 3) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, first in enumerate(prints):
            for b, second in enumerate(prints):
                if (first ^ second).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {row["doc_id"]: row["component_id"] for row in rows} == dict(enumerate(group))
    assert len(set(group)) < len(texts)


def test_components_of_a_long_chain_and_of_nothing(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row["component"] for row in components.connected_components(links).collect()} == {0}
    assert components.connected_components(links.limit(0)).count() == 0


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {at + step for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measurements_and_ablations(spark):
    texts = [None, "", "a b c " * 5000, *random_texts(["a", "b", " ", "\n", "\x0b", "é", "#", " a b c ", "\na b\n"], 800, 40)]
    ledger = quality_rules.rule_ledger(frame(spark, texts)).cache()
    for row in ledger.collect():
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == measured(texts[row["doc_id"]])
    counts = {row["rule"]: row for row in quality_rules.ablations(ledger, "base").collect()}
    few, repeated = (ledger.where(quality_rules.RULES[rule]) for rule in quality_rules.BASE)
    assert counts["few_words"]["fail"] == few.count()
    assert counts["few_words"]["fail_only_this"] == few.count() - few.where(quality_rules.RULES["repeated_words"]).count()
    assert counts["repeated_words"]["fail"] == repeated.count()


def test_checked_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = ["mail a@b.co or +1 (555) 123-4567.", "from 1.2.3.4 to 999.1.1.1", "card 4111 1111 1111 1111!", "4111111111111112",
             None, "", "1" * 100_000, "a" * 30_000 + "@b.c", "é a_b@c.d_e@f.g"]
    rows = personal_data.with_spans(frame(spark, texts)).select("doc_id", personal_data.written(F.col("checked")).alias("s")).collect()
    assert dict(map(tuple, rows)) == {
        0: "email:5:11,phone:15:32", 1: "ip:5:12", 2: "card:5:24", 3: "", 4: "", 5: "", 6: "", 7: "email:0:30004",
        8: "email:2:9,email:9:15"}
    redacted = personal_data.redact(frame(spark, texts), personal_data.SpanModel())
    found = {row["doc_id"]: row["text"] for row in redacted.collect()}
    assert found[0] == "mail [EMAIL] or [PHONE]." and found[3] == texts[3] and found[4] is None and found[5] == ""


def test_trees_accept_secrets_and_leave_plain_numbers(spark):
    rng = random.Random(4)
    texts = []
    for at in range(600):  # made-up secrets
        key = "".join(rng.choice("abcdef0123456789") for _ in range(24))
        texts.append(f'then token = "{key}" and so on' if at % 2 else f"see version {rng.randint(1, 9)}.0 of it")
    docs = frame(spark, texts)
    rows = personal_data.private_spans(docs, personal_data.fit_spans(docs)).select("doc_id", F.size("spans").alias("n")).collect()
    assert all(row["n"] == row["doc_id"] % 2 for row in rows)


def test_toxicity_learns_stems(spark):
    rng = random.Random(3)
    ordinary = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for at in range(900):
        words = [rng.choice(ordinary) for _ in range(30)]
        if at % 3 == 0:  # made-up insults
            words[rng.randrange(30)] = "zwog" + rng.choice(ordinary)
        rows.append((at, " ".join(words), int(at % 3 == 0), at % 7 == 0))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int, calibrate boolean")
    model = toxicity.fit_toxicity(data.where("doc_id < 700"))
    scored = data.where("doc_id >= 700").select("toxic", toxicity.toxicity_score(spark, model, "text").alias("score")).collect()
    assert sum((row["score"] >= 0.3) == row["toxic"] for row in scored) > 0.95 * len(scored)
    odd = frame(spark, [None, ""]).select(toxicity.toxicity_score(spark, model, "text").alias("score")).collect()
    assert all(0 <= row["score"] <= 1 for row in odd)
    empty = toxicity.fit_toxicity(data.limit(0))
    assert 0 <= empty.probability(empty.features(["any"], toxicity.WordMemo()))[0] <= 1


def test_toxicity_is_the_same_however_few_ngrams_fit_in_memory(spark):
    rng = random.Random(4)
    ordinary = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(200)]
    texts = [" ".join([*rng.choices(ordinary, k=12), *["zwog" + rng.choice(ordinary)] * (at % 3 == 0)])  # made-up insults
             for at in range(300)]
    rows = [(at, text, int(at % 3 == 0), at % 7 == 0) for at, text in enumerate(texts)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int, calibrate boolean")
    docs = frame(spark, [*texts, texts[0], "never seen qqq", None, ""])
    scores = []
    for entries in (1_000_000, 100):
        model = toxicity.fit_toxicity(data, max_entries=entries)
        assert len(model.keys) <= entries
        scores.append([row["score"] for row in toxicity.with_toxicity(docs, model).orderBy("doc_id").collect()])
    assert len(scores[1]) == 304
    assert scores[1] == pytest.approx(scores[0], abs=1e-4)


def test_leaks_are_found_when_reworded_and_clean_texts_are_not(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    items = [(at, " ".join(rng.choice(words) for _ in range(30))) for at in range(20)]
    texts = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(100)]
    for at in range(20):
        said = items[at][1].split()
        if at % 2:
            del said[5], said[15], said[20]
        texts[at] = texts[at][:600] + " " + ", ".join(said).upper() + " " + texts[at][600:]
    docs = frame(spark, [*texts, None, ""])
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(at, at) for at in range(20)}


def test_main_text_leaves_furniture_out():
    page = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies, really.</div><div id=content><h1>Head&amp;line</h1><p>First, a <b>bold</b> start<br>here.
    <p>Second one, long enough to count.</div><div class="comments"><p>I disagree, with all of it, entirely.</div>
    <aside>More</aside><form>Name</form><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "Head&line First, a bold start here. Second one, long enough to count."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""


def test_copied_passages_are_leaks_without_their_answer(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    items = [[rng.choice(words) for _ in range(30)] for _ in range(6)]
    said = [*items[:3], *(item[:4] + item[7:15] + item[18:] for item in items[3:])]  # the last three are reworded
    texts = [" ".join([*rng.choices(words, k=100), *item, *rng.choices(words, k=100)]) for item in said]
    texts[5] = texts[5].replace(" ".join(said[5]), " ".join(said[5]) + " answer5 stands here")
    benchmark = [(at, " ".join(item), f"answer{at} stands here") for at, item in enumerate(items)]
    found = decontamination.benchmark_leaks(frame(spark, texts), spark.createDataFrame(benchmark, "item_id long, text string, answer string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(0, 0), (1, 1), (2, 2), (5, 5)}


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><p>{0}</p><p>{1}</p></div><div class="sidebar">Other things</div>',
    '<article class="post category-advertising"><p>{0}</p><p>{1}</p></article><div class="ad">Buy this</div>',
    '<div id="social-wrapper"><div class="ad">Buy this</div><main><p>{0}</p><p>{1}</p></main></div>',
    '<form id="page"><div class="menu">Menu</div><article><p>{0}</p><p>{1}</p></article></form>',
    '<article><p>{0}</p><p>{1}</p><div id="comments"><article class="comment"><p>No, never.</p></article></div></article>',
    '<div class="post has-comments"><p>{0}</p><p>{1}</p><div id="comments"><p>' + "No, never. " * 50 + '</p></div></div>',
    '<div><p>{0}</p><p>{1}</p></div><ol class="comments"><li><article class="comment">' + "No. " * 99 + '</article></ol>',
])
def test_names_of_furniture_do_not_hide_the_article(page):
    said = "The first paragraph, which says a lot.", "The second one, which adds to it."
    assert html_text.main_text("<html><body>" + page.format(*said) + "</body></html>") == " ".join(said)


def test_short_sections_and_bare_text_beside_the_best_element_stay():
    long = "A long section, with many words, and commas, too. " * 20
    page = f"""<body><div id=page>Bare text, with <a href=x>a link</a>, first.<div><p>{long}</p><p>{long}</p></div>
    <div><p>A short end.</p></div><div><a href=y>More</a> <a href=z>of this</a></div><a href=w>Next page</a></div></body>"""
    assert html_text.main_text(page) == " ".join(f"Bare text, with a link, first. {long} {long} A short end.".split())


def test_url_rules_and_word_cuts(spark):
    rows = [(1, "http://WWW.example.com/en/1?x", ""), (2, "https://a.example.com/en/", ""), (3, "http://x.net/es/", ""),
            (4, "http://freecasinobets.org/", ""), (5, "http://citynews.org/open", None), (6, None, None), (7, "no scheme", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    found = {row["page_id"]: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert [found[at]["rule"] for at in range(1, 8)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None]
    assert [found[at]["verdict"] for at in range(1, 6)] == ["allow", "block", "block", "block", "allow"]
    assert (found[1]["host"], found[1]["path"], found[6]["host"], found[7]["path"]) == ("www.example.com", "/en/1", "", "")


def test_rare_words_of_a_large_crawl_keep_host_names_whole(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    many = ["q" + "".join(letters[at // 26 ** k % 26] for k in range(4)) for at in range(120_000)]  # made-up words
    rows = [(at, f"http://site{at}.org/", " ".join(many[at::10] * 2)) for at in range(10)]
    rows += [(10, "http://alphabets.org/", "alphabets"), (11, "http://essex.org/", "essex"), (12, "http://freebets.org/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row["page_id"]: row["verdict"] for row in url_filter.judge_urls(pages, {}).collect()}
    assert len(found) == 13
    assert (found[10], found[11], found[12]) == ("allow", "allow", "block")


def test_warc_derivatives_point_to_their_response(spark):
    body = "<title>T</title><script>x</script><p>One &amp; two</p>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: made-up\r\n\r\n{body}"
    record = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Target-URI: http://a\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n"
    rows = [(bytearray(record.encode()),), (None,), (bytearray(b"WARC/1.0\r\nWARC-Type: request\r\n\r\n"),)]
    found = warc_derivatives.derive_records(spark.createDataFrame(rows, "record binary")).collect()
    assert [(row["warc_type"], row["refers_to"], row["target_uri"]) for row in found] == [("metadata", "<urn:x>", "http://a"), ("conversion", "<urn:x>", "http://a")]
    assert found[1]["block"] == "T\nOne & two" and "http-server: made-up" in found[0]["block"]
    assert found[1]["block_digest"] == warc_derivatives.digest(found[1]["block"].encode())
    assert found[0]["payload_digest"] == warc_derivatives.digest(body.encode())


def test_every_section_of_an_article_is_kept():
    long = "A made-up paragraph, long enough to score, that tells of a town, its river, and its mill. "

    def page(body):
        return html_text.main_text(f"<html><body><div id=page>{body}</div></body></html>")

    inner = "<div class=s><div class=inner><p>{}</p></div></div>"
    said = ["First. " + long * 3, "Second. " + long, "Short end."]
    assert page("".join(map(inner.format, said))) == " ".join(" ".join(said).split())
    story = f"<div class=a><div class=b><p>{long}</p><p>{long}</p></div></div>"
    twice = (long * 2).strip()
    assert page(f"<h1>Headline</h1>{story}") == f"Headline {twice}"
    assert page(f"<p><a href=x>A paragraph that is one link</a></p>{story}") == f"A paragraph that is one link {twice}"
    around = "<div class=newsletterbox>Sign up</div><div id=copyright>All ours</div><ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    assert page(story + around) == twice
    advert = f"<div class=ad>{long}</div>"
    assert page(f"{advert}<h1>Headline</h1><article><p>Short.</p></article>") == "Headline Short."
