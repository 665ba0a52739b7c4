"""Operators that compare texts, pages or URLs with each other, against brute force.

Every text, address, number and page here is made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lendflow.llm import near_duplicates, personal_data, repeated_text, url_filter
from lendflow.llm.article_text import extract_articles
from lendflow.llm.components import connected_components
from lendflow.llm.fingerprints import simhash
from lendflow.llm.golay import KeySteps, nearest_codeword
from lendflow.llm.labelled_urls import labelled_urls
from lendflow.llm.queries import judged_urls
from lendflow.llm.url_filter import UrlRule


def frame(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_steps_lead_to_the_keys_of_all_words_nearby():
    for word in np.random.default_rng(0).integers(0, 1 << 21, 40).astype(np.uint32):
        near = [word ^ (1 << a) ^ (1 << b) for a in range(21) for b in range(a)]
        near += [word ^ (1 << a) for a in range(21)]
        own = nearest_codeword(np.array([word]))
        keys = (own[:, None] ^ KeySteps(21, 2)(np.array([word])))[0]
        assert set(keys) | set(own) == set(nearest_codeword(np.array(near, np.uint32))) | set(own)


def test_unrelated_fingerprints_rarely_meet():
    """Fingerprints within three bits always share a key; of unrelated ones, few ever do."""
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    flips = np.zeros_like(prints)
    for _ in range(3):
        flips ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    keys, rows = near_duplicates.lookup_keys(prints)
    assert len(keys) < 140 * len(prints)
    stored, owners = near_duplicates.stored_keys(prints ^ flips)
    order = np.argsort(stored)
    stored, owners = stored[order], owners[order]
    first, last = (np.searchsorted(stored, keys, side) for side in ("left", "right"))
    hit = np.repeat(rows, last - first)
    places = np.concatenate([np.arange(a, b) for a, b in zip(first, last, strict=True) if a < b])
    assert set(hit[owners[places] == hit]) == set(range(len(prints)))
    assert (owners[places] != hit).sum() < len(prints)


def test_fingerprints_within_three_bits_are_linked(spark):
    random.seed(4)
    centres = [random.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum(1 << b for b in random.sample(range(64), k)) for c in centres for k in (0, 1, 2, 3, 3, 4)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = near_duplicates.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"))
    expected = {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    assert set(map(tuple, found.collect())) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 120)] + [(7, 7), (1, 0)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 120)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    docs = frame(spark, [text, text, text.upper(), "other words", None, "", text], [5, 5, 3, 8, 9, None, None])
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect() if r.doc_id}
    assert groups == {5: 3, 3: 3, 8: 8, 9: 9}
    assert sorted(r.doc_id for r in near_duplicates.keep_one_per_group(docs).collect()) == [3, 8, 9]
    repeated = frame(spark, [text, text], [1, 1])
    assert near_duplicates.keep_one_per_group(repeated).count() == 1
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    assert simhash(b" \n", 3) == 0


def _without_repeats(texts, window):
    counts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                gone[i : i + window] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def test_repeated_strings_go_to_the_byte(spark):
    random.seed(5)
    stock = ["".join(random.choices("abcdé ", k=200)) for _ in range(4)]
    texts = ["a" * 90, "ab" * 60, None, "", stock[0], stock[0]]
    for _ in range(80):
        cuts = [(random.choice(stock), random.randint(0, 150)) for _ in range(random.randint(0, 4))]
        texts.append("x".join(s[a : a + random.randint(10, 90)] for s, a in cuts))
    rows = repeated_text.remove_repeated_text(frame(spark, texts), window=40).orderBy("doc_id").collect()
    expected = list(_without_repeats([(t or "").encode() for t in texts], 40))
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == expected


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_matches_plain_expressions(spark):
    random.seed(6)
    parts = ["1", "25", "256", ".", "@", "a", "b.c", "-", "+", "_", " ", "4111 1111 1111 1111", "x@y.zz", "😀", "\n"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(500)]
    texts += [None, "", "1" * 20_000, "a." * 10_000 + "@", "+1" + " " * 20_000]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern) in enumerate(PLAIN.items())
            for m in (re.finditer(pattern, text or "") if len(text or "") < 5000 else ())
            if _valid(kind, m[0])
        ]
        found = [(s.kind, s.start, s.end) for s in row.spans if s.kind in PLAIN]
        assert found == [(kind, start, end) for start, _, end, kind in sorted(expected)]


def test_known_neighbours_reveal_unknown_identifiers(spark):
    known = [f"please call mobile number +49 30 12{i}678 now" for i in range(9)]
    texts = [*known, "please call mobile number 0301-234-5678 now", "see page number 123456 there"]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in row.spans] for row in rows] == [["phone"]] * 9 + [["identifier"], []]


def test_one_word_labels_reveal_unknown_identifiers(spark):
    # Made-up numbers after a label that follows varying text or starts a line.
    known = [f"{word} Tel: +49 30 12{i}678" for i, word in enumerate(["office", "home", "shop", "desk", "hotel", "bank"])]
    lines = [f"first line {i}\nContact: +49 40 55{i}678" for i in range(6)]
    texts = [*known, *lines, "garage Tel: 0301-234-5678", "Tel: 0301-234-5679", "Contact: 0301-234-5670", "page 123456"]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in row.spans] for row in rows] == [["phone"]] * 12 + [["identifier"]] * 3 + [[]]


def test_longest_rule_decides_before_the_classifier(spark):
    rules = (UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "com", "/de/"))
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/fr": ("example.org", "/fr", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in urls], "url string, host string")
    for row in url_filter.judge_urls(pages, None, rules).collect():
        assert (row.host, row.path, row.rule, row.verdict) == urls[row.url]


def test_classifier_holds_on_urls_it_has_not_seen(spark):
    random.seed(7)
    bad, good = ["casino", "pills", "spamfarm"], ["garden", "library", "physics", "museum"]
    rows = [
        (f"http://{random.choice(kind)}{random.randint(0, 999)}.example.net/{random.randint(0, 99)}", kind is bad)
        for kind in random.choices([bad, good], k=600)
    ]
    model = url_filter.fit_url_model(spark.createDataFrame(rows[:400], "url string, unwanted boolean"))
    held_out = spark.createDataFrame(rows[400:], "url string, unwanted boolean")
    judged = url_filter.judge_urls(held_out, model).collect()
    assert sum((row.verdict == "block") == row.unwanted for row in judged) >= 0.95 * len(judged)
    assert url_filter.fit_url_model(held_out.limit(0)) is None


def test_labelled_urls_teach_names_left_out_of_training(spark):
    fold = F.pmod(F.xxhash64("name"), F.lit(4))
    labelled = labelled_urls(spark)
    model = url_filter.fit_url_model(labelled.where(fold > 0))
    judged = url_filter.judge_urls(labelled.where(fold == 0), model).collect()
    for unwanted, least in ((True, 0.7), (False, 0.9)):
        right = [(row.verdict == "block") == unwanted for row in judged if row.unwanted == unwanted]
        assert sum(right) >= least * len(right)


def test_unwanted_sites_of_several_kinds_are_blocked(spark, tmp_path):
    # Made-up addresses, none of them in the labelled table.
    unwanted = ["pokerstarclub.net", "escortservice.net", "malwarehost.net", "phishing-login.net"]
    wanted = ["gardenclub.net", "cityschool.net"]
    rows = [(i, f"http://{host}/a") for i, host in enumerate(unwanted + wanted)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = {row.host: row.verdict for row in judged_urls(spark, str(tmp_path)).collect()}
    assert verdicts == dict.fromkeys(unwanted, "block") | dict.fromkeys(wanted, "allow")


PAGE = """<html><body class="has-sidebar"><header>Site</header><div class="main-menu"><a href="/">Home</a></div>
<div id="cookie-notice">We use cookies for a great many purposes, all of them explained here.</div>
<div class="post-{n} content"><h1>Title {n} &amp; more</h1><p>Some <b>bo</b>ld text\n that   runs on for a while.
<p>{body}<script>if (a < b) {{}}</script><div class="ad">Buy now</div></div>
<div id="comments"><p>A reader writes a long comment that must not count as the article.</div>
<footer>Imprint</footer>"""


@pytest.mark.parametrize("url", ["http://a.example/1", None])
def test_article_is_read_without_its_surroundings(spark, url):
    bodies = ["A second paragraph of the article.", "Short.", ""]
    pages = [(i, url, PAGE.format(n=i, body=body)) for i, body in enumerate(bodies)]
    rows = [*pages, (8, url, None), (9, url, "")]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {row.page_id: row.article_text for row in found.collect()}
    lead = "Title {} & more Some bold text that runs on for a while. {}"
    assert texts == {i: lead.format(i, body).strip() for i, body in enumerate(bodies)} | {8: "", 9: ""}


def test_article_keeps_all_its_parts(spark):
    lead, text = "The lead says what follows.", "The text is longer than its lead. " * 9
    parts = f"<div class=lead>{lead}</div><div class=text>{text}</div>"
    pages = {
        "http://a.example/1": f"<body><div class=content>{parts}</div>",
        "http://b.example/1": f"<body><article><div><div>{parts}</div></div></article>",
        # The other pages of this host have no lead.
        "http://c.example/1": f"<body><div class=content><div class=lead>{text}</div><div class=text>{text}</div></div>",
        "http://d.example/1": f"<p>{lead}<p>{text}",
    }
    rows = [*pages.items(), *((f"http://c.example/{i}", f"<body><div class=content><div class=text>{text}</div></div>") for i in (2, 3, 4))]
    found = extract_articles(spark.createDataFrame(rows, "url string, html string")).collect()
    texts = {row.url: row.article_text for row in found}
    whole = f"{lead} {text}".strip()
    assert [texts[url] for url in pages] == [whole, whole, f"{text}{text}".strip(), whole]
    assert texts["http://c.example/2"] == text.strip()


def test_article_drops_marked_paragraphs_and_nothing_else(spark):
    text = "Words of the article. " * 30
    pages = {
        f"<body><div class=content><div class=lead>A short lead.</div><div class=text>{text}</div></div>": f"A short lead. {text}",
        "<body><article><a href=x>All of it is a link</a></article><p>Imprint": "All of it is a link",
        f"<article><p class='cookie-notice'>We use cookies<p>{text}<p class=advert>Buy</p>End</article>": f"{text}End",
        f"<article><ul><li class=ad>Buy<li>{text}</ul>an <b class=header>important</b> word</article>": f"{text}an important word",
        f"<article>{text}<span class=ad>Buy now</span> and more</article>": f"{text} and more",
    }
    rows = [(f"http://h{i}.example/", page, "x", "y") for i, page in enumerate(pages)]
    docs = spark.createDataFrame(rows, "url string, html string, winning_host string, packed_page string")
    found = extract_articles(docs).collect()
    assert {row.html: row.article_text for row in found} == {p: " ".join(t.split()) for p, t in pages.items()}
    assert {(row.winning_host, row.packed_page) for row in found} == {("x", "y")}


def test_a_log_full_of_addresses_takes_seconds(spark):
    # Made-up log lines, each with an address, a date that is none, and a number without a format.
    lines = [f"10.{i % 200}.3.{i % 250} id 77{i:06d}" for i in range(30_000)]
    (row,) = personal_data.find_personal_data(frame(spark, ["\n".join(lines)])).collect()
    at, expected = 0, []
    for line in lines:
        expected.append((at, at + line.index(" ")))
        at += len(line) + 1
    assert [(s.start, s.end) for s in row.spans if s.kind == "ip"] == expected


def test_groups_may_have_any_id_column(spark):
    docs = spark.createDataFrame([(2, "a b c", 1), (1, "a b c", 2), (3, "x y", 3)], "id long, text string, text_hash long")
    assert sorted(row.id for row in near_duplicates.keep_one_per_group(docs, id="id").collect()) == [1, 3]


def test_groups_match_a_plain_search(spark):
    random.seed(9)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(random.choices(words, k=60)) for _ in range(12)] + [None, "", "A  b", "a b"]
    for text in texts[:12]:
        texts += [text.replace("w1 ", "v "), text + " end", text.upper()]
    prints = [_plain_print(text or "") for text in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(int(row.fingerprint, 16), row.component_id) for row in rows] == list(zip(prints, least, strict=True))


def _plain_print(text):
    lowered = text.translate({i: i + 32 for i in range(65, 91)})
    own = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
