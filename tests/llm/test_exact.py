"""Operators against plain versions of what they compute."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from orderlake.llm import encoding, fingerprints, html_text, packing, personal_data, quality_rules, secrets, simhash


def test_encoding_equals_the_library(spark, tokenizer_dir, sf0001):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += ["a  b   c\n\n d \n e", "x<|endoftext|>y", "it's 's §'s", "a\x85b\xa0c\x1cd　e", " lead, trail ", "\n", "", "é é\r\nx\t\ty"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain, ours = Tokenizer.from_file(f"{tokenizer_dir}/{name}"), encoding.encoder(f"{tokenizer_dir}/{name}")
        for text in texts:
            ids = plain.encode(text, add_special_tokens=False).ids
            assert ours.encode(text) == ids
            assert ours.round_trip(text) == (len(ids), " ".join(map(str, ids)), plain.decode(ids, skip_special_tokens=False))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(150)]
    values = sorted({b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 3))) for b in base for _ in range(12)})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    groups = {r.fp % (1 << 64): r.grp for r in simhash.fingerprint_groups(spark.createDataFrame(signed, "fp long")).collect()}
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= simhash.MAX_BITS:
                root[find(b)] = find(a)
    ours, plain = defaultdict(set), defaultdict(set)
    for v in values:
        ours[groups[v]].add(v)
        plain[find(v)].add(v)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, plain.values()))


def test_large_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    monkeypatch.setattr(simhash, "PROBE", 1)
    chain = [0]
    for i in range(60):
        chain.append(chain[-1] ^ (1 << i))
    groups = simhash.fingerprint_groups(spark.createDataFrame([(v,) for v in chain], "fp long"))
    assert groups.select("grp").distinct().count() == 1


def test_packing_is_gapless_and_near_its_bound(spark):
    rng = random.Random(3)
    pieces = spark.createDataFrame([(i, rng.choice([rng.randint(1, 2048), 2048, 700])) for i in range(3000)], "doc_id long, length long")
    rows = packing.pack_pieces(pieces, group_pieces=500).toPandas()
    assert sorted(rows.doc_id) == list(range(3000))
    ordered = rows.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 2048
    assert rows.sequence_id.nunique() <= 1.01 * packing.sequences_needed(rows.length.to_numpy()) + 1


def test_secrets_equal_regular_expressions(spark):
    # The credentials in this test are random characters made up here.
    rng = random.Random(1)
    words = ["token", "=", ":", " ", '"', "API_key", "passwd", "secret", "AKIA", "ABCDEF0123456789", "deadbeef" * 3, "é", "\U0001f600", "x-1", "\n"]
    texts = ["".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(400)]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        found = []
        for i, rule in enumerate(secrets.BASE_RULES):
            found += [(m.start(), i, rule.kind, m.end()) for m in re.finditer(rule.pattern, texts[row.doc_id]) if len(m[rule.group]) >= rule.least]
        assert row.base_sha256 == sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)).encode()).hexdigest()


def test_trigram_queries_follow_from_expressions():
    assert secrets.trigram_query("(abcd|xyz)[0-9]+") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert secrets.trigram_query("[a-f]{8}") == []
    assert secrets.trigram_query("ab(cd)?ef") == [frozenset({"abc", "bcd", "cde", "def"}), frozenset({"abe", "bef"})]


def test_emails_equal_the_regular_expression():
    # The addresses in this test are random characters made up here.
    rng = random.Random(2)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(rng.choices(["a", "b", "@", "@", ".", "_", "-", " ", "1"], k=rng.randint(1, 20)))
        assert [s[1:] for s in personal_data.base_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)]


def test_personal_data_is_masked(spark):
    # The address and the card number are made up; the number only passes its checksum.
    docs = spark.createDataFrame([(1, "Mail me@example.org now, card 4111 1111 1111 1111.", 50)], "doc_id long, text string, n_chars long")
    row = personal_data.mask_personal_data(docs).first()
    assert row.text == "Mail <EMAIL> now, card <CARD>." and row.n_chars == len(row.text)


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_junk_alone_in_its_source_is_an_outlier(spark):
    # The junk in this test is made up of random symbols and capitals.
    rng = random.Random(6)
    words = ["the", "river", "runs", "slowly", "past", "old", "houses", "and", "gardens", "while", "people", "walk,", "talk.", "Later", "they", "return"]
    docs = [(i, " ".join(rng.choices(words, k=120)), "en", "large") for i in range(200)]
    docs += [(200, " ".join(rng.choices(words, k=120)), "en", "small")]
    docs += [(201 + i, " ".join("".join(rng.choices("#$%&|<>ABCXYZ", k=6)) for _ in range(60)), "en", source) for i, source in enumerate(["one", "two", "two", None])]
    kept = {r.doc_id for r in quality_rules.judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert 200 in kept
    assert kept.isdisjoint(range(201, 205))


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    rng = random.Random(7)
    lines = [" ".join(rng.choice(["ab", "cde", "fg.", "hijk,", "é"]) for _ in range(30)) for _ in range(40)]
    text, changed = "\n".join(lines), "\n".join([*lines[:10], lines[10] + " more", *lines[11:]])
    moved = "\n".join([*lines[20:], *lines[:20]])
    other = " ".join(rng.choice(["xx", "yyy.", "zz"]) for _ in range(500))
    rows = [(1, text, text, changed), (2, None, "", "a"), (None, text, other, None), (4, text, moved, text[:100]), (4, text, moved, text[:100])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, fingerprint string")
    found = fingerprints.compare_versions(docs, {"one": "a", "two": "fingerprint"}).collect()
    read = fingerprints.Tree.read
    for row, (_, text_, one, two) in zip(found, rows, strict=True):
        for version, value in ((row.one, one), (row.two, two)):
            assert version.likeness == fingerprints.likeness(read(row.fingerprint), read(version.fingerprint))
            assert (version.likeness == 1.0) == (row.fingerprint == version.fingerprint) == ((text_ or "") == (value or ""))
            assert 0 <= version.likeness <= 1
    assert found[0].two.edit_start == sum(len(line) + 1 for line in lines[:10]) and found[0].one.edit_start is None
    assert found[0].two.likeness > 0.98 and found[2].one.likeness < 0.1 and found[3].one.likeness > 0.9


def test_wrapper_finds_the_article_without_an_article_element():
    page = "<body><div class=top><ul><li><a>Home</a><li><a>News</a></ul></div><div class=x1><h1>Title {0}</h1><p>Long <b>bo</b>dy {0} &amp; more words to read here<p>Second part {0} of it</div><div class=comments><p>reader {0}</div><div class=x9>Same words on each page</div>"
    pages = [page.format(i) for i in range(6)]
    wrapper = html_text.Wrapper()
    for html in pages:
        found = html_text.page_wrapper(html_text.text_blocks(html))
        wrapper = html_text.merge(wrapper, found) if wrapper.pages else found
    assert html_text.main_text(pages[2], html_text._dumps(wrapper)) == "Title 2\n\nLong body 2 & more words to read here\n\nSecond part 2 of it"


def _host_text(pages: list[str], page: str) -> str:
    wrapper = html_text.Wrapper()
    for html in pages:
        found = html_text.page_wrapper(html_text.text_blocks(html))
        wrapper = html_text.merge(wrapper, found) if wrapper.pages else found
    return html_text.main_text(page, html_text._dumps(wrapper))


def test_only_the_wrapper_tells_the_hosts_own_text_from_the_article():
    """Nothing but its being the same on every page marks the line before the article's end."""
    pages = [f"<body><article><h1>Title {i}</h1><p>Body {i} has words of its own</p><div>This line is on every page</div></article><article><p>Short note {i}</p></article>" for i in range(6)]
    assert _host_text(pages, pages[2]) == "Title 2\n\nBody 2 has words of its own\n\nShort note 2"
    assert "This line is on every page" in _host_text(pages[2:3], pages[2])


def test_wrappers_of_pages_with_names_of_their_own_stay_small():
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    pages = [f"<body><article class={letters(i)}><p class=p{letters(i)}>Text {i}</p><h2>More {i}</h2></article>" for i in range(1000)]
    wrapper = html_text.Wrapper()
    for html in pages:
        found = html_text.page_wrapper(html_text.text_blocks(html))
        wrapper = html_text.merge(wrapper, found) if wrapper.pages else found
    assert len(wrapper.slots) <= html_text.KNOWN_SLOTS
    assert html_text.main_text(pages[7], html_text._dumps(wrapper)) == "Text 7\n\nMore 7"


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        _, _, used = packing.best_fit_decreasing(lengths, 100)
        assert packing.sequences_needed(lengths, 100) <= len(used)
        assert used.sum() == lengths.sum()


def test_cuts_follow_from_the_pairs_in_tokens():
    assert encoding.neighbours_in_tokens({"ab": 0, "bc</w>": 1, "d": 2}, "</w>") == {"ab", "bc"}
    assert encoding.spaces_are_cuts({"ab", "bc"})
    assert not encoding.spaces_are_cuts({"ab", "\u0120b"})


def test_hidden_elements_end_where_the_page_goes_on():
    def texts(html):
        return [text for _, text, _ in html_text.text_blocks(html)]

    assert texts("<head><title>T</title><meta charset=utf-8><body><p>One</p>") == ["One"]
    assert texts("<head><title>T</title><p>One</p>") == ["One"]
    assert texts("<p>One <svg class='i'/>two</p><script src='a.js'/><p>Three</p>") == ["One two", "Three"]
    assert texts("<p>One</p><select><option>a<option>b<p>Two</p><object data=x><p>Three</p>") == ["One", "Two", "Three"]
    assert texts("<p>One</p><object><svg>a<svg>b</svg>c</svg>d</object><p>Two</p><script>var a = '<p>no</p>'") == ["One", "Two"]


def _main_texts(pages):
    wrapper = html_text.Wrapper()
    for html in pages:
        found = html_text.page_wrapper(html_text.text_blocks(html))
        wrapper = html_text.merge(wrapper, found) if wrapper.pages else found
    return [html_text.main_text(html, html_text._dumps(wrapper)) for html in pages]


def test_rare_layouts_of_a_host_keep_their_article():
    pages = [f"<body><nav>Top</nav><article class=news><p>News {i} with a lot of words</p></article>" for i in range(20)]
    pages += ["<body><nav>Top</nav><article class=review><p>Review</p></article>", "<body><nav>Top</nav><main><p>Main</p></main>"]
    pages += ["<body><div class=x><h1>A title</h1><div class=y><p>" + "Body " * 50 + "</p></div></div>"]
    found = _main_texts(pages)
    assert found[3] == "News 3 with a lot of words"
    assert found[20:] == ["Review", "Main", "A title\n\n" + " ".join(["Body"] * 50)]


def test_names_and_forms_around_an_article_do_not_hide_it():
    article = "<h1>Title</h1><p>Some words of the article</p>"
    around = "<div class='site-footer'>Below</div><div class='cookie-banner'>Cookies</div>"
    for page in (
        f"<div class='has-sidebar'><article>{article}</article>{around}</div>",
        f"<article class='post category-social'>{article}</article>{around}",
        f"<article class='social'>{article}</article>{around}",
        f"<form id=page><div class=x>{article}</div>{around}</form>",
        f"<div class='sidebar'><div class=x>{article}</div>{around}</div>",
        f"<div class=x>{article}</div><div class=comments><article><p>{'A long comment. ' * 20}</p></article></div>{around}",
    ):
        assert _main_texts([f"<body>{page}"]) == ["Title\n\nSome words of the article"], page
