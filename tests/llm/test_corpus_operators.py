"""Corpus operators against brute force, exact round trips and held-out accuracy.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from attention_curves.llm import (decontaminate, html_text, language_id, license_templates, packing, quality_outliers, range_coder, simhash_dedup,
                                  substring_dedup, token_counts, token_files)

ODD = [None, "", " ", "a", "\n\n", "a" * 700, "ab" * 400, "a  b\t c ", "é…, ß", "x<|endoftext|> y", "</s> <s>", "１２ x", "a , b", "a . b"]
OPERATORS = {
    "licenses": license_templates.scan_licenses, "tokens": token_counts.count_tokens, "quality": quality_outliers.judge_quality,
    "repeats": substring_dedup.remove_repeats, "near copies": simhash_dedup.near_duplicates,
    "leaks": lambda docs: decontaminate.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "languages": lambda docs: language_id.identify(docs, language_id.train(docs)),
    "packing": lambda docs: packing.pack(token_counts.count_tokens(docs)),
}


@pytest.fixture(scope="module")
def texts():
    r = random.Random(7)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 7))) for _ in range(70)]
    passages = [" ".join(r.choices(words, k=r.randint(5, 60))) for _ in range(20)]
    made = ["\n".join(r.choice([r.choice(passages), " ".join(r.choices(words, k=r.randint(1, 50)))[r.randint(0, 4):]]) for _ in range(r.randint(1, 6)))
            for _ in range(100)]
    made = made + ODD + made[3:5]
    r.shuffle(made)
    return {3 * i: t for i, t in enumerate(made)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 7 == 0 else "s", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, start int").repartition(4).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_repeated_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    twice = docs.union(docs.filter("doc_id < 30"))
    assert OPERATORS[name](twice).count() >= OPERATORS[name](docs).count()


def test_repeated_passages_equal_brute_force(docs, texts):
    first, want = {}, {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substring_dedup.remove_repeats(docs, share=4000).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000


def test_a_string_with_other_text_around_it_is_spread_over_tasks(spark, monkeypatch):
    r = random.Random(9)
    noise = lambda n: "".join(r.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=n))
    # The first string of few bytes that is the least of all windows around it; found by trying.
    texts = [noise(60) for _ in range(400)]
    cores = np.concatenate([substring_dedup.anchors(np.frombuffer(t.encode(), np.uint8), np.array([60]), 50)[0] for t in texts])
    at = int(np.argmin(cores))
    least = next(t[i:i + 12] for t in texts for i in range(49) if substring_dedup._ranks(np.frombuffer(t.encode(), np.uint8), [12])[0][i] == cores[at])
    texts = [noise(45) + least + noise(45) for _ in range(600)]
    ends = "#" * 9
    texts += [ends + t[20:80] + ends for t in texts[:20]] + [ends + t[45:] + ends for t in texts[20:40]] + [t[:57] + ends for t in texts[40:60]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(substring_dedup, "WATCHED", 1)
    frequent = substring_dedup._frequent(docs, 50, 100)
    assert len(frequent) == 1
    dealt = substring_dedup._anchor_positions(docs, 50, 64, frequent).filter("length(packed) > 0").toPandas()
    assert dealt.groupby("share").packed.apply(lambda x: sum(map(len, x))).max() < dealt.packed.map(len).sum() / 8
    got = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(docs, share=6400).collect() if r.n_removed}
    assert got == {**{600 + i: 60 for i in range(20)}, **{620 + i: 57 for i in range(20)}, **{640 + i: 57 for i in range(20)}}


def test_rows_without_an_id_pass_the_removal_of_repeats(spark):
    text = "the same words in every text, and more than fifty bytes of them"
    docs = spark.createDataFrame([(1, text), (2, text), (3, text + " but"), (None, text), (None, text), (None, None)], "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(1, text), (3, " but"), (None, text), (None, text), (None, None)], key=str)


def test_near_copies_equal_brute_force(docs, texts):
    prints = {i: simhash_dedup.fingerprint((t or "").encode()) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()} == group


def test_crowded_buckets_link_as_all_pairs_do():
    r = np.random.default_rng(1)
    prints = np.unique(np.uint64(1) << r.integers(0, 20, 400, np.uint64) | np.uint64(1) << r.integers(0, 20, 400, np.uint64))
    a, b = simhash_dedup.bucket_links(np.zeros(len(prints), np.int64), prints, 4)
    assert len(a) == len(prints) - 1 and len({*a.tolist(), *b.tolist()}) == len(prints)


def test_token_counts_equal_the_tokenizer(docs, texts):
    model = token_counts.WordCounter(token_counts.tokenizer_path("piece_bpe_32k.model"), {}).model
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()} == {i: len(model.encode(t or "")) for i, t in texts.items()}


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path, start = str(tmp_path / "tokens"), 0
    token_files.write_tokens(docs, path)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    tokenizer = Tokenizer.from_file(token_counts.tokenizer_path("byte_bpe_50k.json"))
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], np.uint32).tobytes()
        assert (got[i].start, bytes(got[i].ids), got[i].ids_crc32) == (start, ids, zlib.crc32(ids))
        start += len(ids) // 4


def test_coded_blocks_round_trip_and_show_damage():
    r = np.random.default_rng(2)
    for ids in (r.integers(0, 1 << 16, 9000), r.zipf(1.4, 9000) % 50000, np.zeros(5000, int), np.array([65535])):
        assert (range_coder.decode(range_coder.encode(ids))[:len(ids)] == ids).all()
    block = bytearray(range_coder.encode(r.integers(0, 300, 3000))[0])
    block[-900] ^= 4
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode([bytes(block)])


def test_quality_statistics_equal_a_plain_count(docs, texts):
    for row in quality_outliers.judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert not (row.kept and row.base_failed)


def test_outliers_go_and_ordinary_texts_stay(spark):
    r = random.Random(3)
    plain = [" ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(r.randint(60, 300))) for _ in range(200)]
    noisy = [t.replace(" ", "$$$ ") for t in plain[:10]]
    docs = spark.createDataFrame([(i, t, "xx", "s") for i, t in enumerate(plain + noisy)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_outliers.judge_quality(docs).filter("NOT kept").collect()} == set(range(200, 210))


def test_tightest_three_quarters_of_small_groups(spark):
    """Against all subsets.  The statistics are made up: two that depend on each other, and outliers on one side."""
    r, size = np.random.default_rng(5), len(quality_outliers.NAMES)
    groups = {}
    for g in range(30):
        x = r.normal(size=(12, size))
        x[:, 1] = x[:, 0] + 0.3 * x[:, 1]
        x[:3] += r.uniform(0, 8, size)
        groups[str(g)] = x
    rows = [((g,), ("s",), *map(float, v)) for g, x in groups.items() for v in x]
    names = ", ".join(f"{n} double" for n in quality_outliers.NAMES)
    found = quality_outliers.fit_groups(spark.createDataFrame(rows, f"lang_key struct<lang: string>, source_key struct<source: string>, {names}"))
    least = np.diag([quality_outliers.FEATURES[n][1] ** 2 for n in quality_outliers.NAMES])
    ratios = []
    for row in found.collect():
        x = groups[row.lang_key.lang]
        best = min(np.linalg.det(np.cov(x[list(c)].T, bias=True) + least) for c in combinations(range(12), 9))
        ratios.append(row.determinant / best)
    assert len(ratios) == 30 and min(ratios) > 0.8 and np.median(ratios) < 1.2


def test_many_groups_are_judged_as_few_are(docs, monkeypatch):
    few = sorted(map(tuple, quality_outliers.judge_quality(docs).collect()))
    monkeypatch.setattr(quality_outliers, "SMALL", 0)
    for one, other in zip(few, sorted(map(tuple, quality_outliers.judge_quality(docs).collect())), strict=True):
        assert one == pytest.approx(other)


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).filter("lang IS NOT NULL AND length(text) > 100")
    model = language_id.train(docs.filter("doc_id % 4 != 2"))
    found = language_id.identify(docs.filter("doc_id % 4 = 2"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language():
    model = language_id.Model(["xx"], np.zeros(1), np.zeros((1 << language_id.BITS, 1), np.float32))
    assert [language_id.score(t, model)[0] for t in ("\U0001F600 \U0001F680!", "12", "\U00020000", "a")] == ["und", "und", "xx", "xx"]


def test_leaks_are_found_and_edited_ones_too(spark):
    words = [f"w{i}" for i in range(400)]
    items = spark.createDataFrame([(1, " ".join(words[:60])), (2, " ".join(words[100:120])), (3, None)], "item_id long, text string")
    edited = [*words[:57], "other", "end", "here"]
    docs = spark.createDataFrame([(10, "So: " + " ".join(words[:60]).upper() + "!"), (11, " ".join(edited)), (12, " ".join(words[100:110] + words[300:])), (13, None)],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id): round(r.similarity, 2) for r in decontaminate.contamination(docs, items).collect()} == {(10, 1): 1.0, (11, 1): 0.9}


def test_leaks_in_texts_shorter_than_the_item():
    words = [b"w%d" % i for i in range(60)]
    items = decontaminate.Items([(1, b" ".join(words))])
    assert items.find(b" ".join(words[:-1]), 0.8) == [(1, 0, 59, 55 / 56)]
    assert items.find(b" ".join(words[10:50]), 0.8) == []


def test_packing_keeps_all_tokens_and_fits(spark):
    r = random.Random(4)
    lengths = spark.createDataFrame([(i, r.choice([None, 0, r.randint(1, 900), r.randint(1, 30000)])) for i in range(500)], "doc_id long, n_tokens long")
    found = packing.pack(lengths, group_tokens=200_000).cache()
    assert found.agg(F.sum("n_tokens")).first() == lengths.agg(F.sum("n_tokens")).first()
    bins = {}
    for row in found.collect():
        bins.setdefault((row.bin_id, row.capacity), []).append((row.offset, row.n_tokens))
    for (_, capacity), places in bins.items():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, n in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert capacity == min(c for c in packing.CAPACITIES if c >= ends[-1])


def test_license_templates():
    scan = license_templates.Scanner(license_templates.PHRASES, {"t": "Permission is <<beginOptional>>hereby<<endOptional>> granted to <<var;name=\"who\">> for free"}).scan
    assert scan(b"x Permission is granted to all the people, for free")[5] == "t"
    assert scan(b"Permission is not granted to all for free")[5] == ""
    assert scan(b"Permission is granted to " + b"some of " * 500 + b"them for free")[5] == "t"
    assert scan(b"Permission is granted to no one. Permission is hereby granted to all for free")[6:] == (8 / 14,)
    assert scan(b"Under the MIT License. under the mit license")[:6] == (8, 2, 0, 4, "mit", "mit")


def test_whole_license_texts_match_word_for_word():
    scan = license_templates.Scanner({}, license_templates.TEMPLATES).scan
    for label in ("mit-text", "isc-text", "bsd-text"):
        text = re.sub(r"<<var.*?>>", "the makers of this work, " * 9, re.sub("<<(begin|end)Optional>>", "", license_templates.TEMPLATES[label]))
        assert scan(text.encode())[5:] == (label, 1.0)
        at = text.index("provided that" if label == "isc-text" else "conditions")
        assert scan((text[:at] + "or " + text[at:]).encode())[5] == ""


def test_automata_equal_patterns():
    r = random.Random(10)
    for _ in range(300):
        parts = ["a"] + r.choices(["a", "b", "<<var;name=x>> c", "<<beginOptional>>b <<var;name=x>> a<<endOptional>>", "<<beginOptional>>c<<endOptional>>"], k=r.randint(1, 4)) + ["b"]
        pattern = "".join({"a": "a ", "b": "b ", "<<var;name=x>> c": "(?:[a-c] )*c ", "<<beginOptional>>c<<endOptional>>": "(?:c )?"}.get(p, "(?:b (?:[a-c] )*a )?") for p in parts)
        words = [*map(str.encode, r.choices("abc", k=r.randint(0, 12)))]
        text = b"".join(w + b" " for w in words).decode()
        want = [(i, j) for j in range(1, len(words) + 1) for i in range(j - 1, -1, -1) if re.fullmatch(pattern, text[2 * i:2 * j])]
        shortest = {j: i for i, j in reversed(want)}
        assert {j: i for i, j in license_templates.compile_template(" ".join(parts)).matches(words)} == shortest, (parts, words)


def test_long_repeated_phrases_take_linear_time():
    scan = license_templates.Scanner(license_templates.PHRASES, license_templates.TEMPLATES).scan
    begun = time.process_time()
    assert scan(b"under the mit license permission to use neither the name of " * 60_000)[:2] == (660_000, 60_000)
    assert time.process_time() - begun < 60


def test_pages_lose_furniture_and_shared_lines(spark):
    page = "<body><header>Site</header><div class='cookie-notice'>ok?</div><p>Shared line<p>{}<b>bold</b> &amp; more<br>end<form>q</form><section class=comments>hi</section>"
    rows = [(1, "http://a.example/x/1", page.format("One ")), (2, "http://a.example/x/2", page.format("Two other ")), (3, None, None), (4, "odd", "plain")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[3] == "" and got[4] == "plain" and got[1].startswith(("One bold & more", "Shared line One bold & more"))
    own = [("Menu", False), ("Mine", False), ("Foot", False)]
    assert html_text.main_text(own, [("Menu", False), ("Yours", False), ("Foot", False)]) == "Mine"


def test_only_whole_names_mark_furniture_and_never_around_the_text():
    for wrapper in ("layout has-sidebar", "no-comments content", "search-result-page", "search"):
        assert html_text.lines_of(f"<div class='{wrapper}'><nav>Menu</nav><article>Mine</article></div>") == [("Mine", True)]
    assert html_text.lines_of("<p>Mine<div class='box sidebar'>Other</div><div class=with-sidebar>Too</div>") == [("Mine", False), ("Too", False)]
    assert html_text.lines_of(f"<form><h1>Title</h1><select>One</select><p>{'x' * 2000}</form><p>End") == [("Title", False), ("x" * 2000, False), ("End", False)]


def test_furniture_goes_however_long_it_is():
    comment = "<article class=comment><p>A reader's long comment</article><article><p>Another one</article>"
    for begin, end in (("<section class=comments>", "</section>"), ("<footer>", "</footer>"), ("<form>", "</form>")):
        more = comment * 100 if "comments" in begin else "<p>Small print" * 100
        for mine in ("<article>Mine</article>", "<p>Mine</p>"):
            assert [t for t, _ in html_text.lines_of(f"<body>{mine}{begin}{more}{end}<p>End")] == ["Mine", "End"]


def test_stray_quotes_in_tags_hide_no_text():
    for attributes in ("data-x=don't", "title=\"it's > this\"", "don't", "a='>' b=\"<p>\""):
        assert html_text.lines_of(f"<p {attributes}>Text here. It's fine.</p><p>'More'") == [("Text here. It's fine.", False), ("'More'", False)]


@pytest.mark.parametrize("piece", ["<a ", "<! ", "<div class=ad>", "<div class=ad>x</div>", "<p a='", "<p a=\"<b c='", "</div>", "<form><h1>", "<nav><b>", "<!--", "&amp"])
def test_time_grows_with_the_length_of_a_page(piece):
    begun = time.process_time()
    html_text.lines_of("<p>Mine" + piece * (2_000_000 // len(piece)) + "</div></nav></form>")
    assert time.process_time() - begun < 60  # seconds where a quadratic way takes hours


def test_text_outside_an_article_stays_unless_it_is_shared():
    own = [("Menu", False), ("Teaser", True), ("Mine", False), ("Quoted", True), ("Foot", False)]
    assert html_text.main_text(own, [("Menu", False), ("Yours", False), ("Quoted", True), ("Foot", False)]) == "Teaser Mine Quoted"


def test_copies_and_borders_between_tasks_hide_no_template(spark):
    menu = "".join(f"<p>Menu entry {'abcdefghij'[i]} of a long list" for i in range(10))
    texts = ["Rain", "Rain", "Rain", "Sun and wind", "Snow", "Snow"]
    rows = [(i, f"http://a.example/{i}", f"{menu}<p>{t}<p>{i} views") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for share in (1 << 20, 400):
        got = {r.page_id: r.text for r in html_text.extract_text(pages, share).collect()}
        assert got == {i: f"{t} {i} views" for i, t in enumerate(texts)}
