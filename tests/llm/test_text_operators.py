"""The text operators against brute-force versions on small tables built here.

All texts, markup, labels and tokens below are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from churnwise.llm.bpe import WORD_FILE, WordEncoder, encode_documents
from churnwise.llm.decontamination import find_contamination
from churnwise.llm.exact_dedup import mark_exact_duplicates
from churnwise.llm.html_text import extract_main_text, main_text
from churnwise.llm.language import fit_languages, identify_languages
from churnwise.llm.line_dedup import remove_repeated_lines
from churnwise.llm.quality import fit_quality, score_quality
from churnwise.llm.secrets import find_candidates, fit_secret_filter, scan_secrets
from churnwise.llm.substring_dedup import remove_repeated_runs
from churnwise.sources.tables import read_table
from corpus_pipeline import drop_contaminated, drop_low_quality, drop_near_duplicates, drop_repeated_lines

WORDS = [f"w{i}" for i in range(60)] + ["Haus", "été", "it's"]


def made_texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared = prose(50)
    texts = [prose(rng.randrange(1, 120)) for _ in range(40)]
    texts += [f"{prose(9)}\n{shared}\t{prose(7)}" for _ in range(4)]
    for text in texts[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), text]
    return [*texts, None, "", "  \n ", "one", "one two", "ONE two", "x " * 20_000, shared + " " + shared]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a column whose name clashes with the operators' own."""
    return spark.createDataFrame(
        [(i, t, "extra") for i, t in enumerate(made_texts())], "doc_id long, text string, kept string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_exact_duplicates(docs, empty):
    texts = [t or "" for t in made_texts()]
    last, size = {t: i for i, t in enumerate(texts)}, Counter(texts)
    for i, row in by_id(mark_exact_duplicates(docs)).items():
        assert (row.keep_id, row.group_size, row.kept) == (last[texts[i]], size[texts[i]], last[texts[i]] == i)
    assert mark_exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("run", [1, 2, 3])
def test_repeated_lines(spark, run):
    rng = random.Random(run)
    texts = ["\n".join(rng.choice(["a", " b ", "c", "", "d\t", "é"]) for _ in range(rng.randrange(0, 12)))
             for _ in range(60)] + [None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, seen = by_id(remove_repeated_lines(frame, min_lines=run)), set()
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        filled = [(at, line.strip()) for at, line in enumerate(lines) if line.strip()]
        gone = set()
        for start in range(len(filled) - run + 1):
            window = filled[start:start + run]
            key = tuple(line for _, line in window)
            gone |= {at for at, _ in window} if key in seen else set()
            seen.add(key)
        want = "\n".join(line for at, line in enumerate(lines) if at not in gone)
        assert found[i].text == (None if text is None else want)
        assert found[i].n_removed == len(gone)


def test_single_repeated_lines_go_but_not_documents_of_short_ones(spark):
    notice = "All rights in this made up text are reserved by nobody at all, now and later."
    texts = [f"first\n{notice}\nyes", f"second\n{notice}\nno", notice, "no\n\nyes", None]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    assert [by_id(remove_repeated_lines(frame))[i].text for i in range(5)] == [texts[0], "second\nno", "", "", None]
    kept = by_id(drop_repeated_lines(spark, frame, ""))
    assert {i: row.text for i, row in kept.items()} == {0: texts[0], 1: "second\nno", 3: "no\n\nyes", 4: None}


def test_pipeline_stages_tell_rows_without_or_with_equal_ids_apart(spark, sf_tiny):
    made = [(None, "one made up text", 1), (None, "another made up text", 2), (7, "a third made up text", 3),
            (7, "and a fourth, also made up", 4), (8, "a third made up text", 5)]
    frame = spark.createDataFrame(made, "doc_id long, text string, n_chars long")
    for stage in (drop_repeated_lines, drop_near_duplicates):
        left = stage(spark, frame, sf_tiny).select("doc_id", "text").collect()
        want = made if stage is drop_repeated_lines else made[:4]
        assert Counter(map(tuple, left)) == Counter(row[:2] for row in want)
    item = read_table(spark, sf_tiny, "benchmark").first()["text"]
    mixed = spark.createDataFrame([(7, item), (7, "clean"), (None, item), (None, "clean")], "doc_id long, text string")
    assert [row.text for row in drop_contaminated(spark, mixed, sf_tiny).collect()] == ["clean", "clean"]
    docs = read_table(spark, sf_tiny, "documents")
    kept = drop_low_quality(spark, docs, sf_tiny).count()
    assert kept and drop_low_quality(spark, docs.selectExpr("cast(null as long) as doc_id", "text"), sf_tiny).count() == kept


def test_repeated_runs(docs, empty):
    texts = [(t or "").split() for t in made_texts()]
    seen = Counter(tuple(t[i:i + 35]) for t in texts for i in range(len(t) - 34))
    for slice_bytes in (1 << 12, 1 << 23):
        found = by_id(remove_repeated_runs(docs, slice_bytes=slice_bytes))
        for i, words in enumerate(texts):
            keep = [True] * len(words)
            for at in range(len(words) - 34):
                if seen[tuple(words[at:at + 35])] > 1:
                    keep[at:at + 35] = [False] * 35
            left = " ".join(w for w, k in zip(words, keep) if k)
            assert (found[i].n_words, found[i].n_removed) == (len(words), keep.count(False))
            assert found[i].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert remove_repeated_runs(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_contamination(spark, docs, empty, block_bytes):
    texts = made_texts()
    items = [("b", texts[5]), ("a", " ".join(texts[7].split()[:14])), ("c", "One, TWO"), ("d", None), (None, "one")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(find_contamination(docs, tests, block_bytes=block_bytes))
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item)
            size = min(13, len(own))
            for at in range(len(own) - size + 1 if size else 0):
                for start in range(len(words) - size + 1):
                    if words[start:start + size] == own[at:at + size]:
                        hit |= set(range(start, start + size))
                        names |= {name} - {None}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(names))
        assert found[i].contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert find_contamination(empty, tests).count() == 0


def test_encoding_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    odd = ["It's ΟΔΟΣ ½ Ⅷ", "a<|endoftext|>B", "日本語 ok!!", "\x1c \x00x\x85y", "q" * 500]
    for text in [*odd, *(t or "" for t in made_texts())]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    found = by_id(encode_documents(docs, with_ids=True))
    assert found[0].ids == encoder.encode(made_texts()[0]) and found[0].n_tokens == len(found[0].ids)
    assert encode_documents(empty).count() == 0


def test_main_text(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
        <div class="ad">This is the best offer of the year and it is for you, so buy it now or be sorry.</div>
        <article><h1>Title &amp; more</h1><p>This is the text of the article, and it is long enough to be a block
        <br>with <b>marks</b>.<p>Short.</p><div id="comments">I like it, it is the best of all, and so on and on.</div>
        </article><footer>&copy; The owner of this site and of all that is in it, for all the time to come.</footer>"""
    want = "Title & more This is the text of the article, and it is long enough to be a block with marks. Short."
    assert main_text(page) == want
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [want, "", ""]


@pytest.mark.parametrize("wrapper", [
    '<div class="content-sidebar-wrap">{}</div>', '<main class="has-sidebar">{}</main>',
    '<form id="aspnetForm">{}</form>', '<main><h1>Title</h1><div class="social-share-on">{}</div></main>',
    '<div class="no-comments"><article>{}</article></div>'])
def test_layout_names_do_not_hide_the_article(wrapper):
    text = "This is the text of the article, and it is long enough to be a block of its own on the page."
    menu = '<div class="sidebar">This is the list of all the things that you can buy in the shop for now.</div>'
    teaser = '<aside class="related"><article>This is the start of one more text, and it is not for this page.</article></aside>'
    page = wrapper.format(f"<p>{text}</p><p>{text}</p>{menu}") + teaser
    assert main_text(f"<html><body>{page}</body></html>").removeprefix("Title ") == f"{text} {text}"


def test_languages(spark, empty):
    rng = random.Random(1)
    made = {"aa": ["bado", "kelu", "mira", "tona"], "bb": ["schrup", "zweng", "kraft", "pflitz"]}
    text = lambda lang, n=40: " ".join(rng.choice(made[lang]) for _ in range(n))
    model = fit_languages(spark.createDataFrame([(text(k), k) for k in made for _ in range(20)], "text string, lang string"))
    rows = [(1, text("aa")), (2, text("bb")), (3, None), (4, "12 !?"), (5, text("aa", 60) + " " + text("bb", 30))]
    found = by_id(identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [found[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "aa"]
    assert set(found[5].languages) == {"aa", "bb"} and 0.6 < found[5].score < 0.73
    assert identify_languages(empty, model).count() == 0


def test_quality(spark, docs, empty):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(WORDS) for _ in range(50))
    bad = lambda: " ".join(rng.choice(WORDS) + "$$$" for _ in range(50))
    rows = [(good(), 1) for _ in range(150)] + [(bad(), 0) for _ in range(150)] + [(good(), None)]
    network = fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    new = spark.createDataFrame([(i, bad() if i % 2 else good()) for i in range(40)], "doc_id long, text string")
    assert all(row.predicted == 1 - i % 2 for i, row in by_id(score_quality(new, network)).items())
    assert all(0 <= row.score <= 1 for row in score_quality(docs, network).collect())
    assert score_quality(empty, network).count() == 0


def test_secret_candidates(spark):
    # Made up for the test, as are all names and hosts.
    texts = {"password:Zx9kQ2 and": ["Zx9kQ2"], "see https://user:hunterkey@host.example": ["//user", "hunterkey"],
             "key=aB3dE6gH9jK2mN5p# or": ["aB3dE6gH9jK2mN5p"], 'api_key = "qwertzuiop"!': ["qwertzuiop"],
             "k: 'QUJDREVGR0hJSktMTU5PUA=='": ["QUJDREVGR0hJSktMTU5PUA=="], "AN_ACCESS_KEY_ID='abc'": ["AN_ACCESS_KEY_ID", "abc"],
             "the été is (long) & warm.": []}
    rows = find_candidates(spark.createDataFrame([(t, t, "") for t in texts], "doc_id string, text string, source string"))
    found = {t: [] for t in texts}
    for row in rows.orderBy("doc_id", "position").collect():
        found[row.doc_id].append(row.candidate)
    assert found == texts


def test_secrets(spark):
    rng = random.Random(4)
    code = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    findings = [(code(), "=", "key", "and", "a.py", 1) for _ in range(60)]
    findings += [(code(), "commit", "in", "and", "a.py", 0) for _ in range(60)]
    model = fit_secret_filter(spark.createDataFrame(
        findings, "candidate string, before string, before_that string, after string, path string, label int"), ["word"])
    rows = [(1, f'key = "{code()}" and', "a.py"), (2, f"in commit {code()} and", "a.py"), (3, None, None), (4, "", "b")]
    found = by_id(scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), model, ["word"]))
    assert {i: row.is_secret for i, row in found.items()} == {1: True, 2: False}
