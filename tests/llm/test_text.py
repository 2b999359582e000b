"""Text operators against brute force and the tokenizer library, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockledger.llm.bpe import bpe_encode
from stockledger.llm.jaccardjoin import _TEXT_BYTES, _marked, jaccard_components
from stockledger.llm.licenses import license_scan
from stockledger.llm.maintext import RUN, blocks, main_text, shared_runs
from stockledger.llm.packing import pack_documents
from stockledger.llm.repeats import remove_repeats
from stockledger.llm.textarrays import give_back
from stockledger.llm.tokencounts import token_counts
from stockledger.llm.toxicity import fit_examples, toxicity

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, odd characters and empty ones."""
    pick = random.Random(7)
    base = [" ".join(pick.choices("alpha beta gamma delta river stone cloud Été maß 12 don't".split(), k=n)) for n in (40, 60, 90, 3)]
    near = base[2].replace("stone", "cloud", 1)
    passage = "this passage of well over fifty bytes stands in several documents. "
    return [*base, base[0], near, passage + base[1], "x" + passage, None, "", "  \n", "a" * 3000,
            "<|endoftext|> İstanbul ’s 'S é 漢字 \U0001F600", base[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_tokens_match_the_library(docs):
    tokenizer = Tokenizer.from_file(PATH)
    want = {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(_texts())}
    coded = {r.doc_id: r for r in bpe_encode(docs, PATH).collect()}
    assert {k: r.ids for k, r in coded.items()} == {k: " ".join(map(str, ids)) for k, ids in want.items()}
    assert all(r.decoded == tokenizer.decode(want[k], skip_special_tokens=False) for k, r in coded.items())
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, PATH).collect()} == {k: len(v) for k, v in want.items()}

    pieces = sorted(pack_documents(docs, PATH, window=64).collect(), key=lambda r: (r.doc_id, r.start))
    got = {k: 0 for k in want}
    for r in pieces:
        ids = [*want[r.doc_id], 1][r.start : r.start + r.length]
        assert r.start == got[r.doc_id] and r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        got[r.doc_id] += r.length
    assert got == {k: len(v) + 1 for k, v in want.items()}
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    one_task = pack_documents(docs.coalesce(1), PATH, window=64).selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert one_task[0] > 0.9 * 64 * one_task[1]  # little padding


def test_every_character_has_the_library_s_tokens(spark):
    """Characters of all Unicode planes, each between letters, so its class and small letter both count."""
    points = [p for p in range(1, 0x3FFFF) if not 0xD800 <= p < 0xE000]
    texts = [" ".join(f"a{chr(p)}b" for p in points[k : k + 500]) for k in range(0, len(points), 500)]
    want = [" ".join(map(str, e.ids)) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.ids for r in bpe_encode(rows, PATH).select("doc_id", "ids").collect()}
    assert [k for k, ids in enumerate(want) if found[k] != ids] == []


def test_similar_documents_share_a_component(docs):
    sets = {}
    for k, text in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}
    root = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = jaccard_components(docs, width=4, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(k, len(s), root[k]) for k, s in sets.items()}


def test_repeated_passages_go_from_later_documents(docs):
    data = [(t or "").encode() for t in _texts()]
    first: dict[bytes, int] = {}
    for k, text in enumerate(data):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], k)
    for r in remove_repeats(docs).collect():
        text = data[r.doc_id]
        gone = {j for i in range(len(text) - 49) if first[text[i : i + 50]] < r.doc_id for j in range(i, i + 50)}
        assert bytes(r.kept) == bytes(c for j, c in enumerate(text) if j not in gone)
        assert (r.n_bytes, r.n_removed) == (len(text), len(gone))
    digests = remove_repeats(docs, digest=True).filter("doc_id = 9").first()
    assert digests.kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_licences_and_empty_tables(spark, docs):
    rows = spark.createDataFrame([(1, "Under the MIT License. mit-license"), (2, "licensed under CC BY-NC 4.0."), (3, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan(rows).collect()}
    assert found == {1: (2, 2, 4, "mit", "mit"), 2: (0, None, None, "", "cc-by-nc"), 3: (0, None, None, "", "")}
    for operator in (license_scan, remove_repeats, jaccard_components, lambda d: token_counts(d, PATH), lambda d: pack_documents(d, PATH)):
        assert operator(docs.filter("doc_id < 0")).count() == 0


def test_toxic_texts_resemble_toxic_examples(spark):
    # Made-up texts; the word "grubbish" stands for abuse.
    rows = [(k, f"the river number {k} runs past stones" + " you grubbish one" * (k % 4 == 0)) for k in range(80)]
    docs = spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(60)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity(docs, fit_examples(docs, labels)).collect()}
    assert [k for k, r in scored.items() if r.predicted] and all(r.predicted == (k % 4 == 0 and k < 99) for k, r in scored.items())


def test_main_text_of_pages(spark):
    # Made-up pages.
    frame = "<nav>Home and news and about us</nav>{}<footer>All of our pages end like this</footer>"
    pages = [(1, "http://a/1", frame.format("<article><h1>A &amp; B</h1><p>One\n two</p><form>go</form></article>")),
             (2, "http://a/2", frame.format("<div class='cookie-notice'>We use them</div><p>Three<p>Four")), (3, None, None),
             (4, "http://a/4", frame.format("<p>Please read all our terms here</p><p>Five</p>")),
             (5, "http://a/5", frame.format("<p>Please read all our terms here</p><p>Six</p>"))]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "A & B\nOne two", 2: "Three\nFour", 3: "", 4: "Five", 5: "Six"}


def test_families_of_near_copies_keep_every_link(spark):
    """Made-up near copies around the threshold: components equal those of all pairs compared."""
    pick = random.Random(3)
    texts = []
    for family in range(3):
        base = [f"w{family}x{k}" for k in range(120)]
        for _ in range(70):
            words = list(base)
            for at in pick.sample(range(120), pick.randint(0, 5)):
                words[at] = f"new{pick.randrange(10**6)}"
            texts.append(words)
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in texts]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_components(rows, width=4, percent=85).collect()}
    assert found == dict(enumerate(root)) and len(set(root)) > 3


def test_near_copies_with_equal_prefixes_keep_their_own_links(spark):
    """Made-up threes: the second text is near both others, which are too far apart to link."""
    texts = []
    for three in range(60):
        first = [f"w{three}x{k}" for k in range(123)]
        second = [f"new{w}" if k == 20 else w for k, w in enumerate(first)]
        texts += [first, second, [f"new{w}" if k in (60, 100) else w for k, w in enumerate(second)]]
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_components(rows, width=4, percent=85).collect()}
    assert found == {k: k - k % 3 for k in range(len(texts))}


@pytest.mark.parametrize("page, kept", [
    ("<div class='content-sidebar-wrap'><main><p>One</p></main></div>", ["One"]),
    ("<div class='layout has-sidebar'><article><p>One</p></article></div>", ["One"]),
    ("<div class='sidebar'><div id='search'><main><p>One</p></main></div><p>Two</p></div>", ["One", "Two"]),
    ("<div class='widget'><article>The text of the page</article></div><p>Two</p>", ["The text of the page", "Two"]),
    ("<div class='related'><article>Other</article></div><p>The text of the page</p>", ["The text of the page"]),
    ("<article><h2 id='related-work'>One</h2><section id='search-and-rescue'>Two</section><section id='comments'>Three</section>"
     "<div class='related-posts'>Four</div></article>", ["One", "Two"]),
    ("<form id='aspnet'><nav>Menu</nav><main><article><p>One</p></article></main></form>", ["One"]),
    ("<form><article><p>One</p></article></form>", ["One"]),
    ("<nav><a>Menu</a><article><p>One and more</p></article>", ["Menu", "One and more"]),
    ("<aside>Advert<main><p>One</p></main>", ["Advert", "One"]),
    ("<aside><article>Other</article></aside><p>The text of the page</p>", ["The text of the page"]),
    ("<article><h1>One</h1><p>Two</p><article><p>I disagree</p><article>So do I</article></article><p>Three</p></article>", ["One", "Two", "Three"]),
    ("<article><h1>One</h1><article><p>Two</p></article></article>", ["One", "Two"]),
    ("<main><article><p>One</p></article><article><p>Two</p></article></main>", ["One", "Two"]),
    ("<article><p>One</p><aside>Advert</article><article><p>Two</p></article>", ["One", "Two"]),
    ("<div class='site-footer'>One</div><div data-role='menu'>Two</div><div role=navigation>Three</div>", ["Two"]),
])
def test_names_hide_no_part_of_an_article(page, kept):
    """Made-up pages: what classes, ids and roles leave of them."""
    assert [text for text, _, frame in blocks(page) if not frame] == kept


def test_copies_of_a_page_keep_their_text(spark):
    """Made-up pages without an article: copies on one host keep their text, and lose what the host repeats."""
    pick = random.Random(11)
    story = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(60)) for _ in range(6)]
    terms = "<p>All that this site says comes without any warranty</p>"
    pages = [("http://two/1", f"<p>{story[0]}</p><p>{story[1]}</p>", f"{story[0]}\n{story[1]}"),
             ("http://two/print", f"<p>Print this</p><p>{story[0]}</p><p>{story[1]}</p>", f"Print this\n{story[0]}\n{story[1]}"),
             ("http://one/1", f"<p>{story[2]}</p>", story[2]), ("http://one/2", f"<p>{story[2]}</p><p>Print</p>", f"{story[2]}\nPrint")]
    pages += [(f"http://many/{k}", f"{terms}<p>{story[k % 4 + 2]}</p>", story[k % 4 + 2]) for k in range(8)]
    rows = spark.createDataFrame([(k, url, page) for k, (url, page, _) in enumerate(pages)], "page_id long, url string, html string")
    for table in (rows.coalesce(1), rows.repartition(5)):
        assert {r.page_id: r.text for r in main_text(table).collect()} == {k: text for k, (*_, text) in enumerate(pages)}


def test_suffix_array_finds_the_runs_of_a_direct_search():
    """Made-up pages of few different words: every run, with the number of pages that have it."""
    pick = np.random.default_rng(5)
    pages = [pick.integers(0, 3, size).astype(np.uint32) for size in (40, 0, 4, 5, 60, 60)] + [np.full(30, 2, np.uint32)]
    want: dict[tuple, set[int]] = {}
    for k, page in enumerate(pages):
        for i in range(len(page) - RUN + 1):
            want.setdefault(tuple(page[i : i + RUN].tolist()), set()).add(k)
    stream, places, count = shared_runs(pages)
    found = {tuple(stream[i : i + RUN].tolist()): n for i, n in zip(places, count.tolist(), strict=True)}
    assert len(found) == len(places) and found == {run: len(on) for run, on in want.items()}


def test_hosts_lose_what_they_repeat_in_articles(spark, monkeypatch):
    """Made-up pages: a notice in all articles of a host goes; a quote in some, and what edited copies share, stay."""
    pick = random.Random(12)

    def story(n):
        return " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))

    notice, quote, shared, long = "Write to us if you want more of these stories", story(12), story(20), story(100).split()
    pages = []
    for k in range(30):
        own = [story(40), *([quote] if k % 3 == 0 else [])]
        pages.append(("http://notices/", [*own, notice], "\n".join(own)))
        edited = " ".join([*long[:k], "edited", *long[k + 1 :]])
        pages.append(("http://copies/", [edited, shared], f"{edited}\n{shared}"))
    rows = [(k, url, f"<article>{''.join(f'<p>{x}</p>' for x in texts)}</article>", "clash", "clash") for k, (url, texts, _) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, runs string")
    want = {k: text for k, (*_, text) in enumerate(pages)}
    assert {r.page_id: r.text for r in main_text(table).collect()} == want
    monkeypatch.setattr("stockledger.llm.maintext.SLICE", 7)  # several suffix arrays for each host
    assert {r.page_id: r.text for r in main_text(table.repartition(5)).collect()} == want
    assert main_text(table.filter("page_id < 0")).count() == 0


def test_copies_of_toxic_examples_are_toxic(spark):
    """Made-up texts: "grubbish" stands for abuse, and one toxic example says it in words of its own."""
    rows = [(k, f"the river number {k} runs past stones" + " you grubbish one" * (k % 4 == 0)) for k in range(60)]
    own = "quite another way of being vile to people that no other example has"
    rows += [(70, own), (71, own), (72, own.replace("quite", "yet")), (73, "harmless words about rain and people")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0 or k == 70)) for k in [*range(60), 70]], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity(docs, fit_examples(docs, labels)).filter("doc_id > 70").collect()}
    assert {k: r.predicted for k, r in scored.items()} == {71: 1, 72: 1, 73: 0} and scored[71].evidence == [70]


def test_scans_copy_few_marked_texts_at_a_time():
    marks = SimpleNamespace(value=np.array([0b101], np.uint8))
    batch = pa.record_batch({"id": range(300), "text": [f"{k} " * 4000 for k in range(300)], "mark": [k % 3 for k in range(300)]})
    parts = list(_marked(iter([batch]), lambda part: part, marks))
    assert [k for part in parts for k in part.column("id").to_pylist()] == [k for k in range(300) if k % 3 != 1]
    assert max(sum(map(len, part.column("text").to_pylist())) for part in parts) <= _TEXT_BYTES


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="reads the process's memory from /proc")
def test_freed_arrays_go_back_to_the_system():
    def resident() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    arrays = [np.ones(8000, np.uint8) for _ in range(10_000)]  # too small to be mapped one by one
    last = arrays.pop()  # lies behind the others and keeps the heap from shrinking by itself
    before = resident()
    del arrays
    give_back()
    assert before - resident() > 60_000_000 and len(last)
