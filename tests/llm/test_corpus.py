"""Quality, mixing, packing, archives, main text and licences on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loghaven.llm import archives
from loghaven.llm.licenses import detect_licenses, licence_texts, scan_licenses
from loghaven.llm.main_text import extract_main_text, main_text
from loghaven.llm.mixing import mix_sources, source_targets
from loghaven.llm.packing import pack_documents
from loghaven.llm.quality import score_quality
from loghaven.sources.storage import fresh_path


def test_quality_on_held_out_labels(spark, documents, prose):
    junk = lambda i: " ".join(w + "!!&&"[i % 2:] for w in prose(60 + i, i).upper().split()[:20]) + " " + "buy " * (i % 30)
    texts = [(i, junk(i) if i % 6 == 0 else prose(5 + i, i).capitalize() + ".") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(600)] + [(7, None), (None, 1)], "doc_id long, quality int")
    found = score_quality(documents([*texts, (9000, None), (None, "x")]), labels).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert {r.doc_id for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.predicted == (r.doc_id % 6 > 0) for r in held]) > 0.97
    assert {r.score for r in score_quality(documents(texts[:3]), labels.limit(0)).collect()} == {0.5}


def test_targets_stop_at_the_limit_and_share_the_rest():
    sizes = {"a": 100, "b": 1000, "c": 400, "d": 0}
    targets = source_targets(sizes, {"a": 3, "b": 1, "c": 2, "d": 3}, 1.5, 2)
    assert targets == pytest.approx({"a": 200, "b": 1250, "c": 800, "d": 0})


def test_mix_meets_its_targets(documents, prose):
    pick = random.Random(4)
    rows = [(i, prose(pick.choice([1, 30, 400]), i), pick.choice(["a", "a", "a", "b", "ä", None])) for i in range(400)]
    rows += [(400, None, "b"), (401, "", "a"), (5, "x y", "a"), (5, "x y", "a"), (None, "x", "b")]
    found = mix_sources(documents(rows)).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 4
    key = lambda r: (str(r.doc_id), r.source or "", r.taken)
    assert sorted(map(key, mix_sources(documents(rows[::-1]).repartition(5)).collect())) == sorted(map(key, found))


def test_packing_holds_every_token_once(documents, prose):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    path = os.path.join(folder, "byte_bpe_50k.json")
    rows = [(i, prose(i * 3, i) + "  \n\n x1'll é　 😀") for i in range(300)] + [(300, None), (301, ""), (302, "a" * 5000), (303, prose(9000, 5)),
             (304, "two \n" + " " * 1_200_000 + "far words" + "\t " * 60_000),
             (305, "<|endoftext|>one  <|endoftext|> two<|endoftext|><|endoftext|>\n<|endoftext" + " " * 150_000 + "<|endoftext|>" + " " * 150_000 + "x")]
    model = tokenizers.Tokenizer.from_file(path)
    ids = {i: np.array(model.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in rows}
    pieces = pack_documents(documents(rows).repartition(3), path).collect()
    for key, place in (("doc_id", "start"), ("sequence_id", "offset")):
        at = {}
        for r in sorted(pieces, key=lambda r: (r[key], r[place])):
            assert r[place] == at.get(r[key], 0)
            at[r[key]] = r[place] + r.length
        if key == "doc_id":
            assert at == {i: len(x) for i, x in ids.items()}
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id]) for r in pieces)
    padding = sum(1024 - n for n in at.values() if n & (n - 1))
    assert max(at.values()) <= 1024 and padding < 0.01 * sum(at.values())


def test_runs_merge_in_order():
    pick = random.Random(0)
    for k in range(12):
        runs = [sorted(pick.choices(range(50), k=pick.randrange(9))) for _ in range(k)]
        assert list(archives.merge_runs(runs, lambda x: x)) == sorted(x for r in runs for x in r)


def test_archives_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 64_000)
    monkeypatch.setattr(archives, "CLASSES", (100, 8000))
    path = fresh_path(spark, "archives")
    pages = spark.range(120).selectExpr("id as page_id", "'http://a.org/' || id as url",
                                        "repeat(cast(id as string), case when id % 40 = 0 then 50000 when id % 2 = 0 then 2000 else 9 end) as html")
    archives.write_archives(pages.coalesce(2), path, F.timestamp_seconds("page_id"))
    files = spark.read.format("binaryFile").load(path).select("length").collect()
    assert sum(r.length > 70_000 for r in files) <= 2 and len(files) > 5  # only single pages are longer
    want = {r.page_id: r.html for r in pages.collect()}
    assert {r.page_id: r.html for r in archives.read_pages(spark, path).collect()} == want


def test_archives_round_trip(spark):
    pages = [(1, "http://www.b.example/x#top", "<p>é\r\n\r\nx"), (2, None, None), (3, "https://a.example/", "<p>é\r\n\r\nx"), (4, "no url\r\nX: y", ""), (5, "http://a.example/?q", "z"), (5, "http://a.example/?q", "z")]
    path = fresh_path(spark, "archives")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(df.repartition(3), path, F.timestamp_seconds("page_id"))
    found = archives.capture_history(archives.capture_runs(spark, path)).collect()
    digest = lambda x: base64.b32encode(hashlib.sha1((x or "").encode()).digest()).decode()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found if r.page_id < 5) == [
        (1, 10, digest(pages[0][2]), "revisit", 3), (2, 0, digest(""), "revisit", 4), (3, 10, digest(pages[0][2]), "response", None), (4, 0, digest(""), "response", None)]
    assert [r.record_type for r in found if r.page_id == 5] == ["response"] * 2
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order) and ("example,b)/x", "1970-01-01T00:00:01Z", 1) in order
    assert sorted((r.page_id, r.html) for r in archives.read_pages(spark, path).collect()) == sorted((i, h or "") for i, _, h in pages)


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies.</div>%s<div id="comments"><p>First! What a long and thoughtful comment this one is, longer than the text.</p></div>
<aside>Other posts</aside><form><p>Your mail</p></form><footer>&copy; site</footer><script>var a = "<p>no</p>";</script></body>"""


def test_main_text():
    body = "<h2>Head &amp; line</h2>\n<p>One   <b>bold</b>\nword.<span class='ad'>Buy</span><p>Short.<br><br>After a gap &#233;&nbsp;x</p><ul><li>item<li><a href=y>linked</a></ul>"
    want = "Head & line\nOne bold word.\nShort.\nAfter a gap é x\nitem\nlinked"
    assert main_text(PAGE % f"<article>{body}</article>") == want
    long = "<p>" + "A sentence of the article that goes on for a while. " * 4 + "</p>"
    assert main_text(PAGE % f"<div>{long}<p>Short.</p>{long}</div>").count("\n") == 2
    assert main_text("") == main_text("<nav>x</nav>") == main_text("<script>x") == ""


def test_main_text_goes_on_after_a_dive():
    long = "<p>" + "A sentence of the article that goes on for a while. " * 6 + "</p>"
    points = "<ul><li>one<li>two<li>three<li>four</ul>"
    advert = "<div class='ad'><p>Buy this now.</p><p>It is cheap.</p><p>Only today.</p><p>Click.</p></div>"
    links = "<ul>" + "<li><a href=x>Another page</a>" * 4 + "</ul>"
    found = main_text(PAGE % f"<div><h1>T</h1>{long}{points}{long}{advert}{long}{links}{long}</div>")
    assert found.count("A sentence") == 24 and "\none\ntwo\nthree\nfour\n" in found and "Buy" not in found
    assert main_text(f"<div>{long}{long}</div><div>{links}</div><div>{long}</div>").count("A sentence") == 12


def test_article_elements_do_not_decide_alone():
    long = "<p>" + "A sentence of the article that goes on for a while. " * 6 + "</p>"
    linked = "".join(f"<article><a href={i}><h3>Story {i}</h3><p>What happened in story {i}.</p></a></article>" for i in range(9))
    plain = "".join(f"<article><h3>Story {i}</h3><p>{'What happened then. ' * 3}</p></article>" for i in range(4))
    assert main_text(PAGE % f"<div>{long * 3}</div>{linked}") == main_text(f"<div>{long * 3}</div>")
    assert main_text(PAGE % f"{plain}<div>{long * 3}</div>").count("A sentence") == 18
    # Where they mark the article, it is whole, up to its short last lines.
    article = f"<article><h1>T</h1>{long}{'<p>x</p>' * 9}</article>"
    assert main_text(PAGE % f"<p>Home</p>{article}<p>Bye</p>") == main_text(article) and main_text(article).count("x") == 9


def test_frames_comments_and_notices():
    sentence = "A sentence of the article that goes on for a while. "
    long = "<p>" + sentence * 4 + "</p>"
    said = "<p>" + "I have been saying this for many years and nobody listens. " * 9 + "</p>"
    want = main_text(f"<div>{long}{long}</div>")
    for tag in ("form id='aspnetForm' action='x'", "div class=widget", "div id=modal"):  # a frame around the whole page
        assert main_text(f"<{tag}><nav><a href=x>Home</a></nav><div>{long}{long}</div><div class=sidebar>{said}</div></{tag.split()[0]}>") == want
    for name in ("comment-body", "reader-comments", "user-comments", "comments__list", "respond"):
        assert main_text(f"<div>{long}{long}</div><div class='x {name}'>{said}{said}</div>") == want
    for name in ("gdpr-notice", "ad-box", "promo-box"):
        assert main_text(f"<div>{long}<div class={name}><p>{'Buy this or agree to it now. ' * 4}</p></div>{long}</div>") == want
    # A chapter on such things is text, and so is a heading.
    assert main_text(f"<div>{long}<section id='ad-hoc-queries'><h2 id='cookie-cutter'>On cookies</h2>{long * 3}</section></div>").count("A sentence") == 16
    # Two sections of the text with a short list of links between them.
    links = "<ul>" + "<li><a href=x>Another page</a>" * 3 + "</ul>"
    assert main_text(f"<div>{long}{long}</div>{links}<div>{long}</div>").count("A sentence") == 12
    assert main_text(f"<form><p>{'Name and address, please. ' * 5}</p></form>") == ""


@pytest.mark.parametrize("tag", ['div style="overflow:hidden"', 'a href="/hidden-gems"', 'h2 id="related-work"', 'section id="social-effects"',
                                 'div class="no-sidebar"', "p title='class=ad'", "div data-id=ad", 'div data-x="a" class="post has-comments"'])
def test_only_whole_names_mark_furniture(tag):
    assert main_text(f"<article><p>One.</p><{tag}>Two.</{tag.split()[0]}></article>").split() == ["One.", "Two."]


@pytest.mark.parametrize("tag", ["div hidden", "div class='x AD y'", "div id=comments", 'p data-x="class" role="navigation"', "div class=cookie_notice", "div aria-hidden=true"])
def test_whole_names_mark_furniture(tag):
    assert main_text(f"<article><p>One.</p><{tag}>Two.</{tag.split()[0]}></article>") == "One."


@pytest.mark.parametrize(("page", "length"), [("x<y " * 50_000, 199_999), ("<div><b>" * 50_000 + "x" + "</q>" * 50_000, 1), ("<!--" * 50_000, 0)])
def test_main_text_of_broken_markup_takes_no_longer(page, length):
    start = time.process_time()
    assert len(main_text(page)) == length
    assert time.process_time() - start < 5


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None), (None, None, "<p>a<p>b"), (1, "u", "<")], "page_id long, url string, html string")
    assert sorted((r.n_chars, r.text) for r in extract_main_text(pages).collect())[-1] == (3, "a\nb")
    assert extract_main_text(pages).count() == 3 and extract_main_text(pages.limit(0)).count() == 0


def test_licences_come_from_the_nearest_folder(spark, prose):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    files = [("LICENSE", apache), ("a/b/COPYING.txt", "MIT\n" + mit), ("a/x.py", prose(50, 1)), ("a/b/c/d/y.py", None), ("a/b/z.py", f"{prose(40, 2)}\n# {apache}\n{prose(40, 3)}"), (None, "x")]
    files += [(f"src/{i}.txt", prose(80, 10 + i)) for i in range(50)]
    found = {r.path: (r.license, r.effective_license, r.licensed_by) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert len(found) == len(files)
    assert found["a/x.py"] == (None, "Apache-2.0", "/") and found["a/b/c/d/y.py"] == (None, "MIT", "/a/b/")
    assert found["a/b/z.py"] == ("Apache-2.0", "Apache-2.0", "a/b/z.py") and found[None] == (None, None, None)


def test_a_common_notice_is_found_in_a_tree_of_any_size(spark):
    notice = "Licensed under the Apache License, Version 2.0, see NOTICE."
    for n in (10, 2000):
        files = spark.range(n).selectExpr("string(id) path", f"if(id % 2 = 0, '{notice}', 'x y') text")
        found = detect_licenses(files).where("path % 2 = 0").distinct().collect()
        assert {r.license for r in found} == {"Apache-2.0"} and all(0.87 < r.similarity < 0.91 for r in found), found[:2]


def test_each_gnu_licence_is_told_apart(spark):
    kinds = {"GPL-2.0": ("program", "General", "2"), "GPL-3.0": ("program", "General", "3"), "LGPL-2.0": ("library", "Library General", "2"),
             "LGPL-2.1": ("library", "Lesser General", "2.1"), "LGPL-3.0": ("library", "Lesser General", "3"), "AGPL-3.0": ("program", "Affero General", "3")}
    notice = """/* This {0} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {1} Public License
 * as published by the Free Software Foundation; either version {2}
 * of the License, or (at your option) any later version.
 *
 * This {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {1} Public License for more details. */
int x;"""
    files = [(f"{name}/header", notice.format(*words)) for name, words in kinds.items()]
    files += [(f"{name}/short", f"Licensed under the GNU {kind} Public License, version {version}.") for name, (_, kind, version) in kinds.items()]
    found = detect_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert [(r.path, r.license, r.similarity) for r in found if r.license != r.path.split("/")[0]] == []


def test_stages_tell_texts_with_one_id_or_none_apart(spark, documents, prose):
    a, b, c, d = (prose(200, i) for i in range(4))
    docs = documents([(1, a, "s"), (1, b, "s"), (2, a, "s"), (3, c, "s"), (None, c, "s"), (None, d, "s"), (None, d, "s"), (None, d + " more", "s")])
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "").localCheckpoint()
    assert exact.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in exact.collect()) == sorted([("1", b), ("2", a), ("3", c), ("None", d), ("None", d + " more")])
    near = corpus_pipeline.drop_near_duplicates(spark, exact, "").localCheckpoint()
    assert near.count() == 4 and {r.text for r in near.collect()} >= {a, b, c}
    mixed = corpus_pipeline.mix_to_weights(spark, near, "").collect()
    assert {r.text for r in mixed} <= {r.text for r in near.collect()} and len(mixed) > 4


def test_full_licences_are_compared_as_a_whole(spark, prose):
    texts = licence_texts()
    holder = "Copyright (c) 2019 A. N. Author and the contributors of the example project"  # made up for the test
    changed = {name: " ".join(text.split()) + "\n" + holder for name, text in texts.items()}
    changed["MIT"] = texts["MIT"].replace("Copyright (c) <year> <copyright holders>", holder)
    changed["Apache-2.0"] = texts["Apache-2.0"].split("APPENDIX")[0]
    files = [(f"{kind}/{name}/LICENSE", text) for kind, group in (("given", texts), ("changed", changed)) for name, text in group.items()]
    found = {r.path: r.license for r in detect_licenses(spark.createDataFrame([*files, ("notes.txt", prose(300, 1)), ("none", None)], "path string, text string")).collect()}
    assert found.pop("notes.txt") is None and found.pop("none") is None
    assert {p: v for p, v in found.items() if v != p.split("/")[1]} == {}


def test_an_unknown_licence_is_not_taken_for_another(spark):
    texts = licence_texts()
    for name in ("MPL-1.1", "Apache-2.0", "Artistic-1.0-Perl", "CC0-1.0"):
        others = {n: t for n, t in texts.items() if n != name}
        found = detect_licenses(spark.createDataFrame([("COPYING", texts[name])], "path string, text string"), texts=others).first()
        assert found.license in (None, name), (name, found)  # a notice at its end may still name it
