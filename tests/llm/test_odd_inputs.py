"""Inputs that are rare in a corpus: no rows or labels, strange alphabets, very
long strings, archives read in other parts, and long chains of hosts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from quarry.llm import bpe, decontaminate, language, quality, repeats, secrets, toxicity, url_filter, warc
from quarry.llm.workspace import Workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_lexicon_of_many_characters():
    """300 terms of two characters each, all different."""
    terms = [chr(0x4E00 + 2 * k) + chr(0x4E01 + 2 * k) for k in range(300)]
    automaton = toxicity.build_automaton(terms)
    assert len(toxicity.find_terms(automaton, " ".join(terms) + " " + terms[0][0] + terms[1][1])[0]) == 300


def test_no_rows_and_no_labels(spark):
    none = spark.createDataFrame([], DOCS)
    docs = spark.createDataFrame([(1, "some words", None, "x", 10), (None, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_documents(docs, labels)
    assert [r.predicted for r in toxicity.score_toxicity(docs, model).collect()] == [0, 0]
    known = language.fit_documents(docs)
    assert [r.lang_pred for r in language.identify(docs, known).collect()] == ["und", "und"]
    assert language.keep_known(docs, known).count() == 0
    tokens = bpe.load_ranks(bpe.default_ranks())
    for table in (toxicity.score_toxicity(none, model), language.identify(none, known), bpe.encode_decode(none, tokens), repeats.remove_repeats(none),
                  secrets.scan_secrets(none), quality.judge_quality(none), decontaminate.find_leaks(none, none.selectExpr("doc_id item_id", "text"))):
        assert table.collect() == []


@pytest.mark.parametrize("names", [("Tom", "Bob"), ("Олег", "Иван"), ("Åsa", "Øle")])
def test_renamed_questions_are_leaks(spark, names):
    item = "{0} has 5 apples in a basket. {0} gives 2 of them to a friend. {0} buys 7 more at the market. How many apples are left now?"
    other = "The weather was cold and the market stayed closed for the whole week, so nobody bought any fruit there."
    docs = spark.createDataFrame([(1, other + " " + item.format(names[1]).replace("5", "6")), (2, other)], "doc_id long, text string")
    items = spark.createDataFrame([(9, item.format(names[0]))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_changed) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 9, 2)]


@pytest.mark.parametrize("letters", ["etaoinshrdlu", "ab", "a", "é=", "ATGC"])
def test_long_strings_are_encoded_like_the_tokenizer_library(letters):
    tokens = bpe.load_ranks(bpe.default_ranks())
    known = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks={token: k for k, token in enumerate(tokens)}, special_tokens={})
    codec, rng = bpe.Codec(tokens), random.Random(6)
    for size in (257, 3000, 100_000):
        text = "x" + "".join(rng.choices(letters, k=size))
        assert np.frombuffer(codec.encode([text.encode()])[0], "<i4").tolist() == known.encode(text)
    codec.close()


def test_archives_read_in_other_parts(spark):
    """The scan that joins cut records sees the files in other parts than the first scan."""
    payloads = [f"page {k} " + warc.MAGIC * (k % 3) + "Content-Length: 5\r\n\r\n" * (k % 2) + "text " * k for k in range(300)]
    pages = spark.createDataFrame(list(enumerate(payloads)), "page_id long, html string").selectExpr("page_id", "'http://a.org/' url", "html")
    work = Workspace(spark, "parts")
    warc.write_archives(pages, f"{work.folder}/archives", work)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    segments, scans = warc._segments, []

    def other_parts(*args):
        scans.append(1)
        spark.conf.set("spark.sql.files.maxPartitionBytes", [0, 5_000, 900][len(scans)])
        return segments(*args)
    try:
        warc._segments = other_parts
        found = {r.page_id: r.payload_bytes for r in warc.read_archives(spark, f"{work.folder}/archives", work).collect()}
    finally:
        warc._segments = segments
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(scans) == 2 and found == {k: len(text) for k, text in enumerate(payloads)}


def test_distrust_travels_along_a_long_chain(spark):
    """Each of 30 hosts links to the next; the last one is blocked by a rule."""
    hosts = [f"h{k}.net" for k in range(30)] + ["bad.com"]
    pages = [(k, f"http://{host}/de/", f"<a href='http://{hosts[min(k + 1, 30)]}/'>x</a>") for k, host in enumerate(hosts)]
    found = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.verdict for r in found} == {"block"} and len(found) == 31
