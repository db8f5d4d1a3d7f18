"""License templates and phrases against a search by regular expressions."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm import licenses, plain_words

DOCS = "doc_id long, text string, labels string"
TEMPLATES = (("a", "grant [free of charge] to {holder 1-3} the right"), ("b", "grant the [full] right"))


def found(text, templates=TEMPLATES):
    machine = licenses.compile_templates(templates)
    return {templates[number][0] for number, _ in licenses.match_text(machine, text.encode()).places}


def test_templates_equal_regular_expressions(monkeypatch):
    patterns = {"a": r" grant (free of charge )?to (\w+ ){1,3}the right ", "b": r" grant the (full )?right "}
    rng = random.Random(3)
    words = ["grant", "free", "of", "charge", "to", "the", "right", "full", "x"]
    seen = set()
    for size in (7, 1 << 20):
        monkeypatch.setattr(plain_words.word_blocks, "__defaults__", (size,))
        for _ in range(4000):
            text = " ".join(rng.choices(words, [4, 1, 1, 1, 3, 4, 4, 1, 1], k=rng.randrange(14)))
            expected = {name for name, pattern in patterns.items() if re.search(pattern, f" {text} ")}
            assert found(text) == expected, text
            seen |= expected
    assert seen == {"a", "b"}


@pytest.mark.parametrize("number", range(len(licenses.TEMPLATES)))
def test_every_template_accepts_its_own_text_and_no_changed_wording(number):
    label, template = licenses.TEMPLATES[number]
    text = re.sub(r"\{[^}]*\}", "Somebody", template)
    full, short = re.sub(r"[][]", "", text), re.sub(r"\[[^]]*\]", "", text)
    assert label in found(full, licenses.TEMPLATES) & found(short, licenses.TEMPLATES)
    changed = short.rsplit(" ", 1)[0] + " otherwise"
    assert not found(changed, (licenses.TEMPLATES[number],))


def test_scan_of_odd_rows(spark):
    docs = [(1, "MIT, Apache license. mit License (MIT license)", "kept"), (2, None, None), (3, "", None), (None, "General public license!", None),
            (5, "words " * 300_000 + "Released under the terms of the MIT License.", None), (1, "nothing", None)]
    got = [tuple(r) for r in licenses.scan_licenses(spark.createDataFrame(docs, DOCS).coalesce(1)).collect()]
    assert got[0][:7] == (1, 7, 3, 1, 5, "apache,mit", "apache,mit")
    assert got[1][1:] == got[2][1:] == (0, 0, None, None, "", "", 0.0)
    assert got[3] == (None, 3, 1, 0, 0, "gpl", "gpl", 0.5)
    assert got[4] == (5, 300_008, 1, 300_006, 300_006, "mit", "mit", 1.0)
    assert got[5] == (1, 1, 0, None, None, "", "", 0.0)
    assert licenses.scan_licenses(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("template", ["{name 0-2} license", "[only optional]", "an [open bracket"])
def test_bad_templates_are_refused(template):
    with pytest.raises(ValueError):
        licenses.compile_templates((("x", template),))
