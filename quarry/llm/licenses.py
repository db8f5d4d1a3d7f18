"""License detection by templates with optional and replaceable wording.

A template is the text of a license or of the notice that names it. Words in
[brackets] may be missing, and {name 0-20} stands for 0 to 20 words of any
kind, such as the holder of a copyright. All other words are mandatory. The
templates are compiled into one automaton that reads a text word by word and
accepts where the mandatory wording of a template stands exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.plain_words import each_text, word_blocks
from quarry.sources.tables import read_table

# Phrases that name a license without more of its wording.
PHRASES = (("mit", "MIT License"), ("apache", "Apache License"), ("gpl", "General Public License"))

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: [1.] Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

TEMPLATES = (
    ("mit", "released under the [terms of the] MIT License"),
    ("mit", "licensed under the [terms of the] MIT License"),
    ("mit", f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
copies or substantial portions of the Software. {WARRANTY}"""),
    ("isc", """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2-clause", REDISTRIBUTION),
    ("bsd-3-clause", f"""{REDISTRIBUTION} [3.] Neither the name of {{holder 1-20}} nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written permission."""),
    ("apache-2.0", "licensed under the Apache License[,] Version 2.0"),
    ("gpl-2.0", "licensed under the [terms of the] [GNU] General Public License[, as published by the Free Software Foundation,] version 2"),
    ("gpl-3.0", "licensed under the [terms of the] [GNU] General Public License[, as published by the Free Software Foundation,] version 3"),
    ("gpl", """This program is free software[:] you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation"""),
    ("cc-by-4.0", "licensed under [a] [the] [Creative Commons] CC BY 4.0"),
    ("cc-by-nc-4.0", "licensed under [a] [the] [Creative Commons] CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under [a] [the] [Creative Commons] CC BY-SA 4.0"),
)

_MARK = re.compile(r"(\[|\]|\{[^}]*\})")
_REPLACEABLE = re.compile(r"\{\w+ (\d+)-(\d+)\}")


@dataclass
class Automaton:
    """States wait for a word: ``words[s]``, or any word where that is None.
    ``after[s]`` lists the states that follow. Reading the last word of template
    t leads to the pseudo-state -1 - t."""

    words: list[bytes | None] = field(default_factory=list)
    after: list[tuple[int, ...]] = field(default_factory=list)
    openers: dict[bytes, list[int]] = field(default_factory=dict)
    progress: list[float] = field(default_factory=list)

    def add(self, template: str, number: int) -> None:
        """Compile one template. It must begin with a mandatory or an optional
        word, not with replaceable ones."""
        base, skips, opened, mandatory = len(self.words), {}, [], []
        for part in _MARK.split(template):
            gap = _REPLACEABLE.fullmatch(part)
            if part == "[":
                opened.append(len(self.words))
            elif part == "]":
                skips.setdefault(opened.pop(), []).append(len(self.words))
            elif gap:
                least, most = map(int, gap.groups())
                for place in range(most):
                    if place >= least:
                        skips.setdefault(len(self.words), []).append(len(self.words) + most - place)
                    self.words.append(None)
                    mandatory.append(False)
            else:
                for word in (w for words in word_blocks(part.encode()) for w in words):
                    self.words.append(word)
                    mandatory.append(not opened)
        if opened or not any(mandatory):
            raise ValueError(f"unclosed bracket or no mandatory word in template: {template}")
        end, total, done = len(self.words), sum(mandatory), 0

        def reachable(state: int) -> tuple[int, ...]:
            found, rest = set(), [state]
            while rest:
                at = rest.pop()
                if at not in found:
                    found.add(at)
                    rest.extend(skips.get(at, ()))
            return tuple(sorted(-1 - number if s == end else s for s in found))

        for state in range(base, end):
            self.after.append(reachable(state + 1))
            done += mandatory[state - base]
            self.progress.append(done / total)
        for state in reachable(base):
            if state < 0 or self.words[state] is None:
                raise ValueError(f"template does not begin with a fixed word: {template}")
            self.openers.setdefault(self.words[state], []).append(state)


def compile_templates(templates: tuple[tuple[str, str], ...]) -> Automaton:
    machine = Automaton()
    for number, (_, template) in enumerate(templates):
        machine.add(template, number)
    return machine


@dataclass
class Matches:
    """``places`` holds (template, index of the first word) of accepted wording;
    ``part`` is the largest share of a template's mandatory words that was met."""

    n_words: int = 0
    part: float = 0.0
    places: list[tuple[int, int]] = field(default_factory=list)


def match_text(machine: Automaton, text: bytes) -> Matches:
    """Run the automaton over a text. It looks at single words only where a
    template may begin or has begun. Where optional or replaceable words allow
    several beginnings for the same state, the earliest counts."""
    found, active = Matches(), {}
    for words in word_blocks(text):
        starts = [at for at, word in enumerate(words) if word in machine.openers]
        at, turn = 0, 0
        while at < len(words):
            while turn < len(starts) and starts[turn] < at:
                turn += 1
            if not active:
                if turn == len(starts):
                    break
                at = starts[turn]
            word, moved = words[at], {}
            if turn < len(starts) and starts[turn] == at:
                for state in machine.openers[word]:
                    active.setdefault(state, found.n_words + at)
            for state, begun in active.items():
                if machine.words[state] is None or machine.words[state] == word:
                    found.part = max(found.part, machine.progress[state])
                    for following in machine.after[state]:
                        if following < 0:
                            found.places.append((-1 - following, begun))
                        else:
                            moved[following] = min(begun, moved.get(following, begun))
            active = moved
            at += 1
        found.n_words += len(words)
    return found


def scan_licenses(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses that each document names or quotes, a row per document and in
    its order: its id; ``n_words``; ``n_base``, ``first_word`` and ``last_word``,
    the number of places of ``phrases`` and the first and last of them, counted
    in words from 0; ``base_labels``, the phrases' labels; ``labels``, these and
    the labels of accepted ``templates``; and ``score``, the largest share of a
    template's mandatory words that the text holds without a break, or 0.5 if
    it has a phrase and less of every template.

    Both kinds are (label, template) pairs. NULL and empty texts have no words
    and score 0. Repeated rows are judged one by one.
    """
    named, quoted = compile_templates(phrases), compile_templates(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in each_text(batch.column(1)):
                base, full = match_text(named, text), match_text(quoted, text)
                places = [at for _, at in base.places]
                labels = {phrases[number][0] for number, _ in base.places}
                both = labels | {templates[number][0] for number, _ in full.places}
                rows.append((base.n_words, len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(labels)), ",".join(sorted(both)), max(full.part, 0.5 if places else 0.0)))
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    ).withColumnRenamed("id", id_col)


def run(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in the ``documents`` table."""
    return scan_licenses(read_table(spark, root, "documents"))
