"""Find licence notices by phrases and by templates with optional and replaceable parts.

A template is the notice's wording with markup: ``<<beginOptional>>`` and
``<<endOptional>>`` enclose words that may be missing, ``<<var;match=N>>`` stands for
up to N words of any kind. It is compiled into an automaton over words. The automaton
runs from every place where the template's first two words stand; it accepts only if
all mandatory words follow exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.arrays import LOWER, span_hashes, text_slices, word_spans

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label and wording of notices; each begins with two mandatory words.
TEMPLATES = [
    ("mit-notice", "under the MIT License"),
    ("mit-text", "permission is hereby granted<<beginOptional>> free of charge<<endOptional>> to any person obtaining a copy"
                 " of this <<var;match=8>> to deal in the <<var;match=4>> without restriction"),
    ("apache-2.0", "under the Apache License<<beginOptional>> Version<<endOptional>> 2.0"),
    ("gpl-3.0", "under the <<beginOptional>>terms of the <<endOptional>>GNU General Public License<<beginOptional>> as published by"
                " the Free Software Foundation<<endOptional>><<beginOptional>> either<<endOptional>> version 3"),
    ("cc-by-nc-4.0", "under CC BY-NC<<beginOptional>> version<<endOptional>> 4.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            "<<beginOptional>> provided that the following conditions are met<<endOptional>>"),
    ("all-rights-reserved", "all rights reserved"),
]

# Words are runs of letters, digits and non-ASCII characters.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), _BREAKS)
    return span_hashes(data, starts, ends, LOWER)


class Automaton:
    """A template as states; in each state some words lead on and some steps are free."""

    def __init__(self, label: str, template: str):
        self.label = label
        self.words: list[int | None] = []  # the word that leaves each state; None: any word
        self.skips: dict[int, list[int]] = {}  # states reached without a word
        opened: list[int] = []
        for part in re.split(r"(<<[^>]*>>)", template):
            if part == "<<beginOptional>>":
                opened.append(len(self.words))
            elif part == "<<endOptional>>":
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            elif part.startswith("<<var"):
                length = int(part.partition("match=")[2].rstrip(">"))
                for k in range(length):
                    self.skips.setdefault(len(self.words), []).append(len(self.words) + length - k)
                    self.words.append(None)
            else:
                self.words += _hashes(part).tolist()
        self.start = self.words[:2]

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = [s for s in self.skips.get(todo.pop(), []) if s not in seen]
            seen.update(new)
            todo += new
        return seen

    def accepts(self, words: list[int]) -> bool:
        """Does the template match a beginning of ``words``?"""
        states = self._reach({0})
        for word in words:
            if len(self.words) in states:
                return True
            states = self._reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            if not states:
                return False
        return len(self.words) in states


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None,
                  carry: list[str] | None = None) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Returns, with the columns of ``carry`` (``doc_id`` by default): ``n_words``;
    ``n_base``, ``first_word`` and ``last_word``, the number of phrase places and
    their smallest and largest start in words from 0 (null if none);
    ``base_labels`` from phrases and ``labels`` with those of templates too, sorted
    and joined by commas; ``score``, 1 if a template matches, 0.5 if only a phrase
    does, else 0. A null text counts as an empty one. Each input row gives one row.
    """
    carry = carry or ["doc_id"]
    wanted = [(_hashes(text), label) for text, label in (phrases or PHRASES).items()]
    automata = [Automaton(*t) for t in (templates or TEMPLATES)]
    longest = max(len(a.words) for a in automata)

    def places(words: np.ndarray, phrase: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Starts of ``phrase`` that do not run over the end of a text."""
        at = np.flatnonzero(words == phrase[0])
        at = at[at + len(phrase) <= len(words)]
        for k in range(1, len(phrase)):
            at = at[words[at + k] == phrase[k]]
        return at[text_of[at] == text_of[at + len(phrase) - 1]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                starts, ends, first = word_spans(data, offsets, _BREAKS)
                words, texts = span_hashes(data, starts, ends, LOWER), len(offsets) - 1
                text_of = np.repeat(np.arange(texts), np.diff(first))
                base, more = [set() for _ in range(texts)], [set() for _ in range(texts)]
                count, low, high = np.zeros(texts, np.int64), np.full(texts, 2**62), np.full(texts, -1)
                for phrase, label in wanted:
                    at = places(words, phrase, text_of)
                    own = text_of[at]
                    np.add.at(count, own, 1)
                    np.minimum.at(low, own, at - first[own])
                    np.maximum.at(high, own, at - first[own])
                    for i in np.unique(own).tolist():
                        base[i].add(label)
                for automaton in automata:
                    for at in places(words, np.array(automaton.start, np.uint64), text_of).tolist():
                        i = int(text_of[at])
                        if automaton.label not in more[i] and automaton.accepts(words[at:min(at + longest + 1, first[i + 1])].tolist()):
                            more[i].add(automaton.label)
                none = count == 0
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, texts) for c in batch.columns[:-1]), pa.array(np.diff(first), pa.int64()), pa.array(count),
                     pa.array(low, pa.int64(), mask=none), pa.array(high, pa.int64(), mask=none),
                     pa.array([",".join(sorted(b)) for b in base], pa.string()),
                     pa.array([",".join(sorted(b | m)) for b, m in zip(base, more)], pa.string()),
                     pa.array([1.0 if m else 0.5 if b else 0.0 for b, m in zip(base, more)], pa.float64())],
                    [*carry, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    chosen = docs.select(*carry, F.col("text").alias("_scanned_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carry).schema)
    return chosen.mapInArrow(scan, f"{fields}, n_words long, n_base long, first_word long, last_word long, "
                                   "base_labels string, labels string, score double")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
