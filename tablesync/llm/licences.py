"""Licence texts found by matching statistics over a suffix automaton.

One automaton holds every template as a sequence of word numbers.  A document's
words run through it; at each word it knows the longest passage ending there
that occurs in some template.  Long matches of one template are chained into the
span that they cover, and the share of the template covered is its score.

Templates are the notices that name a licence and, in an automaton of their own,
whole licence texts.  A notice needs a share of its words; from a whole text a
long enough passage counts by its own length, wherever it stands in the text.
Passages that several licences share get the label of each.  Of CC BY-NC only the
notice is known.

Null texts count as empty; a document without a match keeps null positions,
empty labels and score 0.  Copies get equal rows.
"""

from __future__ import annotations

from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import read_table
from tablesync.llm.words import ALPHANUMERIC, Words, pieces

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening lines of public licences, by label.
TEMPLATES = {
    "mit": "released under the mit license permission is hereby granted free of charge to any person obtaining a copy",
    "apache": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "gpl": "this work is licensed under the gnu general public license version 3",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}

#: Labels of the whole texts in ``licence_texts``.
WHOLE_TEXTS = ("apache", "bsd", "gpl", "isc", "mit", "mpl")


def whole_texts() -> dict[str, str]:
    """The words of whole licence texts, by label."""
    out = {}
    for label in WHOLE_TEXTS:
        words = Words(pa.array([(files(__package__) / "licence_texts" / f"{label}.txt").read_text("utf-8")]), ALPHANUMERIC, True)
        out[label] = " ".join(bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end))
    return out


class SuffixAutomaton:
    """Every passage of several word sequences; state 0 is the empty passage."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, above: int, word: int, old: int) -> int:
        copy = self._state(self.length[above] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = copy
        while above >= 0 and self.next[above].get(word) == old:
            self.next[above][word] = copy
            above = self.link[above]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The state and length of the longest match once ``word`` follows."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, matched + 1)


class Matcher:
    """Templates and phrases ready for matching; small, and sent to every task."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        texts = [*phrases, *templates.values()]
        words = Words(pa.array(sorted({w for t in texts for w in t.split()})), ALPHANUMERIC, True)
        spelled = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
        hashes = words.hashes()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        number = {spelled[k]: i for i, k in enumerate(order)}
        sequence = [[number[w] for w in t.split()] for t in texts]
        self.automaton = SuffixAutomaton(sequence)
        self.phrases = [(tuple(s), label) for s, label in zip(sequence, phrases.values())]
        self.templates = [(s, label) for s, label in zip(sequence[len(phrases) :], templates)]
        #: For each template, where each pair of words stands.
        self.places: list[dict[tuple[int, int], list[int]]] = []
        for template, _ in self.templates:
            at: dict[tuple[int, int], list[int]] = {}
            for k, pair in enumerate(zip(template, template[1:])):
                at.setdefault(pair, []).append(k)
            self.places.append(at)
        self.pairs = np.zeros((len(number), len(number)), bool)
        for s in sequence:
            self.pairs[s[:-1], s[1:]] = True
        #: For each state, phrases (by number) that end its passages, and where it ends in each template.
        self.ending: dict[int, list[int]] = {}
        for i, (phrase, _) in enumerate(self.phrases):
            for s in sequence:
                state = matched = 0
                for k, word in enumerate(s):
                    state, matched = self.automaton.step(state, matched, word)
                    if tuple(s[max(0, k + 1 - len(phrase)) : k + 1]) == phrase and i not in self.ending.setdefault(state, []):
                        self.ending[state].append(i)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 if no template has it."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def scan(self, numbers: list[int], begin: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """Phrases (start, phrase) and longest matches (start, length) in consecutive template words."""
        state = matched = 0
        found, longest = [], []
        for i, word in enumerate(numbers):
            before = matched
            state, matched = self.automaton.step(state, matched, word)
            if matched <= before and before > 1:
                longest.append((begin + i - before, before))
            for p in self.ending.get(state, ()):
                length = len(self.phrases[p][0])
                if matched >= length:
                    found.append((begin + i + 1 - length, p))
        if matched > 1:
            longest.append((begin + len(numbers) - matched, matched))
        return found, longest


def _runs(matcher: Matcher, words: Words, hashes: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Each word's number, and ``text, first, last`` word of the runs of at least ``least`` words whose pairs templates have."""
    numbers = matcher.numbers(hashes)
    pair = np.zeros(len(numbers) + 1, bool)
    if len(numbers) > 1:
        a, b = numbers[:-1], numbers[1:]
        pair[1:-1] = (a >= 0) & (b >= 0) & matcher.pairs[a, b]
    pair[words.first] = False  # no match crosses from one text into the next
    begin = np.flatnonzero(pair[1:] & ~pair[:-1])
    end = np.flatnonzero(pair[:-1] & ~pair[1:])
    long = end - begin + 1 >= least
    begin, end = begin[long], end[long]
    owner = np.searchsorted(words.first, begin, "right") - 1
    return numbers, list(zip(owner.tolist(), begin.tolist(), end.tolist()))


def _chained(matcher: Matcher, words: list[int], matches: list[tuple[int, int]], gap: int) -> list[tuple[str, int, int, int, float]]:
    """``label, start, end, covered, share`` of each span that matches in order cover: its words, and their share of the template."""
    out = []
    for (template, label), places in zip(matcher.templates, matcher.places):
        covered = place = begin = 0
        end = None
        for start, length in matches:
            passage = words[start : start + length]
            found = [k for k in places.get(tuple(passage[:2]), ()) if template[k : k + length] == passage]
            if not found:
                continue
            at = next((k for k in found if k >= place), found[0])
            if end is None or start - end > gap or at < place:
                if covered:
                    out.append((label, begin, end, covered, covered / len(template)))
                covered, begin = 0, start
            covered, place, end = covered + length, at + length, start + length
        if covered:
            out.append((label, begin, end, covered, covered / len(template)))
    return out


def licence_spans(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    min_cover: float = 0.3,
    min_words: int = 5,
    gap: int = 4,
    long_words: int = 12,
) -> DataFrame:
    """Licences of each document: places of ``phrases``, and templates of which chained matches cover enough.

    A template counts if at least ``min_cover`` of it and ``min_words`` words are
    covered, with no more than ``gap`` other words between matches.  Of a whole
    licence text ``long_words`` words are enough, in matches of ``min_words`` or more.
    ``spans`` has the label, first word and word after the last of each place.
    """
    matcher = Matcher(phrases, templates)
    whole = Matcher({}, whole_texts())

    def scanned(batches):
        for piece in pieces(batches):
            words = Words(piece.column("text"), ALPHANUMERIC, True)
            hashes = words.hashes()
            places: dict[int, list] = {}
            spans: dict[int, list] = {}
            for known, least in ((matcher, 2), (whole, min_words)):
                numbers, runs = _runs(known, words, hashes, least)
                matches: dict[int, list] = {}
                for i, a, b in runs:
                    first = int(words.first[i])
                    found, longest = known.scan(numbers[a : b + 1].tolist(), a - first)
                    places.setdefault(i, []).extend(found)
                    matches.setdefault(i, []).extend(m for m in longest if m[1] >= least)
                for i, own in matches.items():
                    if not own:
                        continue
                    text = numbers[words.first[i] : words.first[i + 1]].tolist()
                    for label, begin, end, covered, share in _chained(known, text, own, gap):
                        if covered >= min_words and share >= min_cover or known is whole and covered >= long_words:
                            spans.setdefault(i, []).append((label, begin, end, share))
            rows = []
            for i, n in enumerate(words.counts.tolist()):
                found, quoted = places.get(i, []), spans.get(i, [])
                starts = [s for s, _ in found]
                base = {matcher.phrases[p][1] for _, p in found}
                named = [(matcher.phrases[p][1], s, s + len(matcher.phrases[p][0])) for s, p in found]
                all_spans = sorted({*named, *(q[:3] for q in quoted)}, key=lambda x: (x[1], x[2], x[0]))
                rows.append(
                    {
                        "n_words": n,
                        "n_base": len(found),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | {q[0] for q in quoted})),
                        "score": 1.0 if base else min(1.0, max((q[3] for q in quoted), default=0.0)),
                        "spans": [dict(zip(("label", "start", "end"), x)) for x in all_spans],
                    }
                )
            columns = {k: pa.array([r[k] for r in rows], t) for k, t in _TYPES.items()}
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), **columns})

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, spans array<struct<label string, start long, end long>>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, schema)


_TYPES = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
    "spans": pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
}


def document_licences(spark, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licence_spans(read_table(spark, folder, "documents"))
