"""Licence notices in documents, found by streaming words through a suffix automaton of the notices."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buyerlens.llm.license_texts import PHRASES, TEMPLATES
from buyerlens.llm.words import LETTERS_AND_DIGITS, text_words

LEAST_MATCH = 4      # consecutive words that count as a match with a notice
LEAST_COVERED = 0.6  # share of a notice's words that its chained matches must cover


class SuffixAutomaton:
    """The smallest automaton that reads every substring of several sequences.

    ``ends[state]`` maps each sequence that holds the state's substrings to the
    position after their first occurrence in it.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        self.whole = []
        for number, sequence in enumerate(sequences):
            state = 0
            for at, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                self.ends[state].setdefault(number, at)
            self.whole.append(state)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, at in self.ends[state].items():
                known = self.ends[self.link[state]]
                known[number] = min(at, known.get(number, at))

    def _new(self, length: int, link: int, onward: dict[int, int]) -> int:
        self.next.append(onward)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state reached from ``state`` whose longest substring is one symbol longer than its own."""
        to = self.next[state][symbol]
        if self.length[to] == self.length[state] + 1:
            return to
        twin = self._new(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = twin
        while state >= 0 and self.next[state].get(symbol) == to:
            self.next[state][symbol] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def statistics(self, sequence: Sequence[int]):
        """For each symbol, the state and length of the longest known substring that ends with it."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            yield state, length


def _chained(matches: list[tuple[int, int, int]]) -> int:
    """Words of one notice covered by matches in its own order.

    A match is (start in the document, start in the notice, words).  The chain
    follows the document; words that two matches share count once, and a match
    that goes back to the notice's start begins a new copy.
    """
    best = covered = reached = 0
    for _, begin, words in sorted(matches):
        if begin + words <= reached:
            covered = reached = 0
        covered += begin + words - max(begin, reached)
        reached = begin + words
        best = max(best, covered)
    return best


def _telling(text: str) -> list[tuple[int, int]]:
    """First word, and word after the last, of the parts of a notice in double braces."""
    parts = pa.array(re.split(r"\{\{|\}\}", text), pa.string())
    ends = np.cumsum([n for _, _, w in text_words(parts, LETTERS_AND_DIGITS) for n in np.diff(w.first)]).tolist()
    return list(zip(ends[::2], ends[1::2]))


def license_mentions(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                     phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Find licence phrases and longer notices in whole texts.

    The words of all notices and phrases form one generalised suffix automaton.
    Streaming a text's words through it gives the longest match that ends at
    each word; maximal matches of LEAST_MATCH words or more are chained per
    notice, and a notice counts once LEAST_COVERED of its words are covered and
    each part in double braces, which tells it from other licences, lies in a match.
    Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased; one that no notice has resets the automaton.

    ``docs`` needs doc_id and text; null counts as empty.  Returns one row per
    row of ``docs``: doc_id, n_words, places (first word of every phrase
    found), phrase_labels and labels (distinct and sorted; ``labels`` has those
    of both phrases and notices) and score (largest share of a notice covered, 1 where
    a phrase stands).
    """
    named = [*phrases.items(), *((label, text) for label, texts in templates.items() for text in texts)]
    labels = [label for label, _ in named]
    texts = pa.array([text for _, text in named], pa.string())
    hashes = [w.hashes[w.first[i]:w.first[i + 1]] for row, to, w in text_words(texts, LETTERS_AND_DIGITS)
              for i in range(to - row)]
    vocabulary = np.unique(np.concatenate(hashes))
    automaton = SuffixAutomaton([np.searchsorted(vocabulary, h).tolist() for h in hashes])
    sizes = list(map(len, hashes))
    telling = [_telling(text) for _, text in named]
    shortest = min(sizes)
    # Phrases whose last word is read in a state: those on its path of suffix links.
    complete: list[list[int]] = [[] for _ in automaton.next]
    for state in sorted(range(1, len(complete)), key=automaton.length.__getitem__):
        complete[state] = complete[automaton.link[state]] + [
            p for p in range(len(phrases)) if automaton.whole[p] == state]

    def search(ids: np.ndarray, at: np.ndarray):
        """Phrase places and notice matches in one text: numbers and positions of the words that notices have."""
        places, matches = [], {}
        cuts = np.flatnonzero(np.diff(at) != 1) + 1
        for run, begin in zip(np.split(ids, cuts), at[np.concatenate([[0], cuts])] if len(at) else ()):
            if len(run) < shortest:
                continue
            before = (0, 0)
            for place, (state, length) in enumerate([*automaton.statistics(run.tolist()), (0, 0)], int(begin)):
                for p in complete[state]:
                    if length >= sizes[p]:
                        places.append((place - sizes[p] + 1, p))
                if length <= before[1] and before[1] >= LEAST_MATCH:
                    for number, end in automaton.ends[before[0]].items():
                        matches.setdefault(number, []).append((place - before[1], end - before[1], before[1]))
                before = state, length
        return places, matches

    def scan(batches):
        for batch in batches:
            for row, to, words in text_words(batch.column(1), LETTERS_AND_DIGITS):
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == words.hashes)
                cut = np.searchsorted(known, words.first)
                out = []
                for i in range(to - row):
                    at = known[cut[i]:cut[i + 1]]
                    places, matches = search(place[at], at - words.first[i])
                    shares = {n: _chained(m) / sizes[n] for n, m in matches.items() if n >= len(phrases)}
                    base = sorted({labels[p] for _, p in places})
                    found = {labels[n] for n, share in shares.items() if share >= LEAST_COVERED and all(
                        any(begin <= a and b <= begin + size for _, begin, size in matches[n]) for a, b in telling[n])}
                    score = 1.0 if places else max(shares.values(), default=0.0)
                    out.append((int(words.first[i + 1] - words.first[i]), sorted(p for p, _ in places), base,
                                sorted(found.union(base)), score))
                kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, to - row), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                    ["doc_id", "n_words", "places", "phrase_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, places array<long>, phrase_labels array<string>, labels array<string>, "
              "score double")
