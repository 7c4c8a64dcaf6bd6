"""Misspelled terms, compared with a plain edit distance. All terms and texts are made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from nearstation.llm.text_arrays import ALPHANUMERIC_WORDS, split_words
from nearstation.llm.toxicity import TermAutomaton, count_hits


def distance(a: str, b: str) -> int:
    """Wrong, missing and added letters, and swaps of neighbours."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        rows.append([i])
        for j, y in enumerate(b, 1):
            best = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                best = min(best, rows[i - 2][j - 2] + 1)
            rows[i].append(best)
    return rows[-1][-1]


def changed(rng: random.Random, word: str) -> str:
    k, new = rng.randrange(len(word)), rng.choice("grumblozé\u0430")
    return rng.choice([word[:k] + new + word[k + 1 :], word[:k] + word[k + 1 :], word[:k] + new + word[k:], word[:k] + word[k : k + 2][::-1] + word[k + 2 :]])


@pytest.mark.parametrize("first_letters", [False, True])
def test_automaton_equals_edit_distance(first_letters):
    terms = ["grumblor", "grümlo", "molburg", "fie"]
    automaton = TermAutomaton.build([t.encode() + b"\0" for t in terms], first_letters)
    rng = random.Random(11)
    words = [w for _ in range(1500) for w in [changed(rng, rng.choice(terms))] for w in (w, changed(rng, w or "a")) if w]
    words = [re.sub(r"(.)\1\1+", r"\1\1", w) for w in words]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    found = automaton.match(split_words(data, np.array([0, len(data)]), ALPHANUMERIC_WORDS)).tolist()
    for word, level in zip(words, found, strict=True):
        near = any(len(t) > 4 and distance(word, t) <= 1 and (first_letters or word[0] == t[0]) for t in terms)
        assert level == (2 if word in terms else int(near)), word


@pytest.mark.parametrize(
    "word", ["grumbolr", "grum*lor", "gr.umblor", "gr\u00fcmblor", "grumbl\u043er", "grumbllllor", "GRUMB-LOR", "grumblo0r"]
)
def test_disguised_terms_are_found(word):
    automaton = TermAutomaton.build([b"grumblor\0"])
    assert count_hits(pa.array([f"you {word} there"]), automaton).tolist() == [[0, 1, 0]]


@pytest.mark.parametrize("text", ["", "grum lor", "grum**lor", "gr.um.blor", "grum\nblor", "gloom-lore", "grumpy", "aaa", "a-b"])
def test_other_words_are_not(text):
    automaton = TermAutomaton.build([b"grumblor\0"])
    assert count_hits(pa.array([text, "grum", "blor", None]), automaton).tolist() == [[0, 0, 0]] * 4
