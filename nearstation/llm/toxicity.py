"""Score documents for abuse with a lexicon that also catches misspelled terms.

Labelled documents give the lexicon: words and word beginnings that abusive
texts hold far more often than clean ones. The terms form a trie. The trie is
intersected with the Levenshtein automaton of one edit, which gives one state
table that recognises every term and every misspelling of it; all words of a
batch step through it together. The text around each hit tells whether it is
quoted. A small logistic model turns the counts of exact, misspelled and quoted
hits into a score. A swap of two letters is one edit, as is a symbol in or
between them; further repeats of a letter are none. The first letter may be
wrong only in terms that are whole words, and not in words that clean labelled
texts hold as well.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearstation.io import new_run_dir, read_table, write_parquet
from nearstation.llm.text_arrays import ALPHANUMERIC_WORDS, limit_batches, shingle_sets, split_words, text_chunks

_END = b"\0"  # closes terms that are whole words
_MIN_TEXTS = 8  # marked texts that must hold a term
_CONTEXT = 160
_MARKS = re.compile("|".join('"“”„«»\n').encode())
_CLOSERS = {'"': '"', "“": "”", "„": "“”", "«": "»"}
# Score parts of a text: its base, then exact, misspelled and quoted hits (each as log(1 + count)).
_PRIOR = np.array([-4.0, 9.0, 4.0, 2.0])


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each character as one number, its UTF-8 bytes in a row, and how many begin before each byte."""
    leads = (data & 0xC0) != 0x80
    at = np.flatnonzero(leads)
    letters = data[at].astype(np.uint32)
    wide = np.flatnonzero(letters >= 0xC0)
    for k in range(1, 4):
        wide = wide[at[wide] + k < len(data)]
        wide = wide[~leads[at[wide] + k]]
        letters[wide] = letters[wide] << np.uint32(8) | data[at[wide] + k]
    return letters, np.concatenate([[0], np.cumsum(leads)])


@dataclass
class TermAutomaton:
    """States and transitions by letter that recognise terms with at most one edit.

    An edit is a wrong, missing or added letter, or two neighbours that changed places.
    """

    alphabet: np.ndarray  # the letters of the terms; letter i is transition i + 1, any other the last, the end of a word 0
    moves: np.ndarray  # next state by state and transition; 0 is the dead state, 1 the start
    found: np.ndarray  # by state: 3 for a term, 2 for a misspelled one, 1 for one with its first letter wrong, 0 for none
    ordinary: frozenset[bytes] = frozenset()  # words that only look like a term with its first letter wrong

    @classmethod
    def build(cls, terms: list[bytes], first_letters: bool = False) -> TermAutomaton:
        """``first_letters`` also finds whole words whose first letter is wrong, missing or preceded by another."""
        spelled = [(_letters(np.frombuffer(term.rstrip(_END), np.uint8))[0].tolist(), term.endswith(_END)) for term in terms]
        alphabet = sorted({letter for letters, _ in spelled for letter in letters})
        numbers_of = {letter: k + 1 for k, letter in enumerate(alphabet)}
        other = len(alphabet) + 1
        children: list[dict[int, int]] = [{}]
        # Edits are 0, 1, or 2 for one at the first letter; that one stays on the paths of long whole words.
        ends, correctable, whole = set(), {0}, set()
        for letters, is_word in spelled:
            node = 0
            for letter in [*map(numbers_of.get, letters), *([0] if is_word else [])]:
                node = children[node].setdefault(letter, len(children))
                if node == len(children):
                    children.append({})
                if len(letters) >= 5:
                    correctable.add(node)
                    if first_letters and is_word:
                        whole.add(node)
            ends.add(node)

        # A place is a node, the edits made, and the letter still to come after a swap (0 for none).
        def closed(places: set[tuple[int, int, int]]) -> frozenset:
            # Letters missing from the text are skipped in the trie.
            skipped = {(kid, 1, 0) for node, edits, due in places if node and not edits and not due
                       for letter, kid in children[node].items() if letter and kid in correctable}
            return frozenset((node, edits, due) for node, edits, due in places | skipped if edits < 2 or not node or node in whole)

        def swapped(node: int, letter: int, edits: int, allowed: set[int]) -> set[tuple[int, int, int]]:
            return {(children[kid][letter], edits, due) for due, kid in children[node].items()
                    if due and due != letter and children[kid].get(letter) in allowed}

        firsts = {(kid, 2, 0) for kid in children[0].values() if kid in whole}

        def step(state: frozenset, letter: int) -> frozenset:
            after = set()
            for node, edits, due in state:
                if due:
                    if letter == due:
                        after.add((node, edits, 0))
                    continue
                if letter in children[node]:
                    after.add((children[node][letter], edits, 0))
                if letter and not edits:
                    if node in correctable and node:
                        after.add((node, 1, 0))
                        after |= {(kid, 1, 0) for wanted, kid in children[node].items() if wanted and kid in correctable}
                        after |= swapped(node, letter, 1, correctable)
                    elif not node and whole:
                        after |= {(0, 2, 0)} | firsts | swapped(0, letter, 2, whole)
            return closed(after)

        start = frozenset({(0, 0, 0)} | firsts)
        numbers, todo = {frozenset(): 0, start: 1}, [start]
        moves = [np.zeros(other + 1, np.int32)]
        for state in todo:
            told_apart = {0} | {due for _, _, due in state}
            for node, edits, _ in state:
                told_apart |= children[node].keys()
                if not edits:
                    told_apart |= {letter for kid in children[node].values() for letter in children[kid]}
            row = np.zeros(other + 1, np.int32)
            for letter in [other, *told_apart]:
                after = step(state, letter)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                if letter == other:
                    row[1:] = numbers[after]
                else:
                    row[letter] = numbers[after]
            moves.append(row)
        found = [max([3 - edits for node, edits, due in state if not due and node in ends and (edits < 2 or node in whole and not children[node])],
                     default=0) for state in numbers]
        return cls(np.array(alphabet, np.uint32), np.stack(moves), np.array(found, np.int8))

    def _best(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        best = np.zeros(len(starts), np.int8)
        if not len(starts):
            return best
        letters, before = _letters(data)
        starts, ends = before[starts], before[ends]
        # A letter that stands three times or more in a row counts as standing twice.
        again = np.append(letters[1:] == letters[:-1], False)
        again[starts[starts > 0] - 1] = False
        kept = np.ones(len(letters) + 1, bool)
        kept[2:-1] = ~(again[:-2] & again[1:-1])
        before = np.cumsum(kept) - kept
        letters, starts, ends = letters[kept[:-1]], before[starts], before[ends]
        place = np.searchsorted(self.alphabet, letters)
        known = np.append(self.alphabet, 0)[place] == letters
        steps = np.append(np.where(known, place, len(self.alphabet)) + 1, 0)
        active, states, at = np.arange(len(best)), np.ones(len(best), np.int32), starts
        while len(active):
            over = at >= ends[active]
            states = self.moves[states, np.where(over, 0, steps[at])]
            best[active] = np.maximum(best[active], self.found[states])
            stay = (states > 0) & ~over
            active, states, at = active[stay], states[stay], at[stay] + 1
        return best

    def wrong_firsts(self, words) -> dict[int, bytes]:
        """The words, by position, that are a term but for their first letter."""
        best = self._best(words.data, words.starts, words.ends)
        return {int(k): words.data[words.starts[k] : words.ends[k]].tobytes() for k in np.flatnonzero(best == 1)}

    def match(self, words, raw: np.ndarray | None = None) -> np.ndarray:
        """For each word 2 if it is or begins with a term, 1 if it does so misspelled, else 0.

        With the ``raw`` bytes of the texts, two words with a single symbol between
        them are also read as one, in which the symbol is a wrong or added letter.
        """
        best = self._best(words.data, words.starts, words.ends)
        for k in np.flatnonzero(best == 1):
            if words.data[words.starts[k] : words.ends[k]].tobytes() not in self.ordinary:
                best[k] = 2
        best = np.maximum(best - 1, 0)
        if raw is not None and len(best) > 1:
            gaps = words.ends[:-1]
            split = (words.starts[1:] - gaps == 1) & (best[:-1] == 0) & (best[1:] == 0)
            split[words.offsets[(words.offsets > 0) & (words.offsets < len(best))] - 1] = False
            split = np.flatnonzero(split)
            split = split[(raw[gaps[split]] > 0x20) & (raw[gaps[split]] < 0x7F)]
            data = words.data.copy()
            data[gaps[split]] = ord("*")
            best[split] = self._best(data, words.starts[split], words.ends[split + 1]) == 2
        return best


def quotations(text: bytes) -> list[tuple[int, int]]:
    """The spans between paired quotation marks, in order; marks are paired from the start of each paragraph.

    A straight mark right after a letter or digit opens nothing, and one between
    a space and a word opens anew, so a lone mark does not turn the rest around.
    """
    spans, opener, start = [], "", 0
    for found in _MARKS.finditer(text):
        mark = found[0].decode()
        before, after = text[max(0, found.start() - 1) : found.start()], text[found.end() : found.end() + 1]
        if mark == "\n":
            opener = ""
        elif opener and mark in _CLOSERS[opener] and not (mark == '"' and not before.strip() and after.strip()):
            spans.append((start, found.start()))
            opener = ""
        elif mark in _CLOSERS and not (mark == '"' and (before.isalnum() or before > b"\x7f")) and (not opener or mark == opener):
            opener, start = mark, found.end()
    return spans


def _quoted(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether the hit lies in a quotation, with both marks within the context window."""
    k = bisect_right(spans, (start, end)) - 1
    return any(a <= start and end <= b and start - a <= _CONTEXT and b - end <= _CONTEXT for a, b in spans[max(k, 0) : k + 2])


def count_hits(texts: pa.Array, automaton: TermAutomaton) -> np.ndarray:
    """Per text its exact, misspelled and quoted hits."""
    counts = []
    for data, offsets in text_chunks(texts):
        words = split_words(data, offsets, ALPHANUMERIC_WORDS)
        best = automaton.match(words, data)
        part = np.zeros((len(offsets) - 1, 3))
        last = -1
        for k in np.flatnonzero(best):
            row = int(np.searchsorted(words.offsets, k, "right")) - 1
            if row != last:
                base, last = int(offsets[row]), row
                spans = quotations(data[base : offsets[row + 1]].tobytes())
            kind = 2 if _quoted(spans, int(words.starts[k]) - base, int(words.ends[k]) - base) else 2 - best[k]
            part[row, kind] += 1
        counts.append(part)
    return np.concatenate(counts) if counts else np.zeros((0, 3))


def _terms(text: str | None) -> set[str]:
    """The words of a text and their beginnings of three to eight letters."""
    words = set(re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
    return {w + "\0" for w in words if len(w) > 2} | {w[:k] for w in words for k in range(3, min(9, len(w) + 1))}


@F.arrow_udf(T.LongType())
def _origin(texts: pa.Array) -> pa.Array:
    """The smallest hash of any five words of a text, which copies of it mostly share."""
    return pa.array([int(x[0].view(np.int64)) if len(x) else 0 for x in shingle_sets(texts, 5)], pa.int64())


def _surprise(marked: int, clean: int, n_marked: int, n_clean: int) -> float:
    """How unlikely a term's share of marked texts is by chance: minus the log of a bound on its probability."""
    n, share = marked + clean, n_marked / (n_marked + n_clean)
    return sum(k * math.log(k / n / p) for k, p in ((marked, share), (clean, 1 - share)) if k)


def learn_terms(labelled: DataFrame, text: str, label: str) -> list[bytes]:
    """Words and word beginnings that mark the texts labelled 1.

    Copies of a text count once, or every word of an abusive text that was
    copied often would look like a term. A term must be far more frequent in
    marked texts, and so often that chance would hardly give one such term
    among all; more labels therefore teach rarer terms.
    """

    def counted(rows: DataFrame, wanted: set[str] | None) -> DataFrame:
        @F.arrow_udf("array<string>")
        def terms(texts: pa.Array) -> pa.Array:
            found = [_terms(x) for x in texts.to_pylist()]
            return pa.array([list(x if wanted is None else x & wanted) for x in found], pa.list_(pa.string()))

        held = rows.select(_origin(text).alias("origin"), terms(text).alias("terms"))
        return held.select("origin", F.explode("terms").alias("term")).distinct().groupBy("term").count()

    marked, clean = labelled.where(F.col(label) == 1), labelled.where(F.col(label) == 0)
    n_marked, n_clean = (x.select(_origin(text)).distinct().count() for x in (marked, clean))
    # The labelled texts are a bounded sample, and so are the terms that several of them hold.
    common = dict(counted(marked, None).where(F.col("count") >= _MIN_TEXTS).collect())
    usual = dict(counted(clean, set(common)).collect())
    chosen: list[str] = []
    taken, begun = set(), set()
    # Of terms about as frequent, the longest says best what is meant.
    for term, n in sorted(common.items(), key=lambda x: (-round(20 * math.log(x[1])), -len(x[0]), x[0])):
        telling = n / (n_marked + 1) > 20 * (usual.get(term, 0) + 0.5) / (n_clean + 1)
        if telling and _surprise(n, usual.get(term, 0), n_marked, n_clean) > math.log(20 * len(common)):
            beginnings = {term[:k] for k in range(1, len(term) + 1)}
            if term not in begun and not beginnings & taken:
                chosen.append(term)
                taken.add(term)
                begun |= beginnings
    return [t.encode() for t in chosen]


def learn_automaton(labelled: DataFrame, text: str, label: str) -> TermAutomaton:
    """The automaton of the learned terms, and the ordinary words it must not take for them.

    A word is ordinary if clean texts hold it at least as often as marked ones.
    """
    automaton = TermAutomaton.build(learn_terms(labelled, text, label), first_letters=True)

    @F.arrow_udf("array<binary>")
    def lookalikes(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in text_chunks(texts):
            words = split_words(data, offsets, ALPHANUMERIC_WORDS)
            held: list[set[bytes]] = [set() for _ in range(len(offsets) - 1)]
            for k, word in automaton.wrong_firsts(words).items():
                held[int(np.searchsorted(words.offsets, k, "right")) - 1].add(word)
            found += map(list, held)
        return pa.array(found, pa.list_(pa.binary()))

    sizes = dict(labelled.groupBy(label).count().collect())
    words = labelled.select(label, F.explode(lookalikes(text)).alias("word"))
    marked, clean = (F.count(F.when(F.col(label) == x, 1)) for x in (1, 0))
    ordinary = words.groupBy("word").agg(marked.alias("marked"), clean.alias("clean"))
    ordinary = ordinary.where((F.col("clean") > 0) & (F.col("clean") * sizes.get(1, 0) >= F.col("marked") * sizes.get(0, 0)))
    return replace(automaton, ordinary=frozenset(bytes(r.word) for r in ordinary.select("word").collect()))


def fit_weights(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights of the hit counts, held near their prior where labels say little."""
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - labels @ (x @ w) + 0.5 * ((w - _PRIOR) ** 2).sum()

    w = _PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + (w - _PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(4), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        w = w - step
    return w


def toxicity_score(
    docs: DataFrame, labels: DataFrame, text: str = "text", *, key: str = "doc_id", label: str = "toxic", max_labelled: int = 10_000
) -> Column:
    """A column with each text's score from 0 to 1, learned from ``labels``.

    At most ``max_labelled`` labelled documents, chosen by a hash of their key,
    are used to learn. Labels other than 0 and 1 are ignored. Null and empty
    texts get the score of a text without hits.
    """
    limit_batches(docs.sparkSession)
    sample = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    sample = sample.orderBy(F.xxhash64("_key"), "_key").limit(max_labelled)
    labelled = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")
    labelled = write_parquet(labelled, f"{new_run_dir(docs.sparkSession, 'toxicity')}/labelled")
    automaton = docs.sparkSession.sparkContext.broadcast(learn_automaton(labelled, "_text", "_label"))

    @F.arrow_udf("array<double>")
    def hits(texts: pa.Array) -> pa.Array:
        return pa.array(count_hits(texts, automaton.value).tolist(), pa.list_(pa.float64()))

    seen = labelled.select("_label", hits("_text").alias("hits")).collect()
    weights = fit_weights(np.array([r.hits for r in seen]).reshape(-1, 3), np.array([r._label for r in seen]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        total = weights[0] + np.log1p(count_hits(texts, automaton.value)) @ weights[1:]
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", *, threshold: float = 0.7, **options) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    return docs.where(toxicity_score(docs, labels, text, **options) < threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the labels is held out to measure the scores."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    score = toxicity_score(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
