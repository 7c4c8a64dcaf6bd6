"""Each operator on small invented tables, against a plain computation or held-out labels.

The tables hold nulls, empty and long texts, ties, repeated rows, and extra
columns whose names clash with those that the operators add.
"""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearstation.io import shared_dir
from nearstation.llm import benchmark_leaks, line_index, near_duplicates, page_text
from nearstation.llm import quality_grade, repeated_passages, shuffled_shards, source_mix, toxicity
from nearstation.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept string, size string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["Sun", "rain", "wind", "é", "cloud", "hail", "fog", "storm,"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base, line = prose(rng, 120), "  A line that Many documents hold, long enough to count.  "
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "two words", 4: prose(rng, 30_000), 5: "na " * 400}
    for i in range(10, 40):
        out[i] = prose(rng, 60) + "\n" + line + "\n" + prose(rng, 5)
    for i in range(40, 60):  # copies of one text, most with a word or more changed
        words = base.split()
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = f"changed{rng.randrange(99)}"
        out[i] = " ".join(words)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_lines_shared_by_many_documents_stay_in_the_last(docs, texts):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {r.doc_id: r for r in line_index.drop_repeated_lines(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (found[i].text or "", found[i].n_lines, found[i].n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))


def test_perfect_hash_numbers_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    assert sorted(line_index.PerfectHash(keys).positions(keys)) == list(range(len(keys)))


def test_shards_are_even_gapless_and_reproducible(docs):
    doubled = docs.unionByName(docs.where("doc_id < 20"))
    first, second = (shuffled_shards.assign_shards(doubled.repartition(n), ["doc_id"], 8).collect() for n in (2, 7))
    assert Counter(first) == Counter(second) and len(first) == doubled.count()
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_permutation_covers_every_row(total):
    assert sorted(shuffled_shards.permute(np.arange(total), total, 3)) == list(range(total))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randrange(1, 60)), "en", [None, "a", "b", "c"][min(i % 9, 3)], 1, "", "", "") for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = source_mix.mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    total, sums = sum(r.size for r in plan), defaultdict(lambda: [0, 0.0, 0])
    for r in plan:
        sums[r.source] = [sums[r.source][0] + r.copies * r.size, r.target, r.source_size]
        assert 0 <= r.copies <= 2 and r.size == len(rows[r.doc_id][1].split())
    assert all(abs(taken - target) <= 60 and target <= 2 * size for taken, target, size in sums.values())
    assert sum(target for _, target, _ in sums.values()) == pytest.approx(1.5 * total)
    assert source_mix.mix_documents(docs).count() == sum(r.copies for r in plan)
    assert source_mix.mix_documents(docs).columns == docs.columns


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 50) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (None, d), (None, d), (None, b), (4, None), (4, None), (5, ""), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter(tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert kept == Counter([(1, a), (3, b), (3, c), (None, d), (4, None), (5, ""), (None, ""), (None, None)])


def test_components_of_chains_and_rings(spark, tmp_path):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 52), (52, 50), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(1, 41)} | {(i, 50) for i in (50, 51, 52)}


def test_grades_follow_held_out_ratings(spark):
    # Ratings and texts are made up: the more marks a text holds, the lower its grade.
    rng = random.Random(3)
    rows = [(i, " ".join(w + ("%%" if rng.random() < (2 - i % 3) / 2 else "") for w in prose(rng, 40).split()), i % 3) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_grade.learn_grades(docs, docs.where("doc_id < 400").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    held = docs.where("doc_id >= 400").select("grade", quality_grade.grade_column(spark, model).alias("g")).collect()
    assert sum(round(r.g.expected) == r.grade for r in held) > 0.9 * len(held)
    assert all(r.g.tails[0] >= r.g.tails[1] for r in held)


def test_toxicity_on_held_out_labels(spark):
    # The terms, labels and texts are made up for this test.
    rng = random.Random(6)
    rows = [(i, prose(rng, 30) + (f" you {rng.choice(['grumblor', 'snarfle'])} " if i % 4 == 0 else " ") + prose(rng, 9), int(i % 4 == 0)) for i in range(400)]
    rows += [(900, "you grumbler", None), (901, None, None), (902, "", None), (903, 'they wrote "you grumblor" there', None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 300").select("doc_id", "toxic")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(docs, labels).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400))
    assert scores[901] == scores[902] < scores[903] < scores[0] and scores[900] > scores[901]


@pytest.mark.parametrize(
    ("text", "quoted"),
    [
        ('said "fine" you grumblor and left "now"', False),
        ('said "fine" and "you grumblor" and left', True),
        ('"you grumblor," they said', True),
        ('a 5" pipe, you grumblor, and "now"', False),
        ('an "open mark, you grumblor, and "now"', False),
        ('an "open mark\nyou grumblor" they said', False),
        ("said “fine” you grumblor and left “now”", False),
        ("„you grumblor there“ and «so»", True),
        ("«so» you grumblor «so»", False),
    ],
)
def test_only_hits_within_a_quotation_are_quoted(text, quoted):
    # The term and the texts are made up for this test.
    automaton = toxicity.TermAutomaton.build([b"grumblor\0"])
    assert toxicity.count_hits(pa.array(["", text]), automaton).tolist() == [[0, 0, 0], [0, 0, 1] if quoted else [1, 0, 0]]


def test_automaton_accepts_one_edit():
    from nearstation.llm.text_arrays import ALPHANUMERIC_WORDS, split_words

    automaton = toxicity.TermAutomaton.build([b"grumble\0", b"snarf", b"fie\0"])
    data = np.frombuffer(b"grumble grumbel grmble grumbble grumbles grumb snarfing snxrf fie fi fied Grumble rumble", np.uint8)
    assert automaton.match(split_words(data, np.array([0, len(data)]), ALPHANUMERIC_WORDS)).tolist() == [2, 1, 1, 1, 1, 0, 2, 1, 2, 0, 0, 2, 0]


def test_first_letters_may_be_wrong_but_not_in_ordinary_words(spark):
    # The terms, labels and texts are made up for this test; "rumblor" and "csnarfle" are ordinary words in it.
    rng = random.Random(7)
    rows = [(i, f"{prose(rng, 20)} {['you grumblor', 'you snarfle', 'a rumblor', 'the csnarfle'][i % 4]} {prose(rng, 9)}", int(i % 4 < 2)) for i in range(400)]
    automaton = toxicity.learn_automaton(spark.createDataFrame(rows, "id long, text string, toxic int"), "text", "toxic")
    words = ["9rumblor", "$narfle", "zsnarfle", "grumblor", "gromblor", "rumblor", "csnarfle", "umblor", "cloud"]
    counts = toxicity.count_hits(pa.array(words), automaton).tolist()
    assert counts == [[0, 1, 0]] * 3 + [[1, 0, 0], [0, 1, 0]] + [[0, 0, 0]] * 4


def test_no_link_is_lost_in_a_large_group_of_borderline_copies(spark):
    rng = random.Random(12)
    base, texts = [f"w{k}" for k in range(150)], []
    for _ in range(700):  # most pairs are just below the limit, some just above it
        words = list(base)
        for k in rng.sample(range(150), rng.randrange(1, 4)):
            words[k] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if component[i] != component[j] and 100 * both >= 92 * (len(a) + len(sets[j]) - both):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, percent=92).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))


@pytest.mark.parametrize("crowded", [4096, 2])
def test_passages_that_repeat_go_byte_for_byte(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "_CROWDED", crowded)
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = bytes(gone).count(b"\0\1") + gone[:1].count(1)
        assert (bytes(found[i].kept), found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (kept, len(b), sum(gone), spans)


def test_sorted_suffixes_show_the_windows_that_repeat():
    rng = random.Random(3)
    for _ in range(40):
        anchor = bytes(rng.choice(b"ab") for _ in range(32))
        rows = [[bytes(rng.choice(b"ab") for _ in range(rng.randrange(8))) for _ in range(2)] for _ in range(rng.randrange(2, 30))]
        before, after = [b for b, _ in rows], [anchor + a for _, a in rows]
        windows = [{d: (b[:d], a[: 36 - d]) for d in range(5) if len(b) >= d and len(a) >= 36 - d} for b, a in zip(before, after, strict=True)]
        count = Counter((d, w) for found in windows for d, w in found.items())
        expected = [sum(1 << d for d, w in found.items() if count[d, w] > 1) for found in windows]
        bits = repeated_passages.repeated_offsets(before, after, 36)
        assert [bits.get(i, 0) & 31 for i in range(len(rows))] == expected


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><main><article><h1>Head &amp; title</h1><p>First   <b>bold</b> part.<p>Second&nbsp;part.
    <script>var a = "</p>";</script><div class="ad">Buy now.</div><form>Name <input></form></article></main>
    <section id="comments"><p>Nice article, thank you all.</p></section><aside>More</aside><footer>&copy; us</footer></body></html>"""
    expected = "Head & title\nFirst bold part.\nSecond part."
    rows = [(1, page), (2, None), (3, ""), (4, "<article><p>Cut off &amp; done.</p><p clas")]
    found = page_text.extract_text(spark.createDataFrame(rows, "text long, html string"), into="text").collect()
    assert [r.text for r in found] == [expected, "", "", "Cut off & done."]


LONG = "The river rose for three days after the storm, and the lower fields were under water until the month was over. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<div class='has-sidebar'>{menu}<p>{text}</p><p>{text}</p>{comments}</div>",
        "<div class='content-sidebar-wrap'>{menu}<p>{text}</p><p>{text}</p>{comments}</div>",
        "<form id='page'>{menu}<p>{text}</p><p>{text}</p>{comments}</form>",
        "<div class='widget'>{menu}<article class='post category-social-media share'><p>{text}</p><p>{text}</p></article></div>{comments}",
        "<form><main class='search'><p>{text}</p><p>{text}</p></main>{comments}</form>",
    ],
)
def test_names_and_forms_around_the_main_text_do_not_drop_it(page):
    menu = "<ul class='menu'><li><a href='/'>Home</a></li><li><a href='/new'>News</a></li></ul>"
    comments = f"<div id='comments'><article class='comment'><p>{LONG}</p></article></div>" if "article" in page or "main" in page else "<div id='comments'><p>Well said.</p></div>"
    assert page_text.main_text(page.format(menu=menu, text=LONG, comments=comments)) == f"{LONG.strip()}\n{LONG.strip()}"


def test_the_header_of_an_article_is_its_title():
    page = "<article><header class='entry-header'><h1>High water</h1></header><p>The river rose.</p><div class='share'>Share this.</div></article>"
    assert page_text.main_text(page) == "High water\nThe river rose."


@pytest.mark.parametrize("menu", ["<nav><a href='/'>Home</a></nav>", "<ul class='menu'><li><a href='/'>Home</a></li></ul>", "<ul><li><a href='/'>Home</a></li><li><a href='/new'>News</a></li></ul>"])
@pytest.mark.parametrize("wrap", ["{}", "<div>{}</div>"])
def test_headings_and_lists_of_a_plain_page_stay(menu, wrap):
    items = ["boats", "ropes", "lamps", "sand", "boots", "a map", "a saw", "nails"]
    listed = "".join(f"<li>{x}</li>" for x in items)
    content = wrap.format(f"<h2>High water</h2><p>{LONG}</p><ul>{listed}</ul><h3>Later</h3><p>{LONG}</p><ul>{listed}</ul>")
    more = "<h3>More</h3><ul><li><a href='/a'>Low water</a></li><li><a href='/b'>No water</a></li></ul>"
    expected = ["High water", LONG.strip(), *items, "Later", LONG.strip(), *items]
    assert page_text.main_text(f"<body>{menu}{content}{more}<div>Printed by us</div><footer>Us</footer></body>").split("\n") == expected


def test_minimum_cut_is_minimal():
    rng = random.Random(8)
    for _ in range(50):
        n = rng.randrange(1, 8)
        a, b = ([rng.randrange(9) for _ in range(n)] for _ in range(2))
        edges = [(i, j, rng.randrange(1, 5)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(kept):
            return sum(b[k] if kept[k] else a[k] for k in range(n)) + sum(w for i, j, w in edges if kept[i] != kept[j])

        assert cost(page_text.minimum_cut(a, b, edges)) == min(cost([m >> k & 1 for k in range(n)]) for m in range(2**n))


@pytest.mark.parametrize("block_bytes", [8 << 20, 60])
def test_benchmark_windows_are_found(spark, docs, texts, block_bytes):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    items = [(1, " ".join(texts[12].split()[5:30])), (2, " ".join(texts[12].split()[25:37])), (3, "TWO, words!"), (4, None), (5, "?")]
    known = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            known[tuple(w[k : k + 10])].add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.benchmark_hits(docs, benchmark, block_bytes=block_bytes, into="h")
    assert found.columns == [*docs.columns, "h"]
    found = found.select("doc_id", "h").collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        w, covered, owners = words(texts[r.doc_id]), set(), set()
        for size in {len(k) for k in known}:
            for k in range(len(w) - size + 1):
                if found := known.get(tuple(w[k : k + size])):
                    covered |= set(range(k, k + size))
                    owners |= found
        assert (r.h.n_words, {k for s in r.h.spans for k in range(s.start, s.stop)}, r.h["items"]) == (len(w), covered, sorted(owners))


def test_cut_spans_leave_the_rest(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two three! And this."), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one TWO three")], "item_id long, text string")
    assert [r.text for r in benchmark_leaks.cut_spans(docs, items).orderBy("doc_id").collect()] == ["Keep this. ! And this.", None]
    assert [r.doc_id for r in benchmark_leaks.drop_contaminated(docs, items).collect()] == [2]


def test_a_benchmark_in_blocks_keeps_repeated_and_missing_keys_apart(spark):
    rows = [(1, "one two three", "x"), (1, "clean", "y"), (None, "four five", None), (None, None, "z"), (1, "clean", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    items = spark.createDataFrame([("a", "one two"), ("b", "two three"), (None, "four"), ("c", None)], "item_id string, text string")
    kept = benchmark_leaks.drop_contaminated(docs, items, block_bytes=8)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "clean", "y"), (1, "clean", "y"), (None, None, "z")]
    hits = {r.text: r.hits for r in benchmark_leaks.benchmark_hits(docs, items, block_bytes=8).collect()}
    assert [tuple(s) for s in hits["one two three"].spans] == [(0, 3)] and hits["one two three"]["items"] == ["a", "b"]
    assert [tuple(s) for s in hits["four five"].spans] == [(0, 1)] and hits["four five"]["items"] == []


def test_digest_of_a_missing_text_is_that_of_an_empty_one(docs):
    digest = docs.where("doc_id = 0").select(line_index.text_digest("text")).first()[0]
    assert digest == hashlib.sha256(b"").hexdigest()


def test_near_duplicates_store_little_of_long_texts(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, prose(rng, 600)) for i in range(50)], "doc_id long, text string")  # made-up texts
    runs = f"{shared_dir(spark).removeprefix('file:')}/nearstation/near-duplicates-*"
    before = set(glob.glob(runs))
    near_duplicates.near_duplicate_groups(docs).count()
    (run_dir,) = set(glob.glob(runs)) - before
    # The smallest hashes of a text alone would take 1,024 bytes.
    assert sum(os.path.getsize(f) for f in glob.glob(f"{run_dir}/sketches/*.parquet")) < 50 * 1024
