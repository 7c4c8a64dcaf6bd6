"""Pages with careless markup, and tables whose keys repeat or are missing. All texts are made up for these tests."""

from __future__ import annotations

import time

import pytest

from nearstation.llm.line_index import drop_repeated_lines
from nearstation.llm.near_duplicates import drop_near_duplicates
from nearstation.llm.page_text import main_text
from nearstation.llm.repeated_passages import remove_repeated_passages

TEXT = "This paragraph belongs to the article, goes on for quite a while, and ends with a full stop."


@pytest.mark.parametrize("page, expected", [
    (f"<html><head><title>t</title><meta charset=utf-8><body><article><p>{TEXT}</p></article>", TEXT),
    (f"<head><title>t</title><nav><a href=x>Home</a></nav><article><p>{TEXT}</p></article>", TEXT),
    (f"<head><title>t</title> {TEXT}", TEXT),
    (f"<article><p title=it's>{TEXT}</p><p>It's {TEXT}</p></article>", f"{TEXT}\nIt's {TEXT}"),
    (f'<article><p>{TEXT} <img alt="5" tall"> More.</p></article>', f"{TEXT} More."),
    (f'<article><p title = "a > b">{TEXT}</p></article>', TEXT),
])
def test_careless_markup_loses_no_text(page, expected):
    assert main_text(page) == expected


def test_very_long_pages_take_seconds():
    start = time.monotonic()
    assert main_text("<article>" + f"<p>{TEXT}</p><p>x</p>" * 50_000 + "</article>").count("\n") == 99_999
    main_text("<a b=" * 200_000)
    assert time.monotonic() - start < 60


def test_rows_that_share_a_key(spark):
    line, passage = "a line that is long enough to count as a line", "".join(chr(97 + i * i % 26) + str(i) for i in range(120))
    rows = [(1, line), (1, line), (1, line), (1, line + "\nown"), (2, line), (7, passage), (7, "x"), (7, None), (None, passage + "tail"), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    lines = drop_repeated_lines(docs)
    assert {r.n_dropped for r in lines.collect()} == {0}  # two documents, not five
    more = docs.unionByName(spark.createDataFrame([(i, line) for i in (3, 4, 5)], docs.schema))
    assert sorted(r.doc_id for r in drop_repeated_lines(more).collect() if r.n_dropped) == [1, 1, 1, 1, 2, 3, 4]

    passages = sorted((r.text or "", r.kept.decode(), r.n_spans) for r in remove_repeated_passages(docs).collect())
    kept = {text: (left, spans) for text, left, spans in passages}
    assert len(passages) == len(rows)
    assert kept[passage] == ("", 1) and kept[passage + "tail"] == ("tail", 1) and kept["x"] == ("x", 0) and kept[""] == ("", 0)

    unique = spark.createDataFrame([(i, " ".join([passage[:50], *map(str, range(40)), str(i % 2 * i)])) for i in range(6)] + [(9, ""), (10, None)], docs.schema)
    assert sorted(r.doc_id for r in drop_near_duplicates(unique).collect()) == [0, 9, 10]
