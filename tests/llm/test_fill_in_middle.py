"""Fill-in-the-middle rearrangement against a plain computation, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from nearstation.llm.fill_in_middle import document_infills, fill_in_middle, original_text

TEXTS = {
    0: None, 1: "", 2: "one line", 3: "one line\n", 4: "\n\n\n", 5: "a\r\n b\u00e9\u2028c\n\U0001f600 $1 \\2\nlast", 6: "holds a <S> marker\nand more",
    7: "<P\n>\nS>\n<", **{i: "".join(f"line {k} of {i}\n" for k in range(i)) for i in range(8, 60)}, 60: "x\n" * 200_000 + "end",
}


def expected(key: int | None, text: str | None, rate: int = 100, spm_rate: int = 50) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    start, end = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:start]), "".join(lines[start:end]), "".join(lines[end:])
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= rate:
        return len(lines), "plain", None, None, text
    if order % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_lines_and_can_be_rebuilt(spark):
    rows = [(i, t, "mine", -1) for i, t in TEXTS.items()] + [(8, "repeated\nkey\n", "mine", -1), (None, "no\nkey\n", "mine", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim_form string, fim_lines int")
    for rates in ((100, 50), (40, 10)):
        found = fill_in_middle(docs, rate=rates[0], spm_rate=rates[1]).withColumn("back", original_text(F.col("fim_text"), F.col("fim_form"))).collect()
        assert len(found) == len(rows)
        for r in found:
            assert r.back == (r.text or "")
            assert (r.fim_lines, r.fim_form, r.fim_prefix_chars, r.fim_middle_chars, r.fim_text) == expected(r.doc_id, r.text, *rates)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_digests_of_a_documents_table(spark, tmp_path):
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for r in document_infills(spark, str(tmp_path)).collect():
        *counts, output = expected(r.doc_id, TEXTS[r.doc_id])
        assert tuple(r) == (r.doc_id, *counts, sha(output), sha(TEXTS[r.doc_id] or ""))
