"""The secret scan against plain regular expressions. All credentials are random strings made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from nearstation.llm.secret_scan import document_secrets, find_secrets, random_limits, randomness, without_secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def certain_spans(text: str | None) -> list[tuple[int, int, str]]:
    text, found = text or "", []
    for order, (kind, pattern, group, least) in enumerate(
        [("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    ):
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def random_string(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(n))


def texts(rng: random.Random) -> dict[int, str | None]:
    hexadecimal = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    made = {
        0: None, 1: "", 2: "no secrets here", 3: f"\U0001f600\u00e9 token = \"{hexadecimal}\" and on", 4: "Token:token:abcdefgh",
        5: "PASSWORD : 'abc' api_key=short. apikey='long-enough'", 6: f"AKIA{'Q7' * 8} AKIASHORT aAKIA{'Z' * 30}b",
        7: hexadecimal[:23] + " " + hexadecimal[:24], 8: f"secret={hexadecimal}\n" * 700,
    }
    return made | {i: f"the value {random_string(rng, 44)} was sent" for i in range(10, 40)}


def test_certain_spans_equal_plain_expressions(spark, tmp_path):
    made = texts(random.Random(3))
    spark.createDataFrame(list(made.items()), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(made)
    for r in rows:
        spans = certain_spans(made[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[2] == k for s in spans) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("random")) == listed
        if r.doc_id >= 10:
            assert r.spans == "random:10:54"


def test_random_strings_stand_out_from_names_and_patterns(spark):
    rng = random.Random(4)
    ordinary = [
        "internationalization-and-localization", "getElementsByTagNameAndClassName", "src/main/java/org/example/reader",
        "MAX_BUFFER_SIZE_LIMIT_IN_BYTES", "Donaudampfschifffahrtsgesellschaft", "00000000000000000000001", "z" * 30,
        string.ascii_lowercase + string.digits,
    ]
    made = [random_string(rng, n) for n in (32, 40, 64, 200) for _ in range(50)]
    docs = spark.createDataFrame([(i, v, "x") for i, v in enumerate(ordinary + made)] * 2, "doc_id long, text string, secrets string")
    scores = {r.text: r.score for r in docs.select("text", randomness(F.col("text")).alias("score")).collect()}
    assert all(scores[v] is None for v in ordinary)
    assert sum(scores[v] is not None and scores[v] > 2.5 for v in made) >= 0.97 * len(made)

    found = {r.text: [s.value for s in r.secrets] for r in find_secrets(docs).collect()}
    assert all(found[v] == [] for v in ordinary)
    assert sum(found[v] == [v] for v in made) >= 0.95 * len(made)
    masked = find_secrets(docs).select(without_secrets(F.col("text"), F.col("secrets")).alias("text")).collect()
    assert sum(r.text == "[secret]" for r in masked) >= 2 * 0.95 * len(made)


def test_long_runs_are_tested_in_pieces_to_their_end(spark):
    rng = random.Random(5)
    runs = [random_string(rng, n) for n in (512, 513, 531, 532, 1030, 4000)]
    docs = spark.createDataFrame([(v + " " + random_string(rng, 60),) for v in runs], "text string")
    for r in find_secrets(docs).collect():
        pieces = [s for s in r.secrets if s.end <= len(r.text) - 61]
        assert all(r.text[s.start:s.end] == s.value and 20 <= len(s.value) <= 512 for s in r.secrets)
        assert sum(len(s.value) for s in pieces) >= 0.8 * (len(r.text) - 61)


def test_tables_without_strings_to_test(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words")], "doc_id long, text string")
    assert set(random_limits(docs)) == {float("inf")}
    assert [r.secrets for r in find_secrets(docs).collect()] == [[], []]
    assert find_secrets(docs.limit(0)).collect() == []
