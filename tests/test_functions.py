"""Column functions against plain Python on many generated values, one Spark job each."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from nearstation.functions.dates import strict_date
from nearstation.functions.geo import haversine_miles
from nearstation.functions.labels import coordinate_label


def _python_date(text):
    if len(text) != 10 or text[4] != "-" or text[7] != "-" or not (text[:4] + text[5:7] + text[8:]).isdigit():
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def test_strict_date_matches_python(spark):
    rnd = random.Random(11)
    texts = ["2019-02-29", "2020-02-29", "1987-06-31", "2010-4-5", "20150704", "0000-00-00", "", " 2015-07-04",
             "2015-07-04 ", "2015-07-04T", "2015/07/04", "+015-07-04", "1869-01-01", "2027-01-08", "2001-13-01"]
    for _ in range(3000):
        y, m, d = rnd.randint(1, 9999), rnd.randint(0, 13), rnd.randint(0, 32)
        texts.append(f"{y:04d}-{m:02d}-{d:02d}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", strict_date(F.col("t")).alias("d")).collect())
    assert all(got[t] == _python_date(t) for t in texts), [t for t in texts if got[t] != _python_date(t)][:5]


def test_labels_match_python_round(spark):
    rnd = random.Random(5)
    values = [round(rnd.uniform(-180, 180), rnd.randint(0, 6)) for _ in range(3000)]
    values += [k / 1000 + 0.005 for k in range(-2000, 2000, 7)] + [0.0, -0.001, 45.0, 2.675, 45.125, -111.05]
    df = spark.createDataFrame([(v, v) for v in values], "lat double, lon double")
    got = df.select("lat", coordinate_label(F.col("lat"), F.col("lon")).alias("label")).collect()
    for r in got:
        text = repr(round(r.lat, 2))
        assert r.label == f"{text} latitude {text} longitude", r.lat


def _haversine(p1, l1, p2, l2):
    p1, l1, p2, l2 = map(math.radians, (p1, l1, p2, l2))
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * math.asin(math.sqrt(min(a, 1.0))) * 3956


def test_haversine_matches_python(spark):
    rnd = random.Random(3)
    rows = [tuple(rnd.uniform(-90, 90) if i % 2 == 0 else rnd.uniform(-180, 180) for i in range(4)) for _ in range(3000)]
    rows += [(0.0, 0.0, 0.0, 180.0), (90.0, 0.0, -90.0, 0.0), (10.0, 10.0, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = df.select("a", "b", "c", "d", haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()
    assert all(math.isclose(r.m, _haversine(r.a, r.b, r.c, r.d), rel_tol=1e-9, abs_tol=1e-6) for r in got)
    nulls = spark.createDataFrame([(None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    assert nulls.select(haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None
