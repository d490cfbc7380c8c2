"""Column functions against their plain-Python definitions."""

import html
import random
import re

from pyspark.sql import functions as F

from newslake.functions.text import clean_text, round_half_even, slug, title_case
from newslake.functions.timestamps import iso_z, parse_timestamp


def test_timestamps_of_mixed_formats(spark):
    expected = {
        "Sat, 21 Feb 2026 05:51:37": "2026-02-21T05:51:37Z",
        "Wed, 11 Mar 2026 17:23:21 +0000": "2026-03-11T17:23:21Z",
        "Thu, 19 Feb 2026 21:56:22 EST": "2026-02-20T02:56:22Z",
        "19 Feb 2026 21:56 -0230": "2026-02-20T00:26:00Z",
        "2026-01-05": "2026-01-05T00:00:00Z",
        "2026-01-05T10:11:12.345+02:00": "2026-01-05T08:11:12Z",
        "2026-01-05 10:11": "2026-01-05T10:11:00Z",
        "2026-01-05T10:11:12Z": "2026-01-05T10:11:12Z",
        "2026-02-30T00:00:00Z": None,
        "Mon, 30 Feb 2026 05:51:37": None,
        "2026": None,
        "not a date": None,
        "": None,
    }
    rows = spark.createDataFrame([(v,) for v in expected], "v string")
    assert {r.v: r.t for r in rows.select("v", iso_z(parse_timestamp("v")).alias("t")).collect()} == expected


def test_clean_text_and_names(spark):
    rows = [("a &amp;amp; b   c &eacute; &#233;",), ("  x\ty  ",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    expected = [re.sub(r"\s+", " ", html.unescape(v)).strip() if v else "" for (v,) in rows]
    assert got == expected
    names = spark.createDataFrame([("L'Écho des Marchés",), ("3rd o'neil-x",)], "v string")
    out = names.select(slug("v").alias("s"), title_case("v").alias("t")).collect()
    assert out[0].s == "l_cho_des_march_s"
    assert out[1].t == "3rd o'neil-x".title()


def test_round_half_even_matches_python(spark):
    rng = random.Random(3)
    values = [rng.randint(-100000, 100000) / 40000 for _ in range(500)] + [0.125, 0.375, 0.285, -0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(v, 2) for v in values]
