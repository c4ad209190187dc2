"""Column expressions agree with their plain-Python definitions on many
generated inputs, ties and odd characters included."""

from __future__ import annotations

import decimal
import random

from pyspark.sql import functions as F

from tillroll.functions import exprs as X


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(3000):
        d = rnd.choice([1, 2, 3, 4, 7, 8, 40, 125, 400, 1000, rnd.randint(1, 10**9)]) * rnd.choice([1, -1])
        n = rnd.randint(-10**12, 10**12)
        if rnd.random() < 0.3:
            # Force exact ties: n/d ends in 5 at the next decimal place.
            n = d * rnd.randint(-10**5, 10**5) + (d // 2 if d % 2 == 0 else 0)
        rows.append((n, d, rnd.choice([0, 1, 2, 4])))
    rows += [(0, 5, 2), (5, 0, 1), (None, 3, 1), (-1, 2, 0), (1, -2, 0), (-25, 1000, 2)]
    df = spark.createDataFrame(rows, "n long, d long, s int")
    out = []
    for s in (0, 1, 2, 4):
        out += [(r["n"], r["d"], s, r["r"]) for r in df.where(F.col("s") == s).select("n", "d", X.round_ratio("n", "d", s).alias("r")).collect()]
    for n, d, s, r in out:
        if n is None or d == 0:
            assert r is None
            continue
        exact = decimal.Context(prec=60).divide(decimal.Decimal(n), decimal.Decimal(d))
        q = exact.quantize(decimal.Decimal(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
        assert r == float(q), (n, d, s, r, q)


def test_title_case_and_strip_match_python(spark):
    rnd = random.Random(9)
    alphabet = "abcxyzABCXYZéÉüÖ0123456789 '-.\t /"
    words = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(2000)]
    words += ["st. louis  ", "WINSTON-SALEM", "o'fallon", "3rd street", "  ", "", "mcdonald's", "x y"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r["t"] for r in df.select(X.title_case(X.strip_space("s")).alias("t")).collect()]
    assert got == [w.strip().title() for w in words]


def test_email_rule_matches_python(spark):
    samples = ["a@b.c", "@.", "a@b@c.d", "a.b@c", "a@b.c@d", None, "", "x@@y.z", "A@B.COM ", "nobody", "a@.", "@"]
    df = spark.createDataFrame([(s,) for s in samples], "e string")
    got = [r["v"] for r in df.select(X.email_is_valid("e").alias("v")).collect()]
    assert got == [bool(s) and "@" in s and "." in s.rsplit("@", 1)[1] for s in samples]
