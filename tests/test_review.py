"""Reports on doubtful filings: sketches, filing periods, flags and phrases; small rows are made up."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from filingframe.functions.text import tokenize
from filingframe.plans import phrases, review


def test_merged_sketches_find_planted_errors(spark):
    random.seed(31)
    pays = [(2015 + i % 2, "school" if i % 50 else "hospital", random.lognormvariate(11, 0.5)) for i in range(9000)]
    planted = [(2015, "school", 9e8), (2015, "hospital", 9e8)]
    df = spark.createDataFrame(pays + planted, "tax_year int, category string, pay double").withColumn("log_pay", F.log("pay")).cache()
    parts = [review.pay_sketches(df.where(F.pmod(F.xxhash64("pay"), F.lit(3)) == i)) for i in range(3)]
    merged = review.merge_sketches(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    limits = {(r.tax_year, r.category): r.limit for r in review.pay_limits(df, merged).collect()}
    for group, limit in limits.items():
        own = sorted(math.log(p) for y, c, p in pays + planted if (y, c) == group)
        near = lambda q: own[round(q * (len(own) - 1))]
        slack = 0.01
        least = near(0.75 - slack) + 3 * (near(0.75 - slack) - near(0.25 + slack))
        most = near(0.75 + slack) + 3 * (near(0.75 + slack) - near(0.25 - slack))
        assert least <= math.log(limit) <= most and limit < 9e8
    assert len(limits) == 3


def test_filing_periods_equal_a_loop_over_years(spark):
    random.seed(32)
    years = {str(e): sorted(random.sample(range(2008, 2020), random.randint(1, 10))) for e in range(60)}
    df = spark.createDataFrame([(e, y) for e, own in years.items() for y in own], "ein string, tax_year int")
    want = []
    for ein, own in years.items():
        runs = []
        for y in own:
            if runs and runs[-1][1] == y - 1:
                runs[-1][1] = y
            else:
                runs.append([y, y])
        want += [(ein, a, b, b - a + 1, runs[i + 1][0] - b - 1 if i + 1 < len(runs) else None) for i, (a, b) in enumerate(runs)]
    assert sorted(map(tuple, review.filing_periods(df).collect()), key=str) == sorted(want, key=str)


def test_a_flag_has_no_influence_on_its_own_prediction(spark, small_dir):
    from pyspark.ml.feature import HashingTF
    texts = [(str(i), i % 3, int(i % 4 == 0), ["school" if i % 4 == 0 else "park", f"w{i % 7}"]) for i in range(90)]
    schema = "ein string, fold int, flag int, words array<string>"
    hashed = lambda rows: HashingTF(numFeatures=64, inputCol="words", outputCol="terms").transform(spark.createDataFrame(rows, schema))
    before = {r.ein: r.pred for r in review.cross_predictions(hashed(texts), "flag").collect()}
    texts[4] = (*texts[4][:2], 1 - texts[4][2], texts[4][3])
    after = {r.ein: r.pred for r in review.cross_predictions(hashed(texts), "flag").collect()}
    assert abs(before["4"] - after["4"]) < 1e-9 and before["4"] > 0.5 > before["5"] and len(before) == 90


def test_phrases_equal_a_plain_count(spark):
    random.seed(33)
    words = ["food", "bank", "the", "youth", "help"]
    texts = [" ".join(random.choice(["food bank", "Food-Bank", *words]) for _ in range(random.randint(0, 12))) for _ in range(300)]
    counts = phrases.pair_counts(spark.createDataFrame([(t,) for t in texts], "t string").select(tokenize(F.col("t")).alias("tokens")))
    pairs = Counter(p for t in texts for w in [t.lower().replace("-", "").split()] for p in zip(w, w[1:]))
    assert {(r.first, r.second): r["count"] for r in counts.collect()} == pairs
    total, want = sum(pairs.values()), {}
    for (a, b), n in pairs.items():
        r, k = sum(v for p, v in pairs.items() if p[0] == a), sum(v for p, v in pairs.items() if p[1] == b)
        cells = [(n, r, k), (r - n, r, total - k), (k - n, total - r, k), (total - r - k + n, total - r, total - k)]
        score = 2 * sum(o * math.log(o * total / (x * y)) for o, x, y in cells if o)
        if score > phrases.LEAST_SCORE and n * total > r * k and "the" not in (a, b):
            want[a, b] = round(score, 6)
    assert {(r.first, r.second): round(r.score, 6) for r in phrases.phrases(counts).collect()} == want and want
