"""Order-dependent operators against brute force, with chunk and bucket sizes small enough to
exercise every path; copy detection on made-up files."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almanac.operators.sequences import consecutive_runs, prior_running_max, top_k_per_group
from almanac.plans.files import file_copies


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(1, 4))
def test_prior_running_max_matches_brute_force(spark, rows, chunk):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, n long, v int")
    got = {(r["g"], r["n"]): r["prior"] for r in
           prior_running_max(df, ["g"], "n", F.col("v"), out="prior", chunk=chunk).collect()}
    for g, n, _ in data:
        earlier = [v for g2, n2, v in data if g2 == g and n2 < n]
        assert got[(g, n)] == (max(earlier) if earlier else None)


def test_top_k_matches_brute_force(spark):
    rng = random.Random(7)
    data = [(rng.choice([1, 2]), float(rng.randint(0, 5)), f"p{rng.randint(0, 9)}", i) for i in range(300)]
    df = spark.createDataFrame(data, "s long, t double, path string, line long")
    order = [F.col("t").desc(), F.col("path"), F.col("line")]
    got = sorted((r["s"], r["rank"], r["line"]) for r in
                 top_k_per_group(df, ["s"], order, 5, bucket_by=["path"], buckets=3).collect())
    want = []
    for s in (1, 2):
        ranked = sorted((row for row in data if row[0] == s), key=lambda row: (-row[1], row[2], row[3]))[:5]
        want += [(s, i + 1, row[3]) for i, row in enumerate(ranked)]
    assert got == sorted(want)


def test_consecutive_runs(spark):
    import datetime
    d = datetime.date(2000, 2, 27)
    days = [d, d + datetime.timedelta(1), d + datetime.timedelta(2), d + datetime.timedelta(5)]
    df = spark.createDataFrame([(1, x) for x in days], "s long, date date")
    starts = {r["date"]: r["run_start"] for r in consecutive_runs(df, ["s"]).collect()}
    assert starts[days[2]] == d and starts[days[3]] == days[3]


def test_file_copies(spark):
    lines = ["1859  1  1  -2.5   1.0 -11.2 -12.0   1.5", "1859  1  2  -2.0   1.0 -11.2 -12.0   1.5"]
    files = {
        "a/orig.txt": lines,
        "ar/orig.txt": lines,                      # re-sent copy
        "b/near.txt": [lines[0], lines[1] + " "],  # differs in one character
        "c/short.txt": lines[:1],                  # prefix only
        "d/again.txt": lines,                      # another copy
    }
    rows = [(p, i + 1, v) for p, vs in files.items() for i, v in enumerate(vs)]
    got = {r["path"]: r["copy_of"] for r in file_copies(spark.createDataFrame(rows, "path string, line_no long, value string")).collect()}
    assert got == {"ar/orig.txt": "a/orig.txt", "d/again.txt": "a/orig.txt"}
