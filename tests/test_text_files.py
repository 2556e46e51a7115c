"""Reading delivered text files: line numbers survive file splitting, CRLF endings are removed.

The files are made up for the test.
"""

import os
import tempfile

from almanac.sources.text_files import read_text_lines

T2 = "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5"


def test_line_numbers_across_splits_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="almanac-text-")
    big = [f"{i:06d} " + "x" * 60 for i in range(5000)]
    with open(os.path.join(folder, "big_1756_1858.txt"), "w", newline="") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "crlf_1859_1960.txt"), "w", newline="") as fh:
        fh.write("\r\n".join([T2, T2, ""]))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for row in lines:
        by_file.setdefault(os.path.basename(row["path"]), {})[row["line_no"]] = row["value"]
    assert [by_file["big_1756_1858.txt"][i + 1] for i in range(5000)] == big
    assert by_file["crlf_1859_1960.txt"] == {1: T2, 2: T2}
    assert all(len(v) == 40 for v in by_file["crlf_1859_1960.txt"].values())
