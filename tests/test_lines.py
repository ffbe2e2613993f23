"""Numbered lines of files that several tasks read."""

import random
from collections import Counter

import pytest

from assay.sources import files


@pytest.mark.parametrize("block", ["499", "128m"])
def test_lines_keep_numbers_and_bytes(spark, tmp_path, block):
    rng = random.Random(5)
    line = lambda: "".join(rng.choice("ab é,\r\t\"😀") for _ in range(rng.choice([0, 3, 40, 300])))
    texts = {f"{mark and 'm'}{end and 'e'}{i}.csv": mark + "\n".join(line() for _ in range(rng.randint(1, 40))) + "x" + end
             for i in range(3) for mark in ("", "﻿") for end in ("", "\n")}
    texts |= {"mark.csv": "﻿\n", "feeds.csv": "\n\n\n", "empty.csv": "", "long.csv": "ab\n" * 3000}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = Counter((name, i + 1, part) for name, text in texts.items() if text
                       for i, part in enumerate(text.removesuffix("\n").split("\n")))
    expected += Counter({k: n for k, n in expected.items() if k[0] == "long.csv"})
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = files.read_lines(spark, [f"{tmp_path}/{name}" for name in [*texts, "long.csv"]], base=str(tmp_path))
        assert Counter(map(tuple, found.collect())) == expected
        with pytest.raises(Exception, match="listed both"):
            files.read_lines(spark, [str(tmp_path), f"{tmp_path}/long.csv"])
        if block == "499":
            assert spark.read.text(f"{tmp_path}/long.csv").rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
