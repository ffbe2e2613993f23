"""CSV files that name the same columns in different orders."""

import gzip
from collections import Counter

import pytest

from assay.sources.files import read_multi_path

SCHEMA = "id INT, name STRING, `a b` DOUBLE"


def test_columns_bind_by_name_in_any_order(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "one.csv").write_text('id,name,a b\n1,"x, y",0.5\n2,,\n')
    (tmp_path / "two.csv").write_text('﻿a b,"id",name\n1.5,3,z\n')
    (tmp_path / "more" / "three.csv").write_text("id,name,a b\n4,w,2\n")
    with gzip.open(tmp_path / "more" / "four.csv.gz", "wt") as out:
        out.write("name,id,a b\nv,5,3\n")
    got = read_multi_path(spark, str(tmp_path), ["one.csv", "two.csv", "more", "two.csv"], "csv", schema=SCHEMA)
    assert got.columns == ["id", "name", "a b"]
    assert Counter(map(tuple, got.collect())) == Counter(
        [(1, "x, y", 0.5), (2, None, None), (3, "z", 1.5), (3, "z", 1.5), (4, "w", 2.0), (5, "v", 3.0)])


@pytest.mark.parametrize("header", ["id,name", "id,name,a b,c", "id,name,a  b", "id,id,name,a b", ""])
def test_other_columns_fail(spark, tmp_path, header):
    (tmp_path / "good.csv").write_text("id,name,a b\n1,x,2\n")
    (tmp_path / "bad.csv").write_text(header + "\n1,x,2\n")
    with pytest.raises(ValueError, match="bad.csv"):
        read_multi_path(spark, str(tmp_path), ["good.csv", "bad.csv"], "csv", schema=SCHEMA)
