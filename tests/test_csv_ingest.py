"""Raw CSV files of mixed column orders. Clubs are made up for the test."""

import gzip

import pytest

from touchline.sources.csv_ingest import read_csv_table
from touchline.sources.tables import MissingColumnError


def test_files_are_read_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,"club_id",note\n"Rot, Weiss",1,x\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("﻿club_id,name\n2,NA\n", encoding="utf-8")
    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    with gzip.open(tmp_path / "c.csv.gz", "wt", encoding="utf-8") as file:
        file.write("club_id,name\n3,Grün\n")
    clubs = read_csv_table(spark, f"{tmp_path}/*.csv*", "clubs", required=["club_id"])
    assert sorted((r.club_id, r.name) for r in clubs.collect()) == [(1, "Rot, Weiss"), (2, None), (3, "Grün")]
    with pytest.raises(MissingColumnError, match="squad_size"):
        read_csv_table(spark, f"{tmp_path}/*.csv*", "clubs", required=["club_id", "squad_size"])


def test_line_breaks_in_values_need_an_option_and_large_files_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text('club_id,name\n1,"two\nlines"\n', encoding="utf-8")
    club = read_csv_table(spark, f"{tmp_path}/a.csv", "clubs", required=["club_id"], multi_line=True).first()
    assert club.name == "two\nlines"
    (tmp_path / "big.csv").write_text("club_id,name\n" + "".join(f"{i},Club {i}\n" for i in range(20_000)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        clubs = read_csv_table(spark, f"{tmp_path}/big.csv", "clubs", required=["club_id"])
        assert clubs.selectExpr("spark_partition_id() AS task").distinct().count() > 3 and clubs.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
