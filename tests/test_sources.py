"""Raw sources: declared-type CSV parsing, and a run that rejects a malformed source keeps nothing."""

import os
import tempfile

import pytest
from supportlake.sources.raw import read_source


def test_csv_keeps_na_quoted_commas_and_empty_fields(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "country_reference.csv"), "w", encoding="utf-8") as f:
        f.write("common_name,official_name,cca2,cca3,region,subregion,primary_timezone\n")
        f.write('Namibia,Republic of Namibia,NA,NAM,Africa,Southern Africa,UTC+02:00\n')
        f.write('"Korea, Republic of",,KR,KOR,Asia,,UTC+09:00\n')
        f.write('Réunion,Réunion Island,RE,REU,Africa,Eastern Africa,UTC+04:00\n')
    rows = {r["cca3"]: r for r in read_source(spark, root, "country_reference", fmt="csv").collect()}
    assert rows["NAM"]["cca2"] == "NA"
    assert rows["KOR"]["common_name"] == "Korea, Republic of"
    assert rows["KOR"]["official_name"] is None and rows["KOR"]["subregion"] is None
    assert rows["REU"]["common_name"] == "Réunion"


def test_csv_with_a_malformed_record_fails(spark):
    root = tempfile.mkdtemp(prefix="csv-bad-")
    with open(os.path.join(root, "sla_targets.csv"), "w", encoding="utf-8") as f:
        f.write("region,priority,first_response_hours,resolution_hours\n")
        f.write("Europe,high,4,24\n")
        f.write("Europe,low,soon,72\n")  # a deliberately malformed number, made up for the test
    with pytest.raises(Exception):
        read_source(spark, root, "sla_targets", fmt="csv").collect()
