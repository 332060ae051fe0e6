"""Strict import of CSV exports; the records are made up for the test."""

from __future__ import annotations

import pytest

from flowlens.schema import FLOW_COLUMNS
from flowlens.sources.flows import import_flow_csv

NAMES = ["srcip", "proto", "sbytes", "attack_cat"]


def written(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_fields_keep_their_text_and_ids_follow_the_files(spark, tmp_path):
    first = written(tmp_path / "a", {"2.csv": '1.2.3.4,"a,b",5,"say ""hi"""\n', "1.csv": '::1," x\n y",,\n::1,,7,""\n::1,,7,""\n'})
    second = written(tmp_path / "b", {"1.csv": ',"tab\t",-1,  Worms \n'})
    want = [(0, 1, "::1", " x\n y", None, None), (1, 1, "::1", None, 7, ""), (2, 1, "::1", None, 7, ""),
            (3, 1, "1.2.3.4", "a,b", 5, 'say "hi"'), (4, 2, None, "tab\t", -1, "  Worms ")]
    for again in ("once", "twice"):
        found = import_flow_csv(spark, [first, second], NAMES, str(tmp_path / again))
        assert sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize("line", ["1,2,3", "1,2,3,4,5", '1,"2,3,4'])
def test_a_record_with_another_number_of_fields_is_an_error(spark, tmp_path, line):
    path = written(tmp_path / "a", {"1.csv": f"1,2,3,4\n{line}\n"})
    with pytest.raises(ValueError, match="expected 4 fields"):
        import_flow_csv(spark, [path], NAMES, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_all_flow_columns_are_checked(spark, tmp_path):
    path = written(tmp_path / "a", {"1.csv": "," * 47 + "\n"})
    with pytest.raises(ValueError, match="expected 49 fields"):
        import_flow_csv(spark, [path], FLOW_COLUMNS, str(tmp_path / "out"))
