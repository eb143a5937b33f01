"""Migrating a folder of CSV files with the old system's headers."""

from __future__ import annotations

import os
from bookingflow.session import fresh_path
from bookingflow.sources.exports import read_export, split_export


def test_rows_of_one_csv_file_are_spread_over_files(spark, tmp_path):
    # Made-up export rows.
    (tmp_path / "a.csv").write_text('Traveler,MCO/Ticket #,Note\n' + "".join(f'T{i},{i:03},"line ""1""\nline {i}"\n' for i in range(9))
                                    + ",,\n")
    raw = read_export(spark, os.fspath(tmp_path / "a.csv"))
    assert raw.rdd.getNumPartitions() == 1
    out = split_export(raw, fresh_path(spark, "split"), rows_per_file=2)
    assert len(out.inputFiles()) == 5
    assert out.schema == raw.schema
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
