"""Data-quality audits: laws on the delivered tables and semantics on made-up rows."""

from __future__ import annotations

import pytest

from regiostat import jobs
from regiostat.plans import audits
from tests import fixtures as fx


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_counts_add_up(spark, data_root, folder):
    rows = jobs.dataset_line_counts(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == 5
    for r in rows:
        assert r.total_lines == r.header_lines + r.blank_lines + r.short_lines + r.data_lines
        assert r.distinct_data_lines <= r.data_lines
        assert r.header_lines >= 1


def test_quarantine_lists_short_and_blank_lines_only(spark):
    texts = [fx.header(4), fx.line_of(4, {2: "59", 3: "Nord"}), "", "a;b", fx.header(4), "1;2;3;4;5"]
    depts = fx.line_table(spark, {"d.txt": texts})
    got = [(r.line_no, r.fields, r.line) for r in
           audits.quarantine_bad_lines({"dept_lines": depts}).orderBy("line_no").collect()]
    assert got == [(3, 1, ""), (4, 2, "a;b")]


def test_unmatched_codes_and_zero_padding(spark):
    votes = fx.election_lines(spark, [("59", "Nord", "1"), ("7", "Ardèche", "2"), ("7", "Ardèche", "3"),
                                      ("2A", "Corse-du-Sud", "4")])
    depts = fx.department_lines(spark, [("59", "Nord"), ("07", "Ardèche"), ("08", "Ardennes")])
    jobless = fx.unemployment_lines(spark, [("FR", "France", "1", "1", "1", "1")])
    wages = fx.salary_lines(spark, [("8", "12.5")])
    tables = {"vote_lines": votes, "dept_lines": depts, "jobless_lines": jobless, "wage_lines": wages}
    got = sorted(tuple(r) for r in audits.unmatched_department_codes(tables).collect())
    assert got == [("dept_lines", "07", 1, False), ("dept_lines", "08", 1, False),
                   ("jobless_lines", "FR", 1, False), ("vote_lines", "2A", 1, False),
                   ("vote_lines", "7", 2, True), ("wage_lines", "8", 1, True)]
