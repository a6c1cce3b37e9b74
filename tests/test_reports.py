"""The five reports on a small made-up delivery, with exact expected rows in order."""

from __future__ import annotations

import pytest

from regiostat.plans import reports
from tests import fixtures as fx

CONSTANTS = {f"cand_{k}": float(k) for k in range(1, 13)}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    """The reports must not depend on the caller's ANSI setting."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_vote_share_by_department(session):
    rows = reports.vote_share_by_department(fx.election_lines(session)).collect()
    assert [r.dept_name for r in rows] == ["Ardennes", "Ardèche", "Bouches-du-Rhône", "Corse-du-Sud",
                                           "Gironde", "Nord", "Paris"]
    assert [r.cand_3 for r in rows] == [24.0, None, 22.0, 18.0, 28.0, 22.51, 35.5]
    for r in rows:
        for k in (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12):
            assert r[f"cand_{k}"] == float(k)


def test_annual_unemployment(session):
    rows = reports.annual_unemployment(fx.unemployment_lines(session)).collect()
    assert [(r.dept_name, r.unemployment_rate) for r in rows] == [
        ("Bouches-du-Rhône", None), ("Corse-du-Sud", 7.0), ("Nord", 9.8), ("Paris", 6.38)]
    assert rows[0].q2 == "" and rows[2].q1 == "10.0"


def test_top_offence_communes(session):
    rows = reports.top_offence_communes(fx.crime_lines(session)).collect()
    assert [tuple(r) for r in rows] == [("75056", "21", 40.0), ("2A004", "21", 15.0),
                                        ("59350", "21", 15.0), ("01001", "21", 1.5)]


def test_wages_by_department(session):
    rows = reports.wages_by_department(fx.salary_lines(session), fx.department_lines(session)).collect()
    assert [(r.dept_name, r.wage_all) for r in rows] == [
        ("Bouches-du-Rhône", 15.0), ("Corse-du-Sud", 13.2), ("Nord", 14.46), ("Paris", 24.13)]
    assert rows[0].wage_manager == 2.0 and rows[0].wage_age_oldest == 18.0


def test_election_factors(session):
    rows = reports.election_factors(fx.election_lines(session), fx.unemployment_lines(session),
                                    fx.salary_lines(session)).collect()
    assert [(r.dept_name, r.cand_3, r.unemployment_rate, r.wage_all) for r in rows] == [
        ("Nord", 22.51, 9.8, 14.46), ("Paris", 35.5, 6.38, 24.13), ("Bouches-du-Rhône", 22.0, None, 15.0)]
    assert all(r.cand_5 == 5.0 and r.cand_10 == 10.0 for r in rows)


def test_header_copies_and_short_lines_are_left_out(spark):
    base = fx.election_lines(spark).collect()
    texts = [r.line for r in base] + [fx.header(105), "", "59;Nord;short"]
    df = fx.line_table(spark, {"a.txt": texts[:5], "b.txt": [texts[0]] + texts[5:]})
    rows = reports.vote_share_by_department(df).collect()
    assert [r.dept_name for r in rows][-2:] == ["Nord", "Paris"]
    assert rows[-2].cand_3 == 22.51


def test_two_codes_with_one_name_give_one_row(spark):
    df = fx.election_lines(spark, [("59", "Nord", "20.00"), ("62", "Nord", "25.01")])
    rows = reports.vote_share_by_department(df).collect()
    assert [(r.dept_name, r.cand_3) for r in rows] == [("Nord", 22.51)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_exact_mean_does_not_depend_on_partitioning(spark, parts):
    shares = ["20.00", "25.01", "0.01", "33.33", "33.34", "0.005"]
    df = fx.election_lines(spark, [("59", "Nord", s) for s in shares]).repartition(parts)
    assert reports.vote_share_by_department(df).collect()[0].cand_3 == 18.62


def test_year_texts_form_separate_groups(spark):
    df = fx.crime_lines(spark, [("59350", "21", "3"), ("59350", "021", "4"), (" 59350", "21", "5")])
    rows = reports.top_offence_communes(df).collect()
    assert [tuple(r) for r in rows] == [(" 59350", "21", 5.0), ("59350", "021", 4.0), ("59350", "21", 3.0)]


def test_ties_at_rank_100_keep_the_lowest_codes(spark):
    rows = [(f"{i:05d}", "21", "7") for i in range(101, 0, -1)]
    out = reports.top_offence_communes(fx.crime_lines(spark, rows).repartition(5)).collect()
    assert [r.commune_code for r in out] == [f"{i:05d}" for i in range(1, 101)]


def test_half_up_on_shortest_form(spark):
    df = fx.salary_lines(spark, [("59", "1.005"), ("75", "2.675"), ("13", "-1.005")])
    depts = fx.department_lines(spark, [("59", "A"), ("75", "B"), ("13", "C")])
    rows = reports.wages_by_department(df, depts).collect()
    assert [r.wage_all for r in rows] == [1.01, 2.68, -1.01]


def test_duplicate_lookup_code_multiplies_rows(spark):
    depts = fx.department_lines(spark, [("59", "Nord"), ("59", "Nord (ancien)")])
    rows = reports.wages_by_department(fx.salary_lines(spark), depts).collect()
    assert [r.dept_name for r in rows] == ["Nord", "Nord (ancien)"]


def test_quotes_are_plain_text_when_splitting(spark):
    from regiostat.sources.lines import split_fields
    row = spark.createDataFrame([('a;"b;c";',)], "line string").select(split_fields("line").alias("f")).first()
    assert row.f == ["a", '"b', 'c"', ""]


def test_header_only_and_short_header_deliveries(spark):
    empty = fx.line_table(spark, {"election.txt": [fx.header(105)]})
    df = reports.vote_share_by_department(empty)
    assert df.count() == 0
    assert df.columns == ["dept_name"] + [f"cand_{k}" for k in range(1, 13)]
    short_header = fx.line_table(spark, {"crimes.txt": ["code;year", fx.line_of(6, {0: "1", 1: "21", 5: "3"})]})
    assert [tuple(r) for r in reports.top_offence_communes(short_header).collect()] == [("1", "21", 3.0)]


def test_department_name_variants_fold_case_spaces_and_composition(spark):
    import unicodedata

    from regiostat.plans import election
    # Made-up names: case, surrounding spaces, decomposed accents and a German sharp s.
    decomposed = unicodedata.normalize("NFD", "Ardèche")
    votes = fx.election_lines(spark, [("07", "ARDÈCHE ", "1"), ("07", decomposed, "2"), ("07", "Ardèche", "3"),
                                      ("08", "Straße", "1"), ("08", "STRASSE", "1"), ("09", "Nord", "1")])
    depts = fx.department_lines(spark, [("07", "Ardèche"), ("08", "Strasse"), ("09", "Nord")])
    got = {(r.dept_code, r.dept_name): (r.vote_lines, r.in_lookup, r.loose_match)
           for r in election.department_name_variants(votes, depts).collect()}
    assert got == {
        ("07", "ARDÈCHE "): (1, False, True), ("07", decomposed): (1, False, True),
        ("07", "Ardèche"): (1, True, True),
        ("08", "Straße"): (1, False, True), ("08", "STRASSE"): (1, False, True),
        ("08", "Strasse"): (0, True, True),
    }
