"""Small made-up deliveries built in the tests.

Every value here is invented for the tests.  Files are written at their
layout's minimum width with header `h0;h1;...`, and `x` in unused fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.sources import layouts as L


def header(width: int) -> str:
    return ";".join(f"h{i}" for i in range(width))


def line_of(width: int, values: dict[int, str]) -> str:
    return ";".join(values.get(i, "x") for i in range(width))


def line_table(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(name, n, text) for name, texts in files.items() for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def vote_line(code: str, name: str, macron: str) -> str:
    values = {0: code, 1: name}
    for k in range(1, 13):
        values[L.candidate_share_exp(k)] = str(k)
    values[L.candidate_share_exp(3)] = macron
    return line_of(105, values)


ELECTION = [("59", "Nord", "20.00"), ("59", "Nord", "25.02"), ("59", "Nord", "30,5"),
            ("75", "Paris", "35.5"), ("13", "Bouches-du-Rhône", "22"), ("2A", "Corse-du-Sud", "18"),
            ("07", "Ardèche", ""), ("08", "Ardennes", "24"), ("33", "Gironde", "28")]

UNEMPLOYMENT = [("59", "Nord", "10.0", "10.2", "9.8", "9.2"), ("75", "Paris", "6.5", "6.5", "6.5", "6.0"),
                ("13", "Bouches-du-Rhône", "9.5", "", "9.5", "9.0"), ("2A", "Corse-du-Sud", "7", "7", "7", "7")]

CRIMES = [("59350", "21", "10"), ("59350", "21", "5"), ("59350", "20", "99"), ("75056", "21", "40"),
          ("75056", "21", "NA"), ("75056", "21", "-3"), ("2A004", "21", "15"), ("13055", "21", "0"),
          ("13055", "21", "0.5"), ("01001", "21", "1.5"), ("01001", "2021", "7")]

SALARIES = [("59", "14.456"), ("75", "24.125"), ("13", "15"), ("2A", "13.2"), ("7", "12.5")]

DEPARTMENTS = [("59", "Nord"), ("75", "Paris"), ("13", "Bouches-du-Rhône"), ("2A", "Corse-du-Sud"),
               ("07", "Ardèche")]


def election_lines(spark, rows=ELECTION):
    return line_table(spark, {"election.txt": [header(105)] + [vote_line(*r) for r in rows]})


def unemployment_lines(spark, rows=UNEMPLOYMENT):
    texts = [line_of(162, {0: c, 1: n, 158: a, 159: b, 160: d, 161: e}) for c, n, a, b, d, e in rows]
    return line_table(spark, {"unemployment.txt": [header(162)] + texts})


def crime_lines(spark, rows=CRIMES):
    texts = [line_of(6, {0: c, 1: y, 5: n}) for c, y, n in rows]
    return line_table(spark, {"crimes.txt": [header(6)] + texts})


def salary_lines(spark, rows=SALARIES):
    texts = []
    for code, wage in rows:
        values = {i: str(i) for i in range(2, 19)}
        values.update({0: code, 1: wage})
        texts.append(line_of(19, values))
    return line_table(spark, {"salaries.txt": [header(19)] + texts})


def department_lines(spark, rows=DEPARTMENTS):
    texts = [line_of(4, {2: c, 3: n}) for c, n in rows]
    return line_table(spark, {"departments.txt": [header(4)] + texts})
