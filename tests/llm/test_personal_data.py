"""Personal data: fixed forms against plain patterns, and what the network finds in held-out examples.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from regiostat.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    def passes(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(n) <= 255 for n in found.split("."))
        if kind == "card":
            total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [(m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if passes(kind, m[0])]
    return [(pd.KINDS[k], start, end) for start, k, end in sorted(spans)]


def test_fixed_forms_equal_plain_patterns():
    draw = random.Random(4)
    pieces = ["a", "b.c", "@", "@@", ".", "..", "-", " ", "  ", "+", "_", "%", "1", "25", "255", "256", "0007", "4111 1111 1111 1111",
              "4111111111111111", "+1 (743) 555-3824", "x.y@z.example", "10.0.0.1", "é", "🙂", "\n", "(", ")", "+33 1"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(20_000)]
    for text in texts:
        assert pd.base_spans(text) == plain_spans(text), text


def test_long_texts_take_proportional_time():
    for piece in ("a", "1", "1 ", "@", "+1-", "1."):  # a pattern tried at every character would take hours
        pd.base_spans(piece * 500_000)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose with a column whose name clashes."""
    draw = random.Random(6)
    words = ["the", "and", "of", "report", "Über", "était", "line,", "end.", "new", "years", "in", "house"]
    return spark.createDataFrame([(k, " ".join(draw.choices(words, k=60)), "x") for k in range(2000)],
                                 "doc_id long, text string, found string")


def test_the_network_finds_other_forms_in_held_out_texts(spark, docs):
    weights = pd.train(docs)
    draw = random.Random(99)
    held_out = []
    for row in docs.where("doc_id < 600").collect():
        words = row.text.split()
        kind = draw.choice((*pd.KINDS, "other"))
        put = pd.made_up(kind, draw)
        start = len(" ".join(words[:40])) + 1
        held_out.append((row.doc_id, " ".join([*words[:40], put, *words[40:]]), kind, start, start + len(put)))
    held_out += [(9000, None, "other", 0, 0), (9001, "", "other", 0, 0)]
    table = spark.createDataFrame(held_out, "doc_id long, text string, kind string, start int, end int")
    found = table.select("*", pd.find(F.col("text"), weights).alias("spans")).collect()
    assert all([(s.kind, s.start, s.end) for s in r.spans if s.base] == pd.base_spans(r.text or "") for r in found)
    personal = [r for r in found if r.kind != "other"]
    caught = [r for r in personal if (r.kind, r.start, r.end) in {(s.kind, s.start, s.end) for s in r.spans}]
    by_fixed_forms = [r for r in personal if (r.kind, r.start, r.end) in pd.base_spans(r.text)]
    assert len(caught) >= 0.9 * len(personal) and len(caught) > 1.3 * len(by_fixed_forms)
    clean = [r for r in found if r.kind == "other"]
    assert sum(any(not s.base for s in r.spans) for r in clean) <= 0.05 * len(clean)


def test_windows_cover_every_digit_once_reconciled():
    draw = random.Random(8)
    for _ in range(300):
        text = "".join(draw.choice("x" * draw.choice((3, 40, 200)) + "7@") for _ in range(draw.randint(0, 600)))
        windows = pd.windows(text)
        for at in (m.start() for m in pd.TRIGGER.finditer(text)):
            assert any(start <= at < end and (at - start >= pd.MARGIN or start == 0 or at - start >= min(at, pd.MARGIN))
                       and (end - at >= pd.MARGIN or end == len(text)) for start, end in windows)


def test_an_empty_table_has_no_spans(spark):
    none = spark.createDataFrame([], "text string")
    assert none.select(pd.find(F.col("text"), pd.train(none)).alias("s")).count() == 0
