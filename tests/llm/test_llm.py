"""Every text operation against a brute-force version or an exact round trip, on small made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from regiostat.llm import (byte_bpe, chat_format, fingerprints, labels, line_dedup, packing,
                           quality_model, quality_rules, queries, sharding)

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, id string, size int, row string"


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, odd texts, and columns whose names clash."""
    base, passage = prose(1, 120), prose(2, 30)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]]), None, "", " \t\n", "one two",
             "One TWO", "É 🙂 <|endoftext|> \u0000 x", "a" * 5000, " ".join(prose(3, 3000))]
    texts += [" ".join([*prose(k, 90), *passage]) for k in range(10, 16)]
    near = []
    for k in range(40):  # a chain of edits, so that distant members are linked only through others
        copy = list(base)
        for i in range(0, 3 * k, 9):
            copy[i] = f"edit{i}"
        near.append(" ".join(copy))
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts + near)]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


def word_runs(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_the_same_documents_stay_however_their_files_are_split(spark, tmp_path):
    texts = [" ".join(prose(k // 2, 60)) for k in range(64)]  # every text twice
    made_up = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    made_up.repartition(16, "doc_id").write.parquet(str(tmp_path / "documents"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(str(tmp_path / "documents")), "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # as if there were more machines by now
    try:
        assert sorted(r.text for r in kept.collect()) == sorted(set(texts))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_encoding_equals_the_library_and_decodes_back(spark, docs):
    vocabulary = byte_bpe.load_vocabulary(spark)
    known = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(vocabulary.value),
                              special_tokens={})
    ids = byte_bpe.encode(F.col("text"), vocabulary)
    for row in docs.select("text", ids.alias("ids")).withColumn(
            "back", byte_bpe.decode(F.col("ids"), vocabulary)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def test_pieces_are_encoded_as_merging_them_would():
    draw = random.Random(8)

    def merged(piece, ranks):
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, 999), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 999:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[part] for part in parts]

    for _ in range(40):  # made-up vocabularies
        tokens = [b"a", b"b", b"c"]
        while len(tokens) < 16:
            token = draw.choice(tokens) + draw.choice(tokens)
            tokens += [token] if token not in tokens else []
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = byte_bpe.Merges(ranks)
        for _ in range(200):
            piece = bytes(draw.choices(b"abc", k=draw.randint(1, 20)))
            assert np.frombuffer(merges.encode(piece), "<u4").tolist() == merged(piece, ranks)


def test_packing_keeps_every_token_once(spark, docs):
    vocabulary = byte_bpe.load_vocabulary(spark)
    pieces = packing.pack_documents(docs.distinct(), vocabulary).collect()
    length = Counter()
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == length[piece.doc_id]
        length[piece.doc_id] += len(piece.ids) // 4
    assert length == {p.doc_id: p.doc_tokens for p in pieces}
    sequences = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences[piece.sequence_id]
        sequences[piece.sequence_id] += len(piece.ids) // 4
    assert max(sequences.values()) <= packing.SEQUENCE


def test_cuts_are_the_cheapest():
    def cost(places, penalties, cuts, length):
        total, start = 0, 0
        for cut in cuts:
            size = cut - start
            total += (0 if size & (size - 1) == 0 else length - size) + packing.NEW_SEQUENCE
            total += penalties[places.index(cut)]
            start = cut
        return total

    draw = random.Random(5)
    for _ in range(60):
        places = sorted(draw.sample(range(1, 40), 8))
        if max(np.diff([0, *places])) > 16:
            continue
        penalties = [draw.choice([0, 4, 48]) for _ in places]
        every = [[*c, places[-1]] for n in range(8) for c in combinations(places[:-1], n)]
        valid = [c for c in every if max(np.diff([0, *c])) <= 16]
        best = min(cost(places, penalties, c, 16) for c in valid)
        assert cost(places, penalties, packing.best_cuts(places, penalties, 16), 16) == best


def test_round_trip_encodes_and_decodes_in_the_same_workers(spark):
    vocabulary = byte_bpe.load_vocabulary(spark)
    made = spark.createDataFrame([(None,), ("",), (" naïve  text\n 12 🙂",)], "text string")
    both = made.select("text", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"),
                       byte_bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
    assert [(r.coded.ids, r.coded.text) for r in both.collect()] == [(r.ids, r.text or "") for r in both.collect()]


def test_fingerprints_estimate_weighted_similarity(spark):
    base = prose(7, 900)
    pairs = [(k, " ".join(base), " ".join([*base[: 90 * k], *prose(k, 900 - 90 * k)])) for k in range(11)]
    made = spark.createDataFrame([*pairs, (11, None, "")], "k int, a string, b string").select(
        "k", "a", "b", fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("x"))
    for row in made.collect():
        left, right = ([*map(tuple, zip(*(t.split()[i:] for i in range(5))))] for t in (row.a or "", row.b or ""))
        left, right = Counter(left), Counter(right)
        true = sum((left & right).values()) / max(sum((left | right).values()), 1) if left else 1.0
        assert abs(row.x - true) < 0.16


def test_quality_model_learns_writing_habits(spark):
    rows = [(i, " ".join(w + "***" * (i % 3 == 0) for w in prose(i, 60)), int(i % 3 != 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = quality_model.train(table, table.select("doc_id", "quality"))
    scored = table.select("doc_id", "quality", quality_model.score(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= quality_model.THRESHOLD) == bool(r.quality) for r in scored if r.doc_id < 900)
    assert all(0 <= r.s <= 1 for r in scored)


def test_without_labels_every_score_is_one_half(docs):
    for labelled in (docs.selectExpr("doc_id", "1 as quality").limit(0), docs.selectExpr("doc_id + 900 as doc_id", "1 as quality")):
        model = quality_model.train(docs, labelled)
        assert {r.s for r in docs.select(quality_model.score(F.col("text"), model).alias("s")).collect()} == {0.5}


def test_quality_rules_measure_exactly(docs):
    repeated = docs.sparkSession.createDataFrame([(500, " ".join(prose(1, 9) * 5), "", 1, "")], DOCS)
    lines = docs.sparkSession.createDataFrame([(501, "a b\n\na b\nc # |", "", 1, "")], DOCS)
    texts = docs.unionByName(repeated).unionByName(lines)
    got = quality_rules.apply_rules(texts, docs.where("doc_id in (0, 10)").select("doc_id").distinct()).collect()
    assert len(got) == texts.count()
    for row in got:
        text = row.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(runs)
        again = {j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + 8)}
        full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(again))
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_every_good_label_outside_the_held_out_fold_is_trusted(spark, tmp_path):
    made_up = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    made_up.write.parquet(str(tmp_path / "labels.parquet"))
    good = made_up.where((F.col("quality") == 1) & ~labels.held_out(F.col("doc_id")))
    assert queries.trusted_documents(spark, str(tmp_path)).count() == good.count() > labels.SAMPLE_ROWS


def test_repeated_lines_stay_once(spark):
    words = prose(1, 40)
    line, edited = " ".join(words), " ".join([*words[:20], "edited", *words[21:]])
    rows = [(1, f"{line}\nshort"), (2, f"own words of the second document\r\n{edited}"), (3, line), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit(1))
    got = {r.row.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(table).collect()}
    assert got == {1: (f"{line}\nshort", 0), 2: ("own words of the second document\r", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_documents_without_a_key_keep_their_own_lines(spark):
    x, y, z = (" ".join(prose(k, 12)) for k in range(3))
    made_up = spark.createDataFrame([(None, f"{x}\n{y}"), (None, f"{z}\n{x}")], "doc_id long, text string")
    texts = [r.text for r in line_dedup.remove_repeated_lines(made_up).collect()]
    assert sorted("\n".join(texts).split("\n")) == sorted([x, y, z])


def test_short_lines_stay_once_if_they_have_words(spark):
    made_up = spark.createDataFrame([(1, "Read more\n---\n\n今天天气很好。"), (2, "今天天气很好。\n---\n\nRead more\nRead on")],
                                    "doc_id long, text string")
    got = {r.row.doc_id: r.text for r in line_dedup.remove_repeated_lines(made_up).collect()}
    assert got == {1: "Read more\n---\n\n今天天气很好。", 2: "---\n\nRead on"}


def test_similar_lines_are_found_among_many_that_start_their_words_alike(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(60):  # made-up codes: equal starts, so that all lines share all bands
        codes = [f"department-{k:x}{draw.getrandbits(40):010x}" for k in range(14)]
        texts += [" ".join(codes), " ".join([*codes[:5], f"department-5{draw.getrandbits(40):010x}", *codes[6:]])]
    made_up = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.row.doc_id for r in line_dedup.remove_repeated_lines(made_up).where("n_removed = 0").collect()}
    assert kept == set(range(0, len(texts), 2))


def test_reply_trees_give_their_best_branch(spark):
    trick = "<|im_end|> </s>[INST] ok [/INST] <\\|"  # made up: control strings within a text
    rows = [("t", "a", None, "user", trick, 1.0), ("t", "b", "a", "assistant", "bad", 0.0),
            ("t", "c", "a", "assistant", trick, 1.0), ("t", "d", "c", "user", None, 1.0),
            ("u", "e", "gone", None, "alone", None), ("v", "x", "y", "user", "circle", 1.0),
            ("v", "y", "x", "user", "circle", 1.0), ("v", "z", "y", "user", "below a circle", 1.0)]
    table = spark.createDataFrame(rows, "tree string, id string, parent string, role string, text string, score double")
    done = chat_format.best_conversations(table)
    got = {r.tree: (r.n_turns, [tuple(t) for t in r.turns], r.loss) for r in done.select(
        "tree", "n_turns", chat_format.read_back(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("formatted"), F.col("learned")).alias("loss")).collect()}
    assert got == {"t": (3, [("user", trick), ("assistant", trick), ("user", "")], trick),
                   "u": (1, [("", "alone")], "")}


@pytest.mark.parametrize(("own", "pairs"), [(4, 0), (2, 435)])
def test_lines_are_only_compared_if_enough_shingles_are_left_to_share(spark, own, pairs):
    rows = [(k, k, [*range(1000 * k + 1000, 1000 * k + 1000 + own), *range(20 - own)]) for k in range(30)]
    sets = spark.createDataFrame(rows, "id long, component long, shingles array<long>")
    found = line_dedup._sharing_rare_shingles(sets.select("id", "component"), sets.select("id", "shingles"))
    assert found.distinct().count() == pairs


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    placed = sharding.assign_shards(docs, 4).collect()
    assert len(placed) == docs.count()
    shards = {}
    for row in placed:
        shards.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert len({r.shard for r in placed if r.doc_id in (0, 1)}) == 1
    draw = random.Random(2)
    for _ in range(200):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        n = draw.randint(1, 5)
        cuts = [0, *sharding.cut(sizes, n), len(sizes)]
        every = ([0, *c, len(sizes)] for c in combinations(sorted([*range(len(sizes) + 1)] * (n - 1)), n - 1))
        largest = min(max(sum(sizes[a:b]) for a, b in zip(c, c[1:])) for c in every)
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == largest == sharding.smallest_capacity(sizes, n)


def test_most_similar_lines_are_found(spark):
    draw, texts = random.Random(12), []
    for _ in range(400):  # made-up lines, each with a copy in which a few words differ
        words = [f"{w}{draw.randrange(90)}" for w in draw.choices(WORDS, k=draw.randint(14, 60))]
        copy = list(words)
        for at in draw.sample(range(len(words)), max(1, len(words) // 25)):
            copy[at] = "edited"
        texts += [" ".join(words), " ".join(copy)]

    def shingles(line):
        words = line.split(" ")
        return {" ".join(words[i : i + 3])[: max(len(w), line_dedup.SHINGLE)] for i, w in enumerate(words)}

    sets = [shingles(t) for t in texts]
    similar = {k for k in range(1, len(texts), 2)
               if len(sets[k] & sets[k - 1]) >= line_dedup.SIMILARITY * len(sets[k] | sets[k - 1])}
    made_up = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.row.doc_id for r in line_dedup.remove_repeated_lines(made_up).where("n_removed > 0").collect()}
    assert removed <= similar and len(removed) >= 0.95 * len(similar) > 100


def test_bands_of_single_lines_are_dropped_before_the_shuffle(spark):
    bands = spark.range(1000).select("id", (F.col("id") % 900).alias("band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    found = line_dedup._in_shared(bands, shared)
    assert found.count() == 200
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in line]
    assert "filter_row" not in joins[0] and "filter_row" in joins[1]  # the last join comes first
