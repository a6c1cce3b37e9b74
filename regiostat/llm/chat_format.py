"""Formatting reply trees as conversations for training.

Messages form trees: each names the message that it answers. Every path from a first
message to one without answers is a possible conversation. Paths are found by joining the
table with itself, each time doubling the distance to the ancestor that a message knows.
The branches of a tree are ranked by the mean score of their messages, and the best ones
are formatted.

A turn is written as `<|im_start|>role`, a line break, the text and `<|im_end|>` with a
line break. Wherever a text contains a control string, of this or another common template,
a backslash goes into it; `unescape` takes exactly these out again. So control strings in
the output are always those of the template.

A null text counts as an empty one and a null role as an empty role. A message whose parent
is missing starts a tree. Messages that answer each other in a circle belong to no tree and
are left out. Repeated message ids are not allowed; number repeated rows first. An empty
table gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: What follows the bracket in a control string, for escaping and for taking it back.
CONTROL = r"\||/?s>|/?INST\]|/?SYS>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text in which no control string is left; a longer run of backslashes marks each."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that escape was given."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={CONTROL})", "$1$2")


def _paths(messages: DataFrame) -> DataFrame:
    """(leaf, id, depth): every message of each path, its distance from the first message.

    messages has id and parent, null for first messages.
    """
    links = messages.select("id", "parent")
    answered = links.where("parent is not null").select(F.col("parent").alias("id")).distinct()
    # steps[k]: each message with its ancestor 2**k answers up
    steps = [links.where("parent is not null").select("id", F.col("parent").alias("above")).checkpoint()]
    most = links.count()
    while not steps[-1].isEmpty() and (1 << len(steps)) <= 2 * most:
        last = steps[-1]
        steps.append(last.join(last.select(F.col("id").alias("above"), F.col("above").alias("higher")), "above")
                     .select("id", F.col("higher").alias("above")).checkpoint())
    # more ancestors than there are messages: a circle
    links = links.join(steps[-1].select("id"), "id", "left_anti")
    paths = links.join(answered, "id", "left_anti").select(
        F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    for k in reversed(range(len(steps))):
        # One row becomes two here; a union with the join would read paths twice in each step.
        both = F.array(F.struct("id", "up"), F.struct(F.col("above").alias("id"), (F.col("up") + (1 << k)).alias("up")))
        paths = (paths.join(steps[k], "id", "left")
                 .select("leaf", F.inline(F.filter(both, lambda message: message["id"].isNotNull()))))
    return paths


def best_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of each tree, formatted.

    messages has tree, id (unique), parent, role, text and score; other columns are
    ignored. Returns tree, branch (from 1, the best), n_turns, formatted, and learned: for
    each turn of the assistant the place (from 1) and length of its escaped text.
    """
    own = messages.select("tree", "id", "parent", "role", "text", "score")
    known = own.select(F.col("id").alias("parent")).distinct()
    rooted = (own.join(known.withColumn("found", F.lit(True)), "parent", "left")
              .withColumn("parent", F.when(F.col("found"), F.col("parent"))).drop("found")).checkpoint()
    paths = _paths(rooted)
    text = escape(F.coalesce("text", F.lit("")))
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(" "))
    turns = rooted.select(
        "tree", "id", "score", (F.col("role") == LEARNED_ROLE).alias("learn"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("text"))
    whole = (paths.join(turns, "id").groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("place"), "head", "text", "learn"))).alias("turns"),
        F.avg("score").alias("score"), F.count(F.lit(1)).alias("n_turns")))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), "leaf"))
    chosen = whole.withColumn("branch", rank).where(F.col("branch") <= branches)
    tail = END + "\n"
    lengths = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["text"]) + len(tail))
    ends = F.aggregate(lengths, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
    placed = chosen.withColumn("starts", ends)
    spans = F.transform("turns", lambda t, i: F.struct(
        (F.get("starts", i) + F.length(t["head"]) + 1).alias("start"), F.length(t["text"]).alias("length"),
        t["learn"].alias("learn")))
    return placed.select(
        "tree", "branch", "n_turns",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(tail))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"], s["length"])).alias("learned"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        text = F.substring(written, F.length(role) + 2, F.length(written) - F.length(role) - 2 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text of the learned spans, in order, as it was before escaping."""
    return F.array_join(F.transform(learned, lambda s: unescape(
        F.substring(formatted, s["start"], s["length"]))), "")
