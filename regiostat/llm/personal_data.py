"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Plainly written data are found by fixed forms and their checks (`base_spans`). Data written in
other ways are found by a network that reads characters in both directions (two LSTMs) and
tags them under the transitions of a conditional random field. It is trained in numpy from
labelled spans, and adds spans to those of the fixed forms.

All four kinds hold a digit or an @. The network reads every such place of a text with
MARGIN characters on both sides, in overlapping windows. A character's tag comes from the
window in whose middle it lies most, and spans are read from the tags of the whole text. A
span is only added if it passes the check of its kind and cuts into no span of the fixed forms.

Texts of any length take time in proportion to it. Null and empty texts have no spans, and
repeated rows the same ones. Positions count code points.
"""

from __future__ import annotations

import ipaddress
import pickle
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"

# -- fixed forms ---------------------------------------------------------------------------------

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile("[0-9@]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the characters around it that belong to an address."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_byte(number: str) -> bool:
    return len(number.lstrip("0")) <= 3 and int(number.lstrip("0") or "0") <= 255


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Each four numbers in a row that are joined by dots."""
    for found in DOTTED.finditer(text):
        numbers = found[0].split(".")
        start = found.start()
        for k in range(0, len(numbers) - 3, 4):
            four = numbers[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(map(_is_byte, four)):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in DIGIT_GROUPS.finditer(text):
        if found.end() - found.start() < 38:
            digits = digits_of(found[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in PHONE.finditer(text):
        if 10 <= len(digits_of(found[0])) <= 15:
            yield found.span()


def base_spans(text: str) -> list[Span]:
    """The spans of the fixed forms by start, then kind; those of one kind do not overlap."""
    if not TRIGGER.search(text):
        return []
    found = [(start, k, end) for k, spans in enumerate((_emails, _addresses, _cards, _phones)) for start, end in spans(text)]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


# -- the network ---------------------------------------------------------------------------------

#: Tags: 0 for other text, then for each kind one that begins a span and one that continues it.
TAGS = 1 + 2 * len(KINDS)

HIDDEN = 24
WINDOW = 96
#: Windows begin so many characters apart.
STEP = 48
MARGIN = 24
WINDOWS_AT_ONCE = 1024

#: Passes over the examples, examples in a step, their length, and the size of steps.
PASSES = 16
EXAMPLES_AT_ONCE = 64
EXAMPLE_CHARS = 72
RATE = 0.01

#: What is taken from the weight of beginning a span, so that only clear ones are found.
CAUTION = 1.0

#: Signs: 0 beyond the text, 1 for every digit, 2 for letters outside ASCII, 3 for other characters, then ASCII.
SIGNS = 4 + 128
FORBIDDEN = -1e4

#: Characters that no span begins or ends with.
AROUND = " \t\r\n.,;:!?'\"<>[]{}"


def signs(text: str) -> np.ndarray:
    """The number by which the network knows each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where(points < 128, points + 4, np.where(points < 0x2000, 2, 3))
    found[(points >= 48) & (points < 58)] = 1
    return found.astype(np.uint8)


def _allowed() -> np.ndarray:
    """0 for transitions between tags that can occur, FORBIDDEN for the others."""
    table = np.zeros((TAGS, TAGS), np.float32)
    for k in range(len(KINDS)):
        inside = 2 + 2 * k
        table[:, inside] = FORBIDDEN
        table[[inside - 1, inside], inside] = 0
    return table


ALLOWED = _allowed()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Two LSTMs, one for each direction, whose states weigh the tags; and the tags' transitions."""

    def __init__(self, seed: int = 1) -> None:
        draw = np.random.Generator(np.random.PCG64(seed))
        self.weights = {
            "input": draw.normal(0, 0.3, (2, SIGNS, 4 * HIDDEN)), "state": draw.normal(0, 0.15, (2, HIDDEN, 4 * HIDDEN)),
            "tag": draw.normal(0, 0.2, (2, HIDDEN, TAGS)), "bias": np.zeros(TAGS), "next": np.zeros((TAGS, TAGS))}
        self.weights["input"][:, :, HIDDEN : 2 * HIDDEN] += 1.0  # remember at first
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _run(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Weights of tags (row, place, tag), and each step's values."""
        w = self.weights
        both = np.stack([codes, codes[:, ::-1]])
        state = memory = np.zeros((2, len(codes), HIDDEN), np.float32)
        steps, side = [], np.arange(2)[:, None]
        for t in range(codes.shape[1]):
            gates = w["input"][side, both[:, :, t]] + state @ w["state"]
            opened = _sigmoid(gates[:, :, : 3 * HIDDEN])
            new = np.tanh(gates[:, :, 3 * HIDDEN :])
            before, previous = memory, state
            memory = opened[:, :, HIDDEN : 2 * HIDDEN] * before + opened[:, :, :HIDDEN] * new
            shown = np.tanh(memory)
            state = opened[:, :, 2 * HIDDEN :] * shown
            steps.append((previous, before, opened, new, shown, state))
        states = np.stack([s[5] for s in steps], 2)
        tags = states[0] @ w["tag"][0] + (states[1] @ w["tag"][1])[:, ::-1] + w["bias"]
        return tags, steps

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss of the right tags, and how it changes with each weight."""
        w, (rows, length) = self.weights, codes.shape
        scores, steps = self._run(codes)
        loss, by_score, by_next = self._chain(scores, tags)
        found = {k: np.zeros_like(x) for k, x in w.items()}
        found["next"], found["bias"] = by_next, by_score.sum((0, 1))
        sides = np.stack([by_score, by_score[:, ::-1]])
        states = np.stack([s[5] for s in steps], 2)
        found["tag"] = states.reshape(2, -1, HIDDEN).transpose(0, 2, 1) @ sides.reshape(2, -1, TAGS)
        by_states = sides @ w["tag"].transpose(0, 2, 1)[:, None]
        both = np.stack([codes, codes[:, ::-1]])
        by_gates = np.empty((2, length, rows, 4 * HIDDEN), w["state"].dtype)
        by_state = by_memory = np.zeros((2, rows, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            previous, before, opened, new, shown, _ = steps[t]
            entry, kept, out = (opened[:, :, k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
            by_state = by_state + by_states[:, :, t]
            by_memory = by_memory + by_state * out * (1 - shown * shown)
            gates = by_gates[:, t]
            for k, x in enumerate((by_memory * new, by_memory * before, by_state * shown)):
                gates[:, :, k * HIDDEN : (k + 1) * HIDDEN] = x
            gates[:, :, : 3 * HIDDEN] *= opened * (1 - opened)
            gates[:, :, 3 * HIDDEN :] = by_memory * entry * (1 - new * new)
            found["state"] += previous.transpose(0, 2, 1) @ gates
            by_state, by_memory = gates @ w["state"].transpose(0, 2, 1), by_memory * kept
        is_sign = both.transpose(0, 2, 1).reshape(2, 1, -1) == np.arange(SIGNS)[:, None]
        found["input"] = is_sign.astype(by_gates.dtype) @ by_gates.reshape(2, -1, 4 * HIDDEN)
        return loss, found

    def _chain(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss of the right tags under the random field, and its slopes by scores and transitions.

        Chances are scaled in each place to a sum of 1, which keeps them in range.
        """
        moves = self.weights["next"] + ALLOWED
        chance, (rows, length, _) = np.exp(moves), scores.shape
        most = scores.max(2, keepdims=True)
        own = np.exp(scores - most)
        ahead, back, scale = np.empty_like(own), np.ones_like(own), np.empty((rows, length, 1), own.dtype)
        for t in range(length):
            now = own[:, t] * (ahead[:, t - 1] @ chance if t else np.exp(ALLOWED[0]))
            scale[:, t] = now.sum(1, keepdims=True)
            ahead[:, t] = now / scale[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = (own[:, t + 1] * back[:, t + 1] / scale[:, t + 1]) @ chance.T
        by_score = ahead * back
        after = (own * back / scale)[:, 1:]
        pairs = chance * (ahead[:, :-1].reshape(-1, TAGS).T @ after.reshape(-1, TAGS))
        at = np.arange(rows)[:, None], np.arange(length)[None]
        right = scores[(*at, tags)].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        by_score[(*at, tags)] -= 1
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        return float(np.log(scale).sum() + most.sum() - right) / rows, by_score / rows, pairs / rows

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each row."""
        scores, _ = self._run(codes)
        scores[:, :, 1::2] -= CAUTION
        moves = self.weights["next"] + ALLOWED
        best, came = scores[:, 0] + ALLOWED[0], []
        for t in range(1, codes.shape[1]):
            ways = best[:, :, None] + moves
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], 1)


def fit(examples: list[tuple[str, list[Span]]], seed: int = 1) -> Tagger:
    """Train on texts with their spans, of which the first EXAMPLE_CHARS characters count."""
    codes = np.zeros((len(examples), EXAMPLE_CHARS), np.uint8)
    tags = np.zeros((len(examples), EXAMPLE_CHARS), np.int64)
    for row, (text, spans) in enumerate(examples):
        own = signs(text[:EXAMPLE_CHARS])
        codes[row, : len(own)] = own
        for kind, start, end in spans:
            tags[row, start:end] = 2 + 2 * KINDS.index(kind)
            tags[row, start : start + 1] -= 1
    model, draw = Tagger(seed), np.random.Generator(np.random.PCG64(seed))
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    turns = PASSES * -(-len(examples) // EXAMPLES_AT_ONCE)
    turn = 0
    for _ in range(PASSES):
        order = draw.permutation(len(examples))
        for start in range(0, len(order), EXAMPLES_AT_ONCE):
            chosen = order[start : start + EXAMPLES_AT_ONCE]
            _, slopes = model.slopes(codes[chosen], tags[chosen])
            norm = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
            turn += 1
            rate = RATE * (1 - turn / (turns + 1))
            for name, slope in slopes.items():  # steps by the Adam rule
                slope = slope * min(1.0, 5.0 / (norm + 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope * slope
                model.weights[name] -= (rate * (mean[name] / (1 - 0.9**turn))
                                        / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-6)).astype(np.float32)
    return model


# -- labelled examples ---------------------------------------------------------------------------

#: Passages of the corpus that the network learns from, and their length.
EXAMPLES = 2000
PASSAGE_CHARS = 48

#: Ways to write each kind, and (other) what is none of them: 9 is any digit, x any letter, h a hexadecimal digit.
FORMS = {
    "email": ("xxxx.xxxxx@xxxxx.xx", "xxx99@xxxx.xxxx.xxx", "xéxxx.xxxx@xxxxxx.xx", "xxx_xxxxxx+xx@xxx-xxxx.xxx", "xxxöx@xxxxüx.xx"),
    "ip": ("99.99.999.9", "199.99.9.199", "hhhh:hhh::hhhh:h", "hhhh:hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "hh99::9"),
    "card": ("9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "9999.9999.9999.9999", "9999 999999 99999",
             "9999/9999/9999/9999", "9999  9999  9999  9999"),
    "phone": ("+9 (999) 999-9999", "+99 99 9999 9999", "+99999999999", "(999) 999-9999", "999-999-9999", "09 99 99 99 99",
              "0099 999 9999999", "0999/9999999", "999.999.9999"),
    "other": ("2099-09-19", "19:59", "9.9", "v9.99.9", "9,999.99", "$99.99", "99%", "#999999", "1999-2009", "No. 9999", "@xxxxxx",
              "hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh", "x99xx9", "99 999", "978-9-99-999999-9", "9/9", "99 x 99", "(99)", "§ 99",
              "9999999", "99.99.2099", "99:99:99", "9.", "xx-9999-xx", "999 999 999"),
}


def written(form: str, draw: random.Random) -> str:
    """A made-up text of a form."""
    signs_of = {"9": "0123456789", "x": "abcdefghijklmnoprstuvwz", "h": "0123456789abcdef"}
    return "".join(draw.choice(signs_of[c]) if c in signs_of else c for c in form)


def made_up(kind: str, draw: random.Random) -> str:
    """A made-up text of a kind that passes its check."""
    text = written(draw.choice(FORMS[kind]), draw)
    if kind == "card":
        text = next(t for t in (text[:-1] + d for d in "0123456789") if passes_luhn(digits_of(t)))
    if kind == "ip" and not passes_check(kind, text):
        return made_up(kind, draw)
    return text.upper() if draw.random() < 0.1 else text


def labelled(passage: str, draw: random.Random) -> tuple[str, list[Span]]:
    """A passage into which one or two made-up texts were put, with the spans of all personal data."""
    words = passage.split(" ")
    text, spans = "", []
    puts = {draw.randrange(len(words) + 1): draw.choice((*KINDS, "other", "other")) for _ in range(draw.choice((1, 2)))}
    for k in range(len(words) + 1):
        if k in puts:
            new = made_up(puts[k], draw)
            text += draw.choice(("", "", "", "(", '"', ": "))
            if puts[k] != "other":
                spans.append((puts[k], len(text), len(text) + len(new)))
            text += new + draw.choice((" ", " ", ", ", ". ", ") ", "\n", "### "))
        if k < len(words):
            own = words[k] + " "
            spans += [(kind, start + len(text), end + len(text)) for kind, start, end in base_spans(own)]
            text += own
    return text, spans


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passages = [p for batch in batches for p in batch.column("passage").to_pylist()]
    turns = (passages[k % len(passages)] for k in range(EXAMPLES))
    model = fit([labelled(p, random.Random(zlib.crc32(p.encode()) + k)) for k, p in enumerate(turns)])
    yield pa.record_batch({"weights": pa.array([pickle.dumps(model.weights)], pa.binary())})


def train(docs: DataFrame, text: str = "text") -> Broadcast:
    """Learn from passages of at most EXAMPLES documents, those with the smallest hashes; the weights, broadcast.

    Personal data in many forms, and numbers that are none, are made up and put into the
    passages. Those of a small table are used again, and an empty table counts as an empty text.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    place = F.xxhash64(own)
    start = F.pmod(place, F.greatest(F.length(own) - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    passages = (docs.select(place.alias("place"), F.substring(own, start, F.lit(PASSAGE_CHARS)).alias("passage"))
                .orderBy("place", "passage").limit(EXAMPLES))
    blank = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("place"), F.lit("").alias("passage"))
    row = passages.unionByName(blank).repartition(1).sortWithinPartitions("place", "passage").select("passage").mapInArrow(
        _train, "weights binary").first()
    return docs.sparkSession.sparkContext.broadcast(bytes(row["weights"]))


# -- reading whole texts -------------------------------------------------------------------------

def windows(text: str) -> list[tuple[int, int]]:
    """Overlapping stretches of the text that hold all its digits and @, with what stands around them."""
    found, end = [], -1
    trigger = TRIGGER.search(text)
    while trigger:
        start = max(trigger.start() - MARGIN, 0)
        if found and start <= end:  # goes on where the last window has its middle
            start = found[-1][0] + STEP
        end = min(start + WINDOW, len(text))
        found.append((start, end))
        trigger = TRIGGER.search(text, end - MARGIN) if end < len(text) else None
    return found


def spans_of(tags: np.ndarray, begin: int) -> Iterator[Span]:
    """The spans that tags say, the first of which stands at begin."""
    kinds = (tags + 1) // 2
    new = (kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1)
    edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(tags)]
    for start, end in zip(edges, edges[1:]):
        if kinds[start]:
            yield KINDS[kinds[start] - 1], begin + start, begin + end


def passes_check(kind: str, text: str) -> bool:
    """Whether a text that the network found can be of its kind."""
    digits = digits_of(text)
    if kind == "email":
        name, _, domain = text.partition("@")
        return bool(name) and "." in domain.strip(".") and "@" not in domain and " " not in text
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15 and not re.search("[A-Za-z]", text)
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def found_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """What the network finds in each text."""
    places = [(row, start, end) for row, text in enumerate(texts) for start, end in windows(text)]
    tags: list[np.ndarray] = []
    for at in range(0, len(places), WINDOWS_AT_ONCE):
        part = places[at : at + WINDOWS_AT_ONCE]
        codes = np.zeros((len(part), WINDOW), np.uint8)
        for k, (row, start, end) in enumerate(part):
            codes[k, : end - start] = signs(texts[row][start:end])
        tags += list(model.tag(codes))
    out: list[list[Span]] = [[] for _ in texts]
    k = 0
    while k < len(places):
        row, begin, end = places[k]
        joined = [tags[k][: end - begin]]
        k += 1
        while k < len(places) and places[k][0] == row and places[k][1] < end:
            start, upto = places[k][1], places[k][2]
            middle = (start + end) // 2  # each side is nearer to the middle of its own window
            joined[-1] = joined[-1][: len(joined[-1]) - (end - middle)]
            joined.append(tags[k][middle - start : upto - start])
            end = upto
            k += 1
        out[row] += spans_of(np.concatenate(joined), begin)
    return out


def _merged(spans: list[Span]) -> list[list[int]]:
    """The stretches that spans cover, in order."""
    found: list[list[int]] = []
    for _, start, end in spans:
        if found and start < found[-1][1]:
            found[-1][1] = max(found[-1][1], end)
        else:
            found.append([start, end])
    return found


def all_spans(texts: list[str], model: Tagger) -> Iterator[list[tuple[str, int, int, bool]]]:
    """The spans of each text by start, then kind, and whether each comes from the fixed forms.

    A span of the network may reach beyond one of the fixed forms, but not cut into it.
    """
    for text, found in zip(texts, found_spans(texts, model)):
        base, more = base_spans(text), []
        taken, k = _merged(base), 0
        for kind, start, end in found:
            start += len(text[start:end]) - len(text[start:end].lstrip(AROUND))
            end -= len(text[start:end]) - len(text[start:end].rstrip(AROUND))
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            cut, at = False, k
            while at < len(taken) and taken[at][0] < end:
                cut = cut or taken[at][0] < start or taken[at][1] > end or taken[at] == [start, end]
                at += 1
            if not cut and passes_check(kind, text[start:end]):
                more.append((kind, start, end, False))
        yield sorted([*((*span, True) for span in base), *more], key=lambda s: (s[1], KINDS.index(s[0])))


def find(text: Column, weights: Broadcast) -> Column:
    """All personal data of a text: kind, start, end (exclusive), and base, whether a fixed form found it."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    @arrow_udf(SPAN_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Tagger()
        model.weights = pickle.loads(weights.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            yield pa.array([[dict(zip(("kind", "start", "end", "base"), s)) for s in spans]
                            for spans in all_spans(texts, model)], kind)

    return found(text)
