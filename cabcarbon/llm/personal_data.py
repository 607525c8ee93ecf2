"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Plain patterns find what has the usual form. A linear-chain conditional random
field over word shapes adds what the patterns miss, such as phone numbers
without a country code. Only words with a digit or an at sign can carry a label
other than "none", so the best labelling of a text falls apart into short runs
of such words, which are decoded together.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabcarbon.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is "none"; cards and phone numbers may span words, so they have a label for their later words.
#: Marked words that are labelled together, about; a longer run of them is labelled whole.
WORDS_AT_ONCE = 20_000
#: Labelled rows that a field is fitted to, at most.
MAX_EXAMPLES = 2000
LABELS = ("none", "email", "ip", "card", "card+", "phone", "phone+")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_MARKED = np.zeros(256, bool)
_MARKED[[*range(48, 58), 64]] = True

#: Made-up sentences in which a 9 stands for any digit and brackets mark what to find.
EXAMPLES = """
call [phone (999) 999-9999] today
tel [phone 999-999-9999] or write
phone [phone 999.999.9999] now
our number is [phone 999 999 9999] at night
ring [phone +99 999 9999999] before noon
reach me at [phone +9 (999) 999-9999] please
mobile [phone 9999 999999] only
write to [email name99@mail9.example.org] soon
mail [email first.last@example.com] about it
from [email office@example.net] and others
the host [ip 99.99.99.99] was down
address [ip 99.9.99.99] port 9999
card [card 9999 9999 9999 9999] expires 99/99
paid with [card 9999-9999-9999-9999] in 9999
charge [card 9999999999999999] again
in 9999 there were 99 of them
on 99.99.9999 we met
on 9999-99-99 at 99:99
version 9.9.9 of the program
it costs 99.99 or 999,999 in all
order 999999999 was sent
pages 999-999 and 99 more
licence version 9.9.
chapter 9 section 99
code 99a9a99a9a99a9aa99a9a9 is secret
@someone and @other99 wrote
99% of 9,999 cases
room 999 999 people
serial 9999999999999999999999
the years 9999-9999 were good
""".strip().splitlines()


def digits_of(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= len(digits_of(text)) <= 15


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, without trying every start of a long word."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything the plain patterns find, in order."""
    spans = [(0, *span) for span in find_emails(text)]
    for kind, pattern, valid in ((1, _IP, is_ip), (2, _CARD, is_card), (3, _PHONE, is_phone)):
        spans += [(kind, *match.span()) for match in pattern.finditer(text) if valid(match.group())]
    return spans


def shape_features(word: str, before: str) -> list[str]:
    """What the random field sees of a word: its shape, its digits and the word before."""
    core = word.strip(".,;:!?\"'#$%&*|<>")
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", core))
    digits = digits_of(core)
    whole = f"luhn{len(digits)}={passes_luhn(digits)}" if len(digits) > 12 else "short"
    return ["any", f"shape={shape[:24]}", f"digits={min(len(digits), 20)}", whole, f"before={before.lower()[:12]}", f"at={'@' in core}"]


class RandomField:
    """A linear-chain conditional random field with one weight for each feature and label."""

    def __init__(self, sequences: list[tuple[list[list[str]], list[int]]], steps: int = 150) -> None:
        names = sorted({name for words, _ in sequences for features in words for name in features})
        self.column = {name: place for place, name in enumerate(names)}
        size = len(LABELS)
        self.emission, self.transition = np.zeros((len(names), size)), np.zeros((size + 1, size))
        weights = (self.emission, self.transition)
        momenta = [(np.zeros_like(x), np.zeros_like(x)) for x in weights]
        for step in range(1, steps + 1):
            for weight, slope, (speed, square) in zip(weights, self._slopes(sequences), momenta, strict=True):
                slope -= 0.02 * weight
                speed += 0.1 * (slope - speed)
                square += 0.01 * (slope**2 - square)
                weight += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def scores(self, words: Iterable[list[str]], size: int) -> np.ndarray:
        """Label scores of each of the `size` words of a sequence."""
        scores = np.zeros((size, len(LABELS)))
        for place, features in enumerate(words):
            scores[place] = self.emission[[self.column[name] for name in features if name in self.column]].sum(0)
        return scores

    def _slopes(self, sequences: list[tuple[list[list[str]], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected feature counts, by the forward-backward recursions."""
        emission, transition = np.zeros_like(self.emission), np.zeros_like(self.transition)
        for words, labels in sequences:
            size = len(words)
            local = np.exp(self.scores(words, size))
            step = np.exp(self.transition)
            forward, backward = np.zeros_like(local), np.ones_like(local)
            forward[0] = step[-1] * local[0]
            for place in range(1, size):
                forward[place] = forward[place - 1] @ step[:-1] * local[place]
            for place in range(size - 2, -1, -1):
                backward[place] = step[:-1] @ (local[place + 1] * backward[place + 1])
            total = forward[-1].sum()
            chance = forward * backward / total
            for place, features in enumerate(words):
                known = [self.column[name] for name in features]
                emission[known] -= chance[place]
                emission[known, labels[place]] += 1
                if place:
                    both = np.outer(forward[place - 1], local[place] * backward[place]) * step[:-1] / total
                    transition[:-1] -= both
                    transition[labels[place - 1], labels[place]] += 1
            transition[-1] -= chance[0]
            transition[-1, labels[0]] += 1
        return emission, transition

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each sequence, given the label scores of its words.

        Sequences of similar length are decoded together, so that little room goes to filling up the shorter ones.
        """
        labels: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        waiting = sorted(range(len(sequences)), key=lambda row: len(sequences[row]))
        while waiting:
            longest = len(sequences[waiting[-1]])
            shortest = next(place for place, row in enumerate(waiting) if 2 * len(sequences[row]) >= longest)
            together, waiting = waiting[shortest:], waiting[:shortest]
            for row, found in zip(together, self._viterbi([sequences[row] for row in together]), strict=True):
                labels[row] = found
        return labels

    def _viterbi(self, sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
        lengths = np.array([len(scores) for scores in sequences])
        rows, longest, size = len(sequences), int(lengths.max()), len(LABELS)
        scores = np.zeros((longest, rows, size))
        for row, own in enumerate(sequences):
            scores[: len(own), row] = own
        best = self.transition[-1] + scores[0]
        back = np.tile(np.arange(size, dtype=np.int8), (longest, rows, 1))
        for place in range(1, longest):
            paths = best[:, :, None] + self.transition[:-1]
            live = place < lengths
            back[place, live] = paths[live].argmax(1)
            best[live] = paths[live].max(1) + scores[place, live]
        labels = np.zeros((longest, rows), np.int8)
        labels[-1] = best.argmax(1)
        for place in range(longest - 1, 0, -1):
            labels[place - 1] = back[place, np.arange(rows), labels[place]]
        return (labels[:length, row] for row, length in enumerate(lengths))


def labelled_examples(lines: Iterable[str] = EXAMPLES, copies: int = 6) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """A small labelled table: texts with made-up digits, and the spans marked in them."""
    draw, rows = random.Random(7), []
    for line in [line for line in lines for _ in range(copies)]:
        text, spans = "", []
        for part in re.split(r"(\[[^\]]*\])", line):
            mark = re.fullmatch(r"\[(\w+) (.*)\]", part)
            filled = _filled(mark[2] if mark else part, mark[1] if mark else "", draw)
            if mark:
                spans.append((KINDS.index(mark[1]), len(text), len(text) + len(filled)))
            text += filled
        rows.append((text, spans))
    return rows


def _filled(text: str, kind: str, draw: random.Random) -> str:
    while True:
        filled = re.sub("9", lambda _: str(draw.randrange(10)), text)
        digits = digits_of(filled)
        if (kind != "card" or passes_luhn(digits)) and (kind or len(digits) < 13 or not passes_luhn(digits)):
            return filled


def marked_runs(text: str) -> Iterator[list[tuple[int, int, str]]]:
    """Runs of neighbouring words with a digit or an at sign: start, end and the word before each."""
    run: list[tuple[int, int, str]] = []
    before = ""
    for match in re.finditer(r"[^ \t-\r]+", text):
        word = match.group()
        if "@" in word or _DIGITS.search(word):
            run.append((*match.span(), before))
        elif run:
            yield run
            run = []
        before = word
    if run:
        yield run


@cache
def trained_field() -> RandomField:
    """The field fitted to the labelled examples; it takes a few seconds, so tasks get it ready-made."""
    return fit_field(labelled_examples())


def fit_field(rows: Iterable[tuple[str, list[tuple[int, int, int]]]]) -> RandomField:
    """Fit a field to texts with the kind, start and end of the personal data in them."""
    sequences = []
    for text, spans in rows:
        for run in marked_runs(text):
            labels = []
            for start, end, _ in run:
                inside = [(kind, first) for kind, first, last in spans if first < end and start < last]
                name = KINDS[inside[0][0]] if inside else "none"
                labels.append(LABELS.index(name + "+" * bool(inside and start > inside[0][1] and name in ("card", "phone"))))
            sequences.append(([shape_features(text[a:b], before) for a, b, before in run], labels))
    return RandomField(sequences)


def labelled_runs(texts: list[str], field: RandomField) -> Iterator[tuple[int, list[tuple[int, int, str]], np.ndarray]]:
    """The runs of marked words of all texts, with the text's number and the field's labels, some words at a time."""
    runs, scores, words = [], [], 0
    for row, text in enumerate(texts):
        for run in marked_runs(text):
            runs.append((row, run))
            scores.append(field.scores((shape_features(text[a:b], before) for a, b, before in run), len(run)))
            words += len(run)
            if words >= WORDS_AT_ONCE:
                yield from ((*one, labels) for one, labels in zip(runs, field.decode(scores), strict=True))
                runs, scores, words = [], [], 0
    yield from ((*one, labels) for one, labels in zip(runs, field.decode(scores), strict=True))


def field_from_table(examples: DataFrame, limit: int = MAX_EXAMPLES) -> RandomField:
    """Fit a field to a small labelled table: text, and spans written as kind:start:end, joined by commas.

    Of a larger table the `limit` rows with the smallest texts in order are taken.
    """
    rows = []
    for text, spans in examples.select("text", "spans").where("text is not null").orderBy("text", "spans").limit(limit).collect():
        parts = [span.split(":") for span in (spans or "").split(",") if span]
        rows.append((text, [(KINDS.index(kind), int(start), int(end)) for kind, start, end in parts]))
    return fit_field(rows)


def field_spans(texts: list[str], field: RandomField) -> list[list[tuple[int, int, int]]]:
    """What the field finds in each text; a find must have as many digits as its kind allows."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    checks: tuple[Callable[[str], bool], ...] = (lambda text: next(find_emails(text), None) is not None, is_ip_text, is_card, is_phone)
    for row, run, labels in labelled_runs(texts, field):
        spans: list[list[int]] = []
        for (start, end, _), label in zip(run, labels, strict=True):
            name = LABELS[label]
            if name.endswith("+") and spans and spans[-1][0] == KINDS.index(name[:-1]) and spans[-1][3]:
                spans[-1][2] = end
            elif label:
                spans.append([KINDS.index(name.rstrip("+")), start, end, 1])
            elif spans:
                spans[-1][3] = 0
        for kind, start, end, _ in spans:
            core = texts[row][start:end]
            start += len(core) - len(core.lstrip(".,;:!?\"'#$%&*|<>"))
            core = texts[row][start:end].rstrip(".,;:!?\"'#$%&*|<>")
            if core and checks[kind](core):
                found[row].append((kind, start, start + len(core)))
    return found


def is_ip_text(text: str) -> bool:
    return _IP.fullmatch(text) is not None and is_ip(text)


def personal_spans(texts: list[str], field: RandomField) -> list[tuple[list, list]]:
    """For each text what the patterns find, and that with what only the field finds."""
    results = []
    for text, extra in zip(texts, field_spans(texts, field), strict=True):
        base = pattern_spans(text)
        new = [x for x in extra if not any(x[1] < end and start < x[2] for _, start, end in base)]
        results.append((base, sorted(base + new)))
    return results


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as text: kind:start:end in characters, end exclusive, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def texts_with_marks(column: pa.Array) -> np.ndarray:
    """The rows whose text has a digit or an at sign; no other can hold personal data."""
    rows = [np.zeros(0, np.int64)]
    for texts in text_slices(column):
        rows.append(texts.first + np.unique(texts.owners(np.flatnonzero(_MARKED[texts.data]))))
    return np.concatenate(rows)


SPANS_SCHEMA = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base_spans string, spans string"
)


def find_personal_data(documents: DataFrame, field: RandomField | None = None) -> DataFrame:
    """Where each document holds personal data.

    Counts and `base_spans` are of the plain patterns; `spans` adds what the
    random field finds beside them. A null text counts as empty and, like any
    text without personal data, has empty spans. Rows come back as often as
    they went in. Memory grows with the longest run of words with digits, by
    some 300 bytes a word. `field` is one fitted to examples of your own.
    """
    field = field or trained_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            counts = np.zeros((len(KINDS), size), np.int64)
            plain, every = [""] * size, [""] * size
            rows = texts_with_marks(batch.column("text"))
            for part in np.array_split(rows, 1 + len(rows) // 500):
                texts = batch.column("text").take(pa.array(part)).to_pylist()
                for row, (base, spans) in zip(part, personal_spans(texts, field), strict=True):
                    plain[row], every[row] = written(base), written(spans)
                    for kind, _, _ in base:
                        counts[kind, row] += 1
            sums = [hashlib.sha256(text.encode()).hexdigest() for text in plain]
            arrays = [batch.column("doc_id"), *map(pa.array, counts), *(pa.array(x, pa.string()) for x in (sums, plain, every))]
            names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base_spans", "spans"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return documents.select("doc_id", "text").mapInArrow(find, SPANS_SCHEMA)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first is replaced whole."""
    parts, end = [], 0
    for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in spans):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind]}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def redact_personal_data(documents: DataFrame, field: RandomField | None = None) -> DataFrame:
    """The same documents with personal data replaced by its kind; all other columns and null texts stay."""
    field, column = field or trained_field(), documents.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = texts_with_marks(batch.column(column))
            texts = batch.column(column).to_pylist()
            for part in np.array_split(rows, 1 + len(rows) // 500):
                for row, (_, spans) in zip(part, personal_spans([texts[i] for i in part], field), strict=True):
                    texts[row] = redacted(texts[row], spans)
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return documents.mapInArrow(redact, documents.schema)
