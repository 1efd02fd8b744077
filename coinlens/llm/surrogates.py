"""Personal data and secrets replaced by keyed surrogates of the same kind and format.

An entity's letters and digits are read as one number, each place counting the
characters that could stand there: vowels for vowels and consonants for consonants of
the same script, digits for digits.  A keyed permutation of all such numbers gives the
surrogate.  So equal entities get equal surrogates wherever they stand, different ones
of a format never share one, and none keeps its value.  Case, punctuation, length, a
card's check digit, a title such as "Mrs" and a name's last letter, which tell the
gender, stay.

A name is known by the title before it.  Its parts are then replaced wherever else they
stand in the same text, so that "Kohl" still means "Mrs Anna Kohl".  Parts that are also
ordinary words, as in "Dr May", are replaced elsewhere only next to another part of a
name or with an 's, so "in May" stays.  Numbers count as cards only with a card's length, first digit
and check digit; ISBNs and other long numbers stay.

``collisions`` checks this over a whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.sources.tables import table_path

#: Letters that may replace each other, in lower case: vowels and consonants of three scripts.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
DIGITS, HEX = "0123456789", "0123456789abcdef"

#: Titles before a name.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Mme|Señora?|Sra?"

CAPITAL = r"[A-ZÀ-ÞА-ЯΑ-Ω]"

#: One part of a name: an initial, or a word that may be hyphenated or begin like O'Neill.
NAME = rf"(?:{CAPITAL}\.(?:-?{CAPITAL}\.)*|(?:{CAPITAL}['’])?{CAPITAL}[^\W\d_]+(?:-{CAPITAL}[^\W\d_]+)*|{CAPITAL}(?!\w))"

#: Small words within names.
PARTICLE = r"(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al|el|y)"

#: What is replaced in a name: its words and initials, but not the O of O'Neill.
NAME_WORD = re.compile(rf"(?<!\w){CAPITAL}(?:[^\W\d_]+|(?![\w'’]))(?!\w)")

#: Kinds of entities; the first that matches at a place counts.
KINDS = {
    "secret": r"(?<![^\W_])(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|(?<![^\W_])(?:gh[pousr]_|sk-|xox[abp]-)[0-9A-Za-z-]{16,}|(?i:(?<![^\W_])(?:token|password|passwd|secret|api_?key)\s*[=:]\s*[\"']?)[0-9A-Za-z+/_-]{8,}",
    "email": r"(?<![\w.+%-])[\w.+%-]+@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?![\w-])|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?![\w-])",
    "name": rf"(?<!\w)(?:{TITLES})\.? (?:{PARTICLE} )*{NAME}(?: (?:{PARTICLE} )*{NAME})*",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))

#: Digits in which a card number may stand, alone or beside other numbers.
DIGIT_RUN = re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])")

#: Lengths and first digits of card numbers.
CARD = re.compile(r"4\d{12}|3\d{13,14}|[2-6]\d{15}|[4-6]\d{16,18}")

#: Names that are also ordinary words with a capital: months, days, colours, peoples, places in a text or a sentence.
ORDINARY = frozenset(
    "april august june may january march friday monday sunday black blue brown gray green grey red silver white "
    "english french german irish scott welsh church city day east hill north south west street wood "
    "best bishop general good grace hope joy king long major new old page pope prince queen rose summer "
    "will winter young mai märz sommer herbst sonntag freitag braun grün schwarz weiß "
    "könig lang klein groß neu stein wolf abril mayo julio agosto domingo blanco rey leblanc lebrun".split()
)

#: A text without any of these has no entity.
HINT = rf"[0-9@]|(?:{TITLES})\.? |(?i:token|password|passwd|secret|api_?key)\s*[=:]|sk-|xox|gh[pousr]_|AKIA|ASIA"

ROUNDS = 8


def _round(key: bytes, label: bytes, number: int, half: int, bits: int) -> int:
    size = (bits + 7) // 8
    seed = hashlib.blake2b(b"%d/%x" % (number, half), key=key, person=label[:16]).digest()
    return int.from_bytes(hashlib.shake_256(seed).digest(size), "big") & ((1 << bits) - 1)


def _permute(x: int, size: int, key: bytes, label: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 to ``size`` - 1: a Feistel network, repeated until it lands in range."""
    bits = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << bits) - 1
    while True:
        left, right = x >> bits, x & mask
        for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ _round(key, label, number, left, bits), left
            else:
                left, right = right, left ^ _round(key, label, number, right, bits)
        x = left << bits | right
        if x < size:
            return x


def _shift(x: int, size: int, key: bytes, label: bytes) -> int:
    """A keyed permutation that leaves no number in its place."""
    return _permute((_permute(x, size, key, label) + 1) % size, size, key, label, back=True) if size > 1 else x


def _places(text: str, hexadecimal: bool) -> list[tuple[int, str]]:
    """Places that may change, with the characters that may stand there."""
    kinds = (HEX,) if hexadecimal else (DIGITS, *LETTERS)
    return [(i, kind) for i, c in enumerate(text.lower()) for kind in kinds if c in kind] if len(text.lower()) == len(text) else []


def replace(text: str, key: bytes, label: str, places: list[tuple[int, str]] | None = None) -> str:
    """The surrogate of a string: another of the same format, case kept."""
    places = _places(text, False) if places is None else places
    lower, number, size = text.lower(), 0, 1
    for i, kind in places:
        number, size = number * len(kind) + kind.index(lower[i]), size * len(kind)
    number, out = _shift(number, size, key, label.encode()), list(text)
    for i, kind in reversed(places):
        number, at = divmod(number, len(kind))
        out[i] = kind[at].upper() if text[i].isupper() else kind[at]
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check digit that belongs behind ``digits``."""
    double = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in double) % 10


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement for one entity."""
    if kind == "secret":
        head = re.match(r"AKIA|ASIA|gh._|sk-|xox.-|.*?[=:]\s*[\"']?", text)[0]
        body = text[len(head) :]
        return head + replace(body, key, kind, _places(body, bool(re.fullmatch(r"[0-9a-f]+", body))))
    if kind == "ip":
        number = int.from_bytes(bytes(map(int, text.split("."))), "big")
        return ".".join(map(str, _shift(number, 1 << 32, key, b"ip").to_bytes(4, "big")))
    if kind == "email":
        stem, dot, top = text.rpartition(".")
        return replace(stem, key, kind) + dot + top
    digits = [i for i, c in enumerate(text) if c.isdecimal() and c in DIGITS]
    if kind == "card":
        old = "".join(text[i] for i in digits)
        new = replace(text, key, kind, [(i, DIGITS) for i in digits[1:-1]])
        stem = "".join(new[i] for i in digits[:-1])
        check = (int(old[-1]) - _luhn(old[:-1]) + _luhn(stem)) % 10
        return new[: digits[-1]] + str(check) + new[digits[-1] + 1 :]
    if kind in ("phone", "ssn"):
        return replace(text, key, kind, [(i, DIGITS) for i in digits[-10:]])
    title = re.match(rf"(?:(?:{TITLES})\.? )?", text)[0]  # a name: each part by itself, so that short and full forms agree
    return title + NAME_WORD.sub(lambda m: replace(m[0][:-1], key, "name") + m[0][-1] if len(m[0]) > 1 else replace(m[0], key, "initial"), text[len(title) :])


def _cards(text: str) -> Iterator[tuple[int, int, str]]:
    """Card numbers, which may stand beside other numbers."""
    for run in DIGIT_RUN.finditer(text):
        groups, first = [m.span() for m in re.finditer(r"\d+", run[0])], 0
        while first < len(groups):
            for last in range(len(groups), first, -1):
                start, end = groups[first][0], groups[last - 1][1]
                digits = re.sub("[ -]", "", run[0][start:end])
                if CARD.fullmatch(digits) and _luhn(digits[:-1]) == int(digits[-1]):
                    yield run.start() + start, run.start() + end, "card"
                    first = last - 1
                    break
            first += 1


def _mentions(text: str, start: int, end: int, names: set[str]) -> Iterator[tuple[int, int, str]]:
    """Parts of known names between two places; ordinary words count only beside another part, or as owners ("King's")."""
    spans = [w.span() for w in NAME_WORD.finditer(text, start, end) if w[0].lower() in names]
    sure = [text[a:b].lower() not in ORDINARY for a, b in spans]
    for i, (a, b) in enumerate(spans):
        before = i > 0 and sure[i - 1] and text[spans[i - 1][1] : a] in (" ", "-")
        behind = i + 1 < len(spans) and sure[i + 1] and text[b : spans[i + 1][0]] in (" ", "-")
        if sure[i] or before or behind or text[b : b + 2] in ("'s", "’s"):
            yield a, b, "name"


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all entities in order, with other mentions of the names among them."""
    found = [(*m.span(), m.lastgroup) for m in ENTITY.finditer(text)]
    for card in _cards(text):
        over = [x for x in found if x[0] < card[1] and card[0] < x[1]]
        if all(kind in ("phone", "ssn") for *_, kind in over):
            found = [x for x in found if x not in over] + [card]
    found.sort()
    names = {w[0].lower() for a, b, kind in found if kind == "name" for w in NAME_WORD.finditer(text, text.index(" ", a, b), b) if len(w[0]) > 1}
    if not names:
        return found
    out, at = [], 0
    for start, end, kind in [*found, (len(text), len(text), "")]:
        out += _mentions(text, at, start, names)
        out += [(start, end, kind)] if kind else []
        at = end
    return out


def _replace_all(text: str, known: Callable[[str, str], str]) -> str:
    out, at = [], 0
    for start, end, kind in find_entities(text):
        out += [text[at:start], known(kind, text[start:end])]
        at = end
    return "".join(out) + text[at:]


def _surrogates(key: bytes) -> Callable[[str, str], str]:
    return lru_cache(maxsize=1 << 16)(lambda kind, text: surrogate(kind, text, key))


def replace_entities(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace all entities in a text column; other columns, nulls and clean texts stay as they are."""
    at, secret, schema = df.columns.index(text), key.encode(), df.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _surrogates(secret)
        for batch in batches:
            column = batch.column(at)
            hit = pc.fill_null(pc.match_substring_regex(column, HINT), False)
            if pc.any(hit).as_py():
                new = [_replace_all(x, known) for x in column.filter(hit).to_pylist()]
                column = pc.replace_with_mask(column, hit, pa.array(new, column.type))
            yield pa.RecordBatch.from_arrays([column if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return df.mapInArrow(run, schema)


def entities(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The distinct entities of a text column with their surrogates: ``kind, entity, surrogate``."""
    secret = key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _surrogates(secret)
        for batch in batches:
            found = {(kind, x[a:b]) for x in batch.column(0).to_pylist() if x for a, b, kind in find_entities(x)}
            rows = [(kind, x, known(kind, x)) for kind, x in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], ["kind", "entity", "surrogate"])

    return df.select(text).mapInArrow(run, "kind string, entity string, surrogate string").distinct()


def collisions(found: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity of a kind, or that equal their own; none are expected."""
    counted = found.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("n_entities"), F.max(F.when(F.col("entity") == F.col("surrogate"), 1).otherwise(0)).alias("kept"))
    return counted.where((F.col("n_entities") > 1) | (F.col("kept") == 1)).select("kind", "surrogate", "n_entities")


def run_replace_entities(spark: SparkSession, data_dir: str, key: str = "corpus-surrogates") -> DataFrame:
    """All documents with personal data and secrets replaced; set a key of your own to keep them safe."""
    return replace_entities(spark.read.parquet(table_path(data_dir, "documents")), key)
