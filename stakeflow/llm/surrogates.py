"""Replacing personal data with keyed surrogates.

A surrogate looks like what it replaces: digits stay digits, letters stay
letters of their script, vowels stay vowels, separators stay in place, and a
given name is replaced by one of the same gender.  It comes from a keyed
permutation of all values of that form.  So an entity gets the same surrogate
in every document (coreference), two entities never share one, and no table of
replacements has to be kept or joined.  A candidate that isn't a valid value
(an address octet above 255, say) is permuted again until it is, which keeps
the permutation one to one.

Names are recognised by a title.  From there on each of their words is replaced
wherever it stands in the document, alone or with others, and a word has one
surrogate whether it is a given or a family name.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Given names by gender, replaced within their list.
GIVEN_NAMES = {
    "female": "Anna Maria Elena Laura Julia Sofia Emma Sarah Clara Alice Marta Nina Paula Irene Lucia Eva Marie Carmen Helen Ingrid".split(),
    "male": "Peter Thomas Martin David Daniel Paul Max Felix Simon Lucas Carlos Miguel Pierre Louis Hans Karl James John Robert Oscar".split(),
}

#: Letters that may replace each other, per script: vowels, then consonants.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αειουηω", "βγδζθκλμνξπρστφχψ",
]
DIGITS, HEX = "0123456789", "0123456789abcdef"

#: A digit of a phone number with what may stand before it.
PHONE_DIGIT = r"(?:[ \-]?\(?\)?[ \-]?\d)"

#: Numbers of +1 and +7 have ten digits, those of +33 and +34 nine, others eleven at most, so the next number in a
#: text isn't taken along.
PHONE = (
    rf"\+(?:[17]{PHONE_DIGIT}{{10}}|3[34](?: ?\(0\))?{PHONE_DIGIT}{{9}}|(?![17])\d\d{PHONE_DIGIT}{{6,11}}"
    r"|\d{1,3}[ \-]?(?:\(\d{1,4}\)[ \-]?)?\d{2,4}(?:[ \-]?\d{2,4}){1,3})(?!\d|\.\d)"
)
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})|1(?=[ \-.(])")

#: Without a country code: ten digits in the groups of North America, or a leading zero and nine to twelve digits in
#: all that don't begin with a date.
NATIONAL_PHONE = (
    r"(?:(?:1[ \-.]?)?\([2-9]\d\d\)[ \-]?\d{3}[ \-.]\d{4}|(?:1[ \-.])?[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
    r"|0[1-9](?:\.\d\d){4}|(?!\d\d[ \-/]\d\d[ \-/]\d{4}(?!\d))\(?0[1-9](?:[ \-/]?\)?[ \-]?\d){7,10})(?!\d|[.\-]\d)"
)

TITLE = r"(?:Mrs|Mr|Ms|Dr|Herr|Frau|Monsieur|Madame|Señora|Señor)\.?\s"
WORD = re.compile(r"[^\W\d_]+")
#: Small words inside family names, which stay.
PARTICLES = "von van der den de del della di da du la le zu".split()
NAME_WORD = rf"(?:(?:{'|'.join(PARTICLES)})\s)*(?=[^\W\d_a-z])[^\W\d_]+(?:[\-'’][^\W\d_]+)*"
#: Known given names and one more word, or one or two words with a capital.
NAME = rf"(?:(?:{'|'.join(sum(GIVEN_NAMES.values(), []))})\s)+{NAME_WORD}|{NAME_WORD}(?:\s{NAME_WORD})?"

#: Names that are months too, and what shows that a month is meant.
MONTHS = "April May June August Avril Mai Juin Juni Juli Abril Mayo Junio Julio Agosto".split()
BEFORE_MONTH = re.compile(r"(?:\b(?:in|im|en|of|since|until|last|next|this|early|late|seit|bis|de|du)|\d(?:st|nd|rd|th|er|\.)?)\s$")
AFTER_MONTH = re.compile(r",?\s\d")

PATTERNS = {
    "secret": r"(?P<secret_name>\b(?i:token|secret|password|api_?key)\s*[=:]\s*[\"']?)(?P<secret>[A-Za-z0-9_\-]{16,})",
    "email": r"(?P<email>(?<![\w.+\-])[\w.+\-]{1,64}@[\w\-]{1,63}(?:\.[\w\-]{1,63})+)",
    "address": r"(?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d))",
    "phone": rf"(?P<phone>(?<![\w+]){PHONE}|(?<![\w+\-/])(?<!\d\.){NATIONAL_PHONE})",
    "card": r"(?P<card>(?<![\d\-])\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}(?![\d\-]))",
    "name": rf"(?P<title>\b(?:{TITLE})++)(?P<name>{NAME})",
    "iban": r"(?P<iban>\b[A-Z]{2}(?!00|01|99)\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b)",
    "social_security": r"(?P<social_security>(?<![\w\-])\d{3}-\d\d-\d{4}(?![\w\-]))",
    "address6": (
        r"(?P<address6>(?<![\w:])(?:(?:[\dA-Fa-f]{1,4}:){7}[\dA-Fa-f]{1,4}"
        r"|(?=[A-Fa-f:]*\d)(?:[\dA-Fa-f]{1,4}:){1,6}(?::[\dA-Fa-f]{1,4}){1,6})(?![\w:]))"
    ),
}
KINDS = tuple(PATTERNS)
FIND = re.compile("|".join(PATTERNS.values()))

_GENDER = {name: gender for gender, names in GIVEN_NAMES.items() for name in names}
_CLASS = {c: group for group in LETTERS for c in group}


def find_personal_data(text: str) -> list[tuple[int, str, str]]:
    """Start, kind and value of each entity in a text, in order."""
    found = [(m.start(m.lastgroup), m.lastgroup, m[m.lastgroup]) for m in FIND.finditer(text)]
    # Single letters are everywhere, and small words inside names too.
    names = {w for _, kind, value in found if kind == "name" for w in WORD.findall(value) if len(w) > 1 and not w[0].islower()}
    if not names:
        return found
    names |= {w.upper() for w in names}
    again, end = [], 0
    for start, _, value in [*found, (len(text), "", "")]:
        first = last = -1
        for m in WORD.finditer(text, end, start):
            # Anna's, but also Annas.
            word = m[0] if m[0] in names else m[0][:-1] if m[0][-1] in "sS" and m[0][:-1] in names else None
            if word is None or word.capitalize() in MONTHS and (
                BEFORE_MONTH.search(text, max(m.start() - 8, 0), m.start()) or AFTER_MONTH.match(text, m.end())
            ):
                continue
            if first >= 0 and m.start() == last + 1 and text[last].isspace():
                again.pop()
            else:
                first = m.start()
            last = m.start() + len(word)
            again.append((first, "name", text[first:last]))
        end = start + len(value)
    return sorted(found + again)


class Surrogates:
    """Keyed one-to-one replacements."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.replace = lru_cache(100_000)(self._replace)

    def permute(self, value: int, size: int, form: str, valid: Callable[[int], bool] | None = None) -> int:
        """The place of ``value`` in a keyed permutation of ``range(size)``, restricted to valid values."""
        half = max((size - 1).bit_length() + 1, 2) // 2
        mask = (1 << half) - 1

        def scramble(right: int, i: int) -> int:
            text = f"{form}|{size}|{i}|{right}".encode()
            return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=-(-half // 8) + 1).digest(), "big") & mask

        # All values stand in a ring in scrambled order, and each is replaced by the next valid one.  So none
        # stays as it is unless it is the only one.
        left, right = value >> half, value & mask
        for i in range(4):
            left, right = right, left ^ scramble(right, i)
        place = left << half | right
        while True:
            place = (place + 1) & (mask << half | mask)
            left, right = place >> half, place & mask
            for i in reversed(range(4)):
                left, right = right ^ scramble(left, i), left
            value = left << half | right
            if value < size and (valid is None or valid(value)):
                return value

    def _spell(self, text: str, form: str, alphabet: Callable[[str], str | None], valid=None) -> str:
        """Replace each character by one of its alphabet; others stay."""
        spots = [(i, a) for i, c in enumerate(text) if (a := alphabet(c.lower()))]
        if not spots:
            return text
        # The form names what stays, so only texts of one form share a permutation.
        shape = form + "".join(a[0] if (a := alphabet(c.lower())) else c for c in text)
        value = size = 0
        size = 1
        for i, a in spots:
            value, size = value * len(a) + a.index(text[i].lower()), size * len(a)

        def spelled(value: int) -> str:
            out = list(text)
            for i, a in reversed(spots):
                value, k = divmod(value, len(a))
                out[i] = a[k].upper() if text[i].isupper() else a[k]
            return "".join(out)

        check = None if valid is None else (lambda v: valid(spelled(v)))
        return spelled(self.permute(value, size, shape, check))

    def _replace(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, host = text.rpartition("@")
            name, _, top = host.rpartition(".")
            any_ = lambda c: DIGITS if c in DIGITS else _CLASS.get(c)
            return f"{self._spell(local, 'local@' + host.lower(), any_)}@{self._spell(name, 'host', any_)}.{top}"
        if kind == "address":
            parts = [int(x) for x in text.split(".")]
            if max(parts) > 255:
                return self._spell(text, kind, lambda c: DIGITS if c in DIGITS else None)
            number = self.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "address6":
            try:
                number = int(ipaddress.IPv6Address(text))
            except ValueError:
                return self._spell(text, kind, lambda c: HEX if c in HEX else None)
            new = str(ipaddress.IPv6Address(self.permute(number, 1 << 128, kind)))
            return new.upper() if text.isupper() else new
        if kind == "social_security":
            return self._spell(text, kind, lambda c: DIGITS if c in DIGITS else None)
        if kind == "iban":
            # The country stays, and the check digits stay right or wrong as they were.
            plain = text.replace(" ", "")
            body = self._spell(plain[4:], kind + plain[:2], lambda c: DIGITS if c in DIGITS else _CLASS.get(c))
            check = (_iban_check(plain[:2], body) + int(plain[2:4]) - _iban_check(plain[:2], plain[4:]) - 2) % 97 + 2
            new = iter(f"{plain[:2]}{check:02}{body}")
            return "".join(c if c == " " else next(new) for c in text)
        if kind == "phone":
            # The country code and a zero for calls within the country stay.  The other digits are replaced
            # alike however they are grouped.
            code = m[0] if (m := COUNTRY.match(text)) else ""
            if zero := re.match(r" ?\(0\)" if code else r"\(?0", text[len(code) :]):
                code += zero[0]
            digits = "".join(c for c in text[len(code) :] if c in DIGITS)
            new = iter(self._spell(digits, kind, lambda c: DIGITS))
            return code + "".join(next(new) if c in DIGITS else c for c in text[len(code) :])
        if kind == "card":
            # The first digit names the network; the last keeps the check sum right or wrong as it was.
            body = text[:1] + self._spell(text[1:-1], kind + text[0], lambda c: DIGITS if c in DIGITS else None)
            return body + str((_check_digit(body) + int(text[-1]) - _check_digit(text[:-1])) % 10)
        if kind == "secret":
            # In capitals it is the same secret, and so is its surrogate.
            if text.isupper():
                return self._replace(kind, text.lower()).upper()
            return self._spell(text, kind, lambda c: HEX if c in HEX else _CLASS.get(c))
        return self._name(text)

    def _name(self, text: str) -> str:
        return WORD.sub(lambda m: m[0] if m[0] in PARTICLES else self._name_word(m[0]), text)

    def _name_word(self, word: str) -> str:
        """The same for given and family names, as a word alone doesn't tell which it is."""
        if gender := _GENDER.get(word.capitalize()):
            names = GIVEN_NAMES[gender]
            new = names[self.permute(names.index(word.capitalize()), len(names), gender)]
            return new.upper() if word.isupper() else new
        # The last letter often shows the gender and stays.
        end = word[-1] if len(word) > 1 else ""
        body = word[: len(word) - len(end)]
        return self._spell(body, "name" + end.lower(), _CLASS.get, lambda b: (b + end).capitalize() not in _GENDER) + end

    def text(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with surrogates, and how many entities of each kind it had."""
        counts = dict.fromkeys(KINDS, 0)
        parts, end = [], 0
        for start, kind, value in find_personal_data(text):
            counts[kind] += 1
            parts += text[end:start], self.replace(kind, value)
            end = start + len(value)
        return "".join([*parts, text[end:]]), counts


def _iban_check(country: str, body: str) -> int:
    """The check digits of an account number: 2 to 98."""
    return 98 - int("".join(str(int(c, 36)) for c in body + country + "00")) % 97


def _check_digit(digits: str) -> int:
    """Luhn check digit of the digits in a text."""
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits if c in DIGITS])):
        total += d if i % 2 else d * 2 - 9 * (d > 4)
    return -total % 10


def replace_personal_data(
    docs: DataFrame, key: bytes, text_column: str = "text", found: str = "found"
) -> DataFrame:
    """The documents with surrogates in their texts, and a struct ``found``: entities of each kind.

    ``key`` is a secret: with it surrogates can be traced back.  Null texts
    stay null and have no entities.
    """
    kind = pa.struct([("text", pa.string())] + [(k, pa.int32()) for k in KINDS])

    @F.arrow_udf("struct<text:string, " + ", ".join(f"{k}:int" for k in KINDS) + ">")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        made = Surrogates(key)
        for texts in batches:
            rows = []
            for text in texts:
                new, counts = (None, dict.fromkeys(KINDS, 0)) if not text.is_valid else made.text(text.as_py())
                rows.append({"text": new, **counts})
            yield pa.array(rows, kind)

    done = docs.withColumn(found, replace(F.col(f"`{text_column}`").cast("string")))
    new = F.col(f"`{found}`")
    return done.withColumns({text_column: new["text"], found: F.struct(*[new[k].alias(k) for k in KINDS])})


def entities(text: Column, key: bytes) -> Column:
    """Array of ``(kind, value, surrogate)`` of a text."""

    @F.arrow_udf("array<struct<kind:string, value:string, surrogate:string>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        made = Surrogates(key)
        fields = pa.struct([("kind", pa.string()), ("value", pa.string()), ("surrogate", pa.string())])
        for texts in batches:
            yield pa.array(
                [
                    [
                        {"kind": kind, "value": value, "surrogate": made.replace(kind, value)}
                        for _, kind, value in find_personal_data(t or "")
                    ]
                    for t in texts.to_pylist()
                ],
                pa.list_(fields),
            )

    return find(text)


def surrogate_collisions(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity of a kind: none, unless a pattern was changed wrongly."""
    found = docs.select(F.explode(entities(F.col(f"`{text_column}`"), key)).alias("e")).select("e.*")
    return found.groupBy("kind", "surrogate").agg(F.count_distinct("value").alias("n")).where("n > 1")
