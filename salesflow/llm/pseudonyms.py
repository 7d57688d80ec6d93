"""Format-preserving pseudonyms for personal data.

Numbers and dates are recognised by format and validated (check digits, ranges, calendar). A keyed Feistel
permutation maps each value to another valid value of the same format, so equal values stay linked across
documents and different ones stay apart, while nobody without the key can tell the originals.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame

from salesflow.llm.staging import map_rows

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

PATTERN = re.compile(
    r"(?P<email>[A-Za-z0-9][\w.+-]*@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>\b[0-9a-fA-F]{32,128}\b)"
    r"|(?P<token>\b(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|AIza[\w-]{35})(?![\w-]))"
    r"|(?P<date>(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?:(?=[Tt]\d\d)|(?![\w/-])))"
    r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
    r"|(?<!\w)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w))"
    r"|(?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<card>(?<!\w)(?<![^\W\d]-)\d(?:[ -]?\d){12,18}(?![\w-]))")

#: How cards are written. Where a longer run of digits is no card, only such a part of it is taken for one.
CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5}|\d{4}(?:[ -]\d{3}){3}"
                  r"|\d(?:[ -]\d){12,18}")
GROUP = re.compile(r"[^\W_]+")
#: Country calling codes: those of one or two digits; all others have three.
COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: What access tokens start with; it names the issuer and stays.
ISSUER = re.compile(r"A[KS]IA|gh[a-z]_|AIza")


def luhn_digit(body: str) -> int:
    """The check digit that follows ``body``."""
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(body)))
    return -total % 10


def iban_digits(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


class Feistel:
    """A keyed permutation of the numbers below any bound."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, value: int, bound: int, kind: str, forward: bool = True) -> int:
        half = max(1, ((bound - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for i in range(ROUNDS) if forward else reversed(range(ROUNDS)):
                fed = right if forward else left
                mixed = hashlib.blake2b(f"{kind}/{bound}/{i}/{fed}".encode(), key=self.key, digest_size=32).digest()
                if forward:
                    left, right = right, left ^ int.from_bytes(mixed, "big") & mask
                else:
                    left, right = right ^ int.from_bytes(mixed, "big") & mask, left
            value = left << half | right
            if value < bound:  # walk on until the value is back in range
                return value

    def spell(self, text: str, alphabet: str, kind: str) -> str:
        """``text`` with all characters of ``alphabet`` permuted as one number; the others stay in place."""
        own = [c for c in text if c in alphabet]
        value = 0
        for c in own:
            value = value * len(alphabet) + alphabet.index(c)
        value = self.permute(value, len(alphabet) ** len(own), kind)
        out = []
        for _ in own:
            value, digit = divmod(value, len(alphabet))
            out.append(alphabet[digit])
        return "".join(out.pop() if c in alphabet else c for c in text)


def refill(template: str, characters: str) -> str:
    """``template`` with its letters and digits replaced in order."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in template)


class Pseudonyms:
    """Replaces the personal values of a text; ``kinds`` counts them."""

    DIGITS, LOWER_ALNUM = "0123456789", "0123456789abcdefghijklmnopqrstuvwxyz"

    def __init__(self, key: bytes):
        self.feistel, self.known = Feistel(key), {}

    def value(self, kind: str, text: str) -> str | None:
        """The pseudonym of one value, or None if it isn't valid."""
        digits = re.sub(r"\D", "", text)
        f = self.feistel
        if kind == "card":
            if luhn_digit(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
                return None
            body = f.spell(digits[:-1], self.DIGITS, kind)
            return refill(text, f"{body}{luhn_digit(body)}")
        if kind == "phone":
            # Only the digits after the country code change, so a number keeps its pseudonym however it is spaced.
            country = COUNTRY.match(text)
            fixed = country[0] if country else text[:1] if text[0] == "+" else ""
            return fixed + f.spell(text[len(fixed):], self.DIGITS, kind) if 7 <= len(digits) <= 15 else None
        if kind == "social":
            area, group, serial = map(int, text.split("-"))
            if area in (0, 666) or area >= 900 or not group or not serial:
                return None
            areas = [a for a in range(1, 900) if a != 666]
            number = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
            rest, serial = divmod(f.permute(number, len(areas) * 99 * 9999, kind), 9999)
            area, group = divmod(rest, 99)
            return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"
        if kind == "address":
            parts = [int(x) for x in text.split(".")]
            if max(parts) > 255:
                return None
            number = f.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "date":
            mark = re.search(r"\D", text)[0]
            a, b, c = map(int, text.split(mark))
            orders = {"-": [(a, b, c)], "/": [(c, a, b), (c, b, a)], ".": [(c, b, a)]}[mark]
            for k, order in enumerate(orders):
                try:
                    day = datetime.date(*order).toordinal()
                except ValueError:
                    continue
                if FIRST_DAY <= day <= LAST_DAY:
                    new = datetime.date.fromordinal(
                        FIRST_DAY + f.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind))
                    form = {"-": "{0:04}-{1:02}-{2:02}", "/": ("{1:02}/{2:02}/{0}", "{2:02}/{1:02}/{0}")[k],
                            ".": "{2:02}.{1:02}.{0}"}[mark]
                    return form.format(new.year, new.month, new.day)
            return None
        if kind == "iban":
            flat = text.replace(" ", "")
            if not 15 <= len(flat) <= 34 or iban_digits(flat[4:] + flat[:4]) != 1:
                return None
            body = f.spell(flat[4:], self.DIGITS, kind)
            return refill(text, f"{flat[:2]}{98 - iban_digits(body + flat[:2] + '00'):02}{body}")
        if kind == "secret":
            return f.spell(text.lower(), "0123456789abcdef", kind)
        if kind == "token":
            issuer = ISSUER.match(text)[0]
            alphabet = self.DIGITS + string.ascii_uppercase + ("" if issuer.isupper() else string.ascii_lowercase)
            return issuer + f.spell(text[len(issuer):], alphabet, kind)
        name, _, domain = text.partition("@")
        return f"{f.spell(name.lower(), self.LOWER_ALNUM, kind)}@{domain}"

    def remembered(self, kind: str, text: str) -> str | None:
        if (kind, text) not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[kind, text] = self.value(kind, text)
        return self.known[kind, text]

    def longest(self, match: re.Match) -> tuple[int, str] | None:
        """End and pseudonym of the longest valid value that starts the match and ends with one of its groups."""
        kind, start = match.lastgroup, match.start()
        new = self.remembered(kind, match[0])
        if new is not None or kind not in ("card", "iban", "phone"):
            return None if new is None else (match.end(), new)
        for end in [m.end() for m in GROUP.finditer(match[0])][-2::-1]:
            part = PATTERN.fullmatch(match[0], 0, end)
            if part and part.lastgroup == kind and (kind != "card" or CARD.fullmatch(part[0])):
                new = self.remembered(kind, part[0])
                if new is not None:
                    return start + end, new
        return None

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        kinds: dict[str, int] = {}
        out, done, at = [], 0, 0
        while match := PATTERN.search(text, at):
            found = self.longest(match)
            if found is None:
                # Another value may start at any later group of the match.
                at = GROUP.search(text, match.start()).end()
                continue
            at, new = found
            out += text[done:match.start()], new
            done = at
            kinds[match.lastgroup] = kinds.get(match.lastgroup, 0) + 1
        return "".join([*out, text[done:]]), kinds


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, text, n_replaced, kinds)`` for each row of ``docs(doc_id, text)``.

    ``kinds`` counts replaced values by kind. Null texts become empty. Repeated rows and null ids are kept
    as they come. The same key gives the same pseudonyms in every run.
    """

    def replace(rows: Iterator[tuple]) -> Iterator[tuple]:
        names = Pseudonyms(key)
        for doc_id, text in rows:
            new, kinds = names.replace(text or "")
            yield doc_id, new, sum(kinds.values()), list(kinds.items())

    return map_rows(docs.select("doc_id", "text"), replace,
                    "doc_id long, text string, n_replaced long, kinds map<string,long>", rows_out=2_000)
