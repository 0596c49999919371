"""Replace personal data by pseudonyms of the same format.

Bank accounts, card numbers, phone numbers, network addresses, social security
numbers, dates and the local parts of mail addresses are checked for validity and then sent
through a keyed permutation of all values of their format.  Equal values get
equal pseudonyms in every document, different values different ones, and the
key's owner can reverse them.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from hashlib import blake2b
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.text import documents

KEY_SETTING = "spark.assayflow.pseudonymKey"
ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31


# Length of a bank account number (IBAN) by country.
_ACCOUNTS = {country: int(part[:2]) for part in (
    "15NO 16BE 18DK,FI,FO,GL,NL,SD 19MK,SI 20AT,BA,EE,KZ,LT,LU,XK,MN 21CH,HR,LI,LV 22BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23AE,GI,IL,IQ,OM,SO,TL 24AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25LY,PT,ST 26IS,TR 27BI,DJ,FR,GR,IT,MC,MR,SM "
    "28AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29BR,EG,PS,QA,UA 30JO,KW,MU,YE 31MT,SC 32LC 33RU").split() for country in part[2:].split(",")}
_COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"


def permute(value: int, size: int, key: bytes, reverse: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1: a Feistel network on the next even number of bits, walked until it lands inside."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    mix = lambda number, part: int.from_bytes(blake2b(b"%d:%d:%d" % (size, number, part), key=key, digest_size=16).digest()) & mask
    while True:
        left, right = value >> half, value & mask
        for number in reversed(range(ROUNDS)) if reverse else range(ROUNDS):
            left, right = (right ^ mix(number, left), left) if reverse else (right, left ^ mix(number, right))
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """Check digit of a card number without it."""
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(doubled) % 10)


def _refill(shape: str, digits: str) -> str:
    """Put ``digits`` in the places of the digits of ``shape``."""
    left = iter(digits)
    return re.sub("[0-9]", lambda _: next(left), shape)


def _digits(shape: str, kept: int, change: Callable[[int, int], int]) -> str:
    """Permute all digits but the first ``kept``."""
    digits = re.sub("[^0-9]", "", shape)
    rest = digits[kept:]
    return _refill(shape, digits[:kept] + str(change(int(rest), 10 ** len(rest))).zfill(len(rest)))


def _card(found: str, change) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = str(change(int(digits[:-1]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1)
    return _refill(found, body + luhn_digit(body))


def _phone(found: str, change) -> str:
    """The country code stays."""
    return _digits(found, len(re.sub("[^0-9]", "", found)) - 10, change)


def _foreign_phone(found: str, change) -> str:
    digits = re.sub("[^0-9]", "", found)
    prefix = 0 if found[0] == "+" else 2
    return _digits(found, prefix + len(re.match(_COUNTRY_CODE, digits[prefix:])[0]), change)


def _account(found: str, change) -> str | None:
    """Permute the account, and give it the check number that belongs to it."""
    places = [i for i, c in enumerate(found) if c != " "]
    length = _ACCOUNTS.get(found[:2], 99)
    if len(places) < length or found[places[length - 1] + 1:][:1].strip():
        return None
    account, rest = "".join(found[i] for i in places[4:length]), found[places[length - 1] + 1:]
    check = lambda a: f"{98 - int(''.join(str(int(c, 36)) for c in a + found[:2] + '00')) % 97:02}"
    if check(account) != found[2:4]:
        return None
    new = _characters(account, change)
    filled = iter(check(new) + new)
    return found[:2] + "".join(c if c == " " else next(filled) for c in found[2:places[length - 1] + 1]) + rest


def _security_number(found: str, change) -> str | None:
    area, group, serial = map(int, found.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = change((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999)
    rest, serial = divmod(value, 9999)
    return f"{areas[rest // 99]:03}-{rest % 99 + 1:02}-{serial + 1:04}"


def _address(found: str, change) -> str | None:
    parts = list(map(int, found.split(".")))
    if max(parts) > 255:
        return None
    return ".".join(map(str, change(int.from_bytes(bytes(parts)), 1 << 32).to_bytes(4)))


def _long_address(found: str, change) -> str | None:
    try:
        value = int(IPv6Address(found))
    except ValueError:
        return None
    if not re.search("[0-9]", found):
        return None
    new = str(IPv6Address(change(value, 1 << 128)))
    return new.upper() if re.search("[A-F]", found) else new


def _day(found: str, change) -> str | None:
    """Dates with slashes are read month first, others day first, and the other way round where only that is a date."""
    numbers = list(map(int, re.split("[-/.]", found)))
    usual = [(0, 1, 2)] if found[4] in "-/." else [(2, 0, 1), (2, 1, 0)] if "/" in found else [(2, 1, 0), (2, 0, 1)]
    for swapped, order in enumerate(usual):
        try:
            number = (date(*(numbers[i] for i in order)) - _FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= number < _DAYS:
            return None
        while True:
            number = change(number, _DAYS)
            new = _FIRST_DAY + timedelta(number)
            # The pseudonym of a swapped date has to be read swapped, too.
            if not swapped or new.day > 12:
                break
        parts = dict(zip(order, (f"{new.year:04}", f"{new.month:02}", f"{new.day:02}")))
        return _refill(found, "".join(parts[i] for i in range(3)))
    return None


def _characters(text: str, change) -> str:
    """Permute letters among letters and digits among digits."""
    sets = [next((s for s in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789") if c in s), c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value, new = change(value, size), []
    for s in reversed(sets):
        value, place = divmod(value, len(s))
        new.append(s[place])
    return "".join(reversed(new))


def _mail(found: str, change) -> str:
    """Only the part before the @ changes."""
    local, at, domain = found.partition("@")
    return _characters(local, change) + at + domain


# Where matches overlap, the kind that comes first here counts.
KINDS: dict[str, tuple[str, Callable]] = {
    "mail": (r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "account": (r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _account),
    "card": (r"(?<![\w.+-])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![\w-])", _card),
    "phone": (r"(?:(?<![\w+])\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
              r"|(?:(?<![\w.+-])1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"
              r"|(?<![\w.+-])(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?!\w)", _phone),
    "foreign_phone": (r"(?:(?<![\w+])\+|(?<![\w.+-])(?<![0-9] )00(?=[0-9]{1,3}[ -]))[2-9](?:[ ./-]?\(?[0-9]\)?){6,13}(?!\w)", _foreign_phone),
    "security_number": (r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _security_number),
    "address": (r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])", _address),
    "long_address": (r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]|\.[0-9])", _long_address),
    "date": (r"(?<![\w./-])(?:[0-9]{4}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2[0-9]{4})(?![\w/-]|\.[0-9])", _day),
}


def pseudonymise(text: str | None, key: bytes, reverse: bool = False) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many values were replaced; null stays null."""
    if not text:
        return text, 0
    taken: list[tuple[int, int, str]] = []
    for kind, (pattern, renew) in KINDS.items():
        if kind == "mail" and "@" not in text:
            continue
        change = partial(permute, key=blake2b(kind.removeprefix("foreign_").encode(), key=key).digest(), reverse=reverse)
        added = []
        for match in re.finditer(pattern, text):
            start, end = match.span()
            after = bisect(taken, start, key=lambda t: t[0])
            if (after and taken[after - 1][1] > start) or (after < len(taken) and taken[after][0] < end):
                continue
            if (new := renew(match[0], change)) is not None:
                added.append((start, end, new))
        taken = sorted(taken + added)
    pieces, at = [], 0
    for start, end, new in taken:
        pieces += text[at:start], new
        at = end
    return "".join(pieces) + text[at:], len(taken)


def with_pseudonyms(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, the new ``text``, and ``n_replaced``.

    Each row is handled on its own; repeated rows come out alike.
    """

    @F.pandas_udf("text string, n_replaced long")
    def renew(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(t, key) for t in texts], columns=["text", "n_replaced"])

    made = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), renew(docs[text_col]).alias("made"))
    return made.select("row", "made.text", "made.n_replaced")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with pseudonyms for personal data.

    The key comes from the setting ``spark.assayflow.pseudonymKey``.  Without
    it a fresh one is drawn: values stay linked within this result only.
    """
    setting = spark.conf.get(KEY_SETTING, None)
    key = blake2b(setting.encode()).digest() if setting else secrets.token_bytes(32)
    return with_pseudonyms(documents(spark, tables_dir).select("doc_id", "text"), key).select("row.doc_id", "text", "n_replaced")
