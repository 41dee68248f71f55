"""Personal data replaced by format-preserving pseudonyms.

Card, account, social security and phone numbers, addresses on the internet, dates, mail names and
access keys are permuted within their own format by a keyed Feistel network:
a card number becomes another valid card number, a date another date. The same
value gets the same pseudonym in every document, whatever its separators, so
records stay linked. Who holds the key can reverse it.

Each value is a list of symbols with a radix for each place: 10 for a digit,
26 for a letter, 256 for a byte of an address. A round adds a keyed hash of
every other symbol to the symbols in between. All of it is SQL functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

# Names that a secret follows, in any case.
_SECRET = r"(?i:password|passwd|token|secret|api_key)"
_NAMED = _SECRET + r"(?:_[A-Za-z]+)*+[\"']?\s?[=:]\s?[\"']?"

KINDS = {
    "mail": r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "key": r"AKIA[0-9A-Z]{16}|" + _NAMED + r"[A-Za-z0-9+/_=.@!#$%^*~-]{8,}+",
    "date": r"(?:19|20)\d\d-\d\d-\d\d|\d\d[/.]\d\d[/.](?:19|20)\d\d",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d(?:[ -]?\d){12,18}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}",
}
# A value starts and ends where a word does. Looking at one character first
# keeps the search fast on plain prose.
PATTERN = r"(?<![A-Za-z0-9])(?:" + "|".join(KINDS.values()) + r")(?![A-Za-z0-9])"
# Every value holds one of these; most plain texts hold none and need no search.
_POSSIBLE = "[0-9@]|AKIA|" + _SECRET

# Dates from 1900 to 2099: 17 * 4297 days.
_FIRST_DAY, _DATE_RADICES = "1900-01-01", (17, 4297)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Works out `value` once and hands it to `use`."""
    return F.transform(F.array(value), use)[0]


def feistel(symbols: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of all lists of symbols with these radices."""

    def turn(now: Column, number: Column) -> Column:
        others = F.array_join(F.filter(now, lambda v, i: (i + number) % 2 == 1), ",")

        def shifted(other: Column) -> Column:
            def shift(v: Column, i: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", F.lit(key), number, i, F.size(now), other), 256)
                offset = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
                return F.when((i + number) % 2 == 0, ((v + offset) % F.get(radices, i)).cast("int")).otherwise(v)
            return F.transform(now, shift)

        return _let(others, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, turn)


def _characters(text: Column) -> Column:
    """A text as an array of its characters."""
    return F.filter(F.split(text, ""), lambda c: c != "")


def luhn_digit(payload: Column) -> Column:
    """The check digit that belongs behind an array of digits."""
    last = F.size(payload) - 1
    doubled = F.transform(payload, lambda d, i: F.when((last - i) % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return (10 - F.aggregate(doubled, F.lit(0), lambda a, d: (a + d).cast("int")) % 10) % 10


def _digits(text: Column) -> Column:
    return _characters(F.regexp_replace(text, r"\D", "")).cast("array<int>")


def _iban_rest(text: Column) -> Column:
    """An account number's remainder by 97, with letters as 10 to 35."""
    return F.aggregate(_characters(text), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97).cast("int"))


def _day(text: Column) -> Column:
    iso = F.regexp_replace(text, r"^(\d\d)[/.](\d\d)[/.](\d{4})$", "$3-$2-$1")
    return F.datediff(iso.try_cast("date"), F.lit(_FIRST_DAY).cast("date"))


def _kind(value: Column) -> Column:
    """What a match is, or null where a number or date fails its check."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    valid_card = _let(_digits(value), lambda d: luhn_digit(F.slice(d, F.lit(1), F.size(d) - 1)) == F.element_at(d, -1))
    bare = F.replace(value, F.lit(" "), F.lit(""))
    valid_iban = _iban_rest(F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4))) == 1
    return _let(kind, lambda k: F.when((k == "card") & ~valid_card, None).when((k == "iban") & ~valid_iban, None).when((k == "date") & _day(value).isNull(), None).otherwise(k))


# What stays in front of and behind the part that is permuted.
_HEAD = r"^(?:AKIA|" + _NAMED + r"|\+\d{1,3}[ .-]?)"


def _spell(numbers: Column, like: Column) -> Column:
    """Writes symbols back into the places of the letters and digits of `like`."""
    kept = F.transform(_characters(like), lambda c: c.rlike("[A-Za-z0-9]").cast("int"))

    def place(c: Column, i: Column) -> Column:
        at = F.aggregate(F.slice(kept, F.lit(1), i), F.lit(0), lambda a, k: a + k)
        number = F.get(numbers, at)
        return (F.when(c.rlike("[0-9]"), number.cast("string")).when(c.rlike("[a-z]"), F.char(number + 97))
                .when(c.rlike("[A-Z]"), F.char(number + 65)).otherwise(c))

    return F.array_join(F.transform(_characters(like), place), "")


def _permute_characters(text: Column, key: str) -> Column:
    bare = _characters(F.regexp_replace(text, "[^A-Za-z0-9]", ""))
    numbers = F.transform(bare, lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).when(
        c.rlike("[a-z]"), F.ascii(c) - 97).otherwise(F.ascii(c) - 65))
    radices = F.transform(bare, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26))
    return _spell(feistel(numbers, radices, key), text)


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The pseudonym of a value in its own format."""
    head = F.when(kind.isin("key", "phone"), F.regexp_extract(value, _HEAD, 0)).otherwise("")
    tail = F.when(kind == "mail", F.regexp_extract(value, "@.*$", 0)).otherwise("")
    body = F.substring(value, F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail))
    plain = F.concat(head, _permute_characters(body, key), tail)

    payload = _let(_digits(value), lambda d: F.slice(d, F.lit(1), F.size(d) - 1))
    ten = F.transform(payload, lambda _: F.lit(10))
    card = _let(feistel(payload, ten, key), lambda d: _spell(F.concat(d, F.array(luhn_digit(d))), value))

    country = F.substring(value, 1, 2)
    iban = _let(_permute_characters(F.substring(value, F.lit(5), F.length(value)), key), lambda account: F.concat(
        country, F.lpad((98 - _iban_rest(F.concat(F.replace(account, F.lit(" "), F.lit("")), country, F.lit("00")))).cast("string"), 2, "0"), account))

    octets = F.split(value, r"\.").cast("array<int>")
    ip = F.array_join(feistel(octets, F.array(*[F.lit(256)] * 4), key), ".")

    day = _day(value)
    parts = F.array((day / _DATE_RADICES[1]).cast("int"), day % _DATE_RADICES[1])
    moved = feistel(parts, F.array(*map(F.lit, _DATE_RADICES)), key)
    date = _let(moved, lambda p: F.date_add(F.lit(_FIRST_DAY).cast("date"), p[0] * _DATE_RADICES[1] + p[1]))
    date = F.when(value.contains("-"), F.date_format(date, "yyyy-MM-dd")).when(
        value.contains("/"), F.date_format(date, "dd/MM/yyyy")).otherwise(F.date_format(date, "dd.MM.yyyy"))
    return (F.when(kind.isNull(), value).when(kind == "card", card).when(kind == "iban", iban).when(kind == "ip", ip)
            .when(kind == "date", date).otherwise(plain))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` (text, any other columns) with pseudonyms in the text, and
    `replaced`, the kind of each value that was replaced, in order.

    A null text stays null, with nothing replaced. Numbers that fail their
    check digit and dates that don't exist stay as they are. The result
    replaces a column named replaced."""
    text = F.col("text")
    # The text between the values, the values and their kinds, in order.
    possible = text.rlike(_POSSIBLE)
    values = F.when(possible, F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = docs.drop("replaced").withColumn("replaced", F.transform(
        F.coalesce(values, F.array().cast("array<string>")), lambda v: F.struct(v.alias("value"), _kind(v).alias("kind"))))
    gaps = F.split("text", PATTERN, -1)
    pieces = F.zip_with(gaps, F.transform("replaced", lambda r: pseudonym(r["value"], r["kind"], key)),
                        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return found.withColumn("text", F.when(F.size("replaced") > 0, F.array_join(pieces, "")).otherwise(text)).withColumn(
        "replaced", F.filter(F.col("replaced.kind"), lambda k: k.isNotNull()))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for the personal data in their texts.

    The key is the session setting `marea.pseudonym.key`. Without it each call
    draws a new one: values stay linked within its result only."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get("marea.pseudonym.key", None) or secrets.token_hex(16))
