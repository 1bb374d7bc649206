"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone numbers, national ids, IP addresses, e-mail addresses and
dates are found by pattern, validated, and permuted within their format by a
Feistel network: the two halves of a value are added in turn to a keyed hash
of the other half. That is a one-to-one map, so equal values get equal
pseudonyms in every document, different values stay different, and a card
number stays a valid card number. Whoever lacks the key cannot tell which
value stood there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.plans import once, reads

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_YEAR = r"(?:19\d\d|20\d\d)"
# Card numbers as they are usually written, with the short number that may stand on either side.
_USUAL_CARD = r"(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d)"
_BEFORE, _AFTER = r"\d{1,3}[ -]", r"[ -]\d{1,3}(?![ ./-]?\d)"
# Bounded repeats keep the search linear in texts without spaces.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": rf"(?<![\d/-])(?:{_YEAR}-\d\d-\d\d|\d\d/\d\d/{_YEAR})(?![\d/-])",
    "id": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "card": rf"(?<!\d)(?:(?:{_BEFORE})?{_USUAL_CARD}(?:{_AFTER})?|\d(?:(?![ -](?:{_BEFORE})?{_USUAL_CARD})[ -]?\d){{12,18}}(?!\d))",
}
_ANY = "|".join(PATTERNS.values())

# Days of the years that the date pattern knows; they make 229 times 319.
_FIRST_DAY, _LAST_DAY, _SPANS, _SPAN_DAYS = "1900-01-01", "2099-12-31", 229, 319
# A day is permuted until it can be written like the old one; the chance that so many times do not do is below 1e-20.
_TRIES = 64


def _hash(key: str, number: Column, value: Column) -> Column:
    """Keyed SHA-512 as hexadecimal digits, enough for 32 numbers below 65,536."""
    return F.sha2(F.concat_ws("\n", F.lit(key), number.cast("string"), value.cast("string")), 512)


def _number(hashed: Column, at: Column | int = 0) -> Column:
    return F.conv(F.substring(hashed, F.lit(at) * 4 + 1 if isinstance(at, int) else at * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _feistel(left: Column, right: Column, turn: Callable[[Column, Column, Column], Column]) -> Column:
    """Both halves after all rounds; ``turn`` moves its first argument by a hash of the second."""
    start = F.struct(left.alias("left"), right.alias("right"))
    numbers = F.array(*(F.lit(k) for k in range(ROUNDS)))

    def step(halves: Column, number: Column) -> Column:
        even = number % 2 == 0
        return F.struct(
            F.when(even, turn(halves["left"], halves["right"], number)).otherwise(halves["left"]).alias("left"),
            F.when(even, halves["right"]).otherwise(turn(halves["right"], halves["left"], number)).alias("right"),
        )

    return F.aggregate(numbers, start, step)


def _permute_characters(value: Column, key: str) -> Column:
    """Permute digits among digits and letters among letters of the same case; all else stays."""

    def turn(half: Column, other: Column, number: Column) -> Column:
        def shift(c: Column, by: Column) -> Column:
            digit, upper, lower = c.rlike("^[0-9]$"), c.rlike("^[A-Z]$"), c.rlike("^[a-z]$")
            size = F.when(digit, 10).otherwise(26)
            base = F.when(digit, 48).when(upper, 65).otherwise(97)
            return F.when(digit | upper | lower, F.char(base + (F.ascii(c) - base + by) % size)).otherwise(c)

        characters = F.filter(F.split(half, ""), lambda c: c != "")
        moved = _with(_hash(key, number, other), lambda h: F.transform(characters, lambda c, at: shift(c, _number(h, at))))
        return F.array_join(moved, "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value)), turn)
    return F.concat(halves["left"], halves["right"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _fill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one after another; separators stay where they are."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(done: Column, c: Column) -> Column:
        digit = c.rlike("^[0-9]$")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(digits, done["next"], F.lit(1))).otherwise(c)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(value, ""), start, step, lambda done: done["text"])


def _check_digit(body: Column) -> Column:
    """The digit that makes a number valid after ``body`` (every second digit from the right doubled)."""
    doubled = F.lit("0246813579")
    terms = F.transform(
        F.filter(F.split(F.reverse(body), ""), lambda c: c != ""),
        lambda c, at: F.when(at % 2 == 0, F.substring(doubled, c.cast("int") + 1, F.lit(1)).cast("int")).otherwise(c.cast("int")),
    )
    total = F.aggregate(terms, F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    last = F.length(digits)
    return last.between(13, 19) & (F.substring(digits, last, F.lit(1)) == _check_digit(F.substring(digits, F.lit(1), last - 1)))


def _card(value: Column, key: str) -> Column:
    """Replace the card number in ``value``; a short number beside it stays unless only both together are valid."""
    before, usual, after = (F.regexp_extract(value, rf"^({_BEFORE})?({_USUAL_CARD})({_AFTER})?$", k) for k in (1, 2, 3))
    none = F.lit("")

    def parts(before: Column, card: Column, after: Column) -> Column:
        return F.struct(before.alias("before"), card.alias("card"), after.alias("after"))

    found = (
        F.when(_is_card(usual), parts(before, usual, after))
        .when(_is_card(F.concat(usual, after)), parts(before, F.concat(usual, after), none))
        .when(_is_card(F.concat(before, usual)), parts(none, F.concat(before, usual), after))
        .when(_is_card(value), parts(none, value, none))
    )

    def moved(found: Column) -> Column:
        digits = _digits(found["card"])
        body = _permute_characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key + "card")
        return F.concat(found["before"], _fill(found["card"], F.concat(body, _check_digit(body))), found["after"])

    return F.coalesce(F.get(F.transform(F.array(found), moved), F.lit(0)), value)


def _phone(value: Column, key: str) -> Column:
    """Keep the country code; permute the rest."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _fill(rest, _permute_characters(_digits(rest), key + "phone")))


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))

    def turn(half: Column, other: Column, number: Column) -> Column:
        return (half + _number(_hash(key + "ip", number, other))) % 65536

    halves = _feistel(F.get(octets, 0) * 256 + F.get(octets, 1), F.get(octets, 2) * 256 + F.get(octets, 3), turn)
    parts = [F.floor(halves[h] / 256) if high else halves[h] % 256 for h in ("left", "right") for high in (True, False)]
    return F.concat_ws(".", *(p.cast("int").cast("string") for p in parts))


def _date(value: Column, key: str) -> Column:
    """Map valid days to valid days, the same in every format.

    A slashed date reads month first where that is a date, else day first. So that no two dates get one
    pseudonym, days up to the 12th, which read either way, stay among themselves.
    """
    first = F.lit(_FIRST_DAY).cast("date")

    def turn(half: Column, other: Column, step: Column) -> Column:
        size = F.when(step % 2 == 0, _SPANS).otherwise(_SPAN_DAYS)
        return (half + _number(_hash(key + "date", step, other))) % size

    def permuted(day: Column) -> Column:
        number = F.datediff(day, first)
        halves = _feistel(F.floor(number / _SPAN_DAYS).cast("int"), number % _SPAN_DAYS, turn)
        return _with(halves, lambda h: F.date_add(first, h["left"] * _SPAN_DAYS + h["right"]))

    def moved(day: Column) -> Column:
        early = F.dayofmonth(day) <= 12
        again = lambda now, n: F.when((n > 0) & ((F.dayofmonth(now) <= 12) == early), now).otherwise(permuted(now))
        return F.aggregate(F.sequence(F.lit(0), F.lit(_TRIES)), day, again)

    result = value
    for pattern in ("dd/MM/yyyy", "MM/dd/yyyy", "yyyy-MM-dd"):
        day = F.to_date(F.try_to_timestamp(value, F.lit(pattern)))
        known = day.between(first, F.lit(_LAST_DAY).cast("date"))
        result = F.when(known, _with(day, lambda d: F.date_format(moved(d), pattern))).otherwise(result)
    return result


def _pseudonym(value: Column, key: str) -> Column:
    whole = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    at = F.instr(value, "@")
    name, domain = F.substring(value, F.lit(1), at - 1), F.substring(value, at, F.length(value))
    return (
        F.when(whole["email"], F.concat(_permute_characters(name, key + "email"), domain))
        .when(whole["ip"], _ip(value, key))
        .when(whole["date"], _date(value, key))
        .when(whole["id"], _fill(value, _permute_characters(_digits(value), key + "id")))
        .when(whole["phone"], _phone(value, key))
        .otherwise(_card(value, key))
    )


@reads("text")
def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``replaced``, the number of values that changed.

    All other columns stay. Card numbers that fail their check digit and
    impossible dates are left alone; an e-mail keeps its domain and a phone
    number its country code. Null and empty texts stay as they are, with 0
    replaced. ``key`` is the secret: the same key gives the same pseudonyms.
    """
    kept = [F.col(c) for c in documents.columns if c not in ("text", "replaced")]
    # Most texts hold nothing that could match, and need no second look.
    some = F.coalesce(F.col("text").rlike(r"\d[ .)/-]{0,2}\d|@"), F.lit(False))
    rows = documents.withColumn("_values", F.when(some, F.regexp_extract_all("text", F.lit(f"({_ANY})"))))
    rows = rows.withColumn("_values", F.when(F.size("_values") > 0, F.col("_values")))
    rows = rows.withColumn("_new", F.transform("_values", lambda value: _pseudonym(value, key)))
    rows = rows.withColumn("_between", F.when(F.col("_values").isNotNull(), F.split("text", _ANY, -1)))
    joined = F.array_join(F.transform("_between", lambda part, at: F.concat(part, F.coalesce(F.get(F.col("_new"), at), F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_values", "_new", lambda old, new: old != new), lambda differs: differs))
    return rows.select(
        *kept,
        *once(
            F.coalesce(joined, F.col("text")).alias("text"),
            F.when(F.col("_values").isNull(), F.lit(0)).otherwise(changed).alias("replaced"),
        ),
    )
