"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, dates, network addresses, e-mail addresses and
credentials are found and validated, then permuted under a key within their own
format by a Feistel network: a card stays a valid card number, a date a date, a
capital letter a capital letter. Equal values get equal pseudonyms in every
document, and different values different ones. Everything is plain column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, YEARS_A, YEARS_B = "1900-01-01", 300, 250  # dates are permuted within 300 * 250 days

_CARD = r"(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
_PHONE = r"(?:(?:\+1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|(?:\+1[ .-])?[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}|[0-9]{3}-[0-9]{2}-[0-9]{4})"
_SECRET = r"(?:AKIA[0-9A-Z]{16}|(?<=[=:]\s?[\"']?)(?<=(?i:password|passwd|secret|token|api_key)\s?[=:]\s?[\"']?)[A-Za-z0-9+/_-]{8,}+)"
# A value never starts or ends inside a longer word or number, but a time may follow a date. The cheapest tests come first.
PERSONAL = (
    rf"(?<![A-Za-z0-9])(?:(?=[0-9+(])(?<![.+])(?:{_ADDRESS}(?!\.?[A-Za-z0-9])|{_DATE}(?=T[0-9]{{2}})|(?:{_DATE}|{_CARD}|{_PHONE})(?![A-Za-z0-9]))"
    rf"|{_SECRET}(?![A-Za-z0-9])|(?<![._%+-]){_EMAIL})"
)


def _noise(key: Column, step: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and one half of the value."""
    return F.sha2(F.concat_ws("|", key, step.cast("string"), half.cast("string")), 256)


def _number(noise: Column, size: int) -> Column:
    return F.conv(F.substring(noise, 1, 12), 16, 10).cast("long") % size


def permute_text(value: Column, key: Column) -> Column:
    """Permute a string among those of its format.

    Digits stay digits, small letters small and capitals capital; in a
    hexadecimal number letters stay a to f. All other characters keep their place.
    """
    letters = F.when(value.rlike("^[0-9a-f]{16,}$"), 6).otherwise(26)

    def shifted(half: Column, noise: Column) -> Column:
        def turn(char: Column, at: Column) -> Column:
            step = F.conv(F.substring(noise, (at * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")
            code = F.ascii(char)
            return (
                F.when(char.rlike("^[0-9]$"), F.char(48 + (code - 48 + step) % 10))
                .when(char.rlike("^[a-z]$"), F.char(97 + (code - 97 + step) % letters))
                .when(char.rlike("^[A-Z]$"), F.char(65 + (code - 65 + step) % 26))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(half, ""), turn), "")

    middle = (F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("l"), F.substring(value, middle + 1, F.length(value)).alias("r"))
    return F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))),
        halves,
        lambda s, i: F.struct(s["r"].alias("l"), shifted(s["l"], _noise(key, i, s["r"])).alias("r")),
        lambda s: F.concat(s["l"], s["r"]),
    )


def _permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: Column, finish) -> Column:
    """Permute a pair of numbers below ``sizes``; ``finish`` makes the value of the result."""

    def step(s: Column, i: Column) -> Column:
        a = (s["a"] + _number(_noise(key, i * 2, s["b"]), sizes[0])) % sizes[0]
        return F.struct(a.alias("a"), s["b"].alias("b"), s["n"].alias("n"))

    def other(s: Column, i: Column) -> Column:
        b = (s["b"] + _number(_noise(key, i * 2 + 1, s["a"]), sizes[1])) % sizes[1]
        return F.struct(s["a"].alias("a"), b.alias("b"), s["n"].alias("n"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"), F.lit(0).alias("n"))
    turns = F.array(*map(F.lit, range(ROUNDS)))
    return F.aggregate(turns, start, lambda s, i: F.when(i % 2 == 0, step(s, i)).otherwise(other(s, i)), finish)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a number; ``doubled`` is 0 or 1: whether the last digit counts once or twice."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when((at + doubled) % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: Column) -> Column:
    """All digits but the last are permuted, and the last one is made to fit them; gaps stay where they are."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = (10 - _luhn_sum(payload, 1) % 10) % 10
    number, gap = F.concat(payload, check.cast("string")), F.substring(value, 5, 1)
    part = {at: F.substring(number, *at) for at in ((1, 4), (5, 4), (9, 4), (13, 4), (5, 6), (11, 5))}
    return (
        F.when(value.rlike("^[0-9]+$"), number)
        .when(F.length(digits) == 15, F.concat(part[1, 4], gap, part[5, 6], gap, part[11, 5]))
        .otherwise(F.concat(part[1, 4], gap, part[5, 4], gap, part[9, 4], gap, part[13, 4]))
    )


def _date(value: Column, key: Column, pattern: str, after: int = 0) -> Column:
    """Null unless the value is a date of the range.

    A date later in its month than day ``after`` is permuted among such dates:
    it is moved on until it meets one, which takes more than 64 moves practically never.
    """
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first)

    def move(day: Column) -> Column:
        return _permute_pair(
            F.floor(day / YEARS_B), day % YEARS_B, (YEARS_A, YEARS_B), key, lambda s: (s["a"] * YEARS_B + s["b"]).cast("int")
        )

    moved = move(day)
    if after:
        moved = F.aggregate(
            F.sequence(F.lit(2), F.lit(64)), moved, lambda d, _: F.when(F.dayofmonth(F.date_add(first, d)) > after, d).otherwise(move(d))
        )
    return F.when(day.between(0, YEARS_A * YEARS_B - 1), F.date_format(F.date_add(first, moved), pattern))


def _address(value: Column, key: Column) -> Column:
    part = [F.split(value, r"\.")[i].cast("long") for i in range(4)]
    high, low = part[0] * 256 + part[1], part[2] * 256 + part[3]
    return _permute_pair(
        high, low, (65536, 65536), key,
        lambda s: F.concat_ws(".", *[F.floor(s[x] / y) % 256 for x in ("a", "b") for y in (256, 1)]),
    )


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; a number or date that is not valid stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(value.contains("@"), F.concat(permute_text(name, key), F.lit("@"), host))
        .when(value.rlike(f"^{_ADDRESS}$"), _address(value, key))
        .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.coalesce(_date(value, key, "yyyy-MM-dd"), value))
        .when(value.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.coalesce(_date(value, key, "dd.MM.yyyy"), value))
        .when(value.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.coalesce(
            _date(value, key, "MM/dd/yyyy"), _date(value, key, "dd/MM/yyyy", after=12), value  # day first only where month first is not valid
        ))
        .when(value.rlike(f"^{_CARD}$"), F.when(_luhn_sum(digits, 0) % 10 == 0, _card(value, key)).otherwise(value))
        .otherwise(permute_text(value, key))
    )


def pseudonymise(docs: DataFrame, key: Column, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace personal data in ``text`` and add ``count``, the number of values replaced.

    ``key`` is the secret, a column expression so that it need not stand in the
    plan. A null text stays null with a count of 0. All other columns are kept,
    but for one named like ``count``, which is replaced.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(PERSONAL), F.lit(0))
    rows = docs.withColumn("_key", key).withColumn("_found", found)
    new = F.transform("_found", lambda v: pseudonym(v, F.col("_key")))
    rows = rows.withColumn("_new", F.when(F.size("_found") > 0, new))
    between = F.split(F.col(text), PERSONAL, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.col("_new"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return rows.withColumns(
        {text: F.when(F.size("_found") > 0, joined).otherwise(F.col(text)), count: F.when(F.size("_found") > 0, changed).otherwise(0)}
    ).drop("_key", "_found", "_new")
