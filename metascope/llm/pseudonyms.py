"""Format-preserving pseudonyms for personal numbers and dates, within the text.

Card numbers (with a right check digit), telephone numbers with or without a country code,
social-security numbers, IPv4 addresses and dates are found by pattern, validated, and replaced by another value of the same format: a keyed
Feistel network permutes all values of a format, so equal values stay equal in all documents and
different ones stay different. A pseudonym card number has a right check digit again, and a pseudonym
date is a date. Mail addresses and long hexadecimal secrets have no such number; they get a keyed hash
of the same length. All other text stays as it is. Only built-in functions of Spark are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus

KINDS = {
    "mail": r"[A-Za-z0-9À-ɏ][A-Za-z0-9À-ɏ._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    # Ten digits as in North America, a trunk zero with area code and number, or a zero and five pairs.
    "national": r"(?<![0-9]|[0-9][.-]|[+])(?:(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-]?[0-9]{4}"
    r"|(?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}(?: ?/ ?|[ -]))[0-9]{3,4}[ -]?[0-9]{3,5}|0[1-9](?:[ .-][0-9]{2}){4})(?![0-9]|[.-][0-9])",
}
#: A group of digits in a telephone number isn't the beginning of another value that follows it.
_OTHER_VALUE = "|".join(KINDS[kind] for kind in ("address", "date", "social", "card"))
KINDS["phone"] = rf"(?<![0-9])\+[0-9]{{1,3}} ?\(?[0-9]{{2,4}}\)?(?:[ -]?(?!{_OTHER_VALUE})[0-9]{{2,4}}){{2,3}}(?![0-9])"
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
#: 400 years of the calendar have 146,097 = 189 * 773 days; pseudonym dates lie in 1800 to 2199.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)
ROUNDS = 8


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A struct of two numbers below left_size and right_size: the keyed permutation of (left, right)."""

    def shift(other: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), turn, left_size, right_size, other), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long") % size

    def turn(state: Column, number: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.struct(
            F.when(number % 2 == 1, (a + shift(b, number, left_size)) % left_size).otherwise(a).alias("a"),
            F.when(number % 2 == 0, (b + shift(a, number, right_size)) % right_size).otherwise(b).alias("b"),
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits."""
    size = F.length(digits)
    half = (size / 2).cast("int")
    ten = F.lit(10).cast("long")
    whole = lambda n: F.pow(ten, n).cast("long")
    new = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size), whole(half), whole(size - half), key)
    return F.transform(F.array(new), lambda x: F.concat(F.lpad(x["a"].cast("string"), half, F.lit("0")), F.lpad(x["b"].cast("string"), size - half, F.lit("0"))))[0]


def _in_format(found: Column, digits: Column) -> Column:
    """`found` with its digits replaced by these, one by one."""
    letters = F.transform(
        F.sequence(F.lit(1), F.length(found)),
        lambda i: F.when(F.substring(found, i, F.lit(1)).rlike("[0-9]"), F.substring(digits, F.length(F.regexp_replace(F.substring(found, F.lit(1), i), "[^0-9]", "")), F.lit(1))).otherwise(F.substring(found, i, F.lit(1))),
    )
    return F.array_join(letters, "")


def _day_first(day: Column, key: str) -> Column:
    """Another day after the 12th of its month, by permuting until there is one.

    With slashes only such days are read day first, so no pseudonym is that of a date written month first.
    """
    after = lambda n: F.dayofmonth(F.date_add(F.lit(_FIRST_DAY).cast("date"), n.cast("int"))) > 12

    def step(state: Column, _: Column) -> Column:
        new = permuted((state["day"] / _DAYS[1]).cast("long"), state["day"] % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]), key)
        number = F.transform(F.array(new), lambda x: x["a"] * _DAYS[1] + x["b"])
        return F.when(state["done"], state).otherwise(F.transform(number, lambda n: F.struct(n.alias("day"), after(n).alias("done")))[0])

    start = F.struct(day.cast("long").alias("day"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, step)["day"]


def _date(found: Column, key: str) -> Column:
    """Another date in the same format; null where the digits are no date.

    Dates with slashes are read month first, and day first where that gives no date.
    """
    options = []
    for pattern, shape in (("yyyy-MM-dd", r"^\d{4}-"), ("dd.MM.yyyy", r"^\d{2}\."), ("MM/dd/yyyy", r"^\d{2}/")):
        day = F.datediff(F.call_function("try_to_date", found, F.lit(pattern)), F.lit(_FIRST_DAY).cast("date"))
        day = F.when((day >= 0) & (day < _DAYS[0] * _DAYS[1]), day)
        new = permuted((day / _DAYS[1]).cast("long"), day % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]), key)
        text = F.transform(F.array(new), lambda x: F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), (x["a"] * _DAYS[1] + x["b"]).cast("int")), pattern))[0]
        options.append(F.when(found.rlike(shape), text))
    day = F.datediff(F.call_function("try_to_date", found, F.lit("dd/MM/yyyy")), F.lit(_FIRST_DAY).cast("date"))
    text = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), _day_first(day, key).cast("int")), "dd/MM/yyyy")
    return F.coalesce(*options, F.when(found.rlike(r"^\d{2}/") & (day >= 0) & (day < _DAYS[0] * _DAYS[1]), text))


def _address(found: Column, key: str) -> Column:
    """Another IPv4 address; null where a part is above 255."""
    part = [F.split(found, r"\.")[k].cast("long") for k in range(4)]
    new = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key)
    text = F.transform(F.array(new), lambda x: F.concat_ws(".", (x["a"] / 256).cast("int"), x["a"] % 256, (x["b"] / 256).cast("int"), x["b"] % 256))[0]
    return F.when(F.greatest(*part) <= 255, text)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of `ANY`, or the match itself where it is not valid."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    card = F.transform(F.array(body), lambda x: F.concat(x, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(x, c.cast("string"))))[0].cast("string")))[0]
    digest = F.sha2(F.concat(F.lit(key), F.lower(found)), 256)
    name = F.translate(F.substring(F.sha2(F.concat(F.lit(key), found), 256), F.lit(1), F.greatest(F.lit(8), F.instr(found, "@") - 1)), "0123456789", "ghijklmnop")
    whole = lambda kind: found.rlike(f"^(?:{KINDS[kind]})$")
    kept = F.regexp_extract(found, r"^(?:\+[0-9]{1,3}|1[ .-]|\(?0)", 0)
    national = F.substring(found, F.length(kept) + 1, F.length(found))
    national_digits = F.regexp_replace(national, "[^0-9]", "")
    new = (
        F.when(whole("mail"), F.concat(name, F.lit("@"), F.substring_index(found, "@", -1)))
        .when(whole("secret"), F.when(found == F.upper(found), F.upper(F.substring(digest, F.lit(1), F.length(found)))).otherwise(F.substring(digest, F.lit(1), F.length(found))))
        .when(whole("address"), _address(found, key))
        .when(whole("date"), _date(found, key))
        .when(whole("phone") | (whole("national") & ~whole("card")), F.concat(kept, _in_format(national, _permuted_digits(national_digits, key))))
        .when(whole("social"), _in_format(found, _permuted_digits(digits, key)))
        .when(whole("card") & F.call_function("luhn_check", digits), _in_format(found, card))
    )
    return F.coalesce(new, found)


def pseudonymised(text: Column, key: str) -> Column:
    """The text with every valid personal value replaced; null stays null."""
    gaps, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), 0)
    new = F.transform(found, lambda x: pseudonym(x, key))
    woven = F.array_join(F.flatten(F.zip_with(gaps, new, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
    return F.when(text.rlike("[0-9@]") & text.rlike(ANY), woven).otherwise(text)


def pseudonymise_documents(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, text with pseudonyms, and changed: whether anything was replaced."""
    new = documents.select(F.col("doc_id").cast("long"), F.col("text").alias("before"), pseudonymised(F.col("text"), key).alias("text"))
    return new.select("doc_id", "text", F.coalesce(F.col("text") != F.col("before"), F.lit(False)).alias("changed"))


def private_values_replaced(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for personal values.

    Whoever knows the key can undo the pseudonyms, so there is no fixed one: without a key, each call draws a
    secret one, and values stay linked within its result. Pass a key of your own to link several results.
    """
    return pseudonymise_documents(read_corpus(spark, tables_dir, "documents"), key or secrets.token_hex(32))
