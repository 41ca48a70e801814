"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are checked first
and then permuted within the valid values of their format; the names in e-mail addresses and
credentials are permuted letter by letter. One value gets one pseudonym in every document, and two
values never share one. Everything is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LETTERS, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"

#: Phone numbers: North American, international with a known and with any length, and national ones
#: of Germany, Britain and France, which begin with 0, and of Spain.
GAP = r"[ ./()-]{0,2}"
PHONES = [r"(?:\+\d{1,2}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
          rf"\+(?:3[34](?:{GAP}\d){{9}}|44(?:{GAP}\d){{10}})(?!\w)", rf"\+\d(?:{GAP}\d){{7,14}}",
          r"0[1-9](?:[ .-]?\d{2}){4}", r"(?=0(?:[ /-]?\d){8})0\d{2,4}[ /-]\d{3,8}(?:[ -]\d{2,5}){0,2}",
          # Groups of three that end in 000 are a quantity.
          r"(?!\d{3} \d{3} 000)[6-9]\d{2}(?:(?:[ -]\d{3}){2}|(?:[ -]\d{2}){3})"]
CARD = r"\d(?:[ -]?\d){12,18}(?!\w)"
#: What each kind of value looks like. Earlier kinds win where several fit.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "credential": r"(?i:token|secret|password|key)[^\w\n]{1,12}(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{16,}+|[0-9A-F]{16,}+)(?![0-9A-Za-z])",
    "ipv4": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "phone": rf"(?<![\w+])(?:{'|'.join(f'{p}(?!{chr(92)}w)' for p in PHONES)})",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "iso_date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])",
    "slashed_date": r"(?<![\w/])\d{1,2}/\d{1,2}/\d{4}(?![\w/])",
    "dotted_date": r"(?<![\w.])\d{1,2}\.\d{1,2}\.\d{4}(?!\w|\.\d)",
    "dashed_date": r"(?<![\w-])\d{1,2}-\d{1,2}-\d{4}(?![\w-])",
    # Rather ends before a date or phone number than in it.
    "card": rf"(?<!\w)(?:{CARD}(?![/.-]\d)|{CARD})",
}
#: All kinds at once. Each begins where no letter or digit stands before, which is quick to check.
ANY = f"(?<![A-Za-z0-9])(?:{'|'.join(PATTERNS.values())})"
#: What every value contains; most texts are done after looking for this.
SIGN = "[0-9@]"

#: The Gregorian calendar repeats after 400 years, which have 189 * 773 days.
FIRST_DAY, DAY_PARTS = "1800-01-01", (189, 773)
#: Days that can't be taken for a month; about 3 in 100 months lack the day drawn, so 16 turns always do.
FIRST_YEAR, FIRST_CLEAR_DAY, MOST_TURNS = 1800, 13, 16
SSN_AREAS, SSN_GROUPS, SSN_SERIALS = 898, 99, 9999


def keyed_hash(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def number(text: Column) -> Column:
    return text.cast("long")


def permute(left: Column, right: Column, sizes: tuple, key: str, kind: str,
            use: Callable[[Column], Column]) -> Column:
    """``use`` of the image of (left < sizes[0], right < sizes[1]) under a keyed permutation.

    ``use`` gets a struct with ``l`` and ``r``.
    """
    def shift(turn: Column, half: Column) -> Column:
        return number(F.conv(F.substring(keyed_hash(key, kind, turn, half), 1, 15), 16, 10))

    def step(s: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(F.when(even, (s.l + shift(turn, s.r)) % sizes[0]).otherwise(s.l).alias("l"),
                        F.when(even, s.r).otherwise((s.r + shift(turn, s.l)) % sizes[1]).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)),
                       F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), step, use)


def characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def permute_letters(text: Column, alphabets: tuple[str, ...], key: str, kind: str) -> Column:
    """Permute a lower-case text, each character within its alphabet; others stay."""
    def rotated(half: Column, by: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            k = number(F.conv(F.substr(by, i % 31 * 2 + 1, F.lit(2)), 16, 10))
            out = c
            for a in alphabets:
                moved = F.substr(F.lit(a), ((F.instr(F.lit(a), c) - 1 + k) % len(a) + 1).cast("int"), F.lit(1))
                out = F.when(F.contains(F.lit(a), c), moved).otherwise(out)
            return out
        return F.array_join(F.transform(characters(half), one), "")

    def turned(s: Column, turn: Column, half: str, other: str) -> Column:
        return let(keyed_hash(key, kind, turn, s[other]), lambda by: rotated(s[half], by))

    def step(s: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(F.when(even, turned(s, turn, "l", "r")).otherwise(s.l).alias("l"),
                        F.when(even, s.r).otherwise(turned(s, turn, "r", "l")).alias("r"))

    half = F.floor(F.length(text) / 2).cast("int")
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)),
                       F.struct(F.substr(text, F.lit(1), half).alias("l"),
                                F.substr(text, half + 1, F.length(text)).alias("r")),
                       step, lambda s: F.concat(s.l, s.r))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def laid_out(value: Column, new: Column) -> Column:
    """``value`` with its digits replaced in order by those of ``new``; other characters stay."""
    def step(digits: Column, s: Column, c: Column) -> Column:
        is_digit = F.instr(F.lit(DIGITS), c) > 0
        return F.struct(F.concat(s.text, F.when(is_digit, F.substr(digits, s.at, F.lit(1))).otherwise(c)).alias("text"),
                        (s.at + F.when(is_digit, 1).otherwise(0)).alias("at"))
    return let(new, lambda digits: F.aggregate(
        characters(value), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda s, c: step(digits, s, c), lambda s: s.text))


def padded(value: Column, width: Column | int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number, a multiple of ten when the number is valid."""
    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(characters(F.reverse(digits)), weighed), F.lit(0), lambda a, b: a + b)


def card(value: Column, key: str) -> Column:
    """The card number in a run of digits, which may have other numbers before or after it.

    The whole run is tried first, then its parts between separators, from the left and long ones first.
    """
    def part(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.substr(value, start, end - start + 1).alias("text"))

    places = F.sequence(F.lit(1), F.length(value))
    separator = lambda i: F.substr(value, i, F.lit(1)).isin(" ", "-")
    starts = F.filter(places, lambda i: (i == 1) | separator(i - 1))
    ends = F.reverse(F.filter(places, lambda i: (i == F.length(value)) | separator(i + 1)))
    parts = F.flatten(F.transform(starts, lambda s: F.transform(F.filter(ends, lambda e: e - s >= 12), lambda e: part(s, e))))
    valid = F.filter(parts, lambda p: (F.length(digits_of(p.text)) >= 13) & (luhn_sum(digits_of(p.text)) % 10 == 0))
    return let(F.get(valid, F.lit(0)), lambda p: F.concat(
        F.substr(value, F.lit(1), p.start - 1), card_number(p.text, key), F.substr(value, p.start + F.length(p.text))))


def card_number(value: Column, key: str) -> Column:
    """Keeps the first digit and a right check digit."""
    def new(digits: Column) -> Column:
        n = F.length(digits) - 2
        cut = F.floor(n / 2).cast("int")
        size = [F.pow(F.lit(10), w).cast("long") for w in (cut, n - cut)]
        body = permute(number(F.substr(digits, F.lit(2), cut)), number(F.substr(digits, cut + 2, n - cut)),
                       size, key, "card",
                       lambda s: F.concat(F.left(digits, F.lit(1)), padded(s.l, cut), padded(s.r, n - cut)))
        checked = let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, checked)
    return laid_out(value, let(digits_of(value), new))


def phone(value: Column, key: str) -> Column:
    """Keeps the country code and the 0 before an area code."""
    def new(digits: Column) -> Column:
        code = F.when(value.startswith("+"), F.regexp_extract(digits, "^(?:[17]|..0?)", 0)).otherwise(
            F.regexp_extract(digits, "^0?", 0))
        n = F.length(digits) - F.length(code)
        cut = F.floor(n / 2).cast("int")
        size = [F.pow(F.lit(10), w).cast("long") for w in (cut, n - cut)]
        own = F.right(digits, n)
        return permute(number(F.left(own, cut)), number(F.right(own, n - cut)), size, key, "phone",
                       lambda s: F.concat(code, padded(s.l, cut), padded(s.r, n - cut)))
    return laid_out(value, let(digits_of(value), new))


def ssn(value: Column, key: str) -> Column:
    """Areas 000, 666 and 900 up, group 00 and serial 0000 are never issued."""
    area, group, serial = (number(F.split_part(value, F.lit("-"), F.lit(i))) for i in (1, 2, 3))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    new = permute(area - F.when(area > 666, 2).otherwise(1), (group - 1) * SSN_SERIALS + serial - 1,
                  (SSN_AREAS, SSN_GROUPS * SSN_SERIALS), key, "ssn",
                  lambda s: F.concat_ws("-", padded(s.l + F.when(s.l >= 665, 2).otherwise(1), 3),
                                        padded(F.floor(s.r / SSN_SERIALS) + 1, 2), padded(s.r % SSN_SERIALS + 1, 4)))
    return F.when(valid, new)


def ipv4(value: Column, key: str) -> Column:
    a, b, c, d = (number(F.split_part(value, F.lit("."), F.lit(i))) for i in (1, 2, 3, 4))
    new = permute(a * 256 + b, c * 256 + d, (65536, 65536), key, "ipv4",
                  lambda s: F.concat_ws(".", *[p.cast("string") for half in (s.l, s.r)
                                               for p in (F.floor(half / 256), half % 256)]))
    return F.when(F.greatest(a, b, c, d) < 256, new)


def date(value: Column, key: str, pattern: str) -> Column:
    """Any day of 1800 to 2199 becomes another; other dates stay."""
    left, right = DAY_PARTS
    start = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_date(value, pattern.replace("dd", "d").replace("MM", "M")), start)
    new = permute(F.floor(day / right), day % right, DAY_PARTS, key, "date",
                  lambda s: F.date_format(F.date_add(start, (s.l * right + s.r).cast("int")), pattern))
    return F.when(day.between(0, left * right - 1), new)


def month_first_date(value: Column, key: str) -> Column:
    """A date that can only be read with the month first becomes another such date.

    So it never gets the pseudonym of a date with the day first. Months and days from the 13th are
    permuted until the month has that day.
    """
    day = F.try_to_date(value, "M/d/y")
    sizes = (400 * 12, 31 - FIRST_CLEAR_DAY + 1)
    first = lambda s: F.make_date(F.floor(s.l / 12).cast("int") + FIRST_YEAR, (s.l % 12 + 1).cast("int"), F.lit(1))
    turned = lambda left, right: permute(left, right, sizes, key, "month_first_date", lambda s: s)
    exists = lambda s: s.r + FIRST_CLEAR_DAY <= F.dayofmonth(F.last_day(first(s)))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_TURNS)), turned((F.year(day) - FIRST_YEAR) * 12 + F.month(day) - 1, F.dayofmonth(day) - FIRST_CLEAR_DAY),
                        lambda s, _: F.when(exists(s), s).otherwise(turned(s.l, s.r)),
                        lambda s: F.date_format(F.date_add(first(s), (s.r + FIRST_CLEAR_DAY - 1).cast("int")), "MM/dd/yyyy"))
    return F.when(F.year(day).between(FIRST_YEAR, FIRST_YEAR + 399) & (F.dayofmonth(day) >= FIRST_CLEAR_DAY), found)


def letters(text: Column, alphabets: tuple[str, ...], key: str, kind: str) -> Column:
    """Permute a text without regard to case; all upper case stays all upper case."""
    return let(permute_letters(F.lower(text), alphabets, key, kind),
               lambda new: F.when(text == F.upper(text), F.upper(new)).otherwise(new))


def email(value: Column, key: str) -> Column:
    """Keeps the domain."""
    name = F.substring_index(value, "@", 1)
    return F.concat(letters(name, (LETTERS, DIGITS), key, "email"), F.substr(value, F.length(name) + 1))


def credential(value: Column, key: str) -> Column:
    """Keeps the word before the value."""
    secret = F.regexp_extract(value, "([0-9a-f]+|[0-9A-F]+)$", 1)
    return F.concat(F.left(value, F.length(value) - F.length(secret)), letters(secret, (HEX,), key, "credential"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check stays as it is."""
    makers = {"email": email, "credential": credential, "ipv4": ipv4, "phone": phone, "ssn": ssn,
              "iso_date": lambda v, k: date(v, k, "yyyy-MM-dd"),
              "slashed_date": lambda v, k: F.coalesce(date(v, k, "dd/MM/yyyy"), month_first_date(v, k)),
              "dotted_date": lambda v, k: date(v, k, "dd.MM.yyyy"),
              "dashed_date": lambda v, k: date(v, k, "dd-MM-yyyy"), "card": card}
    found = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        found = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), makers[kind](value, key)).otherwise(found)
    return F.coalesce(found, value)


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every value of ``PATTERNS`` replaced by its pseudonym under ``key``.

    The length stays the same except for IPv4 addresses and dates without leading zeros. NULL stays NULL, and text without such
    values stays as it is. The key is part of the query plan: treat logs of plans as secret.
    """
    between = F.split(text, ANY, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    woven = F.zip_with(between, values, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(SIGN) & text.rlike(ANY), F.array_join(woven, "")).otherwise(text)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; rows and other columns stay."""
    return documents.withColumn("text", pseudonymised(F.col("text"), key))
