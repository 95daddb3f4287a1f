"""Replaces personal data by pseudonyms of the same format, so that equal values stay linked.

Numbers and dates that pass their checks are encrypted within their format by a keyed Feistel network: a card
number becomes another valid card number, a date another date. The mapping is one to one for each kind and
key, so equal values stay equal and different values different, in every document and every run. E-mail names
and secret keys, which have no number to permute, become keyed digests of them.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

_EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_SECRET = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
_ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
_DATE = (r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"
         r"|(?<![0-9]|[0-9][./-])[0-3]?[0-9](?:\.[0-3]?[0-9]\.|/[0-3]?[0-9]/|-[0-3]?[0-9]-)(?:19|20)[0-9]{2}(?![0-9]|[./-][0-9])")
_PHONE = r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:(?:[ .-][0-9]{2}){4}|(?:[ .-]?[0-9]{2,4}){2,3})(?![0-9])"
_CARD = r"(?<![0-9])(?:[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7})(?![0-9])"
#: Without a country code: an area in brackets, a leading zero, or the groups that are usual in America and Spain.
_NATIONAL = (r"(?<![0-9+]|[0-9][.,/-])(?:\([0-9]{2,5}\)[ .-]?[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
             r"|0[1-9](?:[0-9]{8}|(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})"
             r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,8}(?:[ -][0-9]{2,4}){0,2}"
             r"|[2-9][0-9]{2}[.-][0-9]{3}[.-][0-9]{4}"
             r"|[6-9][0-9]{2}(?: [0-9]{2}){3}|[89][0-9] [0-9]{3}(?: [0-9]{2}){2})(?![0-9]|[.,/-][0-9])")
_IBAN = r"(?=[A-Z]{2}[0-9])(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?![0-9A-Za-z])"
#: Names of the months in English, German, French and Spanish.
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December",
          "Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August", "September", "Oktober", "November", "Dezember",
          "janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre", "novembre", "décembre",
          "enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre")
_MONTH = "(?:" + "|".join(sorted(set(MONTHS), key=lambda m: (-len(m), m))) + ")"
_NAMED_DATE = (rf"(?<![0-9]|[0-9][./-])[0-3]?[0-9](?:\.? | de ){_MONTH}(?: | de )(?:19|20)[0-9]{{2}}(?![0-9])"
               rf"|(?=[ADFJMNOS])(?<!\w){_MONTH} [0-3]?[0-9], (?:19|20)[0-9]{{2}}(?![0-9])")
#: All kinds start with a digit, a bracket or a plus sign, or where no letter or digit comes before. Most places in a text are
#: inside of words, and this rules them out before every kind is tried there.
_START = r"(?=[0-9(+]|(?<![0-9A-Za-z])[\w.-])"
#: In order of precedence where two kinds could start at the same place.
PERSONAL = _START + "(?:" + "|".join((_EMAIL, _SECRET, _IBAN, _ADDRESS, _NAMED_DATE, _DATE, _PHONE, _CARD, _NATIONAL)) + ")"

_FIRST_DAY = datetime.date(1900, 1, 1)
_DAYS = (datetime.date(2100, 1, 1) - _FIRST_DAY).days
_SIDE = 271  # the smallest square that holds all days
_FEW_MOVES = 8


def permuted(value: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """Maps the numbers below ``high * low`` one to one onto themselves. Each round adds a keyed digest of one
    half of the number to the other half, which can be undone, so no two numbers meet."""

    def digest(half: Column, i: Column) -> Column:
        told = F.concat_ws("|", F.lit(key), F.lit(kind), high, low, i, half)
        return F.conv(F.substring(F.sha2(told, 256), 1, 14), 16, 10).cast("long")

    def one_round(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((s.a + digest(s.b, i)) % high).alias("a"), s.b.alias("b"))).otherwise(
            F.struct(s.a.alias("a"), ((s.b + digest(s.a, i)) % low).alias("b")))

    value = value.cast("long")
    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round, lambda s: s.a * low + s.b)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, at most 18."""
    size = F.length(digits)
    high = F.rpad(F.lit("1"), (1 + F.floor(size / 2)).cast("int"), F.lit("0")).cast("long")
    low = F.rpad(F.lit("1"), (1 + size - F.floor(size / 2)).cast("int"), F.lit("0")).cast("long")
    return F.lpad(permuted(digits, high, low, key, kind).cast("string"), size, F.lit("0"))


def luhn_sum(digits: Column) -> Column:
    """Sum by which card numbers are checked: a multiple of ten if the last digit is right."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``; all other characters stay."""
    def place(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(s.text, F.when(is_digit, F.substring(digits, s.i, F.lit(1))).otherwise(c)).alias("text"),
                        (s.i + is_digit.cast("int")).alias("i"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("i"))
    return F.aggregate(F.split(text, ""), start, place, lambda s: s.text)


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, _refilled(found, F.concat(body, check.cast("string"))))


def _phone(found: Column, key: str) -> Column:
    """Keeps the country code."""
    code = F.regexp_extract(found, r"^\+[0-9]{1,3}(?=[ .(-])|^\+[0-9]", 0)
    number = F.substring(found, F.length(code) + 1, F.length(found))
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.when(F.length(digits).between(7, 14), F.concat(code, _refilled(number, permuted_digits(digits, key, "phone"))))


def _national(found: Column, key: str) -> Column:
    """Keeps the first digit, which is the leading zero where there is one."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    first, rest = F.substring(digits, 1, 1), F.substring(digits, F.lit(2), F.length(digits) - 1)
    return F.when(F.length(digits).between(8, 14), _refilled(found, F.concat(first, permuted_digits(rest, key, "national"))))


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    side = F.lit(1 << 16).cast("long")
    new = permuted(value, side, side, key, "address")
    parts = [F.shiftright(new, shift).bitwiseAND(F.lit(255).cast("long")).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.array_max(octets) <= 255, F.concat_ws(".", *parts))


def _date_of(day: Column) -> Column:
    return F.date_add(F.lit(_FIRST_DAY), day.cast("int"))


def _other_date(year: Column, month: Column, day_of_month: Column, key: str) -> Column:
    """An array with the pseudonym of a date, or null if there is no such date. It is the same for every way of writing the
    date. The array lets the date be worked out once and used several times.

    Days up to the 12th and later ones are permuted among themselves: 12/31/1984 can only be read with the month first, and
    its pseudonym has to be read the same way.
    """
    side = F.lit(_SIDE).cast("long")
    told = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day_of_month, 2, "0"))
    days = F.datediff(F.try_to_date(told, "yyyy-MM-dd"), F.lit(_FIRST_DAY)).cast("long")
    late = day_of_month.try_cast("int") > 12
    fits = lambda day: (day < _DAYS) & ((F.dayofmonth(_date_of(day)) > 12) == late)
    # A number that does not fit is moved on along the permutation, which leads back to the date itself in the end. At
    # least a third of all numbers fit, so that hundreds of moves always suffice. A few do nearly always, so these come first.
    def moved(day: Column, moves: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(moves)), day,
                           lambda day, _: F.when(fits(day), day).otherwise(permuted(day, side, side, key, "date")))

    soon = F.array(moved(permuted(days, side, side, key, "date"), _FEW_MOVES))
    fitting = F.transform(soon, lambda day: _date_of(F.when(fits(day), day).otherwise(moved(day, _SIDE * _SIDE - _DAYS + 1))))
    return F.when(days.isNotNull(), fitting)


def _date(found: Column, key: str) -> Column:
    """Keeps the order of day, month and year. The day comes before the month unless only the reverse is a date."""
    a, b, c = (F.get(F.split(found, "[./-]"), F.lit(i)) for i in range(3))
    year_first = F.length(a) == 4
    month_first = ~year_first & (b.try_cast("int") > 12)
    year, month = F.when(year_first, a).otherwise(c), F.when(month_first, a).otherwise(b)
    day_of_month = F.when(year_first, c).when(month_first, b).otherwise(a)

    def written(date: Column) -> Column:
        mark = F.regexp_extract(found, "[./-]", 0)
        d, m = (F.when(F.length(found) == 10, F.date_format(date, x + x)).otherwise(F.date_format(date, x)) for x in "dM")
        short = F.concat(F.when(month_first, m).otherwise(d), mark, F.when(month_first, d).otherwise(m), mark, F.date_format(date, "yyyy"))
        return F.when(year_first, F.date_format(date, "yyyy-MM-dd")).otherwise(short)

    return F.transform(_other_date(year, month, day_of_month, key), written)[0]


def _named_date(found: Column, key: str) -> Column:
    """Keeps the language of the month. Where English and German share a name, a dot after the day tells German."""
    name = F.regexp_extract(found, _MONTH, 0)
    names = F.array(*[F.lit(m) for m in MONTHS])
    german = found.rlike(r"^[0-9]+\.") & F.array_contains(F.slice(names, 13, 12), name)
    place = F.when(german, 12 + F.array_position(F.slice(names, 13, 12), name)).otherwise(F.array_position(names, name)).cast("int")
    month = (place - 1) % 12 + 1
    day = F.regexp_extract(found, "(?<![0-9])[0-9]{1,2}(?![0-9])", 0)

    def written(date: Column) -> Column:
        new_name = F.element_at(names, place - month + F.month(date))
        before, after = (F.split_part(found, name, F.lit(i)) for i in (1, 2))
        new_day = F.date_format(date, "d")
        return F.concat(F.regexp_replace(before, F.lit("^[0-9]+"), new_day), new_name,
                        F.regexp_replace(F.regexp_replace(after, F.lit("^ [0-9]+,"), F.concat(F.lit(" "), new_day, F.lit(","))),
                                         F.lit("[0-9]{4}$"), F.date_format(date, "yyyy")))

    return F.transform(_other_date(F.right(found, F.lit(4)), month.cast("string"), day, key), written)[0]


def _iban_rest(text: Column) -> Column:
    """Remainder by 97 of a text as a number, with letters counted from 10: what account numbers are checked by."""
    def add(total: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), total * 10 + c.try_cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _iban(found: Column, key: str) -> Column:
    """Keeps the country and all letters, which name the bank, and works out the check digits anew."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    digits = F.regexp_replace(account, "[^0-9]", "")
    # A permutation covers 18 digits at most.
    parts = [F.substring(digits, F.lit(start), F.lit(15)) for start in (1, 16)]
    new = F.concat(*[F.when(x == "", "").otherwise(permuted_digits(x, key, f"iban {i}")) for i, x in enumerate(parts)])
    check = F.lpad((98 - _iban_rest(F.concat(_refilled(account, new), country, F.lit("00")))).cast("string"), 2, "0")
    valid = _iban_rest(F.concat(account, F.substring(plain, 1, 4))) == 1
    return F.when(valid & (digits != ""), _refilled(found, F.concat(check, new)))


def _email(found: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 16)
    return F.concat(name, F.lit("@"), F.substring_index(found, "@", -1))


def _secret(found: Column, key: str) -> Column:
    new = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("secret"), F.lower(found)), 256), F.lit(1), F.length(found))
    return F.when(found == F.upper(found), F.upper(new)).otherwise(new)


KINDS: dict[str, tuple[str, Callable[[Column, str], Column]]] = {
    "email": (_EMAIL, _email), "secret": (_SECRET, _secret), "iban": (_IBAN, _iban), "address": (_ADDRESS, _address),
    "named date": (_NAMED_DATE, _named_date), "date": (_DATE, _date), "phone": (_PHONE, _phone), "card": (_CARD, _card),
    "national": (_NATIONAL, _national)}


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of a match of ``PERSONAL``; null if the match fails the checks of its kind."""
    new = F.lit(None).cast("string")
    for pattern, replace in reversed(KINDS.values()):
        new = F.when(found.rlike(f"^(?:{pattern})$"), replace(found, key)).otherwise(new)
    return new


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``n_replaced`` for every document.

    Whole texts are searched. Numbers that fail their checks stay as they are. A null text stays null, with
    nothing replaced. Whoever knows ``key`` can link pseudonyms to guessed values, so it has to stay secret.
    """
    # Every kind holds a digit or an @, which is quick to see; few texts do.
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
    found = documents.select("doc_id", "text", F.coalesce(found, F.array().cast("array<string>")).alias("found"))
    named = found.withColumn("new", F.transform("found", lambda x: pseudonym(x, key)))
    kept = F.zip_with("found", "new", lambda old, new: F.coalesce(new, old))
    text = F.array_join(F.zip_with(F.split("text", PERSONAL, -1), kept, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    n = F.size(F.filter("new", lambda x: x.isNotNull()))
    return named.select("doc_id", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"), n.alias("n_replaced"))
