"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, phone numbers, payment cards, IBANs, network addresses, dates
and credentials are found by pattern and checked (card and IBAN check digits,
real dates, address ranges).  Each value becomes a row of symbols, such as
digits or letters, which a keyed Feistel network permutes within its format.
The permutation is one to one, so equal values get equal pseudonyms in every
document and different values stay different.  All of it is built-in functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
# Pseudonyms agree between runs that have the same secret here.
KEY_SETTING = "spark.chronostar.pseudonymKey"
# Days from 1900-01-01 that dates are permuted among: 270 times 270, until August 2099.
DATE_SIDE = 270
FIRST_DAY = "1900-01-01"

# Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBANS = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"(?!\w)" for n, names in IBAN_LENGTHS.items())

# Where a number ends that no other value goes on from.
END = r"(?![\w-]|\.\w)"
FOURS = "[0-9]{4}(?:[ -][0-9]{4}){3}"
# Cards as they are printed: in fours, with up to three more numbers of four digits or
# one of three that stand beside them; in 4, 6 and 4 or 5 digits; and without gaps.
CARDS = FOURS + "(?:(?:[ -][0-9]{4}){1,3}" + END + "(?![ -][0-9]{4}" + END + ")|[ -][0-9]{3}" + END + r")?(?![\w-])|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}(?![\w-])|[0-9]{13,19}(?![\w-])"

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# What each kind of value looks like in a text, tried in this order.  IBANs of other
# countries and cards with other gaps are taken as far as they go.
PATTERNS = {
    "email": r"[\w\p{L}.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?:AKIA[0-9A-Z]{16}|(?:[Tt]oken|TOKEN|[Pp]assword|PASSWORD|[Ss]ecret|SECRET|[Aa]pi_key|API_KEY)\s{0,2}[=:]\s{0,2}\"?[\w+/-]{8,})(?!\w)",
    "iban": IBANS + r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "date": r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}|(?:" + MONTHS + r") [1-3]?[0-9], [0-9]{4})(?![\w-])",
    "address": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?\w)",
    "address6": r"(?=[A-Fa-f:]{0,38}[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "phone": r"(?:(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?!\w)|\+[0-9]{1,3}[ .-][0-9](?:[ .-]?[0-9]{2,4}){3,4}(?!\w)|[0-9]{3}-[0-9]{2,3}-[0-9]{4}(?![\w-])"
    + r"|0[1-9](?:[ .-]?[0-9]{2}){4}(?![\w-]|[ .][0-9]{2}(?![0-9]))|[2-9][0-9]{2}(?: [0-9]{3} |\.[0-9]{3}\.)[0-9]{4}(?![\w-]|[ .][0-9]))",
    "card": CARDS + "|(?!(?:[0-9]{1,18}+[ -]){1,12}(?:" + CARDS + "))[0-9](?:[ -]?[0-9]){12,18}" + END,
}
# A value starts where no word goes on; one that starts otherwise than an address
# of mail starts with one of few characters.
ANY = r"(?<![\w\p{L}.%+-])(?:" + PATTERNS["email"] + r"|(?=[0-9+(A-Za-fps-t])(?:" + "|".join(p for k, p in PATTERNS.items() if k != "email") + "))"
# A text without any of these characters holds no value.
HINT = "[0-9@=:]"
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "dd/MM/yyyy", ",": "MMMM d, yyyy"}
# Steps in which a date with the month first finds one that can't be read with the day first.
WALK = 48
# What a phone number keeps: the country, or the kind of line of a national number in pairs.
DIALLED_FIRST = r"^(?:\+[0-9]{1,3}(?=[ .(-])|0[1-9](?=(?:[ .-]?[0-9]{2}){4}$))"


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted(symbols: Column, sizes: Column, key: str, kind: str) -> Column:
    """Feistel network over an array of numbers, each below the number in ``sizes``.

    Rounds change the even and the odd places in turn, by amounts that a keyed
    hash of the other places gives.
    """

    def turn(state: Column, number: Column) -> Column:
        fixed = F.filter(state, lambda x, i: i % 2 != number % 2)
        seed = F.concat_ws(",", F.lit(key), F.lit(kind), number.cast("string"), F.array_join(F.transform(fixed, lambda x: x.cast("string")), ","))
        amount = lambda i: F.conv(F.sha2(F.concat_ws(",", seed_of(i), (i / 16).cast("int").cast("string")), 512).substr((i % 16) * 8 + 1, F.lit(8)), 16, 10).cast("long")
        seed_of = lambda i: seed
        return F.transform(state, lambda x, i: F.when(i % 2 == number % 2, F.pmod(x + amount(i), sizes[i])).otherwise(x))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, turn)


def permuted_text(text: Column, key: str, kind: str) -> Column:
    """Permute digits among digits and ASCII letters among letters of their case."""
    sort = lambda c: F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65)
    keeps = lambda chars: F.filter(chars, lambda c: sort(c).isNotNull())

    def write(chars: Column) -> Column:
        used = keeps(chars)
        found = permuted(F.transform(used, lambda c: (F.ascii(c) - sort(c)).cast("long")), F.transform(used, lambda c: F.when(sort(c) == 48, 10).otherwise(26).cast("long")), key, kind)
        return let(found, lambda new: F.array_join(F.transform(chars, lambda c, i: F.when(sort(c).isNull(), c).otherwise(F.char(sort(c) + new[F.size(keeps(F.slice(chars, 1, i + 1))) - 1]))), ""))

    return let(F.split(text, ""), write)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; ``doubled`` tells which places from the right count twice (0: the last)."""
    places = F.transform(F.reverse(F.split(digits, "")), lambda c, i: c.cast("int") * F.when(i % 2 == doubled, 2).otherwise(1))
    return F.aggregate(places, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x))


def is_digit(c: Column) -> Column:
    return c.between("0", "9")


def refilled(shape: Column, digits: Column, written=is_digit) -> Column:
    """Write digits, or what else counts as ``written``, over those of a text that has separators."""
    before = lambda chars, i: F.size(F.filter(F.slice(chars, 1, i + 1), written))
    return let(F.split(shape, ""), lambda chars: F.array_join(F.transform(chars, lambda c, i: F.when(written(c), digits.substr(before(chars, i), F.lit(1))).otherwise(c)), ""))


def card(value: Column, key: str) -> Column:
    """Other digits with a right check digit; numbers that fail the check stay.

    Of several numbers side by side, the first four times four digits that pass
    are the card.
    """
    plain = lambda number: F.regexp_replace(number, "[^0-9]", "")
    body = lambda digits: digits.substr(F.lit(1), F.length(digits) - 1)
    check = lambda new: F.concat(new, F.pmod(-luhn_sum(new, 0), F.lit(10)).cast("string"))
    other = lambda number: refilled(number, let(let(permuted_text(body(plain(number)), key, "card"), check), lambda x: x))
    numbers = F.concat(F.regexp_extract_all(value, F.lit(f"(?<![0-9])(?=({FOURS})(?![0-9]))"), F.lit(1)), F.array(value))
    valid = F.filter(numbers, lambda number: luhn_sum(plain(number), 1) % 10 == 0)
    return let(F.get(valid, F.lit(0)), lambda number: F.when(number.isNotNull(), F.replace(value, number, other(number))).otherwise(value))


def iban_rest(text: Column) -> Column:
    """The number modulo 97 that an IBAN's characters, country last, stand for."""
    number = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(text, ""), F.lit(0), lambda rest, c: (rest * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)


def iban(value: Column, key: str) -> Column:
    """Another account with right check digits; what fails the check stays."""

    def change(plain: Column) -> Column:
        country, account = plain.substr(1, 2), plain.substr(F.lit(5), F.length(plain))
        valid = iban_rest(F.concat(account, country, plain.substr(3, 2))) == 1
        new = let(permuted_text(account, key, "iban"), lambda other: F.concat(country, F.lpad((98 - iban_rest(F.concat(other, country, F.lit("00")))).cast("string"), 2, "0"), other))
        return F.when(valid, refilled(value, new, lambda c: c != " ")).otherwise(value)

    return let(F.regexp_replace(value, " ", ""), change)


def date(value: Column, key: str) -> Column:
    """Another real date in the same notation; impossible and far dates stay.

    A date with the month first counts as such where it can't have the day first.  It is
    permuted until that holds of the new date too, so no two dates get the same text.
    """
    sides = F.array(F.lit(DATE_SIDE), F.lit(DATE_SIDE)).cast("array<bigint>")
    first = F.lit(FIRST_DAY).cast("date")
    other = lambda day: let(permuted(F.array((day / DATE_SIDE).cast("long"), (day % DATE_SIDE).cast("long")), sides, key, "date"), lambda new: (new[0] * DATE_SIDE + new[1]).cast("int"))
    later = lambda day: F.date_add(first, day)
    walked = lambda day: F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), other(day), lambda at, _: F.when(F.dayofmonth(later(at)) <= 12, other(at)).otherwise(at))

    def written(pattern: str, change=other, otherwise: Column = value) -> Column:
        day = F.date_diff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first)
        return let(day, lambda day: F.when(day.between(0, DATE_SIDE**2 - 1), F.date_format(later(change(day)), pattern)).when(day.isNull(), otherwise).otherwise(value))

    out = value
    for sign, pattern in DATE_FORMATS.items():
        out = F.when(value.contains(sign), written(pattern, otherwise=written("MM/dd/yyyy", walked) if sign == "/" else value)).otherwise(out)
    return out


def address(value: Column, key: str) -> Column:
    """Another network address; numbers over 255 are none and stay."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    new = let(permuted(parts, F.array_repeat(F.lit(256).cast("long"), 4), key, "address"), lambda x: F.array_join(F.transform(x, lambda n: n.cast("string")), "."))
    return F.when(F.forall(parts, lambda x: x < 256), new).otherwise(value)


def address6(value: Column, key: str) -> Column:
    """Another network address in hexadecimal groups of the same lengths."""
    digits = F.regexp_replace(F.lower(value), ":", "")
    numbers = F.transform(F.split(digits, ""), lambda c: F.conv(c, 16, 10).cast("long"))
    new = let(permuted(numbers, F.transform(numbers, lambda _: F.lit(16).cast("long")), key, "address6"), lambda x: F.array_join(F.transform(x, lambda n: F.lower(F.hex(n))), ""))
    text = let(new, lambda other: refilled(value, other, lambda c: c != ":"))
    return F.when(value.rlike("[A-F]"), F.upper(text)).otherwise(text)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that a pattern has found."""
    named = r"^(?:AKIA|\w+\s*[=:]\s*\"?)"
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    host = F.substring_index(value, "@", -1)
    top = F.substring_index(host, ".", -1)
    mail = F.concat(permuted_text(F.substring_index(value, "@", 1), key, "name"), F.lit("@"), permuted_text(host.substr(F.lit(1), F.length(host) - F.length(top) - 1), key, "host"), F.lit("."), top)
    secret = F.concat(F.regexp_extract(value, named, 0), permuted_text(F.regexp_replace(value, named, ""), key, "secret"))
    rest = F.regexp_replace(value, DIALLED_FIRST, "")
    phone = let(permuted_text(F.regexp_replace(rest, "[^0-9]", ""), key, "phone"), lambda digits: F.concat(F.regexp_extract(value, DIALLED_FIRST, 0), refilled(rest, digits)))
    return (
        F.when(value.contains("@"), mail).when(whole("secret"), secret).when(whole("iban"), iban(value, key)).when(whole("date"), date(value, key))
        .when(whole("address"), address(value, key)).when(whole("address6"), address6(value, key)).when(whole("phone"), phone).otherwise(card(value, key))
    )


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym.

    Null stays null; a text without such values is returned as it is.  Texts
    are handled whole, however long.
    """
    gaps = F.split(text, ANY, -1)
    new = F.zip_with(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(1))), lambda value, gap: F.concat(pseudonym(value, key), F.coalesce(gap, F.lit(""))))
    return F.when(text.rlike(HINT) & text.rlike(ANY), F.concat(gaps[0], F.array_join(new, ""))).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The secret key in the session's settings.  Where none is set, the session draws one:
    its pseudonyms agree with each other, and nobody can take them back later."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def private_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal values replaced, by the session's key."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", pseudonymize(F.col("text"), session_key(spark)).alias("text"))
