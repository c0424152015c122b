"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass their format's own test (card numbers, phone numbers, social
security numbers, network addresses) and calendar dates are replaced by other
valid values of the same format.  A keyed Feistel network permutes the values
of each format: equal values get equal pseudonyms in all documents, different
values different ones, and without the key they can't be turned back.  Mail
addresses and long hexadecimal secrets have no numeric range; they are replaced
by keyed digests of the same look.

Everything is a built-in expression on the text's own row; no value leaves it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import bind
from ledgerlens.sources.tables import table_path

ROUNDS = 8
#: Session setting that holds the secret key.
KEY_SETTING = "spark.ledgerlens.pseudonym.key"
#: Country codes of one and of two digits; all others have three.
COUNTRY_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Each kind's pattern, in the order in which they are tried at a place.
PATTERNS = {
    "mail": r"[\p{L}\p{N}_.+\-]{1,64}@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?=[a-f]*\d)[0-9a-f]{32,64}(?![0-9A-Za-z])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": r"(?<![\d\-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d\-])",
    "security": r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "phone": r"\+\d{1,3}[ \-]?(?:\(\d{2,4}\)|\d{2,4})[ \-]?\d{3,4}[ \-]?\d{3,5}(?!\d)",
    "card": r"(?<![\d.\-])(?:\d{4}[ \-]){3}\d{1,7}(?![\d\-])|(?<![\d.\-])\d{13,19}(?![\d\-])",
}
ANY_PATTERN = "|".join(PATTERNS.values())

_FIRST_DAY, _DAYS, _DAY_SIDE = "1900-01-01", 73_049, 271


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """A keyed permutation of the pairs below (left_size, right_size), as a struct (l, r) of longs.

    Each round adds a keyed digest of one side to the other side, modulo its
    size, so it can be undone only by someone who can compute the digest.
    """

    def digest(side: Column, turn: Column, size: Column) -> Column:
        text = F.concat_ws("/", key, turn, size, side)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long") % size

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        l, r = pair["l"], pair["r"]
        return F.struct(
            F.when(even, (l + digest(r, i, left_size)) % left_size).otherwise(l).alias("l"),
            F.when(even, r).otherwise((r + digest(l, i, right_size)) % right_size).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: Column) -> Column:
    """Another string of as many digits (2 to 36), one to one for each length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    powers = F.array(*(F.lit(10**n).cast("long") for n in range(19)))
    sides = feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), F.get(powers, half), F.get(powers, rest), key)
    return bind(sides, lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), rest, "0")))


def check_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right, the last included, doubled and reduced to one digit."""
    places = F.split(F.reverse(digits), "")
    return F.aggregate(
        F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))),
        F.lit(0),
        lambda a, d: a + d,
    )


def _check_digit(payload: Column) -> Column:
    return ((10 - check_sum(payload) % 10) % 10).cast("string")


def _into(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    filled = F.aggregate(
        F.split(form, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda a, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(a["text"], digits.substr(a["next"], F.lit(1))).alias("text"), (a["next"] + 1).alias("next"))).otherwise(
            F.struct(F.concat(a["text"], c).alias("text"), a["next"].alias("next"))
        ),
    )
    return filled["text"]


def _card(found: Column, key: Column) -> Column:
    def replaced(digits: Column) -> Column:
        payload = F.substring(digits, 1, 18).substr(F.lit(1), F.length(digits) - 1)
        valid = F.length(digits).between(13, 19) & (_check_digit(payload) == F.right(digits, F.lit(1)))
        return F.when(valid, bind(permute_digits(payload, key), lambda p: _into(found, F.concat(p, _check_digit(p))))).otherwise(found)

    return bind(F.regexp_replace(found, "[^0-9]", ""), replaced)


def _phone(found: Column, key: Column) -> Column:
    """Another number of the same country, however the digits are set apart."""

    def replaced(digits: Column) -> Column:
        country = F.regexp_extract(digits, f"^(?:{COUNTRY_CODE})", 0)
        own = digits.substr(F.length(country) + 1, F.length(digits))
        return _into(found, F.concat(country, permute_digits(own, F.concat_ws("/", key, country))))

    return bind(F.regexp_replace(found, "[^0-9]", ""), replaced)


def _security(found: Column, key: Column) -> Column:
    """Another valid number: areas are 001 to 899 without 666; no group or serial is all zeros."""
    area, group, serial = (F.substring(found, *part).cast("long") for part in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = area - 1 - (area > 666).cast("long")

    def written(s: Column) -> Column:
        new_area = F.floor(s["l"] / 99) + 1
        new_area = new_area + (new_area >= 666).cast("long")
        parts = ((new_area, 3), (s["l"] % 99 + 1, 2), (s["r"] + 1, 4))
        return F.concat_ws("-", *(F.lpad(n.cast("string"), width, "0") for n, width in parts))

    sides = feistel(rank * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9_999), key)
    return F.when(valid, bind(sides, written)).otherwise(found)


def _address(found: Column, key: Column) -> Column:
    def replaced(part: Column) -> Column:
        octet = [F.get(part, F.lit(i)).cast("long") for i in range(4)]
        sides = feistel(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], F.lit(65_536), F.lit(65_536), key)
        return bind(sides, lambda s: F.concat_ws(".", *(x.cast("string") for side in (s["l"], s["r"]) for x in (F.floor(side / 256), side % 256))))

    return bind(F.split(found, r"\."), replaced)


def _date(found: Column, key: Column) -> Column:
    """Another day of the years 1900 to 2099.

    The permutation covers a few more numbers than there are days; a result
    past the last day is permuted again until it is a day.
    """

    def permuted(day: Column) -> Column:
        sides = feistel(F.floor(day / _DAY_SIDE), day % _DAY_SIDE, F.lit(_DAY_SIDE), F.lit(_DAY_SIDE), key)
        return bind(sides, lambda s: s["l"] * _DAY_SIDE + s["r"])

    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(12)), permuted(day), lambda d, _: F.when(d < _DAYS, d).otherwise(permuted(d)))
    return F.coalesce(F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), walked.cast("int")), "yyyy-MM-dd"), found)


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of ANY_PATTERN; a number that fails its format's test stays."""

    def is_kind(kind: str) -> Column:
        return found.rlike(f"^(?:{PATTERNS[kind]})$")

    def own(kind: str) -> Column:
        return F.lit(f"{key}/{kind}")

    digest = F.sha2(F.concat_ws("/", own("digest"), found), 256)
    return (
        F.when(found.contains("@"), F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@mail.invalid")))
        .when(is_kind("secret"), digest.substr(F.lit(1), F.length(found)))
        .when(is_kind("address"), _address(found, own("address")))
        .when(is_kind("date"), _date(found, own("date")))
        .when(is_kind("security"), _security(found, own("security")))
        .when(found.startswith("+"), _phone(found, own("phone")))
        .otherwise(_card(found, own("card")))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in the whole ``text`` of each row; add n_replaced.

    ``key`` is a secret; the same key gives the same pseudonyms in every run.
    Texts without personal data, null and empty ones included, stay as they
    are with n_replaced 0.  A column n_replaced is replaced; others stay, and
    rows keep their number and order of columns.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(ANY_PATTERN), F.lit(0))

    def rebuilt(matches: Column) -> Column:
        new = F.transform(matches, lambda m: pseudonym(m, key))
        return bind(
            new,
            lambda n: F.struct(
                F.array_join(F.flatten(F.zip_with(F.split(text, ANY_PATTERN, -1), n, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "").alias("text"),
                F.size(F.filter(F.arrays_zip(matches.alias("old"), n.alias("new")), lambda p: p["old"] != p["new"])).alias("n"),
            ),
        )

    touched = F.when(text.rlike("[0-9@]") & text.rlike(ANY_PATTERN), bind(found, rebuilt))
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "n_replaced"]
    held = documents.select(*columns, touched.alias("text with pseudonyms"))
    new_text = F.coalesce(F.col("`text with pseudonyms`.text"), text).alias("text")
    return held.select(*(new_text if c == "text" else F.col(f"`{c}`") for c in held.columns[:-1]), F.coalesce(F.col("`text with pseudonyms`.n"), F.lit(0)).cast("long").alias("n_replaced"))


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``KEY_SETTING``; without one, a new key, whose pseudonyms link texts of one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data."""
    return pseudonymise(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"), secret_key(spark))
