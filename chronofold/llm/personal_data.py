"""Personal data in texts: patterns propose, checksums confirm, nearby words
adjust the score.

Built-in SQL functions only; the work is one pass over the texts without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.llm.common import table
from chronofold.llm.spans import count_of, find_spans, in_order, listed, of_kinds

# Possessive repeats (++) keep the matches of the plain ones, since what
# follows can never start inside them, and take linear time on long runs. An
# address is only looked for where a run of its characters starts: at a
# boundary or right behind the match before (\G).
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# At least 12 digits: a shorter run can't hold a card number.
CARD = r"[0-9](?:[\x20-]?+[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account(length: int, countries: str) -> str:
    """Pattern of one length: groups of four, the last one shorter, with or
    without single spaces between them."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


IBAN = f"(?:{'|'.join(_account(*item) for item in ACCOUNT_LENGTHS.items())})(?![A-Za-z0-9])"
# Only the first four characters are matched, so that a number is still found
# if it starts within something that looks like one but fails the checksum.
IBAN_START = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?={IBAN})[A-Z0-9]{{4}}"
BASE_KINDS = ("email", "ip", "card", "phone")

# Words that raise a finding's score when they stand close to it.
CONTEXT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "credit", "visa", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
}
NEAR = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def mod97(account: Column) -> Column:
    """True if an international account number passes its checksum: with the
    first four characters at the end and letters read as 10 to 35, the
    remainder by 97 is 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


def _scored(kind: str, base: float, confirmed):
    """Keeps confirmed matches; a context word within 40 characters adds 0.2."""

    def score(match: Column, before: Column, after: Column) -> Column:
        around = F.lower(F.concat_ws(" ", F.right(before, F.lit(NEAR)), F.left(after, F.lit(NEAR))))
        near = F.lit(False)
        for word in CONTEXT[kind]:
            near = near | around.contains(word)
        return F.when(confirmed(match), F.when(near, base + 0.2).otherwise(base))

    return score


def account_spans(text: Column) -> Column:
    """The international account numbers of a text that have their country's
    length and pass the mod-97 check."""
    score = _scored("iban", 0.8, mod97)

    def whole(s: Column) -> Column:
        size = F.length(F.regexp_extract(F.substring(text, s["start"] + 1, F.lit(50)), f"^{IBAN}", 0))
        return s.withField("end", s["start"] + size)

    def scored(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - NEAR, F.lit(0)) + 1, F.least(s["start"], F.lit(NEAR)))
        number = F.substring(text, s["start"] + 1, s["end"] - s["start"])
        return s.withField("score", score(number, before, F.substring(text, s["end"] + 1, F.lit(NEAR))))

    starts = find_spans(text, IBAN_START, "iban", 4, lambda hit, before, after: F.lit(0.0))
    return F.filter(F.transform(F.transform(starts, whole), scored), lambda s: s["score"].isNotNull())


def personal_spans(text: Column) -> Column:
    """The personal data of a text: an array of (start, rank, end, kind, score)
    by start, then in the order email, ip, card, phone, iban. A null text
    counts as empty. Spans of different kinds may overlap.

    Parts of an ip are at most 255, card numbers have 12 to 19 digits and
    pass the Luhn check, phone numbers have 9 to 15 digits, account numbers
    have their country's length and pass the mod-97 check."""
    text = F.coalesce(text, F.lit(""))
    size = lambda m: F.length(_digits(m))
    in_byte = lambda m: F.forall(
        F.split(m, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3
    ) & F.forall(F.split(m, r"\."), lambda part: F.right(part, F.lit(4)).cast("int") <= 255)
    return in_order(
        [
            find_spans(text, EMAIL, "email", 0, _scored("email", 0.8, lambda m: F.lit(True)), text.contains("@")),
            find_spans(text, IP, "ip", 1, _scored("ip", 0.6, in_byte)),
            find_spans(
                text,
                CARD,
                "card",
                2,
                _scored("card", 0.7, lambda m: size(m).between(12, 19) & F.call_function("luhn_check", _digits(m))),
            ),
            find_spans(
                text, PHONE, "phone", 3, _scored("phone", 0.6, lambda m: size(m).between(9, 15)), text.contains("+")
            ),
            account_spans(text),
        ]
    )


def redact(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with every personal span that scores at least ``least``
    replaced by its kind in brackets, such as [email]. Overlapping spans become
    one, named after the first. Texts without findings, null ones included,
    stay as they are; other columns are kept."""
    spans = F.filter(F.col("_spans"), lambda s: s["score"] >= least)

    def join_overlaps(seen: Column, s: Column) -> Column:
        last = F.element_at(seen, -1)
        merged = F.struct(
            last["start"].alias("start"),
            last["rank"].alias("rank"),
            F.greatest(last["end"], s["end"]).alias("end"),
            last["kind"].alias("kind"),
            last["score"].alias("score"),
        )
        head = F.slice(seen, 1, F.greatest(F.size(seen) - 1, F.lit(0)))
        return F.when((F.size(seen) > 0) & (s["start"] < F.get(seen, F.size(seen) - 1)["end"]), F.concat(head, F.array(merged))).otherwise(
            F.concat(seen, F.array(s))
        )

    empty = F.filter(F.col("_spans"), lambda s: F.lit(False))
    whole = docs.withColumn("_spans", personal_spans(F.col("text"))).withColumn(
        "_spans", F.aggregate(spans, empty, join_overlaps)
    )
    pieces = F.transform(
        F.col("_spans"),
        lambda s, i: F.concat(
            F.substring(
                F.col("text"),
                F.when(i == 0, 0).otherwise(F.get(F.col("_spans"), i - 1)["end"]) + 1,
                s["start"] - F.when(i == 0, 0).otherwise(F.get(F.col("_spans"), i - 1)["end"]),
            ),
            F.lit("["),
            s["kind"],
            F.lit("]"),
        ),
    )
    rest = F.substring(F.col("text"), F.element_at("_spans", -1)["end"] + 1, F.length("text"))
    return whole.withColumn(
        "text", F.when(F.size("_spans") > 0, F.concat(F.concat_ws("", pieces), rest)).otherwise(F.col("text"))
    ).drop("_spans")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: doc_id, the number of addresses, ips,
    cards and phones, a digest of these spans, and all spans with scores."""
    found = table(spark, base, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of_kinds(F.col("found"), BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )
