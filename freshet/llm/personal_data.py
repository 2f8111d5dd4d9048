"""Finding personal data in text with column expressions only.

Regular expressions propose spans, validators confirm them (number ranges, digit
counts, the Luhn sum of cards, the mod-97 sum of bank accounts), and words just
before a span raise its score.  Kinds that are easily mistaken need such words.

Every pattern matches in one pass over a text of any length: repetitions that a
backtracking matcher would nest are written as single character classes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters before a span in which its context words may stand.
CONTEXT = 40
#: Score that a span needs.
LEAST_SCORE = 0.5
#: Stands for a dot between two letters, digits or hyphens while e-mail addresses are searched.
_DOT = "\x01"


class Kind(NamedTuple):
    name: str
    pattern: str
    sign: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(k % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, k: total + worth(k)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    plain = F.translate(account, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, k: Column) -> Column:
        sign = F.substring(turned, k, F.lit(1))
        number = F.when(sign.between("0", "9"), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


#: Kinds in the order in which spans with the same start are listed.
KINDS = (
    Kind("email", rf"(?:(?<![A-Za-z0-9._%+{_DOT}-])|\G)[A-Za-z0-9._%+{_DOT}-]++@[A-Za-z0-9-]++{_DOT}[A-Za-z0-9{_DOT}-]+", "@",
         lambda x: F.lit(True), 0.9, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda x: x.rlike(r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"),
         0.6, "address|server|host|login|adresse"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])", "",
         lambda x: luhn(_digits(x)), 0.7, "card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+",
         lambda x: F.length(_digits(x)).between(10, 15), 0.7, "phone|call|tel|mobile|fax|anruf"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", "",
         mod_97, 0.8, "iban|account|konto|compte|cuenta"),
    Kind("local_phone", r"(?<![0-9+] ?)\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9-])", "(",
         lambda x: F.lit(True), 0.4, "phone|call|tel|mobile|fax|anruf"),
)
#: Kinds that are listed whatever stands around them.
BASE = ("email", "ip", "card", "phone")


def _spans_of(text: Column, kind: Kind, place: int) -> Column:
    """Spans of one kind: the pieces between matches tell where each match stands."""
    if kind.name == "email":
        text = F.regexp_replace(F.translate(text, _DOT, " "), r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit"))
    none = "array<struct<start:int,place:int,end:int,hit:string,before:string>>"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(F.coalesce(piece["hit"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), piece["hit"].alias("hit"),
                        F.right(piece["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(span))).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("out"))
    found = F.aggregate(pieces, first, step, lambda state: state["out"])
    valid = F.filter(found, lambda x: kind.valid(x["hit"]))
    near = F.transform(valid, lambda x: F.struct(
        x["start"].alias("start"), x["place"].alias("place"), x["end"].alias("end"), F.lit(kind.name).alias("kind"),
        (F.lit(kind.score) + F.when(F.lower(x["before"]).rlike(rf"\b({kind.context})"), 0.1).otherwise(0.0)).alias("score"),
    ))
    kept = near if kind.name in BASE else F.filter(near, lambda x: x["score"] >= LEAST_SCORE)
    digits = "[0-9][ -]?[0-9]" if kind.name == "card" else "[0-9]{2}"
    possible = F.contains(text, F.lit("@" if kind.name == "email" else kind.sign)) if kind.sign else text.rlike(digits)
    return F.when(possible, kept).otherwise(F.array().cast("array<struct<start:int,place:int,end:int,kind:string,score:double>>"))


def personal_data(text: str | Column) -> Column:
    """All spans of personal data in a text column, by start, then by kind.

    An array of structs with ``start`` and ``end`` (code points, end exclusive),
    ``kind`` and ``score`` (0 to 1).  Null and empty texts have none.  Matches of
    one kind don't overlap, those of different kinds may.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_sort(F.concat(*(_spans_of(text, kind, k) for k, kind in enumerate(KINDS))))


def listed(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
