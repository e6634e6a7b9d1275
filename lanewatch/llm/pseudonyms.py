"""Replace personal numbers, dates and mail names by keyed pseudonyms of the same format.

Each value that passes its check (Luhn digit, octet range, calendar date, ...) is read as an
integer and permuted inside its own domain by a keyed Feistel network. The result has the
same length, separators and validity as the original, and a card number keeps its first digit. A
permutation never merges two values of one format, and equal values get equal pseudonyms in every
document, so records stay linkable. Only dates with the month first may meet one with the day first.

All work is done by column expressions, document by document; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.expressions import bind

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DATE = (
    r"(?<![0-9A-Za-z./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}"
    r"|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9A-Za-z]|[./-][0-9])"
)
ADDRESS = r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|\.[0-9])"
SOCIAL = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])"
CARD = r"(?<![0-9A-Za-z+-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z]|-[0-9])"
PHONE = (
    r"(?<![0-9A-Za-z])(?:(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5})(?![0-9A-Za-z])"
)
#: Kinds in the order in which their patterns are tried at one position.
PATTERNS = {
    "email": EMAIL,
    "date": DATE,
    "address": ADDRESS,
    "social": SOCIAL,
    "card": CARD,
    "phone": PHONE,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Limits of a card number that other numbers may stand beside.
CARD_START, CARD_END = r"(?<![0-9A-Za-z+]|[^0-9]-|^-)", r"(?![0-9A-Za-z])"
CARD_SIZES = range(19, 12, -1)

#: Dates from 1900-01-01 to 2099-08-04 form a domain of 270 x 270 days.
FIRST_DAY, DAY_SIDE = "1900-01-01", 270
#: Mail names are permuted in pieces of this many letters and digits.
PIECE = 12


def feistel(value: Column, left: Column, right: Column, tag: Column, key: str) -> Column:
    """Keyed permutation of the integers from 0 to ``left * right - 1``.

    ``tag`` separates domains: the same number in two formats gets unrelated pseudonyms.
    """

    def noise(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tag, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def mix(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (state["l"] + noise(i, state["r"]) % left) % left)
            .otherwise(state["l"])
            .alias("l"),
            F.when(~even, (state["r"] + noise(i, state["l"]) % right) % right)
            .otherwise(state["r"])
            .alias("r"),
        )

    start = F.struct(
        F.call_function("div", value, right).alias("l"),
        (value % right).alias("r"),
    )
    steps = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(steps, start, mix, lambda s: s["l"] * right + s["r"])


def _power(base: int, exponent: Column) -> Column:
    return F.get(F.array(*[F.lit(base**n).cast("long") for n in range(13 if base == 36 else 19)]), exponent)


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, symbols: Column, kind: str) -> Column:
    """``value`` with its characters of class ``kind`` replaced in turn by ``symbols``."""
    outside = f"[^{kind}]"
    return F.array_join(
        F.transform(
            F.filter(F.split(value, ""), lambda c: c != ""),
            lambda c, i: F.when(
                c.rlike(f"[{kind}]"),
                F.substring(
                    symbols, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), outside, "")), F.lit(1)
                ),
            ).otherwise(c),
        ),
        "",
    )


def _permuted_digits(digits: Column, tag: str, key: str) -> Column:
    size = F.length(digits)
    half = (size / 2).cast("int")
    new = feistel(
        digits.cast("long"), _power(10, half), _power(10, size - half), F.concat(F.lit(tag), size), key
    )
    return F.lpad(new.cast("string"), size, F.lit("0"))


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string; it is a multiple of 10 for a valid number."""
    return F.aggregate(
        F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("place")),
        lambda acc, c: F.struct(
            (
                acc["total"]
                + F.when(acc["place"] == 0, c.cast("int"))
                .when(c.cast("int") > 4, c.cast("int") * 2 - 9)
                .otherwise(c.cast("int") * 2)
            ).alias("total"),
            (1 - acc["place"]).alias("place"),
        ),
        lambda acc: acc["total"],
    )


def _is_card(digits: Column) -> Column:
    """Whether a digit string has a valid check digit; 13 digits must also begin as cards of that length do."""
    return (luhn_sum(digits) % 10 == 0) & ((F.length(digits) > 13) | digits.rlike("^[456]"))


def _valid_cards(text: Column) -> Column:
    """Patterns of the valid card numbers in ``text``, longest first, also those among other numbers.

    Where a number runs into a longer one that starts inside it, the longer one is matched instead. The
    shorter one still counts wherever else it stands, so each valid number is replaced at least in part.
    """
    runs = [
        F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=([0-9](?:[ -]?[0-9]){{{n - 1}}}){CARD_END})"), F.lit(1))
        for n in CARD_SIZES
    ]
    valid = F.filter(F.array_distinct(F.concat(*runs)), lambda c: _is_card(_only_digits(c)))
    placed = F.transform(
        valid, lambda c: F.struct(c.alias("card"), F.instr(text, c).alias("at"), F.length(_only_digits(c)).alias("n"))
    )

    def runs_into(c: Column, d: Column) -> Column:
        inside = (d["at"] > c["at"]) & (d["at"] < c["at"] + F.length(c["card"]))
        return (d["n"] > c["n"]) & inside & c["card"].substr(d["at"] - c["at"], F.lit(1)).isin(" ", "-")

    def unless_longer(c: Column, longest: Column) -> Column:
        rest = lambda d: d["card"].substr(c["at"] + F.length(c["card"]) - d["at"] + 1, F.length(d["card"]))
        others = F.transform(
            F.filter(longest, lambda d: runs_into(c, d)), lambda d: F.concat(F.lit("(?!"), rest(d), F.lit(f"{CARD_END})"))
        )
        return F.concat(c["card"], F.array_join(others, ""))

    def patterns(cards: Column) -> Column:
        longest = F.filter(cards, lambda c: ~F.exists(cards, lambda d: runs_into(c, d)))
        return bind(longest, lambda kept: F.transform(cards, lambda c: unless_longer(c, kept)))

    return bind(placed, patterns)


def _pattern(text: Column) -> Column:
    """``ANY`` for a text with long numbers: its valid card numbers take the place of the card pattern."""
    listed = F.concat_ws("|", _valid_cards(text), F.lit("(?!)"))
    cards = F.concat(F.lit(f"{CARD_START}(?:"), listed, F.lit(f"){CARD_END}"))
    return F.concat_ws("|", *[cards if kind == "card" else F.lit(f"(?:{p})") for kind, p in PATTERNS.items()])


def _card(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        first, payload = digits.substr(F.lit(1), F.lit(1)), digits.substr(F.lit(2), F.length(digits) - 2)

        def with_check(new: Column) -> Column:
            check = (10 - luhn_sum(F.concat(new, F.lit("0"))) % 10) % 10
            return _refill(value, F.concat(new, check.cast("string")), "0-9")

        return F.when(
            _is_card(digits), bind(F.concat(first, _permuted_digits(payload, "card", key)), with_check)
        ).otherwise(value)

    return bind(_only_digits(value), renumber)


def _phone(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        size = F.length(digits)
        kept = F.greatest(size - 10, F.lit(0))
        tail = digits.substr(kept + 1, size)
        return F.when(
            size.between(8, 15),
            _refill(
                value,
                F.concat(digits.substr(F.lit(1), kept), _permuted_digits(tail, "phone", key)),
                "0-9",
            ),
        ).otherwise(value)

    return bind(_only_digits(value), renumber)


def _social(value: Column, key: str) -> Column:
    valid = ~value.rlike("^(?:000|666|9..)|-00-|-0000$")
    return F.when(
        valid, _refill(value, _permuted_digits(_only_digits(value), "social", key), "0-9")
    ).otherwise(value)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))

    def renumber(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda acc, p: acc * 256 + p)
        side = F.lit(65536).cast("long")
        return F.when(
            F.forall(parts, lambda p: p <= 255),
            bind(
                feistel(number, side, side, F.lit("address"), key),
                lambda n: F.concat_ws(
                    ".", *[F.shiftright(n, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
                ),
            ),
        ).otherwise(value)

    return bind(octets, renumber)


def _date(value: Column, key: str) -> Column:
    side = F.lit(DAY_SIDE).cast("long")
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    local = r"^(\d{2})([./])(\d{2})[./](\d{4})$"
    part = lambda p, n: F.regexp_extract(value, p, n)

    def parsed(year: Column, month: Column, day: Column) -> Column:
        return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")

    def moved(day: Column) -> Column:
        offset = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
        new = F.date_add(
            F.lit(FIRST_DAY).cast("date"),
            feistel(offset, side, side, F.lit("date"), key).cast("int"),
        )
        inside = day.isNotNull() & offset.between(0, DAY_SIDE * DAY_SIDE - 1)
        return F.when(inside, F.date_format(new, "yyyy-MM-dd"))

    separator = part(local, 2)
    day_first = parsed(part(local, 4), part(local, 3), part(local, 1))
    month_first = parsed(part(local, 4), part(local, 1), part(local, 3))

    def written(day: Column, order: tuple[int, int]) -> Column:
        new = moved(day)
        first, second = order
        pieces = {5: F.substring(new, 6, 2), 8: F.substring(new, 9, 2)}
        return F.concat(pieces[first], separator, pieces[second], separator, F.substring(new, 1, 4))

    as_iso = moved(parsed(part(iso, 1), part(iso, 2), part(iso, 3)))
    return F.coalesce(
        F.when(value.rlike(iso), as_iso),
        F.when(value.rlike(local), F.coalesce(written(day_first, (8, 5)), written(month_first, (5, 8)))),
        value,
    )


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)

    def renamed(symbols: Column) -> Column:
        pieces = F.sequence(F.lit(0), ((F.length(symbols) - 1) / PIECE).cast("int"))

        def permute(piece: Column, i: Column) -> Column:
            size = F.length(piece)
            half = (size / 2).cast("int")
            number = F.conv(piece, 36, 10).cast("long")
            tag = F.concat_ws(":", F.lit("email"), i, size)
            new = feistel(number, _power(36, half), _power(36, size - half), tag, key)
            return F.lpad(F.lower(F.conv(new.cast("string"), 10, 36)), size, F.lit("0"))

        new = F.array_join(
            F.transform(
                pieces,
                lambda i: bind(symbols.substr(i * PIECE + 1, F.lit(PIECE)), lambda piece: permute(piece, i)),
            ),
            "",
        )
        return bind(
            new,
            lambda n: F.concat(_refill(name, n, "A-Za-z0-9"), F.lit("@"), F.substring_index(value, "@", -1)),
        )

    symbols = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
    return F.when(symbols == "", value).otherwise(bind(symbols, renamed))


_REPLACE = {
    "email": _email,
    "date": _date,
    "address": _address,
    "social": _social,
    "card": _card,
    "phone": _phone,
}


def pseudonym(value: Column, key: str) -> Column:
    """(kind, text) of one matched value; the text is unchanged if the value isn't valid."""
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    result = None
    for kind, replace in _REPLACE.items():
        made = F.struct(F.lit(kind).alias("kind"), replace(value, key).alias("text"))
        result = F.when(whole(kind), made) if result is None else result.when(whole(kind), made)
    return result.otherwise(F.struct(F.lit("none").alias("kind"), value.alias("text")))


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, the text with pseudonyms, and the number of values replaced per kind.

    ``key`` is a secret: the same key gives the same pseudonyms in every run. A null text stays
    null with counts of 0, an empty text stays empty. Repeated rows stay repeated, an empty
    table gives an empty table, and other columns of ``docs`` are not read.
    """
    text = F.col(text_col)

    def rewrite(parts: Column) -> Column:
        replaced = F.transform(parts["value"], lambda v: pseudonym(v, key))

        def joined(new: Column) -> Column:
            pieces = F.zip_with(
                parts["gap"], new, lambda gap, p: F.concat(gap, F.coalesce(p["text"], F.lit("")))
            )
            changed = F.filter(
                F.zip_with(
                    parts["value"],
                    new,
                    lambda old, p: F.when(old != p["text"], p["kind"]).otherwise(F.lit("")),
                ),
                lambda kind: kind != "",
            )
            return F.struct(F.array_join(pieces, "").alias("text"), changed.alias("kinds"))

        return bind(replaced, joined)

    def cut(pattern: Column) -> Column:
        return F.struct(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap")
        )

    parts = F.when(text.rlike(CARD), bind(_pattern(text), cut)).otherwise(cut(F.lit(ANY)))
    untouched = F.struct(text.alias("text"), F.array().cast("array<string>").alias("kinds"))
    made = docs.select(
        F.col(id_col), F.when(text.rlike(ANY), bind(parts, rewrite)).otherwise(untouched).alias("made")
    )
    counts = [
        (F.size("made.kinds") - F.size(F.array_remove("made.kinds", kind))).cast("long").alias(f"n_{kind}")
        for kind in PATTERNS
    ]
    return made.select(id_col, F.col("made.text").alias("text"), *counts)
