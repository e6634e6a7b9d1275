"""Find credentials in texts: fixed patterns plus sliding-window character entropy.

Three patterns (key assignments, access keys, long hexadecimal runs) catch what has a known
shape. Everything else is judged by randomness: each long unbroken string is a candidate, a
window slides over it one character at a time, and the window's Shannon entropy is kept up to
date from the counts of the character that enters and the one that leaves. A candidate whose
most random window exceeds the threshold of its character class is reported, unless an
allow-list pattern explains it.

All work is done by column expressions, document by document; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.expressions import bind, match_spans

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Shortest value of a key assignment that counts as a secret.
ASSIGN_VALUE_CHARS = 12

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Character class -> (pattern of the whole candidate, least entropy in bits per character).
ENTROPY_CLASSES = {
    "hexadecimal": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.9),
    "base64": (r"^.*$", 3.7),
}
#: A word in lower, upper, capitalised or camel case. Two-letter humps stand only beside longer ones:
#: letters in random case would often pass otherwise. Repeated groups never give anything back (the
#: added plus), since Java would otherwise recurse once per word of a long candidate.
_SHORT = r"[A-Z][a-z](?![a-z])"
_HUMP = rf"[A-Z][a-z]{{2,}}+(?:{_SHORT})?"
WORD = rf"(?:[A-Z]++|[a-z]++(?:{_HUMP})*+|(?:{_SHORT})?(?:{_HUMP})++|{_SHORT})(?![A-Za-z0-9])"
#: Harmless strings that look random: numbers, UUIDs, and words joined by punctuation.
ALLOWED = (
    r"^[0-9_=/+-]+$",
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    rf"^[+/_=-]*+{WORD}(?:[+/_=-]++{WORD})*+[+/_=-]*+$",
)


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy (bits per character) of any ``window`` characters of ``value``.

    The state holds one count per character of ``ALPHABET`` and the sum of c*log2(c); each
    step changes two counts. Strings shorter than the window give 0.
    """
    ids = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def slide(codes: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
            F.lit(0.0).alias("load"),
            F.lit(0.0).alias("peak"),
        )

        def move(state: Column, i: Column) -> Column:
            entering = F.get(codes, i)
            leaving = F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(-1))
            without = F.when(
                leaving < 0, state["counts"]
            ).otherwise(
                F.transform(state["counts"], lambda n, k: F.when(k == leaving, n - 1).otherwise(n))
            )
            left = F.when(leaving < 0, F.lit(0.0)).otherwise(
                weight(F.get(state["counts"], leaving)) - weight(F.get(state["counts"], leaving) - 1)
            )

            def enter(counts: Column) -> Column:
                load = (
                    state["load"]
                    - left
                    + weight(F.get(counts, entering) + 1)
                    - weight(F.get(counts, entering))
                )
                return bind(
                    load,
                    lambda s: F.struct(
                        F.transform(
                            counts, lambda n, k: F.when(k == entering, n + 1).otherwise(n)
                        ).alias("counts"),
                        s.alias("load"),
                        F.when(
                            i >= window - 1,
                            F.greatest(state["peak"], F.log2(F.lit(float(window))) - s / window),
                        )
                        .otherwise(state["peak"])
                        .alias("peak"),
                    ),
                )

            return bind(without, enter)

        positions = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(positions, start, move, lambda state: state["peak"])

    return F.when(F.length(value) >= window, bind(ids, slide)).otherwise(0.0)


def _looks_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = F.lit(float("inf"))
    for pattern, least in reversed(ENTROPY_CLASSES.values()):
        limit = F.when(value.rlike(pattern), F.lit(least)).otherwise(limit)
    return F.when(allowed, F.lit(False)).otherwise(peak_entropy(value) >= limit)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``found``, an array of (start, order, end, kind).

    Spans are sorted by start, then in the order of ``KINDS``; positions count code points and
    ends are exclusive. A null or empty text gives an empty array. Repeated rows stay repeated,
    an empty table gives an empty table, and other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    value_of = lambda s: F.regexp_extract(s["value"], ASSIGN, 1)
    kept = {
        "assign": F.filter(
            match_spans(text, ASSIGN), lambda s: F.length(value_of(s)) >= ASSIGN_VALUE_CHARS
        ),
        "access": match_spans(text, ACCESS),
        "hex": match_spans(text, HEX),
        "entropy": F.filter(match_spans(text, CANDIDATE), lambda s: _looks_random(s["value"])),
    }

    def labelled(order: int, kind: str) -> Column:
        return F.transform(
            kept[kind],
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(order).alias("order"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )

    spans = F.concat(*[labelled(order, kind) for order, kind in enumerate(KINDS)])
    return docs.select(F.col(id_col), F.array_sort(spans).alias("found"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` texts joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each fixed pattern, a digest of their spans, and all spans."""
    found = scan_secrets(docs)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(fixed), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"),
    )
