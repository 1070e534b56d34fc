"""Personal data: patterns propose spans, checksums confirm them, context weighs them.

The patterns are written so that one pass over a text suffices: a run of digits or
letters is entered only at its start (or where the previous match ended) and never
given back, hence no text makes the search quadratic.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.text import filled


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    Texts in which the short pattern ``hint`` is not found hold none; most texts need
    no other search.
    ``confirm`` names the check of a proposed value.  ``score`` is its weight without
    context; a word of ``context`` within ``NEARBY`` characters before it adds
    ``CONTEXT_BONUS``, and so does a span with that bonus, so a word holds for a whole list.
    Spans below ``ACCEPT`` are dropped.
    """

    name: str
    hint: str
    pattern: str
    confirm: str
    score: float
    context: str


NEARBY, CONTEXT_BONUS, ACCEPT = 40, 0.4, 0.5
BLOCK = 256  # matches whose lengths are added up as one

LOCAL = r"[A-Za-z0-9._%+-]"
OCTET_RUN = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
KINDS = (
    Kind("email", r"@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "none", 0.6, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", OCTET_RUN, "octets", 0.6, "address|host|server|ip"),
    # A whole run of digits with single spaces or hyphens between them, 13 to 19 digits long.
    Kind("card", r"[0-9][\x20-]?[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", "luhn", 0.6, "card|credit|visa|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "phone_length", 0.6, "phone|call|tel|mobile"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "mod97", 0.6, "iban|account|bank"),
    Kind("ssn", r"[0-9]{3}-[0-9]{2}-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "none", 0.2, "ssn|social security"),
    Kind("secret", r"[0-9]", r"(?<![0-9A-Za-z])(?=[a-f]*+[0-9])[0-9a-f]{32,64}+(?![0-9A-Za-z])", "none", 0.2, "token|secret|password|api.?key"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """The Luhn sum: every second digit from the right doubled, less 9 beyond 9."""
    right_first = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(right_first, lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _mod97(value: Column) -> Column:
    """The account number check: country and check digits moved last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    numbers = F.transform(F.split(moved, ""), lambda c: F.when(c == "", None).when(c >= "A", F.ascii(c) - 55).otherwise(c.cast("int")))
    remainder = F.aggregate(numbers, F.lit(0), lambda a, n: F.when(n.isNull(), a).otherwise((a * F.when(n > 9, 100).otherwise(10) + n) % 97))
    return remainder == 1


def _confirmed(check: str, value: Column) -> Column:
    if check == "octets":
        octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]|)"
        return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")
    if check == "luhn":
        return _luhn(value)
    if check == "phone_length":
        return F.length(_digits(value)).between(9, 15)
    if check == "mod97":
        return _mod97(value)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sums_before(lengths: Column) -> Column:
    """For each place of an array the sum of the values before it.

    Whole blocks are added up first, so a place adds up its own block and the blocks before it only.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, n: a + n)

    def from_blocks(blocks: Column) -> Column:
        return _let(F.transform(blocks, lambda _, b: total(F.slice(blocks, 1, b))), lambda starts: F.transform(
            lengths, lambda _, i: F.get(starts, F.floor(i / BLOCK).cast("int")) + total(F.slice(lengths, i - i % BLOCK + 1, i % BLOCK))))

    blocks = F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int"))
    return _let(F.transform(blocks, lambda b: total(F.slice(lengths, b * BLOCK + 1, BLOCK))), from_blocks)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order, with code-point offsets.

    Offsets come from the lengths of the matches and of the gaps between them.
    """
    def in_context(gaps: Column) -> Column:
        """For each gap ``c`` if a context word is near.

        First a letter for each: c with a context word near its end, s if short, n otherwise.  Short gaps that
        follow a c directly become c too.
        """
        letters = F.array_join(F.transform(gaps, lambda gap: F.when(F.right(gap, F.lit(NEARBY)).rlike(f"(?i){kind.context}"), "c").when(
            F.char_length(gap) <= NEARBY, "s").otherwise("n")), "")
        return F.split(F.regexp_replace(letters, r"c|\G(?!^)s", "c"), "")

    def located(found: Column) -> Column:
        """Spans from the values of the matches, the lengths of the gaps before them, all characters before those, and the contexts."""
        return F.transform(found["values"], lambda value, i: F.struct(
            F.lit(kind.name).alias("kind"),
            (F.get(found["before"], i) + F.get(found["gaps"], i)).alias("start"),
            (F.get(found["before"], i) + F.get(found["gaps"], i) + F.char_length(value)).alias("end"),
            value.alias("value"),
            (F.lit(kind.score) + F.when(F.get(found["context"], i) == "c", CONTEXT_BONUS).otherwise(0.0)).alias("score")))

    def measured(parts: Column) -> Column:
        """The spans from the matches and the gaps around them."""
        lengths = F.transform(parts["values"], lambda value, i: F.char_length(value) + F.char_length(F.get(parts["gaps"], i)))
        figures = F.struct(
            parts["values"].alias("values"), F.transform(parts["gaps"], F.char_length).alias("gaps"),
            _let(lengths, _sums_before).alias("before"), in_context(parts["gaps"]).alias("context"))
        return _let(figures, located)

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = _let(F.struct(matches.alias("values"), F.split(text, kind.pattern, -1).alias("gaps")), measured)
    kept = F.filter(found, lambda s: (s["score"] >= ACCEPT) & _confirmed(kind.confirm, s["value"]))
    return F.when(text.rlike(kind.hint) & text.rlike(kind.pattern), kept)


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds=KINDS) -> DataFrame:
    """One row per input row with the personal data in its text.

    Returns ``id_col`` and ``spans``, an array of (kind, start, end, value, score): by kind
    in the order of ``kinds``, then by start.  Offsets count code points, the end is
    exclusive.  Within a kind the spans are leftmost and do not overlap; a proposed
    span that fails its check is dropped and not tried again in part.

    A NULL text counts as empty.  Rows are judged one by one, so repeated rows, NULL
    identifiers and further columns change nothing.
    """
    texts = docs.select(F.col(id_col), filled(F.col(text_col)).alias("text"))
    by_kind = texts.select(id_col, *(_spans(F.col("text"), k).alias(k.name) for k in kinds))
    return by_kind.select(id_col, F.flatten(F.array_compact(F.array(*(k.name for k in kinds)))).alias("spans"))


def pii_summary(found: DataFrame, id_col: str = "doc_id", base=BASE_KINDS) -> DataFrame:
    """Counts per ``base`` kind and the spans as text, from the rows of ``find_pii``.

    ``base_sha256`` is the hex digest of ``kind:start:end`` of the base spans, joined by
    commas; ``spans`` lists all of them that way, and ``scores`` their scores.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        id_col, *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_join(F.transform("spans", lambda s: F.round(s["score"], 2).cast("string")), ",").alias("scores"))
