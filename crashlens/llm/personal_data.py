"""Personal data in texts, found with SQL expressions alone.

Regular expressions propose spans, checksums (Luhn for card numbers, modulo 97
for bank accounts) and digit counts confirm them, and words shortly before a span
raise its score. Quantifiers are possessive, so a pattern reads a text once
however long its runs of digits or letters are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "array<struct<start:bigint,rank:int,end:bigint,score:double>>"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def luhn(number: Column) -> Column:
    """Whether the digits of a number pass the Luhn checksum."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number passes the modulo 97 check: its first four characters moved last, letters read as 10 to 35."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).when(c.rlike("[A-Z]"), F.ascii(c) - 55)
    step = lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    return F.aggregate(turned, F.lit(0), step) == 1


def digits_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(F.regexp_replace(match, "[^0-9]", "")).between(low, high)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap pattern without which a text has no such span. A confirmed
    match scores ``score``, and 0.3 more after one of the ``context`` words.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


#: Kinds in the order in which spans at one place are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", lambda m: digits_between(14, 19)(m) & luhn(m), 0.7, "card|visa|mastercard|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", digits_between(10, 15), 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", r"\b[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", mod_97, 0.7, "iban|account|bank|konto|cuenta|compte"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9.-])", "(?i)phone|tel|call|mobile|fax", digits_between(8, 11), 0.3, "phone|tel|call|mobile|fax"),
)
#: Spans below this score are dropped; only a word before it lifts a local phone number there.
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
#: List entries that running sums take at once, and code points in a block of text.
BLOCK, PAGE = 256, 1024


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combines each of a list of longs with all before it, as in running sums.

    Works in blocks: adding to a list copies it, so one pass over a long list would
    take the square of its length.
    """

    def pass_over(part: Column) -> Column:
        def add(done: Column, value: Column) -> Column:
            total = F.coalesce(combine(done["total"], value), value)
            return F.struct(total.alias("total"), F.concat(done["all"], F.array(total)).alias("all"))

        begin = F.struct(F.lit(None).cast("long").alias("total"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(part, begin, add, lambda done: done["all"])

    def in_parts(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
        parts = F.transform(numbers, lambda i: pass_over(F.slice(values, i * BLOCK + 1, BLOCK)))
        return F.when(F.size(values) > 0, once(parts, joined)).otherwise(F.array().cast("array<long>"))

    def joined(parts: Column) -> Column:
        ends = pass_over(F.transform(parts, lambda part: F.element_at(part, -1)))
        follow = lambda before, part, i: F.transform(part, lambda value: F.coalesce(combine(F.get(before, i - 1), value), value))
        return once(ends, lambda before: F.flatten(F.transform(parts, lambda part, i: follow(before, part, i))))

    return once(values, in_parts)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_blocks(text: Column) -> Column:
    """The text in blocks of PAGE code points, so that a part of it is found without reading from its start."""
    return F.when(F.length(text) <= PAGE, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0)))


def part_of(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from start to end (exclusive) of a text in blocks."""
    numbers = F.sequence(F.floor(start / PAGE).cast("int"), F.floor(F.greatest(start, end - 1) / PAGE).cast("int"))

    def cut(i: Column) -> Column:
        first = F.greatest(start - i * PAGE, F.lit(0))
        return F.substr(F.coalesce(F.get(blocks, i), F.lit("")), (first + 1).cast("int"), F.greatest(end - i * PAGE - first, F.lit(0)).cast("int"))

    return F.array_join(F.transform(numbers, cut), "")


def matches(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and string of each leftmost non-overlapping match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        # The text after the last match has no match beside it.
        lengths = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda match, gap: (F.length(gap) + F.length(match)).cast("long"))
        place = lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"))
        return F.zip_with(found, running(lengths, lambda total, length: total + length), place)

    return once(found, placed)


def spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind with their scores."""

    def scored(blocks: Column, m: Column) -> Column:
        before = part_of(blocks, F.greatest(F.lit(0), m["start"] - CONTEXT_CHARS), m["start"])
        score = F.lit(kind.score) + F.when(before.rlike(rf"(?i)\b(?:{kind.context})"), 0.3).otherwise(0.0)
        return F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), score.alias("score"))

    confirmed = F.filter(matches(text, kind.pattern), lambda m: kind.confirm(m["match"]))
    found = once(text_blocks(text), lambda blocks: F.transform(confirmed, lambda m: scored(blocks, m)))
    return F.when(text.rlike(kind.hint), F.filter(found, lambda s: s["score"] >= LEAST_SCORE)).otherwise(F.array().cast(FOUND))


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of personal data in a text, by start and then kind: start, rank (number of the kind), end, score.

    Offsets count code points and the end is exclusive. Null and empty texts have
    none. Spans of one kind never overlap; spans of different kinds may. The work grows
    with the length of a text and with the number of its spans, however long it is.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[spans_of(text, rank, kind) for rank, kind in enumerate(kinds)]))


def span_list(spans: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replaces every span in column text by its kind in brackets, such as [EMAIL].

    Overlapping spans become one mark, that of the first. Texts without personal
    data, null ones too, stay as they are. An n_chars column is set to the new
    length; all other columns pass through.
    """
    text = F.col("text")
    marks = F.array(*[F.lit(f"[{k.name.upper()}]") for k in kinds])

    def masked_text(spans: Column, blocks: Column, reach: Column) -> Column:
        """Each span that begins after the reach of those before it, behind the text between; then the rest."""
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0).cast("long"))
        mark = lambda s, i: F.when(s["start"] >= before(i), F.concat(part_of(blocks, before(i), s["start"]), marks[s["rank"]])).otherwise("")
        rest = part_of(blocks, F.element_at(reach, -1), F.length(text).cast("long"))
        return F.array_join(F.concat(F.transform(spans, mark), F.array(rest)), "")

    def with_spans(spans: Column) -> Column:
        reach = running(F.transform(spans, lambda s: s["end"]), lambda far, end: F.when(far.isNotNull(), F.greatest(far, end)))
        hidden = once(text_blocks(text), lambda blocks: once(reach, lambda reach: masked_text(spans, blocks, reach)))
        return F.when(F.size(spans) > 0, hidden).otherwise(text)

    masked = once(personal_data(text, kinds), with_spans)
    changed = docs.withColumn("text", masked)
    return changed.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else changed
