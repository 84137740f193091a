"""Personal data in text, and the words around it that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers. A name or a place next to
an address can reveal whom it belongs to even once the address itself is gone, so the corpus is
asked how much each neighbouring word tells about it: the pointwise mutual information of word and
address, as a share of the information the address carries. Words above a threshold go as well.

Everything is built from SQL functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "term")

# Possessive quantifiers and the checks for where a run begins keep each pattern linear on long
# runs; the matches are those of the plain patterns.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"
_WORD = r"\p{L}{3,}"
_AROUND = 64                    # characters on either side of an address that count as near it
_LONGEST = 256                  # characters by which a word may reach beyond them


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


_PATTERNS = (
    (_EMAIL, lambda value: F.lit(True)),
    (_IP, lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    (_CARD, _is_card),
    (_PHONE, lambda value: F.length(_digits(value)).between(10, 15)),
)


def _matches(text: Column, pattern: Column, kind: int, valid) -> Column:
    """Valid matches of a pattern, with positions added up over matches and the text between."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["value"].alias("value"))
        keep = part["value"].isNotNull() & valid(part["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(F.rlike(text, pattern),
                  F.aggregate(parts, empty, add, lambda state: state["spans"])
                  ).otherwise(F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    """Addresses, cards and phone numbers of a text in order: start, kind, end (exclusive), value.

    Positions count characters from 0 and ``kind`` indexes ``KINDS``. Matches of one kind do not
    overlap; those of different kinds may. Null gives an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_matches(text, F.lit(pattern), kind, valid)
                                   for kind, (pattern, valid) in enumerate(_PATTERNS))))


def _near(text: Column) -> Column:
    """The beginning of a text that counts as near, up to the end of the word there."""
    return F.regexp_extract(text, rf"^(?s:.{{0,{_AROUND}}})(?:(?<=\S)\S+)?", 0)


def revealing_terms(documents: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """Words that disclose a protected value: (value, term), from all of ``documents`` (text).

    A word qualifies if it stands near the value in at least ``support`` different surroundings
    (copies of a passage count once) and tells at least ``threshold`` of the value's information.
    """
    reach = _AROUND + _LONGEST
    before = F.substring("text", F.greatest(F.col("span.start") - reach, F.lit(0)) + 1,
                         F.least("span.start", F.lit(reach)))
    after = F.substring("text", F.col("span.end") + 1, F.lit(reach))
    near = (documents.select("text", F.explode(base_spans(F.col("text"))).alias("span"))
            .select(F.lower("span.value").alias("value"), F.lower(F.concat(
                F.reverse(_near(F.reverse(before))), F.lit(" "), _near(after))).alias("around"))
            .distinct().checkpoint())
    # Tokens with digits or an at sign belong to other protected values.
    words = F.regexp_extract_all(F.regexp_replace("around", r"\S*[@0-9]\S*", " "), F.lit(_WORD),
                                 F.lit(0))
    joint = (near.select("value", F.explode(F.array_distinct(words)).alias("term"))
             .groupBy("value", "term").agg(F.count("*").alias("joint"))
             .where(F.col("joint") >= support).checkpoint())
    if joint.isEmpty():
        return joint.select("value", "term")
    values = near.groupBy("value").agg(F.count("*").alias("of_value"))
    terms = (documents.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("term"))
        .groupBy("term").agg(F.count("*").alias("of_term")))
    total = F.lit(documents.count() + near.count())
    told = 1 - (F.log(F.greatest("of_term", "joint")) - F.log("joint")) / (
        F.log(total) - F.log("of_value"))
    return (joint.join(values, "value").join(terms, "term").where(told >= threshold)
            .select("value", "term").checkpoint())


def find_personal_data(documents: DataFrame, threshold: float = 0.9,
                       support: int = 3) -> DataFrame:
    """Add ``spans`` to documents: personal data and the words that reveal it, in order.

    Spans are as in ``base_spans``; revealing words have the kind ``term`` and never overlap
    others. They are marked throughout every text that holds the value they reveal. Reads
    ``text``; all other columns pass through, an existing ``spans`` is replaced.
    """
    documents = documents.withColumn("spans", base_spans(F.col("text")))
    terms = revealing_terms(documents.select("text"), threshold, support)
    if terms.isEmpty():
        return documents
    told = (documents.select("text", F.explode("spans.value").alias("value"))
            .select(F.xxhash64("text").alias("__text"), F.lower("value").alias("value")).distinct()
            .join(terms, "value").groupBy("__text").agg(F.concat(
                F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"),
                F.lit(r")(?!\p{L})")).alias("__pattern")))
    marked = F.filter(
        _matches(F.col("text"), F.col("__pattern"), KINDS.index("term"), lambda value: F.lit(True)),
        lambda term: ~F.exists("spans", lambda base: (term["start"] < base["end"])
                               & (base["start"] < term["end"])))
    return (documents.withColumn("__text", F.xxhash64("text")).join(told, "__text", "left")
            .withColumn("spans", F.when(F.col("__pattern").isNull(), F.col("spans")).otherwise(
                F.array_sort(F.concat("spans", marked))))
            .drop("__text", "__pattern"))


def kind_name(span: Column) -> Column:
    """The name of a span's kind."""
    return F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, overlapping ones by the first."""
    def add(state: Column, span: Column) -> Column:
        begin, end = F.greatest(span["start"], state["at"]), F.greatest(span["end"], state["at"])
        mark = F.when(span["start"] >= state["at"],
                      F.concat(F.lit("["), F.upper(kind_name(span)), F.lit("]"))).otherwise("")
        kept = F.substring(text, state["at"] + 1, begin - state["at"])
        return F.struct(end.alias("at"), F.concat(state["text"], kept, mark).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, start, add, lambda state: F.concat(
        state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
