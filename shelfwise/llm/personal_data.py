"""Personal data in texts, and the words that give it away.

Patterns find addresses, card and phone numbers.  Around them, co-occurrence in
the corpus tells which words disclose them: the pointwise mutual information of
a word and a protected value, over the information that the value itself
carries, is the share of it that the word reveals.  Words that reveal nearly all
of it are removed, words above the disclosure threshold are generalised, wherever
they stand in a document that holds the value.

Everything is a Spark expression.  Defined results: NULL text counts as empty
and stays NULL when texts are redacted; positions count code points, the end is
exclusive; a word that overlaps a match is no span of its own; rows that repeat
a doc_id are judged one by one; extra columns are kept by ``redact``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.joining import join_side

KINDS = ("email", "ip", "card", "phone")

#: A match starts where a run of its characters starts or the last match ended,
#: and repetitions give nothing back, so that a run is read once however long it is.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"\p{L}{4,40}+(?!\p{L})"

#: Characters before and after a match in which words count as its company.
_REACH = 80


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_part(part: Column) -> Column:
    number = F.regexp_replace(part, "^0+(?=.)", "")
    return (F.length(number) <= 3) & (F.lpad(number, 3, "0") <= "255")


_VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), _ip_part),
    "card": lambda value: F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _total(lengths: Column, n: Column) -> Column:
    return F.aggregate(F.slice(lengths, F.lit(1), n), F.lit(0), lambda a, x: a + x)


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with start, end and value, leftmost first.
    Positions follow from the lengths of the matches and of what is between."""

    def placed(found: Column) -> Column:
        def place(value: Column, i: Column) -> Column:
            start = _total(found["between"], i + 1) + _total(found["lengths"], i)
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

        return F.transform(found["values"], place)

    def measured(values: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), F.length)
        lengths = F.transform(values, F.length)
        return _let(F.struct(values.alias("values"), lengths.alias("lengths"), between.alias("between")), placed)

    none = F.lit(None).cast("array<struct<start:int,end:int,value:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: F.when(F.size(v) > 0, measured(v)).otherwise(none))


def pattern_spans(text: Column) -> Column:
    """The valid matches in ``text``: kind, start, end and a hash of the value,
    by kind in the order of ``KINDS``, then by start."""

    def of_kind(kind: str) -> Column:
        valid = F.filter(located(text, _PATTERNS[kind]), lambda m: _VALID[kind](m["value"]))
        spans = F.transform(
            valid,
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.xxhash64(m["value"]).alias("value")),
        )
        return F.coalesce(spans, F.lit([]).cast("array<struct<kind:string,start:int,end:int,value:bigint>>"))

    return F.concat(*[of_kind(kind) for kind in KINDS])


def _apart(start: Column, end: Column, spans: Column) -> Column:
    return ~F.exists(spans, lambda s: (s["start"] < end) & (s["end"] > start))


def _company(text: Column, spans: Column) -> Column:
    """Per span: its value, a hash of its surroundings, and the words there."""

    def of_span(span: Column) -> Column:
        first = F.greatest(span["start"] - _REACH, F.lit(0))
        around = F.substring(text, first + 1, span["end"] - first + _REACH)

        def words(part: Column) -> Column:
            # A word at either end may be cut off by the reach.
            whole = lambda w: ((w["start"] > 0) | (first == 0)) & (w["end"] < F.length(part))
            apart = lambda w: _apart(first + w["start"], first + w["end"], spans)
            found = F.filter(F.coalesce(located(part, _WORD), F.array()), lambda w: whole(w) & apart(w))
            terms = F.transform(found, lambda w: F.lower(w["value"]))
            return F.struct(span["value"].alias("value"), F.xxhash64(part).alias("around"), terms.alias("terms"))

        return _let(around, words)

    return F.transform(spans, of_span)


def find_spans(documents: DataFrame) -> DataFrame:
    """One small row per document, stored: doc_id, key (a hash of doc_id and
    text), the pattern spans, and the words in their company."""
    text = F.coalesce("text", F.lit(""))
    return (
        documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), text.alias("text"))
        .withColumn("spans", pattern_spans(F.col("text")))
        .withColumn("company", F.when(F.size("spans") > 0, _company(F.col("text"), F.col("spans"))))
        .drop("text")
        .checkpoint()
    )


def disclosing_words(found: DataFrame, documents: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """The words that reveal at least the share ``disclosure`` of a protected
    value: columns value, term and revealed.

    A pair has to meet in ``support`` different surroundings, so that copies of
    one passage count once.  Document frequencies cover the whole corpus."""
    mentions = found.select("key", F.explode("company").alias("at"))
    pairs = (
        mentions.select("key", "at.value", "at.around", F.explode("at.terms").alias("term"))
        .groupBy("value", "term", "around")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value", "term")
        .agg(F.count(F.lit(1)).alias("surroundings"), F.sum("n").alias("together"))
        .where(F.col("surroundings") >= support)
    )
    pairs = join_side(pairs)
    values = mentions.groupBy(F.col("at.value").alias("value")).agg(F.count(F.lit(1)).alias("value_count"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    terms = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    n = F.lit(float(max(1, found.count())))
    together = F.least("together", "value_count", "term_count")
    shared = F.log(n * together / (F.col("value_count") * F.col("term_count")))
    carried = F.log(n / F.least("value_count", n - 0.5))
    return (
        pairs.join(values, "value")
        .join(terms, "term")
        .select("value", "term", (shared / carried).alias("revealed"))
        .where(F.col("revealed") >= disclosure)
    )


def _occurrences(text: Column, kinds: Column) -> Column:
    """Start, end and kind of each word of ``text`` that the map ``kinds`` has."""

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["word"]), F.lit(0))
        kind = kinds[piece["word"]]
        span = F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))
        return F.struct(end.alias("at"), F.when(kind.isNotNull(), F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    pieces = F.zip_with(F.split(text, _WORD, -1), words, lambda b, w: F.struct(b.alias("before"), w.alias("word")))
    none = F.lit([]).cast("array<struct<start:int,end:int,kind:string>>")
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda state: state["out"])


def add_disclosing_words(found: DataFrame, words: DataFrame, documents: DataFrame, removal: float = 0.95) -> DataFrame:
    """``found`` with the column words: the spans of all words that disclose a
    value of their document, however far from it they stand, of kind ``removed``
    from the share ``removal`` on, else ``generalised``."""
    words = words.checkpoint()
    values = join_side(words.select("value").distinct())
    held = found.select("key", F.explode("spans.value").alias("value")).join(values, "value", "left_semi").distinct().checkpoint()
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    own = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))).alias("word")
    kind = F.when(F.max("revealed") >= removal, "removed").otherwise("generalised")
    # Only words that a document has are looked up, as a common value may have many.
    kinds = (
        texts.join(join_side(held.select("key").distinct()), "key", "left_semi")
        .select("key", own)
        .withColumn("term", F.lower("word"))
        .join(join_side(words), "term")
        .join(join_side(held), ["key", "value"], "left_semi")
        .groupBy("key", "word")
        .agg(kind.alias("kind"))
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "kind"))).alias("kinds"))
    )
    spans = texts.join(join_side(kinds), "key").select("key", _occurrences(F.col("text"), F.col("kinds")).alias("words")).dropDuplicates(["key"])
    apart = F.filter("words", lambda w: _apart(w["start"], w["end"], F.col("spans")))
    return found.join(join_side(spans), "key", "left").withColumn("words", F.when(F.size(apart) > 0, apart))


def personal_data(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, key, spans (by pattern) and words (disclosing)."""
    found = find_spans(documents)
    return add_disclosing_words(found, disclosing_words(found, documents), documents).select("doc_id", "key", "spans", "words")


def written_spans(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


_SHOWN = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "generalised": "[WORD]", "removed": ""}


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by the name of its kind.  ``spans`` are
    structs of start, end and kind, ascending; of overlapping ones the first is
    named and all are covered."""
    shown = F.create_map(*[F.lit(x) for pair in _SHOWN.items() for x in pair])

    def add(state: Column, span: Column) -> Column:
        new = F.when(
            span["start"] >= state["at"],
            F.concat(state["out"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), shown[span["kind"]])),
        ).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<string>").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, add, rest)


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with the personal data and disclosing words taken out of
    text, and n_chars, where there is one, counted anew."""
    shaped = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.array_sort(F.concat(shaped, F.coalesce("words", F.lit([]).cast("array<struct<start:int,end:int,kind:string>>"))))
    private = personal_data(documents).select("key", spans.alias("spans")).where(F.size("spans") > 0).dropDuplicates(["key"])
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redacted(F.col("row.text"), F.col("spans")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return (
        rows.join(join_side(private), "key", "left")
        .select("row", text.alias("text"))
        .select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
    )
