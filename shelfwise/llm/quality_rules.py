"""Quality rules as a ledger of failure bits.

Every rule is measured once per document.  The ledger stores the measurements
and one bit per failed rule, so that any policy, a named and versioned set of
rules, is a bitwise comparison, and what each rule removes on its own or with
others follows from the bits alone, without reading a text again.

Words are runs of characters other than ASCII white space, over whole texts.
Defined results: NULL text has no words and fails the rule on their number;
rows that repeat a doc_id are judged one by one; extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINDOW = 5
_SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\v\f\r"
#: All ASCII white space as spaces, so that str.split(" ") sees no other kind.
_TO_SPACES = str.maketrans(_SPACE, " " * len(_SPACE))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_neighbours")


def words_of(text: str) -> list[str]:
    return [w for w in text.translate(_TO_SPACES).split(" ") if w]


def _repeated_words(words: list[str]) -> int:
    """Words in windows of five that occur twice or more."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    windows = list(zip(*(words[i : i + n] for i in range(_WINDOW)), strict=True))
    if len(set(windows)) == n:
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + _WINDOW - max(start, end)
            end = start + _WINDOW
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one whole text."""
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        sum(map(str.__eq__, words, words[1:])),
    )


#: Each rule is true for documents that fail it.  A rule keeps its bit for ever;
#: new ones are added at the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_neighbours": "10 * n_neighbours > 3 * n_words",
}

#: Rules that reject a document, by policy and version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_windows"),
    "web-1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "word_length", "repeated_neighbours"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the measurements, and ``failed``, one bit per rule
    in the order of ``RULES``."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame(map(measure, batch["text"]), columns=MEASURES, dtype="int64")
            rows.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield rows

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in MEASURES)
    # NULL ids are floating-point numbers in pandas, which would round large ids.
    ids = documents.select(F.col("doc_id").cast("string"), "text")
    ledger = ids.mapInPandas(measured, f"doc_id string, {columns}").withColumn("doc_id", F.col("doc_id").cast(kind))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return ledger.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """True for the ledger's rows that a policy keeps."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that
    fail it alone, which the policy would keep without it.

    Documents are first counted by their bits; there are few patterns."""
    bits = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    patterns = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]]))
    rows = patterns.select("bits", "n", rules.alias("rule")).select("bits", "n", "rule.*")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("bits") == F.col("bit")
    return rows.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )
