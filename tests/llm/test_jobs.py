"""Result columns of the corpus jobs against plain Python over random texts made
up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import jobs

WORD = r"[^\x20\x09-\x0D]+"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents of random pieces, and their texts."""
    random = np.random.default_rng(11)
    choose = lambda parts, n: "".join(random.choice(parts, n))
    personal = ["a", "b@c", ".d", "@", ".", "-", "+", " ", "é", "😀", "(", ")", "1", "25", "300", "4111 1111 1111 1111", "+12 345", "7.8.9"]
    texts = [choose(personal, random.integers(1, 40)) for _ in range(150)]
    texts += [choose(["a ", "b ", "c\t", "dé ", "\n", "#", "| ", "\r\n", " "], random.integers(1, 60)) for _ in range(200)]
    texts += ["", None, "1.2" * 20, "b@c.d " * 20]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{folder}/documents.parquet")
    return folder, [text or "" for text in texts]


def test_personal_data_equals_plain_regular_expressions(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert len(got) == len(texts)
    total = Counter()
    for i, text in enumerate(texts):
        spans = [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if is_valid(kind, m[0])]
        counts = Counter(kind for kind, *_ in spans)
        total += counts
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == [counts[kind] for kind in PATTERNS], text[:200]
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text[:200]
        assert got[i].spans.startswith(written)
    assert min(total[kind] for kind in PATTERNS) > 5


def test_rules_equal_plain_counts(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in jobs.document_rules(spark, folder).collect()}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words),
        )
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected, text[:200]
        assert not (r.kept and r.base_failed)
