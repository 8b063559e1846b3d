"""Quality rules for documents, learned as a decision list from labelled text statistics.

Statistics (repeated passages, symbols, capitals, ...) are built-in Spark functions over
whole texts. Sequential covering then learns rules on a bounded sample of labelled
documents: a rule grows one threshold at a time until it covers no good document, is pruned
on documents it has not seen, and the documents it covers are set aside for the next rule.
The rules become one ordered conditional expression that Spark applies to any corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.common import WORD, text_or_empty
from leadspark.session import materialize

MAX_LABELLED = 20_000  # labelled documents that rules are learned from
SYMBOLS = "[#*$%&|<>]"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]

# What rules may look at: one statistic divided by another, so that a document's length plays no part.
FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_a_word": ("n_symbols", "n_words"),
    "repeated_lines_a_word": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "marks_a_word": ("n_marks", "n_words"),
}


def feature(name: str) -> Column:
    """The value of one of ``FEATURES``; a missing divisor counts as 1."""
    part, whole = FEATURES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def text_statistics(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with the columns of ``STATISTICS`` in place of the text, for whole texts of any length.

    ``n_repeat_words`` counts the words that lie in three-word windows found twice or more in the text;
    ``n_dup_lines`` the lines with a word that equal an earlier line. Null and empty texts give zeros.
    """
    kept = [c for c in rows.columns if c != text]
    value = text_or_empty(text)
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(WORD))
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("long")
    words = rows.select(
        *kept, lines.alias("_lines"), F.regexp_extract_all(value, F.lit(WORD), F.lit(0)).alias("_words"),
        F.length(F.regexp_replace(value, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"), count("[!?]").alias("n_marks"))
    size = F.size("_words")
    triples = F.transform(F.arrays_zip("_words", F.slice("_words", F.lit(2), size), F.slice("_words", F.lit(3), size)), lambda w: F.xxhash64(w))
    windows = words.select(
        *kept, "word_chars", "n_symbols", "n_capitals", "n_marks", size.cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(triples, F.lit(1), F.greatest(size - 2, F.lit(0))).alias("_windows"))
    # Only texts that repeat a window are sorted: equal windows then lie side by side.
    places = F.transform("_windows", lambda window, at: F.struct(window.alias("w"), at.alias("at")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.withColumn("_sorted", F.when(repeats, F.array_sort(places)))
    pairs = F.zip_with("_sorted", F.slice("_sorted", F.lit(2), F.size("_sorted")), lambda a, b: F.when(a["w"] == b["w"], F.array(a["at"], b["at"])))
    starts = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2))))
    return ordered.select(*kept, *STATISTICS[:4], F.coalesce(F.when(F.col("_sorted").isNotNull(), F.size(covered)), F.lit(0)).cast("long").alias("n_repeat_words"), *STATISTICS[5:])


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.feature] >= self.threshold) == self.above


Rule = list[Condition]


def verdict(rules: list[Rule]) -> Column:
    """False where a rule rejects the document, in the order in which rules were learned; else true."""
    out = F
    for rule in rules:
        match = rule[0].column()
        for condition in rule[1:]:
            match &= condition.column()
        out = out.when(match, False)
    return out.otherwise(True) if rules else F.lit(True)


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.holds(rows)
    return hit


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95, min_cover: int = 3, max_conditions: int = 3) -> list[Rule]:
    """Rules that cover bad rows and hardly any good one. ``rows`` has a value for each feature and row.

    Two rows of three grow a rule, by information gain for each threshold; the third prunes it. Learning
    stops at the first rule that covers too few bad rows or too many good ones.
    """
    n = len(bad)
    grows = np.arange(n) % 3 != 2
    left, rules = np.ones(n, bool), []
    while (left & bad & grows).any():
        rule: Rule = []
        hit = left & grows
        while (hit & ~bad).any() and len(rule) < max_conditions:
            p, q = (hit & bad).sum(), (hit & ~bad).sum()
            best, gain = None, 0.0
            for name, values in rows.items():
                distinct = np.unique(values[hit])
                if len(distinct) > 64:
                    distinct = np.unique(np.quantile(distinct, np.linspace(0, 1, 65)))
                for cut in (distinct[1:] + distinct[:-1]) / 2:
                    high = values >= cut
                    for above, side in ((True, hit & high), (False, hit & ~high)):
                        a, b = (side & bad).sum(), (side & ~bad).sum()
                        if a and (value := a * (np.log2(a / (a + b)) - np.log2(p / (p + q)))) > gain:
                            best, gain = Condition(name, above, float(cut)), value
            if best is None:
                break
            rule.append(best)
            hit &= best.holds(rows)
        unseen = left & ~grows

        def worth(k: int) -> float:
            hits = _covers(rule[:k], rows, n) & unseen
            return ((hits & bad).sum() - (hits & ~bad).sum()) / max(hits.sum(), 1)

        rule = rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k), default=0)]
        hits = _covers(rule, rows, n) & left
        if not rule or (hits & bad).sum() < min_cover or (hits & bad).sum() < min_precision * hits.sum():
            break
        rules.append(rule)
        left &= ~hits
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn from documents whose ``labels.quality`` is 0 or 1, ``max_labelled`` at most, picked by a hash of the id.

    Documents that fail the base rule teach nothing, as they are rejected anyway. Without labelled documents of
    both kinds there are no rules.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")  # max_labelled rows of two numbers
    stats = materialize(text_statistics(texts)).where(~base_failed())
    found = stats.select("doc_id", "quality", *(feature(name).alias(name) for name in FEATURES)).orderBy(F.xxhash64("doc_id")).limit(max_labelled).collect()
    rows = {name: np.array([r[name] for r in found], float) for name in FEATURES}
    return learn_rules(rows, np.array([r["quality"] == 0 for r in found], bool))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept``. Null texts count as empty."""
    stats = text_statistics(docs.select("doc_id", "text")).withColumn("base_failed", base_failed())
    return stats.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def good_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that the rules keep, with all of their columns.

    The filter asks for the partition's number, which is never negative: a filter on plain columns would be moved
    below the statistics, and each of its terms would then compute them from the text again.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text"))
    judged = text_statistics(rows, "_text").withColumn("_partition", F.spark_partition_id())
    return judged.where((F.col("_partition") >= 0) & ~base_failed() & verdict(rules)).select("_row.*")
