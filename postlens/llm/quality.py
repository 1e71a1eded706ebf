"""Quality rules learned as a decision list over text statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import sample_by_key, text_function

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
UPPER = bytes(range(65, 91))
WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
STATISTICS_TYPE = f"struct<{','.join(f'{s}:bigint' for s in STATISTICS)}>"


def repeated_words(ids: np.ndarray) -> int:
    """Words inside windows of three words that occur at least twice."""
    n = len(ids)
    if n <= WINDOW:
        return 0
    first = ids[:-2] * n + ids[1:-1]
    if n > 2_000_000:  # three word numbers no longer fit into 64 bits
        first = np.unique(first, return_inverse=True)[1]
    windows = first * n + ids[2:]
    order = np.argsort(windows, kind="stable")
    equal = np.flatnonzero(np.diff(windows[order]) == 0)
    repeated = np.zeros(n, bool)
    for shift in range(WINDOW):
        repeated[order[equal] + shift] = True
        repeated[order[equal + 1] + shift] = True
    return int(repeated.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of a whole text; all zero if it is null.

    Words are cut at ASCII white space and compared as written.  ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in three-word windows found at least twice.
    """
    if not text:
        return (0,) * len(STATISTICS)
    data = text.encode()
    words = data.split()
    first: dict[bytes, int] = {}
    # A word's number is the place of its first occurrence.
    ids = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(ids), len(lines),
            len(data) - len(data.translate(None, UPPER)))


def statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of every text."""
    def measure(texts: list[str | None]) -> pa.Array:
        table = np.array([text_statistics(t) for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(STATISTICS))], list(STATISTICS))

    return text_function(measure, STATISTICS_TYPE)(text)


#: What rules may test: a statistic, or the ratio of two.
FEATURES: dict[str, tuple[str, str | None]] = {
    "words": ("n_words", None),
    "characters per word": ("word_chars", "n_words"),
    "symbols per word": ("n_symbols", "n_words"),
    "share of duplicate lines": ("n_dup_lines", "n_lines"),
    "share of repeated words": ("n_repeat_words", "n_words"),
    "capitals per character": ("n_capitals", "word_chars"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, stats: Column) -> Column:
        value, total = FEATURES[self.feature]
        number = stats[value].cast("double")
        if total:
            number = F.coalesce(F.try_divide(number, stats[total].cast("double")), F.lit(0.0))
        return number > self.threshold if self.above else number <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, features: Mapping[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, (c.holds(features) for c in rule))


def best_condition(features: Mapping[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain for the bad texts."""
    total_bad, total = bad.sum(), len(bad)
    best: tuple[float, Condition | None] = (0.0, None)
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values, below_bad = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(np.diff(sorted_values) > 0)
        if not len(cuts):
            continue
        for above in (False, True):
            hits = total_bad - below_bad[cuts] if above else below_bad[cuts]
            size = total - cuts - 1 if above else cuts + 1
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / size) - np.log2(total_bad / total)), 0.0)
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                threshold = float((sorted_values[cuts[at]] + sorted_values[cuts[at] + 1]) / 2)
                best = float(gain[at]), Condition(name, above, threshold)
    return best


def learn_rules(features: Mapping[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                min_covered: int = 10, max_conditions: int = 4, seed: int = 7) -> list[Rule]:
    """Sequential covering: learn a rule for bad texts, remove what it covers,
    and go on with the rest.

    A rule grows by the condition with the most information gain until it
    covers no good text of the growing set (two thirds of the rest).  It is
    then pruned to the first conditions that separate the other third best.
    Learning ends at a rule that covers fewer than ``min_covered`` bad texts
    or is right in less than ``min_precision`` of what it covers.
    """
    features = {k: np.asarray(v, dtype=np.float64) for k, v in features.items()}
    bad, rules, random = np.asarray(bad, dtype=bool), [], np.random.default_rng(seed)
    while bad.sum() >= min_covered:
        growing = random.random(len(bad)) < 2 / 3
        inside, rule = growing.copy(), ()
        while len(rule) < max_conditions and (inside & ~bad).any() and (inside & bad).any():
            _, condition = best_condition({k: v[inside] for k, v in features.items()}, bad[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(features)

        def worth(candidate: Rule) -> float:
            hit = covered(candidate, features) & ~growing
            return (2 * (hit & bad).sum() - hit.sum()) / max(hit.sum(), 1)

        if not rule:
            break
        rule = max((rule[:i] for i in range(1, len(rule) + 1)), key=worth)
        hit = covered(rule, features)
        if (hit & bad).sum() < min_covered or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        features, bad = {k: v[~hit] for k, v in features.items()}, bad[~hit]
    return rules


def keeps(rules: list[Rule], stats: Column) -> Column:
    """The decision list as one conditional expression: the first rule that
    holds rejects a text, and a text that no rule covers is kept."""
    decision = None
    for rule in rules:
        holds = reduce(and_, (c.column(stats) for c in rule))
        decision = F.when(holds, False) if decision is None else decision.when(holds, False)
    return F.lit(True) if decision is None else decision.otherwise(True)


def train_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000, key: str = "doc_id", text: str = "text",
                label: str = "quality", **options) -> list[Rule]:
    """Learn rules from about ``sample`` labelled documents (1 good, 0 bad),
    picked by a hash of the key, that pass the base rules.  Without labelled
    bad texts there are none."""
    known = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .select(F.col(key).alias("_key"), F.col(label).alias("_label")))
    picked = sample_by_key(known, "_key", sample)
    # About ``sample`` narrow rows, so every task can hold them.
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(picked), "_key")
            .select("_label", statistics(F.col("_text")).alias("s")).where(~base_failed(F.col("s")))
            .select("_label", "s.*").toPandas())
    with np.errstate(divide="ignore", invalid="ignore"):
        features = {name: np.nan_to_num(rows[a] / rows[b], nan=0.0, posinf=0.0) if b else rows[a].to_numpy(float)
                    for name, (a, b) in FEATURES.items()}
    return learn_rules(features, rows["_label"].to_numpy() == 0, **options)


def base_failed(stats: Column, min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Too short, or mostly repetition."""
    return ((stats["n_words"] < min_words)
            | (100 * stats["n_repeat_words"] > max_repeated_percent * stats["n_words"]))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  **options) -> DataFrame:
    """Judge every whole text by the base rules and the learned ones.

    Returns ``key``, the ``STATISTICS``, ``base_failed`` and ``kept``.  Null
    and empty texts fail the base rules.  Nothing is shuffled.
    """
    rules = train_rules(docs, labels, key=key, text=text, **options)
    stats = F.col("_stats")
    return (docs.select(F.col(key), statistics(F.col(text)).alias("_stats"))
            .select(key, "_stats.*", base_failed(stats).alias("base_failed"),
                    (~base_failed(stats) & keeps(rules, stats)).alias("kept")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     **options) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    rules = train_rules(docs, labels, key=key, text=text, **options)
    judged = docs.select(F.struct("*").alias("row"), statistics(F.col(text)).alias("stats"))
    stats = F.col("stats")
    return judged.where(~base_failed(stats) & keeps(rules, stats)).select("row.*")
