"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

Every rule rejects documents whose measure lies above a cutoff. Cutoffs are chosen for each
stratum (such as a language) on its own, among those for which an exact binomial bound limits
the share of good documents rejected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.flat_text import map_texts
from salestream.llm.staging import staged

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"]
# What each rule measures: a share that lies between 0 and 1, or is taken as 1 above that.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
}
STEPS = 100
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pair = np.unique(word[:-1] * len(ids) + word[1:], return_inverse=True)[1]
    _, window, times = np.unique(pair[:-1] * len(ids) + word[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The COUNTS of one UTF-8 text; words are parted by ASCII white space."""
    words = text.split()
    dense = text.translate(None, SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = int(np.count_nonzero(np.frombuffer(dense, np.int8) >= -64))  # all but continuation bytes
    return (len(words), chars, len(dense) - len(dense.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(dense) - len(dense.translate(None, CAPITALS)), dense.count(b"!"))


def count_texts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and the COUNTS of every whole text; a null text has no words."""
    def work(texts: list[bytes]) -> list[pa.Array]:
        counts = np.array([text_counts(t) for t in texts], np.int64).reshape(len(texts), len(COUNTS))
        return [pa.array(column) for column in counts.T]

    return map_texts(docs, text, keep, ", ".join(f"{name} bigint" for name in COUNTS), work)


def levels() -> Column:
    """Each rule's measure in steps of 1/STEPS, rounded up, in the order of RULES."""
    return F.array(*(F.coalesce(F.ceil(F.least(F.try_divide(F.col(a), F.col(b)), F.lit(1.0)) * STEPS), F.lit(0)).cast("int")
                     for a, b in RULES.values()))


def failed_base() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def at_most(successes: int, trials: int, rate: float) -> float:
    """The exact probability of at most ``successes`` in ``trials`` independent trials of chance ``rate``."""
    if successes >= trials:
        return 1.0
    k = np.arange(successes + 1)
    steps = np.log(np.maximum(trials - k[:-1], 1)) - np.log(k[1:]) + math.log(rate) - math.log1p(-rate)
    return float(np.exp(trials * math.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def certified_cutoff(good: np.ndarray, bad: np.ndarray, max_rejected: float, error: float) -> int:
    """The best cutoff of one rule in one stratum; STEPS, which rejects nothing, if none is proven.

    ``good`` and ``bad`` count labelled documents by level. Cutoffs are tested from the loosest on,
    each at the whole ``error``, up to the first that fails; testing in a fixed order needs no
    further correction. A cutoff passes if so few good documents lie above it that a true share
    over ``max_rejected`` would show so few with a probability of at most ``error``. Of those that pass, the
    one that parts good from bad best is taken, the loosest on a tie.
    """
    best, gain = STEPS, 0.0
    for cutoff in range(STEPS - 1, -1, -1):
        above = int(good[cutoff + 1:].sum())
        if at_most(above, int(good.sum()), max_rejected) > error:
            break
        won = bad[cutoff + 1:].sum() / max(1, bad.sum()) - above / good.sum()
        if won > gain + 1e-12:
            best, gain = cutoff, won
    return best


def fit_cutoffs(labelled: DataFrame, stratum: str, max_rejected: float = 0.05, error: float = 0.1) -> DataFrame:
    """(stratum, cutoffs): for each value of column ``stratum``, one cutoff for each rule.

    ``labelled`` has the COUNTS and ``label`` (1: good) of labelled documents; rows without a label
    are left out. With probability 1 - ``error`` at least, in no stratum do the rules together
    reject more than ``max_rejected`` of the good documents that pass the base rules: the share is
    split over the rules, and the error over all rules and strata.
    """
    found = labelled.where(F.col("label").isNotNull() & ~failed_base()).select(
        F.col(f"`{stratum}`").alias("stratum"), (F.col("label") == 1).alias("good"), F.posexplode(levels()).alias("rule", "level"))
    counts = staged(found.groupBy("stratum", "rule", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")), "rule-levels")
    strata = counts.select("stratum").distinct().count()
    share, chance = max_rejected / len(RULES), error / (len(RULES) * max(1, strata))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.zeros((len(RULES), STEPS + 1), np.int64) for _ in range(2))
        good[rows["rule"], rows["level"]] = rows["good"]
        bad[rows["rule"], rows["level"]] = rows["bad"]
        cutoffs = [certified_cutoff(g, b, share, chance) for g, b in zip(good, bad)]
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "cutoffs": [cutoffs]})

    kind = counts.schema["stratum"].dataType.simpleString()
    return counts.groupBy("stratum").applyInPandas(choose, f"stratum {kind}, cutoffs array<int>")


def apply_rules(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``counted`` with base_failed, failed_rules (names of the rules that reject the document) and kept.

    A stratum without cutoffs has only the base rules. Existing columns of these names are replaced.
    """
    names = F.array(*map(F.lit, RULES))
    rows = counted.drop("base_failed", "failed_rules", "kept").select(
        F.struct("*").alias("row"), F.col(f"`{stratum}`").alias("own stratum"), levels().alias("levels"), failed_base().alias("base_failed"))
    joined = rows.join(cutoffs, F.col("own stratum").eqNullSafe(F.col("stratum")), "left")
    failed = F.filter(names, lambda _, i: F.get("levels", i) > F.get("cutoffs", i))
    marked = joined.withColumn("failed_rules", F.when(F.col("cutoffs").isNull(), F.array().cast("array<string>")).otherwise(failed))
    return marked.select("row.*", "base_failed", "failed_rules",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id", **limits: float) -> DataFrame:
    """(doc_id, stratum, COUNTS, base_failed, failed_rules, kept) for every row of ``docs``.

    ``labels`` (doc_id, label) marks good documents with 1; ``limits`` are those of ``fit_cutoffs``.
    Null and empty texts have no words and fail the base rules; documents without a stratum form
    one of their own; repeated rows get the same verdict each.
    """
    counted = staged(count_texts(docs, [doc_id, stratum]), "text-counts")
    labelled = counted.join(labels.select(doc_id, "label"), doc_id)
    return apply_rules(counted, fit_cutoffs(labelled, stratum, **limits), stratum)
