"""Text quality from simple counts and from likeness to trusted documents.

Words and neighbouring word pairs are hashed into a fixed number of cells. Two distributions over
the cells are counted: one from all documents, one from those marked as trusted. A document's
score is the mean over its words and pairs of log(trusted share / overall share); text that reads
like the trusted documents scores high. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 14
PRIOR = 20.0
_SPACE = r"[\x20\x09-\x0D]"


def word_list(text: Column) -> Column:
    """The text's words, parted by ASCII white space; none for an empty or null text."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, _SPACE + "+"))


def _repeated(words: str) -> str:
    """SQL for the number of words that lie in three-word windows found at least twice.

    Each window is one number: its hash, moved up to make room for its place. Sorted, equal
    windows are neighbours, so no window is compared with all others.
    """
    room = f"CAST(ceil(log2(size({words}) + 1)) AS INT)"
    keys = (f"sort_array(transform(slice(arrays_zip({words}, slice({words}, 2, size({words})), "
            f"slice({words}, 3, size({words}))), 1, size({words}) - 2), "
            f"(w, i) -> shiftleft(xxhash64(w), {room}) | i))")
    same = f"shiftright(s[i], {room}) = shiftright(s[i {{0}} 1], {room})"
    places = (f"sort_array(transform(filter(sequence(0, size(s) - 1), i -> "
              f"(i > 0 AND {same.format('-')}) OR (i < size(s) - 1 AND {same.format('+')})), "
              f"i -> CAST(s[i] & (shiftleft(1L, {room}) - 1) AS INT)))")
    covered = ("aggregate(p, named_struct('n', 0L, 'end', 0), (a, i) -> named_struct("
               "'n', a.n + i + 3 - greatest(i, a.end), 'end', i + 3), a -> a.n)")
    let = "element_at(transform(array({value}), {name} -> {body}), 1)"
    inner = let.format(value=places, name="p", body=covered)
    return f"CASE WHEN size({words}) < 4 THEN 0L ELSE {let.format(value=keys, name='s', body=inner)} END"


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``words`` and the counts that need no corpus.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters among #*$%&|<>;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in
    three-word windows that the text holds at least twice.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    # The row number is never negative. It holds back filters on the results, which would
    # otherwise put the splitting of the text inside every step over its words.
    words = F.when(F.monotonically_increasing_id() >= 0, word_list(F.col(text)))
    return (docs.withColumn("words", words)
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", F.when(F.instr(body, "\n") == 0, F.lit(0)).otherwise(
                F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
            .withColumn("n_repeat_words", F.expr(_repeated("words"))))


def _cells(words: str) -> Column:
    """The cells of all words, then those of all pairs of neighbours."""
    return F.expr(
        f"concat(transform({words}, w -> CAST(xxhash64(w) & {CELLS - 1} AS INT)), "
        f"CASE WHEN size({words}) < 2 THEN CAST(array() AS array<int>) ELSE "
        f"transform(slice(arrays_zip({words}, slice({words}, 2, size({words}))), "
        f"1, size({words}) - 1), w -> CAST(xxhash64(w) & {CELLS - 1} AS INT)) END)")


def trusted_ratios(docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id",
                   text: str = "text", most_trusted: int = 20_000) -> list[float]:
    """Per cell, log(share among trusted documents / share among all).

    PRIOR is added to what trusted documents have in a cell and to what they would have if they
    were like all others, so cells that are rare in them say little.
    Shares are counted over every document. Of the trusted keys, ``most_trusted`` at most are
    used, those of the smallest hash; this bounds what is sent to every task.
    """
    chosen = (trusted.select(F.col(key).alias("__key")).filter("__key IS NOT NULL").distinct()
              .orderBy(F.xxhash64("__key"), "__key").limit(most_trusted)
              .withColumn("__trusted", F.lit(1)))
    counts = (docs.select(F.col(key).alias("__doc"), word_list(F.col(text)).alias("words"))
              .join(F.broadcast(chosen), F.col("__doc") == F.col("__key"), "left")
              .select("__trusted", F.explode(_cells("words")).alias("cell"))
              .groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.count("__trusted").alias("good"))
              .collect())
    total, trusted_total = sum(r["n"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0.0] * CELLS
    for row in counts:
        expected = trusted_total * row["n"] / total
        ratios[row["cell"]] = math.log((row["good"] + PRIOR) / (expected + PRIOR))
    return ratios


def judge_quality(docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", text: str = "text",
                  min_words: int = 50, max_repeated: int = 50, threshold: float = -0.08,
                  most_trusted: int = 20_000) -> DataFrame:
    """``docs`` with the columns of base_counts (but not ``words``), ``base_failed``, ``score``
    and ``kept``.

    A document fails at the base with fewer than ``min_words`` words, or if more than
    ``max_repeated`` percent of them lie in repeated windows; it is then rejected. Others are kept
    if their score, the mean log ratio of a word or pair, is at least ``threshold``. ``trusted``
    lists the keys of trusted documents; without any, nothing is told apart and every score is
    about 0. A text without words scores 0 and fails at the base. Null keys are never trusted.
    Columns of ``docs`` that have the name of a new one, or are named words, are replaced.
    """
    ratios = trusted_ratios(docs, trusted, key=key, text=text, most_trusted=most_trusted)
    # One text constant, which Spark turns into an array once, keeps the plan small.
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    found = base_counts(docs, text)
    total = F.aggregate(_cells("words"), F.lit(0.0), lambda s, c: s + F.get(table, c))
    score = F.when(F.col("n_words") == 0, 0.0).otherwise(total / (2 * F.col("n_words") - 1))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (found.withColumn("base_failed", failed).withColumn("score", score)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
            .drop("words"))
