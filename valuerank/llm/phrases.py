"""Phrases that occur far more often than their parts suggest, found by relational mining.

Texts are cut into pieces at punctuation and line ends; phrases do not cross
them. An occurrence is a row (piece, position, phrase number).

1. Words are counted, and pairs of neighbouring frequent words are stored in the
   order of the texts.
2. Occurrences of one length are counted by phrase, and only those of frequent
   phrases go on (a semi-join). Sorted by piece and position, the relation is merged
   with itself one position later: two neighbours are an occurrence one word longer.
   That relation is stored, and counted in turn.
3. All parts of a frequent phrase are frequent, so every count that a score needs
   is in the tables of frequent phrases.

A table of frequent phrases is broadcast if its measured size allows it; a larger one
is joined by shuffling both sides.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuerank.llm.text import text_blocks
from valuerank.session import scratch_path

LONGEST = 5
LEAST_COUNT = 100
#: A phrase goes if a longer one has at least so many hundredths of its occurrences.
COVERED_PERCENT = 100
TOP = 2000

#: Different words that a task counts before it hands them on.
HELD_WORDS = 500_000
#: Bytes of a table that is broadcast.
BROADCAST_BYTES = 32 << 20

_BREAKS = ".,;:!?\x0b\x0c\r"
_WORDS_ONLY = bytes.maketrans((string.ascii_uppercase + _BREAKS).encode(), (string.ascii_lowercase + " " * len(_BREAKS)).encode())


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the session's shared folder and read back, so that its size is known."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _beside(phrases: DataFrame) -> DataFrame:
    """``phrases``, to be broadcast if it is small."""
    size = phrases.agg(F.sum(F.octet_length("phrase") + 64)).first()[0] or 0
    return F.broadcast(phrases) if size <= BROADCAST_BYTES else phrases


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, a): how often a task's texts have each word; a word can come in several rows."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            words = pa.array(list(found), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), words, pa.array(list(found.values()), pa.int64())],
                                             ["lang", "phrase", "a"])
        counts.clear()

    for rows, data, offsets in text_blocks(batches):
        text, cuts = data.tobytes().translate(_WORDS_ONLY), offsets.tolist()
        for lang, a, b in zip(rows.column(0).to_pylist(), cuts, cuts[1:]):
            counts[lang].update(text[a:b].split())
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from counted()
    yield from counted()


def _pieces(docs: DataFrame) -> DataFrame:
    """(lang, piece, words) of every piece that has words."""
    text = F.translate("text", string.ascii_uppercase + _BREAKS + "\t", string.ascii_lowercase + "\n" * len(_BREAKS) + " ")
    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(text, "\n")).alias("words"))
            .select("lang", F.monotonically_increasing_id().alias("piece"),
                    F.filter(F.split("words", " "), lambda word: word != "").alias("words"))
            .where(F.size("words") > 0))


def _neighbours(pieces: DataFrame, words: DataFrame) -> DataFrame:
    """(piece, position, left, right): the numbers of neighbouring frequent words, in the order of the texts."""
    pairs = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("a"), F.slice("words", 2, F.size("words") - 1).alias("b"))
    rows = pieces.where(F.size("words") > 1).select("lang", "piece", F.posexplode(pairs).alias("position", "pair"))
    words = _beside(words)
    left = words.select("lang", F.col("phrase").alias("a"), F.col("id").alias("left"))
    right = words.select("lang", F.col("phrase").alias("b"), F.col("id").alias("right"))
    return (rows.select("lang", "piece", "position", "pair.a", "pair.b")
            .join(left, ["lang", "a"]).join(right, ["lang", "b"]).select("piece", "position", "left", "right"))


def _frequent(occurrences: DataFrame, shorter: DataFrame, least: int) -> DataFrame:
    """(left, right, a, id, lang, phrase): frequent phrases by the numbers of their first and last words but one."""
    counts = occurrences.groupBy("left", "right").agg(F.count("*").alias("a")).where(F.col("a") >= least)
    first = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"))
    last = shorter.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("word"))
    return counts.join(first, "left").join(last, "right").select(
        "left", "right", "a", F.monotonically_increasing_id().alias("id"), "lang", F.concat_ws(" ", "start", "word").alias("phrase"))


def _longer(occurrences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Occurrences one word longer: frequent ones that follow each other in a piece."""
    kept = (occurrences.join(_beside(phrases).select("left", "right", "id"), ["left", "right"])
            .select("piece", "position", F.col("id").alias("left")))
    order = Window.partitionBy("piece").orderBy("position")
    following = F.lead(F.struct("position", "left")).over(order)
    return (kept.withColumn("next", following).where("next.position = position + 1")
            .select("piece", "position", "left", F.col("next.left").alias("right")))


def _uncovered(phrases: DataFrame, longer: DataFrame | None, percent: int) -> DataFrame:
    """Phrases without a longer one that has ``percent`` of their occurrences.

    Phrases one word longer decide: they occur at least as often as any still longer one.
    """
    if longer is None:
        return phrases
    around = longer.select(F.explode(F.array("left", "right")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("around"))
    return phrases.join(around, "id", "left").where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a")))


def _scored(candidates: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """Each candidate's lowest score among its cuts into two parts; the shorter first part on a tie."""
    words = F.split("phrase", " ")
    cuts = (candidates.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.concat_ws(" ", F.slice("words", 1, F.col("cut"))).alias("first"),
                    F.concat_ws(" ", F.slice("words", F.col("cut") + 1, F.size("words"))).alias("rest")))
    first = known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    product = {"over": F.lit(1000) * exact("a") * exact("n"), "under": exact("l") * exact("r")}
    return (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
            .withColumns(product).withColumn("score", F.expr("over div under"))
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
            .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases by score.

    ``docs`` has a ``lang`` and a ``text``; other columns are ignored. A null
    ``lang`` counts as ``und``; a null or empty text has no words. A-Z are in lower
    case, words are what spaces and tabs separate, and pieces end at ``.,;:!?`` and
    at line ends. Everything is counted by language, overlaps included: ``n`` all
    words, ``a`` the phrase, ``l`` and ``r`` the two parts of the cut with the lowest
    ``floor(1000 * a * n / (l * r))``, which is the score. Phrases have 2 to
    ``longest`` words and ``a`` of at least ``least``. One inside a longer phrase with
    ``covered_percent`` of its occurrences is left out. Ties in the ranking go to the
    larger ``a``, then to the phrase that comes first in byte order.
    """
    pieces = _pieces(docs)
    words = _stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
                    .mapInArrow(_count_words, "lang string, phrase string, a long")
                    .groupBy("lang", "phrase").agg(F.sum("a").alias("a")), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    phrases = _stored(words.where(F.col("a") >= least).withColumn("id", F.monotonically_increasing_id()), "phrases-1")
    occurrences = _neighbours(pieces, phrases)
    by_length = [phrases]
    for length in range(2, longest + 1):
        occurrences = _stored(occurrences, f"occurrences-{length}")
        by_length.append(_stored(_frequent(occurrences, by_length[-1], least), f"phrases-{length}"))
        occurrences = _longer(occurrences, by_length[-1])

    known = candidates = None
    for phrases, longer in zip(by_length, [*by_length[1:], None]):
        rows = phrases.select("lang", "phrase", "a")
        known = rows if known is None else known.unionByName(rows)
        if phrases is not by_length[0]:
            rows = _uncovered(phrases, longer, covered_percent).select("lang", "phrase", "a")
            candidates = rows if candidates is None else candidates.unionByName(rows)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(candidates, known, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def mine_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in ``documents``."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
