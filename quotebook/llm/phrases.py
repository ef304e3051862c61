"""Find phrases whose words belong together, by how often they occur with and without each other.

Only phrases of frequent words can be frequent.  So words are counted first, and the
frequent ones are numbered; then pairs of frequent words; then phrases of three and four
words made of frequent pairs.  A phrase is a pair of such numbers packed into one key,
counted in counting quotient filters, which tasks give out and which are merged by key
range.  All counts are exact, except that words are recognised by 64-bit hashes: a rare
word could pass for a frequent one if theirs were equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebook.llm.counting_filter import FILTER_COLUMNS, Counter, KeySpace, merge
from quotebook.llm.ordering import ranges_for
from quotebook.llm.sorted_keys import save_keys, sorted_keys
from quotebook.llm.text_batches import mix, span_hashes, text_blocks, word_spans
from quotebook.operators.common import materialize

_PIECE_ENDS = ".,;:!?\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULT = "lang string, rank int, phrase string, a long, l long, r long, n long, score long"

# Words are runs of anything but blanks, tabs and the ends of pieces; A-Z count as a-z.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[0] = ord("A")    # a NUL is part of a word, and no folded byte is an A
for _c in _UPPER:
    _WORD_BYTES[ord(_c)] = ord(_c.lower())
for _c in " \t" + _PIECE_ENDS:
    _WORD_BYTES[ord(_c)] = 0
_ENDS_PIECE = np.isin(np.arange(256), [ord(c) for c in _PIECE_ENDS])


def _word_keys(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word of a block, made of its text's group and the word; and whether the next word follows it in a piece."""
    folded, starts, ends, bounds = word_spans(data, offsets, _WORD_BYTES)
    many = np.diff(bounds)
    text = np.repeat(np.arange(len(many)), many)
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts] if len(data) else starts
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return mix(span_hashes(folded, starts, ends) ^ groups[text]), follows


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of every distinct word."""
    words = texts.select("lang", F.explode(F.split("text", f"[ \t{_PIECE_ENDS}]+")).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n")).where("word != ''")
    return counts.groupBy("lang", F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _group() -> Column:
    return F.xxhash64("lang").alias("group")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        groups = batch.column(0).to_numpy().view(np.uint64)
        for first, data, offsets in text_blocks(batch.column(1)):
            yield (first, *_word_keys(data, offsets, groups[first:first + len(offsets) - 1]))


def _numbered(table: DataFrame, many: int, name: str) -> tuple[DataFrame, str]:
    """``table`` with each row's number as ``id``, by which tasks know its ``key``; and the folder of the keys."""
    folder = save_keys(table, many, name)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("id", pa.array(sorted_keys(folder).find(batch.column("key").to_numpy())))

    saved = table.sparkSession.read.parquet(folder)
    columns = ", ".join(f"{name} {kind}" for name, kind in saved.dtypes)
    return saved.mapInArrow(number, f"{columns}, id long"), folder


def _counted(texts: DataFrame, bits: int, keys_of, min_count: int) -> DataFrame:
    """``key`` and ``n`` of the keys that occur at least ``min_count`` times; ``keys_of(words, follows)`` gives a block's keys."""
    space = KeySpace(bits, ranges_for(texts))
    names = [column.split()[0] for column in FILTER_COLUMNS.split(", ")]

    def rows(filters) -> Iterator[pa.RecordBatch]:
        for packed in filters:
            yield pa.RecordBatch.from_arrays([pa.array([packed[0]], pa.int32()), *(pa.array([b], pa.binary()) for b in packed[1:])], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(space)
        for _, words, follows in _blocks(batches):
            yield from rows(counter.add(keys_of(words, follows)))
        yield from rows(counter.flush())

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = ((row["part"], *(row[name] for name in names[1:])) for batch in batches for i in range(len(batch))
                   for row in batch.slice(i, 1).to_pylist())
        for keys, counts in merge(space, filters):
            enough = counts >= min_count
            yield pa.RecordBatch.from_arrays([pa.array(keys[enough].view(np.int64)), pa.array(counts[enough])], ["key", "n"])

    filters = texts.select(_group(), "text").mapInArrow(count, FILTER_COLUMNS)
    return filters.repartitionById(len(space.firsts) - 1, F.col("part")).sortWithinPartitions("part").mapInArrow(total, "key long, n long")


def frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f`` of all phrases of up to four words with ``f >= min_count``.

    ``texts`` has ``lang`` and ``text``; ``words`` has ``lang``, ``word`` and ``n`` of its frequent words.
    """
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).to_numpy().view(np.uint64)
            for first, data, offsets in text_blocks(batch.column(2)):
                keys, _ = _word_keys(data, offsets, groups[first:first + len(offsets) - 1])
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(keys)) for c in batch.columns[1:]), pa.array(keys.view(np.int64))],
                                                 ["lang", "word", "n", "key"])

    many_words = words.count()
    keyed = words.select(_group(), "lang", "word", "n").mapInArrow(key, "lang string, word string, n long, key long")
    words, word_file = _numbered(keyed, many_words, "frequent-words")
    single = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("f"))
    half = max(1, many_words.bit_length())
    if half > 31:
        raise ValueError("more than 2 billion frequent words: raise min_count")

    def pairs(keys: np.ndarray, follows: np.ndarray) -> np.ndarray:
        ids = sorted_keys(word_file).find(keys)
        at = np.flatnonzero(follows[:-1] & (ids[:-1] >= 0) & (ids[1:] >= 0))
        return (ids[at] << half | ids[at + 1]).astype(np.uint64)

    found = materialize(_counted(texts, 2 * half, pairs, min_count), "frequent-pairs")
    many_pairs = found.count()
    pair_rows, pair_file = _numbered(found, many_pairs, "pairs")
    wide = max(half, many_pairs.bit_length())
    if wide > 31:
        raise ValueError("more than 2 billion frequent pairs: raise min_count")

    def longer(keys: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """A pair and the word after it, or a pair and the pair after it (marked by the top bit)."""
        ids = sorted_keys(word_file).find(keys)
        pair = np.full(len(ids) + 2, -1, np.int64)
        at = np.flatnonzero(follows[:-1] & (ids[:-1] >= 0) & (ids[1:] >= 0))
        pair[at] = sorted_keys(pair_file).find((ids[at] << half | ids[at + 1]).astype(np.uint64))
        three = np.flatnonzero((pair[:-2] >= 0) & (pair[1:-1] >= 0))
        four = three[pair[three + 2] >= 0]
        return np.concatenate([pair[three] << wide | ids[three + 2], 1 << 2 * wide | pair[four] << wide | pair[four + 2]]).astype(np.uint64)

    def halves(bits: int) -> list[Column]:
        mask = F.lit((1 << bits) - 1).cast("long")
        return [F.shiftright("key", bits).bitwiseAND(mask).alias("first"), F.col("key").bitwiseAND(mask).alias("second")]

    def joined(rows: DataFrame, firsts: DataFrame, seconds: DataFrame, size: int) -> DataFrame:
        return (rows.join(firsts.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start")), "first")
                .join(seconds.select(F.col("id").alias("second"), F.col("phrase").alias("rest")), "second")
                .select("lang", F.concat_ws(" ", "start", "rest").alias("phrase"), F.lit(size).alias("size"), F.col("n").alias("f"), *(
                    ["id"] if "id" in rows.columns else [])))

    words = words.select("id", "lang", F.col("word").alias("phrase"))
    two = materialize(joined(pair_rows.select("id", "n", *halves(half)), words, words, 2), "pairs")
    more = materialize(_counted(texts, 2 * wide + 1, longer, min_count).select("n", *halves(wide), F.shiftright("key", 2 * wide).alias("even")),
                       "longer-phrases")
    return (single.unionByName(two.drop("id")).unionByName(joined(more.where("even = 0"), two, words, 3))
            .unionByName(joined(more.where("even = 1"), two, two, 4)))


def _parts(phrase: Column, size: Column) -> Column:
    """The phrases of at least two words inside a longer one, itself left out."""
    words = F.split(phrase, " ")
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda many: F.transform(
        F.sequence(F.lit(1), size - many + 1), lambda start: F.array_join(F.slice(words, start, many), " "))))
    return F.when(size > 2, inside)


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, top: int = 2000,
                 inside_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of every language whose words occur together rather than apart.

    A phrase has two to four words that stand next to each other within a piece of text,
    and occurs ``a >= min_count`` times.  Cut into two parts that occur ``l`` and ``r``
    times, its score is ``2,000,000 a / (l + r)``, rounded down; the worst cut counts, the
    earliest of equals.  A phrase is left out if a longer one around it makes up
    ``inside_percent`` of its occurrences.  ``n`` counts the language's words.

    A null text has no words, and a null language is called ``und``.  Repeated rows count
    each time; without frequent phrases, the result is empty.
    """
    texts = documents.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    counts = materialize(_word_counts(texts), "word-counts")
    grams = materialize(frequent_phrases(texts, counts.where(F.col("n") >= min_count), min_count), "phrases")

    phrases = grams.where("size > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("start"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    left = grams.select("lang", F.col("phrase").alias("start"), F.col("f").alias("l"))
    right = grams.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Decimals hold products beyond 64 bits.
    score = F.expr("cast(a as decimal(28, 0)) * cast(2000000 as decimal(7, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.join(left, ["lang", "start"]).join(right, ["lang", "rest"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    around = (phrases.where("size > 2").select("lang", F.explode(_parts(F.col("phrase"), F.col("size"))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(28, 0)") * 100 < F.col("a").cast("decimal(28, 0)") * inside_percent))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
