"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Two words are one edit apart exactly when their common beginning and common end together
reach the longer word's length minus one.  So one of the two covers half of that, and
only words that share such a half meet.  The words of a half are compared in tiles: as
rows of letters, padded to one width, pair by pair of rows but all at once.  A half that
many words share is cut into blocks, and every two blocks make a tile of their own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.llm.text_batches import ragged_index
from quotebook.operators.common import materialize

# Letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
_RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
BLOCK = 2000            # words of a half compared in one tile
TILE_CELLS = 1 << 24    # letters compared at once


def word_counts(documents: DataFrame, key: str = "doc_id", text: str = "text", misspell_every: int = 0,
                most: int = 500_000) -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters, with A-Z in lower case.

    ``misspell_every`` plants known misspellings: of the runs whose checksum with their
    document's key it divides, one letter is left out.  A null text has no words, and a
    run of one letter that loses it is none.  Tasks combine their counts and keep at most
    ``most`` words at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()),
                                                pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = Counter(_RUN.findall(body.as_buffer().to_pybytes().lower())) if body.is_valid else {}
                if misspell_every:
                    start = zlib.crc32(f"{doc}:".encode())
                    for run in [r for r in runs if not zlib.crc32(r, start) % misspell_every]:
                        letters, at = run.decode(), zlib.crc32(run, start)
                        at %= len(letters)
                        counts[(letters[:at] + letters[at + 1:]).encode()] += runs.pop(run)
                counts.update(runs)
                if len(counts) > most:
                    yield rows()
        yield rows()

    texts = documents.select(F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: np.ndarray, lengths: np.ndarray, width: int, from_end: bool) -> np.ndarray:
    """Words as rows of letters, padded with zeros; from their ends on if ``from_end``."""
    cells = np.zeros((len(words), width), np.uint8)
    row, column = np.repeat(np.arange(len(words)), lengths), ragged_index(np.zeros(len(words), np.int64), lengths)
    at = np.repeat(lengths, lengths) - 1 - column if from_end else column
    cells[row, at] = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return cells


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every two rows (distinct words always differ somewhere)."""
    return np.argmax(a != b, axis=1)


def _near_in_tiles(words: np.ndarray, longer: int, tile: np.ndarray, block: np.ndarray, crossed: np.ndarray,
                   ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart whose longer word has ``longer`` letters; rows come sorted by ``tile``.

    A crossed tile compares two blocks with each other, another one compares a block with itself.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    heads, tails = (_letters(words, lengths, longer, end) for end in (False, True))
    half = longer // 2
    last = np.searchsorted(tile, tile, side="right")
    following = last - np.arange(len(tile)) - 1
    step = max(1, TILE_CELLS // longer)
    upto = np.concatenate([[0], np.cumsum(following)])
    row = 0
    while row < len(words):
        end = max(row + 1, int(np.searchsorted(upto, upto[row] + step, side="right")) - 1)
        a = np.repeat(np.arange(row, end), following[row:end])
        b = ragged_index(np.arange(row, end) + 1, following[row:end])
        fits = (np.maximum(lengths[a], lengths[b]) == longer) & (~crossed[a] | (block[a] != block[b]))
        a, b = a[fits], b[fits]
        head, tail = _shared(heads[a], heads[b]), _shared(tails[a], tails[b])
        # Words with both halves in common meet twice; their pair counts where the beginnings meet.
        near = (head + tail >= longer - 1) & (~ends[a] | (head < half))
        yield a[near], b[near]
        row = end


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n_near`` and ``best`` of the words that have others one edit apart.

    ``words`` has distinct ``word`` and ``n``.  ``best`` is the near word of largest ``n``,
    the smallest in code-point order of equals, as a struct of ``less`` (``-n``) and ``word``.
    """
    size = F.length("word")
    halves = [F.struct(longer.alias("longer"), F.lit(end).alias("at_end"), half.alias("half"))
              for longer in (size, size + 1)
              for end, half in ((False, F.left("word", F.floor(longer / 2).cast("int"))),
                                (True, F.right("word", F.floor(longer / 2).cast("int"))))]
    keyed = words.select("word", "n", F.inline(F.array(*halves)))
    key = ["longer", "at_end", "half"]
    sizes = keyed.groupBy(*key).agg(F.count("*").alias("many")).where("many > 1")
    # A block of a large half goes to one tile with itself and to one with each other block.
    blocks = F.ceil(F.col("many") / block).cast("int")
    own = F.when(blocks > 1, F.pmod(F.xxhash64("word"), blocks).cast("int")).otherwise(0).alias("block")
    dealt = (keyed.join(sizes, key).withColumn("blocks", blocks).select(*key, "word", "n", "blocks", own)
             .select(*key, "word", "n", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("longer", "at_end", "word", "n", "block", (F.col("block") != F.col("other")).alias("crossed"),
                     F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other")).alias("tile")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        longer = rows["longer"].to_numpy()
        for length in np.unique(longer).tolist():
            here = rows.filter(pa.array(longer == length))
            word, n = here["word"].to_numpy(), here["n"].to_numpy()
            tile, own = here["tile"].to_numpy(), here["block"].to_numpy()
            crossed, ends = (here[c].to_numpy(zero_copy_only=False) for c in ("crossed", "at_end"))
            for a, b in _near_in_tiles(word, length, tile, own, crossed, ends):
                a, b = np.concatenate([a, b]), np.concatenate([b, a])
                if len(a):
                    yield _best_of(word, n, a, b)

    return (dealt.repartition("tile").sortWithinPartitions("longer", "tile")
            .mapInArrow(compare, "word string, n_near long, best struct<less: long, word: string>")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _best_of(word: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Number of near words and the best one for every row of ``a``."""
    order = np.lexsort((word[b], -n[b], a))
    a, b = a[order], b[order]
    firsts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
    best = pa.StructArray.from_arrays([pa.array(-n[b[firsts]]), pa.array(word[b[firsts]], pa.string())], ["less", "word"])
    return pa.RecordBatch.from_arrays([pa.array(word[a[firsts]], pa.string()), pa.array(np.diff(np.append(firsts, len(a)))), best],
                                      ["word", "n_near", "best"])


def spelling_variants(documents: DataFrame, key: str = "doc_id", text: str = "text", misspell_every: int = 0,
                      min_letters: int = 5, min_count: int = 3, times: int = 2, block: int = BLOCK) -> DataFrame:
    """Every word with the more common word that it is probably a variant of.

    Words are runs of Latin letters with at least ``min_letters`` letters and
    ``min_count`` occurrences ``n``.  ``form`` is the near word of largest ``n`` if that is
    at least ``times`` as common, and ``form_n`` its count; ``root`` is where following the
    forms ends, the word itself without a form.  ``n_near`` counts all words one edit apart.

    Null and empty texts have no words, repeated rows count each time, and an empty table
    gives no rows.
    """
    words = word_counts(documents, key, text, misspell_every).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = materialize(words, "words")
    common = -F.col("best.less") >= times * F.col("n")
    forms = words.join(near_words(words, block), "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"))
    rows = materialize(forms, "forms")
    # Every round doubles the steps followed; counts grow along them, so 64 steps reach any root.
    jumps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(jumps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")), "roots")
        jumps = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return rows.join(jumps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
