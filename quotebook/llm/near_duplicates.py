"""Group near-duplicate documents by consistent weighted sampling.

Texts become sets of five-word shingles, weighted by how often they stand in the
text (tf) and by how rare they are in the corpus (idf).  Improved consistent
weighted sampling draws shingles so that two texts draw the same one with the
probability of their weighted Jaccard similarity.  Bands of draws bring candidates
together in buckets.  A bucket picks leaders that differ from each other, and each member
is paired with the few leaders most like it, so pairs grow with the members and not with their
square; large buckets are cut into blocks, whose leaders meet again.  Pairs are verified
on whole texts.  That joins most classes cheaply.  Then all members of a bucket that are
still in different classes are compared with each other, so that no link of a bucket is lost.

The idf is the logarithm of how many times more documents there are than hold the shingle, counted over
all texts.  The shingles that thousands of copies share are frequent *because* of the copies, and weigh
less than the copies' few edits.  So that large groups stay whole, every text is also drawn from with all
weights at 1, and texts are linked by either similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.llm.text_batches import map_texts, mix, text_blocks, word_hashes
from quotebook.llm.worker_memory import kept
from quotebook.operators.common import join_small, materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4          # a pair at 0.8 shares a band with probability 0.9994
DRAWS = BANDS * ROWS
VIEWS = 2                    # texts are drawn from by tf and idf, and with all weights at 1
# Drawings of a pair at 0.8 agree in 45 of 56 places, give or take 3.
SKETCH_SIMILARITY = 0.6
BLOCK = 2000                 # members of a bucket that one task compares at a time
LEADERS = 3                  # leaders that a bucket pairs each member with
PART = 500                   # members on either side when classes of a bucket are compared
CELLS = 1 << 22              # document frequencies are counted in this many cells, a power of 2

_PARTS = 64                  # cells are added up in this many parts
_STEP = 0.18                 # weights are drawn for on a log scale with this step, up to about 800
_LEVELS = 40
_SPREAD = [np.uint64(pow(0xD6E8FEB86659FD93, i, 1 << 64)) for i in range(SHINGLE)]


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: ``(hashes, occurrences, bounds per text)``, sorted within a text.

    A text of fewer words than a shingle is one shingle, unless it has no words.
    """
    words, bounds = word_hashes(data, offsets)
    sizes = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(SHINGLE - 1, np.uint64)])
    found = sum(padded[i:i + len(words)] * _SPREAD[i] for i in range(SHINGLE)) if len(words) else words
    many = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, sizes > 0)
    for row in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)).tolist():
        own = words[bounds[row]:bounds[row + 1]]
        found[bounds[row]] = (own * np.array(_SPREAD[:len(own)])).sum() + np.uint64(len(own))
    keep = np.arange(len(words)) - np.repeat(bounds[:-1], sizes) < np.repeat(many, sizes)
    found, bounds = mix(found[keep]), np.concatenate([[0], np.cumsum(many)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[bounds[bounds < len(found)]] = True
    places = np.flatnonzero(new)
    return found[places], np.diff(np.append(places, len(found))), np.searchsorted(places, bounds)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def document_frequencies(documents: DataFrame, text: str = "text") -> np.ndarray:
    """In how many documents the shingles of each of ``CELLS`` cells stand; every shingle of every text counts.

    Shingles are dealt into cells by hash, so the counts need the same memory for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                np.add.at(many, _cells(shingles(data, offsets)[0]), 1)
        if many.any():
            parts = many.reshape(_PARTS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "many"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, many in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(many.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "many"])

    schema = "part int, many binary"
    counted = documents.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, schema)
    found = np.zeros((_PARTS, CELLS // _PARTS), np.uint32)
    for part, many in counted.repartition("part").mapInArrow(add, schema).collect():
        found[part] = np.frombuffer(many, np.uint32)
    return found.ravel()


def inverse_frequencies(many: np.ndarray, total: int) -> np.ndarray:
    """The idf of every cell's shingles: 1 if all documents hold them, and more with the logarithm of their rarity.

    Other shingles of a cell add about the mean of all cells to its count, which is taken off again.
    """
    idf = many.astype(np.float32)
    idf -= many.mean()
    np.clip(idf, 1, max(total, 1), out=idf)
    idf += 1
    np.log(idf, out=idf)
    return (1 + np.log(1 + max(total, 1)) - idf).astype(np.float16)


def weights(hashes: np.ndarray, occurrences: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """tf times idf."""
    return occurrences * idf[_cells(hashes)].astype(np.float64)


def _variates() -> tuple[np.ndarray, np.ndarray]:
    """Consistent weighted sampling for 2**16 tabulated variates and every weight level.

    The first table ranks all outcomes (the smallest wins a draw); the second has, by
    rank, the quantised weight that must agree as well.
    """
    rng = np.random.default_rng(2010)
    r, c = rng.gamma(2, 1, 1 << 16), rng.gamma(2, 1, 1 << 16)
    beta = rng.random(1 << 16)
    value, quantised = np.empty((_LEVELS, 1 << 16)), np.empty((_LEVELS, 1 << 16), np.int16)
    for level in range(_LEVELS):
        t = np.floor((level - 2) * _STEP / r + beta)
        value[level], quantised[level] = np.log(c) - r * (t - beta) - r, t
    order = np.argsort(value, axis=None, kind="stable")
    ranks = value.reshape(-1).view(np.uint64)        # the values aren't needed any more
    ranks[order] = np.arange(len(order), dtype=np.uint64) << np.uint64(42)
    return ranks, quantised.ravel()[order]


def draw(hashes: np.ndarray, weight: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``DRAWS`` samples of every text, one row each; texts without shingles must be left out."""
    ranks, quantised = kept("near duplicates", "variates", _variates)
    level = np.clip(np.rint(np.log(weight) / _STEP) + 2, 0, _LEVELS - 1).astype(np.int64) << 16
    low = hashes >> np.uint64(22)
    samples = np.empty((len(bounds) - 1, DRAWS), np.uint64)
    for k in range(DRAWS):
        if k % 4 == 0:
            bits = mix(hashes + np.uint64(0x9E3779B97F4A7C15 * (k + 1) & (1 << 64) - 1))
        code = (bits >> np.uint64(16 * (k % 4)) & np.uint64(0xFFFF)).astype(np.int64)
        best = np.minimum.reduceat(ranks[level | code] | low, bounds[:-1])
        samples[:, k] = mix((best & np.uint64((1 << 42) - 1)) ^ quantised[(best >> np.uint64(42)).astype(np.int64)].astype(np.int64).view(np.uint64) << np.uint64(43))
    return samples


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of ``DRAWS`` places sketches agree, in the view in which they agree most."""
    same = a == b
    return same.reshape(*same.shape[:-1], VIEWS, DRAWS).sum(-1, dtype=np.uint8).max(-1)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two ``(sorted hashes, weights)`` sets, or the plain one if it is higher.

    So neither a repeated passage nor the idf parts texts that share four fifths of their shingles.
    """
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    both = b[0][at] == a[0]
    shared, common = np.minimum(a[1][both], b[1][at[both]]).sum(), both.sum()
    return max(float(shared / (a[1].sum() + b[1].sum() - shared)), float(common / (len(a[0]) + len(b[0]) - common)))


def sketches(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, ``digest`` of the text, and for texts with words ``keys``, one per view and band, and ``sketch``."""
    def sketch(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        hashes, occurrences, bounds = shingles(data, offsets)
        full = np.flatnonzero(np.diff(bounds))
        keys, drawn = [None] * (len(offsets) - 1), [None] * (len(offsets) - 1)
        if len(full):
            views = [weights(hashes, occurrences, idf), np.ones(len(hashes))]
            samples = np.hstack([draw(hashes, weight, np.append(bounds[full], len(hashes))) for weight in views])
            spread = np.array(_SPREAD[:ROWS])
            bands = mix((samples.reshape(-1, VIEWS * BANDS, ROWS) * spread).sum(2) + np.arange(VIEWS * BANDS, dtype=np.uint64))
            for row, k, s in zip(full.tolist(), bands.view(np.int64).tolist(), samples.astype(np.uint16)):
                keys[row], drawn[row] = k, s.tobytes()
        return [pa.array(keys, pa.list_(pa.int64())), pa.array(drawn, pa.binary())]

    hashed = documents.withColumn("digest", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    return map_texts(hashed, sketch, "keys array<long>, sketch binary", ["doc_id", "digest"]).select("row.*", "keys", "sketch")


def _nearest_leaders(drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(members, their leaders, all leaders)`` of a block of sketches.

    Whoever isn't like an earlier leader becomes one.  A member is paired with the leaders
    most like it whose sketches agree well enough with its own.
    """
    best, leaders, agree = np.zeros(len(drawn), np.uint8), [], []
    for i in range(len(drawn)):
        if best[i] < SIMILARITY * DRAWS:
            near = agreement(drawn, drawn[i])
            near[i] = 0
            best = np.maximum(best, near)
            leaders.append(i)
            agree.append(near.astype(np.int8))
    agree, leaders = np.stack(agree), np.array(leaders)
    most = min(LEADERS, len(leaders))
    top = np.argpartition(-agree, most - 1, axis=0)[:most]
    near = np.take_along_axis(agree, top, 0) >= SKETCH_SIMILARITY * DRAWS
    return np.nonzero(near)[1], leaders[top[near]], leaders


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """Pairs and leaders of every block of a bucket.

    ``members`` has ``key``, ``block``, ``doc_id`` and ``sketch``.  Returns ``key``, ``doc_id`` and ``leader``: a
    row for each pair, and one without ``leader`` for each leader.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def pair(rows: pa.Table) -> pa.RecordBatch:
            keys, blocks, ids = (rows.column(i).to_numpy() for i in range(3))
            drawn = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint16).reshape(-1, VIEWS * DRAWS)
            edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1]), [True]]))
            sizes = np.diff(edges)
            # Most buckets hold two texts: these are compared all at once.
            two = edges[:-1][sizes == 2]
            alike = agreement(drawn[two], drawn[two + 1]) / DRAWS
            near = two[alike >= SKETCH_SIMILARITY]
            members, their, leaders = [near + 1], [near], [two, two[alike < SIMILARITY] + 1, edges[:-1][sizes == 1]]
            for a, n in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                for kept, found in zip((members, their, leaders), _nearest_leaders(drawn[a:a + n])):
                    kept.append(found + a)
            members, their, leaders = (np.concatenate(x) for x in (members, their, leaders))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys[members], keys[leaders]])), pa.array(np.concatenate([ids[members], ids[leaders]])),
                 pa.concat_arrays([pa.array(ids[their]), pa.nulls(len(leaders), pa.int64())])], ["key", "doc_id", "leader"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows]).combine_chunks()
            # The last block may go on in the next batch.
            keys, blocks = (rows.column(i).to_numpy() for i in range(2))
            done = np.flatnonzero((keys != keys[-1]) | (blocks != blocks[-1]))
            cut = int(done[-1]) + 1 if len(done) else 0
            if cut:
                yield pair(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None and len(held):
            yield pair(held)

    # Half of the buckets choose leaders from the other end, so that a text meets different ones.
    turn = F.when(F.col("key") % 2 == 0, F.col("doc_id")).otherwise(-F.col("doc_id"))
    dealt = (members.select("key", "block", "doc_id", "sketch").repartition("key", "block")
             .sortWithinPartitions("key", "block", turn))
    return dealt.mapInArrow(run, "key long, doc_id long, leader long")


def candidate_pairs(sketched: DataFrame) -> DataFrame:
    """Distinct pairs ``doc_id`` above ``leader`` whose sketches agree, from ``doc_id``, ``keys`` and ``sketch``.

    Blocks' leaders meet again in fewer blocks, until a bucket has one block left or its
    members are so unlike each other that most of them lead.
    """
    keys, found = sketched.select("doc_id", F.explode("keys").alias("key")), None
    while True:
        many = materialize(keys.groupBy("key").agg(F.count("*").alias("many")).filter("many > 1"), "buckets")
        blocks = F.pmod(F.xxhash64("doc_id", F.lit(0 if found is None else 1)), F.ceil(F.col("many") / BLOCK))
        # Most keys stand alone; only members of shared buckets need their sketches.
        members = keys.join(many, "key").select("key", "doc_id", blocks.alias("block"))
        paired = materialize(_bucket_pairs(members.join(sketched.select("doc_id", "sketch"), "doc_id")), "paired")
        new = paired.filter("leader is not null").select(F.greatest("doc_id", "leader").alias("doc_id"), F.least("doc_id", "leader").alias("leader"))
        found = new if found is None else found.union(new)
        large = many.filter(F.col("many") > BLOCK)
        if large.isEmpty():
            return found.distinct()
        leaders = paired.filter("leader is null")
        open_keys = (leaders.groupBy("key").agg(F.count("*").alias("left")).join(large, "key").filter("2 * left < many").select("key"))
        keys = leaders.join(open_keys, "key").select("doc_id", "key")


def _verified(pairs: DataFrame, documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """Keep the pairs whose whole texts are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = []
                for column in (2, 3):
                    own = []
                    for _, data, offsets in text_blocks(part.column(column)):
                        hashes, occurrences, bounds = shingles(data, offsets)
                        weight = weights(hashes, occurrences, idf)
                        own += [(hashes[a:b], weight[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                    sets.append(own)
                near = [similarity(a, b) >= SIMILARITY for a, b in zip(*sets)]
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(near)) for c in part.columns[:2]], ["doc_id", "leader"])

    involved = pairs.select(F.explode(F.array("doc_id", "leader")).alias("doc_id")).distinct()
    texts = join_small(documents, involved, "doc_id", "left_semi")
    return (pairs.join(texts.withColumnRenamed("text", "text_a"), "doc_id")
            .join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("text_b")), "leader")
            .select("doc_id", "leader", "text_a", "text_b").mapInArrow(run, "doc_id long, leader long"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id it is linked with, however indirectly.

    ``links`` has ``doc_id`` above ``leader``.  Every round hangs all neighbours of a
    document onto its smallest one, first the larger, then the smaller neighbours; the
    rounds needed grow with the logarithm of the longest chain.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("doc_id", "leader").cast("decimal(38,0)"))).first())

    links = materialize(links.distinct(), "links")
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.union(links.select("leader", "doc_id"))
        least = both.groupBy("doc_id").agg(F.least(F.min("leader"), F.col("doc_id")).alias("least"))
        larger = (both.join(least, "doc_id").filter(F.col("leader") > F.col("doc_id"))
                  .select(F.col("leader").alias("doc_id"), F.col("least").alias("leader"))).distinct()
        least = larger.groupBy("doc_id").agg(F.min("leader").alias("least"))
        smaller = larger.join(least, "doc_id").select(
            F.when(F.col("leader") == F.col("least"), F.col("doc_id")).otherwise(F.col("leader")).alias("doc_id"),
            F.col("least").alias("leader"))
        links = materialize(smaller.filter("doc_id != leader").distinct(), "links")
    return links.withColumnRenamed("leader", "class_id")


def _unlinked(held: tuple, rows: tuple, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(place in held, place in rows)`` of different classes whose sketches agree, the most alike first.

    Both sides are ``(ids, classes, sketches, sides)``.  A pair counts only in the first band it shares, and if
    both are on either side, only with the smaller id held.
    """
    ids, classes, drawn, _ = held
    found = []
    step = max(1, (1 << 16) // len(ids))
    for at in range(0, len(rows[0]), step):
        other, their, sketch, side = (c[at:at + step] for c in rows)
        agree = agreement(drawn[:, None], sketch[None])
        a, b = np.nonzero((agree >= SKETCH_SIMILARITY * DRAWS) & (classes[:, None] != their)
                          & ((side == 1) | (ids[:, None] < other)))
        shared = (drawn[a] == sketch[b]).reshape(-1, VIEWS * BANDS, ROWS).all(2)
        here = shared.argmax(1) == band
        found.append((a[here], b[here] + at, agree[a, b][here]))
    a, b, agree = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-agree.astype(np.int16), kind="stable")
    return a[order], b[order]


def _compare_blocks(placed: DataFrame, idf: np.ndarray | None = None) -> DataFrame:
    """Compare the held side of every block (0) with its other rows (1 and 2).

    ``placed`` has ``key``, ``part``, ``block``, ``side``, ``band``, ``doc_id``, ``class_id`` and ``sketch``.  Without
    ``idf``, these are the rows that have a partner left to verify.  With it, ``placed`` has ``text`` too, and
    the result is the links ``doc_id`` and ``leader`` that join classes.
    """
    def weighed(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        own = []
        for _, data, offsets in text_blocks(column):
            hashes, occurrences, bounds = shingles(data, offsets)
            weight = weights(hashes, occurrences, idf)
            own += [(hashes[a:b].copy(), weight[a:b].copy()) for a, b in zip(bounds[:-1], bounds[1:])]
        return own

    def links(held: tuple, sets: list, rows: tuple, others: list, band: int, joined: dict) -> list[tuple[int, int]]:
        def root(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        found = []
        for a, b in zip(*(x.tolist() for x in _unlinked(held, rows, band))):
            one, other = root(int(held[1][a])), root(int(rows[1][b]))
            if one != other and similarity(sets[a], others[b]) >= SIMILARITY:
                joined[max(one, other)] = min(one, other)
                found.append((int(held[0][a]), int(rows[0][b])))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, kept, joined = None, [], {}
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = batch.slice(start, 2000)
                key, part, block, side, band, ids, classes = (rows.column(i).to_numpy() for i in range(7))
                drawn = np.frombuffer(b"".join(rows.column(7).to_pylist()), np.uint16).reshape(-1, VIEWS * DRAWS)
                sets = weighed(rows.column(8)) if idf is not None else []
                new = (key[1:] != key[:-1]) | (part[1:] != part[:-1]) | (block[1:] != block[:-1]) | ((side[1:] > 0) != (side[:-1] > 0))
                edges = np.flatnonzero(np.concatenate([[True], new, [True]])).tolist()
                partners, found = [], []
                for a, b in zip(edges[:-1], edges[1:]):
                    if place != (key[a], part[a], block[a]):
                        place, kept, joined = (key[a], part[a], block[a]), [], {}
                    own = (ids[a:b], classes[a:b], drawn[a:b], side[a:b])
                    if side[a] == 0:
                        kept.append((own, sets[a:b], rows.slice(a, b - a)))
                        continue
                    for held, their, source in kept:
                        if idf is not None:
                            found += links(held, their, own, sets[a:b], int(band[a]), joined)
                            continue
                        one, other = (np.unique(x) for x in _unlinked(held, own, int(band[a])))
                        if len(one):
                            partners += [source.take(pa.array(one)), rows.slice(a, b - a).take(pa.array(other))]
                if idf is not None:
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array([max(p) for p in found], pa.int64()),
                                                      "leader": pa.array([min(p) for p in found], pa.int64())})
                else:
                    yield from partners

    dealt = placed.repartition("key", "part", "block").sortWithinPartitions("key", "part", "block", "side")
    return dealt.mapInArrow(run, "doc_id long, leader long" if idf is not None else placed.schema)


def links_between_classes(sketched: DataFrame, classes: DataFrame, documents: DataFrame,
                          idf: np.ndarray) -> DataFrame:
    """Verified links that join ``classes`` (``doc_id``, ``class_id``): of all pairs that share a bucket, none is left out.

    Only members outside a bucket's largest class have to meet all others, so a large group of copies costs
    little.  Sketches are compared first; texts are fetched for the members that this leaves in doubt.
    """
    members = materialize(sketched.join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.posexplode("keys").alias("band", "key")), "members")
    # Two members alone have been compared already.
    buckets = (members.groupBy("key", "class_id").agg(F.count("*").alias("size"))
               .groupBy("key").agg(F.sum("size").alias("many"), F.max(F.struct("size", "class_id")).alias("main"))
               .filter("many > 2 and main.size < many"))
    parts, blocks = F.ceil((F.col("many") - F.col("main.size")) / PART), F.ceil(F.col("many") / PART)
    few = F.col("class_id") != F.col("main.class_id")
    part, block = F.pmod(F.xxhash64("doc_id", F.lit(2)), parts), F.pmod(F.xxhash64("doc_id", F.lit(3)), blocks)

    def at(p: Column, b: Column, side: Column) -> Column:
        return F.struct(p.cast("long").alias("part"), b.cast("long").alias("block"), side.cast("int").alias("side"))

    everywhere = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: at(p, block, F.when(few, 2).otherwise(1)))
    held = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: at(part, b, F.lit(0)))
    placed = (members.join(materialize(buckets, "mixed"), "key")
              .select("key", "band", "doc_id", "class_id", F.inline(F.when(few, F.concat(held, everywhere)).otherwise(everywhere)))
              .join(sketched.select("doc_id", "sketch"), "doc_id")
              .select("key", "part", "block", "side", "band", "doc_id", "class_id", "sketch"))
    doubtful = materialize(_compare_blocks(placed).distinct(), "doubtful")
    texts = join_small(documents, doubtful.select("doc_id").distinct(), "doc_id", "left_semi")
    return _compare_blocks(doubtful.join(texts, "doc_id").select(*doubtful.columns, "text"), idf)


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of its class) and ``copy_of`` for every document.

    Documents are in one class if a chain of links leads from one to the other; a link
    is a similarity of at least 0.8, by tf and idf or with all weights at 1, or an equal text.
    ``copy_of`` is the smallest id with an equal text.  A null text is empty, and texts without words have
    no links but to equal texts.  Rows without an id are left out.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).filter("doc_id is not null")
    idf = inverse_frequencies(document_frequencies(docs), docs.count())
    drawn = materialize(sketches(docs, idf), "sketches")
    repeated = (drawn.groupBy("digest").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("many"))
                .filter("many > 1").select("digest", "copy_of"))
    copies = materialize(join_small(drawn, materialize(repeated, "repeated"), "digest").select(
        "doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of"), "keys", "sketch"), "copies")
    # Of equal texts only the first goes on; it stands for all.
    firsts = copies.filter("doc_id = copy_of and keys is not null")
    pairs = materialize(candidate_pairs(firsts), "candidates")
    classes = components(_verified(pairs, docs, idf))
    more = materialize(links_between_classes(firsts, classes, docs, idf), "more_links")
    if not more.isEmpty():
        classes = components(classes.select("doc_id", F.col("class_id").alias("leader")).union(more))
    classes = classes.withColumnRenamed("doc_id", "copy_of")
    return copies.join(classes, "copy_of", "left").select("doc_id", F.coalesce("class_id", "copy_of").alias("class_id"), "copy_of")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each class, the one with the smallest id; rows without an id stay."""
    extra = (near_duplicate_classes(documents, key, text).filter("doc_id != class_id")
             .select(F.col("doc_id").cast(T.LongType()).alias(key)))
    return join_small(documents, materialize(extra, "extra"), key, "left_anti").select(*documents.columns)
