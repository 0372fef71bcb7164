"""Similarity join of documents on word n-grams, exact for any Jaccard threshold.

Two sets that reach the threshold differ in at most H elements, where H follows from their
sizes. Documents are put in size bands; within a band the hashed n-grams are cut into more
than H segments, so two similar sets agree on at least one whole segment. In small bands a
segment can instead tolerate one difference: it is indexed with all its one-deletion
neighbours and then counts twice. ``segments`` weighs the rows this costs against segments
so short that unrelated texts would share them. Documents meet on equal segments and every
link that counts is verified on the full sets.

Groups are never expanded into all pairs. Each shared segment first elects its best
connected document, the others are verified against that one, and only documents left in
different groups are compared further, after a parity sketch has shown that their
difference can be small enough. Groups of copies in one batch send a single member.

Defined cases: words are split at ASCII white space with A-Z lower-cased; a text with fewer
than ``size`` words has one n-gram of all its words; a null or empty text has none and no
links. Rows sharing a document id are one node. A null id has no component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.components import components
from rentlake.llm.tables import bound_batches, hash_range, shuffle_partitions, stored
from rentlake.llm.words import mix, range_hashes, scan, text_chunks

GRAM_BITS = 54
GRAM_MASK = np.uint64((1 << GRAM_BITS) - 1)
SHORT_SEGMENT_COST = 20
BUCKETS = "key long, doc_id long, n int, own boolean, twin long"
FILTER_BITS = 1 << 23
BLOCK_ROWS = 2_000
LOW_KEYS = 8


def gram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of up to 1,000 texts: sorted 54-bit values and the bounds of each text."""
    words = scan(data, offsets, lower=True)
    first, hashes = words.windows(size)
    text = words.text[first]
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        hashes = np.concatenate([hashes, range_hashes(words.hashes, words.bounds[short], words.bounds[short + 1])])
        text = np.concatenate([text, short])
    packed = np.sort((text.astype(np.uint64) << np.uint64(GRAM_BITS)) | (hashes >> np.uint64(64 - GRAM_BITS)))
    packed = packed[np.append(True, packed[1:] != packed[:-1])] if len(packed) else packed
    bounds = np.searchsorted(packed, np.arange(len(offsets), dtype=np.uint64) << np.uint64(GRAM_BITS))
    return packed & GRAM_MASK, bounds


def size_bands(percent: int, longest: int) -> np.ndarray:
    """First set size of every band; a band spans two steps of the size ratio."""
    starts = [1]
    while starts[-1] <= longest:
        starts.append(starts[-1] * 10_000 // percent**2 + 1)
    return np.array(starts)


def segments(lowest: int, highest: int, percent: int) -> tuple[int, int, int]:
    """(segments, how many of them tolerate one difference, spare segments) for a size band."""
    widest = highest + highest * 100 // percent
    differ = (100 - percent) * widest // (100 + percent)
    best = None
    for tolerant in range(0, min((differ + 1) // 2, 8) + 1):
        count = differ + 1 - tolerant
        p, rest = 1 / count, 1 - 1 / count
        short = sum(p**k * rest ** max(lowest - k, 0) * [1, lowest, lowest * (lowest - 1) / 2][k] for k in range(3)) if count > 1 else 0
        cost = count + tolerant * highest / count + SHORT_SEGMENT_COST * count * min(short, 1)
        if best is None or cost < best[0]:
            best = (cost, count, tolerant)
    _, count, tolerant = best
    spare = 2 + count // 40 if count > 8 and not tolerant else 0
    return count + spare, tolerant, spare


def _segment_keys(grams, bounds, texts, band, plan):
    """Keys of the chosen texts in the given bands: arrays (text, key). ``plan`` holds the
    result of :func:`segments` for every band."""
    count, tolerant, spare = plan[band].T
    base = np.concatenate([[0], np.cumsum(count)])
    size = bounds[texts + 1] - bounds[texts]
    owner = np.repeat(np.arange(len(texts)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(bounds[texts], size)
    value = mix(grams[at] + np.uint64(1))
    segment = ((value >> np.uint64(32)) * count[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    slot = base[owner] + segment
    value = mix(value)
    sums, filled = np.zeros(base[-1], np.uint64), np.bincount(slot, minlength=base[-1]) > 0
    np.add.at(sums, slot, value)
    doc = np.repeat(np.arange(len(texts)), count)
    number = np.arange(base[-1]) - base[doc]
    salt = mix(band[doc].astype(np.uint64) * np.uint64(1 << 32) + number.astype(np.uint64))
    empty = np.bincount(doc[~filled], minlength=len(texts))
    sent = filled | (empty > spare)[doc]  # up to ``spare`` empty segments need no row
    deleted = segment < tolerant[owner]
    return (np.concatenate([texts[doc[sent]], texts[owner[deleted]]]),
            np.concatenate([mix(sums[sent] + salt[sent]), mix(sums[slot[deleted]] - value[deleted] + salt[slot[deleted]])]))


def _bucket_rows(batches, size: int, percent: int):
    """Segment keys of every document, for its own size band and the one below if needed."""
    starts = plan = np.empty(0, np.int64)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for lo, hi, data, offsets in text_chunks(batch.column(1)):
            grams, bounds = gram_sets(data, offsets, size)
            n = np.diff(bounds)
            sums = np.concatenate([[0], np.cumsum(mix(mix(grams)), dtype=np.uint64)]).astype(np.uint64)
            digest = sums[bounds[1:]] - sums[bounds[:-1]]
            texts = np.flatnonzero(n)
            if not len(texts):
                continue
            _, leader, group = np.unique(digest[texts], return_index=True, return_inverse=True)
            twin = texts[leader[group]]
            copies = texts[twin != texts]
            texts = texts[twin == texts]
            if not len(starts) or n.max() >= starts[-1]:
                starts = size_bands(percent, int(n.max()))
                plan = np.array([segments(int(a), int(b) - 1, percent) for a, b in zip(starts[:-1], starts[1:], strict=True)])
            band = np.searchsorted(starts, n, side="right") - 1
            below = texts[(band[texts] > 0) & (percent * n[texts] < 100 * starts[band[texts]])]
            doc, key = _segment_keys(grams, bounds, texts, band[texts], plan)
            own = np.ones(len(doc), bool)
            if len(below):
                more, keys = _segment_keys(grams, bounds, below, band[below] - 1, plan)
                doc, key, own = np.concatenate([doc, more]), np.concatenate([key, keys]), np.concatenate([own, np.zeros(len(more), bool)])
            doc, key, own = np.concatenate([doc, copies]), np.concatenate([key, mix(ids[lo + copies].view(np.uint64))]), np.concatenate([own, np.ones(len(copies), bool)])
            lead = pa.array(np.concatenate([np.zeros(len(doc) - len(copies), np.int64), ids[lo + twin[twin != np.flatnonzero(n)]]]),
                            mask=np.arange(len(doc)) < len(doc) - len(copies))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[lo + doc]), pa.array(n[doc], pa.int32()),
                                              pa.array(own), lead], names=["key", "doc_id", "n", "own", "twin"])


def _shared_rows(batches):
    """Of rows sorted by key, those whose key occurs more than once, and all twin rows.

    Keys are replaced by running numbers in the same order: unlike hashes, these compress well
    in every later shuffle. The partition stands in the upper bits, so numbers stay distinct."""
    held, joined, number = None, False, TaskContext.get().partitionId() << 40
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
        key = table["key"].to_numpy()
        same = key[1:] == key[:-1]
        keep = np.zeros(len(key), bool)
        keep[1:] |= same
        keep[:-1] |= same
        keep[0] |= joined
        keep |= table["twin"].is_valid().to_numpy()
        numbers = number + np.concatenate([[0], np.cumsum(~same)])
        number = int(numbers[-1])
        numbered = table.set_column(0, "key", pa.array(numbers, pa.int64()))
        last = numbered.slice(len(key) - 1)
        held, joined = table.slice(len(key) - 1).to_batches()[0], bool(keep[-1])
        yield from numbered.slice(0, len(key) - 1).filter(pa.array(keep[:-1])).to_batches()
    if held is not None and joined:
        yield from last.to_batches()


def _id_filter(ids: DataFrame):
    """A test on ``doc_id`` that every id of ``ids`` passes and most others fail. Its size is
    fixed (1 MB); with very many ids more documents pass, which costs time only."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    rows = (ids.groupBy(F.bitmap_bucket_number(bit).alias("at"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = {r["at"]: bytes(r["bits"]) for r in rows}

    @F.arrow_udf(T.BooleanType())
    def listed(at: pa.Array, position: pa.Array) -> pa.Array:
        table = {k: np.frombuffer(v, np.uint8) for k, v in bits.items()}
        at, position = at.to_numpy(), position.to_numpy()
        found = np.zeros(len(at), bool)
        for bucket in np.unique(at):
            if bucket in table:
                here = at == bucket
                found[here] = table[bucket][position[here] >> 3] >> (position[here] & 7) & 1
        return pa.array(found)

    return listed(F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit))


def _linked(batches, size: int, percent: int):
    """Rows sorted by (hub, is not the hub): verify every document against its hub's set."""
    hub, own = None, None
    for batch in batches:
        hubs, docs, member = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        found = []
        for lo, hi, data, offsets in text_chunks(batch.column(3)):
            grams, bounds = gram_sets(data, offsets, size)
            at = lo
            while at < hi:
                if hubs[at] != hub or not member[at]:
                    if hubs[at] != hub:
                        own = []
                    hub = hubs[at]
                    own.append(grams[bounds[at - lo]:bounds[at - lo + 1]].copy())
                    at += 1
                    continue
                end = at + int(np.argmax(np.append((hubs[at:hi] != hub) | ~member[at:hi], True)))
                part = grams[bounds[at - lo]:bounds[end - lo]]
                edges = bounds[at - lo:end - lo + 1] - bounds[at - lo]
                for other in own:
                    place = np.minimum(np.searchsorted(other, part), max(len(other) - 1, 0))
                    both = np.diff(np.concatenate([[0], np.cumsum(other[place] == part)])[edges]) if len(other) else np.zeros(end - at)
                    union = np.diff(edges) + len(other) - both
                    good = np.flatnonzero((100 * both >= percent * union) & (both > 0)) + at
                    found += [(hub, docs[i]) for i in good]
                at = end
        if found:
            a, b = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose full sets reach the threshold. Each text is sent once per hub ``a``;
    a hub with many partners is split into parts that get a copy of its text."""
    pairs = stored(pairs, "pairs")  # read for the members and for the hubs, computed once
    part = F.pmod(F.xxhash64("b"), F.lit(64))
    members = pairs.select("a", F.col("b").alias("doc_id"), F.lit(True).alias("member"), part.alias("part"))
    hubs = pairs.select("a", F.col("a").alias("doc_id"), F.lit(False).alias("member"), part.alias("part")).distinct()
    needed = stored(members.union(hubs), "to-verify")
    texts = docs.select("doc_id", "text").where(_id_filter(needed))
    rows = needed.join(texts, "doc_id").select("a", "doc_id", "member", "text", "part")
    ordered = rows.repartition(shuffle_partitions(docs), "a", "part").sortWithinPartitions("a", "part", "member")
    return ordered.select("a", "doc_id", "member", "text").mapInArrow(lambda b: _linked(b, size, percent), "a long, b long")


def parity_sketch(grams: np.ndarray) -> bytes:
    """Bit i is the parity of the n-grams hashed to i. Two sketches differ in at most as many
    bits as the sets differ in elements; a longer one folds to a shorter one by xor."""
    width = max(512, 1 << int(np.ceil(np.log2(max(len(grams), 1)))))
    return np.packbits(np.bincount((mix(grams) % np.uint64(width)).astype(np.int64), minlength=width) & 1).tobytes()


def _near_pairs(batches, percent: int):
    """Rows sorted by key and part: pairs from different groups whose sketches allow a link.

    Near copies meet on many keys. ``low`` holds a document's smallest keys: a pair that shares
    one of them below the current key was already compared there."""
    def pairs(key, doc, group, n, sketch, low):
        width = min(map(len, sketch))
        sketch = np.stack([np.frombuffer(s, np.uint64) if len(s) == width else np.bitwise_xor.reduce(
            np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in sketch])
        doc, group, n = np.array(doc), np.array(group), np.array(n)
        below = np.array([[k if k < key else key for k in keys] + [key] * (LOW_KEYS - len(keys)) for keys in low])
        step = max(1, (1 << 22) // (len(doc) * width))
        for lo in range(0, len(doc), step):
            one = slice(lo, lo + step)
            i, j = np.nonzero((group[one, None] != group) & (doc[one, None] < doc)
                              & (100 * np.minimum(n[one, None], n) >= percent * np.maximum(n[one, None], n)))
            for at in range(0, len(i), 1 << 14):
                a, b = i[at:at + (1 << 14)] + lo, j[at:at + (1 << 14)]
                differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
                a, b = (side[(100 + percent) * differ <= (100 - percent) * (n[a] + n[b])] for side in (a, b))
                met = (below[a][:, :, None] == below[b][:, None, :]) & (below[a] < key)[:, :, None]
                ok = ~met.any(axis=(1, 2))
                yield from zip(doc[a[ok]].tolist(), doc[b[ok]].tolist(), strict=True)

    def batch_of(found):
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    last, rows, found = None, [], set()
    for batch in batches:
        for *key, doc, group, n, sketch, low in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != last:
                found.update(pairs(last[0], *zip(*rows, strict=True)) if len(rows) > 1 else ())
                last, rows = key, []
            rows.append((doc, group, n, sketch, low))
        yield batch_of(found)
        found = set()
    yield batch_of(set(pairs(last[0], *zip(*rows, strict=True))) if len(rows) > 1 else ())


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """``a, b``: every document ``b`` with the hub ``a`` it shares most segments with. The hub of a
    segment is its best connected document. Windows move each row once per key; joins with
    grouped copies of the same rows would move them twice."""
    reach = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    centre = F.max(F.when(F.col("own"), F.struct("reach", (-F.col("doc_id")).alias("hub")))).over(Window.partitionBy("key"))
    votes = (buckets.select("key", "doc_id", "own", reach.alias("reach")).select("doc_id", (-centre["hub"]).alias("hub"))
             .where("doc_id <> hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("n")))
    first = votes.groupBy("doc_id").agg(F.max(F.struct("n", (-F.col("hub")).alias("hub"))).alias("v"))
    return first.select((-F.col("v.hub")).alias("a"), F.col("doc_id").alias("b"))


def _open_segments(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of segments whose documents are still in different groups, with the number of
    ``parts`` in which a segment is compared."""
    key = Window.partitionBy("key")
    grouped = (buckets.join(groups, buckets["doc_id"] == groups["node"], "left")
               .select("key", "doc_id", "n", "own", F.coalesce("component", "doc_id").alias("component")))
    return (grouped.select("key", "doc_id", "component", "n", F.min("component").over(key).alias("lo"), F.max("component").over(key).alias("hi"),
                           F.max("own").over(key).alias("any_own"), F.ceil(F.count(F.lit(1)).over(key) / BLOCK_ROWS).alias("parts"))
            .where("lo <> hi AND any_own").drop("lo", "hi", "any_own"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, component`` for documents linked to another one by n-grams of ``size`` words
    with a Jaccard similarity of at least ``percent`` in a hundred."""
    bound_batches()
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    n = shuffle_partitions(docs)
    keys = docs.mapInArrow(lambda b: _bucket_rows(b, size, percent), BUCKETS)
    shared = stored(keys.repartitionById(n, hash_range(F.col("key"), n)).sortWithinPartitions("key")
                    .mapInArrow(_shared_rows, BUCKETS), "shared-segments")
    twins = shared.where("twin IS NOT NULL").select(F.col("twin").alias("a"), F.col("doc_id").alias("b"))
    buckets = shared.where("twin IS NULL").drop("twin")
    links = stored(verified(docs, _hub_pairs(buckets), size, percent).union(twins), "verified-links")
    groups = components(links)
    open_rows = stored(_open_segments(buckets, groups), "open-segments")

    @F.arrow_udf(T.BinaryType())
    def sketches(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in text_chunks(texts):
            grams, bounds = gram_sets(data, offsets, size)
            out += [parity_sketch(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    sketch = docs.where(_id_filter(open_rows)).select("doc_id", sketches("text").alias("sketch"))
    # A large segment is compared in blocks: every two parts of its documents meet in one block.
    part, other = F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.col("other")
    blocks = (open_rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("key", F.least(part, other).alias("x"), F.greatest(part, other).alias("y"), "doc_id", "component", "n"))
    low = open_rows.groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_set("key")), 1, LOW_KEYS).alias("low"))
    near = (blocks.join(sketch.join(low, "doc_id"), "doc_id").select("key", "x", "y", "doc_id", "component", "n", "sketch", "low")
            .repartition(n, "key", "x", "y").sortWithinPartitions("key", "x", "y")
            .mapInArrow(lambda b: _near_pairs(b, percent), "a long, b long").distinct())
    more = stored(verified(docs, near, size, percent), "verified-links")
    return components(links.union(more)).withColumnRenamed("node", "doc_id")


def gram_count(text: Column, size: int) -> Column:
    """Number of distinct n-grams of a text."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        sizes = [np.diff(gram_sets(data, offsets, size)[1]) for _, _, data, offsets in text_chunks(texts)]
        return pa.array(np.concatenate(sizes) if sizes else np.empty(0), pa.int64())

    return count(text)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of 4-word n-grams and its group at similarity 0.85."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    groups = similar_groups(docs, size=4, percent=85).withColumnRenamed("doc_id", "_doc")
    return (docs.select("doc_id", gram_count(F.col("text"), 4).alias("n_shingles"))
            .join(groups, F.col("doc_id") == F.col("_doc"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", F.col("doc_id").cast("long")).alias("component_id")))
