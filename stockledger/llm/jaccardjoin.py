"""Similarity join of documents on their word shingles: a grouped prefix join.

Two sets with a Jaccard similarity of at least t share a member among the first
n - ceil(t n) + 1 of each, in any order that all sets follow (their prefixes). Shingles that many
documents share come last in that order, so prefixes hold rare ones. The join

1. gives every document its set's size, fingerprint, prefix and a small parity bitmap;
2. keeps one document of each distinct set, and makes one group of the sets that have the same
   size and prefix;
3. compares each document with one other that shares a prefix member, and then some with another one
   outside what links join by then, which already joins most of a family of near copies;
4. joins the groups on shared prefix members, leaves out pairs that links already join, and filters
   the rest by size, by the position of the shared member and by the bitmaps' difference, less how
   far the groups' own sets lie apart, all of which are bounds that no pair similar enough can miss;
5. expands the pairs of groups that are left, filters them by the bitmaps of their own sets, and
   verifies these sets.

Copies never meet in pairs, nor do near copies that the third step has joined; a frequent shingle is
not a join key unless a document has hardly any other, and Spark splits the join's skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.components import components
from stockledger.llm.stored import stored
from stockledger.llm.textarrays import give_back, mix, shingle_sets, slices

#: The most shingles that the order puts last as frequent ones (eight bytes each, sent to all tasks).
FREQUENT = 1 << 16
#: Documents that share a shingle before it may count as frequent.
FREQUENT_FROM = 50

_LONG = 1024  # fewest bits of the bitmap that pairs of candidates are compared by before their sets
_MORE_LEADERS = 1  # rounds that join parts of families before the rest meets in pairs
_WORDS = 4  # 64-bit words of a parity bitmap
_KEY_BITS = 48  # of a shingle's hash as a join key: chance matches only add candidates
_SET_BYTES = 6  # of a shingle's hash when two sets are compared
_MARKS = 1 << 26  # bits that mark the documents a scan is for (8 MB, sent to all tasks)
_TEXT_BYTES = 1 << 19  # of text whose sets are built together where each document counts for itself
_PROFILE = ("id long, n long, print string, prefix_print long, prefix array<long>, "
            + ", ".join(f"b{k} long" for k in range(_WORDS)))


def _repeated(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a slice have, with their number."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"), width)
            found, count = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.record_batch({"shingle": found[count > 1].view(np.int64), "n": count[count > 1]})
    give_back()


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The shingles that most documents share, at most FREQUENT of them, in rising order."""
    rows = (docs.select("text").mapInArrow(partial(_repeated, width=width), "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_FROM)
            .orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect())
    return np.sort(np.array([r.shingle for r in rows], np.int64).view(np.uint64))


def _print(values: np.ndarray) -> int:
    """A 64-bit fingerprint of an array of hashes, in its order."""
    return int(np.bitwise_xor.reduce(mix(values + mix(np.arange(1, len(values) + 1, dtype=np.uint64)))))


def _profiles(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent) -> Iterator[pa.RecordBatch]:
    last = frequent.value
    for batch in batches:
        for part in slices(batch, "text", _TEXT_BYTES):
            rows = []
            for own in shingle_sets(part.column("text"), width):
                n = len(own)
                ordered = own
                if len(last) and n:
                    late = last[np.minimum(np.searchsorted(last, own), len(last) - 1)] == own
                    ordered = np.concatenate([own[~late], own[late]])
                prefix = ordered[: n - -(-percent * n // 100) + 1] if n else own
                parity = _parity(own, 64 * _WORDS).view(np.int64)
                rows.append((n, f"{n}:{_print(own):x}:{_print(own ^ np.uint64(2**63 - 1)):x}",
                             np.uint64(_print(prefix)).astype(np.int64), prefix.view(np.int64), *parity))
            columns = list(zip(*rows, strict=True))
            schema = ([pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64())] + [pa.int64()] * _WORDS)
            yield pa.record_batch([part.column("id"), *map(pa.array, columns, schema)],
                                  ["id", "n", "print", "prefix_print", "prefix", *[f"b{k}" for k in range(_WORDS)]])
    give_back()


def _recurring(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of `member` and `n`, those whose member another row has too.

    `leader` is the group with the smallest set near enough in size among them, as far as a batch shows.
    """
    held, held_twice = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        member, n, group = (np.asarray(rows.column(c)) for c in ("member", "n", "group"))
        same = member[1:] == member[:-1]
        keep = np.concatenate([[held_twice], same]) | np.append(same, False)
        run = np.concatenate([[0], np.cumsum(~same)]) << 32
        leader = group[np.searchsorted(run + n, run + -(-percent * n.astype(np.int64) // 100))]
        held, held_twice = rows.slice(len(member) - 1), bool(keep[-1])
        yield rows.append_column("leader", pa.array(leader)).slice(0, len(member) - 1).filter(pa.array(keep[:-1]))
    if held is not None and held_twice:
        yield held.append_column("leader", held.column("group"))


def _parity(own: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of which low hash bits an odd number of members has.

    Two sets' bitmaps differ in at most as many bits as the sets differ in members.
    """
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)


def _mark(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(_MARKS))


def _scanned(docs: DataFrame, ids: DataFrame, function, schema: str) -> DataFrame:
    """`function` over the documents of `ids` (one column), found without moving any text.

    A few others pass as well when their marks coincide; joins on the id drop them.
    """
    mark = _mark(ids.columns[0]) + 1
    found = ids.groupBy(F.bitmap_bucket_number(mark).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    marks = np.zeros((_MARKS >> 15, 1 << 12), np.uint8)
    for k, bits in found.collect():  # at most 2048 rows of 4 KB
        marks[k - 1] = np.frombuffer(bits, np.uint8)
    marks = docs.sparkSession.sparkContext.broadcast(marks.reshape(-1))
    return docs.withColumn("mark", _mark("id")).mapInArrow(partial(_marked, function=function, marks=marks), schema)


def _marked(batches: Iterator[pa.RecordBatch], function, marks) -> Iterator[pa.RecordBatch]:
    """`function` over the marked documents, of which only a slice is copied at a time."""
    bits = marks.value
    for batch in batches:
        for part in slices(batch, "text", _TEXT_BYTES):
            mark = np.asarray(part.column("mark"))
            wanted = part.filter(pa.array((bits[mark >> 3] >> (mark & 7) & 1).astype(bool)))
            if wanted.num_rows:
                yield function(wanted)
    give_back()


def _parities(part: pa.RecordBatch, width: int) -> pa.RecordBatch:
    own = shingle_sets(part.column("text"), width)
    return pa.record_batch({"id": part.column("id"), "size": [len(s) for s in own],
                            "parity": pa.array([_parity(s, max(_LONG, 2 << len(s).bit_length())).tobytes() for s in own], pa.binary())})


def _sets(part: pa.RecordBatch, width: int) -> pa.RecordBatch:
    own = shingle_sets(part.column("text"), width)
    return pa.record_batch({"id": part.column("id"), "members": pa.array([_packed(s) for s in own], pa.binary())})


def _packed(own: np.ndarray) -> bytes:
    """The upper bytes of a set's hashes as differences, byte by byte: the first ones are mostly zero."""
    steps = np.diff(own >> np.uint64(64 - 8 * _SET_BYTES), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8)[:, :_SET_BYTES].T.tobytes()


def _unpacked(members: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(members.as_buffer(), np.uint8).reshape(_SET_BYTES, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :_SET_BYTES] = planes.T
    return np.cumsum(steps.view(np.uint64).reshape(-1), dtype=np.uint64)


def _close(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose bitmaps do not differ in more bits than similar sets may."""
    for batch in batches:
        keep = []
        for left, right, total in zip(batch.column("left"), batch.column("right"), batch.column("total").to_pylist(), strict=True):
            one, other = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)), key=len)
            other = np.bitwise_xor.reduce(other.reshape(-1, len(one)))  # as if it had as few bits
            keep.append((total - int(np.bitwise_count(one ^ other).sum())) * (100 + percent) >= 2 * percent * total)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            both = np.sort(np.concatenate([_unpacked(left), _unpacked(right)]), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) of documents whose sets are similar enough."""
    ids = pairs.select("a").union(pairs.select("b"))
    parities = stored(_scanned(docs, ids, partial(_parities, width=width), "id long, size long, parity binary"), "parities")
    a, b = (parities.select(F.col("id").alias(n), F.col("size").alias(f"size_{n}"), F.col("parity").alias(side))
            for n, side in (("a", "left"), ("b", "right")))
    close = pairs.join(a, "a").join(b, "b").select("a", "b", "left", "right", F.expr("size_a + size_b").alias("total"))
    close = stored(close.mapInArrow(partial(_close, percent=percent), "a long, b long").distinct(), "close-pairs")
    left, right = (_scanned(docs, close.select(n), partial(_sets, width=width), "id long, members binary").toDF(n, side)
                   for n, side in (("a", "left"), ("b", "right")))
    both = close.join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return stored(both.mapInArrow(partial(_similar, percent=percent), "a long, b long"), "links")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents linked when their shingle sets' Jaccard similarity is at least `percent` %.

    A document's set holds its distinct shingles of `width` words: ASCII capitals count as
    small letters, words are what ASCII white space parts, and a shorter document's whole
    word sequence is its one shingle. Returns (doc_id, n_shingles, component_id) with one row
    for each row of `docs`: the set's size, and the smallest id that links lead to, its own
    included.

    Null, empty and blank texts have no shingles and link with nothing. Copies link. Rows that
    share an id are one document to the links: what links with one links with all. A row without
    an id takes part in no link and has no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, width))
    profiles = stored(docs.mapInArrow(partial(_profiles, width=width, percent=percent, frequent=frequent), _PROFILE),
                      "shingle-profiles")

    bits = [f"b{k}" for k in range(_WORDS)]
    linked = profiles.filter("id is not null and n > 0")
    distinct = linked.groupBy("print").agg(F.min("id").alias("first"), F.any_value("n").alias("n"),
                                           F.any_value("prefix_print").alias("prefix_print"),
                                           *[F.any_value(k).alias(k) for k in bits])
    distinct = stored(distinct, "distinct-sets")
    groups = distinct.groupBy("n", "prefix_print").agg(F.min("first").alias("id"))
    groups = linked.drop("print").join(groups, ["id", "n", "prefix_print"]).dropDuplicates(["id", "n", "prefix_print"])
    groups = stored(groups.withColumnRenamed("id", "group"), "prefix-groups")

    def apart(a: str, b: str) -> F.Column:
        return sum((F.bit_count(F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))) for k in bits), F.lit(0))

    def may_link(apart: F.Column) -> F.Column:
        """Whether sets of a.n and b.n members that differ in at least `apart` of them may be similar enough."""
        return (F.expr("a.n + b.n") - apart) * (100 + percent) >= F.expr(f"2 * {percent} * (a.n + b.n)")

    entry = groups.select("group", F.col("n").cast("int"), F.posexplode("prefix").alias("at", "member")).select(
        F.expr(f"member & {2**_KEY_BITS - 1}").alias("member"), "group", "n", "at")
    entry = stored(entry.repartition("member").sortWithinPartitions("member", "n", "group").mapInArrow(
        partial(_recurring, percent=percent), "member long, group long, n int, at int, leader long"), "shared-members")
    groups = groups.drop("prefix")
    member = distinct.join(groups.select("n", "prefix_print", F.col("group").alias("g")), ["n", "prefix_print"]).select(
        "g", F.col("first").alias("id"), "n", *bits)
    radius = member.alias("a").join(groups.alias("b"), F.expr("a.g = b.group")).groupBy("group").agg(
        F.max(apart("a", "b")).alias("radius"))  # how far the bitmaps of a group's sets lie from its own

    def nearest(led: DataFrame) -> DataFrame:
        """Each group with that of its leaders whose bitmap differs least, if they may be similar."""
        both = led.distinct().join(groups.alias("b"), "group").join(groups.withColumnRenamed("group", "leader").alias("a"), "leader")
        both = both.filter(may_link(apart("a", "b")))
        return both.groupBy("group").agg(F.min(F.struct(apart("a", "b").alias("apart"), "a.n", "leader")).alias("best")).select(
            F.col("best.leader").alias("a"), F.col("group").alias("b"))

    def parts(links: DataFrame) -> DataFrame:
        joined = components(links).withColumnRenamed("node", "id")
        return stored(member.join(joined, "id", "left").select("g", "id", "n", *bits, F.coalesce("component", "id").alias("part")), "parts")

    led = nearest(entry.filter("leader != group").select("leader", "group")).union(member.filter("g != id").select("g", "id"))
    links = _links(docs, stored(led, "first-pairs"), width, percent)
    for _ in range(_MORE_LEADERS):
        own = entry.drop("leader").join(parts(links).filter("g = id").select(F.col("g").alias("group"), "part"), "group")
        any_of = F.struct("part", F.xxhash64("group", "member").alias("order"), "group")  # another one for each member
        ends = own.groupBy("member").agg(F.min(any_of).alias("low"), F.max(any_of).alias("high")).filter("low.part < high.part")
        led = own.join(ends, "member").select(F.expr("if(part = low.part, high.group, low.group)").alias("leader"), "group")
        links = links.union(_links(docs, stored(nearest(led), "next-pairs"), width, percent))

    member = parts(links)
    whole = member.groupBy("g").agg(F.expr("if(min(part) = max(part), min(part), null)").alias("part"))  # null: several parts
    entry = entry.drop("leader").join(groups.select("group", *bits), "group").join(radius, "group")
    entry = entry.join(whole.withColumnRenamed("g", "group"), "group")
    several = entry.groupBy("member").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count_if(F.isnull("part")).alias("mixed"))
    entry = stored(entry.join(several.filter("low < high or mixed > 0").select("member"), "member"), "open-members")

    a, b = entry.alias("a"), entry.alias("b")
    need = F.expr(f"{percent} * (a.n + b.n)")  # at most (100 + percent) * shared members
    pairs = a.join(b, (F.col("a.member") == F.col("b.member"))
                   & (F.expr("a.n < b.n or (a.n = b.n and a.group < b.group)"))
                   & (F.expr("a.part is null or b.part is null or a.part != b.part"))
                   & (F.expr(f"100 * a.n >= {percent} * b.n"))
                   & (F.expr("least(a.n - a.at, b.n - b.at)") * (100 + percent) >= need)
                   & may_link(apart("a", "b") - F.expr("a.radius + b.radius")))
    pairs = pairs.select(F.col("a.group").alias("ga"), F.col("b.group").alias("gb")).distinct()
    across = pairs.join(member.alias("a"), F.expr("ga = a.g")).join(
        member.alias("b"), F.expr("gb = b.g and a.part != b.part") & may_link(apart("a", "b"))).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    mixed = member.join(whole.filter("part is null").select("g"), "g")
    inside = mixed.alias("x").join(mixed.alias("y"), F.expr("x.g = y.g and x.id > y.id and x.part != y.part")).select("x.id", "y.id")
    links = links.union(_links(docs, stored(across.union(inside), "candidate-pairs"), width, percent))

    found = components(links)
    first = distinct.select("print", "first").join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "print", F.coalesce("component", "first").alias("component"))
    out = linked.select("id", "n", "print").join(first, "print").select("id", "n", "component")
    alone = profiles.filter("id is null or n = 0").select("id", "n", F.col("id").alias("component"))
    return out.union(alone).toDF("doc_id", "n_shingles", "component_id")
