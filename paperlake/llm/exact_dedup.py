"""Exact duplicates among texts, found with a cuckoo-filter index over digests.

Texts are equal when they are identical after lower-casing A-Z, and each has the SHA-256 of its normalised bytes. A cuckoo filter
keeps 16 bits of every live digest in one of two slots groups and tells at once that most texts are new. A hit is verified against the full
digests stored in buckets. The filter supports deletion, and when it overflows, a larger one is filled from the stored digests.

Copies are first merged within each task, so a text that makes up a third of all rows is a few rows by the time digests
meet by bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.byte_text import LOWER, buffer_of
from paperlake.session import scratch_path

# Digests that one index holds at a time; there are as many buckets as that takes.
INDEX_SIZE = 25_000
_GROUPS = "digest binary, keep_id long, keep_row long, group_size long"


class CuckooFilter:
    """Fingerprints of 16 bits in groups of four slots; each may lie in two groups, and either gives the other."""

    KICKS = 200

    def __init__(self, capacity: int):
        self.mask = (1 << max(1, (capacity // 3).bit_length())) - 1
        self.slots: list[list[int]] = [[] for _ in range(self.mask + 1)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little")
        first = int.from_bytes(digest[10:18], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return (place ^ ((mark + 1) * 0x5BD1E995)) & self.mask

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return mark in self.slots[first] or mark in self.slots[second]

    def add(self, digest: bytes) -> bool:
        """False if there is no room; a fingerprint may then be lost, so the filter must be filled anew."""
        mark, first, second = self._places(digest)
        for place in (first, second):
            if len(self.slots[place]) < 4:
                self.slots[place].append(mark)
                return True
        place = second
        for kick in range(self.KICKS):
            group = self.slots[place]
            group[kick % 4], mark = mark, group[kick % 4]
            place = self._other(place, mark)
            if len(self.slots[place]) < 4:
                self.slots[place].append(mark)
                return True
        return False

    def remove(self, digest: bytes) -> None:
        mark, first, second = self._places(digest)
        self.slots[first if mark in self.slots[first] else second].remove(mark)


class DigestIndex:
    """Live digests with a record each: the filter answers for new ones, the bucketed digests decide on a hit."""

    BUCKETS = 1024

    def __init__(self, capacity: int = 1024):
        self.capacity, self.count = capacity, 0
        self.filter = CuckooFilter(capacity)
        self.content: list[dict[bytes, list]] = [{} for _ in range(self.BUCKETS)]

    def _bucket(self, digest: bytes) -> dict[bytes, list]:
        return self.content[int.from_bytes(digest[18:20], "little") % self.BUCKETS]

    def get(self, digest: bytes) -> list | None:
        return self._bucket(digest).get(digest) if digest in self.filter else None

    def insert(self, digest: bytes, record: list) -> None:
        """Adds a digest that isn't live."""
        self._bucket(digest)[digest] = record
        self.count += 1
        room = self.filter.add(digest)
        while not room:
            self.capacity *= 2
            self.filter = CuckooFilter(self.capacity)
            room = all(self.filter.add(key) for bucket in self.content for key in bucket)

    def delete(self, digest: bytes) -> bool:
        """Removes a live digest; False if it isn't live."""
        if self.get(digest) is None:
            return False
        self.filter.remove(digest)
        del self._bucket(digest)[digest]
        self.count -= 1
        return True

    def merge(self, digest: bytes, keep_id: int | None, keep_row: int, size: int) -> None:
        """Counts ``size`` copies more; a size of 0 deletes the digest. The largest id stays, of equal ones the later row."""
        if size == 0:
            self.delete(digest)
            return
        live = self.get(digest)
        if live is None:
            self.insert(digest, [keep_id, keep_row, size])
            return
        live[2] += size
        rank = lambda name, row: (name is not None, name or 0, row)
        if rank(keep_id, keep_row) > rank(live[0], live[1]):
            live[:2] = keep_id, keep_row

    def table(self) -> pa.RecordBatch:
        rows = [(digest, *record) for bucket in self.content for digest, record in bucket.items()]
        columns = list(zip(*rows)) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))], ["digest", "keep_id", "keep_row", "group_size"])


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8 after lower-casing A-Z; a null text counts as empty."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        data, offsets = buffer_of(texts)
        cuts = offsets.tolist()
        return pa.array([hashlib.sha256(LOWER[data[a:b]]).digest() for a, b in zip(cuts, cuts[1:])], pa.binary())

    return digest(text)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges records of the same digest; rows come bucket by bucket, and each bucket has an index of its own."""
    index, current = DigestIndex(), None
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("bucket", "digest", "keep_id", "keep_row", "group_size")]
        for bucket, *record in zip(*columns):
            if bucket != current or index.count >= 4 * INDEX_SIZE and current == -1:
                if index.count:
                    yield index.table()
                index, current = DigestIndex(), bucket
            index.merge(*record)
    if index.count:
        yield index.table()


def merge_groups(records: DataFrame) -> DataFrame:
    """One row for each live digest of ``records`` (digest, keep_id, keep_row, group_size).

    Also brings a stored index up to date: union its rows with those of new texts. A row with group_size 0 comes after the
    others of its digest and deletes it.
    """
    buckets = 1 << max(0, (records.count() // INDEX_SIZE).bit_length())
    bucket = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % buckets
    # Deletions may concern rows of any task, so they skip the merge within tasks.
    local = records.where("group_size > 0").select(F.lit(-1).cast("long").alias("bucket"), "*").mapInArrow(_merged, _GROUPS)
    rows = local.unionByName(records.where("group_size = 0").select("digest", "keep_id", "keep_row", "group_size"))
    rows = rows.withColumn("bucket", bucket)
    return rows.repartition("bucket").sortWithinPartitions("bucket", F.col("group_size") == 0).mapInArrow(_merged, _GROUPS)


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, digest, row) with keep_id, keep_row and group_size of their text."""
    single = rows.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("group_size"))
    return rows.join(merge_groups(single), "digest")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays; a null id counts as the smallest, and of rows that share the
    largest id one stays. Empty and null texts are equal to each other. Other columns are ignored.
    """
    stored = scratch_path(docs.sparkSession, "text-digests")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")).write.parquet(stored)
    groups = _grouped(docs.sparkSession.read.parquet(stored))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns.

    The documents are stored with a number each, so only numbers and digests are compared, and the texts move at most once.
    """
    stored = scratch_path(docs.sparkSession, "numbered-documents")
    docs.select(F.struct("*").alias("doc"), text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")).write.parquet(stored)
    rows = docs.sparkSession.read.parquet(stored)
    copies = _grouped(rows.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "digest", "row")).where("row != keep_row")
    return rows.join(copies.select("row"), "row", "left_anti").select("doc.*")
