"""Token files: the ids of a corpus in one long array, with document boundaries in Elias-Fano coding.

The array is cut into blocks, each a row of a Parquet folder that any store can hold:

| column | what it holds |
| --- | --- |
| part, place | the block's position: blocks follow each other by part, then place |
| start | ids in the part before the block |
| n_ids | ids in the block |
| width | bytes of an id: 2 where the vocabulary fits, else 4 |
| ids | the ids, little-endian and unsigned |
| ends | Elias-Fano: for each document, the ids of the block up to its end |
| doc_ids | Elias-Fano: the ids of the documents, ascending; those without one come first |
| n_unnamed | documents without an id |
| first_id, last_id | the smallest and the largest id, by which readers skip blocks |

Documents are whole within a block and ascend by doc_id over the array. Repeated ids keep a fixed order by content.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.byte_text import buffer_of
from paperlake.llm.elias_fano import EliasFano
from paperlake.llm.unit_codes import PartEncoder

_BLOCKS = "part int, place long, start long, n_ids long, width int, ids binary, ends binary, doc_ids binary, n_unnamed long, first_id long, last_id long"
_TOGETHER = 4096


class VocabularyEncoder:
    """Encodes the parts of texts with a byte-level tokenizer of the tokenizers library, given as its JSON.

    Parts that begin with white space and end in a word may follow each other in one text without changing their
    ids, so thousands go through the library at once; the byte lengths of the ids tell where each part ends. A part
    that ends in white space would run into the next one's, so it is a text of its own.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # The string of a special token in a text is ordinary text, so a text can't hold the id that ends documents.
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.size)], np.int64)

    def __call__(self, parts: list[str]) -> list[np.ndarray]:
        apart, joined = [], []
        for i, part in enumerate(parts):
            (joined if part[0] in " \t\n\v\f\r" and not part[-1].isspace() else apart).append(i)
        groups = [joined[i:i + _TOGETHER] for i in range(0, len(joined), _TOGETHER)]
        texts = [parts[i] for i in apart] + ["".join(parts[i] for i in group) for group in groups]
        found: list = [None] * len(parts)
        encoded = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for i, ids in zip(apart, encoded):
            found[i] = ids
        for group, ids in zip(groups, encoded[len(apart):]):
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(parts[i].encode()) for i in group])) + 1
            for i, own in zip(group, np.split(ids, ends[:-1])):
                found[i] = own
        return found


_WORKER: dict[str, tuple[VocabularyEncoder, PartEncoder]] = {}


def part_encoder(definition: str) -> tuple[VocabularyEncoder, PartEncoder]:
    """The worker's own encoder, kept from one batch of rows to the next."""
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _WORKER:
        _WORKER.clear()
        encoder = VocabularyEncoder(definition)
        _WORKER[name] = encoder, PartEncoder(encoder)
    return _WORKER[name]


def with_ends(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document, and where each document ends."""
    ends = first[1:] + np.arange(1, len(first))
    out = np.empty(len(ids) + len(ends), np.uint32)
    own = np.ones(len(out), bool)
    own[ends - 1] = False
    out[own], out[ends - 1] = ids, end_id
    return out, ends


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encodes every whole text of ``docs`` (doc_id, text) and writes the blocks to the new folder ``path``.

    ``definition`` is the JSON of a byte-level tokenizer. Each document gets ``end_id`` after its ids, so an empty or
    null text takes one. Other columns are ignored; an empty table gives an empty folder of blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, parts = part_encoder(definition)
        kind = "<u2" if max(encoder.size - 1, end_id) < 1 << 16 else "<u4"
        part, place, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            names = batch.column("doc_id")
            for rows, ids, first in parts.encoded(*buffer_of(batch.column("text"))):
                ids, ends = with_ends(ids, first, end_id)
                own = names.slice(rows.start, rows.stop - rows.start)
                known = own.drop_null().to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "place": [place], "start": [start], "n_ids": [len(ids)],
                    "width": pa.array([int(kind[2])], pa.int32()), "ids": [ids.astype(kind).tobytes()],
                    "ends": [EliasFano.of(ends).to_bytes()], "doc_ids": [EliasFano.of(known).to_bytes()], "n_unnamed": [own.null_count],
                    "first_id": pa.array(known[:1] if len(known) else [None], pa.int64()), "last_id": pa.array(known[-1:] if len(known) else [None], pa.int64()),
                })
                place, start = place + 1, start + len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order, F.col("text"))
         .mapInArrow(blocks, _BLOCKS).write.option("compression", "zstd").parquet(path))


def _with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``before``: ids of all parts before their own. There is one row for each written part, so these sums are small."""
    from pyspark.sql import Window

    blocks = spark.read.schema(_BLOCKS).parquet(path)
    sums = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(F.broadcast(sums.select("part", before.alias("before"))), "part")


def _documents(block: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, start in the whole array and ids of each document of a block."""
    ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    first, begin = block["before"] + block["start"], 0
    for name, end in zip(chain(repeat(None, block["n_unnamed"]), EliasFano.from_bytes(block["doc_ids"])), EliasFano.from_bytes(block["ends"])):
        yield name, first + begin, ids[begin:end]
        begin = end


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the token files: doc_id, start (ids of all documents before it) and ids, with the end id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                names, starts, ids = zip(*_documents(block))
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(names, pa.int64()), "start": pa.array(starts, pa.int64()), "ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))})

    return _with_offsets(spark, path).mapInArrow(read, "doc_id long, start long, ids array<int>")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                names, starts, counts, sums = zip(*((name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for name, start, ids in _documents(block)))
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(names, pa.int64()), "start": pa.array(starts, pa.int64()), "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    return _with_offsets(spark, path).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, or None. Only its block is read, and there two selects give its place, so the other boundaries stay unread."""
    for block in spark.read.schema(_BLOCKS).parquet(path).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).toLocalIterator():
        names = EliasFano.from_bytes(block.doc_ids)
        low, high = 0, names.count
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if names.select(middle) < doc_id else (low, middle)
        if low < names.count and names.select(low) == doc_id:
            ends, i = EliasFano.from_bytes(block.ends), low + block.n_unnamed
            return np.frombuffer(block.ids, f"<u{block.width}")[ends.select(i - 1) if i else 0:ends.select(i)]
    return None
